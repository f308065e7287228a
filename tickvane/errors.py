"""Exceptions for job failures that an operator can act on."""


class TickvaneError(Exception):
    """Base class for all tickvane errors."""


class MissingInputError(TickvaneError):
    """A required table, folder or model does not exist."""


class UnreadableInputError(TickvaneError):
    """A file or line cannot be parsed, and the job is configured to fail instead of quarantining it."""


class MissingFeaturesError(TickvaneError):
    """The DataFrame to score is missing feature columns that the model requires."""


class NoTrainingRowsError(TickvaneError):
    """The history is too short to produce any training rows."""


class ConcurrentWriteError(TickvaneError):
    """Another writer committed to the same location first; the job is safe to retry."""


class WorkspaceError(TickvaneError):
    """The session has no shared directory configured for intermediate results."""
