"""Row-level column expressions. Nothing in this package reads, shuffles or writes data."""
