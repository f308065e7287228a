"""Detection of token n-grams shared across pages, using a suffix array of their concatenated token streams."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start positions sorted by their first ``depth`` tokens, and the dense rank of each sorted suffix.

    Tokens are non-negative integers. Uses prefix doubling (Manber and Myers, 1993), stopping at ``depth`` because any
    longer repeat consists of overlapping repeats of that length. Suffixes of equal rank form an interval with a common
    prefix of at least ``depth`` tokens.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        order = np.argsort(keys)
        sorted_ranks = np.cumsum(np.diff(keys[order], prepend=0) != 0)
        prefix_length += step
        if prefix_length == depth:
            return order, sorted_ranks
        ranks[order] = sorted_ranks


class RepeatedNgrams:
    """An index of the n-grams of ``length`` tokens that occur more than once.

    ``page_ids`` gives the page of each token, in ascending order. If n-grams may also repeat outside ``tokens``, pass
    ``wanted``, a mask of the start positions to index instead. ``examples`` holds one start per distinct n-gram.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        page_ids: np.ndarray,
        length: int,
        wanted: np.ndarray | None = None,
    ) -> None:
        starts, intervals = build_suffix_array(tokens, length)
        is_repeated = (
            np.bincount(intervals)[intervals] > 1 if wanted is None else wanted[starts]
        )
        starts = starts[is_repeated]
        intervals = intervals[is_repeated]
        within_page = page_ids[starts] == page_ids[starts + length - 1]
        is_first = np.diff(intervals[within_page], prepend=0) > 0
        self._starts = starts[within_page]
        self._intervals = np.cumsum(is_first) - 1
        self.examples = self._starts[is_first]
        ngram_page_pairs = np.sort(self._intervals << 32 | page_ids[self._starts])
        self._sightings = ngram_page_pairs[np.diff(ngram_page_pairs, prepend=-1) > 0]
        self._size, self._length = len(tokens), length

    def pages(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the pages in ``page_mask`` that contain each distinct n-gram."""
        return np.bincount(
            self._sightings >> 32, page_mask[self._sightings & 0xFFFFFFFF]
        )

    def spread(self, page_counts: np.ndarray) -> np.ndarray:
        """Given a page count per distinct n-gram, return each token's maximum over the n-grams that cover it."""
        start_counts = np.zeros(self._size, np.int64)
        start_counts[self._starts] = page_counts[self._intervals]
        support = start_counts.copy()
        for offset in range(1, self._length):
            np.maximum(support[offset:], start_counts[:-offset], out=support[offset:])
        return support

    def support(self, page_mask: np.ndarray) -> np.ndarray:
        """Return, for each token, the maximum number of pages in ``page_mask`` sharing a repeated n-gram covering it."""
        return self.spread(self.pages(page_mask))
