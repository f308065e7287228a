"""Blocked Bloom filter (Putze, Sanders and Singler, 2007) of benchmark word windows, used to find candidate matches.

The filter has a bounded size and no false negatives. Exceeding its capacity only raises the false positive rate.
"""

from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvane.llm.frames import map_texts, with_struct_fields
from tickvane.llm.hashing import splitmix64_mix
from tickvane.session import materialize

CELL_BYTES = 8

_BITS_PER_WINDOW = 8


class WindowFilter(NamedTuple):
    """Bloom filter where each window sets a few bits in one of the 64-bit ``cells``. ``sizes`` are window lengths in words."""

    cells: np.ndarray
    sizes: frozenset[int]

    @classmethod
    def of(
        cls,
        benchmark_df: DataFrame,
        tokenize: Callable[[bytes], list[bytes]],
        window: int,
        cells: int,
    ) -> "WindowFilter":
        """Build a filter from every n-gram of ``window`` words in each ``text``. Shorter texts are added whole."""

        def compute_masks(text: bytes) -> tuple | None:
            words = tokenize(text)
            return next(
                _iter_bloom_masks(words, [min(window, len(words))], cells), None
            )

        schema = "size int, cell array<bigint>, bits array<bigint>"
        masks_df = with_struct_fields(
            benchmark_df.select("text"),
            map_texts(lambda texts: list(map(compute_masks, texts)), schema, "text"),
        )
        masks_df = materialize(masks_df.drop("text").dropna())
        cell_masks = (
            masks_df.select(F.inline(F.arrays_zip("cell", "bits")))
            .groupBy("cell")
            .agg(F.bit_or("bits"))
            .toArrow()
        )
        bit_array = np.zeros(cells, np.int64)
        bit_array[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(
            bit_array,
            frozenset(size for (size,) in masks_df.select("size").distinct().collect()),
        )

    def suspects(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, end)`` span of every benchmark window in ``words``, plus occasional false positives."""
        for size, cell_indices, masks in _iter_bloom_masks(
            words, self.sizes, len(self.cells)
        ):
            for start in np.flatnonzero(
                self.cells[cell_indices] & masks == masks
            ).tolist():
                yield start, start + size


def _iter_bloom_masks(
    words: list[bytes], sizes: Collection[int], cells: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window size in ``sizes`` with the cell index and bit mask of every word n-gram of that size."""
    word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)
    ngram_hashes = np.zeros(len(words) + 1, np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        ngram_hashes = splitmix64_mix(ngram_hashes[:-1] + word_hashes[size - 1 :])
        if size in sizes:
            bit_positions = (
                splitmix64_mix(ngram_hashes)
                .view(np.uint8)
                .reshape(-1, _BITS_PER_WINDOW)
                % 64
            )
            yield size, (ngram_hashes % cells).astype(np.int64), np.bitwise_or.reduce(
                np.int64(1) << bit_positions, axis=1
            )
