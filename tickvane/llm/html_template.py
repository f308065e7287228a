"""Detect a site's template blocks using counts aggregated over all pages of the host.

The input may be any subset of pages from any number of hosts. Each n-gram, layout slot and host is keyed by a 64-bit
hash that includes the host. Classification uses only totals by those keys, so it is independent of partitioning.
"""

from collections import defaultdict
from collections.abc import Generator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tickvane.llm.hashing import splitmix64_mix
from tickvane.llm.html_blocks import Block
from tickvane.llm.suffix_array import RepeatedNgrams
from tickvane.llm.tallies import KeyCounts

# Number of aggregation rounds that ``Outline.judge`` requires.
AGGREGATION_STEPS = 3
# Fraction of a block's words that shared n-grams must cover, and the link density that marks a block as navigation.
DOMINANT_FRACTION = 0.8
# A page with a lower fraction of unique words is a near-duplicate and gives no evidence about the template. A slot with
# a lower fraction of the host's unique words is not considered to hold article content.
_UNIQUE_WORD_FRACTION = 0.1
# Minimum page count for repetition to be significant; fewer pages may share an article sentence by chance.
_SIGNIFICANCE_FACTOR = 4
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass(frozen=True)
class ExtractionSettings:
    """Boilerplate detection thresholds and per-task size limits.

    ``run_tokens`` is the n-gram size. Articles can share passages too, so a block covered by shared n-grams is kept if
    it appears where the host's articles do: in a declared article, or in a layout slot with substantial unique text.
    It is still removed if it appears on ``template_share`` of the pages, or if that fraction of its slot is repeated,
    as with rotating ads. The body and headings of a declared article are never classified as rotating ads.

    A task holds about ``group_bytes`` of pages, and each suffix array covers up to ``group_pages`` pages. Neither
    limit affects the result.
    """

    run_tokens: int = 8
    template_share: float = 0.8
    group_pages: int = 128
    group_bytes: int = 8 * 1024 * 1024


class Outline(NamedTuple):
    """Columnar representation of a set of pages, holding the features needed for template detection."""

    # Per page: the host key.
    hosts: np.ndarray
    # Per block: page index, word count, slot key, and whether the markup declares it as article content.
    page_of: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    declared: np.ndarray
    # Per block: whether it is body text or a heading of the page's own declared article.
    in_body: np.ndarray
    # Token count per segment. Segment 2i holds the tags before block i, and segment 2i + 1 holds its words.
    stretch_sizes: np.ndarray
    # The tokens (one line per segment until narrowed), and a per-token mask of where potentially shared n-grams start.
    tokens: bytes
    starts: np.ndarray

    @classmethod
    def of(
        cls, hosts: Sequence[int], pages: Sequence[list[Block]], ngram_size: int
    ) -> "Outline":
        """Build an outline with every n-gram in ``pages``, given a signed hash of each page's host."""
        blocks = [block for page in pages for block in page]
        host_keys = splitmix64_mix(np.array(hosts, np.int64).view(np.uint64))
        block_pages = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
        slots = splitmix64_mix(
            _hash_strings(pa.array([block.slot for block in blocks], pa.large_binary()))
            ^ host_keys[block_pages]
        )
        declared = np.array(
            [bool(block.article) or block.element == "h1" for block in blocks], bool
        )
        in_body = np.array(
            [flag for page in pages for flag in _flag_article_body_blocks(page)], bool
        )
        segments = [part for block in blocks for part in (block.tags, block.text)]
        sizes = np.array([segment.count(" ") + 1 for segment in segments], np.int32)
        token_pages = np.repeat(np.repeat(block_pages, 2), sizes)
        starts = (
            token_pages
            == np.append(token_pages, np.full(ngram_size - 1, -1))[ngram_size - 1 :]
        )
        return cls(
            host_keys,
            block_pages,
            sizes[1::2],
            slots,
            declared,
            in_body,
            sizes,
            "\n".join(segments).encode(),
            starts,
        )

    def run_keys(self, ngram_size: int) -> np.ndarray:
        """Return the hash key of the n-gram at each position flagged in ``starts``."""
        token_keys, token_pages = self._stream()
        return _hash_ngrams(token_keys, self.hosts[token_pages], ngram_size)[
            self.starts
        ]

    def narrowed(self, ngram_mask: np.ndarray, ngram_size: int) -> "Outline":
        """Return a copy with only the n-grams selected by ``ngram_mask`` and the tokens they cover."""
        starts = self.starts.copy()
        covered = np.zeros_like(self.starts)
        starts[self.starts] = ngram_mask
        for offset in range(ngram_size):
            covered |= np.roll(starts, offset)
        sizes = np.bincount(
            self._stretch_of()[covered], minlength=len(self.stretch_sizes)
        ).astype(np.int32)
        tokens = b" ".join(self._split().filter(covered).to_numpy(zero_copy_only=False))
        return self._replace(stretch_sizes=sizes, tokens=tokens, starts=starts[covered])

    def judge(
        self, settings: ExtractionSettings
    ) -> Generator[list[KeyCounts] | np.ndarray, list[np.ndarray], None]:
        """Yield ``AGGREGATION_STEPS`` lists of partial counts, receiving their totals, then the template block mask."""
        hosts = self.hosts
        block_pages = self.page_of
        word_counts = self.sizes
        slots = self.slots
        token_keys, token_pages = self._stream()
        token_ids = pa.array(token_keys).dictionary_encode().indices.to_numpy()
        ngram_keys = _hash_ngrams(token_keys, hosts[token_pages], settings.run_tokens)
        token_segments = self._stretch_of()
        group_offsets = np.searchsorted(
            token_pages, np.arange(0, len(hosts), settings.group_pages)
        )
        groups = []
        for start, end in pairwise([*group_offsets, len(token_ids)]):
            ngrams = RepeatedNgrams(
                token_ids[start:end],
                token_pages[start:end],
                settings.run_tokens,
                self.starts[start:end],
            )
            groups.append((ngrams, ngram_keys[start + ngrams.examples]))

        def count_pages_per_ngram(page_mask: np.ndarray) -> list[KeyCounts]:
            return [(keys, ngrams.pages(page_mask)) for ngrams, keys in groups]

        def compute_token_support(page_counts: list[np.ndarray]) -> np.ndarray:
            return np.concatenate(
                [
                    ngrams.spread(counts)
                    for (ngrams, _), counts in zip(groups, page_counts, strict=True)
                ]
            )

        def count_block_words(token_mask: np.ndarray) -> np.ndarray:
            return np.bincount(
                token_segments[token_mask], minlength=len(self.stretch_sizes)
            )[1::2]

        page_counts = yield count_pages_per_ngram(np.ones(len(hosts)))
        unique_words = word_counts - count_block_words(
            compute_token_support(page_counts) > 1
        )
        is_distinct_page = np.bincount(
            block_pages, unique_words, len(hosts)
        ) > _UNIQUE_WORD_FRACTION * np.bincount(block_pages, word_counts, len(hosts))

        *page_counts, distinct_pages_in_host = yield [
            *count_pages_per_ngram(is_distinct_page),
            (hosts, is_distinct_page),
        ]
        support = compute_token_support(page_counts)
        is_repeated = count_block_words(support > 1) >= DOMINANT_FRACTION * word_counts
        sitewide_threshold = np.maximum(
            _SIGNIFICANCE_FACTOR, settings.template_share * distinct_pages_in_host
        )
        is_sitewide = (
            count_block_words(support >= sitewide_threshold[token_pages])
            >= DOMINANT_FRACTION * word_counts
        )

        # Offset the slot key so that each per-slot metric is aggregated under its own key.
        is_evidence = is_repeated & is_distinct_page[block_pages]
        _, first_per_slot_page = np.unique(
            slots[is_evidence] + block_pages[is_evidence].astype(np.uint64),
            return_index=True,
        )
        (
            unique_in_host,
            unique_in_slot,
            total_in_slot,
            repeated_in_slot,
            slot_page_counts,
        ) = yield [
            (hosts[block_pages], unique_words),
            (slots, unique_words),
            (slots + 1, word_counts * is_distinct_page[block_pages]),
            (slots + 2, word_counts * is_evidence),
            (
                slots + 3,
                np.bincount(
                    np.flatnonzero(is_evidence)[first_per_slot_page],
                    minlength=len(slots),
                ),
            ),
        ]
        in_rotating_slot = (
            repeated_in_slot >= settings.template_share * total_in_slot
        ) & (slot_page_counts >= _SIGNIFICANCE_FACTOR)
        in_low_content_slot = unique_in_slot < _UNIQUE_WORD_FRACTION * unique_in_host
        yield is_sitewide | is_repeated & (
            in_rotating_slot & ~self.in_body | in_low_content_slot & ~self.declared
        )

    def _split(self) -> pa.Array:
        line = pa.array([self.tokens.replace(b"\n", b" ")], pa.large_binary())
        return pc.split_pattern(line, " ").flatten()[: len(self.starts)]

    def _stretch_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.stretch_sizes)), self.stretch_sizes)

    def _stream(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and page index of each token."""
        token_pages = np.repeat(np.repeat(self.page_of, 2), self.stretch_sizes)
        return _hash_strings(self._split()) ^ self.hosts[token_pages], token_pages


def _flag_article_body_blocks(blocks: list[Block]) -> list[bool]:
    """Flag the article's body and headings. The body is the slot with the most text, within a titled article if any."""
    titled_articles = {
        block.article for block in blocks if block.article and block.element == "h1"
    }
    text_lengths = defaultdict(int)
    for block in blocks:
        if block.element != "h1" and (
            not titled_articles or block.article in titled_articles
        ):
            text_lengths[block.article, block.slot] += len(block.text)
    article, slot = max(text_lengths, key=text_lengths.get, default=(0, ""))
    return [
        block.article == article > 0
        and (block.slot == slot or block.element in _HEADING_TAGS)
        for block in blocks
    ]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]


def _hash_ngrams(
    token_keys: np.ndarray, host_keys: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each token together with that token's host."""
    keys = token_keys.copy()
    for offset in range(1, ngram_size):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys[:-offset] += token_keys[offset:]
    keys *= host_keys | 1
    return keys
