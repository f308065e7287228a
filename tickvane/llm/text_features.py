"""Feature extraction for the toxicity models: hashed words and stems, plus a few style features."""

import re
import string
from typing import NamedTuple

import numpy as np

from tickvane.llm.hashing import read_uint64_prefixes, splitmix64_mix

_STEM_BYTES = 6
_SPACE = ord(" ")
_NON_WORD_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
)
# UTF-8 encodings of the Latin-1 symbols and the General Punctuation block.
_UNICODE_PUNCTUATION_PATTERN = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")
_STYLE_CLASSES = [
    chars.encode()
    for chars in (string.ascii_uppercase, string.digits, string.punctuation)
]

# One ratio per character class above, plus the text length and the distinct word ratio.
NUM_STYLE_FEATURES = len(_STYLE_CLASSES) + 2


class TextFeatures(NamedTuple):
    """Features for a batch of texts. ``rows``, ``terms`` and ``counts`` hold one entry per distinct (text, term) pair."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    style: np.ndarray
    # MinHash of each text's word 5-grams, which near-duplicates usually share.
    families: np.ndarray


def extract_text_features(texts: list[bytes]) -> TextFeatures:
    """Extract features from whole texts. A term is the 40-bit hash of a lowercased word or its stem."""
    text_ids, word_hashes, stem_hashes, has_stem = _hash_words(texts)
    terms = np.r_[word_hashes >> 24 | 1, stem_hashes[has_stem] >> 25 << 1].astype(
        np.int64
    )
    packed_keys, counts = np.unique(
        np.r_[text_ids, text_ids[has_stem]] << 40 | terms, return_counts=True
    )
    rows = packed_keys >> 40
    terms = packed_keys & (2**40 - 1)

    text_lengths = np.array([len(text) for text in texts])
    class_counts = [
        text_lengths - [len(text.translate(None, chars)) for text in texts]
        for chars in _STYLE_CLASSES
    ]
    word_counts = np.bincount(text_ids, minlength=len(texts))
    distinct_ratio = np.bincount(rows, terms & 1, len(texts)) / np.maximum(
        word_counts, 1
    )
    style = np.column_stack(
        [
            *np.sqrt(class_counts / np.maximum(text_lengths, 1)),
            np.log1p(word_counts) / 4,
            distinct_ratio,
        ]
    )

    ngram_hashes = word_hashes.copy()
    for offset in range(1, 5):
        same_text = text_ids[offset:] == text_ids[:-offset]
        ngram_hashes[offset:] += (
            word_hashes[:-offset] * np.uint64(2 * offset + 1) * same_text
        )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_ids, ngram_hashes.view(np.int64))
    return TextFeatures(rows, terms, counts, style, min_hashes)


def _hash_words(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each word in order, its text index, hash, stem hash and whether it is long enough to have a stem."""
    normalized = [
        _UNICODE_PUNCTUATION_PATTERN.sub(
            b" ", text.decode(errors="replace").lower().encode()
        )
        for text in texts
    ]
    data = b" ".join(normalized).translate(_NON_WORD_TO_SPACE)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False, append=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts
    cumulative_word_counts = np.searchsorted(
        starts, np.cumsum([len(text) + 1 for text in normalized])
    )
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(cumulative_word_counts, prepend=0)
    )

    word_hashes = splitmix64_mix(lengths.astype(np.uint64))
    for offsets, num_bytes in (
        (starts, lengths),
        (starts + 8, lengths - 8),
        (np.maximum(starts + 16, ends - 8), lengths - 16),
    ):
        word_hashes = splitmix64_mix(
            word_hashes ^ read_uint64_prefixes(data, offsets, num_bytes)
        )
    return (
        text_ids,
        word_hashes,
        splitmix64_mix(read_uint64_prefixes(data, starts, _STEM_BYTES)),
        lengths >= _STEM_BYTES,
    )
