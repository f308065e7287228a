"""Count tokens under a unigram vocabulary without materializing the tokens.

Aho-Corasick finds the pieces that end at each character, and Viterbi tracks only the score and token count of the
best path to each position. The rules follow the unigram tokenizer (Kudo, "Subword regularization", 2018):

- When two paths have equal scores, the one with the longer last piece wins.
- A character that is not itself a piece can be matched as an unknown, scored at the minimum piece score minus 10.
- With byte fallback, an unknown counts as one token per UTF-8 byte; otherwise consecutive unknowns count as one token.

Scores are accumulated in double precision, where sums of a model file's single-precision scores are exact.
"""

import heapq
import os
import re
from collections.abc import Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from tickvane.llm.frames import map_texts

_UNKNOWN_PENALTY = 10.0
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 48


class PieceCounter(dict):
    """Count pieces in normalised text, where ``▁`` represents a space. The dict caches per-word counts."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        super().__init__()
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, True))
        self._pieces.make_automaton()
        self._letters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY, False)
        self._byte_fallback = byte_fallback
        self._reach = max(map(len, scores)) + 1
        # Words can be segmented independently unless a piece or a run of unknowns can cross a word boundary.
        self._by_word = "▁" in scores and not any(
            map(_CROSS_WORD_PATTERN.search, scores)
        )

    def count(self, text: str) -> int:
        """Return the number of pieces in the highest-scoring segmentation of ``text``."""
        return (
            sum(map(self.__getitem__, _WORD_PATTERN.findall(text)))
            if self._by_word
            else self._viterbi(text)
        )

    def __missing__(self, word: str) -> int:
        num_pieces = self._viterbi(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = num_pieces
        return num_pieces

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, then longest first, so a strict comparison breaks ties correctly.
        matches = self._pieces.iter(text)
        if not self._letters.issuperset(text):
            unknowns = (
                (pos, self._unknown)
                for pos, char in enumerate(text)
                if char not in self._letters
            )
            matches = heapq.merge(matches, unknowns, key=itemgetter(0))
        # Lookback is bounded by the longest piece, so a fixed-size ring buffer works for any text length.
        buffer_size = self._reach
        prev_end_pos = -1
        last_unknown_pos = None
        scores = [0.0] * buffer_size
        counts = [0] * buffer_size
        for end_pos, (length, score, is_known) in matches:
            slot = (end_pos + 1) % buffer_size
            score += scores[slot - length]
            if end_pos > prev_end_pos or score > scores[slot]:
                prev_end_pos, scores[slot] = end_pos, score
                if is_known:
                    counts[slot] = counts[slot - length] + 1
                elif self._byte_fallback:
                    counts[slot] = counts[slot - 1] + len(text[end_pos].encode())
                else:
                    counts[slot] = counts[slot - 1] + (last_unknown_pos != end_pos - 1)
                    last_unknown_pos = end_pos
        return counts[len(text) % buffer_size]


def get_piece_scores(model: sentencepiece.SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each piece, excluding control, unknown, byte and unused pieces.

    A BPE model stores only the rank of each piece. Zipf's law converts rank r of n to the probability
    1 / (r * H(n)), under which the best segmentation has about as many pieces as the BPE merges would produce.
    """
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in regular_ids
    }
    if _is_unigram(model):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return dict(
        zip(
            scores,
            np.log(weights / weights.sum()).astype(np.float32).tolist(),
            strict=True,
        )
    )


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


class _LazyTokenCounter:
    """Token counter that is serialized as model file bytes and builds its automaton on first use in the task."""

    def __init__(self, model_file: bytes) -> None:
        self._model_file = model_file
        self._model = None
        self._counter = None

    def __call__(self, texts: list[bytes]) -> list[int]:
        if self._model is None:
            self._model = model = sentencepiece.SentencePieceProcessor(
                model_proto=self._model_file
            )
            self._counter = PieceCounter(
                get_piece_scores(model), model.is_byte(model.piece_to_id("<0x00>"))
            )
        return [
            self._counter.count(self._model.normalize(text.decode(errors="replace")))
            for text in texts
        ]


def count_tokens(docs: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` (0 if null or empty). All input rows are preserved.

    ``model_path`` points to a SentencePiece model on the driver; its normaliser, pieces and scores are used.
    Special token strings are treated as plain text. Counts are exact for a unigram model and a close estimate for a
    BPE model; see ``get_piece_scores``.
    """
    return docs.withColumn(
        "n_tokens",
        map_texts(_LazyTokenCounter(Path(model_path).read_bytes()), "bigint", "text"),
    )
