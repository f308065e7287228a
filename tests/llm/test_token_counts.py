"""Test token counts against a reference unigram tokenizer with the same vocabulary."""

import os
import random
import tracemalloc
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.llm.corpora import documents, prose, records, with_conflicting_columns
from tickvane.llm.plans import TOKENIZER_FILE, read_corpus_table
from tickvane.llm.token_counts import PieceCounter, count_tokens, get_piece_scores


def make_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("ab▁éx", min_size=1, max_size=25),
)
def test_count_matches_reference_with_tied_scores_and_unknown_characters(scores, text):
    for byte_fallback in (False, True):
        assert PieceCounter(scores, byte_fallback).count(text) == len(
            make_tokenizer(scores, byte_fallback).tokenize(text)
        )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -5.0}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_long_text_without_whitespace_stays_within_memory_limit():
    counter = PieceCounter({"a": -1.0, "ab": -1.5, "b": -1.0}, byte_fallback=False)
    text = "abab??" * 20_000
    tracemalloc.start()
    num_pieces, (_, peak_bytes) = counter.count(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_pieces == 3 * 20_000
    # The matcher keeps a copy of the text, at four bytes per character.
    assert peak_bytes < 5 * len(text)


def test_public_vocabulary_counts_match_reference_on_edge_cases(spark, model_path):
    rng = random.Random(0)
    unicode_texts = [
        "".join(rng.choices("the réunion  \n\t1,🙂𓀀中文▁ß", k=200)) for _ in range(40)
    ]
    texts = [
        *unicode_texts,
        None,
        "",
        "   ",
        "same",
        "same",
        prose(200_000, 1),
        "x" * 50_000,
    ]
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    unigram = make_tokenizer(get_piece_scores(model), byte_fallback=True)
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    counts = [row["n_tokens"] for row in records(count_tokens(docs, model_path))]
    assert counts == [
        len(unigram.tokenize(model.normalize(text))) if text else 0 for text in texts
    ]
    assert count_tokens(documents(spark, []), model_path).collect() == []


def test_bpe_model_counts_approximate_sentencepiece(spark, model_path, sample_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    english_and_code = documents(spark, [(1, Path(random.__file__).read_text())])
    for docs in (read_corpus_table(spark, sample_dir, "documents"), english_and_code):
        rows = count_tokens(docs, model_path).collect()
        expected_total = sum(len(model.encode(row.text or "")) for row in rows)
        assert sum(row.n_tokens for row in rows) == pytest.approx(
            expected_total, rel=0.03
        )


def test_unigram_model_counts_match_sentencepiece(spark, model_path, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(Path(model_path).read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    # Use few distinct scores so that ties are common.
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -len(piece.piece) - piece_id % 3
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [
        prose(300, seed).replace(" ", "", 200) + " together 𓀀𓀀  é"
        for seed in range(100)
    ]
    encoded = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    ).encode(texts)
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))), tmp_path / "unigram.model"
    )
    assert [row.n_tokens for row in counts_df.collect()] == list(map(len, encoded))
