"""Tests for the corpus queries on the generated tables."""

import html
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.test_neighbours import brute_force_knn, collect_matches
from tests.llm.test_simhash import reference_fingerprint
from tickvane.llm import plans, plans_sql
from tickvane.llm.toxicity import score_toxicity
from tickvane.sources.tables import table_path


def read_column_by_key(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    }


def test_toxicity_error_rates_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (
        plans.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    chain = plans.fit_moderation_chain(docs, labels.where("doc_id % 4 > 0"))
    scored_df = score_toxicity(
        docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), chain
    ).select("toxic", "p_toxic")
    confusion_matrix = Counter(
        (toxic, score >= 0.5) for toxic, score in scored_df.collect()
    )
    assert confusion_matrix[1, False] < 0.1 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.01 * confusion_matrix[0, False]


def test_main_text_extracts_article_content(spark, sample_dir):
    expected = {}
    for page_id, page in read_column_by_key(
        sample_dir, "pages", "page_id", "html"
    ).items():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected[page_id] = "\n\n".join(filter(None, texts))
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in plans.main_text(spark, sample_dir).collect()
    }
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}


def test_similar_vectors_meets_recall_target(spark, sample_dir):
    vectors = read_column_by_key(sample_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(
        np.array([vectors[vec_id] for vec_id in range(len(vectors))]),
        range(0, len(vectors), 50),
        5,
    )
    assert len(
        collect_matches(plans.similar_vectors(spark, sample_dir)).keys()
        & expected.keys()
    ) >= 0.95 * len(expected)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plans_sql.BENCHMARK_OVERLAP, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(plans.benchmark_overlap(spark, sample_dir), expected)


def test_shard_manifest_lists_size_checksum_and_position_per_document(
    spark, sample_dir
):
    texts = read_column_by_key(sample_dir, "documents", "doc_id", "text")
    rows = plans.shard_manifest(spark, sample_dir).collect()
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, 40) for position in range(len(texts))
    ]


def test_fingerprints_are_reported_in_hexadecimal(spark, sample_dir):
    texts = read_column_by_key(sample_dir, "documents", "doc_id", "text")
    actual = {
        row.doc_id: row.fingerprint
        for row in plans.near_duplicates(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: f"{reference_fingerprint(text):016x}" for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "plan", [plans.toxicity_scores, plans.token_counts, plans.benchmark_overlap]
)
def test_scans_return_one_row_per_document_in_single_pass_without_shuffle(
    spark, sample_dir, capsys, plan
):
    result = plan(spark, sample_dir)
    result.explain()
    physical_plan = capsys.readouterr().out
    assert (
        physical_plan.count("Exchange"),
        physical_plan.count("ArrowEvalPython"),
    ) == (0, 1)
    assert sorted(row.doc_id for row in result.collect()) == sorted(
        read_column_by_key(sample_dir, "documents", "doc_id", "text")
    )


def test_source_mix_preserves_total_word_count(spark, sample_dir):
    total_words = sum(
        len(text.split())
        for text in read_column_by_key(
            sample_dir, "documents", "doc_id", "text"
        ).values()
    )
    mixed_rows = plans.source_mix(spark, sample_dir).collect()
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        total_words, rel=0.05
    )
