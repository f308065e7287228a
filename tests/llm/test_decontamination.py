"""Tests for benchmark decontamination, including a brute-force check of the suffix automaton."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import create_df
from tests.llm.corpora import (
    documents,
    prose,
    records,
    with_conflicting_columns,
    random_words,
)
from tickvane.llm.decontamination import (
    REDACTION_MARKER,
    DecontaminationSettings,
    decontaminate,
    find_contamination,
)
from tickvane.llm.suffix_automaton import SuffixAutomaton
from tickvane.llm.window_filter import WindowFilter
from tickvane.operators.joins import BROADCAST_BYTES, BROADCAST_SETTING
from tickvane.session import overridden, workspace

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = random_words(30, 1)


def to_char_tokens(text: str) -> list[bytes]:
    return [char.encode() for char in text]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_suffix_automaton_matches_brute_force(items, text, window):
    result = SuffixAutomaton(
        [(str(n), to_char_tokens(item)) for n, item in enumerate(items)], window
    ).scan(to_char_tokens(text))
    spans = [(start, end) for end in range(len(text) + 1) for start in range(end)]
    matches = [
        (str(n), item, *span)
        for n, item in enumerate(items)
        for span in spans
        if text[slice(*span)] in item
    ]
    windows = [
        (item_id, start, end)
        for item_id, item, start, end in matches
        if end - start == min(window, len(item))
    ]
    assert result.longest == max((end - start for *_, start, end in matches), default=0)
    assert set(result.spans) == {(start, end) for _, start, end in windows}
    assert result.item_ids == {item_id for item_id, *_ in windows}


def test_find_contamination_handles_edge_cases_with_and_without_benchmark_partitioning(
    spark,
):
    question = " ".join(QUESTION)
    items = [
        (10, question),
        (10, question),
        (9, question),
        (2, "Émile, 42"),
        (None, "nameless"),
        (3, None),
        (4, "?"),
    ]
    cases = [
        (None, 0, 0, []),
        ("", 0, 0, []),
        (" ".join(QUESTION[:9]), 9, 0, []),
        ("so: " + "_\n".join(QUESTION[5:17]).upper(), 13, 12, ["10", "9"]),
        *[("émile 42 Émile-42 nameless", 5, 3, ["2"])] * 2,
        (f"{prose(300_000, 2)} {question} Émile 42", 300_032, 32, ["10", "2", "9"]),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, case[0]) for case in cases]), "n_hit"
    )
    for part_bytes in (1_000_000, 100):
        options = DecontaminationSettings(part_bytes=part_bytes)
        actual = records(
            find_contamination(
                docs,
                with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA)),
                options,
            )
        )
        assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in actual] == [
            case[1:] for case in cases
        ]


def test_redacts_spans_drops_mostly_contaminated_docs_and_keeps_clean_docs(spark):
    benchmark = create_df(
        spark, [(1, " ".join(QUESTION)), (2, prose(12, 3))], BENCHMARK_SCHEMA
    )
    leaked = prose(12, 3)
    prefix = f"Ação {prose(20, 4)} {' '.join(QUESTION[:6])} ("
    suffix = f") {' '.join(QUESTION[6:12])}."
    texts = [prefix + leaked + suffix, f"only {leaked}", "clean  text\n", None, ""]
    docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    cleaned = decontaminate(docs, benchmark)
    redacted, *unchanged = records(cleaned)
    assert cleaned.dtypes == docs.dtypes
    assert (redacted["text"], redacted["n_chars"]) == (
        prefix + REDACTION_MARKER + suffix,
        len(prefix + REDACTION_MARKER + suffix),
    )
    assert unchanged == records(docs)[2:]
    assert find_contamination(cleaned, benchmark).where("n_hit > 0").isEmpty()


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["few findings", "many findings"]
)
def test_partitioned_benchmark_redacts_same_spans_without_persisting_text(
    spark, broadcast_bytes
):
    items = [(item_id, prose(15, 100 + item_id)) for item_id in range(8)]
    texts = [
        f"{prose(20_000, n)} {items[n % 8][1]} {prose(9, n)} {items[n % 3][1]}"
        for n in range(12)
    ]
    rows = [
        *enumerate(texts),
        *[(0, texts[0])] * 6,
        (20, items[0][1]),
        (21, prose(50, 21)),
        (22, None),
        (23, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "digest", "earlier")
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    paths_before = set(Path(workspace(spark)).rglob("*"))
    with overridden(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
        partitioned = decontaminate(
            docs, benchmark, DecontaminationSettings(part_bytes=200)
        )
    bytes_written = sum(
        path.stat().st_size
        for path in set(Path(workspace(spark)).rglob("*")) - paths_before
        if path.is_file()
    )
    assert 0 < bytes_written < len(texts[0])
    assert sorted(records(partitioned), key=str) == sorted(
        records(decontaminate(docs, benchmark)), key=str
    )


@pytest.mark.parametrize(
    "filter_bytes", [8, 1_000_000], ids=["overfull filter", "roomy filter"]
)
def test_partitioning_preserves_matches_for_overlapping_items_of_varying_length(
    spark, filter_bytes
):
    rng = random.Random(0)
    items = [
        (item_id, " ".join(rng.choices("abc", k=2 + item_id % 9)))
        for item_id in range(18)
    ]
    texts = [" ".join(rng.choices("abcd", [5, 5, 5, 1], k=i % 40)) for i in range(300)]
    docs = documents(spark, list(enumerate(texts)))
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    unpartitioned, partitioned = (
        sorted(
            records(
                find_contamination(
                    docs, benchmark, DecontaminationSettings(window=5, **overrides)
                )
            ),
            key=str,
        )
        for overrides in ({}, {"part_bytes": 80, "filter_bytes": filter_bytes})
    )
    assert partitioned == unpartitioned
    assert {0, 2, 5, 6} <= {row["longest_match"] for row in unpartitioned}


def test_corpus_is_scanned_twice_regardless_of_benchmark_partition_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_reads(texts: pa.Array) -> pa.Array:
        rows_read.add(len(texts))
        return texts

    items = [(item_id, prose(15, item_id)) for item_id in range(12)]
    docs = documents(spark, items).withColumn(
        "text", count_reads.asNondeterministic()("text")
    )
    result = find_contamination(
        docs,
        create_df(spark, items, BENCHMARK_SCHEMA),
        DecontaminationSettings(part_bytes=150),
    )
    assert [row.n_hit for row in result.collect()] == [15] * len(items)
    assert rows_read.value == 2 * len(items)


def test_window_filter_has_no_false_negatives_and_few_false_positives(spark):
    items = [(item_id, prose(50, item_id)) for item_id in range(200)]
    window_filter = WindowFilter.of(
        create_df(spark, items, BENCHMARK_SCHEMA),
        bytes.split,
        window=10,
        cells=41 * len(items),
    )
    assert all(
        len(list(window_filter.suspects(text.encode().split()))) == 41
        for _, text in items
    )
    assert len(list(window_filter.suspects(prose(100_000, 1000).encode().split()))) < 20


def test_handles_empty_tables(spark):
    partitioned_settings = DecontaminationSettings(part_bytes=4)
    assert (
        decontaminate(
            documents(spark, []),
            create_df(spark, [(1, "text")], BENCHMARK_SCHEMA),
            partitioned_settings,
        ).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, [(1, "text")]), create_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        decontaminate(
            documents(spark, []), create_df(spark, [(1, "text")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
