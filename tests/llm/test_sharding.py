"""Tests for the Feistel permutation and shard assignment."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, prose, records, with_conflicting_columns
from tickvane.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tickvane.session import overridden


@settings(deadline=None, database=None)
@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective_and_invertible(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices) == list(permutation.backward(positions))


def test_permutation_is_uniform_and_uncorrelated_on_large_domain():
    size, indices = 10**15 + 7, np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(size, seed).forward(indices) for seed in (1, 2)
    )
    assert list(FeistelPermutation(size, 1).backward(positions_a)) == list(indices)
    assert (
        np.abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max()
        < 0.03
    )
    assert np.histogram(positions_a, 10, (0, size))[0].min() > 1800
    with pytest.raises(ValueError, match="can be permuted"):
        FeistelPermutation(5).forward([5])


def test_shard_and_slot_are_determined_by_doc_id_rank(spark):
    ids = [-(2**63), *(n**3 for n in range(-50, 450)), 2**63 - 1]
    sharded_df = assign_shards(
        documents(spark, [(doc_id, "") for doc_id in ids]).repartition(5), 7, seed=3
    )
    expected = [
        divmod(position, 7)
        for position in FeistelPermutation(len(ids), 3).forward(np.arange(len(ids)))
    ]
    assert {row.doc_id: (row.slot, row.shard) for row in sharded_df.collect()} == dict(
        zip(ids, expected, strict=True)
    )


def test_edge_case_rows_get_unique_positions_regardless_of_input_order(spark):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (1, ""),
        (2, prose(300_000, 1)),
        *((5, str(n)) for n in range(40)),
    ]
    input_dfs = [
        with_conflicting_columns(documents(spark, data).repartition(n), "slot")
        for data, n in ((rows, 1), (rows[::-1], 4))
    ]
    result, reordered_result = (
        sorted(records(assign_shards(df, 4)), key=lambda row: row["row_number"])
        for df in input_dfs
    )
    assert result == reordered_result
    assert sorted((row["slot"], row["shard"]) for row in result) == [
        divmod(position, 4) for position in range(45)
    ]
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_skewed_doc_id_is_spread_across_partitions(spark):
    docs = spark.range(8000).selectExpr(
        "if(id % 2 = 0, 77, id) AS doc_id", "string(id) AS text"
    )
    rows = assign_shards(docs, 3).select("row_number", F.spark_partition_id()).collect()
    assert sorted(row_number for row_number, _ in rows) == list(range(8000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1500


def test_skewed_duplicate_rows_are_spread_across_partitions_with_stable_row_numbers(
    spark,
):
    columns = [
        "if(id % 4 < 3, 77, id) AS doc_id",
        "if(id % 4 < 2, 'the same', string(id)) AS text",
    ]
    docs = with_conflicting_columns(
        spark.range(8000).selectExpr(*columns), "tie", "lane"
    )
    rows = records(assign_shards(docs, 3).withColumn("worker", F.spark_partition_id()))
    assert max(Counter(row["worker"] for row in rows).values()) < 1500
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = (
            assign_shards(docs, 3).select("row_number", "doc_id", "text").collect()
        )
    assert sorted(
        (row["row_number"], row["doc_id"], row["text"]) for row in rows
    ) == sorted(single_partition_rows)


def test_shard_files_contain_consecutive_slots_and_all_documents(spark, tmp_path):
    rows = [(doc_id, prose(5, doc_id)) for doc_id in range(203)]
    write_shards(
        assign_shards(documents(spark, rows), 2),
        str(tmp_path / "shards"),
        slots_per_file=30,
    )
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(files) == 8
    assert all(set(np.diff(file["slot"])) == {1} for file in files)
    assert (
        sorted(
            row
            for file in files
            for row in zip(file["doc_id"], file["text"], strict=True)
        )
        == rows
    )


def test_row_numbering_counts_from_doc_id_only_and_shuffles_once(
    spark, sample_dir, monkeypatch, capsys
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    original_to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs), "toArrow", lambda df: df.explain() or original_to_arrow(df)
    )
    assign_shards(docs, 4).explain()
    _, count_plan, numbering_plan = capsys.readouterr().out.split("== Physical Plan ==")
    assert "ReadSchema: struct<doc_id:bigint>" in count_plan
    assert (
        numbering_plan.count("- Exchange ") == numbering_plan.count("aggregate(") == 1
    )
