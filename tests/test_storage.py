"""Check that table writes are atomic and that temporary data stays in the shared workspace."""

from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from tests.helpers import (
    column,
    day,
    create_df,
    count_rows_by_file,
    count_rows_written_since,
    stopped_before_publishing,
)
from tickvane.errors import ConcurrentWriteError, WorkspaceError
from tickvane.operators.selection import get_latest_per_key
from tickvane.session import CHECKPOINT_SETTING, new_workspace_path, workspace
from tickvane.sources import stored_tables
from tickvane.sources.formats import CSV, JSON
from tickvane.sources.store import SnapshotStore
from tickvane.sources.stored_tables import (
    BucketedTable,
    KeyedTable,
    Table,
    export_table,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), "id bigint")


def test_missing_table_reads_as_empty_and_can_be_cleared(table):
    table.clear()
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


def test_append_is_idempotent_per_token(spark, table):
    for start, token in [
        (0, "first"),
        (1, "second"),
        (2, "first"),
        (3, None),
        (3, None),
    ]:
        table.append(spark.range(start, start + 1), token)
    assert column(table.read(), "id", "id") == [0, 1, 3, 3]


def test_replace_is_atomic_and_readers_keep_their_snapshot(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    with stopped_before_publishing("table"):
        table.replace(spark.range(5))
    assert table.read().count() == 2
    table.replace(spark.range(5))
    assert (snapshot_df.count(), table.read().count()) == (2, 5)
    assert len(table.store.unused_folders()) == 2


def test_concurrent_write_fails_for_later_committer(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(
        ConcurrentWriteError
    ), store.releasing(), store.releasing() as first_committer:
        first_committer.write("rows", spark.range(1))
    assert list(store.current().parts) == ["rows"]


def test_small_appends_are_compacted_and_retain_idempotency_tokens(
    spark, table, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_LOOSE_PARTS", 3)
    for batch_id in [*range(7), 0, 5]:
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
        assert len(table.folders()) < 3
    assert column(table.read(), "id", "id") == list(range(7))


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark,
        f"{tmp_path}/keyed",
        "id bigint",
        ["id"],
        lambda df: get_latest_per_key(df, ["id"], "revision"),
    )
    table.merge(spark.range(20))
    return table


def test_merge_writes_deltas_until_they_outgrow_base(
    spark, keyed, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_LOOSE_PARTS", 3)
    initial_row_counts, [base_folder] = count_rows_by_file(tmp_path), keyed.folders()
    keyed.merge(spark.range(0, 1))
    keyed.merge(spark.range(19, 21))
    assert count_rows_written_since(initial_row_counts, tmp_path) == 3
    keyed.merge(spark.range(20, 21))
    assert (len(keyed.folders()), keyed.folders()[0]) == (2, base_folder)
    assert column(keyed.read(), "revision", "id") == [2, *[1] * 18, 3, 4]
    keyed.merge(spark.range(1, 10))
    keyed.merge(spark.range(1, 2))
    assert len(keyed.folders()) == 1
    assert column(keyed.read(), "revision", "id") == [2, 6, *[5] * 8, *[1] * 9, 3, 4]


def test_compaction_survives_interruption_and_deletes_only_own_files(
    spark, keyed, tmp_path
):
    other_run_dir = tmp_path / "keyed" / "data" / "1-from-another-run"
    other_run_dir.mkdir()
    keyed.merge(spark.range(15, 25))
    expected = keyed.read().toArrow()
    with stopped_before_publishing("keyed"):
        keyed.compact()
    assert_same_rows(keyed.read(), expected)
    assert keyed.compact() == [str(other_run_dir)]
    row_counts = count_rows_by_file(tmp_path)
    assert_same_rows(keyed.read(), expected)
    assert (sum(row_counts.values()), other_run_dir.exists()) == (25, True)
    keyed.compact()
    assert count_rows_by_file(tmp_path) == row_counts


def test_bucket_count_cannot_change(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id bigint", ["id"], 4)
    table.replace_buckets(table.buckets_of(spark.range(9)), spark.range(9))
    with pytest.raises(ValueError, match="not kept in 5 buckets"):
        BucketedTable(spark, str(tmp_path), "id bigint", ["id"], 5).read_buckets([])


@pytest.mark.parametrize("file_format", [CSV, JSON], ids=["csv", "json"])
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        "null",
        '"',
        '""',
        'a,"b"\\',
        "#",
        "one\ntwo",
        "one\r\ntwo\r",
        "\ufeffé",
    ]
    numbers = [
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        float("nan"),
        float("-inf"),
    ]
    rows = [(text, i, numbers[i % 6], day(i + 1 / 7)) for i, text in enumerate(texts)]
    source_df = create_df(
        spark, rows, "text string, at int, number double, ts timestamp_ntz"
    )
    export_table(source_df.limit(1), str(tmp_path), file_format)
    assert_same_rows(
        export_table(source_df, str(tmp_path), file_format).read(),
        source_df,
        tolerance=0,
    )


def test_workspace_path_is_under_checkpoint_dir(spark):
    assert new_workspace_path(spark, "trial").startswith(
        f"{spark.conf.get(CHECKPOINT_SETTING)}/trial-"
    )


def test_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WorkspaceError, match=CHECKPOINT_SETTING):
        workspace(SimpleNamespace(conf={}, sparkContext=spark_context))
