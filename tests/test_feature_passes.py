"""Test column pruning for jobs that scan the features repeatedly. All quotes are synthetic."""

from tests.helpers import make_feature_set, random_walk


def test_materialized_feature_scan_reads_only_selected_columns(spark, capsys):
    make_feature_set(spark, A=random_walk(60)).materialized().history.rows.select(
        "rsi_14"
    ).explain("formatted")
    assert "ReadSchema: struct<rsi_14:double>" in capsys.readouterr().out
