"""Test the selection of stored rows that a what-if edit can affect. All quotes are synthetic."""

from tests.helpers import day, create_df, make_quotes
from tickvane.operators import what_if


def make_requests(spark, **offsets_by_series):
    rows = [
        (series_id, day(offset))
        for series_id, offsets in offsets_by_series.items()
        for offset in offsets
    ]
    return create_df(spark, rows, "series_id string, ts timestamp_ntz")


def test_lag_and_lead_values_are_computed_only_for_relevant_rows(spark, capsys):
    quotes_df = make_quotes(spark, A=range(1, 91), B=[3])
    requests_df = make_requests(spark, A=[-1, 5, 40, 40, 40.5, 200], B=[0])
    relevant_df = what_if._get_relevant_rows(quotes_df, requests_df).rows
    relevant_df.explain()
    plan_text = capsys.readouterr().out
    assert (
        "Window" in plan_text
        and "close_1" not in plan_text
        and "later_1" not in plan_text
    )

    rows = relevant_df.where("series_id = 'A'").orderBy("row_no").collect()
    assert [row.row_no for row in rows] == [1, 5, 40, 41, *range(84, 91)]
    for row in rows:
        assert row.closes == [
            close if close >= 1 else None
            for close in range(row.row_no, row.row_no - 21, -1)
        ]
        lead_closes = range(row.row_no + 1, row.row_no + 7)
        assert row.later == [
            (day(close - 1), close) if close <= 90 else None for close in lead_closes
        ]
        assert row.is_anchor == (row.row_no >= 84)


def test_requests_for_unknown_series_select_no_rows(spark):
    assert not what_if._get_relevant_rows(
        make_quotes(spark, A=[1]), make_requests(spark, unknown=[2])
    ).rows.collect()
