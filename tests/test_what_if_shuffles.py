"""Check that what-if edits to a large series scan and shuffle its quotes only once. All quotes are synthetic."""

from tests.helpers import day, create_df, make_quotes, random_walk
from tickvane.operators import what_if


def test_all_passes_over_split_series_reuse_one_shuffle(spark, capsys, as_if_large):
    requests_df = create_df(
        spark, [("A", day(70))], "series_id string, ts timestamp_ntz"
    )
    relevant_df = what_if._get_relevant_rows(
        make_quotes(spark, A=random_walk(150)), requests_df
    ).long
    assert [row.ts for row in relevant_df.collect() if row.precedes_request] == [
        day(69)
    ]
    relevant_df.explain()
    plan_lines = capsys.readouterr().out.partition("== Initial Plan ==")[0].splitlines()
    shuffle_ids = {
        line.partition("plan_id=")[2]
        for line in plan_lines
        if "- Exchange shufflepartitionidpassthrough" in line
    }
    assert len(shuffle_ids) == 1
