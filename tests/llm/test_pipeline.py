"""End-to-end tests of the pipeline on a corpus with injected test cases. The toxic words are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import create_df
from tests.llm.corpora import documents, prose, records, with_conflicting_columns
from tickvane.errors import MissingInputError

QUESTION = prose(25, 9999)
CLEAN_DOCS = [
    (n, prose(60 + n % 40, n), "web" if n % 5 else "books") for n in range(300)
]
TOXIC_DOCS = [
    (n, f"{prose(40, n)} blorgish snarfy {prose(20 + n % 40, 5000 + n)}", "web")
    for n in range(300, 360)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[5][1].upper(), "web"),
    (401, prose(2000, 401), "books"),
    (402, prose(2001, 401), "books"),
]
CONTAMINATED_DOCS = [
    (410, f"{prose(80, 410)} {QUESTION}", "books"),
    (411, QUESTION, "books"),
]
EDGE_CASE_DOCS = [
    (420, None, None),
    (421, "", None),
    (None, "no id", None),
    CLEAN_DOCS[10],
    (422, prose(100_000, 422), "web"),
]


def write_tables(spark, data_dir, docs) -> str:
    labels = [(doc_id, 1, int(doc_id >= 300)) for doc_id in range(0, 360, 2)]
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> list:
    """Run the pipeline and return the input rows of each stage, followed by the final output rows."""
    docs = with_conflicting_columns(
        documents(
            spark,
            CLEAN_DOCS
            + TOXIC_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS
            + EDGE_CASE_DOCS,
        ),
        "epoch",
        "p_toxic",
        "spans",
    )
    stage_inputs = []

    def spy_on(stage):
        return lambda session, df, data_dir: stage_inputs.append(df) or stage(
            session, df, data_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        result = corpus_pipeline.run(
            spark, write_tables(spark, tmp_path_factory.mktemp("corpus"), docs)
        )
    assert [df.dtypes for df in stage_inputs] == [docs.dtypes] * 5
    return [records(df) for df in (*stage_inputs, result)]


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_filter_removes_only_expected_documents(tables):
    removed = [
        sorted((count_doc_ids(before) - count_doc_ids(after)).elements())
        for before, after in zip(tables[:3], tables[1:4])
    ]
    assert removed == [list(range(300, 360)), [10, 400, 402, 421], [411]]
    assert [row["doc_id"] for row in tables[3] if row not in tables[2]] == [410]
    assert not any(QUESTION in (row["text"] or "") for row in tables[3])


def test_mixing_upsamples_small_sources_and_downsamples_large_source(tables):
    before, after = (Counter(row["source"] for row in table) for table in tables[3:5])
    assert after["web"] < before["web"]
    assert after["books"] > before["books"]
    assert before[None] < after[None] <= 4 * before[None]


def test_sharding_assigns_shard_and_slot_to_every_row(tables):
    assert count_doc_ids(tables[5]) == count_doc_ids(tables[4])
    assert sorted((row["slot"], row["shard"]) for row in tables[5]) == [
        divmod(n, 40) for n in range(len(tables[4]))
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    )
    assert (result.columns[-2:], result.count()) == (["shard", "slot"], 0)


def test_cli_writes_stage_outputs_and_prints_row_counts(spark, tmp_path, capsys):
    data_dir = write_tables(
        spark,
        tmp_path,
        documents(spark, CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
    )
    corpus_pipeline.main([f"--tables={data_dir}", f"--output={tmp_path}/out"])
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines[:3] == [
        "toxicity: 305 rows",
        "near_dedup: 303 rows",
        "decontamination: 302 rows",
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/out/sharding")
        .select("shard")
        .distinct()
        .count()
        == 40
    )


def test_interrupted_run_resumes_from_incomplete_stage_with_same_result(
    spark, tmp_path
):
    data_dir = write_tables(
        spark,
        tmp_path,
        documents(spark, CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:3])
        cleaned_df = corpus_pipeline.run_pipeline(
            spark, data_dir, f"{tmp_path}/stopped"
        )
    (tmp_path / "stopped" / "mixing").mkdir()
    corpus_pipeline.main(
        [
            f"--tables={data_dir}",
            f"--output={tmp_path}/rest",
            f"--resume={tmp_path}/stopped",
        ]
    )
    expected = corpus_pipeline.deal_into_shards(
        spark, corpus_pipeline.balance_sources(spark, cleaned_df, data_dir), data_dir
    )
    assert sorted(path.name for path in (tmp_path / "rest").iterdir()) == [
        "mixing",
        "sharding",
    ]
    assert records(
        spark.read.parquet(f"{tmp_path}/rest/sharding").orderBy("shard", "slot")
    ) == records(expected)
    with pytest.raises(MissingInputError):
        corpus_pipeline.resume_pipeline(
            spark, data_dir, f"{tmp_path}/unused", f"{tmp_path}/mistyped"
        )
