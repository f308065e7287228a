"""Turns raw documents into shuffled training shards.

The stages filter toxic documents, remove near-duplicates, redact benchmark passages, rebalance sources, and assign
every remaining row a shard and a slot. Each stage is written as Parquet and read back by the next, so losing an
executor only recomputes tasks of the current stage, and an interrupted application only has to rerun that stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickvane.errors import MissingInputError
from tickvane.llm.decontamination import decontaminate
from tickvane.llm.mixing import resample_documents
from tickvane.llm.plans import NUM_SHARDS, fit_moderation_chain, read_corpus_table
from tickvane.llm.sharding import assign_shards, sort_by_shard
from tickvane.llm.simhash import drop_near_duplicates
from tickvane.llm.toxicity import drop_toxic
from tickvane.session import build_session, new_workspace_path
from tickvane.sources.files import Location


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a moderation chain on the labelled ``docs`` and drop those it flags as toxic. Keep null and empty texts."""
    return drop_toxic(
        docs,
        fit_moderation_chain(docs, read_corpus_table(spark, sf_dir, "labels")),
        ["toxic"],
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group.

    Exact duplicate rows form a group, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact benchmark passages and drop mostly contaminated documents. Keep null and empty texts."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources and upsample small ones.

    Rows with a null source are treated as one source. Sources that contain no words are dropped.
    """
    return resample_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (shard, slot) pair to every row, including duplicates, and sort by it."""
    return sort_by_shard(assign_shards(docs, NUM_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", balance_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Call ``run_pipeline`` with an output directory in the session's shared workspace and return the final table."""
    return run_pipeline(spark, sf_dir, new_workspace_path(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, write each result under its stage name, and return the last.

    Extra columns pass through all stages, and empty input produces empty output. Existing data in ``output_dir`` is
    never overwritten.
    """
    return _run_stages(
        spark, read_corpus_table(spark, sf_dir, "documents"), STAGES, sf_dir, output_dir
    )


def resume_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str, resume_dir: str
) -> DataFrame:
    """Resume after the last completed stage in ``resume_dir`` and write the remaining stages to ``output_dir``.

    Partially written tables are ignored and left in place. Raises ``MissingInputError`` if no stage was completed.
    """
    for num_completed, (name, _) in reversed(list(enumerate(STAGES, 1))):
        table = Location(spark, resume_dir) / name
        if (table / "_SUCCESS").exists():
            return _run_stages(
                spark,
                spark.read.parquet(table.path),
                STAGES[num_completed:],
                sf_dir,
                output_dir,
            )
    raise MissingInputError(f"There is no finished stage in {resume_dir}.")


def _run_stages(
    spark: SparkSession,
    docs: DataFrame,
    stages: Sequence[tuple],
    sf_dir: str,
    output_dir: str,
) -> DataFrame:
    for name, stage in stages:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the table of each stage"
    )
    parser.add_argument(
        "--resume",
        metavar="FOLDER",
        help="the output of a stopped run, whose finished stages count",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if args.resume:
        resume_pipeline(spark, args.tables, args.output, args.resume)
    else:
        run_pipeline(spark, args.tables, args.output)
    for name, _ in STAGES:
        if (table := Location(spark, args.output) / name).exists():
            print(f"{name}: {spark.read.parquet(table.path).count()} rows")


if __name__ == "__main__":
    main()
