"""Command-line interface for the corpus jobs. Each reads a directory of tables and writes one Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickvane.llm import plans
from tickvane.llm.plans import read_corpus_table
from tickvane.session import build_session


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using rules and a model trained on the labelled_urls table (url, blocked)."""
    return plans.url_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("pages", "labelled_urls")
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in documents using fixed patterns and formats from the credentials table (kind, secret)."""
    return plans.secret_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "credentials")
        )
    )


_JOBS = (
    plans.main_text,
    url_verdicts,
    plans.toxicity_scores,
    secret_spans,
    plans.near_duplicates,
    plans.benchmark_overlap,
    plans.token_counts,
    plans.source_mix,
    plans.shard_manifest,
    plans.similar_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="tickvane.llm", description="Prepares text corpora on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        summary = job.__doc__.splitlines()[0]
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=job.__doc__
        )
        job_parser.add_argument(
            "--tables",
            required=True,
            help="the folder of input tables, such as documents.parquet",
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.tables).write.parquet(args.output)
