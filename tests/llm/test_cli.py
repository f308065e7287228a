"""Tests for the corpus operator CLI. All URLs and credentials are synthetic."""

import random
import string

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import column, create_df
from tests.llm.corpora import documents
from tickvane.llm.cli import main


def run(spark, job: str, data_dir):
    main([job, f"--tables={data_dir}", f"--output={data_dir}/out"])
    return spark.read.parquet(f"{data_dir}/out")


def test_url_verdicts_uses_input_labels_and_does_not_overwrite_output(spark, tmp_path):
    labels = [
        (f"https://{topic}{n}.net/{n}", topic == "casino")
        for topic in ("casino", "recipes")
        for n in range(40)
    ]
    pages = list(
        enumerate(
            ["https://casino77.net/", "https://recipes77.net/", "https://casino77.org/"]
        )
    )
    create_df(spark, labels, "url string, blocked boolean").write.parquet(
        f"{tmp_path}/labelled_urls.parquet"
    )
    create_df(spark, pages, "page_id bigint, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert column(run(spark, "url-verdicts", tmp_path), "verdict", "page_id") == [
        "block",
        "allow",
        "allow",
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run(spark, "url-verdicts", tmp_path)


def test_secret_spans_learns_formats_from_input_credentials(spark, tmp_path):
    alphabet = string.ascii_letters + string.digits
    unseen_key, *known_keys = (
        "acme_" + "".join(random.Random(seed).choices(alphabet, k=30))
        for seed in range(200)
    )
    credentials = create_df(
        spark, [("acme", key) for key in known_keys], "kind string, secret string"
    )
    credentials.write.parquet(f"{tmp_path}/credentials.parquet")
    documents(spark, [(1, f"use {unseen_key} here"), (2, "plain words")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert column(run(spark, "secret-spans", tmp_path), "spans", "doc_id") == [
        "acme:4:39",
        "",
    ]
