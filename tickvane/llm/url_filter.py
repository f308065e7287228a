"""Allow or block URLs using rules, falling back to logistic regression on hashed character n-grams."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.frames import bounded_sample, map_texts, to_utf8_bytes
from tickvane.llm.hashing import read_uint64_prefixes, splitmix64_mix
from tickvane.llm.linear import LogisticModel, SparseRows, fit_logistic

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModelSettings:
    """Training settings: collect at most ``training_rows`` distinct labelled URLs and hash their n-grams into ``buckets``."""

    training_rows: int = 20_000
    buckets: int = 2**18
    penalty: float = 0.01


def extract_host(url: Column | str) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``, lower-casing A-Z. Empty if there is no ``://``."""
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.coalesce(host, F.lit(""))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def fit_url_model(
    labelled_df: DataFrame, settings: UrlModelSettings = UrlModelSettings()
) -> LogisticModel:
    """Fit the URL model on a DataFrame with ``url`` and ``blocked`` (0/1 or boolean) columns.

    Rows with a null in either column are ignored. URLs are deduplicated by host and path, and labelled blocked if any
    duplicate is. With no blocked examples (for example, when the input is empty), the model blocks nothing.
    """
    deduped_df = (
        labelled_df.dropna(subset=["url", "blocked"])
        .groupBy(
            to_utf8_bytes(extract_host("url")).alias("host"),
            to_utf8_bytes(extract_path("url")).alias("path"),
        )
        .agg(F.max((F.col("blocked").cast("int") > 0).cast("double")).alias("label"))
    )
    sample = bounded_sample(
        deduped_df, ["host", "path"], settings.training_rows
    ).toArrow()
    features = _hash_ngram_features(
        sample["host"].to_pylist(), sample["path"].to_pylist(), settings.buckets
    )
    return fit_logistic(features, sample["label"].to_numpy(), settings.penalty)


def classify_urls(
    df: DataFrame,
    model: LogisticModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the model's ``p_block``, the matching ``rule`` and the ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, ``rule`` is null and
    the URL is blocked when ``p_block`` is at least ``threshold``. A null or malformed URL gets an empty host and path
    and is classified by the model. All input rows are preserved.
    """

    def score_batch(paths: list[bytes], hosts: list[bytes]) -> np.ndarray:
        return model.probabilities(
            _hash_ngram_features(hosts, paths, len(model.weights))
        )

    host, path = F.col("host"), F.col("path")
    rule_names, rule_verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_names.append(F.when(is_match, rule.host + rule.path))
        rule_verdicts.append(F.when(is_match, rule.verdict))
    model_verdict = F.when(F.col("p_block") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        df.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn(
            "p_block", map_texts(score_batch, "double", path, to_utf8_bytes(host))
        )
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def _hash_ngram_features(
    hosts: list[bytes], paths: list[bytes], num_buckets: int
) -> SparseRows:
    """Hash host and path byte n-grams separately, scaling each field to about unit norm so padding adds no weight."""
    entries = []
    for field_idx, values in enumerate((hosts, paths)):
        data = b"".join(b"^" + value + b"$" for value in values)
        lengths = np.array([len(value) + 2 for value in values], np.int64)
        row_indices = np.repeat(np.arange(len(values)), lengths)
        remaining_bytes = np.cumsum(lengths)[row_indices] - np.arange(len(data))
        for ngram_size in _NGRAM_SIZES:
            starts = np.flatnonzero(remaining_bytes >= ngram_size)
            hashes = (
                splitmix64_mix(
                    read_uint64_prefixes(data, starts, ngram_size) << 1 | field_idx
                )
                % num_buckets
            )
            weights = (len(_NGRAM_SIZES) * lengths[row_indices[starts]]) ** -0.5
            entries.append((row_indices[starts], hashes.astype(np.int64), weights))
    return SparseRows(
        *map(np.concatenate, zip(*entries, strict=True)), len(hosts), num_buckets
    )
