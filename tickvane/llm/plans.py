"""Entry points that run each corpus operator on a directory of tables with the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvane.llm.decontamination import find_contamination
from tickvane.llm.frames import to_utf8_bytes
from tickvane.llm.html_extraction import extract_main_text
from tickvane.llm.mixing import mix_sources
from tickvane.llm.neighbours import find_nearest_neighbours
from tickvane.llm.secret_scan import PATTERNS, find_secrets, learn_formats
from tickvane.llm.sharding import assign_shards
from tickvane.llm.simhash import find_near_duplicate_groups
from tickvane.llm.token_counts import count_tokens
from tickvane.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ClassifierChain,
    fit_chain,
    score_toxicity,
)
from tickvane.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tickvane.sources.tables import table_path

NUM_SHARDS = 40
# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 16
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
TOKENIZER_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_moderation_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain on two targets from ``labels``: ``junk`` (quality 0), then ``toxic``."""
    return fit_chain(
        docs, labels.withColumn("junk", 1 - F.col("quality")), ["junk", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is flagged as toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_moderation_chain(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        (F.col("p_toxic") >= DEFAULT_THRESHOLD).alias("toxic"),
        "p_toxic",
        "p_junk",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and the number of boilerplate blocks removed."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    char_count = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", char_count, "repeated_blocks", "marked_blocks"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0), NUM_NEIGHBOURS
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    with_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), model_path
    )
    return with_counts.select("doc_id", "source", "lang", "n_tokens")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum that readers can use to verify it.

    Shards are balanced by row count, so adding a shard redistributes all rows and ``grown_shard`` is always null.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a training mix the same size as the corpus, rebalanced so that no source dominates."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def url_report(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL using ``URL_RULES`` and a model trained on ``labelled_urls``."""
    classified = classify_urls(pages, fit_url_model(labelled_urls), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "p_block")


def secret_report(docs: DataFrame, credentials: DataFrame) -> DataFrame:
    """Report each document's secret spans without exposing values. ``base_sha256`` hashes the fixed-pattern spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("secrets", lambda span: span.score.isNull())
    return find_secrets(docs, learn_formats(credentials)).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
