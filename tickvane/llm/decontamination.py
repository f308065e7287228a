"""Detects and removes benchmark passages in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, so matching ignores case,
punctuation and spacing. A match qualifies if it is at least ``window`` words long or covers a whole item. Matching
needs no shuffle: a suffix automaton of the items is shipped to the tasks, which scan every document with it.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvane.llm.frames import map_texts, pack_rows, unpack_rows, to_utf8_bytes
from tickvane.llm.suffix_automaton import SuffixAutomaton
from tickvane.llm.window_filter import CELL_BYTES, WindowFilter
from tickvane.operators.joins import skew_safe_join
from tickvane.session import new_workspace_path, materialize

# Replaces a redacted span. It counts as a word, so the words on either side cannot combine into a new match.
REDACTION_MARKER = " … "

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    code if _WORD_PATTERN.match(bytes([code])) else ord(" ") for code in range(256)
).lower()
_SCAN_FIELD_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: int, end: int>>",
}
_SCAN_RESULT_TYPE = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _SCAN_FIELD_TYPES.items())}, rest: binary>"
_EXCERPTS_TYPE = "array<struct<first: int, excerpt: binary>>"
_MEMORY_PER_JSON_BYTE = 4


@dataclass(frozen=True)
class DecontaminationSettings:
    """``window`` is the match length threshold in words; ``max_coverage`` caps a document's fraction of matched words.

    One automaton holds about ``part_bytes`` of items and uses on the order of a hundred times that in memory per task.
    A larger benchmark is matched partition by partition, with the same result and only one extra corpus scan. That
    scan stores the candidate excerpts flagged by a window filter of at most ``filter_bytes``, and the additional
    partitions are matched against those excerpts only.
    """

    window: int = 10
    max_coverage: float = 0.5
    part_bytes: int = 2 * 1024 * 1024
    filter_bytes: int = 64 * 1024 * 1024


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add columns describing the overlap of each full ``text`` with ``benchmark_df`` (``item_id``, ``text``).

    ``n_words`` is the word count, ``spans`` the disjoint ranges of matched words (zero-based, end-exclusive), ``n_hit``
    their total length, ``item_ids`` the distinct matched items, sorted as strings, and ``longest_match`` the length of
    the longest qualifying match, or 0. Null texts are treated as empty in both inputs. An item with a null id is
    matched but not listed. Duplicate documents are preserved, and an empty benchmark matches nothing.
    """
    scanned_df = _scan_documents(docs_df, benchmark_df, settings, cut=False)
    return unpack_rows(
        scanned_df, **{name: F.col("found")[name] for name in _SCAN_FIELD_TYPES}
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Replace each ``find_contamination`` span with ``REDACTION_MARKER`` and drop documents above ``max_coverage``.

    Rows without a match are unchanged. If an ``n_chars`` column exists, it is recomputed for redacted texts.
    """
    scan_result = F.col("found")
    scanned_df = _scan_documents(docs_df, benchmark_df, settings, cut=True)
    retained_df = scanned_df.where(
        scan_result["n_hit"] <= settings.max_coverage * scan_result["n_words"]
    )
    redacted_text = scan_result["rest"].cast("string")
    updates = {"text": F.coalesce(redacted_text, "row.text")}
    if "n_chars" in docs_df.columns:
        updates["n_chars"] = F.coalesce(
            F.length(redacted_text).cast(docs_df.schema["n_chars"].dataType),
            "row.n_chars",
        )
    return unpack_rows(retained_df, **updates)


def _scan_documents(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings,
    *,
    cut: bool,
) -> DataFrame:
    """Return packed documents with a ``found`` struct. If ``cut``, ``found.rest`` is a matched text after redaction."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    [(total_bytes,)] = items_df.agg(F.sum(F.length("text") + 1)).collect()
    num_partitions = (total_bytes or 0) // settings.part_bytes + 1
    item_partition = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))

    def scan_partition(
        partition_id: int, text: str, earlier: Column, cut: bool = False
    ) -> Column:
        partition_items = items_df.where(item_partition == partition_id).collect()
        automaton = SuffixAutomaton(
            [(item_id, _tokenize(bytes(text))) for item_id, text in partition_items],
            settings.window,
        )
        return map_texts(
            partial(_scan_texts, automaton, cut), _SCAN_RESULT_TYPE, text, earlier
        )

    null_result = F.lit(None).cast(_SCAN_RESULT_TYPE)
    if num_partitions == 1:
        return pack_rows(docs_df).withColumn(
            "found", scan_partition(0, "row.text", null_result, cut)
        )

    items_df, packed_df = materialize(items_df), pack_rows(
        docs_df, digest=F.unhex(F.sha2(to_utf8_bytes("text"), 256))
    )
    num_cells = min(total_bytes, settings.filter_bytes // CELL_BYTES)
    excerpts_df = _extract_candidate_excerpts(
        packed_df,
        WindowFilter.of(
            items_df.where(item_partition > 0), _tokenize, settings.window, num_cells
        ),
    )
    absolute_spans = F.expr(
        "transform(found.spans, span -> struct(span.start + first AS start, span.end + first AS end))"
    )
    findings_path = new_workspace_path(docs_df.sparkSession, "findings")
    for partition_id in range(1, num_partitions):
        findings_df = excerpts_df.withColumn(
            "found", scan_partition(partition_id, "excerpt", null_result)
        ).where("found.n_hit > 0")
        findings_df = findings_df.select(
            "digest",
            "found.longest_match",
            "found.item_ids",
            absolute_spans.alias("spans"),
        )
        findings_df.write.parquet(f"{findings_path}/part={partition_id}")
    enriched_df = _with_previous_findings(
        packed_df,
        docs_df.sparkSession.read.schema(findings_df.schema).parquet(findings_path),
    )
    return enriched_df.withColumn(
        "found", scan_partition(0, "row.text", F.col("earlier"), cut)
    )


def _extract_candidate_excerpts(
    packed_df: DataFrame, window_filter: WindowFilter
) -> DataFrame:
    """Return each candidate span as an ``excerpt``, with its text's ``digest`` and the index of its ``first`` word."""

    def find_candidates(text: bytes) -> list[tuple[int, bytes]]:
        words = _tokenize(text)
        return [
            (start, b" ".join(words[start:end]))
            for start, end in _merge_spans(window_filter.suspects(words))
        ]

    candidates = map_texts(
        lambda texts: list(map(find_candidates, texts)), _EXCERPTS_TYPE, "row.text"
    )
    return materialize(
        packed_df.select("digest", candidates.alias("found")).select(
            "digest", F.inline("found")
        )
    )


def _with_previous_findings(packed_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Add ``earlier``: the merged findings of previous benchmark partitions for the row's ``digest``, or null."""
    array_aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    merged_findings = F.struct(
        F.max("longest_match").alias("longest_match"), *array_aggs
    ).alias("earlier")
    # Duplicate texts have identical findings, so each group has at most one row per benchmark partition and excerpt.
    previous_df = materialize(
        findings_df.distinct().groupBy("digest").agg(merged_findings)
    )
    [(row_count, avg_json_bytes)] = previous_df.agg(
        F.count("*"), F.ceil(F.avg(F.octet_length(F.to_json("earlier"))))
    ).collect()
    size_hints = {
        "fact_count": row_count,
        "fact_bytes": _MEMORY_PER_JSON_BYTE * (avg_json_bytes or 0),
    }
    packed_df = packed_df.withColumn("origin", F.spark_partition_id())
    return skew_safe_join(
        packed_df, previous_df, ["digest"], spread_by="origin", how="left", **size_hints
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _scan_texts(
    automaton: SuffixAutomaton,
    cut: bool,
    texts: list[bytes],
    earlier: list[dict | None],
) -> list[tuple]:
    """Return the ``found`` fields for each text, merged with the findings of previous benchmark partitions."""
    results = []
    for text, previous in zip(texts, earlier, strict=True):
        words = _tokenize(text)
        longest_match, spans, item_ids = automaton.scan(words)
        if longest_match < automaton.window:
            longest_match = max((end - start for start, end in spans), default=0)
        if previous:
            longest_match = max(longest_match, previous["longest_match"])
            spans += [(span["start"], span["end"]) for span in previous["spans"]]
            item_ids.update(previous["item_ids"])
        spans = _merge_spans(spans)
        num_matched = sum(end - start for start, end in spans)
        redacted_text = _redact_spans(text, spans) if cut and spans else None
        results.append(
            (
                len(words),
                num_matched,
                longest_match,
                sorted(item_ids),
                spans,
                redacted_text,
            )
        )
    return results


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _redact_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return REDACTION_MARKER.encode().join(
        text[start:end] for start, end in zip(starts, ends, strict=True)
    )
