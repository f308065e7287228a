"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Texts are scanned once to compute fingerprints. Later stages process only 16 bytes per document, and fingerprints are
deduplicated before the search, so a large group of exact duplicates costs no more than one document.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.llm.components import find_connected_components
from tickvane.llm.frames import content_hash, map_texts, pack_rows, unpack_rows
from tickvane.llm.pivot_tables import find_similarity_edges
from tickvane.operators.joins import skew_safe_join
from tickvane.session import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 32_768


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for the shingle size (``shingle_words``) and the maximum Hamming distance of a match (``max_distance``).

    ``pivots`` and ``cell_rows`` (the maximum fingerprints per pivot table) affect performance but never the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 33
    cell_rows: int = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms a single
    shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null texts and texts with no words have fingerprint zero and are matched like any other. Rows with duplicate ids
    are each grouped by their own text. ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs.select("doc_id", "text"), settings)
    )
    return _assign_groups(
        fingerprints, _find_duplicate_fingerprints(fingerprints, settings)
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per group from ``find_near_duplicate_groups``: the one with the minimum id.

    Null ids sort last, and ties between rows with the same id are broken by content hash.
    """
    fingerprints = materialize(
        _compute_fingerprints(docs.select("doc_id", "text"), settings)
    )
    duplicates = _find_duplicate_fingerprints(fingerprints, settings)
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct("doc_id")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    flagged_ids = materialize(
        _assign_groups(fingerprints, duplicates)
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.max(is_canonical).alias("leads"))
        .where("rows > 1 OR NOT leads")
        .select(join_key.alias("key"), "leads")
    )
    [(flagged_count, ambiguous_count)] = flagged_ids.agg(
        F.count("*"), F.count_if("leads")
    ).collect()
    rows = pack_rows(docs, key=join_key, doc_id=F.col("doc_id"))
    deduplicated = unpack_rows(
        skew_safe_join(
            rows,
            flagged_ids,
            ["key"],
            fact_count=flagged_count,
            spread_by="row.text",
            how="left_anti",
        )
    )
    if not ambiguous_count:
        return deduplicated

    # These ids are shared by multiple rows, which can only be distinguished by their text.
    ambiguous = skew_safe_join(
        rows,
        flagged_ids.where("leads"),
        ["key"],
        fact_count=ambiguous_count,
        spread_by="row.text",
    )
    candidates = _assign_groups(
        _compute_fingerprints(
            ambiguous.withColumn("text", F.col("row.text")), settings
        ),
        duplicates,
    ).where(is_canonical)
    rank = F.row_number().over(
        Window.partitionBy("root").orderBy(content_hash(F.col("row")))
    )
    return deduplicated.union(
        unpack_rows(candidates.withColumn("place", rank).where("place = 1"))
    )


def _compute_fingerprints(df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Replace the ``text`` column with its ``fingerprint``."""
    shingle_words = settings.shingle_words
    fingerprint_col = map_texts(
        lambda texts: [fingerprint(text, shingle_words) for text in texts],
        "bigint",
        "text",
    )
    return df.withColumn("fingerprint", fingerprint_col).drop("text")


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's ``root`` (minimum fingerprint) and ``component_id``."""
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    distinct = materialize(counts)
    members = find_connected_components(
        find_similarity_edges(
            distinct, settings.max_distance, settings.pivots, settings.cell_rows
        )
    )
    roots = members.union(
        members.select("root").distinct().select("root", "root")
    ).toDF("fingerprint", "root")
    duplicates = materialize(
        skew_safe_join(
            distinct,
            roots,
            ["fingerprint"],
            fact_count=2 * members.count(),
            spread_by="first",
            how="left",
        )
        .where("rows > 1 OR root IS NOT NULL")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    component_ids = duplicates.groupBy("root").agg(F.min("first").alias("component_id"))
    labelled = skew_safe_join(
        duplicates,
        component_ids,
        ["root"],
        fact_count=duplicates.count(),
        spread_by="fingerprint",
    )
    return materialize(labelled.drop("first"))


def _assign_groups(fingerprints: DataFrame, duplicates: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        fingerprints,
        duplicates,
        ["fingerprint"],
        fact_count=duplicates.count(),
        spread_by="doc_id",
        how="left",
    )
    singleton_defaults = {
        "root": F.coalesce("root", "fingerprint"),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    return joined.withColumns(singleton_defaults)
