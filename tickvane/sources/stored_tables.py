"""Three ``SnapshotStore`` table layouts whose write cost scales with the size of the change, not of the table."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickvane.operators.joins import can_broadcast
from tickvane.sources.files import Location
from tickvane.sources.formats import PARQUET, FileFormat
from tickvane.sources.store import Snapshot, SnapshotStore, new_part_name
from tickvane.sources.tables import empty_dataframe

# Compact small parts and deltas once there are this many, to limit the number of paths a read has to open.
MAX_LOOSE_PARTS = 16
SMALL_PART_BYTES = 64 * 1024 * 1024
DEFAULT_BUCKETS = 16
# When there are too many changed keys to broadcast, they are summarized as at most this many key ranges.
_MAX_CHANGED_RANGES = 2**20


class BaseTable:
    """A table with a declared schema, backed by a ``SnapshotStore``. Reads as empty until first written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: FileFormat = PARQUET,
    ) -> None:
        self.spark = spark
        self.store = SnapshotStore(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table has at least one committed snapshot."""
        return self.store.current().number > 0

    def has(self, token: str) -> bool:
        """Return whether the current snapshot includes a recent write with this idempotency ``token``."""
        return token in self.store.current().tokens

    def read(self) -> DataFrame:
        """Read the current snapshot. Later changes to the table do not affect the returned DataFrame."""
        snapshot = self.store.current()
        return self._read(snapshot, snapshot.parts)

    def folders(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        snapshot = self.store.current()
        return [snapshot.path(name) for name in snapshot.parts]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _read(self, snapshot: Snapshot, names: Iterable[str]) -> DataFrame:
        paths = [snapshot.path(name) for name in names if name in snapshot.parts]
        return (
            self.file_format.read(self.spark, paths, self.schema)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )


class Table(BaseTable):
    """A table that supports full overwrites and appends."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        with self.store.releasing() as snapshot:
            snapshot.write("rows", self._conform(rows), self.file_format)

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append ``rows`` as a new part. Reusing a recent ``token`` is a no-op, which makes retries idempotent."""
        current = self.store.current()
        if token in current.tokens:
            return
        with self.store.releasing(current, token) as snapshot:
            self._add(snapshot, self._conform(rows))
            if len(small_parts := snapshot.names("small")) >= MAX_LOOSE_PARTS:
                self._add(snapshot, self._read(snapshot, small_parts).hint("rebalance"))
                for name in small_parts:
                    del snapshot.parts[name]

    def clear(self) -> None:
        """Truncate the table."""
        if self.store.current().parts:
            with self.store.releasing():
                pass

    def _add(self, snapshot: Snapshot, rows: DataFrame) -> None:
        snapshot.write(name := new_part_name("large"), rows, self.file_format)
        if Location(self.spark, snapshot.path(name)).size() < SMALL_PART_BYTES:
            snapshot.parts[new_part_name("small")] = snapshot.parts.pop(name)


class KeyedTable(BaseTable):
    """A merge-on-read table with one row per key, stored as a base plus small delta parts.

    ``combine`` reduces rows of the table's schema to one per key, and must give the same result whether applied in one
    pass or incrementally. Keys must be non-null. The ``revision`` column holds the snapshot version that wrote the row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, f"{schema}, revision bigint")
        self._keys, self._combine = list(keys), combine

    def read(self) -> DataFrame:
        return self._resolved(self.store.current())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique per key."""
        with self.store.releasing() as snapshot:
            self._write(
                snapshot, "base", rows.withColumn("revision", F.lit(snapshot.number))
            )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must be unique per key, by writing it as a new part.

        Once ``MAX_LOOSE_PARTS`` deltas accumulate, they are compacted into one, or merged into the base if they
        have reached half its row count. This amortizes the cost of rewriting the base.
        """
        with self.store.releasing(self.store.current()) as snapshot:
            kind = "changes" if snapshot.parts else "base"
            self._write(
                snapshot,
                kind,
                changes_df.withColumn("revision", F.lit(snapshot.number)),
            )
            if len(delta_parts := snapshot.names("changes")) >= MAX_LOOSE_PARTS:
                deltas_df = self._read(snapshot, delta_parts)
                if (
                    2 * deltas_df.count()
                    >= self._read(snapshot, snapshot.names("base")).count()
                ):
                    self._write(
                        snapshot,
                        "base",
                        self._resolved(snapshot),
                        instead_of=list(snapshot.parts),
                    )
                else:
                    self._write(
                        snapshot,
                        "changes",
                        self._combine(deltas_df),
                        instead_of=delta_parts,
                    )

    def compact(self) -> list[str]:
        """Merge all deltas into the base, then call ``SnapshotStore.remove_unused``. Table contents are unchanged."""
        if (current := self.store.current()).names("changes"):
            with self.store.releasing(current) as snapshot:
                self._write(
                    snapshot, "base", self._resolved(current), instead_of=current.parts
                )
        return self.store.remove_unused()

    def _resolved(self, snapshot: Snapshot) -> DataFrame:
        """Apply deltas to the base, shuffling only base rows with changed keys (or key ranges, for large deltas)."""
        delta_parts = snapshot.names("changes")
        base_df = self._read(
            snapshot, (name for name in snapshot.parts if name not in delta_parts)
        )
        if not delta_parts:
            return base_df
        deltas_df = self._read(snapshot, delta_parts)
        is_broadcastable = can_broadcast(self.spark, deltas_df.count())
        keys_df, on = (
            (deltas_df.select(self._keys), self._keys)
            if is_broadcastable
            else self._ranges(deltas_df)
        )
        unmatched_df, matched_df = (
            base_df.join(F.broadcast(keys_df), on, how)
            for how in ("left_anti", "left_semi")
        )
        return self._conform(
            unmatched_df.unionByName(self._combine(matched_df.unionByName(deltas_df)))
        )

    def _ranges(self, deltas_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the last key column's min/max per hash bucket of the leading keys, and the range join condition."""
        *leading_keys, last_key = self._keys
        bucket = F.pmod(F.xxhash64(F.lit(0), *leading_keys), F.lit(_MAX_CHANGED_RANGES))
        ranges_df = deltas_df.groupBy(bucket.alias("_slot")).agg(
            F.min(last_key).alias("_first"), F.max(last_key).alias("_last")
        )
        return ranges_df, (bucket == F.col("_slot")) & F.col(last_key).between(
            F.col("_first"), F.col("_last")
        )

    def _write(
        self,
        snapshot: Snapshot,
        kind: str,
        rows: DataFrame,
        instead_of: Iterable[str] = (),
    ) -> None:
        # Sort by key so that selective reads can skip most Parquet pages using their min/max statistics.
        snapshot.write(
            new_part_name(kind), self._conform(rows).sortWithinPartitions(self._keys)
        )
        for name in instead_of:
            del snapshot.parts[name]


class BucketedTable(BaseTable):
    """A table hash-partitioned by ``keys`` into a fixed number of buckets, so only affected ones are read or written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys, self._buckets = keys, buckets
        self._column = f"bucket_of_{buckets}"

    def buckets_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the buckets that the keys in ``rows`` hash to."""
        return [
            f"{self._column}={bucket_id}"
            for (bucket_id,) in rows.select(self._bucket()).distinct().collect()
        ]

    def read_buckets(self, buckets: Iterable[str]) -> DataFrame:
        """Read the given buckets from the current snapshot."""
        return self._read(self._current(), buckets)

    def replace_buckets(
        self, buckets: Sequence[str], rows: DataFrame, token: str | None = None
    ) -> None:
        """Overwrite ``buckets`` with ``rows``, which must all hash to those buckets. Other buckets are untouched."""
        with self.store.releasing(self._current(), token) as snapshot:
            for name in buckets:
                snapshot.parts.pop(name, None)
            output_dir = snapshot.new_folder()
            bucketed_df = self._conform(rows).withColumn(self._column, self._bucket())
            num_partitions = max(
                1, min(len(buckets), self.spark.sparkContext.defaultParallelism)
            )
            PARQUET.write(
                bucketed_df.repartitionById(num_partitions, self._column),
                (snapshot.root / output_dir).path,
                [self._column],
            )
            written_buckets = (
                name
                for name in (snapshot.root / output_dir).names()
                if name.startswith(self._column)
            )
            snapshot.parts |= {name: f"{output_dir}/{name}" for name in written_buckets}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(self._buckets)).cast("int")

    def _current(self) -> Snapshot:
        snapshot = self.store.current()
        if not all(name.startswith(f"{self._column}=") for name in snapshot.parts):
            raise ValueError(
                f"The table at {self.store.root.path} is not kept in {self._buckets} buckets."
            )
        return snapshot


def export_table(rows: DataFrame, path: str, file_format: FileFormat) -> Table:
    """Overwrite the export at ``path`` with ``rows`` and return a ``Table`` that reads it with their schema."""
    table = Table(rows.sparkSession, path, rows.schema.toNullable(), file_format)
    table.replace(rows)
    return table
