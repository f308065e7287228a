"""Snapshot-based storage with atomic commits on a plain file system.

Spark writes each result to a new directory under ``data/``. A small versioned manifest under ``releases/``
then lists the current directories, and readers use the highest version. If a job fails before committing,
the previous snapshot stays current. A DataFrame read from an earlier snapshot remains valid until
``remove_unused`` is called. Each store supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickvane.errors import ConcurrentWriteError, MissingInputError
from tickvane.session import run_concurrently
from tickvane.sources.files import Location
from tickvane.sources.formats import PARQUET, FileFormat

# Number of recent idempotency tokens retained to detect duplicate writes.
MAX_RETAINED_TOKENS = 256

_TOKENS_ENTRY = "_tokens"


@dataclass
class Snapshot:
    """One version of a store: named parts (directories relative to ``root``) and recent idempotency ``tokens``.

    ``number`` is the version, and is 0 if nothing has been committed yet.
    """

    root: Location
    number: int
    parts: dict[str, str] = field(default_factory=dict)
    tokens: list[str] = field(default_factory=list)

    def path(self, name: str) -> str:
        """Return the full path of a part."""
        if name not in self.parts:
            raise MissingInputError(f"There is no {name} at {self.root.path}.")
        return (self.root / self.parts[name]).path

    def new_folder(self) -> str:
        """Reserve a new data directory and return its path relative to ``root``."""
        return f"data/{(self.root / 'data').claim(f'{self.number}-')}"

    def add(self, name: str) -> str:
        """Register a new part and return its output path."""
        self.parts[name] = self.new_folder()
        return self.path(name)

    def write(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> None:
        """Write a DataFrame as a new part."""
        file_format.write(df, self.add(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent DataFrames concurrently as new Parquet parts."""
        run_concurrently(
            self.root.spark, lambda name: self.write(name, tables[name]), tables
        )

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
    ) -> DataFrame:
        """Read a part."""
        return file_format.read(self.root.spark, [self.path(name)], schema)

    def names(self, prefix: str) -> list[str]:
        """Return the part names generated by ``new_part_name(prefix)``."""
        return [name for name in self.parts if name.startswith(f"{prefix}-")]


def new_part_name(prefix: str) -> str:
    """Generate a unique part name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"


class SnapshotStore:
    """A directory of versioned snapshots."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Location(spark, path)
        self._releases = self.root / "releases"

    def current(self) -> Snapshot:
        """Load the latest snapshot from storage. Versions are contiguous, so exponential search finds it quickly."""
        upper = 1
        while self._listing(upper).exists():
            upper *= 2
        version = (
            bisect_left(
                range(upper),
                True,
                lo=upper // 2 + 1,
                key=lambda n: not self._listing(n).exists(),
            )
            - 1
        )
        parts = json.loads(self._listing(version).read_text()) if version else {}
        return Snapshot(self.root, version, parts, parts.pop(_TOKENS_ENTRY, []))

    @contextmanager
    def releasing(
        self, parent: Snapshot | None = None, token: str | None = None
    ) -> Iterator[Snapshot]:
        """Yield the next snapshot and commit it if the block exits without an error.

        The snapshot starts empty unless ``parent`` is given, in which case it inherits the parent's parts and tokens.
        """
        snapshot = Snapshot(self.root, (parent or self.current()).number + 1)
        if parent:
            snapshot.parts, snapshot.tokens = dict(parent.parts), list(parent.tokens)
        if token:
            snapshot.tokens = [*snapshot.tokens, token][-MAX_RETAINED_TOKENS:]
        yield snapshot
        manifest = json.dumps(
            {**snapshot.parts, _TOKENS_ENTRY: snapshot.tokens}, indent=2
        )
        if not self._listing(snapshot.number).publish_text(manifest):
            raise ConcurrentWriteError(
                f"Another writer published release {snapshot.number} at {self.root.path}."
            )

    def unused_folders(self) -> list[str]:
        """Return data directories from old snapshots or uncommitted writes that the current snapshot does not use."""
        referenced = {
            directory.split("/")[1] for directory in self.current().parts.values()
        }
        return [
            (self.root / "data" / name).path
            for name in (self.root / "data").names()
            if name not in referenced
        ]

    def remove_unused(self) -> list[str]:
        """Delete the ``unused_folders`` created by this process and return the rest for their owner to delete."""
        return [
            path
            for path in self.unused_folders()
            if not Location(self.root.spark, path).remove_if_claimed()
        ]

    def all_stored_rows(self, schema: StructType | str) -> DataFrame:
        """Read all Parquet files under ``data/``, including unreferenced ones, to audit what is physically stored."""
        reader = self.root.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *((self.root / "data" / name).path for name in (self.root / "data").names())
        )

    def _listing(self, version: int) -> Location:
        return self._releases / f"{version:010d}.json"
