"""Incremental Parquet tables with atomic, idempotent writes."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gearpulse.operators.joins import get_latest_per_key
from gearpulse.sources.outputs import OutputStore
from gearpulse.workspace import create_small_df

INCREMENT = "increment"


class IncrementalTable:
    """An append-only table of named increments, each committed atomically.

    An increment is the partition ``increment=<name>``. It is committed once an empty marker file
    with its name exists in ``_complete``. Adding a committed increment again is a no-op, and
    retrying an interrupted one overwrites it. Concurrent writers are not supported.
    """

    def __init__(
        self,
        outputs: OutputStore,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.outputs = outputs
        self.path = outputs.path(name)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition_by = list(partition_by)
        self._markers = f"{name}/_complete"

    def increments(self) -> list[str]:
        """Return the names of the committed increments in lexicographic order."""
        return self.outputs.names_in(self._markers)

    def has(self, name: str) -> bool:
        """Return whether the named increment is committed."""
        if not re.fullmatch(r"[\w-]+", name, re.ASCII):
            raise ValueError(f"{name!r} is not a name of letters, digits, '_' and '-'.")
        return self.outputs.exists(f"{self._markers}/{name}")

    def add(self, name: str, rows: DataFrame) -> None:
        """Write ``rows`` as the named increment, unless it is already committed."""
        if self.has(name):
            return
        writer = rows.select(self.columns).write.partitionBy(self.partition_by)
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(name), "overwrite"
        )
        self.outputs.touch(f"{self._markers}/{name}")

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named increments, or all committed increments by default."""
        return self.read_tagged(self.increments() if names is None else names).select(
            self.columns
        )

    def read_tagged(self, names: Sequence[str]) -> DataFrame:
        """Read the named increments, including the ``increment`` partition column."""
        spark = self.outputs.spark
        schema = f"{self.schema}, {INCREMENT} string"
        if not names:
            return create_small_df(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, names))

    def _folder(self, name: str) -> str:
        return f"{self.path}/{INCREMENT}={name}"


def numbered(number: int) -> str:
    """Zero-pad a batch id or version so that increment names sort in numeric order."""
    return f"{number:012d}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by versioned upserts.

    An upsert writes only the changed rows, so its cost scales with the delta rather than the table.
    Reads merge the deltas into the latest snapshot. Once ``max_changes`` deltas have accumulated,
    the next upsert compacts them into a new snapshot, and older increments are no longer read. Keys
    must not be null.
    """

    _SNAPSHOT = "-snapshot"

    def __init__(
        self,
        outputs: OutputStore,
        name: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ) -> None:
        self.keys = list(keys)
        self.max_changes = max_changes
        self._table = IncrementalTable(outputs, name, schema)

    def version(self) -> int:
        """Return the version of the last committed upsert, or -1 if there is none."""
        return self._version_of(self._live_increments())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._live_increments())

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or replace ``rows``, which must have unique keys.

        Streaming queries pass their batch id as ``version``, so replayed batches are ignored.
        """
        increments = self._live_increments()
        last_version = self._version_of(increments)
        if version is not None and version <= last_version:
            return
        name = numbered(last_version + 1 if version is None else version)
        if not increments:
            self._table.add(name + self._SNAPSHOT, rows)
        elif len(increments) > self.max_changes:
            self._table.add(
                name + self._SNAPSHOT, self._overlay(self._current(increments), rows)
            )
        else:
            self._table.add(name, rows)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert rows whose key is not in the table yet. ``rows`` must have unique keys."""
        self.upsert(rows.join(self.read(), self.keys, "left_anti"))

    def merge_newer(self, rows: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert each key's latest row by ``order_by``, unless the stored row is at least as recent.

        The result is the same however the merges are ordered, batched or repeated.
        """
        target_df = self.read().select(*self.keys, F.struct(*order_by).alias("_stored"))
        joined_df = get_latest_per_key(rows, self.keys, order_by).join(
            target_df, self.keys, "left"
        )
        self.upsert(
            joined_df.filter(
                F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored"))
            )
        )

    def _live_increments(self) -> list[str]:
        names = self._table.increments()
        snapshot_indices = [
            i for i, name in enumerate(names) if name.endswith(self._SNAPSHOT)
        ]
        return names[max(snapshot_indices, default=0) :]

    def _version_of(self, increments: list[str]) -> int:
        return int(increments[-1].removesuffix(self._SNAPSHOT)) if increments else -1

    def _current(self, increments: list[str]) -> DataFrame:
        snapshot_df = self._table.read(increments[:1])
        if len(increments) <= 1:
            return snapshot_df
        changes_df = self._table.read_tagged(increments[1:])
        if len(increments) > 2:
            changes_df = get_latest_per_key(changes_df, self.keys, [INCREMENT])
        return self._overlay(snapshot_df, changes_df)

    def _overlay(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = rows.join(changes_df, self.keys, "left_anti").select(
            self._table.columns
        )
        return unchanged_df.unionByName(changes_df.select(self._table.columns))
