"""Versioned tables with atomic overwrites and merges on plain Parquet.

Parquet has no transactions, so nothing is modified in place. Each write goes to a new directory
and becomes visible only once its commit marker exists. A failed job leaves the last committed
state intact. Merges write only the changed rows, which are applied to the latest snapshot at read
time (merge-on-read)::

    ROOT/0000000000-snapshot-64-5f2c.../   full snapshot, here in 64 buckets
    ROOT/0000000001-changes-0-9be1.../     rows inserted, updated or deleted since
    ROOT/_finished/                        one marker per committed directory

A marker stores the schema, which cannot be inferred from an empty directory, and the batches
merged so far.

A table supports one writer at a time. This module never deletes old directories; see
:meth:`VersionedTable.superseded`.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.errors import TillstoneError
from tillstone.operators.joins import hide_partitioning
from tillstone.operators.versions import greatest_per_group
from tillstone.runtime import estimate_num_buckets
from tillstone.sources.external import read_bucketed, write_bucketed
from tillstone.sources.filesystem import HadoopFileSystem

DELETED_COLUMN = "_deleted"

_VERSION_COLUMN = "_version"

# Version kinds. For the same version number, a kind that sorts later includes the earlier ones.
_CHANGES = "changes"
_COMPACTED = "folded"
_SNAPSHOT = "snapshot"

# Compaction rewrites the snapshot only when the changes reach this fraction of its size.
_REWRITE_THRESHOLD_RATIO = 0.25

AuditCallback = Callable[[DataFrame], None]

# Maps each batch ID to a revision that increases when rows are added to the batch.
Batches = dict[str, int]


class _Version(NamedTuple):
    number: int
    kind: str
    buckets: int
    token: str

    @classmethod
    def parse(cls, name: str) -> "_Version":
        number, kind, num_buckets, token = name.split("-")
        return cls(int(number), kind, int(num_buckets), token)

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.buckets}-{self.token}"


class VersionedTable:
    """A Parquet table with atomic overwrites and merges.

    Args:
        keys: The primary key columns. A single-column key must not be null; composite keys use
            null-safe equality. A table without keys is an append-only log.
        bucketed: Bucket snapshots by the single key column. Merges and reads then shuffle only
            the batch and the changes, never the snapshot.
        compact_after: The number of merges after which :meth:`compact` runs, to limit read
            amplification.
        partition_by: The partition columns for unbucketed snapshots.
        compression: The Parquet codec for new files. Defaults to the session's codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        bucketed: bool = False,
        compact_after: int = 24,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> None:
        if bucketed and len(keys) != 1:
            raise ValueError("A bucketed table has exactly one key")
        self.spark = spark
        self.keys = list(keys)
        self.bucketed = bucketed
        self.compact_after = compact_after
        self.partition_by = partition_by
        self.compression = compression
        self._files = HadoopFileSystem(spark)
        self.root = self._files.qualified(root)
        self._opened: dict[_Version, DataFrame] = {}

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version is committed, counting only those below ``before`` if set."""
        return bool(self._live(before))

    def location(self) -> str:
        """Return the plain Parquet directory of the latest snapshot, for external readers."""
        return self._folder(self._require_live()[0])

    def folders(self) -> list[str]:
        """List all version directories, including uncommitted and superseded ones."""
        return [self._folder(version) for version in self._list(self.root)]

    def merged_batches(self) -> Batches:
        """Return the ``batches`` of all merges since the table was last overwritten."""
        active = self._live()
        return self._marker(active[-1]).get("batches", {}) if active else {}

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before version ``before`` was written."""
        snapshot, changes = self._parts(before)
        if changes is None:
            return snapshot
        if not self.keys:
            return snapshot.unionByName(changes.drop(_VERSION_COLUMN, DELETED_COLUMN))
        return self._match(snapshot, changes, "left_anti").unionByName(
            self._newest(changes)
        )

    def rows_for(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only the rows whose keys appear in ``lookup_df``."""
        snapshot, changes = self._parts(before)
        keys_df = lookup_df.select(*self.keys).distinct()
        # Spark would shuffle the snapshot if the keys had more partitions than it has buckets.
        join_keys_df = hide_partitioning(keys_df) if self.bucketed else keys_df
        matched_snapshot = self._match(snapshot, join_keys_df, "left_semi")
        if changes is None:
            return matched_snapshot
        matched_changes = self._match(changes, keys_df, "left_semi")
        return self._newest(
            matched_snapshot.unionByName(matched_changes, allowMissingColumns=True)
        )

    def replace(self, df: DataFrame, audit: AuditCallback | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the new snapshot.

        ``audit`` runs on the written data before the commit. If it raises, the table is unchanged.
        """
        return self._write_snapshot(df, self._next_number(), {}, audit)

    def merge(
        self,
        changes: DataFrame,
        version: int | None = None,
        batches: Batches | None = None,
    ) -> None:
        """Upsert rows by key, and delete those whose ``_deleted`` column is true.

        ``changes`` must have at most one row per key. Streaming callers pass their epoch ID as
        ``version`` so that replaying an epoch after a restart is idempotent. ``batches`` are added
        to :meth:`merged_batches` in the same atomic commit as the changes.
        """
        next_number = self._next_number()
        number = next_number if version is None else version
        if number < next_number - 1:
            raise TillstoneError(
                f"{self.root} is past version {number}; was a checkpoint lost?"
            )
        batches = self.merged_batches() | (batches or {})
        if not self.exists(before=number):
            self._write_snapshot(_drop_deleted_rows(changes), number, batches)
            return
        versioned_changes = changes.withColumn(
            _VERSION_COLUMN, F.lit(number).cast("bigint")
        )
        self._write_changes(versioned_changes, number, _CHANGES, batches)
        if len(self._live()) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact the merges since the last snapshot into one directory, without changing the data.

        The snapshot is not rewritten while the changes are small relative to it. This limits write
        amplification from frequent small merges into a large table.
        """
        active = self._require_live()
        if len(active) == 1:
            return
        snapshot_bytes, *change_bytes = (
            self._files.size(self._folder(v)) for v in active
        )
        if sum(change_bytes) >= _REWRITE_THRESHOLD_RATIO * snapshot_bytes:
            self._write_snapshot(self.read(), active[-1].number, self.merged_batches())
            return
        _, changes = self._parts()
        if self.keys:
            changes = greatest_per_group(changes, self.keys, [_VERSION_COLUMN])
        self._write_changes(
            changes, active[-1].number, _COMPACTED, self.merged_batches()
        )

    def superseded(self) -> list[str]:
        """List directories safe to expire, as neither the current nor previous state uses them."""
        latest_number = self._next_number() - 1
        referenced = {*self._live(), *self._live(before=latest_number)}
        older = (
            version
            for version in self._list(self.root)
            if version.number < latest_number
        )
        return [self._folder(version) for version in older if version not in referenced]

    def _write_changes(
        self, df: DataFrame, number: int, kind: str, batches: Batches
    ) -> None:
        version = _Version(number, kind, 0, uuid4().hex)
        df.write.parquet(self._folder(version), compression=self.compression)
        self._finish(version, df.schema, batches)

    def _write_snapshot(
        self,
        df: DataFrame,
        number: int,
        batches: Batches,
        audit: AuditCallback | None = None,
    ) -> DataFrame:
        num_buckets = estimate_num_buckets(df) if self.bucketed else 0
        version = _Version(number, _SNAPSHOT, num_buckets, uuid4().hex)
        if num_buckets:
            write_bucketed(
                df, self._folder(version), self.keys[0], num_buckets, self.compression
            )
        else:
            writer = df.write.partitionBy(*self.partition_by)
            writer.parquet(self._folder(version), compression=self.compression)
        snapshot = self._open_snapshot(version, df.schema)
        if audit:
            audit(snapshot)
        self._finish(version, snapshot.schema, batches)
        return snapshot

    def _open_snapshot(
        self, version: _Version, schema: StructType | None = None
    ) -> DataFrame:
        if version not in self._opened:
            path = self._folder(version)
            schema = schema or self._schema(version)
            if version.buckets and self.keys:
                df = read_bucketed(
                    self.spark, schema, path, self.keys[0], version.buckets
                )
            else:
                df = self.spark.read.schema(schema).parquet(path)
            self._opened = {version: df}
        return self._opened[version]

    def _parts(self, before: int | None = None) -> tuple[DataFrame, DataFrame | None]:
        """Return the snapshot and any later changes, tagged with their version numbers."""
        base_version, *deltas = self._require_live(before)
        snapshot = self._open_snapshot(base_version)
        if not deltas:
            return snapshot, None
        schema = (
            StructType([*snapshot.schema])
            .add(DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        return snapshot, self.spark.read.schema(schema).parquet(
            *map(self._folder, deltas)
        )

    def _key(self) -> Column:
        return F.col(self.keys[0]) if len(self.keys) == 1 else F.struct(*self.keys)

    def _match(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(
            right.select(self._key().alias("_key")), self._key() == F.col("_key"), how
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return _drop_deleted_rows(
            greatest_per_group(df, self.keys, [_VERSION_COLUMN])
        ).drop(_VERSION_COLUMN)

    def _folder(self, version: _Version) -> str:
        return f"{self.root}/{version.name}"

    def _finish(self, version: _Version, schema: StructType, batches: Batches) -> None:
        marker = json.dumps({"schema": schema.jsonValue(), "batches": batches})
        self._files.create(f"{self.root}/_finished/{version.name}", marker)

    def _marker(self, version: _Version) -> dict:
        return json.loads(
            self._files.read(f"{self.root}/_finished/{version.name}") or "{}"
        )

    def _schema(self, version: _Version) -> StructType:
        """Return the schema stored in the commit marker.

        Release 0.1 wrote empty markers, so those tables' schemas are inferred from the data files.
        """
        if schema_json := self._marker(version).get("schema"):
            return StructType.fromJson(schema_json)
        return self.spark.read.parquet(self._folder(version)).schema

    def _list(self, path: str) -> list[_Version]:
        return [
            _Version.parse(name)
            for name in self._files.names(path)
            if name[0].isdigit()
        ]

    def _live(self, before: int | None = None) -> list[_Version]:
        """Return the active versions: the latest snapshot and the merges committed after it."""
        active: list[_Version] = []
        for version in self._list(f"{self.root}/_finished"):
            if before is not None and version.number >= before:
                break
            if version.kind == _SNAPSHOT:
                active = [version]
            elif version.kind == _COMPACTED:
                active = [active[0], version]
            elif version.number > active[-1].number:
                active.append(version)
        return active

    def _require_live(self, before: int | None = None) -> list[_Version]:
        active = self._live(before)
        if not active:
            raise TillstoneError(f"No table has been written at {self.root}")
        return active

    def _next_number(self) -> int:
        active = self._live()
        return active[-1].number + 1 if active else 0


def overwrite_table(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at ``root`` with ``df`` and return a DataFrame over the new snapshot."""
    return VersionedTable(df.sparkSession, root).replace(df)


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    if DELETED_COLUMN not in df.columns:
        return df
    return df.filter(~F.coalesce(DELETED_COLUMN, F.lit(False))).drop(DELETED_COLUMN)
