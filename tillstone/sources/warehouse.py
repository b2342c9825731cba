"""The warehouse: raw tables, staging views and marts registered in the Spark catalog."""

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.errors import TillstoneError
from tillstone.feeds import FEEDS, Feed
from tillstone.operators.star import build_staging_sql
from tillstone.sources.external import create_external_table, quote_sql_string
from tillstone.sources.filesystem import HadoopFileSystem
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.rewriting import Rewriter
from tillstone.sources.stages import StageRegistry
from tillstone.sources.versioned import VersionedTable

LAYERS = ("raw", "staging", "marts")

_WITHDRAWN = "_withdrawn"


class Warehouse:
    """The namespaces ``NAME_raw``, ``NAME_staging`` and ``NAME_marts``, stored under ``root``.

    All tables are external and the files are the source of truth, so :meth:`open` can rebuild the
    catalog entries in a session without a persistent metastore.

    Args:
        name: The namespace prefix. Derived from ``root`` by default.

    Attributes:
        stages: The registry of named stages that files are loaded from.
        erased: The customers whose personal data is masked in all future writes to raw.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = self._files.qualified(root)
        self.name = (
            name or f"shop_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"Not a usable namespace prefix: {self.name!r}")
        self.stages = StageRegistry(spark, f"{self.root}/stages")
        self.erased = VersionedTable(spark, f"{self.root}/erased_customers")
        self._raw = self._raw_layer(self._raw_generation())

    @property
    def archive(self) -> ParquetLayer:
        """The layer that stores rows expired from the raw tables."""
        return self._archive_of(self._raw)

    def raw_name(self, feed: Feed) -> str:
        return f"{self.name}_raw.raw_{feed.name}"

    def staging_name(self, feed: Feed) -> str:
        return f"{self.name}_staging.stg_{feed.name}"

    def mart_name(self, feed: Feed) -> str:
        return f"{self.name}_marts.{feed.mart}"

    def create_namespaces(self) -> "Warehouse":
        """Create any missing namespaces. Raise if one already exists at a different location."""
        for layer in LAYERS:
            namespace = f"{self.name}_{layer}"
            path = f"{self.root}/{layer}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {quote_sql_string(path)}"
            )
            location = self.spark.catalog.getDatabase(namespace).locationUri
            if location not in (path, self._files.uri(path)):
                raise TillstoneError(f"{namespace} is already in use for {location}")
        return self

    def open(self) -> "Warehouse":
        """Create any missing namespaces and raw tables, and register the existing marts."""
        self.create_namespaces()
        for feed in FEEDS:
            Rewriter(self._raw, feed, self.archive).recover()
            self._register_raw(feed)
            mart = self.mart(feed)
            if mart.exists():
                self._point(self.mart_name(feed), mart.read().schema, mart.location())
        return self

    def attach_raw(self, feed: Feed, path: str) -> None:
        """Register external Parquet data as a feed's raw table, for read-only use."""
        self._point(self.raw_name(feed), feed.clean_schema, self._files.qualified(path))

    def reset_raw(self) -> None:
        """Recreate the three raw tables empty, so that every batch can be reloaded.

        The tables point to a new directory, ``ROOT/raw/N``. The old files are left in place.
        """
        if any(map(self.loaded_batches, FEEDS)):
            self._raw = self._raw_layer(self._raw_generation() + 1)
            for feed in FEEDS:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.raw_name(feed)}")
                self._register_raw(feed)

    def loaded_batches(self, feed: Feed) -> list[str]:
        """Return the batch IDs loaded into a raw table, including any truncated since."""
        return self._raw.batch_ids(feed)

    def read_raw(self, feed: Feed) -> DataFrame:
        return self.spark.table(self.raw_name(feed)).select(*feed.clean_schema.names)

    def write_raw(
        self, feed: Feed, df: DataFrame, replacing: Collection[str] = ()
    ) -> int:
        """Overwrite batch partitions of a raw table and return the number of rows written.

        Batches listed in ``replacing`` are overwritten even if ``df`` has no rows for them.
        """
        result = self._raw.write(feed, df, replacing)
        self._add_partitions(feed, result.batch_ids)
        return result.rows

    def append_raw(
        self, feed: Feed, df: DataFrame, batch_ids: Collection[str]
    ) -> Counter[str]:
        """Append the rows for ``batch_ids`` to a raw table and return row counts per batch."""
        row_counts = self._raw.append(feed, df, batch_ids)
        self._add_partitions(feed, row_counts)
        return row_counts

    def masked(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Return ``df`` with erased customers' personal data masked, as it would be in raw."""
        return self._raw.masked(feed, df)

    def ever_loaded(self, feed: Feed, batch_ids: Collection[str]) -> DataFrame:
        """Return the rows for ``batch_ids`` from both the raw table and the archive."""
        raw_df = self.read_raw(feed).filter(F.col("batch_id").isin(*batch_ids))
        return raw_df.unionByName(self.archive.read(feed, batch_ids))

    def file_ledger(self, feed: Feed) -> VersionedTable:
        """Return the log of files loaded into a raw table since its last reset."""
        return VersionedTable(self.spark, f"{self._raw.root}/loaded_files/{feed.name}")

    @contextmanager
    def rewriting(self, feed: Feed) -> Iterator[Rewriter]:
        """Yield a rewriter for a raw table, and refresh the table in the catalog on exit."""
        rewriter = Rewriter(self._raw, feed, self.archive).recover()
        self.spark.catalog.refreshTable(self.raw_name(feed))
        try:
            yield rewriter
        finally:
            self.spark.catalog.refreshTable(self.raw_name(feed))

    def unlisted_copies(self, feed: Feed) -> Iterator[Rewriter]:
        """Yield rewriters for raw data outside the catalog: archives and pre-reset generations."""
        for layer in map(self._raw_layer, range(1, self._raw_generation() + 1)):
            if layer.root != self._raw.root:
                yield Rewriter(layer, feed, self._archive_of(layer)).recover()
            yield Rewriter(self._archive_of(layer), feed).recover()

    def clear_raw(self, feed: Feed, batch_id: str) -> None:
        """Truncate a batch in a raw table. It stays marked as loaded, so it is not reloaded."""
        self._raw.clear(feed, batch_id)
        self._files.create(f"{self._raw.folder(feed, batch_id)}/{_WITHDRAWN}")
        self.spark.catalog.refreshTable(self.raw_name(feed))

    def is_withdrawn(self, feed: Feed, batch_id: str) -> bool:
        """Return whether a batch was truncated by :meth:`clear_raw` and not overwritten since."""
        return self._files.exists(f"{self._raw.folder(feed, batch_id)}/{_WITHDRAWN}")

    def publish_staging(self, feed: Feed, batch_id: str | None = None) -> DataFrame:
        """Create or replace a feed's staging view over its raw table, or over one batch of it."""
        select_list, condition = build_staging_sql(feed, feed.clean_schema.names)
        if batch_id is not None:
            condition += f" AND batch_id = {quote_sql_string(batch_id)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.staging_name(feed)} AS "
            f"SELECT {', '.join(select_list)} FROM {self.raw_name(feed)} WHERE {condition}"
        )
        return self.read_staging(feed)

    def read_staging(self, feed: Feed) -> DataFrame:
        return self.spark.table(self.staging_name(feed))

    def publish_mart(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Fully refresh a mart, updating its catalog entry once the new snapshot is committed."""
        mart = self.mart(feed)
        self._point(self.mart_name(feed), mart.replace(df).schema, mart.location())
        return self.read_mart(feed)

    def read_mart(self, feed: Feed) -> DataFrame:
        if not self.spark.catalog.tableExists(self.mart_name(feed)):
            raise TillstoneError(f"{self.mart_name(feed)} has not been built")
        return self.spark.table(self.mart_name(feed))

    def mart(self, feed: Feed) -> VersionedTable:
        """Return the versioned table that backs a mart."""
        return VersionedTable(self.spark, f"{self.root}/marts/{feed.mart}")

    def _raw_generation(self) -> int:
        names = self._files.names(f"{self.root}/raw")
        return max(map(int, filter(str.isdigit, names)), default=1)

    def _raw_layer(self, generation: int) -> ParquetLayer:
        return ParquetLayer(self.spark, f"{self.root}/raw/{generation}", self.erased)

    def _archive_of(self, raw_layer: ParquetLayer) -> ParquetLayer:
        return ParquetLayer(self.spark, f"{raw_layer.root}/archive", self.erased)

    def _add_partitions(self, feed: Feed, batch_ids: Collection[str]) -> None:
        if batch_ids:
            partitions = " ".join(
                f"PARTITION (batch_id = {quote_sql_string(b)})" for b in batch_ids
            )
            self.spark.sql(
                f"ALTER TABLE {self.raw_name(feed)} ADD IF NOT EXISTS {partitions}"
            )

    def _register_raw(self, feed: Feed) -> None:
        path = self._raw.folder(feed)
        self._files.make_folder(path)
        clause = "PARTITIONED BY (batch_id)"
        create_external_table(
            self.spark, self.raw_name(feed), feed.clean_schema, path, clause
        )
        if self.loaded_batches(feed):
            self.spark.catalog.recoverPartitions(self.raw_name(feed))

    def _point(self, table: str, schema: StructType, location: str) -> None:
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION {quote_sql_string(location)}"
                )
                return
            self.spark.sql(f"DROP TABLE {table}")
        create_external_table(self.spark, table, schema, location)
