"""Storage layers that partition each feed by batch, under ``ROOT/FEED/batch_id=ID``."""

import re
from collections import Counter
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.errors import TillstoneError
from tillstone.feeds import CUSTOMERS, FEEDS, Feed
from tillstone.functions.paths import BATCH_PREFIX, extract_batch_id
from tillstone.operators.masking import mask_personal_data
from tillstone.runtime import create_local_dataframe, union_all
from tillstone.sources.filesystem import HadoopFileSystem
from tillstone.sources.versioned import VersionedTable

# Spark's binaryFile source lists files without opening them, as long as content is not selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# The characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")

_WHOLE = "_whole"
_LISTING_SCHEMA = (
    "entity string, batch_id string, path string, size bigint, modified_at timestamp"
)


class WriteResult(NamedTuple):
    """The number of rows written and the IDs of the batches overwritten."""

    rows: int
    batch_ids: list[str]


def require_case_insensitive_names(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.caseSensitive").lower() == "true":
        raise TillstoneError(
            "Matching columns by name needs spark.sql.caseSensitive=false"
        )


def read_parquet_by_name(
    spark: SparkSession, paths: list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files with differing schemas as ``schema``, resolving columns by name per file.

    Matching is case-insensitive. Missing columns are null and extra columns are never read.
    """
    require_case_insensitive_names(spark)
    if not paths:
        return create_local_dataframe(spark, [], schema)
    return (
        spark.read.options(**options)
        .schema(schema)
        .parquet(*paths)
        .select(*schema.names)
    )


class BatchLayer:
    """The partitioned directory layout shared by the bronze, silver and raw layers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.qualified(root)

    def folder(self, feed: Feed, batch_id: str | None = None) -> str:
        """Return the directory of a feed, or of one of its batch partitions."""
        if batch_id is None:
            return f"{self.root}/{feed.name}"
        escaped = _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", batch_id
        )
        return f"{self.root}/{feed.name}/{BATCH_PREFIX}{escaped}"

    def batch_ids(self, feed: Feed) -> list[str]:
        """Return a feed's batch IDs in ascending order, using only partition directory names."""
        entries = self.files.names(self.folder(feed))
        partitions = (name for name in entries if name.startswith(BATCH_PREFIX))
        return sorted(unquote(name.removeprefix(BATCH_PREFIX)) for name in partitions)

    def has(self, feed: Feed, batch_id: str) -> bool:
        return self.files.exists(self.folder(feed, batch_id))

    def batch_folders(
        self, feed: Feed, batch_ids: Collection[str] | None = None
    ) -> list[str]:
        """Return the existing partition directories for ``batch_ids``, or for all batches."""
        if batch_ids is None:
            return [self.folder(feed, batch_id) for batch_id in self.batch_ids(feed)]
        return [
            self.folder(feed, batch)
            for batch in sorted(batch_ids)
            if self.has(feed, batch)
        ]

    def list_files(self, feeds: Collection[Feed] = FEEDS) -> DataFrame:
        """List every data file with its entity, batch ID, path, size and modification time."""
        batch_id = extract_batch_id(F.col("_metadata.file_path"))
        listings = [
            self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
                F.lit(feed.name), batch_id, "path", "length", "modificationTime"
            )
            for feed in feeds
            if (paths := self.batch_folders(feed))
        ]
        empty_df = create_local_dataframe(self.spark, [], _LISTING_SCHEMA)
        return union_all(
            [empty_df, *(listing.toDF(*empty_df.columns) for listing in listings)]
        )


class ParquetLayer(BatchLayer):
    """Typed Parquet partitioned by batch, which backs the silver layer and the raw tables.

    Every write masks the personal data of customers whose IDs are in the ``erased`` table.
    """

    def __init__(
        self, spark: SparkSession, root: str, erased: VersionedTable | None = None
    ) -> None:
        super().__init__(spark, root)
        self.erased = erased or VersionedTable(spark, f"{self.root}/_erased")

    def read(self, feed: Feed, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read a feed. If ``batch_ids`` is given, only those partitions are listed."""
        feed_dir = self.folder(feed)
        if self.files.exists(f"{feed_dir}/_spark_metadata"):
            # Written by a streaming file sink, so only its metadata log identifies committed files.
            df = read_parquet_by_name(self.spark, [feed_dir], feed.clean_schema)
            return (
                df
                if batch_ids is None
                else df.filter(F.col("batch_id").isin(*batch_ids))
            )
        paths = self.batch_folders(feed, batch_ids)
        return read_parquet_by_name(
            self.spark, paths, feed.clean_schema, basePath=feed_dir
        )

    def write(
        self, feed: Feed, df: DataFrame, replacing: Collection[str] = ()
    ) -> WriteResult:
        """Overwrite the batch partitions present in ``df``, counting rows during the write.

        Partitions are replaced only after the whole job succeeds, and other partitions are left
        untouched. Batches listed in ``replacing`` are overwritten even if they now have no rows.
        """
        observation = Observation()
        observed_df = self.masked(feed, df).observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set("batch_id").alias("batch_ids"),
        )
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("batch_id").parquet(self.folder(feed))
        written_batch_ids = set(observation.get["batch_ids"])
        for batch_id in set(replacing) - written_batch_ids:
            self.clear(feed, batch_id)
        return WriteResult(
            observation.get["rows"], sorted(written_batch_ids.union(replacing))
        )

    def append(
        self, feed: Feed, df: DataFrame, batch_ids: Collection[str]
    ) -> Counter[str]:
        """Append the rows of ``df`` that belong to ``batch_ids`` and return counts per batch."""
        if not batch_ids:
            return Counter()
        observation = Observation()
        sorted_ids = sorted(batch_ids)
        counts = F.array(
            *(F.count_if(F.col("batch_id") == batch_id) for batch_id in sorted_ids)
        )
        filtered_df = self.masked(feed, df.filter(F.col("batch_id").isin(sorted_ids)))
        writer = filtered_df.observe(observation, counts.alias("rows")).write.mode(
            "append"
        )
        writer.partitionBy("batch_id").parquet(self.folder(feed))
        return +Counter(dict(zip(sorted_ids, observation.get["rows"])))

    def append_once(self, feed: Feed, df: DataFrame, staging: str) -> None:
        """Append ``df`` idempotently, using the ``staging`` directory as the idempotency key.

        The data is fully staged and then moved, so ``staging`` must be on the layer's file system.
        """
        attempts = [f"{staging}/{name}" for name in self.files.names(staging)]
        staged = next(
            (path for path in attempts if self.files.exists(f"{path}/{_WHOLE}")), None
        )
        if staged is None:
            staged = f"{staging}/{len(attempts)}"
            self.masked(feed, df).write.partitionBy("batch_id").parquet(staged)
            self.files.create(f"{staged}/{_WHOLE}")
        self.adopt(feed, staged)

    def adopt(self, feed: Feed, src: str) -> None:
        """Move batch-partitioned files staged by this library from ``src`` into the layer.

        If interrupted, calling it again moves the remaining files.
        """
        for batch in self.files.data_names(src):
            self.files.make_folder(f"{self.folder(feed)}/{batch}")
            for name in self.files.data_names(f"{src}/{batch}"):
                self.files.move(
                    f"{src}/{batch}/{name}", f"{self.folder(feed)}/{batch}/{name}"
                )

    def clear(self, feed: Feed, batch_id: str) -> None:
        """Truncate a batch partition, keeping its directory to mark the batch as processed."""
        empty_df = create_local_dataframe(self.spark, [], feed.clean_schema).drop(
            "batch_id"
        )
        empty_df.write.mode("overwrite").parquet(self.folder(feed, batch_id))

    def masked(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Return ``df`` with erased customers' personal data masked, as it would be on write."""
        if feed is CUSTOMERS and self.erased.exists():
            return mask_personal_data(df, self.erased.read())
        return df
