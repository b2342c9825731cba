"""Source for the watched directory where the shop delivers its files.

A file belongs to a feed if it is anywhere under ``FEED/`` or is named ``FEED.csv`` in the root.
Its batch ID is the UTC minute of its modification time, unless a parent ``batch_id=ID`` directory
sets one explicitly. This keeps a delivery that takes longer than a minute in a single batch.

Files must be created atomically, for example by a rename. Names that start with ``.`` or ``_`` and
empty files are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstone.errors import RefusedFileError, TillstoneError
from tillstone.feeds import ALL_COLUMNS, FEEDS, Feed
from tillstone.functions.clock import (
    batch_id_from_timestamp,
    to_utc_ntz,
    is_batch_id,
    require_batch_id,
)
from tillstone.functions.paths import (
    BATCH_PREFIX,
    decode_path,
    extract_encoded_batch_id,
)
from tillstone.operators.batches import union_all_columns
from tillstone.operators.joins import lookup_join
from tillstone.runtime import create_local_dataframe
from tillstone.scratch import materialize
from tillstone.sources.csv_files import read_feed, write_feed
from tillstone.sources.filesystem import FILE_STREAM_OPTIONS, HadoopFileSystem
from tillstone.sources.layers import BINARY_FILE_SCHEMA

_FEED_NAMES = "|".join(feed.name for feed in FEEDS)
_FEED_PATH_PATTERN = rf"\A({_FEED_NAMES})(/|\.csv\z)"


class WatchedDirectory:
    """Reads the watched directory as file metadata, parsed records or raw lines."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.qualified(root)
        self.uri = self.files.uri(root)

    def drop(self, batch_id: str, feed_dfs: Mapping[Feed, DataFrame]) -> None:
        """Write bronze-schema DataFrames as a new batch, simulating a delivery from the shop."""
        require_batch_id(batch_id)
        batch_dirs = {
            feed: f"{self.root}/{feed.name}/{BATCH_PREFIX}{batch_id}"
            for feed in feed_dfs
        }
        if any(map(self.files.exists, batch_dirs.values())):
            raise RefusedFileError(f"Batch {batch_id} has already been dropped")
        for feed, df in feed_dfs.items():
            write_feed(df, batch_dirs[feed], feed)

    def list_files(self) -> DataFrame:
        """List each feed file's entity, batch, relative path, size and mtime without opening it."""
        if not self.files.exists(self.root):
            raise TillstoneError(f"There is no watched folder at {self.root}")
        reader = self.spark.read.option("recursiveFileLookup", True)
        return self._describe(
            reader.format("binaryFile").load(self.root), *_file_metadata_columns()
        )

    def stream_files(self) -> DataFrame:
        """Stream the metadata returned by :meth:`list_files`, emitting each file once."""
        reader = self._stream_reader().format("binaryFile").schema(BINARY_FILE_SCHEMA)
        return self._describe(reader.load(self.root), *_file_metadata_columns())

    def read(self, feed: Feed, strict: bool = False) -> DataFrame:
        """Read a feed's records with its bronze schema plus a ``file_name`` column."""
        entry_names = [
            name
            for name in self.files.names(self.root)
            if name in _feed_entry_names(feed)
        ]
        if not entry_names:
            return create_local_dataframe(
                self.spark, [], feed.bronze_schema.add("file_name", "string")
            )
        paths = [f"{self.root}/{name}" for name in entry_names]
        lineage_columns = {"batch_id": self._batch_id(), "file_name": _file_name()}
        return read_feed(self.spark.read, paths, feed, lineage_columns, strict)

    def read_all(self) -> DataFrame:
        """Union the records of all feeds. Columns that a feed does not have are null."""
        records_df = union_all_columns({feed: self.read(feed) for feed in FEEDS})
        return records_df.select("entity", "batch_id", "file_name", *ALL_COLUMNS)

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's records with its bronze schema, filtering out invalid batch IDs."""
        path_glob = self.root + "/{" + ",".join(_feed_entry_names(feed)) + "}"
        records_df = read_feed(
            self._stream_reader(), path_glob, feed, {"batch_id": self._batch_id()}
        )
        return records_df.filter(is_batch_id(F.col("batch_id")))

    def read_lines(self) -> DataFrame:
        """Read the feed files line by line, with the schema of the ``dropped_lines`` table.

        Large files are read in splits. A line number is the position within the split plus the
        line counts of the preceding splits, so no file has to go through a single task.
        """
        text_df = self.spark.read.text(self.root, recursiveFileLookup=True)
        lines_df = materialize(
            self._describe(
                text_df,
                F.monotonically_increasing_id().alias("line_id"),
                F.col("_metadata.file_block_start").alias("split"),
                _dropped_at().alias("dropped_at"),
                F.col("value").alias("line_text"),
            )
        )
        cumulative_window = Window.partitionBy("path").orderBy("split")
        offsets_df = (
            lines_df.groupBy("path", "split")
            .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
            .withColumn(
                "shift", F.sum("lines").over(cumulative_window) - F.col("last_id")
            )
        )
        line_no = (F.col("line_id") + F.col("shift")).cast("int").alias("line_no")
        return lookup_join(lines_df, offsets_df, ["path", "split"]).select(
            "line_id",
            "entity",
            "file_name",
            "dropped_at",
            line_no,
            "line_text",
            "batch_id",
        )

    def _stream_reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            recursiveFileLookup=True, **FILE_STREAM_OPTIONS
        )

    def _describe(self, scan_df: DataFrame, *extra_columns: Column) -> DataFrame:
        return scan_df.select(
            F.regexp_extract(self._encoded_path(), _FEED_PATH_PATTERN, 1).alias(
                "entity"
            ),
            self._batch_id().alias("batch_id"),
            _file_name().alias("file_name"),
            decode_path(self._encoded_path()).alias("path"),
            *extra_columns,
        ).filter(F.col("entity") != "")

    def _encoded_path(self) -> Column:
        return F.substr(F.col("_metadata.file_path"), F.lit(len(self.uri) + 2))

    def _batch_id(self) -> Column:
        # No decoding is needed: a valid batch ID has no characters that a URI would encode.
        return F.coalesce(
            extract_encoded_batch_id(self._encoded_path()),
            batch_id_from_timestamp(_dropped_at()),
        )


def _feed_entry_names(feed: Feed) -> tuple[str, str]:
    return feed.name, f"{feed.name}.csv"


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"),
    ]


def _file_name() -> Column:
    return decode_path(F.col("_metadata.file_name"))


def _dropped_at() -> Column:
    return to_utc_ntz(F.col("_metadata.file_modification_time"))
