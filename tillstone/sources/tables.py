"""Readers for a directory of ``NAME.parquet`` tables holding shop data at three pipeline stages.

``dropped_lines`` contains the lines of files awaiting ingestion in the watched directory,
``bronze_FEED`` the landed batches and ``raw_FEED`` the batches loaded into the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.feeds import FEEDS, Feed
from tillstone.functions.clock import batch_id_from_timestamp
from tillstone.sources.filesystem import FILE_STREAM_OPTIONS

DROPPED_LINES_SCHEMA = (
    "line_id bigint, entity string, file_name string, dropped_at timestamp_ntz, "
    "line_no int, line_text string"
)


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.clean_schema).parquet(
        get_table_path(data_dir, f"raw_{feed.name}")
    )


def read_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    path = get_table_path(data_dir, f"bronze_{feed.name}")
    return spark.read.schema(feed.bronze_schema).parquet(path)


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}


def read_all_bronze(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_bronze(spark, data_dir, feed) for feed in FEEDS}


def read_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``dropped_lines`` for all entities, deriving ``batch_id`` from the arrival minute."""
    path = get_table_path(data_dir, "dropped_lines")
    return _with_batch_id(spark.read.schema(DROPPED_LINES_SCHEMA).parquet(path))


def stream_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a bronze table as a stream that picks up new files as they are added."""
    return _stream(spark, data_dir, f"bronze_{feed.name}", feed.bronze_schema)


def stream_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming equivalent of :func:`read_dropped_lines`."""
    return _with_batch_id(
        _stream(spark, data_dir, "dropped_lines", DROPPED_LINES_SCHEMA)
    )


def _stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    # A file stream requires a literal path to be a directory, but a glob can also match one file.
    glob_pattern = get_table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.options(**FILE_STREAM_OPTIONS)
        .schema(schema)
        .parquet(glob_pattern)
    )


def _with_batch_id(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("batch_id", batch_id_from_timestamp(F.col("dropped_at")))
