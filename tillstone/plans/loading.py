"""Loading: write whole batches from Parquet files to the warehouse's raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import FEEDS, Feed
from tillstone.runtime import run_concurrently, union_all
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.warehouse import Warehouse


def load_missing_batches(
    silver: ParquetLayer, warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, int]:
    """Load the silver batches missing from the raw tables, and return the added row count per feed.

    Missing batches are identified from directory names, so a no-op load reads no data and no
    state has to be persisted across restarts.
    """

    def load_feed(feed: Feed) -> int:
        missing_ids = set(silver.batch_ids(feed)).difference(
            warehouse.loaded_batches(feed)
        )
        return (
            warehouse.write_raw(feed, silver.read(feed, missing_ids))
            if missing_ids
            else 0
        )

    return run_concurrently(warehouse.spark, load_feed, feeds)


def load_batch(
    silver: ParquetLayer,
    warehouse: Warehouse,
    batch_id: str,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[Feed, int]:
    """Load one batch from silver into the raw tables, overwriting it if it already exists."""

    def load_feed(feed: Feed) -> int:
        return warehouse.write_raw(
            feed, silver.read(feed, [batch_id]), replacing=[batch_id]
        )

    return run_concurrently(warehouse.spark, load_feed, feeds)


def count_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Count the rows and batches in each raw table to verify a load. Empty tables report zeros."""
    return union_all(
        warehouse.read_raw(feed).agg(
            F.lit(feed.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("batch_id").alias("batch_count"),
        )
        for feed in FEEDS
    )
