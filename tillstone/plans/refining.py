"""Refining: clean landed batches and write them to silver as typed Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillstone.functions.money import high_precision_money
from tillstone.functions.paths import BATCH_PREFIX
from tillstone.operators.batches import union_shared_columns
from tillstone.operators.cleaning import to_silver
from tillstone.runtime import run_concurrently, union_all
from tillstone.sources.bronze import BronzeSource, resolve_batch_id
from tillstone.sources.csv_files import plain_refusals
from tillstone.sources.layers import ParquetLayer

SUMMARY_SCHEMA = (
    "entity string, batch_id string, rows_read bigint, rows_written bigint, null_parsed bigint, "
    "first_date date, last_date date, amount_sum double"
)

# The date and amount columns aggregated in each feed's summary.
_SUMMARY_DATES = {CUSTOMERS: "signup_date", ORDERS: "order_date"}
_SUMMARY_AMOUNTS = {PRODUCTS: "price", ORDERS: "total_amount"}


@dataclass(frozen=True)
class RefineResult:
    """Row counts for one batch before and after cleaning, collected during the write."""

    batch_id: str
    rows_read: dict[Feed, int]
    rows_written: dict[Feed, int]


def refine_batch(
    bronze: BronzeSource,
    silver: ParquetLayer,
    run_time: datetime,
    batch_id: str | None = None,
) -> RefineResult:
    """Clean the given batch (default: the latest) into silver, leaving other batches unchanged.

    If the batch does not exist or is missing a feed, an error is raised before anything is written.
    """
    return refine_feeds(
        bronze, silver, run_time, resolve_batch_id(bronze, batch_id), FEEDS
    )


def refine_feeds(
    bronze: BronzeSource,
    silver: ParquetLayer,
    run_time: datetime,
    batch_id: str,
    feeds: Sequence[Feed],
) -> RefineResult:
    """Overwrite one batch of the given feeds in silver, even if cleaning drops every row."""
    observations = {feed: Observation() for feed in feeds}

    def refine_feed(feed: Feed) -> int:
        bronze_df = bronze.read(feed, [batch_id]).observe(
            observations[feed], F.count("*").alias("rows")
        )
        return silver.write(
            feed, to_silver(bronze_df, feed, run_time), replacing=[batch_id]
        ).rows

    with plain_refusals():
        rows_written = run_concurrently(bronze.spark, refine_feed, feeds)
    return RefineResult(
        batch_id, {feed: observations[feed].get["rows"] for feed in feeds}, rows_written
    )


def backfill(
    bronze: BronzeSource,
    silver: ParquetLayer,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[Feed, int]:
    """Clean every landed batch into silver, one job per feed, and return the written row counts."""

    def refine_feed(feed: Feed) -> int:
        return silver.write(feed, to_silver(bronze.read(feed), feed, run_time)).rows

    return run_concurrently(bronze.spark, refine_feed, feeds)


def describe_refined(silver: ParquetLayer, result: RefineResult) -> DataFrame:
    """Return summary statistics for a refined batch in silver, one row per feed.

    ``null_parsed`` counts the rows whose date (or price, for products) is null after parsing.
    """

    def column_or_null(name: str | None, sql_type: str) -> Column:
        return F.col(name) if name else F.lit(None).cast(sql_type)

    def describe_feed(feed: Feed, rows_read: int) -> DataFrame:
        date_col = column_or_null(_SUMMARY_DATES.get(feed), "date")
        amount_col = column_or_null(_SUMMARY_AMOUNTS.get(feed), "double")
        parsed_col = date_col if feed in _SUMMARY_DATES else amount_col
        return silver.read(feed, [result.batch_id]).agg(
            F.lit(feed.name).alias("entity"),
            F.lit(result.batch_id).alias("batch_id"),
            F.lit(rows_read).cast("bigint").alias("rows_read"),
            F.count("*").alias("rows_written"),
            F.count_if(parsed_col.isNull()).alias("null_parsed"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.sum(high_precision_money(amount_col)).cast("double").alias("amount_sum"),
        )

    return union_all(
        describe_feed(feed, count) for feed, count in result.rows_read.items()
    )


def describe_stage(silver: ParquetLayer) -> DataFrame:
    """Return a stage's current file, byte and row counts, by feed and batch."""
    file_stats_df = (
        silver.list_files()
        .groupBy("entity", "batch_id")
        .agg(F.count("*").alias("file_count"), F.sum("size").alias("total_bytes"))
    )
    combined_df = union_shared_columns(
        {feed: silver.read(feed) for feed in FEEDS}, "batch_id"
    )
    folder = F.concat("entity", F.lit(f"/{BATCH_PREFIX}"), "batch_id").alias("folder")
    return (
        combined_df.groupBy("entity", "batch_id")
        .agg(F.count("*").alias("row_count"))
        .join(file_stats_df, ["entity", "batch_id"])
        .select("entity", "batch_id", folder, "row_count", "file_count", "total_bytes")
    )
