"""Batch-level summaries and comparisons of feed tables."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillstone.functions.text import empty_to_null
from tillstone.runtime import create_local_dataframe, union_all

ROW_COUNT_NAMES = {
    CUSTOMERS: "customer_rows",
    PRODUCTS: "product_rows",
    ORDERS: "order_rows",
}


def union_shared_columns(tables: Mapping[Feed, DataFrame], *columns: str) -> DataFrame:
    """Union the shared ``columns`` of the feed tables, with the feed name in ``entity``."""
    return union_all(
        df.select(F.lit(feed.name).alias("entity"), *columns)
        for feed, df in tables.items()
    )


def union_all_columns(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the feed tables, with the feed name in ``entity``. Missing columns are null."""
    labelled_dfs = (
        df.select(F.lit(feed.name).alias("entity"), "*") for feed, df in tables.items()
    )
    return union_all(labelled_dfs, fill_missing=True)


def summarise_batches(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows, distinct ids and nulls in the feed columns for each feed and batch."""

    def count_nulls_per_row(feed: Feed, df: DataFrame) -> DataFrame:
        null_count = sum(F.isnull(name).cast("int") for name in feed.columns)
        return df.select(
            "batch_id", F.col(feed.id).alias("id"), null_count.alias("nulls")
        )

    null_counts = {feed: count_nulls_per_row(feed, df) for feed, df in tables.items()}
    return (
        union_shared_columns(null_counts, "batch_id", "id", "nulls")
        .groupBy("entity", "batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.sum("nulls").alias("null_values"),
        )
    )


def is_in_latest_batch(df: DataFrame) -> Column:
    """Return a predicate matching rows with the maximum ``batch_id`` in ``df``."""
    return F.col("batch_id").eqNullSafe(df.select(F.max("batch_id")).scalar())


def count_rows_per_batch(tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per batch found in any table, with a row count column for each feed."""
    counts = [
        F.count_if(F.col("entity") == feed.name).alias(ROW_COUNT_NAMES[feed])
        for feed in tables
    ]
    return union_shared_columns(tables, "batch_id").groupBy("batch_id").agg(*counts)


def summarise_completeness(arrivals: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Summarise landed and missing feeds per batch, given rows of ``entity`` and ``batch_id``.

    ``extra_aggregates`` are also computed over each batch's rows.
    """
    has_landed = {feed.name: F.bool_or(F.col("entity") == feed.name) for feed in FEEDS}
    landed_count = sum(flag.cast("int") for flag in has_landed.values())
    missing_feeds = F.concat_ws(
        ",", *(F.when(~flag, name) for name, flag in has_landed.items())
    )
    return arrivals.groupBy("batch_id").agg(
        landed_count.alias("feeds_landed"),
        F.lit(len(FEEDS)).alias("feeds_expected"),
        (landed_count == len(FEEDS)).alias("is_complete"),
        empty_to_null(missing_feeds).alias("missing_feeds"),
        *extra_aggregates,
    )


def get_batch_sizes(df: DataFrame) -> dict[str, int]:
    """Collect row counts in ascending ``batch_id`` order. There is at most one batch per minute."""
    return dict(sorted(df.groupBy("batch_id").count().collect()))


def pair_with_previous(df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Pair each batch in ``sizes`` with the previous batch for comparison.

    Each row appears under its own ``batch_id``, and again under the next one with ``is_previous``
    set. Both copies include ``previous_batch`` and the counts ``batch_rows`` and ``previous_rows``.
    """
    batch_pairs = create_local_dataframe(
        df.sparkSession,
        [
            (
                source,
                current,
                previous,
                source == previous,
                sizes[current],
                sizes[previous],
            )
            for previous, current in pairwise(sizes)
            for source in (previous, current)
        ],
        "_source string, batch_id string, previous_batch string, is_previous boolean, "
        "batch_rows bigint, previous_rows bigint",
    )
    return (
        df.withColumnRenamed("batch_id", "_source")
        .join(batch_pairs, "_source")
        .drop("_source")
    )
