"""Staging models and star schema transformations.

The models do not deduplicate: an id that appears twice in a dimension doubles its fact rows, which
the uniqueness checks are meant to detect. Pass current rows to get one row per id.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstone.feeds import CUSTOMERS, DIMENSION_FEEDS, ORDERS, PRODUCTS, Feed
from tillstone.functions.clock import timestamp_literal
from tillstone.functions.keys import surrogate_key
from tillstone.operators.joins import (
    find_hot_keys,
    lookup_join,
    salted_lookup_join,
    find_unmatched_ids,
)
from tillstone.operators.versions import get_current_rows_bucketed
from tillstone.runtime import run_concurrently

COPIES = "copies"

# Hex keys dominate the fact table's size. Zstandard halves them; Spark's default codec does not.
COMPRESSION = "zstd"

# An order id with fewer rows causes little skew, as the bucket count scales with the data size.
_HOT_KEY_ROWS = 2**14

FACT_COLUMNS = [
    "order_key",
    "order_id",
    "customer_key",
    "product_key",
    *(name for name in ORDERS.attributes if name not in (CUSTOMERS.id, PRODUCTS.id)),
    "batch_id",
    "processed_at",
]
_ORDER_TYPES = {field.name: field.dataType for field in ORDERS.clean_schema}
FACT_SCHEMA = StructType(
    [StructField(name, _ORDER_TYPES.get(name, StringType())) for name in FACT_COLUMNS]
)

HotKeysByFeed = Mapping[Feed, Mapping[str, int]]


class SpecialCaseIds(NamedTuple):
    """Hot order ids that would skew a bucket, and ids missing from the dimensions, by column."""

    crowded: Mapping[str, int]
    unknown: Mapping[str, DataFrame]


def build_staging_sql(feed: Feed, columns: Sequence[str]) -> tuple[list[str], str]:
    """Return a feed's staging SQL select list and filter, shared by DataFrames and views."""
    clean_exprs = {name: f"trim({name})" for name in feed.trimmed_in_staging}
    clean_exprs |= {name: f"lower(trim({name}))" for name in feed.normalized_in_staging}
    select_list = [
        f"{clean_exprs[name]} AS {name}" if name in clean_exprs else name
        for name in columns
    ]
    return select_list, " AND ".join(f"{name} IS NOT NULL" for name in feed.required)


def apply_staging_rules(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows missing a required id, trim names, and trim and lowercase email and status."""
    select_list, not_null_filter = build_staging_sql(feed, df.columns)
    return df.filter(not_null_filter).selectExpr(*select_list)


def with_surrogate_key(df: DataFrame, feed: Feed) -> DataFrame:
    """Add the surrogate key of the feed's id as the first column."""
    return df.select(surrogate_key(feed.id).alias(feed.key), "*")


def build_key_map(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct non-null ids in ``df`` with their surrogate keys."""
    return with_surrogate_key(df.select(feed.id).dropna().distinct(), feed)


def with_audit_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``created_at`` and ``updated_at``. A full rebuild sets both to its run time."""
    run_timestamp = timestamp_literal(run_time)
    return df.withColumns({"created_at": run_timestamp, "updated_at": run_timestamp})


def dimension(staged_df: DataFrame, feed: Feed, run_time: datetime) -> DataFrame:
    """Build the customer or product dimension: surrogate key, feed columns and audit columns."""
    return with_audit_columns(
        with_surrogate_key(staged_df.select(*feed.columns), feed), run_time
    )


def find_hot_dimension_keys(orders: DataFrame) -> HotKeysByFeed:
    """The customers and products with so many of the orders that a join should spread them."""
    spark = orders.sparkSession
    return run_concurrently(
        spark, lambda feed: find_hot_keys(orders, feed.id), DIMENSION_FEEDS
    )


def lookup_keys(
    orders: DataFrame,
    dimensions: Mapping[Feed, DataFrame],
    hot_keys: HotKeysByFeed | None = None,
) -> DataFrame:
    """Add each dimension's surrogate key to the orders. An unmatched id gets a null key."""
    for feed, dimension_df in dimensions.items():
        keys_df = dimension_df.select(feed.id, feed.key)
        if hot_keys:
            orders = salted_lookup_join(orders, keys_df, feed.id, hot_keys[feed])
        else:
            orders = lookup_join(orders, keys_df, feed.id)
    return orders


def fact(staged_orders: DataFrame, dimensions: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build the order fact table, replacing customer and product ids with surrogate keys."""
    keyed_df = lookup_keys(
        staged_orders, dimensions, find_hot_dimension_keys(staged_orders)
    )
    return with_surrogate_key(keyed_df, ORDERS).select(*FACT_COLUMNS)


def expand_surrogate_keys(orders: DataFrame) -> DataFrame:
    """Add the order key, and replace the match flags in the dimension key columns with keys.

    Keys compress poorly and are larger than the rest of a row, so they are added after the last
    shuffle.
    """
    key_exprs = {
        feed.key: F.when(F.col(feed.key), surrogate_key(feed.id))
        for feed in DIMENSION_FEEDS
    }
    return with_surrogate_key(orders.withColumns(key_exprs), ORDERS)


def find_special_case_ids(
    orders: DataFrame, dimensions: Mapping[Feed, DataFrame]
) -> SpecialCaseIds:
    """Find the hot and unmatched ids that :func:`get_current_orders_with_keys` needs.

    The result is also valid for any subset of ``orders``.
    """
    tables = {feed.id: dimensions[feed] for feed in DIMENSION_FEEDS}
    return SpecialCaseIds(
        find_hot_keys(orders, ORDERS.id, _HOT_KEY_ROWS),
        find_unmatched_ids(orders, tables),
    )


def get_current_orders_with_keys(
    orders: DataFrame,
    dimensions: Mapping[Feed, DataFrame],
    special_ids: SpecialCaseIds | None = None,
) -> DataFrame:
    """Return each order's current staged row with its ids and surrogate keys.

    A null or unmatched id gets a null key. Rows are shuffled once, into their buckets, unless very
    many ids are unmatched. They are also scanned only once if ``special_ids`` holds the result of
    :func:`find_special_case_ids` for these orders or a superset.
    """
    hot_keys, unmatched_ids = special_ids or find_special_case_ids(orders, dimensions)
    current_df = apply_staging_rules(
        get_current_rows_bucketed(orders, ORDERS, hot_keys), ORDERS
    )
    for feed in DIMENSION_FEEDS:
        unmatched_df = unmatched_ids[feed.id].withColumn(feed.key, F.lit(False))
        is_matched = F.coalesce(feed.key, F.isnotnull(feed.id))
        current_df = lookup_join(current_df, unmatched_df, feed.id).withColumn(
            feed.key, is_matched
        )
    return expand_surrogate_keys(current_df)


def build_weighted_marts(
    feed_dfs: Mapping[Feed, DataFrame], by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the three marts for checks and row counts, without materializing join fan-out.

    The fact has one row per staged order, and ``copies`` is the number of real fact rows it
    represents. It therefore stays the size of the input, even with duplicate dimension ids. The
    ``by`` columns are additional join keys, for example to model each batch separately.
    """
    marts = {
        feed.mart: with_surrogate_key(apply_staging_rules(feed_dfs[feed], feed), feed)
        for feed in DIMENSION_FEEDS
    }
    orders = apply_staging_rules(feed_dfs[ORDERS], ORDERS).withColumn(COPIES, F.lit(1))
    for feed in DIMENSION_FEEDS:
        match_counts_df = with_surrogate_key(
            marts[feed.mart].groupBy(*by, feed.id).count(), feed
        )
        orders = (
            lookup_join(orders, match_counts_df, [*by, feed.id])
            .withColumn(COPIES, F.col(COPIES) * F.coalesce("count", F.lit(1)))
            .drop("count")
        )
    return {**marts, ORDERS.mart: with_surrogate_key(orders, ORDERS)}
