"""Jobs that show the effect of a single cleaning or modelling rule in isolation.

Use them to trace why a value changed, or to assess a rule's impact before modifying it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.feeds import DIMENSION_FEEDS, FEEDS, ORDERS, Feed, FieldType
from tillstone.functions.parsing import parse_date, parse_price
from tillstone.functions.text import normalize_text as normalized
from tillstone.operators import star
from tillstone.operators.cleaning import clean_values, has_required_keys
from tillstone.quality.batches import count_distinct_texts
from tillstone.runtime import union_all
from tillstone.sources.tables import (
    read_all_bronze,
    read_all_raw,
    read_bronze,
    read_raw,
)


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct date string in bronze with its parsed date and row count."""
    value_counts = _count_texts_across_batches(spark, data_dir, FieldType.DATE)
    return value_counts.withColumn("parsed", parse_date(F.col("text")))


def price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct price string in bronze with its parsed value and row count."""
    value_counts = _count_texts_across_batches(spark, data_dir, FieldType.PRICE)
    return value_counts.withColumn("parsed", parse_price(F.col("text")))


def normalized_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw emails and statuses that staging changes by trimming and lowercasing."""
    columns = {feed: feed.normalized_in_staging for feed in FEEDS}
    return _count_changed_texts(spark, data_dir, columns, normalized("text"))


def trimmed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw names that staging changes by trimming."""
    columns = {feed: feed.trimmed_in_staging for feed in FEEDS}
    return _count_changed_texts(spark, data_dir, columns, F.trim("text"))


def rows_lacking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows kept and rows dropped for a missing required key, per feed and bronze batch."""
    return union_all(
        clean_values(read_bronze(spark, data_dir, feed), feed)
        .groupBy(F.lit(feed.name).alias("entity"), "batch_id")
        .agg(
            F.count_if(has_required_keys(feed)).alias("rows_kept"),
            F.count_if(~has_required_keys(feed)).alias("rows_dropped"),
        )
        for feed in FEEDS
    )


def key_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every natural key to its surrogate key, to trace mart keys back to their source."""
    return union_all(
        star.build_key_map(read_raw(spark, data_dir, feed), feed).select(
            F.lit(feed.name).alias("entity"),
            F.col(feed.id).alias("natural_id"),
            F.col(feed.key).alias("surrogate_key"),
        )
        for feed in FEEDS
    )


def dimension_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged order's natural keys, matched surrogate keys and fact row count."""
    fact = star.build_weighted_marts(read_all_raw(spark, data_dir))[ORDERS.mart]
    key_columns = [name for feed in DIMENSION_FEEDS for name in (feed.id, feed.key)]
    return fact.select(
        "order_id", "batch_id", *key_columns, F.col(star.COPIES).alias("fact_rows")
    )


def _count_texts_across_batches(
    spark: SparkSession, data_dir: str, kind: FieldType
) -> DataFrame:
    per_batch = count_distinct_texts(read_all_bronze(spark, data_dir), kind)
    return per_batch.groupBy("column_name", "text").agg(
        F.sum("row_count").alias("row_count")
    )


def _count_changed_texts(
    spark: SparkSession,
    data_dir: str,
    columns: dict[Feed, tuple[str, ...]],
    tidied: Column,
) -> DataFrame:
    unpivoted = union_all(
        read_raw(spark, data_dir, feed).unpivot([], list(names), "column_name", "text")
        for feed, names in columns.items()
        if names
    )
    changed = unpivoted.withColumn("tidied", tidied).filter(
        F.col("tidied") != F.col("text")
    )
    return changed.groupBy("column_name", "text", "tidied").agg(
        F.count("*").alias("row_count")
    )
