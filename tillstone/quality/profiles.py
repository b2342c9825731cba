"""Single-pass data profiling using fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import Feed, FieldType
from tillstone.functions.sketches import distinct_sketch
from tillstone.functions.text import empty_to_null

# This many counters keeps the frequent-items sketch's error below 0.1% of the row count.
_TRACKED_VALUES = 3000
_MERGE_GROUPS = 256


def profile_columns(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return row, null and approximate distinct counts and max text length per batch and column."""

    def build_profile(name: str) -> Column:
        is_text = feed.kinds[name] not in (FieldType.INT, FieldType.NUMBER)
        value = empty_to_null(F.col(name)) if is_text else F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            (F.max(F.length(value)) if is_text else F.lit(None).cast("int")).alias(
                "max_length"
            ),
            F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
        )

    profiles = bronze.groupBy("batch_id").agg(
        F.array(*map(build_profile, feed.columns)).alias("columns")
    )
    return profiles.select(
        F.lit(feed.name).alias("entity"), "batch_id", F.inline("columns")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return non-null values of string ``columns`` that occur in at least ``min_share`` of rows.

    There are no false negatives, but values down to 75% of the threshold may also be returned.
    """
    if min_share < 0.004:
        raise ValueError("The sketch cannot tell shares below 0.4% from its own error")
    report_threshold = 0.75 * min_share
    max_items_tracked = F.lit(_TRACKED_VALUES)

    def build_sketch(name: str) -> Column:
        state = F.call_function(
            "approx_top_k_accumulate", F.col(name), max_items_tracked
        )
        return F.struct(F.lit(name).alias("column_name"), state.alias("sketch"))

    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate", merged, F.lit(ceil(2 / report_threshold))
    )
    is_heavy_hitter = F.col("approx_rows") >= report_threshold * F.col("total_rows")
    # Merge in two stages so the final task does not read one sketch per input partition.
    return (
        df.withColumn("merge_group", F.pmod(F.spark_partition_id(), _MERGE_GROUPS))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.array(*map(build_sketch, columns)).alias("sketches"),
        )
        .select("rows", F.inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("values"))
        .select(
            "column_name",
            F.inline("values").alias("heavy_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.isnotnull("heavy_value") & is_heavy_hitter)
    )
