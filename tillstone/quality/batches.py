"""Audits of landed batches: completeness, format profiling, reconciliation, drift and changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import FEEDS, ORDERS, Feed, FieldType
from tillstone.functions.money import money_or_zero, safe_divide
from tillstone.functions.parsing import (
    ISO_DATE,
    PRICE_FORMATTING_CHARS,
    parse_date,
    parse_price,
)
from tillstone.functions.text import empty_to_null
from tillstone.operators.batches import (
    ROW_COUNT_NAMES,
    get_batch_sizes,
    is_in_latest_batch,
    pair_with_previous,
    count_rows_per_batch,
)
from tillstone.operators.cleaning import clean, clean_values
from tillstone.operators.star import COPIES, build_weighted_marts
from tillstone.runtime import union_all

DRIFT_COLUMNS = ("status", "payment_method", "shipping_city", "product_id")


def catalog(bronze_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each batch's row counts per feed, completeness, and whether the next run selects it."""
    feeds_landed = sum(
        (F.col(name) > 0).cast("int") for name in ROW_COUNT_NAMES.values()
    )
    return count_rows_per_batch(bronze_dfs).withColumns(
        {
            "feeds_landed": feeds_landed,
            "is_complete": feeds_landed == len(FEEDS),
            "is_latest": is_in_latest_batch(bronze_dfs[ORDERS]),
        }
    )


def count_distinct_texts(
    bronze_dfs: Mapping[Feed, DataFrame], field_type: FieldType
) -> DataFrame:
    """Count rows per batch, column and distinct ``text`` value, for columns of the given type."""
    unpivoted_df = union_all(
        df.unpivot("batch_id", feed.columns_of(field_type), "column_name", "text")
        for feed, df in bronze_dfs.items()
        if feed.columns_of(field_type)
    )
    text = empty_to_null(F.col("text")).alias("text")
    return unpivoted_df.groupBy("batch_id", "column_name", text).agg(
        F.count("*").alias("row_count")
    )


def profile_formats(bronze_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Profile each batch's date and price formats, including the share that parses to null.

    A date is ``ambiguous`` if parsing it day-first gives a different valid date. Values are
    aggregated before they are classified, so each distinct value is parsed only once per batch.
    """
    text = F.col("text")
    parsed_date = parse_date(text)
    format_exprs = {
        FieldType.DATE: F.when(parsed_date.isNull(), "unparsed")
        .when(text.rlike(ISO_DATE), "iso")
        .when(
            (F.dayofmonth(parsed_date) <= 12)
            & (F.dayofmonth(parsed_date) != F.month(parsed_date)),
            "ambiguous",
        )
        .otherwise("month_first"),
        FieldType.PRICE: F.when(parse_price(text).isNull(), "unparsed")
        .when(F.translate(text, PRICE_FORMATTING_CHARS, "") != text, "decorated")
        .otherwise("plain"),
    }
    classified_df = union_all(
        count_distinct_texts(bronze_dfs, field_type).withColumn(
            "form", F.when(text.isNull(), "missing").otherwise(expr)
        )
        for field_type, expr in format_exprs.items()
    )
    group_keys = ["batch_id", "column_name"]
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy(*group_keys)
    )
    return (
        classified_df.groupBy(*group_keys, "form")
        .agg(F.sum("row_count").alias("row_count"), F.min("text").alias("example"))
        .select(*group_keys, "form", "row_count", share.alias("share"), "example")
    )


def reconcile_orders(bronze_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Reconcile each batch's order counts and amounts across bronze, silver and the fact table.

    Silver drops rows with a missing id. Duplicate dimension ids fan out rows in the fact table.
    """
    amount = money_or_zero(F.col("total_amount"))
    bronze_totals_df = (
        clean_values(bronze_dfs[ORDERS], ORDERS)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(F.isnull("order_id")).alias("no_order_id"),
            F.count_if(F.isnotnull("order_id") & F.isnull("customer_id")).alias(
                "no_customer_id"
            ),
            F.sum(amount).cast("double").alias("bronze_amount"),
        )
    )
    cleaned_dfs = {feed: clean(df, feed) for feed, df in bronze_dfs.items()}
    downstream_totals_df = (
        build_weighted_marts(cleaned_dfs, by=["batch_id"])[ORDERS.mart]
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("silver_rows"),
            F.sum(COPIES).alias("fact_rows"),
            F.sum(amount).cast("double").alias("silver_amount"),
            F.sum(amount * F.col(COPIES)).cast("double").alias("fact_amount"),
        )
    )
    count_cols = [
        "bronze_rows",
        "no_order_id",
        "no_customer_id",
        "silver_rows",
        "fact_rows",
    ]
    amount_cols = ["bronze_amount", "silver_amount", "fact_amount"]
    return (
        bronze_totals_df.join(downstream_totals_df, "batch_id", "left")
        .fillna(0)
        .select("batch_id", *count_cols, *amount_cols)
    )


def measure_drift(
    cleaned_df: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure the drift in each string column's value distribution since the previous batch.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    value_counts_df = (
        cleaned_df.unpivot("batch_id", list(columns), "column_name", "value")
        .groupBy("batch_id", "column_name", "value")
        .count()
    )
    group_keys = [
        "batch_id",
        "column_name",
        "previous_batch",
        "batch_rows",
        "previous_rows",
    ]
    comparison_df = (
        pair_with_previous(value_counts_df, get_batch_sizes(cleaned_df))
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(F.when(~F.col("is_previous"), F.col("count")).otherwise(0)).alias(
                "now"
            ),
            F.sum(F.when(F.col("is_previous"), F.col("count")).otherwise(0)).alias(
                "before"
            ),
        )
    )

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    def compute_null_share(count_col: str, total_col: str) -> Column:
        return F.sum(F.when(F.isnull("value"), F.col(count_col)).otherwise(0)) / F.col(
            total_col
        )

    def count_exclusive_values(count_col: str, other_count_col: str) -> Column:
        return F.count_if(
            F.isnotnull("value")
            & (F.col(count_col) > 0)
            & (F.col(other_count_col) == 0)
        )

    # Use a common denominator so the share differences are integers and sum without rounding error.
    denominator = to_decimal("batch_rows") * to_decimal("previous_rows")
    scaled_diff = F.abs(
        to_decimal("now") * to_decimal("previous_rows")
        - to_decimal("before") * to_decimal("batch_rows")
    )
    return (
        comparison_df.groupBy(*group_keys)
        .agg(
            (safe_divide(F.sum(scaled_diff), denominator) / 2).alias("distance"),
            compute_null_share("now", "batch_rows").alias("null_share"),
            compute_null_share("before", "previous_rows").alias("previous_null_share"),
            count_exclusive_values("now", "before").alias("new_values"),
            count_exclusive_values("before", "now").alias("lost_values"),
        )
        .drop("batch_rows", "previous_rows")
    )


def build_change_log(cleaned_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the ids added, removed or changed between consecutive full extracts."""
    attributes = F.struct(*feed.attributes)
    comparison_df = (
        pair_with_previous(cleaned_df, get_batch_sizes(cleaned_df))
        .groupBy(feed.id, "batch_id", "previous_batch")
        .agg(
            F.max(F.when(~F.col("is_previous"), attributes)).alias("now"),
            F.max(F.when(F.col("is_previous"), attributes)).alias("before"),
        )
    )
    current, previous = F.col("now"), F.col("before")
    change_type = (
        F.when(previous.isNull(), "added")
        .when(current.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = [
        F.when(~current[name].eqNullSafe(previous[name]), name)
        for name in feed.attributes
    ]
    return comparison_df.filter(~current.eqNullSafe(previous)).select(
        F.lit(feed.name).alias("entity"),
        "batch_id",
        F.col(feed.id).alias("record_id"),
        "previous_batch",
        change_type.alias("change_type"),
        F.when(change_type == "changed", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )
