"""Detect business rule violations and inconsistent labels that the mart checks do not catch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS, ORDERS, PRODUCTS, STATUSES, Feed
from tillstone.functions.money import finite_or_null
from tillstone.operators.star import apply_staging_rules
from tillstone.operators.versions import get_current_rows
from tillstone.runtime import union_all

# Reports group by these columns, so inconsistent spellings split their totals.
LABEL_COLUMNS = {
    CUSTOMERS: ["city"],
    PRODUCTS: ["category", "supplier"],
    ORDERS: ["payment_method", "shipping_city"],
}

# Dates before this year are treated as source system placeholders for "unknown".
_FIRST_PLAUSIBLE_YEAR = 2000


def count_rule_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """Count the current rows that violate each of a feed's business rules, with an example ID.

    Nulls do not count as violations; they are left to the not-null checks.
    """

    def summarize_rule(rule: str, is_violation: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_violation).alias("failures"),
            F.min(F.when(is_violation, F.col(feed.id))).alias("example_id"),
        )

    rule_summaries = F.array(
        *(summarize_rule(*rule) for rule in _build_business_rules()[feed].items())
    ).alias("outcomes")
    results = apply_staging_rules(get_current_rows(df, feed), feed).agg(rule_summaries)
    return results.select(F.lit(feed.name).alias("entity"), F.inline("outcomes"))


def find_inconsistent_labels(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Map case and whitespace variants in :data:`LABEL_COLUMNS` to their most frequent spelling."""
    labels = union_all(
        raw[feed].unpivot([], names, "column_name", "spelling")
        for feed, names in LABEL_COLUMNS.items()
    )
    normalized_label = F.lower(F.trim(F.regexp_replace("spelling", r"[\t \xA0]+", " ")))
    frequency_window = Window.partitionBy("column_name", normalized_label).orderBy(
        F.desc("row_count"), "spelling"
    )
    return (
        labels.dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("usual_spelling", F.first("spelling").over(frequency_window))
        .filter(F.col("spelling") != F.col("usual_spelling"))
    )


def _build_business_rules() -> dict[Feed, dict[str, Column]]:
    def is_invalid_price(name: str) -> Column:
        return F.isnotnull(name) & (
            F.coalesce(finite_or_null(F.col(name)), F.lit(0)) <= 0
        )

    batch_date = F.substring("batch_id", 1, 10).try_cast("date")
    return {
        CUSTOMERS: {
            "email_malformed": ~F.col("email").rlike(r"\A[^@ ]+@[^@ ]+\z"),
            "phone_placeholder": ~F.col("phone_number").rlike("[1-9]"),
            "login_before_signup": F.col("last_login_date") < F.col("signup_date"),
        },
        PRODUCTS: {
            "price_not_positive": is_invalid_price("price"),
            "stock_negative": F.col("stock_quantity") < 0,
        },
        ORDERS: {
            "status_unknown": ~F.col("status").isin(*STATUSES),
            "quantity_not_positive": F.col("quantity") <= 0,
            "unit_price_not_positive": is_invalid_price("unit_price"),
            "date_placeholder": F.year("order_date") < _FIRST_PLAUSIBLE_YEAR,
            "date_after_its_batch": F.col("order_date") > batch_date,
        },
    }
