"""Sales filters and measures shared by reports and models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import CANCELLED, ORDERS, PRODUCTS
from tillstone.functions.money import money_or_zero
from tillstone.functions.text import normalize_text
from tillstone.operators.joins import lookup_join
from tillstone.operators.versions import get_current_rows


def is_sale() -> Column:
    """Return a predicate matching non-cancelled orders, including those with a null status."""
    return ~normalize_text("status").eqNullSafe(CANCELLED)


def with_measures(orders: DataFrame) -> DataFrame:
    """Add ``units`` and exact ``revenue`` to each order, treating nulls as zero."""
    units = F.coalesce("quantity", F.lit(0)).cast("bigint")
    return orders.withColumns(
        {"units": units, "revenue": money_or_zero(F.col("total_amount"))}
    )


def current_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return all current orders with ``columns``, ``is_sale``, ``units`` and ``revenue``."""
    current = get_current_rows(
        orders, ORDERS, *columns, "quantity", "total_amount", "status"
    )
    return with_measures(current).select(
        *columns, is_sale().alias("is_sale"), "units", "revenue"
    )


def get_sales(orders: DataFrame, *columns: str) -> DataFrame:
    """Return current non-cancelled orders with ``columns``, ``units`` and ``revenue``."""
    return current_orders(orders, *columns).filter("is_sale").drop("is_sale")


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions for ``order_count``, ``units`` and ``revenue``."""
    return [
        F.count("*").alias("order_count"),
        *(F.sum(c).alias(c) for c in ("units", "revenue")),
    ]


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` from the current product record, or null if the product is unknown."""
    return lookup_join(
        df, get_current_rows(products, PRODUCTS, "category"), PRODUCTS.id
    )


def compute_rfm_measures(orders: DataFrame, report_date: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``revenue`` per buyer as of ``report_date``."""
    return (
        get_sales(orders, "customer_id", "order_date")
        .filter(F.col("order_date") <= report_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(report_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.sum("revenue").alias("revenue"),
        )
    )
