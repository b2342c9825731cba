"""Reporting jobs for the raw tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import REPORT_DAY
from tillstone.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillstone.reports import customers, orders, products, sales
from tillstone.scratch import resolve_output_dir
from tillstone.sources.tables import read_raw
from tillstone.sources.versioned import overwrite_table


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily orders, buyers and revenue, with trailing-week and year-to-date totals."""
    return sales.aggregate_daily_sales(read_raw(spark, data_dir, ORDERS))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue, revenue share and growth for each category."""
    return sales.aggregate_monthly_category_sales(
        *_raw(spark, data_dir, ORDERS, PRODUCTS)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, category, city and payment method for dashboard queries."""
    return sales.cube(*_raw(spark, data_dir, ORDERS, CUSTOMERS, PRODUCTS))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and use them to estimate buyers per category and period."""
    sketches = sales.build_daily_buyer_sketches(
        *_raw(spark, data_dir, ORDERS, PRODUCTS)
    )
    stored = overwrite_table(
        sketches, f"{resolve_output_dir(spark, output_dir)}/daily_buyer_sketches"
    )
    return sales.estimate_buyers_by_period(stored)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate order value quantiles by month and payment method."""
    return sales.compute_order_value_quantiles(read_raw(spark, data_dir, ORDERS))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products per category and month."""
    return products.rank_best_sellers(*_raw(spark, data_dir, ORDERS, PRODUCTS))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suppliers by product range, stock value, revenue and cancellations."""
    return products.summarize_suppliers(*_raw(spark, data_dir, ORDERS, PRODUCTS))


def stock_cover(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Report each product's days of stock cover at its recent sales rate."""
    return products.compute_days_of_cover(
        *_raw(spark, data_dir, ORDERS, PRODUCTS), report_day
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by revenue contribution."""
    return products.assign_abc_classes(read_raw(spark, data_dir, ORDERS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's top five related products by number of shared buyers."""
    return products.compute_product_affinity(read_raw(spark, data_dir, ORDERS))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend, time to first purchase and favourite category."""
    return customers.build_customer_lifetime_summary(
        *_raw(spark, data_dir, ORDERS, CUSTOMERS, PRODUCTS)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(read_raw(spark, data_dir, ORDERS), report_day)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly purchase retention for each signup-month cohort."""
    return customers.compute_cohort_retention(*_raw(spark, data_dir, ORDERS, CUSTOMERS))


def monthly_buyer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly buyers and revenue by new, retained and won-back customers."""
    return customers.compute_monthly_buyer_lifecycle(read_raw(spark, data_dir, ORDERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into people or households by shared emails and phone numbers."""
    return customers.build_identity_clusters(read_raw(spark, data_dir, CUSTOMERS))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deliveries, cancellations and open orders by shipping city and payment method."""
    return orders.summarize_order_statuses(read_raw(spark, data_dir, ORDERS))


def orders_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's unit price with the list price as of its date to identify discounts."""
    return orders.join_list_price_as_of_order(*_raw(spark, data_dir, ORDERS, PRODUCTS))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each batch's new, late, corrected and cancelled orders changed monthly sales."""
    return orders.compute_sales_restatements(read_raw(spark, data_dir, ORDERS))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and report their duration in days."""
    return orders.compute_status_transitions(read_raw(spark, data_dir, ORDERS))


def _raw(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    return [read_raw(spark, data_dir, feed) for feed in feeds]
