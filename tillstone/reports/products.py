"""Product and supplier reports.

Orders are aggregated per product before being joined to the product dimension, so best-sellers
cannot skew the joins.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import PRODUCTS
from tillstone.functions.clock import month_start
from tillstone.functions.money import high_precision_money, safe_divide
from tillstone.operators.cooccurrence import find_top_cooccurrences
from tillstone.operators.ordering import with_running_totals
from tillstone.operators.sales import current_orders, get_sales, sales_aggregates
from tillstone.operators.star import apply_staging_rules
from tillstone.operators.versions import get_current_rows, top_per_group

COVER_DAYS = 28

# A product qualifies for a class if higher-ranked products total less than this percentage of revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def rank_best_sellers(
    orders: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue per category and month, breaking ties by ID."""
    monthly_sales = (
        get_sales(orders, "product_id", "order_date")
        .filter(F.isnotnull("order_date"))
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(*sales_aggregates())
        .join(_get_current_products(products, "product_name", "category"), "product_id")
    )
    group_columns = ["order_month", "category"]
    sort_order = [F.desc("revenue"), F.asc("product_id")]
    top_products = top_per_group(
        monthly_sales, group_columns, sort_order, count, "sales_rank"
    )
    return top_products.select(
        *group_columns,
        "sales_rank",
        "product_id",
        "product_name",
        "order_count",
        "units",
        F.col("revenue").cast("double"),
    )


def summarize_suppliers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate product counts, stock value, orders, revenue and cancellation rate by supplier."""
    demand = (
        current_orders(orders, "product_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~F.col("is_sale")).alias("cancelled"),
            F.sum(F.when(F.col("is_sale"), F.col("revenue"))).alias("revenue"),
        )
    )
    price = F.col("price")
    stock = F.col("stock_quantity")
    stock_value = F.when((price > 0) & (stock > 0), high_precision_money(price) * stock)
    return (
        _get_current_products(products, "price", "stock_quantity", "supplier")
        .join(demand, "product_id", "left")
        .groupBy("supplier")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(stock <= 0).alias("out_of_stock"),
            F.sum(stock_value).cast("double").alias("stock_value"),
            F.sum("orders").alias("order_count"),
            F.sum("revenue").cast("double").alias("revenue"),
            safe_divide(F.sum("cancelled"), F.sum("orders")).alias("cancel_rate"),
        )
        .fillna(0, ["stock_value", "order_count", "revenue"])
    )


def compute_days_of_cover(
    orders: DataFrame, products: DataFrame, report_date: date
) -> DataFrame:
    """Compute days of stock cover per product from sales in the 28 days ending on ``report_date``."""
    is_recent = F.col("order_date") > report_date - timedelta(days=COVER_DAYS)
    demand = (
        get_sales(orders, "product_id", "order_date")
        .filter(F.col("order_date") <= report_date)
        .groupBy("product_id")
        .agg(
            F.sum(F.when(is_recent, F.col("units"))).alias("units_28d"),
            F.max("order_date").alias("last_sale_date"),
        )
    )
    stock = F.col("stock_quantity").cast("bigint")
    units = F.col("units_28d")
    in_stock = F.when(stock < 0, 0).otherwise(stock)
    return (
        _get_current_products(products, "category", "stock_quantity")
        .join(demand, "product_id", "left")
        .fillna(0, ["units_28d"])
        .withColumn(
            "days_of_cover",
            F.when(units > 0, safe_divide(COVER_DAYS * in_stock, units)),
        )
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them using :data:`ABC_THRESHOLDS`."""
    product_revenue = (
        get_sales(orders, "product_id")
        .filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    revenue = F.col("revenue")
    preceding = F.col("revenue_before")
    total = F.col("revenue_total")
    ranked = with_running_totals(
        product_revenue,
        [revenue.desc(), F.asc("product_id")],
        {"products": F.lit(1), "revenue": revenue},
    )
    classes = [
        F.when(preceding * 100 < total * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_id",
        (F.col("products_before") + 1).alias("sales_rank"),
        revenue.cast("double"),
        safe_divide(preceding + revenue, total).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def compute_product_affinity(
    orders: DataFrame, count: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return each product's top ``count`` co-purchased products, ranked by shared buyers.

    All customers are included, regardless of purchase volume. ``confidence`` is the share of the
    product's buyers who also bought the partner product. ``lift`` divides that by the share of all
    buyers who bought the partner product.
    """
    purchases = get_sales(orders, "customer_id", "product_id").filter(
        F.isnotnull("product_id")
    )
    basket_items = purchases.withColumnsRenamed(
        {"customer_id": "basket", "product_id": "item"}
    )
    confidence = safe_divide(F.col("shared"), F.col("item_baskets"))
    return find_top_cooccurrences(basket_items, count, min_shared).select(
        F.col("item").alias("product_id"),
        F.col("rank").alias("partner_rank"),
        F.col("partner").alias("partner_id"),
        F.col("shared").alias("shared_buyers"),
        confidence.alias("confidence"),
        safe_divide(
            confidence, safe_divide(F.col("partner_baskets"), F.col("all_baskets"))
        ).alias("lift"),
    )


def _get_current_products(products: DataFrame, *columns: str) -> DataFrame:
    return apply_staging_rules(get_current_rows(products, PRODUCTS, *columns), PRODUCTS)
