"""Reports on current order state and changes across batches.

Order history is first deduplicated to one row per order and batch to bound window partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import CANCELLED, DELIVERED, ORDERS, PENDING, SHIPPED
from tillstone.functions.clock import month_start
from tillstone.functions.money import finite_or_null, money_or_zero, safe_divide
from tillstone.operators.joins import as_of_join
from tillstone.operators.sales import is_sale
from tillstone.operators.star import apply_staging_rules
from tillstone.operators.versions import (
    deduplicate_per_batch,
    get_current_rows,
    greatest_per_group,
)


def summarize_order_statuses(orders: DataFrame) -> DataFrame:
    """Return order counts by status and the open backlog per shipping city and payment method."""
    status = F.col("status")
    counts = {
        name: F.count_if(status == name)
        for name in (DELIVERED, SHIPPED, PENDING, CANCELLED)
    }
    is_open = status.isin(PENDING, SHIPPED)
    open_amount = money_or_zero(F.when(is_open, F.col("total_amount")))
    return (
        apply_staging_rules(
            get_current_rows(orders, ORDERS, *ORDERS.attributes), ORDERS
        )
        .groupBy("shipping_city", "payment_method")
        .agg(
            F.count("*").alias("order_count"),
            *(count.alias(name) for name, count in counts.items()),
            (F.count("*") - sum(counts.values())).alias("other_status"),
            safe_divide(counts[CANCELLED], F.count("*")).alias("cancel_rate"),
            F.sum(open_amount).cast("double").alias("open_amount"),
            F.min(F.when(is_open, F.col("order_date"))).alias("oldest_open_date"),
        )
    )


def join_list_price_as_of_order(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Join each current order to the latest list price loaded as of its order date."""
    price_history = products.filter(F.isnotnull("product_id")).select(
        "product_id",
        F.col("processed_at").cast("date").alias("known_on"),
        "processed_at",
        F.col("batch_id").alias("price_batch"),
        F.col("price").alias("list_price"),
    )
    daily_prices = greatest_per_group(
        price_history,
        ["product_id", "known_on"],
        ["processed_at", "price_batch", "list_price"],
    )
    current = get_current_rows(orders, ORDERS, "product_id", "order_date", "unit_price")
    unit_price = finite_or_null(F.col("unit_price"))
    list_price = finite_or_null(F.col("list_price"))
    return as_of_join(
        current, daily_prices, "product_id", at="order_date", since="known_on"
    ).select(
        *current.columns,
        "price_batch",
        "list_price",
        F.when(list_price > 0, safe_divide(unit_price, list_price)).alias("paid_ratio"),
    )


def compute_sales_restatements(orders: DataFrame) -> DataFrame:
    """Compute each batch's net change to monthly sales counts and revenue.

    An order version is valid from its own batch until the batch that supersedes it. Emitting a +1
    entry for the former and a -1 entry for the latter yields all batch deltas in a single pass.
    """

    def build_entry(batch_column: str, sign: int) -> Column:
        return F.struct(
            F.col(batch_column).alias("batch_id"), F.lit(sign).alias("sign")
        )

    next_batch_id = F.lead("batch_id").over(
        Window.partitionBy("order_id").orderBy("batch_id")
    )
    first_batch_id = F.min("batch_id").over(Window.partitionBy("order_month"))
    return (
        deduplicate_per_batch(orders, ORDERS, "order_date", "total_amount", "status")
        .withColumn("replaced_in", next_batch_id)
        .filter(is_sale())
        .select(
            month_start("order_date").alias("order_month"),
            money_or_zero(F.col("total_amount")).alias("revenue"),
            F.inline(
                F.array(build_entry("batch_id", 1), build_entry("replaced_in", -1))
            ),
        )
        .filter(F.isnotnull("batch_id"))
        .groupBy("batch_id", "order_month")
        .agg(
            F.sum("sign").alias("order_change"),
            F.sum(F.col("revenue") * F.col("sign")).alias("revenue_change"),
        )
        .filter((F.col("order_change") != 0) | (F.col("revenue_change") != 0))
        .withColumn("revenue_change", F.col("revenue_change").cast("double"))
        .withColumn("is_restatement", F.col("batch_id") > first_batch_id)
    )


def compute_status_transitions(orders: DataFrame) -> DataFrame:
    """Count order status transitions and measure the days spent in the previous status."""
    order_window = Window.partitionBy("order_id").orderBy("batch_id")
    processed_date = F.col("processed_at").cast("date")
    return (
        apply_staging_rules(deduplicate_per_batch(orders, ORDERS), ORDERS)
        .filter(F.isnotnull("status"))
        .withColumn("from_status", F.lag("status").over(order_window))
        .filter(~F.col("status").eqNullSafe(F.col("from_status")))
        .withColumn(
            "days", F.datediff(processed_date, F.lag(processed_date).over(order_window))
        )
        .filter(F.isnotnull("from_status"))
        .groupBy("from_status", F.col("status").alias("to_status"))
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("order_id").alias("order_count"),
            safe_divide(F.sum("days"), F.count("*")).alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )
