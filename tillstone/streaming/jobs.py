"""Jobs that stream all available data from a data directory and return their output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only the files
added to the source table since the last run. Without ``output_dir``, it starts from scratch in a
new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstone.feeds import DIMENSION_FEEDS, ORDERS, PRODUCTS
from tillstone.operators.star import build_key_map
from tillstone.scratch import resolve_output_dir
from tillstone.sources.tables import read_raw, stream_bronze, stream_dropped_lines
from tillstone.streaming.monitors import BatchReadiness, QualityMonitor
from tillstone.streaming.orders import CurrentOrders, DailySales, OrderVersions


def stream_batch_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream ``dropped_lines`` and emit one ready signal per batch that has all three feeds."""
    root = f"{resolve_output_dir(spark, output_dir)}/batch_readiness"
    return BatchReadiness(stream_dropped_lines(spark, data_dir), root).catch_up()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count data quality errors per order batch and flag batches above the error threshold."""
    root = f"{resolve_output_dir(spark, output_dir)}/quality_monitor"
    return QualityMonitor(stream_bronze(spark, data_dir, ORDERS), root).catch_up()


def stream_current_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each order, even when batches arrive out of order."""
    root = f"{resolve_output_dir(spark, output_dir)}/live_orders"
    return CurrentOrders(stream_bronze(spark, data_dir, ORDERS), root).catch_up()


def stream_order_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each new order version with its surrogate keys, dropping redelivered duplicates."""
    root = f"{resolve_output_dir(spark, output_dir)}/order_versions"
    key_maps = {
        feed: build_key_map(read_raw(spark, data_dir, feed), feed)
        for feed in DIMENSION_FEEDS
    }
    return OrderVersions(
        stream_bronze(spark, data_dir, ORDERS), key_maps, root
    ).catch_up()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily sales by category from new, corrected and cancelled orders."""
    root = f"{resolve_output_dir(spark, output_dir)}/live_daily_sales"
    products_df = read_raw(spark, data_dir, PRODUCTS)
    return DailySales(
        stream_bronze(spark, data_dir, ORDERS), products_df, root
    ).catch_up()
