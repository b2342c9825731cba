"""Modelling: publish the staging views, rebuild the star schema and run data quality checks."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import DIMENSION_FEEDS, FEEDS, ORDERS, Feed
from tillstone.operators import star
from tillstone.operators.checks import run_checks
from tillstone.runtime import run_concurrently, union_all
from tillstone.sources.warehouse import Warehouse


def build_dimension(
    warehouse: Warehouse, feed: Feed, run_time: datetime, batch_id: str | None = None
) -> DataFrame:
    """Publish a feed's staging view and rebuild its dimension table from it."""
    staging_df = warehouse.publish_staging(feed, batch_id)
    return warehouse.publish_mart(feed, star.dimension(staging_df, feed, run_time))


def build_star(
    warehouse: Warehouse, run_time: datetime, batch_id: str | None = None
) -> DataFrame:
    """Rebuild both dimensions, then rebuild and return the fact table, from one or all raw batches."""
    build_dim = partial(
        build_dimension, warehouse, run_time=run_time, batch_id=batch_id
    )
    dimensions = run_concurrently(warehouse.spark, build_dim, DIMENSION_FEEDS)
    orders_df = warehouse.publish_staging(ORDERS, batch_id)
    return warehouse.publish_mart(ORDERS, star.fact(orders_df, dimensions))


def check_marts(warehouse: Warehouse) -> DataFrame:
    """Run the 16 data quality checks on the stored marts, without rebuilding them."""
    return run_checks({feed.mart: warehouse.read_mart(feed) for feed in FEEDS})


def check_batch(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Run the 16 data quality checks on marts built from one raw batch, without publishing them."""
    raw_dfs = {
        feed: warehouse.read_raw(feed).filter(F.col("batch_id") == batch_id)
        for feed in FEEDS
    }
    return run_checks(star.build_weighted_marts(raw_dfs))


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Check the marts, and report row counts, distinct ids and check results for all six models."""

    def get_name_and_materialization(table_name: str) -> tuple[str, str]:
        table = warehouse.spark.catalog.getTable(table_name)
        return table.name, "view" if table.tableType == "VIEW" else "table"

    def describe_view(feed: Feed) -> DataFrame:
        model, materialization = get_name_and_materialization(
            warehouse.staging_name(feed)
        )
        return warehouse.read_staging(feed).agg(
            F.lit(model).alias("model"),
            F.lit(materialization).alias("materialized"),
            F.count("*").alias("row_count"),
            F.count_distinct(feed.id).alias("distinct_ids"),
            *(F.lit(0).alias(name) for name in ("checks_run", "checks_failed")),
        )

    # Reuse the row and key counts that the checks already compute; keys map one-to-one to ids.
    marts = {feed.mart: warehouse.read_mart(feed) for feed in FEEDS}
    map_args = [
        F.lit(value)
        for feed in FEEDS
        for value in get_name_and_materialization(warehouse.mart_name(feed))
    ]
    mart_summary_df = (
        run_checks(marts, count_values=True)
        .groupBy("model", F.create_map(map_args)[F.col("model")].alias("materialized"))
        .agg(
            F.max("model_rows").alias("row_count"),
            F.max("distinct_values").alias("distinct_ids"),
            F.count("*").cast("int").alias("checks_run"),
            F.count_if(~F.col("passed")).cast("int").alias("checks_failed"),
        )
    )
    return union_all([*map(describe_view, FEEDS), mart_summary_df])
