"""Jobs that process a data folder's bronze and raw tables through the pipeline layers.

Jobs write their tables under ``output_dir``, or to a new folder under
``spark.checkpoint.dir`` if none is given.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import REPLAY_TIME, RUN_TIME
from tillstone.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillstone.operators.batches import (
    summarise_completeness,
    is_in_latest_batch,
    union_all_columns,
    union_shared_columns,
)
from tillstone.plans.journal import RunStopped
from tillstone.plans.lakehouse import RAW_ORDERS, Lakehouse
from tillstone.plans.loading import count_raw_tables, load_missing_batches
from tillstone.plans.modelling import (
    build_dimension,
    build_star,
    check_marts,
    describe_models,
)
from tillstone.plans.refining import backfill, describe_stage
from tillstone.runtime import run_concurrently, create_local_dataframe
from tillstone.scratch import resolve_output_dir
from tillstone.sources.bronze import (
    CsvBronzeSource,
    TableBronzeSource,
    resolve_batch_id,
    list_complete_batches,
)
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.tables import (
    read_all_bronze,
    read_bronze,
    read_raw,
    get_table_path,
)
from tillstone.sources.warehouse import Warehouse


def bronze_land(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the bronze tables as CSV folders by feed and batch, and return the orders read back."""
    bronze = CsvBronzeSource(
        spark, f"{resolve_output_dir(spark, output_dir)}/bronze", multiline=True
    )
    run_concurrently(
        spark,
        lambda feed: bronze.write(feed, read_bronze(spark, data_dir, feed)),
        FEEDS,
    )
    return bronze.read(ORDERS)


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed batch is complete, and which feeds are missing."""
    return summarise_completeness(
        union_shared_columns(read_all_bronze(spark, data_dir), "batch_id")
    )


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next batch to process (the latest with orders) and whether it is complete."""
    is_latest = is_in_latest_batch(read_bronze(spark, data_dir, ORDERS))
    return landing_summary(spark, data_dir).filter(is_latest)


def batch_scan(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Union all three feeds for one batch (the latest by default), labelled by ``entity``.

    An unknown or incomplete batch raises an error. Before any orders have landed there is no
    latest batch, so the result is empty.
    """
    bronze = TableBronzeSource(spark, data_dir)
    has_batch = batch_id is not None or bronze.batch_ids(ORDERS)
    batch_ids = [resolve_batch_id(bronze, batch_id)] if has_batch else []
    return union_all_columns({feed: bronze.read(feed, batch_ids) for feed in FEEDS})


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill silver customers: parse dates, drop rows without an id, and add lineage columns."""
    return _backfilled(spark, data_dir, output_dir, run_time, [CUSTOMERS]).read(
        CUSTOMERS
    )


def silver_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill silver products: parse prices, drop rows without an id, and add lineage columns."""
    return _backfilled(spark, data_dir, output_dir, run_time, [PRODUCTS]).read(PRODUCTS)


def silver_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill silver orders: parse dates, normalize status, drop rows without ids, add lineage."""
    return _backfilled(spark, data_dir, output_dir, run_time, [ORDERS]).read(ORDERS)


def cleaned_row_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill silver for all feeds, and return the row counts collected during the write."""
    silver = ParquetLayer(spark, f"{resolve_output_dir(spark, output_dir)}/silver")
    row_counts = backfill(TableBronzeSource(spark, data_dir), silver, run_time)
    return _per_feed(spark, row_counts, "entity string, row_count bigint")


def stage_listing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill silver, register it as ``silver_stage``, and list the data available to load."""
    root = resolve_output_dir(spark, output_dir)
    stages = Warehouse(spark, f"{root}/warehouse").stages
    stages.create("silver_stage", _backfilled(spark, data_dir, root, run_time).root)
    return describe_stage(stages.open("silver_stage"))


def load_raw_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Reset the warehouse to the raw tables, load missing silver batches, and return row counts.

    The load runs twice to verify that it is idempotent, and ``rows_added`` covers both runs.
    """
    lakehouse = _lakehouse(spark, data_dir, output_dir)
    warehouse = lakehouse.warehouse
    warehouse.reset_raw()

    def load_feed(feed: Feed) -> int:
        warehouse.write_raw(feed, read_raw(spark, data_dir, feed))
        backfill(lakehouse.bronze, lakehouse.silver, run_time, [feed])
        return sum(
            load_missing_batches(lakehouse.silver, warehouse, [feed])[feed]
            for _ in range(2)
        )

    added_counts = run_concurrently(spark, load_feed, FEEDS)
    added_counts_df = _per_feed(
        spark, added_counts, "table_name string, rows_added bigint"
    )
    return count_raw_tables(warehouse).join(added_counts_df, "table_name")


def load_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows of the three raw tables."""
    return count_raw_tables(_over_raw(spark, data_dir, output_dir)).select(
        "table_name", "row_count"
    )


def replay_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    replay_time: datetime = REPLAY_TIME,
    batch_id: str | None = None,
) -> DataFrame:
    """Load all batches, replay one (by default the first with orders), and list layer contents."""
    lakehouse = _lakehouse(spark, data_dir, output_dir)
    backfill(lakehouse.bronze, lakehouse.silver, run_time)
    load_missing_batches(lakehouse.silver, lakehouse.warehouse)
    replay_batch_id = (
        min(lakehouse.bronze.batch_ids(ORDERS), default=None)
        if batch_id is None
        else batch_id
    )
    if replay_batch_id is not None:
        lakehouse.replay(replay_batch_id, replay_time)
    return lakehouse.layer_contents()


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Test recovery by interrupting the backlog load in its last batch, then resuming it.

    The run stops at the worst point: the batch's customers are in raw but its orders are not. The
    restarted run shares no state with the first except the stored files.
    """
    lakehouse = _lakehouse(spark, data_dir, output_dir)
    stop_at = (max(list_complete_batches(lakehouse.bronze), default=None), RAW_ORDERS)
    with suppress(RunStopped):
        lakehouse.run_backlog(
            run_time, stop_before=lambda batch_id, stage: (batch_id, stage) == stop_at
        )

    restarted = _lakehouse(spark, data_dir, lakehouse.root)
    for report in restarted.run_backlog(run_time):
        report.raise_if_broken()
    return restarted.load_status()


def stg_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of customers, with names trimmed and emails lowercased."""
    return _over_raw(spark, data_dir, output_dir, [CUSTOMERS]).publish_staging(
        CUSTOMERS
    )


def stg_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of products, with product and supplier names trimmed."""
    return _over_raw(spark, data_dir, output_dir, [PRODUCTS]).publish_staging(PRODUCTS)


def stg_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staging view of orders that have both ids, with statuses lowercased."""
    return _over_raw(spark, data_dir, output_dir, [ORDERS]).publish_staging(ORDERS)


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the customer dimension from all raw batches, with keys and audit columns."""
    return build_dimension(
        _over_raw(spark, data_dir, output_dir, [CUSTOMERS]), CUSTOMERS, run_time
    )


def dim_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the product dimension from all raw batches, with keys and audit columns."""
    return build_dimension(
        _over_raw(spark, data_dir, output_dir, [PRODUCTS]), PRODUCTS, run_time
    )


def fact_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the star schema from all raw batches, and return the order fact table."""
    return build_star(_over_raw(spark, data_dir, output_dir), run_time)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the staging views and the star schema, validate them, and report on each model."""
    warehouse = _over_raw(spark, data_dir, output_dir)
    build_star(warehouse, run_time)
    return describe_models(warehouse)


def quality_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild the star schema, and report the 16 data quality checks on the stored marts."""
    warehouse = _over_raw(spark, data_dir, output_dir)
    build_star(warehouse, run_time)
    return check_marts(warehouse).drop("model_rows")


def bronze_to_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process the latest landed batch through silver, raw and marts, and return its order fact."""
    lakehouse = _lakehouse(spark, data_dir, output_dir)
    return lakehouse.fact_after(lakehouse.run_batch(run_time))


def _backfilled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime,
    feeds: Sequence[Feed] = FEEDS,
) -> ParquetLayer:
    silver = ParquetLayer(spark, f"{resolve_output_dir(spark, output_dir)}/silver")
    backfill(TableBronzeSource(spark, data_dir), silver, run_time, feeds)
    return silver


def _lakehouse(spark: SparkSession, data_dir: str, output_dir: str | None) -> Lakehouse:
    return Lakehouse(
        spark,
        resolve_output_dir(spark, output_dir),
        bronze=TableBronzeSource(spark, data_dir),
    )


def _over_raw(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feeds: Sequence[Feed] = FEEDS,
) -> Warehouse:
    """Create a warehouse that reads the data folder's raw tables in place."""
    warehouse = Warehouse(
        spark, f"{resolve_output_dir(spark, output_dir)}/models"
    ).create_namespaces()
    for feed in feeds:
        warehouse.attach_raw(feed, get_table_path(data_dir, f"raw_{feed.name}"))
    return warehouse


def _per_feed(spark: SparkSession, counts: dict[Feed, int], schema: str) -> DataFrame:
    return create_local_dataframe(
        spark, [(feed.name, count) for feed, count in counts.items()], schema
    )
