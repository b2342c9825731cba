"""Jobs that initialize a mart from a data directory's raw tables and update it from bronze.

Tables are written under ``output_dir``, or to a new directory under ``spark.checkpoint.dir`` if
none is given. Existing tables are not reinitialized, and later runs merge only the batches that
are new or have grown since they were last merged.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.defaults import HISTORY_CUTOFF, RUN_TIME
from tillstone.feeds import (
    ALL_COLUMNS,
    CUSTOMERS,
    DIMENSION_FEEDS,
    FEEDS,
    ORDERS,
    PRODUCTS,
    Feed,
)
from tillstone.maintenance import dimensions, erasure, facts, housekeeping
from tillstone.maintenance.current_star import CurrentStar
from tillstone.operators.batches import union_all_columns
from tillstone.operators.cleaning import clean, to_silver
from tillstone.operators.star import COMPRESSION, build_key_map
from tillstone.operators.versions import get_current_rows
from tillstone.plans.modelling import build_dimension
from tillstone.plans.refining import backfill, refine_feeds
from tillstone.runtime import run_concurrently, create_local_dataframe, union_all
from tillstone.scratch import materialize, resolve_output_dir, short_lived
from tillstone.sources.bronze import TableBronzeSource
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.tables import read_all_raw, read_bronze, read_raw
from tillstone.sources.versioned import VersionedTable, overwrite_table
from tillstone.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def current_star_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build marts from the latest raw row per id and return their flat export for dashboards."""
    star = CurrentStar(spark, f"{resolve_output_dir(spark, output_dir)}/current")
    return star.build_and_export(read_all_raw(spark, data_dir), run_time)


def repair_late_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fill the fact's null keys from customers and products that came late, and list them all."""
    star = CurrentStar(spark, f"{resolve_output_dir(spark, output_dir)}/current")
    if not star.tables[ORDERS].exists():
        star.build(read_all_raw(spark, data_dir), run_time)
    incoming_dfs = {
        feed: clean(read_bronze(spark, data_dir, feed), feed)
        for feed in DIMENSION_FEEDS
    }
    return star.repair(incoming_dfs, run_time)


def upsert_dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert bronze customer batches into the customer dimension, oldest first."""
    bronze = TableBronzeSource(spark, data_dir, [CUSTOMERS])
    table = _open_merge_target(spark, output_dir, CUSTOMERS)
    if not table.exists():
        table.replace(
            dimensions.build_initial_customers(read_raw(spark, data_dir, CUSTOMERS))
        )
    for batch_id, revision in _list_unmerged_batches(bronze, CUSTOMERS, table):
        batch_df = clean(bronze.read(CUSTOMERS, [batch_id]), CUSTOMERS)
        dimensions.merge_customers(table, batch_df, {batch_id: revision})
    return table.read()


def sync_dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each catalogue snapshot to the product dimension, marking missing products inactive."""
    bronze = TableBronzeSource(spark, data_dir, [PRODUCTS])
    table = _open_merge_target(spark, output_dir, PRODUCTS)
    if not table.exists():
        table.replace(
            dimensions.build_initial_products(read_raw(spark, data_dir, PRODUCTS))
        )
    for batch_id, revision in _list_unmerged_batches(bronze, PRODUCTS, table):
        catalogue_df = clean(bronze.read(PRODUCTS, [batch_id]), PRODUCTS)
        dimensions.sync_products(table, catalogue_df, batch_id, revision)
    return table.read()


def upsert_fact_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert bronze order batches into the fact table, keeping one row per order."""

    def load_key_map(feed: Feed) -> DataFrame:
        return materialize(
            build_key_map(_read_all_batches(spark, data_dir, feed), feed)
        )

    @cache
    def get_key_maps() -> dict[Feed, DataFrame]:
        return run_concurrently(spark, load_key_map, DIMENSION_FEEDS)

    bronze = TableBronzeSource(spark, data_dir, [ORDERS])
    table = _open_merge_target(spark, output_dir, ORDERS)
    if not table.exists():
        table.replace(
            facts.build_current_fact(read_raw(spark, data_dir, ORDERS), get_key_maps())
        )
    unmerged_batches = dict(_list_unmerged_batches(bronze, ORDERS, table))
    if not unmerged_batches:
        return table.read()
    with short_lived(spark):
        pending_df = to_silver(bronze.read(ORDERS, unmerged_batches), ORDERS, run_time)
        backlog = facts.look_up_backlog(
            table, pending_df, get_key_maps(), min(unmerged_batches)
        )
        for batch_id, revision in unmerged_batches.items():
            batch_df = to_silver(bronze.read(ORDERS, [batch_id]), ORDERS, run_time)
            facts.merge_orders(
                table, batch_df, get_key_maps(), {batch_id: revision}, backlog
            )
    return table.read()


def rollback_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load raw and current orders, roll back a batch (default: latest) and return the changes."""
    root = resolve_output_dir(spark, output_dir)
    orders_df = read_raw(spark, data_dir, ORDERS)
    warehouse = Warehouse(spark, f"{root}/warehouse").open()
    current_table = VersionedTable(
        spark, f"{root}/current_orders", keys=[ORDERS.id], bucketed=True
    )
    if not current_table.exists():
        warehouse.write_raw(ORDERS, orders_df)
        current_table.replace(get_current_rows(warehouse.read_raw(ORDERS), ORDERS))

    target_batch_id = (
        max(warehouse.loaded_batches(ORDERS), default=None)
        if batch_id is None
        else batch_id
    )
    if target_batch_id is None:
        return create_local_dataframe(spark, [], facts.WITHDRAWAL_SCHEMA)
    return facts.withdraw_batch(warehouse, current_table, target_batch_id)


def customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's email, phone number and city."""
    customers_df = _read_all_batches(spark, data_dir, CUSTOMERS)
    history_df = dimensions.build_scd2_dimension(
        customers_df, CUSTOMERS, ["email", "phone_number", "city"]
    )
    return overwrite_table(
        history_df, f"{resolve_output_dir(spark, output_dir)}/customer_history"
    )


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's list price."""
    history_df = dimensions.build_scd2_dimension(
        _read_all_batches(spark, data_dir, PRODUCTS), PRODUCTS, ["price"]
    )
    return overwrite_table(
        history_df, f"{resolve_output_dir(spark, output_dir)}/product_price_history"
    )


def expire_raw_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = HISTORY_CUTOFF,
) -> DataFrame:
    """Load the raw tables, then archive and return the versions superseded before ``cutoff``."""
    warehouse = _create_loaded_warehouse(
        spark, data_dir, resolve_output_dir(spark, output_dir), FEEDS
    )
    housekeeping.expire_history(warehouse, cutoff)
    archived_df = union_all_columns(
        {feed: warehouse.archive.read(feed) for feed in FEEDS}
    )
    return archived_df.select("entity", *ALL_COLUMNS, "batch_id", "processed_at")


def erase_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load customers, mask PII of closed accounts, replay a batch and return each layer's rows."""
    root = resolve_output_dir(spark, output_dir)
    bronze = TableBronzeSource(spark, data_dir, [CUSTOMERS])
    silver = ParquetLayer(spark, f"{root}/silver")
    warehouse = _create_loaded_warehouse(spark, data_dir, root, [CUSTOMERS])
    if not warehouse.mart(CUSTOMERS).exists():
        backfill(bronze, silver, run_time, [CUSTOMERS])
        build_dimension(warehouse, CUSTOMERS, run_time)

    all_customers_df = _read_all_batches(spark, data_dir, CUSTOMERS)
    closed_ids_df = erasure.find_closed_accounts(
        all_customers_df, bronze.read(CUSTOMERS)
    )
    logger.info(
        "Rows erased: %s", erasure.erase_customers(closed_ids_df, silver, warehouse)
    )
    for batch_id in bronze.batch_ids(CUSTOMERS)[:1]:
        refine_feeds(bronze, silver, run_time, batch_id, [CUSTOMERS])

    layer_readers = {
        "silver": silver.read,
        "raw": warehouse.read_raw,
        "mart": warehouse.read_mart,
    }
    layer_dfs = (
        read(CUSTOMERS).withColumn("layer", F.lit(name))
        for name, read in layer_readers.items()
    )
    return union_all(layer_dfs, fill_missing=True).select(
        "layer", *CUSTOMERS.columns, "batch_id"
    )


def _create_loaded_warehouse(
    spark: SparkSession, data_dir: str, root: str, feeds: Sequence[Feed]
) -> Warehouse:
    warehouse = Warehouse(spark, f"{root}/warehouse").open()

    def load_raw_if_missing(feed: Feed) -> None:
        if not warehouse.loaded_batches(feed):
            warehouse.write_raw(feed, read_raw(spark, data_dir, feed))

    run_concurrently(spark, load_raw_if_missing, feeds)
    return warehouse


def _list_unmerged_batches(
    bronze: TableBronzeSource, feed: Feed, table: VersionedTable
) -> list[tuple[str, int]]:
    bronze_batches = {
        (batch_id, bronze.revision(batch_id)) for batch_id in bronze.batch_ids(feed)
    }
    return sorted(bronze_batches - table.merged_batches().items())


def _read_all_batches(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    cleaned_df = clean(read_bronze(spark, data_dir, feed), feed)
    return read_raw(spark, data_dir, feed).drop("processed_at").unionByName(cleaned_df)


def _open_merge_target(
    spark: SparkSession, output_dir: str | None, feed: Feed
) -> VersionedTable:
    root = f"{resolve_output_dir(spark, output_dir)}/merged/{feed.mart}"
    return VersionedTable(
        spark, root, keys=[feed.id], bucketed=True, compression=COMPRESSION
    )
