"""Upsert order batches into a fact table, and roll back bad batches."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.errors import UnknownBatchError
from tillstone.feeds import ORDERS, Feed
from tillstone.functions.text import normalize_text
from tillstone.operators import star
from tillstone.operators.joins import hide_partitioning, lookup_join
from tillstone.operators.versions import get_current_rows
from tillstone.scratch import materialize, short_lived
from tillstone.sources.versioned import DELETED_COLUMN, Batches, VersionedTable
from tillstone.sources.warehouse import Warehouse

WITHDRAWAL_SCHEMA = (
    "order_id string, outcome string, withdrawn_status string, withdrawn_amount double, "
    "restored_batch string, restored_status string, restored_amount double"
)


class BacklogLookup(NamedTuple):
    """The special-case ids of pending orders, and the batch ids of their existing fact rows."""

    odd: star.SpecialCaseIds
    stored: DataFrame


def build_current_fact(
    orders_df: DataFrame,
    key_maps: Mapping[Feed, DataFrame],
    special_case_ids: star.SpecialCaseIds | None = None,
) -> DataFrame:
    """Build a fact table with one row per order. Ids must be unique in each of ``key_maps``."""
    return star.get_current_orders_with_keys(
        orders_df, key_maps, special_case_ids
    ).select(*star.FACT_COLUMNS)


def look_up_backlog(
    fact: VersionedTable,
    pending_df: DataFrame,
    key_maps: Mapping[Feed, DataFrame],
    oldest_batch: str = "",
) -> BacklogLookup:
    """Query the fact table and key maps once for all pending orders from ``oldest_batch`` onwards.

    The result can be reused for all pending batches if they are merged oldest first, since rows
    written by one batch never take precedence over the next. Existing rows from before
    ``oldest_batch`` are skipped for the same reason.
    """
    conflicting_df = fact.rows_for(pending_df).filter(F.col("batch_id") >= oldest_batch)
    existing_df = materialize(
        conflicting_df.select(ORDERS.id, F.col("batch_id").alias("stored_batch"))
    )
    return BacklogLookup(star.find_special_case_ids(pending_df, key_maps), existing_df)


def merge_orders(
    fact: VersionedTable,
    batch_df: DataFrame,
    key_maps: Mapping[Feed, DataFrame],
    batch_revisions: Batches | None = None,
    backlog: BacklogLookup | None = None,
) -> None:
    """Upsert silver orders, replacing existing rows only if they come from an older batch.

    Merges are idempotent and order-independent, except that batches sharing a ``backlog`` must be
    merged oldest first. The fact table records ``batch_revisions`` as merged, so that the caller
    can skip those batches on later runs.
    """
    with short_lived(fact.spark):
        special_case_ids, existing_df = backlog or look_up_backlog(
            fact, batch_df, key_maps
        )
        changes_df = (
            build_current_fact(batch_df, key_maps, special_case_ids)
            .join(hide_partitioning(existing_df), ORDERS.id, "left")
            .filter(
                F.isnull("stored_batch") | (F.col("batch_id") > F.col("stored_batch"))
            )
        )
        fact.merge(changes_df.select(*star.FACT_COLUMNS), batches=batch_revisions)


def withdraw_batch(
    warehouse: Warehouse, current_table: VersionedTable, batch_id: str
) -> DataFrame:
    """Roll back an order batch from the raw table and from ``current_table``.

    Each order whose current row came from the batch reverts to its latest remaining version, or is
    deleted if it has none. Returns those orders with their withdrawn and restored values. Rerunning
    completes an interrupted rollback and is otherwise a no-op.
    """
    if batch_id not in warehouse.loaded_batches(ORDERS):
        raise UnknownBatchError(f"No batch {batch_id} of orders has been loaded")
    withdrawn_df = current_table.read().filter(F.col("batch_id") == batch_id)
    remaining_df = warehouse.read_raw(ORDERS).filter(F.col("batch_id") != batch_id)
    prior_versions_df = lookup_join(remaining_df, withdrawn_df, ORDERS.id, "left_semi")
    restored_df = get_current_rows(hide_partitioning(prior_versions_df), ORDERS)
    withdrawn_values_df = withdrawn_df.select(
        ORDERS.id,
        normalize_text("status").alias("withdrawn_status"),
        F.col("total_amount").alias("withdrawn_amount"),
    )
    affected_df = materialize(withdrawn_values_df.join(restored_df, ORDERS.id, "left"))

    is_deleted = F.isnull("batch_id")
    if not affected_df.isEmpty():
        current_table.merge(
            affected_df.select(*restored_df.columns, is_deleted.alias(DELETED_COLUMN))
        )
    warehouse.clear_raw(ORDERS, batch_id)
    return affected_df.select(
        ORDERS.id,
        F.when(is_deleted, "deleted").otherwise("restored").alias("outcome"),
        "withdrawn_status",
        "withdrawn_amount",
        F.col("batch_id").alias("restored_batch"),
        normalize_text("status").alias("restored_status"),
        F.col("total_amount").alias("restored_amount"),
    )
