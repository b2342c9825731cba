"""Merge batches into the customer and product dimensions, and build their SCD Type 2 history.

Each merge is idempotent and writes only changed rows. It can also record its batch as merged in
the table, so that the caller can skip it on later runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS, PRODUCTS, Feed
from tillstone.functions.keys import surrogate_key
from tillstone.operators.star import apply_staging_rules, with_surrogate_key
from tillstone.operators.versions import (
    deduplicate_per_batch,
    get_current_rows,
    get_current_rows_with_history,
)
from tillstone.sources.versioned import Batches, VersionedTable


def build_initial_customers(raw_df: DataFrame) -> DataFrame:
    """Build the initial customer dimension: each id's latest row, with its first and last batch."""
    latest_df = apply_staging_rules(
        get_current_rows_with_history(raw_df, CUSTOMERS), CUSTOMERS
    ).select(
        *CUSTOMERS.columns,
        F.col("first_batch").alias("created_batch"),
        F.col("batch_id").alias("updated_batch"),
    )
    return with_surrogate_key(latest_df, CUSTOMERS)


def merge_customers(
    dimension: VersionedTable,
    batch_df: DataFrame,
    batch_revisions: Batches | None = None,
) -> None:
    """Upsert a cleaned batch, updating a customer only if the incoming row is newer and differs."""
    existing_df = dimension.rows_for(batch_df).select(
        CUSTOMERS.id,
        "created_batch",
        "updated_batch",
        F.struct(*CUSTOMERS.attributes).alias("old"),
    )
    is_new = F.isnull("old")
    is_newer = F.col("batch_id") > F.col("updated_batch")
    has_changed = F.struct(*CUSTOMERS.attributes) != F.col("old")
    changes_df = (
        _stage_current_rows(batch_df, CUSTOMERS)
        .join(existing_df, CUSTOMERS.id, "left")
        .filter(is_new | (is_newer & has_changed))
        .select(
            *CUSTOMERS.columns,
            F.coalesce("created_batch", "batch_id").alias("created_batch"),
            F.col("batch_id").alias("updated_batch"),
        )
    )
    dimension.merge(with_surrogate_key(changes_df, CUSTOMERS), batches=batch_revisions)


def build_initial_products(raw_df: DataFrame) -> DataFrame:
    """Build the initial product dimension: each id's latest row, marked active."""
    latest_df = with_surrogate_key(
        _stage_current_rows(raw_df, PRODUCTS).select(*PRODUCTS.columns), PRODUCTS
    )
    return latest_df.withColumns(
        {"is_active": F.lit(True), "delisted_batch": F.lit(None).cast("string")}
    )


def sync_products(
    dimension: VersionedTable, catalogue_df: DataFrame, batch_id: str, revision: int = 0
) -> None:
    """Sync the dimension with a cleaned full snapshot of the catalogue.

    Products missing from the snapshot are soft-deleted as of ``batch_id``, because old orders still
    reference them, and are reactivated if they reappear. An out-of-order snapshot applies only the
    changes that would still be in effect had it arrived in order.
    """
    existing_df = dimension.read()

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(PRODUCTS.id, F.struct(*existing_df.columns).alias(name))

    def mark_delisted(row: Column, as_of: str) -> Column:
        return row.withField("is_active", F.lit(False)).withField(
            "delisted_batch", F.lit(as_of)
        )

    existing, incoming = F.col("old"), F.col("listed")
    next_batch_id = min(
        (b for b in dimension.merged_batches() if b > batch_id), default=None
    )
    if next_batch_id is None:
        merged_row = F.coalesce(
            incoming,
            F.when(existing["is_active"], mark_delisted(existing, batch_id)),
            existing,
        )
    else:
        not_seen_since = existing.isNull() | (
            existing["delisted_batch"] <= next_batch_id
        )
        backdated_row = F.when(
            existing["delisted_batch"] == next_batch_id,
            mark_delisted(existing, batch_id),
        )
        merged_row = F.coalesce(
            F.when(not_seen_since, mark_delisted(incoming, next_batch_id)),
            backdated_row,
            existing,
        )
    changes_df = (
        pack_as_struct(existing_df, "old")
        .join(
            pack_as_struct(build_initial_products(catalogue_df), "listed"),
            PRODUCTS.id,
            "full",
        )
        .filter(~merged_row.eqNullSafe(existing))
        .select(merged_row.alias("row"))
    )
    dimension.merge(changes_df.select("row.*"), batches={batch_id: revision})


def build_scd2_dimension(
    df: DataFrame, feed: Feed, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension with a new version whenever ``tracked_columns`` change.

    Rows are first deduplicated by id and batch, which bounds the size of each window partition.
    """
    version_window = Window.partitionBy(feed.id).orderBy("valid_from_batch")
    tracked_values = F.struct(*tracked_columns)
    valid_to = F.lead("valid_from_batch").over(version_window)
    return (
        apply_staging_rules(deduplicate_per_batch(df, feed, *tracked_columns), feed)
        .withColumnRenamed("batch_id", "valid_from_batch")
        .withColumn(
            "is_change",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(version_window)),
        )
        .filter("is_change")
        .select(
            feed.id,
            F.row_number().over(version_window).alias("version_no"),
            surrogate_key(feed.id, "valid_from_batch").alias("version_key"),
            *tracked_columns,
            "valid_from_batch",
            valid_to.alias("valid_to_batch"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _stage_current_rows(df: DataFrame, feed: Feed) -> DataFrame:
    return apply_staging_rules(
        get_current_rows(df, feed, *feed.attributes, "batch_id"), feed
    )
