"""Erase customer PII (names and contact details) from all layers downstream of bronze."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS
from tillstone.maintenance.housekeeping import make_checksum_audit
from tillstone.operators.batches import get_batch_sizes
from tillstone.operators.masking import (
    PERSONAL_COLUMNS,
    mask_personal_data,
    find_unmasked_rows,
)
from tillstone.scratch import materialize
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.rewriting import Rewriter
from tillstone.sources.warehouse import Warehouse


def erase_customers(
    ids_df: DataFrame, silver: ParquetLayer, warehouse: Warehouse
) -> dict[str, int]:
    """Mask PII for each ``customer_id`` in ``ids_df`` and return masked row counts by layer.

    The ids are recorded first, so that all later writes to silver and raw mask them. Every batch
    and stored dimension version that still contains PII for any recorded id is then rewritten.
    Rerunning is therefore a no-op, or completes an interrupted run. No rows are deleted, and
    bronze is left unchanged.
    """
    requested_ids_df = materialize(ids_df.select(CUSTOMERS.id).dropna().distinct())
    for layer in (silver, warehouse):
        recorded_ids_df = (
            layer.erased.read() if layer.erased.exists() else requested_ids_df.limit(0)
        )
        new_ids_df = requested_ids_df.join(recorded_ids_df, CUSTOMERS.id, "left_anti")
        if not (layer.erased.exists() and new_ids_df.isEmpty()):
            layer.erased.merge(new_ids_df)

    erased_ids_df = warehouse.erased.read()
    counts = {
        "silver": _erase_batches(Rewriter(silver, CUSTOMERS).recover(), erased_ids_df)
    }
    with warehouse.rewriting(CUSTOMERS) as rewriter:
        counts["raw"] = _erase_batches(rewriter, erased_ids_df)
    archive_rewriters = warehouse.unlisted_copies(CUSTOMERS)
    counts["archive"] = sum(
        _erase_batches(rewriter, erased_ids_df) for rewriter in archive_rewriters
    )
    return counts | {"mart": _erase_dimension(warehouse, erased_ids_df)}


def find_closed_accounts(customers_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return the ids in ``customers_df`` that are missing from the latest full snapshot."""
    latest_batch_id = snapshots_df.select(F.max("batch_id")).first()[0]
    active_ids_df = (
        snapshots_df.filter(F.col("batch_id") == latest_batch_id)
        .select(CUSTOMERS.id)
        .distinct()
    )
    known_ids_df = (
        customers_df.filter(F.lit(latest_batch_id is not None))
        .select(CUSTOMERS.id)
        .dropna()
        .distinct()
    )
    return known_ids_df.join(active_ids_df, CUSTOMERS.id, "left_anti")


def _erase_batches(rewriter: Rewriter, erased_ids_df: DataFrame) -> int:
    unmasked_counts = get_batch_sizes(
        find_unmasked_rows(rewriter.layer.read(CUSTOMERS), erased_ids_df)
    )
    if unmasked_counts:
        df = rewriter.layer.read(CUSTOMERS, unmasked_counts)
        audit = make_checksum_audit(df.drop(*PERSONAL_COLUMNS))
        rewriter.rewrite(mask_personal_data(df, erased_ids_df), unmasked_counts, audit)
    _erase_unused_copies(rewriter.drafts(), erased_ids_df)
    return sum(unmasked_counts.values())


def _erase_dimension(warehouse: Warehouse, erased_ids_df: DataFrame) -> int:
    mart = warehouse.mart(CUSTOMERS)
    if not mart.exists():
        return 0
    unmasked_count = find_unmasked_rows(mart.read(), erased_ids_df).count()
    if unmasked_count:
        warehouse.publish_mart(
            CUSTOMERS, mask_personal_data(mart.read(), erased_ids_df)
        )
    _erase_unused_copies(set(mart.folders()) - {mart.location()}, erased_ids_df)
    return unmasked_count


def _erase_unused_copies(paths: Iterable[str], erased_ids_df: DataFrame) -> None:
    """Mask PII in place in directories that readers no longer use, keeping all rows."""
    spark = erased_ids_df.sparkSession
    pii_schema = ", ".join(
        f"{name} string" for name in (CUSTOMERS.id, *PERSONAL_COLUMNS)
    )
    for path in paths:
        if not find_unmasked_rows(
            spark.read.schema(pii_schema).parquet(path), erased_ids_df
        ).isEmpty():
            masked_df = materialize(
                mask_personal_data(spark.read.parquet(path), erased_ids_df)
            )
            masked_df.write.mode("overwrite").parquet(path)
