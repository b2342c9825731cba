"""Data quality jobs for the tables in a data directory.

Jobs that write tables store them under ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstone.defaults import RUN_TIME
from tillstone.feeds import DIMENSION_FEEDS, FEEDS, ORDERS
from tillstone.operators.batches import is_in_latest_batch
from tillstone.operators.cleaning import clean
from tillstone.operators.star import build_weighted_marts, with_surrogate_key
from tillstone.quality import (
    batches,
    files,
    marts,
    orders,
    profiles,
    timeliness,
    values,
)
from tillstone.runtime import union_all
from tillstone.scratch import resolve_output_dir
from tillstone.sources.tables import (
    read_all_bronze,
    read_all_raw,
    read_bronze,
    read_dropped_lines,
    read_raw,
)


def csv_scan_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest only files with a valid header and no corrupt records, and report on every file."""
    root = f"{resolve_output_dir(spark, output_dir)}/accepted_files"
    return files.ingest_accepted_files(read_dropped_lines(spark, data_dir), root)


def quarantine_corrupt_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid records and return corrupt ones with their location and rejection reason."""
    root = f"{resolve_output_dir(spark, output_dir)}/sound_records"
    return files.ingest_valid_records(read_dropped_lines(spark, data_dir), root).drop(
        "batch_id"
    )


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all incoming records by header name, so reordered columns are mapped correctly."""
    lines = read_dropped_lines(spark, data_dir)
    return union_all(
        (files.parse_records_by_header(lines, feed) for feed in FEEDS),
        fill_missing=True,
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level differences between each incoming file's header and its feed schema."""
    return files.compare_headers(read_dropped_lines(spark, data_dir))


def batch_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bronze batches with their sizes and flag the one the next run will process."""
    return batches.catalog(read_all_bronze(spark, data_dir))


def parse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's date and price formats and the number of values that fail to parse."""
    return batches.profile_formats(read_all_bronze(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order row counts and amounts per batch across bronze, silver and the fact table."""
    return batches.reconcile_orders(read_all_bronze(spark, data_dir))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between consecutive order batches."""
    return batches.measure_drift(clean(read_bronze(spark, data_dir, ORDERS), ORDERS))


def batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff full customer and product snapshots into a log of added, removed and changed IDs."""
    return union_all(
        batches.build_change_log(clean(read_bronze(spark, data_dir, feed), feed), feed)
        for feed in DIMENSION_FEEDS
    )


def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 checks on each bronze batch separately to identify when bad data arrived."""
    return marts.check_each_batch(read_all_bronze(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that fail the uniqueness checks on marts built from all raw batches."""
    return marts.find_uniqueness_failures(
        build_weighted_marts(read_all_raw(spark, data_dir))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that fail the not-null checks on marts built from all raw batches."""
    return marts.find_null_failures(build_weighted_marts(read_all_raw(spark, data_dir)))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact rows that would be orphaned by rebuilding dimensions from the latest snapshots."""
    models = build_weighted_marts(read_all_raw(spark, data_dir))
    for feed in DIMENSION_FEEDS:
        snapshots = read_bronze(spark, data_dir, feed)
        latest_snapshot = snapshots.filter(is_in_latest_batch(snapshots))
        models[feed.mart] = with_surrogate_key(clean(latest_snapshot, feed), feed)
    return marts.find_relationship_failures(models)


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current orders whose total is missing or differs from quantity times unit price."""
    return orders.find_mismatched_amounts(read_raw(spark, data_dir, ORDERS))


def orphan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned customer and product IDs with their order count, amount and likely match."""
    return orders.find_unknown_ids(read_all_raw(spark, data_dir))


def quarantine_bad_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a validated fact table and return quarantined rows with their rejection reasons."""
    gate = orders.OrderQualityGate(
        spark, f"{resolve_output_dir(spark, output_dir)}/gated_orders"
    )
    gate.publish(read_all_raw(spark, data_dir))
    return gate.quarantine()


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current rows that violate business rules, such as a login before signup."""
    return union_all(
        values.count_rule_violations(read_raw(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city, category, supplier and payment method variants to their most frequent spelling."""
    return values.find_inconsistent_labels(read_all_raw(spark, data_dir))


def feed_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report when each raw table was last loaded and whether its next batch is overdue."""
    return timeliness.measure_freshness(read_all_raw(spark, data_dir), run_time)


def order_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between order date and ingestion for each batch's new orders."""
    return timeliness.measure_arrival_delays(read_raw(spark, data_dir, ORDERS))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per bronze batch: nulls, max length and approximate distinct count."""
    return union_all(
        profiles.profile_columns(read_bronze(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and shipping cities that hold 1% or more of the order rows."""
    columns = ["customer_id", "product_id", "shipping_city"]
    return profiles.find_heavy_hitters(read_raw(spark, data_dir, ORDERS), columns)
