"""Data freshness and arrival delay metrics."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import ORDERS, Feed
from tillstone.functions.clock import timestamp_literal
from tillstone.functions.money import safe_divide
from tillstone.operators.batches import union_shared_columns
from tillstone.operators.cleaning import has_required_keys

# A feed is stale when its last load is older than this multiple of its average batch interval.
STALE_AFTER_GAPS = 2

# Inclusive upper bound, in days, of each delay bucket except the final, open-ended one.
DELAY_BANDS = {
    "dated_ahead": -1,
    "within_week": 7,
    "within_month": 31,
    "within_quarter": 92,
}


def measure_freshness(raw: Mapping[Feed, DataFrame], run_time: datetime) -> DataFrame:
    """Compare the time since each feed's last load with its average batch interval."""
    hours_since_load = (
        F.timestamp_diff("SECOND", F.max("loaded_at"), timestamp_literal(run_time))
        / 3600
    )
    span_hours = (
        F.timestamp_diff("SECOND", F.min("loaded_at"), F.max("loaded_at")) / 3600
    )
    avg_interval_hours = safe_divide(span_hours, F.count("*") - 1)
    return (
        union_shared_columns(raw, "batch_id", "processed_at")
        .groupBy("entity", "batch_id")
        .agg(F.max("processed_at").alias("loaded_at"))
        .groupBy("entity")
        .agg(
            F.max("batch_id").alias("last_batch"),
            F.max("loaded_at").alias("last_loaded_at"),
            hours_since_load.alias("hours_since"),
            avg_interval_hours.alias("usual_gap_hours"),
            (hours_since_load > STALE_AFTER_GAPS * avg_interval_hours).alias(
                "is_stale"
            ),
        )
    )


def measure_arrival_delays(orders: DataFrame) -> DataFrame:
    """Bucket the orders first seen in each batch by the delay from order date to ingestion.

    This shows how long a month must stay open to capture late-arriving sales.
    """
    first_seen = F.min(F.struct("batch_id", "processed_at", "order_date")).alias(
        "first"
    )
    delay_days = F.datediff(
        F.col("first.processed_at").cast("date"), "first.order_date"
    )
    bucket_cases = [
        F.when(delay_days <= limit, name) for name, limit in DELAY_BANDS.items()
    ]
    bucket = F.coalesce(
        F.when(delay_days.isNull(), "undated"), *bucket_cases, F.lit("later")
    )
    return (
        orders.filter(has_required_keys(ORDERS))
        .groupBy(ORDERS.id)
        .agg(first_seen)
        .groupBy("first.batch_id", bucket.alias("delay"))
        .agg(F.count("*").alias("order_count"), F.max(delay_days).alias("max_days"))
    )
