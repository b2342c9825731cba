"""Streaming monitors for batch readiness and data quality. Their state is one row per batch."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import FEEDS, ORDERS, STATUSES
from tillstone.operators.cleaning import clean_values, has_required_keys
from tillstone.sources.versioned import VersionedTable
from tillstone.streaming.live_table import LiveTable
from tillstone.streaming.running import BATCH_STATE_CONFIG

ERROR_THRESHOLD_PERCENT = 5


class BatchReadiness(LiveTable):
    """Tracks each feed's first arrival time per batch, from a ``dropped_lines`` stream.

    Attributes:
        signals: Append-only table with one row per batch that has all three feeds.
    """

    keys = ("batch_id",)
    state = BATCH_STATE_CONFIG

    def __init__(self, source: DataFrame, root: str) -> None:
        super().__init__(source, root)
        self.signals = VersionedTable(self.spark, f"{root}/ready_signals")

    def transform(self, source: DataFrame) -> DataFrame:
        first_arrivals = {
            f"{feed.name}_at": F.min(
                F.when(F.col("entity") == feed.name, F.col("dropped_at"))
            )
            for feed in FEEDS
        }
        is_ready = reduce(
            and_, (arrival.isNotNull() for arrival in first_arrivals.values())
        )
        return (
            source.filter(F.col("entity").isin([feed.name for feed in FEEDS]))
            .groupBy("batch_id")
            .agg(
                *(arrival.alias(name) for name, arrival in first_arrivals.items()),
                is_ready.alias("is_ready"),
                F.when(is_ready, F.greatest(*first_arrivals.values())).alias(
                    "ready_at"
                ),
                F.count("*").alias("line_count"),
            )
        )

    def update(self, micro_batch_df: DataFrame, epoch_id: int) -> None:
        super().update(micro_batch_df, epoch_id)
        ready_df = self.read().filter("is_ready").select("batch_id", "ready_at")
        if self.signals.exists(before=epoch_id):
            ready_df = ready_df.join(
                self.signals.read(before=epoch_id), "batch_id", "left_anti"
            )
        self.signals.merge(ready_df, epoch_id)


class QualityMonitor(LiveTable):
    """Counts data quality errors per batch of bronze orders and flags high error rates."""

    keys = ("batch_id",)
    state = BATCH_STATE_CONFIG

    def transform(self, source: DataFrame) -> DataFrame:
        error_conditions = {
            "missing_keys": ~has_required_keys(ORDERS),
            "bad_dates": F.isnull("order_date"),
            "missing_amounts": F.isnull("total_amount"),
            "odd_statuses": F.isnull("status") | ~F.col("status").isin(*STATUSES),
        }
        error_conditions["faulty_rows"] = reduce(or_, error_conditions.values())
        error_counts = [
            F.count_if(condition).alias(name)
            for name, condition in error_conditions.items()
        ]
        is_flagged = (
            F.col("faulty_rows") * 100 > F.col("row_count") * ERROR_THRESHOLD_PERCENT
        )
        return (
            clean_values(source, ORDERS)
            .groupBy("batch_id")
            .agg(F.count("*").alias("row_count"), *error_counts)
            .withColumn("is_flagged", is_flagged)
        )
