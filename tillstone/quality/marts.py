"""Failure details and per-batch results for the mart checks.

``marts`` maps each of the three mart names to its DataFrame, in either stored or weighted form.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import FEEDS, ORDERS, Feed
from tillstone.operators import checks
from tillstone.operators.batches import get_batch_sizes
from tillstone.operators.cleaning import clean
from tillstone.operators.ordering import explode_range
from tillstone.operators.star import COPIES, build_weighted_marts
from tillstone.runtime import create_local_dataframe, union_all


def find_uniqueness_failures(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each value that fails one of the five uniqueness checks, with its row count."""
    return union_all(
        checks.find_duplicate_values(marts[check.model], check.column).select(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("repeated_value"),
            "n_records",
        )
        for check in checks.get_mart_checks(checks.UNIQUE)
    )


def find_null_failures(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each mart row's ID once for each of the nine not-null checks that it fails."""

    def find_failures(feed: Feed) -> DataFrame:
        columns = [
            check.column for check in checks.get_mart_checks(checks.NOT_NULL, feed.mart)
        ]
        return _explode_copies(
            checks.find_null_cells(marts[feed.mart], columns)
        ).select(
            F.lit(feed.mart).alias("model"),
            "column_name",
            F.col(feed.id).alias("record_id"),
        )

    return union_all(map(find_failures, FEEDS))


def find_relationship_failures(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each fact row once per foreign key that has no match in its dimension."""

    def find_failures(check: checks.Check) -> DataFrame:
        parent, parent_column = check.parent
        orphans = checks.find_orphan_rows(
            marts[check.model], check.column, marts[parent], parent_column
        )
        return _explode_copies(orphans).select(
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("missing_key"),
            "order_id",
            "batch_id",
        )

    return union_all(map(find_failures, checks.get_mart_checks(checks.RELATIONSHIPS)))


def check_each_batch(bronze: Mapping[Feed, DataFrame]) -> DataFrame:
    """Run the 16 mart checks per order batch and include the previous batch's failure counts.

    All batches are modelled in one pass, with the batch ID as part of every key.
    """
    batch_ids = list(get_batch_sizes(bronze[ORDERS]))
    in_order_batch = F.col("batch_id").isin(batch_ids)
    cleaned = {
        feed: clean(df.filter(in_order_batch), feed) for feed, df in bronze.items()
    }
    marts = build_weighted_marts(cleaned, by=["batch_id"])
    batches = create_local_dataframe(
        bronze[ORDERS].sparkSession, zip(batch_ids), "batch_id string"
    )
    check_window = Window.partitionBy(*checks.CHECK_COLUMNS).orderBy("batch_id")
    report = checks.run_checks(marts, groups=batches)
    return report.withColumn("previous_failures", F.lag("failures").over(check_window))


def _explode_copies(df: DataFrame) -> DataFrame:
    if COPIES not in df.columns:
        return df
    return explode_range(df, F.lit(1), F.col(COPIES), "_copy")
