"""Order validation: mismatched totals, orphaned IDs and a quality gate for the fact table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.feeds import DIMENSION_FEEDS, ORDERS, Feed
from tillstone.functions.keys import surrogate_key
from tillstone.functions.money import (
    MONEY_LIMIT,
    finite_or_null,
    line_total,
    money,
    money_or_zero,
)
from tillstone.functions.text import normalize_text
from tillstone.operators import star
from tillstone.operators.checks import get_mart_checks, enforce_checks
from tillstone.operators.joins import hide_partitioning, lookup_join
from tillstone.operators.versions import get_current_rows, flag_current
from tillstone.runtime import union_all
from tillstone.sources.versioned import VersionedTable

_PUBLISHED = "published"
_QUARANTINED = "quarantined"


def find_mismatched_amounts(orders: DataFrame) -> DataFrame:
    """Return current orders whose total is missing or differs from quantity times unit price.

    Amounts are compared to the cent. Those too large for decimal arithmetic are compared as
    doubles, because the audit is meant to surface such outliers.
    """
    current = get_current_rows(
        orders, ORDERS, "batch_id", "quantity", "unit_price", "total_amount"
    )
    quantity = F.col("quantity")
    price = F.col("unit_price")
    total = finite_or_null(F.col("total_amount"))
    approx_total = quantity * finite_or_null(price)
    exact_total = line_total(quantity, price)
    fits_decimal = (
        F.greatest(F.abs(price), F.abs(approx_total), F.abs(total)) < MONEY_LIMIT / 2
    )
    expected = F.when(fits_decimal, exact_total.cast("double")).otherwise(approx_total)
    delta = F.when(fits_decimal, (money(total) - exact_total).cast("double")).otherwise(
        total - approx_total
    )
    difference = F.col("difference")
    finding = (
        F.when(difference > 0, "over")
        .when(difference < 0, "under")
        .otherwise("missing")
    )
    return (
        current.filter(approx_total.isNotNull())
        .withColumns({"expected_amount": expected, "difference": delta})
        .filter(~difference.eqNullSafe(0))
        .withColumn("finding", finding)
    )


def find_unknown_ids(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return customer and product IDs in current orders that are missing from their dimension.

    ``likely_id`` is a known ID that differs only in case or leading and trailing spaces.
    """
    id_columns = [feed.id for feed in DIMENSION_FEEDS]
    normalized_id = F.upper(F.trim("missing_id")).alias("loose_id")

    def build_join_keys(feed: Feed) -> list[Column]:
        return [F.lit(feed.name).alias("dimension"), F.col(feed.id).alias("missing_id")]

    current = get_current_rows(
        raw[ORDERS], ORDERS, "batch_id", *id_columns, "total_amount"
    )
    references = current.select(
        "batch_id",
        "total_amount",
        F.inline(
            F.array(*(F.struct(*build_join_keys(feed)) for feed in DIMENSION_FEEDS))
        ),
    )
    known_ids = union_all(
        raw[feed].select(*build_join_keys(feed)) for feed in DIMENSION_FEEDS
    ).distinct()
    unmatched = lookup_join(
        references, known_ids, ["dimension", "missing_id"], "left_anti"
    )
    orphan_stats = (
        hide_partitioning(unmatched)
        .filter(F.isnotnull("missing_id"))
        .groupBy("dimension", "missing_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(money_or_zero(F.col("total_amount"))).cast("double").alias("amount"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
    )
    candidates = known_ids.groupBy("dimension", normalized_id).agg(
        F.min("missing_id").alias("likely_id")
    )
    matched = orphan_stats.select("*", normalized_id).join(
        candidates, ["dimension", "loose_id"], "left"
    )
    return matched.select(*orphan_stats.columns, "likely_id")


def validate_orders(orders: DataFrame, key_maps: Mapping[Feed, DataFrame]) -> DataFrame:
    """Tag raw orders with their first rejection ``reason``; add dimension keys to current rows."""
    reason = (
        F.when(F.isnull("order_id"), "missing_order_id")
        .when(F.isnull("customer_id"), "missing_customer_id")
        .when(~F.col("is_current"), "superseded")
        .when(F.isnull("customer_key"), "unknown_customer")
        .when(F.isnull("product_key"), "unknown_product")
        .when(F.isnull("total_amount"), "missing_amount")
    )
    flagged = flag_current(orders, ORDERS, "is_current")
    current = star.lookup_keys(
        flagged.filter("is_current"), key_maps, star.find_hot_dimension_keys(orders)
    )
    all_versions = union_all(
        [current, flagged.filter(~F.col("is_current"))], fill_missing=True
    )
    return all_versions.withColumn("reason", reason).drop("is_current")


class OrderQualityGate:
    """Split raw orders into a validated fact table and a quarantine of all remaining rows.

    Both are partitions of a single table under ``root``, so each row is written once and the two
    are published together.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = VersionedTable(spark, root, partition_by=["outcome"])

    def publish(self, raw: Mapping[Feed, DataFrame]) -> None:
        """Write both partitions and commit only if the fact table passes its seven checks."""
        key_maps = {
            feed: star.build_key_map(raw[feed], feed) for feed in DIMENSION_FEEDS
        }

        def audit(stored: DataFrame) -> None:
            dimensions = {feed.mart: key_map for feed, key_map in key_maps.items()}
            enforce_checks(
                {**dimensions, ORDERS.mart: _select_published_fact(stored)},
                get_mart_checks(model=ORDERS.mart),
            )

        is_valid = F.isnull("reason")
        status = F.col("status")
        classified = validate_orders(raw[ORDERS], key_maps).withColumns(
            {
                ORDERS.key: F.when(is_valid, surrogate_key(ORDERS.id)),
                "status": F.when(is_valid, normalize_text(status)).otherwise(status),
                "outcome": F.when(is_valid, _PUBLISHED).otherwise(_QUARANTINED),
            }
        )
        self._table.replace(classified, audit)

    def fact(self) -> DataFrame:
        return _select_published_fact(self._table.read())

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their original values and rejection ``reason``."""
        quarantined = self._table.read().filter(F.col("outcome") == _QUARANTINED)
        return quarantined.select(*ORDERS.clean_schema.names, "reason")


def _select_published_fact(df: DataFrame) -> DataFrame:
    return df.filter(F.col("outcome") == _PUBLISHED).select(*star.FACT_COLUMNS)
