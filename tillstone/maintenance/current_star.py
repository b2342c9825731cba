"""A current-state star schema, its denormalized export, and repair of late-arriving keys."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.feeds import CUSTOMERS, DIMENSION_FEEDS, FEEDS, ORDERS, PRODUCTS, Feed
from tillstone.functions.keys import surrogate_key
from tillstone.operators import star
from tillstone.operators.checks import UNIQUE, get_mart_checks, enforce_checks
from tillstone.operators.joins import lookup_join, salted_lookup_join
from tillstone.operators.versions import get_current_rows, get_current_rows_with_history
from tillstone.runtime import run_concurrently, union_all
from tillstone.scratch import materialize, short_lived
from tillstone.sources.versioned import VersionedTable

_NATURAL_KEYS = (CUSTOMERS.id, PRODUCTS.id)

# Dimension columns included in the export, mapped to their output names.
_DIMENSION_ATTRIBUTES = {
    CUSTOMERS: {"email": "email", "city": "customer_city"},
    PRODUCTS: {name: name for name in ("product_name", "category", "supplier")},
}


class CurrentStar:
    """The latest version of every customer, product and order, stored under ``root``.

    The fact table keeps natural keys alongside surrogate keys, so that a surrogate key can be
    backfilled when its customer or product arrives after the order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        open_table = partial(VersionedTable, spark, compression=star.COMPRESSION)
        self.tables = {
            feed: open_table(f"{root}/{feed.mart}", [feed.id], bucketed=feed is ORDERS)
            for feed in FEEDS
        }
        self.flat = open_table(f"{root}/flat_orders")
        self.late_keys = open_table(
            f"{root}/late_keys", keys=[ORDERS.id, "column_name"]
        )

    def build(self, raw_dfs: Mapping[Feed, DataFrame], run_time: datetime) -> None:
        """Rebuild all three tables. Each is published only if it passes its uniqueness checks."""
        dimensions = self._build_dimensions(raw_dfs, run_time)
        with short_lived(self.spark):
            self._publish_fact(
                star.get_current_orders_with_keys(raw_dfs[ORDERS], dimensions)
            )

    def build_and_export(
        self, raw_dfs: Mapping[Feed, DataFrame], run_time: datetime
    ) -> DataFrame:
        """Run :meth:`build`, then :meth:`export` only if the fact table passes its checks."""
        self.build(raw_dfs, run_time)
        return self.export()

    def export(self) -> DataFrame:
        """Write orders denormalized with customer and product attributes, for dashboards."""
        orders_df = self.tables[ORDERS].read().drop(*(feed.key for feed in FEEDS))
        flat_df = _with_dimension_attributes(
            orders_df, {feed: self.tables[feed].read() for feed in DIMENSION_FEEDS}
        )
        return self.flat.replace(flat_df).drop(*_NATURAL_KEYS)

    def repair(
        self, incoming_dfs: Mapping[Feed, DataFrame], run_time: datetime
    ) -> DataFrame:
        """Insert new dimension rows from the cleaned ``incoming_dfs`` and backfill their fact keys.

        Returns the late-keys table, where unresolved keys remain pending for the next call. That
        table is updated last, so an interrupted repair can be completed by rerunning it.
        """

        def insert_new_members(feed: Feed) -> DataFrame:
            staged_df = materialize(
                star.apply_staging_rules(
                    get_current_rows_with_history(incoming_dfs[feed], feed), feed
                )
            )
            new_df = staged_df.join(self.tables[feed].read(), feed.id, "left_anti")
            self.tables[feed].merge(star.dimension(new_df, feed, run_time))
            return staged_df.select(
                F.lit(feed.key).alias("column_name"),
                F.col(feed.id).alias("natural_id"),
                surrogate_key(feed.id).alias("repaired_key"),
                F.col("first_batch").alias("arrived_batch"),
            )

        if not self.late_keys.exists():
            self._list_late_keys()
        late_keys_df = self.late_keys.read()
        pending_df = late_keys_df.filter(F.isnull("repaired_key")).drop(
            "repaired_key", "arrived_batch"
        )
        key_lookup_df = union_all(
            run_concurrently(self.spark, insert_new_members, incoming_dfs).values()
        )
        resolved_df = materialize(
            lookup_join(
                pending_df, key_lookup_df, ["column_name", "natural_id"], "inner"
            )
        )
        self._fill_keys(resolved_df)
        self.late_keys.merge(resolved_df.select(*late_keys_df.columns))
        return self.late_keys.read()

    def _build_dimensions(
        self, raw_dfs: Mapping[Feed, DataFrame], run_time: datetime
    ) -> dict[Feed, DataFrame]:
        def build_dimension(feed: Feed) -> DataFrame:
            return self._publish(
                feed, star.dimension(_newest(raw_dfs, feed), feed, run_time)
            )

        return run_concurrently(self.spark, build_dimension, DIMENSION_FEEDS)

    def _publish_fact(self, orders_df: DataFrame) -> None:
        self._publish(ORDERS, orders_df.select(*star.FACT_COLUMNS, *_NATURAL_KEYS))
        if self.late_keys.exists():
            self._list_late_keys()

    def _list_late_keys(self) -> None:
        """Rebuild the late-keys table from fact rows with a natural key but no surrogate key."""

        def unmatched_key_struct(feed: Feed) -> Column:
            unmatched_id = F.when(F.isnull(feed.key), F.col(feed.id))
            return F.struct(
                F.lit(feed.key).alias("column_name"), unmatched_id.alias("natural_id")
            )

        null_string = F.lit(None).cast("string")
        self.late_keys.replace(
            self.tables[ORDERS]
            .read()
            .select(
                ORDERS.id,
                F.inline(F.array(*map(unmatched_key_struct, DIMENSION_FEEDS))),
            )
            .filter(F.isnotnull("natural_id"))
            .withColumns({"repaired_key": null_string, "arrived_batch": null_string})
        )

    def _fill_keys(self, resolved_df: DataFrame) -> None:
        keys = [feed.key for feed in DIMENSION_FEEDS]
        repaired_key_map = F.map_from_entries(
            F.collect_list(F.struct("column_name", "repaired_key"))
        )
        order_keys_df = resolved_df.groupBy(ORDERS.id).agg(
            repaired_key_map.alias("found")
        )
        existing_df = self.tables[ORDERS].rows_for(resolved_df)
        repaired_df = lookup_join(
            existing_df, order_keys_df, ORDERS.id, "inner"
        ).withColumns(
            {
                key: F.coalesce(key, F.try_element_at("found", F.lit(key)))
                for key in keys
            }
        )
        self.tables[ORDERS].merge(repaired_df.select(*existing_df.columns))

    def _publish(self, feed: Feed, df: DataFrame) -> DataFrame:
        def audit(written_df: DataFrame) -> None:
            enforce_checks({feed.mart: written_df}, get_mart_checks(UNIQUE, feed.mart))

        return self.tables[feed].replace(df, audit)


def _newest(raw_dfs: Mapping[Feed, DataFrame], feed: Feed) -> DataFrame:
    return star.apply_staging_rules(get_current_rows(raw_dfs[feed], feed), feed)


def _with_dimension_attributes(
    orders_df: DataFrame, dimensions: Mapping[Feed, DataFrame]
) -> DataFrame:
    hot_keys = star.find_hot_dimension_keys(orders_df)
    for feed, aliases in _DIMENSION_ATTRIBUTES.items():
        match_flag = F.lit(True).alias(feed.key)
        attributes_df = (
            dimensions[feed]
            .select(feed.id, match_flag, *aliases)
            .withColumnsRenamed(aliases)
        )
        orders_df = salted_lookup_join(
            orders_df, attributes_df, feed.id, hot_keys[feed]
        )
    attribute_columns = [
        name for aliases in _DIMENSION_ATTRIBUTES.values() for name in aliases.values()
    ]
    return star.expand_surrogate_keys(orders_df).select(
        *star.FACT_COLUMNS, *attribute_columns, *_NATURAL_KEYS
    )
