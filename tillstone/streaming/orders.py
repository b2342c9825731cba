"""Tables maintained incrementally from a stream of bronze orders."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.feeds import ORDERS, Feed, FieldType
from tillstone.operators.cleaning import clean
from tillstone.operators.sales import is_sale, with_category, with_measures
from tillstone.operators.star import lookup_keys, with_surrogate_key
from tillstone.operators.versions import get_current_rows, get_current_rows_with_history
from tillstone.sources.versioned import DELETED_COLUMN, VersionedTable
from tillstone.streaming.live_table import LiveTable
from tillstone.streaming.running import ORDER_STATE_CONFIG


class CurrentOrders(LiveTable):
    """The latest record for each order, its first batch and the number of times it was received."""

    keys = (ORDERS.id,)
    bucketed = True
    state = ORDER_STATE_CONFIG

    def transform(self, source: DataFrame) -> DataFrame:
        return get_current_rows_with_history(clean(source, ORDERS), ORDERS)


class OrderVersions(LiveTable):
    """A deduplicated log of order versions with their surrogate keys.

    Args:
        key_maps: Key lookup tables for the known customers and products, with one row per ID.
    """

    keys = ("version_digest",)
    bucketed = True

    def __init__(
        self, source: DataFrame, key_maps: Mapping[Feed, DataFrame], root: str
    ) -> None:
        super().__init__(source, root)
        self.key_maps = key_maps

    def transform(self, source: DataFrame) -> DataFrame:
        normalized_zeros = {
            name: F.col(name) + 0.0 for name in ORDERS.columns_of(FieldType.NUMBER)
        }
        versions_df = (
            clean(source, ORDERS).withColumns(normalized_zeros).select(*ORDERS.columns)
        )
        return versions_df.withColumn(
            *self.keys, F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
        )

    def update(self, micro_batch_df: DataFrame, epoch_id: int) -> None:
        """Append new versions. Deduplicating against the log itself avoids streaming state."""
        new_versions_df = micro_batch_df.distinct()
        if self.table.exists(before=epoch_id):
            existing_keys_df = self.table.rows_for(
                micro_batch_df, before=epoch_id
            ).select(*self.keys)
            new_versions_df = new_versions_df.join(
                existing_keys_df, list(self.keys), "left_anti"
            )
        super().update(self._keyed(new_versions_df), epoch_id)

    def schema(self) -> StructType:
        return self._keyed(self._stream).schema

    def read(self) -> DataFrame:
        return super().read().drop(*self.keys)

    def _keyed(self, versions_df: DataFrame) -> DataFrame:
        dimension_keys = [feed.key for feed in self.key_maps]
        keyed_df = lookup_keys(versions_df, self.key_maps).select(
            *dimension_keys, *versions_df.columns
        )
        return with_surrogate_key(keyed_df, ORDERS)


class DailySales(LiveTable):
    """Sales by day and category, with retractions for corrected or cancelled orders.

    The current record for each order is stored with the category it was aggregated under. Each
    micro-batch retracts the superseded records and adds their replacements, so earlier orders are
    never re-aggregated.
    """

    keys = ("order_date", "category")

    def __init__(self, source: DataFrame, products: DataFrame, root: str) -> None:
        super().__init__(source, root)
        self.products = products
        self.booked = VersionedTable(
            self.spark, f"{root}/booked", [ORDERS.id], bucketed=True
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return clean(source, ORDERS)

    def update(self, micro_batch_df: DataFrame, epoch_id: int) -> None:
        changes_df = self._bookings(micro_batch_df, epoch_id).persist()
        try:
            self.booked.merge(
                changes_df.filter(F.col("sign") == 1).drop("sign"), epoch_id
            )
            self.table.merge(self._new_totals(changes_df, epoch_id), epoch_id)
        finally:
            changes_df.unpersist()

    def schema(self) -> str:
        return "order_date date, category string, order_count bigint, units bigint, revenue double"

    def read(self) -> DataFrame:
        return super().read().withColumn("revenue", F.col("revenue").cast("double"))

    def _bookings(self, micro_batch_df: DataFrame, epoch_id: int) -> DataFrame:
        """Return the new current records with ``sign`` 1 and the records they supersede with -1."""
        incoming_df = with_category(
            get_current_rows(micro_batch_df, ORDERS), self.products
        )
        if not self.booked.exists(before=epoch_id):
            return incoming_df.withColumn("sign", F.lit(1))

        def pack_as_struct(orders_df: DataFrame, alias: str, sign: int) -> DataFrame:
            precedence = F.struct("batch_id", *ORDERS.attributes).alias(
                f"{alias}_precedence"
            )
            row_struct = F.struct(
                *incoming_df.columns, F.lit(sign).alias("sign")
            ).alias(alias)
            return orders_df.select(ORDERS.id, precedence, row_struct)

        return (
            pack_as_struct(incoming_df, "new", 1)
            .join(
                pack_as_struct(
                    self.booked.rows_for(micro_batch_df, before=epoch_id), "old", -1
                ),
                ORDERS.id,
                "left",
            )
            .filter(
                F.isnull("old") | (F.col("new_precedence") > F.col("old_precedence"))
            )
            .select(F.inline(F.array("new", "old")))
            .filter(F.isnotnull("sign"))
        )

    def _new_totals(self, changes_df: DataFrame, epoch_id: int) -> DataFrame:
        sign = F.col("sign")
        deltas_df = with_measures(changes_df.filter(is_sale())).select(
            *self.keys,
            sign.alias("order_count"),
            (sign * F.col("units")).alias("units"),
            (sign * F.col("revenue")).alias("revenue"),
        )
        if self.table.exists(before=epoch_id):
            deltas_df = deltas_df.unionByName(
                self.table.rows_for(deltas_df, before=epoch_id)
            )
        sums = [F.sum(name).alias(name) for name in ("order_count", "units", "revenue")]
        return (
            deltas_df.groupBy(*self.keys)
            .agg(*sums)
            .withColumn(DELETED_COLUMN, F.col("order_count") == 0)
        )
