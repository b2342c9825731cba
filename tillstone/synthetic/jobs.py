"""Jobs that generate synthetic test feeds modelled on a data directory's raw tables.

The feeds keep the real IDs and foreign keys, which preserves data volume and skew. All other values
are synthetic, so the feeds can be used where real names, addresses and prices are not allowed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstone.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillstone.operators.star import build_key_map, apply_staging_rules
from tillstone.operators.versions import get_current_rows
from tillstone.sources.tables import read_raw
from tillstone.synthetic.mess import to_messy_bronze
from tillstone.synthetic.shop import ShopDataGenerator


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    last_day: date = ShopDataGenerator.last_day,
) -> DataFrame:
    """Generate a customer feed with synthetic attributes for every customer ID in the warehouse."""
    ids_df = build_key_map(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)
    return ShopDataGenerator(seed, last_day, last_day).customers(ids_df)


def generate_products(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate a product feed with synthetic attributes for every product ID in the warehouse."""
    return ShopDataGenerator(seed).products(
        build_key_map(read_raw(spark, data_dir, PRODUCTS), PRODUCTS)
    )


def generate_orders(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    first_day: date = ShopDataGenerator.first_day,
    last_day: date = ShopDataGenerator.last_day,
) -> DataFrame:
    """Generate a synthetic order feed that keeps each current order's ID and foreign keys."""
    ids_df = get_current_rows(
        read_raw(spark, data_dir, ORDERS), ORDERS, CUSTOMERS.id, PRODUCTS.id
    )
    return ShopDataGenerator(seed, first_day, last_day).orders(ids_df)


def inject_mess(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Convert staged orders back to a messy bronze feed whose expected cleaned output is known."""
    orders_df = apply_staging_rules(read_raw(spark, data_dir, ORDERS), ORDERS).drop(
        "processed_at"
    )
    return to_messy_bronze(orders_df, ORDERS, seed)
