"""Test that synthetic feeds are deterministic, realistically dirty, and valid after cleaning."""

from datetime import date

import pytest

from tests.compare import query_rows, assert_same_rows, collect_sorted_rows
from tests.shop_data import B1
from tillstone.defaults import RUN_TIME
from tillstone.feeds import CUSTOMERS, ORDERS, PRODUCTS, STATUSES
from tillstone.operators.checks import failed_checks, run_checks
from tillstone.operators.cleaning import clean, stamp_lineage
from tillstone.operators.star import build_weighted_marts
from tillstone.synthetic import jobs
from tillstone.synthetic.shop import CATEGORIES, CITIES, ShopDataGenerator


@pytest.fixture(scope="module")
def sent(spark):
    return ShopDataGenerator().feeds(spark, customers=2000, products=1000, orders=12000)


@pytest.fixture(scope="module")
def cleaned(sent):
    return {
        feed: stamp_lineage(clean(df, feed), RUN_TIME, B1) for feed, df in sent.items()
    }


def test_cleaned_feeds_pass_all_checks(cleaned):
    for feed, df in cleaned.items():
        assert df.schema.simpleString() == feed.clean_schema.simpleString()
    assert failed_checks(run_checks(build_weighted_marts(cleaned))) == []


def test_values_are_within_expected_ranges(cleaned):
    customers, products, orders = (df.toArrow().to_pandas() for df in cleaned.values())
    assert {"ORD_000001", "ORD_012000"} <= set(orders.order_id)
    assert (set(customers.city), set(products.category)) == (
        set(CITIES),
        set(CATEGORIES),
    )
    assert set(orders.status) == set(STATUSES) and set(orders.quantity) == {
        1,
        2,
        3,
        4,
        5,
    }
    assert (
        products.price.between(99, 9999).all()
        and products.stock_quantity.between(0, 500).all()
    )
    assert orders.order_date.between(date(2024, 1, 1), date(2024, 12, 31)).all()
    assert (orders.total_amount == (orders.quantity * orders.unit_price).round(2)).all()


@pytest.mark.parametrize(
    ("feed", "condition", "share"),
    [
        (CUSTOMERS, "last_login_date IS NULL", 1 / 2),
        (CUSTOMERS, "last_login_date LIKE '%/%'", 1 / 4),
        (CUSTOMERS, "signup_date LIKE '%/%'", 0),
        (PRODUCTS, "price LIKE '₹%'", 1 / 2),
        (ORDERS, "order_date LIKE '%/%'", 1 / 2),
        (ORDERS, "status = 'DELIVERED'", 1 / 9),
        (ORDERS, "payment_method IS NULL", 1 / 6),
        (ORDERS, "shipping_city IS NULL", 1 / 3),
    ],
)
def test_dirty_values_occur_at_expected_rates(sent, feed, condition, share):
    df = sent[feed]
    assert df.where(condition).count() / df.count() == pytest.approx(share, abs=0.04)


def test_output_depends_on_seed_but_not_partitioning(sent):
    ids_df = sent[PRODUCTS].select("product_id").repartition(3)
    assert collect_sorted_rows(
        ShopDataGenerator().products(ids_df)
    ) == collect_sorted_rows(sent[PRODUCTS])
    assert collect_sorted_rows(
        ShopDataGenerator(seed=1).products(ids_df)
    ) != collect_sorted_rows(sent[PRODUCTS])


def test_cleaning_dirty_data_restores_original_values(spark, small_dir):
    dirty_df = jobs.inject_mess(spark, small_dir)
    query = """
        SELECT * EXCLUDE (processed_at) FROM staged_orders
        WHERE '' NOT IN (order_id, customer_id)"""
    assert_same_rows(
        collect_sorted_rows(clean(dirty_df, ORDERS)), query_rows(small_dir, query)
    )


@pytest.mark.parametrize(
    ("job", "ids", "table"),
    [
        (jobs.generate_customers, "customer_id", "current_customers"),
        (jobs.generate_products, "product_id", "current_products"),
        (jobs.generate_orders, "order_id,customer_id,product_id", "current_orders"),
    ],
)
def test_synthetic_ids_match_source_ids(spark, awkward_dir, job, ids, table):
    synthetic_df = job(spark, awkward_dir).select(*ids.split(","))
    assert_same_rows(
        collect_sorted_rows(synthetic_df),
        query_rows(awkward_dir, f"SELECT {ids} FROM {table}"),
    )
