"""Test that merges, repairs and rollbacks are idempotent and modify only the affected data."""

import re

import pytest

from tests.compare import (
    query_rows,
    assert_same_rows,
    capture_executed_plans,
    fingerprint,
    collect_sorted_rows,
)
from tests.shop_data import B1, B2, B3, make_order, make_raw_df, write_tables
from tillstone.defaults import RUN_TIME
from tillstone.errors import UnknownBatchError
from tillstone.feeds import CUSTOMERS, DIMENSION_FEEDS, ORDERS, PRODUCTS
from tillstone.maintenance import dimensions, facts, jobs
from tillstone.maintenance.current_star import CurrentStar
from tillstone.operators.star import build_key_map
from tillstone.operators.versions import get_current_rows_bucketed, get_current_rows
from tillstone.quality.jobs import quarantine_bad_orders
from tillstone.quality.orders import OrderQualityGate
from tillstone.runtime import session_settings
from tillstone.sources.tables import read_all_raw, read_raw
from tillstone.sources.versioned import VersionedTable
from tillstone.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    "job",
    [
        jobs.upsert_dim_customers,
        jobs.sync_dim_products,
        jobs.upsert_fact_orders,
        jobs.repair_late_keys,
    ],
)
def test_merge_jobs_are_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = collect_sorted_rows(job(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(
        collect_sorted_rows(job(spark, awkward_dir, str(tmp_path))), first_run_rows
    )


def test_customer_merge_writes_only_new_and_changed_rows(spark, tmp_path):
    def make_customers(batch_id, **cities):
        rows = (
            {"customer_id": id_, "city": cities[id_], "batch_id": batch_id}
            for id_ in cities
        )
        return make_raw_df(spark, CUSTOMERS, *rows)

    table = VersionedTable(spark, str(tmp_path), keys=["customer_id"])
    table.replace(
        dimensions.build_initial_customers(
            make_customers(B2, same="A", moved="A", absent="A")
        )
    )
    dimensions.merge_customers(table, make_customers(B1, same="stale"))
    dimensions.merge_customers(table, make_customers(B3, same="A", moved=None, new="B"))
    merged_df = table.read().select(
        "customer_id", "city", "created_batch", "updated_batch"
    )
    assert collect_sorted_rows(merged_df) == [
        ("absent", "A", B2, B2),
        ("moved", None, B2, B3),
        ("new", "B", B3, B3),
        ("same", "A", B2, B2),
    ]
    changes_df = spark.read.parquet(*map(str, tmp_path.glob("*-changes-*")))
    assert collect_sorted_rows(changes_df.select("customer_id")) == [
        ("moved",),
        ("new",),
    ]


def test_product_is_delisted_once_and_can_be_reactivated(spark, tmp_path):
    def make_catalogue(*ids):
        return make_raw_df(
            spark, PRODUCTS, *({"product_id": id_, "price": 5.0} for id_ in ids)
        )

    table = VersionedTable(spark, str(tmp_path), keys=["product_id"])
    table.replace(dimensions.build_initial_products(make_catalogue("back", "gone")))
    for batch_id, listed_ids in {B1: ["gone"], B2: [], B3: ["back"]}.items():
        dimensions.sync_products(table, make_catalogue(*listed_ids), batch_id)
    assert collect_sorted_rows(
        table.read().select("product_id", "price", "is_active", "delisted_batch")
    ) == [
        ("back", 5.0, True, None),
        ("gone", 5.0, False, B2),
    ]


def test_older_order_batch_does_not_overwrite_newer_batch(spark, tmp_path):
    key_maps = {
        feed: build_key_map(make_raw_df(spark, feed), feed) for feed in DIMENSION_FEEDS
    }
    table = VersionedTable(spark, str(tmp_path), keys=["order_id"])
    table.replace(
        facts.build_current_fact(
            make_raw_df(spark, ORDERS, make_order("O1", B1)), key_maps
        )
    )
    for batch in ([make_order("O1", B3)], [make_order("O1", B2), make_order("O2", B2)]):
        facts.merge_orders(table, make_raw_df(spark, ORDERS, *batch), key_maps)
    assert collect_sorted_rows(table.read().select("order_id", "batch_id")) == [
        ("O1", B3),
        ("O2", B2),
    ]


@pytest.mark.parametrize("batches", [[B2], [B1, B2, B3]])
def test_each_order_batch_adds_one_bronze_scan_and_no_fact_scan(
    spark, tmp_path, batches
):
    bronze_rows = [make_order("O1", batch_id) for batch_id in batches]
    data_dir = write_tables(
        tmp_path, raw_orders=[make_order("O1", B1)], bronze_orders=bronze_rows
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = capture_executed_plans(
            spark, lambda: jobs.upsert_fact_orders(spark, data_dir)
        )

    def count_scans(name):
        return len(re.findall(rf"Location: .*{name}", plans))

    assert count_scans("raw_orders") == 3
    assert count_scans("bronze_orders") == 4 + len(batches)
    assert count_scans("-snapshot-") == 1


@pytest.mark.parametrize("crowded", [None, [], ["O1", "absent"]], ids=str)
def test_specifying_hot_keys_does_not_change_current_rows(spark, awkward_dir, crowded):
    orders_df = read_raw(spark, awkward_dir, ORDERS)
    current_df = get_current_rows_bucketed(orders_df, ORDERS, crowded)
    assert_same_rows(
        collect_sorted_rows(current_df),
        collect_sorted_rows(get_current_rows(orders_df, ORDERS)),
    )


@pytest.fixture
def backlog_dir(tmp_path):
    """Write batches older than, equal to and newer than the stored one, with duplicates and null IDs."""
    return write_tables(
        tmp_path,
        raw_customers=[{"customer_id": "C1", "batch_id": B1}] * 2,
        bronze_products=[{"product_id": "P1", "batch_id": B3}, {"batch_id": B3}],
        raw_orders=[
            make_order(id_, B2, quantity=0) for id_ in ("late", "tied", "newer", None)
        ],
        bronze_orders=[
            make_order("late", B1, quantity=1),
            make_order("tied", B2, quantity=2),
            make_order("tied", B3, customer_id=None),
            make_order(None, B3),
            *(
                make_order("newer", batch_id, quantity=3, product_id="P1")
                for batch_id in (B1, B3, B3)
            ),
            make_order("new", B1, quantity=9, product_id="P1"),
            make_order("new", B2, quantity=4, customer_id="P1", product_id="C1"),
        ],
    )


def assert_backlog_is_merged(fact_df):
    has_key_exprs = [f"isnotnull({feed.key})" for feed in DIMENSION_FEEDS]
    assert collect_sorted_rows(
        fact_df.selectExpr("order_id", "batch_id", "quantity", *has_key_exprs)
    ) == [
        ("late", B2, 0, True, False),
        ("new", B2, 4, False, False),
        ("newer", B3, 3, True, True),
        ("tied", B2, 0, True, False),
    ]


def test_backlog_updates_stored_orders_only_from_newer_batches(spark, backlog_dir):
    assert_backlog_is_merged(jobs.upsert_fact_orders(spark, backlog_dir))


def test_interrupted_backlog_keeps_committed_batches_and_resumes(
    spark, backlog_dir, tmp_path, monkeypatch
):
    def fail_on_second_batch(table, changes, batches):
        if B2 in batches:
            raise InterruptedError
        original_merge(table, changes, batches=batches)

    output_dir = str(tmp_path / "output")
    original_merge = VersionedTable.merge
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "merge", fail_on_second_batch)
        jobs.upsert_fact_orders(spark, backlog_dir, output_dir)
    partial_df = VersionedTable(
        spark, f"{output_dir}/merged/{ORDERS.mart}", [ORDERS.id]
    ).read()
    batch_by_order = dict(
        collect_sorted_rows(partial_df.select("order_id", "batch_id"))
    )
    assert batch_by_order == {"late": B2, "new": B1, "newer": B2, "tied": B2}
    assert_backlog_is_merged(jobs.upsert_fact_orders(spark, backlog_dir, output_dir))


def test_withdraw_batch_removes_batch_and_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    retained_orders = [
        make_order("restored", B1, status="Pending"),
        make_order("newer", B3),
    ]
    bad_orders = [
        make_order("restored", B2, status="Lost"),
        make_order("deleted", B2),
        make_order("newer", B2),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).open()
    warehouse.write_raw(
        ORDERS, make_raw_df(spark, ORDERS, *retained_orders, *bad_orders)
    )
    current_table = VersionedTable(spark, str(tmp_path / "current"), keys=["order_id"])
    current_table.replace(get_current_rows(warehouse.read_raw(ORDERS), ORDERS))
    other_partitions = [
        tmp_path / "warehouse/raw/1/orders" / f"batch_id={batch}" for batch in (B1, B3)
    ]
    fingerprints_before = list(map(fingerprint, other_partitions))

    assert collect_sorted_rows(facts.withdraw_batch(warehouse, current_table, B2)) == [
        ("deleted", "deleted", None, None, None, None, None),
        ("restored", "restored", "lost", None, B1, "pending", None),
    ]
    assert facts.withdraw_batch(warehouse, current_table, B2).isEmpty()
    expected = collect_sorted_rows(make_raw_df(spark, ORDERS, *retained_orders))
    assert (
        collect_sorted_rows(current_table.read())
        == collect_sorted_rows(warehouse.read_raw(ORDERS))
        == expected
    )
    assert (
        all(fingerprints_before)
        and list(map(fingerprint, other_partitions)) == fingerprints_before
    )
    with pytest.raises(UnknownBatchError):
        facts.withdraw_batch(warehouse, current_table, "2000-01-01_00-00")


def test_rollback_is_idempotent(spark, awkward_dir, tmp_path):
    assert not jobs.rollback_batch(spark, awkward_dir, str(tmp_path)).isEmpty()
    fingerprint_before = fingerprint(tmp_path / "current_orders")
    assert jobs.rollback_batch(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert fingerprint(tmp_path / "current_orders") == fingerprint_before


def test_keys_are_backfilled_for_late_arriving_dimensions(spark, tmp_path):
    def make_dimensions(customer_ids=(), product_ids=(), batch_id=B1):
        return {
            feed: make_raw_df(
                spark, feed, *({feed.id: id_, "batch_id": batch_id} for id_ in ids)
            )
            for feed, ids in {CUSTOMERS: customer_ids, PRODUCTS: product_ids}.items()
        }

    def collect_arrivals(late_keys_df):
        return collect_sorted_rows(late_keys_df.select("natural_id", "arrived_batch"))

    orders_df = make_raw_df(
        spark,
        ORDERS,
        make_order("O1", customer_id="C2", product_id="P2"),
        make_order("O2"),
    )
    star = CurrentStar(spark, str(tmp_path))
    star.build({**make_dimensions(["C1"]), ORDERS: orders_df}, RUN_TIME)
    key_columns = [feed.key for feed in DIMENSION_FEEDS]
    rows_before = collect_sorted_rows(star.tables[ORDERS].read().drop(*key_columns))

    for _ in range(2):
        late_keys_df = star.repair(
            make_dimensions(["C1", "C2", "C2"], batch_id=B2), RUN_TIME
        )
        assert collect_arrivals(late_keys_df) == [("C2", B2), ("P2", None)]
    late_keys_df = star.repair(make_dimensions(["C2"], ["P2"], B3), RUN_TIME)
    assert collect_arrivals(late_keys_df) == [("C2", B2), ("P2", B3)]

    fact_df = star.tables[ORDERS].read()
    assert collect_sorted_rows(fact_df.drop(*key_columns)) == rows_before
    assert collect_sorted_rows(
        fact_df.dropna(subset=key_columns).select("order_id")
    ) == [("O1",)]
    assert collect_sorted_rows(star.tables[CUSTOMERS].read().select("customer_id")) == [
        ("C1",),
        ("C2",),
    ]

    star.build({**make_dimensions(["C1", "C2"]), ORDERS: orders_df}, RUN_TIME)
    assert collect_arrivals(star.late_keys.read()) == [("P2", None)]


def test_published_and_quarantined_counts_sum_to_input_count(
    spark, awkward_dir, tmp_path
):
    quarantined_count = quarantine_bad_orders(spark, awkward_dir, str(tmp_path)).count()
    published_count = (
        OrderQualityGate(spark, str(tmp_path / "gated_orders")).fact().count()
    )
    assert quarantined_count and published_count
    assert [(quarantined_count + published_count,)] == query_rows(
        awkward_dir, "SELECT count(*) FROM raw_orders"
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (jobs.upsert_dim_customers, CUSTOMERS),
        (jobs.sync_dim_products, PRODUCTS),
        (jobs.upsert_fact_orders, ORDERS),
    ],
)
def test_initially_empty_table_merges_each_batch_once(spark, tmp_path, job, feed):
    output_dir, bronze_rows = tmp_path / "output", []

    def merge_and_get_ids():
        data_dir = write_tables(tmp_path, **{f"bronze_{feed.name}": bronze_rows})
        return [
            row[0]
            for row in collect_sorted_rows(
                job(spark, data_dir, str(output_dir)).select(feed.id)
            )
        ]

    assert merge_and_get_ids() == []
    bronze_rows.append({"customer_id": "C1", feed.id: "on time", "batch_id": B2})
    assert merge_and_get_ids() == ["on time"]
    fingerprint_before = fingerprint(output_dir)
    assert (
        merge_and_get_ids() == ["on time"]
        and fingerprint(output_dir) == fingerprint_before
    )
    bronze_rows.append({"customer_id": "C1", feed.id: "late", "batch_id": B1})
    bronze_rows.append({"customer_id": "C1", feed.id: "straggler", "batch_id": B2})
    assert merge_and_get_ids() == ["late", "on time", "straggler"]


def test_out_of_order_catalogue_sync_matches_in_order_result(spark, tmp_path):
    def make_catalogue(price, *ids):
        return make_raw_df(
            spark, PRODUCTS, *({"product_id": id_, "price": price} for id_ in ids)
        )

    table = VersionedTable(spark, str(tmp_path), keys=["product_id"])
    table.replace(
        dimensions.build_initial_products(
            make_catalogue(0.0, "stays", "left first", "left second")
        )
    )
    dimensions.sync_products(table, make_catalogue(2.0, "stays", "new"), B2)
    dimensions.sync_products(
        table, make_catalogue(1.0, "stays", "left second", "brief"), B1
    )
    assert collect_sorted_rows(
        table.read().select("product_id", "price", "is_active", "delisted_batch")
    ) == [
        ("brief", 1.0, False, B2),
        ("left first", 0.0, False, B1),
        ("left second", 1.0, False, B2),
        ("new", 2.0, True, None),
        ("stays", 2.0, True, None),
    ]


def test_standalone_export_matches_build_and_export(spark, awkward_dir, tmp_path):
    star = CurrentStar(spark, str(tmp_path))
    expected = collect_sorted_rows(
        star.build_and_export(read_all_raw(spark, awkward_dir), RUN_TIME)
    )
    assert_same_rows(collect_sorted_rows(star.export()), expected)
