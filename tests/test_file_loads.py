"""Tests for stages and exactly-once loading of staged files. All rows are synthetic."""

import pytest

from tests.compare import collect_sorted_rows
from tests.shop_data import B1, B2, add_parquet
from tillstone.errors import RefusedFileError, TillstoneError
from tillstone.feeds import CUSTOMERS, ORDERS
from tillstone.maintenance.erasure import erase_customers
from tillstone.maintenance.housekeeping import compact
from tillstone.plans.file_loads import load_stage
from tillstone.plans.loading import load_missing_batches
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.versioned import VersionedTable
from tillstone.sources.warehouse import Warehouse


@pytest.fixture
def silver(tmp_path):
    return tmp_path / "sil ver é"


@pytest.fixture
def warehouse(spark, tmp_path, silver):
    opened_warehouse = Warehouse(spark, str(tmp_path / "warehouse")).open()
    opened_warehouse.stages.create("cleaned", str(silver))
    return opened_warehouse


def load(warehouse):
    return load_stage(warehouse, "cleaned")[ORDERS]


def collect_loaded_orders(warehouse):
    return collect_sorted_rows(
        warehouse.read_raw(ORDERS).select("batch_id", "order_id")
    )


def test_stage_persists_across_sessions_and_lists_new_files(spark, warehouse, silver):
    stages = Warehouse(spark.newSession(), warehouse.root).stages
    assert stages.open("cleaned").list_files().isEmpty()
    add_parquet(silver, ORDERS, B1, "O1")
    assert stages.open("cleaned").list_files().count() == 1
    with pytest.raises(TillstoneError, match="no stage named"):
        stages.open("other")
    with pytest.raises(TillstoneError, match="already in use"):
        stages.create("cleaned", warehouse.root)


def test_late_file_loads_once_after_restart_and_preserves_duplicates(
    spark, warehouse, silver
):
    add_parquet(silver, ORDERS, B1, "O1", "O1", name="first [1].parquet")
    assert load(warehouse).added == {B1: 2}
    add_parquet(silver, ORDERS, B1, "O1")
    add_parquet(silver, ORDERS, B2, "O2")
    add_parquet(silver, ORDERS, B2)
    restarted = Warehouse(spark, warehouse.root, f"{warehouse.name}_again").open()
    assert [load(restarted).added, load(restarted).added] == [{B1: 1, B2: 1}, {}]
    assert collect_loaded_orders(restarted) == [(B1, "O1")] * 3 + [(B2, "O2")]


def test_rejects_file_outside_batch_partition_and_loads_other_files(warehouse, silver):
    add_parquet(silver, ORDERS, B1, "stray").rename(silver / "orders" / "stray.parquet")
    assert load(warehouse).added == {}
    add_parquet(silver, ORDERS, B1, "O1")
    with pytest.raises(RefusedFileError, match="stray.parquet"):
        load(warehouse).raise_if_refused()
    assert collect_loaded_orders(warehouse) == [(B1, "O1")]


def test_failure_before_ledger_write_does_not_duplicate_rows(
    warehouse, silver, monkeypatch
):
    add_parquet(silver, ORDERS, B1, "O1")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "merge")
        load(warehouse)
    add_parquet(silver, ORDERS, B1, "O1", "O1")
    assert load(warehouse).added == {B1: 2}
    assert collect_loaded_orders(warehouse) == [(B1, "O1")] * 3


def test_rows_are_not_reloaded_after_batch_load_or_compaction(warehouse, silver):
    stage = warehouse.stages.open("cleaned")
    add_parquet(silver, ORDERS, B1, "O1")
    load_missing_batches(stage, warehouse)
    add_parquet(silver, ORDERS, B1, "O2")
    assert load(warehouse).added == {B1: 1}
    add_parquet(silver, ORDERS, B1, "O3")
    compact(stage)
    assert load(warehouse).added == {B1: 1}
    assert collect_loaded_orders(warehouse) == [(B1, "O1"), (B1, "O2"), (B1, "O3")]


def test_erased_customer_is_not_reloaded_from_external_stage(spark, warehouse, silver):
    add_parquet(silver, CUSTOMERS, B1, "C1")
    load_missing_batches(warehouse.stages.open("cleaned"), warehouse)
    internal_silver = ParquetLayer(spark, f"{warehouse.root}/own_silver")
    erase_customers(warehouse.read_raw(CUSTOMERS), internal_silver, warehouse)
    assert not load_stage(warehouse, "cleaned")[CUSTOMERS].rows
    assert collect_sorted_rows(warehouse.read_raw(CUSTOMERS).select("email")) == [
        ("erased",)
    ]


def test_deleted_batch_is_not_reloaded(warehouse, silver):
    add_parquet(silver, ORDERS, B1, "O1")
    load_missing_batches(warehouse.stages.open("cleaned"), warehouse)
    warehouse.clear_raw(ORDERS, B1)
    assert not load(warehouse).rows and not collect_loaded_orders(warehouse)
