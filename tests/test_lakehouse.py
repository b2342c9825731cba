"""File-based integration tests for pipeline stages and end-to-end runs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import query_rows, assert_same_rows, fingerprint, collect_sorted_rows
from tests.shop_data import (
    B1,
    B2,
    B3,
    write_valid_batch,
    write_csv_file,
    make_order,
    write_tables,
)
from tillstone.defaults import REPLAY_TIME, RUN_TIME
from tillstone.errors import IncompleteBatchError, TillstoneError, UnknownBatchError
from tillstone.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS
from tillstone.plans import jobs, lakehouse
from tillstone.plans.file_loads import load_files
from tillstone.plans.journal import Journal, RunStopped, StageFailedError
from tillstone.plans.lakehouse import Lakehouse
from tillstone.plans.loading import count_raw_tables, load_missing_batches
from tillstone.plans.modelling import check_marts
from tillstone.plans.refining import backfill, describe_refined, refine_batch
from tillstone.runtime import session_settings
from tillstone.sources.warehouse import Warehouse
from tillstone.sources.watched import WatchedDirectory


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path))


@pytest.fixture
def watched(spark, tmp_path):
    return WatchedDirectory(spark, str(tmp_path / "watched"))


def reopen_lakehouse(lake):
    """Open the same files under new catalog namespaces to simulate a process restart."""
    return Lakehouse(lake.spark, lake.root, name=f"{lake.warehouse.name}_again")


def collect_order_keys(df):
    return collect_sorted_rows(df.select("batch_id", "order_id"))


def test_run_drop_builds_validated_marts_and_is_idempotent(lake, watched, tmp_path):
    write_valid_batch(tmp_path / "watched", B1, "old")
    write_valid_batch(tmp_path / "watched", B2, "O1", "O2")
    report = lake.run_drop(watched, RUN_TIME)
    assert (report.batch_id, report.succeeded, report.failed_checks) == (B2, True, [])
    assert collect_order_keys(lake.fact_after(report)) == [(B2, "O1"), (B2, "O2")]
    assert lake.check_reports.read().count() == 16
    assert not fingerprint(tmp_path / "warehouse" / "staging")

    layer_dirs = [
        tmp_path / name for name in ("bronze", "silver", "warehouse", "check_reports")
    ]
    snapshots = list(map(fingerprint, layer_dirs))
    reopened_lake = reopen_lakehouse(lake)
    assert reopened_lake.run_drop(watched, REPLAY_TIME) == report
    assert list(map(fingerprint, layer_dirs)) == snapshots
    assert check_marts(reopened_lake.warehouse).filter("passed").count() == 16


def test_late_arriving_file_triggers_batch_reprocessing(lake, watched, tmp_path):
    write_valid_batch(tmp_path / "watched", B1, "O1")
    lake.run_drop(watched, RUN_TIME)
    write_csv_file(
        tmp_path / "watched", ORDERS, B1, "O2,unknown,P1,,1,1,1,,,", name="late.csv"
    )
    report = lake.run_drop(watched, RUN_TIME)
    assert report.succeeded
    assert report.failed_checks == ["fact_orders.customer_key not_null: 1"]
    assert collect_order_keys(lake.warehouse.read_mart(ORDERS)) == [
        (B1, "O1"),
        (B1, "O2"),
    ]


def test_rejected_file_fails_one_run_without_blocking_the_next(lake, watched, tmp_path):
    write_valid_batch(tmp_path / "watched", B1, "O1")
    assert lake.run_drop(watched, RUN_TIME, batch_id=B3).batch_id == B3
    write_valid_batch(tmp_path / "watched", B1, "sent again")
    assert lake.run_drop(watched, RUN_TIME, batch_id=B3).failure.stage == lakehouse.LAND
    assert collect_order_keys(
        lake.fact_after(lake.run_drop(watched, RUN_TIME, batch_id=B3))
    ) == [(B3, "O1")]


def test_batch_scan_raises_on_incomplete_or_unknown_batch(spark, tmp_path):
    data_dir = write_tables(tmp_path, bronze_orders=[make_order("O1")])
    with pytest.raises(IncompleteBatchError, match="lacks customers and products"):
        jobs.batch_scan(spark, data_dir)
    with pytest.raises(UnknownBatchError):
        jobs.batch_scan(spark, data_dir, B2)


def test_incomplete_batch_fails_before_writing_silver(lake, watched, tmp_path):
    write_valid_batch(tmp_path / "watched", B1, "O1")
    write_csv_file(tmp_path / "watched", ORDERS, B2)
    report = lake.run_drop(watched, RUN_TIME)
    assert (report.batch_id, report.failure.stage) == (B2, lakehouse.SILVER)
    assert "lacks customers and products" in report.failure.error
    assert lake.fact_after(report).isEmpty()
    assert not (tmp_path / "silver").exists()


@pytest.mark.parametrize(
    ("sound", "broken"),
    [(",4,", ",four,"), (",4,", ","), ("Price", "Cost"), (",Supplier", "")],
)
@pytest.mark.parametrize("multiline", [False, True])
def test_strict_run_reports_rejected_file_and_does_not_retry(
    lake, tmp_path, sound, broken, multiline
):
    write_valid_batch(tmp_path / "bronze", B1, "O1")
    path = write_csv_file(
        tmp_path / "bronze", PRODUCTS, B1, "P2,Top,Toys,5,4,Zed", name="faulty.csv"
    )
    path.write_text(path.read_text().replace(sound, broken))
    lake.bronze.strict, lake.bronze.multiline = True, multiline
    error = lake.run_batch(RUN_TIME, B1).failure.error
    assert error.startswith("RefusedFileError") and "faulty.csv" in error
    assert lake.journal.events().count() == 1
    assert lake.silver.read(PRODUCTS).isEmpty()


def test_namespace_cannot_be_reused_with_different_root(spark, tmp_path):
    Lakehouse(spark, str(tmp_path / "first é 100%"), name="taken")
    Lakehouse(spark, str(tmp_path / "first é 100%"), name="taken")
    with pytest.raises(TillstoneError, match="taken_raw is already in use"):
        Lakehouse(spark, str(tmp_path / "second"), name="taken")


def test_refine_batch_reports_rows_read_and_written(lake, tmp_path):
    write_valid_batch(tmp_path / "bronze", B1, "O1", "", "O1")
    result = refine_batch(lake.bronze, lake.silver, RUN_TIME)
    assert (result.rows_read[ORDERS], result.rows_written[ORDERS]) == (3, 2)
    summary_df = describe_refined(lake.silver, result).select(
        "entity", "rows_written", "amount_sum"
    )
    assert collect_sorted_rows(summary_df) == [
        ("customers", 1, None),
        ("orders", 2, 20),
        ("products", 1, 1200),
    ]


def test_replay_overwrites_only_target_batch_even_with_empty_input(lake, tmp_path):
    write_valid_batch(tmp_path / "bronze", B1, "O1")
    write_valid_batch(tmp_path / "bronze", B2, "O2")
    lake.run_backlog(RUN_TIME)
    unaffected_files = {
        path: state for path, state in fingerprint(tmp_path).items() if B2 in path
    }

    write_csv_file(tmp_path / "bronze", ORDERS, B1)
    for _ in range(2):
        lake.replay(B1, REPLAY_TIME)
    replayed_df = lake.layer_contents().filter(f"batch_id = '{B1}'").drop("batch_id")
    assert_same_rows(
        collect_sorted_rows(replayed_df),
        [
            (layer, feed.name, 1, REPLAY_TIME)
            for layer in ("silver", "raw")
            for feed in (CUSTOMERS, PRODUCTS)
        ],
    )
    assert {
        path: state for path, state in fingerprint(tmp_path).items() if B2 in path
    } == unaffected_files
    with pytest.raises(UnknownBatchError):
        lake.replay(B3, REPLAY_TIME)


def test_each_batch_is_loaded_once_until_raw_tables_are_reset(lake, tmp_path):
    assert (
        collect_sorted_rows(count_raw_tables(lake.warehouse).drop("table_name"))
        == [(0, 0)] * 3
    )
    for batch_id in (B1, B2):
        write_valid_batch(tmp_path / "bronze", batch_id, "O1")
        backfill(lake.bronze, lake.silver, RUN_TIME)
        assert load_missing_batches(lake.silver, lake.warehouse) == dict.fromkeys(
            FEEDS, 1
        )

    warehouse = reopen_lakehouse(lake).warehouse
    assert load_missing_batches(lake.silver, warehouse) == dict.fromkeys(FEEDS, 0)
    assert (
        collect_sorted_rows(count_raw_tables(warehouse).drop("table_name"))
        == [(2, 2)] * 3
    )
    snapshot = fingerprint(tmp_path / "warehouse")
    warehouse.reset_raw()
    assert warehouse.read_raw(ORDERS).isEmpty()
    assert fingerprint(tmp_path / "warehouse") == snapshot
    assert load_missing_batches(lake.silver, warehouse) == dict.fromkeys(FEEDS, 2)


def test_files_with_schema_drift_load_by_column_name(spark, lake, tmp_path):
    folder = tmp_path / "drifted"
    folder.mkdir()
    columns_by_file = {
        "upper": {"STATUS": ["late"], "Batch_Id": [B1], "ORDER_ID": ["O1"]},
        "other": {"order_id": ["O2"], "channel": ["web"], "batch_id": [B2]},
    }
    for name, columns in columns_by_file.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    assert [load_files(str(folder), lake.warehouse, ORDERS).rows for _ in range(2)] == [
        2,
        0,
    ]
    loaded_df = lake.warehouse.read_raw(ORDERS)
    assert loaded_df.schema == ORDERS.clean_schema
    assert collect_sorted_rows(loaded_df.select("order_id", "status")) == [
        ("O1", "late"),
        ("O2", None),
    ]
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        with pytest.raises(TillstoneError, match="caseSensitive"):
            load_files(str(folder), lake.warehouse, ORDERS)


def test_externally_written_silver_with_ltz_timestamps_loads_as_utc(spark, lake):
    external_df = spark.sql(
        f"SELECT 'O1' AS order_id, 2S AS quantity, '{B1}' AS batch_id, "
        "TIMESTAMP '2025-03-01 12:00:00Z' AS processed_at"
    )
    external_df.write.partitionBy("batch_id").parquet(lake.silver.folder(ORDERS))
    load_missing_batches(lake.silver, lake.warehouse)
    loaded_df = lake.warehouse.read_raw(ORDERS).select(*external_df.columns)
    assert collect_sorted_rows(loaded_df) == [("O1", 2, B1, RUN_TIME)]


@pytest.mark.parametrize(
    "stage", [lakehouse.SILVER, lakehouse.RAW_DIMENSIONS, lakehouse.RAW_ORDERS]
)
def test_interrupted_backlog_resumes_without_reprocessing_or_duplicates(
    lake, tmp_path, stage
):
    write_valid_batch(tmp_path / "bronze", B1, "O1")
    write_valid_batch(tmp_path / "bronze", B2, "O2", "O3")
    write_csv_file(tmp_path / "bronze", ORDERS, B3, "O4,C1")
    with pytest.raises(RunStopped):
        lake.run_backlog(RUN_TIME, stop_before=lambda *step: step == (B2, stage))
    assert [row[1] for row in collect_sorted_rows(lake.load_status())] == [
        "loaded",
        "pending",
        "incomplete",
    ]
    completed_files = {
        path: state for path, state in fingerprint(tmp_path).items() if B1 in path
    }

    reopened_lake = reopen_lakehouse(lake)
    assert all(report.succeeded for report in reopened_lake.run_backlog(RUN_TIME))
    assert collect_sorted_rows(reopened_lake.load_status()) == [
        (B1, "loaded", 1, 1, 1),
        (B2, "loaded", 1, 1, 2),
        (B3, "incomplete", 0, 0, 0),
    ]
    assert {
        path: state for path, state in fingerprint(tmp_path).items() if B1 in path
    } == completed_files
    attempts_df = reopened_lake.journal.events().filter(
        f"batch_id = '{B2}' AND stage = '{stage}'"
    )
    assert collect_sorted_rows(attempts_df.select("attempt", "status", "error")) == [
        (1, "stopped", "RunStopped: Stopped on request"),
        (2, "done", None),
    ]


def test_stage_retry_after_write_does_not_duplicate_rows(lake, tmp_path, monkeypatch):
    write_valid_batch(tmp_path / "bronze", B1, "O1")
    original_load_batch = lakehouse.load_batch
    failures = [OSError("connection lost")] * 2

    def load_and_fail(*args):
        original_load_batch(*args)
        if failures:
            raise failures.pop()

    monkeypatch.setattr(lakehouse, "load_batch", load_and_fail)
    lake.journal.first_wait = 0
    assert lake.run_backlog(RUN_TIME)[0].succeeded
    assert collect_sorted_rows(lake.load_status()) == [(B1, "loaded", 1, 1, 1)]


@pytest.mark.parametrize(
    ("error", "waits"),
    [(OSError("disk"), [2, 4, 8]), (IncompleteBatchError("feed"), [])],
)
def test_only_transient_errors_are_retried_with_backoff(
    spark, tmp_path, monkeypatch, error, waits
):
    def raise_error():
        raise error

    actual_waits = []
    monkeypatch.setattr("tillstone.plans.journal.sleep", actual_waits.append)
    journal = Journal(spark, str(tmp_path / "journal"), first_wait=2)
    with pytest.raises(StageFailedError, match=f"Stage silver failed for batch {B1}"):
        journal.run(B1, "silver", raise_error)
    assert actual_waits == waits
    statuses = [
        status
        for _, status in collect_sorted_rows(
            journal.events().select("attempt", "status")
        )
    ]
    assert statuses == ["retrying"] * len(waits) + ["failed"]


def test_stage_listing_matches_files_on_disk(spark, awkward_dir, tmp_path):
    listing = collect_sorted_rows(jobs.stage_listing(spark, awkward_dir, str(tmp_path)))
    expected = []
    for entity, batch_id, row_count in query_rows(
        awkward_dir, "SELECT * FROM cleaned_sizes"
    ):
        folder = f"{entity}/batch_id={batch_id}"
        sizes = [
            path.stat().st_size
            for path in (tmp_path / "silver" / folder).glob("part-*")
        ]
        expected.append((entity, batch_id, folder, row_count, len(sizes), sum(sizes)))
    assert_same_rows(listing, expected)
    stage = Warehouse(spark, str(tmp_path / "warehouse")).stages.open("silver_stage")
    assert stage.list_files().dropna().count() == sum(row[4] for row in expected)
