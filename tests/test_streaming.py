"""Test that streaming results are independent of arrival order and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop_data
from tests.compare import query_rows, assert_matches_sql, sort_rows, collect_sorted_rows
from tests.shop_data import B1, B2, B3, write_valid_batch, write_csv_file
from tillstone.defaults import RUN_TIME
from tillstone.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillstone.plans.lakehouse import Lakehouse
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.tables import stream_bronze
from tillstone.sources.versioned import VersionedTable
from tillstone.sources.watched import WatchedDirectory
from tillstone.sql import get_job_statement
from tillstone.streaming import jobs
from tillstone.streaming.files import ingest_to_silver, run_on_arrival
from tillstone.streaming.running import (
    ORDER_STATE_CONFIG,
    start_foreach_batch,
    await_all_queries,
)

SOURCES = {
    jobs.stream_batch_readiness: "dropped_lines",
    jobs.stream_quality_monitor: "bronze_orders",
    jobs.stream_current_orders: "bronze_orders",
    jobs.stream_order_versions: "bronze_orders",
    jobs.stream_daily_sales: "bronze_orders",
}


@pytest.mark.parametrize("job", SOURCES)
def test_handles_out_of_order_data_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    data_dir.mkdir()
    for table_path in Path(awkward_dir).glob("raw_*"):
        (data_dir / table_path.name).write_bytes(table_path.read_bytes())
    rows = shop_data.generate_edge_case_rows()[SOURCES[job]]
    random.Random(7).shuffle(rows)
    original_merge = VersionedTable.merge

    def merge_and_crash(table, changes, version):
        original_merge(table, changes, version)
        if table.root.endswith("/table"):
            raise OSError("stopped after writing")

    for part in range(3):
        shop_data.add_part(data_dir, SOURCES[job], rows[part::3])
        if part == 1:
            with monkeypatch.context() as patch:
                patch.setattr(VersionedTable, "merge", merge_and_crash)
                with pytest.raises(
                    StreamingQueryException, match="stopped after writing"
                ):
                    job(spark, str(data_dir), output_dir)
        assert_matches_sql(
            job(spark, str(data_dir), output_dir), str(data_dir), get_job_statement(job)
        )

    if job is jobs.stream_batch_readiness:
        signals_df = VersionedTable(
            spark, f"{output_dir}/batch_readiness/ready_signals"
        ).read()
        expected_sql = "SELECT batch_id FROM feed_lines GROUP BY ALL HAVING count(DISTINCT entity) = 3"
        assert collect_sorted_rows(signals_df.select("batch_id")) == sort_rows(
            query_rows(str(data_dir), expected_sql)
        )


def test_foreach_batch_uses_caller_session_and_on_disk_state(
    spark, small_dir, tmp_path
):
    sessions = []

    def process_batch(batch_df, _epoch_id):
        sessions.append(batch_df.sparkSession)
        batch_df.count()

    counts_df = stream_bronze(spark, small_dir, ORDERS).groupBy("order_id").count()
    await_all_queries(
        start_foreach_batch(
            counts_df, process_batch, str(tmp_path), None, ORDER_STATE_CONFIG
        )
    )
    assert sessions == [spark]
    assert any(tmp_path.rglob("*.changelog"))
    assert all(
        spark.conf.get(config_key, None) is None for config_key in ORDER_STATE_CONFIG
    )


def test_ingests_each_file_to_silver_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in box é"
    watched = WatchedDirectory(spark, str(input_dir))
    silver = ParquetLayer(spark, str(tmp_path / "silver"))

    def run_ingestion():
        """Ingest all available files and return the number of lines read, including headers."""
        queries = ingest_to_silver(
            watched, silver, str(tmp_path / "checkpoints"), RUN_TIME
        )
        await_all_queries(*queries)
        return sum(
            progress.numInputRows
            for query in queries
            for progress in query.recentProgress
        )

    write_csv_file(input_dir, ORDERS, B2, "O2,C1", "O2,C1")
    assert run_ingestion() == 3
    write_valid_batch(input_dir, B1, "O1")
    for late_file in input_dir.glob(f"*/batch_id={B1}/*"):
        os.utime(late_file, (10**9, 10**9))
    assert [run_ingestion(), run_ingestion()] == [6, 0]
    orders_df = silver.read(ORDERS).select(
        "batch_id", "order_id", "status", "processed_at"
    )
    assert collect_sorted_rows(orders_df) == [
        (B1, "O1", "shipped", RUN_TIME),
        *[(B2, "O2", None, RUN_TIME)] * 2,
    ]
    assert collect_sorted_rows(silver.read(PRODUCTS, [B1]).select("price")) == [
        (1200.0,)
    ]


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path):
    input_dir = tmp_path / "in box é"
    input_dir.mkdir()
    silver = ParquetLayer(spark, str(tmp_path / "silver"))
    watched = WatchedDirectory(spark, str(input_dir))
    checkpoint_dir = str(tmp_path / "checkpoints")
    queries = ingest_to_silver(watched, silver, checkpoint_dir, poll_seconds=1)
    try:
        temp_file = write_csv_file(input_dir, CUSTOMERS, B1, "C1", name=".draft")
        temp_file.rename(temp_file.with_name("a.csv"))
        queries[0].processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert silver.read(CUSTOMERS).filter("processed_at IS NOT NULL").count() == 1


def test_run_on_arrival_builds_complete_batches_and_publishes_latest(spark, tmp_path):
    input_dir = tmp_path / "in box é"

    def run_pipeline():
        lakehouse = Lakehouse(spark, str(tmp_path / "the lake é"))
        await_all_queries(
            run_on_arrival(WatchedDirectory(spark, str(input_dir)), lakehouse, RUN_TIME)
        )
        return lakehouse

    write_valid_batch(input_dir, B2, "O2")
    write_csv_file(input_dir, ORDERS, B3, "O3,C1")
    run_pipeline()
    write_valid_batch(input_dir, B1, "O1", "O1")
    assert collect_sorted_rows(
        run_pipeline().warehouse.read_mart(ORDERS).select("order_id")
    ) == [("O2",)]

    write_csv_file(input_dir, CUSTOMERS, B2, "C1", name="further.csv")
    lakehouse = run_pipeline()
    assert collect_sorted_rows(lakehouse.build_status()) == [
        (B1, "built", 1, 1, 2, 1, False),
        (B2, "built", 2, 1, 2, 4, True),
        (B3, "waiting", None, None, None, None, False),
    ]
    loaded_df = lakehouse.warehouse.read_raw(ORDERS).select("order_id")
    assert collect_sorted_rows(loaded_df) == [("O1",), ("O1",), ("O2",)]


@pytest.mark.parametrize(
    "job",
    [jobs.stream_current_orders, jobs.stream_daily_sales, jobs.stream_order_versions],
)
def test_restarts_when_first_micro_batch_has_only_null_keys(
    spark, empty_dir, tmp_path, job
):
    for table_path in Path(empty_dir).glob("raw_*"):
        (tmp_path / table_path.name).write_bytes(table_path.read_bytes())
    for order_id, expected_count in [(None, 0), ("O1", 1), ("O1", 1)]:
        shop_data.add_part(tmp_path, "bronze_orders", [shop_data.make_order(order_id)])
        assert (
            job(spark, str(tmp_path), str(tmp_path / "output")).count()
            == expected_count
        )


def test_rejected_file_fails_stream_once_before_publishing(spark, tmp_path):
    watched = WatchedDirectory(spark, str(tmp_path / "in"))
    lakehouse = Lakehouse(spark, str(tmp_path))
    write_valid_batch(tmp_path / "in", B1, "sent again")
    write_csv_file(tmp_path / "bronze", ORDERS, B1, "O1,C1")
    with pytest.raises(StreamingQueryException, match="would overwrite"):
        await_all_queries(run_on_arrival(watched, lakehouse, RUN_TIME))
    assert not lakehouse.warehouse.mart(ORDERS).exists()
    await_all_queries(run_on_arrival(watched, lakehouse, RUN_TIME))
    assert collect_sorted_rows(
        lakehouse.warehouse.read_mart(ORDERS).select("order_id")
    ) == [("O1",)]


def test_silver_append_is_idempotent_per_epoch(spark, tmp_path):
    silver = ParquetLayer(spark, str(tmp_path / "silver"))
    orders_df = shop_data.make_raw_df(spark, ORDERS, shop_data.make_order("O1"))
    for epoch_id in (0, 0, 1):
        silver.append_once(ORDERS, orders_df, str(tmp_path / f"epoch {epoch_id}"))
    assert silver.read(ORDERS).count() == 2
