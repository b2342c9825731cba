"""Tests for compaction, history expiry and PII erasure. All names and addresses are synthetic."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from tests.compare import fingerprint, collect_sorted_rows
from tests.shop_data import (
    B1,
    B2,
    B3,
    add_parquet,
    write_valid_batch,
    write_csv_file,
    make_order,
    make_raw_df,
)
from tillstone.defaults import REPLAY_TIME, RUN_TIME
from tillstone.errors import FailedChecksError
from tillstone.feeds import CUSTOMERS, ORDERS
from tillstone.maintenance.erasure import erase_customers
from tillstone.maintenance.housekeeping import (
    compact,
    compact_and_describe,
    expire_history,
    make_checksum_audit,
)
from tillstone.plans.file_loads import load_files
from tillstone.plans.lakehouse import Lakehouse
from tillstone.plans.loading import load_missing_batches
from tillstone.plans.modelling import build_star
from tillstone.runtime import create_local_dataframe
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.rewriting import Rewriter


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path))


@contextmanager
def stopping_at(method):
    def raise_os_error(*_args):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ParquetLayer, method, raise_os_error)
        yield


def test_compaction_preserves_rows_and_skips_already_compact_batches(lake, tmp_path):
    silver_dir = tmp_path / "silver"
    for part in range(40):
        add_parquet(
            silver_dir,
            ORDERS,
            B1,
            None,
            *(f"{part % 20 * 7919} {n**3}" for n in range(200)),
        )
    unaffected_files = fingerprint(add_parquet(silver_dir, ORDERS, B2, "O1").parent)
    rows_before = collect_sorted_rows(lake.silver.read(ORDERS))

    fragmented_batch_stats, _ = (
        compact_and_describe(lake.silver, 20_000).orderBy("batch_id").collect()
    )
    sizes = [path.stat().st_size for path in silver_dir.glob(f"orders/*{B1}/*.parquet")]
    assert fragmented_batch_stats[2:7] == (
        40,
        len(sizes),
        sum(sizes),
        40 * 201,
        20 * 200,
    )
    assert 1 < len(sizes) <= -(-2 * sum(sizes) // 20_000)
    assert collect_sorted_rows(lake.silver.read(ORDERS)) == rows_before

    compacted_files = fingerprint(silver_dir)
    assert not any(compact(lake.silver, 20_000).values())
    assert (
        fingerprint(silver_dir) == compacted_files
        and unaffected_files.items() <= compacted_files.items()
    )


def test_rewrite_that_drops_rows_fails_audit_and_leaves_files_unchanged(lake, tmp_path):
    add_parquet(tmp_path / "silver", ORDERS, B1, "O1", "O1")
    snapshot = fingerprint(tmp_path / "silver")
    orders_df = lake.silver.read(ORDERS)
    with pytest.raises(FailedChecksError):
        Rewriter(lake.silver, ORDERS).rewrite(
            orders_df.distinct(), [B1], make_checksum_audit(orders_df)
        )
    assert fingerprint(tmp_path / "silver") == snapshot


def test_compaction_interrupted_while_deleting_old_files_loses_no_rows(lake, tmp_path):
    old_files = [
        add_parquet(tmp_path / "silver", ORDERS, B1, order_id) for order_id in "abc"
    ]
    with stopping_at("write"):
        compact(lake.silver)
    add_parquet(tmp_path / "silver", ORDERS, B1, "late")
    old_files[0].unlink()
    compact(lake.silver)
    assert collect_sorted_rows(lake.silver.read(ORDERS).select("order_id")) == list(
        zip([*"abc", "late"])
    )


def test_compaction_includes_files_in_batch_subfolders(lake, tmp_path):
    for name in ("a", "west/b", "west/far/c"):
        add_parquet(tmp_path / "silver", ORDERS, B1, name[-1], name=f"{name}.parquet")
    assert compact(lake.silver)[ORDERS] == [B1]
    assert collect_sorted_rows(lake.silver.read(ORDERS).select("order_id")) == list(
        zip("abc")
    )


@pytest.mark.parametrize("stop", [None, "adopt", "write"])
def test_expiry_archives_superseded_rows_once_and_prevents_reload(
    spark, lake, tmp_path, stop
):
    retained = [
        make_order("O1", B2, status="b"),
        make_order("O1", B3),
        make_order("O1", B3),
        make_order(None, B3),
    ]
    archived = [
        make_order("O1", B1),
        make_order(None, B1),
        make_order("O1", B2, status="a"),
        retained[0],
    ]
    lake.silver.write(ORDERS, make_raw_df(spark, ORDERS, *retained, *archived))
    load_missing_batches(lake.silver, lake.warehouse)
    latest_partition = tmp_path / f"warehouse/raw/1/orders/batch_id={B3}"
    snapshot = fingerprint(latest_partition)

    if stop:
        with stopping_at(stop):
            expire_history(lake.warehouse, B3)
    else:
        assert [
            expire_history(lake.warehouse, cutoff)[ORDERS] for cutoff in (B2, B3)
        ] == [1, 3]
    assert not any(expire_history(lake.warehouse, B3).values())
    assert not any(load_missing_batches(lake.silver, lake.warehouse).values())
    assert not load_files(lake.silver.folder(ORDERS), lake.warehouse, ORDERS).rows
    assert collect_sorted_rows(lake.warehouse.read_raw(ORDERS)) == collect_sorted_rows(
        make_raw_df(spark, ORDERS, *retained)
    )
    assert collect_sorted_rows(
        lake.warehouse.archive.read(ORDERS)
    ) == collect_sorted_rows(make_raw_df(spark, ORDERS, *archived))
    assert snapshot and fingerprint(latest_partition) == snapshot


def test_erasure_removes_pii_from_parquet_files_and_survives_replay(
    spark, lake, tmp_path
):
    def find_files_with_pii():
        tables = {
            path: pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")
        }
        return [path for path in tables if "ana@mail" in str(tables[path].to_pylist())]

    for batch_id in (B1, B2, B3):
        write_valid_batch(tmp_path / "bronze", batch_id, "O1")
    write_csv_file(tmp_path / "bronze", CUSTOMERS, B3, "C2,Eli,,eli@mail.example")
    # A reset, an expiry and a rebuild each leave a stale copy of the rows on disk.
    lake.run_backlog(RUN_TIME)
    lake.warehouse.reset_raw()
    load_missing_batches(lake.silver, lake.warehouse)
    build_star(lake.warehouse, RUN_TIME)
    expire_history(lake.warehouse, B3)
    build_star(lake.warehouse, RUN_TIME)
    unaffected_files = {
        p: state
        for p, state in fingerprint(tmp_path).items()
        if B3 in p or "/bronze/" in p
    }

    customer_ids_df = create_local_dataframe(
        spark, zip(["C1", "C1", "c2", None]), "customer_id string"
    )
    assert find_files_with_pii()
    erased_counts = erase_customers(customer_ids_df, lake.silver, lake.warehouse)
    assert erased_counts == {"silver": 2, "raw": 1, "archive": 3, "mart": 1}
    files_after = fingerprint(tmp_path)
    assert not find_files_with_pii() and unaffected_files.items() <= files_after.items()
    assert not any(
        erase_customers(customer_ids_df, lake.silver, lake.warehouse).values()
    )
    assert fingerprint(tmp_path) == files_after
    assert collect_sorted_rows(
        lake.warehouse.read_mart(CUSTOMERS).select(CUSTOMERS.columns[:6])
    ) == [
        ("C1", *["erased"] * 4, "Pune"),
        ("C2", "Eli", None, "eli@mail.example", None, None),
    ]

    Lakehouse(spark, lake.root).replay(B1, REPLAY_TIME)
    assert not find_files_with_pii()
