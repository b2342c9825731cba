"""File reading, validation and landing. All records are synthetic, some deliberately malformed."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import query_rows, assert_same_rows, fingerprint, collect_sorted_rows
from tests.shop_data import (
    B1,
    B2,
    make_bronze_df,
    write_valid_batch,
    write_csv_file,
    make_order,
    make_raw_df,
)
from tillstone.errors import (
    IncompleteBatchError,
    RefusedFileError,
    TillstoneError,
    UnknownBatchError,
)
from tillstone.feeds import FEEDS, ORDERS, PRODUCTS
from tillstone.plans.landing import describe_bronze, land, verify_landing
from tillstone.quality import files
from tillstone.runtime import session_settings
from tillstone.sources.bronze import CsvBronzeSource, resolve_batch_id
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.tables import read_dropped_lines
from tillstone.sources.versioned import VersionedTable
from tillstone.sources.watched import WatchedDirectory

VALID_PRODUCT_LINE = "P1,Kite,Toys,5,4,Zed"


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box é"
    folder.mkdir()
    return folder


@pytest.fixture
def watched(spark, inbox):
    return WatchedDirectory(spark, str(inbox))


@pytest.fixture
def bronze(spark, tmp_path):
    return CsvBronzeSource(spark, str(tmp_path / "bronze"))


def landed_files(tmp_path):
    snapshot = fingerprint(tmp_path / "bronze")
    return {
        path: state for path, state in snapshot.items() if "/_manifest/" not in path
    }


def test_only_first_line_of_each_file_is_header_regardless_of_splits(
    spark, watched, inbox
):
    header = ",".join(PRODUCTS.header)
    write_csv_file(
        inbox, PRODUCTS, B1, "\t", "wide" + "," * 21_000, header, *map(str, range(2000))
    )
    write_csv_file(inbox, PRODUCTS, B1, name="b.csv").write_text(
        "\nafter an empty header"
    )
    write_csv_file(inbox, PRODUCTS, B1, "packed beside another", name="c.csv")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with session_settings(spark, small_split_conf):
        ids = collect_sorted_rows(watched.read(PRODUCTS).select("product_id"))
    edge_case_ids = [
        "\t",
        "wide",
        "ProductID",
        "after an empty header",
        "packed beside another",
    ]
    assert_same_rows(ids, zip([*edge_case_ids, *map(str, range(2000))]))


def test_permissive_read_keeps_parseable_fields_of_malformed_records(watched, inbox):
    records = [
        'A," x,""y"" ",\\,5,3,s',
        'B,,"",5,3.0,s',
        "C,n",
        "D,n,c,5,-4,s,extra",
        "",
        "  ",
    ]
    write_csv_file(inbox, PRODUCTS, B1, *records)
    assert collect_sorted_rows(watched.read(PRODUCTS).select(*PRODUCTS.columns)) == [
        ("A", ' x,"y" ', "\\", "5", 3, "s"),
        ("B", None, None, "5", None, "s"),
        ("C", "n", None, None, None, None),
        ("D", "n", "c", "5", -4, "s"),
    ]
    lineage_df = watched.read_all().select(
        "entity", "batch_id", "file_name", "order_id"
    )
    assert collect_sorted_rows(lineage_df) == [("products", B1, "a.csv", None)] * 4


@pytest.mark.parametrize(
    "record", ["P2,Kite", f"{VALID_PRODUCT_LINE},extra", "P2,Kite,Toys,5,two,Zed", None]
)
def test_strict_read_error_includes_rejected_file_name(watched, inbox, record):
    write_csv_file(inbox, PRODUCTS, B1, VALID_PRODUCT_LINE, "", name="good.csv")
    assert watched.read(PRODUCTS, strict=True).count() == 1
    assert files.read_strict(watched.read_lines(), PRODUCTS).count() == 1

    path = write_csv_file(
        inbox,
        PRODUCTS,
        B1,
        VALID_PRODUCT_LINE,
        record or VALID_PRODUCT_LINE,
        name="faulty.csv",
    )
    if record is None:
        path.write_text(
            path.read_text().replace("ProductName,Category", "Category,ProductName")
        )
    with pytest.raises(Exception, match="faulty.csv"):
        watched.read(PRODUCTS, strict=True).count()
    with pytest.raises(RefusedFileError, match="faulty.csv"):
        files.read_strict(watched.read_lines(), PRODUCTS)


def test_line_numbers_are_continuous_across_file_splits(spark, watched, inbox):
    for name in ("a.csv", "b.csv"):
        write_csv_file(
            inbox, PRODUCTS, B1, *(f"line {n}" for n in range(2, 400)), name=name
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = watched.read_lines()
    data_lines_df = lines_df.filter("line_no > 1").select("line_no", "line_text")
    assert_same_rows(
        collect_sorted_rows(data_lines_df),
        [(n, f"line {n}") for n in range(2, 400)] * 2,
    )


def collect_row_lineage(spark, root):
    return [
        (feed.name, *row)
        for feed in FEEDS
        for row in collect_sorted_rows(
            VersionedTable(spark, f"{root}/{feed.name}")
            .read()
            .select("batch_id", "file_name", "line_no")
        )
    ]


def test_every_record_is_either_ingested_or_quarantined(spark, awkward_dir, tmp_path):
    quarantine_df = files.ingest_valid_records(
        read_dropped_lines(spark, awkward_dir), str(tmp_path)
    )
    quarantined_rows = collect_sorted_rows(
        quarantine_df.select(*files.FILE_KEY_COLUMNS, "line_no")
    )
    query = (
        "SELECT entity, batch_id, file_name, line_no FROM feed_lines WHERE is_record"
    )
    assert quarantined_rows
    assert_same_rows(
        collect_row_lineage(spark, tmp_path) + quarantined_rows,
        query_rows(awkward_dir, query),
    )


def test_no_rows_are_ingested_from_rejected_file(spark, watched, inbox, tmp_path):
    write_csv_file(
        inbox, PRODUCTS, B1, VALID_PRODUCT_LINE, VALID_PRODUCT_LINE, name="good.csv"
    )
    write_csv_file(inbox, PRODUCTS, B1, VALID_PRODUCT_LINE, "short", name="faulty.csv")
    validation_df = files.ingest_accepted_files(watched.read_lines(), str(tmp_path))
    assert collect_sorted_rows(
        validation_df.select("file_name", "first_corrupt_line", "accepted")
    ) == [
        ("faulty.csv", 3, False),
        ("good.csv", None, True),
    ]
    assert collect_row_lineage(spark, tmp_path) == [
        ("products", B1, "good.csv", n) for n in (2, 3)
    ]


def test_landing_copies_bytes_and_derives_batch_id_from_mtime(
    watched, inbox, bronze, tmp_path
):
    content = b'\xef\xbb\xbfOrderID\r\n\r\n\xff broken,"\nno line end'
    mtime = datetime(2025, 3, 9, 2, 30, 40, tzinfo=UTC).timestamp()
    for name in (
        "orders.csv",
        "customers/a b+c%20.csv",
        "notes/a.csv",
        "orders_old.csv",
    ):
        (inbox / name).parent.mkdir(exist_ok=True)
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (mtime, mtime))

    landing = land(watched, bronze)
    assert (landing.copied, landing.incomplete) == (2, ["2025-03-09_02-30"])
    assert not landing.succeeded
    assert {path: data for path, (_, data) in landed_files(tmp_path).items()} == {
        f"{tmp_path}/bronze/orders/batch_id=2025-03-09_02-30/orders.csv": content,
        f"{tmp_path}/bronze/customers/batch_id=2025-03-09_02-30/a b+c%20.csv": content,
    }


def test_landing_copies_multi_block_file_byte_for_byte(
    watched, inbox, bronze, tmp_path
):
    source_path = write_csv_file(
        inbox, ORDERS, B1, *map("order number {},C1".format, range(800_000))
    )
    land(watched, bronze)
    assert (
        tmp_path / "bronze" / source_path.relative_to(inbox)
    ).read_bytes() == source_path.read_bytes()


def test_landed_file_is_never_overwritten(watched, inbox, bronze, tmp_path):
    write_valid_batch(inbox, B1, "O1")
    assert land(watched, bronze).succeeded
    snapshot = fingerprint(tmp_path / "bronze")
    assert land(watched, bronze).unchanged == 3
    assert fingerprint(tmp_path / "bronze") == snapshot

    snapshot = landed_files(tmp_path)
    write_valid_batch(inbox, B1, "O2")
    with pytest.raises(RefusedFileError, match=f"orders/batch_id={B1}/a.csv"):
        land(watched, bronze).raise_if_refused()
    rerun = land(watched, bronze)
    assert (rerun.refused, rerun.newly_refused, rerun.succeeded) == (1, 0, False)
    assert landed_files(tmp_path) == snapshot


def test_landing_rerun_does_not_read_already_landed_files(
    watched, inbox, bronze, tmp_path
):
    write_valid_batch(inbox, B1, "O1")
    land(watched, bronze)
    # Modify the landed files so that a content comparison would reject all three.
    for path in landed_files(tmp_path):
        Path(path).write_text("changed behind the manifest's back")
    write_csv_file(inbox, ORDERS, B1, name="late.csv")
    rerun = land(watched, bronze)
    assert (rerun.copied, rerun.unchanged, rerun.refused) == (1, 3, 0)


def test_same_named_files_in_different_folders_are_landed_and_read(
    watched, inbox, bronze
):
    for subfolder in ("east", "west/far"):
        write_csv_file(
            inbox, ORDERS, B1, f"{subfolder},C1", name=f"{subfolder}/part.csv"
        )
        previous_revision = bronze.revision(B1)
        assert (
            land(watched, bronze).copied == 1
            and bronze.revision(B1) > previous_revision
        )
    orders_df = bronze.read(ORDERS).select("order_id", "batch_id")
    assert collect_sorted_rows(orders_df) == [("east", B1), ("west/far", B1)]


def test_explicit_batch_id_is_validated_and_overrides_mtimes(
    watched, inbox, bronze, tmp_path
):
    for minute, feed in enumerate(FEEDS):
        (inbox / f"{feed.name}.csv").write_bytes(b"abc")
        os.utime(inbox / f"{feed.name}.csv", (60 * minute, 60 * minute))
    for invalid_id in (
        "tmp",
        "2025-02-30_10-00",
        "2025-1-8_02-10",
        "2025-01-08_24-00",
        "",
    ):
        with pytest.raises(TillstoneError, match="not a batch id"):
            land(watched, bronze, batch_id=invalid_id)
    assert not (tmp_path / "bronze").exists()

    landing = land(watched, bronze, batch_id=B2)
    assert landing.succeeded and resolve_batch_id(bronze) == B2
    assert collect_sorted_rows(verify_landing(landing, bronze)) == [
        (name, B2, f"{name}.csv", "copied", 3, "900150983cd24fb0d6963f7d28e17f72", True)
        for name in ("customers", "orders", "products")
    ]


def test_folder_with_invalid_timestamp_is_not_a_batch(watched, inbox, bronze, tmp_path):
    write_valid_batch(inbox, B1, "O1")
    write_csv_file(inbox, ORDERS, "tmp")
    write_csv_file(inbox, ORDERS, "2025-02-30_10-00")
    landing = land(watched, bronze)
    assert (landing.batch_ids, landing.copied, landing.refused) == ([B1], 3, 2)
    write_valid_batch(tmp_path / "bronze", "tmp", "O2")
    assert resolve_batch_id(bronze) == B1


@pytest.mark.parametrize(
    ("content", "text_bytes"),
    [(b"a\r\nb\r\nc\r\n", 3), (b"\xef\xbb\xbfa\r\nb\r\nc", 6)],
)
def test_byte_count_excludes_line_endings_and_includes_bom(
    bronze, tmp_path, content, text_bytes
):
    write_csv_file(tmp_path / "bronze", ORDERS, B1).write_bytes(content)
    assert collect_sorted_rows(
        describe_bronze(bronze).select("line_count", "byte_count")
    ) == [(3, text_bytes)]


def test_describe_bronze_counts_header_and_blank_lines(watched, inbox, bronze):
    write_csv_file(inbox, PRODUCTS, B1, "é", "", name="a.csv")
    write_csv_file(inbox, PRODUCTS, B1, name="b.csv")
    land(watched, bronze)
    header_bytes = len(",".join(PRODUCTS.header))
    assert collect_sorted_rows(describe_bronze(bronze)) == [
        (B1, 1, 3, False, 2, 4, 2 * header_bytes + 2)
    ]


def test_bronze_write_rejects_existing_or_invalid_batch_id(spark, bronze):
    bronze.write(ORDERS, make_bronze_df(spark, ORDERS, make_order("O1", B1)))
    with pytest.raises(RefusedFileError, match="already landed"):
        bronze.write(
            ORDERS,
            make_bronze_df(spark, ORDERS, make_order("O2", B1), make_order("O3", B2)),
        )
    with pytest.raises(TillstoneError, match="not a batch id"):
        bronze.write(ORDERS, make_bronze_df(spark, ORDERS, make_order("O2", "tmp")))
    assert bronze.batch_ids(ORDERS) == [B1]
    assert collect_sorted_rows(bronze.read(ORDERS, [B1]).select(F.col("order_id"))) == [
        ("O1",)
    ]


def test_silver_preserves_batch_id_that_needs_escaping(spark, tmp_path):
    batch_id = "2025-01-08 02:10/%+"
    silver = ParquetLayer(spark, str(tmp_path))
    silver.write(ORDERS, make_raw_df(spark, ORDERS, make_order("O1", batch_id)))
    assert (
        silver.batch_ids(ORDERS) == [batch_id] == [silver.list_files().first().batch_id]
    )
    assert collect_sorted_rows(silver.read(ORDERS, [batch_id]).select("order_id")) == [
        ("O1",)
    ]


def test_resolve_batch_id_defaults_to_latest_orders_batch_and_requires_all_feeds(
    bronze, tmp_path
):
    with pytest.raises(UnknownBatchError):
        resolve_batch_id(bronze)
    write_valid_batch(tmp_path / "bronze", B1, "O1")
    write_csv_file(tmp_path / "bronze", PRODUCTS, B2)
    assert resolve_batch_id(bronze) == B1

    write_csv_file(tmp_path / "bronze", ORDERS, B2).write_bytes(b"")
    with pytest.raises(IncompleteBatchError, match=f"{B2} lacks customers"):
        resolve_batch_id(bronze)
    assert resolve_batch_id(bronze, B1) == B1
    with pytest.raises(UnknownBatchError):
        resolve_batch_id(bronze, "../elsewhere")
