"""Test that versioned table rebuilds and merges are atomic."""

import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tillstone.errors import FailedChecksError, TillstoneError
from tillstone.runtime import create_local_dataframe
from tillstone.sources.versioned import VersionedTable


@pytest.fixture(params=[False, True], ids=["plain", "bucketed"])
def table(request, spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), keys=["key"], bucketed=request.param)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_dataframe(spark, pairs, "key string, value int")


@pytest.mark.parametrize(
    ("columns", "keys", "bucketed"),
    [
        (["key"], list(zip("abcdefg")), False),
        (["key"], list(zip("abcdefg")), True),
        (["day", "kind"], list(product([None, "a", "b"], [None, "c"])), False),
    ],
    ids=["plain", "bucketed", "nulls in the key"],
)
def test_merges_and_compactions_match_reference_model(
    spark, tmp_path, columns, keys, bucketed
):
    table = VersionedTable(spark, str(tmp_path), columns, bucketed, compact_after=3)
    key_schema = ", ".join(f"{name} string" for name in columns)
    rng = random.Random(6)
    expected = {}
    for step in range(8):
        changes = [(*key, step, rng.random() < 0.3) for key in rng.sample(keys, 4)]
        table.merge(
            create_local_dataframe(
                spark, changes, f"{key_schema}, value int, _deleted boolean"
            )
        )
        for *key, value, is_deleted in changes:
            expected[tuple(key)] = (*key, value)
            if is_deleted:
                del expected[tuple(key)]
        assert_same_rows(collect_sorted_rows(table.read()), expected.values())

    lookup_keys = keys[:4] * 2
    reopened_table = VersionedTable(spark, table.root, columns)
    matched_df = reopened_table.rows_for(
        create_local_dataframe(spark, lookup_keys, key_schema)
    )
    assert_same_rows(
        collect_sorted_rows(matched_df),
        [row for key, row in expected.items() if key in lookup_keys],
    )


def test_compacts_small_merges_without_rewriting_large_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], compact_after=2)
    table.replace(spark.range(5000).selectExpr("id", "md5(string(id)) AS value"))
    snapshot_path = table.location()
    for change in [
        (0, None, True),
        (1, "first", False),
        (1, "second", False),
        (2, None, True),
    ]:
        table.merge(
            create_local_dataframe(
                spark, [change], "id bigint, value string, _deleted boolean"
            )
        )
    assert table.location() == snapshot_path
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    assert collect_sorted_rows(table.read().filter("id < 3")) == [(1, "second")]
    assert table.read().count() == 4998


def test_failed_merge_preserves_last_committed_state(table, rows):
    table.replace(rows(("a", 1)))
    failing_expr = F.when(F.col("key") == "b", F.raise_error("lost")).otherwise(
        F.col("value")
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(
            rows(("a", 2), ("b", 2)).repartition(2).withColumn("value", failing_expr)
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.merge(rows(("b", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]


def test_rebuild_is_not_published_when_audit_fails(table, rows):
    def fail_audit(staged_df):
        raise FailedChecksError(f"{staged_df.count()} rows")

    table.replace(rows(("a", 1)))
    with pytest.raises(FailedChecksError, match="2 rows"):
        table.replace(rows(("b", 1), ("b", 2)), audit=fail_audit)
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_append_only_merge_is_idempotent_per_version(spark, tmp_path, rows):
    log_table = VersionedTable(spark, str(tmp_path))
    for version in (0, 0, 1, 1, 2):
        log_table.merge(rows(("a", version)), version)
    assert collect_sorted_rows(log_table.read()) == [("a", 0), ("a", 1), ("a", 2)]
    assert collect_sorted_rows(log_table.read(before=2)) == [("a", 0), ("a", 1)]
    with pytest.raises(TillstoneError, match="past version 0"):
        log_table.merge(rows(("a", 9)), 0)


def test_lists_unused_superseded_directories_without_deleting_them(table, rows):
    for value in range(4):
        table.replace(rows(("a", value)))
    superseded_dirs = [Path(path.removeprefix("file:")) for path in table.superseded()]
    active_files = " ".join(
        table.read().inputFiles() + table.read(before=3).inputFiles()
    )
    assert len(superseded_dirs) == 2
    assert all(
        path.exists() and path.name not in active_files for path in superseded_dirs
    )


def test_read_before_first_write_raises(table):
    assert not table.exists()
    with pytest.raises(TillstoneError, match="No table"):
        table.read()
