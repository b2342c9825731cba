"""File-level incremental Parquet loads into raw, including late files of already loaded batches.

Each raw table has a ledger of loaded files and their row counts by batch. If the table's counts
match the ledger, new files are simply appended. They can differ if files were compacted, the batch
was loaded another way or a load was interrupted. In that case, the batch's files are reconciled
with the table and only the missing rows are appended.
"""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.errors import FailedChecksError, RefusedFileError
from tillstone.feeds import FEEDS, Feed
from tillstone.functions.paths import extract_batch_id, file_identity, literal_pattern
from tillstone.operators.batches import summarise_batches, get_batch_sizes
from tillstone.operators.ordering import explode_range
from tillstone.runtime import run_concurrently, create_local_dataframe
from tillstone.sources.filesystem import HadoopFileSystem
from tillstone.sources.layers import (
    read_parquet_by_name,
    require_case_insensitive_names,
)
from tillstone.sources.warehouse import Warehouse

_LEDGER_SCHEMA = "file string, batch_id string, rows bigint"


@dataclass(frozen=True)
class FileLoadResult:
    """Result of a load: row counts by batch (``added``) and rejected files (``refused``)."""

    added: dict[str, int] = field(default_factory=dict)
    refused: list[str] = field(default_factory=list)

    @property
    def rows(self) -> int:
        return sum(self.added.values())

    def raise_if_refused(self) -> None:
        if self.refused:
            count = len(self.refused)
            first_path = self.refused[0]
            raise RefusedFileError(
                f"{count} file(s) have rows of no batch, such as {first_path}"
            )


def load_stage(warehouse: Warehouse, stage_name: str) -> dict[Feed, FileLoadResult]:
    """Load each feed's files from the named warehouse stage."""
    stage = warehouse.stages.open(stage_name)
    return run_concurrently(
        warehouse.spark,
        lambda feed: load_files(stage.folder(feed), warehouse, feed),
        FEEDS,
    )


def load_files(folder: str, warehouse: Warehouse, feed: Feed) -> FileLoadResult:
    """Load each Parquet file under ``folder`` into a raw table once, regardless of layout.

    Columns are matched by name, as in :func:`read_parquet_by_name`. A row's batch comes from its
    ``batch_id`` column, falling back to a ``batch_id=ID`` folder in its path. If any row has
    neither, the whole file is rejected. Rows of withdrawn batches are skipped. The table's row
    counts are verified after the append.
    """
    spark = warehouse.spark
    ledger = warehouse.file_ledger(feed)
    require_case_insensitive_names(spark)
    if not HadoopFileSystem(spark).exists(folder):
        return FileLoadResult()
    listing_df = spark.read.load(
        literal_pattern(folder), "binaryFile", recursiveFileLookup=True
    )
    listing_df = listing_df.select(file_identity().alias("file"), "path")
    ledger_df = (
        ledger.read()
        if ledger.exists()
        else create_local_dataframe(spark, [], _LEDGER_SCHEMA)
    )
    # Spark plans a scan from a list of paths, so the new paths must be collected to the driver.
    new_paths = dict(listing_df.join(ledger_df, "file", "left_anti").collect())
    if not new_paths:
        return FileLoadResult()

    row_counts = (
        _read(warehouse, feed, new_paths.values())
        .groupBy("file", "batch_id")
        .count()
        .collect()
    )
    rejected_paths = sorted(
        new_paths.pop(file) for file, batch_id, _ in row_counts if not batch_id
    )
    row_counts = [entry for entry in row_counts if entry.file in new_paths]
    batch_ids = {entry.batch_id for entry in row_counts}
    batch_ids = {
        batch_id for batch_id in batch_ids if not warehouse.is_withdrawn(feed, batch_id)
    }

    new_df = _read(warehouse, feed, new_paths.values()).drop("file")
    loaded_counts: Counter[str] = Counter()
    if loaded_batch_ids := batch_ids.intersection(warehouse.loaded_batches(feed)):
        loaded_counts.update(
            get_batch_sizes(warehouse.ever_loaded(feed, loaded_batch_ids))
        )
        prior_entries_df = ledger_df.filter(
            F.col("batch_id").isin(*loaded_batch_ids)
        ).join(listing_df, "file", "left")
        new_df = _exclude_loaded_rows(
            warehouse,
            feed,
            new_df,
            loaded_counts,
            _drop_missing_file_entries(prior_entries_df, folder),
        )

    added_counts = warehouse.append_raw(feed, new_df, batch_ids)
    if (
        added_counts
        and Counter(get_batch_sizes(warehouse.ever_loaded(feed, batch_ids)))
        != loaded_counts + added_counts
    ):
        raise FailedChecksError(
            f"{warehouse.raw_name(feed)} does not hold the rows just loaded"
        )
    if new_paths:
        empty_file_entries = [
            (file, None, 0)
            for file in new_paths.keys() - {entry.file for entry in row_counts}
        ]
        ledger.merge(
            create_local_dataframe(
                spark, [*row_counts, *empty_file_entries], _LEDGER_SCHEMA
            ).coalesce(1)
        )
    return FileLoadResult(dict(added_counts), rejected_paths)


def describe_loads(
    warehouse: Warehouse, loads: Mapping[str, Mapping[Feed, FileLoadResult]]
) -> DataFrame:
    """Summarise raw by feed and batch, with a column of reported row counts for each named load."""
    entries = [
        (feed.name, batch_id, load_name, row_count)
        for load_name, results in loads.items()
        for feed in results
        for batch_id, row_count in results[feed].added.items()
    ]
    join_keys = ["entity", "batch_id"]
    schema = "entity string, batch_id string, load string, rows bigint"
    pivoted_loads = (
        create_local_dataframe(warehouse.spark, entries, schema)
        .groupBy(*join_keys)
        .pivot("load", [*loads])
    )
    raw_summary_df = summarise_batches(
        {feed: warehouse.read_raw(feed) for feed in FEEDS}
    )
    return pivoted_loads.sum("rows").join(raw_summary_df, join_keys, "right").fillna(0)


def _read(warehouse: Warehouse, feed: Feed, paths: Collection[str]) -> DataFrame:
    """Read the files, adding a ``file`` column and filling missing batch ids from the path."""
    patterns = sorted(map(literal_pattern, paths))
    df = read_parquet_by_name(
        warehouse.spark, patterns, feed.clean_schema, recursiveFileLookup="true"
    )
    if not paths:
        return df.withColumn("file", F.lit(""))
    path_batch_id = extract_batch_id(F.col("_metadata.file_path"))
    batch_id = F.coalesce(F.nullif("batch_id", F.lit("")), path_batch_id)
    return df.withColumns({"batch_id": batch_id, "file": file_identity()})


def _drop_missing_file_entries(ledger_df: DataFrame, folder: str) -> DataFrame:
    """Drop ledger entries for files that have been removed from ``folder``."""
    is_from_folder = F.col("file").startswith(
        HadoopFileSystem(ledger_df.sparkSession).uri(folder) + "/"
    )
    return ledger_df.filter(F.isnotnull("path") | ~is_from_folder)


def _exclude_loaded_rows(
    warehouse: Warehouse,
    feed: Feed,
    new_df: DataFrame,
    loaded_counts: Counter[str],
    ledger_df: DataFrame,
) -> DataFrame:
    """Reconcile batches whose loaded row counts differ from the ledger.

    For those batches, the rows of ``new_df`` are replaced with the rows missing from the table.
    """
    ledger_counts = dict(ledger_df.groupBy("batch_id").agg(F.sum("rows")).collect())
    mismatched_batch_ids = [
        batch_id
        for batch_id in loaded_counts
        if loaded_counts[batch_id] != ledger_counts.get(batch_id)
    ]
    if not mismatched_batch_ids:
        return new_df
    is_mismatched = F.col("batch_id").isin(mismatched_batch_ids)
    loaded_paths = ledger_df.filter(is_mismatched).agg(F.collect_set("path")).first()[0]
    source_df = new_df.unionByName(
        _read(warehouse, feed, loaded_paths).drop("file")
    ).filter(is_mismatched)
    missing_counts_df = (
        warehouse.masked(feed, source_df)
        .withColumn("copies", F.lit(1))
        .unionByName(
            warehouse.ever_loaded(feed, mismatched_batch_ids).withColumn(
                "copies", F.lit(-1)
            )
        )
        .groupBy(*feed.columns, "batch_id")
        .agg(
            F.max("processed_at").alias("processed_at"), F.sum("copies").alias("copies")
        )
        .filter(F.col("copies") > 0)
    )
    missing_df = explode_range(
        missing_counts_df, F.lit(1), F.col("copies"), "copy"
    ).select(new_df.columns)
    return new_df.filter(~is_mismatched).unionByName(missing_df)
