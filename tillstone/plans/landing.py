"""Landing: copy the watched directory's files into bronze unchanged, by feed and batch.

A manifest in bronze records each file's outcome, keyed by path, size and modification time. Only
files missing from it are opened, so the watched directory need not be emptied between runs.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.errors import RefusedFileError
from tillstone.feeds import FEEDS, Feed
from tillstone.functions.clock import is_batch_id, require_batch_id
from tillstone.functions.paths import BATCH_PREFIX
from tillstone.operators.batches import summarise_completeness
from tillstone.runtime import estimate_num_partitions, union_all
from tillstone.scratch import materialize
from tillstone.sources import transfer
from tillstone.sources.bronze import CsvBronzeSource, list_complete_batches
from tillstone.sources.transfer import COPIED, MISNAMED, REJECTED, UNCHANGED
from tillstone.sources.versioned import VersionedTable
from tillstone.sources.watched import WatchedDirectory

_DELIVERY_COLUMNS = ["source", "target", "size", "modified_at"]


@dataclass(frozen=True)
class LandingResult:
    """The result of one landing run.

    Attributes:
        files: Each file's ``entity``, ``batch_id``, ``relative_path`` in the batch, and ``outcome``.
        batch_ids: The batches that the files belong to.
        incomplete: The subset of ``batch_ids`` still missing a feed. Their landed feeds are kept.
        copied: Number of new files copied.
        unchanged: Number of files already in bronze with identical content.
        refused: Number of files rejected because they differ from a landed file at the same path,
            which is kept, or because their directory's batch id is not a valid timestamp.
        newly_refused: Number of rejected files not reported by an earlier run.
        first_refused: The path of one rejected file, preferring a newly rejected one.
    """

    files: DataFrame
    batch_ids: list[str]
    incomplete: list[str]
    copied: int
    unchanged: int
    refused: int
    newly_refused: int
    first_refused: str | None

    @property
    def succeeded(self) -> bool:
        return not (self.incomplete or self.refused)

    def raise_if_refused(self, only_new: bool = False) -> None:
        if count := self.newly_refused if only_new else self.refused:
            raise RefusedFileError(
                f"{count} file(s) would overwrite landed ones or name no real batch, "
                f"such as {self.first_refused}"
            )


def land(
    watched: WatchedDirectory,
    bronze: CsvBronzeSource,
    files: DataFrame | None = None,
    batch_id: str | None = None,
) -> LandingResult:
    """Land all feed files in the watched directory, or only ``files`` from its listing.

    If ``batch_id`` is given, all files are assigned to that batch regardless of arrival time.
    Paths relative to the feed directory are preserved. Files are copied on the executors, and a
    rejected file does not block the others. Landing is idempotent.
    """
    files = watched.list_files() if files is None else files
    if batch_id is not None:
        files = files.withColumn("batch_id", F.lit(require_batch_id(batch_id)))
    manifest = VersionedTable(bronze.spark, f"{bronze.root}/_manifest")
    planned_df = _with_known_outcomes(_with_target_paths(files, watched), manifest)
    copy_files = partial(
        transfer.copy_files, watched.uri, bronze.files.uri(bronze.root)
    )
    # Partition by target path so one task handles colliding files in order and detects conflicts.
    partitioned_df = planned_df.repartition(
        estimate_num_partitions(files), "target"
    ).sortWithinPartitions("path")
    results_df = materialize(partitioned_df.mapInArrow(copy_files, planned_df.schema))

    outcome = F.col("outcome")
    is_new = F.col("is_new")
    is_refused = outcome.isin(REJECTED, MISNAMED)
    batch_ids, new_file_count, *stats = results_df.agg(
        F.collect_set(F.when(outcome != MISNAMED, F.col("batch_id"))),
        F.count_if(is_new),
        F.count_if(outcome == COPIED),
        F.count_if(outcome == UNCHANGED),
        F.count_if(is_refused),
        F.count_if(is_refused & is_new),
        F.min(F.when(is_refused, F.struct(~is_new, "path")))["path"],
    ).first()
    if new_file_count:
        manifest.merge(results_df.filter(is_new).select(*_DELIVERY_COLUMNS, "outcome"))
    batch_ids = sorted(batch_ids) if batch_id is None else [batch_id]
    incomplete_ids = sorted(set(batch_ids).difference(list_complete_batches(bronze)))
    outcomes_df = results_df.select("entity", "batch_id", "relative_path", "outcome")
    return LandingResult(outcomes_df, batch_ids, incomplete_ids, *stats)


def verify_landing(result: LandingResult, bronze: CsvBronzeSource) -> DataFrame:
    """Return a landing run's files with their ``byte_count`` and ``content_md5`` in bronze."""
    landed_df = result.files.filter(F.col("outcome") != MISNAMED)
    targets_df = landed_df.withColumn("target", _target_path()).repartition(
        estimate_num_partitions(landed_df)
    )
    compute_checksums = partial(transfer.digest_files, bronze.files.uri(bronze.root))
    schema = targets_df.schema.toDDL() + ", byte_count bigint, content_md5 string"
    is_complete = ~F.col("batch_id").isin(result.incomplete)
    return (
        targets_df.mapInArrow(compute_checksums, schema)
        .drop("target")
        .withColumn("is_complete", is_complete)
    )


def describe_bronze(bronze: CsvBronzeSource) -> DataFrame:
    """Return each landed batch's completeness and its file, line and text byte counts."""
    target = F.substr("path", F.lit(len(bronze.root) + 2)).alias("target")
    files_df = bronze.list_files().select("entity", "batch_id", target)
    # The text reader strips the byte order mark from a file's first line, so count it separately.
    measure_boms = partial(
        transfer.measure_byte_order_marks, bronze.files.uri(bronze.root)
    )
    bom_sizes_df = files_df.mapInArrow(
        measure_boms, files_df.schema.toDDL() + ", bytes bigint"
    )
    line_size_dfs = [
        _measure_lines(bronze, feed) for feed in FEEDS if bronze.batch_ids(feed)
    ]
    return summarise_completeness(
        union_all([bom_sizes_df, *line_size_dfs], fill_missing=True),
        F.count("target").alias("file_count"),
        F.count_if(F.isnull("target")).alias("line_count"),
        F.sum("bytes").alias("byte_count"),
    ).drop("missing_feeds")


def _target_path() -> Column:
    return F.concat_ws(
        "/", "entity", F.concat(F.lit(BATCH_PREFIX), "batch_id"), "relative_path"
    )


def _with_target_paths(files: DataFrame, watched: WatchedDirectory) -> DataFrame:
    slash = F.lit("/")
    path = F.replace(
        "path", F.concat(F.lit(f"/{BATCH_PREFIX}"), "batch_id", slash), slash
    )
    # Keep a directory named after a different batch, but strip its batch prefix.
    path = F.replace(path, F.lit(f"/{BATCH_PREFIX}"), slash)
    return files.withColumn(
        "relative_path", F.regexp_replace(path, r"\A[^/]*/", "")
    ).withColumns(
        {
            "source": F.concat(F.lit(f"{watched.root}/"), "path"),
            "target": _target_path(),
        }
    )


def _with_known_outcomes(files: DataFrame, manifest: VersionedTable) -> DataFrame:
    """Add ``is_new``, and ``outcome`` where it can be determined without opening the file."""
    if manifest.exists():
        files = files.join(manifest.read(), _DELIVERY_COLUMNS, "left")
    else:
        files = files.withColumn("outcome", F.lit(None).cast("string"))
    outcome = (
        F.when(~is_batch_id(F.col("batch_id")), MISNAMED)
        .when(F.col("outcome") == COPIED, UNCHANGED)
        .otherwise(F.col("outcome"))
    )
    return files.withColumns({"is_new": F.isnull("outcome"), "outcome": outcome})


def _measure_lines(bronze: CsvBronzeSource, feed: Feed) -> DataFrame:
    return bronze.spark.read.text(
        bronze.batch_folders(feed), recursiveFileLookup=True
    ).select(
        F.lit(feed.name).alias("entity"),
        bronze.batch_of_file(feed).alias("batch_id"),
        F.octet_length("value").cast("bigint").alias("bytes"),
    )
