"""Compact small files in silver and archive superseded history from raw."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.errors import FailedChecksError, TillstoneError
from tillstone.feeds import FEEDS, Feed
from tillstone.operators.batches import summarise_batches, get_batch_sizes
from tillstone.operators.versions import flag_current
from tillstone.runtime import run_concurrently, create_local_dataframe
from tillstone.scratch import materialize, short_lived
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.rewriting import LEAVES, Rewriter
from tillstone.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024**2


def compact(
    silver: ParquetLayer, target_bytes: int = TARGET_FILE_BYTES
) -> dict[Feed, list[str]]:
    """Compact small files to about ``target_bytes`` each, and return the rewritten batch ids.

    Batches with at most twice the number of files needed for their size are skipped. Rows are
    unchanged, and compaction does not trigger a reload into raw.
    """
    if target_bytes < 1:
        raise TillstoneError("The target size must be positive")

    def compact_feed(feed: Feed) -> list[str]:
        rewriter = Rewriter(silver, feed).recover()
        attempted_counts = {}
        # Compaction reduces the total size, so a batch may still have too many files afterwards.
        while target_counts := dict(
            _find_batches_to_compact(silver, feed, target_bytes)
            - attempted_counts.items()
        ):
            df = silver.read(feed, target_counts)
            rewriter.rewrite(
                _repartition_by_target_file(df, target_counts),
                target_counts,
                make_checksum_audit(df),
            )
            attempted_counts |= target_counts
        return sorted(attempted_counts)

    return run_concurrently(silver.spark, compact_feed, FEEDS)


def compact_and_describe(
    silver: ParquetLayer, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact silver and report each batch's file counts before and after, with a row summary."""
    batch_keys = ["entity", "batch_id"]
    files_by_batch = silver.list_files().groupBy(*batch_keys)
    before_df = materialize(files_by_batch.agg(F.count("*").alias("files_before")))
    compact(silver, target_bytes)
    files_by_batch = silver.list_files().groupBy(*batch_keys)
    after_df = files_by_batch.agg(
        F.count("*").alias("files_after"), F.sum("size").alias("bytes_after")
    )
    summary_df = summarise_batches({feed: silver.read(feed) for feed in FEEDS})
    return before_df.join(after_df, batch_keys).join(summary_df, batch_keys)


def expire_history(warehouse: Warehouse, cutoff: str) -> dict[Feed, int]:
    """Move the versions that were superseded before batch ``cutoff`` from raw to the archive.

    Among batches before the cutoff, only the latest row per id is kept, and rows with missing ids
    are archived too. The current rows as of the cutoff or any later batch are therefore unchanged.
    Only batches with expired rows are rewritten. Returns the archived row count per feed.
    """

    def expire_feed(feed: Feed) -> int:
        with short_lived(warehouse.spark), warehouse.rewriting(feed) as rewriter:
            history_df = warehouse.read_raw(feed).filter(F.col("batch_id") < cutoff)
            flagged_df = flag_current(history_df, feed, "stays").withColumn(
                LEAVES, ~F.col("stays")
            )
            classified_df = materialize(flagged_df.drop("stays"))
            if expired_counts := get_batch_sizes(classified_df.filter(LEAVES)):
                is_affected = F.col("batch_id").isin(*expired_counts)
                rewriter.rewrite(
                    classified_df.filter(is_affected),
                    expired_counts,
                    make_checksum_audit(history_df.filter(is_affected)),
                )
        return sum(expired_counts.values())

    return run_concurrently(warehouse.spark, expire_feed, FEEDS)


def make_checksum_audit(expected_df: DataFrame) -> Callable[[DataFrame], None]:
    """Return an audit that checks the row count and sum of row hashes against ``expected_df``."""

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = F.xxhash64(*expected_df.columns, *map(F.isnull, expected_df.columns))
        return df.select(F.lit(sign), row_hash.cast("decimal(19)") * sign).toDF(
            "rows", "hashes"
        )

    def audit(written_df: DataFrame) -> None:
        if any(
            compute_signed_hashes(written_df, 1)
            .union(compute_signed_hashes(expected_df, -1))
            .groupBy()
            .sum()
            .first()
        ):
            raise FailedChecksError(
                "The new files do not hold the rows of the old ones"
            )

    return audit


def _find_batches_to_compact(
    silver: ParquetLayer, feed: Feed, target_bytes: int
) -> set[tuple[str, int]]:
    """Return the batch id and target file count of each batch with too many files."""
    file_stats_df = (
        silver.list_files([feed]).groupBy("batch_id").agg(F.count("*"), F.sum("size"))
    )
    return {
        (batch_id, ceil(total_bytes / target_bytes))
        for batch_id, file_count, total_bytes in file_stats_df.collect()
        if file_count > ceil(2 * total_bytes / target_bytes)
    }


def _repartition_by_target_file(
    df: DataFrame, target_counts: dict[str, int]
) -> DataFrame:
    """Create one partition per output file, hashing by row position so duplicates cause no skew."""
    partition_ranges, num_partitions = [], 0
    for batch_id, file_count in target_counts.items():
        partition_ranges.append((batch_id, num_partitions, file_count))
        num_partitions += file_count
    ranges_df = create_local_dataframe(
        df.sparkSession, partition_ranges, "batch_id string, first_task int, files int"
    )
    hashed_df = df.withColumn(
        "place", F.hash("_metadata.file_path", "_metadata.row_index")
    )
    partition_id = F.col("first_task") + F.pmod("place", "files")
    return (
        hashed_df.join(ranges_df, "batch_id")
        .repartitionById(num_partitions, partition_id)
        .select(df.columns)
    )
