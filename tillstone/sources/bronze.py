"""Bronze layer access: raw batch storage and selection of the batch to process."""

from collections.abc import Collection
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.errors import IncompleteBatchError, RefusedFileError, UnknownBatchError
from tillstone.feeds import FEEDS, ORDERS, Feed
from tillstone.functions.clock import names_a_minute, require_batch_id
from tillstone.functions.paths import BATCH_PREFIX
from tillstone.operators.batches import get_batch_sizes, union_shared_columns
from tillstone.runtime import create_local_dataframe
from tillstone.sources.csv_files import read_feed, write_feed
from tillstone.sources.layers import BatchLayer
from tillstone.sources.tables import read_bronze

_BATCH_ID_LENGTH = len("yyyy-MM-dd_HH-mm")


class BronzeSource(Protocol):
    """Storage-independent interface for reading landed batches."""

    spark: SparkSession

    def batch_ids(self, feed: Feed) -> list[str]:
        """Return the feed's batch IDs in ascending order."""

    def has(self, feed: Feed, batch_id: str) -> bool:
        """Return whether the batch exists for the feed."""

    def read(self, feed: Feed, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given batches (all by default) using the feed's bronze schema."""

    def revision(self, batch_id: str) -> int:
        """Return a revision number that increases whenever data is added to the batch."""


class CsvBronzeSource(BatchLayer):
    """Bronze source backed by CSV files.

    Args:
        strict: Fail on a header mismatch or corrupt record instead of parsing permissively.
        multiline: Allow line breaks inside quoted fields. This makes files non-splittable, so it
            works best with many moderately sized files, such as those :meth:`write` produces.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict: bool = False,
        multiline: bool = False,
    ) -> None:
        super().__init__(spark, root)
        self.strict = strict
        self.multiline = multiline

    def batch_ids(self, feed: Feed) -> list[str]:
        """List batch IDs, skipping invalid timestamps that could otherwise sort as the latest."""
        return list(filter(names_a_minute, super().batch_ids(feed)))

    def has(self, feed: Feed, batch_id: str) -> bool:
        return names_a_minute(batch_id) and super().has(feed, batch_id)

    def batch_of_file(self, feed: Feed) -> Column:
        """Extract the batch ID from the file path. IDs are fixed-length and need no URL decoding."""
        start = len(f"{self.files.uri(self.folder(feed))}/{BATCH_PREFIX}") + 1
        return F.substring("_metadata.file_path", start, _BATCH_ID_LENGTH)

    def read(self, feed: Feed, batch_ids: Collection[str] | None = None) -> DataFrame:
        batch_dirs = self.batch_folders(feed, batch_ids)
        if not batch_dirs:
            return create_local_dataframe(self.spark, [], feed.bronze_schema)
        metadata_columns = {"batch_id": self.batch_of_file(feed)}
        return read_feed(
            self.spark.read,
            batch_dirs,
            feed,
            metadata_columns,
            self.strict,
            self.multiline,
        )

    def revision(self, batch_id: str) -> int:
        return sum(
            self.files.count_entries(self.folder(feed, batch_id)) for feed in FEEDS
        )

    def write(self, feed: Feed, df: DataFrame) -> None:
        """Write bronze rows as CSV with a header. Fail if any of their batches already exists."""
        for batch_id in get_batch_sizes(df):
            if self.has(feed, require_batch_id(batch_id)):
                raise RefusedFileError(
                    f"Batch {batch_id} of {feed.name} has already landed"
                )
        write_feed(df, self.folder(feed), feed, partition_columns=["batch_id"])


class TableBronzeSource:
    """Bronze source backed by ``bronze_FEED`` tables in ``data_dir``, optionally limited to ``feeds``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, feeds: Collection[Feed] = FEEDS
    ) -> None:
        self.spark = spark
        self._tables = {feed: read_bronze(spark, data_dir, feed) for feed in feeds}

    def batch_ids(self, feed: Feed) -> list[str]:
        return sorted(
            batch_id for entity, batch_id in self._sizes if entity == feed.name
        )

    def has(self, feed: Feed, batch_id: str) -> bool:
        return (feed.name, batch_id) in self._sizes

    def read(self, feed: Feed, batch_ids: Collection[str] | None = None) -> DataFrame:
        df = self._tables[feed]
        return (
            df if batch_ids is None else df.filter(F.col("batch_id").isin([*batch_ids]))
        )

    def revision(self, batch_id: str) -> int:
        return sum(self._sizes.get((feed.name, batch_id), 0) for feed in FEEDS)

    @cached_property
    def _sizes(self) -> dict[tuple[str, str], int]:
        counts = (
            union_shared_columns(self._tables, "batch_id")
            .groupBy("entity", "batch_id")
            .count()
        )
        return {
            (entity, batch_id): count for entity, batch_id, count in counts.collect()
        }


def list_feeds_by_batch(bronze: BronzeSource) -> dict[str, list[Feed]]:
    """Map each batch ID to its available feeds, in ascending batch order."""
    feeds_by_batch: dict[str, list[Feed]] = {}
    for feed in FEEDS:
        for batch_id in bronze.batch_ids(feed):
            feeds_by_batch.setdefault(batch_id, []).append(feed)
    return dict(sorted(feeds_by_batch.items()))


def list_complete_batches(bronze: BronzeSource) -> list[str]:
    """Return the IDs of batches that have all three feeds, in ascending order."""
    return [
        batch_id
        for batch_id, feeds in list_feeds_by_batch(bronze).items()
        if len(feeds) == len(FEEDS)
    ]


def latest_batch_id(bronze: BronzeSource) -> str:
    """Return the latest batch ID of the orders feed, even if another feed has a newer batch."""
    batch_ids = bronze.batch_ids(ORDERS)
    if not batch_ids:
        raise UnknownBatchError("No batch of orders has landed")
    return batch_ids[-1]


def get_batch_feeds(bronze: BronzeSource, batch_id: str) -> list[Feed]:
    """Return the feeds present in a batch, or raise :class:`UnknownBatchError` if there are none."""
    feeds = [feed for feed in FEEDS if bronze.has(feed, batch_id)]
    if not feeds:
        raise UnknownBatchError(f"No batch {batch_id} has landed")
    return feeds


def resolve_batch_id(bronze: BronzeSource, batch_id: str | None = None) -> str:
    """Return ``batch_id`` (the latest by default) after validating that it has all three feeds."""
    resolved_id = latest_batch_id(bronze) if batch_id is None else batch_id
    present = get_batch_feeds(bronze, resolved_id)
    missing = [feed.name for feed in FEEDS if feed not in present]
    if missing:
        raise IncompleteBatchError(f"Batch {resolved_id} lacks {' and '.join(missing)}")
    return resolved_id
