"""Streaming queries triggered by files arriving in the watched directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstone.feeds import FEEDS, Feed
from tillstone.functions.clock import utc_now
from tillstone.operators.cleaning import to_silver
from tillstone.plans.lakehouse import LAND, Lakehouse
from tillstone.plans.landing import land
from tillstone.sources.layers import ParquetLayer
from tillstone.sources.watched import WatchedDirectory
from tillstone.streaming.running import start_foreach_batch


def ingest_to_silver(
    watched_dir: WatchedDirectory,
    silver: ParquetLayer,
    checkpoint_root: str,
    run_time: datetime | None = None,
    poll_seconds: int | None = None,
) -> list[StreamingQuery]:
    """Clean each arriving file and append it to silver exactly once, with one query per feed.

    Rows are stamped with ``run_time``, defaulting to the micro-batch's processing time. The output
    is a regular silver layer that can be loaded file by file and compacted. ``checkpoint_root``
    must be on the same file system as ``silver``.
    """

    def start_feed_query(feed: Feed) -> StreamingQuery:
        checkpoint_dir = f"{checkpoint_root}/{feed.name}"

        def process_micro_batch(bronze_df: DataFrame, epoch_id: int) -> None:
            silver_df = to_silver(bronze_df, feed, run_time or utc_now())
            silver.append_once(
                feed, silver_df, staging=f"{checkpoint_dir}/written/{epoch_id}"
            )

        return start_foreach_batch(
            watched_dir.stream(feed), process_micro_batch, checkpoint_dir, poll_seconds
        )

    return [start_feed_query(feed) for feed in FEEDS]


def run_on_arrival(
    watched_dir: WatchedDirectory,
    lakehouse: Lakehouse,
    run_time: datetime | None = None,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Land arriving files, and process each batch they complete or extend through to the marts.

    A rejected file or a permanent stage failure terminates the query before anything is published.
    A restart reprocesses the same files, skipping those that were already rejected.
    """

    def process_micro_batch(files_df: DataFrame, _epoch_id: int) -> None:
        landing_result = lakehouse.journal.run(
            None, LAND, partial(land, watched_dir, lakehouse.bronze, files_df)
        )
        landing_result.raise_if_refused(only_new=True)
        for batch_id in reversed(landing_result.batch_ids):
            if batch_id not in landing_result.incomplete:
                lakehouse.run_batch(run_time or utc_now(), batch_id).raise_if_broken()

    checkpoint_dir = f"{lakehouse.root}/checkpoints/arrivals"
    return start_foreach_batch(
        watched_dir.stream_files(), process_micro_batch, checkpoint_dir, poll_seconds
    )
