"""Rewrite a layer's batch partitions with data derived from those same partitions.

Unlike a batch reprocessed from bronze, this data has no other source to recover from, so it is
first staged and audited in a draft directory. Writing a plan file there commits the rewrite, and
the feed's next rewriter completes it if it is interrupted. Each feed supports only one rewriter
at a time.
"""

import json
from collections.abc import Callable, Collection
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.errors import TillstoneError
from tillstone.feeds import Feed
from tillstone.functions.paths import literal_pattern
from tillstone.runtime import union_all
from tillstone.sources.layers import ParquetLayer, read_parquet_by_name

LEAVES = "leaves"

_PLAN = "_plan"
_DONE = "_done"


class Rewriter:
    """Rewrites one feed of ``layer``, moving rows flagged for archival to ``archive``."""

    def __init__(
        self, layer: ParquetLayer, feed: Feed, archive: ParquetLayer | None = None
    ) -> None:
        self.layer = layer
        self.feed = feed
        self.archive = archive
        self._files = layer.files
        self._drafts = f"{layer.root}/_rewrites/{feed.name}"
        if self._files.exists(f"{layer.folder(feed)}/_spark_metadata"):
            raise TillstoneError(
                f"A stream's own log governs the files of {layer.folder(feed)}"
            )

    def recover(self) -> "Rewriter":
        """Complete any committed but unfinished rewrites. Call this before reading the feed."""
        for draft_dir in self.drafts():
            if _PLAN in (names := self._files.names(draft_dir)) and _DONE not in names:
                self._apply(draft_dir)
        return self

    def drafts(self) -> list[str]:
        """List draft directories left by interrupted runs, safe to delete after :meth:`recover`."""
        return [f"{self._drafts}/{name}" for name in self._files.names(self._drafts)]

    def rewrite(
        self,
        df: DataFrame,
        batch_ids: Collection[str],
        audit: Callable[[DataFrame], None],
    ) -> None:
        """Overwrite ``batch_ids`` with ``df``, archiving rows whose ``leaves`` column is true.

        ``audit`` runs on the staged data first. If it raises, the layer is left unchanged.
        """
        draft_dir = f"{self._drafts}/{uuid4().hex}"
        files_to_replace = {
            batch_id: self._data_files(batch_id) for batch_id in batch_ids
        }
        flagged_df = df if LEAVES in df.columns else df.withColumn(LEAVES, F.lit(False))
        try:
            flagged_df.write.partitionBy(LEAVES, "batch_id").parquet(draft_dir)
            audit(self._read(draft_dir))
        except BaseException:
            self._files.remove(draft_dir)
            raise
        self._files.create(f"{draft_dir}/{_PLAN}", json.dumps(files_to_replace))
        self._apply(draft_dir)
        self._files.remove(draft_dir)

    def _apply(self, draft_dir: str) -> None:
        if self._files.exists(staged_archive_dir := f"{draft_dir}/{LEAVES}=true"):
            self.archive.adopt(self.feed, staged_archive_dir)
        pending, late_dfs = [], []
        for batch_id, old_files in json.loads(
            self._files.read(f"{draft_dir}/{_PLAN}")
        ).items():
            current_files = set(self._data_files(batch_id))
            if not current_files or not current_files.isdisjoint(old_files):
                pending.append(batch_id)
                if late_files := current_files.difference(old_files):
                    late_dfs.append(self._read_files(batch_id, late_files))
        retained_df = self._read(draft_dir).filter(
            ~F.col(LEAVES) & F.col("batch_id").isin(pending)
        )
        if pending:
            self.layer.write(
                self.feed, union_all([retained_df.drop(LEAVES), *late_dfs]), pending
            )
        self._files.create(f"{draft_dir}/{_DONE}")

    def _data_files(self, batch_id: str) -> list[str]:
        return self._files.data_names(self.layer.folder(self.feed, batch_id))

    def _read(self, draft_dir: str) -> DataFrame:
        schema = self.feed.clean_schema.add(LEAVES, "boolean")
        return read_parquet_by_name(self.layer.spark, [draft_dir], schema)

    def _read_files(self, batch_id: str, names: Collection[str]) -> DataFrame:
        paths = [
            literal_pattern(f"{self.layer.folder(self.feed, batch_id)}/{n}")
            for n in names
        ]
        df = read_parquet_by_name(self.layer.spark, paths, self.feed.clean_schema)
        return df.withColumn("batch_id", F.lit(batch_id))
