"""Base class for persisted tables maintained by a streaming query."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstone.runtime import create_local_dataframe
from tillstone.sources.versioned import VersionedTable
from tillstone.streaming.running import start_foreach_batch, await_all_queries


class LiveTable(ABC):
    """A table under ``root``, maintained by upserting the changed rows of each micro-batch.

    Each merge records its epoch ID, so replaying a micro-batch after a restart is idempotent.
    There is no watermark, because corrections must be applied however late they arrive.
    """

    keys: Sequence[str]
    bucketed: bool = False
    state: dict[str, str] | None = None

    def __init__(self, source: DataFrame, root: str) -> None:
        self.spark = source.sparkSession
        self.root = root
        self.table = VersionedTable(
            self.spark, f"{root}/table", self.keys, self.bucketed
        )
        self._stream = self.transform(source)

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations to ``source``."""

    def update(self, micro_batch_df: DataFrame, epoch_id: int) -> None:
        """Merge one micro-batch of :meth:`transform` output into the table."""
        self.table.merge(micro_batch_df, epoch_id)

    def schema(self) -> StructType | str:
        """Return the table's schema."""
        return self._stream.schema

    def start(self, poll_seconds: int | None = None) -> StreamingQuery:
        checkpoint_dir = f"{self.root}/checkpoint"
        return start_foreach_batch(
            self._stream, self.update, checkpoint_dir, poll_seconds, self.state
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        if self.table.exists():
            return self.table.read()
        return create_local_dataframe(self.spark, [], self.schema())

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table."""
        await_all_queries(self.start())
        return self.read()
