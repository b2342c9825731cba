"""Persistent log of stage attempts for each batch, with retry handling."""

import json
import logging
from collections import Counter
from collections.abc import Callable
from time import sleep
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.errors import TillstoneError
from tillstone.functions.clock import utc_now
from tillstone.runtime import create_local_dataframe
from tillstone.sources.filesystem import HadoopFileSystem

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

DONE = "done"
RETRYING = "retrying"
FAILED = "failed"
STOPPED = "stopped"

_EVENT_SCHEMA = (
    "batch_id string, stage string, revision bigint, attempt int, status string, error string, "
    "recorded_at timestamp_ntz"
)


class RunStopped(BaseException):
    """Raised when a stop is requested. Like an interrupt, it is recorded and never retried."""


class StageFailedError(TillstoneError):
    """Raised when a stage hits a non-retryable error or exhausts its retries."""

    def __init__(self, batch_id: str | None, stage: str, error: str) -> None:
        super().__init__(f"Stage {stage} failed for batch {batch_id}: {error}")
        self.batch_id = batch_id
        self.stage = stage
        self.error = error


class Journal:
    """Run log stored as one small JSON file per attempt under ``root``.

    A new process can resume from these files alone.

    Args:
        retries: Maximum number of retries for a failed stage.
        first_wait: Delay in seconds before the first retry. It doubles with each further retry.
    """

    def __init__(
        self, spark: SparkSession, root: str, retries: int = 3, first_wait: float = 5.0
    ) -> None:
        self.spark = spark
        self.root = root
        self.retries = retries
        self.first_wait = first_wait
        self._files = HadoopFileSystem(spark)
        self._attempts: Counter[tuple[str | None, str]] = Counter()
        self._done_at: dict[tuple[str | None, str], int] = {}
        if self._files.exists(root):
            self._recall()

    def events(self) -> DataFrame:
        """Return all recorded attempts with their batch, stage, number, status and error."""
        if not self._files.exists(self.root):
            return create_local_dataframe(self.spark, [], _EVENT_SCHEMA)
        return self.spark.read.schema(_EVENT_SCHEMA).json(self.root)

    def is_done(self, batch_id: str, stage: str, revision: int) -> bool:
        """Return whether a stage has completed since the batch last received new data."""
        return self._done_at.get((batch_id, stage)) == revision

    def batches_past(self, stage: str) -> list[str]:
        """Return the ids of batches that completed a stage at any revision, in ascending order."""
        return sorted(
            batch_id
            for batch_id, stage_name in self._done_at
            if stage_name == stage and batch_id
        )

    def run(
        self,
        batch_id: str | None,
        stage: str,
        action: Callable[[], Result],
        revision: int = 0,
    ) -> Result:
        """Run a stage, retrying with exponential backoff, and record every attempt.

        ``action`` must be idempotent. The library's own errors indicate data problems and are not
        retried.
        """
        retry_delays = [self.first_wait * 2**retry for retry in range(self.retries)]
        while True:
            try:
                result = action()
            except Exception as error:
                if isinstance(error, TillstoneError) or not retry_delays:
                    self._record(batch_id, stage, revision, FAILED, error)
                    raise StageFailedError(batch_id, stage, _describe(error)) from error
                self._record(batch_id, stage, revision, RETRYING, error)
                sleep(retry_delays.pop(0))
            except BaseException as interrupt:
                self._record(batch_id, stage, revision, STOPPED, interrupt)
                raise
            else:
                self._record(batch_id, stage, revision, DONE)
                return result

    def _recall(self) -> None:
        last_done_revision = F.max(F.when(F.col("status") == DONE, F.col("revision")))
        stages_df = (
            self.events()
            .groupBy("batch_id", "stage")
            .agg(F.max("attempt"), last_done_revision)
        )
        for batch_id, stage, attempts, revision in stages_df.collect():
            self._attempts[batch_id, stage] = attempts
            if revision is not None:
                self._done_at[batch_id, stage] = revision

    def _record(
        self,
        batch_id: str | None,
        stage: str,
        revision: int,
        status: str,
        error: BaseException | None = None,
    ) -> None:
        self._attempts[batch_id, stage] += 1
        event = {
            "batch_id": batch_id,
            "stage": stage,
            "revision": revision,
            "attempt": self._attempts[batch_id, stage],
            "status": status,
            "error": error and _describe(error),
            "recorded_at": utc_now().isoformat(),
        }
        stage_label = f"{stage} of batch {batch_id}" if batch_id else stage
        if error:
            logger.error(
                "%s, attempt %d: %s (%s)",
                stage_label,
                event["attempt"],
                status,
                event["error"],
            )
        else:
            logger.info("%s: %s", stage_label, status)
        self._files.create(f"{self.root}/{uuid4().hex}.json", json.dumps(event))
        if status == DONE:
            self._done_at[batch_id, stage] = revision


def _describe(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"
