"""Working space that every executor can reach, under ``spark.checkpoint.dir``."""

import logging
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstone.errors import TillstoneError
from tillstone.sources.filesystem import HadoopFileSystem

logger = logging.getLogger(__name__)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_block")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise TillstoneError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstone-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the job's output directory: ``output_dir`` if given, otherwise a new scratch path."""
    if output_dir:
        return output_dir.rstrip("/")
    path = new_scratch_path(spark, "output")
    logger.info("Writing to %s", path)
    return path


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write an intermediate result to a new scratch directory and read it back.

    This truncates lineage in a way that survives executor loss, and gives downstream joins accurate
    size statistics. The directory is deleted when the application ends, or when an enclosing
    :func:`short_lived` block exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path, compression=compression)
    HadoopFileSystem(spark).remove_on_exit(path)
    _scoped_scratch_dirs.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[list[str]]:
    """Yield the list of directories :func:`materialize` creates in the block; delete them on exit."""
    token = _scoped_scratch_dirs.set(scratch_dirs := [])
    try:
        yield scratch_dirs
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scratch_dirs:
            HadoopFileSystem(spark).remove(path)


def run_checkpointed_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, checkpointing after each. Only the latest checkpoint stays on disk."""
    previous_dirs: list[str] = []
    for step in steps:
        with short_lived(rows.sparkSession) as scratch_dirs:
            rows = materialize(step(rows))
            checkpoint_dir = scratch_dirs.pop()
            scratch_dirs += previous_dirs
        previous_dirs = [checkpoint_dir]
    return rows
