"""Helpers for running this package's Python code in Spark tasks on bounded-size Arrow batches."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillstone
from tillstone.scratch import materialize, new_scratch_path
from tillstone.sources.filesystem import HadoopFileSystem

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

_SLICE_BYTES = 2 * 1024**2
_MIN_CORE_UTILIZATION = 0.25

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make Tillstone importable on every executor, including those that start later."""
    context = spark.sparkContext
    package_dir = Path(tillstone.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        fs = HadoopFileSystem(spark)
        path = f"{new_scratch_path(spark, 'library')}.zip"
        fs.create(path, zip_buffer.getvalue())
        fs.remove_on_exit(path)
        context.addPyFile(fs.uri(path))
        _shipped_app_ids.add(context.applicationId)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if its scan would leave too many cores idle.

    Spark cannot split a Parquet row group, and some writers put a million rows into one. If the scan
    would use under a quarter of the cores, the data is materialized with one file per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = cores * _MIN_CORE_UTILIZATION
    if len(df.inputFiles()) >= min_partitions:
        return df
    nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        materialize(df.repartition(cores))
        if 0 < nonempty_partitions < min_partitions
        else df
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns named as in ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    n_partitions: int,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one in-memory table. The caller must bound the group size.

    ``n_partitions`` is explicit because the compute cost is much higher than the data size suggests.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def slice_batches(
    batches: Batches, max_bytes: int = _SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` in ``column``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
