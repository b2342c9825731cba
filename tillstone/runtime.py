"""Spark session utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_PARTITION_BYTES = 64 * 1024**2
_MAX_BUCKETS = 100_000
_UNKNOWN_SIZE = 2**63 - 1

# Table and micro-batch statistics use compressed file sizes. Decoded rows are several times larger.
_SIZE_EXPANSION_FACTORS = {"LogicalRelation": 8, "LogicalRDD": 8}

# Performance tuning only. An externally configured session produces the same results.
_RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parallelize small batches across all cores. Large batches are unaffected.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Every batch runs the same plans, so cache the generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged = {**_RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tillstone").config(map=merged).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count for ``df`` from the size of its source files.

    The count is large enough to use all cores, but capped at the session's shuffle partitions.
    """
    return min(estimate_num_buckets(df), get_shuffle_partitions(df.sparkSession))


def estimate_num_buckets(df: DataFrame, copies: int = 1) -> int:
    """Estimate a bucket count for ``df`` from the size of its source files.

    Unlike :func:`estimate_num_partitions`, this is not capped at the session's shuffle partitions,
    because a storage layout must scale with data size. Only full buckets are counted per source, so
    a small lookup table adds none. ``copies`` is the replication factor for steps that expand rows.
    """
    spark = df.sparkSession

    def estimate_source_buckets(node_name: str, size_bytes: int) -> int:
        # Spark reports an unknown size as Long.MaxValue.
        if size_bytes >= _UNKNOWN_SIZE:
            return copies * get_shuffle_partitions(spark)
        return (
            copies
            * size_bytes
            * _SIZE_EXPANSION_FACTORS.get(node_name, 1)
            // _PARTITION_BYTES
        )

    # Avoid the optimized plan, where a cached join is one leaf sized as the product of its inputs.
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    count = sum(
        estimate_source_buckets(leaf.nodeName(), int(str(leaf.stats().sizeInBytes())))
        for leaf in sources
    )
    min_buckets = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return min(max(min_buckets, count), _MAX_BUCKETS)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a few independent Spark actions concurrently and return the results keyed by item.

    This lets a small feed use the cores that a large one leaves idle. All actions finish before
    the first error, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata, such as batch IDs.

    Converting through Arrow gives Spark the table's exact size, so joins broadcast it only if it
    is below the session's broadcast threshold.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
