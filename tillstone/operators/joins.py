"""Skew-tolerant joins between large tables and smaller lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.runtime import estimate_num_buckets, get_shuffle_partitions, union_all
from tillstone.scratch import materialize

_MAX_PARTITIONS = 2**30
_SAMPLES_PER_HOT_KEY = 50

# Size limit for broadcasting unmatched ids, and the per-id overhead on top of its string length.
_BROADCAST_BYTES = 32 * 1024**2
_ENTRY_BYTES = 32


def hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning of ``df`` from Spark so that the next operator plans its own shuffle.

    Coalescing to more partitions than currently exist does this without moving any data.
    """
    return df.coalesce(_MAX_PARTITIONS)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a smaller ``lookup_df``.

    Spark broadcasts ``lookup_df`` only if it is under the session's broadcast threshold. Otherwise,
    adaptive query execution (AQE) splits a hot key across tasks, provided that no other operator
    shares the join's partitioning. This function handles a ``lookup_df`` that was just grouped by
    the key. Callers that group the result by the key must call :func:`hide_partitioning` first.
    """
    condition = on if isinstance(on, (str, Column)) else list(on)
    return df.join(hide_partitioning(lookup_df), condition, how)


def find_hot_keys(
    df: DataFrame, column: str, size: int | None = None
) -> dict[str, int]:
    """Sample ``df`` to find keys that fill about half a partition or more.

    Returns at most twice as many keys as partitions, each mapped to the number of half partitions
    it fills. Pass ``size``, the target rows per half partition, to avoid counting ``df`` first.
    """
    max_hot_keys = 2 * max(
        get_shuffle_partitions(df.sparkSession), estimate_num_buckets(df)
    )
    row_capacity = max_hot_keys * size if size else df.count()
    fraction = min(1.0, max_hot_keys * _SAMPLES_PER_HOT_KEY / max(1, row_capacity))
    sample_counts = (
        df.select(column).dropna().sample(fraction, seed=0).groupBy(column).count()
    )
    hot_keys = sample_counts.filter(F.col("count") >= _SAMPLES_PER_HOT_KEY).orderBy(
        F.desc("count")
    )
    return {
        key: count // _SAMPLES_PER_HOT_KEY for key, count in hot_keys.take(max_hot_keys)
    }


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, hot_keys: Mapping[str, int]
) -> DataFrame:
    """Run a left :func:`lookup_join`, salting the keys returned by :func:`find_hot_keys`.

    AQE only splits a hot key once it reaches hundreds of compressed megabytes. Below that, a single
    task sorts all of its rows. Here the key's rows in ``lookup_df`` are replicated for each salt
    value. ``hot_keys`` affects performance only, not the result.

    Inputs too large for the session's shuffle partitions get more tasks, keeping task size bounded.
    """
    if not hot_keys:
        return _sized_lookup_join(df, lookup_df, [on])
    salt_counts = F.create_map(
        *(F.lit(value) for entry in hot_keys.items() for value in entry)
    )
    num_salts = F.when(F.col(on).isin(*hot_keys), salt_counts[F.col(on)]).otherwise(1)
    salt = F.when(num_salts > 1, F.pmod(F.hash(*df.columns), num_salts)).otherwise(0)
    replicated = lookup_df.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _sized_lookup_join(
        df.withColumn("_slice", salt), replicated, [on, "_slice"]
    ).drop("_slice")


def find_unmatched_ids(
    df: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """For each id column, return the ids in ``df`` that are missing from its lookup table.

    All columns share one scan of ``df``, and only distinct ids are shuffled. Unmatched ids are
    usually few even for a large table. They get a broadcast hint if their measured size allows, so
    a subsequent :func:`lookup_join` does not need to shuffle ``df``.
    """
    referenced_ids = df.select(F.posexplode(F.array(*tables)), F.lit(False))
    known_ids = [
        tables[key].select(F.lit(index), key, F.lit(True))
        for index, key in enumerate(tables)
    ]
    all_ids = union_all(
        ids.toDF("place", "id", "known") for ids in (referenced_ids, *known_ids)
    ).dropna()
    match_status = all_ids.groupBy("place", "id").agg(F.bool_or("known").alias("known"))
    missing = materialize(match_status.filter(~F.col("known")).drop("known"))
    sizes = dict(
        missing.groupBy("place")
        .agg(F.sum(F.octet_length("id") + _ENTRY_BYTES))
        .collect()
    )

    def get_missing_ids(index: int, key: str) -> DataFrame:
        ids = missing.filter(F.col("place") == index).select(F.col("id").alias(key))
        return F.broadcast(ids) if sizes.get(index, 0) <= _BROADCAST_BYTES else ids

    return {key: get_missing_ids(index, key) for index, key in enumerate(tables)}


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each row to the ``history`` record that was valid for its key at time ``at``.

    ``history`` must have at most one row per ``key`` and ``since``. A record is valid until the
    next one starts, so each row matches once, or gets nulls if it predates all records for its key.
    """
    valid_to = F.lead(since).over(Window.partitionBy(key).orderBy(since))
    intervals = history.withColumn("_until", valid_to).withColumnRenamed(key, "_key")
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col(at) >= F.col(since))
        & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    )
    return lookup_join(df, intervals, join_condition).drop("_key", "_until")


def _sized_lookup_join(df: DataFrame, lookup_df: DataFrame, on: list[str]) -> DataFrame:
    """Run a left :func:`lookup_join` with parallelism scaled to ``df``. Assumes no key skew."""
    num_partitions = estimate_num_buckets(df)
    if num_partitions <= get_shuffle_partitions(df.sparkSession):
        return lookup_join(df, lookup_df, on)
    # Spark shuffles df to match the lookup table's partitioning, unless it can broadcast the table.
    return df.join(lookup_df.repartition(num_partitions, *on), on, "left")
