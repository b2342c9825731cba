"""Global ranks, running totals and range expansion without a single-partition bottleneck."""

from collections.abc import Mapping, Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.runtime import create_local_dataframe, get_shuffle_partitions
from tillstone.scratch import materialize

_RANGE_CHUNK = 4096
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add running totals of ``amounts`` over the whole table, ordered by ``order_by``.

    For each name in ``amounts``, ``NAME_before`` is the sum over all preceding rows and
    ``NAME_total`` is the grand total. ``order_by`` must have no ties, and amounts must be non-null.

    Rows are range-partitioned by ``order_by``. Each partition is summed in its own task and offset
    by the subtotals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize the partition assignment before reusing it.
    with_range_id = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(with_range_id)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before") + F.sum(amount).over(window) - amount
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(_compute_range_offsets(partitioned, amounts), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a zero-based global row number as ``output_column``. Ties are ordered arbitrarily.

    Unlike :func:`with_running_totals`, this shuffles the data only once, which suits wide rows.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(sorted_df.withColumns(position_columns))
    joined = partitioned.join(
        _compute_range_offsets(partitioned, {"_rows": F.lit(1)}), "_range"
    )
    return joined.select(
        *df.columns, (F.col("_rows_before") + F.col("_place")).alias(output_column)
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, output_column: str
) -> DataFrame:
    """Repeat each row for every integer in ``[start, end]``, stored in ``output_column``.

    ``end`` must not be less than ``start``. Long ranges are split into chunks and distributed
    across tasks, so they are never built as a single array.
    """
    chunk_starts = F.sequence(start.cast("bigint"), end, F.lit(_RANGE_CHUNK))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunks = df.withColumn(output_column, F.explode(chunk_starts)).repartition(
        num_partitions
    )
    values = F.sequence(
        F.col(output_column), F.least(F.col(output_column) + (_RANGE_CHUNK - 1), end)
    )
    return chunks.withColumn(output_column, F.explode(values))


def _compute_range_offsets(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Return each range's offsets and the grand totals, in at most one row per shuffle partition."""
    subtotals_df = df.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in amounts.items())
    )
    subtotals = sorted(subtotals_df.collect())
    columns = {"_range int": [row["_range"] for row in subtotals]}
    for name, sql_type in subtotals_df.dtypes[1:]:
        with localcontext(prec=38):
            *offsets, total = accumulate((row[name] for row in subtotals), initial=0)
        columns[f"{name}_before {sql_type}"] = offsets
        columns[f"{name}_total {sql_type}"] = [total] * len(offsets)
    return create_local_dataframe(
        df.sparkSession, zip(*columns.values()), ", ".join(columns)
    )
