"""Deduplication of row versions.

An id can be delivered many times. Its current version is the greatest by batch id, then by the
other columns in table order with nulls lowest, so the result never depends on row order.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.feeds import Feed
from tillstone.operators.cleaning import has_required_keys
from tillstone.operators.joins import find_hot_keys
from tillstone.runtime import estimate_num_buckets


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies a limit on ``row_number`` before the shuffle, so even a very large group
    shuffles only ``count`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= count)


def greatest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row of each group by the ``order_by`` columns, with nulls lowest."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def get_current_rows(df: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return the current version of each id, selecting only the id and ``columns`` if given."""
    return _deduplicate_by_precedence(df, feed, [feed.id], columns)


def get_current_rows_bucketed(
    df: DataFrame, feed: Feed, hot_keys: Collection[str] | None = None
) -> DataFrame:
    """Like :func:`get_current_rows`, but reuse the shuffle needed to bucket a table by id.

    Only ids that would skew their bucket are deduplicated beforehand. Callers that already know
    those ids can pass them as ``hot_keys``, which affects only performance.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(df, feed.id)
    if hot_keys:
        is_hot_key = F.col(feed.id).isin(*hot_keys)
        df = df.filter(~is_hot_key).unionByName(
            get_current_rows(df.filter(is_hot_key), feed)
        )
    return get_current_rows(df.repartition(estimate_num_buckets(df), feed.id), feed)


def deduplicate_per_batch(df: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Like :func:`get_current_rows`, but return one row per id and batch."""
    return _deduplicate_by_precedence(df, feed, [feed.id, "batch_id"], columns)


def get_current_rows_with_history(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each id's current feed columns and batch, with ``first_batch`` and ``deliveries``.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    summary_df = (
        df.filter(has_required_keys(feed))
        .groupBy(feed.id)
        .agg(
            F.max(F.struct("batch_id", *feed.attributes)).alias("newest"),
            F.min("batch_id").alias("first_batch"),
            F.count("*").alias("deliveries"),
        )
    )
    current_columns = [f"newest.{name}" for name in (*feed.attributes, "batch_id")]
    return summary_df.select(feed.id, *current_columns, "first_batch", "deliveries")


def flag_current(df: DataFrame, feed: Feed, flag_column: str) -> DataFrame:
    """Keep all rows, and set ``flag_column`` on those :func:`get_current_rows` would return.

    Rows are shuffled once. To avoid skew, the rows of a hot key are first ranked within their
    input partition, and only the top row of each is compared across partitions.
    """
    order_by = [F.desc(name) for name in _get_precedence_columns(df, feed)]

    def is_current_within(subgroup: Column) -> Column:
        # No part of a filter on this expression can be pushed below the shuffle, so flagged and
        # unflagged rows reuse the same exchange.
        window = Window.partitionBy(feed.id, flag_column, subgroup).orderBy(*order_by)
        return F.coalesce(F.lag(F.lit(False)).over(window), F.col(flag_column))

    flagged_df = df.withColumns(
        {flag_column: has_required_keys(feed), "_split": F.spark_partition_id()}
    )
    if hot_keys := find_hot_keys(df, feed.id):
        is_hot_key = F.col(feed.id).isin(*hot_keys).eqNullSafe(True)
        hot_df = flagged_df.filter(is_hot_key).withColumn(
            flag_column, is_current_within(F.col("_split"))
        )
        flagged_df = flagged_df.filter(~is_hot_key).unionByName(hot_df)
    return flagged_df.withColumn(
        flag_column, is_current_within(F.when(~F.col(flag_column), F.col("_split")))
    ).drop("_split")


def _get_precedence_columns(df: DataFrame, feed: Feed) -> list[str]:
    available_columns = set(df.columns)
    return [
        name
        for name in ("batch_id", *feed.attributes, "processed_at")
        if name in available_columns
    ]


def _deduplicate_by_precedence(
    df: DataFrame, feed: Feed, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    output_columns = list(dict.fromkeys([*keys, *columns])) if columns else df.columns
    order_by = _get_precedence_columns(df, feed)
    # Sort columns after the last output column only break ties between rows with identical
    # output, so they need not be read or shuffled.
    while len(order_by) > 1 and order_by[-1] not in output_columns:
        order_by.pop()
    return greatest_per_group(
        df.filter(has_required_keys(feed)), keys, order_by
    ).select(*output_columns)
