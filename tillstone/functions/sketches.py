"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 buckets take at most 16 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch does not support doubles and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )
