"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str, null_marker: str = "_null_") -> Column:
    """Return the MD5 hash of the column values joined by ``-``, as 32 lowercase hex digits.

    Nulls are hashed as ``null_marker``, so that (null, a) and (a, null) get different keys.
    """
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(null_marker)) for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
