"""Column helpers for document tables, which must have ``doc_id`` and ``text`` columns.

Operators select the columns they need and ignore all others, regardless of their names.
Functions that filter or rewrite documents preserve all input columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` made safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitized_text())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
