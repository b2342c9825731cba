"""External tables over Parquet directories. Dropping an external table leaves its files intact."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_external_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    path: str,
    layout: str = "",
) -> None:
    """Create an external table at ``path`` if the table does not exist. ``layout`` is a SQL clause."""
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns}) USING parquet {layout} "
        f"LOCATION {quote_sql_string(path)}"
    )


def write_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int, compression: str | None = None
) -> None:
    """Write ``df`` to a new directory, bucketed by ``key`` with one file per bucket."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    options = {"compression": compression} if compression else {}
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path, **options)


def read_bucketed(
    spark: SparkSession, schema: StructType, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Read :func:`write_bucketed` output as a bucketed table, so joins on ``key`` need not shuffle it."""
    with _temp_table_name(spark) as table_name:
        layout = f"CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS"
        create_external_table(spark, table_name, schema, path, layout)
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Bucketing requires a catalog table."""
    table_name = f"bucketed_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
