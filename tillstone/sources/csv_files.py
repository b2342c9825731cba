"""Read and write feeds as CSV with a header row, always using the declared schema.

As in the audits, files are read as splittable text and parsed by :mod:`tillstone.functions.csv_line`.
Spark's built-in CSV reader would skip tab-only records and fail on very wide records.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import DataStreamReader

from tillstone.errors import RefusedFileError
from tillstone.feeds import Feed, FieldType
from tillstone.functions.csv_line import (
    with_pushdown_barrier,
    get_field,
    is_header,
    split_fields,
)
from tillstone.operators.cleaning import (
    cast_to_bronze_type,
    snake_case_columns,
    cast_numeric_fields,
)

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
_CSV_OPTIONS = {"header": "true", "escape": '"'}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Disable column pruning: Spark only detects a field count mismatch when it parses every column.
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "columnPruning": "false",
}

# Matches strict-mode error messages from this module and from Spark's CSV reader.
_VALIDATION_ERROR_PATTERN = re.compile(
    "Bad number in|Wrong (header|number of fields) in|MALFORMED_CSV|CSV header"
)
_REJECTED_FILE_PATTERN = re.compile(r"while reading file (\S+)\.")


def read_feed(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    feed: Feed,
    metadata_columns: Mapping[str, Column],
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read a feed's files into a batch or streaming DataFrame with snake_case column names.

    Every line after a file's first is a record, unless it is empty or only spaces. Fields are mapped
    by position, regardless of the header. Empty fields, missing fields and invalid numbers become
    null, extra fields are dropped, and the record is kept.

    Args:
        metadata_columns: Columns to add, derived from the ``_metadata`` of each record's file.
        strict: Fail the job on a header mismatch or corrupt record, with an error that names the
            file. A failed write commits nothing, so none of the file's rows are ingested.
        multiline: Allow line breaks inside quoted fields. This uses Spark's CSV reader, with one
            task per file.
    """
    carried = [value.alias(name) for name, value in metadata_columns.items()]
    if strict:
        carried.append(F.col("_metadata.file_path").alias("_file"))
    parse_records = (
        _parse_multiline_records if multiline else _parse_single_line_records
    )
    records = parse_records(
        reader.option("recursiveFileLookup", True), path, feed, carried, strict
    )
    return cast_numeric_fields(records.select(*feed.columns, *metadata_columns), feed)


@contextmanager
def plain_refusals() -> Iterator[None]:
    """Re-raise strict-mode validation failures as a non-retryable :class:`RefusedFileError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        lines = str(error).splitlines()
        reason = next(
            (line for line in lines if _VALIDATION_ERROR_PATTERN.search(line)), None
        )
        if reason is None:
            raise
        file_match = _REJECTED_FILE_PATTERN.search(str(error))
        raise RefusedFileError(
            f"{file_match[1]}: {reason}" if file_match else reason
        ) from error


def write_feed(
    df: DataFrame, path: str, feed: Feed, partition_columns: Sequence[str] = ()
) -> None:
    """Append a feed's rows to ``path`` as CSV with the source header, leaving values unchanged."""
    output_df = df.select(*feed.columns, *partition_columns).toDF(
        *feed.header, *partition_columns
    )
    writer = output_df.write.mode("append").options(
        **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS
    )
    writer.partitionBy(*partition_columns).csv(path)


def _parse_single_line_records(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    feed: Feed,
    carried: list[Column],
    strict: bool,
) -> DataFrame:
    is_first = F.col("is_first")
    lines = _mark_first_lines(reader.text(path), carried).filter(
        is_first | (F.trim("value") != "")
    )
    lines = lines.withColumn(
        "fields", with_pushdown_barrier(split_fields(F.col("value")))
    )
    raw_columns = {
        name: get_field(F.col("fields"), index)
        for index, name in enumerate(feed.columns)
    }
    is_record = ~is_first
    if strict:
        error_message = (
            F.when(
                is_first, F.when(~is_header("fields", feed.header), "Wrong header in")
            )
            .when(F.size("fields") != len(feed.header), "Wrong number of fields in")
            .otherwise(_invalid_number_message(feed))
        )
        is_record = F.coalesce(_raise_on_error(error_message), is_record)
    return lines.withColumns(raw_columns).filter(is_record)


def _parse_multiline_records(
    reader: DataFrameReader,
    path: str | list[str],
    feed: Feed,
    carried: list[Column],
    strict: bool,
) -> DataFrame:
    # Read numbers as strings first, so they are parsed by the feed's rules rather than the JVM's.
    schema = StructType([StructField(name, StringType()) for name in feed.header])
    reader = reader.options(
        multiLine=True, **(_CSV_OPTIONS | _STRICT_OPTIONS if strict else _CSV_OPTIONS)
    )
    records = snake_case_columns(reader.schema(schema).csv(path)).select("*", *carried)
    return (
        records.filter(_raise_on_error(_invalid_number_message(feed)).isNull())
        if strict
        else records
    )


def _mark_first_lines(text_df: DataFrame, carried: list[Column]) -> DataFrame:
    """Add an ``is_first`` column that flags the first line of each file.

    Spark does not expose line numbers, so this relies on tasks reading each split in order.
    """

    def mark_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_file_id = 0
        for batch in filter(len, batches):
            file_ids = batch["opened_file"].to_numpy()
            is_first = (file_ids != 0) & (
                file_ids != np.append(prev_file_id, file_ids[:-1])
            )
            prev_file_id = file_ids[-1]
            yield batch.drop_columns("opened_file").append_column(
                "is_first", pa.array(is_first)
            )

    in_first_split = F.col("_metadata.file_block_start") == 0
    file_id = F.xxhash64("_metadata.file_path").bitwiseOR(1)
    first_split_file_id = F.when(in_first_split, file_id).otherwise(0)
    lines = text_df.select("value", *carried, first_split_file_id.alias("opened_file"))
    return lines.mapInArrow(
        mark_partition, StructType(lines.schema.fields[:-1]).add("is_first", "boolean")
    )


def _invalid_number_message(feed: Feed) -> Column:
    def build_message(name: str) -> Column:
        is_invalid = (
            F.isnotnull(name)
            & cast_to_bronze_type(F.col(name), feed.kinds[name]).isNull()
        )
        return F.when(is_invalid, f"Bad number in {name} of")

    numeric_columns = feed.columns_of(FieldType.INT, FieldType.NUMBER)
    return F.coalesce(*map(build_message, numeric_columns), F.lit(None).cast("string"))


def _raise_on_error(error_message: Column) -> Column:
    """Return an expression that fails the job if ``error_message`` is set, and is null otherwise."""
    error = F.raise_error(F.concat_ws(" ", error_message, "_file"))
    return F.when(error_message.isNotNull(), error.cast("boolean"))
