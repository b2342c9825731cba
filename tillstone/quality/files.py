"""Line-level validation of incoming files: header checks, corrupt records and ingestion.

The functions take lines as returned by :func:`tillstone.sources.tables.read_dropped_lines` and
:meth:`tillstone.sources.watched.WatchedDirectory.read_lines`. A *record* is any non-blank line
after the header. It is *corrupt* if it has the wrong number of fields or an invalid numeric value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.errors import RefusedFileError
from tillstone.feeds import FEEDS, Feed, FieldType
from tillstone.functions.csv_line import (
    with_pushdown_barrier,
    get_field,
    is_header,
    split_fields,
)
from tillstone.functions.text import snake_case_text
from tillstone.operators.cleaning import cast_to_bronze_type, cast_numeric_fields
from tillstone.operators.joins import lookup_join
from tillstone.runtime import run_concurrently
from tillstone.sources.versioned import overwrite_table

FILE_KEY_COLUMNS = ["entity", "batch_id", "file_name"]


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per feed file, ``accepted`` if its header is valid and no record is corrupt."""
    is_first_line = F.col("line_no") == 1
    header_matches = F.when(
        is_first_line, _case_by_feed(lambda feed: is_header("fields", feed.header))
    )
    header_ok = F.min_by(header_matches, F.when(is_first_line, F.col("line_id")))
    validation_df = (
        _validate_lines(lines_df)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
            F.count_if(_is_record()).alias("record_count"),
            F.count("reason").alias("corrupt_count"),
            F.min(F.when(F.isnotnull("reason"), F.col("line_no"))).alias(
                "first_corrupt_line"
            ),
        )
    )
    return validation_df.withColumn(
        "accepted", F.col("header_ok") & (F.col("corrupt_count") == 0)
    )


def ingest_accepted_files(lines_df: DataFrame, root: str) -> DataFrame:
    """Write accepted files' typed rows to ``ROOT/FEED`` and return each file's validation result."""
    validation_df = overwrite_table(validate_files(lines_df), f"{root}/file_verdicts")
    accepted_df = lines_df.join(
        validation_df.filter("accepted"), FILE_KEY_COLUMNS, "left_semi"
    )
    _store_all(
        {feed.name: _parse_valid_records(accepted_df, feed) for feed in FEEDS}, root
    )
    return validation_df


def read_strict(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's typed records, or raise an error naming the first rejected file."""
    feed_lines_df = lines_df.filter(F.col("entity") == feed.name)
    rejected = (
        validate_files(feed_lines_df)
        .filter(~F.col("accepted"))
        .orderBy(*FILE_KEY_COLUMNS)
        .first()
    )
    if rejected:
        reason = (
            f"corrupt line {rejected.first_corrupt_line}"
            if rejected.header_ok
            else "bad header"
        )
        raise RefusedFileError(
            f"Refused {rejected.file_name} of batch {rejected.batch_id}: {reason}"
        )
    return _parse_valid_records(feed_lines_df, feed)


def ingest_valid_records(lines_df: DataFrame, root: str) -> DataFrame:
    """Write valid records to ``ROOT/FEED``, quarantine corrupt ones and return the quarantine table."""
    corrupt_df = (
        _validate_lines(lines_df)
        .filter(F.isnotnull("reason"))
        .select(
            "line_id",
            *FILE_KEY_COLUMNS,
            "line_no",
            "line_text",
            "field_count",
            "reason",
            "bad_column",
        )
    )
    tables = {feed.name: _parse_valid_records(lines_df, feed) for feed in FEEDS}
    return _store_all({**tables, "quarantined_lines": corrupt_df}, root)[
        "quarantined_lines"
    ]


def compare_headers(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's schema, returning one row per column position."""
    headers_df = _filter_feed_lines(lines_df).filter(F.col("line_no") == 1)
    expected_cols = _case_by_feed(lambda feed: F.lit(feed.columns))
    column_count = F.greatest(F.size("fields"), F.size("expected"))
    index = F.col("column_no") - 1
    finding = (
        F.when(F.isnull("header_name"), "missing")
        .when(F.col("snake_name") == F.col("expected_name"), "ok")
        .when(F.array_contains("expected", F.col("snake_name")), "moved")
        .otherwise("unknown")
    )
    return (
        headers_df.withColumns(
            {"fields": split_fields(F.col("line_text")), "expected": expected_cols}
        )
        .withColumn("column_no", F.explode(F.sequence(F.lit(1), column_count)))
        .withColumn("header_name", get_field(F.col("fields"), index))
        .withColumn("snake_name", snake_case_text(F.col("header_name")))
        .withColumn("expected_name", F.get("expected", index))
        .select(
            "line_id",
            "column_no",
            "entity",
            "file_name",
            "header_name",
            "snake_name",
            "expected_name",
            finding.alias("finding"),
        )
    )


def parse_records_by_position(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse all of a feed's records into bronze types by position, best-effort for corrupt ones."""
    records_df = _split(lines_df.filter((F.col("entity") == feed.name) & _is_record()))
    string_cols = [_field(feed, name).alias(name) for name in feed.columns]
    return cast_numeric_fields(
        records_df.select(*string_cols, "batch_id", "file_name"), feed
    )


def parse_records_by_header(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's records, mapping fields by the names in each file's header.

    This handles files with reordered, extra or missing columns. Name matching ignores case and
    punctuation, and columns missing from the header are null. A header without the feed's id
    column is considered unreliable, so that file falls back to positional parsing.
    """
    feed_lines_df = lines_df.filter(F.col("entity") == feed.name)
    normalised_names = F.transform(
        split_fields(F.lower(F.min_by("line_text", "line_id"))),
        lambda name: F.regexp_replace(name, "[^a-z0-9]", ""),
    )
    positions = F.array(
        *(F.array_position("names", header.lower()) - 1 for header in feed.header)
    )
    layouts_df = (
        feed_lines_df.filter(F.col("line_no") == 1)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(normalised_names.alias("names"))
        .filter(F.array_contains("names", feed.header[0].lower()))
        .select(*FILE_KEY_COLUMNS, positions.cast("array<int>").alias("places"))
    )

    def extract_field(index: int, name: str) -> Column:
        position = F.coalesce(F.get("places", index), F.lit(index))
        return get_field(F.col("fields"), position).alias(name)

    records_df = _split(
        lookup_join(feed_lines_df.filter(_is_record()), layouts_df, FILE_KEY_COLUMNS)
    )
    string_cols = [
        extract_field(index, name) for index, name in enumerate(feed.columns)
    ]
    return cast_numeric_fields(
        records_df.select(*FILE_KEY_COLUMNS, "line_no", *string_cols), feed
    )


def _filter_feed_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("entity").isin([feed.name for feed in FEEDS]))


def _is_record() -> Column:
    return (F.col("line_no") != 1) & (F.trim("line_text") != "")


def _case_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("entity") == feed.name, build_expr(feed)) for feed in FEEDS)
    )


def _field(feed: Feed, name: str) -> Column:
    return get_field(F.col("fields"), feed.columns.index(name))


def _first_invalid_numeric_field(feed: Feed) -> Column:
    def get_name_if_invalid(name: str) -> Column:
        raw_value = _field(feed, name)
        return F.when(
            raw_value.isNotNull()
            & cast_to_bronze_type(raw_value, feed.kinds[name]).isNull(),
            name,
        )

    numeric_cols = feed.columns_of(FieldType.INT, FieldType.NUMBER)
    return F.coalesce(
        *map(get_name_if_invalid, numeric_cols), F.lit(None).cast("string")
    )


def _split(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "fields", with_pushdown_barrier(split_fields(F.col("line_text")))
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    """Split the feeds' lines into fields and add a ``reason`` for each corrupt record."""
    field_count_diff = F.size("fields") - _case_by_feed(
        lambda feed: F.lit(len(feed.columns))
    )
    bad_column = F.when(
        field_count_diff == 0, _case_by_feed(_first_invalid_numeric_field)
    )
    reason = (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(F.isnotnull("bad_column"), "bad_number")
    )
    return (
        _split(_filter_feed_lines(lines_df))
        .withColumn("field_count", F.size("fields"))
        .withColumn("bad_column", with_pushdown_barrier(bad_column))
        .withColumn("reason", F.when(_is_record(), reason))
    )


def _parse_valid_records(lines_df: DataFrame, feed: Feed) -> DataFrame:
    records_df = _split(lines_df.filter((F.col("entity") == feed.name) & _is_record()))
    is_valid = (F.size("fields") == len(feed.columns)) & _first_invalid_numeric_field(
        feed
    ).isNull()
    string_cols = [_field(feed, name).alias(name) for name in feed.columns]
    valid_df = records_df.filter(is_valid).select(
        *string_cols, "batch_id", "file_name", "line_no"
    )
    return cast_numeric_fields(valid_df, feed)


def _store_all(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, lambda name: overwrite_table(tables[name], f"{root}/{name}"), tables
    )
