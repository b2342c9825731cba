"""Row-level cleaning from bronze to silver. None of these transformations requires a shuffle."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import Feed, FieldType
from tillstone.functions.clock import timestamp_literal
from tillstone.functions.parsing import parse_date, parse_int, parse_number, parse_price
from tillstone.functions.text import empty_to_null, normalize_text, snake_case


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case."""
    return df.toDF(*map(snake_case, df.columns))


def has_required_keys(feed: Feed) -> Column:
    """Return a predicate that is true when all of the feed's required keys are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in feed.required))


def cast_to_bronze_type(raw_value: Column, field_type: FieldType) -> Column:
    """Cast a CSV field to its bronze type. Invalid numbers become null."""
    if field_type is FieldType.INT:
        return parse_int(raw_value)
    if field_type is FieldType.NUMBER:
        return parse_number(raw_value)
    return raw_value


def cast_numeric_fields(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a feed's numeric CSV fields to their bronze types."""
    numeric_columns = feed.columns_of(FieldType.INT, FieldType.NUMBER)
    return df.withColumns(
        {c: cast_to_bronze_type(F.col(c), feed.kinds[c]) for c in numeric_columns}
    )


def clean_value(feed: Feed, column: str) -> Column:
    """Return the expression that converts a bronze column to its cleaned silver value."""
    value = F.col(column)
    field_type = feed.kinds[column]
    if field_type is FieldType.DATE:
        return parse_date(value)
    if field_type is FieldType.PRICE:
        return parse_price(value)
    if field_type is not FieldType.TEXT:
        return value
    text = empty_to_null(value)
    return normalize_text(text) if column in feed.normalized_in_silver else text


def clean_values(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Clean all feed columns without dropping rows. Other columns pass through unchanged."""
    return bronze_df.withColumns(
        {name: clean_value(feed, name) for name in feed.columns}
    )


def clean(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows missing a required key and clean the rest. Does not deduplicate."""
    # Filter on the raw keys so the predicate is a simple comparison that pushes down to the scan.
    has_keys = reduce(and_, (F.col(name) != "" for name in feed.required))
    return clean_values(bronze_df.filter(has_keys), feed)


def stamp_lineage(
    df: DataFrame, run_time: datetime, batch_id: str | None = None
) -> DataFrame:
    """Add ``processed_at`` and set ``batch_id``, keeping the existing batch id if none is given."""
    batch_column = F.col("batch_id") if batch_id is None else F.lit(batch_id)
    return df.withColumns(
        {"batch_id": batch_column, "processed_at": timestamp_literal(run_time)}
    )


def to_silver(bronze_df: DataFrame, feed: Feed, run_time: datetime) -> DataFrame:
    """Clean bronze rows from any number of batches and add lineage columns."""
    return stamp_lineage(clean(bronze_df, feed), run_time)
