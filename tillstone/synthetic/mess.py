"""Helpers that apply the shop's inconsistent source formatting to clean rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.feeds import Feed, FieldType
from tillstone.synthetic.draws import SeededRandom

# The shop always writes this date in ISO format.
_CLEAN_DATE_COLUMNS = ("signup_date",)


def format_mixed_date(date_column: Column, month_first: Column) -> Column:
    """Format a date as ``M/d/yyyy`` where ``month_first`` is true, otherwise as ``yyyy-MM-dd``."""
    return F.when(month_first, F.date_format(date_column, "M/d/yyyy")).otherwise(
        date_column.cast("string")
    )


def format_mixed_price(price: Column, with_symbol: Column) -> Column:
    """Format a price as a string, prefixing the currency symbol where ``with_symbol`` is true."""
    return F.concat(F.when(with_symbol, "₹").otherwise(""), price.cast("string"))


def apply_case_style(text: Column, style: Column) -> Column:
    """Return the text unchanged for ``style`` 0, in upper case for 1, and in title case for 2."""
    return (
        F.when(style == 1, F.upper(text))
        .when(style == 2, F.initcap(text))
        .otherwise(text)
    )


def inject_nulls(value: Column, is_missing: Column) -> Column:
    """Null out values where ``is_missing`` is true. Unlike the other helpers, this is lossy."""
    return F.when(~is_missing, value)


def to_messy_bronze(df: DataFrame, feed: Feed, seed: int) -> DataFrame:
    """Convert typed rows to bronze rows with mixed date formats, currency symbols and casing.

    Cleaning the result restores the original rows.
    """
    rng = SeededRandom(seed, feed.id)
    messy_columns = {}
    for name in feed.columns_of(FieldType.DATE):
        month_first = F.lit(name not in _CLEAN_DATE_COLUMNS) & rng.one_in(
            f"{name} format", 2
        )
        messy_columns[name] = format_mixed_date(F.col(name), month_first)
    for name in feed.columns_of(FieldType.PRICE):
        messy_columns[name] = format_mixed_price(
            F.col(name), rng.one_in(f"{name} sign", 2)
        )
    for name in feed.normalized_in_silver:
        messy_columns[name] = apply_case_style(
            F.col(name), rng.integer(f"{name} case", 0, 2)
        )
    return df.withColumns(messy_columns)
