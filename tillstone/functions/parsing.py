"""Parsers for dates, prices and numbers in feed strings. Malformed values become null.

Spark's casts accept formats that the feeds disallow, such as ``2024-1-5`` or ``5d``, so every cast
is guarded by a regex. The guard also keeps most malformed input off the cast's slow error path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
MONTH_FIRST_DATE = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"

# The currency symbol and thousands separator allowed in a price.
PRICE_FORMATTING_CHARS = "₹,"

# Restricted to these characters, the casts accept exactly the valid formats. Character classes match fast.
_INT_PATTERN = r"\A[0-9+-]+\z"
_NUMBER_PATTERN = r"\A[0-9.eE +-]+\z"
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, falling back to ``M/d/yyyy``. No surrounding characters are allowed."""
    year_first = F.when(text.rlike(ISO_DATE), text).when(
        text.rlike(MONTH_FIRST_DATE),
        F.regexp_replace(text, MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return year_first.try_cast("date")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(text.rlike(_INT_PATTERN), text).try_cast("int")


def parse_number(text: Column) -> Column:
    """Parse a double with an optional sign, fraction, exponent and surrounding spaces.

    ``NaN`` and ``Infinity`` are also accepted, so that every double round-trips through CSV.
    """
    return F.when(text.rlike(_NUMBER_PATTERN) | text.isin(*_NOT_FINITE), text).try_cast(
        "double"
    )


def parse_price(text: Column, decoration: str = PRICE_FORMATTING_CHARS) -> Column:
    """Parse a price after removing the formatting characters in ``decoration``."""
    return parse_number(F.translate(text, decoration, ""))
