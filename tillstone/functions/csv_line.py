"""Parsing of CSV lines with any number of fields.

``from_csv`` pads or truncates a line to fit a schema, but validation needs all the original fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions.text import empty_to_null

# Matches a comma and the next field. Group 1 captures quoted content, and group 2 any other field.
_COMMA_AND_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving quoted commas and unescaping doubled quotes."""
    # A line never contains a newline, so it is a safe delimiter once the quotes are stripped.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), _COMMA_AND_FIELD, "\n$1$2")
    unescaped = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n", -1)).otherwise(
        F.split(line, ",", -1)
    )


def get_field(fields: Column, index: Column | int) -> Column:
    """Return the field at the zero-based ``index``, or null if it is empty or missing."""
    return empty_to_null(F.get(fields, index))


def is_header(fields: Column | str, expected_names: Sequence[str]) -> Column:
    """Check whether the fields match ``expected_names`` in order, ignoring case."""
    return F.lower(F.array_join(fields, "\n")) == "\n".join(expected_names).lower()


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in an explode so predicate pushdown cannot inline it into each downstream filter."""
    return F.explode(F.array(value))
