"""String and column name normalization."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts at an uppercase letter that precedes a lowercase one, or follows a lowercase one or a digit.
_WORD_START = r"(?!\A)(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces (but not tabs) and convert to lowercase."""
    return F.lower(F.trim(text))


def snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. ``ERPRegion2Code`` to ``erp_region2_code``."""
    return re.sub(_WORD_START, "_", name).lower()


def snake_case_text(name: Column) -> Column:
    """Convert string values to snake_case. Column equivalent of :func:`snake_case`."""
    return F.lower(F.regexp_replace(name, _WORD_START, "_"))
