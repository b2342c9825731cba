"""Timestamp, date and batch ID helpers. Timestamps are naive UTC regardless of session time zone."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.errors import TillstoneError

# Batch IDs are minute-precision timestamps, formatted so that lexicographic order is chronological.
BATCH_ID_FORMAT = "%Y-%m-%d_%H-%M"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as used for run timestamps."""
    return _to_naive_utc(datetime.now(UTC))


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal. Naive datetimes are treated as UTC."""
    return F.lit(_to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    epoch = timestamp_literal(datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def format_batch_id(timestamp: datetime) -> str:
    """Return the ID of the batch that contains ``timestamp``."""
    return _to_naive_utc(timestamp).strftime(BATCH_ID_FORMAT)


def batch_id_from_timestamp(timestamp: Column) -> Column:
    """Derive the batch ID from a ``timestamp_ntz`` column.

    Avoids ``date_format``, which converts through the session time zone and would shift
    timestamps that fall in a daylight saving time gap.
    """
    return F.translate(F.substring(timestamp.cast("string"), 1, 16), " :", "_-")


def names_a_minute(text: str) -> bool:
    """Return whether ``text`` is a valid timestamp in the exact batch ID format."""
    with suppress(ValueError):
        return format_batch_id(datetime.strptime(text, BATCH_ID_FORMAT)) == text
    return False


def require_batch_id(text: str) -> str:
    """Return ``text`` if it is a valid batch ID, or raise. Invalid IDs would break batch ordering."""
    if not names_a_minute(text):
        raise TillstoneError(
            f"{text!r} is not a batch id, which is a real yyyy-MM-dd_HH-mm"
        )
    return text


def is_batch_id(text: Column) -> Column:
    """Check whether ``text`` is a valid batch ID. Column equivalent of :func:`names_a_minute`."""
    matches_format = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d_([01]\d|2[0-3])-[0-5]\d\z")
    return matches_format & F.substring(text, 1, 10).try_cast("date").isNotNull()


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
