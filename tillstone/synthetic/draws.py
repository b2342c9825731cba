"""Deterministic pseudorandom values derived from a seed, a salt and a row ID.

Unlike ``rand``, the values are stable across repartitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeededRandom:
    """Generates values keyed by the ``row_id`` column. Different salts give independent values."""

    seed: int
    row_id: str

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        hashed = F.xxhash64(F.lit(self.seed), F.lit(salt), self.row_id)
        return low + F.pmod(hashed, F.lit(high - low + 1))

    def one_in(self, salt: str, count: int) -> Column:
        """Return a boolean column that is true with probability ``1 / count``."""
        return self.integer(salt, 1, count) == 1

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def day(self, salt: str, first_day: date, last_day: date) -> Column:
        return F.date_add(
            F.lit(first_day),
            self.integer(salt, 0, (last_day - first_day).days).cast("int"),
        )
