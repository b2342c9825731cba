"""Exact arithmetic on monetary amounts stored as doubles.

Sums use decimals, so results do not depend on partitioning. NaN and infinite values are treated as
null. Finite amounts never become null: a decimal overflow fails the job instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
MONEY_LIMIT = 1e36

# An int has up to 10 digits, leaving 27 for the price before Spark's multiplication loses precision.
_PRICE_DIGITS = 27


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return F.when(F.abs(amount) < float("inf"), amount)


def money(amount: Column) -> Column:
    """Round the amount's shortest decimal representation to two places, with ties away from zero."""
    return _raise_on_overflow(amount, finite_or_null(amount).try_cast(MONEY))


def money_or_zero(amount: Column) -> Column:
    """Apply :func:`money` and replace null with zero, giving an order's contribution to revenue."""
    return F.coalesce(money(amount), F.lit(0).cast(MONEY))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price exactly, then round once to two decimal places.

    Smaller prices can have more fractional digits, so the decimal scale is chosen from the
    magnitude of the price.
    """

    def multiply_at_scale(scale: int) -> Column:
        in_range = F.abs(unit_price) < 10.0 ** (_PRICE_DIGITS - scale)
        price = F.when(in_range, unit_price).try_cast(
            f"decimal({_PRICE_DIGITS},{scale})"
        )
        return (price * quantity).try_cast(MONEY)

    large_price_total = F.try_multiply(
        finite_or_null(unit_price).try_cast("decimal(38,0)"), quantity
    ).try_cast(MONEY)
    total = F.coalesce(
        multiply_at_scale(21),
        multiply_at_scale(11),
        multiply_at_scale(1),
        large_price_total,
    )
    return _raise_on_overflow(F.when(quantity.isNotNull(), unit_price), total)


def high_precision_money(amount: Column) -> Column:
    """Convert like :func:`money` but to ten places, for sums whose terms are not rounded to cents."""
    return _raise_on_overflow(amount, finite_or_null(amount).try_cast("decimal(38,10)"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _raise_on_overflow(amount: Column, decimal_value: Column) -> Column:
    error_message = F.concat(
        F.lit("Too large for exact arithmetic: "), amount.cast("string")
    )
    return F.coalesce(
        decimal_value,
        F.when(finite_or_null(amount).isNotNull(), F.raise_error(error_message)),
    )
