"""Column expressions for monetary and other numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def to_cents(price: Column) -> Column:
    """Convert a floating-point price to integer cents, rounding half away from zero.

    Non-finite prices become null. Sums of cents are exact; sums of doubles depend on row order.
    """
    scaled = price * 100
    truncated = scaled.cast("long")
    # Twice the fractional part truncates to -1, 0 or 1, avoiding round()'s per-row BigDecimal.
    return F.when(is_finite(price), truncated + ((scaled - truncated) * 2).cast("long"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def fingerprint(*columns: str) -> Column:
    """Compute an order-independent checksum of `columns` over a group of rows."""
    return F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))
