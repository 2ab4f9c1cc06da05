"""Money and ratio helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(col: Column, scale: int = 2, precision: int = 20) -> Column:
    """Round half away from zero and fix the decimal type."""
    return F.round(col, scale).cast(f"decimal({precision},{scale})")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def whole(col: Column) -> Column:
    """Round half away from zero to a whole number, as bigint."""
    return F.round(col, 0).cast("bigint")
