"""Numeric validity checks shared by every reader of observations and replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_finite(value: Column) -> Column:
    """True when a double is present and neither NaN nor an infinity."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def decimal_from_text(text: Column) -> Column:
    """The double written in ``text``, or NULL for '.', '', NaN, infinity and other text."""
    parsed = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(is_finite(parsed), parsed)
