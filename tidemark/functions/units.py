"""Rescaling reported units to millions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit words and their factor to millions; the first word found in the lower-cased text wins.
UNIT_FACTORS = (("billions", 1000.0), ("millions", 1.0), ("thousands", 0.001))


def unit_multiplier(units: Column) -> Column:
    """Factor to millions; 1.0 for unrecognised, empty or missing units."""
    text = F.lower(F.trim(units))
    expr = None
    for word, factor in UNIT_FACTORS:
        cond = F.coalesce(text.contains(word), F.lit(False))
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr.otherwise(F.lit(1.0))


def unit_recognized(units: Column) -> Column:
    """True when one of the unit words occurs in the text."""
    text = F.lower(F.trim(units))
    found = F.lit(False)
    for word, _ in UNIT_FACTORS:
        found = found | F.coalesce(text.contains(word), F.lit(False))
    return found
