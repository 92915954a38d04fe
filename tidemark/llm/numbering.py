"""Running totals and gapless numbers inside groups that may be larger than one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_start(df: DataFrame, group: list[str], order: str, value, name: str, parts: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before.

    The order is by a hash bucket of ``order``, then by ``order``.  Bucket totals are summed
    first, so a group that holds a third of all rows is still spread over ``parts`` windows.
    ``order`` should be unique in its group; rows that tie get one of the possible orders.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts))).withColumn("_value", value)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*group, "_part").agg(F.sum("_value").alias("_sum"))
    totals = totals.withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    inside = Window.partitionBy(*group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    on = [df[g].eqNullSafe(totals[g]) for g in group] + [df["_part"] == totals["_part"]]
    joined = df.join(totals, on)
    kept = [df[c] for c in df.columns if not c.startswith("_")]
    return joined.select(*kept, (totals["_base"] + df["_inside"]).cast("long").alias(name))
