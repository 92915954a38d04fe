"""Hourly net liquidity of live readings, by days that can be computed apart.

A day needs its own readings and, of the past, only the value that each series had when the
day began.  One row per day with its last values gives those for all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.values import is_finite
from tidemark.operators.indicators import NET_LIQUIDITY_INPUTS, combine_series
from tidemark.operators.store import keep_last

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds
READING = ["day", "series_id", "read_at"]


def winners(readings: DataFrame) -> DataFrame:
    """The valid reading with the largest id of each input series and moment, with its ``day`` (UTC, since 1970)."""
    valid = readings.filter(F.col("series_id").isin(*NET_LIQUIDITY_INPUTS) & F.col("read_at").isNotNull() & is_finite(F.col("value")))
    day = F.floor(F.unix_micros("read_at") / DAY).cast("int")
    return keep_last(valid.withColumn("day", day), READING, ["reading_id", "value"], ["reading_id"])


def closing_values(won: DataFrame) -> DataFrame:
    """One row per day: the last value that each series got on it, NULL if none."""
    last = [F.max_by("value", F.when(F.col("series_id") == s, F.col("read_at"))).alias(s) for s in NET_LIQUIDITY_INPUTS]
    return won.groupBy("day").agg(*last)


def opening_values(closing: DataFrame) -> DataFrame:
    """One row per day: ``held``, each series' value when the day began.  The window sees one row per day."""
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return closing.select("day", F.struct(*[F.last(s, ignorenulls=True).over(earlier).alias(s) for s in NET_LIQUIDITY_INPUTS]).alias("held"))


def hourly(won: DataFrame, opening: DataFrame) -> DataFrame:
    """First, highest, lowest and last net liquidity of each UTC hour, over whole days of readings."""
    moments = won.groupBy("day", "read_at").agg(*[F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(s) for s in NET_LIQUIDITY_INPUTS])
    upto = Window.partitionBy("day").orderBy("read_at").rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.coalesce(F.last(s, ignorenulls=True).over(upto), F.col(f"held.{s}")).alias(s) for s in NET_LIQUIDITY_INPUTS]
    net = moments.join(opening, "day").select("day", "read_at", *latest).dropna().withColumn("net", combine_series(NET_LIQUIDITY_INPUTS, (1, -1, -1)))
    at = F.unix_micros("read_at")
    return net.groupBy("day", F.timestamp_micros(at - F.pmod(at, F.lit(HOUR))).alias("hour")).agg(
        F.min_by("net", "read_at").alias("open"), F.max("net").alias("high"), F.min("net").alias("low"),
        F.max_by("net", "read_at").alias("close"), F.count(F.lit(1)).alias("n_moments"),
    )
