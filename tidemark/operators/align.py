"""Aligning series of different frequencies on one date grid per timeline.

The grid of a panel is the union of the dates its chosen series were observed on; no
calendar days are added.  ``align_outer`` pivots with one conditional aggregate per
series (a single hash aggregation in place of N-1 full outer joins); ``align_asof``
then carries each series forward along the grid with ``last(ignorenulls)``, which is a
backward as-of join without a staleness limit.

Scale: the input is the current state (one row per series and date), so a panel's grid
is bounded by its number of distinct dates; the window partitions by panel only after
the raw history has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["panel"]


def timeline(keys=KEYS) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def align_outer(current: DataFrame, series_ids, keys=KEYS) -> DataFrame:
    """Wide table on the union of observed dates; a missing observation stays NULL."""
    ids = list(series_ids)
    cells = [F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(s) for s in ids]
    return current.filter(F.col("series_id").isin(*ids)).groupBy(*keys, "date").agg(*cells)


def forward_fill(wide: DataFrame, columns, keys=KEYS) -> DataFrame:
    """Carry the last present value forward without limit; leading gaps stay NULL."""
    upto = timeline(keys).rowsBetween(Window.unboundedPreceding, 0)
    cols = set(columns)
    return wide.select(
        *[F.last(c, ignorenulls=True).over(upto).alias(c) if c in cols else F.col(c) for c in wide.columns]
    )


def complete_cases(df: DataFrame, columns) -> DataFrame:
    """Rows where every listed column is present."""
    return df.dropna(subset=list(columns))


def align_asof(current: DataFrame, series_ids, keys=KEYS) -> DataFrame:
    """Complete wide table: every series carried forward to each grid date, leading rows dropped."""
    ids = list(series_ids)
    return complete_cases(forward_fill(align_outer(current, ids, keys), ids, keys), ids)


def spread_by_key(df: DataFrame, keys=KEYS, per_core: int = 1) -> DataFrame:
    """Hash-partition by the timeline keys into an explicit number of partitions.

    Per-timeline work (windows, model fits) is CPU-bound while its input is small after
    reduction, so adaptive execution would merge the partitions by bytes and run every
    timeline in one task.  An explicit partition count (at least the shuffle-partition
    setting, and ``per_core`` partitions per task slot) keeps the timelines spread over
    every core; later groupings on the same keys reuse this partitioning.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * per_core)
    return df.repartition(n, *keys)
