"""Correlation of one indicator's changes with earlier and later changes of many series.

A panel's grid has one row per date, so it travels as one array to each series of the panel, and
every series is a row of its own: lags are slices of two arrays, not copies of their rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers need not have this package installed: ship this module inside the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def correlation(x: np.ndarray, y: np.ndarray) -> float | None:
    """Pearson's correlation, None if one side does not vary."""
    if len(x) == 0 or x.min() == x.max() or y.min() == y.max():
        return None
    x, y = x - x.mean(), y - y.mean()
    return float(np.clip(x @ y / (np.linalg.norm(x) * np.linalg.norm(y)), -1, 1))


def scaled(values: np.ndarray) -> np.ndarray:
    """The values times a power of two that brings the largest near 1: no digit changes, no square overflows."""
    size = np.nanmax(np.abs(values), initial=0.0)
    return np.ldexp(values, -int(np.frexp(size)[1]))


def on_grid(grid: np.ndarray, dates: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Change of a series over so many grid rows; its latest value counts on each grid date, NaN before the first."""
    order = np.argsort(dates)
    held = np.r_[np.nan, values[order]][np.searchsorted(dates[order], grid, "right")]
    return np.r_[np.full(min(rows, len(grid)), np.nan), held[rows:] - held[:-rows]]


def lagged(x: np.ndarray, y: np.ndarray, lags: int) -> Iterator[tuple[int, int, float | None]]:
    """(lag, pairs, correlation) of x with y so many rows later, for all lags from -lags to lags."""
    for lag in range(-lags, lags + 1):
        a, b = (x[: max(len(x) - lag, 0)], y[lag:]) if lag >= 0 else (x[-lag:], y[: max(len(y) + lag, 0)])
        both = ~(np.isnan(a) | np.isnan(b))
        yield lag, int(both.sum()), correlation(a[both], b[both])


def _correlate(lags: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda column, i: column[i].values.to_numpy(zero_copy_only=False)
        for batch in batches:
            panel, series, *arrays = (batch.column(c) for c in ("panel", "series_id", "grid", "x", "dates", "values"))
            for i in range(batch.num_rows):
                grid, x, dates, values = (numbers(c, i) for c in arrays)
                lag, n, r = zip(*lagged(scaled(x.astype(float)), on_grid(grid, dates, scaled(values), rows), lags))
                same = [pa.array([c[i].as_py()] * len(lag), pa.string()) for c in (panel, series)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(lag, pa.int32()), pa.array(n, pa.int64()), pa.array(r, pa.float64())], ["panel", "series_id", "lag", "n_pairs", "correlation"])

    return run


def lead_lag(indicator: DataFrame, column: str, others: DataFrame, lags: int = 90, rows: int = 7) -> DataFrame:
    """For each series of ``others`` and each lag: pairs and correlation with the indicator's ``column``.

    ``indicator`` has one row per (panel, date); its dates are the grid.  A series' change at a grid row is
    its latest value less that ``rows`` rows earlier.  At positive lags the indicator moves first.
    Panels without a grid have no rows.
    """
    moment = F.unix_micros("date")
    grid = F.array_sort(F.collect_list(F.struct(moment.alias("at"), F.col(column).alias("x"))))
    grids = indicator.groupBy("panel").agg(grid.alias("g")).select("panel", F.col("g.at").alias("grid"), F.col("g.x").alias("x"))
    series = others.groupBy("panel", "series_id").agg(F.collect_list(F.struct(moment.alias("at"), "value")).alias("s"))
    series = series.select("panel", "series_id", F.col("s.at").alias("dates"), F.col("s.value").alias("values"))
    slots = int(indicator.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = series.join(grids, "panel").repartition(slots, "panel", "series_id")
    return pairs.mapInArrow(_correlate(lags, rows), "panel string, series_id string, lag int, n_pairs long, correlation double")
