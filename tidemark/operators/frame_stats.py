"""Trailing-frame statistics per timeline in one vectorised pass.

Spark evaluates a sliding ROWS frame by re-aggregating the whole frame for every row
(O(rows x w) through interpreted aggregate buffers), which dominates the feature table
at w = 252.  Here each timeline (one row per date after deduplication, so bounded by its
calendar span) is handed to NumPy as one Arrow batch and every statistic is computed
for many frames at once.  The semantics are those of the expression
forms in ``rolling``: a frame is the current row and the w - 1 rows before it, and a
statistic is NULL unless the frame holds w present values; z-scores are NULL for a
constant frame.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.operators.align import spread_by_key

# Workers need not have this package installed: ship this module inside the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATS = ("mean", "std", "z", "pct")


@dataclass(frozen=True)
class FrameStat:
    """Output column ``name`` = statistic ``stat`` of ``column`` over trailing ``w`` rows."""

    name: str
    column: str
    w: int
    stat: str


def _holding(flags: np.ndarray, w: int) -> np.ndarray:
    """How many of the ``w`` rows of every frame are flagged."""
    upto = np.concatenate([[0], np.cumsum(flags)])
    return upto[w:] - upto[:-w]


def _count(flags: np.ndarray) -> np.ndarray:
    """True values per column, summed as bytes of at most 255 rows at a time."""
    return sum(np.add.reduce(flags[i : i + 255].view(np.uint8), axis=0, dtype=np.uint8).astype(float) for i in range(0, len(flags), 255))


def _moments(x: np.ndarray, w: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of every frame of ``w`` rows and its squared deviations from the frame's mean.

    Frames of 1, 2, 4, ... rows are each joined from two neighbours, and frames of ``w`` rows from
    those.  Nothing is subtracted from a longer sum, so no digits get lost.
    """
    def joined(one, n, other, m):
        apart = other[0] / m - one[0] / n
        return one[0] + other[0], one[1] + other[1] + apart**2 * (n * m / (n + m))

    part, size, found, held = (x, np.zeros(len(x))), 1, None, 0
    while held < w:
        if w & size:
            nxt = tuple(a[held : held + len(x) - w + 1] for a in part)
            found = joined(found, held, nxt, size) if held else nxt
            held += size
        part = joined(tuple(a[:-size] for a in part), size, tuple(a[size:] for a in part), size)
        size *= 2
    return found


def trailing(x: np.ndarray, w: int, stat: str, at_once: int = 4_000) -> np.ndarray:
    """One statistic over every trailing frame of ``x`` (NaN marks a missing value), ``at_once`` frames at a time."""
    if stat not in STATS:
        raise ValueError(f"unknown statistic {stat!r}")
    if len(x) >= at_once + w:
        parts = [trailing(x[max(at - w + 1, 0) : at + at_once], w, stat, at_once + w)[min(at, w - 1) :] for at in range(0, len(x), at_once)]
        return np.concatenate(parts)
    out = np.full(len(x), np.nan)
    if len(x) < w:
        return out
    cur = x[w - 1 :]
    with np.errstate(all="ignore"):
        if stat == "pct":
            frames = sliding_window_view(x, len(cur))            # the i-th row of every frame
            val = (_count(frames < cur) + (_count(frames == cur) + 1) / 2.0) / w
        elif stat == "mean":
            val = sliding_window_view(x, w).mean(axis=1)
        else:
            total, squares = _moments(x, w)
            val = np.where(np.isfinite(total), np.sqrt(squares / w), np.nan)
            if stat == "z":
                val = np.where(val > 0, (cur - total / w) / val, np.nan)
    out[w - 1 :] = np.where(_holding(np.isnan(x), w) == 0, val, np.nan)
    return out


def add_frame_stats(df: DataFrame, keys, specs, order_col: str = "date", block_rows: int | None = None,
                    bucket: str = "year", prepartitioned: bool = False) -> DataFrame:
    """Append one double column per spec, computed per timeline ordered by ``order_col``.

    With ``block_rows`` set, a timeline is processed in blocks of that many rows (see
    ``row_blocks``) so that no task holds a whole timeline; without it, a task holds
    one timeline.  ``prepartitioned`` says that ``df`` is already hash-partitioned by
    ``keys`` (for example by ``spread_by_key``), so no second shuffle is added.
    """
    specs = list(specs)
    keys = list(keys)
    out_cols = df.columns + [s.name for s in specs]
    if block_rows is None:
        schema = T.StructType(list(df.schema.fields) + [T.StructField(s.name, T.DoubleType()) for s in specs])
        source = df if prepartitioned else spread_by_key(df, keys)
        return source.groupBy(*keys).applyInPandas(stats_runner(specs, order_col, out_cols, None), schema)
    context = max(s.w for s in specs) - 1
    blocked = row_blocks(df, keys, order_col, block_rows, context, bucket)
    schema = T.StructType(
        list(blocked.schema.fields) + [T.StructField(s.name, T.DoubleType()) for s in specs]
    )
    runner = stats_runner(specs, "_row", blocked.columns + [s.name for s in specs], "_context")
    done = spread_by_key(blocked, keys + ["_block"]).groupBy(*keys, "_block").applyInPandas(runner, schema)
    return done.select(*out_cols)


def stats_runner(specs, order_col, out_cols, context_col):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col, kind="mergesort").reset_index(drop=True)
        values = {}
        for s in specs:
            if s.column not in values:
                values[s.column] = pdf[s.column].to_numpy(dtype=float, na_value=np.nan)
            pdf[s.name] = trailing(values[s.column], s.w, s.stat)
        if context_col is not None:
            pdf = pdf[~pdf[context_col].astype(bool)]
        return pdf[out_cols]

    return run


def row_blocks(df: DataFrame, keys, order_col: str, block_rows: int, context: int, bucket: str = "year") -> DataFrame:
    """Cut each timeline into blocks of ``block_rows`` rows plus ``context`` rows of the previous block.

    Rows are numbered without a timeline-wide window: rows are counted per time bucket
    (an aggregation), bucket offsets are summed over the small per-bucket summary, and
    each row's number is its bucket offset plus its rank inside the bucket.  Context
    rows are copies flagged ``_context`` so that a block can evaluate frames that reach
    back into the previous block; the columns ``_row`` and ``_block`` are added.
    """
    if block_rows <= context:
        raise ValueError("block_rows must exceed the frame context")
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    keys = list(keys)
    b = F.date_trunc(bucket, F.col(order_col)).alias("_bucket")
    with_bucket = df.select("*", b)
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(order_col)) - 1
    numbered = with_bucket.join(offsets, keys + ["_bucket"]).select(
        *df.columns, (F.col("_offset") + rank).alias("_row")
    )
    own = numbered.select("*", F.floor(F.col("_row") / block_rows).alias("_block"), F.lit(False).alias("_context"))
    tail = numbered.filter(F.col("_row") % block_rows >= block_rows - context).select(
        "*", (F.floor(F.col("_row") / block_rows) + 1).alias("_block"), F.lit(True).alias("_context")
    )
    return own.unionByName(tail)
