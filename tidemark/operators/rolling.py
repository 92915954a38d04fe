"""Row-counted differences, changes and trailing-frame statistics.

Lags and frames count rows, not days: ``_w1`` is seven rows back and a 252-row frame is
252 rows whatever the calendar.  A trailing statistic needs a full frame of w present
values; Spark would otherwise use partial frames, so every frame statistic is guarded by
``count(x) = w``.  Divisions use ``try_divide`` so that zero gives NULL, never infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def frame(win: Window, w: int) -> Window:
    """The current row and the w - 1 rows before it."""
    return win.rowsBetween(-(w - 1), 0)


def lag_diff(x: Column, n: int, win: Window) -> Column:
    """x[t] - x[t-n]; NULL when that row does not exist."""
    return x - F.lag(x, n).over(win)


def pct_change(x: Column, n: int, win: Window) -> Column:
    """x[t] / x[t-n] - 1 as a fraction; NULL when that row is absent or zero."""
    return F.try_divide(x, F.lag(x, n).over(win)) - F.lit(1.0)


def _full(x: Column, win: Window, w: int) -> Column:
    return F.count(x).over(frame(win, w)) == F.lit(w)


def rolling_mean(x: Column, w: int, win: Window) -> Column:
    return F.when(_full(x, win, w), F.avg(x).over(frame(win, w)))


def rolling_std(x: Column, w: int, win: Window) -> Column:
    """Population standard deviation (divide by w)."""
    return F.when(_full(x, win, w), F.stddev_pop(x).over(frame(win, w)))


def rolling_zscore(x: Column, w: int, win: Window) -> Column:
    """(x - mean) / population std over the trailing w rows; NULL for a constant frame.

    Sliding frames re-aggregate the whole frame for every row, so the guard uses the
    standard deviation itself: its central-moment update is exactly 0 when every value
    of the frame is equal, which makes ``std > 0`` the same test as ``max > min``.
    """
    f = frame(win, w)
    std = F.stddev_pop(x).over(f)
    return F.when(_full(x, win, w) & (std > 0), (x - F.avg(x).over(f)) / std)


def rolling_pct_rank(x: Column, w: int, win: Window) -> Column:
    """(below + (equal + 1) / 2) / w within the trailing w rows, the current row among the equal.

    The frame values are gathered per row (``collect_list`` over the frame) and counted
    with ``filter``; the array lives only inside this expression.
    """
    values = F.collect_list(x).over(frame(win, w))
    below = F.size(F.filter(values, lambda v: v < x))
    equal = F.size(F.filter(values, lambda v: v == x))
    # collect_list skips NULLs, so a full array means w rows and no NULL.
    full = x.isNotNull() & (F.size(values) == F.lit(w))
    return F.when(full, (below + (equal + F.lit(1.0)) / 2.0) / F.lit(float(w)))
