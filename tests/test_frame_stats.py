"""The vectorised trailing-frame statistics equal Spark's window-expression forms."""

import datetime as dt
import tracemalloc

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import frames_match
from tidemark.operators.frame_stats import FrameStat, add_frame_stats, trailing
from tidemark.operators.rolling import rolling_mean, rolling_pct_rank, rolling_std, rolling_zscore

UTC = dt.timezone.utc


def test_vectorised_equals_window_expressions(spark):
    rng = np.random.default_rng(11)
    rows = []
    for key, n in (("a", 40), ("b", 7), ("c", 25)):
        x = np.round(rng.normal(size=n) * 3)          # ties on purpose
        for i, v in enumerate(x):
            value = None if (key == "a" and i in (12, 30)) else float(v)
            if key == "c" and 5 <= i < 15:
                value = 2.0                           # a constant stretch
            rows.append((key, dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(days=i), value))
    df = spark.createDataFrame(rows, "k string, date timestamp, x double")
    win = Window.partitionBy("k").orderBy("date")
    x = F.col("x")
    expected = df.select(
        "k", "date", "x",
        rolling_mean(x, 5, win).alias("m"), rolling_std(x, 5, win).alias("s"),
        rolling_zscore(x, 5, win).alias("z"), rolling_pct_rank(x, 5, win).alias("p"),
    ).toPandas()
    specs = [FrameStat("m", "x", 5, "mean"), FrameStat("s", "x", 5, "std"), FrameStat("z", "x", 5, "z"), FrameStat("p", "x", 5, "pct")]
    got = add_frame_stats(df, ["k"], specs).toPandas()
    assert not frames_match(got, expected, keys=["k", "date"], rel=1e-9, abs_=1e-12)


def test_row_blocks_equal_whole_timelines(spark):
    rng = np.random.default_rng(12)
    rows = []
    for key, n in (("a", 230), ("b", 9), ("c", 61)):
        for i in range(n):
            value = None if (key == "a" and i % 37 == 5) else float(np.round(rng.normal() * 4))
            rows.append((key, dt.datetime(2019, 12, 1, tzinfo=UTC) + dt.timedelta(days=i), value))
    df = spark.createDataFrame(rows, "k string, date timestamp, x double")
    specs = [FrameStat("z", "x", 20, "z"), FrameStat("p", "x", 20, "pct"), FrameStat("m", "x", 7, "mean")]
    whole = add_frame_stats(df, ["k"], specs).toPandas()
    blocked = add_frame_stats(df, ["k"], specs, block_rows=25, bucket="month").toPandas()
    assert not frames_match(blocked, whole, keys=["k", "date"], rel=1e-12, abs_=1e-12)


def test_frames_are_not_copied():
    x = np.random.default_rng(13).normal(size=4_000)
    for stat in ("mean", "std", "z", "pct"):
        tracemalloc.start()
        found = trailing(x, 252, stat)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert np.isfinite(found[251:]).all() and peak < 3_000_000       # all frames as numbers: 7.6 MB


def test_small_moves_on_a_high_level_keep_their_digits():
    moves = np.random.default_rng(14).integers(-4, 5, 300) / 8.0
    for stat in ("std", "z", "pct"):
        np.testing.assert_allclose(trailing(moves + 2.0**40, 90, stat), trailing(moves, 90, stat), rtol=1e-3, atol=1e-3)
    assert np.isnan(trailing(np.full(100, 0.1), 90, "z")).all()
