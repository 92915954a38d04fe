"""Small inputs with answers worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.periods import period_start
from tidemark.operators import indicators, regimes
from tidemark.operators.rolling import pct_change, rolling_pct_rank, rolling_zscore
from tidemark.sources import metadata

UTC = dt.timezone.utc


def d(day, month=1, year=2024):
    return dt.datetime(year, month, day, tzinfo=UTC)


def naive(x):
    return x.replace(tzinfo=None) if x is not None else None


def _current(spark, rows):
    return spark.createDataFrame(
        [("p", s, d(day), v) for s, day, v in rows], "panel string, series_id string, date timestamp, value double"
    )


NET_INPUTS = [
    ("RRPONTSYD", 2, 0.5),
    ("WALCL", 3, 7000.0), ("RRPONTSYD", 3, 0.75), ("WTREGEN", 3, 700.0),
    ("RRPONTSYD", 5, 0.25),
    ("WALCL", 10, 7100.0), ("RRPONTSYD", 10, 0.5), ("WTREGEN", 10, 800.0),
]


def test_net_liquidity_in_stored_units(spark):
    out = indicators.net_liquidity_raw(_current(spark, NET_INPUTS)).orderBy("date").collect()
    assert [naive(r.date).day for r in out] == [3, 5, 10]
    assert [r.net_liquidity_usa for r in out] == pytest.approx([6299.25, 6299.75, 6299.5])
    assert out[0].net_liquidity_usa_d1 is None
    assert out[1].net_liquidity_usa_d1 == pytest.approx(0.5)


def test_net_liquidity_in_millions(spark):
    units = spark.createDataFrame(
        [("p", "WALCL", "Millions of Dollars"), ("p", "RRPONTSYD", "Billions of Dollars"), ("p", "WTREGEN", "Millions")],
        "panel string, series_id string, units string",
    )
    out = indicators.net_liquidity(_current(spark, NET_INPUTS), metadata.unit_multipliers(units)).orderBy("date").collect()
    assert [r.net_liquidity_usa_millions for r in out] == pytest.approx([5550.0, 6050.0, 5800.0])
    assert [r.net_liquidity_usa_millions_d1 for r in out][1:] == pytest.approx([500.0, -250.0])
    assert out[0].net_liquidity_usa_millions_d1 is None and out[0].net_liquidity_usa_millions_w1 is None


def test_rolling_frames_of_three(spark):
    values = [1, 2, 3, 3, 3, 1, None, 4, 5, 2]
    df = spark.createDataFrame([("p", d(i + 1), None if v is None else float(v)) for i, v in enumerate(values)],
                               "panel string, date timestamp, x double")
    win = Window.partitionBy("panel").orderBy("date")
    out = df.select("date", rolling_zscore(F.col("x"), 3, win).alias("z"), rolling_pct_rank(F.col("x"), 3, win).alias("p")).orderBy("date").collect()
    z = [None, None, 1.224745, 0.707107, None, -1.414214, None, None, None, -1.336306]
    p = [None, None, 1.0, 5 / 6, 2 / 3, 1 / 3, None, None, None, 1 / 3]
    for row, ez, ep in zip(out, z, p):
        assert (row.z is None) == (ez is None) and (row.p is None) == (ep is None)
        if ez is not None:
            assert row.z == pytest.approx(ez, abs=1e-6)
        if ep is not None:
            assert row.p == pytest.approx(ep, abs=1e-12)


def test_pct_change_never_divides_by_zero(spark):
    df = spark.createDataFrame([("p", d(i + 1), v) for i, v in enumerate([100.0, 110.0, 0.0, 5.0])], "panel string, date timestamp, x double")
    win = Window.partitionBy("panel").orderBy("date")
    got = [r.c for r in df.select(pct_change(F.col("x"), 1, win).alias("c"), "date").orderBy("date").collect()]
    assert got[0] is None and got[3] is None
    assert got[1] == pytest.approx(0.1) and got[2] == pytest.approx(-1.0)


def test_period_labels(spark):
    labels = ["2024", "2024-03", "2024-Q2", "2024-02-30", "2024-W05", "2024-S1", "2023-02-29", "2024-13", "2024-02-29"]
    rows = spark.createDataFrame([(x,) for x in labels], "label string").select("label", period_start(F.col("label")).alias("s")).collect()
    got = {r.label: naive(r.s) for r in rows}
    assert got["2024"] == dt.datetime(2024, 1, 1)
    assert got["2024-03"] == dt.datetime(2024, 3, 1)
    assert got["2024-Q2"] == dt.datetime(2024, 4, 1)
    assert got["2024-02-29"] == dt.datetime(2024, 2, 29)
    for bad in ("2024-02-30", "2024-W05", "2024-S1", "2023-02-29", "2024-13"):
        assert got[bad] is None


def test_unit_multipliers(spark):
    # Unit texts as providers spell them; the last one carries a non-breaking space.
    texts = ["Billions of Dollars", "MILLIONS", "Thousands", "Trillions", "100 Million Yen", None, "  MILLIONS of dollars ", "Billions of Dollars"]
    units = spark.createDataFrame([("p", f"s{i}", t) for i, t in enumerate(texts)], "panel string, series_id string, units string")
    got = {r.series_id: (r.multiplier, r.unit_recognized) for r in metadata.unit_multipliers(units).collect()}
    assert got["s0"] == (1000.0, True) and got["s1"] == (1.0, True) and got["s2"] == (0.001, True)
    assert got["s3"] == (1.0, False) and got["s4"] == (1.0, False) and got["s5"] == (1.0, False)
    assert got["s6"] == (1.0, True) and got["s7"] == (1000.0, True)


def test_central_bank_assets_in_usd(spark):
    rows = [("WALCL", 3, 7000.0), ("ECBASSETSW", 3, 6000.0), ("DEXUSEU", 3, 1.25), ("JPNASSETS", 3, 7500.0), ("DEXJPUS", 3, 150.0),
            ("DEXJPUS", 4, 0.0)]
    out = indicators.central_bank_assets(_current(spark, rows)).orderBy("date").collect()
    assert out[0].global_cb_assets_usd_millions == pytest.approx(19500.0)
    assert out[0].ecb_usd_millions == pytest.approx(7500.0) and out[0].boj_usd_millions == pytest.approx(5000.0)
    assert out[1].boj_usd_millions is None and out[1].global_cb_assets_usd_millions is None


def test_standardize_small(spark):
    df = spark.createDataFrame([("p", d(i + 1), float(i + 1), 5.0) for i in range(3)], "panel string, date timestamp, a double, b double")
    out = regimes.standardize(df, ["a", "b"]).orderBy("date").collect()
    assert [r.s_a for r in out] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r.s_b for r in out] == [0.0, 0.0, 0.0]


def test_state_order_probabilities_and_matrix(spark):
    # Per-state mean scores -1.5, 2.0, 0.1 give regimes 2, 0, 1.
    rows = [("p", d(1), 0, 0.7, 0.1, 0.2, -1.0, -0.5), ("p", d(2), 1, 0.7, 0.1, 0.2, 1.0, 1.0), ("p", d(3), 2, 0.7, 0.1, 0.2, 0.05, 0.05)]
    df = spark.createDataFrame(rows, "panel string, date timestamp, state int, p0 double, p1 double, p2 double, netliq_z252 double, gcb_z252 double")
    order = regimes.state_order(df)
    assert order.collect()[0].order == [1, 2, 0]
    out = regimes.apply_order(df, order, ["p0", "p1", "p2"], "p_regime_").orderBy("date").collect()
    assert [r.regime for r in out] == [2, 0, 1]
    assert (out[0].p_regime_0, out[0].p_regime_1, out[0].p_regime_2) == (0.1, 0.2, 0.7)
    mat = [[0.8, 0.15, 0.05], [0.1, 0.7, 0.2], [0.3, 0.1, 0.6]]
    lit = F.array(*[F.array(*[F.lit(v) for v in r]) for r in mat])
    cells = {(r.from_regime, r.to_regime): r.p for r in regimes.regime_transition_matrix(order.withColumn("m", lit), "m").collect()}
    assert [[cells[(i, j)] for j in range(3)] for i in range(3)] == [[0.7, 0.2, 0.1], [0.1, 0.6, 0.3], [0.15, 0.05, 0.8]]


def test_unvisited_state_ranks_last(spark):
    rows = [("p", d(1), 2, 1.0, 1.0), ("p", d(2), 0, -1.0, -1.0)]
    df = spark.createDataFrame(rows, "panel string, date timestamp, state int, netliq_z252 double, gcb_z252 double")
    assert regimes.state_order(df).collect()[0].order == [2, 0, 1]


def test_best_restart_rules(spark):
    from tidemark.operators import hmm

    fits = spark.createDataFrame(
        [("p", 42, "ok", -10.0), ("p", 43, "ok", float("nan")), ("p", 44, "ok", -7.0), ("p", 45, "ok", -7.0), ("p", 46, "failed", None)],
        "panel string, seed int, status string, score double",
    )
    assert hmm.best_restart(fits).collect()[0].seed == 44


def test_smoothing_row(spark):
    from tidemark.operators import model_math as M
    import numpy as np

    got = M.smooth_rows(np.array([[1.0, 0.0, 0.0]]), 1e-3)[0]
    assert got == pytest.approx([0.998006, 0.000997, 0.000997], abs=1e-6)
    assert math.isclose(got.sum(), 1.0)
