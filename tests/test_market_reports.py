"""Compacted history, drivers of central-bank assets, lead and lag, and the regime strategy on small cases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_small_cases import UTC, d
from tidemark.operators import indicators, lead_lag, regimes, store
from tidemark.plans import store as store_queries
from tidemark.sources import tables


def state(df):
    return sorted(map(tuple, df.collect()))


def test_compacted_history_keeps_what_later_reports_see(spark):
    kept_from = d(1)
    day = lambda n: d(n)
    row = lambda i, date, value, batch, loaded, full=False, position=0: (i, "p", "fred", "S", date, value, batch, position, full, loaded)
    old, new = d(20, 12, 2023), d(5)
    rows = [
        row(1, day(1), 1.0, 1, old), row(2, day(1), 2.0, 2, old, full=True), row(3, day(2), 3.0, 2, old), row(4, day(3), 9.0, 1, old),
        row(5, day(2), 4.0, 3, old), row(6, day(2), 5.0, 3, old), row(7, None, 1.0, 3, old), row(8, day(1), float("nan"), 4, new, full=True), row(9, day(2), 6.0, 4, new),
    ]
    history = spark.createDataFrame([*rows, rows[5], rows[8]], tables.OBSERVATIONS)
    compact = store.compact_history(history, kept_from)
    assert sorted(r.obs_id for r in compact.collect()) == [2, 6, 8, 9]
    assert state(store.compact_history(compact, kept_from).drop("value")) == state(compact.drop("value"))
    assert state(store.current_observations(compact)) == state(store.current_observations(history))


def test_compaction_job_switches_only_to_a_history_with_the_same_state(spark, sf0001, tmp_path, monkeypatch):
    path = store_queries.run_compact_history(spark, sf0001, str(tmp_path))
    used = spark.read.parquet(f"{tmp_path}/history_in_use").collect()
    whole = tables.observations(spark, sf0001)
    assert [r.path for r in used] == [path] and spark.read.parquet(path).count() < whole.count()
    moment = dt.datetime(2026, 6, 1, tzinfo=UTC)
    assert state(store.observations_as_of(spark.read.parquet(path), moment)) == state(store.observations_as_of(whole, moment))
    monkeypatch.setattr(store, "compact_history", lambda obs, retention: obs.filter("obs_id % 2 = 0"))
    with pytest.raises(RuntimeError):
        store_queries.run_compact_history(spark, sf0001, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/history_in_use").count() == 1


def test_asset_drivers_add_up(spark):
    first = {"WALCL": 100.0, "ECBASSETSW": 50.0, "DEXUSEU": 1.0, "JPNASSETS": 200.0, "DEXJPUS": 100.0}
    later = [("ECBASSETSW", d(5), 60.0), ("DEXUSEU", d(5), 1.2), ("WALCL", d(1, 2), 90.0), ("DEXJPUS", d(1, 3), 0.0), ("DEXJPUS", d(2, 3), 50.0), ("DEXJPUS", d(1, 4), 100.0)]
    rows = [("p", s, d(2), v) for s, v in first.items()] + [("p", *r) for r in later] + [("q", "WALCL", d(2), 1.0)]
    found = {r.month: r for r in indicators.central_bank_asset_drivers(spark.createDataFrame(rows, "panel string, series_id string, date timestamp, value double")).collect()}
    parts = lambda month: [round(v, 9) if v is not None else None for v in found[month][3:]]
    assert parts(1) == [0, 11, 11, 0, 0, 22] and parts(2) == [-10, 0, 0, 0, 0, -10]
    assert parts(3) == [0, 0, 0, None, None, None] and parts(4) == [0, 0, 0, 0, -200, -200]


def test_liquidity_that_moves_first_correlates_at_its_lag(spark):
    # Made-up series: "late" repeats the indicator's sum five rows later, "flat" never moves, "new" begins after the grid.
    rng, n = np.random.default_rng(3), 80
    level = rng.normal(size=n).cumsum()
    x = np.r_[np.full(7, np.nan), level[7:] - level[:-7]]
    days = [d(1) + dt.timedelta(days=2 * i) for i in range(n)]
    grid = spark.createDataFrame([("p", t, None if np.isnan(v) else float(v)) for t, v in zip(days, x)], "panel string, date timestamp, x double")
    late = [("p", "late", t - dt.timedelta(days=1), float(v)) for t, v in zip(days[5:], level)]
    rows = late + [("p", "flat", t, 0.1) for t in days] + [("p", "new", days[-1] + dt.timedelta(days=1), 1.0), ("q", "late", days[0], 1.0)]
    others = spark.createDataFrame(rows, "panel string, series_id string, date timestamp, value double")
    found = {(r.series_id, r.lag): r for r in lead_lag.lead_lag(grid, "x", others).collect()}
    assert len(found) == 3 * 181 and {r.panel for r in found.values()} == {"p"}
    assert found["late", 5].correlation == pytest.approx(1) and found["late", 5].n_pairs == n - 12
    assert all(abs(found["late", lag].correlation) < 0.99 for lag in range(-20, 21) if lag != 5)
    assert found["flat", 0].n_pairs == n - 7 and found["flat", 0].correlation is None
    assert all(found["new", lag].n_pairs == 0 and found["new", lag].correlation is None for lag in range(-90, 91))
    assert found["late", 90].n_pairs == 0
    larger = {(r.series_id, r.lag): r.correlation for r in lead_lag.lead_lag(grid, "x", others.withColumn("value", F.col("value") * 1e200)).collect()}
    assert all(larger[k] == (None if r.correlation is None else pytest.approx(r.correlation)) for k, r in found.items())


def test_strategy_holds_euros_after_expansive_rows(spark):
    rows = [("p", d(i + 1), g, r) for i, (g, r) in enumerate([(0, 1.0), (1, 2.0), (0, 1.0), (0, 0.5), (2, 0.0), (0, 1.0), (2, 3.0)])]
    found = regimes.backtest(spark.createDataFrame(rows, "panel string, date timestamp, regime int, usd_per_eur double")).orderBy("date").collect()
    assert [r.strategy_value for r in found] == [1, 2, 2, 1, 1, 1, 3]
    assert [r.hold_value for r in found] == [1, 2, 1, 0.5, 0.5, 0.5, 1.5]
    assert [r.drawdown for r in found] == [0, 0, 0, 0.5, 0.5, 0.5, 0]
