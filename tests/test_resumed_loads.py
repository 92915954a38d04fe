"""Loads that follow the stored history, can be repeated after a crash, and what they changed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tidemark.operators import indicators, store
from tidemark.sources import  tables

KEY = ["panel", "series_id", "date"]
T = dt.datetime(2026, 10, 28, tzinfo=dt.timezone.utc)


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


class Folder:
    """A folder of made-up input tables that a test can grow."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, str(root)

    def write(self, name, rows):
        self.spark.createDataFrame(rows, tables.SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{name}.parquet")

    def current(self, store_dir):
        return {(r.series_id, r.date.day): r.value for r in self.spark.read.parquet(f"{store_dir}/current").collect()}


def reply(n, series, value, on=5):
    body = '{"observations": [{"date": "2024-01-%02d", "value": "%s"}]}' % (on, value) if value else "{}"
    return (n, "p", "FRED", series, None, None, None, dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc), 200, body)


def stored(n, series, on, value, batch):
    return (n, "p", "FRED", series, day(on), value, batch, n, False, day(20))


@pytest.fixture
def folder(spark, tmp_path):
    made = Folder(spark, tmp_path / "in")
    made.write("observations", [stored(1, "A", 1, 1.0, 1)])
    made.write("landed_payloads", [])
    made.write("catalog_entries", [(1, "p", "FRED", "A", None, None, None, None, None, None)])
    return made


def test_vintages_equal_a_rebuild_after_every_batch(spark, odd):
    obs = tables.observations(spark, odd)
    counts = obs.groupBy("panel").agg(F.countDistinct("batch_id").alias("n"), F.max(F.col("is_snapshot").cast("int")).alias("full")).filter("n between 3 and 40").orderBy(F.desc("full"), "panel")
    panels = [r.panel for r in counts.limit(2).collect()]
    obs = obs.filter(F.col("panel").isin(*panels)).cache()
    factors = spark.createDataFrame([(panels[0], "WALCL", 2.0)], "panel string, series_id string, multiplier double")
    net = lambda rows: indicators.net_liquidity(store.current_observations(rows), factors)
    newest = store.newest_by_batch(obs, indicators.NET_LIQUIDITY_INPUTS)
    found = {(r.panel, r.batch_id): r for r in indicators.liquidity_vintages(newest, net(obs), factors).collect()}
    batches = obs.groupBy("panel", "batch_id").agg(F.max("loaded_at").alias("at")).orderBy("panel", "batch_id").collect()
    assert found
    for panel, batch, at in batches[:: max(1, len(batches) // 12)] + batches[-1:]:
        last = net(obs.filter((F.col("panel") == panel) & (F.col("batch_id") <= batch))).orderBy(F.desc("date")).first()
        r = found.get((panel, batch))
        assert (r is None) == (last is None)
        if last:
            assert (r.date, r.loaded_at) == (last.date, at) and r.then_value == pytest.approx(last.net_liquidity_usa_millions)
    for panel in panels:
        assert max((r for r in found.values() if r.panel == panel), key=lambda r: r.batch_id).revision == 0
