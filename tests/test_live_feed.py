"""The hourly feed: corrections reach later days, and neither cuts nor repeats change the table."""

import datetime as dt
import random

import duckdb

from tests.compare import frames_match
from tidemark.plans.sql import reference_sql
from tidemark.streaming import live

SCHEMA = "reading_id long, series_id string, read_at timestamp, value double"


def made_up_readings():
    """Made-up readings of nine days, out of order, with corrections, gaps and unusable rows."""
    rng, start = random.Random(2), dt.datetime(2024, 1, 1, 22)
    rows = [(0, "WALCL", start, 1000.0), (1, "WTREGEN", start, 5.0)]
    for i in range(2, 240):
        at = start + dt.timedelta(minutes=20 * rng.randrange(9 * 72))
        series = rng.choice(["RRPONTSYD"] * 8 + ["WTREGEN", "OTHER"])
        rows.append((i, series, at if i % 40 else None, rng.choice([float("nan"), None]) if i % 31 == 0 else float(rng.randrange(100))))
    return [*rows, (240, "WALCL", start, 2000.0), (241, "WALCL", start + dt.timedelta(days=5), 3000.0)]


def test_late_corrections_restarts_and_repeats(spark, tmp_path):
    rows, folder, feed = made_up_readings(), str(tmp_path / "readings"), str(tmp_path / "feed")
    parts = [rows[:100], rows[100:200], rows[90:150] + rows[200:], rows[5:6]]
    for number, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        live.run_live_net_liquidity(spark, folder, feed)
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        con.execute(f"CREATE VIEW intraday_readings AS SELECT * FROM read_parquet('{folder}/*.parquet')")
        found = live.hourly_net_liquidity(spark, feed)
        assert not frames_match(found.toPandas(), con.sql(reference_sql("live_net_liquidity")).df(), ["hour"]), number
    # the last micro-batch again, as after a crash before its checkpoint
    live.update_hours(spark.createDataFrame(parts[-1], SCHEMA), feed, 3)
    assert sorted(live.hourly_net_liquidity(spark, feed).collect()) == sorted(found.collect())
    live.run_live_net_liquidity(spark, folder, str(tmp_path / "again"))
    assert sorted(live.hourly_net_liquidity(spark, str(tmp_path / "again")).collect()) == sorted(found.collect())
