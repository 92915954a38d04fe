"""Laws of the store and of loading: order and repeats do not matter, batches equal one
load, a replayed stream changes nothing, and the stream equals the batch load."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import frames_match
from tidemark.operators import store
from tidemark.sources import tables
from tidemark.streaming import ingest as streams

UTC = dt.timezone.utc


def test_current_state_ignores_order_and_repeats(spark, odd):
    obs = tables.observations(spark, odd)
    a = store.current_observations(obs).toPandas()
    shuffled = obs.unionByName(obs.sample(fraction=0.3, seed=1)).repartition(7).orderBy(F.rand(3))
    b = store.current_observations(shuffled).toPandas()
    assert not frames_match(a, b, keys=["panel", "series_id", "date"])


def test_full_load_resets_history(spark):
    # Made-up batches: a full load in batch 2 hides batch 1; batch 3 revises one date.
    t = lambda day: dt.datetime(2024, 1, day, tzinfo=UTC)
    rows = [
        (1, "p", "FRED", "S", t(1), 1.0, 1, 0, True, t(10)),
        (2, "p", "FRED", "S", t(5), 5.0, 1, 1, True, t(10)),
        (3, "p", "FRED", "S", t(2), 2.0, 2, 0, True, t(11)),
        (4, "p", "FRED", "S", t(3), float("nan"), 2, 1, True, t(11)),
        (5, "p", "FRED", "S", t(2), 20.0, 3, 0, False, t(12)),
        (5, "p", "FRED", "S", t(2), 20.0, 3, 0, False, t(12)),
        (6, "p", "FRED", "S", None, 9.0, 3, 1, False, t(12)),
    ]
    obs = spark.createDataFrame(rows, tables.OBSERVATIONS)
    cur = sorted((r.date.day, r.value, r.batch_id) for r in store.current_observations(obs).collect())
    assert cur == [(2, 20.0, 3)]
    dedup = sorted((r.date.day, r.value) for r in store.dedupe_keep_last(obs).collect())
    assert dedup == [(1, 1.0), (2, 20.0), (5, 5.0)]
    late = {r.obs_id: (r.prior_mark.day, r.value_changed) for r in store.late_arrivals(obs).collect()}
    assert late == {3: (5, None), 5: (5, True)}
    rev = store.revision_report(obs).collect()
    assert len(rev) == 1 and (rev[0].n_batches, rev[0].n_values, rev[0].revision) == (2, 2, 18.0)


def test_stream_high_water_mark_equals_batch(spark, sf0001):
    run = tempfile.mkdtemp(prefix="tidemark-test-hwm-")
    out = streams.run_stream_high_water_mark(spark, tables.table_path(sf0001, "observations"), f"{run}/t", f"{run}/ck")
    got = spark.read.parquet(out).toPandas()
    valid = store.clean_observations(tables.observations(spark, sf0001))
    expected = valid.groupBy("panel", "series_id").agg(
        F.max("date").alias("last_date"), F.countDistinct("obs_id").alias("n_valid")
    ).toPandas()
    assert not frames_match(got[["panel", "series_id", "last_date", "n_valid"]], expected, keys=["panel", "series_id"])


def _loads(spark, store):
    return {r["load"]: r["count"] for r in spark.read.parquet(f"{store}/bronze").groupBy("load").count().collect()}


def test_stream_keeps_replies_that_landed_at_once(spark, sf0001, tmp_path):
    # Made-up replies with one landing time, in two files and so in two micro-batches.
    at = dt.datetime(2030, 1, 1, tzinfo=UTC)
    body = '{"observations": [{"date": "2029-12-0%d", "value": "7"}]}'
    for n in (1, 2):
        row = [(900 + n, "made-up", "FRED", "WALCL", None, None, None, at, 200, body % n)]
        spark.createDataFrame(row, tables.LANDED_PAYLOADS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in/landed_payloads.parquet"))
    for name in ("observations", "catalog_entries"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"in/{name}.parquet")
    bronze = streams.run_ingest_stream(spark, str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "progress"), max_files_per_trigger=1)
    assert sorted(r.date.day for r in spark.read.parquet(bronze).collect()) == [1, 2]


def test_an_update_rewrites_only_the_groups_it_touches(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day, tzinfo=UTC)
    row = lambda n, series, day, value, batch: (n, "p", "FRED", series, at(day), value, batch, n, False, at(28))
    made_up = lambda rows: spark.createDataFrame(rows, tables.OBSERVATIONS)
    groups = streams.SeriesGroups(spark, str(tmp_path / "state"), made_up([row(i, f"S{i}", 1, 1.0, 1) for i in range(40)]))
    before = dict(groups.versions)
    touched = groups.upsert(made_up([row(90, "S3", 1, 9.0, 2), row(91, "S3", 2, 5.0, 2)]), "epoch-0")
    found = {(r.series_id, r.date.day): r.value for r in touched.collect()}
    assert found[("S3", 1)] == 9.0 and found[("S3", 2)] == 5.0 and len(found) < 10
    assert sum(before[g] != groups.versions[g] for g in before) == 1
    again = groups.upsert(made_up([row(90, "S3", 1, 9.0, 2), row(91, "S3", 2, 5.0, 2)]), "epoch-1")
    assert {(r.series_id, r.date.day): r.value for r in again.collect()} == found
    new = groups.upsert(made_up([row(92, "NEW", 1, 2.0, 3)]), "epoch-2").filter("series_id = 'NEW'")
    assert new.count() == 1 and groups.upsert(made_up([]), "epoch-3").count() == 0


def test_marks_count_a_doubled_row_once_over_micro_batches(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    for ids in ((1, 2, 63, 64), (2, 64, 65, -1)):  # made-up rows; two of them come twice
        rows = [(i, "p", "FRED", "S", at + dt.timedelta(days=i), 1.0, 1, i, False, at) for i in ids]
        spark.createDataFrame(rows, tables.OBSERVATIONS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    out = streams.run_stream_high_water_mark(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "progress"), max_files_per_trigger=1)
    assert spark.read.parquet(out).first()[1:] == ("S", (at + dt.timedelta(days=65)).replace(tzinfo=None), 6)


def test_revisions_deal_out_the_history_once(spark):
    t = lambda day: dt.datetime(2024, 1, day, tzinfo=UTC)
    delivered = [(1, 1, 1.0), (2, 2, 3.0), (3, 3, 1.0), (3, 3, 1.0), (4, 4, -0.5)]
    obs = spark.createDataFrame([(i, "p", "FRED", "S", t(1), v, b, 0, False, t(9)) for i, b, v in delivered], tables.OBSERVATIONS)
    report = store.revision_report(obs)
    assert [tuple(r)[3:] for r in report.collect()] == [(4, 3, 1.0, -0.5, -1.5)]
    assert store.revision_report(obs)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
