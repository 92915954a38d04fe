"""The stored observation history (bronze) and views over it.

Bronze is append-only: every load run writes its own batch with ``batch_id`` (later is
larger), ``position`` (row order in the batch) and ``is_snapshot`` (a full load that
replaces the series' history).  The current value of a (panel, series, date) is
therefore an aggregation, never an in-place update.

Scale notes: all heavy steps are hash aggregations keyed by (panel, series_id, date), so
repeated deliveries of one hot series collapse in the map-side partial aggregation
before any shuffle.  Per-series summaries (snapshot marks, batch marks) have one row per
series or per (series, batch) and are joined back; adaptive execution broadcasts them
when their measured size is small and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import days_between
from tidemark.functions.values import is_finite

SERIES = ["panel", "series_id"]
SERIES_DATE = ["panel", "series_id", "date"]
ARRIVAL = ["batch_id", "position"]

# The seven input series of the liquidity indicators, exact ids.
CORE_SERIES = ("WALCL", "RRPONTSYD", "WTREGEN", "ECBASSETSW", "JPNASSETS", "DEXJPUS", "DEXUSEU")


def union_by_name(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union matched by column name; columns absent on one side become NULL."""
    return old.unionByName(new, allowMissingColumns=True)


def clean_observations(obs: DataFrame) -> DataFrame:
    """Rows with a date and a finite value; every column and every repeat kept."""
    return obs.filter(F.col("date").isNotNull() & is_finite(F.col("value")))


def keep_last(rows: DataFrame, keys, carried, order=ARRIVAL) -> DataFrame:
    """One row per ``keys``: the ``carried`` columns of the row with the largest ``order``."""
    winner = F.max_by(F.struct(*carried), F.struct(*order))
    return rows.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in carried])


def snapshot_marks(obs: DataFrame) -> DataFrame:
    """Per series, the latest full-load batch (rows of earlier batches no longer count)."""
    return obs.filter(F.col("is_snapshot")).groupBy(*SERIES).agg(F.max("batch_id").alias("snapshot_batch"))


def current_observations(obs: DataFrame) -> DataFrame:
    """Current state: one value per (panel, series_id, date), honouring full loads.

    Among rows of the latest full load and later batches, the row with the largest
    (batch_id, position) wins.  The result does not depend on row order or repeats.

    The history is reduced to each date's latest row before it meets the marks: a date is
    gone exactly if its latest row is older than the full load, and a series that was
    delivered again and again never crosses the network whole.
    """
    won = keep_last(clean_observations(obs), SERIES_DATE, ["source", "value", "batch_id"])
    won = won.join(snapshot_marks(obs), SERIES, "left")
    won = won.filter(F.col("snapshot_batch").isNull() | (F.col("batch_id") >= F.col("snapshot_batch")))
    return won.select("panel", "series_id", "source", "date", "value", "batch_id")


def dedupe_keep_last(obs: DataFrame) -> DataFrame:
    """Keep-last per (panel, series_id, date) across all batches, full loads ignored."""
    won = keep_last(clean_observations(obs), SERIES_DATE, ["value", "batch_id", "position"])
    return won.select("panel", "series_id", "date", "value", "batch_id", "position")


def observations_as_of(obs: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """The current state as it stood at ``as_of``: later batches do not exist for it."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return current_observations(obs.filter(F.col("loaded_at") <= F.lit(as_of)))


def current_rows(obs: DataFrame) -> DataFrame:
    """The stored rows behind the current state, whole; of rows that arrived as one, the larger ``obs_id``."""
    carried = [c for c in obs.columns if c not in SERIES_DATE]
    won = keep_last(clean_observations(obs), SERIES_DATE, carried, [*ARRIVAL, "obs_id"]).join(snapshot_marks(obs), SERIES, "left")
    return won.filter(F.col("snapshot_batch").isNull() | (F.col("batch_id") >= F.col("snapshot_batch"))).select(*obs.columns)


def compact_history(obs: DataFrame, retention: _dt.datetime) -> DataFrame:
    """The stored rows that a report as of ``retention`` or later can see, each once and unchanged.

    Of the rows loaded until then only those of the state at that moment stay.  Later rows all stay,
    unusable ones too: their full loads still replace what came before.
    """
    until = F.col("loaded_at") <= F.lit(retention)
    return current_rows(obs.filter(until)).unionByName(obs.filter(~until).dropDuplicates(["obs_id"]))


def high_water_mark(current: DataFrame) -> DataFrame:
    """Latest stored date and row count per series of the current state."""
    return current.groupBy(*SERIES).agg(F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows"))


def late_arrivals(obs: DataFrame) -> DataFrame:
    """Rows delivered for dates at or before what earlier batches had already delivered.

    ``prior_mark`` is the latest valid date of the series in earlier batches.
    ``value_changed`` says whether an earlier batch holds a different value for the same
    date (NULL when no earlier batch holds that date).
    """
    valid = clean_observations(obs)
    batch_last = valid.groupBy(*SERIES, "batch_id").agg(F.max("date").alias("batch_last"))
    earlier_batches = Window.partitionBy(*SERIES).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = batch_last.select(*SERIES, "batch_id", F.max("batch_last").over(earlier_batches).alias("prior_mark"))

    # Earlier deliveries of the same date: batch_id strictly smaller.
    same_date_before = Window.partitionBy(*SERIES_DATE).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    with_earlier = valid.select(
        "obs_id", *SERIES_DATE, "batch_id", "value",
        F.min("value").over(same_date_before).alias("prev_min"),
        F.max("value").over(same_date_before).alias("prev_max"),
    )
    late = with_earlier.join(marks, [*SERIES, "batch_id"]).filter(
        F.col("prior_mark").isNotNull() & (F.col("date") <= F.col("prior_mark"))
    )
    changed = F.when(
        F.col("prev_min").isNotNull(), (F.col("prev_min") != F.col("value")) | (F.col("prev_max") != F.col("value"))
    )
    return (
        late.select("obs_id", *SERIES_DATE, "batch_id", "prior_mark", changed.alias("value_changed"))
        .dropDuplicates(["panel", "series_id", "date", "obs_id"])
        .select("obs_id", "panel", "series_id", "date", "batch_id", "prior_mark", "value_changed")
    )


def revision_report(obs: DataFrame) -> DataFrame:
    """For each series date delivered by two or more batches: how often and how much it moved.

    All rows of a series date are brought together once; every count below then works in place.
    A second distinct count would deal them out again, so the few different values are gathered.
    """
    together = clean_observations(obs).select(*SERIES_DATE, *ARRIVAL, "value").repartition(*SERIES_DATE)
    delivered = together.groupBy(*SERIES_DATE, "batch_id", "value").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    summary = delivered.groupBy(*SERIES_DATE).agg(
        F.countDistinct("batch_id").alias("n_batches"),
        F.size(F.collect_set("value")).cast("long").alias("n_values"),
        F.min_by("value", F.struct("batch_id", "first")).alias("first_value"),
        F.max_by("value", F.struct("batch_id", "last")).alias("last_value"),
    )
    return summary.filter(F.col("n_batches") >= 2).select(
        *SERIES_DATE, "n_batches", "n_values", "first_value", "last_value",
        (F.col("last_value") - F.col("first_value")).alias("revision"),
    )


def newest_by_batch(obs: DataFrame, series_ids) -> DataFrame:
    """Newest date and its value of each series as every batch of its panel left them.

    One row per (panel, batch_id) with ``loaded_at`` and, per series, a struct (date, value), NULL
    where the series had no current row then.  Later batches change no earlier row.

    The history is reduced to one row per series and batch before anything is ordered.  A full
    load starts a series anew, so running maxima over (date, arrival) restart there.
    """
    arrived = F.struct("date", *ARRIVAL, "value")
    usable = F.col("date").isNotNull() & is_finite(F.col("value"))
    batches = obs.groupBy("panel", "batch_id").agg(F.max("loaded_at").alias("loaded_at"))
    own = obs.filter(F.col("series_id").isin(*series_ids)).groupBy(*SERIES, "batch_id").agg(
        F.max(F.when(usable, arrived)).alias("newest"), F.max(F.when(F.col("is_snapshot"), F.col("batch_id"))).alias("full_load")
    )
    upto = lambda *keys: Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    own = own.withColumn("full_load", F.max("full_load").over(upto(*SERIES)))
    own = own.withColumn("newest", F.max("newest").over(upto(*SERIES, "full_load")))
    state = F.struct(F.col("newest.date").alias("date"), F.col("newest.value").alias("value"))
    wide = own.groupBy("panel", "batch_id").agg(*[F.max(F.when(F.col("series_id") == s, state)).alias(s) for s in series_ids])
    joined = batches.join(wide, ["panel", "batch_id"], "left")
    return joined.select("panel", "batch_id", "loaded_at", *[F.last(s, ignorenulls=True).over(upto("panel")).alias(s) for s in series_ids])


def series_coverage(current: DataFrame) -> DataFrame:
    """First and last date, row count and largest calendar gap of each current series."""
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    gaps = current.select(*SERIES, "date", days_between(F.lag("date").over(by_date), F.col("date")).alias("gap"))
    return gaps.groupBy(*SERIES).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def stale_series(current: DataFrame, core=CORE_SERIES) -> DataFrame:
    """How many days each core series lags the freshest core series of its panel."""
    last = current.filter(F.col("series_id").isin(*core)).groupBy(*SERIES).agg(F.max("date").alias("last_date"))
    panel_last = F.max("last_date").over(Window.partitionBy("panel"))
    return last.select(*SERIES, "last_date", panel_last.alias("panel_last_date")).withColumn(
        "lag_days", days_between(F.col("last_date"), F.col("panel_last_date")).cast("int")
    )


def filter_date_range(current: DataFrame, accepted: DataFrame) -> DataFrame:
    """Current rows of configured series within the entry's inclusive, optional bounds."""
    c = current.alias("c")
    e = accepted.alias("e")
    cond = (
        (F.col("c.panel") == F.col("e.panel"))
        & (F.col("c.series_id") == F.col("e.series_id"))
        & (F.col("e.start_date").isNull() | (F.col("c.date") >= F.col("e.start_date")))
        & (F.col("e.end_date").isNull() | (F.col("c.date") <= F.col("e.end_date")))
    )
    return c.join(e, cond, "left_semi").select("panel", "series_id", "date", "value")
