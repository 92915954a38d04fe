"""Queries over the stored history.  Each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as _dt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import series_stats, store
from tidemark.sources import sinks, tables
from tidemark.sources.catalog import accepted_entries, validate_catalog

# Moment used to reproduce the store as it stood in the past.
DEFAULT_AS_OF = _dt.datetime(2020, 1, 1, tzinfo=_dt.timezone.utc)
# Reports as of earlier moments need not be reproduced from a compacted history.
DEFAULT_RETENTION = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.current_observations(tables.observations(spark, tables_dir))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.clean_observations(tables.observations(spark, tables_dir))


def current_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current(spark, tables_dir)


def dedupe_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.dedupe_keep_last(tables.observations(spark, tables_dir))


def observations_as_of(spark: SparkSession, tables_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return store.observations_as_of(tables.observations(spark, tables_dir), as_of)


def compact_history(spark: SparkSession, tables_dir: str, retention: _dt.datetime = DEFAULT_RETENTION) -> DataFrame:
    return store.compact_history(tables.observations(spark, tables_dir), retention)


def run_compact_history(spark: SparkSession, tables_dir: str, store_dir: str, retention: _dt.datetime = DEFAULT_RETENTION) -> str:
    """Write the compacted history to a folder of its own and, if it gives the same current state, put it to use.

    ``history_in_use`` names the table that readers take.  It changes last, so a run that fails
    leaves the table before it in use; no stored table is altered or removed.
    """
    root = store_dir.rstrip("/")
    path = f"{root}/history-{uuid4().hex}"
    whole = tables.observations(spark, tables_dir)
    store.compact_history(whole, retention).write.parquet(path)
    mark = lambda obs: store.current_rows(obs).agg(F.count(F.lit(1)), F.sum(F.xxhash64(*whole.columns).cast("decimal(38, 0)"))).first()
    if mark(spark.read.parquet(path)) != mark(whole):
        raise RuntimeError(f"{path} gives another current state than the history it was made from")
    sinks.append_rows(spark.range(1).select(F.current_timestamp().alias("since"), F.lit(path).alias("path")), f"{root}/history_in_use")
    return path


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.high_water_mark(current(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.late_arrivals(tables.observations(spark, tables_dir))


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.revision_report(tables.observations(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.series_coverage(current(spark, tables_dir))


def stale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.stale_series(current(spark, tables_dir))


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted = accepted_entries(validate_catalog(tables.catalog_entries(spark, tables_dir)))
    return store.filter_date_range(current(spark, tables_dir), accepted)


def lag_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.series_lag_diff(current(spark, tables_dir))


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.series_pct_change(current(spark, tables_dir))


def rolling_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.series_rolling_moments(current(spark, tables_dir))


def rolling_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.series_rolling_zscore(current(spark, tables_dir))


def rolling_pct_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.series_rolling_pct_rank(current(spark, tables_dir))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_stats.approx_feature_quantiles(current(spark, tables_dir))


def approx_distinct_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = store.clean_observations(tables.observations(spark, tables_dir))
    return series_stats.approx_distinct_observations(valid)
