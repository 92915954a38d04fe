"""Indicator and report queries.  Each takes (spark, tables_dir) and returns a DataFrame.

The ``*_from`` variants take the current observations and metadata as DataFrames so the
same logic runs over a merged (refreshed) history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import align, indicators, lead_lag, long_timeline, reports, store
from tidemark.sources import metadata, sinks, tables


def _inputs(spark: SparkSession, tables_dir: str):
    current = store.current_observations(tables.observations(spark, tables_dir))
    multipliers = metadata.unit_multipliers(metadata.decode_units(tables.series_meta(spark, tables_dir)))
    return current, multipliers


def features_from(current: DataFrame, multipliers: DataFrame) -> DataFrame:
    return indicators.liquidity_features_single_pass(current, multipliers)


def align_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = store.current_observations(tables.observations(spark, tables_dir))
    return align.align_outer(current, store.CORE_SERIES).select("panel", "date", *store.CORE_SERIES)


def align_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = store.current_observations(tables.observations(spark, tables_dir))
    return align.align_asof(current, store.CORE_SERIES).select("panel", "date", *store.CORE_SERIES)


def net_liquidity_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = store.current_observations(tables.observations(spark, tables_dir))
    return indicators.net_liquidity_raw(current)


def net_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, multipliers = _inputs(spark, tables_dir)
    return indicators.net_liquidity(current, multipliers)


def central_bank_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = store.current_observations(tables.observations(spark, tables_dir))
    return indicators.central_bank_assets(current)


def central_bank_asset_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved central-bank assets each month: the growth of each bank's balance sheet, or exchange rates."""
    return indicators.central_bank_asset_drivers(store.current_observations(tables.observations(spark, tables_dir)))


def liquidity_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether weekly changes of net liquidity come before or after those of every other stored series."""
    current, multipliers = _inputs(spark, tables_dir)
    others = current.filter(~F.col("series_id").isin(*indicators.NET_LIQUIDITY_INPUTS))
    return lead_lag.lead_lag(indicators.net_liquidity(current, multipliers), "net_liquidity_usa_millions_w1", others)


def liquidity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    current, multipliers = _inputs(spark, tables_dir)
    return features_from(current, multipliers)


def latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_rows(net_liquidity(spark, tables_dir), "net_liquidity_usa_millions", 5)


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_seasonality(net_liquidity(spark, tables_dir), "net_liquidity_usa_millions")


def year_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    season = reports.monthly_seasonality(net_liquidity(spark, tables_dir), "net_liquidity_usa_millions")
    return reports.year_month_matrix(season)


def liquidity_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest net liquidity as each load run left it, and how it was revised since."""
    _, multipliers = _inputs(spark, tables_dir)
    newest = store.newest_by_batch(tables.observations(spark, tables_dir), indicators.NET_LIQUIDITY_INPUTS)
    return indicators.liquidity_vintages(newest, net_liquidity(spark, tables_dir), multipliers)


def long_timeline_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of the live readings, a single timeline spread over many tasks."""
    return long_timeline.long_timeline_features(tables.intraday_readings(spark, tables_dir))


def run_long_timeline(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the feature table of the live readings as Parquet and CSV."""
    return sinks.write_table(long_timeline_features(spark, tables_dir), f"{out_dir.rstrip('/')}/long_timeline_features")


def run_indicators(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the indicator tables (Parquet and CSV, in date order) and the unit report.

    The feature table is built from the written net-liquidity and central-bank tables,
    which cuts the lineage back to the raw history.
    """
    root = out_dir.rstrip("/")
    current, multipliers = _inputs(spark, tables_dir)
    sinks.write_table(metadata.unrecognised_units(multipliers), f"{root}/unrecognised_units")
    sinks.write_table(reports.sort_by_time(indicators.net_liquidity_raw(current)), f"{root}/net_liquidity_usa")
    sinks.write_table(reports.sort_by_time(indicators.net_liquidity(current, multipliers)), f"{root}/net_liquidity_usa_fixed")
    sinks.write_table(reports.sort_by_time(indicators.central_bank_assets(current)), f"{root}/global_cb_assets_usd")
    net = spark.read.parquet(f"{root}/net_liquidity_usa_fixed")
    cba = spark.read.parquet(f"{root}/global_cb_assets_usd")
    sinks.write_table(reports.sort_by_time(indicators.liquidity_features(net, cba)), f"{root}/gli_master")
    return {"features": f"{root}/gli_master"}
