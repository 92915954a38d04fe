"""Streaming queries: each runs its stream to completion in a fresh folder under the
session's work folder and returns the maintained table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_root
from tidemark.sources import tables
from tidemark.streaming import ingest as streams
from tidemark.streaming import live


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run_dir(spark, "ingest_stream")
    streams.run_ingest_stream(spark, tables_dir, f"{run}/store", f"{run}/checkpoint")
    return streams.stream_store_state(spark, tables_dir, f"{run}/store")


def stream_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run_dir(spark, "stream_high_water_mark")
    out = streams.run_stream_high_water_mark(
        spark, tables.table_path(tables_dir, "observations"), f"{run}/table", f"{run}/checkpoint"
    )
    return spark.read.parquet(out).select("panel", "series_id", "last_date", "n_valid")


def stream_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run_dir(spark, "stream_manifest")
    out = streams.run_stream_manifest(
        spark, tables.table_path(tables_dir, "landed_payloads"), f"{run}/table", f"{run}/checkpoint"
    )
    return spark.read.parquet(out).select("panel", "source", "dataset", "n_payloads", "n_ok", "n_rows", "last_landed_at")


def live_net_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing net liquidity of every hour, from the stream of live readings."""
    feed = live.run_live_net_liquidity(spark, tables.table_path(tables_dir, "intraday_readings"), _run_dir(spark, "live_net_liquidity"))
    return live.hourly_net_liquidity(spark, feed)
