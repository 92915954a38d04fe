"""Hourly net liquidity kept up to date while readings and their corrections stream in.

The folder of a feed holds its checkpoint and three tables: the winning readings, the last values
of each day and the hourly rows.  A micro-batch writes whole days under its own number and the
largest number of a day counts, so a repeated micro-batch writes over its own rows only.  It
reads the days that it touches and those that begin with another value since; all others stay.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import live
from tidemark.operators.indicators import NET_LIQUIDITY_INPUTS
from tidemark.operators.store import keep_last
from tidemark.session import cut_lineage
from tidemark.sources import tables
from tidemark.streaming.ingest import _run, stream_source

SCHEMAS = {
    "readings": "series_id string, read_at timestamp, reading_id long, value double, epoch long, day int",
    "closing": ", ".join(f"{s} double" for s in NET_LIQUIDITY_INPUTS) + ", epoch long, day int",
    "hours": "hour timestamp, open double, high double, low double, close double, n_moments long, epoch long, day int",
}


def _stored(spark: SparkSession, root: str, name: str, until: int | None = None, days: list[int] | None = None) -> DataFrame:
    """Newest rows of each day (or of ``days``), as they were after micro-batch ``until``."""
    try:
        rows = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}")
    except AnalysisException:  # nothing written yet
        rows = spark.createDataFrame([], SCHEMAS[name])
    if until is not None:
        rows = rows.filter(F.col("epoch") <= until)
    if days is not None:
        rows = rows.filter(F.col("day").isin(days))
    newest = rows.groupBy("day").agg(F.max("epoch").alias("epoch"))
    return rows.join(newest, ["day", "epoch"]).drop("epoch")


def _write(rows: DataFrame, root: str, name: str, epoch: int) -> None:
    rows.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{root}/{name}/epoch={epoch}")


def _days(rows: DataFrame) -> list[int]:
    return [r.day for r in rows.select("day").distinct().collect()]


def update_hours(readings: DataFrame, root: str, epoch: int) -> None:
    """Bring the stored tables up to date with the readings of one micro-batch."""
    spark, fresh = readings.sparkSession, cut_lineage(live.winners(readings))
    touched = _days(fresh)
    if not touched:
        return
    merged = _stored(spark, root, "readings", epoch - 1, touched).unionByName(fresh)
    _write(keep_last(merged, live.READING, ["reading_id", "value"], ["reading_id"]), root, "readings", epoch)
    _write(live.closing_values(_stored(spark, root, "readings", epoch, touched)), root, "closing", epoch)
    was, now = (live.opening_values(_stored(spark, root, "closing", until)) for until in (epoch - 1, epoch))
    moved = now.join(was.withColumnRenamed("held", "before"), "day", "left").filter(~F.col("held").eqNullSafe(F.col("before")))
    changed = sorted({*touched, *_days(moved)})
    _write(live.hourly(_stored(spark, root, "readings", epoch, changed), now), root, "hours", epoch)


def run_live_net_liquidity(spark: SparkSession, readings_path: str, feed_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Take in all readings not yet seen, then stop; returns the folder of the feed."""
    root = feed_dir.rstrip("/")
    source = stream_source(spark, readings_path, tables.INTRADAY_READINGS, max_files_per_trigger)
    query = (
        source.writeStream.foreachBatch(lambda batch, epoch: update_hours(batch, root, epoch))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return root


def hourly_net_liquidity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The hourly table of a feed."""
    return _stored(spark, feed_dir.rstrip("/"), "hours").select("hour", "open", "high", "low", "close", "n_moments")
