"""Stored tables: declared schemas and readers.

Every reader takes the folder that holds the tables (``<folder>/<name>.parquet``) so
the same code runs on any copy of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCAN_PARTITIONS = "tidemark.scan.partitions"

OBSERVATIONS = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("panel", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("is_snapshot", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LANDED_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("panel", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("request_start", T.StringType()),
        T.StructField("request_end", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SERIES_META = T.StructType(
    [
        T.StructField("meta_id", T.LongType()),
        T.StructField("panel", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("panel", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("flow", T.StringType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("freq", T.StringType()),
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
    ]
)

INTRADAY_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS,
    "landed_payloads": LANDED_PAYLOADS,
    "series_meta": SERIES_META,
    "catalog_entries": CATALOG_ENTRIES,
    "intraday_readings": INTRADAY_READINGS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table, fail if it lacks a declared column, cast to the declared types.

    Only the file footers are read to check the columns; casts to the stored type are
    no-ops, so the scan still prunes columns and receives pushed-down filters.
    """
    schema = SCHEMAS[name]
    df = require_columns(spark.read.parquet(table_path(tables_dir, name)), schema.fieldNames(), name)
    return ensure_parallelism(df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread the rows over ``tidemark.scan.partitions`` tasks, if the session sets that.

    It is meant for tables stored as one file, which a single task would read and decode.
    ``local_session`` sets it; without it tables are used as they scan, whatever their size.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_payloads")


def series_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_meta")


def catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_entries")


def intraday_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "intraday_readings")


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Fail early, with the missing names, when a table lacks columns a job needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df
