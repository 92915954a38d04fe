"""Writers: result tables as Parquet plus a CSV copy, and append-only logs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, csv: bool = True) -> str:
    """Overwrite ``path`` with the table as Parquet and, beside it, ``path``.csv with a header.

    The Parquet copy is written first; the CSV copy is produced from it so that the two
    never come from different evaluations of the plan.
    """
    df.write.mode("overwrite").parquet(path)
    if csv:
        written = df.sparkSession.read.parquet(path)
        written.write.mode("overwrite").option("header", True).csv(f"{path}.csv")
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append to a log table (a manifest or a quarantine list)."""
    df.write.mode("append").parquet(path)
    return path


def write_load(df: DataFrame, path: str, load: str) -> str:
    """Write the rows of one load to a folder of its own under ``path``; other loads stay as they are."""
    df.write.mode("overwrite").parquet(f"{path}/load={load}")
    return path
