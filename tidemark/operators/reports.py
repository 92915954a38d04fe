"""Report tables over net liquidity: latest rows, monthly seasonality, year x month matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import utc_date

MONTHS = list(range(1, 13))


def sort_by_time(df: DataFrame, keys=("panel",)) -> DataFrame:
    """Rows in ascending date order per key, for written output (windows order themselves)."""
    return df.orderBy(*keys, "date")


def latest_rows(df: DataFrame, value_col: str, n: int = 5, keys=("panel",)) -> DataFrame:
    """The n most recent rows per key with recency 1 for the latest date.

    ``row_number() <= n`` lets Spark keep only the top n per key in each partition before
    the shuffle (a window group limit), so the sort never sees the whole history.
    """
    recency = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("date").desc()))
    return (
        df.select(*keys, "date", value_col, recency.alias("recency"))
        .filter(F.col("recency") <= n)
        .select(*keys, "date", value_col, F.col("recency").cast("int").alias("recency"))
    )


def monthly_seasonality(df: DataFrame, value_col: str, keys=("panel",)) -> DataFrame:
    """Mean of the indicator per key, year and calendar month (UTC)."""
    day = utc_date(F.col("date"))
    return df.groupBy(*keys, F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.avg(value_col).alias("avg_net_liquidity"), F.count(F.lit(1)).alias("n_rows")
    )


def year_month_matrix(seasonality: DataFrame, keys=("panel",)) -> DataFrame:
    """One row per key and year, one column per month (m01..m12)."""
    cells = [F.max(F.when(F.col("month") == m, F.col("avg_net_liquidity"))).alias(f"m{m:02d}") for m in MONTHS]
    return seasonality.groupBy(*keys, "year").agg(*cells)
