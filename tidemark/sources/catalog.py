"""The catalog of configured series: normalisation, defaults, bounds and rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import bound_start
from tidemark.sources.payloads import FRED_SOURCES, IMF_SOURCES, SDMX_SOURCES, provider

STATISTICAL_SOURCES = SDMX_SOURCES + IMF_SOURCES

CATALOG_COLUMNS = ["entry_id", "panel", "source", "series_id", "name", "start_date", "end_date", "reject_reason"]


def validate_catalog(entries: DataFrame) -> DataFrame:
    """One row per configured entry with its normalised fields and a rejection reason.

    ``reject_reason`` is the first of: ``unsupported_source``, ``missing_id``,
    ``bad_date`` (a bound that is neither YYYY-MM-DD, YYYY-MM nor YYYY) and
    ``superseded`` (a later valid entry names the same panel, source and series).
    NULL means accepted.  ``dataset`` and ``series_key`` name the replies that the entry asks
    for: the FRED id and NULL, or the statistical flow and key.
    """
    src = provider(F.col("source"))
    is_fred = src.isin(*FRED_SOURCES)
    is_stat = src.isin(*STATISTICAL_SOURCES)
    series_id = F.when(is_fred, F.col("series_id")).when(
        is_stat, F.concat(F.col("flow"), F.lit("."), F.col("series_key"))
    )
    default_name = F.when(is_stat, F.concat(src, F.lit("_"), F.col("flow"))).otherwise(series_id)
    start_date = bound_start(F.col("start"))
    end_date = bound_start(F.col("end"))
    bad_bound = (F.col("start").isNotNull() & start_date.isNull()) | (F.col("end").isNotNull() & end_date.isNull())
    early_reason = (
        F.when(~F.coalesce(is_fred | is_stat, F.lit(False)), F.lit("unsupported_source"))
        .when(series_id.isNull(), F.lit("missing_id"))
        .when(bad_bound, F.lit("bad_date"))
    )
    checked = entries.select(
        "entry_id",
        "panel",
        src.alias("source"),
        series_id.alias("series_id"),
        F.when(is_stat, F.col("flow")).otherwise(series_id).alias("dataset"),
        F.when(is_stat, F.col("series_key")).alias("series_key"),
        F.coalesce(F.col("name"), default_name).alias("name"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        early_reason.alias("early_reason"),
    )
    same_series = Window.partitionBy("panel", "source", "series_id")
    latest_valid = F.max(F.when(F.col("early_reason").isNull(), F.col("entry_id"))).over(same_series)
    reason = F.coalesce(
        F.col("early_reason"), F.when(latest_valid > F.col("entry_id"), F.lit("superseded"))
    )
    return checked.select(*CATALOG_COLUMNS[:-1], reason.alias("reject_reason"), "dataset", "series_key")


def accepted_entries(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull())


def rejected_entries(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNotNull()).select(*CATALOG_COLUMNS)
