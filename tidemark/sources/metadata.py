"""Series metadata replies: reported units and the factor to millions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.units import unit_multiplier, unit_recognized

SERIES = ["panel", "series_id"]


def decode_units(meta: DataFrame) -> DataFrame:
    """Units of each (panel, series_id), from its latest usable metadata reply.

    A reply is usable when its status is 200 and its body is JSON.  The latest is chosen
    by ``fetched_at`` and then ``meta_id``; series without a usable reply keep a row with
    NULL ``meta_id`` and ``units``.  Units are kept exactly as written.
    """
    doc = F.try_parse_json(F.col("body"))
    rows = meta.select(
        "panel",
        "series_id",
        "meta_id",
        "fetched_at",
        ((F.col("status") == 200) & doc.isNotNull()).alias("usable"),
        F.try_variant_get(doc, "$.seriess[0].units", "string").alias("units"),
    )
    latest = rows.groupBy(*SERIES).agg(
        F.max_by(F.struct("meta_id", "units"), F.struct("usable", "fetched_at", "meta_id")).alias("w"),
        F.max("usable").alias("any_usable"),
    )
    return latest.select(
        *SERIES,
        F.when(F.col("any_usable"), F.col("w.meta_id")).alias("meta_id"),
        F.when(F.col("any_usable"), F.col("w.units")).alias("units"),
    )


def unit_multipliers(units: DataFrame) -> DataFrame:
    """Factor to millions per series from its units text, with a recognition flag."""
    return units.select(
        *SERIES,
        "units",
        unit_multiplier(F.col("units")).alias("multiplier"),
        unit_recognized(F.col("units")).alias("unit_recognized"),
    )


def unrecognised_units(multipliers: DataFrame) -> DataFrame:
    """Series whose units text was not understood and is used unscaled."""
    return multipliers.filter(~F.col("unit_recognized"))


def unit_changes(meta: DataFrame) -> DataFrame:
    """Series whose usable metadata replies report different units over time.

    ``n_spellings`` counts distinct unit texts, ``n_factors`` distinct factors to millions;
    a series with more than one factor was rescaled differently depending on which reply
    was latest, which is worth a look before trusting its history.
    """
    doc = F.try_parse_json(F.col("body"))
    usable = meta.filter((F.col("status") == 200) & doc.isNotNull()).select(
        *SERIES, "fetched_at", F.try_variant_get(doc, "$.seriess[0].units", "string").alias("units")
    ).filter(F.col("units").isNotNull())
    with_factor = usable.withColumn("multiplier", unit_multiplier(F.col("units")))
    summary = with_factor.groupBy(*SERIES).agg(
        F.countDistinct("units").alias("n_spellings"),
        F.countDistinct("multiplier").alias("n_factors"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return summary.filter(F.col("n_spellings") > 1)
