"""Decoders for landed provider replies.

Each reply body is parsed once into a VARIANT.  The decoders build an array of typed
observation structs per reply with higher-order functions (no Python, no per-row
UDF), so the same expressions serve batch jobs, streaming jobs and per-reply counts.
Three dialects are understood:

* FRED: ``observations[]`` of ``{date, value}`` texts.
* SDMX-JSON (ECB, BIS): ``dataSets[0].series{key: {observations{index: value}}}`` with
  period labels in the time dimension of ``structure.dimensions.observation``.
* IMF CompactData: ``CompactData.DataSet.Series`` and each ``Obs`` as an object or an
  array, attributes written with or without a leading '@'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import iso_day, period_start
from tidemark.functions.values import decimal_from_text

# Providers the decoders understand, by dialect.
FRED_SOURCES = ("FRED",)
SDMX_SOURCES = ("ECB", "BIS")
IMF_SOURCES = ("IMF",)
SUPPORTED_SOURCES = FRED_SOURCES + SDMX_SOURCES + IMF_SOURCES

# Names a time dimension may carry in SDMX-JSON structures, in order of preference.
TIME_DIMENSION_IDS = ("TIME_PERIOD", "TIME", "PERIOD")


def provider(source: Column) -> Column:
    """Provider name as compared everywhere: trimmed and upper-cased."""
    return F.upper(F.trim(source))


def _as_list(v: Column) -> Column:
    """A variant that is an array, or a lone value wrapped in a one-element array."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(v.isNull(), F.lit(None)).otherwise(F.coalesce(arr, F.array(v)))


def _scalar_text(v: Column) -> Column:
    """Text of a scalar variant; NULL for JSON null, arrays and objects."""
    is_container = F.try_variant_get(v, "$", "array<variant>").isNotNull() | F.try_variant_get(
        v, "$", "map<string,variant>"
    ).isNotNull()
    return F.when(~is_container, F.try_variant_get(v, "$", "string"))


def with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Add ``provider`` and the parsed body ``doc`` (NULL when the body is not JSON)."""
    return payloads.withColumn("provider", provider(F.col("source"))).withColumn(
        "doc", F.try_parse_json(F.col("body"))
    )


def _usable(dialect_sources) -> Column:
    return (F.col("status") == 200) & F.col("provider").isin(*dialect_sources) & F.col("doc").isNotNull()


# ---------------------------------------------------------------- FRED

def fred_rows(doc: Column) -> Column:
    """array<struct<element, date, value>> of the usable observations of a FRED reply.

    The observation list is cast to structs in one native VARIANT cast; only when that
    cast fails (an element that is not an object) are elements read one by one.
    """

    def row(i, date_text, value_text):
        return F.struct(i.alias("element"), iso_day(date_text).alias("date"), decimal_from_text(value_text).alias("value"))

    typed = F.try_variant_get(doc, "$.observations", "array<struct<date:string,value:string>>")
    fast = F.transform(typed, lambda o, i: row(i, o["date"], o["value"]))
    loose = F.transform(
        F.try_variant_get(doc, "$.observations", "array<variant>"),
        lambda o, i: row(
            i,
            F.try_variant_get(o, "$.date", "string"),
            _scalar_text(F.try_variant_get(o, "$.value", "variant")),
        ),
    )
    rows = F.coalesce(fast, loose)
    return F.filter(rows, lambda r: r["date"].isNotNull() & r["value"].isNotNull())


def decode_fred(payloads: DataFrame) -> DataFrame:
    """One row per usable observation of each status-200 FRED reply."""
    p = with_parsed_body(payloads).filter(_usable(FRED_SOURCES))
    return p.select(
        "payload_id", "panel", F.col("dataset").alias("series_id"), F.inline(fred_rows(F.col("doc")))
    ).select(
        "payload_id",
        F.col("element").cast("int").alias("element"),
        "panel",
        "series_id",
        "date",
        "value",
    )


# ---------------------------------------------------------------- SDMX-JSON

def _sdmx_time_dimension(doc: Column) -> tuple[Column, Column]:
    """(0-based position of the time dimension, array of its value ids); NULLs if none."""
    dims = F.try_variant_get(doc, "$.structure.dimensions.observation", "array<variant>")
    ids = F.transform(dims, lambda d: F.try_variant_get(d, "$.id", "string"))
    hits = F.transform(ids, lambda i: F.coalesce(i.isin(*TIME_DIMENSION_IDS), F.lit(False)))
    pos = F.array_position(hits, True)
    t = F.when(pos > 0, pos - 1)
    values = F.try_variant_get(F.get(dims, t.cast("int")), "$.values", "array<variant>")
    labels = F.transform(values, lambda v: F.try_variant_get(v, "$.id", "string"))
    return t, labels


def sdmx_labels(doc: Column) -> Column:
    """Every period label of the chosen time dimension."""
    return _sdmx_time_dimension(doc)[1]


def _first_or_self(v: Column) -> Column:
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(arr.isNotNull(), _scalar_text(F.get(arr, 0))).otherwise(_scalar_text(v))


def sdmx_rows(doc: Column) -> Column:
    """array<struct<body_series, obs_key, date, value>> of the usable observations."""
    t, labels = _sdmx_time_dimension(doc)
    series = F.try_variant_get(doc, "$.dataSets[0].series", "map<string,variant>")

    def per_series(s):
        observations = F.try_variant_get(s["value"], "$.observations", "map<string,variant>")

        def per_obs(o):
            part = F.get(F.split(o["key"], ":"), t.cast("int"))
            label = F.get(labels, part.try_cast("int"))
            return F.struct(
                s["key"].alias("body_series"),
                o["key"].alias("obs_key"),
                period_start(label).alias("date"),
                decimal_from_text(_first_or_self(o["value"])).alias("value"),
            )

        return F.transform(F.map_entries(observations), per_obs)

    rows = F.flatten(F.transform(F.map_entries(series), per_series))
    usable = F.when(t.isNotNull(), rows)
    return F.filter(usable, lambda r: r["date"].isNotNull() & r["value"].isNotNull())


def decode_sdmx(payloads: DataFrame) -> DataFrame:
    """One row per usable observation of each status-200 ECB or BIS reply.

    ``series_id`` keeps the reply series' own key: ``dataset.series_key#series``.
    """
    p = with_parsed_body(payloads).filter(_usable(SDMX_SOURCES))
    return p.select(
        "payload_id", "panel", F.col("provider").alias("source"), "dataset", "series_key",
        F.inline(sdmx_rows(F.col("doc"))),
    ).select(
        "payload_id",
        "body_series",
        "obs_key",
        "panel",
        "source",
        F.concat(F.col("dataset"), F.lit("."), F.col("series_key"), F.lit("#"), F.col("body_series")).alias(
            "series_id"
        ),
        "date",
        "value",
    )


# ---------------------------------------------------------------- IMF CompactData

def _attribute(o: Column, name: str) -> Column:
    """``@name`` when the key is present (even if null), else ``name``."""
    at = F.try_variant_get(o, f'$["@{name}"]', "variant")
    plain = F.try_variant_get(o, f'$["{name}"]', "variant")
    return F.when(at.isNotNull(), at).otherwise(plain)


def imf_periods(doc: Column) -> Column:
    """Every period text of every observation, usable or not."""
    series = _as_list(F.try_variant_get(doc, "$.CompactData.DataSet.Series", "variant"))
    per_series = F.transform(
        series,
        lambda s: F.transform(
            _as_list(F.try_variant_get(s, "$.Obs", "variant")),
            lambda o: _scalar_text(_attribute(o, "TIME_PERIOD")),
        ),
    )
    return F.flatten(per_series)


def imf_rows(doc: Column) -> Column:
    """array<struct<series_index, obs_index, date, value>> of the usable observations."""
    series = _as_list(F.try_variant_get(doc, "$.CompactData.DataSet.Series", "variant"))

    def per_series(s, i):
        return F.transform(
            _as_list(F.try_variant_get(s, "$.Obs", "variant")),
            lambda o, j: F.struct(
                i.alias("series_index"),
                j.alias("obs_index"),
                period_start(_scalar_text(_attribute(o, "TIME_PERIOD"))).alias("date"),
                decimal_from_text(_scalar_text(_attribute(o, "OBS_VALUE"))).alias("value"),
            ),
        )

    rows = F.flatten(F.transform(series, per_series))
    return F.filter(rows, lambda r: r["date"].isNotNull() & r["value"].isNotNull())


def decode_imf(payloads: DataFrame) -> DataFrame:
    """One row per usable observation of each status-200 IMF reply."""
    p = with_parsed_body(payloads).filter(_usable(IMF_SOURCES))
    return p.select(
        "payload_id", "panel", "dataset", "series_key", F.inline(imf_rows(F.col("doc")))
    ).select(
        "payload_id",
        F.col("series_index").cast("int").alias("series_index"),
        F.col("obs_index").cast("int").alias("obs_index"),
        "panel",
        F.concat(
            F.col("dataset"), F.lit("."), F.col("series_key"), F.lit("#"), F.col("series_index").cast("string")
        ).alias("series_id"),
        "date",
        "value",
    )


# ---------------------------------------------------------------- all dialects

def decoded_count(doc: Column, provider_col: Column, status: Column) -> Column:
    """Number of rows a reply decodes to in its dialect (0 when it decodes to nothing)."""
    n = (
        F.when(provider_col.isin(*FRED_SOURCES), F.size(fred_rows(doc)))
        .when(provider_col.isin(*SDMX_SOURCES), F.size(sdmx_rows(doc)))
        .when(provider_col.isin(*IMF_SOURCES), F.size(imf_rows(doc)))
    )
    return F.when((status == 200) & doc.isNotNull() & (n > 0), n).otherwise(F.lit(0))


def decode_all(payloads: DataFrame) -> DataFrame:
    """Rows of every dialect in one shape: (payload_id, panel, source, dataset, series_key,
    landed_at, series_id, date, value, row_in_payload)."""
    p = with_parsed_body(payloads).filter(
        (F.col("status") == 200) & F.col("doc").isNotNull() & F.col("provider").isin(*SUPPORTED_SOURCES)
    )
    unified = F.when(
        F.col("provider").isin(*FRED_SOURCES),
        F.transform(
            fred_rows(F.col("doc")),
            lambda r: F.struct(F.col("dataset").alias("series_id"), r["date"].alias("date"), r["value"].alias("value")),
        ),
    ).when(
        F.col("provider").isin(*SDMX_SOURCES),
        F.transform(
            sdmx_rows(F.col("doc")),
            lambda r: F.struct(
                F.concat(F.col("dataset"), F.lit("."), F.col("series_key"), F.lit("#"), r["body_series"]).alias(
                    "series_id"
                ),
                r["date"].alias("date"),
                r["value"].alias("value"),
            ),
        ),
    ).otherwise(
        F.transform(
            imf_rows(F.col("doc")),
            lambda r: F.struct(
                F.concat(
                    F.col("dataset"), F.lit("."), F.col("series_key"), F.lit("#"), r["series_index"].cast("string")
                ).alias("series_id"),
                r["date"].alias("date"),
                r["value"].alias("value"),
            ),
        )
    )
    return p.select(
        "payload_id",
        "panel",
        F.col("provider").alias("source"),
        "dataset",
        "series_key",
        "landed_at",
        F.posexplode(unified).alias("row_in_payload", "r"),
    ).select(
        "payload_id", "panel", "source", "dataset", "series_key", "landed_at",
        "r.series_id", "r.date", "r.value", F.col("row_in_payload").cast("long").alias("row_in_payload"),
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Replies that decode to nothing, each with the first reason that applies."""
    p = with_parsed_body(payloads)
    n = decoded_count(F.col("doc"), F.col("provider"), F.col("status"))
    is_object = F.col("doc").isNotNull() & F.col("body").rlike(r"^\s*\{")
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(F.col("body").isNull() | ~F.col("body").rlike(r"\S"), F.lit("no_body"))
        .when(~is_object, F.lit("bad_json"))
        .when(~F.coalesce(F.col("provider").isin(*SUPPORTED_SOURCES), F.lit(False)), F.lit("unsupported_source"))
        .otherwise(F.lit("no_rows"))
    )
    return p.filter(n == 0).select(
        "payload_id", "panel", F.col("provider").alias("source"), "status", reason.alias("reason")
    )


def parse_periods(payloads: DataFrame) -> DataFrame:
    """Every distinct period label of status-200 statistical replies and where it starts."""
    p = with_parsed_body(payloads).filter((F.col("status") == 200) & F.col("doc").isNotNull())
    labels = F.when(F.col("provider").isin(*SDMX_SOURCES), sdmx_labels(F.col("doc"))).when(
        F.col("provider").isin(*IMF_SOURCES), imf_periods(F.col("doc"))
    )
    return (
        p.select(F.explode(labels).alias("label"))
        .filter(F.col("label").isNotNull())
        .distinct()
        .select("label", period_start(F.col("label")).alias("period_start"))
    )


def payload_duplicates(payloads: DataFrame) -> DataFrame:
    """Replies landed more than once with identical content, per (panel, provider, dataset, key).

    Content is compared by the body's SHA-256; ``payload_ids`` lists every copy in
    landing order and ``first_landed_at`` / ``last_landed_at`` bound them.  A copy decodes
    to the same rows, so it never changes the store, but it inflates delivered counts.
    """
    keyed = payloads.filter(F.col("body").isNotNull()).select(
        "payload_id", "panel", provider(F.col("source")).alias("source"), "dataset", "series_key", "landed_at",
        F.sha2("body", 256).alias("body_hash"),
    )
    groups = keyed.groupBy("panel", "source", "dataset", "series_key", "body_hash").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.transform(F.array_sort(F.collect_list(F.struct("landed_at", "payload_id"))), lambda e: e["payload_id"]).alias("payload_ids"),
    )
    return groups.filter(F.col("n_copies") > 1).drop("body_hash")
