"""Liquidity indicators built from the current state of the stored series.

* net liquidity = central-bank assets - reverse repo - treasury account, either in the
  stored units (``net_liquidity_raw``) or after rescaling each input to millions by its
  reported units (``net_liquidity``);
* three central banks' balance sheets converted to USD millions at the aligned exchange
  rates and summed (``central_bank_assets``);
* the feature table joining both, with percentage changes, rolling z-scores and rolling
  percentile ranks (``liquidity_features``).

Every operator is a DataFrame -> DataFrame function over the current observations
(one row per panel, series and date) and is computed independently per panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.align import align_asof, spread_by_key, timeline
from tidemark.operators.frame_stats import FrameStat, add_frame_stats
from tidemark.operators.rolling import lag_diff, pct_change

NET_LIQUIDITY_INPUTS = ("WALCL", "RRPONTSYD", "WTREGEN")
CENTRAL_BANK_INPUTS = ("WALCL", "ECBASSETSW", "JPNASSETS", "DEXUSEU", "DEXJPUS")
DAY_LAG, WEEK_LAG = 1, 7
WINDOWS = (90, 252)
# Bank of Japan assets are reported in units of 100 million yen.
JPY_REPORTING_UNIT = 100.0


def combine_series(columns, signs) -> F.Column:
    """Signed sum of aligned columns, left to right."""
    total = None
    for c, s in zip(columns, signs):
        if total is None:
            total = F.col(c) if s > 0 else -F.col(c)
        else:
            total = total + F.col(c) if s > 0 else total - F.col(c)
    return total


def _with_differences(df: DataFrame, column: str, d1: str, w1: str) -> DataFrame:
    win = timeline()
    return df.withColumn(d1, lag_diff(F.col(column), DAY_LAG, win)).withColumn(
        w1, lag_diff(F.col(column), WEEK_LAG, win)
    )


def net_liquidity_raw(current: DataFrame) -> DataFrame:
    """Net liquidity in the units as stored, as-of aligned per panel, with 1- and 7-row differences."""
    wide = align_asof(current, NET_LIQUIDITY_INPUTS)
    net = wide.withColumn("net_liquidity_usa", combine_series(NET_LIQUIDITY_INPUTS, (1, -1, -1)))
    out = _with_differences(net, "net_liquidity_usa", "net_liquidity_usa_d1", "net_liquidity_usa_w1")
    return out.select("panel", "date", *NET_LIQUIDITY_INPUTS, "net_liquidity_usa", "net_liquidity_usa_d1", "net_liquidity_usa_w1")


def rescale_to_millions(current: DataFrame, multipliers: DataFrame, series_ids) -> DataFrame:
    """Multiply each series by its panel's factor to millions (1 when it has no metadata)."""
    factors = multipliers.select("panel", "series_id", "multiplier")
    return (
        current.filter(F.col("series_id").isin(*series_ids))
        .join(factors, ["panel", "series_id"], "left")
        .withColumn("value", F.col("value") * F.coalesce(F.col("multiplier"), F.lit(1.0)))
        .drop("multiplier")
    )


def net_liquidity(current: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Net liquidity in USD millions: inputs rescaled by reported units, then aligned and combined."""
    scaled = rescale_to_millions(current, multipliers, NET_LIQUIDITY_INPUTS)
    wide = align_asof(scaled, NET_LIQUIDITY_INPUTS)
    net = wide.withColumn("net_liquidity_usa_millions", combine_series(NET_LIQUIDITY_INPUTS, (1, -1, -1)))
    out = _with_differences(
        net, "net_liquidity_usa_millions", "net_liquidity_usa_millions_d1", "net_liquidity_usa_millions_w1"
    )
    return out.select(
        "panel", "date", *NET_LIQUIDITY_INPUTS,
        "net_liquidity_usa_millions", "net_liquidity_usa_millions_d1", "net_liquidity_usa_millions_w1",
    )


def liquidity_vintages(newest: DataFrame, net: DataFrame, multipliers: DataFrame) -> DataFrame:
    """The newest net liquidity that each batch left behind, beside today's value for that date.

    ``newest`` is ``store.newest_by_batch`` over the inputs and ``net`` today's net liquidity.  The
    newest date on the aligned grid is the latest of the inputs' newest dates, and there every
    input is carried forward from its own.
    """
    factors = multipliers.filter(F.col("series_id").isin(*NET_LIQUIDITY_INPUTS)).groupBy("panel").agg(
        *[F.max(F.when(F.col("series_id") == s, F.col("multiplier"))).alias(f"_m_{s}") for s in NET_LIQUIDITY_INPUTS]
    )
    scaled = newest.join(factors, "panel", "left").select(
        "panel", "batch_id", "loaded_at",
        F.greatest(*[F.col(f"{s}.date") for s in NET_LIQUIDITY_INPUTS]).alias("date"),
        *[(F.col(f"{s}.value") * F.coalesce(F.col(f"_m_{s}"), F.lit(1.0))).alias(s) for s in NET_LIQUIDITY_INPUTS],
    )
    then = scaled.dropna(subset=list(NET_LIQUIDITY_INPUTS)).withColumn("then_value", combine_series(NET_LIQUIDITY_INPUTS, (1, -1, -1)))
    now = net.select("panel", "date", F.col("net_liquidity_usa_millions").alias("now_value"))
    return then.join(now, ["panel", "date"], "left").select(
        "panel", "batch_id", "loaded_at", "date", "then_value", "now_value", (F.col("now_value") - F.col("then_value")).alias("revision")
    )


def changed_columns(old: DataFrame, new: DataFrame, columns, tolerance: float = 1e-6) -> DataFrame:
    """For each (panel, date) of both tables, ``changed_features``: the columns whose values differ.

    A column differs if it is NULL in only one table or by more than ``tolerance`` times the
    larger of both magnitudes and 1.
    """
    def differs(c: str) -> F.Column:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        far = F.abs(a - b) > tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
        return (a.isNull() != b.isNull()) | F.coalesce(far, F.lit(False))

    pack = lambda df, name: df.select("panel", "date", F.struct(*columns).alias(name))
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    return join_panels(pack(old, "old"), pack(new, "new")).select("panel", "date", changed.alias("changed_features"))


def convert_currency(amount: F.Column, rate: F.Column, per_foreign_unit: bool, scale: float = 1.0) -> F.Column:
    """Convert at an aligned rate quoted either as USD per foreign unit or foreign units per USD."""
    if per_foreign_unit:
        return amount * F.lit(scale) * rate
    return F.try_divide(amount * F.lit(scale), rate)


def central_bank_assets(current: DataFrame) -> DataFrame:
    """Fed, ECB and BoJ balance sheets in USD millions, summed, with 1- and 7-row differences.

    Stored units are assumed: WALCL in USD millions, ECBASSETSW in EUR millions,
    JPNASSETS in 100 million JPY, DEXUSEU in USD per EUR and DEXJPUS in JPY per USD.
    Conversion follows alignment, so the total moves with daily exchange rates.
    """
    wide = align_asof(current, CENTRAL_BANK_INPUTS)
    usd = wide.select(
        "panel",
        "date",
        F.col("WALCL").alias("fed_usd_millions"),
        convert_currency(F.col("ECBASSETSW"), F.col("DEXUSEU"), True).alias("ecb_usd_millions"),
        convert_currency(F.col("JPNASSETS"), F.col("DEXJPUS"), False, JPY_REPORTING_UNIT).alias("boj_usd_millions"),
        F.col("DEXUSEU").alias("usd_per_eur"),
        F.col("DEXJPUS").alias("jpy_per_usd"),
    ).withColumn(
        "global_cb_assets_usd_millions",
        combine_series(("fed_usd_millions", "ecb_usd_millions", "boj_usd_millions"), (1, 1, 1)),
    )
    out = _with_differences(usd, "global_cb_assets_usd_millions", "global_cb_assets_usd_d1", "global_cb_assets_usd_w1")
    return out.select(
        "panel", "date", "fed_usd_millions", "ecb_usd_millions", "boj_usd_millions",
        "global_cb_assets_usd_millions", "global_cb_assets_usd_d1", "global_cb_assets_usd_w1",
        "usd_per_eur", "jpy_per_usd",
    )


def central_bank_asset_drivers(current: DataFrame) -> DataFrame:
    """Monthly change of the three banks' assets in USD millions, split into balance-sheet growth and exchange rates.

    Between two dates of the grid, a product of assets and rate changes by the assets' change at the
    mean rate plus the rate's change at the mean assets; nothing is left over.  A step belongs to
    the month (UTC) of its later date.  A month with a yen rate of 0 has no yen parts and no total.
    """
    aligned = align_asof(current, CENTRAL_BANK_INPUTS)
    yen = F.try_divide(F.lit(JPY_REPORTING_UNIT), F.col("DEXJPUS"))
    now = F.struct("date", F.col("WALCL").alias("fed"), F.col("ECBASSETSW").alias("ecb"), F.col("DEXUSEU").alias("eur"), F.col("JPNASSETS").alias("boj"), yen.alias("jpy"))
    steps = aligned.select("panel", now.alias("now")).withColumn("was", F.lag("now").over(Window.partitionBy("panel").orderBy("now.date"))).filter("was is not null")
    change = lambda c: F.col(f"now.{c}") - F.col(f"was.{c}")
    mean = lambda c: (F.col(f"now.{c}") + F.col(f"was.{c}")) / 2
    parts = {
        "fed_growth": change("fed"),
        "ecb_growth": change("ecb") * mean("eur"), "ecb_currency": change("eur") * mean("ecb"),
        "boj_growth": change("boj") * mean("jpy"), "boj_currency": change("jpy") * mean("boj"),
    }
    total = lambda at: F.col(f"{at}.fed") + F.col(f"{at}.ecb") * F.col(f"{at}.eur") + F.col(f"{at}.boj") * F.col(f"{at}.jpy")
    parts["total_change"] = total("now") - total("was")
    day = F.to_date("now.date")
    sums = [F.when(F.count(part) == F.count(F.lit(1)), F.sum(part)).alias(name) for name, part in parts.items()]
    return steps.groupBy("panel", F.year(day).alias("year"), F.month(day).alias("month")).agg(*sums)


FEATURE_COLUMNS = (
    "net_liquidity_usa_millions", "net_liquidity_usa_millions_d1", "net_liquidity_usa_millions_w1",
    "global_cb_assets_usd_millions", "global_cb_assets_usd_d1", "global_cb_assets_usd_w1",
    "usd_per_eur", "jpy_per_usd",
)


def join_panels(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join of two panels on (panel, date)."""
    return left.join(right, ["panel", "date"], "inner")


def liquidity_features(net: DataFrame, cba: DataFrame) -> DataFrame:
    """The regime feature table: 25 columns per (panel, date) on the joined grid.

    Differences ``_d1``/``_w1`` come from each panel's own grid before the join; the
    percentage changes and rolling frames use the joined grid.  Warm-up rows stay.
    Percentage changes are JVM window lags; the twelve trailing-frame statistics are
    computed per panel in one vectorised pass (``frame_stats``).
    """
    joined = spread_by_key(join_panels(
        net.select("panel", "date", "net_liquidity_usa_millions", "net_liquidity_usa_millions_d1", "net_liquidity_usa_millions_w1"),
        cba.select("panel", "date", "global_cb_assets_usd_millions", "global_cb_assets_usd_d1", "global_cb_assets_usd_w1", "usd_per_eur", "jpy_per_usd"),
    ))
    return _features_on_joined(joined)


def frame_stats_wanted() -> list[FrameStat]:
    """The twelve trailing-frame statistics of the feature table, in column order."""
    specs = []
    for w in WINDOWS:
        specs += [
            FrameStat(f"netliq_z{w}", "net_liquidity_usa_millions", w, "z"),
            FrameStat(f"gcb_z{w}", "global_cb_assets_usd_millions", w, "z"),
            FrameStat(f"netliq_d1_z{w}", "net_liquidity_usa_millions_d1", w, "z"),
            FrameStat(f"gcb_d1_z{w}", "global_cb_assets_usd_d1", w, "z"),
        ]
    for w in WINDOWS:
        specs += [
            FrameStat(f"netliq_pct{w}", "net_liquidity_usa_millions", w, "pct"),
            FrameStat(f"gcb_pct{w}", "global_cb_assets_usd_millions", w, "pct"),
        ]
    return specs


def percentage_changes(win: Window) -> list[F.Column]:
    """Changes of both indicators over one and seven rows of ``win``, in column order."""
    columns = {"netliq": F.col("net_liquidity_usa_millions"), "gcb": F.col("global_cb_assets_usd_millions")}
    return [pct_change(c, lag, win).alias(f"{name}_{suffix}_pct") for name, c in columns.items() for suffix, lag in (("d1", DAY_LAG), ("w1", WEEK_LAG))]


def global_assets() -> F.Column:
    """Assets of the three central banks in USD millions, from aligned columns named by series."""
    return (
        F.col("WALCL")
        + convert_currency(F.col("ECBASSETSW"), F.col("DEXUSEU"), True)
        + convert_currency(F.col("JPNASSETS"), F.col("DEXJPUS"), False, JPY_REPORTING_UNIT)
    )


def _features_on_joined(joined: DataFrame) -> DataFrame:
    """Percentage changes and trailing-frame statistics over the joined (panel, date) grid."""
    changes = joined.select("panel", "date", *FEATURE_COLUMNS, *percentage_changes(timeline()))
    return add_frame_stats(changes, ["panel"], frame_stats_wanted(), prepartitioned=True)


def lag_on_grid(value: F.Column, position: str, n: int, key: str = "panel") -> F.Column:
    """``value`` n rows earlier on a sub-grid, read through a running count of its rows.

    ``position`` counts the sub-grid rows up to each date, so the sub-grid row n rows
    earlier is the one whose count is n smaller; a RANGE frame on the count finds it and
    ``value`` (NULL off the sub-grid) is taken from that row only.
    """
    frame = Window.partitionBy(key).orderBy(position).rangeBetween(-n, -n)
    return F.first(value, ignorenulls=True).over(frame)


def liquidity_features_single_pass(current: DataFrame, multipliers: DataFrame) -> DataFrame:
    """``liquidity_features`` computed from the current observations in one pass.

    The seven core series are partitioned by panel once, pivoted on the union of their
    dates and carried forward once; a carried-forward value on a sub-grid date equals the
    one on the union grid, so both indicators are read off the same rows.  Each keeps its
    own grid for its differences (rows where one of its inputs was observed and all are
    present): previous values on that grid come from a running row count and RANGE
    frames, so there is no second pass, union or join.  The result equals
    ``liquidity_features(net_liquidity(...), central_bank_assets(...))``.
    """
    core = list(dict.fromkeys(NET_LIQUIDITY_INPUTS + CENTRAL_BANK_INPUTS))
    rows = spread_by_key(current.filter(F.col("series_id").isin(*core)).select("panel", "series_id", "date", "value"))
    cells = [F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(s) for s in core]
    wide = rows.groupBy("panel", "date").agg(*cells)
    wide = wide.select(
        "*",
        F.greatest(*[F.col(s).isNotNull() for s in NET_LIQUIDITY_INPUTS]).alias("_net_obs"),
        F.greatest(*[F.col(s).isNotNull() for s in CENTRAL_BANK_INPUTS]).alias("_cba_obs"),
    )
    upto = timeline().rowsBetween(Window.unboundedPreceding, 0)
    filled = wide.select(
        "panel", "date", "_net_obs", "_cba_obs", *[F.last(s, ignorenulls=True).over(upto).alias(s) for s in core]
    )
    factors = multipliers.filter(F.col("series_id").isin(*NET_LIQUIDITY_INPUTS)).groupBy("panel").agg(
        *[F.max(F.when(F.col("series_id") == s, F.col("multiplier"))).alias(f"_m_{s}") for s in NET_LIQUIDITY_INPUTS]
    )
    scaled = {s: F.col(s) * F.coalesce(F.col(f"_m_{s}"), F.lit(1.0)) for s in NET_LIQUIDITY_INPUTS}
    present = lambda cols: F.lit(True) if not cols else (F.col(cols[0]).isNotNull() & present(cols[1:]))
    in_net = F.col("_net_obs") & present(list(NET_LIQUIDITY_INPUTS))
    in_cba = F.col("_cba_obs") & present(list(CENTRAL_BANK_INPUTS))
    valued = filled.join(factors, "panel", "left").select(
        "panel",
        "date",
        in_net.alias("_in_net"),
        in_cba.alias("_in_cba"),
        F.when(in_net, scaled["WALCL"] - scaled["RRPONTSYD"] - scaled["WTREGEN"]).alias("net_liquidity_usa_millions"),
        F.when(in_cba, global_assets()).alias("global_cb_assets_usd_millions"),
        F.col("DEXUSEU").alias("usd_per_eur"),
        F.col("DEXJPUS").alias("jpy_per_usd"),
    )
    counted = valued.select(
        "*",
        F.sum(F.col("_in_net").cast("int")).over(upto).alias("_net_pos"),
        F.sum(F.col("_in_cba").cast("int")).over(upto).alias("_cba_pos"),
    )
    net = F.col("net_liquidity_usa_millions")
    gcb = F.col("global_cb_assets_usd_millions")
    differenced = counted.select(
        "*",
        (net - lag_on_grid(net, "_net_pos", DAY_LAG)).alias("net_liquidity_usa_millions_d1"),
        (net - lag_on_grid(net, "_net_pos", WEEK_LAG)).alias("net_liquidity_usa_millions_w1"),
        (gcb - lag_on_grid(gcb, "_cba_pos", DAY_LAG)).alias("global_cb_assets_usd_d1"),
        (gcb - lag_on_grid(gcb, "_cba_pos", WEEK_LAG)).alias("global_cb_assets_usd_w1"),
    )
    joined = differenced.filter(F.col("_in_net") & F.col("_in_cba")).select("panel", "date", *FEATURE_COLUMNS)
    return _features_on_joined(joined)
