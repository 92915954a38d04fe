"""Regime labelling around the models: model rows, standardisation, state ordering and
regime reports.  Everything here is built-in DataFrame work; the model arithmetic lives
in ``hmm`` and ``gmm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.values import is_finite

KEYS = ["panel"]
# Features of the hidden Markov model, in model column order.
HMM_FEATURES = ("netliq_z252", "gcb_z252", "netliq_d1_z252", "gcb_d1_z252")
# Features of the Gaussian mixture, in model column order.
GMM_FEATURES = ("netliq_d1_z252", "gcb_d1_z252", "netliq_pct252", "gcb_pct252", "netliq_z252", "gcb_z252")
# Unscaled features whose summed means rank states from expansive to contractive.
RANKING_FEATURES = ("netliq_z252", "gcb_z252")
N_STATES = 3
REGIME_LABELS = ("expansive", "neutral", "contractive")


def scaled_name(c: str) -> str:
    return f"s_{c}"


def model_rows(features: DataFrame, columns) -> DataFrame:
    """Feature rows on which every model column is present and finite."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(F.col(c))
    return features.filter(cond)


def standardize(rows: DataFrame, columns, keys=KEYS) -> DataFrame:
    """Add s_<c> = (c - mean) / population std per key over all its rows (0 for a constant c).

    Whole-history statistics: a row's value depends on later rows, so labels derived
    from it are retrospective.
    """
    whole = Window.partitionBy(*keys)
    out = rows
    for c in columns:
        x = F.col(c)
        constant = F.max(x).over(whole) == F.min(x).over(whole)
        scaled = (x - F.avg(x).over(whole)) / F.stddev_pop(x).over(whole)
        out = out.withColumn(scaled_name(c), F.when(constant, F.lit(0.0)).otherwise(scaled))
    return out


def state_order(labelled: DataFrame, state_col: str = "state", n_states: int = N_STATES, keys=KEYS) -> DataFrame:
    """Per key, ``order``: array whose r-th element is the state ranked r.

    States are ranked by mean netliq_z252 + mean gcb_z252 over the rows they label,
    highest first; states labelling no row come last; ties go to the lower state.
    """
    score = sum((F.avg(c) for c in RANKING_FEATURES), F.lit(0.0))
    scores = labelled.groupBy(*keys, state_col).agg(score.alias("score"))
    every = labelled.select(*keys).distinct().select(
        *keys, F.explode(F.array(*[F.lit(s) for s in range(n_states)])).alias(state_col)
    )
    ranked = every.join(scores, [*keys, state_col], "left")
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col("score").isNull(), F.col("score").desc(), F.col(state_col))
    ) - 1
    with_rank = ranked.select(*keys, state_col, rank.alias("regime"))
    return with_rank.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("regime", state_col))), lambda e: e[state_col]).alias("order")
    )


def apply_order(rows: DataFrame, order: DataFrame, prob_cols, out_prefix: str, state_col: str = "state", keys=KEYS) -> DataFrame:
    """Relabel states as regimes and move each state's probability to its regime's column."""
    probs = F.array(*[F.col(c) for c in prob_cols])
    joined = rows.join(order, list(keys))
    regime = (F.array_position(F.col("order"), F.col(state_col)) - 1).cast("int")
    out = joined.withColumn("regime", regime)
    for r in range(len(prob_cols)):
        out = out.withColumn(f"{out_prefix}{r}", F.get(probs, F.get(F.col("order"), r)))
    return out.drop("order")


def argmax_state(prob_cols) -> F.Column:
    """Index of the largest probability, ties to the lower index."""
    best = F.lit(0)
    best_p = F.col(prob_cols[0])
    for k, c in enumerate(prob_cols[1:], start=1):
        better = F.col(c) > best_p
        best = F.when(better, F.lit(k)).otherwise(best)
        best_p = F.greatest(best_p, F.col(c))
    return best.cast("int")


def regime_transition_matrix(order: DataFrame, transmat_col: str, keys=KEYS, n_states: int = N_STATES) -> DataFrame:
    """Nine rows per key: a model transition matrix re-indexed in regime order, labelled."""
    pairs = F.array(*[F.struct(F.lit(i).alias("f"), F.lit(j).alias("t")) for i in range(n_states) for j in range(n_states)])
    labels = F.array(*[F.lit(x) for x in REGIME_LABELS])
    exploded = order.select(*keys, "order", transmat_col, F.explode(pairs).alias("pair"))
    p = F.get(F.get(F.col(transmat_col), F.get(F.col("order"), F.col("pair.f"))), F.get(F.col("order"), F.col("pair.t")))
    return exploded.select(
        *keys,
        F.col("pair.f").cast("int").alias("from_regime"),
        F.col("pair.t").cast("int").alias("to_regime"),
        F.get(labels, F.col("pair.f")).alias("from_label"),
        F.get(labels, F.col("pair.t")).alias("to_label"),
        p.alias("p"),
    )


def smooth_path_transitions(decoded: DataFrame, eps: float = 1e-3, n_states: int = N_STATES, keys=KEYS) -> DataFrame:
    """Transition frequencies of each decoded path with additive smoothing."""
    nxt = F.lead("state").over(Window.partitionBy(*keys).orderBy("date"))
    pairs = decoded.select(*keys, F.col("state").alias("from_state"), nxt.alias("to_state")).filter(
        F.col("to_state").isNotNull()
    )
    counts = pairs.groupBy(*keys, "from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    grid = F.array(*[F.struct(F.lit(i).alias("from_state"), F.lit(j).alias("to_state")) for i in range(n_states) for j in range(n_states)])
    every = decoded.select(*keys).distinct().select(*keys, F.inline(grid))
    full = every.join(counts, [*keys, "from_state", "to_state"], "left").fillna(0, subset=["n"])
    row_total = F.sum("n").over(Window.partitionBy(*keys, "from_state"))
    p = F.when(row_total > 0, F.col("n") / row_total).otherwise(F.lit(0.0))
    with_p = full.withColumn("p", p)
    p_smoothed = (F.col("p") + eps) / F.sum(F.col("p") + eps).over(Window.partitionBy(*keys, "from_state"))
    return with_p.select(
        *keys, F.col("from_state").cast("int"), F.col("to_state").cast("int"), "p", p_smoothed.alias("p_smoothed")
    )


def regime_profile(regimes: DataFrame, features=HMM_FEATURES, keys=KEYS) -> DataFrame:
    """Mean of each unscaled feature per key and regime, with the row count."""
    return regimes.groupBy(*keys, "regime").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(f"mean_{c}") for c in features]
    )


def regime_counts(regimes: DataFrame, keys=KEYS) -> DataFrame:
    return regimes.groupBy(*keys, "regime").agg(F.count(F.lit(1)).alias("n_rows"))


def regime_spells(regimes: DataFrame, keys=KEYS) -> DataFrame:
    """Maximal runs of consecutive rows in one regime; date gaps do not break a run."""
    by_date = Window.partitionBy(*keys).orderBy("date")
    prev = F.lag("regime").over(by_date)
    starts = regimes.select(
        *keys, "date", "regime", F.when(prev.isNull() | (prev != F.col("regime")), 1).otherwise(0).alias("start")
    )
    numbered = starts.withColumn("spell", F.sum("start").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "spell").agg(
        F.min("date").alias("spell_start"),
        F.max("date").alias("spell_end"),
        F.first("regime").alias("regime"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select(*keys, "spell_start", "spell_end", F.col("regime").cast("int"), "n_rows")


def regime_breadth(regimes: DataFrame, keys=KEYS) -> DataFrame:
    """Across all keys: share of keys in each regime on each date."""
    share = [F.avg(F.when(F.col("regime") == r, 1.0).otherwise(0.0)).alias(f"share_{label}") for r, label in enumerate(REGIME_LABELS)]
    return regimes.groupBy("date").agg(F.countDistinct(*keys).alias("n_panels"), *share)


def path_posterior_disagreement(inferred: DataFrame, keys=KEYS) -> DataFrame:
    """Rows whose best-path state is not the state with the highest posterior."""
    probs = F.array("p0", "p1", "p2")
    best = argmax_state(["p0", "p1", "p2"])
    return inferred.withColumn("best_state", best).filter(F.col("state") != F.col("best_state")).select(
        *keys, "date",
        F.col("state").cast("int").alias("path_state"),
        "best_state",
        F.get(probs, F.col("state")).alias("p_path"),
        F.get(probs, F.col("best_state")).alias("p_best"),
    )


def regime_durations(spells: DataFrame, keys=KEYS) -> DataFrame:
    """Per key and regime: number of spells and their mean and longest length in rows."""
    return spells.groupBy(*keys, "regime").agg(
        F.count(F.lit(1)).alias("n_spells"),
        F.avg("n_rows").alias("mean_rows"),
        F.max("n_rows").alias("max_rows"),
    )


def spell_drivers(spells: DataFrame, net: DataFrame) -> DataFrame:
    """What moved net liquidity in each spell, from the end of the panel's spell before it.

    ``net`` has the rescaled inputs per date.  A panel's first spell is measured from its own
    start, so the changes of all spells add up to the change over the whole history.
    """
    before = F.lag("spell_end").over(Window.partitionBy("panel").orderBy("spell_start"))
    parts = {"from_assets": F.col("WALCL"), "from_reverse_repo": -F.col("RRPONTSYD"), "from_treasury": -F.col("WTREGEN"), "net_change": F.col("net_liquidity_usa_millions")}
    levels = net.select("panel", "date", F.struct(*[c.alias(name) for name, c in parts.items()]).alias("level"))
    base = levels.select("panel", F.col("date").alias("base_date"), F.col("level").alias("base"))
    end = levels.select("panel", F.col("date").alias("spell_end"), F.col("level").alias("last"))
    moved = spells.withColumn("base_date", F.coalesce(before, "spell_start")).join(base, ["panel", "base_date"]).join(end, ["panel", "spell_end"])
    return moved.select("panel", "spell_start", "spell_end", "regime", *[(F.col(f"last.{c}") - F.col(f"base.{c}")).alias(c) for c in parts])


def backtest(labelled: DataFrame) -> DataFrame:
    """Value of one dollar kept in euros while the regime is expansive, and in euros all the time.

    ``labelled`` has panel, date, regime and ``usd_per_eur``.  A label acts from the panel's next row
    on.  A step between rates that are not both positive changes nothing.  ``drawdown`` is the loss
    since the strategy's highest value so far.
    """
    rows = Window.partitionBy("panel").orderBy("date")
    upto, rate = rows.rowsBetween(Window.unboundedPreceding, 0), F.col("usd_per_eur")
    before = F.lag(rate).over(rows)
    growth = F.coalesce(F.when((rate > 0) & (before > 0), F.try_divide(rate, before)), F.lit(1.0))
    steps = labelled.select("panel", "date", "regime", "usd_per_eur", growth.alias("growth"), F.lag("regime").over(rows).alias("held"))
    values = steps.select(
        "panel", "date", "regime", "usd_per_eur",
        F.product(F.when(F.col("held") == 0, F.col("growth")).otherwise(1.0)).over(upto).alias("strategy_value"),
        F.product("growth").over(upto).alias("hold_value"),
    )
    return values.withColumn("drawdown", 1 - F.col("strategy_value") / F.max("strategy_value").over(upto))
