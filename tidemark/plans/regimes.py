"""Regime queries.  Each takes (spark, tables_dir) and returns a DataFrame.

The ``*_from`` helpers take the feature table as a DataFrame so that jobs can reuse a
persisted feature table instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import gmm, hmm, model_math, regimes
from tidemark.operators.regimes import GMM_FEATURES, HMM_FEATURES, scaled_name
from tidemark.plans.indicators import liquidity_features, net_liquidity
from tidemark.session import cut_lineage


# ---------------------------------------------------------------- shared inputs

def hmm_sequences_from(features: DataFrame) -> DataFrame:
    """Model rows of the hidden Markov model with their standardised columns."""
    return regimes.standardize(regimes.model_rows(features, HMM_FEATURES), HMM_FEATURES)


def gmm_rows_from(features: DataFrame) -> DataFrame:
    return regimes.standardize(regimes.model_rows(features, GMM_FEATURES), GMM_FEATURES)


def _sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(hmm_sequences_from(liquidity_features(spark, tables_dir)))


def _fixed_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(hmm.infer_fixed(_sequences(spark, tables_dir)))


def ordered_from(inferred: DataFrame) -> DataFrame:
    """Inference rows relabelled into regimes (0 expansive, 1 neutral, 2 contractive)."""
    order = regimes.state_order(inferred)
    return regimes.apply_order(inferred, order, ["p0", "p1", "p2"], "p_regime_")


def _ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered_from(_fixed_inference(spark, tables_dir))


# ---------------------------------------------------------------- queries

def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    seq = _sequences(spark, tables_dir)
    return seq.select("panel", "date", *[scaled_name(c) for c in HMM_FEATURES])


def hmm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    inferred = _fixed_inference(spark, tables_dir)
    return inferred.groupBy("panel").agg(F.count(F.lit(1)).alias("n_rows"), F.first("log_likelihood").alias("log_likelihood"))


def hmm_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed_inference(spark, tables_dir).select("panel", "date", "state")


def hmm_posteriors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fixed_inference(spark, tables_dir).select("panel", "date", "p0", "p1", "p2")


def smooth_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regimes.smooth_path_transitions(_fixed_inference(spark, tables_dir).select("panel", "date", "state"))


def order_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ordered(spark, tables_dir).select(
        "panel", "date", "state", "regime", "p_regime_0", "p_regime_1", "p_regime_2"
    )


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    import numpy as np

    inferred = _fixed_inference(spark, tables_dir)
    order = regimes.state_order(inferred)
    smoothed = model_math.smooth_rows(np.asarray(hmm.FIXED_MODEL["transmat"]), hmm.TRANSITION_EPS)
    literal = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in smoothed])
    return regimes.regime_transition_matrix(order.withColumn("transmat", literal), "transmat")


def regime_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regimes.regime_profile(_ordered(spark, tables_dir))


def regime_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regimes.regime_counts(_ordered(spark, tables_dir))


def regime_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regimes.regime_spells(_ordered(spark, tables_dir))


def spell_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regimes.spell_drivers(regime_spells(spark, tables_dir), net_liquidity(spark, tables_dir))


def regime_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regimes.regime_breadth(_ordered(spark, tables_dir))


def path_posterior_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regimes.path_posterior_disagreement(_fixed_inference(spark, tables_dir))


def hmm_baum_welch_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hmm.baum_welch_fixed_start(_sequences(spark, tables_dir))


def hmm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hmm.fit_restarts(_sequences(spark, tables_dir)).drop("score")


def hmm_best_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hmm.best_restart(hmm.fit_restarts(_sequences(spark, tables_dir))).select("panel", "seed", "score")


def regimes_hmm_from(sequences: DataFrame, fits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled rows, regime-ordered transition matrix) from the restarts of each panel."""
    params = cut_lineage(hmm.smoothed_params(hmm.best_restart(fits)))
    inferred = cut_lineage(hmm.infer_with(sequences, params))
    order = regimes.state_order(inferred)
    labelled = regimes.apply_order(inferred, order, ["p0", "p1", "p2"], "p_regime_").select(
        "panel", "date", "regime", "p_regime_0", "p_regime_1", "p_regime_2", *HMM_FEATURES
    )
    matrix = regimes.regime_transition_matrix(order.join(params.select("panel", "transmat"), "panel"), "transmat")
    return labelled, matrix


def regimes_hmm(spark: SparkSession, tables_dir: str) -> DataFrame:
    seq = _sequences(spark, tables_dir)
    labelled, _ = regimes_hmm_from(seq, hmm.fit_restarts(seq))
    return labelled


def gmm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gmm.fit(gmm_rows_from(liquidity_features(spark, tables_dir)))



def gmm_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gmm.assign_fixed(gmm_rows_from(liquidity_features(spark, tables_dir)))


def gmm_em_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gmm.em_fixed_start(gmm_rows_from(liquidity_features(spark, tables_dir)))


def regimes_gmm_from(features: DataFrame, params: DataFrame | None = None) -> DataFrame:
    """Rows labelled by each panel's mixture; ``params`` are stored fits (fitted here when absent)."""
    rows = cut_lineage(gmm_rows_from(features))
    fitted = params if params is not None else cut_lineage(gmm.fit(rows))
    assigned = gmm.assign_with(rows, fitted).withColumnRenamed("component", "state")
    labelled = cut_lineage(assigned.join(rows.select("panel", "date", *regimes.RANKING_FEATURES), ["panel", "date"]))
    order = regimes.state_order(labelled)
    return regimes.apply_order(labelled, order, ["p0", "p1", "p2"], "regime_p").select(
        "panel", "date", "regime", "regime_p0", "regime_p1", "regime_p2"
    )


def regimes_gmm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regimes_gmm_from(liquidity_features(spark, tables_dir))


def regimes_hmm_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime-ordered, smoothed transition matrix of each panel's best fitted model."""
    seq = _sequences(spark, tables_dir)
    _, matrix = regimes_hmm_from(seq, hmm.fit_restarts(seq))
    return matrix


def run_regimes_gmm(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Fit, persist the parameters per panel, then label rows from the stored fit.

    Writes ``gmm_params`` (Parquet) and ``liquidity_regimes`` (Parquet and CSV).  Labels
    come from the written parameters, so a recomputed task cannot use another fit.
    """
    from tidemark.operators.reports import sort_by_time
    from tidemark.sources import sinks

    root = out_dir.rstrip("/")
    features = liquidity_features(spark, tables_dir)
    sinks.write_table(gmm.fit(gmm_rows_from(features)), f"{root}/gmm_params", csv=False)
    params = spark.read.parquet(f"{root}/gmm_params")
    sinks.write_table(sort_by_time(regimes_gmm_from(features, params)), f"{root}/liquidity_regimes")
    return {"params": f"{root}/gmm_params", "regimes": f"{root}/liquidity_regimes"}


def run_regimes_hmm(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Fit every restart, persist the fits, label rows and write the transition matrix."""
    from tidemark.operators.reports import sort_by_time
    from tidemark.sources import sinks

    root = out_dir.rstrip("/")
    seq = _sequences(spark, tables_dir)
    sinks.write_table(hmm.fit_restarts(seq), f"{root}/hmm_fits", csv=False)
    fits = spark.read.parquet(f"{root}/hmm_fits")
    labelled, matrix = regimes_hmm_from(seq, fits)
    sinks.write_table(sort_by_time(labelled), f"{root}/liquidity_regimes_hmm")
    sinks.write_table(matrix.orderBy("panel", "from_regime", "to_regime"), f"{root}/liquidity_regimes_hmm_transition")
    return {"fits": f"{root}/hmm_fits", "regimes": f"{root}/liquidity_regimes_hmm"}


def regime_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each regime of the fixed-model labelling lasts, per panel."""
    return regimes.regime_durations(regimes.regime_spells(_ordered(spark, tables_dir)))


def regime_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of each panel's regimes across the restarts of its model; below 0.9 they are not identifiable."""
    seq = _sequences(spark, tables_dir)
    found = hmm.restart_agreement(seq, hmm.fit_restarts(seq))
    return found.withColumn("identifiable", F.col("mean_agreement") >= 0.9)


def walk_forward_from(features: DataFrame, min_rows: int = 252) -> DataFrame:
    """Regimes without hindsight: each calendar year's rows under a model fitted on earlier years only.

    Only years with at least ``min_rows`` model rows before them are labelled.
    """
    rows = regimes.model_rows(features, HMM_FEATURES).withColumn("year", F.year("date"))
    return hmm.walk_forward(rows, min_rows)


def regimes_walk_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime labels for backtests: no label depends on later observations."""
    return walk_forward_from(liquidity_features(spark, tables_dir))


def regime_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euros while liquidity is expansive and dollars otherwise, by labels without hindsight, against always euros."""
    features = cut_lineage(liquidity_features(spark, tables_dir).select("panel", "date", "usd_per_eur", *HMM_FEATURES))
    labels = walk_forward_from(features).select("panel", "date", "regime")
    return regimes.backtest(labels.join(features.select("panel", "date", "usd_per_eur"), ["panel", "date"]))
