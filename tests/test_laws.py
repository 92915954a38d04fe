"""Cross-cutting laws: timelines do not affect each other, and fits stop where they say."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.compare import frames_match
from tidemark.operators import hmm, model_math as M, regimes as R
from tidemark.plans import indicators, regimes
from tidemark.operators import store
from tidemark.sources import metadata, tables


def test_panels_are_independent(spark, sf0001):
    obs = tables.observations(spark, sf0001)
    meta = metadata.unit_multipliers(metadata.decode_units(tables.series_meta(spark, sf0001)))
    panel = obs.groupBy("panel").count().orderBy(F.col("count").desc(), "panel").first()["panel"]
    everything = indicators.features_from(store.current_observations(obs), meta).filter(F.col("panel") == panel).toPandas()
    alone_obs = obs.filter(F.col("panel") == panel)
    alone = indicators.features_from(store.current_observations(alone_obs), meta.filter(F.col("panel") == panel)).toPandas()
    assert len(alone) > 0
    assert not frames_match(alone, everything, keys=["panel", "date"])


def _sequences_by_panel(seq_df: pd.DataFrame) -> dict:
    cols = [R.scaled_name(c) for c in R.HMM_FEATURES]
    return {p: g.sort_values("date")[cols].to_numpy(float) for p, g in seq_df.groupby("panel")}


def test_hmm_fit_laws_in_spark(spark, sf001):
    seq = regimes._sequences(spark, sf001)
    fits = hmm.fit_restarts(seq, seeds=(42, 43)).toPandas()
    X = _sequences_by_panel(seq.toPandas())
    for _, r in fits.iterrows():
        assert r["status"] == "ok"
        start = np.asarray(r["start_prob"], float)
        trans = np.stack([np.asarray(x, float) for x in r["transmat"]])
        means = np.stack([np.asarray(x, float) for x in r["means"]])
        variances = np.stack([np.asarray(x, float) for x in r["variances"]])
        assert np.isclose(start.sum(), 1, atol=1e-9) and np.allclose(trans.sum(1), 1, atol=1e-9)
        assert (variances >= 0.01 - 1e-15).all() and 1 <= r["n_iter"] <= 500
        x = X[r["panel"]]
        params = (start, trans, means, variances)
        stats = M.hmm_e_step(x, params)
        assert stats[0] == np.float64(r["log_likelihood"]) or np.isclose(stats[0], r["log_likelihood"], rtol=1e-10)
        if r["n_iter"] < 500:
            nxt = M.hmm_e_step(x, M.baum_welch_step(x, params, stats, 0.01))[0]
            assert nxt - stats[0] < 1e-4
        smoothed = M.smooth_rows(trans, 1e-3)
        assert np.isclose(r["score"], M.log_likelihood(x, start, smoothed, means, variances), rtol=1e-9)


def test_best_restart_score_matches_its_model(spark, sf0001):
    seq = regimes._sequences(spark, sf0001)
    fits = hmm.fit_restarts(seq)
    best = hmm.best_restart(fits).toPandas()
    all_fits = fits.toPandas()
    for _, r in best.iterrows():
        mine = all_fits[(all_fits.panel == r["panel"]) & (all_fits.status == "ok")]
        assert r["score"] == mine["score"].max()
        assert r["seed"] == mine[mine["score"] == mine["score"].max()]["seed"].min()


def test_gmm_fit_laws_in_spark(spark, sf001):
    rows = regimes.gmm_rows_from(indicators.liquidity_features(spark, sf001))
    comps = regimes.gmm.fit(rows).toPandas()
    for _, g in comps.groupby("panel"):
        assert len(g) == 3 and np.isclose(g["weight"].sum(), 1.0) and (g["weight"] > 0).all()
        for cov in g["covariance"]:
            c = np.stack([np.asarray(x, float) for x in cov])
            assert np.allclose(c, c.T) and (np.linalg.eigvalsh(c) > 0).all()
        assert (g["n_iter"] <= 100).all()
