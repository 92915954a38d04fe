"""Write-side jobs produce their tables, and regime outputs obey their laws."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import indicators, regimes


def _score_by_regime(labelled: pd.DataFrame, features: pd.DataFrame) -> pd.DataFrame:
    base = labelled[["panel", "date", "regime"]]
    j = base.merge(features[["panel", "date", "netliq_z252", "gcb_z252"]], on=["panel", "date"])
    j["score"] = j["netliq_z252"] + j["gcb_z252"]
    return j.groupby(["panel", "regime"])["score"].mean().reset_index()


def _non_increasing(scores: pd.DataFrame) -> bool:
    return all((np.diff(g.sort_values("regime")["score"].to_numpy()) <= 1e-12).all() for _, g in scores.groupby("panel"))


@pytest.fixture(scope="module")
def features(spark, sf001):
    return indicators.liquidity_features(spark, sf001).toPandas()


def test_regimes_gmm_laws(spark, sf001, features):
    out = regimes.regimes_gmm(spark, sf001).toPandas()
    p = out[["regime_p0", "regime_p1", "regime_p2"]].to_numpy()
    assert ((p >= 0) & (p <= 1)).all() and np.allclose(p.sum(1), 1.0, atol=1e-6)
    assert (p.argmax(1) == out["regime"].to_numpy()).all()
    assert _non_increasing(_score_by_regime(out, features))


def test_regimes_hmm_laws(spark, sf001, features):
    out = regimes.regimes_hmm(spark, sf001).toPandas()
    p = out[["p_regime_0", "p_regime_1", "p_regime_2"]].to_numpy()
    assert ((p >= 0) & (p <= 1)).all() and np.allclose(p.sum(1), 1.0, atol=1e-6)
    assert _non_increasing(_score_by_regime(out, features))
    model_rows = features.dropna(subset=["netliq_z252", "gcb_z252", "netliq_d1_z252", "gcb_d1_z252"])
    assert len(out) == len(model_rows)


def test_fixed_model_reports_are_consistent(spark, sf001):
    ordered = regimes.order_regimes(spark, sf001).toPandas()
    counts = regimes.regime_counts(spark, sf001).toPandas()
    assert counts["n_rows"].sum() == len(ordered)
    spells = regimes.regime_spells(spark, sf001).toPandas()
    assert spells["n_rows"].sum() == len(ordered)
    for _, g in spells.sort_values("spell_start").groupby("panel"):
        assert (g["regime"].to_numpy()[1:] != g["regime"].to_numpy()[:-1]).all()
        assert (g["spell_start"].to_numpy()[1:] > g["spell_end"].to_numpy()[:-1]).all()
    breadth = regimes.regime_breadth(spark, sf001).toPandas()
    assert np.allclose(breadth[["share_expansive", "share_neutral", "share_contractive"]].sum(1), 1.0)
    trans = regimes.smooth_transitions(spark, sf001).toPandas()
    assert np.allclose(trans.groupby(["panel", "from_state"])["p_smoothed"].sum(), 1.0) and (trans["p_smoothed"] > 0).all()
    dis = regimes.path_posterior_disagreement(spark, sf001).toPandas()
    assert (dis["p_best"] >= dis["p_path"]).all()


def test_hmm_job_writes_fits_labels_and_matrix(spark, sf0001):
    out = tempfile.mkdtemp(prefix="tidemark-test-hmm-")
    written = regimes.run_regimes_hmm(spark, sf0001, f"{out}/hmm")
    fits = spark.read.parquet(written["fits"]).toPandas()
    assert set(fits["seed"]) == set(range(42, 52))
    labelled = spark.read.parquet(written["regimes"]).toPandas()
    assert len(labelled) == regimes.regimes_hmm(spark, sf0001).count()
    matrix = spark.read.parquet(f"{out}/hmm/liquidity_regimes_hmm_transition").toPandas()
    assert (matrix.groupby("panel").size() == 9).all()
    assert np.allclose(matrix.groupby(["panel", "from_regime"])["p"].sum(), 1.0)
    assert os.path.isdir(f"{out}/hmm/liquidity_regimes_hmm.csv")


def test_spell_drivers_add_up(spark, sf0001):
    found = regimes.spell_drivers(spark, sf0001).toPandas()
    spells = regimes.regime_spells(spark, sf0001).toPandas()
    assert len(found) == len(spells) > 0
    assert np.allclose(found["from_assets"] + found["from_reverse_repo"] + found["from_treasury"], found["net_change"])
    net = indicators.net_liquidity(spark, sf0001).toPandas().set_index(["panel", "date"])["net_liquidity_usa_millions"]
    for panel, own in spells.groupby("panel"):
        whole = net[panel, own["spell_end"].max()] - net[panel, own["spell_start"].min()]
        assert np.isclose(found.loc[found["panel"] == panel, "net_change"].sum(), whole)
