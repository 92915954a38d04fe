"""Labels without hindsight, agreement of restarts and the blocked best path."""

import datetime as dt
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import hmm
from tidemark.operators import model_math as M
from tidemark.operators.regimes import HMM_FEATURES, standardize
from tidemark.plans import regimes


def plain_best_path(log_b, start, trans):
    """The best path row by row."""
    log_a, score, back = np.log(trans), np.log(start) + log_b[0], []
    for row in log_b[1:]:
        every = score[:, None] + log_a
        back.append(every.argmax(axis=0))
        score = every.max(axis=0) + row
    path = [int(score.argmax())]
    for came_from in reversed(back):
        path.append(int(came_from[path[-1]]))
    return path[::-1]


@pytest.mark.parametrize("n", [1, 2, 3, 17, 100, 2500])
def test_best_path_in_blocks_is_the_plain_one(n):
    rng = np.random.default_rng(n)
    log_b, start = rng.normal(size=(n, 3)) * 3, np.array([0.2, 0.5, 0.3])
    trans = np.array([[0.9, 0.1, 1e-300], [0.1, 0.8, 0.1], [0.3, 0.3, 0.4]])
    assert M.viterbi(log_b, start, trans).tolist() == plain_best_path(log_b, start, trans)


def test_filter_is_the_last_posterior_of_every_prefix():
    rng = np.random.default_rng(4)
    log_b, start, trans = rng.normal(size=(12, 3)), np.array([0.2, 0.5, 0.3]), np.array([[0.8, 0.1, 0.1], [0.2, 0.7, 0.1], [0.1, 0.3, 0.6]])
    found = M.filtered(log_b, start, trans)
    for t in range(12):
        np.testing.assert_allclose(found[t], M.forward_backward(log_b[: t + 1], start, trans)[1][-1])


@pytest.fixture(scope="module")
def features(spark):
    """Made-up features with clear regimes: one panel over four years, one too short."""
    rng, rows = np.random.default_rng(9), []
    for panel, n in (("a", 700), ("b", 150)):
        state = np.repeat(rng.integers(0, 3, n // 10 + 1), 10)[:n]
        x = np.array([2.0, 0.0, -2.0])[state][:, None] + 0.3 * rng.normal(size=(n, 4))
        x[5, 0] = np.nan
        dates = pd.date_range("2020-01-01", periods=n, freq="2D")
        rows += [(panel, d.to_pydatetime(), *map(float, v)) for d, v in zip(dates, x)]
    return spark.createDataFrame(rows, "panel string, date timestamp, " + ", ".join(f"{c} double" for c in HMM_FEATURES))


def collected(df) -> pd.DataFrame:
    return df.toPandas().sort_values(["panel", "date"]).reset_index(drop=True)


def test_labels_do_not_depend_on_later_rows(features):
    found = collected(regimes.walk_forward_from(features))
    p = found[["p_regime_0", "p_regime_1", "p_regime_2"]].to_numpy()
    assert set(found["panel"]) == {"a"} and set(found["date"].dt.year) == {2022, 2023}
    assert np.allclose(p.sum(axis=1), 1) and (p >= 0).all() and (p.argmax(axis=1) == found["regime"]).all()
    level = found.merge(features.toPandas(), on=["panel", "date"]).groupby("regime")["netliq_z252"].mean()
    assert level[0] > 1.5 > 0.5 > abs(level[1]) and level[2] < -1.5
    cut = found["date"].iloc[len(found) // 3]
    pd.testing.assert_frame_equal(collected(regimes.walk_forward_from(features.filter(F.col("date") <= F.lit(cut)))), found[found["date"] <= cut])


def test_agreement_ignores_the_numbering_of_states(spark, features):
    seq = standardize(features.filter("not isnan(netliq_z252)"), HMM_FEATURES)
    fit = lambda panel, seed, order, status="ok": (panel, seed, status, [1 / 3] * 3, [[0.8 if i == j else 0.1 for j in range(3)] for i in range(3)], [[m] * 4 for m in order], [[0.1] * 4] * 3)
    schema = "panel string, seed int, status string, start_prob array<double>, transmat array<array<double>>, means array<array<double>>, variances array<array<double>>"
    fits = [fit("a", 42, (1.2, 0.0, -1.2)), fit("a", 43, (-1.2, 1.2, 0.0)), fit("a", 44, (5.0, 0.0, -5.0)), fit("a", 45, (0.0, 0.0, 0.0), "failed"), fit("b", 42, (1.2, 0.0, -1.2))]
    found = {r.panel: r for r in hmm.restart_agreement(seq, spark.createDataFrame(fits, schema)).collect()}
    assert (found["a"].n_rows, found["a"].n_fits) == (699, 3) and (found["b"].n_fits, found["b"].mean_agreement, found["b"].min_agreement) == (1, None, None)
    same = hmm.restart_agreement(seq, spark.createDataFrame(fits[:2], schema)).filter("panel = 'a'").first()
    assert same.min_agreement == same.mean_agreement == 1.0
    assert found["a"].min_agreement < found["a"].mean_agreement < 1.0
    assert hmm.restart_agreement(seq, spark.createDataFrame([], schema)).filter("n_fits = 0 and mean_agreement is null").count() == 2


def test_models_are_told_apart_but_for_the_numbering_of_states():
    rng, order = np.random.default_rng(6), [2, 0, 1]
    start, trans, means, variances = rng.random(3), rng.random((3, 3)), rng.random((3, 4)), rng.random((3, 4))
    renumbered = start[order], trans[np.ix_(order, order)], means[order], variances[order]
    assert hmm._unnumbered(*renumbered) == hmm._unnumbered(start, trans, means, variances)
    assert hmm._unnumbered(start, trans[order], means, variances) != hmm._unnumbered(start, trans, means, variances)
