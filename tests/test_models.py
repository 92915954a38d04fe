"""Regime models: exact inference against enumeration, planted regimes, fitting laws."""

import datetime as dt
import itertools

import numpy as np
import pytest

from tidemark.operators import baum_welch, gmm, hmm, model_math as M, regimes

UTC = dt.timezone.utc
FIXED = {k: np.asarray(v, dtype=float) for k, v in hmm.FIXED_MODEL.items()}


def test_inference_matches_enumeration():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(6, 4))
    start, trans, means, variances = FIXED["start_prob"], FIXED["transmat"], FIXED["means"], FIXED["variances"]
    log_b = M.diag_log_emissions(X, means, variances)
    paths = list(itertools.product(range(3), repeat=6))
    scores = np.array([
        np.log(start[p[0]]) + log_b[0, p[0]] + sum(np.log(trans[p[t - 1], p[t]]) + log_b[t, p[t]] for t in range(1, 6))
        for p in paths
    ])
    total = M.logsumexp(scores, 0)
    post = np.zeros((6, 3))
    for p, s in zip(paths, scores):
        for t in range(6):
            post[t, p[t]] += np.exp(s - total)
    ll, gamma, _ = M.forward_backward(log_b, start, trans)
    assert ll == pytest.approx(total, rel=1e-12)
    assert np.abs(gamma - post).max() < 1e-12
    assert tuple(M.viterbi(log_b, start, trans)) == paths[int(scores.argmax())]


def test_scan_matches_sequential_recursion_on_long_sequences():
    rng = np.random.default_rng(2)
    X = rng.normal(scale=3.0, size=(5000, 4))
    start, trans = FIXED["start_prob"], FIXED["transmat"]
    log_b = M.diag_log_emissions(X, FIXED["means"], FIXED["variances"])
    b = np.exp(log_b)
    alpha, c = start * b[0], []
    c.append(alpha.sum())
    alpha = alpha / alpha.sum()
    for t in range(1, len(X)):
        alpha = (alpha @ trans) * b[t]
        c.append(alpha.sum())
        alpha = alpha / alpha.sum()
    assert M.forward_backward(log_b, start, trans)[0] == pytest.approx(np.log(c).sum(), rel=1e-12)


def _planted(n, seed, stay=0.95):
    rng = np.random.default_rng(seed)
    states = [0]
    for _ in range(n - 1):
        states.append(states[-1] if rng.random() < stay else int(rng.integers(3)))
    states = np.array(states)
    centres = np.array([2.0, 0.0, -2.0])
    return states, centres[states][:, None] + rng.normal(scale=0.5, size=(n, 4))


def test_fit_recovers_planted_regimes_and_obeys_laws():
    states, X = _planted(1000, 3)
    (start, trans, means, variances), ll, n_iter = M.hmm_fit(X, 42)
    assert 1 <= n_iter <= 500 and np.isfinite(ll)
    assert np.allclose(trans.sum(1), 1.0, atol=1e-9) and np.isclose(start.sum(), 1.0, atol=1e-9)
    assert (variances >= 0.01).all()
    nxt = M.baum_welch_step(X, (start, trans, means, variances), M.hmm_e_step(X, (start, trans, means, variances)), 0.01)
    assert M.hmm_e_step(X, nxt)[0] - ll < 1e-4
    path = M.viterbi(M.diag_log_emissions(X, means, variances), start, M.smooth_rows(trans, 1e-3))
    order = np.argsort(-means.mean(axis=1))          # highest mean first = regime 0
    regime = np.argsort(order)[path]
    assert (regime == states).mean() >= 0.95


@pytest.fixture(params=[0, baum_welch.FEW], ids=["together", "last ones alone"])
def few(request, monkeypatch):
    """Fits step through the rows together to the end, or the last few go alone."""
    monkeypatch.setattr(baum_welch, "FEW", request.param)


@pytest.mark.parametrize("n, goes_alone", [(1, True), (baum_welch.FEW - 1, True), (baum_welch.FEW, False)])
def test_the_last_few_fits_go_alone(monkeypatch, n, goes_alone):
    first, alone = [], baum_welch._statistics_alone
    monkeypatch.setattr(baum_welch, "_statistics_alone", lambda spans, model: first.append(len(model[0])) or alone(spans, model))
    timelines = [(i, _planted(300, i)[1]) for i in range(n)]
    assert len(list(baum_welch.fit_timelines(timelines, (42,), 3, 500, 1e-4, 1e-2))) == n
    assert (first[:1] == [n]) == goes_alone


def test_fits_that_advance_together_equal_single_fits(monkeypatch, few):
    monkeypatch.setattr(baum_welch, "WIDTH", 5)             # fewer than pairs: places are taken over by waiting ones
    timelines = {n: _planted(n, n)[1] for n in (3, 64, 65, 200, 130)}
    found = {(key, seed): fit for key, seed, *fit in baum_welch.fit_timelines(timelines.items(), (42, 43), 3, 500, 1e-4, 1e-2)}
    assert len(found) == 10
    for (key, seed), (model, ll, steps) in found.items():
        single, single_ll, single_steps = M.hmm_fit(timelines[key], seed)
        assert steps == single_steps and ll == pytest.approx(single_ll, rel=1e-9)
        for a, b in zip(model, single):
            np.testing.assert_allclose(a, b, atol=1e-9)


def test_seeds_with_one_start_share_a_fit_and_keep_their_own_numbering(monkeypatch, few):
    advanced, one_pass = [], baum_welch._statistics
    monkeypatch.setattr(baum_welch, "_statistics", lambda spans, *rest: advanced.append(spans[-1][1].stop) or one_pass(spans, *rest))
    X, seeds = _planted(600, 8)[1], range(42, 52)
    starts = {tuple(np.sort(M.kmeans(X, 3, seed)[0][:, 0]).round(9)) for seed in seeds}
    found = {seed: fit for _, seed, *fit in baum_welch.fit_timelines([("a", X)], seeds, 3, 500, 1e-4, 1e-2, 1e-3)}
    assert max(advanced) == len(starts) < len(found) == 10
    assert len({tuple(np.argsort(model[2][:, 0])) for model, *_ in found.values()}) > 1
    for seed, (model, ll, steps, score) in found.items():
        single, single_ll, single_steps = M.hmm_fit(X, seed)
        assert steps == single_steps and ll == pytest.approx(single_ll, rel=1e-9)
        for a, b in zip(model, single):
            np.testing.assert_allclose(a, b, atol=1e-9)
        start, trans, means, variances = single
        assert score == pytest.approx(M.log_likelihood(X, start, M.smooth_rows(trans, 1e-3), means, variances), rel=1e-9)


def test_starts_of_all_seeds_are_found_together(monkeypatch):
    X, seeds = _planted(700, 9)[1], list(range(42, 52))
    single = np.array([M.kmeans(X, 3, seed)[0] for seed in seeds])
    rounds, one = [], M._lloyd
    monkeypatch.setattr(M, "_lloyd", lambda X, starts, *rest: rounds.append(len(starts)) or one(X, starts, *rest))
    np.testing.assert_allclose(M.kmeans_centres(X, 3, seeds), single, atol=1e-12)
    assert rounds == [10]
    for centres in single:                                  # each is the mean of the rows nearest to it
        nearest = ((X[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        np.testing.assert_allclose(centres, [X[nearest == c].mean(axis=0) for c in range(3)], atol=1e-9)
    assert np.isnan(M.kmeans_centres(X * 1e200, 3, seeds)).all()


def test_gmm_fit_laws():
    rng = np.random.default_rng(4)
    X = np.vstack([rng.normal(m, 0.5, (300, 6)) for m in (2.0, 0.0, -2.0)])
    (weights, means, covs), ll, n_iter, converged = M.gmm_fit(X, 42)
    assert weights.sum() == pytest.approx(1.0) and (weights > 0).all()
    for c in covs:
        assert np.allclose(c, c.T) and (np.linalg.eigvalsh(c) > 0).all()
    assert n_iter <= 100
    if n_iter < 100:
        _, resp = M.gmm_e_step(X, (weights, means, covs))
        assert M.gmm_e_step(X, M.gmm_m_step(X, resp, 1e-6, 10 * np.finfo(float).eps))[0] - ll < 1e-3
    assert sorted(np.round(means.mean(1))) == [-2.0, 0.0, 2.0]


def _sequences(spark, panels):
    rows = []
    for panel, X in panels.items():
        for i, x in enumerate(X):
            day = dt.datetime(2000, 1, 1, tzinfo=UTC) + dt.timedelta(days=i)
            rows.append((panel, day, *map(float, x)))
    cols = ", ".join(f"{c} double" for c in regimes.HMM_FEATURES)
    df = spark.createDataFrame(rows, f"panel string, date timestamp, {cols}")
    return regimes.standardize(df, regimes.HMM_FEATURES)


def test_spark_fits_handle_planted_and_degenerate_timelines(spark):
    _, X = _planted(400, 5)
    seq = _sequences(spark, {"good": X, "short": X[:2]})
    fits = hmm.fit_restarts(seq, seeds=(42, 43)).collect()
    status = {(r.panel, r.seed): r.status for r in fits}
    assert status[("short", 42)] == "too_few_rows" and status[("good", 42)] == "ok"
    best = hmm.best_restart(hmm.fit_restarts(seq, seeds=(42, 43))).collect()
    assert [r.panel for r in best] == ["good"]
    good = [r for r in fits if r.panel == "good"]
    assert best[0].score == max(r.score for r in good)


def test_fixed_inference_in_spark_matches_kernel(spark):
    _, X = _planted(300, 6)
    seq = _sequences(spark, {"a": X})
    out = hmm.infer_fixed(seq).orderBy("date").toPandas()
    Xs = seq.orderBy("date").toPandas()[[regimes.scaled_name(c) for c in regimes.HMM_FEATURES]].to_numpy()
    ll, gamma, _ = M.forward_backward(M.diag_log_emissions(Xs, FIXED["means"], FIXED["variances"]), FIXED["start_prob"], FIXED["transmat"])
    assert out["log_likelihood"].iloc[0] == pytest.approx(ll, rel=1e-12)
    assert np.abs(out[["p0", "p1", "p2"]].to_numpy() - gamma).max() < 1e-12
    assert np.allclose(out[["p0", "p1", "p2"]].sum(axis=1), 1.0, atol=1e-9)


def test_gmm_assign_closed_form(spark):
    rng = np.random.default_rng(7)
    cols = list(regimes.GMM_FEATURES)
    rows = [("p", dt.datetime(2000, 1, 1, tzinfo=UTC) + dt.timedelta(days=i), *map(float, rng.normal(size=6))) for i in range(50)]
    df = spark.createDataFrame(rows, "panel string, date timestamp, " + ", ".join(f"{c} double" for c in cols))
    std = regimes.standardize(df, cols)
    out = gmm.assign_fixed(std).orderBy("date").toPandas()
    Xs = std.orderBy("date").toPandas()[[regimes.scaled_name(c) for c in cols]].to_numpy()
    logits = np.stack([-0.5 * ((Xs - m) ** 2).sum(1) for m in (1.0, 0.0, -1.0)], axis=1)
    p = np.exp(logits - M.logsumexp(logits, 1)[:, None])
    assert np.abs(out[["p0", "p1", "p2"]].to_numpy() - p).max() < 1e-12
    assert (out["component"].to_numpy() == p.argmax(1)).all()
