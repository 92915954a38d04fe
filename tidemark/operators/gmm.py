"""Gaussian-mixture regime models.

Fitting runs per timeline in a grouped task (one row per date, so the group is bounded
by the timeline's calendar span).  Assignment under a fixed model with identity
covariances is closed form and stays in JVM expressions.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from tidemark.operators import model_math as M
from tidemark.operators.align import spread_by_key
from tidemark.operators.regimes import GMM_FEATURES, N_STATES, argmax_state, scaled_name

# Python workers need not have this package installed: ship the kernels and the
# grouped functions inside the task by pickling these modules by value.
cloudpickle.register_pickle_by_value(M)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALED = [scaled_name(c) for c in GMM_FEATURES]
SEED = 42
MAX_ITER = 100
TOL = 1e-3
REG_COVAR = 1e-6
# Fixed start: equal weights, every mean +1 / 0 / -1, identity covariances.
FIXED_MEANS = (1.0, 0.0, -1.0)

COMPONENT_SCHEMA = (
    "panel string, component int, weight double, mean array<double>, covariance array<array<double>>, "
    "n_iter int, converged boolean, avg_log_likelihood double"
)
FIXED_STEPS_SCHEMA = (
    "panel string, component int, weight double, mean array<double>, covariance array<array<double>>, "
    "avg_log_likelihood double"
)
ASSIGN_SCHEMA = "panel string, date timestamp, component int, p0 double, p1 double, p2 double"


def _matrix(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    return pdf, pdf[SCALED].to_numpy(dtype=float)


def _component_rows(panel, params, extra) -> pd.DataFrame:
    weights, means, covs = params
    rows = []
    for k in range(len(weights)):
        rows.append({"panel": panel, "component": k, "weight": float(weights[k]), "mean": list(map(float, means[k])),
                     "covariance": [list(map(float, r)) for r in covs[k]], **extra})
    return pd.DataFrame(rows)


def fit(rows: DataFrame, seed: int = SEED, max_iter: int = MAX_ITER, tol: float = TOL, reg_covar: float = REG_COVAR) -> DataFrame:
    """Three-component full-covariance mixture per panel, by EM from a seeded k-means start."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, X = _matrix(pdf)
        if len(X) < N_STATES:
            return pd.DataFrame(columns=["panel", "component", "weight", "mean", "covariance", "n_iter", "converged", "avg_log_likelihood"])
        params, ll, n_iter, converged = M.gmm_fit(X, seed, N_STATES, max_iter, tol, reg_covar)
        return _component_rows(pdf["panel"].iloc[0], params,
                               {"n_iter": int(n_iter), "converged": bool(converged), "avg_log_likelihood": float(ll)})

    return spread_by_key(rows.select("panel", "date", *SCALED), ["panel"]).groupBy("panel").applyInPandas(run, COMPONENT_SCHEMA)


def fit_and_assign(rows: DataFrame, seed: int = SEED, max_iter: int = MAX_ITER, tol: float = TOL, reg_covar: float = REG_COVAR) -> DataFrame:
    """Membership probabilities of every row under its panel's fit (the same fit as ``fit``)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, X = _matrix(pdf)
        if len(X) < N_STATES:
            return pd.DataFrame(columns=["panel", "date", "component", "p0", "p1", "p2"])
        params, _, _, _ = M.gmm_fit(X, seed, N_STATES, max_iter, tol, reg_covar)
        _, resp = M.gmm_e_step(X, params)
        return pd.DataFrame({"panel": pdf["panel"], "date": pdf["date"], "component": resp.argmax(1).astype("int32"),
                             "p0": resp[:, 0], "p1": resp[:, 1], "p2": resp[:, 2]})

    return spread_by_key(rows.select("panel", "date", *SCALED), ["panel"]).groupBy("panel").applyInPandas(run, ASSIGN_SCHEMA)


def assign_with(rows: DataFrame, params: DataFrame) -> DataFrame:
    """Membership probabilities of every row under stored per-panel parameters (one row per component)."""

    def run(pdf: pd.DataFrame, prm: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or prm.empty:
            return pd.DataFrame(columns=["panel", "date", "component", "p0", "p1", "p2"])
        pdf, X = _matrix(pdf)
        prm = prm.sort_values("component")
        weights = prm["weight"].to_numpy(dtype=float)
        means = np.stack([np.asarray(m, dtype=float) for m in prm["mean"]])
        covs = np.stack([np.stack([np.asarray(r, dtype=float) for r in c]) for c in prm["covariance"]])
        _, resp = M.gmm_e_step(X, (weights, means, covs))
        return pd.DataFrame({"panel": pdf["panel"], "date": pdf["date"], "component": resp.argmax(1).astype("int32"),
                             "p0": resp[:, 0], "p1": resp[:, 1], "p2": resp[:, 2]})

    seq = spread_by_key(rows.select("panel", "date", *SCALED), ["panel"])
    p = params.select("panel", "component", "weight", "mean", "covariance")
    return seq.groupBy("panel").cogroup(p.groupBy("panel")).applyInPandas(run, ASSIGN_SCHEMA)


def em_fixed_start(rows: DataFrame, steps: int = 20, reg_covar: float = REG_COVAR) -> DataFrame:
    """Exactly ``steps`` EM steps per panel (>= 3 rows) from the fixed start."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, X = _matrix(pdf)
        if len(X) < N_STATES:
            return pd.DataFrame(columns=["panel", "component", "weight", "mean", "covariance", "avg_log_likelihood"])
        d = X.shape[1]
        params = (np.full(N_STATES, 1.0 / N_STATES), np.array([[m] * d for m in FIXED_MEANS]), np.stack([np.eye(d)] * N_STATES))
        for _ in range(steps):
            _, resp = M.gmm_e_step(X, params)
            params = M.gmm_m_step(X, resp, reg_covar)
        ll, _ = M.gmm_e_step(X, params)
        return _component_rows(pdf["panel"].iloc[0], params, {"avg_log_likelihood": float(ll)})

    return spread_by_key(rows.select("panel", "date", *SCALED), ["panel"]).groupBy("panel").applyInPandas(run, FIXED_STEPS_SCHEMA)


def assign_fixed(rows: DataFrame) -> DataFrame:
    """Memberships under equal weights, means +1 / 0 / -1 and identity covariances, in JVM expressions.

    p_k = exp(-|x - mu_k|^2 / 2) / sum_j exp(-|x - mu_j|^2 / 2), computed relative to the
    largest exponent so that no term overflows.
    """
    logits = []
    for m in FIXED_MEANS:
        sq = None
        for c in SCALED:
            term = (F.col(c) - F.lit(m)) * (F.col(c) - F.lit(m))
            sq = term if sq is None else sq + term
        logits.append(-0.5 * sq)
    top = F.greatest(*logits)
    ex = [F.exp(l - top) for l in logits]
    total = ex[0] + ex[1] + ex[2]
    probs = [(e / total).alias(f"p{k}") for k, e in enumerate(ex)]
    out = rows.select("panel", "date", *probs)
    return out.select("panel", "date", argmax_state(["p0", "p1", "p2"]).alias("component"), "p0", "p1", "p2")
