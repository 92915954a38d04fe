"""Hidden Markov regime models as grouped Spark jobs.

The unit of parallel work is one timeline (``panel``) for inference.  For fitting, every task
reads its share of the timelines in order and advances the restarts of many of them together
(see ``baum_welch``), holding a bounded number at a time.  Only parameters and per-row results
come back as rows.  A timeline holds one row per date, so it is bounded by its calendar span,
not by the size of the raw history.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from tidemark.operators import baum_welch
from tidemark.operators import model_math as M
from tidemark.operators.align import spread_by_key
from tidemark.operators.regimes import HMM_FEATURES, N_STATES, RANKING_FEATURES, scaled_name

# Python workers need not have this package installed: ship the kernels and the
# grouped functions inside the task by pickling these modules by value.
cloudpickle.register_pickle_by_value(M)
cloudpickle.register_pickle_by_value(baum_welch)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALED = [scaled_name(c) for c in HMM_FEATURES]
SEEDS = tuple(range(42, 52))
MAX_ITER = 500
TOL = 1e-4
MIN_COVAR = 1e-2
TRANSITION_EPS = 1e-3

# The fixed reference model: uniform start, sticky transitions, unit-variance emissions
# with every mean +1 in state 0, 0 in state 1 and -1 in state 2.
FIXED_MODEL = {
    "start_prob": [1 / 3, 1 / 3, 1 / 3],
    "transmat": [[0.90, 0.07, 0.03], [0.05, 0.90, 0.05], [0.02, 0.08, 0.90]],
    "means": [[1.0] * 4, [0.0] * 4, [-1.0] * 4],
    "variances": [[1.0] * 4, [1.0] * 4, [1.0] * 4],
}

INFER_SCHEMA = (
    "panel string, date timestamp, state int, p0 double, p1 double, p2 double, log_likelihood double, "
    + ", ".join(f"{c} double" for c in HMM_FEATURES)
)
FIT_SCHEMA = (
    "panel string, seed int, status string, start_prob array<double>, transmat array<array<double>>, "
    "means array<array<double>>, variances array<array<double>>, n_iter int, log_likelihood double, score double"
)
PARAMS_SCHEMA = (
    "panel string, start_prob array<double>, transmat array<array<double>>, "
    "means array<array<double>>, variances array<array<double>>, log_likelihood double"
)


def _sequence(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
    return pdf, pdf[SCALED].to_numpy(dtype=float)


def _arrays(model) -> tuple[np.ndarray, ...]:
    return tuple(np.asarray(model[k], dtype=float) for k in ("start_prob", "transmat", "means", "variances"))


def _infer_frame(pdf: pd.DataFrame, model) -> pd.DataFrame:
    pdf, X = _sequence(pdf)
    start, trans, means, variances = _arrays(model)
    log_b = M.diag_log_emissions(X, means, variances)
    ll, gamma, _ = M.forward_backward(log_b, start, trans)
    path = M.viterbi(log_b, start, trans)
    out = pd.DataFrame(
        {
            "panel": pdf["panel"],
            "date": pdf["date"],
            "state": path.astype("int32"),
            "p0": gamma[:, 0],
            "p1": gamma[:, 1],
            "p2": gamma[:, 2],
            "log_likelihood": ll,
        }
    )
    for c in HMM_FEATURES:
        out[c] = pdf[c].to_numpy(dtype=float)
    return out


def infer_fixed(sequences: DataFrame, model=FIXED_MODEL) -> DataFrame:
    """Best path, per-row posteriors and the sequence log-likelihood under one fixed model."""
    cols = ["panel", "date", *SCALED, *HMM_FEATURES]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _infer_frame(pdf, model)

    return spread_by_key(sequences.select(*cols), ["panel"]).groupBy("panel").applyInPandas(run, INFER_SCHEMA)


def _model(row: pd.Series) -> dict:
    """Model arrays of one parameter row."""
    return {k: np.array([np.asarray(v, dtype=float) for v in row[k]]) if k != "start_prob" else np.asarray(row[k], dtype=float)
            for k in ("start_prob", "transmat", "means", "variances")}


def _state_order(path: np.ndarray, ranking: np.ndarray) -> np.ndarray:
    """States from expansive to contractive by the rows that a path gives them, as ``regimes.state_order``."""
    score = [ranking[path == s].mean(axis=0).sum() if (path == s).any() else -np.inf for s in range(N_STATES)]
    return np.argsort(-np.array(score), kind="stable")


def _unnumbered(start, trans, means, variances) -> bytes:
    """The same for models that differ only in the numbering of their states."""
    order = np.lexsort(means.T)
    return b"".join(part.tobytes() for part in (start[order], trans[np.ix_(order, order)], means[order], variances[order]))


def restart_agreement(sequences: DataFrame, fits: DataFrame, eps: float = TRANSITION_EPS) -> DataFrame:
    """How far the regimes of each panel's restarts agree: panel, n_rows, n_fits, mean_agreement, min_agreement.

    Every usable fit labels the panel's rows by its best path, with states ranked into regimes as
    in ``state_order``.  Two fits agree on the share of rows that both give the same regime; the
    mean and the least share over all pairs of fits are returned, NULL with fewer than two fits.
    Fits that differ only in the numbering of their states are labelled once.
    """
    schema = "panel string, n_rows long, n_fits int, mean_agreement double, min_agreement double"

    def regimes_of(X: np.ndarray, ranking: np.ndarray, model) -> np.ndarray:
        start, trans, means, variances = model
        path = M.viterbi(M.diag_log_emissions(X, means, variances), start, M.smooth_rows(trans, eps))
        return np.argsort(_state_order(path, ranking))[path]

    def run(pdf: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=["panel", "n_rows", "n_fits", "mean_agreement", "min_agreement"])
        pdf, X = _sequence(pdf)
        ranking = pdf[list(RANKING_FEATURES)].to_numpy(dtype=float)
        models = [_arrays(_model(fit)) for _, fit in own.iterrows()]
        kinds = [_unnumbered(*model) for model in models]
        regimes = {kind: regimes_of(X, ranking, model) for kind, model in dict(zip(kinds, models)).items()}
        labels = np.array([regimes[kind] for kind in kinds])
        shares = [None, None]
        if len(labels) > 1:
            one_hot = (labels[:, :, None] == np.arange(N_STATES)).reshape(len(labels), -1).astype(float)
            agreement = (one_hot @ one_hot.T)[np.triu_indices(len(labels), 1)] / len(X)
            shares = [float(agreement.mean()), float(agreement.min())]
        return pd.DataFrame([[pdf["panel"].iloc[0], len(X), len(labels), *shares]], columns=["panel", "n_rows", "n_fits", "mean_agreement", "min_agreement"])

    seq = spread_by_key(sequences.select("panel", "date", *SCALED, *RANKING_FEATURES), ["panel"])
    usable = fits.filter("status = 'ok'").select("panel", "start_prob", "transmat", "means", "variances")
    return seq.groupBy("panel").cogroup(usable.groupBy("panel")).applyInPandas(run, schema)


def infer_with(sequences: DataFrame, params: DataFrame) -> DataFrame:
    """As ``infer_fixed`` with one parameter row per panel (start_prob, transmat, means, variances)."""
    cols = ["panel", "date", *SCALED, *HMM_FEATURES]

    def run(pdf: pd.DataFrame, prm: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or prm.empty:
            return pd.DataFrame(columns=["panel", "date", "state", "p0", "p1", "p2", "log_likelihood", *HMM_FEATURES])
        return _infer_frame(pdf, _model(prm.iloc[0]))

    p = params.select("panel", "start_prob", "transmat", "means", "variances")
    seq = spread_by_key(sequences.select(*cols), ["panel"])
    return seq.groupBy("panel").cogroup(p.groupBy("panel")).applyInPandas(run, INFER_SCHEMA)


def _as_lists(a: np.ndarray):
    return [list(map(float, r)) for r in a]


def _timelines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one panel after another, from batches sorted by panel."""
    parts = []
    for batch in batches:
        for panel, rows in batch.groupby("panel", sort=False):
            if parts and parts[-1]["panel"].iloc[0] != panel:
                yield pd.concat(parts, ignore_index=True)
                parts = []
            parts.append(rows)
    if parts:
        yield pd.concat(parts, ignore_index=True)


def _in_order(rows: DataFrame) -> DataFrame:
    """Whole timelines per task, in one task per core so that each advances many of them together."""
    n = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n, "panel").sortWithinPartitions("panel", "date")


def _finished(timelines, seeds, max_iter: int, tol: float, min_covar: float, eps: float):
    """(key, fits) of every (key, X) once all its restarts have ended.

    Fits are ordered by seed: (seed, model, log-likelihood, steps, score), the score being the
    log-likelihood with smoothed transitions; NaN for a fit that failed.
    """
    ended = {}
    for key, seed, model, loglik, steps, score in baum_welch.fit_timelines(timelines, seeds, N_STATES, max_iter, tol, min_covar, eps):
        fits = ended.setdefault(key, [])
        fits.append((seed, model, loglik, steps, score if np.isfinite(loglik) else np.nan))
        if len(fits) == len(seeds):
            yield key, sorted(ended.pop(key), key=lambda fit: fit[0])


def fit_restarts(sequences: DataFrame, seeds=SEEDS, max_iter: int = MAX_ITER, tol: float = TOL,
                 min_covar: float = MIN_COVAR, eps: float = TRANSITION_EPS) -> DataFrame:
    """Baum-Welch fits per (panel, seed).

    ``status`` is 'ok', 'too_few_rows' (fewer rows than states) or 'failed'.  ``score``
    is the log-likelihood of the sequence under the fit with each transition row
    smoothed as (p + eps) / sum(p + eps), which is how restarts are compared.
    """
    seeds = [int(s) for s in seeds]
    columns = [f.split()[0] for f in FIT_SCHEMA.replace("array<array<double>>", "a").split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        short = []

        def long_enough():
            for pdf in _timelines(batches):
                panel, X = pdf["panel"].iloc[0], pdf[SCALED].to_numpy(dtype=float)
                if len(X) < N_STATES:
                    short.append(panel)
                else:
                    yield panel, X

        for panel, fits in _finished(long_enough(), seeds, max_iter, tol, min_covar, eps):
            rows = []
            for seed, (start, trans, means, variances), ll, n_iter, score in fits:
                if np.isfinite(ll):
                    rows.append([panel, seed, "ok", start.tolist(), _as_lists(trans), _as_lists(means), _as_lists(variances), n_iter, ll, score])
                else:
                    rows.append([panel, seed, "failed", *[None] * 7])
            yield pd.DataFrame(rows, columns=columns)
        if short:
            yield pd.DataFrame([[panel, seed, "too_few_rows", *[None] * 7] for panel in short for seed in seeds], columns=columns)

    return _in_order(sequences.select("panel", "date", *SCALED)).mapInPandas(run, FIT_SCHEMA)


def walk_forward(rows: DataFrame, min_rows: int, seeds=SEEDS, eps: float = TRANSITION_EPS) -> DataFrame:
    """Regimes without hindsight: each year's rows under the best restart fitted on the panel's earlier years.

    ``rows`` has panel, date, year and the unscaled model columns.  Years with at least ``min_rows``
    rows before them are labelled.  Scaling, fits and the ranking of states use the earlier rows;
    the year's rows get state probabilities given the rows up to each of them.  A year without a
    successful fit gives no rows.
    """
    schema = "panel string, date timestamp, regime int, p_regime_0 double, p_regime_1 double, p_regime_2 double"
    seeds = [int(s) for s in seeds]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        years = {}

        def earlier_rows():
            for pdf in _timelines(batches):
                values, year = pdf[list(HMM_FEATURES)].to_numpy(dtype=float), pdf["year"].to_numpy()
                for target in np.unique(year):
                    n, end = np.searchsorted(year, [target, target + 1])
                    if n < max(min_rows, N_STATES):
                        continue
                    known = values[:n]
                    moving = known.max(axis=0) > known.min(axis=0)
                    scaled = np.where(moving, (values[:end] - known.mean(axis=0)) / np.where(moving, known.std(axis=0), 1.0), 0.0)
                    key = pdf["panel"].iloc[0], int(target)
                    years[key] = pdf[["panel", "date"]].iloc[n:end], scaled, pdf[list(RANKING_FEATURES)].to_numpy(dtype=float)[:n]
                    yield key, scaled[:n]

        for key, fits in _finished(earlier_rows(), seeds, MAX_ITER, TOL, MIN_COVAR, eps):
            out, scaled, ranking = years.pop(key)
            usable = [fit for fit in fits if not np.isnan(fit[4])]
            if not usable:
                continue
            start, trans, means, variances = max(usable, key=lambda fit: fit[4])[1]
            log_b, trans, n = M.diag_log_emissions(scaled, means, variances), M.smooth_rows(trans, eps), len(ranking)
            order = _state_order(M.viterbi(log_b[:n], start, trans), ranking)
            p = M.filtered(log_b, start, trans)[n:, order]
            yield out.assign(regime=p.argmax(axis=1).astype("int32"), p_regime_0=p[:, 0], p_regime_1=p[:, 1], p_regime_2=p[:, 2])

    return _in_order(rows.select("panel", "date", "year", *HMM_FEATURES)).mapInPandas(run, schema)


def best_restart(fits: DataFrame) -> DataFrame:
    """Per panel, the restart with the highest smoothed score; lowest seed on ties; NaN never wins."""
    ok = fits.filter((F.col("status") == "ok") & F.col("score").isNotNull() & ~F.isnan("score"))
    rank = F.row_number().over(Window.partitionBy("panel").orderBy(F.col("score").desc(), F.col("seed")))
    return ok.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def smoothed_params(best: DataFrame, eps: float = TRANSITION_EPS) -> DataFrame:
    """Parameters of the chosen fits with smoothed transition rows, ready for inference."""
    row_sum = lambda r: F.aggregate(r, F.lit(0.0), lambda a, v: a + v + F.lit(eps))
    smooth = F.transform("transmat", lambda r: F.transform(r, lambda v: (v + F.lit(eps)) / row_sum(r)))
    return best.select("panel", "seed", "start_prob", smooth.alias("transmat"), "means", "variances")


def baum_welch_fixed_start(sequences: DataFrame, steps: int = 10, model=FIXED_MODEL, min_covar: float = MIN_COVAR) -> DataFrame:
    """Exactly ``steps`` Baum-Welch re-estimations from a fixed model, per panel (>= 3 rows)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, X = _sequence(pdf)
        if len(X) < N_STATES:
            return pd.DataFrame(columns=["panel", "start_prob", "transmat", "means", "variances", "log_likelihood"])
        params = _arrays(model)
        stats = M.hmm_e_step(X, params)
        for _ in range(steps):
            params = M.baum_welch_step(X, params, stats, min_covar)
            stats = M.hmm_e_step(X, params)
        start, trans, means, variances = params
        return pd.DataFrame([{
            "panel": pdf["panel"].iloc[0], "start_prob": list(map(float, start)), "transmat": _as_lists(trans),
            "means": _as_lists(means), "variances": _as_lists(variances), "log_likelihood": float(stats[0]),
        }])

    seq = spread_by_key(sequences.select("panel", "date", *SCALED), ["panel"])
    return seq.groupBy("panel").applyInPandas(run, PARAMS_SCHEMA)
