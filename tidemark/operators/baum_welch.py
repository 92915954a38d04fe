"""Baum-Welch fits of many timelines at once.

A pass over one timeline is a recursion from row to row whose steps are tiny 3x3 products.
Many fits therefore take each step together: arrays are laid out as (row, state, fit), so that
one NumPy call serves all fits.  A fit that has converged makes room for the next one, which
keeps the calls full and bounds the memory by ``WIDTH`` fits and ``CELLS`` rows of them.
Each fit follows the steps and the stopping rule of ``model_math.hmm_fit``.

Seeds often lead to the same start but for the numbering of its states.  Re-estimation treats
all states alike, so such seeds share one fit and number its states each in their own way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tidemark.operators import model_math as M

WIDTH = 2000       # fits that advance together
CELLS = 5_000_000  # rows of all fits held at once; longer timelines advance in smaller groups
BLOCK = 256        # rows between two looks at which timelines have ended
FEW = 6            # with fewer fits of full length left, each one is passed over alone
TILE = 64          # fits whose rows are turned together, few enough for the processor's cache


class _Fit:
    """One start with the model to try next and the last one that was accepted.

    ``seeds`` gives, for every seed with this start, the fit's state for each of its states.
    """

    def __init__(self, key, terms: np.ndarray, model, seeds: dict[int, np.ndarray]):
        self.key, self.terms, self.model, self.seeds = key, terms, model, seeds
        self.accepted, self.loglik, self.steps, self.ended = None, -np.inf, 0, False


def _stack(models) -> tuple[np.ndarray, ...]:
    return tuple(np.stack(part) for part in zip(*models))


def _spans(fits) -> list[tuple[np.ndarray, slice]]:
    """Neighbouring fits of one timeline: (its terms, their columns)."""
    spans, first = [], 0
    for i in range(1, len(fits) + 1):
        if i == len(fits) or fits[i].terms is not fits[first].terms:
            spans.append((fits[first].terms, slice(first, i)))
            first = i
    return spans


class _Memory:
    """Arrays that are used again by every pass."""

    def __init__(self):
        self.held = {}

    def array(self, name: str, size: int) -> np.ndarray:
        if name not in self.held or len(self.held[name]) < size:
            self.held[name] = np.empty(size)
        return self.held[name]


def _blocks(spans, k: int, memory: _Memory) -> list[tuple]:
    """Runs of rows, each with the fits whose timeline reaches it; longest timelines come first.

    (first row, spans, emissions, state probabilities, scales), the last three to be filled.
    """
    longest, found, cells = len(spans[0][0]), [], 0
    for at in range(0, longest, BLOCK):
        spans = [span for span in spans if len(span[0]) > at]
        shape = min(BLOCK, longest - at), spans[-1][1].stop
        found.append((at, spans, cells, shape))
        cells += shape[0] * shape[1]
    b, alpha, scale = memory.array("b", k * cells), memory.array("alpha", k * cells), memory.array("scale", cells)
    part = lambda whole, at, rows, *shape: whole[at:at + rows * int(np.prod(shape))].reshape(rows, *shape)
    return [(at, spans, part(b, k * cell, rows, k, m), part(alpha, k * cell, rows, k, m), part(scale, cell, rows, m))
            for at, spans, cell, (rows, m) in found]


def _forward(blocks, model, memory: _Memory) -> np.ndarray:
    """Log-likelihoods; fills emissions, state probabilities given the rows so far, and their scales."""
    start, trans, means, variances = model
    n, k = start.shape
    const = (means**2 / variances + np.log(variances)).sum(axis=2) + means.shape[2] * M.LOG_2PI
    weights = np.concatenate([-0.5 * const[:, :, None], means / variances, -0.5 / variances], axis=2)
    steps, loglik, state = trans.transpose(1, 2, 0), np.zeros(n), None
    for at, spans, b, alpha, scale in blocks:
        rows, _, m = b.shape
        by_fit = memory.array("by fit", k * BLOCK * n)[:b.size].reshape(m, k, rows)
        for terms, cols in spans:
            own = terms[at:at + rows]
            by_fit[cols, :, :len(own)] = (weights[cols].reshape(-1, own.shape[1]) @ own.T).reshape(-1, k, len(own))
            by_fit[cols, :, len(own):] = 0.0                     # rows after the end change nothing
        for i in range(0, m, TILE):
            b[:, :, i:i + TILE] = by_fit[i:i + TILE].transpose(2, 1, 0)
        top = b.max(axis=1)
        b -= top[:, None]
        np.exp(b, out=b)
        a, moved, nxt = np.ascontiguousarray(steps[:, :, :m]), np.empty((k, k, m)), np.empty((k, m))
        for seen, total, reached in zip(b, scale, alpha):
            if state is None:
                np.multiply(start.T, seen, out=nxt)
            else:
                np.multiply(a, state[:, None, :m], out=moved)
                np.add.reduce(moved, axis=0, out=nxt)
                np.multiply(nxt, seen, out=nxt)
            np.add.reduce(nxt, axis=0, out=total)
            np.divide(nxt, total, out=reached)
            state = reached
        loglik[:m] += top.sum(axis=0) + np.log(scale).sum(axis=0)
    return loglik


def _statistics_alone(spans, model):
    """As ``_statistics``, by running products over the rows of one fit after another."""
    found = []
    for terms, cols in spans:
        X = terms[:, 1:model[2].shape[2] + 1]
        for i in range(cols.start, cols.stop):
            loglik, gamma, moves = M.hmm_e_step(X, [part[i] for part in model])
            found.append((loglik, gamma[0], moves, gamma.T @ terms))
    return _stack(found)


def _statistics(spans, model, memory: _Memory):
    """(log-likelihoods, first-row posteriors, expected transitions, weighted sums of the terms per state).

    Stepping through the rows takes about as long for one fit as for a hundred, so the last few go alone.
    """
    if sum(len(terms) * (cols.stop - cols.start) for terms, cols in spans) < FEW * len(spans[0][0]):
        return _statistics_alone(spans, model)
    trans = model[1]
    n, k, _ = trans.shape
    blocks = _blocks(spans, k, memory)
    loglik = _forward(blocks, model, memory)
    back = trans.transpose(2, 1, 0)                              # (to, from, fit)
    moves, sums = np.zeros((k, k, n)), np.zeros((n, k, spans[0][0].shape[1]))
    later = np.full((k, n), 1.0 / k)
    for i in reversed(range(len(blocks))):
        at, spans, b, alpha, scale = blocks[i]
        rows, _, m = b.shape
        beta = memory.array("beta", k * BLOCK * n)[:b.size].reshape(b.shape)
        a, moved, nxt, total = np.ascontiguousarray(back[:, :, :m]), np.empty((k, k, m)), np.empty((k, m)), np.empty(m)
        beta[-1] = later[:, :m]
        for t in range(rows - 1, -1, -1):
            u = b[t]
            np.multiply(u, beta[t], out=u)
            np.multiply(a, u[:, None], out=moved)
            np.add.reduce(moved, axis=0, out=nxt)
            np.add.reduce(nxt, axis=0, out=total)
            np.divide(nxt, total, out=beta[t - 1] if t else later[:, :m])
        both = np.multiply(alpha, beta, out=beta)
        mass = both.sum(axis=1)
        mass[~(mass > 0)] = 1.0
        both /= mass[:, None]
        mass *= scale
        into = np.divide(b, mass[:, None], out=b)
        by_fit = memory.array("by fit", k * BLOCK * n)[:b.size].reshape(m, k, rows)
        by_fit[:] = both.transpose(2, 1, 0)
        for terms, cols in spans:
            own = terms[at:at + rows]
            if len(own) < rows:
                into[len(own):, :, cols] = 0.0
            sums[cols] += (by_fit[cols, :, :len(own)].reshape(-1, len(own)) @ own).reshape(-1, k, own.shape[1])
        moves[:, :, :m] += np.einsum("tin,tjn->ijn", alpha[:-1], into[1:])
        if i:                                                    # nothing moves into the first row
            moves[:, :, :m] += blocks[i - 1][3][-1][:, None, :m] * into[0]
    return loglik, both[0].T.copy(), trans * moves.transpose(2, 0, 1), sums


def _improved(model, statistics, min_covar: float):
    """One re-estimation of every pair; states without mass keep their values."""
    _, trans, means, variances = model
    _, first, moves, sums = statistics
    out_of = moves.sum(axis=2, keepdims=True)
    trans = np.where(out_of > 0, moves / np.where(out_of > 0, out_of, 1.0), trans)
    mass, d = sums[:, :, :1], means.shape[2]
    safe = np.where(mass > 0, mass, 1.0)
    mean = sums[:, :, 1:d + 1] / safe
    means = np.where(mass > 0, mean, means)
    variances = np.maximum(np.where(mass > 0, sums[:, :, d + 1:] / safe - mean**2, variances), min_covar)
    return first, trans, means, variances


def terms_of(X: np.ndarray) -> np.ndarray:
    """1, x and x squared of every row: log densities and moments are products with them."""
    return np.hstack([np.ones((len(X), 1)), X, X**2])


def _starts(key, X: np.ndarray, seeds, n_states: int, min_covar: float) -> Iterator[_Fit]:
    """The different starts of a timeline's seeds."""
    terms, found = terms_of(X), {}
    for seed, means in zip(seeds, M.kmeans_centres(X, n_states, seeds)):
        centres = np.round(means, 10)
        order = np.lexsort(centres.T)
        start = centres[order].tobytes()
        if start not in found:
            found[start] = order, _Fit(key, terms, M.hmm_start(X, means, min_covar), {})
        first, fit = found[start]
        fit.seeds[seed] = first[np.argsort(order)]
    for _, fit in found.values():
        yield fit


def fit_timelines(timelines: Iterable, seeds, n_states: int, max_iter: int, tol: float, min_covar: float, eps: float | None = None) -> Iterator[tuple]:
    """Fit every (key, X) once per seed; yields (key, seed, model, log-likelihood, steps) as fits end.

    With ``eps``, the log-likelihood under transitions smoothed by it follows as a sixth value.
    ``timelines`` is read only as fast as fits end.  A fit without a finite log-likelihood has failed.
    """
    def ended(fit: _Fit, *score: float):
        for seed, states in fit.seeds.items():
            start, trans, means, variances = fit.accepted
            model = start[states], trans[np.ix_(states, states)], means[states], variances[states]
            yield fit.key, seed, model, fit.loglik, fit.steps, *score

    waiting, active, memory = (fit for key, X in timelines for fit in _starts(key, X, seeds, n_states, min_covar)), [], _Memory()
    upcoming = next(waiting, None)
    with np.errstate(all="ignore"):
        while active or upcoming:
            cells, joined = sum(len(fit.terms) for fit in active), False
            while upcoming and len(active) < WIDTH and (not active or cells + len(upcoming.terms) <= CELLS):
                active.append(upcoming)
                cells += len(upcoming.terms)
                upcoming, joined = next(waiting, None), True
            if joined:
                active.sort(key=lambda fit: (-len(fit.terms), id(fit.terms)))
            model = _stack([fit.model for fit in active])
            statistics = _statistics(_spans(active), model, memory)
            tried = _improved(model, statistics, min_covar)
            going = []
            for i, fit in enumerate(active):
                loglik = float(statistics[0][i])
                if fit.ended:
                    yield from ended(fit, loglik)
                    continue
                if fit.steps and not loglik - fit.loglik >= tol:
                    fit.ended = True
                elif fit.steps == max_iter:
                    fit.accepted, fit.loglik, fit.ended = fit.model, loglik, True
                else:
                    fit.accepted, fit.loglik, fit.steps = fit.model, loglik, fit.steps + 1
                    fit.model = tuple(part[i] for part in tried)
                if not fit.ended:
                    going.append(fit)
                elif eps is None:
                    yield from ended(fit)
                else:                                            # one more pass, to score the smoothed model
                    start, trans, means, variances = fit.accepted
                    fit.model = start, M.smooth_rows(trans, eps), means, variances
                    going.append(fit)
            active = going
