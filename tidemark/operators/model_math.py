"""Numerical kernels of the regime models, run inside Spark tasks on one timeline.

* Hidden Markov model with diagonal Gaussian emissions: scaled forward-backward
  (Rabiner, Proc. IEEE 77(2), 1989) computed as prefix products of per-step 3x3
  matrices with a doubling scan, so every pass is a few dozen batched ``matmul`` calls
  instead of a Python loop over rows (the parallel-scan form of Bayesian smoothing of
  Hassan, Sarkka and Garcia-Fernandez, IEEE Trans. Signal Processing 69, 2021);
  Viterbi decoding; Baum-Welch re-estimation with a variance floor.
* Gaussian mixture with full covariances: expectation-maximisation.
* Seeded k-means++ / Lloyd used to initialise both.

All functions take and return NumPy arrays; none touches Spark.
"""

from __future__ import annotations

import numpy as np

LOG_2PI = float(np.log(2.0 * np.pi))
KMEANS_CELLS = 200_000  # rows times centres compared at once, few enough for the processor's cache


# ---------------------------------------------------------------- shared

def logsumexp(a: np.ndarray, axis: int) -> np.ndarray:
    m = np.max(a, axis=axis, keepdims=True)
    m = np.where(np.isfinite(m), m, 0.0)
    return np.squeeze(m, axis=axis) + np.log(np.sum(np.exp(a - m), axis=axis))


def _first_centres(X: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means++ seeding; a ValueError if distances are too large to draw from."""
    rng = np.random.default_rng(seed)
    n = len(X)
    centres = np.empty((k, X.shape[1]))
    centres[0] = X[rng.integers(n)]
    d2 = ((X - centres[0]) ** 2).sum(1)
    for c in range(1, k):
        total = d2.sum()
        idx = rng.choice(n, p=d2 / total) if total > 0 else rng.integers(n)
        centres[c] = X[idx]
        d2 = np.minimum(d2, ((X - centres[c]) ** 2).sum(1))
    return centres


def _lloyd(X: np.ndarray, centres: np.ndarray, max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd iterations from many starts (S, k, D) at once; returns (centres, labels (S, n)).

    The nearest centre c of x has the largest x.c - c.c / 2, so one matrix product compares
    every row with the centres of all starts.
    """
    k, centres = centres.shape[1], centres.copy()
    columns = np.vstack([X.T, np.ones(len(X))])
    labels, going = np.full((len(centres), len(X)), -1, dtype=np.int8), np.arange(len(centres))
    for _ in range(max_iter):
        own = centres[going]
        weights = np.concatenate([own, -0.5 * (own**2).sum(axis=2, keepdims=True)], axis=2)
        close = (weights.reshape(-1, len(columns)) @ columns).reshape(len(going), k, -1)
        new, most = np.zeros((len(going), len(X)), dtype=np.int8), close[:, 0].copy()
        for c in range(1, k):
            np.maximum(new, (close[:, c] > most).view(np.int8) * np.int8(c), out=new)
            np.maximum(most, close[:, c], out=most)
        changed = (new != labels[going]).any(axis=1)
        going, new = going[changed], new[changed]
        if not len(going):
            break
        labels[going] = new
        member = (new[:, None] == np.arange(k, dtype=np.int8)[:, None]).astype(float)
        sizes = member.sum(axis=2, keepdims=True)
        sums = (member.reshape(-1, len(X)) @ X).reshape(len(going), k, -1)
        centres[going] = np.where(sizes > 0, sums / np.maximum(sizes, 1.0), centres[going])
    return centres, labels


def kmeans(X: np.ndarray, k: int, seed: int, max_iter: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """k-means++ seeding then Lloyd iterations; returns (centres, labels)."""
    centres, labels = _lloyd(X, _first_centres(X, k, seed)[None], max_iter)
    return centres[0], labels[0]


def kmeans_centres(X: np.ndarray, k: int, seeds, max_iter: int = 100) -> np.ndarray:
    """Centres (S, k, D) of ``kmeans`` for every seed; NaN for a seed that cannot draw a start."""
    found = np.full((len(seeds), k, X.shape[1]), np.nan)
    for i, seed in enumerate(seeds):
        try:
            found[i] = _first_centres(X, k, seed)
        except ValueError:
            pass
    drawn = np.flatnonzero(~np.isnan(found).any(axis=(1, 2)))
    at_once = max(1, KMEANS_CELLS // (k * len(X)))
    for i in range(0, len(drawn), at_once):
        part = drawn[i:i + at_once]
        found[part] = _lloyd(X, found[part], max_iter)[0]
    return found


# ---------------------------------------------------------------- HMM

def diag_log_emissions(X: np.ndarray, means: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """log N(x_t; mean_k, diag(var_k)) as a (T, K) array.

    Expanded as X^2 (1/var)^T - 2 X (mean/var)^T + const: two small matrix products
    instead of a (T, K, D) temporary.
    """
    inv = 1.0 / variances
    const = (means**2 * inv).sum(axis=-1) + np.log(variances).sum(axis=-1) + variances.shape[-1] * LOG_2PI
    quad = (X**2) @ np.swapaxes(inv, -1, -2) - 2.0 * X @ np.swapaxes(means * inv, -1, -2)
    return -0.5 * (quad + const[..., None, :])


def _scan_products(mats: np.ndarray, newest_left: bool, block: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Inclusive running products of stacks of square matrices, kept max-normalised.

    ``mats`` has shape (..., n, k, k); leading axes are independent problems.  Returns
    (products, log_scales): the true product i equals products[i] * exp(log_scales[i]).
    With ``newest_left`` False the running product is m0 m1 ... mi, otherwise
    mi ... m1 m0.

    Running products inside blocks of ``block`` matrices advance together (one batched
    product per position); block totals are combined by a doubling scan (log2 of the
    block count steps); a last batched product prefixes every block with the product of
    the blocks before it.  About block + log2(n / block) NumPy rounds replace n
    sequential steps.
    """
    *lead, n, k, _ = mats.shape
    size = max(1, min(block, n))
    blocks = -(-n // size)
    padded = np.broadcast_to(np.eye(k), (*lead, blocks * size, k, k)).copy()
    padded[..., :n, :, :] = mats
    grid = padded.reshape(*lead, blocks, size, k, k)
    prods = np.empty_like(grid)
    logs = np.zeros((*lead, blocks, size))
    acc = grid[..., 0, :, :].copy()
    acc_log = np.zeros((*lead, blocks))
    prods[..., 0, :, :] = acc
    for j in range(1, size):
        acc = np.matmul(grid[..., j, :, :], acc) if newest_left else np.matmul(acc, grid[..., j, :, :])
        scale = acc.reshape(*lead, blocks, k * k).max(axis=-1)
        scale = np.where(scale > 0, scale, 1.0)
        acc /= scale[..., None, None]
        acc_log = acc_log + np.log(scale)
        prods[..., j, :, :] = acc
        logs[..., j] = acc_log

    totals = prods[..., -1, :, :].copy()
    totals_log = logs[..., -1].copy()
    shift = 1
    while shift < blocks:
        if newest_left:
            p = np.matmul(totals[..., shift:, :, :], totals[..., :-shift, :, :])
        else:
            p = np.matmul(totals[..., :-shift, :, :], totals[..., shift:, :, :])
        scale = p.reshape(*lead, blocks - shift, k * k).max(axis=-1)
        scale = np.where(scale > 0, scale, 1.0)
        p /= scale[..., None, None]
        new_log = totals_log[..., :-shift] + totals_log[..., shift:] + np.log(scale)
        totals[..., shift:, :, :] = p
        totals_log[..., shift:] = new_log
        shift *= 2

    carry = np.empty((*lead, blocks, k, k))
    carry[..., 0, :, :] = np.eye(k)
    carry[..., 1:, :, :] = totals[..., :-1, :, :]
    carry_log = np.zeros((*lead, blocks))
    carry_log[..., 1:] = totals_log[..., :-1]
    if newest_left:
        full = np.matmul(prods, carry[..., None, :, :])
    else:
        full = np.matmul(carry[..., None, :, :], prods)
    scale = full.reshape(*lead, blocks, size, k * k).max(axis=-1)
    scale = np.where(scale > 0, scale, 1.0)
    full /= scale[..., None, None]
    full_logs = logs + carry_log[..., None] + np.log(scale)
    return (
        full.reshape(*lead, blocks * size, k, k)[..., :n, :, :],
        full_logs.reshape(*lead, blocks * size)[..., :n],
    )


def _prefix_products(mats: np.ndarray, newest_left: bool) -> tuple[np.ndarray, np.ndarray]:
    """Running products of one stack (n, k, k); see ``_scan_products``."""
    return _scan_products(mats, newest_left)


def _normalise_rows(a: np.ndarray) -> np.ndarray:
    s = a.sum(axis=-1, keepdims=True)
    return a / np.where(s > 0, s, 1.0)


def _forward(log_b: np.ndarray, startprob: np.ndarray, transmat: np.ndarray):
    """(log_likelihood, alpha (T, K), scaled emissions, scaled steps) of a sequence.

    Row t of alpha holds the state probabilities given the rows up to t.
    """
    T, K = log_b.shape
    m = log_b.max(axis=1)
    b = np.exp(log_b - m[:, None])
    a0 = startprob * b[0]
    a0_sum = a0.sum()
    alpha0 = a0 / a0_sum if a0_sum > 0 else a0
    loglik = float(m.sum() + np.log(a0_sum))
    steps = transmat[None, :, :] * b[1:, None, :]          # M_t = A diag(b_t), t = 1..T-1
    if T == 1:
        return loglik, _normalise_rows(alpha0[None, :]), b, steps
    s = steps.reshape(T - 1, K * K).max(axis=1)
    s = np.where(s > 0, s, 1.0)
    steps = steps / s[:, None, None]
    loglik += float(np.log(s).sum())

    fwd, fwd_logs = _prefix_products(steps, newest_left=False)
    alpha_rest = (alpha0[None, :] @ fwd)[:, 0, :]            # (T-1, K)
    loglik += float(fwd_logs[-1] + np.log(alpha_rest[-1].sum()))
    return loglik, np.vstack([alpha0[None, :], _normalise_rows(alpha_rest)]), b, steps


def filtered(log_b: np.ndarray, startprob: np.ndarray, transmat: np.ndarray) -> np.ndarray:
    """State probabilities of every row given the rows up to it, none later."""
    return _forward(log_b, startprob, transmat)[1]


def forward_backward(log_b: np.ndarray, startprob: np.ndarray, transmat: np.ndarray):
    """Posteriors and pair statistics of a sequence.

    Returns (log_likelihood, gamma (T, K), xi_sum (K, K)) where gamma are per-row state
    posteriors and xi_sum the expected transition counts.
    """
    T, K = log_b.shape
    loglik, alpha, b, steps = _forward(log_b, startprob, transmat)
    if T == 1:
        return loglik, alpha, np.zeros((K, K))

    bwd, _ = _prefix_products(steps[::-1], newest_left=True)
    beta_head = _normalise_rows(bwd.sum(axis=2))[::-1]       # beta_t for t = 0..T-2
    beta = np.vstack([beta_head, np.ones((1, K)) / K])

    gamma = _normalise_rows(alpha * beta)
    # Expected transitions: sum_t alpha_t(i) A_ij c_t(j) / z_t with c_t = b_{t+1} beta_{t+1}.
    c = b[1:] * beta[1:]
    z = ((alpha[:-1] @ transmat) * c).sum(axis=1)
    weights = alpha[:-1] / np.where(z > 0, z, 1.0)[:, None]
    return loglik, gamma, transmat * (weights.T @ c)


def log_likelihood(X, startprob, transmat, means, variances) -> float:
    return _forward(diag_log_emissions(X, means, variances), startprob, transmat)[0]


def _best_scores(first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Score of the best path to every state of every row: (n + 1, K) from (K,) and n steps (n, K, K).

    Steps combine by maximum and sum.  Running combinations are built inside blocks of about
    sqrt(n) steps, all blocks together, and scores are then carried from block to block.
    """
    n, k, _ = steps.shape
    size = max(1, int(np.sqrt(n)))
    blocks = -(-n // size)
    grid = np.full((blocks * size, k, k), -np.inf)
    grid[:, range(k), range(k)] = 0.0                       # steps that change nothing fill the last block
    grid[:n] = steps
    grid = grid.reshape(blocks, size, k, k)
    for j in range(1, size):
        grid[:, j] = (grid[:, j - 1, :, :, None] + grid[:, j, None, :, :]).max(axis=2)
    carried = np.empty((blocks + 1, k))
    carried[0] = first
    for i in range(blocks):
        carried[i + 1] = (carried[i][:, None] + grid[i, -1]).max(axis=0)
    scores = (carried[:-1, None, :, None] + grid).max(axis=2)
    return np.vstack([first[None, :], scores.reshape(-1, k)[:n]])


def viterbi(log_b: np.ndarray, startprob: np.ndarray, transmat: np.ndarray) -> np.ndarray:
    """Most probable state path (log space)."""
    with np.errstate(divide="ignore"):
        log_a = np.log(transmat)
        first = np.log(startprob) + log_b[0]
    scores = _best_scores(first, log_a[None, :, :] + log_b[1:, None, :])
    back = (scores[:-1, :, None] + log_a[None, :, :]).argmax(axis=1).tolist()
    path = [int(scores[-1].argmax())]
    for came_from in reversed(back):
        path.append(came_from[path[-1]])
    return np.array(path[::-1], dtype=np.int64)


def baum_welch_step(X, params, stats, min_covar: float):
    """One re-estimation from the E-step statistics; states without mass keep their values."""
    startprob, transmat, means, variances = params
    _, gamma, xi_sum = stats
    new_start = gamma[0].copy()
    denom = xi_sum.sum(axis=1, keepdims=True)
    new_trans = np.where(denom > 0, xi_sum / np.where(denom > 0, denom, 1.0), transmat)
    w = gamma.sum(axis=0)
    safe = np.where(w > 0, w, 1.0)
    new_means = np.where(w[:, None] > 0, (gamma.T @ X) / safe[:, None], means)
    dev2 = (X[:, None, :] - new_means[None]) ** 2
    new_vars = np.where(w[:, None] > 0, (gamma[:, :, None] * dev2).sum(axis=0) / safe[:, None], variances)
    new_vars = np.maximum(new_vars, min_covar)
    return new_start, new_trans, new_means, new_vars


def hmm_e_step(X, params):
    startprob, transmat, means, variances = params
    return forward_backward(diag_log_emissions(X, means, variances), startprob, transmat)


def hmm_start(X: np.ndarray, centres: np.ndarray, min_covar: float):
    """Uniform start and transitions, the given means, the data's variances plus ``min_covar``."""
    n_states = len(centres)
    var = X.var(axis=0) + min_covar
    return (
        np.full(n_states, 1.0 / n_states),
        np.full((n_states, n_states), 1.0 / n_states),
        centres,
        np.maximum(np.tile(var, (n_states, 1)), min_covar),
    )


def hmm_init(X: np.ndarray, n_states: int, seed: int, min_covar: float):
    """The start of a fit: ``hmm_start`` with k-means means."""
    return hmm_start(X, kmeans(X, n_states, seed)[0], min_covar)


def hmm_fit(X, seed: int, n_states: int = 3, max_iter: int = 500, tol: float = 1e-4, min_covar: float = 1e-2):
    """Baum-Welch until a step gains less than ``tol``.

    Returns (params, log_likelihood, n_iter).  The returned parameters are those from
    which one more step gains less than ``tol`` (or the last after ``max_iter`` steps),
    and the log-likelihood is theirs.
    """
    params = hmm_init(X, n_states, seed, min_covar)
    stats = hmm_e_step(X, params)
    for it in range(1, max_iter + 1):
        new_params = baum_welch_step(X, params, stats, min_covar)
        new_stats = hmm_e_step(X, new_params)
        if not new_stats[0] - stats[0] >= tol:
            return params, stats[0], it
        params, stats = new_params, new_stats
    return params, stats[0], max_iter


def smooth_rows(transmat: np.ndarray, eps: float) -> np.ndarray:
    t = transmat + eps
    return t / t.sum(axis=1, keepdims=True)


# ---------------------------------------------------------------- Gaussian mixture

def gmm_log_joint(X, weights, means, covs) -> np.ndarray:
    """log(w_k N(x_i; mean_k, cov_k)) as an (N, K) array."""
    n, d = X.shape
    out = np.empty((n, len(weights)))
    for k in range(len(weights)):
        chol = np.linalg.cholesky(covs[k])
        z = np.linalg.solve(chol, (X - means[k]).T)
        out[:, k] = (
            -0.5 * (d * LOG_2PI + (z**2).sum(axis=0)) - np.log(np.diag(chol)).sum() + np.log(weights[k])
        )
    return out


def gmm_e_step(X, params):
    """(mean log-likelihood per row, responsibilities)."""
    lj = gmm_log_joint(X, *params)
    lse = logsumexp(lj, axis=1)
    return float(lse.mean()), np.exp(lj - lse[:, None])


def gmm_m_step(X, resp, reg_covar: float, mass_floor: float = 0.0):
    nk = resp.sum(axis=0) + mass_floor
    weights = nk / nk.sum() if mass_floor else resp.mean(axis=0)
    means = (resp.T @ X) / nk[:, None]
    d = X.shape[1]
    covs = np.empty((len(nk), d, d))
    for k in range(len(nk)):
        diff = X - means[k]
        covs[k] = (resp[:, k : k + 1] * diff).T @ diff / nk[k] + reg_covar * np.eye(d)
    return weights, means, covs


def gmm_fit(X, seed: int, n_components: int = 3, max_iter: int = 100, tol: float = 1e-3, reg_covar: float = 1e-6):
    """EM from a k-means start until a step gains less than ``tol`` in mean log-likelihood.

    Returns (params, avg_log_likelihood, n_iter, converged), with the same stopping rule
    as ``hmm_fit``.
    """
    _, labels = kmeans(X, n_components, seed)
    resp = np.eye(n_components)[labels]
    eps = 10 * np.finfo(float).eps
    params = gmm_m_step(X, resp, reg_covar, mass_floor=eps)
    ll, resp = gmm_e_step(X, params)
    for it in range(1, max_iter + 1):
        new_params = gmm_m_step(X, resp, reg_covar, mass_floor=eps)
        new_ll, new_resp = gmm_e_step(X, new_params)
        if not new_ll - ll >= tol:
            return params, ll, it, True
        params, ll, resp = new_params, new_ll, new_resp
    return params, ll, max_iter, False
