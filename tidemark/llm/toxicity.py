"""Toxicity scores from weak supervision.

Many voters look at each labelled text: the words of an insult lexicon, word beginnings
that are found much more often in toxic texts, and the given label itself.  A generative
model estimates how often each voter fires on toxic and on other texts, and how strongly
voters repeat each other, and turns the votes into posterior labels.  A linear classifier
over word beginnings is trained on these and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, prefix_sums, span_hashes, text_chunks, word_spans

INSULTS = ("clown", "disgusting", "dumb", "fool", "garbage", "hate", "idiot", "imbecile", "jerk", "kill", "liar", "loser", "moron", "pathetic", "scum", "shut", "stupid", "trash", "ugly", "worthless")
BEGINNINGS = (4, 5, 6, 7, 8, 1 << 30)  # bytes of a word; the last takes it whole
TABLE_BITS = 22
VOTERS, PATTERNS = 192, 4096
LEAST_TEXTS = 3
SAMPLE = {1: 6000, 0: 10000}  # labelled texts used for fitting, by label


def pattern_counts(column: pa.Array, keep: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of rows: first row, row after the last, then row, pattern and count of all patterns in them."""
    for first, last, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets)
        sums, found = prefix_sums(data), []
        for n, length in enumerate(BEGINNINGS):
            long = slice(None) if n in (0, len(BEGINNINGS) - 1) else ends - starts >= length
            s, e, r = starts[long], ends[long], rows[long]
            patterns = span_hashes(sums, s, np.minimum(e, s + length)) >> np.uint64(64 - TABLE_BITS)
            if keep is not None:
                kept = keep[patterns]
                patterns, r = patterns[kept], r[kept]
            found.append((r.astype(np.uint64) << np.uint64(TABLE_BITS)) | patterns)
        pairs, counts = np.unique(np.concatenate(found), return_counts=True)
        yield first, last, (pairs >> np.uint64(TABLE_BITS)).astype(np.int64), (pairs & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64), counts


def unit_values(rows: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Damped counts, scaled so that each text's features have length one."""
    values = np.log1p(counts)
    return values / np.sqrt(np.bincount(rows, values**2, n))[rows]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, from binary votes and the given labels as one more voter.

    Expectation-maximisation over the voters' firing rates in either class.  A voter counts
    the less, the more its votes repeat those of others within a class.
    """
    votes = np.column_stack([votes, labels]).astype(np.float64)
    p = np.clip(labels.astype(np.float64), 0.02, 0.98)
    for _ in range(rounds):
        rates, repeats = [], 0.0
        for q in (p * weights, (1 - p) * weights):
            rate = (q @ votes + 0.5) / (q.sum() + 1)
            off = (votes - rate) * np.sqrt(q)[:, None]
            cov = off.T @ off
            spread = np.sqrt(np.diag(cov)) + 1e-9
            repeats = repeats + np.abs(cov / np.outer(spread, spread)) / 2
            rates.append(rate)
        trust = 1 / np.maximum(1, (repeats**2).sum(axis=0))
        trust[-1] = 1
        toxic, other = rates
        fires, silent = trust * np.log(toxic / other), trust * np.log((1 - toxic) / (1 - other))
        prior = np.log((p * weights).sum() / ((1 - p) * weights).sum())
        p = 1 / (1 + np.exp(-np.clip(prior + votes @ (fires - silent) + silent.sum(), -30, 30)))
    return p


def fit_linear(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, weights: np.ndarray, width: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with a quadratic penalty on sparse features, by accelerated gradient steps."""
    n = weights.sum()
    w, bias, last_w, last_bias = np.zeros(width), 0.0, np.zeros(width), 0.0
    step = 2.0  # the features of a row and its bias have squared length two
    for t in range(1, rounds + 1):
        ahead = (t - 1) / (t + 2)
        v, c = w + ahead * (w - last_w), bias + ahead * (bias - last_bias)
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, values * v[columns], len(target)) + c, -30, 30)))
        off = (p - target) * weights / n
        last_w, last_bias = w, bias
        w = v - step * (np.bincount(columns, values * off[rows], width) + 1e-5 * v)
        bias = c - step * off.sum()
    return w, bias


def _fit(shares: dict[int, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        labels = np.concatenate([b.column("toxic").to_numpy() for b in batches]) if batches else np.zeros(0, int)
        if len(set(labels)) < 2:
            return
        seen = np.zeros((2, 1 << TABLE_BITS), np.int32)
        for b in batches:
            own = b.column("toxic").to_numpy()
            for first, _, rows, patterns, _ in pattern_counts(b.column("text")):
                for y in (0, 1):
                    np.add.at(seen[y], patterns[own[first + rows] == y], 1)
        n = np.bincount(labels, minlength=2)
        share = (seen + 0.5) / (n[:, None] + 1)
        gain = np.where((seen[1] >= LEAST_TEXTS) & (share[1] > 2 * share[0]), np.log(share[1] / share[0]) * (share[1] - share[0]), 0)
        ranked = np.argsort(-gain, kind="stable")[:PATTERNS]
        words = pa.array([*INSULTS])
        lexicon = np.unique(np.concatenate([p for _, _, _, p, _ in pattern_counts(words)]))
        chosen = np.unique(np.concatenate([ranked[gain[ranked] > 0], lexicon]))
        keep = np.zeros(1 << TABLE_BITS, dtype=bool)
        keep[chosen] = True
        rows, columns, counts, at = [], [], [], 0
        for b in batches:
            for first, _, r, p, c in pattern_counts(b.column("text"), keep):
                rows.append(at + first + r)
                columns.append(np.searchsorted(chosen, p))
                counts.append(c)
            at += b.num_rows
        rows, columns = np.concatenate(rows), np.concatenate(columns)
        values = unit_values(rows, np.concatenate(counts), len(labels))
        voters = np.unique(np.concatenate([np.searchsorted(chosen, ranked[:VOTERS][gain[ranked[:VOTERS]] > 0]), np.searchsorted(chosen, lexicon)]))
        place = np.full(len(chosen), -1)
        place[voters] = np.arange(len(voters))
        votes = np.zeros((len(labels), len(voters)), dtype=bool)
        is_vote = place[columns] >= 0
        votes[rows[is_vote], place[columns[is_vote]]] = True
        weights = np.array([shares[0] / n[0], shares[1] / n[1]])[labels] * len(labels)
        w, bias = fit_linear(rows, columns, values, posterior_labels(votes, labels, weights), weights, len(chosen))
        yield pa.RecordBatch.from_arrays([pa.array([chosen.tolist()], pa.list_(pa.int64())), pa.array([w.tolist()]), pa.array([bias])], ["patterns", "weights", "bias"])

    return run


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: dict[int, int] = SAMPLE):
    """Fit the classifier on at most ``sample`` labelled texts of each class: a row of patterns, weights and bias.

    Returns None if either class has no labelled text.  The texts are chosen by a hash of
    their id, and weighed so that the classes keep their shares among all labels.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).filter("toxic in (0, 1) and _id is not null")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    parts = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("_id"), "_id").limit(n) for y, n in sample.items()]
    chosen = F.broadcast(parts[0].unionAll(parts[1]))  # bounded by the sample's size
    texts = docs.join(chosen, docs[id_col] == chosen["_id"]).select(F.coalesce(docs[text_col], F.lit("")).alias("text"), chosen["toxic"])
    total = sum(counts.values())
    model = texts.repartition(1).mapInArrow(_fit({y: c / total for y, c in counts.items()}), "patterns array<bigint>, weights array<double>, bias double")
    return model.first()


def _scores(model, column: pa.Array) -> np.ndarray:
    patterns, weights = np.array(model["patterns"]), np.array(model["weights"])
    keep = np.zeros(1 << TABLE_BITS, dtype=bool)
    keep[patterns] = True
    out = np.full(len(column), model["bias"])
    for first, last, rows, found, counts in pattern_counts(column, keep):
        values = unit_values(rows, counts, last - first)
        out[first:last] += np.bincount(rows, weights[np.searchsorted(patterns, found)] * values, last - first)
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def score(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id and score (0 to 1, higher for toxic) for every whole text; null texts are empty.

    Without a model, because a class had no labelled text, every score is 0.
    """
    if model is None:
        return docs.select(F.col(id_col).cast("long").alias("id"), F.lit(0.0).alias("score"))
    model = model.asDict()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(model, batch.column(1)))], ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, score double")


def clean_texts(docs: DataFrame, model, text_col: str = "text", most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``most``, with all their columns and without a shuffle."""
    if model is None:
        return docs
    model, at = model.asDict(), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(at)) < most))

    return docs.mapInArrow(run, docs.schema)
