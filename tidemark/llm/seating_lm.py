"""Word language model: a hierarchical Pitman-Yor process with sampled seating.

The restaurant of a context (the word before) serves the words that follow it, and all of
them share one parent restaurant, whose customers are their tables.  Below it every word of
the training texts and one unknown word have the same chance.  Every pair of words is a dish.

Pairs and words are kept as distributed tables.  The pairs of a very frequent context are
split by word into parts that are seated apart, each given the tables of the others.  A pair
that was seen once has one table, so only the others are seated.

Seats are sampled by Gibbs sweeps, in turn for the contexts and for their parent.  Probabilities are
averaged over the later sweeps: given the parent they are linear in the numbers of tables, so the
average numbers of tables give them.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.links import key_runs
from tidemark.llm.words import LOWER, prefix_sums, span_hashes, text_chunks, word_spans
from tidemark.session import work_root

PART_TOKENS = 1 << 18
DISCOUNT, STRENGTH = 0.5, 1.0  # draw_tables holds for this discount only
SWEEPS, KEPT_SWEEPS, PARENT_SWEEPS, ROUNDS = 8, 4, 3, 3
LOG_FACTORIALS = np.cumsum(np.log(np.maximum(np.arange(256), 1)))
BLOCK_TOKENS = 4_000_000
END = np.uint64(0x5BD1E9955BD1E995)  # stands for the end of a text


def stored(df: DataFrame) -> DataFrame:
    """The table, written compressed to the shared work folder and read back."""
    return stored_in(df)[0]


def stored_in(df: DataFrame) -> tuple[DataFrame, str]:
    """As ``stored``, with the new folder, for tables that are given up before the end."""
    folder = f"{work_root(df.sparkSession)}/model-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def give_up(spark: SparkSession, folder: str | None) -> None:
    """Free the disk of a table from ``stored_in`` that is no longer read, and that of ended shuffles.

    Spark removes the files of a shuffle once the driver's JVM has collected its plan.
    """
    jvm = spark.sparkContext._jvm
    if folder:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    jvm.System.gc()


def token_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For chunks of rows: first row, row after the last, all tokens' hashes in order, and each one's row."""
    for first, last, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets)
        tokens = np.full(len(starts) + last - first, END)
        at = np.arange(len(starts)) + rows
        tokens[at] = span_hashes(prefix_sums(data), starts, ends)
        sizes = np.bincount(rows, minlength=last - first) + 1
        yield first, last, tokens, np.repeat(np.arange(last - first), sizes)


class Counter:
    """Counts of 64-bit keys, merged when many have come together."""

    def __init__(self, limit: int = 1_500_000):
        self.limit, self.keys, self.counts, self.held = limit, [], [], 0

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > self.limit:
            yield from self.flush()

    def flush(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.held:
            keys, at = np.unique(np.concatenate(self.keys), return_inverse=True)
            yield keys, np.bincount(at, np.concatenate(self.counts)).astype(np.int64)
        self.keys, self.counts, self.held = [], [], 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = Counter()
    out = lambda keys, n: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])
    for batch in batches:
        for _, _, tokens, _ in token_hashes(batch.column("text")):
            for found in counter.add(tokens):
                yield out(*found)
    for found in counter.flush():
        yield out(*found)


def contexts_of(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text begins after the end of another."""
    return np.concatenate([[END], tokens[:-1]])


def pair_hashes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    h = (context ^ (context >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _count_pairs(often: np.ndarray, parts: np.ndarray):
    """Count pairs; those of the contexts ``often`` (sorted) are split by word, all others have part -1.

    Pairs of a context leave together, as rows that share a context take less room when they are sent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[np.ndarray] = []
            for _, last, tokens, _ in token_hashes(batch.column("text")):
                held.append(tokens)
                if last < batch.num_rows and sum(map(len, held)) < 2_000_000:
                    continue
                word = np.concatenate(held)
                held, context = [], contexts_of(word)
                _, at, n = np.unique(pair_hashes(context, word), return_index=True, return_counts=True)
                order = np.argsort(context[at])
                at, n = at[order], n[order]
                context, word, part = context[at], word[at], np.full(len(at), -1, np.int64)
                if len(often):
                    near = np.minimum(np.searchsorted(often, context), len(often) - 1)
                    split = often[near] == context
                    part[split] = word[split] % parts[near[split]]
                yield pa.RecordBatch.from_arrays([pa.array(context.view(np.int64)), pa.array(part.astype(np.int32)), pa.array(word.view(np.int64)), pa.array(n)], ["context", "part", "word", "n"])

    return run


def _rooms(table: pa.Table) -> np.ndarray:
    """Number of the restaurant, or part of one, of each row of a sorted table."""
    context, part = table.column("context").to_numpy(), table.column("part").to_numpy()
    return np.cumsum(np.r_[False, (context[1:] != context[:-1]) | (part[1:] != part[:-1])])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up sorted counts of equal pairs; ``alone`` is how many pairs of the room were seen once."""
    for table in key_runs(batches, ["context", "part"]):
        room, word = _rooms(table), table.column("word").to_numpy()
        first = np.flatnonzero(np.r_[True, (room[1:] != room[:-1]) | (word[1:] != word[:-1])])
        n, room = np.add.reduceat(table.column("n").to_numpy(), first), room[first]
        alone = np.bincount(room, n == 1)[room].astype(np.int64)
        columns = [pa.array(table.column(c).to_numpy()[first]) for c in ("context", "part", "word")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(alone)], ["context", "part", "word", "n", "alone"])


def log_factorial(n: np.ndarray) -> np.ndarray:
    """Natural logarithm of n! (Stirling's series; exact sums below 256)."""
    x = np.maximum(n, 255) + 1.0
    series = 0.5 * np.log(2 * np.pi) + (x - 0.5) * np.log(x) - x + 1 / (12 * x)
    return np.where(n < 256, LOG_FACTORIALS[np.minimum(n, 255)], series)


def draw_tables(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables t at which the customers of each dish sit, with its exact chances.

    With a discount of 1/2, n customers can sit at t tables in ways that weigh
    (2n-t-1)! / ((t-1)! (n-t)! 4^(n-t)), and each table has weight ``pull``.  From one t to the next
    that falls faster than a Poisson law for t-1, so draws from the law that meets it at its peak
    are kept by the ratio of the two.
    """
    tables = np.minimum(customers, 1)
    todo = np.flatnonzero(customers > 1)
    n, pull = customers[todo], np.maximum(4 * pull[todo], 1e-300)
    middle = 2 * n - 1 + pull
    mean = np.maximum(2 * pull * n / (middle + np.sqrt(np.maximum(middle**2 - 4 * pull * n, 0))), 1e-300)
    step = np.log(pull) - np.log(mean)
    height = lambda n, t, step: log_factorial(2 * n - t - 1) - log_factorial(n - t) + t * step
    peak = np.clip(mean.astype(np.int64), 1, n - 1)
    top = np.maximum(height(n, peak, step), height(n, peak + 1, step))
    while len(todo):
        t = 1 + rng.poisson(mean)
        kept = np.log1p(-rng.random(len(t))) <= height(n, np.minimum(t, n), step) - top
        kept &= t <= n
        tables[todo[kept]] = t[kept]
        todo, n, step, mean, top = (x[~kept] for x in (todo, n, step, mean, top))
    return tables


def room_pull(tables: np.ndarray | float, rng: np.random.Generator) -> np.ndarray | float:
    """Weight of a new table in rooms with so many tables; given it, the dishes of a room don't depend on each other."""
    return DISCOUNT * rng.gamma(STRENGTH / DISCOUNT + tables)


def seat(room: np.ndarray, customers: np.ndarray, base: np.ndarray, rng: np.random.Generator, outside: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Gibbs sweeps over restaurants: each dish's average number of tables in the kept sweeps, and its last one.

    ``room`` numbers the restaurant of each dish, from 0; each restaurant has ``outside`` more tables
    of dishes that are not given; ``base`` is the parent's probability of the dish.  A sweep draws each
    restaurant's pull given all its tables, then the tables of all dishes given the pull.
    """
    tables, total = np.minimum(customers, 1), np.zeros(len(customers))
    for sweep in range(SWEEPS):
        pull = room_pull(np.bincount(room, tables) + outside, rng)
        tables = draw_tables(customers, pull[room] * base, rng)
        if sweep >= SWEEPS - KEPT_SWEEPS:
            total += tables
    return total / KEPT_SWEEPS, tables


def _seat_contexts(elsewhere: dict[tuple[int, int], float], turn: int):
    """Seat all pairs, given the tables that the other parts of a split context had."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["context", "part"]):
            room, (n, alone, base) = _rooms(table), (table.column(c).to_numpy() for c in ("n", "alone", "p"))
            first = np.flatnonzero(np.r_[True, room[1:] != room[:-1]])
            keys = zip(*(table.column(c).to_numpy()[first].tolist() for c in ("context", "part")))
            others = np.array([elsewhere.get(k, 0) if k[1] >= 0 else 0 for k in keys])
            seed = [turn, *(int(table.column(c)[0].as_py()) % (1 << 64) for c in ("context", "part"))]
            tables, last = seat(room, n, base, np.random.default_rng(seed), alone[first] + others)
            yield pa.RecordBatch.from_arrays([*(table.column(c).combine_chunks() for c in ("context", "part", "word", "n", "alone")), pa.array(tables), pa.array(last)], ["context", "part", "word", "n", "alone", "tables", "last"])

    return run


def _elsewhere(seated: DataFrame) -> dict[tuple[int, int], float]:
    """For each part of a split context: the tables in its other parts."""
    own = {(r["context"], r["part"]): r["tables"] for r in seated.filter("part >= 0").groupBy("context", "part").agg(F.sum("tables").alias("tables")).collect()}
    total: dict[int, float] = {}
    for (context, _), tables in own.items():
        total[context] = total.get(context, 0) + tables
    return {k: total[k[0]] - tables for k, tables in own.items()}


def _seat_words(pull: float, seed: int):
    """Draw the tables of words in the parent restaurant."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, customers = (batch.column(c).to_numpy() for c in ("word", "customers"))
            rng = np.random.default_rng([seed, int(word[0]) % (1 << 64)] if len(word) else seed)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(draw_tables(customers, np.full(len(word), pull), rng))], ["word", "customers", "tables"])

    return run


def _parent(served: DataFrame, words: int, tables: int, turn: int) -> tuple[DataFrame, float, int]:
    """Probability of every word (word, p) in the parent restaurant, that of the unknown word, and all tables there.

    ``served`` has tables of words in contexts; the parent had ``tables`` before.
    """
    dishes = stored(served.groupBy("word").agg(F.sum("tables").cast("long").alias("customers")))
    rng, base = np.random.default_rng([1, turn]), 1 / (words + 1)
    for sweep in range(PARENT_SWEEPS):
        seated = dishes.mapInArrow(_seat_words(float(room_pull(tables, rng)) * base, turn * PARENT_SWEEPS + sweep), "word long, customers long, tables long")
        tables, customers = seated.agg(F.coalesce(F.sum("tables"), F.lit(0)), F.coalesce(F.sum("customers"), F.lit(0))).first()
    below, back = STRENGTH + customers, (STRENGTH + DISCOUNT * tables) * base
    return seated.select("word", ((F.col("customers") - DISCOUNT * F.col("tables") + back) / below).alias("p")), back / below, tables


def fit(texts: DataFrame, text_col: str = "text") -> tuple[dict, DataFrame, DataFrame]:
    """Fit on all ``texts``: totals, words (word, n, p, back) and pairs (context, word, n, tables).

    A word follows a context with probability (n - DISCOUNT * tables) / (STRENGTH + the
    context's n) + the context's back * the word's p.
    """
    spark = texts.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.select(F.coalesce(text_col, F.lit("")).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.filter(F.col("n") > PART_TOKENS).collect()
    often, n = (np.array([r[c] for r in frequent], np.int64) for c in ("word", "n"))
    order = np.argsort(often.view(np.uint64))
    parts = (-(-n // PART_TOKENS)).astype(np.uint64)

    counted = texts.mapInArrow(_count_pairs(often.view(np.uint64)[order], parts[order]), "context long, part int, word long, n long")
    counted = counted.repartition(slots, "context", "part").sortWithinPartitions("context", "part", "word")
    pairs = stored(counted.mapInArrow(_add_up, "context long, part int, word long, n long, alone long")).withColumn("tables", F.lit(1.0))
    once, seated = pairs.filter("n = 1"), pairs.filter("n > 1")
    once_served = stored(once.groupBy("word").agg(F.sum("tables").alias("tables")))
    parent = words.select("word", ((F.col("n") + 0.5) / (tokens + 0.5 * (n_words + 1))).alias("p"))
    at_parent, folder = n_words, None
    give_up(spark, folder)
    for turn in range(ROUNDS):
        elsewhere = _elsewhere(once.select("context", "part", "tables").unionByName(seated.select("context", "part", "tables"))) if len(often) else {}
        rooms = seated.drop("tables", "last").join(parent, "word").repartition(slots, "context", "part").sortWithinPartitions("context", "part", "word")
        earlier = folder
        seated, folder = stored_in(rooms.mapInArrow(_seat_contexts(elsewhere, turn), "context long, part int, word long, n long, alone long, tables double, last long"))
        give_up(spark, earlier)
        parent, unknown, at_parent = _parent(once_served.unionByName(seated.select("word", F.col("last").alias("tables"))), n_words, at_parent, turn)
    pairs = once.unionByName(seated.drop("last")).select("context", "word", "n", "tables")
    backs = pairs.groupBy(F.col("context").alias("word")).agg(F.sum("tables").alias("tables"))
    back = (STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("n"))
    words = words.join(parent, "word").join(backs, "word").select("word", "n", "p", back.alias("back"))
    return {"tokens": tokens, "words": n_words, "unknown": unknown}, stored(words), pairs


def _distinct(texts: pa.Table, keys) -> np.ndarray:
    """Distinct ``keys`` of all tokens, in order."""
    found = [np.unique(keys(tokens)) for batch in texts.to_batches() for _, _, tokens, _ in token_hashes(batch.column("text"))]
    return np.unique(np.concatenate(found))


def _text_pairs(tokens: np.ndarray) -> np.ndarray:
    return pair_hashes(contexts_of(tokens), tokens)


def _ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in key_runs(batches, ["block"]):
        for block in np.unique(table.column("block").to_numpy()):
            words = _distinct(table.filter(pa.compute.equal(table.column("block"), block)), lambda tokens: tokens)
            for i in range(0, len(words), 1 << 16):
                part = words[i : i + (1 << 16)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block, np.int32)), pa.array(part)], ["block", "word"])


def _in_buckets(pairs: np.ndarray, bits: int) -> tuple[np.ndarray, list[slice]]:
    """Buckets of sorted pairs, by their first bits, and where the pairs of each one are."""
    cuts = np.searchsorted(pairs >> np.uint64(64 - bits), np.arange((1 << bits) + 1).astype(np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    return full.astype(np.int32), [slice(cuts[b], cuts[b + 1]) for b in full]


def _ask_pairs(bits: int):
    """Post the distinct pairs of a block to their buckets, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["block"]):
            for block in np.unique(table.column("block").to_numpy()):
                pairs = _distinct(table.filter(pa.compute.equal(table.column("block"), block)), _text_pairs)
                full, places = _in_buckets(pairs, bits)
                values = [pairs[at].tobytes() for at in places]
                yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(np.full(len(full), block, np.int32)), pa.array(values, pa.binary())], ["bucket", "block", "pairs"])

    return run


def _pair_weights(bits: int):
    """Customers less discounts of all pairs, packed by bucket."""

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        context, word, n, tables = (pa.Table.from_batches(held).column(c).to_numpy() for c in ("context", "word", "n", "tables"))
        pairs = pair_hashes(context.view(np.uint64), word.view(np.uint64))
        order = np.argsort(pairs)
        pairs, weights = pairs[order], (n - DISCOUNT * tables).astype(np.float32)[order]
        full, places = _in_buckets(pairs, bits)
        columns = [pa.array([x[at].tobytes() for at in places], pa.binary()) for x in (pairs, weights)]
        return pa.RecordBatch.from_arrays([pa.array(full), *columns], ["bucket", "pairs", "weights"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) > 1_000_000:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return run


def _answer_pairs(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Customers less discounts of every pair that a block asks for, in the order asked; 0 for a new pair."""
    pairs, weights = (np.frombuffer(b"".join(known.column(c).to_pylist()), kind) for c, kind in (("pairs", np.uint64), ("weights", np.float32)))
    order = np.argsort(pairs)
    pairs, weights = np.append(pairs[order], np.uint64(0)), np.append(weights[order], np.float32(0))
    out = []
    for x in asked.column("pairs"):
        wanted = np.frombuffer(x.as_buffer(), np.uint64)
        at = np.searchsorted(pairs[:-1], wanted)
        out.append(np.where(pairs[at] == wanted, weights[at], np.float32(0)).tobytes())
    return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"), "weights": pa.array(out, pa.binary())})


def _score(model: dict):
    schema = pa.schema([("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        if not len(texts):
            return schema.empty_table()
        answers = known.filter(pa.compute.is_valid(known.column("weights"))).sort_by("bucket")
        known = known.filter(pa.compute.is_null(known.column("weights")))
        words = known.column("word").to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, (counts, parent, back) = words[order], (known.column(c).to_numpy()[order] for c in ("n", "p", "back"))
        pairs, weights = _distinct(texts, _text_pairs), np.concatenate([np.frombuffer(x.as_buffer(), np.float32) for x in answers.column("weights")])
        if len(pairs) != len(weights):
            raise RuntimeError("a block's texts changed between two reads")
        below = model["tokens"] + 0.5 * (model["words"] + 1)
        out = []
        for batch in texts.to_batches():
            ids = batch.column("id")
            for first, last, tokens, rows in token_hashes(batch.column("text")):
                word, context = np.searchsorted(words, tokens), np.searchsorted(words, contexts_of(tokens))
                weight = weights[np.searchsorted(pairs, _text_pairs(tokens))]
                p = weight / (STRENGTH + counts[context]) + back[context] * parent[word]
                seen = counts[word]
                total = lambda x: np.bincount(rows, x, last - first)
                out.append(pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), pa.array(total(None)), pa.array(total(seen > 0).astype(np.int64)), pa.array(total(np.log10((seen + 0.5) / below))), pa.array(total(np.log10(p)))], schema=schema))
        return pa.Table.from_batches(out, schema)

    return run


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the rows for which ``training`` holds.

    Columns id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability under smoothed word counts) and score (under the model).  Null texts are
    empty and still have their end.  Without training texts all words are unknown.

    The tables of words and pairs may be larger than any task, so texts are dealt into blocks,
    each block asks for its own distinct words and pairs, and the answers meet the block's
    texts again.
    """
    model, words, pairs = fit(docs.filter(training), text_col)
    spark = docs.sparkSession
    blocks = max(1, -(-model["tokens"] // BLOCK_TOKENS))
    bits = max(6, (model["tokens"] >> 21).bit_length())
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(max(blocks, slots), "block")  # all uses of the texts share this shuffle
    ordered = dealt.sortWithinPartitions("block")
    asked = ordered.mapInArrow(_ask_words, "block int, word long").join(words, "word", "left")
    asked = asked.select("block", "word", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("p", F.lit(model["unknown"])).alias("p"), F.coalesce("back", F.lit(1.0)).alias("back"))
    weights = pairs.mapInArrow(_pair_weights(bits), "bucket int, pairs binary, weights binary")
    answers = ordered.mapInArrow(_ask_pairs(bits), "bucket int, block int, pairs binary").groupBy("bucket").cogroup(weights.groupBy("bucket")).applyInArrow(_answer_pairs, "block int, bucket int, weights binary")
    known = asked.unionByName(answers, allowMissingColumns=True)
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score(model), "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("id", "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score")
