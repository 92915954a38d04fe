"""Mix sources of texts to target weights.

Each source is one stream of words, cut into blocks of a fixed length (or a word less, so that
none is left over).  Its target gives the number of block slots it fills in the mix; the last
slot takes only the words that are still missing.  The slots of all sources are dealt to output
shards by one pseudorandom permutation, so the source counts of a shard are a multinomial
draw without replacement: random in each shard, exact over the whole mix.  Slot after slot
of a source walks through a permutation of its blocks, a new one for each pass, and blocks
join the slots by index.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import running_start
from tidemark.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
MOST_SOURCES = 100_000


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> list[float]:
    """Words each source should give: shares of the total by weight, at most ``repeats`` times its size.

    What a source can't give is shared again by weight among the others.
    """
    share = [weights[i % len(weights)] for i in range(len(sizes))]
    out, left, open_sources = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_sources:
        scale = left / sum(share[i] for i in open_sources)
        full = {i for i in open_sources if share[i] * scale > repeats * sizes[i]}
        for i in full or open_sources:
            out[i] = float(repeats * sizes[i]) if full else share[i] * scale
        left -= sum(out[i] for i in full)
        open_sources = open_sources - full if full else set()
    return out


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom permutation of 0..size-1: a Feistel network, walked until in range."""
    half = ((np.frexp((size - 1).astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, seed = index.astype(np.uint64), seed.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, s = half[todo], mask[todo], seed[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + s + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _slots(quotas: np.ndarray, blocks: np.ndarray, rest: np.ndarray, seed: int):
    starts = np.concatenate([[0], np.cumsum(quotas)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy()
            dealt = permuted(place, np.full(len(place), starts[-1]), np.full(len(place), seed))
            source = np.searchsorted(starts, dealt, "right") - 1
            turn, index = np.divmod(dealt - starts[source], blocks[source])
            block = permuted(index, blocks[source], (seed + 1 + source) * 1_000_003 + turn)
            most = np.where(dealt == starts[source + 1] - 1, rest[source], np.iinfo(np.int64).max)
            columns = [place // SHARD_BLOCKS, place % SHARD_BLOCKS, source, turn, block, most]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["shard", "slot", "source_no", "turn", "block", "most"])

    return run


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, seed: int = 11,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` and the documents it is made from.

    Documents: id, size (words), source_size, target, source_no, start (words before it in its
    source).  Mix: shard, slot, source_no, start, turn, first and words: these words of that
    document fill that part of the slot.  Sources take the weights in turn in code point order,
    null last.  A null text has no words and is never taken; (source_no, start) names a document
    that has words, also where ids repeat.  The same input and seed give the same mix.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources")
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    wanted = targets(sizes, weights, repeats)
    blocks = np.array([max(1, -(-s // block_words)) for s in sizes] or [1], np.int64)
    quotas = np.array([math.ceil(t * b / s) if s else 0 for t, b, s in zip(wanted, blocks, sizes)] or [0], np.int64)
    rest = np.array([math.ceil(t - (q - 1) * s / b) for t, q, b, s in zip(wanted, quotas.tolist(), blocks.tolist(), sizes)] or [0], np.int64)

    known = spark.createDataFrame([(i, r["source"], r["size"], t, b) for i, (r, t, b) in enumerate(zip(totals, wanted, blocks.tolist()))], "source_no long, name string, source_size long, target double, blocks long")
    placed = sized.join(known, sized["source"].eqNullSafe(known["name"])).select("id", "size", "source_size", "target", "source_no", "blocks")
    placed = cut_lineage(running_start(placed, ["source_no"], "id", F.col("size"), "start"))

    end = F.col("start") + F.col("size")
    # the first "longer" blocks of a source have one word more than the others
    parts = placed.filter("size > 0").withColumn("least", F.expr("source_size div blocks")).withColumn("longer", F.expr("source_size % blocks"))
    block_of = "if({0} < longer * (least + 1), {0} div (least + 1), longer + ({0} - longer * (least + 1)) div greatest(least, 1))"
    parts = parts.withColumn("block", F.explode(F.sequence(F.expr(block_of.format("start")), F.expr(block_of.format("(start + size - 1)")))))
    begin = F.col("block") * F.col("least") + F.least("block", "longer")
    low, high = F.greatest("start", begin), F.least(end, begin + F.col("least") + (F.col("block") < F.col("longer")).cast("long"))
    parts = parts.select("id", "source_no", "start", "block", (low - begin).alias("before"), (low - F.col("start")).alias("first"), (high - low).alias("words"))
    slots = spark.range(int(quotas.sum())).mapInArrow(_slots(quotas, blocks, rest, seed), "shard long, slot long, source_no long, turn long, block long, most long")
    mixed = slots.join(parts, ["source_no", "block"]).filter("before < most")
    return mixed.select("shard", "slot", "source_no", "start", "turn", "id", "first", F.least("words", F.col("most") - F.col("before")).alias("words")), placed.drop("blocks")


def taken_words(docs: DataFrame, **columns) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes from it."""
    mixed, placed = mix(docs, **columns)
    taken = mixed.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    has_words = placed.withColumn("start", F.when(F.col("size") > 0, F.col("start")))
    return has_words.join(taken, ["source_no", "start"], "left").select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _cut(names: list[str], text_col: str):
    """Keep the words of the spans in each text of (row, _size, _spans); a row has the columns ``names``."""
    text_at = names.index(text_col)
    words = re.compile(r"[^\x20\x09-\x0D]+")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = [], batch.column("row").flatten()
            for text, size, spans in zip(*(c.to_pylist() for c in (columns[text_at], batch.column("_size"), batch.column("_spans")))):
                if sum(s["words"] for s in spans) < size:
                    at = [m.span() for m in words.finditer(text)]
                    runs: list[list[int]] = []
                    for s in spans:
                        if runs and runs[-1][1] == s["first"]:
                            runs[-1][1] += s["words"]
                        else:
                            runs.append([s["first"], s["first"] + s["words"]])
                    text = "\n".join(text[at[first][0] : at[last - 1][1]] for first, last in runs)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == text_at else c for i, c in enumerate(columns)], names)

    return run


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as rows with the columns of ``docs``: one row for each pass that takes words of a document.

    A pass that takes only some blocks of a document keeps just their words, in order, with
    a line break where words in between were left out.  Ids must be unique.
    """
    mixed, placed = mix(docs, id_col, text_col, source_col)
    spans = mixed.groupBy("id", "source_no", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_spans"))
    spans = spans.join(placed.select("id", F.col("size").alias("_size")), "id").select(F.col("id").alias("_id"), "_size", "_spans")
    joined = docs.join(spans, docs[id_col] == spans["_id"]).select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), spans["_size"], spans["_spans"])
    return joined.mapInArrow(_cut(docs.columns, text_col), docs.schema)
