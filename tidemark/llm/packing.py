"""Pack tokenized texts into as few fixed-length sequences as a grouping genetic algorithm finds.

Pieces are dealt into sets of a few thousand.  Several islands evolve packings of each set.
A crossover takes well-filled sequences whole from one parent into the other, removes the
sequences there that hold the same pieces, and puts the pieces this displaces where they
fit best.  Between epochs the best packing of each island migrates to the next one.  The
loosely filled sequences of all sets then form the next, much smaller level.  The last
level is the one that fits into a single set, or that leaves most of its pieces loose:
then sizes do not match, and dealing them anew would not help.
"""

from __future__ import annotations

import ctypes
import os
import re
import sys
import zlib
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

LENGTH = 1024
END_ID = 2
SET_PIECES = 4096
ISLANDS, EPOCHS, POPULATION, CROSSOVERS = 2, 2, 4, 12
LOOSE = 8  # free tokens from which a sequence is packed again in the next level
SHRINK = 0.75  # a level that leaves a larger share of its pieces loose is the last
CACHED_WORDS = 150_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_GAP = re.compile(r" (?=\S)")
DOUBLE_GAP = re.compile(r" (?:\s|\Z)")


class TokenIds(dict):
    """Token ids, as little-endian 32-bit bytes, of words with the space before them.

    The byte-level vocabulary never joins bytes across a single space, so a text's ids are
    those of its words.  Words are remembered up to a fixed number, then forgotten at once.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()]

    def packed(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.packed(" " + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 40:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if any(t in text for t in self.added):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = WORD_GAP.split(text) if DOUBLE_GAP.search(text) else text.split(" ")
        return self.packed(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def token_ids(folder: str) -> TokenIds:
    return TokenIds(folder)


def give_memory_back() -> None:
    """Return the vocabulary and whatever else is free in this worker to the system.

    Workers are used again by later tasks, also those of other steps, and what they keep adds up.
    """
    token_ids.cache_clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)


def pieces(docs: DataFrame, tokenizers: str | None = None, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut each text's ids and the end id into pieces: id, piece, start, length, ids_crc32.

    Only texts of more than ``length`` ids are cut; their first piece takes what is over.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_memory_back()
        ids_of = token_ids(tokenizers or os.environ["TOKENIZER_DIR"])
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = ids_of.of(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n, length), n]
                rows += [(i, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            at, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *map(pa.array, columns)], ["id", "piece", "start", "length", "ids_crc32"])
        give_memory_back()

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, piece long, start long, length long, ids_crc32 long")


class Packing:
    """Sequences as lists of item numbers, found by their free space."""

    def __init__(self, sizes: list[int], length: int):
        self.sizes, self.length = sizes, length
        self.bins: dict[int, list[int]] = {}
        self.free: dict[int, int] = {}
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.some = 0
        self.next = 0

    def add(self, items: list[int]) -> None:
        """A new sequence of these items."""
        self.bins[self.next] = items
        self._is(self.next, self.length - sum(self.sizes[i] for i in items))
        self.next += 1

    def _is(self, b: int, free: int) -> None:
        self.free[b] = free
        self.by_free[free].append(b)
        self.some |= 1 << free

    def place(self, items: list[int]) -> None:
        """Put each item where the least space is left over, the largest first."""
        for i in sorted(items, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[i]
            while fits := self.some >> size:
                free = size + (fits & -fits).bit_length() - 1
                spot = self.by_free[free]
                b = spot.pop() if spot else None
                if not spot:
                    self.some &= ~(1 << free)
                if b is not None and self.free.get(b) == free:
                    self.bins[b].append(i)
                    self._is(b, free - size)
                    break
            else:
                self.add([i])

    def fitness(self) -> tuple[int, int]:
        return -len(self.bins), sum(f * f for f in self.free.values())


def _packing(sizes: list[int], length: int, groups: list[list[int]]) -> Packing:
    out = Packing(sizes, length)
    for g in groups:
        out.add(list(g))
    return out


def crossover(a: Packing, b: Packing, rng: np.random.Generator) -> Packing:
    """``a`` with some of the best-filled sequences of ``b``; what they displace is fitted in again."""
    ranked = sorted(b.bins, key=b.free.__getitem__)
    best = ranked[: max(1, len(ranked) // 2)]
    taken = [b.bins[best[i]] for i in rng.choice(len(best), max(1, len(best) // 4), replace=False)]
    held = {i for group in taken for i in group}
    kept, displaced = [], []
    for group in a.bins.values():
        if held.isdisjoint(group):
            kept.append(group)
        else:
            displaced += [i for i in group if i not in held]
    child = _packing(a.sizes, a.length, taken + kept)
    child.place(displaced)
    return child


def evolve(sizes: list[int], length: int, seed: int, guests: list[np.ndarray]) -> np.ndarray:
    """Sequence number of every item in the best packing of one island; guests join its population."""
    rng = np.random.default_rng(seed)
    population = []
    for guest in guests:
        order = np.argsort(guest, kind="stable")
        population.append(_packing(sizes, length, [g.tolist() for g in np.split(order, np.flatnonzero(np.diff(guest[order])) + 1)]))
    while len(population) < POPULATION:
        new = Packing(sizes, length)
        items = rng.permutation(len(sizes)).tolist()
        late = len(items) // 8 * len(population)
        new.place(items[late:])
        new.place(items[:late])
        population.append(new)
    for _ in range(CROSSOVERS):
        a, b = rng.choice(len(population), 2, replace=False)
        population.append(crossover(population[a], population[b], rng))
        population.remove(min(population, key=Packing.fitness))
    best = max(population, key=Packing.fitness)
    out = np.empty(len(sizes), np.int64)
    for n, group in enumerate(best.bins.values()):
        out[group] = n
    return out


def _epoch(length: int, epoch: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [evolve([int(x["length"]) for x in r.items], length, r.set * 64 + r.island * 8 + epoch, list(r.guests)) for r in frame.itertuples()]
            yield frame.assign(best=found)[["set", "island", "items", "best"]]

    return run


def pack(cut: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces; offsets are gapless from 0 in each sequence.

    ``cut`` should be a stored table.  Pieces of full length are a sequence each.
    """
    spark = cut.sparkSession
    full = cut.filter(F.col("length") == length).select("id", "piece", "start", (F.monotonically_increasing_id() + F.lit(1 << 61)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed, left, level = [full], cut.filter(F.col("length") < length).select("id", "piece", "start", "length"), 0
    item = "array<struct<id:bigint,piece:bigint,start:bigint,length:bigint>>"
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = left.count()
    while n:
        sets = -(-n // SET_PIECES)
        tasks = min(slots, sets * ISLANDS)  # a late level has few sets
        state = left.groupBy(F.pmod(F.xxhash64("id", "piece", "start", F.lit(level)), F.lit(sets)).alias("set")).agg(F.sort_array(F.collect_list(F.struct("id", "piece", "start", "length"))).alias("items"))
        state = state.select("set", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "items", F.expr("cast(array() as array<array<bigint>>)").alias("guests"))
        for epoch in range(EPOCHS):
            state = state.repartition(tasks).mapInPandas(_epoch(length, epoch), f"set long, island int, items {item}, best array<bigint>")
            state = cut_lineage(state)
            if epoch < EPOCHS - 1:
                moved = state.select("set", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("best").alias("guest"))
                state = state.join(moved, ["set", "island"]).select("set", "island", "items", F.array("best", "guest").alias("guests"))
        used = F.array_max("best")
        best = state.groupBy("set").agg(F.min_by(F.struct("items", "best"), F.struct(used, "island")).alias("b")).select("set", F.explode(F.arrays_zip("b.items", "b.best")).alias("x"))
        packed = best.select("x.items.*", (F.lit(level << 56) + F.col("set") * (1 << 16) + F.col("x.best")).alias("sequence_id"))
        packed = cut_lineage(packed.coalesce(tasks))
        sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.sort_array(F.collect_list(F.struct("id", "piece", "start", "length"))).alias("items"))
        if sets > 1:
            left = cut_lineage(sequences.filter(F.col("filled") <= length - LOOSE).select(F.explode("items").alias("i")).select("i.*").coalesce(tasks))
            loose = left.count()
        last = sets == 1 or loose > SHRINK * n
        done = sequences if last else sequences.filter(F.col("filled") > length - LOOSE)
        done = done.select("sequence_id", F.posexplode("items").alias("n", "i"), "items").select(
            "i.id", "i.piece", "i.start", "sequence_id", F.aggregate(F.slice("items", 1, F.col("n")), F.lit(0).cast("long"), lambda total, x: total + x["length"]).alias("offset"))
        placed.append(done)
        if last:
            break
        n, level = loose, level + 1
    out = placed[0]
    for more in placed[1:]:
        out = out.unionAll(more)
    return out


def packed_texts(docs: DataFrame, tokenizers: str | None = None, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Every piece of every text with its place: id, piece, start, length, ids_crc32, sequence_id, offset.

    A null text is empty and still has its end id.  Rows that repeat an id are separate texts.
    """
    cut = pieces(docs, tokenizers, id_col, text_col, length).withColumn("row", F.monotonically_increasing_id())
    cut = cut_lineage(cut)
    placed = pack(cut.select(F.col("row").alias("id"), "piece", "start", "length"), length).withColumnRenamed("id", "row")
    return cut.join(placed.select("row", "sequence_id", "offset"), "row").drop("row")
