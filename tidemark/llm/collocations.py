"""Phrases whose words occur together more often than their parts would suggest.

Every task indexes its texts in shards of about ``SHARD_WORDS`` words.  The index of a shard is
bidirectional: its word positions are sorted by the words that follow and by those that lead up,
so a phrase is an interval in both orders, and the words beside the interval's members are all
its extensions to the left or to the right, with their counts.  From single words on, phrases
grow on alternating sides up to the longest length wanted.  Counts are summed across shards.

A phrase can only be frequent if all shorter ones in it are.  So the texts are read three times:
words and pairs are counted as hashes, then triples made of frequent pairs, and last, as texts,
phrases made of frequent triples.  The frequent hashes reach the tasks as a bit filter of at most
``FILTER_BITS`` bits.  Beyond about a tenth as many frequent hashes it lets more rare phrases
through to the final sums; none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, prefix_sums, span_hashes, text_chunks
from tidemark.session import cut_lineage

SHARD_WORDS = 1_000_000
FILTER_BITS = 1 << 28
IS_BREAK, IS_BLANK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
IS_BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
IS_BLANK[[ord(c) for c in " \t"]] = True


class Shard:
    """Words of some texts: hash, language, bytes, and whether each word follows the one before in its piece."""

    def __init__(self):
        self.parts: list[tuple] = []
        self.n_words = self.n_bytes = 0

    def add(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, salts: np.ndarray) -> None:
        solid = np.zeros(len(data) + 2, dtype=bool)
        solid[1:-1] = ~(IS_BREAK[data] | IS_BLANK[data])
        border = np.zeros(len(data) + 1, dtype=bool)
        border[offsets] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | border))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | border))
        rows = np.searchsorted(offsets, starts, "right") - 1
        piece = np.searchsorted(np.flatnonzero(IS_BREAK[data]), starts)
        follows = np.zeros(len(starts), dtype=bool)
        follows[1:] = (piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1])
        data = LOWER[data]
        lang = langs[rows]
        self.parts.append((span_hashes(prefix_sums(data), starts, ends) ^ salts[lang], lang, follows, starts + self.n_bytes, ends + self.n_bytes, data))
        self.n_words += len(starts)
        self.n_bytes += len(data)

    def close(self) -> Shard:
        self.hashes, self.lang, self.follows, self.starts, self.ends, self.data = (np.concatenate(x) for x in zip(*self.parts))
        self.parts = []
        return self

    def phrases(self, first: np.ndarray, length: int) -> pa.Array:
        """The texts of phrases, given their first words: words with single spaces between them."""
        words = (first[:, None] + np.arange(length)).ravel()
        size = self.ends[words] - self.starts[words]
        spaced = size + (np.arange(len(words)) % length > 0)
        stop = np.cumsum(spaced)
        shift = np.repeat(np.arange(len(words)), size)
        at = np.arange(size.sum()) - (np.cumsum(size) - size)[shift]
        out = np.full(stop[-1] if len(stop) else 0, 32, np.uint8)
        out[at + (stop - size)[shift]] = self.data[at + self.starts[words][shift]]
        cuts = np.concatenate([[0], stop[length - 1 :: length]]).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(cuts), pa.py_buffer(out))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Shard, list[str]]]:
    """Shards of the texts of (text, lang), each with the names of its languages."""
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        names, langs = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in names], dtype=np.uint64)
        shard = Shard()
        for first, last, data, offsets in text_chunks(batch.column("text")):
            shard.add(data, offsets, langs[first:last], salts)
            if shard.n_words >= SHARD_WORDS:
                yield shard.close(), names
                shard = Shard()
        if shard.n_words:
            yield shard.close(), names


def line_of(hashes: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as codes from 1, with a 0 between pieces and at both ends, and each place's word."""
    _, codes = np.unique(hashes, return_inverse=True)
    at = np.arange(len(codes)) + np.cumsum(~follows)
    line, word = np.zeros(at[-1] + 2, np.int64), np.zeros(at[-1] + 2, np.int64)
    line[at], word[at] = codes + 1, np.arange(len(codes))
    return line, word


class Side:
    """Places of a line sorted by the ``depth`` codes read from each in one direction, and the code beside each place."""

    def __init__(self, line: np.ndarray, depth: int, step: int):
        rank, done = line, 1
        while done < depth:  # ranks by the first codes, twice as many each time as far as the depth goes
            more = min(done, depth - done)
            ahead = np.roll(rank, -step * more)
            _, rank = np.unique(rank * (int(ahead.max()) + 1) + ahead, return_inverse=True)
            done += more
        self.places = np.argsort(rank, kind="stable")
        self.beside = np.roll(line, step)[self.places]

    @cached_property
    def steps(self) -> np.ndarray:
        return np.sort(self.beside * len(self.beside) + np.arange(len(self.beside)))

    def step_to(self, code: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Where the interval starts that an interval from ``low`` becomes with ``code`` put beside it."""
        return np.searchsorted(self.steps, code * len(self.beside) + low)


class PhraseIndex:
    """Bidirectional index of a line; phrases are intervals (size, start after, start before)."""

    def __init__(self, line: np.ndarray, depth: int):
        self.line, self.depth = line, depth

    @cached_property
    def after(self) -> Side:
        return Side(self.line, self.depth, 1)

    @cached_property
    def before(self) -> Side:
        return Side(self.line, self.depth, -1)

    def counts(self, worth=None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 2: the length, one place where each phrase starts, and its count.

        Only phrases for which ``worth(place, length)`` is true are given and grow further.
        """
        size = np.bincount(self.line)
        low = np.cumsum(size) - size
        size, after, before = size[1:], low[1:], low[1:]
        for length in range(2, self.depth + 1):
            left = length % 2 == 0
            side, own = (self.after, after) if left else (self.before, before)
            phrase = np.repeat(np.arange(len(size)), size)
            member = np.arange(len(phrase)) + (own - np.cumsum(size) + size)[phrase]
            n_codes = int(self.line.max()) + 1
            grown, at, count = np.unique(phrase * n_codes + side.beside[member], return_index=True, return_counts=True)
            phrase, code = np.divmod(grown, n_codes)
            smaller = np.cumsum(count) - count - (np.cumsum(size) - size)[phrase]  # members with smaller codes beside them
            place = side.places[member[at]] - (1 if left else length - 2)
            real = code > 0
            if worth:
                real[real] = worth(place[real], length)
            phrase, code, count, smaller, place = phrase[real], code[real], count[real], smaller[real], place[real]
            yield length, place, count
            if length < self.depth:
                moved, kept = side.step_to(code, own[phrase]), (before if left else after)[phrase] + smaller
                size, after, before = count, *((moved, kept) if left else (kept, moved))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    h = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def phrase_hashes(shard: Shard, first: np.ndarray, length: int) -> np.ndarray:
    hashes = shard.hashes[first]
    for step in range(1, length):
        hashes = pair_hashes(hashes, shard.hashes[first + step])
    return hashes


def _count_hashes(length: int, frequent=None):
    """Counts of phrases of ``length`` words, as hashes; of pairs and single words at first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = lambda hashes, n: pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], ["hash", "n"])
        for shard, _ in shards(batches):
            if frequent is None:
                yield rows(*np.unique(shard.hashes, return_counts=True))
            for size, first, count in frequent_phrases(shard, frequent and frequent.value, length):
                if size == length:
                    yield rows(phrase_hashes(shard, first, length), count)

    return run


def frequent_phrases(shard: Shard, known: HashFilter | None, longest: int, worth=None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first word and count of the phrases whose pairs are all ``known``."""
    linked = shard.follows.copy()
    if known:
        linked[1:] &= known.has(pair_hashes(shard.hashes[:-1], shard.hashes[1:]))
    kept = np.flatnonzero(linked | np.append(linked[1:], False))
    if len(kept):
        line, word = line_of(shard.hashes[kept], linked[kept])
        first = kept[word]
        for length, place, count in PhraseIndex(line, longest).counts(worth and (lambda place, length: worth(first[place], length))):
            yield length, first[place], count


class HashFilter:
    """Fixed-size bit filter: never misses a hash that was put in."""

    def __init__(self, hashes: DataFrame, col: str):
        size = min(FILTER_BITS, max(1 << 16, 1 << int(32 * hashes.count()).bit_length()))
        slot = F.col(col).bitwiseAND(F.lit(size - 1))
        words = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast({col} & 63 as int)))").alias("bits")).toArrow()
        self.bits = np.zeros(size >> 6, np.uint64)
        self.bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def summed(counts: Iterator[pa.RecordBatch], limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Counts of (lang, phrase) from many shards, added up as far as ``limit`` rows go."""
    held, n_rows = [], 0
    for batch in counts:
        held.append(batch)
        n_rows += batch.num_rows
        if n_rows >= limit:
            table = pa.Table.from_batches(held).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])
            held, n_rows = table.to_batches(), table.num_rows
            if n_rows >= limit // 2:
                yield from held
                held, n_rows = [], 0
    if held:
        yield from pa.Table.from_batches(held).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"]).to_batches()


def _count_phrases(frequent, longest: int):
    """Counts of frequent words, of phrases made of frequent triples, and of all words (as the empty phrase)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for shard, names in shards(batches):
            lang = lambda word: pa.DictionaryArray.from_arrays(pa.array(shard.lang[word].astype(np.int32)), pa.array(names)).cast(pa.string())
            rows = lambda word, length, n: pa.RecordBatch.from_arrays([lang(word), shard.phrases(word, length), pa.array(n)], ["lang", "phrase", "n"])
            total = np.bincount(shard.lang, minlength=len(names))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([""] * len(names)), pa.array(total)], ["lang", "phrase", "n"])
            _, first, n = np.unique(shard.hashes, return_index=True, return_counts=True)
            often = known.has(shard.hashes[first])
            yield rows(first[often], 1, n[often])
            triple = np.zeros(len(shard.hashes), dtype=bool)
            triple[:-2] = known.has(phrase_hashes(shard, np.arange(max(len(triple) - 2, 0)), 3))
            for length, word, count in frequent_phrases(shard, known, longest, lambda word, length: (length < 3) | triple[word] & triple[word + length - 3]):
                yield rows(word, length, count)

    return lambda batches: summed(counted(batches))


def phrase_counts(docs: DataFrame, text_col: str, lang_col: str, longest: int, min_count: int) -> DataFrame:
    """Exact counts (lang, phrase, n) of words and phrases with at least ``min_count``; the empty phrase counts all words."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    frequent = given = None
    for length in (2, 3):
        hashes = texts.mapInArrow(_count_hashes(length, given), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        hashes = cut_lineage(hashes.filter(F.col("n") >= min_count).select("hash"))
        frequent = hashes if frequent is None else frequent.unionAll(hashes)
        given = docs.sparkSession.sparkContext.broadcast(HashFilter(frequent, "hash"))
    counts = texts.mapInArrow(_count_phrases(given, longest), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return cut_lineage(counts.filter((F.col("n") >= min_count) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, min_count: int = 100, first: int = 2000) -> DataFrame:
    """Each language's ``first`` phrases: columns lang, rank, phrase, a, l, r, n, score.

    Texts in lower case (A-Z) are cut into pieces at ``.,;:!?`` and line ends, pieces into words at
    blanks.  A phrase of 2 to ``longest`` words with a >= ``min_count`` occurrences is cut where
    floor(1000 * a * n / (l * r)) is lowest: l and r count the parts, n all words of the language.
    A phrase that always stands in the same longer one is left out.  Null texts are empty, a null
    language is ``und``.  Ties go to the more frequent, then to the first phrase in byte order.
    """
    counts = phrase_counts(docs, text_col, lang_col, longest, min_count)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    found = counts.filter(F.instr("phrase", " ") > 0).withColumn("words", words).withColumn("size", F.size("words"))
    inner = found.filter("size > 2").select("lang", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"), "n")
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    found = found.join(longer, ["lang", "phrase"], "left").filter("longer is null or longer < n")
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.join(counts.filter("phrase = ''").select("lang", F.col("n")), "lang")
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alrn"}
    cuts = cuts.withColumn("score", F.expr(f"(1000 * ({exact['a']} * {exact['n']})) div ({exact['l']} * {exact['r']})"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= first)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
