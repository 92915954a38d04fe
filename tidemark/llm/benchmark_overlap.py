"""Benchmark decontamination: find passages of test questions and answers in documents.

Texts are normalised to words: A-Z in lower case, runs of letters, digits and characters beyond
ASCII; everything else only separates words.  A passage is ``window`` consecutive words of an
item, or the whole of a shorter item.  Every word of the benchmark becomes one letter of an
alphabet, so that one Aho-Corasick automaton over all passages reads each document once, a letter
a word, and finds every passage wherever it stands.  Hits are mapped back to bytes of the original.

The automaton is built in every task from the items' texts, which are broadcast.  A benchmark
of more than ``block_bytes`` is searched in several blocks of about that size, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, prefix_sums, span_hashes, text_chunks
from tidemark.session import cut_lineage

IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True
SPAN = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("from", pa.int64()), ("to", pa.int64())])
HITS = "row long, n_words long, spans array<struct<first_word: long, end_word: long, from: long, to: long>>, items array<string>"


def words_of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of rows: first row, row after the last, and every word's hash, row, first byte and end in its text."""
    for first, last, data, offsets in text_chunks(column):
        solid = np.zeros(len(data) + 2, dtype=bool)
        solid[1:-1] = IS_WORD[data]
        border = np.zeros(len(data) + 1, dtype=bool)
        border[offsets] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | border))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | border))
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield first, last, span_hashes(prefix_sums(LOWER[data]), starts, ends), rows, starts - offsets[rows], ends - offsets[rows]


def letters(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


class Passages:
    """The automaton over all passages of some items; ``items`` are (id, text), sorted by id."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = np.array([i for i, _ in items], dtype=object)
        found = [(h, rows + first) for first, _, h, rows, _, _ in words_of(pa.array([t for _, t in items], pa.string()))]
        hashes, rows = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
        self.alphabet, codes = np.unique(hashes, return_inverse=True)
        text, cuts = letters(codes + 1), np.searchsorted(rows, np.arange(len(items) + 1))
        owners: dict[str, list[int]] = {}
        for item, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
            for at in range(low, max(high - window, low) + 1 if high > low else low):
                having = owners.setdefault(text[at : min(at + window, high)], [])
                if not having or having[-1] != item:
                    having.append(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, passage in enumerate(owners):
            self.automaton.add_word(passage, number)
        if owners:
            self.automaton.make_automaton()
        self.lengths = np.array([len(p) for p in owners], dtype=np.int64)
        self.item_cuts = np.concatenate([[0], np.cumsum([len(x) for x in owners.values()])]).astype(np.int64)
        self.items = np.array([i for having in owners.values() for i in having], dtype=np.int64)

    def find(self, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the last word, and number, of every passage in texts whose words are given row by row."""
        if not len(self.lengths) or not len(hashes):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        near = np.minimum(np.searchsorted(self.alphabet, hashes), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[near] == hashes, near + 1, 0)
        at = np.arange(len(codes)) + rows  # a letter that no passage has stands between two texts
        line = np.zeros(at[-1] + 1, dtype=np.int64)
        line[at] = codes
        hits = np.array(list(self.automaton.iter(letters(line))), dtype=np.int64).reshape(-1, 2)
        return np.searchsorted(at, hits[:, 0]), hits[:, 1]


def _scan(items, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items.value, window)
        for batch in batches:
            for first, last, hashes, rows, starts, ends in words_of(batch.column("text")):
                n = last - first
                end, which = passages.find(hashes, rows)
                cover = np.zeros(len(hashes) + 1, dtype=np.int64)
                np.add.at(cover, end + 1 - passages.lengths[which], 1)
                np.add.at(cover, end + 1, -1)
                hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
                begins = np.zeros(len(hashes) + 1, dtype=bool)
                begins[np.searchsorted(rows, np.arange(n))] = True
                low = np.flatnonzero(hit[1:] & (~hit[:-1] | begins))
                high = np.flatnonzero(hit[:-1] & (~hit[1:] | begins)) - 1
                zero = np.searchsorted(rows, np.arange(n + 1))
                spans = pa.StructArray.from_arrays([pa.array(x) for x in (low - zero[rows[low]], high + 1 - zero[rows[low]], starts[low], ends[high])], fields=list(SPAN))
                many = np.diff(passages.item_cuts)[which] if len(which) else which
                owner = np.repeat(passages.item_cuts[which] - np.cumsum(many) + many, many) + np.arange(many.sum())
                pairs = np.unique(np.repeat(rows[end], many) * (len(passages.ids) + 1) + passages.items[owner])
                of, item = np.divmod(pairs, len(passages.ids) + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(first, n),
                        pa.array(np.diff(zero)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[low], np.arange(n + 1)), pa.int32()), spans),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32()), pa.array(passages.ids[item], pa.string())),
                    ],
                    ["row", "n_words", "spans", "items"],
                )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = 10, block_bytes: int = 1 << 21) -> DataFrame:
    """Passages of ``benchmark`` in every document: columns id, n_words, spans, items.

    ``spans`` are the maximal runs of words inside any passage, in order: ``first_word`` and
    ``end_word`` count words from 0, ``from`` and ``to`` bytes of the original UTF-8 text; the
    ends are exclusive.  ``items`` are the ids, as sorted texts, of the items with a passage in
    the document.  Null texts have no words, and an item without words is never found.  Equal
    item ids count as one item, a null id as an empty one.  Every row of ``docs`` gives a row.
    """
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"), F.col(item_text_col).alias("text")).filter("text <> ''").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    if blocks <= 1:
        return _search(docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text")), items, window).withColumnRenamed("row", "id")
    # row numbers must not change from block to block, so they are stored
    texts = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    found = None
    for block in range(blocks):
        part = _search(texts.select("row", "text"), items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block), window)
        found = part if found is None else found.unionAll(part)
    merged = found.groupBy("row").agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    joined = F.expr("""
        aggregate(spans, slice(spans, 1, 0), (done, s) -> if(
            size(done) > 0 and s.first_word <= element_at(done, -1).end_word,
            concat(slice(done, 1, size(done) - 1), array(struct(
                element_at(done, -1).first_word as first_word, greatest(element_at(done, -1).end_word, s.end_word) as end_word,
                element_at(done, -1).from as from, greatest(element_at(done, -1).to, s.to) as to))),
            concat(done, array(s))))""")
    return merged.join(texts.select("row", "id"), "row").select("id", "n_words", joined.alias("spans"), "items")


def _search(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """One pass over ``texts`` (row, text) for the items of one block, whose size is bounded."""
    given = texts.sparkSession.sparkContext.broadcast(sorted(tuple(r) for r in items.collect()))
    row_type = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(_scan(given, window), HITS.replace("row long", f"row {row_type}"))
