"""Near-duplicate texts by fingerprints whose segments are decoded with the binary Golay code.

The perfect [23, 12] Golay code puts every 23-bit word within three bits of exactly one
codeword.  A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in
at most three bits, then at least two of their segments differ in at most one bit each.
For such a segment the word of even parity is posted under its own codeword, and the word
of odd parity under all codewords within four bits (one or six), which always holds the
other's.  So every pair within three bits shares a key of two codeword numbers, and all
pairs with a common key are then verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import connected, key_runs, local_roots
from tidemark.session import cut_lineage

GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit, width
MAX_BITS = 3
LARGE_RUN = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority of the XXH64 bits (seed 42) over a text's word shingles; 0 for no words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=42), shingles))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)], axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Columns id and bits (the fingerprint as a signed long) for every row; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_buffer() for x in batch.column(1).cast(pa.binary()))
            bits = np.fromiter((fingerprint(x.to_pybytes() if x is not None else b"", shingle) for x in texts), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, bits long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit polynomial modulo the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return words


@lru_cache(maxsize=1)
def _error_patterns() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By remainder: the one pattern of up to three errors, its weight, and the patterns of four."""
    nearest, weight = np.zeros(2048, np.int64), np.zeros(2048, np.int64)
    for n in range(1, 4):
        patterns = np.array([sum(1 << i for i in at) for at in combinations(range(23), n)])
        nearest[_remainders(patterns)] = patterns
        weight[_remainders(patterns)] = n
    patterns = np.array([sum(1 << i for i in at) for at in combinations(range(23), 4)])
    by = _remainders(patterns)
    order = np.argsort(by, kind="stable")
    further = np.zeros((2048, 5), np.int64)
    further[np.flatnonzero(weight == 3)] = patterns[order].reshape(-1, 5)
    return nearest, weight, further


def codeword_numbers(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the codewords under which each segment is posted: an array of six and a mask."""
    nearest, weight, further = _error_patterns()
    by = _remainders(segment)
    numbers = np.concatenate([(segment ^ nearest[by])[:, None], segment[:, None] ^ further[by]], axis=1) >> 11
    used = np.zeros(numbers.shape, dtype=bool)
    used[:, 0] = True
    used[(np.bitwise_count(segment) % 2 == 1) & (weight[by] == 3), 1:] = True
    return numbers, used


def posting_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all fingerprints and, for each key, the fingerprint's position."""
    keys, rows = [], []
    parts = [codeword_numbers(((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)) for low, width in SEGMENTS]
    for n, (i, j) in enumerate(combinations(range(3), 2)):
        (a, use_a), (b, use_b) = parts[i], parts[j]
        both = (n << 24) + (a[:, :, None] << 12) + b[:, None, :]
        row, x, y = np.nonzero(use_a[:, :, None] & use_b[:, None, :])
        keys.append(both[row, x, y])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def close_pairs(keys: np.ndarray, bits: np.ndarray, finer: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with equal key that differ in at most three bits; keys are sorted.

    Members of a very common key are dealt again by each 16-bit quarter of the
    fingerprint, one of which a close pair has in common.
    """
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    _, start, size = np.unique(keys, return_index=True, return_counts=True)
    left = np.arange(len(keys))
    if finer and len(size) and size.max() > LARGE_RUN:
        large = np.repeat(size > LARGE_RUN, size)
        members = np.flatnonzero(large)
        run = np.repeat(np.arange(len(size)), size)[members]
        for quarter in range(4):
            value = (bits[members] >> np.uint64(16 * quarter)) & np.uint64(0xFFFF)
            fine = run.astype(np.uint64) << np.uint64(16) | value
            order = np.argsort(fine, kind="stable")
            x, y = close_pairs(fine[order], bits[members[order]], finer=False)
            a.append(members[order[x]])
            b.append(members[order[y]])
        left = np.flatnonzero(~large)
    step = 1
    while len(left := left[left + step < len(keys)]):
        left = left[keys[left] == keys[left + step]]
        near = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= MAX_BITS]
        a.append(near)
        b.append(near + step)
        step += 1
    return np.concatenate(a), np.concatenate(b)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy()
        for i in range(0, len(values), 4096):
            part = values[i : i + 4096]
            keys, rows = posting_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(part[rows])], ["key", "bits"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in key_runs(batches, ["key"]):
        keys, values = table.column("key").to_numpy(), table.column("bits").to_numpy()
        a, b = close_pairs(keys, values.view(np.uint64))
        if len(a):
            nodes, at = np.unique(values[np.concatenate([a, b])], return_inverse=True)
            root = local_roots(len(nodes), at[: len(a)], at[len(a) :])
            joined = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[root[joined]])], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Columns id, bits and component_id: the smallest id reachable over fingerprints within three bits.

    Rows with equal fingerprints are one item of the search, so copies cost nothing more.
    A null or blank text has fingerprint zero and is linked like any other; a row without
    an id keeps its row and never names a component unless all of its component lack one.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    firsts = marked.groupBy("bits").agg(F.min("id").alias("first"))
    postings = firsts.select("bits").mapInArrow(_postings, "key int, bits long")
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = postings.repartition(slots, "key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")
    group = connected(links)
    firsts = firsts.join(group, firsts["bits"] == group["id"], "left").select("bits", "first", F.coalesce("component_id", "bits").alias("root"))
    names = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    names = firsts.join(names, "root").select("bits", "component_id")
    return marked.join(names, "bits").select("id", "bits", "component_id")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group."""
    groups = near_duplicates(docs, id_col, text_col, shingle)
    kept = groups.filter("id <=> component_id").select(F.col("id").alias("_kept")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept"]), "left_semi")
