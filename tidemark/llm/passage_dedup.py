"""Remove passages that an earlier document already has, with a blockwise suffix sort.

A byte is removed if a string of ``LENGTH`` bytes covers it that also starts in a document
with a smaller id.  Sorting all suffixes of a corpus at once needs memory for all of them.
Here a cover sample stands for them: in every string of ``LENGTH`` bytes the same offset is
sampled wherever the string stands, the start of its lowest-hashed k-gram.  Suffixes that
share their sampled k-gram form one bucket, and buckets are sorted one after another:

1. Each block of documents posts its sampled k-grams; those found once only are dropped.
2. The surroundings of the others meet in their bucket.  The suffixes that begin at sampled
   offsets are ranked by a sort and their common prefixes; so are the bytes before them, read
   backwards.  Any other suffix is its few bytes up to the sampled offset and then that
   offset's rank, so long ties are settled by two ranks, without comparing bytes again.
3. Suffixes with equal ranks are equal for ``LENGTH`` bytes; the smallest document keeps them.

Passages that repeat within a block are settled there, and only the first document's copy
is posted, so a passage that very many documents share reaches its bucket once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import key_runs
from tidemark.llm.words import prefix_sums, span_hashes, text_chunks

LENGTH = 50
GRAM = 20
BLOCK_BYTES = 24_000_000
NO_ID = np.iinfo(np.int64).max


def sampled(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The cover sample of some texts: for each sampled offset its k-gram's hash, its text's row,
    and the first and last start of the strings of ``LENGTH`` bytes that it stands for."""
    sums = prefix_sums(data)
    starts = np.arange(max(0, len(data) - GRAM + 1))
    low = span_hashes(sums, starts, starts + GRAM)
    at = starts.astype(np.int32)
    grams, window, reach = low, LENGTH - GRAM + 1, 1
    while reach < window and len(low):
        step = min(reach, window - reach)
        end = max(0, len(low) - step)  # nothing is left if all texts together are shorter than a string
        later = low[step:] < low[:end]
        at = np.where(later, at[step:], at[:end])
        low = np.minimum(low[step:], low[:end])
        reach += step
    rows = np.repeat(np.arange(len(offsets) - 1), np.maximum(0, np.diff(offsets) - LENGTH + 1))
    before = np.cumsum(np.maximum(0, np.diff(offsets) - LENGTH + 1)) - np.maximum(0, np.diff(offsets) - LENGTH + 1)
    string = np.arange(len(rows)) - before[rows] + offsets[rows]
    chosen = at[string].astype(np.int64)
    new = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]]) if len(chosen) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(chosen)) - 1
    first_start, last_start = string[new], string[last] if len(new) else string[:0]
    return {"gram": grams[chosen[new]], "at": chosen[new], "row": rows[new], "low": first_start, "high": last_start, "text": span_hashes(sums, first_start, last_start + LENGTH)}


def block_sample(texts: pa.Table) -> tuple[dict[str, np.ndarray], list[tuple[int, np.ndarray, np.ndarray]]]:
    """The cover sample of a block with rows counted over the whole block, and the bytes of its chunks."""
    found, chunks, row = [], [], 0
    for batch in texts.to_batches():
        for first, last, data, offsets in text_chunks(batch.column("text")):
            part = sampled(data, offsets)
            part["row"] = part["row"] + row + first
            part["chunk"] = np.full(len(part["at"]), len(chunks))
            found.append(part)
            chunks.append((row + first, data, offsets))
        row += batch.num_rows
    return {k: np.concatenate([x[k] for x in found]) for k in found[0]}, chunks


def shared_grams(sample: dict[str, np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct k-grams in order, which of them two documents of the block have, and each offset's k-gram."""
    grams, at = np.unique(sample["gram"], return_inverse=True)
    own = ids[sample["row"]]
    least, most = np.full(len(grams), NO_ID), np.full(len(grams), -NO_ID)
    np.minimum.at(least, at, own)
    np.maximum.at(most, at, own)
    return grams, least < most, at


def _post(bits: int):
    """Post the k-grams of a block to their buckets, as sorted 32-bit values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["block"]):
            blocks = table.column("block").to_numpy()
            for block in np.unique(blocks):
                texts = table.filter(pa.array(blocks == block)).sort_by("id")
                grams, _, _ = shared_grams(block_sample(texts)[0], texts.column("id").to_numpy())
                cuts = np.searchsorted(grams >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
                short = ((grams << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
                full = np.flatnonzero(np.diff(cuts))
                values = [short[cuts[b] : cuts[b + 1]].tobytes() for b in full]
                yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(np.full(len(full), block, np.int32)), pa.array(values, pa.binary())], ["bucket", "block", "grams"])

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell every block which of its k-grams another block has too."""
    for table in key_runs(batches, ["bucket"]):
        buckets = table.column("bucket").to_numpy()
        for bucket in np.unique(buckets):
            part = table.filter(pa.array(buckets == bucket))
            posted = [np.frombuffer(x.as_buffer(), np.uint32) for x in part.column("grams")]
            _, at, counts = np.unique(np.concatenate(posted), return_inverse=True, return_counts=True)
            flags = np.split(counts[at] > 1, np.cumsum([len(x) for x in posted])[:-1])
            yield pa.RecordBatch.from_arrays(
                [part.column("bucket").combine_chunks(), part.column("block").combine_chunks(), pa.array([np.packbits(x).tobytes() for x in flags], pa.binary()), pa.array([len(x) for x in flags], pa.int32())],
                ["bucket", "block", "shared", "n"])


SNIPPETS = "gram long, id long, block int, start long, low int, high int, bytes binary"


def _surroundings(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Bytes around the sampled offsets whose k-gram has more than one document.

    ``start`` is where the bytes begin in the document; the sampled offset is ``low`` bytes
    further, and the strings it stands for begin in the first ``high`` + 1 bytes.  Copies with
    a larger id than the block's first are already known to go: they are joined into spans
    whose bytes are null.
    """
    texts = texts.sort_by("id")
    ids, block = texts.column("id").to_numpy(), texts.column("block")[0].as_py() if len(texts) else 0
    out = {k: [] for k in ("gram", "id", "start", "low", "high")}
    values: list[bytes | None] = []
    if len(texts):
        sample, chunks = block_sample(texts)
        _, shared, at = shared_grams(sample, ids)
        answers = answers.sort_by("bucket")
        flags = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8))[:n].astype(bool) for x, n in zip(answers.column("shared"), answers.column("n").to_pylist())]
        if sum(map(len, flags)) != len(shared):
            raise RuntimeError("a block's texts changed between two reads")
        wanted = np.flatnonzero((shared | np.concatenate(flags))[at]) if flags else np.zeros(0, np.int64)
        sample = {k: v[wanted] for k, v in sample.items()}
        own = ids[sample["row"]]
        same = np.unique(np.stack([sample["text"], (sample["at"] - sample["low"]).astype(np.uint64), (sample["high"] - sample["low"]).astype(np.uint64)]), axis=1, return_inverse=True)[1].ravel()
        least = np.full(len(own), NO_ID)
        np.minimum.at(least, same, own)
        begin = np.array([offsets[0] for _, _, offsets in chunks])[sample["chunk"]]
        doc_start = np.concatenate([offsets[:-1] for _, _, offsets in chunks])[sample["row"]] - begin
        out = {"gram": sample["gram"].view(np.int64), "id": own, "start": sample["low"] - doc_start, "low": sample["at"] - sample["low"], "high": sample["high"] - sample["low"]}
        first = np.flatnonzero(own == least[same])
        settled = np.flatnonzero(own != least[same])
        known = {k: v[settled] for k, v in out.items()}
        end = known["start"] + known["high"] + LENGTH
        new = np.flatnonzero(np.r_[True, (known["id"][1:] != known["id"][:-1]) | (known["start"][1:] > end[:-1])]) if len(settled) else settled
        begin, last = known["start"][new], end[np.append(new[1:], len(end)) - 1] if len(new) else end
        # joined spans need no bucket of their own, so they are dealt out by document
        known = {"gram": known["id"][new], "id": known["id"][new], "start": begin, "low": np.zeros_like(begin), "high": last - begin - LENGTH}
        for chunk, low, high in zip(sample["chunk"][first].tolist(), sample["low"][first].tolist(), sample["high"][first].tolist()):
            values.append(chunks[chunk][1][low : high + LENGTH].tobytes())
        values += [None] * len(new)
        out = {k: np.concatenate([v[first].astype(np.int64), known[k].astype(np.int64)]) for k, v in out.items()}
    n = len(values)
    return pa.table({
        "gram": pa.array(out["gram"], pa.int64()), "id": pa.array(out["id"], pa.int64()), "block": pa.array(np.full(n, block, np.int32)), "start": pa.array(out["start"], pa.int64()),
        "low": pa.array(np.asarray(out["low"]).astype(np.int32)), "high": pa.array(np.asarray(out["high"]).astype(np.int32)), "bytes": pa.array(values, pa.binary())})


def ranks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort equally long byte rows: their order, each row's place, and the common prefix with the row before."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    unlike = rows[order[1:]] != rows[order[:-1]]
    common = np.where(unlike.any(axis=1), unlike.argmax(axis=1), rows.shape[1])
    return order, place, np.concatenate([[0], common])


def repeated_starts(texts: pa.Array, low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each surrounding and each of its strings: whether a document with a smaller id has it too."""
    before = LENGTH - GRAM
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.concatenate([np.zeros(before, np.uint8), np.frombuffer(data, np.uint8), np.zeros(LENGTH, np.uint8)])
    offset = offsets[:-1] + low + before  # of the sampled offset in the padded bytes
    after = data[offset[:, None] + np.arange(LENGTH)]
    back = data[offset[:, None] - 1 - np.arange(before)]
    _, right, right_common = ranks(after)
    _, left, left_common = ranks(back)
    out = np.zeros((len(ids), before + 1), dtype=bool)
    for t in range(before + 1):  # strings that begin t bytes before the sampled offset
        rows = np.flatnonzero((low >= t) & (low - t <= high))
        if len(rows):
            tail = np.cumsum(right_common < LENGTH - t)[right[rows]]
            head = np.cumsum(left_common < t)[left[rows]]
            name = np.unique(tail * (len(ids) + 1) + head, return_inverse=True)[1]
            least = np.full(len(rows), NO_ID)
            np.minimum.at(least, name, ids[rows])
            out[rows, low[rows] - t] = least[name] < ids[rows]
    return out


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort buckets one after another and give the spans that an earlier document has."""
    names = ["block", "id", "from", "to"]
    for table in key_runs(batches, ["gram"]):
        known = table.filter(pa.compute.is_null(table.column("bytes")))
        if len(known):
            start = known.column("start").to_numpy()
            yield pa.RecordBatch.from_arrays([known.column("block").combine_chunks(), known.column("id").combine_chunks(), pa.array(start), pa.array(start + known.column("high").to_numpy() + LENGTH)], names)
        table = table.filter(pa.compute.is_valid(table.column("bytes"))).combine_chunks()
        if len(table) < 2:
            continue
        low, high, ids, start = (table.column(c).to_numpy().astype(np.int64) for c in ("low", "high", "id", "start"))
        flags = repeated_starts(table.column("bytes").combine_chunks(), low, high, ids)
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        rows, begin = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1] - 1
        if len(rows):
            yield pa.RecordBatch.from_arrays([table.column("block").take(pa.array(rows)).combine_chunks(), pa.array(ids[rows]), pa.array(start[rows] + begin), pa.array(start[rows] + end + LENGTH)], names)


def _keep(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Cut the spans out of a block's texts."""
    order = np.lexsort((spans.column("from").to_numpy(), spans.column("id").to_numpy()))
    owner, begin, end = (spans.column(c).to_numpy()[order] for c in ("id", "from", "to"))
    out = {"id": [], "n_bytes": [], "removed": [], "kept": []}
    for i, text in zip(texts.column("id"), texts.column("text")):
        i, text = i.as_py(), text.as_buffer().to_pybytes()
        lo, hi = np.searchsorted(owner, [i, i + 1])
        runs: list[list[int]] = []
        for a, b in zip(begin[lo:hi].tolist(), end[lo:hi].tolist()):
            if runs and a <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], b)
            else:
                runs.append([a, b])
        edges = [0, *(x for run in runs for x in run), len(text)]
        out["id"].append(i)
        out["n_bytes"].append(len(text))
        out["removed"].append([{"from": a, "to": b} for a, b in runs])
        out["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    return pa.table({"id": pa.array(out["id"], pa.int64()), "n_bytes": pa.array(out["n_bytes"], pa.int64()), "removed": pa.array(out["removed"], pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))), "kept": pa.array(out["kept"], pa.binary())})


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id, n_bytes, removed (spans of bytes, apart and in order) and kept (the other bytes).

    Texts are UTF-8 bytes and null texts are empty; a span may cut a character.  Repeats inside
    one document stay.  Ids must be distinct; rows without an id are left out.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = int(max(1, -(-total // BLOCK_BYTES)))
    bits = min(16, max(6, blocks.bit_length()))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"))
    texts = texts.repartition(max(blocks, slots), "block")  # all three uses of the texts share this shuffle
    posted = texts.sortWithinPartitions("block").mapInArrow(_post(bits), "bucket int, block int, grams binary")
    answers = posted.repartition(slots, "bucket").sortWithinPartitions("bucket").mapInArrow(_answer, "bucket int, block int, shared binary, n int")
    found = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_surroundings, SNIPPETS)
    spans = found.repartition(slots, "gram").sortWithinPartitions("gram").mapInArrow(_compare, "block int, id long, from long, to long")
    return texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(_keep, "id long, n_bytes long, removed array<struct<from:bigint,to:bigint>>, kept binary")


def _whole_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text as characters, without the bytes of characters that were cut in two."""
    for batch in batches:
        left = [x.as_buffer().to_pybytes().decode("utf-8", "ignore") for x in batch.column("kept")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(left, pa.string())], ["id", "left"])


def with_first_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts; characters cut in two go whole.

    Rows of which nothing but white space is left are dropped.  Rows that had nothing to cut, or
    have no id, stay exactly as they are, null texts too.
    """
    cut = without_repeats(docs, id_col, text_col).filter(F.size("removed") > 0).select("id", "kept")
    cut = cut.mapInArrow(_whole_characters, "id long, left string")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(cut, F.col(f"row.`{id_col}`") == F.col("id"), "left")
    joined = joined.filter(F.col("left").isNull() | (F.trim(F.regexp_replace("left", r"\s+", " ")) != ""))
    return joined.select(*(F.coalesce("left", f"row.`{c}`").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
