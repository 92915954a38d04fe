"""Near-duplicate vectors by comparing all pairs of a label in blocks.

The vectors of a label are dealt into blocks, and every two blocks meet in a task of their
own, so no link is missed and a large label is spread over many tasks.  Each task counts the
links of its vectors and unites them into groups, which are then joined into components.
The work grows with the square of a label's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.links import connected, key_runs, local_roots
from tidemark.session import cut_lineage

BLOCK = 1024


def usable(vector) -> F.Column:
    """True for a vector that is not null or zero and has only finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as unit rows in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(least: float):
    """Links of each vector within two blocks, and the smallest id that it reaches there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ["label", "dims", "i", "j"]):
            keys = np.stack([table.column(c).to_numpy() for c in ("label", "dims", "i", "j")], axis=1)
            own, copies, ids = (table.column(c).to_numpy() for c in ("own", "copies", "rep"))
            cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True])
            links, roots = np.zeros(len(table), np.int64), ids.copy()
            vectors = table.column("vec").combine_chunks()
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                unit, block = unit_rows(vectors.slice(lo, hi - lo)), own[lo:hi]
                _, _, i, j = keys[lo]
                x, y = np.flatnonzero(block == i), np.flatnonzero(block == j)
                near = unit[x] @ unit[y].T >= least
                if i == j:
                    np.fill_diagonal(near, False)
                else:
                    links[lo + y] = copies[lo + x] @ near
                links[lo + x] = near @ copies[lo + y]
                nodes, at = np.unique(ids[lo:hi], return_inverse=True)
                a, b = np.nonzero(near)
                roots[lo:hi] = nodes[local_roots(len(nodes), at[x[a]], at[y[b]])[at]]
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(roots[linked])], ["rep", "links", "root"])

    return run


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98) -> DataFrame:
    """One row per vector: id, n_links (other vectors of its label with cosine >= ``least``), component_id.

    Vectors that are null, zero or not finite, and those without a label, link with nothing;
    vectors of different length never link.  Equal vectors of a label are compared once.
    """
    spark = vectors.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vec"))
    ready = rows.filter(F.col("label").isNotNull() & F.col("id").isNotNull() & usable(F.col("vec")))
    distinct = cut_lineage(ready.groupBy("label", "vec").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first(F.size("vec")).alias("dims")))
    blocks = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = distinct.join(blocks, ["label", "dims"]).withColumn("own", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("label", "dims", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "rep", "copies", "vec")
    pairs = pairs.repartition(slots, "label", "dims", "i", "j").sortWithinPartitions("label", "dims", "i", "j")
    near = cut_lineage(pairs.mapInArrow(_compare(least), "rep long, links long, root long"))
    group = cut_lineage(connected(near.select(F.col("rep").alias("a"), F.col("root").alias("b"))))
    counts = near.groupBy("rep").agg(F.sum("links").alias("links"))

    found = distinct.join(group, distinct["rep"] == group["id"], "left").join(counts, "rep", "left")
    found = found.select("label", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id"))
    linked = ready.join(found, ["label", "vec"]).select("id", "n_links", "component_id")
    alone = rows.filter(~(F.col("label").isNotNull() & F.col("id").isNotNull() & usable(F.col("vec"))))
    return linked.unionAll(alone.select("id", F.lit(0).cast("long"), "id"))
