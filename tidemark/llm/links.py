"""Groups of linked items: inside a task with NumPy, across tasks with star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For vertices 0..n-1 and edges a-b: the smallest vertex that each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while True:
            higher = root[root]
            if np.array_equal(higher, root):
                break
            root = higher
        open_edges = root[a] != root[b]
        a, b = a[open_edges], b[open_edges]
    return root


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a partition that is sorted by integer ``keys`` into tables that hold whole keys.

    Each table has one or more keys; the last key of a batch waits for the next batch.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        new = np.zeros(batch.num_rows, dtype=bool)
        for k in keys:
            v = batch.column(k).to_numpy(zero_copy_only=False)
            new[1:] |= v[1:] != v[:-1]
            new[0] |= bool(rest) and v[0] != rest[-1].column(k)[-1].as_py()
        at = np.flatnonzero(new)
        if len(at):
            whole = [*rest, batch.slice(0, int(at[-1]))]
            if sum(x.num_rows for x in whole):
                yield pa.Table.from_batches(whole)
            rest = [batch.slice(int(at[-1]))]
        else:
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def connected(edges: DataFrame, max_rounds: int = 40) -> DataFrame:
    """Smallest reachable id of every id that has a link: columns id, component_id.

    ``edges`` has long columns a and b.  Each round points every id and its larger
    neighbours at the smallest neighbour, then does the same from the smaller side,
    until nothing changes; the number of rounds grows with the logarithm of the longest
    chain.  Minima are pre-aggregated before the shuffle and joined back, so a hub with
    very many links is split like any skewed join.  Each round is written to the shared
    checkpoint folder.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    links = cut_lineage(links)
    state = None
    for _ in range(max_rounds):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        links = cut_lineage(small.filter("a <> b").distinct())
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.unionAll(stars.select(F.col("component_id").alias("id"), "component_id").distinct())
