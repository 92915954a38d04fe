"""Nearest neighbours by cosine with a permutation index.

Every vector is described by the order of its nearest pivots.  The index is dealt into
blocks of rows; a block posts each vector, with the pivot's place in its order, in that
pivot's inverted file.  A query meets only the files of its own nearest pivots, which give
the footrule distance between the two orders; the share of the block with the smallest
distance is then ranked by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.vector_dedup import unit_rows, usable

PIVOTS = 256
NEAREST = 128
SHARE = 0.06
LEAST_CANDIDATES = 64
BLOCK = 16384


def pivot_orders(unit: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of each row's nearest pivots, nearest first."""
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :nearest]


class Block:
    """Inverted files of one block of rows."""

    def __init__(self, ids: np.ndarray, unit: np.ndarray, pivots: np.ndarray, nearest: int):
        order = np.argsort(ids, kind="stable")
        self.ids, self.unit, self.pivots, self.nearest = ids[order], unit[order], pivots, nearest
        orders = pivot_orders(self.unit, pivots, nearest)
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.rows = (by_pivot // orders.shape[1]).astype(np.int32)
        self.places = (by_pivot % orders.shape[1]).astype(np.int32)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every row's pivot order from a query's; absent pivots count as last."""
        n = len(order)
        shared = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            files = slice(self.starts[pivot], self.starts[pivot + 1])
            shared[self.rows[files]] += n - np.maximum(self.places[files], place)
        return n * (n + 1) - 2 * shared

    def search(self, ids: np.ndarray, unit: np.ndarray, k: int, share: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its k best rows of the block, itself left out, and their cosines."""
        most = min(len(self.ids), max(LEAST_CANDIDATES, k + 1, int(np.ceil(share * len(self.ids)))))
        for query, vector, order in zip(ids, unit, pivot_orders(unit, self.pivots, self.nearest)):
            # rows are in the order of their ids, so of equally distant ones the smaller ids are candidates
            near = np.argpartition(self.footrule(order).astype(np.int64) * len(self.ids) + np.arange(len(self.ids)), most - 1)[:most]
            near = near[self.ids[near] != query]
            cosine = self.unit[near] @ vector
            best = np.lexsort((self.ids[near], -cosine))[:k]
            yield query, self.ids[near[best]], cosine[best]


def _search(pivots: np.ndarray, k: int, nearest: int, share: float):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[np.ndarray, np.ndarray]] = []
        block, index = None, None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            queries = batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (blocks[1:] != blocks[:-1]) | (queries[1:] != queries[:-1]), True])
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                ids, unit = part.column("id").to_numpy(), unit_rows(part.column("vec"))
                if blocks[lo] != block:
                    block, rows, index = blocks[lo], [], None
                if not queries[lo]:
                    rows.append((ids, unit))
                    continue
                if index is None:
                    if not rows:
                        continue
                    index = Block(np.concatenate([x for x, _ in rows]), np.concatenate([x for _, x in rows]), pivots, nearest)
                    rows = []
                found = list(index.search(ids, unit, k, share))
                sizes = [len(x) for _, x, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], sizes).astype(np.int64)), pa.array(np.concatenate([x for _, x, _ in found])), pa.array(np.concatenate([c for _, _, c in found]))],
                    schema=schema,
                )

    return run


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    pivots: int = PIVOTS, nearest: int = NEAREST, share: float = SHARE, block: int = BLOCK,
) -> DataFrame:
    """The k nearest rows of ``vectors`` found for each row of ``queries``: query_id, rank, vec_id, score.

    The pivots are a fixed sample of ``pivots`` rows, whatever the table's size; every row is
    indexed.  Vectors that are null, zero or not finite take no part, nor do rows without an
    id or with another length than most of the sample's.  Equal cosines go to the smaller id.  With
    fewer than k other rows, all are returned.
    """
    spark = vectors.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ready(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vec"))
        return df.filter(F.col("id").isNotNull() & usable(F.col("vec")))

    rows = ready(vectors)
    sample = [r["vec"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(x) for x in sample]
    dims = max(sorted(set(lengths)), key=lengths.count)
    chosen = unit_rows(pa.array([x for x in sample if len(x) == dims]))
    n_blocks = -(-rows.count() // block)
    same = F.size("vec") == dims
    data = rows.filter(same).select(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"), F.lit(False).alias("is_query"), "id", "vec")
    asked = ready(queries).filter(same).select(F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block"), F.lit(True).alias("is_query"), "id", "vec")
    dealt = data.unionAll(asked).repartition(min(slots, n_blocks), "block").sortWithinPartitions("block", "is_query")
    found = dealt.mapInArrow(_search(chosen, k, min(nearest, len(chosen)), share), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
