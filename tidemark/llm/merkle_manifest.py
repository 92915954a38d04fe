"""Merkle manifest of a dataset: one root that fixes every row, and a proof for each of them.

Every row is a leaf.  The leaves of a group (a source, say) form a tree with a subroot, and the
subroots form a tree with the root of the whole dataset.  A node is the SHA-256, in lowercase
hex, of ``ARITY`` consecutive nodes below it, written one after another.

Trees are built from aligned blocks of ``ARITY ** DEPTH`` nodes.  A block keeps each of its
levels as one hex text: parents are hashes of its fixed-width parts, and the parts beside a node
are its siblings.  The tops of all blocks are the nodes of the next tier, until one is left, so
that a group of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

ARITY, DEPTH, HEX = 3, 6, 64
BLOCK = ARITY**DEPTH
STEP = "array<struct<left: binary, right: binary>>"


def field_digest(columns: list[str]) -> Column:
    """Digest of a row: of each column ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a node leads to: hashed with its siblings, level by level."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node.cast("binary"), step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path, from the lowest level up and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"]).cast("string")), "")


def numbered(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``n``, the size of the row's group, and ``at``, its place there in the given order, from 0.

    Rows are sorted over all tasks.  Each task's share of a group is counted, so no group has to fit in one.
    """
    placed = nodes.orderBy(*[F.col(c).asc_nulls_first() for c in [group, *order]]).withColumn("_line", F.monotonically_increasing_id())
    placed = cut_lineage(placed).withColumn("_part", F.shiftright("_line", 33))
    shares = placed.groupBy(group, "_part").agg(F.min("_line").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    shares = shares.withColumn("n", F.sum("_rows").over(whole)).withColumn("_before", F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows"))
    shares = shares.select(F.col(group).alias("_group"), F.col("_part").alias("_share"), "_first", "_before", "n")
    joined = placed.join(shares, placed[group].eqNullSafe(shares["_group"]) & (placed["_part"] == shares["_share"]))
    return joined.withColumn("at", F.col("_line") - F.col("_first") + F.col("_before")).drop("_line", "_part", "_group", "_share", "_first", "_before")


def blocks_of(nodes: DataFrame, group: str) -> DataFrame:
    """Blocks of (group, n, at, digest, carried): their nodes, their levels as hex texts, and their top."""
    blocks = nodes.groupBy(group, "n", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", "digest", "carried"))).alias("nodes"))
    level = F.array_join(F.col("nodes.digest"), "").cast("binary")
    width = ARITY * HEX
    parents = lambda below: F.array_join(F.transform(F.sequence(F.lit(1), F.octet_length(below), F.lit(width)), lambda i: F.sha2(F.substring(below, i, F.lit(width)), 256)), "").cast("binary")
    levels = F.aggregate(
        F.sequence(F.lit(0), F.lit(DEPTH - 1)),
        F.array(level),
        lambda done, height: F.when(F.col("n") > F.pow(F.lit(ARITY), height), F.concat(done, F.array(parents(F.element_at(done, -1))))).otherwise(done),
    )
    return blocks.withColumn("levels", levels).withColumn("top", F.element_at("levels", -1).cast("string"))


def tiers_of(nodes: DataFrame, group: str) -> list[DataFrame]:
    """Blocks of every tier, until each group has a single block."""
    tiers = []
    while True:
        blocks = cut_lineage(blocks_of(nodes, group))
        tiers.append(blocks)
        if blocks.filter(F.col("n") > BLOCK).isEmpty():
            return tiers
        nodes = blocks.select(group, F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"), F.col("top").alias("digest"), F.lit(None).cast("boolean").alias("carried"))


def with_paths(blocks: DataFrame, group: str) -> DataFrame:
    """The nodes of blocks that have an ``upper`` path, each with its whole path."""
    shift = F.col("block") * BLOCK

    def path(node: Column) -> Column:
        def step(level: Column, height: Column) -> Column:
            at = F.floor((node["at"] - shift) / F.pow(F.lit(ARITY), height)).cast("int")
            first = at - at % ARITY
            part = lambda start, n: F.substring(level, start * HEX + 1, n * HEX)
            return F.struct(part(first, at - first).alias("left"), part(at + 1, first + ARITY - 1 - at).alias("right"))

        below = F.slice("levels", 1, F.size("levels") - 1)
        return F.concat(F.transform(below, step).cast(STEP), F.col("upper"))

    nodes = F.transform("nodes", lambda node: F.struct(node["at"].alias("at"), node["digest"].alias("digest"), node["carried"].alias("carried"), path(node).alias("path")))
    return blocks.select(group, *[c for c in ("subroot", "root") if c in blocks.columns], F.inline(nodes))


def rooted(tiers: list[DataFrame], group: str, ends: DataFrame) -> DataFrame:
    """Nodes of the lowest tier with their paths; ``ends`` has the path above each group's own root."""
    others = [c for c in ends.columns if c not in (group, "upper")]
    upper = ends.select(F.col(group).alias("_group"), F.lit(0).cast("long").alias("_at"), "upper", *others)
    found = None
    for blocks in reversed(tiers):
        joined = blocks.join(upper, blocks[group].eqNullSafe(upper["_group"]) & (blocks["block"] == upper["_at"]))
        found = with_paths(joined, group)
        upper = found.select(F.col(group).alias("_group"), F.col("at").alias("_at"), F.col("path").alias("upper"), *others)
    return found


def manifest(rows: DataFrame, digest_col: str, id_col: str = "doc_id", group_col: str = "source", carry: list[str] | None = None) -> DataFrame:
    """Prove every row: columns id, group, leaf, path, subroot, root, and those named in ``carry``.

    ``digest_col`` holds each row's digest, for example from ``field_digest``.  Leaves ascend by
    id in their group, and groups by name; nulls come first and equal ids are ordered by digest.
    ``folded(leaf, path)`` gives the root.  An empty table has an empty manifest.
    """
    carried = F.struct(F.col(id_col).alias("id"), *[F.col(c) for c in carry or []])
    leaves = cut_lineage(rows.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), carried.alias("carried")))
    tiers = tiers_of(numbered(leaves, "group", ["id", "digest"]).drop("id"), "group")
    tops = tiers[-1].select(F.lit(0).alias("all"), F.col("group").alias("name"), F.col("top").alias("digest"), F.struct("group").alias("carried"))
    above = tiers_of(numbered(tops, "all", ["name"]).drop("name"), "all")
    root = above[-1].select("all", F.array().cast(STEP).alias("upper"), F.col("top").alias("root"))
    ends = rooted(above, "all", root).select("carried.group", F.col("path").alias("upper"), F.col("digest").alias("subroot"), "root")
    proved = rooted(tiers, "group", ends)
    return proved.select("carried.id", "group", F.col("digest").alias("leaf"), "path", "subroot", "root", *[F.col(f"carried.{c}") for c in carry or []])
