"""Deal texts to shards of equal bytes with a k-d tree over their metadata.

The points are the distinct texts, weighed by the bytes of all their copies.  Each cell is
cut across its widest metadata dimension where the weight divides by the leaves on either
side.  The cut is found with histograms: every round reads the weights of 4096 bins for
each cell and goes into the bin that holds the cut, so the driver only sees bin weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import running_start
from tidemark.session import cut_lineage

ROUND_BITS, KEY_BITS, TIE_BITS = 12, 60, 40
EXACT = 1e-5
MOST_COPIED = 1000  # a text with more than this part of all rows is joined by broadcast
DIMENSIONS = ("by_length", "by_lang", "by_source")


def _cuts(points: DataFrame, cells: dict[int, dict]) -> None:
    """Add to every cell the key at which its right side begins."""
    spark = points.sparkSession
    low, before = {c: 0 for c in cells}, {c: 0 for c in cells}
    still = set(cells)
    for shift in range(KEY_BITS - ROUND_BITS, -1, -ROUND_BITS):
        at = spark.createDataFrame([(c, low[c] >> (shift + ROUND_BITS)) for c in still], "cell long, high long")
        here = points.join(at, "cell").filter(F.shiftright("key", shift + ROUND_BITS) == F.col("high"))
        bins = here.groupBy("cell", F.shiftright("key", shift).alias("bin")).agg(F.sum("weight").alias("weight")).collect()
        for c in list(still):
            goal, own = cells[c]["goal"], sorted((r["bin"], r["weight"]) for r in bins if r["cell"] == c)
            for n, weight in own:
                if before[c] + weight >= goal:
                    break
                before[c] += weight
            else:
                n, weight = (own[-1][0] + 1, 0) if own else (0, 0)
            nearer = goal - before[c] > before[c] + weight - goal
            cells[c]["cut"] = (n + nearer) << shift
            low[c] = n << shift
            if weight <= EXACT * cells[c]["weight"]:
                still.discard(c)
        if not still:
            return


def shards(
    docs: DataFrame, n: int | None = None, target_bytes: int | None = None,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """Columns id, size, text_crc32, shard and slot (gapless from 0 in its shard) for every row.

    Give the number of shards, or the bytes that a leaf may hold.  Size is the text's UTF-8
    bytes and one more.  Copies of a text stay in one shard, unless they outweigh a whole
    shard; then their rows are dealt out as if they were several texts.  Copies that fill over
    half a shard get one of their own, and the tree fills up what they leave of it.  (If more
    texts than shards are so heavy, the lightest of them are dealt out too.)  A null text is
    empty; nulls in the metadata are one value.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash"),
        (F.crc32(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).cast("binary")) / 2**32).alias("lang"), (F.crc32(F.coalesce(F.col(source_col).cast("string"), F.lit("")).cast("binary")) / 2**32).alias("source"),
    )
    rows = cut_lineage(rows)
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    total = total or 0
    n = n or max(1, -(-total // target_bytes))
    leaf = max(1.0, total / n)
    copies = rows.groupBy("hash", "text_crc32").agg(F.sum("size").alias("all"), F.count("*").alias("n"))
    # texts that hold so much are at most 2 n + MOST_COPIED, so they and their parts are broadcast
    heavy = F.col("all") > leaf / 2
    alone = copies.filter(heavy & (F.col("all") <= leaf)).orderBy(F.desc("all"), "hash", "text_crc32").limit(n).collect()
    # the fullest shards come last, as the tree hands out the heaviest texts first
    room = [leaf] * (n - len(alone)) + [leaf - r["all"] for r in reversed(alone)]
    homes = docs.sparkSession.createDataFrame([(r["hash"], r["text_crc32"], n - 1 - i) for i, r in enumerate(alone)], "hash long, text_crc32 long, shard int")
    frequent = copies.filter(heavy | (F.col("n") > count / MOST_COPIED)).select("hash", "text_crc32", F.when(heavy, F.ceil(F.col("all") / leaf * 64)).otherwise(1).alias("parts"))
    rows = rows.join(F.broadcast(homes), ["hash", "text_crc32"], "left")
    at_home, rows = rows.filter("shard is not null").select("id", "size", "text_crc32", "shard"), rows.filter("shard is null").drop("shard")
    rows = rows.join(F.broadcast(frequent), ["hash", "text_crc32"], "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)))
    rows = rows.withColumn("frequent", F.col("parts").isNotNull())
    key = ["hash", "text_crc32", "part"]
    points = rows.groupBy(*key).agg(F.sum("size").alias("weight"), F.max("frequent").alias("frequent"), F.min(F.log2("size") / 32).alias("by_length"), F.min("lang").alias("by_lang"), F.min("source").alias("by_source"))
    points = cut_lineage(points.withColumn("tie", F.shiftrightunsigned(F.xxhash64(*key), 64 - TIE_BITS)).withColumn("cell", F.lit(0).cast("long")))

    # tables of cells have a row for each shard at most, so they are small enough to broadcast
    leaves, spark = {0: (0, n)}, docs.sparkSession
    while any(k > 1 for _, k in leaves.values()):
        spread = [F.max(d) - F.min(d) for d in DIMENSIONS]
        seen = {r["cell"]: r for r in points.groupBy("cell").agg(F.sum("weight").alias("weight"), F.array(*spread).alias("spread")).collect()}
        cells = {c: {"weight": seen[c]["weight"], "goal": seen[c]["weight"] * sum(room[first : first + k // 2]) / max(1e-9, sum(room[first : first + k])), "widest": max(range(len(DIMENSIONS)), key=seen[c]["spread"].__getitem__)} for c, (first, k) in leaves.items() if k > 1 and c in seen}
        if not cells:
            break
        widest = spark.createDataFrame([(c, x["widest"]) for c, x in cells.items()], "cell long, widest int")
        value = F.element_at(F.array(*DIMENSIONS), F.col("widest") + 1)
        # heavy points come first and by falling weight, so that the cut falls at a light one
        light = (F.col("weight") <= leaf / 500).cast("long")
        value = F.when(light == 1, value).otherwise(1 - F.log2("weight") / 64)
        place = F.least(F.floor(value * 2 ** (KEY_BITS - TIE_BITS - 1)), F.lit(2 ** (KEY_BITS - TIE_BITS - 1) - 1))
        ranked = points.join(F.broadcast(widest), "cell", "left").withColumn("key", F.shiftleft(light, KEY_BITS - 1) + F.shiftleft(place, TIE_BITS) + F.col("tie"))
        ranked = cut_lineage(ranked)
        _cuts(ranked, cells)
        cuts = spark.createDataFrame([(c, x["cut"]) for c, x in cells.items()], "cell long, cut long")
        side = F.coalesce((F.col("key") >= F.col("cut")).cast("long"), F.lit(0))
        points = ranked.join(F.broadcast(cuts), "cell", "left").withColumn("cell", F.col("cell") * 2 + side).drop("key", "cut", "widest")
        leaves = {2 * c + s: x for c, (first, k) in leaves.items() for s, x in enumerate([(first, max(1, k // 2)), (first + k // 2, k - k // 2)][: 1 + (k > 1)])}
    numbers = spark.createDataFrame([(c, first) for c, (first, _) in leaves.items()], "cell long, shard int")
    places = points.join(F.broadcast(numbers), "cell").select(*key, "shard", "frequent")
    few = rows.filter("not frequent").join(places.filter("not frequent").drop("frequent"), key)
    many = rows.filter("frequent").join(F.broadcast(places.filter("frequent").drop("frequent")), key)
    dealt = cut_lineage(few.unionByName(many).select("id", "size", "text_crc32", "shard").unionByName(at_home))
    return running_start(dealt, ["shard"], "id", F.lit(1), "slot")
