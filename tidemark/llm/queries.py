"""The corpus operators applied to whole stored tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmark_overlap, collocations, merkle_manifest, mixing, packing, passage_dedup, pivot_index, seating_lm, sharding, simhash_dedup, toxicity, vector_dedup


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(id_col: str) -> Column:
    """One of five folds of the rows, by their id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels without the fold that is held out for toxicity."""
    return table(spark, tables_dir, "labels").filter(fold("doc_id") != 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    vectors = table(spark, tables_dir, "embeddings")
    return pivot_index.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector; one vector of each component is kept."""
    found = vector_dedup.near_duplicates(table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.expr("id = component_id").alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash_dedup.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes for all documents."""
    found = sharding.shards(table(spark, tables_dir, "documents"), n=8)
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of all sources takes from every document."""
    return mixing.taken_words(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packing.packed_texts(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth of the documents is held out of fitting."""
    docs = table(spark, tables_dir, "documents")
    found = toxicity.score(docs, toxicity.fit(docs, training_labels(spark, tables_dir))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one fifth of the documents is held out of training."""
    held_out = fold("doc_id") == 1
    found = seating_lm.score_texts(table(spark, tables_dir, "documents"), ~held_out).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier document has."""
    found = passage_dedup.without_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle root of all documents and every document's proof, checked on copies whose even half lost its line feeds."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, tables_dir, "documents").select(*fields).withColumn("leaf", merkle_manifest.field_digest(fields))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    docs = docs.withColumn("text", F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    docs = docs.withColumn("claimed", merkle_manifest.field_digest(fields))
    proved = merkle_manifest.manifest(docs, "leaf", carry=["claimed"])
    found = proved.withColumn("folded_root", merkle_manifest.folded(F.col("claimed"), F.col("path")))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(merkle_manifest.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root", F.expr("folded_root = root").alias("verified"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and those items."""
    found = benchmark_overlap.benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    found = found.withColumn("n_hit", n_hit)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of each language whose words occur together far more often than chance, best first."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
