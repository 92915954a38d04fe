"""Structured Streaming over landed replies and stored batches.

* ``run_ingest_stream`` decodes each new reply, appends it to the micro-batch's bronze folder,
  quarantines replies that decode to nothing and logs manifest rows, micro-batch by
  micro-batch.  Every write is keyed by what it contains (one folder per stream and
  micro-batch) and overwrites only itself, so replaying a micro-batch after a restart
  rewrites identical files.  The stream keeps its progress in a checkpoint folder and
  resumes from it.  No event-time watermark is used: revisions of old dates are data.
* ``run_stream_high_water_mark`` maintains the latest valid date and the number of
  distinct valid rows per stored series while bronze batches stream in.
* ``run_stream_manifest`` maintains arrival statistics of landed replies.

Streams read a folder of Parquet files; ``stream_source`` also accepts a single file
by watching its folder with a file-name filter.
"""

from __future__ import annotations

import os
import zlib
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import ingest, store
from tidemark.session import cut_lineage
from tidemark.sources import catalog, payloads, sinks, tables


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _scalar_bases(observations: DataFrame) -> tuple[int, int]:
    row = observations.agg(F.max("batch_id").alias("b"), F.max("obs_id").alias("o")).first()
    return int(row["b"] or 0) + 1, int(row["o"] or 0) + 1


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ingest_stream(spark: SparkSession, tables_dir: str, store_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> str:
    """Consume every landed reply not yet processed, then stop; returns the bronze folder."""
    root = store_dir.rstrip("/")
    stored = tables.observations(spark, tables_dir)
    batch_base, obs_base = _scalar_bases(stored)
    accepted = catalog.accepted_entries(catalog.validate_catalog(tables.catalog_entries(spark, tables_dir)))
    bronze_path, manifest_path, quarantine_path = f"{root}/bronze", f"{root}/manifest", f"{root}/quarantine"
    stream = f"stream-{zlib.crc32(checkpoint_dir.rstrip('/').encode()):08x}"
    state = SeriesGroups(spark, f"{root}/state/{uuid4().hex}", _with_streamed(spark, stored, bronze_path))

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        landed = cut_lineage(batch)
        decoded = cut_lineage(payloads.decode_all(landed))
        bronze = cut_lineage(ingest.bronze_batches(decoded, batch_base, obs_base, snapshot=False))
        sinks.write_load(bronze, bronze_path, f"{stream}-{epoch_id}")
        payloads.payload_rejects(landed).write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch_id}")
        merged = state.upsert(bronze, f"epoch-{epoch_id}")
        log = ingest.manifest(accepted, decoded, merged, F.lit(None).cast("timestamp"), bronze_path)
        log = log.filter("rows_new > 0").withColumn("ts_utc", F.current_timestamp())
        log.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").parquet(f"{manifest_path}/epoch={epoch_id}")

    source = stream_source(spark, tables.table_path(tables_dir, "landed_payloads"), tables.LANDED_PAYLOADS, max_files_per_trigger)
    query = (
        source.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return bronze_path


def _with_streamed(spark: SparkSession, stored: DataFrame, bronze_path: str) -> DataFrame:
    """The given history and the batches streamed so far."""
    try:
        appended = spark.read.schema(tables.OBSERVATIONS).parquet(bronze_path).select(*tables.OBSERVATIONS.fieldNames())
    except AnalysisException:  # nothing streamed yet
        return stored
    return store.union_by_name(stored, appended)


class SeriesGroups:
    """Current rows of all series, stored in groups of series so that an update reads only those it touches.

    The history is reduced once, when a stream starts.  An update writes new versions of the
    groups it touches into a folder of its own and leaves the older ones, so a micro-batch that is
    replayed after a restart starts from whole tables again.
    """

    COLUMNS = ["panel", "source", "series_id", "date", "value", "batch_id", "position"]

    def __init__(self, spark: SparkSession, root: str, history: DataFrame, n_groups: int = 64):
        self.spark, self.root, self.n_groups = spark, root, n_groups
        self.versions: dict[int, str] = {}
        self._write(store.current_observations(history).withColumn("position", F.lit(-1).cast("long")), "start")

    def _group(self) -> F.Column:
        return F.pmod(F.xxhash64(*store.SERIES), F.lit(self.n_groups)).cast("int")

    def _write(self, rows: DataFrame, version: str) -> None:
        grouped = rows.select(*self.COLUMNS, self._group().alias("group")).repartition("group")
        grouped.write.mode("overwrite").partitionBy("group").parquet(f"{self.root}/{version}")
        written = self.spark.read.parquet(f"{self.root}/{version}") if not grouped.isEmpty() else None
        for r in written.select("group").distinct().collect() if written else []:
            self.versions[r.group] = f"{self.root}/{version}/group={r.group}"

    def upsert(self, rows: DataFrame, version: str) -> DataFrame:
        """Merge stored rows into their groups; returns the current rows of the touched groups."""
        touched = [r[0] for r in rows.select(self._group()).distinct().collect()]
        old = [self.versions[g] for g in touched if g in self.versions]
        merged = rows.select(*self.COLUMNS)
        if old:
            merged = self.spark.read.parquet(*old).select(*self.COLUMNS).unionByName(merged)
        self._write(store.keep_last(merged, store.SERIES_DATE, ["source", "value", "batch_id", "position"]), version)
        if not touched:
            return merged
        return self.spark.read.parquet(*[self.versions[g] for g in touched])


def stream_store_state(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Current rows of the given history plus the streamed bronze batches."""
    history = _with_streamed(spark, tables.observations(spark, tables_dir), f"{store_dir.rstrip('/')}/bronze")
    return store.current_observations(history).select(*ingest.STORE_COLUMNS)


def run_stream_high_water_mark(spark: SparkSession, observations_path: str, out_path: str, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None) -> str:
    """Running latest valid date and distinct valid row count per series; the table at
    ``out_path`` is rewritten whole at every micro-batch from the checkpointed state.

    The state remembers row ids as bits, 64 neighbouring ids in one entry, so a row that was
    written twice counts once and a series delivered in runs of ids needs few entries.
    """
    rows = stream_source(spark, observations_path, tables.OBSERVATIONS, max_files_per_trigger)
    bit = F.expr("shiftleft(1L, cast(obs_id & 63 as int))")
    seen = store.clean_observations(rows).groupBy("panel", "series_id", F.shiftright("obs_id", 6).alias("ids")).agg(
        F.max("date").alias("last_date"), F.bit_or(bit).alias("bits")
    )

    def write(df: DataFrame, epoch_id: int) -> None:
        marks = df.groupBy("panel", "series_id").agg(F.max("last_date").alias("last_date"), F.sum(F.bit_count("bits")).alias("n_valid"))
        marks.write.mode("overwrite").parquet(out_path)

    query = (
        seen.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return out_path


def run_stream_manifest(spark: SparkSession, payloads_path: str, out_path: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> str:
    """Arrival statistics per (panel, provider, dataset), maintained as replies land.

    A reply lands once and the checkpoint covers replays, so the state is one row per group.
    """
    landed = stream_source(spark, payloads_path, tables.LANDED_PAYLOADS, max_files_per_trigger)
    parsed = payloads.with_parsed_body(landed)
    n_rows = payloads.decoded_count(F.col("doc"), F.col("provider"), F.col("status"))
    stats = parsed.select(
        "panel", F.col("provider").alias("source"), "dataset", "landed_at",
        (F.col("status") == 200).cast("long").alias("ok"), n_rows.cast("long").alias("n_rows"),
    ).groupBy("panel", "source", "dataset").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.sum("ok").alias("n_ok"),
        F.sum("n_rows").alias("n_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )
    query = (
        stats.writeStream.outputMode("complete")
        .foreachBatch(lambda df, epoch: df.write.mode("overwrite").parquet(out_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return out_path
