"""Keep the stored clean readings current as raw readings arrive, in batches or as a stream.

The clean table holds one row per (series_id, ts): the valid reading received
last, ties to the larger reading_id, partitioned by the date of ts. Invalid
rows go to a quarantine table partitioned by arrival date, one row per
reading_id. Both merges go through `upsert_partitions`. A late reading
rewrites only its own day, and replaying a batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.sources import readings
from wattcast.sources.tables import LOAD_READINGS, Tables, stream_path, table_path
from wattcast.streaming.upsert import upsert_partitions

# Parquet bytes that a micro-batch takes at most. Each one rewrites the dates that it touches, so a backlog of
# many small files must not become as many rewrites of the whole table.
MICRO_BATCH_BYTES = 4 * 1024**3

QUARANTINE_COLUMNS = ("reading_id", "series_id", "stamp", "reason", "received_at")


def latest_receipts(rows: DataFrame) -> DataFrame:
    """One row per (series_id, ts): the greatest (received_at, reading_id)."""
    winner = F.max(F.struct("received_at", "reading_id", "load_kw", "quality", "zone_code"))
    return (rows.groupBy("series_id", "ts").agg(winner.alias("w"))
            .select("series_id", "ts", F.col("w.load_kw").alias("load_kw"), F.col("w.quality").alias("quality"),
                    F.col("w.zone_code").alias("zone_code"), F.col("w.received_at").alias("received_at"),
                    F.col("w.reading_id").alias("reading_id"), F.to_date("ts").alias("date")))


def _first_reject(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["reading_id"])


def merge_raw_batch(spark: SparkSession, batch: DataFrame, clean_table: str, quarantine_table: str,
                    spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Validate one batch of raw readings and upsert its valid rows and its rejects."""
    batch = batch.persist()
    try:
        candidates = readings.clean_readings(batch, spec).withColumn("date", F.to_date("ts"))
        upsert_partitions(spark, clean_table, candidates, "date", latest_receipts)
        rejects = (readings.with_validation(batch, spec).filter(F.col("reason").isNotNull())
                   .select(*QUARANTINE_COLUMNS).withColumn("arrival_date", F.to_date("received_at")))
        upsert_partitions(spark, quarantine_table, rejects, "arrival_date", _first_reject)
    finally:
        batch.unpersist()


def stored_clean(spark: SparkSession, clean_table: str) -> DataFrame:
    return spark.read.parquet(clean_table).select(*readings.CLEAN_COLUMNS)


def arrival_cuts(raw: DataFrame, n_batches: int) -> list:
    """received_at boundaries that split the raw table into about `n_batches` arrival batches."""
    probs = [i / n_batches for i in range(1, n_batches)]
    secs = raw.select(F.unix_micros(F.col("received_at").cast("timestamp")).alias("us")).approxQuantile(
        "us", probs, 0.001)
    return sorted(set(int(s) for s in secs))


def arrival_batches(raw: DataFrame, n_batches: int) -> list[DataFrame]:
    """The raw table cut by received_at into consecutive arrival batches."""
    us = F.unix_micros(F.col("received_at").cast("timestamp"))
    cuts = arrival_cuts(raw, n_batches)
    bounds = [None] + cuts + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (us >= F.lit(lo))
        if hi is not None:
            cond = cond & (us < F.lit(hi))
        out.append(raw.filter(cond))
    return out


def clean_readings_merge(spark: SparkSession, root: str, out_dir: str | None = None, n_batches: int = 4,
                         spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Apply the raw readings as consecutive arrival batches to a stored clean table; return the final table."""
    from wattcast.plans.ingest import run_folder
    out = out_dir or run_folder(spark, "clean-merge")
    clean_table, quarantine_table = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    for batch in arrival_batches(Tables(spark, root).load_readings, n_batches):
        merge_raw_batch(spark, batch, clean_table, quarantine_table, spec)
    return stored_clean(spark, clean_table)


def read_raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings as a stream of arriving files, oldest file first, in micro-batches of that many files or else of MICRO_BATCH_BYTES."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    return spark.readStream.schema(LOAD_READINGS).option(*limit).parquet(source)


def run_clean_stream(spark: SparkSession, source: str, clean_table: str, quarantine_table: str, checkpoint: str,
                     spec: SeriesSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None):
    """Upsert every micro-batch of arriving readings into the clean table until the source is drained.

    Progress is kept in `checkpoint`; a restarted run resumes from the last
    committed micro-batch, and a micro-batch replayed after a failure merges to
    the same table.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_raw_batch(spark, batch, clean_table, quarantine_table, spec)

    query = (read_raw_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def streaming_clean_ingest(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                           spec: SeriesSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the readings ingest as a stream over the arriving files and return the clean table it keeps."""
    from wattcast.plans.ingest import run_folder
    out = out_dir or run_folder(spark, "clean-stream")
    src = source or stream_path(spark, table_path(root, "load_readings"))
    run_clean_stream(spark, src, os.path.join(out, "clean"), os.path.join(out, "quarantine"),
                     os.path.join(out, "checkpoint"), spec, max_files_per_trigger)
    return stored_clean(spark, os.path.join(out, "clean"))
