"""Live settlement: forecast penalties per series, model and day, kept current as readings arrive.

Each micro-batch of raw readings is first merged into the clean table, where
a restatement replaces the earlier value. Then every day the batch touched
is settled again from the clean table and the forecasts in force. The
settlement table is partitioned by day, and a touched day is replaced whole.
A reading of any age therefore revises its day, a restated value never adds
to the old one, and replaying a micro-batch after a restart leaves the table
as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.functions.money import FLAT_OVER, FLAT_UNDER, over_kwh, under_kwh
from wattcast.sources import forecasts, readings
from wattcast.sources.readings import CLEAN_READINGS_SQL
from wattcast.sources.forecasts import LATEST_FORECASTS_SQL
from wattcast.sources.tables import Tables, stream_path, table_path
from wattcast.streaming.readings_merge import merge_raw_batch, read_raw_stream
from wattcast.streaming.upsert import replace_partitions, write_partitioned

SETTLEMENT_COLUMNS = ("series_id", "model", "date", "n_rows", "under_kwh", "over_kwh", "penalty")


def settle(clean: DataFrame, latest: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Penalty per (series_id, model, date) over clean readings paired with the forecasts in force."""
    k, t = spec.key, spec.time
    y, f = F.col("y"), F.col("f")
    pairs = (latest.select(k, "model", t, F.col("forecast_kw").alias("f"))
             .join(clean.select(k, t, F.col(spec.value).alias("y")), [k, t], "inner"))
    day = pairs.groupBy(k, "model", F.to_date(t).alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(under_kwh(y, f, spec)).alias("under_kwh"),
        F.sum(over_kwh(y, f, spec)).alias("over_kwh"))
    return day.withColumn("penalty", F.lit(FLAT_UNDER) * F.col("under_kwh") + F.lit(FLAT_OVER) * F.col("over_kwh"))


def stage_forecasts(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the forecasts in force, partitioned by target day, so each settlement reads only its days."""
    latest = forecasts.latest_forecasts(Tables(spark, root).issued_forecasts).withColumn("date", F.to_date("ts"))
    write_partitioned(latest, path, "date")
    return spark.read.parquet(path)


def settle_touched_days(spark: SparkSession, batch: DataFrame, clean_table: str, latest: DataFrame,
                        settlement_table: str, spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Settle again every day that has a valid reading in the batch, from the stored tables."""
    days = readings.valid_readings(batch, spec).select(F.to_date("ts").alias("date")).distinct()
    clean = spark.read.parquet(clean_table).join(F.broadcast(days), "date", "left_semi")
    fcst = latest.join(F.broadcast(days), "date", "left_semi")
    settled = settle(clean, fcst, spec)
    # Every row of a touched day is recomputed above, so its partition is replaced whole.
    replace_partitions(spark, settlement_table, settled, "date")


def run_settlement_stream(spark: SparkSession, source: str, root: str, out: str, spec: SeriesSpec = DEFAULT_SPEC,
                          max_files_per_trigger: int | None = None):
    """Settle continuously over arriving readings until the source is drained; tables live under `out`."""
    clean_table, quarantine = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    settlement_table = os.path.join(out, "settlement")
    latest = stage_forecasts(spark, root, os.path.join(out, "forecasts"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_raw_batch(spark, batch, clean_table, quarantine, spec)
            settle_touched_days(spark, batch, clean_table, latest, settlement_table, spec)
        finally:
            batch.unpersist()

    query = (read_raw_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def streaming_settlement(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                         spec: SeriesSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run live settlement over the readings stream and return the settlement table."""
    from wattcast.plans.ingest import run_folder
    out = out_dir or run_folder(spark, "settlement-stream")
    src = source or stream_path(spark, table_path(root, "load_readings"))
    run_settlement_stream(spark, src, root, out, spec, max_files_per_trigger)
    return spark.read.parquet(os.path.join(out, "settlement")).select(*SETTLEMENT_COLUMNS)


# Reference SQL (DuckDB): the settlement after every reading has arrived.
STREAMING_SETTLEMENT_SQL = f"""WITH clean AS ({CLEAN_READINGS_SQL}), latest AS ({LATEST_FORECASTS_SQL})
SELECT l.series_id, l.model, CAST(l.ts AS DATE) AS date, count(*) AS n_rows,
       sum(greatest(c.load_kw - l.forecast_kw, 0) * 0.25) AS under_kwh,
       sum(greatest(l.forecast_kw - c.load_kw, 0) * 0.25) AS over_kwh,
       4 * sum(greatest(c.load_kw - l.forecast_kw, 0) * 0.25) + 2 * sum(greatest(l.forecast_kw - c.load_kw, 0) * 0.25)
         AS penalty
FROM latest l JOIN clean c ON c.series_id = l.series_id AND c.ts = l.ts
GROUP BY 1, 2, 3
"""
