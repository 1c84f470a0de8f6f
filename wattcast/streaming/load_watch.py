"""Watch arriving readings for load above the P90 forecast.

The stream keeps one table: the reading in force of every slot that has a P90 forecast, partitioned by date.
Episodes are runs of high slots in that table. They are found when it is read, so a late or
restated reading extends, splits, merges or withdraws them without any bookkeeping, and a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.functions.time import slot_of_day
from wattcast.operators.series import slot_number
from wattcast.plans.ingest import run_folder
from wattcast.session import store
from wattcast.sources import forecasts, readings, weather
from wattcast.sources.forecasts import LATEST_FORECASTS_SQL
from wattcast.sources.readings import CLEAN_READINGS_SQL
from wattcast.sources.tables import Tables, stream_path, table_path
from wattcast.sources.weather import CLEAN_WEATHER_SQL
from wattcast.streaming.readings_merge import latest_receipts, read_raw_stream
from wattcast.streaming.upsert import finish_swap, table_exists, upsert_partitions

EPISODE_SCHEMA = "series_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_slots bigint, excess_kwh double, mean_temp double, normal_temp double"


def high_load_episodes(clean: DataFrame, upper: DataFrame, meters: DataFrame, observed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Longest runs of slots whose load exceeds `upper` (series_id, ts, upper_kw), with their temperature and the usual one.

    The usual temperature of a slot is its station's mean for that month of any year and time of day.
    `observed` is clean weather. Slots without weather don't count towards the temperatures.
    """
    k, t, v = spec.key, spec.time, spec.value
    high = clean.select(k, t, v).join(upper, [k, t]).where(F.col(v) > F.col("upper_kw"))
    season = [F.month(t).alias("month"), slot_of_day(F.col(t), spec).alias("slot")]
    normal = observed.groupBy("station_id", *season).agg(F.avg("act_temp").alias("normal_temp"))
    slots = (high.select("*", *season).join(meters.select(k, "station_id"), k, "left")
             .join(observed.select("station_id", t, "act_temp"), ["station_id", t], "left").join(normal, ["station_id", "month", "slot"], "left"))
    run = slot_number(F.col(t), spec) - F.row_number().over(Window.partitionBy(k).orderBy(t))
    return slots.withColumn("run", run).groupBy(k, "run").agg(
        F.min(t).alias("start_ts"), F.max(t).alias("end_ts"), F.count("*").alias("n_slots"),
        F.sum((F.col(v) - F.col("upper_kw")) * spec.slot_hours).alias("excess_kwh"),
        F.avg("act_temp").alias("mean_temp"), F.avg("normal_temp").alias("normal_temp")).drop("run")


def run_watch_stream(spark: SparkSession, source: str, upper: DataFrame, table: str, checkpoint: str, spec: SeriesSpec = DEFAULT_SPEC,
                     max_files_per_trigger: int | None = None) -> None:
    """Merge arriving readings of slots in `upper` into `table` until the source is drained; a restart resumes from `checkpoint`."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Most slots have no forecast, so readings are looked up before the latest receipt of each slot is chosen.
        watched = (readings.valid_readings(batch, spec).join(upper, [spec.key, spec.time], "left_semi")
                   .withColumn("zone_code", readings.clean_zone(F.col("zone_code"))).select(*readings.CLEAN_COLUMNS))
        upsert_partitions(spark, table, watched.withColumn("date", F.to_date(spec.time)), "date", latest_receipts)

    query = (read_raw_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def extreme_load_watch(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                       spec: SeriesSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the watch over the readings stream and list the episodes above the P90 forecast for review."""
    tables, out = Tables(spark, root), out_dir or run_folder(spark, "load-watch")
    latest = forecasts.latest_forecasts(tables.issued_forecasts).where("model = 'p90'")
    upper = store(latest.select("series_id", "ts", F.col("forecast_kw").alias("upper_kw")), "upper-forecasts")
    watched = os.path.join(out, "watched")
    run_watch_stream(spark, source or stream_path(spark, table_path(root, "load_readings")), upper, watched, os.path.join(out, "checkpoint"), spec, max_files_per_trigger)
    if not table_exists(spark, watched):
        return spark.createDataFrame([], EPISODE_SCHEMA)
    finish_swap(spark, watched, "date")
    return high_load_episodes(spark.read.parquet(watched), upper, tables.meters, weather.clean_weather(tables.weather_obs, spec), spec)


# Reference SQL (DuckDB): the episodes after every reading has arrived.
EXTREME_LOAD_WATCH_SQL = f"""WITH w AS ({CLEAN_WEATHER_SQL}),
n AS (SELECT station_id, month(ts) AS month, CAST(ts AS TIME) AS time, avg(act_temp) AS normal_temp FROM w GROUP BY ALL),
h AS (SELECT c.series_id, c.ts, (c.load_kw - l.forecast_kw) * 0.25 AS excess
      FROM ({CLEAN_READINGS_SQL}) c JOIN ({LATEST_FORECASTS_SQL}) l ON l.series_id = c.series_id AND l.ts = c.ts
      WHERE l.model = 'p90' AND c.load_kw > l.forecast_kw),
r AS (SELECT *, ts - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY series_id ORDER BY ts) AS run FROM h)
SELECT r.series_id, min(r.ts) AS start_ts, max(r.ts) AS end_ts, count(*) AS n_slots, sum(r.excess) AS excess_kwh,
       avg(w.act_temp) AS mean_temp, avg(n.normal_temp) AS normal_temp
FROM r LEFT JOIN meters m ON m.series_id = r.series_id LEFT JOIN w ON w.station_id = m.station_id AND w.ts = r.ts
LEFT JOIN n ON n.station_id = m.station_id AND n.month = month(r.ts) AND n.time = CAST(r.ts AS TIME)
GROUP BY r.series_id, r.run
"""
