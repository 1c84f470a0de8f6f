"""Every version of a day's forecast penalty, as late and restated readings arrive.

A revision belongs to a date of receipt and prices each slot by the reading in force at the end of that date.
A reading changes the penalty of its slot by the difference to the reading it replaces, so
the differences are summed per date of receipt and added up in order; no revision looks at all readings again.

The table is partitioned by date of receipt. An update adds the revisions of newly received readings and
leaves earlier partitions alone; only the last stored date, which may have been cut off, is computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.functions.money import flat_penalty
from wattcast.plans.ingest import run_folder
from wattcast.sources import forecasts, readings
from wattcast.sources.forecasts import LATEST_FORECASTS_SQL
from wattcast.sources.readings import VALIDATED_READINGS_SQL
from wattcast.sources.tables import Tables
from wattcast.streaming.upsert import finish_swap, replace_partitions, table_exists

REVISION_SCHEMA = "series_id bigint, model string, date date, received_on date, n_slots bigint, penalty double, previous_penalty double"


def penalty_revisions(valid: DataFrame, latest: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """All revisions of the days of `valid`, which holds every valid reading of these days, superseded ones included."""
    k, t, v = spec.key, spec.time, spec.value
    receipts = Window.partitionBy(k, t).orderBy("received_at", "reading_id")
    steps = valid.select(k, t, v, F.to_date("received_at").alias("received_on"), F.lag(v).over(receipts).alias("replaced"))
    f = F.col("forecast_kw")
    change = flat_penalty(F.col(v), f, spec) - F.coalesce(flat_penalty(F.col("replaced"), f, spec), F.lit(0.0))
    first = F.col("replaced").isNull()
    day = [k, "model", "date"]
    changes = (steps.join(latest.select(k, "model", t, "forecast_kw"), [k, t]).withColumn("date", F.to_date(t))
               .groupBy(*day, "received_on").agg(F.count_if(first).alias("new_slots"), F.sum(change).alias("change")))
    in_order = Window.partitionBy(*day).orderBy("received_on")
    return (changes.withColumn("n_slots", F.sum("new_slots").over(in_order)).withColumn("penalty", F.sum("change").over(in_order))
            .withColumn("previous_penalty", F.lag("penalty", 1, 0.0).over(in_order))
            .select(*day, "received_on", "n_slots", "penalty", "previous_penalty"))


def update_revisions(spark: SparkSession, raw: DataFrame, latest: DataFrame, table: str, spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Add the revisions of readings received since the last update; `raw` holds all readings received so far."""
    valid = readings.valid_readings(raw, spec)
    last = None
    if table_exists(spark, table):
        finish_swap(spark, table, "received_on")
        last = stored_revisions(spark, table).agg(F.max("received_on")).first()[0]
    if last is None:
        replace_partitions(spark, table, penalty_revisions(valid, latest, spec), "received_on")
        return
    date, recent = F.to_date(spec.time), F.to_date("received_at") >= F.lit(last)
    # One row per calendar date.
    touched = valid.where(recent).select(date.alias("date")).distinct()
    of_touched = valid.withColumn("date", date).join(F.broadcast(touched), "date", "left_semi").drop("date")
    revisions = penalty_revisions(of_touched, latest, spec)
    replace_partitions(spark, table, revisions.where(F.col("received_on") >= F.lit(last)), "received_on")


def stored_revisions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(REVISION_SCHEMA).parquet(table).select("series_id", "model", "date", "received_on", "n_slots", "penalty", "previous_penalty")


def settlement_revisions(spark: SparkSession, root: str, out_dir: str | None = None, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Bring the stored revisions of `out_dir` up to date with the readings of `root`, and return them all."""
    tables, out = Tables(spark, root), out_dir or run_folder(spark, "settlement-revisions")
    update_revisions(spark, tables.load_readings, forecasts.latest_forecasts(tables.issued_forecasts), out, spec)
    if not table_exists(spark, out):
        return spark.createDataFrame([], REVISION_SCHEMA)
    return stored_revisions(spark, out)


# Reference SQL (DuckDB): each revision settled anew from the readings that it knows.
SETTLEMENT_REVISIONS_SQL = f"""WITH r AS (
  SELECT v.series_id, l.model, CAST(v.ts AS DATE) AS date, v.ts, CAST(v.received_at AS DATE) AS received_on, v.received_at, v.reading_id,
         4 * greatest(v.load_kw - l.forecast_kw, 0) * 0.25 + 2 * greatest(l.forecast_kw - v.load_kw, 0) * 0.25 AS cost
  FROM ({VALIDATED_READINGS_SQL}) v JOIN ({LATEST_FORECASTS_SQL}) l ON l.series_id = v.series_id AND l.ts = v.ts WHERE v.reason IS NULL),
k AS (SELECT d.*, r.cost FROM (SELECT DISTINCT series_id, model, date, received_on FROM r) d
      JOIN r ON r.series_id = d.series_id AND r.model = d.model AND r.date = d.date AND r.received_on <= d.received_on
      QUALIFY row_number() OVER (PARTITION BY d.series_id, d.model, d.received_on, r.ts ORDER BY r.received_at DESC, r.reading_id DESC) = 1),
p AS (SELECT series_id, model, date, received_on, count(*) AS n_slots, sum(cost) AS penalty FROM k GROUP BY ALL)
SELECT *, coalesce(lag(penalty) OVER (PARTITION BY series_id, model, date ORDER BY received_on), 0) AS previous_penalty FROM p
"""
