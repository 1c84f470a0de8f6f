"""Ingest jobs: raw exports to clean, deduplicated tables and their audits.

Each job takes the folder holding the raw tables and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.session import scratch_dir
from wattcast.sources import calendar, forecasts, readings, weather
from wattcast.sources.tables import Tables


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run's stored tables, under the shared checkpoint location."""
    return scratch_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def ingest_load_readings(spark: SparkSession, root: str, out_dir: str | None = None,
                         spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Validate and deduplicate raw readings; store the clean table (by date) and the quarantine.

    Returns the stored clean table.
    """
    raw = Tables(spark, root).load_readings
    out = out_dir or run_folder(spark, "clean-readings")
    # Two pruned scans of the raw table are cheaper at scale than caching it.
    readings.write_clean_readings(readings.clean_readings(raw, spec), os.path.join(out, "clean"))
    readings.write_quarantine(readings.rejected_readings(raw, spec), os.path.join(out, "quarantine"))
    stored = spark.read.parquet(os.path.join(out, "clean"))
    return stored.select(*readings.CLEAN_COLUMNS)


def rejected_readings(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return readings.rejected_readings(Tables(spark, root).load_readings, spec)


def ingest_weather_obs(spark: SparkSession, root: str, out_dir: str | None = None,
                       spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean station weather, stored by date; returns the stored table."""
    out = out_dir or run_folder(spark, "clean-weather")
    weather.write_clean_weather(weather.clean_weather(Tables(spark, root).weather_obs, spec), out)
    cols = ["station_id", "ts", "act_temp", "act_heat_index", "act_humidity", "act_rain", "cool_factor"]
    return spark.read.parquet(out).select(*cols)


def ingest_event_calendar(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Parsed calendar rows; rows whose date does not parse are stored as rejects."""
    raw = Tables(spark, root).event_calendar
    out = rejects_dir or run_folder(spark, "calendar-rejects")
    calendar.calendar_rejects(raw).coalesce(1).write.mode("overwrite").parquet(out)
    return calendar.parse_event_calendar(raw)


def holiday_dates(spark: SparkSession, root: str) -> DataFrame:
    return calendar.holiday_dates(Tables(spark, root).event_calendar)


def latest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.latest_forecasts(Tables(spark, root).issued_forecasts)
