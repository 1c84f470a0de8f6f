"""Feature jobs: calendar, holidays, weather join and covariates, and the stored feature table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.functions.time import calendar_columns
from wattcast.operators import features
from wattcast.plans.ingest import run_folder
from wattcast.sources import calendar, readings, weather
from wattcast.sources.calendar import HOLIDAY_DATES_SQL
from wattcast.sources.readings import CLEAN_READINGS_SQL
from wattcast.sources.tables import Tables
from wattcast.sources.weather import CLEAN_WEATHER_SQL


class Inputs:
    """Clean inputs derived from one export folder."""

    def __init__(self, spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC):
        self.tables = Tables(spark, root)
        self.spec = spec

    @property
    def clean(self) -> DataFrame:
        return readings.clean_series(self.tables.load_readings, self.spec)

    @property
    def weather(self) -> DataFrame:
        return weather.clean_weather(self.tables.weather_obs, self.spec)

    @property
    def meters(self) -> DataFrame:
        return self.tables.meters

    @property
    def holidays(self) -> DataFrame:
        return calendar.holiday_dates(self.tables.event_calendar)


def calendar_features(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    clean = Inputs(spark, root, spec).clean
    return clean.select("series_id", "ts", *[c.alias(n) for n, c in calendar_columns(F.col("ts"), spec).items()])


def holiday_proximity(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    dates = inp.clean.select(F.to_date("ts").alias("date")).distinct()
    return features.holiday_proximity(dates, inp.holidays)


def load_weather_join(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return features.load_weather_join(inp.clean, inp.meters, inp.weather)


def weather_covariates(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    w = inp.weather
    joined = features.load_weather_join(inp.clean, inp.meters, w)
    terms = features.weather_terms(joined, features.station_heat_index_present(w), inp.meters)
    return terms.select("series_id", "ts", "act_temp", "heat_index", "act_humidity", "act_rain", "cool_factor",
                        "temp_squared", "heat_index_x_peak")


def build_feature_table(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    inp = Inputs(spark, root, spec)
    return features.feature_table(inp.clean, inp.meters, inp.weather, inp.holidays, spec)


def feature_table(spark: SparkSession, root: str, out_dir: str | None = None,
                  spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Build the feature table, store it by year and return the stored table."""
    out = out_dir or run_folder(spark, "features")
    features.write_feature_table(build_feature_table(spark, root, spec), out)
    return spark.read.parquet(out).select("series_id", "ts", "load_kw", *features.FEATURES)


# Reference SQL (DuckDB).
_CLEAN = f"clean AS ({CLEAN_READINGS_SQL})"

CALENDAR_FEATURES_SQL = f"""WITH {_CLEAN}
SELECT series_id, ts, CAST(hour(ts) AS INT) AS hour, CAST(minute(ts) AS INT) AS minute,
  CAST(isodow(ts) - 1 AS INT) AS day_of_week, CAST(month(ts) AS INT) AS month, CAST(year(ts) AS INT) AS year,
  CAST(quarter(ts) AS INT) AS quarter, CAST(isodow(ts) >= 6 AS INT) AS is_weekend,
  CAST(hour(ts) BETWEEN 18 AND 21 AS INT) AS is_peak_hour, CAST(hour(ts) * 4 + minute(ts) // 15 AS INT) AS slot,
  sin(2 * pi() * hour(ts) / 24.0) AS sin_hour, cos(2 * pi() * hour(ts) / 24.0) AS cos_hour,
  sin(2 * pi() * (isodow(ts) - 1) / 7.0) AS sin_dow, cos(2 * pi() * (isodow(ts) - 1) / 7.0) AS cos_dow,
  sin(2 * pi() * month(ts) / 12.0) AS sin_month, cos(2 * pi() * month(ts) / 12.0) AS cos_month,
  CAST(ts BETWEEN TIMESTAMP '2020-03-01 00:00:00' AND TIMESTAMP '2020-06-30 00:00:00' AS INT) AS is_covid_period
FROM clean
"""

HOLIDAY_PROXIMITY_SQL = f"""WITH {_CLEAN}, h AS ({HOLIDAY_DATES_SQL}),
d AS (SELECT DISTINCT CAST(ts AS DATE) AS date FROM clean)
SELECT d.date,
  CAST(EXISTS (SELECT 1 FROM h WHERE h.holiday_date = d.date) AS INT) AS is_holiday,
  CAST(coalesce((SELECT min(d.date - h.holiday_date) FROM h WHERE h.holiday_date <= d.date), 365) AS INT)
    AS days_since_last_holiday,
  CAST(coalesce((SELECT min(h.holiday_date - d.date) FROM h WHERE h.holiday_date >= d.date), 365) AS INT)
    AS days_to_next_holiday
FROM d
"""

LOAD_WEATHER_JOIN_SQL = f"""WITH {_CLEAN}, w AS ({CLEAN_WEATHER_SQL})
SELECT c.series_id, c.ts, c.load_kw, w.act_temp, w.act_heat_index, w.act_humidity, w.act_rain, w.cool_factor
FROM clean c JOIN meters m ON m.series_id = c.series_id
JOIN w ON w.station_id = m.station_id AND w.ts = c.ts
"""

WEATHER_COVARIATES_SQL = f"""WITH {_CLEAN}, w AS ({CLEAN_WEATHER_SQL}),
s AS (SELECT station_id, bool_or(act_heat_index IS NOT NULL) AS has_hi FROM w GROUP BY 1),
j AS (SELECT c.series_id, c.ts, w.act_temp, w.act_humidity, w.act_rain, w.cool_factor,
             CASE WHEN s.has_hi THEN w.act_heat_index ELSE w.act_temp END AS heat_index
      FROM clean c JOIN meters m ON m.series_id = c.series_id
      JOIN w ON w.station_id = m.station_id AND w.ts = c.ts JOIN s ON s.station_id = m.station_id)
SELECT series_id, ts, act_temp, heat_index, act_humidity, act_rain, cool_factor, act_temp * act_temp AS temp_squared,
       heat_index * CAST(hour(ts) BETWEEN 18 AND 21 AS INT) AS heat_index_x_peak
FROM j
"""
