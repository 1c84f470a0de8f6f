"""Declared schemas of the raw utility exports and a reader for them.

Every raw table is read with its declared schema, never inferred, so a
changed export fails loudly at the scan instead of producing wrong types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOAD_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("zone_code", T.StringType()),
    T.StructField("stamp", T.StringType()),
    T.StructField("load_kw", T.DoubleType()),
    T.StructField("quality", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

METERS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("series_code", T.StringType()),
    T.StructField("zone_code", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("rated_kw", T.DoubleType()),
    T.StructField("in_service", T.DateType()),
    T.StructField("out_of_service", T.DateType()),
    T.StructField("cadence_minutes", T.IntegerType()),
    T.StructField("notes", T.StringType()),
])

WEATHER_OBS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("stamp", T.StringType()),
    T.StructField("act_temp", T.DoubleType()),
    T.StructField("act_heat_index", T.DoubleType()),
    T.StructField("act_humidity", T.DoubleType()),
    T.StructField("act_rain", T.DoubleType()),
    T.StructField("cool_factor", T.DoubleType()),
])

ISSUED_FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("issued_at", T.TimestampNTZType()),
    T.StructField("target_ts", T.TimestampNTZType()),
    T.StructField("forecast_kw", T.DoubleType()),
])

EVENT_CALENDAR = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("holiday_ind", T.IntegerType()),
    T.StructField("remarks", T.StringType()),
])

GRID_ZONES = T.StructType([
    T.StructField("zone_code", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("utility", T.StringType()),
    T.StructField("utc_offset_minutes", T.IntegerType()),
])

TARIFF_BANDS = T.StructType([
    T.StructField("tariff", T.StringType()),
    T.StructField("is_peak_hour", T.IntegerType()),
    T.StructField("c_under", T.DoubleType()),
    T.StructField("c_over", T.DoubleType()),
])

SCHEMAS = {
    "load_readings": LOAD_READINGS,
    "meters": METERS,
    "weather_obs": WEATHER_OBS,
    "issued_forecasts": ISSUED_FORECASTS,
    "event_calendar": EVENT_CALENDAR,
    "grid_zones": GRID_ZONES,
    "tariff_bands": TARIFF_BANDS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: the folder itself, or a pattern matching just the file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table under `root` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables of one export folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
