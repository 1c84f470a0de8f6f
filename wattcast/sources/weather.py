"""Station weather: one row per station and slot.

Exact copies of a row are collapsed before averaging, so a row resent any
number of times weighs once. Rows are hash-partitioned once on
(station_id, ts); both the copy removal and the per-slot mean reuse that
partitioning, so the job costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, WEATHER_MEASURES, SeriesSpec
from wattcast.functions.time import on_grid, with_parsed_stamp


def _nan_to_null(name: str):
    c = F.col(name)
    return F.when(~F.isnan(c), c)


def clean_weather(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Parse stamps, drop off-grid or malformed rows, and average each measure per (station_id, ts)."""
    parsed = (with_parsed_stamp(raw)
              .filter(F.col("ts").isNotNull() & on_grid(F.col("ts"), spec))
              .repartition("station_id", "ts")
              .dropDuplicates())
    aggs = [F.avg(_nan_to_null(m)).alias(m) for m in WEATHER_MEASURES]
    return parsed.groupBy("station_id", "ts").agg(*aggs)


def write_clean_weather(weather: DataFrame, path: str) -> None:
    (weather.withColumn("date", F.to_date("ts")).hint("rebalance", "date")
     .sortWithinPartitions("date", "station_id", "ts").write.mode("overwrite").partitionBy("date").parquet(path))


def _measure_sql(m: str) -> str:
    return f"avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS {m}"


# Reference SQL (DuckDB): clean weather per station and slot.
CLEAN_WEATHER_SQL = f"""
SELECT station_id, ts, {', '.join(_measure_sql(m) for m in WEATHER_MEASURES)}
FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(stamp), '[0-9]{{2}}[A-Za-z]{{3}}[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  AND CAST(substr(trim(stamp), 17, 2) AS INT) <= 59
             THEN try_strptime(trim(stamp), '%d%b%Y:%H:%M:%S') END AS ts
  FROM (SELECT DISTINCT * FROM weather_obs)
)
WHERE ts IS NOT NULL AND minute(ts) % 15 = 0 AND second(ts) = 0
GROUP BY station_id, ts
"""
