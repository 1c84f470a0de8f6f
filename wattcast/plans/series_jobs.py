"""Jobs over the clean time axis of each series: audits, grid, gaps, splits, lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.functions.time import ntz
from wattcast.operators import series
from wattcast.plans.ingest import run_folder
from wattcast.sources import readings
from wattcast.sources.readings import CLEAN_READINGS_SQL, VALIDATED_READINGS_SQL
from wattcast.sources.tables import Tables
from wattcast.streaming.upsert import write_partitioned


def clean_from(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return readings.clean_readings(Tables(spark, root).load_readings, spec)


def dense_series_grid(spark: SparkSession, root: str) -> DataFrame:
    return series.dense_grid(clean_from(spark, root))


def completed_load_series(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every slot of each series with its reading or an estimate, stored by year, so that totals don't dip at gaps."""
    out = out_dir or run_folder(spark, "completed-series")
    completed = series.complete_series(clean_from(spark, root))
    write_partitioned(completed.withColumn("year", F.year("ts")), out, "year")
    return spark.read.parquet(out).select(*completed.columns)


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    return series.gap_runs(clean_from(spark, root))


def time_axis_audit(spark: SparkSession, root: str) -> DataFrame:
    return series.time_axis_audit(clean_from(spark, root))


def lag_leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    return series.lag_leakage_audit(clean_from(spark, root))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Per (series, split) rows and range; raises if any series' splits overlap."""
    audit = series.split_audit(clean_from(spark, root))
    series.assert_splits_disjoint(audit)
    return audit.select("series_id", "split", "n_rows", "first_ts", "last_ts")


def history_features(spark: SparkSession, root: str) -> DataFrame:
    return series.history_features(clean_from(spark, root))


def seasonal_naive_forecast(spark: SparkSession, root: str) -> DataFrame:
    return series.seasonal_naive(clean_from(spark, root))


def naive_sample_window(spark: SparkSession, root: str, start: str = "2020-09-07 00:00:00", end: str = "2020-09-20 00:00:00",
                        spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Actual against naive forecast in a window, or per series without rows there in its first two weeks of validation dates."""
    rows = series.seasonal_naive(clean_from(spark, root), spec).where(F.col(spec.time) >= ntz(spec.validation_start))
    chosen = series.window_or_head(rows, start, end, spec.eval_head_rows, min_rows=1, spec=spec)
    return chosen.select("series_id", "ts", "load_kw", "forecast_kw", (F.col("load_kw") - F.col("forecast_kw")).alias("deviation_kw"),
                         (~F.col("in_range")).alias("used_fallback"))


def stale_meter_report(spark: SparkSession, root: str) -> DataFrame:
    """Series that went silent too early, with their last reading and the length of the gap."""
    return series.stale_series(clean_from(spark, root), Tables(spark, root).meters)


def eval_head_window(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return series.head_rows(clean_from(spark, root), spec.validation_start, spec.eval_head_rows, spec)


def duplicate_restatement_report(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: raw rows, valid rows, distinct valid slots, resends and restatements.

    The kept row of each slot is found with a window over (series_id, ts), so
    raw rows are shuffled once and then reduced per series with partial aggregation.
    Rows without a readable stamp belong to no slot and are spread by their reading_id.
    """
    v = readings.with_validation(Tables(spark, root).load_readings, spec)
    valid = F.col("reason").isNull()
    kept = F.max(F.when(valid, F.struct("received_at", "reading_id", "load_kw"))).over(
        Window.partitionBy("series_id", "ts", F.when(F.col("ts").isNull(), F.col("reading_id"))))
    rows = v.withColumn("kept", kept)
    is_kept = valid & (F.col("reading_id") == F.col("kept.reading_id"))
    extra = valid & ~is_kept
    resend = extra & (F.col("load_kw") == F.col("kept.load_kw"))
    return rows.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_raw"), F.count_if(valid).alias("n_valid"),
        F.count_if(is_kept).alias("n_slots"), F.count_if(resend).alias("n_resends"),
        F.count_if(extra & ~resend).alias("n_restatements"))


def late_arrival_report(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """How late valid readings arrive after their slot ends, per series."""
    valid = readings.valid_readings(Tables(spark, root).load_readings, spec)
    slot_end = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(spec.slot_minutes), F.lit(0))
    delay = F.timestamp_diff("MICROSECOND", slot_end, F.col("received_at")) / F.lit(3.6e9)
    rows = valid.select("series_id", delay.alias("delay_h"))
    late = F.col("delay_h") > spec.late_hours
    return (rows.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n_valid"), F.count_if(late).alias("n_late"),
                 F.max("delay_h").alias("max_delay_hours"),
                 F.percentile("delay_h", 0.5).alias("median_delay_hours"))
            .select("series_id", "n_valid", "n_late", (F.col("n_late") / F.col("n_valid")).alias("late_share"),
                    "max_delay_hours", "median_delay_hours"))


# Reference SQL (DuckDB) for the jobs above.
_CLEAN = f"WITH clean AS ({CLEAN_READINGS_SQL})"

DENSE_SERIES_GRID_SQL = f"""{_CLEAN},
b AS (SELECT series_id, min(ts) lo, max(ts) hi FROM clean GROUP BY 1),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS ts FROM b)
SELECT g.series_id, g.ts, c.load_kw, c.load_kw IS NULL AS is_missing
FROM g LEFT JOIN clean c USING (series_id, ts)
"""

COMPLETED_LOAD_SERIES_SQL = f"""WITH g AS ({DENSE_SERIES_GRID_SQL}),
n AS (SELECT *, last_value(CASE WHEN NOT is_missing THEN ts END IGNORE NULLS) OVER past AS t0,
             last_value(load_kw IGNORE NULLS) OVER past AS y0,
             first_value(CASE WHEN NOT is_missing THEN ts END IGNORE NULLS) OVER later AS t1,
             first_value(load_kw IGNORE NULLS) OVER later AS y1
      FROM g WINDOW past AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    later AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT n.series_id, n.ts,
       CASE WHEN NOT n.is_missing THEN n.load_kw
            WHEN b.load_kw IS NOT NULL OR a.load_kw IS NOT NULL
            THEN (coalesce(b.load_kw, a.load_kw) + coalesce(a.load_kw, b.load_kw)) / 2
            ELSE y0 + (y1 - y0) * epoch(n.ts - t0) / epoch(t1 - t0) END AS load_kw,
       n.is_missing AS is_estimated
FROM n LEFT JOIN g b ON b.series_id = n.series_id AND b.ts = n.ts - INTERVAL 7 DAY
LEFT JOIN g a ON a.series_id = n.series_id AND a.ts = n.ts + INTERVAL 7 DAY
"""

GAP_REPORT_SQL = f"""{_CLEAN},
s AS (SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS prev FROM clean)
SELECT series_id, prev + INTERVAL 15 MINUTE AS gap_start, ts - INTERVAL 15 MINUTE AS gap_end,
       CAST(date_diff('minute', prev, ts) / 15 - 1 AS INT) AS n_slots
FROM s WHERE date_diff('minute', prev, ts) > 15
"""

TIME_AXIS_AUDIT_SQL = f"""{_CLEAN}
SELECT series_id, n_rows, first_ts, last_ts, n_dates, n_expected, n_expected - n_rows AS n_missing, mean_load,
       n_dates >= 10 AND n_expected - n_rows = 0 AS ok
FROM (SELECT series_id, count(*) n_rows, min(ts) first_ts, max(ts) last_ts,
             CAST(count(DISTINCT CAST(ts AS DATE)) AS INT) n_dates,
             CAST(date_diff('minute', min(ts), max(ts)) / 15 + 1 AS BIGINT) n_expected, avg(load_kw) mean_load
      FROM clean GROUP BY 1)
"""

LAG_LEAKAGE_AUDIT_SQL = f"""{_CLEAN},
r AS (SELECT series_id, ts, load_kw, lag(load_kw, 192) OVER (PARTITION BY series_id ORDER BY ts) AS row_lag FROM clean),
j AS (SELECT r.*, c.load_kw AS time_lag FROM r LEFT JOIN clean c
      ON c.series_id = r.series_id AND c.ts = r.ts - INTERVAL 48 HOUR)
SELECT series_id, count(*) AS n_rows, count(row_lag) AS n_lag_rows,
       count(*) FILTER (WHERE row_lag IS NOT NULL AND row_lag IS DISTINCT FROM time_lag) AS n_mismatch,
       count(*) FILTER (WHERE row_lag IS NOT NULL AND row_lag IS DISTINCT FROM time_lag) = 0 AS ok
FROM j GROUP BY 1
"""

TIME_SPLIT_SQL = f"""{_CLEAN}
SELECT series_id, split, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, CASE WHEN ts < TIMESTAMP '2019-10-01' THEN 'train'
                     WHEN ts < TIMESTAMP '2020-01-01' THEN 'dev' ELSE 'validation' END AS split FROM clean)
GROUP BY 1, 2
"""

HISTORY_FEATURES_SQL = f"""{_CLEAN},
h AS (SELECT series_id, ts, load_kw,
        lag(load_kw, 192) OVER w AS lag_192, lag(load_kw, 288) OVER w AS lag_288, lag(load_kw, 672) OVER w AS lag_672,
        avg(load_kw) OVER (w ROWS BETWEEN 863 PRECEDING AND 192 PRECEDING) AS rolling_mean_672,
        coalesce(stddev_samp(load_kw) OVER (w ROWS BETWEEN 863 PRECEDING AND 192 PRECEDING), 0) AS rolling_std_672
      FROM clean WINDOW w AS (PARTITION BY series_id ORDER BY ts))
SELECT * FROM h
WHERE lag_192 IS NOT NULL AND lag_288 IS NOT NULL AND lag_672 IS NOT NULL
  AND rolling_mean_672 IS NOT NULL AND rolling_std_672 IS NOT NULL
"""

SEASONAL_NAIVE_FORECAST_SQL = f"""{_CLEAN}
SELECT c.series_id, c.ts, c.load_kw, p.load_kw AS forecast_kw
FROM clean c JOIN clean p ON p.series_id = c.series_id AND p.ts = c.ts - INTERVAL 7 DAY
"""

EVAL_HEAD_WINDOW_SQL = f"""{_CLEAN}
SELECT * FROM (SELECT series_id, ts, load_kw,
                      CAST(row_number() OVER (PARTITION BY series_id ORDER BY ts) AS INT) AS row_no
               FROM clean WHERE ts >= TIMESTAMP '2020-01-01')
WHERE row_no <= 1344
"""

DUPLICATE_RESTATEMENT_REPORT_SQL = f"""
WITH v AS ({VALIDATED_READINGS_SQL}),
k AS (SELECT series_id, ts, reading_id AS kept_id, load_kw AS kept_load FROM v WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at DESC, reading_id DESC) = 1),
x AS (SELECT v.*, k.kept_id, k.kept_load FROM v LEFT JOIN k ON v.reason IS NULL AND k.series_id = v.series_id AND k.ts = v.ts)
SELECT series_id, count(*) AS n_raw, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NULL AND reading_id = kept_id) AS n_slots,
       count(*) FILTER (WHERE reason IS NULL AND reading_id <> kept_id AND load_kw = kept_load) AS n_resends,
       count(*) FILTER (WHERE reason IS NULL AND reading_id <> kept_id AND load_kw <> kept_load) AS n_restatements
FROM x GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH v AS (SELECT series_id,
             date_diff('microsecond', ts + INTERVAL 15 MINUTE, received_at) / 3.6e9 AS delay_h
           FROM ({VALIDATED_READINGS_SQL}) WHERE reason IS NULL)
SELECT series_id, count(*) AS n_valid, count(*) FILTER (WHERE delay_h > 24) AS n_late,
       (count(*) FILTER (WHERE delay_h > 24)) / count(*) AS late_share,
       max(delay_h) AS max_delay_hours, quantile_cont(delay_h, 0.5) AS median_delay_hours
FROM v GROUP BY 1
"""

NAIVE_SAMPLE_WINDOW_SQL = f"""WITH n AS (SELECT * FROM ({SEASONAL_NAIVE_FORECAST_SQL}) WHERE ts >= TIMESTAMP '2020-01-01'),
r AS (SELECT *, ts BETWEEN TIMESTAMP '2020-09-07' AND TIMESTAMP '2020-09-20' AS inside,
             row_number() OVER (PARTITION BY series_id ORDER BY ts) AS row_no FROM n),
s AS (SELECT series_id, bool_or(inside) AS has FROM r GROUP BY 1)
SELECT series_id, ts, load_kw, forecast_kw, load_kw - forecast_kw AS deviation_kw, NOT has AS used_fallback
FROM r JOIN s USING (series_id) WHERE CASE WHEN has THEN inside ELSE row_no <= 1344 END
"""

STALE_METER_REPORT_SQL = f"""{_CLEAN},
e AS (SELECT max(ts) + INTERVAL 15 MINUTE AS export_end FROM clean),
l AS (SELECT series_id, max(ts) AS last_ts, arg_max(load_kw, ts) AS last_load_kw FROM clean GROUP BY 1),
m AS (SELECT series_id, max(in_service) AS in_service, max(out_of_service) AS out_of_service FROM meters GROUP BY 1),
a AS (SELECT series_id, last_ts, last_load_kw, in_service, least(CAST(out_of_service AS TIMESTAMP), export_end) AS expected_until
      FROM l FULL JOIN m USING (series_id), e WHERE export_end IS NOT NULL)
SELECT series_id, last_ts, last_load_kw, expected_until, CAST(date_diff('minute', last_ts, expected_until) / 15 - 1 AS BIGINT) AS gap_slots
FROM a WHERE CASE WHEN last_ts IS NULL THEN in_service IS NULL OR in_service < expected_until ELSE last_ts + INTERVAL 15 MINUTE < expected_until END
"""
