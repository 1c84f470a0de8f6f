"""Profile, zone and regime jobs over the clean series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.operators import profiles, regimes
from wattcast.plans.feature_jobs import Inputs
from wattcast.plans.ingest import run_folder
from wattcast.session import store
from wattcast.sources import readings
from wattcast.sources.calendar import HOLIDAY_DATES_SQL
from wattcast.sources.readings import CLEAN_READINGS_SQL
from wattcast.sources.tables import Tables
from wattcast.sources.weather import CLEAN_WEATHER_SQL


def daily_mean_load(spark: SparkSession, root: str) -> DataFrame:
    return profiles.daily_mean(Inputs(spark, root).clean)


def intraday_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.intraday(Inputs(spark, root).clean)


def peak_to_trough_ratio(spark: SparkSession, root: str) -> DataFrame:
    return profiles.peak_to_trough(profiles.intraday(Inputs(spark, root).clean))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.weekday(Inputs(spark, root).clean)


def monthly_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.monthly(Inputs(spark, root).clean)


def weather_correlation(spark: SparkSession, root: str) -> DataFrame:
    from wattcast.operators.features import load_weather_join
    inp = Inputs(spark, root)
    return profiles.weather_correlation(load_weather_join(inp.clean, inp.meters, inp.weather))


def day_type_profile(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return profiles.day_type_profile(inp.clean, inp.holidays)


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return profiles.holiday_effect(inp.clean, inp.holidays)


def zone_coincident_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profiles.zone_coincident_load(readings.clean_readings(t.load_readings), t.grid_zones)


def zone_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    return profiles.zone_daily_energy(readings.clean_readings(Tables(spark, root).load_readings))


def era_tagging(spark: SparkSession, root: str) -> DataFrame:
    return regimes.tag_eras(Inputs(spark, root).clean, regimes.eras_frame(spark))


def era_levels(spark: SparkSession, root: str) -> DataFrame:
    return regimes.era_levels(regimes.tag_eras(Inputs(spark, root).clean, regimes.eras_frame(spark)))


def structural_break(spark: SparkSession, root: str) -> DataFrame:
    return regimes.structural_break(Inputs(spark, root).clean)


def era_month_distribution(spark: SparkSession, root: str) -> DataFrame:
    return regimes.era_month_distribution(Inputs(spark, root).clean)


def era_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return regimes.era_hour_profile(Inputs(spark, root).clean)


def era_overlay(spark: SparkSession, root: str) -> DataFrame:
    return regimes.era_overlay(Inputs(spark, root).clean)


def regime_detection(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lasting jumps in each series' load level, found from the data; the regime of every clean slot is stored as a feature."""
    clean = store(Inputs(spark, root).clean, "regime-readings")
    numbered = store(regimes.daily_regimes(profiles.daily_mean(clean)), "daily-regimes")
    slots = clean.withColumn("date", F.to_date("ts")).join(numbered, ["series_id", "date"]).select("series_id", "ts", "regime_no")
    slots.write.mode("overwrite").parquet(out_dir or run_folder(spark, "slot-regimes"))
    return regimes.regime_summary(numbered)


# Reference SQL (DuckDB).
_CLEAN = f"clean AS ({CLEAN_READINGS_SQL})"
_SPLIT = """CASE WHEN date <= DATE '2019-09-30' THEN 'train' WHEN date <= DATE '2019-12-31' THEN 'dev'
            ELSE 'validation' END"""
_DAILY = f"""daily AS (
  SELECT series_id, CAST(ts AS DATE) AS date, count(*) AS n, avg(load_kw) AS m FROM clean GROUP BY 1, 2)"""

DAILY_MEAN_LOAD_SQL = f"""WITH {_CLEAN}, {_DAILY},
b AS (SELECT series_id, min(date) lo, max(date) hi FROM daily GROUP BY 1),
g AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT g.series_id, g.date, CAST(coalesce(d.n, 0) AS INT) AS n_rows, d.m AS mean_load, {_SPLIT} AS split
FROM g LEFT JOIN daily d USING (series_id, date)
"""

INTRADAY_PROFILE_SQL = f"""WITH {_CLEAN}
SELECT series_id, CAST(hour(ts) * 4 + minute(ts) // 15 AS INT) AS slot, count(*) AS n_rows, avg(load_kw) AS mean_load
FROM clean GROUP BY 1, 2
"""

PEAK_TO_TROUGH_RATIO_SQL = f"""WITH p AS ({INTRADAY_PROFILE_SQL}),
a AS (SELECT series_id, avg(mean_load) FILTER (WHERE slot BETWEEN 72 AND 83) AS peak_mean,
             avg(mean_load) FILTER (WHERE slot BETWEEN 8 AND 15) AS trough_mean FROM p GROUP BY 1)
SELECT series_id, peak_mean, trough_mean, CASE WHEN trough_mean <> 0 THEN peak_mean / trough_mean END AS ratio FROM a
"""

WEEKDAY_PROFILE_SQL = f"""WITH {_CLEAN},
d AS (SELECT series_id, CAST(isodow(ts) - 1 AS INT) AS day_of_week, avg(load_kw) AS mean_load FROM clean GROUP BY 1, 2),
g AS (SELECT series_id, avg(mean_load) FILTER (WHERE day_of_week >= 5) AS we,
             avg(mean_load) FILTER (WHERE day_of_week < 5) AS wd FROM d GROUP BY 1)
SELECT d.series_id, d.day_of_week, d.mean_load, (CASE WHEN wd <> 0 THEN we / wd END - 1) * 100 AS weekend_gap_pct
FROM d JOIN g USING (series_id)
"""

MONTHLY_PROFILE_SQL = f"""WITH {_CLEAN},
m AS (SELECT series_id, CAST(month(ts) AS INT) AS month, count(*) AS n_rows, avg(load_kw) AS mean_load
      FROM clean GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY mean_load DESC, month) = 1 AS is_peak_month FROM m
"""

_JOINED = f"""j AS (SELECT c.series_id, c.ts, c.load_kw, w.act_temp, w.act_heat_index, w.act_humidity, w.act_rain,
             w.cool_factor
      FROM clean c JOIN meters mt ON mt.series_id = c.series_id
      JOIN ({CLEAN_WEATHER_SQL}) w ON w.station_id = mt.station_id AND w.ts = c.ts)"""


def _corr_sql(pos: int, m: str) -> str:
    return f"""SELECT series_id, {pos} AS pos, '{m}' AS measure, regr_count(load_kw, {m}) AS n_pairs,
  CASE WHEN regr_count(load_kw, {m}) >= 2 AND regr_sxx(load_kw, {m}) > 0 AND regr_syy(load_kw, {m}) > 0
       THEN regr_sxy(load_kw, {m}) / sqrt(regr_sxx(load_kw, {m}) * regr_syy(load_kw, {m})) END AS r
FROM j GROUP BY series_id"""


WEATHER_CORRELATION_SQL = f"""WITH {_CLEAN}, {_JOINED},
l AS ({' UNION ALL '.join(_corr_sql(i, m) for i, m in enumerate(
    ('act_temp', 'act_heat_index', 'act_humidity', 'act_rain', 'cool_factor')))})
SELECT series_id, measure, n_pairs, r,
       r IS NOT NULL AND row_number() OVER (PARTITION BY series_id ORDER BY abs(r) DESC NULLS LAST, pos) = 1
         AS is_strongest
FROM l
"""

_DAYTYPE = f"""h AS ({HOLIDAY_DATES_SQL}),
t AS (SELECT c.*, CASE WHEN h.holiday_date IS NOT NULL THEN 'Public Holiday'
                       WHEN isodow(c.ts) >= 6 THEN 'Weekend' ELSE 'Normal Weekday' END AS day_type
      FROM clean c LEFT JOIN h ON h.holiday_date = CAST(c.ts AS DATE))"""

DAY_TYPE_PROFILE_SQL = f"""WITH {_CLEAN}, {_DAYTYPE}
SELECT series_id, CAST(hour(ts) * 4 + minute(ts) // 15 AS INT) AS slot,
  avg(load_kw) FILTER (WHERE day_type = 'Public Holiday') AS holiday_mean,
  avg(load_kw) FILTER (WHERE day_type = 'Weekend') AS weekend_mean,
  avg(load_kw) FILTER (WHERE day_type = 'Normal Weekday') AS weekday_mean
FROM t GROUP BY 1, 2
"""

HOLIDAY_EFFECT_SQL = f"""WITH {_CLEAN}, {_DAYTYPE},
a AS (SELECT series_id, avg(load_kw) FILTER (WHERE day_type = 'Public Holiday') AS holiday_mean,
             avg(load_kw) FILTER (WHERE day_type = 'Normal Weekday') AS weekday_mean FROM t GROUP BY 1)
SELECT *, (CASE WHEN weekday_mean <> 0 THEN holiday_mean / weekday_mean END - 1) * 100 AS effect_pct FROM a
"""

ZONE_COINCIDENT_LOAD_SQL = f"""WITH {_CLEAN},
z AS (SELECT zone_code, ts, count(*) AS n_series, sum(load_kw) AS total_kw FROM clean GROUP BY 1, 2)
SELECT z.zone_code, g.zone_name, z.ts, z.n_series, z.total_kw,
       row_number() OVER (PARTITION BY z.zone_code, CAST(z.ts AS DATE) ORDER BY z.total_kw DESC, z.ts) = 1
         AS is_daily_peak
FROM z LEFT JOIN grid_zones g USING (zone_code)
"""

ZONE_DAILY_ENERGY_SQL = f"""WITH {_CLEAN},
a AS (SELECT zone_code, CAST(ts AS DATE) AS date, count(DISTINCT series_id) AS n_series,
             sum(load_kw) * 0.25 / 1000 AS energy_mwh,
             sum(CASE WHEN hour(ts) BETWEEN 18 AND 21 THEN load_kw ELSE 0 END) * 0.25 / 1000 AS peak_energy_mwh
      FROM clean GROUP BY 1, 2)
SELECT *, CASE WHEN energy_mwh <> 0 THEN peak_energy_mwh / energy_mwh END AS peak_share FROM a
"""

ERA_TAGGING_SQL = f"""WITH {_CLEAN},
e AS (SELECT * FROM (VALUES
  ('pre_covid', NULL, TIMESTAMP '2020-03-01'), ('covid', TIMESTAMP '2020-03-01', TIMESTAMP '2020-06-30'),
  ('post_covid', TIMESTAMP '2020-06-30', NULL), ('prior_window', TIMESTAMP '2019-03-01', TIMESTAMP '2019-06-30'),
  ('recovery', TIMESTAMP '2021-01-01', NULL)) AS v(era, lo, hi))
SELECT c.series_id, c.ts, e.era, c.load_kw FROM clean c JOIN e ON
  CASE e.era WHEN 'pre_covid' THEN c.ts < e.hi WHEN 'post_covid' THEN c.ts > e.lo
             WHEN 'recovery' THEN c.ts >= e.lo ELSE c.ts BETWEEN e.lo AND e.hi END
"""

ERA_LEVELS_SQL = f"""WITH t AS ({ERA_TAGGING_SQL})
SELECT series_id, era, count(*) AS n_rows, avg(load_kw) AS mean_load, min(ts) AS first_ts, max(ts) AS last_ts
FROM t WHERE era IN ('pre_covid', 'covid', 'post_covid') GROUP BY 1, 2
"""

_BREAK = f"""{_CLEAN}, b AS (
  SELECT *, CASE WHEN CAST(ts AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' THEN 'pre'
                 WHEN CAST(ts AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-06-30' THEN 'during'
                 WHEN CAST(ts AS DATE) BETWEEN DATE '2021-03-01' AND DATE '2021-04-30' THEN 'post' END AS era
  FROM clean)"""

STRUCTURAL_BREAK_SQL = f"""WITH {_BREAK},
m AS (SELECT series_id, avg(load_kw) FILTER (WHERE era = 'pre') AS pre_mean,
             avg(load_kw) FILTER (WHERE era = 'during') AS during_mean,
             avg(load_kw) FILTER (WHERE era = 'post') AS post_mean
      FROM b WHERE era IS NOT NULL GROUP BY 1)
SELECT series_id, pre_mean, during_mean, post_mean, pre_mean - during_mean AS drop_kw,
  CASE WHEN pre_mean <> 0 THEN (pre_mean - during_mean) / pre_mean END * 100 AS drop_pct,
  post_mean - during_mean AS recovery_kw,
  CASE WHEN pre_mean - during_mean <> 0 THEN (post_mean - during_mean) / (pre_mean - during_mean) END * 100
    AS recovery_pct
FROM m
"""

ERA_MONTH_DISTRIBUTION_SQL = f"""WITH {_BREAK},
r AS (SELECT series_id, era, CAST(month(ts) AS INT) AS month, load_kw FROM b WHERE era IS NOT NULL),
q AS (SELECT series_id, era, month, count(*) AS n_rows, quantile_cont(load_kw, 0.25) AS q1,
             quantile_cont(load_kw, 0.5) AS median, quantile_cont(load_kw, 0.75) AS q3 FROM r GROUP BY 1, 2, 3)
SELECT q.series_id, q.era, q.month, q.n_rows, q.q1, q.median, q.q3,
  min(r.load_kw) FILTER (WHERE r.load_kw >= q.q1 - 1.5 * (q.q3 - q.q1) AND r.load_kw <= q.q3 + 1.5 * (q.q3 - q.q1))
    AS whisker_low,
  max(r.load_kw) FILTER (WHERE r.load_kw >= q.q1 - 1.5 * (q.q3 - q.q1) AND r.load_kw <= q.q3 + 1.5 * (q.q3 - q.q1))
    AS whisker_high,
  count(*) FILTER (WHERE r.load_kw < q.q1 - 1.5 * (q.q3 - q.q1) OR r.load_kw > q.q3 + 1.5 * (q.q3 - q.q1))
    AS n_outliers
FROM q JOIN r USING (series_id, era, month)
GROUP BY q.series_id, q.era, q.month, q.n_rows, q.q1, q.median, q.q3
"""

ERA_HOUR_PROFILE_SQL = f"""WITH {_BREAK},
h AS (SELECT series_id, CAST(hour(ts) AS INT) AS hour, avg(load_kw) FILTER (WHERE era = 'pre') AS pre_mean,
             avg(load_kw) FILTER (WHERE era = 'during') AS during_mean,
             avg(load_kw) FILTER (WHERE era = 'post') AS post_mean
      FROM b WHERE era IS NOT NULL GROUP BY 1, 2)
SELECT *, pre_mean - during_mean AS deficit, pre_mean - post_mean AS remaining_gap FROM h
"""

ERA_OVERLAY_SQL = f"""WITH {_CLEAN}, {_DAILY},
e AS (SELECT *, CASE WHEN date BETWEEN DATE '2019-03-01' AND DATE '2019-06-30' THEN 'pre'
                     WHEN date BETWEEN DATE '2020-03-01' AND DATE '2020-06-30' THEN 'during'
                     WHEN date BETWEEN DATE '2021-03-01' AND DATE '2021-04-30' THEN 'post' END AS era FROM daily),
n AS (SELECT series_id, era, m, CAST(row_number() OVER (PARTITION BY series_id, era ORDER BY date) - 1 AS INT) AS day_no
      FROM e WHERE era IS NOT NULL),
w AS (SELECT series_id, day_no, max(m) FILTER (WHERE era = 'pre') AS pre_mean,
             max(m) FILTER (WHERE era = 'during') AS during_mean, max(m) FILTER (WHERE era = 'post') AS post_mean,
             count(*) AS k FROM n GROUP BY 1, 2)
SELECT series_id, day_no, pre_mean, during_mean, post_mean, during_mean - pre_mean AS gap_during,
       post_mean - pre_mean AS gap_post
FROM w WHERE k = 3
"""

REGIME_DETECTION_SQL = f"""WITH d AS ({DAILY_MEAN_LOAD_SQL}),
l AS (SELECT series_id, date, mean_load, after / before - 1 AS change,
             before > 0 AND n_before >= 21 AND n_after >= 21 AND round(abs(after / before - 1), 9) >= 0.1 AS candidate
      FROM (SELECT *, avg(mean_load) OVER b AS before, count(mean_load) OVER b AS n_before,
                   avg(mean_load) OVER a AS after, count(mean_load) OVER a AS n_after
            FROM d WINDOW b AS (PARTITION BY series_id ORDER BY date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
                          a AS (PARTITION BY series_id ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 27 DAY FOLLOWING))),
c AS (SELECT series_id, date, change, round(abs(change), 9) AS size FROM l WHERE candidate),
breaks AS (SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM c o WHERE o.series_id = c.series_id AND o.date <> c.date AND abs(date_diff('day', o.date, c.date)) < 28
                      AND (o.size > c.size OR o.size = c.size AND o.date < c.date))),
r AS (SELECT l.series_id, l.date, l.mean_load, b.change,
             CAST(1 + count(b.date) OVER (PARTITION BY l.series_id ORDER BY l.date) AS INT) AS regime_no
      FROM l LEFT JOIN breaks b ON b.series_id = l.series_id AND b.date = l.date)
SELECT series_id, regime_no, min(date) AS start_date, max(date) AS end_date, avg(mean_load) AS mean_kw, 100 * max(change) AS change_pct
FROM r GROUP BY 1, 2
"""
