"""Horizon and dispatch-schedule jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.operators import features, schedule, strategy
from wattcast.plans.feature_jobs import Inputs
from wattcast.plans.ingest import run_folder
from wattcast.session import store
from wattcast.sources import forecasts
from wattcast.sources.forecasts import LATEST_FORECASTS_SQL
from wattcast.sources.readings import CLEAN_READINGS_SQL
from wattcast.sources.tables import Tables
from wattcast.sources.weather import CLEAN_WEATHER_SQL


def future_grid(spark: SparkSession, root: str) -> DataFrame:
    return schedule.future_grid(Inputs(spark, root).clean)


def future_lag_lookup(spark: SparkSession, root: str) -> DataFrame:
    clean = Inputs(spark, root).clean
    return schedule.future_lags(clean, schedule.future_grid(clean))


def tail_statistics(spark: SparkSession, root: str) -> DataFrame:
    return schedule.tail_statistics(Inputs(spark, root).clean)


def weather_climatology(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    clean = inp.clean
    history = features.load_weather_join(clean, inp.meters, inp.weather)
    return schedule.weather_climatology(history, schedule.future_grid(clean))


def future_feature_table(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    inp = Inputs(spark, root, spec)
    # The features name both tables several times; from storage, raw stamps are parsed only once.
    clean, weather = store(inp.clean, "clean"), store(inp.weather, "weather")
    history = features.load_weather_join(clean, inp.meters, weather, spec)
    return schedule.future_features(clean, history, features.station_heat_index_present(weather), inp.meters,
                                    inp.holidays, spec)


def issued_schedule(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    latest = forecasts.latest_forecasts(Tables(spark, root).issued_forecasts)
    bands = strategy.floor_and_fallback(forecasts.forecasts_wide(latest), spec)
    return schedule.schedule_format(schedule.last_slots(bands, spec.horizon_slots, spec), "q75", "q667", "p10", "p90",
                                    spec)


def dispatch_schedule_from_issued(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Format the latest issued forecasts into the schedule and export one CSV per series."""
    sched = issued_schedule(spark, root)
    schedule.write_schedules(sched, out_dir or run_folder(spark, "issued-schedules"))
    return sched


def schedule_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return schedule.daily_summary(issued_schedule(spark, root))


# Reference SQL (DuckDB).
_CLEAN = f"clean AS ({CLEAN_READINGS_SQL})"

_FUTURE = f"""{_CLEAN},
l AS (SELECT series_id, max(ts) AS last_ts FROM clean GROUP BY 1),
g AS (SELECT series_id, CAST(unnest(generate_series(1, 192)) AS INT) AS step, last_ts FROM l),
fg AS (SELECT series_id, step, last_ts + step * INTERVAL 15 MINUTE AS ts FROM g)"""

FUTURE_GRID_SQL = f"""WITH {_FUTURE}
SELECT series_id, step, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) * 4 + minute(ts) // 15 AS INT) AS slot,
       CAST(hour(ts) BETWEEN 18 AND 21 AS INT) AS is_peak_hour
FROM fg
"""

FUTURE_LAG_LOOKUP_SQL = f"""WITH {_FUTURE},
b AS (SELECT series_id, ts, load_kw, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS back_no FROM clean)
SELECT fg.series_id, fg.ts,
  coalesce((SELECT load_kw FROM clean c WHERE c.series_id = fg.series_id AND c.ts = fg.ts - INTERVAL 2880 MINUTE),
           (SELECT load_kw FROM b WHERE b.series_id = fg.series_id AND b.back_no = 192)) AS lag_192,
  coalesce((SELECT load_kw FROM clean c WHERE c.series_id = fg.series_id AND c.ts = fg.ts - INTERVAL 4320 MINUTE),
           (SELECT load_kw FROM b WHERE b.series_id = fg.series_id AND b.back_no = 288)) AS lag_288,
  coalesce((SELECT load_kw FROM clean c WHERE c.series_id = fg.series_id AND c.ts = fg.ts - INTERVAL 10080 MINUTE),
           (SELECT load_kw FROM b WHERE b.series_id = fg.series_id AND b.back_no = 672)) AS lag_672
FROM fg
"""

TAIL_STATISTICS_SQL = f"""WITH {_CLEAN},
b AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS back_no FROM clean)
SELECT series_id, CAST(count(*) AS INT) AS n_rows, avg(load_kw) AS tail_mean, stddev_pop(load_kw) AS tail_std
FROM b WHERE back_no <= 672 GROUP BY 1
"""

_MEASURES = ("act_temp", "act_heat_index", "act_humidity", "act_rain", "cool_factor")


def _clim(m: str) -> str:
    return f"""coalesce(CASE WHEN o.has_month THEN mm.{m} ELSE rc.{m} END, o.all_{m}) AS {m}"""


WEATHER_CLIMATOLOGY_SQL = f"""WITH {_FUTURE},
w AS ({CLEAN_WEATHER_SQL}),
h AS (SELECT c.series_id, c.ts, CAST(hour(c.ts) * 4 + minute(c.ts) // 15 AS INT) AS slot, w.act_temp, w.act_heat_index,
             w.act_humidity, w.act_rain, w.cool_factor
      FROM clean c JOIN meters mt ON mt.series_id = c.series_id JOIN w ON w.station_id = mt.station_id AND w.ts = c.ts),
m AS (SELECT series_id, month(ts) AS mon FROM fg WHERE step = 1),
hm AS (SELECT h.*, month(h.ts) = m.mon AS in_m FROM h JOIN m USING (series_id)),
o AS (SELECT series_id, bool_or(in_m) AS has_month, {', '.join(f'avg({m}) AS all_{m}' for m in _MEASURES)} FROM hm GROUP BY 1),
mm AS (SELECT series_id, slot, {', '.join(f'avg({m}) FILTER (WHERE in_m) AS {m}' for m in _MEASURES)} FROM hm GROUP BY 1, 2),
rc AS (SELECT series_id, slot, {', '.join(f'avg({m}) AS {m}' for m in _MEASURES)}
       FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS back_no FROM hm)
       WHERE back_no <= 2880 GROUP BY 1, 2)
SELECT fg.series_id, fg.ts, {', '.join(_clim(m) for m in _MEASURES)}
FROM (SELECT *, CAST(hour(ts) * 4 + minute(ts) // 15 AS INT) AS slot FROM fg) fg LEFT JOIN o USING (series_id) LEFT JOIN mm USING (series_id, slot) LEFT JOIN rc USING (series_id, slot)
"""

DISPATCH_SCHEDULE_FROM_ISSUED_SQL = f"""WITH latest AS ({LATEST_FORECASTS_SQL}),
wide AS (SELECT series_id, ts, max(forecast_kw) FILTER (WHERE model = 'q667') AS q667,
                max(forecast_kw) FILTER (WHERE model = 'q75') AS q75, max(forecast_kw) FILTER (WHERE model = 'p10') AS p10,
                max(forecast_kw) FILTER (WHERE model = 'p90') AS p90 FROM latest GROUP BY 1, 2),
fb AS (SELECT series_id, ts, greatest(q667, 0) AS q667, greatest(coalesce(q75, q667 * 1.0), 0) AS q75,
              greatest(coalesce(p10, q667 * 0.85), 0) AS p10, greatest(coalesce(p90, q667 * 1.15), 0) AS p90,
              row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS back_no
       FROM wide WHERE q667 IS NOT NULL)
SELECT series_id, strftime(ts, '%Y-%m-%d') AS "Date", strftime(ts, '%H:%M') AS "TimeSlot",
  CAST(hour(ts) * 4 + minute(ts) // 15 + 1 AS INT) AS "SlotNo",
  round_even(CASE WHEN hour(ts) BETWEEN 18 AND 21 THEN q75 ELSE q667 END, 1) AS "Forecast_kW",
  round_even(p10, 1) AS "P10_kW", round_even(p90, 1) AS "P90_kW",
  CAST(hour(ts) BETWEEN 18 AND 21 AS INT) AS "IsPeakHour",
  CASE WHEN hour(ts) BETWEEN 18 AND 21 THEN 0.75 ELSE 0.667 END AS "Quantile_Used"
FROM fb WHERE back_no <= 192
"""

SCHEDULE_DAILY_SUMMARY_SQL = f"""WITH s AS ({DISPATCH_SCHEDULE_FROM_ISSUED_SQL}),
d AS (SELECT series_id, "Date", sum("Forecast_kW") * 0.25 / 1000 AS energy_mwh,
             avg("Forecast_kW") FILTER (WHERE "IsPeakHour" = 1) AS peak_mean_kw, max("Forecast_kW") AS max_kw,
             avg("P90_kW" - "P10_kW") AS mean_band_kw, max("Forecast_kW") FILTER (WHERE "IsPeakHour" = 1) AS pm
      FROM s GROUP BY 1, 2),
x AS (SELECT series_id, "Date", min("SlotNo") AS max_slot FROM s JOIN d USING (series_id, "Date")
      WHERE "Forecast_kW" = d.max_kw GROUP BY 1, 2)
SELECT d.series_id, d."Date", energy_mwh, peak_mean_kw, max_kw, x.max_slot, mean_band_kw,
  pm IS NOT NULL AND row_number() OVER (PARTITION BY d.series_id ORDER BY pm DESC NULLS LAST, d."Date") = 1
    AS is_horizon_peak_day
FROM d JOIN x USING (series_id, "Date")
"""
