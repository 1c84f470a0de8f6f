"""Backtest jobs: scorecards, tariffs, strategies and error distributions over issued forecasts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.functions.money import over_kwh, under_kwh
from wattcast.operators import residuals, scoring, series, strategy
from wattcast.plans.ingest import run_folder
from wattcast.session import store
from wattcast.sources import forecasts, readings
from wattcast.sources.forecasts import LATEST_FORECASTS_SQL
from wattcast.sources.readings import CLEAN_READINGS_SQL
from wattcast.sources.tables import Tables


class Backtest:
    """Clean actuals, resolved forecasts and their pairing for one export folder."""

    def __init__(self, spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.spec = spec

    @property
    def clean(self) -> DataFrame:
        return readings.clean_series(self.tables.load_readings, self.spec)

    @property
    def latest(self) -> DataFrame:
        return forecasts.latest_forecasts(self.tables.issued_forecasts)

    @property
    def wide(self) -> DataFrame:
        return forecasts.forecasts_wide(self.latest)

    @property
    def pairs(self) -> DataFrame:
        return scoring.pairs(self.clean, self.latest, self.spec)

    @property
    def naive(self) -> DataFrame:
        return series.seasonal_naive(self.clean, self.spec)

    def hybrid(self, wide: DataFrame | None = None) -> DataFrame:
        return strategy.peak_hybrid(self.wide if wide is None else wide, self.spec)

    def strategies(self) -> DataFrame:
        clean, latest = self.clean, self.latest
        wide = forecasts.forecasts_wide(latest)
        windows = strategy.bias_window(latest, self.spec)
        bias = strategy.bias_estimate(clean, latest, windows, self.spec)
        return strategy.corrected_strategies(clean, wide, strategy.peak_hybrid(wide, self.spec), windows, bias,
                                             series.seasonal_naive(clean, self.spec), self.spec)


SCORE_COLUMNS = ("n_rows", "total_penalty", "peak_penalty", "offpeak_penalty", "bias_pct", "rmse", "p95_abs_error")


def naive_penalty_scorecard(spark: SparkSession, root: str) -> DataFrame:
    b = Backtest(spark, root)
    paired = (b.naive.select("series_id", "ts", F.col("load_kw").alias("y"), F.col("forecast_kw").alias("f"))
              .withColumn("is_peak_hour", F.hour("ts").between(18, 21).cast("int")))
    card = scoring.scorecard(paired, ["series_id"])
    return card.select("series_id", "n_rows", "under_kwh", "over_kwh", *SCORE_COLUMNS[1:])


def forecast_scorecard(spark: SparkSession, root: str) -> DataFrame:
    card = scoring.scorecard(Backtest(spark, root).pairs, ["series_id", "model"])
    return card.select("series_id", "model", *SCORE_COLUMNS, "r2")


def tou_penalty(spark: SparkSession, root: str) -> DataFrame:
    b = Backtest(spark, root)
    return scoring.tou_penalty(b.pairs, b.tables.tariff_bands)


def tariff_shock(spark: SparkSession, root: str) -> DataFrame:
    b = Backtest(spark, root)
    return scoring.tariff_shock(scoring.tou_penalty(b.pairs, b.tables.tariff_bands))


def optimal_quantile(spark: SparkSession, root: str) -> DataFrame:
    return scoring.optimal_quantile(Tables(spark, root).tariff_bands)


def _candidate_totals(b: Backtest) -> DataFrame:
    clean = b.clean
    return scoring.common_slot_totals(clean, b.latest, series.seasonal_naive(clean, b.spec), b.spec)


def saving_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    return scoring.saving_vs_baseline(_candidate_totals(Backtest(spark, root)))


def best_worst_model(spark: SparkSession, root: str) -> DataFrame:
    return scoring.best_worst(_candidate_totals(Backtest(spark, root)))


def quantile_calibration(spark: SparkSession, root: str) -> DataFrame:
    return scoring.quantile_calibration(Backtest(spark, root).pairs)


def peak_hybrid_forecast(spark: SparkSession, root: str) -> DataFrame:
    return Backtest(spark, root).hybrid()


def _peak_rows(b: Backtest) -> DataFrame:
    wide = b.wide
    return strategy.peak_rows(b.clean, wide, strategy.peak_hybrid(wide, b.spec), b.spec)


def rolling_model_choice(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per tariff the forecast that cost least lately; its penalty per series is stored beside that of the peak hybrid."""
    b = Backtest(spark, root)
    wide = store(b.wide, "wide-forecasts")
    slots = store(strategy.rolling_choice(b.clean, wide, b.tables.tariff_bands, spec=b.spec), "rolling-choice")
    scored = slots.where("load_kw is not null").join(b.hybrid(wide).select("series_id", "ts", "hybrid_kw"), ["series_id", "ts"])

    def penalty(forecast: str) -> Column:
        y, f = F.col("load_kw"), F.col(forecast)
        return F.sum(F.col("c_under") * under_kwh(y, f, b.spec) + F.col("c_over") * over_kwh(y, f, b.spec))

    costs = scored.groupBy("tariff", "series_id").agg(F.count("*").alias("n_slots"), penalty("forecast_kw").alias("penalty"),
                                                      penalty("hybrid_kw").alias("hybrid_penalty"))
    costs.write.mode("overwrite").parquet(out_dir or run_folder(spark, "rolling-choice-costs"))
    return slots.select("tariff", "series_id", "ts", "is_peak_hour", "chosen_model", "forecast_kw", "load_kw")


def peak_strategy_saving(spark: SparkSession, root: str) -> DataFrame:
    return strategy.peak_strategy_saving(_peak_rows(Backtest(spark, root)))


def peak_slot_profile(spark: SparkSession, root: str) -> DataFrame:
    return strategy.peak_slot_profile(_peak_rows(Backtest(spark, root)))


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    b = Backtest(spark, root)
    return strategy.interval_coverage(strategy.band_rows(b.clean, b.wide))


def band_exceedances(spark: SparkSession, root: str) -> DataFrame:
    b = Backtest(spark, root)
    return strategy.band_exceedances(strategy.band_rows(b.clean, b.wide))


def band_recalibration(spark: SparkSession, root: str) -> DataFrame:
    """The issued P10 to P90 band, widened where recent load kept leaving it."""
    b = Backtest(spark, root)
    return strategy.recalibrated_bands(strategy.band_rows(b.clean, b.wide))


def zone_forecast_rollup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Issued forecasts scored on the summed load of their grid zones; the sums per slot are stored."""
    b = Backtest(spark, root)
    out = out_dir or run_folder(spark, "zone-forecasts")
    scoring.zone_slots(readings.clean_readings(b.tables.load_readings, b.spec), b.latest, b.spec).write.mode("overwrite").parquet(out)
    return scoring.zone_scorecard(spark.read.parquet(out), b.spec)


def quantile_crossing_check(spark: SparkSession, root: str) -> DataFrame:
    return strategy.quantile_crossing(Backtest(spark, root).wide)


def floor_and_fallback_bands(spark: SparkSession, root: str) -> DataFrame:
    return strategy.floor_and_fallback(Backtest(spark, root).wide)


def bias_estimate(spark: SparkSession, root: str) -> DataFrame:
    b = Backtest(spark, root)
    latest = b.latest
    return strategy.bias_estimate(b.clean, latest, strategy.bias_window(latest))


def bias_corrected_strategies(spark: SparkSession, root: str) -> DataFrame:
    return Backtest(spark, root).strategies()


def residual_quantile_forecast(spark: SparkSession, root: str) -> DataFrame:
    b = Backtest(spark, root)
    latest = b.latest
    return strategy.residual_quantile_forecast(b.clean, latest, strategy.bias_window(latest))


def tariff_what_if(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score the seven strategies under both tariffs; write the scorecard and per-slot forecasts as CSV."""
    b = Backtest(spark, root)
    strategies = store(b.strategies(), "strategies")
    card = strategy.tariff_what_if(strategies, b.tables.tariff_bands)
    out = out_dir or run_folder(spark, "tariff-what-if")
    card.write.mode("overwrite").option("header", True).csv(os.path.join(out, "strategy_scorecard"))
    (strategies.repartition("series_id").sortWithinPartitions("series_id", "ts")
     .write.mode("overwrite").option("header", True).csv(os.path.join(out, "strategy_forecasts")))
    return card


def forecast_audit(spark: SparkSession, root: str) -> DataFrame:
    return strategy.forecast_audit(Backtest(spark, root).strategies())


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    return residuals.histogram(residuals.errors(Backtest(spark, root).pairs))


def residual_density(spark: SparkSession, root: str) -> DataFrame:
    return residuals.kernel_density(residuals.errors(Backtest(spark, root).pairs))


def approx_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return residuals.approx_abs_error_quantiles(residuals.errors(Backtest(spark, root).pairs))


# Reference SQL (DuckDB).
_BASE = f"""clean AS ({CLEAN_READINGS_SQL}), latest AS ({LATEST_FORECASTS_SQL}),
pairs AS (SELECT l.series_id, l.model, l.ts, c.load_kw AS y, l.forecast_kw AS f,
                 CAST(hour(l.ts) BETWEEN 18 AND 21 AS INT) AS is_peak_hour
          FROM latest l JOIN clean c USING (series_id, ts)),
naive AS (SELECT c.series_id, c.ts, c.load_kw AS y, p.load_kw AS f, CAST(hour(c.ts) BETWEEN 18 AND 21 AS INT) AS is_peak_hour
          FROM clean c JOIN clean p ON p.series_id = c.series_id AND p.ts = c.ts - INTERVAL 7 DAY),
wide AS (SELECT series_id, ts, max(forecast_kw) FILTER (WHERE model = 'mse') AS mse,
                max(forecast_kw) FILTER (WHERE model = 'q667') AS q667, max(forecast_kw) FILTER (WHERE model = 'q75') AS q75,
                max(forecast_kw) FILTER (WHERE model = 'p10') AS p10, max(forecast_kw) FILTER (WHERE model = 'p90') AS p90
         FROM latest GROUP BY 1, 2)"""

_PEN = "4 * greatest(y - f, 0) * 0.25 + 2 * greatest(f - y, 0) * 0.25"
_SCORES = f"""count(*) AS n_rows, sum({_PEN}) AS total_penalty,
  sum(CASE WHEN is_peak_hour = 1 THEN {_PEN} ELSE 0 END) AS peak_penalty,
  sum(CASE WHEN is_peak_hour = 0 THEN {_PEN} ELSE 0 END) AS offpeak_penalty,
  CASE WHEN avg(y) <> 0 THEN (avg(f) - avg(y)) / avg(y) END * 100 AS bias_pct,
  sqrt(avg((y - f) * (y - f))) AS rmse, quantile_cont(abs(y - f), 0.95) AS p95_abs_error"""

NAIVE_PENALTY_SCORECARD_SQL = f"""WITH {_BASE}
SELECT series_id, count(*) AS n_rows, sum(greatest(y - f, 0) * 0.25) AS under_kwh,
  sum(greatest(f - y, 0) * 0.25) AS over_kwh, {_SCORES.split(',', 1)[1]}
FROM naive GROUP BY 1
"""

FORECAST_SCORECARD_SQL = f"""WITH {_BASE}
SELECT series_id, model, {_SCORES},
  CASE WHEN var_pop(y) <> 0 THEN 1 - avg((y - f) * (y - f)) / var_pop(y) END AS r2
FROM pairs GROUP BY 1, 2
"""

TOU_PENALTY_SQL = f"""WITH {_BASE},
k AS (SELECT series_id, model, is_peak_hour, sum(greatest(y - f, 0) * 0.25) AS u, sum(greatest(f - y, 0) * 0.25) AS o
      FROM pairs GROUP BY 1, 2, 3),
sm AS (SELECT DISTINCT series_id, model FROM pairs),
tt AS (SELECT DISTINCT tariff FROM tariff_bands),
g AS (SELECT sm.series_id, sm.model, tt.tariff, b.is_peak_hour FROM sm, tt, (VALUES (0), (1)) AS b(is_peak_hour)),
p AS (SELECT g.*, coalesce(t.c_under * coalesce(k.u, 0) + t.c_over * coalesce(k.o, 0), 0) AS pen FROM g
      LEFT JOIN k USING (series_id, model, is_peak_hour) LEFT JOIN tariff_bands t USING (tariff, is_peak_hour))
SELECT series_id, model, tariff, sum(pen) AS total_penalty, sum(pen) FILTER (WHERE is_peak_hour = 1) AS peak_penalty,
       sum(pen) FILTER (WHERE is_peak_hour = 0) AS offpeak_penalty
FROM p GROUP BY 1, 2, 3
"""

TARIFF_SHOCK_SQL = f"""WITH t AS ({TOU_PENALTY_SQL}),
a AS (SELECT series_id, model, max(total_penalty) FILTER (WHERE tariff = 'flat') AS flat_total,
             max(total_penalty) FILTER (WHERE tariff = 'peak') AS peak_tariff_total FROM t GROUP BY 1, 2)
SELECT *, peak_tariff_total - flat_total AS shock,
       CASE WHEN flat_total <> 0 THEN (peak_tariff_total - flat_total) / flat_total END * 100 AS shock_pct FROM a
"""

OPTIMAL_QUANTILE_SQL = """
SELECT tariff, is_peak_hour, CASE WHEN c_under + c_over <> 0 THEN c_under / (c_under + c_over) END AS tau
FROM tariff_bands
"""

_TOTALS = f"""{_BASE},
nm AS (SELECT series_id, count(DISTINCT model) AS n_models FROM latest GROUP BY 1),
cand AS (SELECT series_id, model, ts, y, f FROM pairs UNION ALL SELECT series_id, 'naive', ts, y, f FROM naive),
ok AS (SELECT c.series_id, c.ts FROM cand c JOIN nm USING (series_id) GROUP BY c.series_id, c.ts, nm.n_models
       HAVING count(*) = nm.n_models + 1 AND bool_or(c.model = 'naive')),
totals AS (SELECT c.series_id, c.model, sum({_PEN}) AS total FROM cand c JOIN ok USING (series_id, ts) GROUP BY 1, 2)"""

SAVING_VS_BASELINE_SQL = f"""WITH {_TOTALS},
n AS (SELECT series_id, max(total) FILTER (WHERE model = 'naive') AS nt, max(total) AS wt FROM totals GROUP BY 1)
SELECT t.series_id, t.model, t.total, n.nt - t.total AS saving_vs_naive,
       CASE WHEN n.nt <> 0 THEN (n.nt - t.total) / n.nt END * 100 AS saving_vs_naive_pct, n.wt - t.total AS saving_vs_worst
FROM totals t JOIN n USING (series_id)
"""

_RANK = """coalesce(list_position(['naive', 'mse', 'q667', 'q75', 'p10', 'p90'], model), 7)"""

BEST_WORST_MODEL_SQL = f"""WITH {_TOTALS},
r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY total, {_RANK}, model) AS b,
             row_number() OVER (PARTITION BY series_id ORDER BY total DESC, {_RANK}, model) AS w FROM totals)
SELECT series_id, max(model) FILTER (WHERE b = 1) AS best_model, max(total) FILTER (WHERE b = 1) AS best_total,
       max(model) FILTER (WHERE w = 1) AS worst_model, max(total) FILTER (WHERE w = 1) AS worst_total
FROM r GROUP BY 1
"""

QUANTILE_CALIBRATION_SQL = f"""WITH {_BASE},
t AS (SELECT *, CASE model WHEN 'mse' THEN 0.5 WHEN 'q667' THEN 2.0 / 3.0 WHEN 'q75' THEN 0.75 WHEN 'p10' THEN 0.1
                           WHEN 'p90' THEN 0.9 END AS tau FROM pairs)
SELECT series_id, model, count(*) AS n_rows, avg(CAST(y <= f AS DOUBLE)) AS share_below, max(tau) AS tau,
       avg(tau * greatest(y - f, 0) + (1 - tau) * greatest(f - y, 0)) AS pinball
FROM t GROUP BY 1, 2
"""

PEAK_HYBRID_FORECAST_SQL = f"""WITH {_BASE}
SELECT series_id, ts, CAST(hour(ts) BETWEEN 18 AND 21 AS INT) AS is_peak_hour,
  CASE WHEN hour(ts) BETWEEN 18 AND 21 AND q75 IS NOT NULL THEN q75 ELSE q667 * 1.0 END AS hybrid_kw,
  CASE WHEN hour(ts) BETWEEN 18 AND 21 AND q75 IS NOT NULL THEN 0.75 ELSE 0.667 END AS quantile_used,
  hour(ts) BETWEEN 18 AND 21 AND q75 IS NULL AS used_fallback
FROM wide WHERE q667 IS NOT NULL
"""

_PEAK_ROWS = f"""{_BASE}, h AS ({PEAK_HYBRID_FORECAST_SQL.split('WITH ' + _BASE, 1)[1]}),
pr AS (SELECT c.series_id, c.ts, c.load_kw AS y, w.q667, h.hybrid_kw FROM clean c
       JOIN wide w USING (series_id, ts) JOIN h USING (series_id, ts)
       WHERE w.q667 IS NOT NULL AND hour(c.ts) BETWEEN 18 AND 21)"""

PEAK_STRATEGY_SAVING_SQL = f"""WITH {_PEAK_ROWS},
a AS (SELECT series_id, count(*) AS n_rows,
             sum(4 * greatest(y - q667, 0) * 0.25 + 2 * greatest(q667 - y, 0) * 0.25) AS q667_peak_penalty,
             sum(4 * greatest(y - hybrid_kw, 0) * 0.25 + 2 * greatest(hybrid_kw - y, 0) * 0.25) AS hybrid_peak_penalty
      FROM pr GROUP BY 1)
SELECT *, q667_peak_penalty - hybrid_peak_penalty AS saving,
  CASE WHEN q667_peak_penalty <> 0 THEN (q667_peak_penalty - hybrid_peak_penalty) / q667_peak_penalty END * 100 AS saving_pct
FROM a
"""

PEAK_SLOT_PROFILE_SQL = f"""WITH {_PEAK_ROWS}
SELECT series_id, CAST(hour(ts) * 4 + minute(ts) // 15 AS INT) AS slot, count(*) AS n_rows, avg(y) AS mean_actual,
       avg(q667) AS mean_q667, avg(hybrid_kw) AS mean_hybrid
FROM pr GROUP BY 1, 2
"""

_BAND = f"""{_BASE}, br AS (SELECT c.series_id, c.ts, c.load_kw, w.p10, w.p90 FROM clean c JOIN wide w USING (series_id, ts)
                           WHERE w.p10 IS NOT NULL AND w.p90 IS NOT NULL)"""

INTERVAL_COVERAGE_SQL = f"""WITH {_BAND}
SELECT series_id, count(*) AS n_rows, avg(CAST(load_kw >= p10 AND load_kw <= p90 AS DOUBLE)) AS coverage,
       avg(p90 - p10) AS mean_width, count(*) FILTER (WHERE load_kw < p10) AS n_below,
       count(*) FILTER (WHERE load_kw > p90) AS n_above
FROM br GROUP BY 1
"""

BAND_EXCEEDANCES_SQL = f"""WITH {_BAND}
SELECT series_id, ts, load_kw, p10, p90, CASE WHEN load_kw < p10 THEN 'below' ELSE 'above' END AS side,
       CASE WHEN load_kw < p10 THEN p10 - load_kw ELSE load_kw - p90 END AS excess_kw
FROM br WHERE load_kw < p10 OR load_kw > p90
"""

QUANTILE_CROSSING_CHECK_SQL = f"""WITH {_BASE},
f AS (SELECT *, p10 > q667 OR q667 > q75 OR q75 > p90 AS x FROM wide
      WHERE p10 IS NOT NULL AND q667 IS NOT NULL AND q75 IS NOT NULL AND p90 IS NOT NULL)
SELECT series_id, count(*) AS n_slots, count(*) FILTER (WHERE x) AS n_crossing, min(ts) FILTER (WHERE x) AS first_crossing_ts
FROM f GROUP BY 1 HAVING count(*) FILTER (WHERE x) > 0
"""

FLOOR_AND_FALLBACK_BANDS_SQL = f"""WITH {_BASE}
SELECT series_id, ts, greatest(q667, 0) AS q667, greatest(coalesce(q75, q667 * 1.0), 0) AS q75,
  greatest(coalesce(p10, q667 * 0.85), 0) AS p10, greatest(coalesce(p90, q667 * 1.15), 0) AS p90,
  CAST((q75 IS NULL)::INT + (p10 IS NULL)::INT + (p90 IS NULL)::INT AS INT) AS n_filled
FROM wide WHERE q667 IS NOT NULL
"""

_WINDOWS = f"""{_BASE},
mt AS (SELECT DISTINCT series_id, ts FROM latest WHERE model = 'mse'),
win AS (SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts)
               <= ceil(count(*) OVER (PARTITION BY series_id) / 2) AS in_window FROM mt),
bias AS (SELECT s.series_id, coalesce(b.n, 0) AS n_rows, coalesce(b.bias, 0.0) AS bias
         FROM (SELECT DISTINCT series_id FROM win) s LEFT JOIN
              (SELECT w.series_id, count(c.load_kw) AS n, avg(c.load_kw - l.forecast_kw) AS bias
               FROM win w JOIN latest l ON l.series_id = w.series_id AND l.ts = w.ts AND l.model = 'mse'
               LEFT JOIN clean c ON c.series_id = w.series_id AND c.ts = w.ts
               WHERE w.in_window GROUP BY 1) b USING (series_id))"""

BIAS_ESTIMATE_SQL = f"""WITH {_WINDOWS}
SELECT series_id, CAST(n_rows AS BIGINT) AS n_rows, bias FROM bias
"""

_STRATEGIES = f"""{_WINDOWS}, h AS ({PEAK_HYBRID_FORECAST_SQL.split('WITH ' + _BASE, 1)[1]}),
st AS (SELECT w.series_id, w.ts, c.load_kw, CAST(hour(w.ts) BETWEEN 18 AND 21 AS INT) AS is_peak_hour, n.f AS naive,
  greatest(wd.mse, 0) AS mse_raw, greatest(wd.q667, 0) AS q667_raw, greatest(h.hybrid_kw, 0) AS hybrid_raw,
  greatest(greatest(wd.mse, 0) + b.bias, 0) AS mse_corr, greatest(greatest(wd.q667, 0) * 0.993 + b.bias, 0) AS q60_corr,
  greatest(greatest(h.hybrid_kw, 0) + b.bias, 0) AS hybrid_corr
  FROM win w JOIN wide wd USING (series_id, ts) LEFT JOIN h USING (series_id, ts) LEFT JOIN bias b USING (series_id)
  LEFT JOIN clean c USING (series_id, ts) LEFT JOIN naive n USING (series_id, ts)
  WHERE NOT w.in_window AND wd.q667 IS NOT NULL)"""

BIAS_CORRECTED_STRATEGIES_SQL = f"""WITH {_STRATEGIES} SELECT * FROM st"""

TARIFF_WHAT_IF_SQL = f"""WITH {_STRATEGIES},
l AS (SELECT series_id, load_kw AS y, is_peak_hour, pos, strategy, f FROM st,
        (SELECT unnest([{', '.join(f"{{'pos': {i}, 'strategy': '{s}'}}" for i, s in enumerate(
            ('naive', 'mse_raw', 'q667_raw', 'hybrid_raw', 'mse_corr', 'q60_corr', 'hybrid_corr')))}]) AS s) u,
        LATERAL (SELECT u.s.pos AS pos, u.s.strategy AS strategy,
                 CASE u.s.strategy WHEN 'naive' THEN naive WHEN 'mse_raw' THEN mse_raw WHEN 'q667_raw' THEN q667_raw
                   WHEN 'hybrid_raw' THEN hybrid_raw WHEN 'mse_corr' THEN mse_corr WHEN 'q60_corr' THEN q60_corr
                   ELSE hybrid_corr END AS f)
      WHERE load_kw IS NOT NULL),
p AS (SELECT l.*, coalesce(tf.c_under * greatest(y - f, 0) * 0.25 + tf.c_over * greatest(f - y, 0) * 0.25, 0) AS cf,
             coalesce(tp.c_under * greatest(y - f, 0) * 0.25 + tp.c_over * greatest(f - y, 0) * 0.25, 0) AS cp
      FROM l LEFT JOIN tariff_bands tf ON tf.tariff = 'flat' AND tf.is_peak_hour = l.is_peak_hour
      LEFT JOIN tariff_bands tp ON tp.tariff = 'peak' AND tp.is_peak_hour = l.is_peak_hour WHERE f IS NOT NULL),
a AS (SELECT series_id, pos, strategy, sum(cf) AS flat_total, sum(cf) FILTER (WHERE is_peak_hour = 1) AS fp,
             sum(cf) FILTER (WHERE is_peak_hour = 0) AS fo, sum(cp) AS peak_total,
             sum(cp) FILTER (WHERE is_peak_hour = 1) AS pp, sum(cp) FILTER (WHERE is_peak_hour = 0) AS po,
             CASE WHEN avg(y) <> 0 THEN (avg(f) - avg(y)) / avg(y) END * 100 AS bias_pct,
             sqrt(avg((y - f) * (y - f))) AS rmse, quantile_cont(abs(y - f), 0.95) AS p95_abs_error
      FROM p GROUP BY 1, 2, 3)
SELECT series_id, strategy, flat_total, coalesce(fp, 0) AS flat_peak, coalesce(fo, 0) AS flat_offpeak, peak_total,
       coalesce(pp, 0) AS peak_peak, coalesce(po, 0) AS peak_offpeak, peak_total - flat_total AS shock, bias_pct, rmse,
       p95_abs_error, row_number() OVER (PARTITION BY series_id ORDER BY peak_total, pos) = 1 AS is_best
FROM a
"""

FORECAST_AUDIT_SQL = f"""WITH {_STRATEGIES}
SELECT series_id, count(*) AS n_slots, count(*) FILTER (WHERE is_peak_hour = 1) AS n_peak,
       count(*) FILTER (WHERE is_peak_hour = 0) AS n_offpeak, avg(load_kw) AS mean_actual, avg(mse_raw) AS mean_mse_raw,
       avg(mse_corr) AS mean_mse_corr, count(*) FILTER (WHERE load_kw IS NULL) AS n_missing_actual,
       count(*) > 0 AND count(*) FILTER (WHERE mse_raw IS NULL) = 0 AS ok
FROM st GROUP BY 1
"""

RESIDUAL_HISTOGRAM_SQL = f"""WITH {_BASE},
e AS (SELECT series_id, model, y - f AS e FROM pairs),
s AS (SELECT series_id, model, min(e) AS lo, max(e) AS hi, count(*) AS total, (max(e) - min(e)) / 100 AS width
      FROM e GROUP BY 1, 2),
g AS (SELECT e.*, s.lo, s.hi, s.width, CAST(floor((e.e - s.lo) / s.width) + 1 AS INT) AS g FROM e JOIN s USING (series_id, model)
      WHERE s.hi > s.lo),
b AS (SELECT series_id, model,
        least(greatest(CASE WHEN e < lo + (g - 1) * width THEN g - 1 WHEN e >= lo + g * width THEN g + 1 ELSE g END, 1), 100)
          AS bin FROM g),
c AS (SELECT series_id, model, bin, count(*) AS n FROM b GROUP BY 1, 2, 3),
allb AS (SELECT s.*, CAST(unnest(generate_series(1, 100)) AS INT) AS bin FROM s WHERE hi > lo)
SELECT a.series_id, a.model, a.bin, a.lo + (a.bin - 1) * a.width AS bin_lo, a.lo + a.bin * a.width AS bin_hi,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (a.total * a.width) AS density
FROM allb a LEFT JOIN c USING (series_id, model, bin)
UNION ALL
SELECT series_id, model, 1, lo, hi, total, NULL FROM s WHERE hi = lo
"""

RESIDUAL_DENSITY_SQL = f"""WITH {_BASE},
e AS (SELECT series_id, model, y - f AS e FROM pairs),
s AS (SELECT series_id, model, count(*) AS n, stddev_samp(e) AS sd, min(e) AS lo, max(e) AS hi FROM e GROUP BY 1, 2
      HAVING count(*) >= 2 AND stddev_samp(e) > 0),
h AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS bw FROM s),
g AS (SELECT *, lo - 3 * bw AS x0, ((hi + 3 * bw) - (lo - 3 * bw)) / 199 AS step,
             CAST(unnest(generate_series(0, 199)) AS INT) AS point FROM h)
SELECT g.series_id, g.model, g.point, g.x0 + g.point * g.step AS x,
       sum(exp(-((g.x0 + g.point * g.step - e.e) / g.bw) * ((g.x0 + g.point * g.step - e.e) / g.bw) / 2))
         / (g.n * g.bw) / sqrt(2 * pi()) AS density
FROM g JOIN e USING (series_id, model)
GROUP BY g.series_id, g.model, g.point, g.x0, g.step, g.n, g.bw
"""

RESIDUAL_QUANTILE_FORECAST_SQL = f"""WITH {_WINDOWS},
rows AS (SELECT w.series_id, w.ts, w.in_window, l.forecast_kw AS f, CAST(hour(w.ts) BETWEEN 18 AND 21 AS INT) AS band
         FROM win w JOIN latest l ON l.series_id = w.series_id AND l.ts = w.ts AND l.model = 'mse'),
r AS (SELECT r.series_id, r.band, quantile_cont(c.load_kw - r.f, 2.0 / 3.0) AS r1, quantile_cont(c.load_kw - r.f, 0.75) AS r2
      FROM rows r JOIN clean c USING (series_id, ts) WHERE r.in_window GROUP BY 1, 2)
SELECT t.series_id, t.ts, 2.0 / 3.0 AS tau, CASE WHEN r.r1 IS NOT NULL THEN greatest(t.f + r.r1, 0) END AS forecast_kw
FROM rows t LEFT JOIN r USING (series_id, band) WHERE NOT t.in_window
UNION ALL
SELECT t.series_id, t.ts, 0.75 AS tau, CASE WHEN r.r2 IS NOT NULL THEN greatest(t.f + r.r2, 0) END AS forecast_kw
FROM rows t LEFT JOIN r USING (series_id, band) WHERE NOT t.in_window
"""

ZONE_FORECAST_ROLLUP_SQL = f"""WITH {_BASE},
p AS (SELECT c.zone_code, l.model, l.ts, c.load_kw AS y, l.forecast_kw AS f FROM latest l JOIN clean c USING (series_id, ts)),
z AS (SELECT zone_code, ts, sum(load_kw) AS zone_kw FROM clean GROUP BY 1, 2),
s AS (SELECT p.zone_code, model, p.ts, sum(y) AS y, sum(f) AS f, sum({_PEN}) AS series_penalty, any_value(zone_kw) AS zone_kw,
             CAST(hour(p.ts) BETWEEN 18 AND 21 AS INT) AS is_peak_hour
      FROM p JOIN z ON z.zone_code IS NOT DISTINCT FROM p.zone_code AND z.ts = p.ts GROUP BY 1, 2, 3)
SELECT zone_code, model, count(*) AS n_slots, sum({_PEN}) AS total_penalty,
  sum(CASE WHEN is_peak_hour = 1 THEN {_PEN} ELSE 0 END) AS peak_penalty, sum(CASE WHEN is_peak_hour = 0 THEN {_PEN} ELSE 0 END) AS offpeak_penalty,
  sum(series_penalty) AS series_penalty, CASE WHEN avg(y) <> 0 THEN (avg(f) - avg(y)) / avg(y) END * 100 AS bias_pct,
  sqrt(avg((y - f) * (y - f))) AS rmse, CASE WHEN sum(zone_kw) <> 0 THEN sum(y) / sum(zone_kw) END AS covered_share
FROM s GROUP BY 1, 2
"""

BAND_RECALIBRATION_SQL = f"""WITH {_BASE},
r AS (SELECT c.series_id, c.ts, c.load_kw, w.p10, w.p90, greatest(w.p10 - c.load_kw, c.load_kw - w.p90) AS miss
      FROM clean c JOIN wide w USING (series_id, ts) WHERE w.p10 IS NOT NULL AND w.p90 IS NOT NULL),
q AS (SELECT *, greatest(coalesce(quantile_cont(miss, 0.8) OVER (
        PARTITION BY series_id ORDER BY ts RANGE BETWEEN INTERVAL 12945 MINUTE PRECEDING AND INTERVAL 2880 MINUTE PRECEDING), 0), 0) AS widen_kw FROM r)
SELECT series_id, ts, load_kw, widen_kw, p10 - widen_kw AS p10_adj, p90 + widen_kw AS p90_adj,
       load_kw BETWEEN p10 AND p90 AS was_inside, load_kw BETWEEN p10 - widen_kw AND p90 + widen_kw AS is_inside
FROM q
"""

ROLLING_MODEL_CHOICE_SQL = f"""WITH {_BASE},
s AS (SELECT w.series_id, w.ts, CAST(w.ts AS DATE) AS date, CAST(hour(w.ts) BETWEEN 18 AND 21 AS INT) AS is_peak_hour,
             w.q667, w.q75, w.mse, c.load_kw
      FROM wide w LEFT JOIN clean c USING (series_id, ts) WHERE w.q667 IS NOT NULL),
m AS (SELECT series_id, date, is_peak_hour, load_kw AS y, unnest([q667, q75, mse]) AS f, unnest(['q667', 'q75', 'mse']) AS model,
             unnest([1, 2, 3]) AS rank
      FROM s WHERE load_kw IS NOT NULL AND q75 IS NOT NULL AND mse IS NOT NULL),
e AS (SELECT series_id, date, is_peak_hour, model, rank, sum(greatest(y - f, 0) * 0.25) AS u, sum(greatest(f - y, 0) * 0.25) AS o
      FROM m GROUP BY ALL),
p AS (SELECT t.tariff, d.series_id, d.date, d.is_peak_hour, e.model, e.rank, sum(t.c_under * e.u + t.c_over * e.o) AS cost
      FROM (SELECT DISTINCT series_id, date, is_peak_hour FROM s) d
      JOIN e ON e.series_id = d.series_id AND e.is_peak_hour = d.is_peak_hour AND date_diff('day', e.date, d.date) BETWEEN 2 AND 8
      JOIN tariff_bands t ON t.is_peak_hour = d.is_peak_hour GROUP BY ALL),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY tariff, series_id, date, is_peak_hour ORDER BY cost, rank) = 1),
r AS (SELECT t.tariff, s.series_id, s.ts, s.is_peak_hour, coalesce(b.model, 'q667') AS chosen_model, s.q667, s.q75, s.mse, s.load_kw
      FROM s CROSS JOIN (SELECT DISTINCT tariff FROM tariff_bands) t
      LEFT JOIN b ON b.tariff = t.tariff AND b.series_id = s.series_id AND b.date = s.date AND b.is_peak_hour = s.is_peak_hour)
SELECT tariff, series_id, ts, is_peak_hour, chosen_model,
       coalesce(CASE chosen_model WHEN 'q75' THEN q75 WHEN 'mse' THEN mse END, q667) AS forecast_kw, load_kw
FROM r
"""
