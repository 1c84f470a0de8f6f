"""Backtest scoring: forecasts against actuals, priced by tariff.

Forecasts are kept long, (series_id, model, ts, forecast_kw), so every model
is scored by one aggregate keyed by (series_id, model) rather than one pass
per model. The tariff table is a small dimension keyed by (tariff, band).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.config import CANDIDATE_ORDER, DEFAULT_SPEC, MODEL_TAUS, SeriesSpec
from wattcast.functions.money import flat_penalty, optimal_tau, over_kwh, pinball, under_kwh
from wattcast.functions.time import is_peak_hour
from wattcast.operators.profiles import safe_ratio


def pairs(clean: DataFrame, forecasts: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast rows matched with clean actuals on (series_id, ts): y, f and the peak band."""
    k, t, v = spec.key, spec.time, spec.value
    return (forecasts.select(k, "model", t, F.col("forecast_kw").alias("f"))
            .join(clean.select(k, t, F.col(v).alias("y")), [k, t], "inner")
            .withColumn("is_peak_hour", is_peak_hour(F.col(t), spec)))


def align_to_actuals(actuals: DataFrame, forecasts: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Every model's forecast on every actual slot of its series: (series_id, model, ts, y, f, padded).

    A forecast that stops early is padded with its last earlier value; slots
    before a model's first forecast stay unpaired, and forecasts for slots
    with no actual are cut. The padding is a running last-non-null per
    (series, model) in time order, so it needs one sort per series and model.
    """
    k, t, v = spec.key, spec.time, spec.value
    models = forecasts.select(k, "model").distinct()
    grid = actuals.select(k, t, F.col(v).alias("y")).join(models, k)
    joined = grid.join(forecasts.select(k, "model", t, F.col("forecast_kw").alias("_f")), [k, "model", t], "left")
    running = Window.partitionBy(k, "model").orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (joined.withColumn("f", F.last("_f", ignorenulls=True).over(running))
            .withColumn("padded", F.col("_f").isNull() & F.col("f").isNotNull())
            .filter(F.col("f").isNotNull())
            .withColumn("is_peak_hour", is_peak_hour(F.col(t), spec))
            .select(k, "model", t, "y", "f", "padded", "is_peak_hour"))


def score_columns(spec: SeriesSpec = DEFAULT_SPEC) -> list[Column]:
    """Money and error aggregates over (y, f) pairs, unrounded."""
    y, f = F.col("y"), F.col("f")
    pen = flat_penalty(y, f, spec)
    peak = F.col("is_peak_hour") == 1
    e = y - f
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(under_kwh(y, f, spec)).alias("under_kwh"),
        F.sum(over_kwh(y, f, spec)).alias("over_kwh"),
        F.sum(pen).alias("total_penalty"),
        F.sum(F.when(peak, pen).otherwise(F.lit(0.0))).alias("peak_penalty"),
        F.sum(F.when(~peak, pen).otherwise(F.lit(0.0))).alias("offpeak_penalty"),
        (safe_ratio(F.avg(f) - F.avg(y), F.avg(y)) * 100).alias("bias_pct"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.percentile(F.abs(e), 0.95).alias("p95_abs_error"),
        F.when(F.var_pop(y) != 0, 1 - F.avg(e * e) / F.var_pop(y)).alias("r2"),
    ]


def scorecard(paired: DataFrame, keys, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return paired.groupBy(*keys).agg(*score_columns(spec))


def zone_slots(clean_rows: DataFrame, forecasts: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Load and forecast summed per (zone_code, model, ts) over the same series, with the penalty of its pairs one by one.

    zone_kw is the load of all the zone's series in that slot, with or without a forecast.
    """
    k, t, v = spec.key, spec.time, spec.value
    y, f = F.col(v), F.col("forecast_kw")
    paired = forecasts.select(k, "model", t, "forecast_kw").join(clean_rows.select(k, t, v, "zone_code"), [k, t])
    summed = paired.groupBy("zone_code", "model", t).agg(F.count("*").alias("n_series"), F.sum(y).alias("y"), F.sum(f).alias("f"),
                                                         F.sum(flat_penalty(y, f, spec)).alias("series_penalty"))
    zones = clean_rows.groupBy("zone_code", t).agg(F.sum(v).alias("zone_kw"))
    return summed.join(zones.withColumnsRenamed({"zone_code": "_zone", t: "_ts"}), F.col("zone_code").eqNullSafe(F.col("_zone")) & (F.col(t) == F.col("_ts"))).drop("_zone", "_ts")


def zone_scorecard(slots: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Score `zone_slots`: errors of a zone's series cancel before they are priced."""
    card = slots.withColumn("is_peak_hour", is_peak_hour(F.col(spec.time), spec)).groupBy("zone_code", "model").agg(
        *score_columns(spec), F.sum("series_penalty").alias("series_penalty"), safe_ratio(F.sum("y"), F.sum("zone_kw")).alias("covered_share"))
    return card.select("zone_code", "model", F.col("n_rows").alias("n_slots"), "total_penalty", "peak_penalty", "offpeak_penalty",
                       "series_penalty", "bias_pct", "rmse", "covered_share")


def tou_penalty(paired: DataFrame, tariffs: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Penalty of each (series, model) under every tariff, split by band.

    Energy is summed per band first (both bands always present), then priced
    by an equi-join on the band against the tariff table.
    """
    k = spec.key
    y, f = F.col("y"), F.col("f")
    peak = F.col("is_peak_hour") == 1
    kwh = paired.groupBy(k, "model").agg(
        F.sum(F.when(peak, under_kwh(y, f, spec)).otherwise(0.0)).alias("u1"),
        F.sum(F.when(peak, over_kwh(y, f, spec)).otherwise(0.0)).alias("o1"),
        F.sum(F.when(~peak, under_kwh(y, f, spec)).otherwise(0.0)).alias("u0"),
        F.sum(F.when(~peak, over_kwh(y, f, spec)).otherwise(0.0)).alias("o0"))
    bands = kwh.select(k, "model", F.explode(F.array(
        F.struct(F.lit(1).alias("is_peak_hour"), F.col("u1").alias("u"), F.col("o1").alias("o")),
        F.struct(F.lit(0).alias("is_peak_hour"), F.col("u0").alias("u"), F.col("o0").alias("o")))).alias("b")) \
        .select(k, "model", "b.*")
    priced = bands.join(F.broadcast(tariffs), "is_peak_hour", "inner") \
        .withColumn("pen", F.col("c_under") * F.col("u") + F.col("c_over") * F.col("o"))
    out = priced.groupBy(k, "model", "tariff").agg(
        F.sum(F.when(F.col("is_peak_hour") == 1, F.col("pen")).otherwise(0.0)).alias("peak_penalty"),
        F.sum(F.when(F.col("is_peak_hour") == 0, F.col("pen")).otherwise(0.0)).alias("offpeak_penalty"))
    return out.select(k, "model", "tariff", (F.col("peak_penalty") + F.col("offpeak_penalty")).alias("total_penalty"),
                      "peak_penalty", "offpeak_penalty")


def tariff_shock(tou: DataFrame, base: str = "flat", alt: str = "peak", spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    k = spec.key
    out = tou.groupBy(k, "model").agg(
        F.max(F.when(F.col("tariff") == base, F.col("total_penalty"))).alias("flat_total"),
        F.max(F.when(F.col("tariff") == alt, F.col("total_penalty"))).alias("peak_tariff_total"))
    shock = F.col("peak_tariff_total") - F.col("flat_total")
    return out.withColumn("shock", shock).withColumn("shock_pct", safe_ratio(shock, F.col("flat_total")) * 100)


def optimal_quantile(tariffs: DataFrame) -> DataFrame:
    return tariffs.select("tariff", "is_peak_hour", optimal_tau(F.col("c_under"), F.col("c_over")).alias("tau"))


def candidate_rank(model: Column) -> Column:
    """Tie-break order: the fixed model order first, then other names alphabetically."""
    pos = F.array_position(F.array(*[F.lit(m) for m in CANDIDATE_ORDER]), model)
    return F.struct(F.when(pos > 0, pos).otherwise(F.lit(len(CANDIDATE_ORDER) + 1)).alias("p"), model.alias("m"))


def common_slot_totals(clean: DataFrame, forecasts: DataFrame, naive: DataFrame,
                       spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Flat totals of each issued model and the naive forecast on the slots where all have a value."""
    k, t = spec.key, spec.time
    issued = pairs(clean, forecasts, spec)
    n_models = forecasts.groupBy(k).agg(F.count_distinct("model").alias("n_models"))
    naive_rows = naive.select(k, t, F.lit("naive").alias("model"), F.col("forecast_kw").alias("f"),
                              F.col(spec.value).alias("y"), is_peak_hour(F.col(t), spec).alias("is_peak_hour"))
    cands = issued.unionByName(naive_rows)
    w = Window.partitionBy(k, t)
    complete = (cands.join(n_models, k, "inner")
                .withColumn("_n", F.count(F.lit(1)).over(w))
                .withColumn("_naive", F.max((F.col("model") == "naive").cast("int")).over(w))
                .filter((F.col("_n") == F.col("n_models") + 1) & (F.col("_naive") == 1)))
    return complete.groupBy(k, "model").agg(F.sum(flat_penalty(F.col("y"), F.col("f"), spec)).alias("total"))


def saving_vs_baseline(totals: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    w = Window.partitionBy(spec.key)
    naive_total = F.max(F.when(F.col("model") == "naive", F.col("total"))).over(w)
    saving = naive_total - F.col("total")
    return totals.select(spec.key, "model", "total", saving.alias("saving_vs_naive"),
                         (safe_ratio(saving, naive_total) * 100).alias("saving_vs_naive_pct"),
                         (F.max("total").over(w) - F.col("total")).alias("saving_vs_worst"))


def best_worst(totals: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    r = candidate_rank(F.col("model"))
    best = F.min(F.struct(F.col("total"), r, F.col("model").alias("name")))
    worst = F.min(F.struct((-F.col("total")).alias("neg"), r, F.col("model").alias("name"), F.col("total")))
    return (totals.groupBy(spec.key).agg(best.alias("b"), worst.alias("w"))
            .select(spec.key, F.col("b.name").alias("best_model"), F.col("b.total").alias("best_total"),
                    F.col("w.name").alias("worst_model"), F.col("w.total").alias("worst_total")))


def model_tau(model: Column) -> Column:
    expr = None
    for m, tau in MODEL_TAUS.items():
        expr = F.when(model == m, F.lit(tau)) if expr is None else expr.when(model == m, F.lit(tau))
    return expr


def quantile_calibration(paired: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    tau = model_tau(F.col("model"))
    return (paired.withColumn("tau", tau).groupBy(spec.key, "model")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("y") <= F.col("f")).cast("double")).alias("share_below"),
                 F.first("tau").alias("tau"), F.avg(pinball(F.col("y"), F.col("f"), F.col("tau"))).alias("pinball")))
