"""Forecast strategies built from issued quantile forecasts: peak hybrid, bands with fallbacks,
bias correction, the tariff what-if and its audit.

Inputs are the wide per-slot forecasts (one column per model), which come from
a single aggregate of the long forecast table keyed by (series_id, ts).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.config import DEFAULT_SPEC, FALLBACK_FACTORS, Q60_SCALE, STRATEGIES, SeriesSpec
from wattcast.functions.money import over_kwh, under_kwh
from wattcast.functions.time import is_peak_hour, slot_of_day
from wattcast.operators.profiles import safe_ratio
from wattcast.operators.series import slot_number

PEAK_TAU = 0.75
BASE_TAU = 0.667


def peak_hybrid(wide: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """q75 in peak slots and q667 elsewhere; a missing q75 at peak falls back to 1.0 x q667."""
    k, t = spec.key, spec.time
    peak = is_peak_hour(F.col(t), spec)
    fallback = (peak == 1) & F.col("q75").isNull()
    hybrid = F.when((peak == 1) & F.col("q75").isNotNull(), F.col("q75")).otherwise(
        F.col("q667") * FALLBACK_FACTORS["q75"])
    used = F.when((peak == 1) & F.col("q75").isNotNull(), F.lit(PEAK_TAU)).otherwise(F.lit(BASE_TAU))
    return (wide.filter(F.col("q667").isNotNull())
            .select(k, t, peak.alias("is_peak_hour"), hybrid.alias("hybrid_kw"), used.alias("quantile_used"),
                    fallback.alias("used_fallback")))


def tariff_prices(tariffs: DataFrame) -> DataFrame:
    """Both bands of every tariff; a band without a price costs nothing."""
    bands = tariffs.select("tariff").distinct().withColumn("is_peak_hour", F.explode(F.array(F.lit(0), F.lit(1))))
    return bands.join(tariffs, ["tariff", "is_peak_hour"], "left").fillna(0.0, ["c_under", "c_over"])


def rolling_choice(clean: DataFrame, wide: DataFrame, tariffs: DataFrame, candidates=("q667", "q75", "mse"), first_day: int = 8,
                   last_day: int = 2, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per tariff, series, date and band the candidate that cost least from `first_day` to `last_day` days before.

    Only slots with a reading and all candidates count; ties, and dates without such slots, go to the earlier
    candidate. Energies are summed per date before they meet the tariffs. Every slot with a value of the first
    candidate is returned with its chosen forecast, its reading (null if absent) and its prices.
    """
    k, t, v = spec.key, spec.time, spec.value
    day = [k, "day_no", "is_peak_hour"]
    slots = (wide.where(F.col(candidates[0]).isNotNull()).select(k, t, *candidates).join(clean.select(k, t, v), [k, t], "left")
             .withColumn("is_peak_hour", is_peak_hour(F.col(t), spec)).withColumn("day_no", F.unix_date(F.to_date(t))))
    y, complete = F.col(v), F.col(v).isNotNull()
    for name in candidates:
        complete &= F.col(name).isNotNull()
    energies = [F.sum(F.when(complete, energy(y, F.col(name), spec))).alias(f"{side}_{name}")
                for name in candidates for side, energy in (("under", under_kwh), ("over", over_kwh))]
    recent = Window.partitionBy(k, "is_peak_hour").orderBy("day_no").rangeBetween(-first_day, -last_day)
    daily = slots.groupBy(*day).agg(*energies)
    sums = daily.select(*day, *(F.coalesce(F.sum(name).over(recent), F.lit(0.0)).alias(name) for name in daily.columns[3:]))
    costs = [F.struct((F.col("c_under") * F.col(f"under_{name}") + F.col("c_over") * F.col(f"over_{name}")).alias("cost"),
                      F.lit(i).alias("rank"), F.lit(name).alias("model")) for i, name in enumerate(candidates)]
    # A tariff has one row per band.
    choices = sums.join(F.broadcast(tariff_prices(tariffs)), "is_peak_hour").select(
        *day, "tariff", "c_under", "c_over", F.array_min(F.array(*costs))["model"].alias("chosen_model"))
    chosen = F.coalesce(*(F.when(F.col("chosen_model") == name, F.col(name)) for name in candidates), candidates[0])
    return slots.join(choices, day).withColumn("forecast_kw", chosen).drop("day_no")


def floor_and_fallback(wide: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Complete non-negative q667, q75, p10 and p90 per slot; missing models are scaled q667."""
    k, t = spec.key, spec.time
    cols, filled = [], []
    for m in ("q75", "p10", "p90"):
        cols.append(F.greatest(F.coalesce(F.col(m), F.col("q667") * FALLBACK_FACTORS[m]), F.lit(0.0)).alias(m))
        filled.append(F.col(m).isNull().cast("int"))
    n_filled = (filled[0] + filled[1] + filled[2]).cast("int")
    return (wide.filter(F.col("q667").isNotNull())
            .select(k, t, F.greatest(F.col("q667"), F.lit(0.0)).alias("q667"), *cols, n_filled.alias("n_filled")))


def peak_rows(clean: DataFrame, wide: DataFrame, hybrid: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Peak slots with a clean actual, a q667 value and a hybrid value."""
    k, t, v = spec.key, spec.time, spec.value
    return (clean.select(k, t, F.col(v).alias("y"))
            .join(wide.select(k, t, "q667").filter(F.col("q667").isNotNull()), [k, t], "inner")
            .join(hybrid.select(k, t, "hybrid_kw"), [k, t], "inner")
            .filter(is_peak_hour(F.col(t), spec) == 1))


def peak_strategy_saving(rows: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    y = F.col("y")
    q = 4.0 * under_kwh(y, F.col("q667"), spec) + 2.0 * over_kwh(y, F.col("q667"), spec)
    h = 4.0 * under_kwh(y, F.col("hybrid_kw"), spec) + 2.0 * over_kwh(y, F.col("hybrid_kw"), spec)
    out = rows.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(q).alias("q667_peak_penalty"),
                                     F.sum(h).alias("hybrid_peak_penalty"))
    saving = F.col("q667_peak_penalty") - F.col("hybrid_peak_penalty")
    return out.withColumn("saving", saving).withColumn(
        "saving_pct", safe_ratio(saving, F.col("q667_peak_penalty")) * 100)


def peak_slot_profile(rows: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return rows.groupBy(spec.key, slot_of_day(F.col(spec.time), spec).alias("slot")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("y").alias("mean_actual"), F.avg("q667").alias("mean_q667"),
        F.avg("hybrid_kw").alias("mean_hybrid"))


def band_rows(clean: DataFrame, wide: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    k, t, v = spec.key, spec.time, spec.value
    return (clean.select(k, t, v).join(wide.select(k, t, "p10", "p90"), [k, t], "inner")
            .filter(F.col("p10").isNotNull() & F.col("p90").isNotNull()))


def interval_coverage(rows: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    y = F.col(spec.value)
    return rows.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(((y >= F.col("p10")) & (y <= F.col("p90"))).cast("double")).alias("coverage"),
        F.avg(F.col("p90") - F.col("p10")).alias("mean_width"),
        F.count_if(y < F.col("p10")).alias("n_below"), F.count_if(y > F.col("p90")).alias("n_above"))


def recalibrated_bands(rows: DataFrame, quantile: float = 0.8, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """`band_rows` with the band widened by what load lately missed it by.

    The widening is the quantile of the misses (negative inside the band) of the series' slots
    between two and nine days earlier, by time, and never negative. Series are cut into spans of
    eight weeks that also hold the nine days before them, so a task sees a bounded number of rows.
    """
    k, t, v = spec.key, spec.time, spec.value
    span, shift, width = 56 * spec.slots_per_day, spec.horizon_slots, spec.rolling_width
    y = F.col(v)
    numbered = rows.select(k, t, v, "p10", "p90", F.greatest(F.col("p10") - y, y - F.col("p90")).alias("miss"), slot_number(F.col(t), spec).alias("slot_no"))
    own, later = F.floor(F.col("slot_no") / span), F.floor((F.col("slot_no") + shift + width - 1) / span)
    spans = numbered.withColumn("span", F.explode(F.sequence(own, later))).withColumn("is_own", F.col("span") == own)

    def widen(group: pd.DataFrame) -> pd.DataFrame:
        misses = pd.Series(group["miss"].to_numpy(), index=group["slot_no"].to_numpy())
        grid = misses.reindex(range(int(misses.index.min()), int(misses.index.max()) + 1))
        recent = grid.rolling(width, min_periods=1).quantile(quantile).shift(shift)
        found = group[group["is_own"]]
        return found[[k, t, v, "p10", "p90"]].assign(widen_kw=recent.reindex(found["slot_no"]).fillna(0.0).clip(lower=0.0).to_numpy())

    schema = T.StructType([*(numbered.schema[name] for name in (k, t, v, "p10", "p90")), T.StructField("widen_kw", T.DoubleType())])
    wide = spans.groupBy(k, "span").applyInPandas(widen, schema).withColumns({"p10_adj": F.col("p10") - F.col("widen_kw"), "p90_adj": F.col("p90") + F.col("widen_kw")})
    return wide.select(k, t, v, "widen_kw", "p10_adj", "p90_adj", y.between(F.col("p10"), F.col("p90")).alias("was_inside"),
                       y.between(F.col("p10_adj"), F.col("p90_adj")).alias("is_inside"))


def band_exceedances(rows: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    y = F.col(spec.value)
    side = F.when(y < F.col("p10"), F.lit("below")).when(y > F.col("p90"), F.lit("above"))
    excess = F.when(y < F.col("p10"), F.col("p10") - y).otherwise(y - F.col("p90"))
    return (rows.withColumn("side", side).filter(F.col("side").isNotNull())
            .select(spec.key, spec.time, spec.value, "p10", "p90", "side", excess.alias("excess_kw")))


def quantile_crossing(wide: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    full = wide.filter(F.col("p10").isNotNull() & F.col("q667").isNotNull() & F.col("q75").isNotNull()
                       & F.col("p90").isNotNull())
    cross = (F.col("p10") > F.col("q667")) | (F.col("q667") > F.col("q75")) | (F.col("q75") > F.col("p90"))
    out = full.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n_slots"), F.count_if(cross).alias("n_crossing"),
                                     F.min(F.when(cross, F.col(spec.time))).alias("first_crossing_ts"))
    return out.filter(F.col("n_crossing") > 0)


def bias_window(latest: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: the mse targets split in an earlier half (the bias window) and the rest.

    Returns (series_id, ts, in_window). With an odd count the middle slot goes
    to the window.
    """
    k = spec.key
    mse = latest.filter(F.col("model") == "mse").select(k, spec.time).distinct()
    w = Window.partitionBy(k).orderBy(spec.time)
    n = F.count(F.lit(1)).over(Window.partitionBy(k))
    return (mse.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
            .withColumn("in_window", F.col("_rn") <= F.ceil(F.col("_n") / 2))
            .select(k, spec.time, "in_window"))


def bias_estimate(clean: DataFrame, latest: DataFrame, windows: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """mean(y - f_mse) over the bias window per series; 0.0 when there is no pair."""
    k, t, v = spec.key, spec.time, spec.value
    mse = latest.filter(F.col("model") == "mse").select(k, t, F.col("forecast_kw").alias("f"))
    in_win = windows.filter("in_window").join(mse, [k, t], "inner")
    paired = in_win.join(clean.select(k, t, F.col(v).alias("y")), [k, t], "left")
    has = F.col("y").isNotNull()
    out = paired.groupBy(k).agg(F.count_if(has).alias("n_rows"), F.avg(F.when(has, F.col("y") - F.col("f"))).alias("b"))
    series = windows.select(k).distinct()
    return (series.join(out, k, "left")
            .select(k, F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("b", F.lit(0.0)).alias("bias")))


def corrected_strategies(clean: DataFrame, wide: DataFrame, hybrid: DataFrame, windows: DataFrame,
                         bias: DataFrame, naive: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Seven candidate forecasts per test slot (after each series' bias window)."""
    k, t, v = spec.key, spec.time, spec.value
    test = windows.filter(~F.col("in_window")).select(k, t)
    rows = (test.join(wide.select(k, t, "mse", "q667").filter(F.col("q667").isNotNull()), [k, t], "inner")
            .join(hybrid.select(k, t, "hybrid_kw"), [k, t], "left")
            .join(bias.select(k, "bias"), k, "left")
            .join(clean.select(k, t, v), [k, t], "left")
            .join(naive.select(k, t, F.col("forecast_kw").alias("naive")), [k, t], "left"))
    zero = F.lit(0.0)
    b = F.coalesce(F.col("bias"), zero)
    mse_raw = F.greatest(F.col("mse"), zero)
    q_raw = F.greatest(F.col("q667"), zero)
    h_raw = F.greatest(F.col("hybrid_kw"), zero)
    return rows.select(
        k, t, v, is_peak_hour(F.col(t), spec).alias("is_peak_hour"), "naive",
        mse_raw.alias("mse_raw"), q_raw.alias("q667_raw"), h_raw.alias("hybrid_raw"),
        F.greatest(mse_raw + b, zero).alias("mse_corr"),
        F.greatest(q_raw * Q60_SCALE + b, zero).alias("q60_corr"),
        F.greatest(h_raw + b, zero).alias("hybrid_corr"))


def tariff_what_if(strategies: DataFrame, tariffs: DataFrame, base: str = "flat", alt: str = "peak",
                   spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Score every strategy under two tariffs per series, with error statistics and the winner."""
    k, v = spec.key, spec.value
    stack = F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(s).alias("strategy"), F.col(s).alias("f"))
                                for i, s in enumerate(STRATEGIES)]))
    long = (strategies.filter(F.col(v).isNotNull())
            .select(k, F.col(v).alias("y"), "is_peak_hour", stack.alias("s")).select(k, "y", "is_peak_hour", "s.*")
            .filter(F.col("f").isNotNull()))
    rates = tariffs.groupBy("is_peak_hour").agg(
        *[F.max(F.when(F.col("tariff") == name, F.col(c))).alias(f"{c}_{name}")
          for name in (base, alt) for c in ("c_under", "c_over")])
    y, f = F.col("y"), F.col("f")
    u, o = under_kwh(y, f, spec), over_kwh(y, f, spec)
    peak = F.col("is_peak_hour") == 1
    priced = long.join(F.broadcast(rates), "is_peak_hour", "left")

    def charge(name):
        return F.coalesce(F.col(f"c_under_{name}") * u + F.col(f"c_over_{name}") * o, F.lit(0.0))

    e = y - f
    out = priced.groupBy(k, "pos", "strategy").agg(
        F.sum(charge(base)).alias("flat_total"),
        F.sum(F.when(peak, charge(base)).otherwise(0.0)).alias("flat_peak"),
        F.sum(F.when(~peak, charge(base)).otherwise(0.0)).alias("flat_offpeak"),
        F.sum(charge(alt)).alias("peak_total"),
        F.sum(F.when(peak, charge(alt)).otherwise(0.0)).alias("peak_peak"),
        F.sum(F.when(~peak, charge(alt)).otherwise(0.0)).alias("peak_offpeak"),
        (safe_ratio(F.avg(f) - F.avg(y), F.avg(y)) * 100).alias("bias_pct"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.percentile(F.abs(e), 0.95).alias("p95_abs_error"))
    best = F.row_number().over(Window.partitionBy(k).orderBy("peak_total", "pos")) == 1
    return out.select(k, "strategy", "flat_total", "flat_peak", "flat_offpeak", "peak_total", "peak_peak",
                      "peak_offpeak", (F.col("peak_total") - F.col("flat_total")).alias("shock"), "bias_pct",
                      "rmse", "p95_abs_error", best.alias("is_best"))


def forecast_audit(strategies: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    k, v = spec.key, spec.value
    out = strategies.groupBy(k).agg(
        F.count(F.lit(1)).alias("n_slots"), F.count_if(F.col("is_peak_hour") == 1).alias("n_peak"),
        F.count_if(F.col("is_peak_hour") == 0).alias("n_offpeak"), F.avg(v).alias("mean_actual"),
        F.avg("mse_raw").alias("mean_mse_raw"), F.avg("mse_corr").alias("mean_mse_corr"),
        F.count_if(F.col(v).isNull()).alias("n_missing_actual"),
        F.count_if(F.col("mse_raw").isNull()).alias("_n_null_mse"))
    return out.withColumn("ok", (F.col("n_slots") > 0) & (F.col("_n_null_mse") == 0)).drop("_n_null_mse")


def residual_quantile_forecast(clean: DataFrame, latest: DataFrame, windows: DataFrame, taus=(2.0 / 3.0, 0.75),
                               spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """A mean forecast plus the tau-quantile of its bias-window residuals per series and band.

    The residual quantiles are exact grouped percentiles per (series, band);
    they hold one group's window residuals, which is bounded by the window length.
    A band without residuals gets a null forecast.
    """
    k, t, v = spec.key, spec.time, spec.value
    mse = latest.filter(F.col("model") == "mse").select(k, t, F.col("forecast_kw").alias("f"))
    rows = (windows.join(mse, [k, t], "inner")
            .withColumn("is_peak_hour", is_peak_hour(F.col(t), spec)))
    dev = rows.filter("in_window").join(clean.select(k, t, F.col(v).alias("y")), [k, t], "inner")
    q = F.percentile(F.col("y") - F.col("f"), F.array(*[F.lit(x) for x in taus]))
    offsets = dev.groupBy(k, "is_peak_hour").agg(q.alias("_r"))
    test = rows.filter(~F.col("in_window")).join(offsets, [k, "is_peak_hour"], "left")
    per_tau = F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in taus]).alias("tau"),
                                     F.coalesce(F.col("_r"), F.array(*[F.lit(None).cast("double") for _ in taus]))
                                     .alias("r")))
    return (test.select(k, t, "f", per_tau.alias("z"))
            .select(k, t, F.col("z.tau").alias("tau"),
                    F.when(F.col("z.r").isNotNull(), F.greatest(F.col("f") + F.col("z.r"), F.lit(0.0))).alias("forecast_kw")))
