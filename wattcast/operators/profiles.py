"""Load profiles of each series: daily, intraday, weekday, monthly, day type, weather correlation,
and zone aggregates.

All are hash aggregates keyed by series (or zone) and a calendar part, so
they combine map-side before the shuffle; second-level statistics (peak month,
strongest driver, daily peak) are windows over at most a few hundred rows per
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, WEATHER_MEASURES, SeriesSpec
from wattcast.functions.time import day_of_week, is_peak_hour, slot_of_day, split_label

DAY_TYPES = ("Public Holiday", "Weekend", "Normal Weekday")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def daily_mean(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily mean load over a complete calendar per series; empty days have n_rows 0 and a null mean."""
    k, t, v = spec.key, spec.time, spec.value
    daily = clean.groupBy(k, F.to_date(t).alias("date")).agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"), F.avg(v).alias("mean_load"))
    bounds = daily.groupBy(k).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(k, F.explode(F.sequence("lo", "hi")).alias("date"))
    return (days.join(daily, [k, "date"], "left")
            .select(k, "date", F.coalesce("n_rows", F.lit(0)).cast("int").alias("n_rows"), "mean_load",
                    split_label(F.col("date").cast("timestamp_ntz"), spec).alias("split")))


def intraday(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    k, t, v = spec.key, spec.time, spec.value
    return clean.groupBy(k, slot_of_day(F.col(t), spec).alias("slot")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(v).alias("mean_load"))


def peak_to_trough(profile: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean of evening slot means over mean of overnight slot means (averages of slot means)."""
    p_lo, p_hi = spec.profile_peak_slots
    t_lo, t_hi = spec.profile_trough_slots
    peak = F.avg(F.when(F.col("slot").between(p_lo, p_hi), F.col("mean_load")))
    trough = F.avg(F.when(F.col("slot").between(t_lo, t_hi), F.col("mean_load")))
    return (profile.groupBy(spec.key).agg(peak.alias("peak_mean"), trough.alias("trough_mean"))
            .withColumn("ratio", safe_ratio(F.col("peak_mean"), F.col("trough_mean"))))


def weekday(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean per weekday (Monday = 0) and the weekend gap from the day means, repeated per row."""
    k, t, v = spec.key, spec.time, spec.value
    days = clean.groupBy(k, day_of_week(F.col(t)).alias("day_of_week")).agg(F.avg(v).alias("mean_load"))
    w = Window.partitionBy(k)
    weekend = F.avg(F.when(F.col("day_of_week") >= 5, F.col("mean_load"))).over(w)
    workday = F.avg(F.when(F.col("day_of_week") < 5, F.col("mean_load"))).over(w)
    gap = (safe_ratio(weekend, workday) - 1) * 100
    return days.withColumn("weekend_gap_pct", gap)


def monthly(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean per calendar month (years pooled) and the peak month (ties to the lower month)."""
    k, t, v = spec.key, spec.time, spec.value
    months = clean.groupBy(k, F.month(t).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(v).alias("mean_load"))
    rank = F.row_number().over(Window.partitionBy(k).orderBy(F.col("mean_load").desc(), "month"))
    return months.withColumn("is_peak_month", rank == 1)


def pearson(y: str, x: str) -> Column:
    """Pairwise-complete Pearson r; null with a constant side or fewer than two pairs."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def weather_correlation(joined: DataFrame, measures=WEATHER_MEASURES, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """r between load and each weather measure per series, with the strongest measure flagged."""
    k, v = spec.key, spec.value
    aggs = []
    for m in measures:
        aggs += [F.regr_count(v, m).alias(f"n_{m}"), pearson(v, m).alias(f"r_{m}")]
    wide = joined.groupBy(k).agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(m).alias("measure"), F.col(f"n_{m}").alias("n_pairs"),
                 F.col(f"r_{m}").alias("r")) for i, m in enumerate(measures)]))
    long = wide.select(k, stack.alias("s")).select(k, "s.*")
    rank = F.row_number().over(Window.partitionBy(k).orderBy(F.abs("r").desc_nulls_last(), "pos"))
    return (long.withColumn("is_strongest", F.col("r").isNotNull() & (rank == 1))
            .select(k, "measure", "n_pairs", "r", "is_strongest"))


def day_type(ts: Column, is_holiday: Column) -> Column:
    """'Public Holiday' over 'Weekend' over 'Normal Weekday'."""
    return (F.when(is_holiday, F.lit(DAY_TYPES[0]))
            .when(day_of_week(ts) >= 5, F.lit(DAY_TYPES[1])).otherwise(F.lit(DAY_TYPES[2])))


def with_day_type(clean: DataFrame, holidays: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Tag rows with their day type; the holiday dimension is bounded by calendar days and broadcast."""
    hol = holidays.select(F.col("holiday_date").alias("_d"), F.lit(True).alias("_hol"))
    rows = clean.join(F.broadcast(hol), F.to_date(spec.time) == F.col("_d"), "left")
    return rows.withColumn("day_type", day_type(F.col(spec.time), F.coalesce("_hol", F.lit(False)))) \
        .drop("_d", "_hol")


def day_type_profile(clean: DataFrame, holidays: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    k, t, v = spec.key, spec.time, spec.value
    rows = with_day_type(clean, holidays, spec)
    names = ("holiday_mean", "weekend_mean", "weekday_mean")
    aggs = [F.avg(F.when(F.col("day_type") == d, F.col(v))).alias(n) for d, n in zip(DAY_TYPES, names)]
    return rows.groupBy(k, slot_of_day(F.col(t), spec).alias("slot")).agg(*aggs)


def holiday_effect(clean: DataFrame, holidays: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    k, v = spec.key, spec.value
    rows = with_day_type(clean, holidays, spec)
    out = rows.groupBy(k).agg(
        F.avg(F.when(F.col("day_type") == DAY_TYPES[0], F.col(v))).alias("holiday_mean"),
        F.avg(F.when(F.col("day_type") == DAY_TYPES[2], F.col(v))).alias("weekday_mean"))
    return out.withColumn("effect_pct", (safe_ratio(F.col("holiday_mean"), F.col("weekday_mean")) - 1) * 100)


def zone_coincident_load(clean_rows: DataFrame, zones: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Total zone load per slot with the zone's daily coincident peak (earliest slot on ties).

    clean_rows carries zone_code per reading. A hot zone is no problem: the
    (zone, ts) aggregate combines map-side, and the daily window sees at most
    one row per slot of a zone-day.
    """
    t, v = spec.time, spec.value
    per_slot = clean_rows.groupBy("zone_code", t).agg(
        F.count(F.lit(1)).alias("n_series"), F.sum(v).alias("total_kw"))
    w = Window.partitionBy("zone_code", F.to_date(t)).orderBy(F.col("total_kw").desc(), t)
    names = zones.select("zone_code", "zone_name")
    return (per_slot.withColumn("is_daily_peak", F.row_number().over(w) == 1)
            .join(F.broadcast(names), "zone_code", "left")
            .select("zone_code", "zone_name", t, "n_series", "total_kw", "is_daily_peak"))


def zone_daily_energy(clean_rows: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily energy per zone in MWh and its peak-hour share.

    Summed first per (zone, date, series), so counting series needs no distinct.
    """
    t, v, k = spec.time, spec.value, spec.key
    peak = is_peak_hour(F.col(t), spec) == 1
    per_series = clean_rows.groupBy("zone_code", F.to_date(t).alias("date"), k).agg(
        F.sum(v).alias("kw"), F.sum(F.when(peak, F.col(v)).otherwise(F.lit(0.0))).alias("peak_kw"))
    out = per_series.groupBy("zone_code", "date").agg(
        F.count(F.lit(1)).alias("n_series"), (F.sum("kw") * spec.slot_hours / 1000.0).alias("energy_mwh"),
        (F.sum("peak_kw") * spec.slot_hours / 1000.0).alias("peak_energy_mwh"))
    return out.withColumn("peak_share", safe_ratio(F.col("peak_energy_mwh"), F.col("energy_mwh")))
