"""Regime eras: tagging, era levels, the structural break and its distributions.

Eras form a tiny dimension (a handful of rows), so tagging is a broadcast
range join; each row is compared with every era and may land in several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.config import BREAK_ERAS, DEFAULT_SPEC, REGIME_ERAS, SeriesSpec
from wattcast.operators.profiles import daily_mean, safe_ratio

BREAK_NAMES = tuple(name for name, _, _ in BREAK_ERAS)


def eras_frame(spark: SparkSession, eras=REGIME_ERAS) -> DataFrame:
    schema = T.StructType([
        T.StructField("era", T.StringType()), T.StructField("start", T.TimestampNTZType()),
        T.StructField("end", T.TimestampNTZType()), T.StructField("start_exclusive", T.BooleanType()),
        T.StructField("end_exclusive", T.BooleanType())])
    rows = [(e.name, e.start, e.end, e.start_exclusive, e.end_exclusive) for e in eras]
    return spark.createDataFrame(rows, schema)


def tag_eras(clean: DataFrame, eras: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (slot, era containing it)."""
    t = F.col(spec.time)
    after_start = F.col("start").isNull() | F.when(F.col("start_exclusive"), t > F.col("start")).otherwise(
        t >= F.col("start"))
    before_end = F.col("end").isNull() | F.when(F.col("end_exclusive"), t < F.col("end")).otherwise(
        t <= F.col("end"))
    return (clean.join(F.broadcast(eras), after_start & before_end, "inner")
            .select(spec.key, spec.time, "era", spec.value))


def era_levels(tagged: DataFrame, names=("pre_covid", "covid", "post_covid"),
               spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    k, t, v = spec.key, spec.time, spec.value
    return (tagged.filter(F.col("era").isin(*names)).groupBy(k, "era")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(v).alias("mean_load"),
                 F.min(t).alias("first_ts"), F.max(t).alias("last_ts")))


def break_era(date_col, eras=BREAK_ERAS):
    """Label a date with its whole-month comparison era, or null."""
    expr = None
    for name, lo, hi in eras:
        cond = date_col.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_break_era(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return (clean.withColumn("era", break_era(F.to_date(spec.time)))
            .filter(F.col("era").isNotNull()))


def structural_break(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop of the shock era against the prior year and the share recovered afterwards."""
    k, v = spec.key, spec.value
    pre, during, post = BREAK_NAMES
    rows = with_break_era(clean, spec)
    means = rows.groupBy(k).agg(*[F.avg(F.when(F.col("era") == n, F.col(v))).alias(f"{n}_mean")
                                  for n in BREAK_NAMES])
    drop = F.col(f"{pre}_mean") - F.col(f"{during}_mean")
    rec = F.col(f"{post}_mean") - F.col(f"{during}_mean")
    return (means.withColumn("drop_kw", drop)
            .withColumn("drop_pct", safe_ratio(F.col("drop_kw"), F.col(f"{pre}_mean")) * 100)
            .withColumn("recovery_kw", rec)
            .withColumn("recovery_pct", safe_ratio(F.col("recovery_kw"), F.col("drop_kw")) * 100)
            .select(k, F.col(f"{pre}_mean").alias("pre_mean"), F.col(f"{during}_mean").alias("during_mean"),
                    F.col(f"{post}_mean").alias("post_mean"), "drop_kw", "drop_pct", "recovery_kw",
                    "recovery_pct"))


def era_month_distribution(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Box-plot statistics per (series, era, month).

    Quartiles are window aggregates over the group, so whiskers and outliers
    are counted on the same sorted partition without joining back.
    """
    k, t, v = spec.key, spec.time, spec.value
    rows = with_break_era(clean, spec).withColumn("month", F.month(t).cast("int"))
    w = Window.partitionBy(k, "era", "month")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    rows = (rows.withColumn("_q", q)
            .withColumn("_lo", F.col("_q")[0] - 1.5 * (F.col("_q")[2] - F.col("_q")[0]))
            .withColumn("_hi", F.col("_q")[2] + 1.5 * (F.col("_q")[2] - F.col("_q")[0])))
    inside = (F.col(v) >= F.col("_lo")) & (F.col(v) <= F.col("_hi"))
    return (rows.groupBy(k, "era", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.first(F.col("_q")[0]).alias("q1"),
                 F.first(F.col("_q")[1]).alias("median"), F.first(F.col("_q")[2]).alias("q3"),
                 F.min(F.when(inside, F.col(v))).alias("whisker_low"),
                 F.max(F.when(inside, F.col(v))).alias("whisker_high"),
                 F.count_if(~inside).alias("n_outliers")))


def era_hour_profile(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    k, t, v = spec.key, spec.time, spec.value
    pre, during, post = BREAK_NAMES
    rows = with_break_era(clean, spec)
    out = rows.groupBy(k, F.hour(t).cast("int").alias("hour")).agg(
        *[F.avg(F.when(F.col("era") == n, F.col(v))).alias(f"{n}_mean") for n in BREAK_NAMES])
    return (out.select(k, "hour", F.col(f"{pre}_mean").alias("pre_mean"),
                       F.col(f"{during}_mean").alias("during_mean"), F.col(f"{post}_mean").alias("post_mean"))
            .withColumn("deficit", F.col("pre_mean") - F.col("during_mean"))
            .withColumn("remaining_gap", F.col("pre_mean") - F.col("post_mean")))


def era_overlay(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily means of each era aligned by day number, where all three eras have that day."""
    k = spec.key
    pre, during, post = BREAK_NAMES
    days = (daily_mean(clean, spec).filter(F.col("n_rows") > 0)
            .withColumn("era", break_era(F.col("date"))).filter(F.col("era").isNotNull()))
    numbered = days.withColumn("day_no", (F.row_number().over(
        Window.partitionBy(k, "era").orderBy("date")) - 1).cast("int"))
    wide = numbered.groupBy(k, "day_no").agg(
        *[F.max(F.when(F.col("era") == n, F.col("mean_load"))).alias(f"{n}_mean") for n in BREAK_NAMES],
        F.count(F.lit(1)).alias("_n"))
    return (wide.filter(F.col("_n") == len(BREAK_NAMES))
            .select(k, "day_no", F.col(f"{pre}_mean").alias("pre_mean"),
                    F.col(f"{during}_mean").alias("during_mean"), F.col(f"{post}_mean").alias("post_mean"))
            .withColumn("gap_during", F.col("during_mean") - F.col("pre_mean"))
            .withColumn("gap_post", F.col("post_mean") - F.col("pre_mean")))


def daily_regimes(daily: DataFrame, days: int = 28, min_days: int = 21, min_change: float = 0.1,
                  spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Number the regimes of each series: stretches of dates between lasting jumps of its mean load.

    A date is a candidate if the mean over the `days` dates from it on differs from that over the `days` before
    by at least `min_change`, with `min_days` of readings on both sides. Of candidates less than `days` apart
    only the largest change is a break, the earliest among equal ones. Changes are compared to nine decimals,
    so that the unit of the loads decides nothing. `change` is set on breaks only.
    """
    k = spec.key
    by_date = Window.partitionBy(k).orderBy("day_no")
    before, after = by_date.rangeBetween(-days, -1), by_date.rangeBetween(0, days - 1)
    levels = (daily.withColumn("day_no", F.unix_date("date"))
              .withColumn("before", F.avg("mean_load").over(before)).withColumn("n_before", F.count("mean_load").over(before))
              .withColumn("after", F.avg("mean_load").over(after)).withColumn("n_after", F.count("mean_load").over(after))
              .withColumn("change", F.when(F.col("before") > 0, F.col("after") / F.col("before") - 1)))
    size = F.round(F.abs("change"), 9)
    enough = F.least("n_before", "n_after") >= min_days
    near = by_date.rangeBetween(1 - days, days - 1)
    ranked = levels.withColumn("rank", F.when(enough & (size >= min_change), F.struct(size.alias("size"), (-F.col("day_no")).alias("earliest"))))
    breaks = ranked.withColumn("is_break", F.coalesce(F.col("rank") == F.max("rank").over(near), F.lit(False)))
    number = F.count_if("is_break").over(by_date.rangeBetween(Window.unboundedPreceding, 0)) + 1
    return breaks.select(k, "date", "mean_load", number.cast("int").alias("regime_no"), F.when(F.col("is_break"), F.col("change")).alias("change"))


def regime_summary(numbered: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per regime of `daily_regimes`: its dates, mean load and the jump that began it in percent."""
    return numbered.groupBy(spec.key, "regime_no").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.avg("mean_load").alias("mean_kw"),
        (100 * F.max("change")).alias("change_pct"))
