"""Time-axis operators on clean series: grid, gaps, audits, lags and rolling statistics.

Every window here is partitioned by the series key. A series holds at most
one row per slot (96 a day), so a window partition is bounded by the series'
span, never by the size of the fleet; all windows over one series share a
single shuffle and sort on (series_id, ts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.functions.time import ntz, slot_interval, slot_of_day, split_label


def slot_number(ts: Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """Slots since 1970-01-01 00:00 wall clock: a zone-free integer time axis."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * spec.slots_per_day + slot_of_day(ts, spec)


def by_series(spec: SeriesSpec = DEFAULT_SPEC) -> Window:
    return Window.partitionBy(spec.key).orderBy(spec.time)


def by_slot_number(spec: SeriesSpec = DEFAULT_SPEC) -> Window:
    return Window.partitionBy(spec.key).orderBy("slot_no")


def value_slots_back(n: int, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """The value exactly n slots earlier in time, or null when that slot is absent.

    A range frame of width zero on the slot number: it rides on the same sort as
    the row-counted windows, so no self-join is needed.
    """
    frame = by_slot_number(spec).rangeBetween(-n, -n)
    return F.max(F.col(spec.value)).over(frame)


def dense_grid(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Every slot from each series' first to last clean ts; load null and is_missing true where absent."""
    k, t, v = spec.key, spec.time, spec.value
    bounds = clean.groupBy(k).agg(F.min(t).alias("first_ts"), F.max(t).alias("last_ts"))
    step = slot_interval(1, spec)
    grid = bounds.select(k, F.explode(F.sequence("first_ts", "last_ts", step)).alias(t))
    return (grid.join(clean.select(k, t, v), [k, t], "left")
            .select(k, t, v, F.col(v).isNull().alias("is_missing")))


def complete_series(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The dense grid with every missing slot estimated from clean readings.

    An estimate is the mean of the readings one week before and after the slot, or the one
    that exists. Without either it lies on the straight line between the readings around the gap.
    Each reading unfolds into itself and the gap behind it, so the grid needs no join.
    """
    k, t, v = spec.key, spec.time, spec.value
    step = F.col("slot_no") - F.col("_from")
    unfolded = (clean.select(k, t, v).withColumn("_from", slot_number(F.col(t), spec))
                .withColumn("_next_no", F.lead("_from").over(by_series(spec))).withColumn("_next_kw", F.lead(v).over(by_series(spec)))
                .withColumn("slot_no", F.explode(F.sequence("_from", F.coalesce(F.col("_next_no") - 1, F.col("_from")))))
                .withColumn("_line", F.col(v) + (F.col("_next_kw") - F.col(v)) * step / (F.col("_next_no") - F.col("_from")))
                .withColumn(t, F.col(t) + slot_interval(step.cast("int"), spec)).withColumn(v, F.when(step == 0, F.col(v))))
    week = 7 * spec.slots_per_day
    rows = unfolded.withColumn("_before", value_slots_back(week, spec)).withColumn("_after", value_slots_back(-week, spec))
    estimate = F.coalesce((F.col("_before") + F.col("_after")) / 2, "_before", "_after", "_line")
    return rows.select(k, t, F.coalesce(v, estimate).alias(v), F.col(v).isNull().alias("is_estimated"))


def gap_runs(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Maximal runs of missing slots inside each series, found from consecutive clean stamps."""
    k, t = spec.key, spec.time
    prev = F.lag("slot_no").over(Window.partitionBy(k).orderBy("slot_no"))
    prev_ts = F.lag(t).over(Window.partitionBy(k).orderBy("slot_no"))
    steps = (clean.select(k, t, slot_number(F.col(t), spec).alias("slot_no"))
             .withColumn("prev_no", prev).withColumn("prev_ts", prev_ts)
             .filter(F.col("slot_no") - F.col("prev_no") > 1))
    return steps.select(
        k,
        (F.col("prev_ts") + slot_interval(1, spec)).alias("gap_start"),
        (F.col(t) - slot_interval(1, spec)).alias("gap_end"),
        (F.col("slot_no") - F.col("prev_no") - 1).cast("int").alias("n_slots"))


def time_axis_audit(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, min_dates: int = 10) -> DataFrame:
    """Per-series coverage verdict: rows, range, distinct dates, expected and missing slots, mean."""
    k, t, v = spec.key, spec.time, spec.value
    slot_no = slot_number(F.col(t), spec)
    agg = clean.groupBy(k).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(t).alias("first_ts"), F.max(t).alias("last_ts"),
        F.count_distinct(F.to_date(t)).cast("int").alias("n_dates"),
        (F.max(slot_no) - F.min(slot_no) + 1).alias("n_expected"), F.avg(v).alias("mean_load"))
    return (agg.withColumn("n_missing", F.col("n_expected") - F.col("n_rows"))
            .withColumn("ok", (F.col("n_dates") >= min_dates) & (F.col("n_missing") == 0))
            .select(k, "n_rows", "first_ts", "last_ts", "n_dates", "n_expected", "n_missing", "mean_load", "ok"))


def lag_leakage_audit(clean: DataFrame, lag: int = 192, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Compare the row-counted lag with the value the same time earlier, over all rows."""
    k, v = spec.key, spec.value
    w = by_slot_number(spec)
    rows = (clean.withColumn("slot_no", slot_number(F.col(spec.time), spec))
            .withColumn("row_lag", F.lag(v, lag).over(w))
            .withColumn("time_lag", value_slots_back(lag, spec)))
    has_lag = F.col("row_lag").isNotNull()
    mismatch = has_lag & ~F.col("row_lag").eqNullSafe(F.col("time_lag"))
    return (rows.groupBy(k).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(has_lag).alias("n_lag_rows"),
                                F.count_if(mismatch).alias("n_mismatch"))
            .withColumn("ok", F.col("n_mismatch") == 0))


def tag_split(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return df.withColumn("split", split_label(F.col(spec.time), spec))


def split_audit(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and time range of each (series, split)."""
    k, t = spec.key, spec.time
    return (tag_split(clean, spec).groupBy(k, "split")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(t).alias("first_ts"), F.max(t).alias("last_ts")))


def split_overlaps(audit: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Series whose consecutive splits overlap in time (empty when the split is sound)."""
    order = F.array_position(F.array(F.lit("train"), F.lit("dev"), F.lit("validation")), F.col("split"))
    w = Window.partitionBy(spec.key).orderBy(order)
    return (audit.withColumn("next_first", F.lead("first_ts").over(w))
            .filter(F.col("next_first").isNotNull() & (F.col("last_ts") >= F.col("next_first"))))


def assert_splits_disjoint(audit: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> None:
    bad = split_overlaps(audit, spec).select(spec.key).limit(5).collect()
    if bad:
        raise ValueError(f"overlapping splits in series {[r[0] for r in bad]}")


def stale_series(clean: DataFrame, meters: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Series whose clean readings end before they should: at the end of the export, or when they go out of service.

    The export ends one slot after the latest clean reading of any series. A meter that never reported
    is listed too, with nulls, unless it enters service only then. gap_slots counts the missing slots.
    """
    k, t, v = spec.key, spec.time, spec.value
    last = clean.groupBy(k).agg(F.max(t).alias("last_ts"), F.max_by(v, t).alias("last_load_kw"))
    end = clean.agg((F.max(t) + slot_interval(1, spec)).alias("export_end")).where("export_end is not null")
    service = meters.groupBy(k).agg(*(F.max(name).cast("timestamp_ntz").alias(name) for name in ("in_service", "out_of_service")))
    # The table of the end has one row.
    rows = last.join(service, k, "full_outer").join(F.broadcast(end), F.lit(True)).withColumn("expected_until", F.least("out_of_service", "export_end"))
    silent = F.col("last_ts").isNull() & (F.col("in_service").isNull() | (F.col("in_service") < F.col("expected_until")))
    ended = F.col("last_ts") + slot_interval(1, spec) < F.col("expected_until")
    gap = slot_number(F.col("expected_until"), spec) - slot_number(F.col("last_ts"), spec) - 1
    return rows.where(F.coalesce(ended, silent)).select(k, "last_ts", "last_load_kw", "expected_until", gap.alias("gap_slots"))


def row_split_bounds(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Where the parts of each series begin when they are shares of its own rows, so that any series can train a model.

    Only rows after the warm-up of the longest lag count. The first third is for training,
    the next tenth for stopping (dev), the rest for validation. The first eighth of the
    validation rows is the bias window, their last quarter the hold-out. A part's stamp is that of its first row, or of the first row after it if it
    has none. Series without such rows are left out. Columns: series_id, dev_start, validation_start, bias_end, holdout_start.
    """
    k, t = spec.key, spec.time
    warmup = max(spec.lags)
    row = F.row_number().over(by_series(spec)) - warmup
    rows = (clean.select(k, t).withColumn("i", row.cast("long")).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(k)) - warmup)
            .where("i > 0").withColumn("before", F.floor(13 * F.col("n") / 30)))
    later = F.expr("i - before"), F.expr("n - before")
    starts = {"dev_start": 3 * F.col("i") > F.col("n"), "validation_start": 30 * F.col("i") > 13 * F.col("n"),
              "bias_end": 8 * later[0] > later[1], "holdout_start": 4 * later[0] > 3 * later[1]}
    return rows.groupBy(k).agg(*(F.min(F.when(begun, F.col(t))).alias(name) for name, begun in starts.items()))


def tag_row_split(rows: DataFrame, bounds: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """`rows` with the split of their series' `row_split_bounds`; the label is not stored, as new readings move it."""
    t = F.col(spec.time)
    split = F.when(t < F.col("dev_start"), "train").when(t < F.col("validation_start"), "dev").otherwise("validation")
    # One row a series, each of which has thousands of slots; the rows, with all their features, stay where they are.
    return rows.join(F.broadcast(bounds), spec.key).withColumn("split", split)


def row_lags(df: DataFrame, lags=None, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """lag_n = value n rows earlier in ts order (rows, not time)."""
    w = by_series(spec)
    for n in (lags or spec.lags):
        df = df.withColumn(f"lag_{n}", F.lag(spec.value, n).over(w))
    return df


def shifted_rolling(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean and sample deviation over the rows width+shift-1 .. shift earlier.

    Computed from running sums in decimals: O(n) per series and exact, where a
    sliding frame would re-aggregate width rows for every row and a double
    running sum would cancel badly on flat series.
    """
    width, shift = spec.rolling_width, spec.rolling_shift
    w = by_series(spec)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(spec.value).cast("decimal(20,6)")
    name = f"rolling_{{}}_{width}"
    out = (df.withColumn("_rn", F.row_number().over(w))
           .withColumn("_c1", F.sum(x).over(running))
           .withColumn("_c2", F.sum(x * x).over(running)))
    s = F.lag("_c1", shift).over(w) - F.coalesce(F.lag("_c1", shift + width).over(w), F.lit(0))
    ss = F.lag("_c2", shift).over(w) - F.coalesce(F.lag("_c2", shift + width).over(w), F.lit(0))
    n = F.least(F.col("_rn") - shift, F.lit(width))
    out = out.withColumn("_s", s).withColumn("_ss", ss).withColumn("_n", F.when(F.col("_rn") > shift, n))
    numerator = (F.col("_n").cast("decimal(10,0)") * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
    var = numerator / (F.col("_n").cast("double") * (F.col("_n") - 1).cast("double"))
    mean = F.col("_s").cast("double") / F.col("_n").cast("double")
    std = F.when(F.col("_n") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).when(F.col("_n") == 1, F.lit(0.0))
    return (out.withColumn(name.format("mean"), mean).withColumn(name.format("std"), std)
            .drop("_rn", "_c1", "_c2", "_s", "_ss", "_n"))


def history_features(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, drop_warmup: bool = True) -> DataFrame:
    """Leakage-safe row lags and shifted rolling statistics; warm-up rows dropped by default."""
    cols = [spec.key, spec.time, spec.value]
    out = shifted_rolling(row_lags(clean.select(*cols), spec=spec), spec)
    feats = [f"lag_{n}" for n in spec.lags] + [f"rolling_mean_{spec.rolling_width}",
                                                f"rolling_std_{spec.rolling_width}"]
    if drop_warmup:
        out = out.dropna(subset=feats)
    return out.select(*cols, *feats)


def seasonal_naive(clean: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast each slot by the same slot naive_lag_slots earlier (by time; gaps never shift it)."""
    k, t, v = spec.key, spec.time, spec.value
    return (clean.select(k, t, v).withColumn("slot_no", slot_number(F.col(t), spec))
            .withColumn("forecast_kw", value_slots_back(spec.naive_lag_slots, spec))
            .filter(F.col("forecast_kw").isNotNull())
            .select(k, t, v, "forecast_kw"))


def head_rows(clean: DataFrame, start, n: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The first n rows of each series at or after `start`, numbered from 1."""
    k, t, v = spec.key, spec.time, spec.value
    rn = F.row_number().over(by_series(spec))
    return (clean.filter(F.col(t) >= ntz(start)).select(k, t, v).withColumn("row_no", rn)
            .filter(F.col("row_no") <= n))


def tail_rows(clean: DataFrame, n: int, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The last n rows of each series, numbered back from the last (1 = last)."""
    w = Window.partitionBy(spec.key).orderBy(F.col(spec.time).desc())
    return clean.withColumn("back_no", F.row_number().over(w)).filter(F.col("back_no") <= n)


def window_or_head(clean: DataFrame, start, end, n: int, min_rows: int | None = None,
                   spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series, the rows in [start, end], or its first n rows when that range holds fewer than `min_rows`.

    One count per series decides between the range and the head; rows carry
    `in_range` so the choice is visible.
    """
    k, t = spec.key, spec.time
    need = n if min_rows is None else min_rows
    in_range = F.col(t).between(ntz(start), ntz(end))
    counted = clean.withColumn("_in", in_range).withColumn(
        "_n_in", F.count_if(F.col("_in")).over(Window.partitionBy(k))).withColumn(
        "_row", F.row_number().over(by_series(spec)))
    use_range = F.col("_n_in") >= need
    return (counted.filter(F.when(use_range, F.col("_in")).otherwise(F.col("_row") <= n))
            .withColumn("in_range", use_range).drop("_in", "_n_in", "_row"))
