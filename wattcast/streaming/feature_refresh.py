"""Incremental refresh of the stored feature table after new or restated readings.

History features count rows of the clean series: lags of up to 672 rows and a
rolling frame from 863 to 192 rows back. A restated value changes features
at most 864 rows later, but an inserted slot (a late reading filling a gap)
shifts the row count of every later row of its series. So for each series
with a changed slot, the rows from its first changed slot onward are
recomputed, with the 864 rows before that slot as context. Other series,
and the earlier rows of a changed series, keep their stored features.
Recomputed rows replace the old ones in the year partitions they touch, so
the table equals a full rebuild.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, FEATURES, SeriesSpec
from wattcast.operators import features
from wattcast.session import discard, store
from wattcast.sources import calendar, readings, weather
from wattcast.sources.tables import Tables
from wattcast.streaming.readings_merge import arrival_cuts, merge_raw_batch, stored_clean
from wattcast.streaming.upsert import finish_swap, replace_partitions


def context_rows(spec: SeriesSpec = DEFAULT_SPEC) -> int:
    """Rows of history a feature row looks back over (longest lag or the far end of the rolling frame)."""
    return max(max(spec.lags), spec.rolling_width + spec.rolling_shift)


def first_changed_slot(spark: SparkSession, batch: DataFrame, clean_table: str,
                       spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series, the earliest slot whose stored clean value the batch will add or replace.

    A batch candidate changes a slot when the slot is not stored yet or the
    candidate was received later (ties to the larger reading_id).
    """
    k, t = spec.key, spec.time
    cand = readings.clean_readings(batch, spec).withColumn("date", F.to_date(t))
    days = cand.select("date").distinct()
    stored = (spark.read.parquet(clean_table).join(F.broadcast(days), "date", "left_semi")
              .select(k, t, F.struct("received_at", "reading_id").alias("old")))
    wins = (cand.join(stored, [k, t], "left")
            .filter(F.col("old").isNull() | (F.struct("received_at", "reading_id") > F.col("old"))))
    return wins.groupBy(k).agg(F.min(t).alias("first_changed"))


def refresh_features(spark: SparkSession, feature_path: str, clean: DataFrame, starts: DataFrame, meters: DataFrame,
                     weather_rows: DataFrame, holidays: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> None:
    """Recompute features of each series in `starts` from its first changed slot and store them in place."""
    k, t, v = spec.key, spec.time, spec.value
    starts = F.broadcast(starts)  # one row a series
    rows = clean.select(k, t, v).join(starts, k)
    back = F.row_number().over(Window.partitionBy(k).orderBy(F.col(t).desc()))
    context = (rows.filter(F.col(t) < F.col("first_changed")).withColumn("_back", back)
               .filter(F.col("_back") <= context_rows(spec)).select(k, t, v))
    subset = context.unionByName(rows.filter(F.col(t) >= F.col("first_changed")).select(k, t, v))
    fresh = (features.feature_table(subset, meters, weather_rows, holidays, spec).join(starts, k)
             .filter(F.col(t) >= F.col("first_changed")).drop("first_changed"))
    # Their years are looked up before the rows are written, which would compute all features twice.
    made: list[str] = []
    fresh = store(fresh, "fresh-features", made)
    finish_swap(spark, feature_path, "year")
    old = spark.read.parquet(feature_path)
    stale_years = old.join(starts, k).filter(F.col(t) >= F.col("first_changed")).select("year")
    years = fresh.select("year").unionByName(stale_years).distinct()
    kept = (old.join(F.broadcast(years), "year", "left_semi").join(starts, k, "left")
            .filter(F.col("first_changed").isNull() | (F.col(t) < F.col("first_changed"))).drop("first_changed"))
    replace_partitions(spark, feature_path, kept.unionByName(fresh), "year")
    discard(spark, made)


def incremental_feature_refresh(spark: SparkSession, root: str, out_dir: str | None = None, late_share: float = 0.1,
                                spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Build the feature table from all but the latest arrivals, then refresh it as those arrive.

    The raw readings are cut by received_at: the earlier part builds the clean
    table and the stored feature table; the last `late_share` of arrivals is
    then merged, and only the rows it affects are recomputed. The stored table
    is returned; it equals a full rebuild over all readings.
    """
    from wattcast.plans.ingest import run_folder
    out = out_dir or run_folder(spark, "feature-refresh")
    clean_table, quarantine = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    feature_path = os.path.join(out, "features")
    tables = Tables(spark, root)
    raw = tables.load_readings
    us = F.unix_micros(F.col("received_at").cast("timestamp"))
    cut = arrival_cuts(raw, max(2, round(1 / late_share)))[-1]
    meters, weather_rows = tables.meters, weather.clean_weather(tables.weather_obs, spec)
    holidays = calendar.holiday_dates(tables.event_calendar)

    merge_raw_batch(spark, raw.filter(us < F.lit(cut)), clean_table, quarantine, spec)
    initial = features.feature_table(stored_clean(spark, clean_table).select(spec.key, spec.time, spec.value),
                                     meters, weather_rows, holidays, spec)
    features.write_feature_table(initial, feature_path)

    late = raw.filter(us >= F.lit(cut))
    # Stored before the merge rewrites the clean table it is computed from.
    starts = first_changed_slot(spark, late, clean_table, spec).checkpoint()
    merge_raw_batch(spark, late, clean_table, quarantine, spec)
    refresh_features(spark, feature_path, stored_clean(spark, clean_table), starts, meters, weather_rows,
                     holidays, spec)
    return spark.read.parquet(feature_path).select(spec.key, spec.time, spec.value, *FEATURES)
