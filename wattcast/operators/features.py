"""Model-input features: calendar, holiday proximity, weather join and terms, and the full table.

Dimensions joined here are bounded by the calendar or the station list
(holidays, dates, stations), never by the number of readings, so they are
broadcast; the weather join itself is an equi-join on (station_id, ts) that
AQE plans by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, FEATURES, WEATHER_MEASURES, SeriesSpec
from wattcast.functions.time import calendar_columns, is_peak_hour
from wattcast.operators import series
from wattcast.session import STORED_COMPRESSION

NO_HOLIDAY_DAYS = 365  # sentinel when no holiday exists on that side


def calendar_features(df: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the temporal features and the regime flag computed from ts."""
    return df.withColumns(calendar_columns(F.col(spec.time), spec))


def holiday_proximity(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday flag and days since the last / until the next holiday for each date.

    `dates` has one column `date`; `holidays` has `holiday_date`. Both are at day
    grain, so the running windows below see at most one row per calendar day.
    """
    hol = holidays.select(F.col("holiday_date").alias("date")).distinct().withColumn("is_hol", F.lit(1))
    days = (dates.select("date").distinct().withColumn("is_data", F.lit(1))
            .join(hol, "date", "full_outer"))
    asc = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    hol_date = F.when(F.col("is_hol") == 1, F.col("date"))
    marked = (days.withColumn("last_hol", F.last(hol_date, ignorenulls=True).over(asc))
              .withColumn("next_hol", F.first(hol_date, ignorenulls=True).over(desc)))
    return (marked.filter(F.col("is_data") == 1)
            .select("date",
                    F.coalesce(F.col("is_hol"), F.lit(0)).cast("int").alias("is_holiday"),
                    F.coalesce(F.datediff("date", "last_hol"), F.lit(NO_HOLIDAY_DAYS)).cast("int")
                    .alias("days_since_last_holiday"),
                    F.coalesce(F.datediff("next_hol", "date"), F.lit(NO_HOLIDAY_DAYS)).cast("int")
                    .alias("days_to_next_holiday")))


def attach_holidays(df: DataFrame, dates: DataFrame, holidays: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Join the per-date holiday features onto fact rows (date grain, broadcast). `dates` covers the dates of the rows."""
    prox = holiday_proximity(dates, holidays)
    return (df.withColumn("date", F.to_date(spec.time))
            .join(F.broadcast(prox), "date", "left").drop("date"))


def load_weather_join(clean: DataFrame, meters: DataFrame, weather: DataFrame,
                      spec: SeriesSpec = DEFAULT_SPEC, keep=()) -> DataFrame:
    """Each clean slot, with its columns `keep` and its station's clean weather for the same slot (inner join)."""
    k, t, v = spec.key, spec.time, spec.value
    station = meters.select(k, "station_id")
    return (clean.select(k, t, v, *keep).join(station, k, "inner")
            .join(weather, ["station_id", t], "inner")
            .select(k, t, v, *keep, *WEATHER_MEASURES))


def station_heat_index_present(weather: DataFrame) -> DataFrame:
    """Per station: whether any non-null heat index was ever reported."""
    return weather.groupBy("station_id").agg(F.max(F.col("act_heat_index").isNotNull()).alias("has_hi"))


def weather_terms(joined: DataFrame, has_hi: DataFrame, meters: DataFrame,
                  spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Heat index used (temperature when the station never reports one), temp squared, heat x peak."""
    stations = meters.select(spec.key, "station_id").join(has_hi, "station_id", "left")
    hi = F.when(F.coalesce(F.col("has_hi"), F.lit(False)), F.col("act_heat_index")).otherwise(F.col("act_temp"))
    return (joined.join(stations.select(spec.key, "has_hi"), spec.key, "left")
            .withColumn("heat_index", hi)
            .withColumn("temp_squared", F.col("act_temp") * F.col("act_temp"))
            .withColumn("heat_index_x_peak", F.col("heat_index") * is_peak_hour(F.col(spec.time), spec))
            .drop("has_hi"))


def feature_table(clean: DataFrame, meters: DataFrame, weather: DataFrame, holidays: DataFrame,
                  spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The full model-input table: one row per joined slot after the history warm-up.

    History features count rows of the clean series, computed before the weather
    join so a missing weather slot never shifts a lag; the join carries them along. Model features follow
    the fixed order of FEATURES; the heat index column holds the heat index used.
    """
    k, t, v = spec.key, spec.time, spec.value
    hist = series.history_features(clean, spec)
    joined = load_weather_join(hist, meters, weather, spec, keep=[c for c in hist.columns if c not in (k, t, v)])
    terms = weather_terms(joined, station_heat_index_present(weather), meters, spec)
    rows = terms.withColumn("act_heat_index", F.col("heat_index")).drop("heat_index")
    # Every row has weather, and dates of the weather cost less to find than those of the joined rows.
    dates = weather.select(F.to_date(t).alias("date")).distinct()
    rows = attach_holidays(calendar_features(rows, spec), dates, holidays, spec)
    return rows.select(k, t, v, *FEATURES)


def write_feature_table(features: DataFrame, path: str) -> None:
    """Store the feature table partitioned by year (later time filters prune whole years).

    Each task writes a file per year. Few years are covered, so that costs less than another shuffle of all features.
    """
    features.sortWithinPartitions("year", "series_id", "ts") \
        .write.mode("overwrite").partitionBy("year").parquet(path, compression=STORED_COMPRESSION)
