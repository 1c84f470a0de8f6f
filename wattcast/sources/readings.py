"""Interval readings: validation, quarantine and one clean value per series and slot.

The head-end resends records, restates slots with corrected values and
delivers some days late. The clean series keeps, per (series_id, ts), the
valid record received last (ties to the larger reading_id). The choice is a
max over a struct, so it runs as a hash aggregate with map-side partial
aggregation: no sort, no window, and it is order-independent and idempotent,
which is what batch merges and streaming upserts rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec
from wattcast.functions.time import on_grid, parse_stamp, with_parsed_stamp

CLEAN_COLUMNS = ("series_id", "ts", "load_kw", "quality", "zone_code", "received_at", "reading_id")


def clean_zone(zone: Column) -> Column:
    """Grid zone as trimmed upper case."""
    return F.upper(F.trim(zone))


def with_validation(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, fenced: bool = True) -> DataFrame:
    """Add ts (parsed stamp) and reason (null when the row is valid).

    reason is the first failing rule: bad_stamp, off_grid, null_load. With
    `fenced`, the parse is produced by a one-row generator, so a later filter
    on the reason stops there instead of being rewritten to parse the stamp
    again for each reference; callers that never filter on it can skip that.
    """
    parsed = with_parsed_stamp(raw) if fenced else raw.withColumn("ts", parse_stamp(F.col("stamp")))
    return (parsed
            .withColumn("reason",
                        F.when(F.col("ts").isNull(), F.lit("bad_stamp"))
                        .when(~on_grid(F.col("ts"), spec), F.lit("off_grid"))
                        .when(F.col("load_kw").isNull() | F.isnan("load_kw"), F.lit("null_load"))))


def valid_readings(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """All valid rows, superseded ones included."""
    return with_validation(raw, spec).filter(F.col("reason").isNull()).drop("reason")


def rejected_readings(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Every invalid raw row with the reason, for the quarantine table."""
    return (with_validation(raw, spec).filter(F.col("reason").isNotNull())
            .select("reading_id", "series_id", "stamp", "reason"))


def clean_readings(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Parse, validate and deduplicate raw readings into the clean series.

    Invalid rows are not filtered out before the aggregate: they offer a null
    candidate, which max ignores, and slots left with no valid row are dropped
    after it. A filter on the validation result would be pushed below the
    projection and evaluate the stamp parse once more per row for each
    reference to it. The parse itself is fenced for the same reason: later
    filters on ts (time windows, eras, splits) are pushed below the aggregate
    and must find ts as a column, not as the parse expression.
    """
    validated = with_validation(raw, spec)
    candidate = F.when(F.col("reason").isNull(),
                       F.struct("received_at", "reading_id", "load_kw", "quality", "zone_code"))
    return (validated.groupBy("series_id", "ts").agg(F.max(candidate).alias("w"))
            .filter(F.col("w").isNotNull())
            .select("series_id", "ts", F.col("w.load_kw").alias("load_kw"),
                    F.col("w.quality").alias("quality"), clean_zone(F.col("w.zone_code")).alias("zone_code"),
                    F.col("w.received_at").alias("received_at"), F.col("w.reading_id").alias("reading_id")))


def clean_series(raw: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean series reduced to (series_id, ts, load_kw)."""
    return clean_readings(raw, spec).select("series_id", "ts", "load_kw")


def write_clean_readings(clean: DataFrame, path: str) -> None:
    """Store the clean table partitioned by calendar date.

    The rebalance hint lets AQE size the write tasks: a large date is split over
    several files and small dates are packed together, instead of one task per
    date or one file per task and date.
    """
    (clean.withColumn("date", F.to_date("ts"))
     .hint("rebalance", "date").sortWithinPartitions("date", "series_id", "ts")
     .write.mode("overwrite").partitionBy("date").parquet(path))


def write_quarantine(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("overwrite").parquet(path)


# Reference SQL (DuckDB) for the stamp rule, the quarantine and the clean table.
STAMP_SQL = """CASE WHEN regexp_full_match(trim(stamp), '[0-9]{2}[A-Za-z]{3}[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND CAST(substr(trim(stamp), 17, 2) AS INT) <= 59
     THEN try_strptime(trim(stamp), '%d%b%Y:%H:%M:%S') END"""

VALIDATED_READINGS_SQL = f"""
SELECT *,
  CASE WHEN ts IS NULL THEN 'bad_stamp'
       WHEN minute(ts) % 15 <> 0 OR second(ts) <> 0 THEN 'off_grid'
       WHEN load_kw IS NULL OR isnan(load_kw) THEN 'null_load' END AS reason
FROM (SELECT *, {STAMP_SQL} AS ts FROM load_readings)
"""

REJECTED_READINGS_SQL = f"""
SELECT reading_id, series_id, stamp, reason FROM ({VALIDATED_READINGS_SQL}) WHERE reason IS NOT NULL
"""

CLEAN_READINGS_SQL = f"""
SELECT series_id, ts, load_kw, quality, upper(trim(zone_code)) AS zone_code, received_at, reading_id
FROM ({VALIDATED_READINGS_SQL}) v
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at DESC, reading_id DESC) = 1
"""
