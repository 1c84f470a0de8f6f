"""Event calendar: day-first dates, rejects, and the public-holiday dimension.

The calendar is small and fixed (a few hundred rows per decade), so the
holiday dimension is safe to broadcast; its size is bounded by the number of
calendar days, not by the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.functions.time import parse_day_first_date


def parse_event_calendar(raw: DataFrame) -> DataFrame:
    """Rows whose date parses as dd-MMM-yy; event_name trimmed, others kept as read."""
    return (raw.withColumn("parsed", parse_day_first_date(F.col("event_date")))
            .filter(F.col("parsed").isNotNull())
            .select(F.col("parsed").alias("event_date"), F.trim("event_name").alias("event_name"),
                    "holiday_ind", "remarks"))


def calendar_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose date does not parse, with the raw text."""
    return (raw.filter(parse_day_first_date(F.col("event_date")).isNull())
            .select(F.col("event_date").alias("raw_event_date"), "event_name", "holiday_ind", "remarks"))


def holiday_dates(raw: DataFrame) -> DataFrame:
    """Distinct dates with at least one parsed row flagged holiday_ind = 1."""
    cal = parse_event_calendar(raw).filter(F.col("holiday_ind") == 1)
    return (cal.groupBy(F.col("event_date").alias("holiday_date"))
            .agg(F.count(F.lit(1)).cast("int").alias("n_holiday_rows"),
                 F.array_sort(F.collect_set("event_name")).alias("names")))


# Reference SQL (DuckDB).
PARSED_DATE_SQL = """CASE WHEN regexp_full_match(trim(event_date), '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
     THEN CAST(try_strptime(trim(event_date), '%d-%b-%y') AS DATE) END"""

EVENT_CALENDAR_SQL = f"""
SELECT event_date, event_name, holiday_ind, remarks FROM (
  SELECT {PARSED_DATE_SQL} AS event_date, trim(event_name) AS event_name, holiday_ind, remarks
  FROM event_calendar)
WHERE event_date IS NOT NULL
"""

HOLIDAY_DATES_SQL = f"""
SELECT event_date AS holiday_date, CAST(count(*) AS INT) AS n_holiday_rows,
       list_sort(list_distinct(list(event_name))) AS names
FROM ({EVENT_CALENDAR_SQL}) WHERE holiday_ind = 1
GROUP BY event_date
"""
