"""Column expressions for stamps, slots and calendar parts.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, MONTH_ABBREVIATIONS, SeriesSpec

# ddMMMyyyy:HH:mm:ss, month abbreviation in any case.
STAMP_PATTERN = r"^([0-9]{2})([A-Za-z]{3})([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})$"

# dd-MMM-yy, month abbreviation in any case, years 2000-2099.
DAY_FIRST_DATE_PATTERN = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{2})$"


def _month_number(abbrev: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    pos = F.array_position(months, F.upper(abbrev))
    return F.when(pos > 0, pos.cast("int"))


def stamp_parts(stamp: Column) -> dict[str, Column]:
    """Split a trimmed ddMMMyyyy:HH:mm:ss stamp into integer parts (null if the shape is wrong).

    One pattern test guards the stamp; the fields are then fixed-width
    substrings, which cost far less per row than a regex per field.
    """
    s = F.trim(stamp)
    shaped = F.when(s.rlike(STAMP_PATTERN), s)

    def part(pos: int, length: int) -> Column:
        return F.substring(shaped, pos, length)

    return {
        "day": part(1, 2).cast("int"),
        "month": _month_number(part(3, 3)),
        "year": part(6, 4).cast("int"),
        "hour": part(11, 2).cast("int"),
        "minute": part(14, 2).cast("int"),
        "second": part(17, 2).cast("int"),
    }


def parse_stamp(stamp: Column) -> Column:
    """Wall-clock timestamp of a stamp, or null if it is not a real date and time.

    Seconds 60 and out-of-range fields are rejected rather than rolled over.
    """
    p = stamp_parts(stamp)
    ok = (p["hour"] <= 23) & (p["minute"] <= 59) & (p["second"] <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(p["year"], p["month"], p["day"],
                                                p["hour"], p["minute"], p["second"]))


def with_parsed_stamp(df: DataFrame, stamp: str = "stamp", out: str = "ts") -> DataFrame:
    """Add the parsed stamp as a column that later filters cannot re-derive.

    The parse is produced by a one-row generator. A filter on `out` (or on
    anything computed from it) is then evaluated on the generated column
    instead of being pushed below and rewritten to parse the stamp again for
    each reference.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_stamp(F.col(stamp)).alias(out)))))


def on_grid(ts: Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """True when ts is a slot start: minutes a multiple of the cadence, seconds 0."""
    return (F.minute(ts) % spec.slot_minutes == 0) & (F.second(ts) == 0)


def parse_day_first_date(text: Column) -> Column:
    """dd-MMM-yy date (two-digit year meaning 20yy) or null; ranges and prose give null."""
    s = F.trim(text)
    ok = s.rlike(DAY_FIRST_DATE_PATTERN)
    day = F.regexp_extract(s, DAY_FIRST_DATE_PATTERN, 1).cast("int")
    month = _month_number(F.regexp_extract(s, DAY_FIRST_DATE_PATTERN, 2))
    year = F.regexp_extract(s, DAY_FIRST_DATE_PATTERN, 3).cast("int") + 2000
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, F.to_date(ts))


def ntz(value) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def slot_of_day(ts: Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """Slot number in the day: hour*4 + minute//15 for a 15-minute cadence."""
    per_hour = 60 // spec.slot_minutes
    return (F.hour(ts) * per_hour + F.floor(F.minute(ts) / spec.slot_minutes)).cast("int")


def is_peak_hour(ts: Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """1 when the hour lies in the inclusive peak window, else 0."""
    return F.hour(ts).between(spec.peak_first_hour, spec.peak_last_hour).cast("int")


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday = 0."""
    return F.weekday(ts).cast("int")


def calendar_columns(ts: Column, spec: SeriesSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """The 15 temporal model features and the regime flag, by name."""
    hour = F.hour(ts).cast("int")
    dow = day_of_week(ts)
    month = F.month(ts).cast("int")
    two_pi = 2.0 * math.pi
    return {
        "hour": hour,
        "minute": F.minute(ts).cast("int"),
        "day_of_week": dow,
        "month": month,
        "year": F.year(ts).cast("int"),
        "quarter": F.quarter(ts).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
        "is_peak_hour": is_peak_hour(ts, spec),
        "slot": slot_of_day(ts, spec),
        "sin_hour": F.sin(F.lit(two_pi) * hour / 24.0),
        "cos_hour": F.cos(F.lit(two_pi) * hour / 24.0),
        "sin_dow": F.sin(F.lit(two_pi) * dow / 7.0),
        "cos_dow": F.cos(F.lit(two_pi) * dow / 7.0),
        "sin_month": F.sin(F.lit(two_pi) * month / 12.0),
        "cos_month": F.cos(F.lit(two_pi) * month / 12.0),
        "is_covid_period": ts.between(ntz(spec.covid_start), ntz(spec.covid_end)).cast("int"),
    }


def slot_interval(n: int | Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """n slots as a day-time interval."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.make_dt_interval(F.lit(0), F.lit(0), n_col * spec.slot_minutes, F.lit(0))


def split_label(ts: Column, spec: SeriesSpec = DEFAULT_SPEC) -> Column:
    """'train', 'dev' or 'validation' by time."""
    return (F.when(ts < ntz(spec.dev_start), "train")
            .when(ts < ntz(spec.validation_start), "dev")
            .otherwise("validation"))
