"""Every job with a reference SQL statement gives the same rows as DuckDB over the same tables."""

import pytest

from tests.oracle import assert_matches
from wattcast.plans import feature_jobs, ingest, profile_jobs, schedule_jobs, scoring_jobs, series_jobs
from wattcast.sources import calendar, forecasts, readings, weather

CASES = [
    (ingest.ingest_load_readings, readings.CLEAN_READINGS_SQL),
    (ingest.rejected_readings, readings.REJECTED_READINGS_SQL),
    (ingest.ingest_weather_obs, weather.CLEAN_WEATHER_SQL),
    (ingest.ingest_event_calendar, calendar.EVENT_CALENDAR_SQL),
    (ingest.holiday_dates, calendar.HOLIDAY_DATES_SQL),
    (ingest.latest_forecasts, forecasts.LATEST_FORECASTS_SQL),
]
for module in (series_jobs, feature_jobs, profile_jobs, scoring_jobs, schedule_jobs):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            job = getattr(module, name[:-4].lower(), None)
            if callable(job):
                CASES.append((job, getattr(module, name)))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_dirty_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql, rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_matches_reference_sql_small(spark, sf0001, job, sql):
    assert_matches(job(spark, sf0001), sf0001, sql, rtol=1e-9, atol=1e-6)
