"""Hand-computed examples for frame edges, sentinels, inclusive bounds and ties."""

import datetime as dt
import math

from pyspark.sql import functions as F

from wattcast.config import SeriesSpec
from wattcast.functions.money import flat_penalty
from wattcast.operators import features, regimes, scoring, series, strategy
from wattcast.sources import readings


def _ts(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * i)


def test_penalty_example(spark):
    rows = [(1, "m", _ts(0), 100.0, 90.0, 0), (1, "m", _ts(1), 100.0, 120.0, 0),
            (1, "m", _ts(2), 200.0, 160.0, 1), (1, "m", _ts(3), 200.0, 210.0, 1)]
    df = spark.createDataFrame(rows, "series_id long, model string, ts timestamp_ntz, y double, f double, is_peak_hour int")
    card = scoring.scorecard(df, ["series_id"]).collect()[0]
    assert card.total_penalty == 65.0 and card.peak_penalty == 45.0 and card.offpeak_penalty == 20.0
    assert math.isclose(card.bias_pct, -3.3333333333, rel_tol=1e-6)
    assert math.isclose(card.p95_abs_error, 37.0) and math.isclose(card.rmse, 23.452078799117146)
    tariffs = spark.createDataFrame([("flat", 0, 4.0, 2.0), ("flat", 1, 4.0, 2.0), ("peak", 0, 4.0, 2.0),
                                     ("peak", 1, 6.0, 2.0)], "tariff string, is_peak_hour int, c_under double, c_over double")
    shock = scoring.tariff_shock(scoring.tou_penalty(df, tariffs)).collect()[0]
    assert shock.flat_total == 65.0 and shock.peak_tariff_total == 85.0 and shock.shock == 20.0


def test_holiday_proximity_sentinels(spark):
    d0 = dt.date(2024, 1, 1)
    dates = spark.createDataFrame([(d0 + dt.timedelta(days=d - 1),) for d in (1, 5, 7, 12, 13)], "date date")
    hol = spark.createDataFrame([(d0 + dt.timedelta(days=4),), (d0 + dt.timedelta(days=4),),
                                 (d0 + dt.timedelta(days=11),)], "holiday_date date")
    got = {r.date.day: (r.days_since_last_holiday, r.days_to_next_holiday, r.is_holiday)
           for r in features.holiday_proximity(dates, hol).collect()}
    assert got == {1: (365, 4, 0), 5: (0, 0, 1), 7: (2, 5, 0), 12: (0, 0, 1), 13: (1, 365, 0)}


def test_shifted_rolling_frame(spark):
    spec = SeriesSpec(lags=(2,), rolling_width=3, rolling_shift=2)
    df = spark.createDataFrame([(1, _ts(i), float(v)) for i, v in enumerate((10, 20, 30, 40, 50, 60))],
                               "series_id long, ts timestamp_ntz, load_kw double")
    out = sorted(series.shifted_rolling(series.row_lags(df, spec=spec), spec).collect(), key=lambda r: r.ts)
    means = [r.rolling_mean_3 for r in out]
    stds = [r.rolling_std_3 for r in out]
    assert means == [None, None, 10.0, 15.0, 20.0, 30.0]
    assert stds[:3] == [None, None, 0.0]
    assert [round(s, 4) for s in stds[3:]] == [7.0711, 10.0, 10.0]
    assert [r.lag_2 for r in out] == [None, None, 10.0, 20.0, 30.0, 40.0]


def test_stamp_rules(spark):
    # Made-up raw rows covering each validation outcome.
    raw = spark.createDataFrame([
        (1, 7, "z", "05MAR2020:18:45:00", 1.0, "A", dt.datetime(2020, 3, 6)),
        (2, 7, "z", " 05mar2020:18:45:00 ", 2.0, "A", dt.datetime(2020, 3, 7)),
        (3, 7, "z", "31FEB2020:00:00:00", 1.0, "A", dt.datetime(2020, 3, 6)),
        (4, 7, "z", "05MAR2020:18:44:59", 1.0, "A", dt.datetime(2020, 3, 6)),
        (5, 7, "z", "2020-03-05 18:45:00", 1.0, "A", dt.datetime(2020, 3, 6)),
        (6, 7, "z", "05MAR2020:19:00:00", float("nan"), "A", dt.datetime(2020, 3, 6)),
        (7, 7, "z", "", 1.0, "A", dt.datetime(2020, 3, 6)),
        (8, 7, "z", "05MAR2020:18:45:60", 1.0, "A", dt.datetime(2020, 3, 6)),
    ], "reading_id long, series_id long, zone_code string, stamp string, load_kw double, quality string, "
       "received_at timestamp_ntz")
    reasons = {r.reading_id: r.reason for r in readings.rejected_readings(raw).collect()}
    assert reasons == {3: "bad_stamp", 4: "off_grid", 5: "bad_stamp", 6: "null_load", 7: "bad_stamp", 8: "bad_stamp"}
    clean = readings.clean_readings(raw).collect()
    assert len(clean) == 1 and clean[0].reading_id == 2 and clean[0].load_kw == 2.0 and clean[0].zone_code == "Z"


def test_clean_readings_ignore_order_and_repeats(spark, odd):
    from wattcast.sources.tables import Tables
    raw = Tables(spark, odd).load_readings
    once = readings.clean_readings(raw)
    twice = readings.clean_readings(raw.unionByName(raw).repartition(7))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_flat_penalty_equals_scaled_pinball(spark):
    df = spark.range(200).select((F.rand(1) * 100).alias("y"), (F.rand(2) * 100).alias("f"))
    tau = 4.0 / 6.0
    row = df.select(F.sum(flat_penalty(F.col("y"), F.col("f"))).alias("p"),
                    F.sum(tau * F.greatest(F.col("y") - F.col("f"), F.lit(0.0))
                          + (1 - tau) * F.greatest(F.col("f") - F.col("y"), F.lit(0.0))).alias("q")).collect()[0]
    assert math.isclose(row.p, 6 * 0.25 * row.q, rel_tol=1e-9)


def test_residual_quantile_forecast_is_null_without_residuals(spark):
    # Slots 0 and 1 are off-peak and in the window; of the test slots only 2 is off-peak (72 is 18:00).
    clean = spark.createDataFrame([(1, _ts(0), 110.0), (1, _ts(1), 110.0)], "series_id long, ts timestamp_ntz, load_kw double")
    latest = spark.createDataFrame([(1, _ts(i), "mse", 100.0) for i in (0, 1, 2, 72)], "series_id long, ts timestamp_ntz, model string, forecast_kw double")
    windows = spark.createDataFrame([(1, _ts(i), i < 2) for i in (0, 1, 2, 72)], "series_id long, ts timestamp_ntz, in_window boolean")
    got = {(r.ts, r.tau): r.forecast_kw for r in strategy.residual_quantile_forecast(clean, latest, windows).collect()}
    assert got == {(_ts(2), 2 / 3): 110.0, (_ts(2), 0.75): 110.0, (_ts(72), 2 / 3): None, (_ts(72), 0.75): None}


def test_missing_slots_are_estimated_from_readings_only(spark):
    week = 672
    rows = [(1, _ts(i), float(v)) for i, v in {0: 10, 4: 50, week + 1: 100, 2 * week + 1: 0, 2 * week + 2: 7}.items()]
    clean = spark.createDataFrame(rows + [(2, _ts(1), 999.0)], "series_id long, ts timestamp_ntz, load_kw double")
    got = {r.ts: (r.load_kw, r.is_estimated) for r in series.complete_series(clean).where("series_id = 1").collect()}
    assert len(got) == 2 * week + 3 and got[_ts(0)] == (10.0, False) and got[_ts(2 * week + 1)] == (0.0, False)
    assert got[_ts(1)] == (100.0, True)  # only the week after has a reading
    assert got[_ts(2)] == (30.0, True)  # on the line from 10 to 50
    assert got[_ts(week)] == (10.0, True) and got[_ts(week + 2)] == (7.0, True)
    assert series.complete_series(clean).where("series_id = 2").count() == 1


def test_regimes_begin_at_the_largest_jump_whatever_the_unit(spark):
    start = dt.date(2024, 1, 1)
    levels = [100.0] * 40 + [150.0] * 40 + [140.0] * 40  # the second step is below ten percent
    rows = [(unit, start + dt.timedelta(days=i), level * scale) for unit, scale in enumerate((1.0, 0.37, 1e4)) for i, level in enumerate(levels)]
    daily = spark.createDataFrame(rows, "series_id long, date date, mean_load double")
    got = regimes.regime_summary(regimes.daily_regimes(daily)).orderBy("series_id", "regime_no").collect()
    assert [(r.series_id, r.regime_no, (r.start_date - start).days, (r.end_date - start).days) for r in got] == [
        (s, *regime) for s in range(3) for regime in ((1, 0, 39), (2, 40, 119))]
    assert got[0].change_pct is None and math.isclose(got[1].change_pct, 50.0) and math.isclose(got[1].mean_kw, 145.0)


def test_rolling_choice_knows_nothing_of_the_last_day(spark):
    def choice(load_on_day_before):
        days = [dt.datetime(2024, 1, d, 19) for d in range(1, 6)]
        clean = spark.createDataFrame([(1, ts, 130.0 if i < 3 else load_on_day_before) for i, ts in enumerate(days)], "series_id long, ts timestamp_ntz, load_kw double")
        wide = spark.createDataFrame([(1, ts, 100.0, None if i == 4 else 120.0, 90.0) for i, ts in enumerate(days)], "series_id long, ts timestamp_ntz, q667 double, q75 double, mse double")
        tariffs = spark.createDataFrame([("peak", 1, 6.0, 2.0), ("peak", 0, 4.0, 2.0)], "tariff string, is_peak_hour int, c_under double, c_over double")
        return [(r.chosen_model, r.forecast_kw) for r in strategy.rolling_choice(clean, wide, tariffs).orderBy("ts").collect()]
    # Two days without history, then q75, which has no value for the last day.
    assert choice(130.0) == choice(0.0) == [("q667", 100.0)] * 2 + [("q75", 120.0)] * 2 + [("q75", 100.0)]
