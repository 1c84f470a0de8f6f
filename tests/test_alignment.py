"""Worked examples: forecasts aligned to actual slots, and the per-series sample window."""

import datetime as dt

from wattcast.operators.scoring import align_to_actuals
from wattcast.operators.series import window_or_head

T0 = dt.datetime(2020, 1, 1)


def _slots(n):
    return [T0 + dt.timedelta(minutes=15 * i) for i in range(n)]


def test_short_forecast_is_padded_and_long_one_cut(spark):
    ts = _slots(5)
    actuals = spark.createDataFrame([(1, t, float(i)) for i, t in enumerate(ts)],
                                    "series_id bigint, ts timestamp_ntz, load_kw double")
    # Model a stops after two slots; model b starts at the second slot and runs past the actuals.
    fc = [(1, "a", ts[0], 10.0), (1, "a", ts[1], 11.0)]
    fc += [(1, "b", t, 20.0 + i) for i, t in enumerate(_slots(8)[1:])]
    forecasts = spark.createDataFrame(fc, "series_id bigint, model string, ts timestamp_ntz, forecast_kw double")
    out = {(r["model"], r["ts"]): (r["f"], r["padded"]) for r in align_to_actuals(actuals, forecasts).collect()}
    assert [out[("a", t)] for t in ts] == [(10.0, False), (11.0, False), (11.0, True), (11.0, True), (11.0, True)]
    assert ("b", ts[0]) not in out
    assert [out[("b", t)][0] for t in ts[1:]] == [20.0, 21.0, 22.0, 23.0]
    assert len(out) == 9


def test_window_falls_back_to_head_when_range_is_thin(spark):
    ts = _slots(10)
    rows = [(1, t, 1.0) for t in ts] + [(2, t, 2.0) for t in ts]
    clean = spark.createDataFrame(rows, "series_id bigint, ts timestamp_ntz, load_kw double")
    # Series 2 lacks two slots inside the range, so it falls back to its first three rows.
    clean = clean.filter(~((clean.series_id == 2) & clean.ts.isin(ts[5], ts[6])))
    out = window_or_head(clean, ts[4], ts[7], n=3, min_rows=4).collect()
    one = sorted(r["ts"] for r in out if r["series_id"] == 1)
    two = sorted(r["ts"] for r in out if r["series_id"] == 2)
    assert one == ts[4:8] and all(r["in_range"] for r in out if r["series_id"] == 1)
    assert two == ts[:3] and not any(r["in_range"] for r in out if r["series_id"] == 2)
