"""A small made-up export with training history, written as the seven raw tables.

Everything here is invented for the tests: two feeders with a daily and
weekly pattern, a weather effect and noise, from August 2019 to mid January
2020. A third feeder is like the first with five times the load, and starts in December.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

START = dt.datetime(2019, 8, 1)
END = dt.datetime(2020, 1, 15, 23, 45)
SERIES = (101, 202)
NEWCOMER, NEWCOMER_START = 303, dt.datetime(2019, 12, 1)
STATION = 7


def _stamp(ts: pd.Series) -> pd.Series:
    return ts.dt.strftime("%d%b%Y:%H:%M:%S").str.upper()


# Columns that are all null in the made-up export, with their declared types.
NULL_COLUMN_TYPES = {"out_of_service": pa.date32(), "notes": pa.string(), "remarks": pa.string()}


def _arrow_type(field: pa.Field) -> pa.DataType:
    if pa.types.is_timestamp(field.type):
        return pa.timestamp("us")
    if pa.types.is_null(field.type):
        return NULL_COLUMN_TYPES.get(field.name, pa.string())
    return field.type


def write_export(folder: str, seed: int = 7) -> str:
    rng = np.random.default_rng(seed)
    ts = pd.Series(pd.date_range(START, END, freq="15min"))
    hours = ts.dt.hour + ts.dt.minute / 60.0
    temp = 24 + 6 * np.sin(2 * np.pi * (hours - 9) / 24) + rng.normal(0, 1.5, len(ts))
    loads = []
    rid = 1
    for i, sid in enumerate((*SERIES, NEWCOMER)):
        base = 800 + 300 * (i % 2)
        daily = 250 * np.sin(2 * np.pi * (hours - 13) / 24) + 180 * ((ts.dt.hour >= 18) & (ts.dt.hour <= 21))
        weekly = -120 * (ts.dt.weekday >= 5)
        y = base + daily + weekly + 9 * (temp - 24) + rng.normal(0, 35, len(ts))
        own = ts >= (NEWCOMER_START if sid == NEWCOMER else START)
        y = y * 5 if sid == NEWCOMER else y
        loads.append(pd.DataFrame({
            "reading_id": np.arange(rid, rid + len(ts), dtype="int64"), "series_id": np.int64(sid),
            "zone_code": "CTR-01", "stamp": _stamp(ts), "load_kw": y.astype(float), "quality": "A",
            "received_at": ts + pd.Timedelta(hours=1)})[own])
        rid += len(ts)
    readings = pd.concat(loads, ignore_index=True)
    weather = pd.DataFrame({"station_id": np.int64(STATION), "stamp": _stamp(ts), "act_temp": temp,
                            "act_heat_index": temp + 2.0, "act_humidity": 60 + 10 * np.cos(2 * np.pi * hours / 24),
                            "act_rain": 0.0, "cool_factor": np.maximum(temp - 22, 0)})
    meters = pd.DataFrame({"series_id": np.array((*SERIES, NEWCOMER), dtype="int64"), "series_code": ["CTR-01/FD-00101", "CTR-01/FD-00202", "CTR-01/FD-00303"],
                           "zone_code": "CTR-01", "station_id": np.int64(STATION), "kind": "feeder",
                           "rated_kw": 8000.0, "in_service": dt.date(2019, 1, 1), "out_of_service": None,
                           "cadence_minutes": np.int32(15), "notes": None})
    calendar = pd.DataFrame({"event_date": ["15-Aug-19", "02-Oct-19", "25-Dec-19", "01-Jan-20"],
                             "event_name": ["Holiday A", "Holiday B", "Holiday C", "Holiday D"],
                             "holiday_ind": np.array([1, 1, 1, 1], dtype="int32"), "remarks": None})
    tariffs = pd.DataFrame({"tariff": ["flat", "flat", "peak", "peak"],
                            "is_peak_hour": np.array([0, 1, 0, 1], dtype="int32"),
                            "c_under": [4.0, 4.0, 4.0, 6.0], "c_over": [2.0, 2.0, 2.0, 2.0]})
    zones = pd.DataFrame({"zone_code": ["CTR-01"], "zone_name": ["Central"], "utility": ["Utility"],
                          "utc_offset_minutes": np.array([330], dtype="int32")})
    forecasts = pd.DataFrame({"forecast_id": pd.Series([], dtype="int64"), "series_id": pd.Series([], dtype="int64"),
                              "model": pd.Series([], dtype="str"),
                              "issued_at": pd.Series([], dtype="datetime64[us]"),
                              "target_ts": pd.Series([], dtype="datetime64[us]"),
                              "forecast_kw": pd.Series([], dtype="float64")})
    schemas = {
        "load_readings": readings, "weather_obs": weather, "meters": meters, "event_calendar": calendar,
        "tariff_bands": tariffs, "grid_zones": zones, "issued_forecasts": forecasts,
    }
    os.makedirs(folder, exist_ok=True)
    for name, frame in schemas.items():
        table = pa.Table.from_pandas(frame, preserve_index=False)
        table = table.cast(pa.schema([pa.field(f.name, _arrow_type(f)) for f in table.schema]))
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
