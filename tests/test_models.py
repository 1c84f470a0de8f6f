"""Model jobs on a made-up export with training history: closed forms, calibration and cost."""

import datetime as dt
import os
import shutil
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.synthetic import END, NEWCOMER, write_export
from wattcast.config import BoostSettings
from wattcast.operators import series
from wattcast.plans import model_jobs
from wattcast.plans.feature_jobs import Inputs
from wattcast.session import store

# Small boosting settings: enough rounds to learn the made-up pattern, few enough for a test.
FAST = BoostSettings(max_rounds=40, learning_rate=0.2, max_depth=5, min_rows_per_leaf=50, patience=5)
# Fewer rounds still, where only the shape of the output is checked.
TINY = BoostSettings(max_rounds=4, learning_rate=0.5, max_depth=3, min_rows_per_leaf=50, patience=2)


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(str(tmp_path_factory.mktemp("export")))


@pytest.fixture(scope="module")
def naive(spark, export):
    clean = Inputs(spark, export).clean
    return series.seasonal_naive(clean).select("series_id", "ts", F.col("forecast_kw").alias("naive"))


def _flat(y, f):
    return (4 * np.maximum(y - f, 0) * 0.25 + 2 * np.maximum(f - y, 0) * 0.25).sum()


def _with_naive(df, naive):
    return df.join(naive, ["series_id", "ts"]).toPandas()


def test_ridge_matches_closed_form(spark, export):
    d = model_jobs.Design(spark, export)
    train = d.filled.filter("split = 'train'").select("label", *d.features).toPandas()
    val = d.filled.filter("split = 'validation'").select("series_id", "ts", *d.features).toPandas()
    x = train[d.features].to_numpy(float)
    mean, std = x.mean(axis=0), x.std(axis=0)
    keep = std > 0
    z = (x[:, keep] - mean[keep]) / std[keep]
    y = train["label"].to_numpy(float)
    coef = np.linalg.solve(z.T @ z + 1.0 * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    want = np.maximum(y.mean() + ((val[d.features].to_numpy(float)[:, keep] - mean[keep]) / std[keep]) @ coef, 0)
    got = model_jobs.ridge_forecast(spark, export).toPandas()
    merged = val[["series_id", "ts"]].assign(want=want).merge(got, on=["series_id", "ts"])
    assert len(merged) == len(val) > 0
    np.testing.assert_allclose(merged["forecast_kw"], merged["want"], rtol=1e-6, atol=1e-6)


def test_boosted_mean_beats_seasonal_naive(spark, export, naive):
    out = _with_naive(model_jobs.boosted_mean_forecast(spark, export, settings=FAST), naive)
    y, f, n = out["load_kw"].to_numpy(), out["forecast_kw"].to_numpy(), out["naive"].to_numpy()
    assert len(out) > 0
    assert ((y - f) ** 2).mean() < ((y - n) ** 2).mean()
    assert 1 - ((y - f) ** 2).mean() / y.var() > 0


def test_tree_models_forecast_a_large_feeder_with_a_short_history(spark, export, naive):
    out = _with_naive(model_jobs.boosted_mean_forecast(spark, export, settings=FAST), naive)
    own = out[out["series_id"] == NEWCOMER]
    assert len(own) > 0
    assert ((own["load_kw"] - own["forecast_kw"]) ** 2).mean() < ((own["load_kw"] - own["naive"]) ** 2).mean()


def test_changed_weather_leads_to_another_model(spark, tmp_path):
    folder = write_export(str(tmp_path))
    before = model_jobs.Design(spark, folder).key("m", {})
    assert model_jobs.Design(spark, folder).key("m", {}) == before
    path = os.path.join(folder, "weather_obs.parquet")
    weather = pq.read_table(path)
    warmer = pc.add(weather["act_temp"], 1.0)
    pq.write_table(weather.set_column(weather.schema.get_field_index("act_temp"), "act_temp", warmer), path)
    assert model_jobs.Design(spark, folder).key("m", {}) != before


def test_schedule_costs_no_more_than_seasonal_naive_on_two_held_out_days(spark, export, tmp_path):
    folder, cut = str(tmp_path / "history"), END - dt.timedelta(days=2)
    shutil.copytree(export, folder)
    for name in ("load_readings", "weather_obs"):
        path = os.path.join(folder, f"{name}.parquet")
        table = pq.read_table(path)
        stamps = pd.to_datetime(table["stamp"].to_pandas(), format="%d%b%Y:%H:%M:%S")
        pq.write_table(table.filter(pa.array(stamps <= cut)), path)
    actual = series.seasonal_naive(Inputs(spark, export).clean)
    actual = actual.select("series_id", "load_kw", F.col("forecast_kw").alias("naive"), F.date_format("ts", "yyyy-MM-dd").alias("Date"),
                           F.date_format("ts", "HH:mm").alias("TimeSlot"))
    sched = model_jobs.dispatch_schedule(spark, folder, out_dir=str(tmp_path / "sched"))
    out = sched.join(actual, ["series_id", "Date", "TimeSlot"]).toPandas()
    assert len(out) == 3 * 192
    assert _flat(out["load_kw"], out["Forecast_kW"]) <= _flat(out["load_kw"], out["naive"])


def test_boosted_quantiles_are_calibrated_and_cheap(spark, export, naive):
    out = _with_naive(model_jobs.boosted_quantile_forecast(spark, export, settings=FAST), naive)
    assert sorted(out["tau"].unique().round(4)) == [0.6667, 0.75]
    for tau, part in out.groupby("tau"):
        share = (part["load_kw"] <= part["forecast_kw"]).mean()
        assert abs(share - tau) <= 0.05, (tau, share)
    q = out[np.isclose(out["tau"], 2 / 3)]
    assert _flat(q["load_kw"], q["forecast_kw"]) < _flat(q["load_kw"], q["naive"])


def test_interval_band_covers(spark, export):
    out = model_jobs.interval_forecasts(spark, export, settings=FAST).toPandas()
    y = out["load_kw"]
    inside = ((y >= out["p10"]) & (y <= out["p90"])).mean()
    assert 0.65 <= inside <= 0.95
    assert abs((y < out["p10"]).mean() - 0.1) <= 0.07
    assert abs((y > out["p90"]).mean() - 0.1) <= 0.07


def test_random_forest_beats_seasonal_naive(spark, export, naive):
    out = _with_naive(model_jobs.random_forest_forecast(spark, export), naive)
    y, f, n = out["load_kw"].to_numpy(), out["forecast_kw"].to_numpy(), out["naive"].to_numpy()
    assert (f >= 0).all()
    assert _flat(y, f) < _flat(y, n)
    assert ((y - f) ** 2).mean() < ((y - n) ** 2).mean()


def test_feature_importance_ranks_by_splits(spark, export):
    out = model_jobs.feature_importance_top20(spark, export, settings=FAST).toPandas()
    assert list(out["rank"]) == list(range(1, len(out) + 1))
    assert list(out["n_splits"]) == sorted(out["n_splits"], reverse=True)
    groups = dict(zip(out["feature"], out["group"]))
    expected = {"lag_192": "history", "rolling_mean_672": "history", "act_temp": "weather", "heat_index_x_peak": "weather",
                "hour": "time", "is_peak_hour": "time", "sin_dow": "time", "is_holiday": "calendar",
                "is_weekend": "calendar", "day_of_week": "other", "month": "other"}
    for name, group in groups.items():
        if name in expected:
            assert group == expected[name], name


def test_model_store_reuses_models_fitted_by_earlier_jobs(spark, export):
    model_jobs.model_store_job(spark, export, settings=FAST)
    statuses = {r["model"]: r["status"] for r in model_jobs.model_store_job(spark, export, settings=FAST).collect()}
    assert {"ridge", "random_forest", "boosted_mse", "boosted_q667", "boosted_q75", "boosted_p10", "boosted_p90"} <= set(statuses)
    assert set(statuses.values()) == {"reused"}


def test_model_comparison_scores_every_model_and_pads_short_forecasts(spark, export):
    out = model_jobs.model_comparison_run(spark, export, settings=FAST).toPandas()
    assert set(out["window"]) == {"validation", "first_14_days"}
    assert {"naive", "ridge", "random_forest", "boosted_mse", "boosted_q667", "boosted_q75", "boosted_hybrid",
            "holt_winters", "sarima"} == set(out["model"])
    val = out[out["window"] == "validation"].set_index(["series_id", "model"])
    # The per-series fits forecast 1,344 slots and are padded after them.
    for sid in (101, 202):
        assert val.loc[(sid, "holt_winters"), "n_padded"] == val.loc[(sid, "holt_winters"), "n_rows"] - 1344
        assert val.loc[(sid, "ridge"), "n_padded"] == 0
    head = out[out["window"] == "first_14_days"]
    assert (head["n_rows"] <= 1344).all() and (head["n_padded"] == 0).all()


def test_dispatch_schedule_has_192_complete_slots(spark, export, tmp_path):
    out = model_jobs.dispatch_schedule(spark, export, out_dir=str(tmp_path / "sched"), settings=TINY).toPandas()
    assert out.groupby("series_id").size().eq(192).all()
    assert (out[["Forecast_kW", "P10_kW", "P90_kW"]] >= 0).all().all()
    peak = out["SlotNo"].between(73, 88)
    assert (out.loc[peak, "Quantile_Used"] == 0.75).all() and (out.loc[~peak, "Quantile_Used"] == 0.667).all()
    assert (tmp_path / "sched").exists()


def test_split_takes_shares_of_each_series_own_rows(spark):
    rng = np.random.default_rng(5)
    stamps = {sid: sorted(rng.choice(20_000, n, replace=False).tolist()) for sid, n in ((1, 672), (2, 673), (3, 675), (4, 700), (5, 1500), (6, 4321))}
    at = lambda slot: dt.datetime(2019, 1, 1) + dt.timedelta(minutes=15 * slot)
    clean = spark.createDataFrame([(sid, at(slot), 1.0) for sid, slots in stamps.items() for slot in slots], "series_id bigint, ts timestamp_ntz, load_kw double")
    rows = series.tag_row_split(series.history_features(clean), series.row_split_bounds(clean)).collect()
    found = {(r.series_id, r.ts): (r.split, r.ts < r.bias_end if r.bias_end else True, bool(r.holdout_start) and r.ts >= r.holdout_start) for r in rows}
    expected = {}
    for sid, slots in stamps.items():
        own = slots[672:]
        n, later = len(own), [i for i in range(1, len(own) + 1) if 30 * i > 13 * len(own)]
        for i, slot in enumerate(own, 1):
            split = "train" if 3 * i <= n else "dev" if 30 * i <= 13 * n else "validation"
            j, v = i - n + len(later), len(later)
            expected[sid, at(slot)] = (split, 8 * j <= v, 4 * j > 3 * v)
    assert found == expected


def test_a_stored_table_leaves_no_shuffle_files_behind(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> dict[str, int]:
        files = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(manager.getAllFiles())
        return {f.getName(): f.length() for f in files if f.getName().endswith(".data")}

    before = shuffled()
    assert store(spark.range(100_000).select(F.rand(7).alias("x")).repartition(4), "numbers").count() == 100_000
    # Files are deleted a moment later.
    size = lambda: sum(length for name, length in shuffled().items() if name not in before)
    for _ in range(50):
        if size() < 100_000:
            break
        time.sleep(0.2)
    assert size() < 100_000


def _with_loads(source: str, target: str, start: dt.datetime, factor: float) -> str:
    """A copy of an export with the loads from `start` on multiplied."""
    shutil.copytree(source, target)
    path = os.path.join(target, "load_readings.parquet")
    table = pq.read_table(path)
    stamps = pd.to_datetime(table["stamp"].to_pandas(), format="%d%b%Y:%H:%M:%S")
    loads = table["load_kw"].to_numpy() * np.where(stamps >= start, factor, 1.0)
    pq.write_table(table.set_column(table.schema.get_field_index("load_kw"), "load_kw", pa.array(loads)), path)
    return target


def test_stored_tables_take_less_disk_than_by_default(spark, tmp_path):
    rows = spark.range(0, 100_000, 1, 1).selectExpr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, 15 * int(id)) AS ts", "id % 977 / 8 AS load_kw")
    rows.write.parquet(str(tmp_path / "default"), compression="snappy")
    stored = store(rows, "compact", made := [])
    size = lambda folder: sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).glob("*.parquet"))
    assert size(made[0]) < 0.8 * size(str(tmp_path / "default"))
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 100_000
