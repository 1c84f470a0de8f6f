"""Model jobs: fit the forecasters on the stored feature table and forecast ahead.

One global model per method is fitted over the rows of every series: ridge,
random forest, and boosted trees for the mean and for quantiles. Rows come
from the stored feature table, labelled train / dev / validation by shares of each series' own rows.
Fitting runs on the train split, stopping on dev, and forecasts cover the
validation period. Every fitted model goes to a model store under a key made
from its settings, feature list and a fingerprint of its training rows, so
a second job with the same inputs reloads it instead of fitting again.

The per-series statistical forecasts (Holt-Winters, seasonal ARIMA) are
fitted per series on recent history; see `wattcast.models.per_series`.

When the train split is empty (every series starts after it), no global
model can be fitted and the jobs return an empty result with the declared
columns.
"""

from __future__ import annotations

import json
import operator
import os
from collections.abc import Callable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattcast.config import DEFAULT_SPEC, MODEL_TAUS, WEATHER_MEASURES, BoostSettings, ForestSettings, SeriesSpec
from wattcast.models import design
from wattcast.models.boosting import BoostedModel, fit_boosted, read_text, score, write_text
from wattcast.models.design import LABEL, LEVEL, NoTrainingRows
from wattcast.models.forest import ForestModel, fit_forest
from wattcast.models.linear import fit_ridge, ridge_from_json, ridge_to_json
from wattcast.models.per_series import forecast_per_series
from wattcast.models.store import ModelStore, input_fingerprint, settings_key
from wattcast.operators import features as feature_ops
from wattcast.operators import scoring, series, strategy
from wattcast.operators.schedule import future_features, schedule_format, write_schedules
from wattcast.plans.feature_jobs import Inputs
from wattcast.plans.ingest import run_folder
from wattcast.session import STORED_COMPRESSION, scratch_dir, shuffles_freed, store
from wattcast.sources.tables import Tables

# Spark setting naming a shared folder for stored models; a per-session folder
# under the checkpoint location is used when it is unset.
MODEL_STORE_SETTING = "wattcast.model.store"

# Levels of the band models.
INTERVAL_TAUS = (0.1, 0.5, 0.9)

SCHEDULE_MODELS = ("q667", "q75", "p10", "p90")
# A schedule covers two days from models relative to each series' level, so a few quick rounds suffice.
SCHEDULE_SETTINGS = BoostSettings(max_rounds=60, learning_rate=0.2, max_depth=6, patience=10)

RIDGE_ALPHA = 1.0

# Per-series statistical models: rows of history fitted and the furthest step forecast.
HOLT_WINTERS_HISTORY_ROWS = 8640
SARIMA_HISTORY_ROWS = 2880
STATISTICAL_HORIZON = 1344

# Feature groups of the importance report, tested in this order.
IMPORTANCE_GROUPS = (
    ("history", ("lag", "rolling")),
    ("weather", None),
    ("time", ("hour", "slot", "peak", "dow")),
    ("calendar", ("holiday", "covid", "weekend")),
)

POINT_FORECAST = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("load_kw", T.DoubleType()), T.StructField("forecast_kw", T.DoubleType())])
QUANTILE_FORECAST = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("tau", T.DoubleType()), T.StructField("load_kw", T.DoubleType()),
    T.StructField("forecast_kw", T.DoubleType())])
BAND_FORECAST = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("load_kw", T.DoubleType()), T.StructField("p10", T.DoubleType()),
    T.StructField("p50", T.DoubleType()), T.StructField("p90", T.DoubleType())])
IMPORTANCE = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("n_splits", T.LongType()), T.StructField("total_gain", T.DoubleType()),
    T.StructField("group", T.StringType())])
SCHEDULE = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("Date", T.StringType()),
    T.StructField("TimeSlot", T.StringType()), T.StructField("SlotNo", T.IntegerType()),
    T.StructField("Forecast_kW", T.DoubleType()), T.StructField("P10_kW", T.DoubleType()),
    T.StructField("P90_kW", T.DoubleType()), T.StructField("IsPeakHour", T.IntegerType()),
    T.StructField("Quantile_Used", T.DoubleType())])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def model_store(spark: SparkSession) -> ModelStore:
    root = spark.conf.get(MODEL_STORE_SETTING, None) or scratch_dir(spark, "model-store")
    return ModelStore(spark, root)


def quantile_name(tau: float) -> str:
    """Store name of a quantile model: the issued-model name where one exists (q667, q75, p10, p90)."""
    for name, level in MODEL_TAUS.items():
        if name != "mse" and abs(level - tau) < 1e-9:
            return name
    return f"p{round(tau * 100):02d}" if abs(tau * 100 - round(tau * 100)) < 1e-9 else f"q{round(tau * 1000)}"


_STORED: dict[tuple, str] = {}


def _stored(spark: SparkSession, root: str, spec: SeriesSpec, name: str, build: Callable[[str], None]) -> DataFrame:
    """A table derived from `root`, stored and reused by later model jobs until an input file changes."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(root)
    state = input_fingerprint(files, ["path", "length", "modificationTime"])
    key = (spark.sparkContext.applicationId, os.path.abspath(root) if "://" not in root else root, spec, state, name)
    if key not in _STORED:
        path = run_folder(spark, name)
        with shuffles_freed(spark):
            build(path)
        _STORED[key] = path
    return spark.read.parquet(_STORED[key])


def stored_feature_table(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    inp, clean = Inputs(spark, root, spec), stored_clean(spark, root, spec)
    table = _stored(spark, root, spec, "features", lambda path: feature_ops.write_feature_table(
        feature_ops.feature_table(clean, inp.meters, inp.weather, inp.holidays, spec), path))
    return table.select(spec.key, spec.time, spec.value, *feature_ops.FEATURES)


def stored_clean(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return _stored(spark, root, spec, "clean", lambda path: Inputs(spark, root, spec).clean.write.parquet(path, compression=STORED_COMPRESSION))


def stored_bounds(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Where the train, dev, validation and hold-out rows of each series begin."""
    return _stored(spark, root, spec, "bounds", lambda path: series.row_split_bounds(stored_clean(spark, root, spec), spec).write.parquet(path))


class Design:
    """The model rows of one export folder and the keys of models fitted on them.

    `split_by` chooses the labelling: 'rows' takes fixed shares of each series' own rows for
    train, dev and validation; 'recent' keeps each series' last `stop_days` days of
    history for early stopping and fits on everything before; with 'given' the table has a column `split`. With `relative`,
    label and load history are divided by each series' recent level; forecasts
    are then multiplied by LEVEL.
    """

    def __init__(self, spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC, split_by: str = "rows",
                 stop_days: int = 14, relative: bool = False, table: DataFrame | None = None):
        self.spark, self.root, self.spec = spark, root, spec
        table = stored_feature_table(spark, root, spec) if table is None else table
        self.features = design.present_features(table)
        k, t = spec.key, spec.time
        if split_by == "rows":
            table = series.tag_row_split(table, stored_bounds(spark, root, spec), spec)
        elif split_by == "recent":
            last = table.groupBy(k).agg(F.max(t).alias("_last"))
            stops = F.col(t) > F.col("_last") - F.expr(f"INTERVAL {int(stop_days)} DAYS")
            table = table.join(F.broadcast(last), k).withColumn("split", F.when(stops, "dev").otherwise("train")).drop("_last")
        self.rows = design.with_label(design.relative_to_level(table, spec) if relative else table, spec)
        self.split_by = split_by
        self._fingerprint = None

    @property
    def filled(self) -> DataFrame:
        return design.filled(self.rows, self.features)

    @property
    def fingerprint(self) -> str:
        if self._fingerprint is None:
            fit_rows = self.rows.filter(F.col("split").isin("train", "dev"))
            self._fingerprint = input_fingerprint(fit_rows, [self.spec.key, self.spec.time, LABEL, "split", *self.features])
        return self._fingerprint

    def key(self, name: str, settings: dict) -> str:
        return settings_key(f"{self.split_by}/{name}", settings, self.features, self.fingerprint)

    def validation(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "validation")

    def forecasts(self, rows: DataFrame, models: dict[str, BoostedModel], keep: list[str]) -> DataFrame:
        """The columns `keep` and the forecast load of each model, all scored in one pass."""
        scored = score(rows, models, [*keep, LEVEL])
        return scored.select(*keep, *((F.col(name) * F.col(LEVEL)).alias(name) for name in models))


# ---------------------------------------------------------------------------
# Fitting through the store


def boosted_entry(d: Design, tau: float | None, settings: BoostSettings, prefix: str = "boosted") -> tuple[str, str]:
    """Name and key of a boosted model in the store."""
    name = f"{prefix}_{'mse' if tau is None else quantile_name(tau)}"
    return f"{d.split_by}-{name}", d.key(name, {"tau": tau, **asdict(settings)})


def stored_boosted(d: Design, models: ModelStore, taus, settings: BoostSettings = BoostSettings(), prefix: str = "boosted",
                   meta: dict | None = None) -> dict[float | None, BoostedModel]:
    """{tau: model}, where None stands for the mean. Those not yet stored are fitted together."""
    entries = {tau: boosted_entry(d, tau, settings, prefix) for tau in taus}
    missing = [tau for tau, entry in entries.items() if not models.holds(*entry)]
    fitted = dict(zip(missing, fit_boosted(d.rows, d.features, missing, settings), strict=True)) if missing else {}
    return {tau: models.get_or_fit(name, key, fit=lambda tau=tau: fitted[tau],
                                   save=lambda m, path, name=name: m.save(path, {"name": name, "settings": asdict(settings), **(meta or {})}),
                                   load=BoostedModel.load)[0] for tau, (name, key) in entries.items()}


def stored_ridge(d: Design, models: ModelStore, alpha: float = RIDGE_ALPHA):
    model, _ = models.get_or_fit(
        f"{d.split_by}-ridge", d.key("ridge", {"alpha": alpha}),
        fit=lambda: fit_ridge(d.filled, d.features, alpha),
        save=lambda m, path: write_text(path, "ridge.json", ridge_to_json(m)),
        load=lambda path: ridge_from_json(read_text(path, "ridge.json")))
    return model


def stored_forest(d: Design, models: ModelStore, settings: ForestSettings = ForestSettings()) -> ForestModel:
    return models.get_or_fit(
        f"{d.split_by}-random_forest", d.key("random_forest", asdict(settings)), fit=lambda: fit_forest(d.rows, d.features, settings),
        save=lambda m, path: m.save(d.spark, path), load=lambda path: ForestModel.load(d.spark, path))[0]


def cost_optimal_taus(spark: SparkSession, root: str) -> list[float]:
    """Distinct cost-optimal quantile levels of the tariff table (a handful of rows)."""
    taus = scoring.optimal_quantile(Tables(spark, root).tariff_bands).select("tau").where("tau is not null").distinct().collect()
    return sorted(float(r[0]) for r in taus)


# ---------------------------------------------------------------------------
# Jobs


def ridge_forecast(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Ridge regression on standardised features; validation forecasts clipped at zero."""
    d = Design(spark, root, spec)
    try:
        model = stored_ridge(d, model_store(spark))
    except NoTrainingRows:
        return empty(spark, POINT_FORECAST)
    return d.filled.where("split = 'validation'").select(spec.key, spec.time, F.col(spec.value).alias("load_kw"),
                                                         F.greatest(model.expression(), F.lit(0.0)).alias("forecast_kw"))


def random_forest_forecast(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Random forest of load on the features; validation forecasts clipped at zero."""
    d = Design(spark, root, spec, relative=True)
    try:
        model = stored_forest(d, model_store(spark))
    except NoTrainingRows:
        return empty(spark, POINT_FORECAST)
    keep = [spec.key, spec.time, spec.value]
    return d.forecasts(d.validation(), {"forecast_kw": model}, keep).withColumn("forecast_kw", F.greatest("forecast_kw", F.lit(0.0)))


def boosted_mean_forecast(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC,
                          settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Boosted trees on squared loss, stopped early on dev; unclipped validation forecasts."""
    d = Design(spark, root, spec, relative=True)
    try:
        model = stored_boosted(d, model_store(spark), [None], settings)[None]
    except NoTrainingRows:
        return empty(spark, POINT_FORECAST)
    return d.forecasts(d.validation(), {"forecast_kw": model}, [spec.key, spec.time, spec.value])


def boosted_quantile_forecast(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC,
                              settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Boosted trees on pinball loss at each cost-optimal level of the tariff table (2/3 and 0.75)."""
    d = Design(spark, root, spec, relative=True)
    taus = cost_optimal_taus(spark, root)
    try:
        models = stored_boosted(d, model_store(spark), taus, settings)
    except NoTrainingRows:
        return empty(spark, QUANTILE_FORECAST)
    keep = [spec.key, spec.time, spec.value]
    wide = d.forecasts(d.validation(), {f"f{i}": models[tau] for i, tau in enumerate(taus)}, keep)
    each = F.explode(F.array(*(F.struct(F.lit(tau).alias("tau"), F.col(f"f{i}").alias("forecast_kw")) for i, tau in enumerate(taus))))
    return wide.select(*keep, each.alias("f")).select(spec.key, spec.time, "f.tau", F.col(spec.value).alias("load_kw"), "f.forecast_kw")


def interval_forecasts(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC,
                       settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Independent quantile models at 0.1, 0.5 and 0.9: a P10 to P90 band (crossings kept)."""
    d = Design(spark, root, spec, relative=True)
    try:
        models = stored_boosted(d, model_store(spark), INTERVAL_TAUS, settings)
    except NoTrainingRows:
        return empty(spark, BAND_FORECAST)
    return d.forecasts(d.validation(), dict(zip(("p10", "p50", "p90"), models.values(), strict=True)), [spec.key, spec.time, spec.value])


def feature_group(name):
    """Group label of a feature name, by the first matching rule."""
    out = F.lit("other")
    for group, words in reversed(IMPORTANCE_GROUPS):
        if words is None:
            hit = name.isin(*WEATHER_MEASURES, "temp_squared", "heat_index_x_peak")
        else:
            hit = reduce(operator.or_, [name.contains(w) for w in words])
        out = F.when(hit, F.lit(group)).otherwise(out)
    return out


def feature_importance_top20(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC,
                             settings: BoostSettings = BoostSettings(), top: int = 20) -> DataFrame:
    """The features most often split on by the boosted 2/3-quantile model, with gain and group."""
    d = Design(spark, root, spec, relative=True)
    tau = MODEL_TAUS["q667"]
    try:
        model = stored_boosted(d, model_store(spark), [tau], settings)[tau]
    except NoTrainingRows:
        return empty(spark, IMPORTANCE)
    counts = spark.createDataFrame(model.importance(), "feature string, n_splits long, total_gain double")
    rank = F.row_number().over(Window.orderBy(F.col("n_splits").desc(), F.col("feature")))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select("rank", "feature", "n_splits", "total_gain", feature_group(F.col("feature")).alias("group")))


def _statistical_forecast(spark: SparkSession, root: str, spec: SeriesSpec, method: str, history_rows: int, clip: bool) -> DataFrame:
    cuts = stored_bounds(spark, root, spec).select(spec.key, F.col("validation_start").alias("cut"))
    return forecast_per_series(stored_clean(spark, root, spec), method, history_rows, cuts, STATISTICAL_HORIZON, clip, spec=spec)


def holt_winters_forecast(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: damped additive Holt-Winters on the last 90 days before the first validation slot."""
    return _statistical_forecast(spark, root, spec, "holt_winters", HOLT_WINTERS_HISTORY_ROWS, clip=True)


def sarima_forecast(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: seasonal ARIMA (1,0,1)(1,0,1) with a daily season on the last 30 days."""
    return _statistical_forecast(spark, root, spec, "sarima", SARIMA_HISTORY_ROWS, clip=False)


def model_store_job(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC,
                    settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Fit or reload every global model; one row per model with how it was obtained.

    status is 'reused' when a stored model's key (settings, features, input
    fingerprint) matches, 'fitted' when it was trained and saved now, and
    'no_training_rows' when the train split is empty.
    """
    d, plain = Design(spark, root, spec, relative=True), Design(spark, root, spec)
    models = model_store(spark)
    taus = [None, *sorted(set(cost_optimal_taus(spark, root)) | set(INTERVAL_TAUS))]
    plan = [("rows-ridge", plain.key("ridge", {"alpha": RIDGE_ALPHA}), {"alpha": RIDGE_ALPHA}),
            ("rows-random_forest", d.key("random_forest", asdict(ForestSettings())), asdict(ForestSettings())),
            *((*boosted_entry(d, tau, settings), {"tau": tau, **asdict(settings)}) for tau in taus)]
    status = {name: "reused" if models.holds(name, key) else "fitted" for name, key, _ in plan}
    try:
        stored_ridge(plain, models)
        stored_forest(d, models)
        stored_boosted(d, models, taus, settings)
    except NoTrainingRows:
        status = dict.fromkeys(status, "no_training_rows")
    rows = [(name.removeprefix("rows-"), status[name], key, models.path(name, key), len(d.features), json.dumps(conf, sort_keys=True)) for name, key, conf in plan]
    return spark.createDataFrame(rows, "model string, status string, settings_key string, path string, n_features int, settings string")


def model_comparison_run(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC,
                         settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Score every model on the validation period and on its first 14 days, per series.

    Models: seasonal naive, ridge, random forest, boosted mean, boosted 2/3 and
    0.75 quantiles, their peak hybrid, Holt-Winters and seasonal ARIMA. All
    forecasts are stacked long, aligned to the actual slots (a forecast that
    stops early is padded with its last value, counted in n_padded) and scored
    by one aggregate.
    """
    k, t = spec.key, spec.time
    clean = stored_clean(spark, root, spec)
    actual = series.tag_row_split(clean, stored_bounds(spark, root, spec), spec).where("split = 'validation'").select(k, t, spec.value)
    parts = [series.seasonal_naive(clean, spec).join(actual.select(k, t), [k, t], "left_semi")
             .select(k, t, F.lit("naive").alias("model"), "forecast_kw")]
    for name, job in (("ridge", ridge_forecast), ("random_forest", random_forest_forecast)):
        parts.append(job(spark, root, spec).select(k, t, F.lit(name).alias("model"), "forecast_kw"))
    parts.append(boosted_mean_forecast(spark, root, spec, settings)
                 .select(k, t, F.lit("boosted_mse").alias("model"), "forecast_kw"))
    quant = boosted_quantile_forecast(spark, root, spec, settings)
    for tau in (MODEL_TAUS["q667"], MODEL_TAUS["q75"]):
        parts.append(quant.filter(F.abs(F.col("tau") - tau) < 1e-9)
                     .select(k, t, F.lit(f"boosted_{quantile_name(tau)}").alias("model"), "forecast_kw"))
    wide = quant.groupBy(k, t).agg(
        F.max(F.when(F.abs(F.col("tau") - MODEL_TAUS["q667"]) < 1e-9, F.col("forecast_kw"))).alias("q667"),
        F.max(F.when(F.abs(F.col("tau") - MODEL_TAUS["q75"]) < 1e-9, F.col("forecast_kw"))).alias("q75"))
    parts.append(strategy.peak_hybrid(wide, spec).select(k, t, F.lit("boosted_hybrid").alias("model"),
                                                         F.col("hybrid_kw").alias("forecast_kw")))
    for name, job in (("holt_winters", holt_winters_forecast), ("sarima", sarima_forecast)):
        parts.append(job(spark, root, spec).select(k, t, F.lit(name).alias("model"), "forecast_kw"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    head = actual.withColumn("row_no", F.row_number().over(series.by_series(spec))).where(F.col("row_no") <= spec.eval_head_rows).select(k, t)
    # Forecasts that stop early (the per-series fits cover 14 days) are padded with their last value.
    paired = scoring.align_to_actuals(actual, stacked, spec)
    head_paired = paired.join(head, [k, t], "left_semi").withColumn("window", F.lit("first_14_days"))
    both = paired.withColumn("window", F.lit("validation")).unionByName(head_paired)
    return both.groupBy(k, "window", "model").agg(*scoring.score_columns(spec),
                                                  F.count_if("padded").alias("n_padded"))


def dispatch_forecast(spark: SparkSession, root: str, spec: SeriesSpec = DEFAULT_SPEC,
                      settings: BoostSettings = SCHEDULE_SETTINGS) -> DataFrame:
    """Per-slot q667, q75, p10 and p90 forecasts for the next two days of every series.

    Models are fitted on each series' history up to its last two weeks, and
    stopped on those two weeks; then they forecast the future feature rows.
    """
    k, t = spec.key, spec.time
    d = Design(spark, root, spec, split_by="recent", relative=True)
    inp, clean = Inputs(spark, root, spec), stored_clean(spark, root, spec)
    weather = store(inp.weather, "weather")
    history = feature_ops.load_weather_join(clean, inp.meters, weather, spec)
    future = future_features(clean, history, feature_ops.station_heat_index_present(weather), inp.meters,
                             inp.holidays, spec)
    models = stored_boosted(d, model_store(spark), [MODEL_TAUS[name] for name in SCHEDULE_MODELS], settings, prefix="dispatch")
    named = dict(zip(SCHEDULE_MODELS, models.values(), strict=True))
    return strategy.floor_and_fallback(d.forecasts(design.relative_to_level(future, spec), named, [k, t]), spec)


def dispatch_schedule(spark: SparkSession, root: str, out_dir: str | None = None, spec: SeriesSpec = DEFAULT_SPEC,
                      settings: BoostSettings = SCHEDULE_SETTINGS) -> DataFrame:
    """The two-day dispatch schedule of every series from trained quantile models, exported as CSV."""
    try:
        bands = dispatch_forecast(spark, root, spec, settings)
    except NoTrainingRows:
        return empty(spark, SCHEDULE)
    sched = schedule_format(bands, "q75", "q667", "p10", "p90", spec)
    write_schedules(sched, out_dir or run_folder(spark, "schedules"), spec)
    return sched
