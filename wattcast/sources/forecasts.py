"""Issued forecasts: resolve reissues and repeats to the value in force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_forecasts(issued: DataFrame) -> DataFrame:
    """One row per (series_id, model, ts): latest issued_at, ties to the larger forecast_id.

    A max over a struct, so the reduction is a partial-then-final hash aggregate.
    """
    winner = F.max(F.struct("issued_at", "forecast_id", "forecast_kw"))
    return (issued.filter(F.col("forecast_kw").isNotNull() & ~F.isnan("forecast_kw"))
            .groupBy("series_id", "model", F.col("target_ts").alias("ts"))
            .agg(winner.alias("w"))
            .select("series_id", "model", "ts", F.col("w.forecast_kw").alias("forecast_kw"),
                    F.col("w.issued_at").alias("issued_at"), F.col("w.forecast_id").alias("forecast_id")))


def forecasts_wide(latest: DataFrame, models=("mse", "q667", "q75", "p10", "p90")) -> DataFrame:
    """One row per (series_id, ts) with a column per model (null where not issued)."""
    aggs = [F.max(F.when(F.col("model") == m, F.col("forecast_kw"))).alias(m) for m in models]
    return latest.filter(F.col("model").isin(*models)).groupBy("series_id", "ts").agg(*aggs)


# Reference SQL (DuckDB).
LATEST_FORECASTS_SQL = """
SELECT series_id, model, target_ts AS ts, forecast_kw, issued_at, forecast_id
FROM issued_forecasts
WHERE forecast_kw IS NOT NULL AND NOT isnan(forecast_kw)
QUALIFY row_number() OVER (PARTITION BY series_id, model, target_ts ORDER BY issued_at DESC, forecast_id DESC) = 1
"""
