"""What keeps jobs within bounds on large tables: rows with many columns stay in place, and stored blocks are deleted."""

import os
import re
import time

import pytest
from pyspark.sql import functions as F

from tests.synthetic import write_export
from wattcast.operators import series
from wattcast.plans.feature_jobs import build_feature_table


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(str(tmp_path_factory.mktemp("export")))


def test_feature_table_reads_the_readings_once(spark, export):
    plan = build_feature_table(spark, export)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[reading_id#", plan)) == 1


def test_labelling_splits_shuffles_no_features(spark):
    at = F.lit("2020-01-01").cast("timestamp_ntz")
    rows = spark.range(100).select(F.col("id").alias("series_id"), at.alias("ts"), F.lit(1.0).alias("lag_192"))
    bounds = rows.select("series_id", *(at.alias(name) for name in ("dev_start", "validation_start", "bias_end", "holdout_start")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table of very many series
    try:
        plan = series.tag_row_split(rows, bounds)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" not in plan
