"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Shuffle files of a finished query are of no further use; Spark then deletes them at once.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Loads and times of tables that are read again and again take less disk this way than with Spark's default.
STORED_COMPRESSION = "zstd"
_freeing = {"lock": threading.Lock(), "users": 0, "before": None}

# Settings every job relies on: ANSI-safe arithmetic is written explicitly, times
# are wall clock, and AQE re-plans joins and coalesces small shuffles.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "wattcast",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by spark.checkpoint.dir.

    On a cluster this setting must name shared storage and is used as is. A run
    in a single process gets a fresh folder of its own where it is unset.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="wattcast-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint location for intermediate tables."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, name)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of queries that finish in the meantime are deleted, not kept until the driver collects garbage.

    Threads may overlap; the last one to leave restores the setting.
    """
    with _freeing["lock"]:
        if not _freeing["users"]:
            _freeing["before"] = spark.conf.get(_FREE_SHUFFLES, None)
            spark.conf.set(_FREE_SHUFFLES, "true")
        _freeing["users"] += 1
    try:
        yield
    finally:
        with _freeing["lock"]:
            _freeing["users"] -= 1
            if not _freeing["users"]:
                if _freeing["before"] is None:
                    spark.conf.unset(_FREE_SHUFFLES)
                else:
                    spark.conf.set(_FREE_SHUFFLES, _freeing["before"])


def store(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write `df` to a new folder in the shared checkpoint location and read it back, which cuts its lineage.

    The folder is added to `made`, for a caller that discards it later.
    """
    path = scratch_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex[:12]}")
    if made is not None:
        made.append(path)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path, compression=STORED_COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Delete folders that `store` made in this run, and take them off the list."""
    while made:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
