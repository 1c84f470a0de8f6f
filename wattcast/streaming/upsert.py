"""Partition-scoped upserts into stored Parquet tables.

A stored table is partitioned by a date column. Merging a set of incoming
rows touches only the partitions those rows fall in. Those partitions are
read back (pruned by a semi-join on the partition column), combined with the
incoming rows, reduced to one row per key, written to a staging folder, and
swapped in by dynamic partition overwrite. Other partitions are never read
or rewritten.

An overwrite deletes a partition before the new one is in place. So the table
first records which staging folder is to replace its partitions. If a run stops
in between, the next one finishes that swap before it reads the table.

The reductions used here (latest receipt by (received_at, reading_id),
first reject per reading_id, full recomputation of a day) are associative,
commutative and idempotent. So batches can be applied in any order, and a
replayed batch after a failure leaves the table as it was. That is what
makes the streaming jobs restart-safe.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.session import scratch_dir

# Spark's readers skip files whose names begin with an underscore.
_SWAP = "_swap"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table was ever written in full; a first write that was stopped does not count."""
    fs, hpath = _fs(spark, os.path.join(path, "_SUCCESS"))
    return bool(fs.exists(hpath))


def _record_swap(spark: SparkSession, table: str, stage: str) -> None:
    """Note in the table's folder the staging folder that is being swapped in; empty: none."""
    fs, hpath = _fs(spark, os.path.join(table, _SWAP))
    stream = fs.create(hpath, True)
    stream.write(bytearray(stage.encode()))
    stream.close()


def finish_swap(spark: SparkSession, table: str, partition: str) -> None:
    """Swap in the staging folder that the table has on record, if any. Doing so twice changes nothing."""
    fs, hpath = _fs(spark, os.path.join(table, _SWAP))
    if not fs.exists(hpath):
        return
    stream = fs.open(hpath)
    stage = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    if stage:
        write_partitioned(spark.read.parquet(stage), table, partition, dynamic=True)
        _record_swap(spark, table, "")


def _replace(spark: SparkSession, table: str, rows: DataFrame, partition: str) -> None:
    stage = scratch_dir(spark, f"stage-{uuid.uuid4().hex[:12]}")
    write_partitioned(rows, stage, partition)
    _record_swap(spark, table, stage)
    finish_swap(spark, table, partition)
    remove_own_folder(spark, stage)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_partitioned(df: DataFrame, path: str, partition: str, dynamic: bool = False) -> None:
    writer = df.hint("rebalance", partition).sortWithinPartitions(partition).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).parquet(path)


def upsert_partitions(spark: SparkSession, table: str, incoming: DataFrame, partition: str,
                      reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Merge `incoming` into `table`, replacing only the partitions it touches.

    `reduce` maps existing-plus-incoming rows of the touched partitions to the
    rows to keep; it must keep the `partition` column and the table's columns.
    """
    incoming = incoming.persist()
    try:
        if incoming.isEmpty():
            return
        if not table_exists(spark, table):
            write_partitioned(reduce(incoming), table, partition)
            return
        finish_swap(spark, table, partition)
        touched = incoming.select(partition).distinct()
        existing = spark.read.parquet(table).join(F.broadcast(touched), partition, "left_semi")
        merged = reduce(existing.unionByName(incoming, allowMissingColumns=False))
        _replace(spark, table, merged, partition)
    finally:
        incoming.unpersist()


def replace_partitions(spark: SparkSession, table: str, rows: DataFrame, partition: str) -> None:
    """Replace the partitions that `rows` fall in by exactly those rows; other partitions stay.

    A caller whose rows derive from the table itself calls `finish_swap` before reading it.
    """
    finish_swap(spark, table, partition)
    rows = rows.persist()
    try:
        if rows.isEmpty():
            return
        if not table_exists(spark, table):
            write_partitioned(rows, table, partition)
            return
        _replace(spark, table, rows, partition)
    finally:
        rows.unpersist()
