"""Shared helpers: stored intermediate tables and texts of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.session import scratch_dir

# Shuffle files of a finished write are of no further use; Spark then deletes them at once.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MOST_BROADCAST_IDS = 1_000_000
# Texts that a task holds as Python objects at once.
SLICE_BYTES = 1_000_000

_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder in the shared checkpoint location and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks it ran.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")
    with _setting(spark, _FREE_SHUFFLES, "true"):
        df.write.parquet(path)
    if (made := _stored.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_tables() -> Iterator[list[str]]:
    """The folders that `store` makes in the meantime, in order."""
    made: list[str] = []
    token = _stored.set(made)
    try:
        yield made
    finally:
        _stored.reset(token)


def discard(spark: SparkSession, made: list[str]) -> None:
    """Delete folders that `stored_tables` named, once nothing reads them any more."""
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def lookup_table(rows: DataFrame, name: str, most: int) -> DataFrame:
    """`rows`, stored, to join large rows with: sent to every executor if they are at most `most`.

    Then a key that most large rows share stays spread over all tasks.
    """
    stored = store(rows, name)
    return F.broadcast(stored) if stored.count() <= most else stored


def id_table(ids: DataFrame, most: int = MOST_BROADCAST_IDS) -> DataFrame:
    """A one-column table of ids, stored, to join large rows with.

    Up to `most` ids, some 30 MB, go to every executor, so the large rows stay where
    they are. Beyond that the table is left to an ordinary join.
    """
    return lookup_table(ids, "ids", most)


def bounded(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES in `column`, or one row if that is longer.

    A list of numbers counts eight times its length, for Python's numbers are larger.
    """
    for batch in batches:
        values = batch.column(column)
        is_list = pa.types.is_list(values.type)
        sizes = pc.fill_null(pc.list_value_length(values) if is_list else pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes * (8 if is_list else 1)) // SLICE_BYTES
        edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(start, stop - start)
    # Idle Python workers stay; without this each would keep some 100 MB of freed buffers.
    del batches
    pa.default_memory_pool().release_unused()


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """UTF-8 bytes of a string column; a null counts as the empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.large_binary()).to_pylist()]


def long_lists(lists: list, kind: pa.DataType) -> pa.Array:
    """One Arrow list per NumPy array."""
    offsets = np.zeros(len(lists) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in lists], out=offsets[1:])
    values = np.concatenate(lists) if lists else np.zeros(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))
