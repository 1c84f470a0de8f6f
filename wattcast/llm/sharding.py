"""Dealing documents into shards of nearly equal bytes, with equal texts side by side.

Every document has a place on a line: a hash of its text, then one of its id. Size-weighted
samples of places give quantile boundaries for many small ranges. The exact bytes of each
range are then summed, ranges that came out overfull are sampled again and subdivided, and
runs of ranges form the shards. A group of equal texts is cut only if it is larger than a
range, so it stays in one shard unless it would overfill it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.tables import store

SHARDS = 24
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
# A range of more than so many times its fair share is subdivided.
OVERFULL = 2.0
# Bytes that a record costs beside its text.
RECORD_BYTES = 8
_ID_BITS = 31


@dataclass(frozen=True)
class ShardPlan:
    """First places of all ranges but the first, and each range's shard and first slot there."""

    bounds: np.ndarray
    shards: np.ndarray
    slots: np.ndarray


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES


def _place() -> Column:
    text = F.shiftrightunsigned(F.xxhash64("text"), 32)
    return F.shiftleft(text, _ID_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS))


def _range(bounds: np.ndarray, column: str = "place") -> Column:
    @F.pandas_udf("int")
    def number(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, place.to_numpy(), side="right").astype(np.int32))

    return number(column)


def _quantiles(sample: list, count: int) -> np.ndarray:
    """Up to count - 1 boundaries between places, moved to the start of a group of equal texts unless that is taken."""
    if not sample or count < 2:
        return np.zeros(0, dtype=np.int64)
    places, weights = np.array(sorted(sample), dtype=np.int64).T
    before = np.cumsum(weights) - weights / 2
    bounds: list[int] = []
    for i in np.unique(np.searchsorted(before, np.arange(1, count) * weights.sum() / count)):
        place = int(places[min(i, len(places) - 1)])
        start = place >> _ID_BITS << _ID_BITS
        bounds.append(start if start > (bounds[-1] if bounds else -1) else place)
    return np.unique(bounds)


def _sample(keyed: DataFrame, draws_per_byte: float) -> list:
    """(place, draws): each row is drawn in proportion to its size."""
    chance = F.pmod(F.xxhash64("place", F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    return [tuple(r) for r in keyed.select("place", F.floor(F.col("size") * draws_per_byte + chance).alias("draws")).where("draws > 0").collect()]


def plan_shards(keyed: DataFrame, shards: int, ranges_per_shard: int = RANGES_PER_SHARD) -> ShardPlan:
    """Plan from rows of place and size. The driver sees a fixed number of samples and one sum per range."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = shards * ranges_per_shard
    share = max(total / ranges, 1)
    bounds = _quantiles(_sample(keyed, SAMPLES_PER_RANGE / share), ranges)
    while True:
        sums = {r["range"]: r for r in keyed.groupBy(_range(bounds).alias("range")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("place").alias("low"), F.max("place").alias("high")).collect()}
        overfull = [i for i, r in sums.items() if r["bytes"] > OVERFULL * share and r["low"] < r["high"]]
        if not overfull:
            break
        sample = _sample(keyed.where(_range(bounds).isin(overfull)), 4 * SAMPLES_PER_RANGE / share)
        home = np.searchsorted(bounds, [p for p, _ in sample], side="right")
        added = [_quantiles([s for s, h in zip(sample, home, strict=True) if h == i], int(sums[i]["bytes"] / share) + 1) for i in overfull]
        finer = np.unique(np.concatenate([bounds, *added]))
        if len(finer) == len(bounds):
            break  # what is left are single documents or copies of one row
        bounds = finer
    size, rows = (np.array([sums[i][k] if i in sums else 0 for i in range(len(bounds) + 1)], dtype=np.int64) for k in ("bytes", "rows"))
    middle = np.cumsum(size) - size / 2
    home = np.minimum((middle * shards / max(total, 1)).astype(np.int64), shards - 1)
    first = np.cumsum(rows) - rows
    return ShardPlan(bounds, home, first - first[np.searchsorted(home, home)])


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, size, text_crc32, shard, slot.

    size is the text's UTF-8 bytes plus 8. Shards differ in bytes by about the size of
    a range, 1/64 of a shard, or of one very long text. Slots count from 0 in each shard
    without gaps. A null text counts as the empty one, a null id as an id of its own.
    Rows equal in id and text stay together. Other columns are ignored.
    """
    keyed = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
                  .select("doc_id", _size().alias("size"), F.crc32("text").alias("text_crc32"), _place().alias("place")), "places")
    plan = plan_shards(keyed.select("place", "size"), shards)

    @F.pandas_udf("shard int, first long")
    def home(number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"shard": plan.shards[number].astype(np.int32), "first": plan.slots[number]})

    order = Window.partitionBy("range").orderBy("place", "doc_id", "text_crc32")
    return (keyed.withColumn("range", _range(plan.bounds)).withColumn("home", home("range"))
            .select("doc_id", "size", "text_crc32", "home.shard", (F.col("home.first") + F.row_number().over(order) - 1).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write all columns of `docs` to `path`, one folder shard=N per shard. One shuffle moves the texts.

    If `docs` has a column shard of its own, the folders are named document_shard=N.
    """
    folder = "document_shard" if "shard" in map(str.lower, docs.columns) else "shard"
    keyed = docs.withColumns({"__size": _size(), "__place": _place()})
    plan = plan_shards(store(keyed.select(F.col("__size").alias("size"), F.col("__place").alias("place")), "places"), shards)

    @F.pandas_udf("int")
    def home(number: pd.Series) -> pd.Series:
        return pd.Series(plan.shards[number].astype(np.int32))

    (keyed.withColumn("__range", _range(plan.bounds, "__place")).repartition("__range").withColumn(folder, home("__range"))
     .sortWithinPartitions(folder, "__place").drop("__size", "__place", "__range").write.partitionBy(folder).parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document of an export."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
