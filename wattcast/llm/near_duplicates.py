"""Near-duplicate documents by word shingles: bottom-k sketches, inverted lists, exact Jaccard.

1. One hash function maps every shingle to 63 bits. A document's sketch is the k
   smallest of its shingles' hashes. Documents with equal shingle sets become one class.
2. Values that several classes retain form inverted lists. Classes that reach the
   similarity share at least a known number c of retained values, except with
   probability 1e-9 (a binomial tail). So a class needs a place only in the lists of
   its rarest m - c + 1 shared values; common passages drop out there.
3. The most typical member of each list, its hub, is compared with all others. That
   joins most groups of copies at one comparison a member.
4. Where a hub's lists still hold several components, their members are compared
   across components, in blocks of bounded size. No pair that could join two
   components is left out, and only joined roots are put out.

Comparisons with a hub pass an estimate from the sketch of the union first. Every link
is confirmed by the exact intersection and union of the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.components import components
from wattcast.llm.tables import bounded, id_table, long_lists, store, utf8
from wattcast.llm.word_hashes import hash_many, hash_windows

WORDS_PER_SHINGLE = 5
SIMILARITY_PERCENT = 75
SKETCH_SIZE = 64
MISS_PROBABILITY = 1e-9
# Shingles and documents in one block that is compared with another block.
BLOCK_SHINGLES = 200_000
BLOCK_DOCUMENTS = 2_000
# Columns of the 0/1 matrices whose product counts common shingles.
MATRIX_COLUMNS = 4096


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct 63-bit shingle hashes of each text; A-Z count as a-z."""
    for _, words, _, bounds in hash_many([t.lower() for t in texts]):
        for i in range(len(bounds) - 1):
            own = words[bounds[i]:bounds[i + 1]]
            yield np.unique(hash_windows(own, max(1, min(width, len(own)))) >> np.uint64(1)).astype(np.int64)


def _sketches(batches: Iterable[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        sets = list(shingle_sets(utf8(batch, "text"), width))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()), long_lists([s[:k] for s in sets], pa.int64()),
        ], ["doc_id", "n_shingles", "digest", "sketch"])


def _full_sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), long_lists(list(shingle_sets(utf8(batch, "text"), width)), pa.int64())],
                                         ["doc", "shingles"])


def least_shared(k: int, similarity: float, miss: float) -> list[int]:
    """For sketches of 0 to k values: how many values two similar sets share, but for a chance of `miss`.

    A set so small that any similar partner also fits its sketch has an exact bound.
    """
    bounds = []
    for size in range(k + 1):
        if size <= similarity * k:
            bounds.append(max(1, math.ceil(similarity * size - 1e-9)))
            continue
        tail, shared = 0.0, 0
        while (tail := tail + math.comb(size, shared) * similarity**shared * (1 - similarity) ** (size - shared)) < miss:
            shared += 1
        bounds.append(max(1, shared))
    return bounds


def _spokes(classes: DataFrame, bounds: list[int]) -> DataFrame:
    """(hub, doc) for each member of the inverted lists that the classes need, a list's hub included."""
    values = classes.select("doc", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    own = Window.partitionBy("doc")
    needed = (values.join(shared, "value")
              .withColumn("rank", F.row_number().over(own.orderBy("df", "value")))
              .withColumn("m", F.count("*").over(own))
              .withColumn("ties", F.sum("df").over(own))
              .where(F.col("rank") <= F.col("m") - F.element_at(F.lit(bounds), F.col("size") + 1) + 1))
    needed = store(needed.select("value", "doc", "ties"), "lists")
    hubs = needed.groupBy("value").agg(F.max_by("doc", F.struct("ties", "doc")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    return needed.join(hubs, "value").select("hub", "doc").distinct()


def _verified(pairs: DataFrame, classes: DataFrame, sets: DataFrame, k: int, percent: int, bounds: list[int]) -> DataFrame:
    """The pairs (a, b) whose exact similarity is high enough."""
    sketch = lambda end: classes.select(F.col("doc").alias(end), F.col("sketch").alias(f"sketch_{end}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, k)
    shared = F.size(F.array_intersect(F.array_intersect(union, "sketch_a"), "sketch_b"))
    likely = (pairs.join(sketch("a"), "a").join(sketch("b"), "b")
              .where(shared >= F.element_at(F.lit(bounds), F.least(F.size(union), F.lit(k)) + 1)).select("a", "b"))
    full = lambda end: sets.select(F.col("doc").alias(end), F.col("shingles").alias(f"set_{end}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(full("a"), "a").join(full("b"), "b")
            .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
            .where(F.lit(100) * F.col("both") >= F.lit(percent) * (F.col("sizes") - F.col("both"))).select("a", "b"))


def _joined_roots(group: pa.Table, percent: int) -> pa.Table:
    """Pairs of components that a similar pair of documents joins, between two blocks or within one."""
    roots, left = group.column("root").to_numpy(), group.column("left").to_numpy(zero_copy_only=False)
    sets = group.column("shingles").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    _, column, count = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(roots)), sizes)[count[column] > 1]
    column = np.cumsum(count > 1)[column[count[column] > 1]] - 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    one, other = np.flatnonzero(left), np.flatnonzero(~left) if not left.all() else np.flatnonzero(left)
    common = np.zeros((len(one), len(other)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        cells = slice(*np.searchsorted(column, [first, first + MATRIX_COLUMNS]))
        has = np.zeros((len(roots), MATRIX_COLUMNS), dtype=np.float32)
        has[row[cells], column[cells] - first] = 1
        common += has[one] @ has[other].T
    union = sizes[one][:, None] + sizes[other][None, :] - common
    x, y = np.nonzero((100 * common >= percent * union) & (roots[one][:, None] != roots[other][None, :]))
    pairs = np.unique(np.stack([roots[one][x], roots[other][y]], axis=1), axis=0)
    return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})


def _links_between_components(spokes: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between roots, from every cross-component pair of documents that have a hub in common."""
    def compare(group: pa.Table) -> pa.Table:
        return _joined_roots(group, percent)

    placed = spokes.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    mixed = placed.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("hub")
    # Short texts count as longer ones, which bounds their number in a block.
    so_far = F.sum(F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))).over(Window.partitionBy("hub").orderBy("root", "doc").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = store(placed.join(mixed, "hub", "left_semi").join(sets.select("doc", F.size("shingles").alias("size")), "doc")
                   .select("hub", "doc", "root", "size", (so_far / BLOCK_SHINGLES).cast("long").alias("block")), "placed")
    blocks = placed.groupBy("hub", "block").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("size").alias("least"), F.max("size").alias("most"))
    pairs = (blocks.alias("x").join(blocks.alias("y"), "hub")
             .where("x.block <= y.block and not (x.low = x.high and y.low = y.high and x.low = y.low)")
             # Sets of too different sizes cannot be similar.
             .where(F.least(F.col("x.most") / F.col("y.least"), F.col("y.most") / F.col("x.least")) * 100 >= percent)
             .select("hub", F.col("x.block").alias("i"), F.col("y.block").alias("j")))
    sides = pairs.select("hub", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    return (sides.join(placed, ["hub", "block"]).join(sets, "doc")
            .select("hub", "i", "j", "root", (F.col("block") == F.col("i")).alias("left"), "shingles")
            .groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = WORDS_PER_SHINGLE, similarity_percent: int = SIMILARITY_PERCENT,
                    sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked if 100 times their common shingles are at least
    `similarity_percent` times all their shingles. component_id is the smallest
    doc_id that links reach; kept marks that document.

    A text with fewer words than a shingle counts as one shingle. A null, empty or
    blank text has none and is linked with nothing. A row whose doc_id is null is
    linked with nothing, has a null component_id and is kept. Repeated rows are
    judged alike: all copies of a kept row are kept. Other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = store(docs.mapInArrow(partial(_sketches, width=words_per_shingle, k=sketch_size),
                                     "doc_id long, n_shingles long, digest binary, sketch array<long>"), "sketches")
    classes = store(features.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                    .agg(F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch")), "classes")
    bounds = least_shared(sketch_size, similarity_percent / 100, MISS_PROBABILITY)
    spokes = store(_spokes(classes, bounds), "spokes")
    members = id_table(spokes.select(F.col("doc").alias("doc_id")).distinct())
    sets = store(docs.join(members, "doc_id", "left_semi").mapInArrow(
        partial(_full_sets, width=words_per_shingle), "doc long, shingles array<long>").dropDuplicates(["doc"]), "sets")

    pairs = spokes.where("hub != doc").select(F.col("hub").alias("a"), F.col("doc").alias("b"))
    links = store(_verified(pairs, classes, sets, sketch_size, similarity_percent, bounds), "links")
    further = _links_between_components(spokes, components(links), sets, similarity_percent)
    roots = components(links.union(further))
    roots = classes.join(roots.withColumnRenamed("node", "doc"), "doc", "left").select("digest", F.coalesce("root", "doc").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (features.select("doc_id", "n_shingles", "digest").join(roots, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay when each group of near duplicates keeps one, with all their columns.

    Of rows equal in doc_id and text one stays. Rows with a null doc_id are compared with
    one another by that rule only.
    """
    dropped = id_table(near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("__dropped")).distinct())
    order = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return (docs.join(dropped, F.col("doc_id") == F.col("__dropped"), "left_anti")
            .withColumn("__copy", F.row_number().over(order)).where("__copy = 1").drop("__copy"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of an export."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
