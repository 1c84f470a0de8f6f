"""Fingerprints of whole texts that change little when a text is edited a little.

Every text is read by the same random walk: at step j the walk notes the character under
its pointer and then moves on or stays, by a random bit that depends only on j and that
character. After an edit two walks soon fall into step again, so edit distance becomes
the number of steps at which the notes differ. A fingerprint keeps 128 of those steps,
each reduced to a byte. They are drawn from the steps before the walk reaches the end of
the text, so that texts of similar length keep mostly the same ones. Bands of sampled bytes then find similar texts, which the share of equal
bytes verifies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.components import components
from wattcast.llm.tables import bounded, store, utf8

SLOTS = 128
BANDS, BYTES_PER_BAND = 24, 6
LIKENESS = 0.75
# Fingerprints in one block that is compared with another block.
BLOCK_MEMBERS = 2000
# Characters whose walks run side by side.
GROUP_CHARS = 16_000_000
_ROWS = 4096


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Moves by step and character, bytes by four characters' hash, and each slot's steps."""
    random = np.random.default_rng(20240607)
    moves = random.integers(0, 2, (_ROWS, 256), dtype=np.int64)
    moves[:, 0] = 0  # the end of a text holds the pointer
    # A slot's step is replaced at random as the walk grows, so that any step up to its end is equally likely.
    steps = np.zeros((SLOTS, 64), dtype=np.int64)
    for i in range(1, steps.shape[1]):
        steps[:, i] = np.minimum(steps[:, i - 1] / random.random(SLOTS), 2**40).astype(np.int64) + 1
    return moves, random.integers(1, 2**32, SLOTS, dtype=np.uint64) | np.uint64(1), steps


_MOVES, _SALTS, _STEPS = _tables()
_BAND_SLOTS = np.random.default_rng(7).integers(0, SLOTS, (BANDS, BYTES_PER_BAND))


def character_codes(text: str) -> np.ndarray:
    """One code from 1 to 255 per character: itself for most ASCII, a hash for the others."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.where((points > 0) & (points < 128), points, 128 + (points * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(127)).astype(np.uint8)


def walk_fingerprints(texts: list[np.ndarray]) -> np.ndarray:
    """A row of SLOTS bytes for each text, given as character codes."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
    # A walk takes two steps a character on average; the margin lets it reach the end.
    lengths = 2 * sizes + 8 * np.sqrt(2 * sizes + 1).astype(np.int64) + SLOTS
    flat = np.concatenate([part for i in order for part in (texts[i], np.zeros(4, dtype=np.uint8))])
    pointer = np.concatenate(([0], np.cumsum(sizes + 4)[:-1]))
    noted = np.unique(_STEPS[_STEPS < lengths[0]])
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    notes = np.zeros((len(noted), len(texts)), dtype=np.uint32)
    at, following = 0, int(noted[0])
    for step in range(int(lengths[0])):
        live = pointer[:running[step]]
        seen = flat.take(live)
        if step == following:
            for i in range(1, 4):  # with the next three characters, unrelated texts seldom agree by chance
                notes[at, :len(live)] = notes[at, :len(live)] << np.uint32(8) | flat.take(live + i, mode="clip") * (seen != 0)
            notes[at, :len(live)] = notes[at, :len(live)] << np.uint32(8) | seen
            at += 1
            following = int(noted[at]) if at < len(noted) else -1
        live += _MOVES[step % _ROWS].take(seen)
    out = np.empty((len(texts), SLOTS), dtype=np.uint8)
    # A note is 0 from the end of a text on; an empty text has no other.
    ends = noted[np.maximum(np.count_nonzero(notes, axis=0), 1) - 1] + 1
    for slot in range(SLOTS):
        steps = _STEPS[slot, np.searchsorted(_STEPS[slot], ends) - 1]
        found = notes[np.searchsorted(noted, steps), np.arange(len(texts))].astype(np.uint64)
        out[order, slot] = ((found + np.uint64(1)) * _SALTS[slot] >> np.uint64(29) & np.uint64(255)).astype(np.uint8)
    return out


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        texts = [character_codes(t.decode()) for t in utf8(batch, "text")]
        for group in _groups([len(t) for t in texts]):
            marks = walk_fingerprints(texts[group])
            bands = [[f"{b}:{mark[slots].tobytes().hex()}" for b, slots in enumerate(_BAND_SLOTS)] for mark in marks]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[group], pa.array([m.tobytes().hex() for m in marks], pa.string()),
                                              pa.array(bands, pa.list_(pa.string()))], ["doc_id", "fingerprint", "bands"])


def _groups(sizes: list[int]) -> Iterator[slice]:
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and total + size > GROUP_CHARS:
            yield slice(first, i)
            first, total = i, 0
        total += size
    if sizes:
        yield slice(first, len(sizes))


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, fingerprint (hex), bands.

    Equal texts have equal fingerprints; a null text counts as the empty one. Repeated
    rows and null ids are kept as they are. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_fingerprints, "doc_id long, fingerprint string, bands array<string>")


def _equal_share(one: str, other: str) -> F.Column:
    same = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substring(one, 2 * i + 1, F.lit(2)) == F.substring(other, 2 * i + 1, F.lit(2)))
    return F.size(same) / SLOTS


def _joined_roots(group: pa.Table, likeness: float) -> pa.Table:
    """Pairs of components that a similar pair of fingerprints joins, between two blocks or within one."""
    roots, left = group.column("root").to_numpy(), group.column("left").to_numpy(zero_copy_only=False)
    marks = np.frombuffer(bytes.fromhex("".join(group.column("fingerprint").to_pylist())), dtype=np.uint8).reshape(-1, SLOTS)
    one, other = np.flatnonzero(left), np.flatnonzero(~left) if not left.all() else np.flatnonzero(left)
    equal = np.zeros((len(one), len(other)), dtype=np.uint8)
    for slot in range(SLOTS):
        equal += marks[one, slot][:, None] == marks[other, slot][None, :]
    x, y = np.nonzero((equal >= likeness * SLOTS) & (roots[one][:, None] != roots[other][None, :]))
    pairs = np.unique(np.stack([roots[one][x], roots[other][y]], axis=1), axis=0)
    return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})


def _links_between_components(placed: DataFrame, roots: DataFrame, likeness: float, block_members: int) -> DataFrame:
    """Links (a, b) between roots, from every cross-component pair of fingerprints that have a band in common."""
    def compare(group: pa.Table) -> pa.Table:
        return _joined_roots(group, likeness)

    placed = placed.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    # In order of their roots, most blocks of a large component hold nothing else and need no comparison.
    row = F.row_number().over(Window.partitionBy("band").orderBy("root", "doc"))
    placed = store(placed.join(mixed, "band", "left_semi").withColumn("block", F.floor(row / block_members)), "placed")
    blocks = placed.groupBy("band", "block").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    pairs = (blocks.alias("x").join(blocks.alias("y"), "band")
             .where("x.block <= y.block and not (x.low = x.high and y.low = y.high and x.low = y.low)")
             .select("band", F.col("x.block").alias("i"), F.col("y.block").alias("j")))
    sides = pairs.select("band", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    return (sides.join(placed, ["band", "block"]).select("band", "i", "j", "root", (F.col("block") == F.col("i")).alias("left"), "fingerprint")
            .groupBy("band", "i", "j").applyInArrow(compare, "a long, b long"))


def similar_texts(marks: DataFrame, likeness: float = LIKENESS, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """(doc_id, root) for documents whose fingerprints are alike, through others or directly.

    Equal fingerprints count as one. Each band's members are first compared with the one
    of smallest id, which joins most groups at one comparison a member. Members that are
    still in different components are then compared with one another, in blocks of
    bounded size: where many texts share a template, the first may be like none of them.
    Documents that resemble none are absent.
    """
    marks = marks.where("doc_id is not null")
    classes = store(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")), "classes")
    copies = marks.join(classes.select("fingerprint", "doc"), "fingerprint").where("doc_id != doc").select(F.col("doc").alias("a"), F.col("doc_id").alias("b"))
    placed = store(classes.select("doc", "fingerprint", F.explode("bands").alias("band")), "bands")
    first = placed.groupBy("band").agg(F.min(F.struct("doc", "fingerprint")).alias("first"), F.count("*").alias("n")).where("n > 1")
    links = store(placed.join(first, "band").where("doc != first.doc")
                  .select(F.col("first.doc").alias("a"), F.col("doc").alias("b"), F.col("first.fingerprint").alias("x"), F.col("fingerprint").alias("y"))
                  .dropDuplicates(["a", "b"]).where(_equal_share("x", "y") >= likeness).select("a", "b"), "links")
    further = _links_between_components(placed, components(links), likeness, block_members)
    return components(links.union(further).union(copies)).withColumnRenamed("node", "doc_id")


def _with_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a bucket with its edited text and with the row after it."""
    held: tuple | None = None  # the last row, whose successor comes in the next batch
    for batch in bounded(batches):
        rows = list(zip(batch.column("bucket").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("ghost").to_pylist(),
                        (t.decode() for t in utf8(batch, "text")), strict=True))
        for group in _groups([2 * len(r[3]) for r in rows]):
            now = ([held] if held else []) + rows[group]
            held = now[-1]
            own = [i for i in range(len(now) - 1) if not now[i][2]]
            edited = []
            for i in own:
                text, following = now[i][3], now[i + 1][3]
                cut = len(text) // 4
                edited.append(text[:len(text) - cut] + following[:cut])
            marks = walk_fingerprints([character_codes(t) for t in (*(r[3] for r in now), *edited)])
            before, after, changed = marks[own], marks[[i + 1 for i in own]], marks[len(now):]
            yield pa.RecordBatch.from_arrays([
                pa.array([now[i][1] for i in own], pa.int64()), pa.array([len(now[i][3]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([m.tobytes().hex() for m in before], pa.string()), pa.array([m.tobytes().hex() for m in changed], pa.string()),
                pa.array((before == changed).mean(axis=1), pa.float64()), pa.array((before == after).mean(axis=1), pa.float64()),
                pa.array((before[:, _BAND_SLOTS] == changed[:, _BAND_SLOTS]).all(axis=2).any(axis=1)),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "shares_band"])


def edit_trial(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy whose last quarter comes from the next document.

    The next document is the one with the next larger doc_id; after the last comes the
    first. Rows of equal doc_id follow one another by text; a null doc_id comes before
    all others. near_edited and near_next are the shares of equal bytes with the edited
    copy's and the next document's fingerprint; shares_band tells whether a band would
    bring text and edited copy together. A single document follows itself. A null text
    counts as the empty one.

    Documents are dealt out by ranges of doc_id, one shuffle in all. Each range also gets
    the first document of the range after it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    bucket = F.size(F.filter(F.lit(sorted(set(bounds))) if bounds else F.array().cast("array<long>"), lambda b: b <= F.col("doc_id")))
    docs = docs.withColumn("bucket", F.when(F.col("doc_id").isNull(), 0).otherwise(bucket))
    firsts = sorted((r["bucket"], r["has_null"], r["doc_id"]) for r in docs.groupBy("bucket").agg(
        F.min("doc_id").alias("doc_id"), F.max(F.col("doc_id").isNull()).alias("has_null")).collect())
    ids = [doc_id for _, has_null, doc_id in firsts if not has_null]
    first = F.col("doc_id").isin(ids) if ids else F.lit(False)
    if any(has_null for _, has_null, _ in firsts):
        first = first | F.col("doc_id").isNull()
    before = {b: firsts[i - 1][0] for i, (b, _, _) in enumerate(firsts)}
    ghosts = (docs.where(F.coalesce(first, F.lit(False))).groupBy("bucket").agg(F.min("text").alias("text"))
              .select(F.lit(None).cast("long").alias("doc_id"), "text",
                      F.element_at(F.lit([before.get(b, 0) for b in range(max(before, default=0) + 1)]), F.col("bucket") + 1).alias("bucket"),
                      F.lit(True).alias("ghost"))) if firsts else docs.withColumn("ghost", F.lit(True))
    return (docs.withColumn("ghost", F.lit(False)).unionByName(ghosts).repartition(parts, "bucket")
            .sortWithinPartitions("bucket", "ghost", "doc_id", "text")
            .mapInArrow(_with_edits, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                     "near_edited double, near_next double, shares_band boolean"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well the fingerprints of an export's documents withstand an edit of a quarter of the text."""
    return edit_trial(spark.read.parquet(f"{folder}/documents.parquet"))
