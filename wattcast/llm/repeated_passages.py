"""Removal of passages that already occurred in an earlier document or earlier in the same one.

A difference cover is a set of residues in which every difference modulo its period
occurs. So two equal windows of 20 words, wherever they start, hold equal anchors of
8 words that both start at a covered position. The job

1. hashes anchors at covered positions only (4 of 13) and keeps those that two documents share,
2. extends them: hashes every 20-word window around a shared anchor, and keeps for each
   document the windows that a document with a smaller id has too,
3. removes the words that such windows cover, and those of windows repeated within the text.

Steps 1 and 2 sort narrow rows of hash and document id and read each run of equal
hashes as a stream, so a passage that many documents share needs no memory. Rows of a hash
that is too frequent for one task are dealt to several, each with the earliest document's row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.tables import MOST_BROADCAST_IDS, bounded, lookup_table, store, utf8
from wattcast.llm.word_hashes import hash_many, hash_windows

WINDOW_WORDS = 20
# Every difference modulo 13 is a difference of two of these residues.
PERIOD, COVER = 13, (0, 1, 3, 9)
# Rows of one hash that a task reads. One document in SAMPLED_OF tells which hashes have more.
ROWS_PER_TASK = 1_000_000
SAMPLED_OF = 1024

_PAIR = "hash long, doc_id long"


def _pairs(hashes: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.repeat(np.array(ids, dtype=np.int64), [len(h) for h in hashes])),
    ], ["hash", "doc_id"])


def _covered(anchors: np.ndarray) -> np.ndarray:
    """Covered positions among those of the anchors."""
    return np.flatnonzero(np.isin(np.arange(len(anchors)) % PERIOD, COVER))


def _anchors(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Distinct anchors of each document."""
    for batch in bounded(batches):
        ids = batch.column("doc_id").to_pylist()
        for first, words, _, bounds in hash_many(utf8(batch, "text")):
            found = []
            for i in range(len(bounds) - 1):
                own = words[bounds[i]:bounds[i + 1]]
                anchors = hash_windows(own, window - PERIOD + 1) if len(own) >= window else own[:0]
                found.append(np.unique(anchors[_covered(anchors)]))
            yield _pairs(found, ids[first:first + len(found)])


def _windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Distinct windows around the shared anchors of each document."""
    for batch in bounded(batches):
        ids, shared = batch.column("doc_id").to_pylist(), batch.column("hashes")
        for first, words, _, bounds in hash_many(utf8(batch, "text")):
            found = []
            for i in range(len(bounds) - 1):
                own = words[bounds[i]:bounds[i + 1]]
                anchors = hash_windows(own, window - PERIOD + 1)
                places = _covered(anchors)
                places = places[np.isin(anchors[places], shared[first + i].values.to_numpy().view(np.uint64))]
                near = np.zeros(len(own) + 1, dtype=np.int64)
                np.add.at(near, np.maximum(places - PERIOD + 1, 0), 1)
                np.add.at(near, places + 1, -1)
                windows = hash_windows(own, window)
                found.append(np.unique(windows[np.cumsum(near)[:len(windows)] > 0]))
            yield _pairs(found, ids[first:first + len(found)])


def _shared(batches: Iterable[pa.RecordBatch], with_first: bool) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash and doc_id, those whose hash an earlier document has too.

    with_first: also the earliest document's row of each such hash.
    """
    last_hash, last_doc, told = None, None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, docs = batch.column("hash").to_numpy(), batch.column("doc_id").to_numpy()
        carried = last_hash is not None
        if carried:
            hashes, docs = np.concatenate(([last_hash], hashes)), np.concatenate(([last_doc], docs))
        starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))
        out = docs > docs[starts][run]
        several = np.bincount(run[out], minlength=len(starts)) > 0
        told_now = bool(several[-1]) or (told and carried and len(starts) == 1)
        if with_first:
            out[starts[several]] = True
            if carried and told:
                out[0] = False
        last_hash, last_doc, told = hashes[-1], docs[starts[-1]], told_now
        yield pa.RecordBatch.from_arrays([pa.array(hashes[out]), pa.array(docs[out])], ["hash", "doc_id"])


def _frequent(docs: DataFrame, hashed: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """(hash, first, parts) of hashes with too many rows for one task: the smallest doc_id and the tasks needed."""
    sampled = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("frequent")), F.lit(SAMPLED_OF)) == 0)
    likely = hashed(sampled).groupBy("hash").count().where(F.col("count") > ROWS_PER_TASK // SAMPLED_OF).select("hash")
    likely = lookup_table(likely, "likely", MOST_BROADCAST_IDS)
    if likely.isEmpty():
        return None
    counted = hashed(docs).join(likely, "hash").groupBy("hash").agg(F.min("doc_id").alias("first"), F.ceil(F.count("*") / ROWS_PER_TASK).alias("parts"))
    return lookup_table(counted, "frequent", MOST_BROADCAST_IDS)


def _per_document(docs: DataFrame, hashed: Callable[[DataFrame], DataFrame], with_first: bool) -> DataFrame:
    """(doc_id, hashes): the shared hashes of each document that has any. `hashed` gives the rows of some documents."""
    rows, keys, frequent = hashed(docs), ["hash"], _frequent(docs, hashed)
    if frequent is not None:
        part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
        firsts = frequent.select("hash", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        rows, keys = rows.join(frequent, "hash", "left").select("hash", "doc_id", part.alias("part")).union(firsts), ["hash", "part"]
    return (rows.repartition(*keys).sortWithinPartitions("hash", "doc_id").select("hash", "doc_id")
            .mapInArrow(partial(_shared, with_first=with_first), _PAIR)
            .groupBy("doc_id").agg(F.collect_list("hash").alias("hashes")))


def _kept(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        texts, earlier = utf8(batch, "text"), batch.column("hashes")
        counts, removed, kept = [], [], []
        for first, words, _, bounds in hash_many(texts):
            for i in range(len(bounds) - 1):
                windows = hash_windows(words[bounds[i]:bounds[i + 1]], window)
                repeated = np.ones(len(windows), dtype=bool)
                repeated[np.unique(windows, return_index=True)[1]] = False
                if earlier[first + i].is_valid:
                    repeated |= np.isin(windows, earlier[first + i].values.to_numpy().view(np.uint64))
                own = texts[first + i].split()
                counts.append(len(own))
                if repeated.any():
                    starts = np.flatnonzero(repeated)
                    edges = np.zeros(len(own) + 1, dtype=np.int64)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    own = [own[j] for j in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                removed.append(counts[-1] - len(own))
                kept.append(b" ".join(own))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_words, n_removed, kept_text.

    A word is removed if a run of `window` words that covers it also starts earlier:
    in a document with a smaller doc_id or before it in the same text. Runs are judged
    on the input, not on what is left. The kept words are joined by one space.

    A null or empty text has no words and an empty kept_text. Rows with the same
    doc_id do not count as earlier than one another. A row whose doc_id is null is
    compared with itself only. Other columns are ignored. `window` must exceed the
    cover's period of 13.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null and text is not null")
    anchors = store(_per_document(known, lambda some: some.mapInArrow(partial(_anchors, window=window), _PAIR), True), "anchors")
    windows = store(_per_document(known.join(anchors, "doc_id"), lambda some: some.mapInArrow(partial(_windows, window=window), _PAIR), False), "windows")
    return docs.join(windows, "doc_id", "left").mapInArrow(
        partial(_kept, window=window), "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of an export once repeated passages are gone, as a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
