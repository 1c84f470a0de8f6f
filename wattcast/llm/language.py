"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams of its letters (one to three bytes),
weighted by TF-IDF and scaled to length 1. Each language has a few centroids, found by
spherical k-means over a bounded sample of its labelled documents, because prose, lists
and junk in one language differ. A text gets the language of the centroid with the
largest cosine. It is rejected if that cosine is under half the median of labelled
documents of similar length, and further below it than their spread explains. Labelled
texts are judged like all others: neither figure moves much with a few garbled ones, and
a small group of texts unlike the rest of its language gets no centroid.

Document frequencies cover all labelled training documents. Only the k-means fit and the
rejection limits use the sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.tables import MOST_BROADCAST_IDS, bounded, lookup_table, store, utf8

DIMENSIONS = 4096
CENTROIDS = 4
# About so many labelled documents of each language fit its centroids.
SAMPLE_PER_LANGUAGE = 1500
# A length class with fewer sampled documents is judged together with its neighbours.
LEAST_FOR_LIMIT = 30
# Standard deviations, estimated from the median deviation, that ordinary texts stay within.
MOST_DEVIATION = 4
# Texts unlike most of their language count as a part of it, such as a second script, from this share on.
LEAST_UNLIKE_SHARE = 0.2
UNDETERMINED = "und"
# Texts whose n-grams are counted together.
_TEXTS_AT_ONCE = 64
_BYTES_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class LanguageModel:
    """Languages of the centroid rows, inverse document frequencies and the least cosine by length class."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray


def _letters() -> np.ndarray:
    """Bytes of ASCII letters and of non-ASCII characters stay; all others become a space."""
    table = np.full(256, 32, dtype=np.uint32)
    table[128:] = np.arange(128, 256)
    table[97:123] = np.arange(97, 123)
    return table


_LETTERS = _letters()


def ngram_counts(texts: list[bytes]) -> np.ndarray:
    """Hashed n-gram counts, one row per text; upper case counts as lower case."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for i, text in enumerate(texts):
        for first in range(0, len(text), _BYTES_AT_ONCE):
            data = _LETTERS[np.frombuffer(text[first:first + _BYTES_AT_ONCE + 2], dtype=np.uint8)]
            pairs = data[:-1] | data[1:] << np.uint32(8)
            triples = pairs[:-1] | data[2:] << np.uint32(16)
            grams = np.concatenate((data[data != 32], pairs[pairs != 0x2020] | np.uint32(1 << 24), triples[data[1:-1] != 32] | np.uint32(1 << 25)))
            out[i] += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=DIMENSIONS)
    return out


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(axis=1) + 1).astype(np.int64)


def _lower(batch: pa.RecordBatch) -> list[bytes]:
    return [t.decode().lower().encode() for t in utf8(batch, "text")]


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(DIMENSIONS, dtype=np.int64), 0
    for batch in bounded(batches):
        lowered = _lower(batch)
        texts += len(lowered)
        for first in range(0, len(lowered), _TEXTS_AT_ONCE):
            total += (ngram_counts(lowered[first:first + _TEXTS_AT_ONCE]) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.append(texts, total))], ["dimension", "n"])


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of each text, which take the same space however long it is."""
    for batch in bounded(batches):
        lowered = _lower(batch)
        for first in range(0, len(lowered), _TEXTS_AT_ONCE):
            counts = ngram_counts(lowered[first:first + _TEXTS_AT_ONCE])
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(first, len(counts)), pa.array([c.tobytes() for c in counts], pa.binary())], ["lang", "counts"])


def _fit_centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means, started from texts far from one another."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(1, min(count, len(vectors))):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen)
    for _ in range(15):
        nearest = np.argmax(vectors @ (centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)).T, axis=1)
        centroids = np.array([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
    # A cluster of one or two stray texts would draw other strays of any language.
    sizes = np.bincount(nearest, minlength=len(centroids))
    centroids = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    alike = centroids @ centroids[sizes.argmax()] >= 0.5
    return centroids[(sizes >= max(1, len(vectors) // 100)) & (alike | (sizes >= LEAST_UNLIKE_SHARE * len(vectors)))]


def _limits(reached: dict[int, np.ndarray]) -> np.ndarray:
    """The least cosine of each length class, from those that labelled texts reached."""
    limits = np.zeros(64)
    for length in range(len(limits)):
        for distance in range(len(limits)):
            near = np.concatenate([np.zeros(0), *(c for k, c in reached.items() if abs(k - length) <= distance)])
            if len(near) >= LEAST_FOR_LIMIT or distance == len(limits) - 1:
                break
        median = np.median(near)
        spread = 1.4826 * np.median(np.abs(near - median))
        limits[length] = max(0, median - max(median / 2, MOST_DEVIATION * spread))
    return limits


def fit_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel | None:
    """Fit on `labelled` (doc_id, text, lang); rows without text or lang teach nothing. None if no row is left."""
    spark = labelled.sparkSession
    labelled = labelled.where("text is not null and lang is not null")
    frequencies = dict(labelled.select("text").mapInArrow(_document_frequencies, "dimension long, n long")
                       .groupBy("dimension").agg(F.sum("n")).collect())
    if not frequencies.get(-1):
        return None
    idf = np.log((1 + frequencies[-1]) / (1 + np.array([frequencies[i] for i in range(DIMENSIONS)]))).astype(np.float32)
    idf += 1

    shares = labelled.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("share"))
    drawn = (F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    sampled = labelled.select("doc_id", "text", "lang").join(lookup_table(shares, "languages", MOST_BROADCAST_IDS), "lang").where(drawn | (F.col("share") >= 1))
    counted = store(sampled.select("lang", "text").mapInArrow(_counted, "lang string, counts binary"), "labelled")

    def fit(group: pa.Table) -> pa.Table:
        counts = np.stack([np.frombuffer(c, dtype=np.float32) for c in group.column("counts").to_pylist()])
        vectors = _vectors(counts, idf)
        found = _fit_centroids(vectors, centroids)
        classes, cosines = _length_class(counts), (vectors @ found.T).max(axis=1)
        # Each row is a centroid (class -1) or the cosines that one length class reached.
        rows = [(-1, c.tolist()) for c in found] + [(int(c), cosines[classes == c].tolist()) for c in np.unique(classes)]
        return pa.table({"lang": [group.column("lang")[0].as_py()] * len(rows), "class": pa.array([r[0] for r in rows], pa.int64()),
                         "numbers": pa.array([r[1] for r in rows], pa.list_(pa.float32()))})

    rows = sorted(counted.groupBy("lang").applyInArrow(fit, "lang string, class long, numbers array<float>").collect(), key=lambda r: (r["lang"], r["class"]))
    own = [r for r in rows if r["class"] == -1]
    reached = {length: np.concatenate([r["numbers"] for r in rows if r["class"] == length]) for length in {r["class"] for r in rows} - {-1}}
    return LanguageModel([r["lang"] for r in own], np.array([r["numbers"] for r in own], dtype=np.float32), idf, _limits(reached))


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score and rejected to `docs`, which must not have these columns; only text is read.

    score is the cosine with the nearest centroid. A text that is null or has no
    letter is `und` with score 0 and is rejected; so is every text without a model.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)})

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = [t.decode() for t in utf8(batch, "text")]
            names, scores, rejected = [], [], []
            for first in range(0, len(texts), _TEXTS_AT_ONCE):
                some = texts[first:first + _TEXTS_AT_ONCE]
                counts = ngram_counts([t.lower().encode() for t in some])
                cosines = _vectors(counts, model.idf) @ model.centroids.T
                best = cosines.argmax(axis=1)
                score = cosines[np.arange(len(some)), best].clip(0, 1)
                letters = np.array([any(c.isalpha() for c in t) for t in some])
                names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters, strict=True)]
                scores.append(np.where(letters, score, 0).astype(np.float64))
                rejected.append(~letters | (score < model.limits[_length_class(counts)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)])),
                                              pa.array(np.concatenate(rejected or [np.zeros(0, dtype=bool)]))],
                                             [*batch.schema.names, "lang_pred", "score", "rejected"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), "lang_pred string, score double, rejected boolean"])
    return docs.mapInArrow(predict, schema)


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text, lang): doc_id, held_out, lang_pred, score, rejected.

    A quarter of the documents, chosen by a checksum of doc_id, is held out: their
    labels are never learnt from. Rows whose doc_id is null are neither held out nor
    learnt from. lang only serves as the label. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text is not rejected, with all their columns. A missing lang is filled in."""
    model = fit_languages(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")))
    # Plain names, so that no column of the caller's meets those that the prediction adds.
    plain = {name: "text" if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)}
    judged = predict_languages(docs.toDF(*plain.values()), model).where("not rejected")
    filled = judged.withColumn(plain["lang"], F.coalesce(plain["lang"], "lang_pred"))
    return filled.select(*(F.col(short).alias(name) for name, short in plain.items()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of an export."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
