"""Quality rules: plain counts, then how well public vocabularies fit the text.

Prose of one language takes a steady number of characters per token, seldom falls back
to tokens that are parts of characters, and spreads over many tokens. Symbols, shouting,
garbled bytes and lists of one word do not. For each language the job takes quartiles of
these three measures over all documents and rejects what lies many interquartile ranges
outside under any vocabulary. Documents without a language are judged among those of their script.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattcast.llm.byte_tokens import encoding, shared_ranks
from wattcast.llm.tables import bounded, lookup_table, store, utf8
from wattcast.llm.word_hashes import hash_many, hash_windows

# Rank files: one made from many languages, one from English.
VOCABULARIES = ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken")
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
# How many interquartile ranges beyond the quartiles a document may lie.
BAND_RANGES = 5.0
# Least width of an interquartile range, so that a measure that is nearly constant rejects no stray value.
LEAST_RANGE = {"chars_per_token": 0.05, "fragment_share": 0.01, "entropy_share": 0.04}
# The entropy of prose hardly grows beyond so many tokens.
ENTROPY_TOKENS = 256

# Bands, some 100 bytes each, that are sent to every executor.
MOST_BROADCAST_BANDS = 100_000

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_MEASURES = list(LEAST_RANGE)


def _word_characters() -> np.ndarray:
    """Bytes that begin a character of a word."""
    table = np.ones(256, dtype=bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
    table[0x80:0xC0] = False
    return table


_STARTS = _word_characters()


def _repeated_lines(text: bytes) -> int:
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            repeated += line in seen
            seen.add(line)
    return repeated


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows that occur more than once."""
    windows = hash_windows(words, REPEAT_WINDOW)
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1) if len(windows) else windows.astype(np.int64)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _script(text: str) -> str:
    letter = next((c for c in text if c.isalpha()), "")
    return "script:" + (unicodedata.name(letter, "none").split()[0].lower() if letter else "none")


def _fertility(text: str, ids: np.ndarray, fragments: np.ndarray) -> tuple[float, float, float]:
    if not len(ids):
        return 0.0, 0.0, 0.0
    _, counts = np.unique(ids, return_counts=True)
    share = counts / len(ids)
    most = np.log2(min(len(ids), ENTROPY_TOKENS)) or 1.0
    return len(text) / len(ids), float(fragments[ids].mean()), float(-(share * np.log2(share)).sum() / most)


def _is_whole(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def _fragments(tokenizer: tiktoken.Encoding) -> np.ndarray:
    """For every id whether its token holds part of a character."""
    fragments = np.ones(tokenizer.n_vocab, dtype=bool)
    for token in tokenizer.token_byte_values():
        fragments[tokenizer.encode_single_token(token)] = not _is_whole(token)
    return fragments


def quality_measures(docs: DataFrame, vocabularies: Sequence[str] | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text, lang): the counts, the band's name and three measures, each a list by vocabulary."""
    paths = vocabularies or [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES]
    ranks = [shared_ranks(docs.sparkSession, path) for path in paths]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = [encoding(shared.value) for shared in ranks]
        fragments = [_fragments(tokenizer) for tokenizer in tokenizers]
        for batch in bounded(batches):
            texts, rows = utf8(batch, "text"), []
            langs = batch.column("lang").to_pylist()
            for first, words, _, bounds in hash_many(texts):
                for i in range(len(bounds) - 1):
                    data = texts[first + i]
                    text = data.decode()
                    by_byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
                    own = words[bounds[i]:bounds[i + 1]]
                    fits = [_fertility(text, np.array(tokenizer.encode_ordinary(text), dtype=np.int64), partial)
                            for tokenizer, partial in zip(tokenizers, fragments, strict=True)]
                    rows.append((len(own), by_byte[_STARTS].sum(), by_byte[list(SYMBOLS)].sum(), _repeated_lines(data), _repeated_words(own),
                                 *zip(*fits, strict=True), langs[first + i] or _script(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 9
            kinds = [pa.int64()] * 5 + [pa.list_(pa.float64())] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))],
                                             ["doc_id", *_COUNTS, *_MEASURES, "band"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    return docs.mapInArrow(measure, ", ".join(["doc_id long", *(f"{c} long" for c in _COUNTS), *(f"{m} array<double>" for m in _MEASURES), "band string"]))


def judge_quality(docs: DataFrame, vocabularies: Sequence[str] | None = None, ranges: float = BAND_RANGES) -> DataFrame:
    """One row per row of `docs` (doc_id, text, lang): counts, measures, base_failed, kept.

    base_failed: under 20 words, or over 30 percent of the words lie in windows of 8
    words that the text repeats. kept: not base_failed and inside all three bands of its
    language under each vocabulary. Only documents that pass the base rules shape the bands.
    `vocabularies` are paths of rank files; the default ones lie in the folder TOKENIZER_DIR.

    A null or empty text has no words and fails. A missing language is replaced by the
    script of the text's first letter. Repeated rows are judged alike; null ids are
    kept as they are. Other columns are ignored.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = store(quality_measures(docs, vocabularies).withColumn("base_failed", failed), "quality")
    each = [(m, i) for m in _MEASURES for i in range(len(vocabularies or VOCABULARIES))]
    quartiles = (measured.where("not base_failed").groupBy("band")
                 .agg(*(F.percentile_approx(F.col(m)[i], [0.25, 0.75], 10_000).alias(f"{m}_{i}") for m, i in each)))
    within = F.lit(True)
    for m, i in each:
        low, high = F.col(f"{m}_{i}")[0], F.col(f"{m}_{i}")[1]
        slack = ranges * F.greatest(high - low, F.lit(LEAST_RANGE[m]))
        within &= F.col(m)[i].between(low - slack, high + slack)
    return (measured.join(lookup_table(quartiles, "bands", MOST_BROADCAST_BANDS), "band", "left")
            .select("doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"), *_MEASURES, "band"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict for every document of an export."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
