"""Byte-level BPE: texts to token ids and back, with long texts encoded in parallel.

A text of up to CHUNK_CHARS is encoded as it is. A longer one is cut into overlapping
chunks that tasks pre-tokenise independently. Two neighbours are stitched at the first
boundary in their overlap that both find: the split pattern never looks back, so from
a common boundary on they agree. The pieces between stitches are then encoded in
parallel and their ids are put together again. Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.tables import bounded, long_lists, store, utf8

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 100_000
OVERLAP_CHARS = 1_000
# A match that ends this close to a chunk's end could be longer in the whole text.
_LOOK_AHEAD = 4


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@cache
def _spellings(ranks: bytes) -> tuple[pa.Array, pa.Array]:
    """For every id its decimal digits with a comma, and its token's bytes."""
    tokenizer = encoding(ranks)
    ids = range(tokenizer.n_vocab)
    return pa.array([b"%d," % i for i in ids], pa.binary()), pa.array([tokenizer.decode_single_token_bytes(i) for i in ids], pa.binary())


def _joined_digests(lists: pa.Array, spellings: pa.Array, cut: int = 0) -> list[str]:
    """SHA-256 of the joined spellings of each list's ids, without the last `cut` bytes."""
    spelled = spellings.take(lists.flatten())
    _, offsets, data = spelled.buffers()
    ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
    at = np.frombuffer(offsets, dtype=np.int32)[ends] if len(spelled) else ends
    data = memoryview(data) if len(spelled) else b""
    return [hashlib.sha256(data[start:max(start, end - cut)]).hexdigest() for start, end in zip(at[:-1], at[1:], strict=True)]


def shared_ranks(spark: SparkSession, path: str):
    """The rank file at `path`, sent once to each executor. It is a fixed file of about 1 MB."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode(batches: Iterable[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Replace the column text by ids."""
    tokenizer = encoding(ranks.value)
    for batch in bounded(batches):
        ids = long_lists([np.array(tokenizer.encode_ordinary(text.decode()), dtype=np.int32) for text in utf8(batch, "text")], pa.int32())
        keep = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), ids], [*keep, "ids"])


def _counted(batches: Iterable[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Replace the column text by the number of its tokens; a text longer than a chunk is counted chunk by chunk."""
    tokenizer = encoding(ranks.value)
    for batch in bounded(batches):
        texts = (text.decode() for text in utf8(batch, "text"))
        counts = [sum(len(tokenizer.encode_ordinary(text[i:i + CHUNK_CHARS])) for i in range(0, len(text), CHUNK_CHARS)) for text in texts]
        keep = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), pa.array(counts, pa.int64())], [*keep, "tokens"])


def _decode(batches: Iterable[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Replace the column ids by the tokens' bytes."""
    tokenizer = encoding(ranks.value)
    for batch in bounded(batches, "ids"):
        data = pa.array([tokenizer.decode_bytes(ids or []) for ids in batch.column("ids").to_pylist()], pa.binary())
        keep = [name for name in batch.schema.names if name != "ids"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), data], [*keep, "data"])


def _digests(batches: Iterable[pa.RecordBatch], ranks, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """Count and digest ids, and digest the bytes that they decode to."""
    digits, tokens = _spellings(ranks.value)
    for batch in bounded(batches, "ids"):
        ids = batch.column("ids")
        columns = {"doc_id": batch.column("doc_id"), "n_tokens": pc.fill_null(pc.list_value_length(ids), 0).cast(pa.int64()),
                   "ids_sha256": pa.array(_joined_digests(ids, digits, cut=1), pa.string()),
                   "decoded_sha256": pa.array(_joined_digests(ids, tokens), pa.string())} | ({"token_ids": ids} if keep_ids else {})
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _encoded_digests(batches: Iterable[pa.RecordBatch], ranks, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    return _digests(_encode(batches, ranks), ranks, keep_ids)


def _chunks(batches: Iterable[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """(row, part, text): chunks that reach into the next one by `overlap` characters."""
    for batch in bounded(batches):
        for row, data in zip(batch.column("row").to_pylist(), utf8(batch, "text"), strict=True):
            text = data.decode()
            for part, start in enumerate(range(0, len(text), chunk)):
                yield pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), pa.array([part], pa.int64()), pa.array([text[start:start + chunk + overlap]])],
                                                 ["row", "part", "text"])


def _boundaries(batches: Iterable[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """Add where matches end in a chunk's first characters and in those it shares with the next.

    Both count from the start of their overlap. Ends after white space do not serve
    as stitches, for a run of white space is split by what follows it.
    """
    pattern = regex.compile(SPLIT_PATTERN)
    for batch in bounded(batches):
        heads, tails = [], []
        for data in utf8(batch, "text"):
            text = data.decode()
            ends = [m.end() for m in pattern.finditer(text) if not m[0][-1].isspace() and m.end() <= len(text) - _LOOK_AHEAD]
            heads.append([e for e in ends if e < overlap])
            tails.append([e - chunk for e in ends if e >= chunk])
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, kind), pa.array(tails, kind)], [*batch.schema.names, "heads", "tails"])


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`docs` with the column tokens in place of text. A null text has none; each 100,000 characters of a long one are counted apart."""
    kept = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "tokens long"])
    return docs.mapInArrow(partial(_counted, ranks=shared_ranks(docs.sparkSession, vocabulary or vocabulary_path())), schema)


def _long_texts(rows: DataFrame, ranks, chunk: int, overlap: int) -> DataFrame:
    """(row, ids) of texts longer than a chunk."""
    parts = store(rows.select("row", "text").mapInArrow(partial(_chunks, chunk=chunk, overlap=overlap), "row long, part long, text string"), "chunks")
    found = store(parts.repartition("row", "part").mapInArrow(
        partial(_boundaries, chunk=chunk, overlap=overlap), "row long, part long, text string, heads array<int>, tails array<int>"), "boundaries")
    order = Window.partitionBy("row").orderBy("part")
    # Once two neighbours share no boundary, the later ones are not known to be right, and the rest stays one piece.
    stitch = F.array_min(F.array_intersect("heads", F.lag("tails").over(order)))
    cuts = (found.select("row", "part", F.when(F.col("part") == 0, 0).otherwise(stitch).alias("cut"))
            .withColumn("sound", F.min(F.col("cut").isNotNull()).over(order))
            .withColumn("cut", F.when(F.col("sound"), F.col("cut")))
            .withColumn("piece", F.max(F.when(F.col("sound"), F.col("part"))).over(order))
            .withColumn("until", F.lit(chunk) + F.coalesce(F.lead("cut").over(order), F.lit(0))))
    start = F.coalesce("cut", F.lit(0))
    own = F.expr("substring(text, start + 1, until - start)")
    pieces = (parts.join(cuts, ["row", "part"]).withColumn("start", start).select("row", "piece", "part", own.alias("text"))
              .groupBy("row", "piece").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("slices"))
              .select("row", "piece", F.array_join("slices.text", "").alias("text")))
    return (pieces.repartition("row", "piece").mapInArrow(partial(_encode, ranks=ranks), "row long, piece long, ids array<int>")
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
            .select("row", F.flatten("pieces.ids").alias("ids")))


def _by_length(docs: DataFrame, chunk: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text) of the texts up to a chunk, and (row, doc_id, text) of the longer ones."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    # Stored, so that the row numbers stay the same when a task runs again.
    return docs.where(~is_long), store(docs.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")


def _encoded_long(long: DataFrame, ranks, chunk: int, overlap: int) -> DataFrame:
    return long.select("row", "doc_id").join(_long_texts(long, ranks, chunk, overlap), "row").select("doc_id", "ids")


def encode(docs: DataFrame, vocabulary: str | None = None, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, ids array<int>.

    ids are those of tiktoken's `encode_ordinary`: no special tokens. A null or empty
    text has no ids. Rows may repeat and doc_id may be null. Other columns are ignored.
    `vocabulary` is a rank file; the default one lies in the folder TOKENIZER_DIR.
    """
    ranks = shared_ranks(docs.sparkSession, vocabulary or vocabulary_path())
    short, long = _by_length(docs, chunk)
    return short.mapInArrow(partial(_encode, ranks=ranks), "doc_id long, ids array<int>").union(_encoded_long(long, ranks, chunk, overlap))


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Replace the column ids by data: the bytes that the ids stand for. Null ids give no bytes."""
    ranks = shared_ranks(encoded.sparkSession, vocabulary or vocabulary_path())
    kept = [f for f in encoded.schema.fields if f.name != "ids"]
    encoded = encoded.select(*(f.name for f in kept), "ids")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "data binary"])
    return encoded.mapInArrow(partial(_decode, ranks=ranks), schema)


def token_digests(docs: DataFrame, vocabulary: str | None = None, keep_ids: bool = False, chunk: int = CHUNK_CHARS,
                  overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Per document: number of tokens, a digest of the ids, one of the bytes they decode to, and on request the ids.

    Null and repeated rows are treated as in `encode`. Texts up to a chunk are encoded and
    decoded in one pass, so a task needs one Python worker.
    """
    ranks = shared_ranks(docs.sparkSession, vocabulary or vocabulary_path())
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + (", token_ids array<int>" if keep_ids else "")
    short, long = _by_length(docs, chunk)
    return (short.mapInArrow(partial(_encoded_digests, ranks=ranks, keep_ids=keep_ids), schema)
            .union(_encoded_long(long, ranks, chunk, overlap).mapInArrow(partial(_digests, ranks=ranks, keep_ids=keep_ids), schema)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document of an export, decode it again and digest both."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"))
