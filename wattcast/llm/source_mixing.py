"""Mixing sources: temperature weights, realised as blocks with a fixed budget per source.

A source's weight is its share of all tokens to the power of an exponent between 0 and 1,
normalised: 1 keeps the shares, 0 makes all sources equal. The exponent is bisected until
the mixture has a wanted entropy, or until no source is repeated more than a wanted number
of times. The largest source is used once, so no document is lost and smaller sources
repeat. Each pass over a source is a new random permutation. The stream of each source is
cut at its budget per block, and each block mixes its documents in random order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattcast.llm.byte_tokens import with_token_counts
from wattcast.llm.tables import store

MOST_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
# Tokens of one source and pass that are put in order together.
_ORDER_TOKENS = 1_000_000
_EXPONENTS_AT_ONCE = 16
_ROUNDS = 5


@dataclass(frozen=True)
class _Mixture:
    exponent: float
    entropy: float
    repeats: float


def _mixtures(shares: DataFrame, exponents: list[float]) -> list[_Mixture]:
    """Entropy in nats and the most repeated source's passes, for several exponents in one aggregate."""
    powers = [F.pow("share", F.lit(e)) for e in exponents]
    row = shares.agg(F.min("share").alias("low"), F.max("share").alias("high"),
                     *(F.sum(p).alias(f"z{i}") for i, p in enumerate(powers)), *(F.sum(p * F.log("share")).alias(f"s{i}") for i, p in enumerate(powers))).first()
    return [_Mixture(e, math.log(row[f"z{i}"]) - e * row[f"s{i}"] / row[f"z{i}"], (row["high"] / row["low"]) ** (1 - e)) for i, e in enumerate(exponents)]


def find_exponent(shares: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None) -> float:
    """The exponent that meets the targets: as even a mixture as the entropy asks for and the repetition limit allows.

    Both fall as the exponent grows. The bracket shrinks to a fifteenth in each of five rounds.
    """
    low, high = 0.0, 1.0
    if shares.isEmpty():
        return high
    for _ in range(_ROUNDS):
        step = (high - low) / (_EXPONENTS_AT_ONCE - 1)
        tried = _mixtures(shares, [low + i * step for i in range(_EXPONENTS_AT_ONCE)])
        too_even = [m.exponent for m in tried if (most_repeats is not None and m.repeats > most_repeats) or (entropy is not None and m.entropy > entropy)]
        if not too_even:
            return low
        low, high = max(too_even), min(1.0, max(too_even) + step)
    return high


def mixing_weights(documents: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None) -> DataFrame:
    """Per source of `documents` (source, tokens): tokens, weight, passes. A null source is a source too.

    passes tells how often the source is read; it is 1 for the largest. Sources without tokens are read once.
    """
    sources = store(documents.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    total, largest = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    with_tokens = sources.where("tokens > 0")
    exponent = find_exponent(with_tokens.select((F.col("tokens") / F.lit(total)).alias("share")), most_repeats, entropy)
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(total or 1), F.lit(exponent)))
    norm = with_tokens.agg(F.sum(power)).first()[0] or 1.0
    passes = F.pow(F.lit(largest or 1) / F.col("tokens"), F.lit(1 - exponent))
    return sources.select("source", "tokens", F.coalesce(power / norm, F.lit(0.0)).alias("weight"), F.when(F.col("tokens") > 0, passes).otherwise(1.0).alias("passes"))


def _draw(doc_id: str = "doc_id", epoch: str = "epoch") -> Column:
    """A document's place from 0 up to 1 in the permutation of a pass."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id).cast("long"), F.col(epoch).cast("int"), F.lit("order")), 11) / F.lit(float(2**53))


def mix_sources(docs: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The mixture as rows of doc_id, source, tokens, epoch, block, slot.

    Every row of `docs` (doc_id, text, source) appears once per whole pass of its source,
    and those at the front of the last, partial pass once more. block counts from 0, and
    slot from 0 within a block. A null text has no tokens. Repeated rows and rows with
    null ids are records of their own. Other columns are ignored.
    """
    counted = store(with_token_counts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))), "tokens")
    weights = store(mixing_weights(counted, most_repeats, entropy), "weights")
    total = weights.agg(F.sum(F.col("tokens") * F.col("passes"))).first()[0] or 0
    blocks = max(1, -int(-total // block_tokens))
    spans = F.ceil(F.col("all_tokens") / _ORDER_TOKENS)

    plan = weights.select(F.col("source").alias("own"), F.col("tokens").alias("all_tokens"), "passes")
    repeated = (counted.join(plan, F.col("source").eqNullSafe(F.col("own"))).drop("own")
                .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1)))
                .withColumn("draw", _draw()).withColumn("span", F.floor(F.col("draw") * F.greatest(spans, F.lit(1)))))
    key = ["source", "epoch", "span"]
    by_source = Window.partitionBy("source").orderBy("epoch", "span")
    before = (repeated.groupBy(key).agg(F.sum("tokens").alias("in_span"))
              .select(*(F.col(k).alias(f"at_{k}") for k in key), (F.sum("in_span").over(by_source.rowsBetween(Window.unboundedPreceding, 0)) - F.col("in_span")).alias("before")))
    so_far = F.sum("tokens").over(Window.partitionBy(key).orderBy("draw", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    same_span = F.col("source").eqNullSafe(F.col("at_source")) & (F.col("epoch") == F.col("at_epoch")) & (F.col("span") == F.col("at_span"))
    budget = F.col("all_tokens") * F.col("passes")
    stream = (repeated.withColumn("so_far", so_far).join(before, same_span).withColumn("start", F.col("so_far") + F.col("before"))
              .where((F.col("epoch") + 1 <= F.col("passes") + 1e-9) | (F.col("start") < budget)))
    block = F.least(F.floor(F.col("start") * blocks / F.greatest(budget, F.lit(1.0))), F.lit(blocks - 1))
    in_block = Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "epoch", F.lit("block")), "doc_id", "epoch")
    return (stream.select("doc_id", "source", "tokens", "epoch", block.alias("block"), "draw")
            .select("doc_id", "source", "tokens", "epoch", "block", (F.row_number().over(in_block) - 1).alias("slot"), "draw"))


def repeat_by_source(docs: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None) -> DataFrame:
    """The rows of `docs` as often as the mixture reads them, with all their columns.

    What the mixture takes of each source's last pass is one threshold on the
    permutation, so the texts stay where they are and only a table of sources is joined.
    """
    mixed = mix_sources(docs, most_repeats, entropy)
    last = Window.partitionBy("source")
    ends = store(mixed.groupBy("source", "epoch").agg(F.max("draw").alias("until")).withColumn("epochs", F.max("epoch").over(last) + 1)
                 .where("epoch = epochs - 1").select(F.col("source").alias("mixed_source"), "until", F.col("epochs").cast("int").alias("epochs")), "ends")
    columns = [F.col(f"doc.`{name}`") for name in docs.columns]
    taken = F.col("end.epochs") - F.when(_draw("doc.doc_id", "end.last_epoch") > F.col("end.until"), 1).otherwise(0)
    return (docs.alias("doc").join(ends.withColumn("last_epoch", F.col("epochs") - 1).alias("end"), F.col("doc.source").eqNullSafe(F.col("end.mixed_source")))
            .select(*columns, F.explode(F.sequence(F.lit(1), taken)).alias("__copy")).drop("__copy"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of an export, mixed by source into blocks of a million tokens."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("draw")
