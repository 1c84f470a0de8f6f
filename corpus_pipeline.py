"""From crawled documents to token ids: the steps that prepare a training corpus, in order.

Each step takes the documents that the one before it kept, and all but the last return
the same columns. Results are written as Parquet and read again between steps, so a
lost executor never costs more than the step at hand. What a finished step read and stored
on its way is deleted, so shared storage holds about two versions of the corpus at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattcast.llm.byte_tokens import token_digests
from wattcast.llm.language import keep_known_languages
from wattcast.llm.near_duplicates import drop_near_duplicates
from wattcast.llm.secrets import mask_secrets
from wattcast.llm.source_mixing import repeat_by_source
from wattcast.llm.tables import discard, store, stored_tables


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or unlike any labelled language."""
    return keep_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    return mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of smaller sources up to the mixture's weights; every document stays."""
    return repeat_by_source(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, decode the ids again, and return ids and digests of both."""
    return token_digests(docs, keep_ids=True)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("secrets", masked_secrets),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before: list[str] = []
    for name, stage in STAGES[:-1]:
        with stored_tables() as made:
            docs = store(stage(spark, docs, sf_dir), name)
        discard(spark, before + made[:-1])
        before = made[-1:]
    return STAGES[-1][1](spark, docs, sf_dir)
