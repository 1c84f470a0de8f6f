"""Small document tables for the tests. All texts and credentials are made up."""

import random
import re

from pyspark.sql import functions as F

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, stock: str = "a river runs past old stone houses where people sell bread and talk of rain") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(stock.split()) + rng.choice(["", "", "ly", "s", "er"]) for _ in range(words))


def documents(spark, texts, langs=None, sources=None):
    """Texts with ids from 0, and further columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "web", None if t is None else len(t)) for i, t in enumerate(texts)]
    return with_clashes(spark.createDataFrame(rows, SCHEMA))


def with_clashes(docs):
    names = ["score", "kept", "secrets", "block", "row", "hash", "size", "root", "words", "epoch", "epochs", "last_epoch", "until", "ids"]
    return docs.withColumns({name: F.lit("other") for name in names})


def empty(spark):
    return with_clashes(spark.createDataFrame([], SCHEMA))


ODD_TEXTS = [None, "", "  \n\t ", "one", "one two three", "é ü 中文 🙂 ñ", "a" * 300, "x\x00y", "ÀÉ word next"]
