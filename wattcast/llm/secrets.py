"""Secrets in texts: three plain patterns, and random-looking tokens by a battery of tests.

Patterns find assigned passwords, access keys and long hexadecimal runs. Beyond them every
token of 20 or more key characters, or what the patterns leave of it, is read in the alphabet its characters suggest, and

- a chi-squared statistic measures how evenly it uses that alphabet,
- a likelihood ratio tells how much better equal chances explain its pairs of neighbouring
  characters than the pairs in the ordinary words of the same texts do,
- the number of runs of low and high symbols, and the correlation of neighbours, tell
  whether their order looks random.

Written language uses letters unevenly, which shows in long tokens, and only some pairs of
them, which shows in short ones too. The chance that an ordinary token looks as random as
the one at hand is its p-value; per length class the Benjamini-Hochberg rule over the
distinct tokens of all documents sets the largest p-value that still counts, so that about
one in a hundred of the tokens found is a false discovery.

All work is in DataFrame expressions: one pass over the texts counts character pairs, one
counts p-values, and the last marks the spans. Only the counts of pairs and one limit per
length class leave the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_ASSIGNED = 12
# In the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]

TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_TOKEN = 20
FALSE_DISCOVERIES = 0.01
# P-values are counted in steps of minus ten times their logarithm, up to this one.
LAST_STEP = 300
# A random token exceeds this many standard deviations once in a thousand.
MOST_DEVIATION = 3.3
# The same for its chi-squared statistic, which has a longer tail.
MOST_UNEVEN = 5.0
WORD = r"[A-Za-z0-9+/_=-]+"
# So many of the characters in an ordinary token follow no pattern: names, numbers, other languages.
STRANGE = 0.05
MASK = "[secret]"

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The first alphabet that holds all characters of a token is taken. With it: how unevenly written
# language uses that alphabet, as size times the sum of squared letter shares, less 1. Words have no
# few digits and capitals, though joined names have some, so the figure is high where an alphabet has them.
_ALPHABETS = [(_DIGITS, 0.1), (_DIGITS + "abcdef", 4.8), (_DIGITS + "ABCDEF", 4.8), (_LOWER, 0.7), (_UPPER + "234567", 1.1),
              (_DIGITS + _LOWER, 1.0), (_UPPER + _LOWER, 1.4), (_DIGITS + _UPPER + _LOWER, 1.9), (_DIGITS + _UPPER + _LOWER + "+/-_=", 2.1)]
# No pattern and no token reaches over these: a character that none contains, or one space between two words.
_BREAK = r"""[^A-Za-z0-9+/_.=:"'\x20-]|[A-Za-z0-9+/_.-]\x20(?=[A-Za-z0-9])"""
# Texts are searched in pieces of about 2,000 characters, so that time grows with their length alone.
_PIECE = f"(?s).{{1,2000}}(?:.*?(?:{_BREAK})|.*)"
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _located(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Spans of all matches, from the lengths of the matches and of the texts between them.

    keep: a flag for each match; without it all count.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), (F.transform(found, lambda _: F.lit(True)) if keep is None else keep).alias("keep"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.coalesce(part["keep"], F.lit(False)), F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, empty, step, lambda x: x["spans"])).otherwise(F.array().cast(_SPANS))


def _base_spans(text: Column) -> Column:
    """Spans of the three plain patterns, sorted by start and kind."""
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda value: F.length(value) >= LEAST_ASSIGNED)
    return F.array_sort(F.concat(_located(text, ASSIGN, 0, long_enough), _located(text, ACCESS, 1), _located(text, HEX, 2)))


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))


@dataclass(frozen=True)
class RandomTest:
    """Pair weights of all alphabets one after another, and per length class the least p-step that counts."""

    weights: list[int]
    limits: dict[int, int]


def _without(text: Column, spans: Column) -> Column:
    """`text` with blanks in place of `spans`, which are sorted by start; all other characters keep their positions."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        blanks = F.repeat(F.lit(" "), span["end"] - F.greatest(so_far["at"], span["start"]))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), F.concat(so_far["done"], before, blanks).alias("done"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _by_alphabet(token: Column, values: list) -> Column:
    """The value that stands where the token's alphabet stands in _ALPHABETS."""
    choice = F
    for (alphabet, _), value in zip(_ALPHABETS[:-1], values[:-1], strict=True):
        choice = choice.when(F.translate(token, alphabet, "") == "", value)
    return choice.otherwise(values[-1])


def pair_weights(texts: DataFrame) -> list[int]:
    """How much more likely each pair of characters is at random than in ordinary words, in thousandths of a natural logarithm.

    Ordinary words are shorter than a token and occur more than once in `texts` (text), which
    short random ids seldom do. Each counts once, or a few frequent ones would decide.
    """
    words = (texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
             .where(F.length("word").between(2, LEAST_TOKEN - 1)).groupBy("word").count().where("count > 1"))
    pairs = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
    counts = {r["pair"]: r["count"] for r in pairs.groupBy("pair").count().collect()}
    first, second = {}, {}
    for (a, b), n in counts.items():
        first[a], second[b] = first.get(a, 0) + n, second.get(b, 0) + n
    total, weights = sum(counts.values()), []
    for alphabet, _ in _ALPHABETS:
        size = len(alphabet)
        for a in alphabet:
            for b in alphabet:
                # Where few pairs begin with a, the share of b among all characters stands in.
                share = (counts.get(a + b, 0) + size * (second.get(b, 0) + 1) / (total + size)) / (first.get(a, 0) + size)
                weights.append(round(-1000 * math.log((1 - STRANGE) * share * size + STRANGE)))
    return weights


def _half(alphabet: Column) -> Column:
    return F.floor(F.length(alphabet) / 2).cast("int")


def _evenness(token: Column, alphabet: Column, uneven: Column) -> Column:
    """Deviations of the chi-squared statistic from that of written language and from that of random tokens (negative: more even)."""
    n, size = F.length(token), F.length(alphabet)
    squares = F.aggregate(F.sequence(F.lit(1), size), F.lit(0.0), lambda total, i: total + F.pow(
        n - F.length(F.replace(token, F.substring(alphabet, i, F.lit(1)), F.lit(""))), F.lit(2.0)))
    freedom, excess = size - 1, n * uneven
    return F.transform(F.array(squares * size / n - n), lambda chi: F.struct(
        ((chi - freedom - excess) / F.sqrt(2.0 * (freedom + 2.0 * excess))).alias("language"), ((chi - freedom) / F.sqrt(2.0 * freedom)).alias("random")))[0]


def _order(token: Column, alphabet: Column, offset: Column, weights: Column) -> Column:
    """The larger deviation, from a random order, of the number of runs and of the neighbours' correlation; and the sum of the pairs' weights."""
    n = F.length(token).cast("double")
    codes = F.transform(F.sequence(F.lit(1), F.length(token)), lambda i: F.instr(alphabet, F.substring(token, i, F.lit(1))).cast("double"))
    return F.aggregate(
        codes, F.struct(*(F.lit(0.0).alias(k) for k in ("last", "sum", "squares", "products", "high", "changes", "pairs"))),
        lambda s, x: F.struct(
            x.alias("last"), (s["sum"] + x).alias("sum"), (s["squares"] + x * x).alias("squares"), (s["products"] + s["last"] * x).alias("products"),
            (s["high"] + F.when(x > _half(alphabet), 1.0).otherwise(0.0)).alias("high"),
            (s["changes"] + F.when((s["last"] > 0) & ((x > _half(alphabet)) != (s["last"] > _half(alphabet))), 1.0).otherwise(0.0)).alias("changes"),
            (s["pairs"] + F.when(s["last"] > 0, F.element_at(weights, (offset + (s["last"] - 1) * F.length(alphabet) + x).cast("int")) / 1000.0).otherwise(0.0)).alias("pairs")),
        lambda s: F.struct(F.greatest(_runs(s, n), _correlation(s, n)).alias("deviation"), s["pairs"].alias("pairs")))


def _runs(s: Column, n: Column) -> Column:
    pairs = 2.0 * s["high"] * (n - s["high"])
    variance = pairs * (pairs - n) / (n * n * (n - 1))
    return F.when(variance > 0, F.abs(s["changes"] - pairs / n) / F.sqrt(variance)).otherwise(F.lit(99.0))


def _correlation(s: Column, n: Column) -> Column:
    mean = s["sum"] / n
    variance = s["squares"] / n - mean * mean
    return F.when(variance > 0, F.abs(s["products"] / (n - 1) - mean * mean) / variance * F.sqrt(n)).otherwise(F.lit(99.0))


def _p_step(token: Column, weights: list[int]) -> Column:
    """Minus ten times the logarithm of the p-value, rounded down; null if the token does not look random."""
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<int>")
    offsets = [sum(len(a) ** 2 for a, _ in _ALPHABETS[:i]) for i in range(len(_ALPHABETS))]
    kinds = [F.struct(F.lit(a).alias("alphabet"), F.lit(uneven).alias("uneven"), F.lit(offset).alias("offset"))
             for (a, uneven), offset in zip(_ALPHABETS, offsets, strict=True)]

    def step(even: Column, order: Column) -> Column:
        z = -even["language"]
        # A close bound of the normal distribution's tail.
        tail = F.when(z > 0, z * z / 2 + F.log(F.lit(2.50663) * (z * 0.661 + F.sqrt(z * z + 5.51) * 0.339))).otherwise(0.0)
        # Ordinary tokens reach a likelihood ratio of x at most once in x; the choice of an alphabet costs its share.
        ratio = order["pairs"] - math.log(len(_ALPHABETS))
        # Of two p-values twice the smaller holds for both.
        combined = F.floor(10 * (F.greatest(tail, ratio) - math.log(2)) / math.log(10)).cast("int")
        return F.when((order["deviation"] <= MOST_DEVIATION) & (even["random"] <= MOST_UNEVEN), F.least(F.greatest(combined, F.lit(0)), F.lit(LAST_STEP)))

    # Arrays of one element name a value, so that it is computed once.
    measured = F.transform(F.array(_by_alphabet(token, kinds)), lambda kind: F.struct(
        _evenness(token, kind["alphabet"], kind["uneven"]).alias("even"), _order(token, kind["alphabet"], kind["offset"], table).alias("order")))
    return F.transform(measured, lambda m: step(m["even"], m["order"]))[0]


def _length_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token).cast("double")) * 2).cast("int")


def fit_random_test(texts: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> RandomTest:
    """Weights from the ordinary words of `texts` (text), limits by the Benjamini-Hochberg rule over their distinct tokens."""
    weights = pair_weights(texts)
    # A name that thousands of documents repeat is one chance event, not thousands.
    pieces = texts.where(F.regexp_like("text", F.lit(TOKEN))).select(F.explode(_pieces(F.col("text"))).alias("text")).where(F.regexp_like("text", F.lit(TOKEN)))
    rest = pieces.select("text", _base_spans(F.col("text")).alias("base")).select(_without(F.col("text"), F.col("base")).alias("text"))
    tokens = rest.select(F.explode(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))).alias("token")).distinct()
    steps = tokens.groupBy(_length_class(F.col("token")).alias("length"), F.coalesce(_p_step(F.col("token"), weights), F.lit(0)).alias("step")).count()
    own = Window.partitionBy("length")
    found = F.sum("count").over(own.orderBy(F.desc("step")))
    passing = F.pow(F.lit(10.0), -F.col("step") / 10) * F.sum("count").over(own) <= false_discoveries * found
    rows = steps.withColumn("passes", passing).where("passes").groupBy("length").agg(F.min("step").alias("step")).collect()
    return RandomTest(weights, {r["length"]: r["step"] for r in rows})


def _random_spans(text: Column, test: RandomTest) -> Column:
    """Spans of random tokens in a text without the spans of the patterns."""
    if not test.limits:
        return F.array().cast(_SPANS)
    table = F.create_map(*(F.lit(x) for pair in sorted(test.limits.items()) for x in pair))
    found = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    passing = F.transform(found, lambda token: F.coalesce(_p_step(token, test.weights) >= F.element_at(table, _length_class(token)), F.lit(False)))
    return _located(text, TOKEN, 3, passing)


def _piece_spans(piece: Column, test: RandomTest) -> Column:
    """All spans of a piece of text, sorted by start and kind."""
    # An array of one element names the plain patterns' spans, so that they are searched once.
    both = F.transform(F.array(_base_spans(piece)), lambda base: F.when(F.regexp_like(piece, F.lit(TOKEN)), F.array_sort(
        F.concat(base, _random_spans(_without(piece, base), test)))).otherwise(base))
    return both[0]


def _with_pieces(docs: DataFrame, false_discoveries: float) -> DataFrame:
    """`docs` with a column __pieces: text and spans of each piece of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    test = fit_random_test(docs.select(text.alias("text")), false_discoveries)
    return docs.withColumn("__pieces", F.transform(_pieces(text), lambda piece: F.struct(piece.alias("text"), _piece_spans(piece, test).alias("spans"))))


def find_secrets(docs: DataFrame, column: str = "secrets", false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """`docs` with a further column: spans of start, kind and end, sorted by start and kind.

    Positions count characters from 0; the end is exclusive. kind is an index into KINDS.
    A null text has no spans. Repeated rows are scanned each. An existing column of that
    name is replaced; all others are kept.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate("__pieces", start, lambda s, piece: F.struct((s["at"] + F.length(piece["text"])).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")), lambda s: s["starts"])
    moved = F.zip_with("__pieces", starts, lambda piece, at: F.transform(piece["spans"], lambda s: F.struct(
        (s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end"))))
    return _with_pieces(docs, false_discoveries).withColumn(column, F.flatten(moved)).drop("__pieces")


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """`docs` with every secret in text replaced by `mask`; spans that overlap get one mask.

    A column n_chars follows the length of a changed text. All other columns stay.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def masked(piece: Column) -> Column:
        def step(so_far: Column, span: Column) -> Column:
            before = F.substring(piece["text"], so_far["at"] + 1, span["start"] - so_far["at"])
            return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                            F.when(span["start"] < so_far["at"], so_far["done"]).otherwise(F.concat(so_far["done"], before, F.lit(mask))).alias("done"))

        return F.when(F.size(piece["spans"]) == 0, piece["text"]).otherwise(F.aggregate(
            piece["spans"], start, step, lambda s: F.concat(s["done"], F.substring(piece["text"], s["at"] + 1, F.length(piece["text"])))))

    found = _with_pieces(docs, FALSE_DISCOVERIES).withColumn("__masked", F.when(
        F.exists("__pieces", lambda piece: F.size(piece["spans"]) > 0), F.array_join(F.transform("__pieces", masked), "")))
    changed = {"text": F.coalesce("__masked", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("__masked"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return found.withColumns(changed).select(docs.columns)


def _listed(spans: Column) -> Column:
    names = F.lit(KINDS)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document of an export."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0), count(1), count(2), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), count(3))
