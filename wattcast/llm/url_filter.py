"""URL filter: host and path rules first, then a ratio of two character models.

Pages that a rule decides are the examples: one model learns the accepted URLs, one the
rejected ones. Each gives a character's probability after the two before it, blended with
what shorter contexts say, the more so the rarer a context is. A URL's score is the mean
log ratio of the two models over its characters. A quarter of the examples stays out of
the models and sets the score from which on a URL is accepted.

URLs are written in 32 symbols, so a model has 32,768 entries however many pages there
are, and is small enough to send to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# (host, path, verdict): the host and all its subdomains, with paths that begin like this.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters, any digit, separators, any other character, and the start of a URL.
SYMBOLS = _LOWER + "0/.-_^"
# Weight of a shorter context's probability, in characters seen.
BLEND = 4.0
# Scores are compared in steps of a hundredth when the limit is set.
_STEPS = 100


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _first_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], value) -> Column:
    """`value` of the longest rule that fits, or null."""
    choice = F
    for rule in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule[0]) | host.endswith("." + rule[0])) & path.startswith(rule[1])
        choice = choice.when(fits, F.lit(value(rule)))
    return choice.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def _symbols(url: Column) -> Column:
    """The URL in SYMBOLS, after two signs for its start."""
    lower = F.translate(F.coalesce(url, F.lit("")), _UPPER, _LOWER)
    return F.concat(F.lit("^^"), F.regexp_replace(F.regexp_replace(lower, r"[0-9]", "0"), r"(?s)[^a-z0/.\-]", "_"))


def _grams(spelled: str = "spelled") -> Column:
    """Every symbol with the two before it; null for an empty URL."""
    places = F.sequence(F.lit(1), F.length(spelled) - 2)
    return F.explode_outer(F.when(F.length(spelled) > 2, F.transform(places, lambda i: F.substring(spelled, i, F.lit(3)))))


def character_ratios(examples: DataFrame) -> DataFrame:
    """(gram, ratio) for all 32,768 grams, from `examples` (spelled, accepted)."""
    spark = examples.sparkSession
    size = len(SYMBOLS)
    symbol = lambda place: F.substring(F.lit(SYMBOLS), (F.floor(F.col("id") / size**place) % size + 1).cast("int"), F.lit(1))
    every = spark.range(size**3).select(F.concat(symbol(2), symbol(1), symbol(0)).alias("gram"))
    seen = (examples.select("accepted", _grams().alias("gram")).groupBy("gram")
            .agg(F.count_if(F.col("accepted")).alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")))

    def chance(count: str) -> Column:
        letters = lambda first, length: F.substring("gram", first, length)
        total = lambda *key: F.sum(count).over(Window.partitionBy(*key))
        chance = F.lit(1 / size)
        for own, context in ((letters(3, 1), F.lit(0)), (letters(2, 2), letters(2, 1)), (letters(1, 3), letters(1, 2))):
            chance = (total(own) + BLEND * chance) / (total(context) + BLEND)
        return chance

    counted = every.join(seen, "gram", "left").na.fill(0)
    return counted.select("gram", F.log(chance("accepted") / chance("rejected")).alias("ratio"))


def _scored(pages: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add score to `pages`, each row of which has a number in `row`."""
    kept = [c for c in pages.columns if c != "spelled"]
    return (pages.select(*kept, _grams().alias("gram")).join(F.broadcast(ratios), "gram", "left")
            .groupBy(*kept).agg(F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("score")))


def _limit(scored: DataFrame) -> float:
    """The score that leaves the largest shares of both classes of `scored` (score, accepted) on their side.

    It lies midway between the scores that it parts.
    """
    steps = (scored.groupBy(F.floor(F.col("score") * _STEPS).alias("step"))
             .agg(F.count_if(F.col("accepted")).alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    everything, below = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    share_below = lambda kind: F.try_divide(F.coalesce(F.sum(kind).over(below), F.lit(0)), F.sum(kind).over(everything))
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.partitionBy(F.lit(0)).orderBy("step")), F.col("step"))) / 2
    best = steps.withColumns({"gain": share_below("bad") - share_below("good"), "step": middle}).where("gain is not null").orderBy(F.desc("gain"), F.abs("step"), "step").first()
    return best["step"] / _STEPS if best else 0.0


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per row of `pages` (page_id, url): page_id, host, path, rule, verdict, score.

    The longest rule that fits decides; without one, a score at or above the limit is
    accepted. A null or empty URL has score 0. If rules accept or reject no page at all,
    there is nothing to compare and the limit is 0. Repeated rows and null ids are judged
    like any other. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    pages = (pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns({"host": host, "path": path})
             .select("page_id", "host", "path", _symbols(F.col("url")).alias("spelled"),
                     _first_rule(F.col("host"), F.col("path"), rules, lambda r: r[0] + r[1]).alias("rule"),
                     _first_rule(F.col("host"), F.col("path"), rules, lambda r: r[2]).alias("decided"))
             .withColumn("row", F.monotonically_increasing_id()))
    examples = pages.where("decided is not null").select("row", "spelled", (F.col("decided") == "allow").alias("accepted"))
    apart = F.pmod(F.xxhash64("spelled"), F.lit(4)) == 0
    ratios = character_ratios(examples.where(~apart))
    limit = _limit(_scored(examples.where(apart), ratios))
    judged = F.coalesce("decided", F.when(F.col("score") >= limit, "allow").otherwise("block"))
    return _scored(pages, ratios).select("page_id", "host", "path", "rule", judged.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject every crawled page of an export by its URL."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
