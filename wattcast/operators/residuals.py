"""Distributions of forecast errors per (series, model): histogram, kernel density, tail quantiles.

Each error row contributes to a fixed number of output points (one bin, or
200 density points). The fan-out happens map-side and is combined by a
partial aggregate before the shuffle, so shuffle volume stays at the size of
the output, and no group is ever collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.config import DEFAULT_SPEC, SeriesSpec

N_BINS = 100
N_POINTS = 200


def errors(paired: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    return paired.select(spec.key, "model", (F.col("y") - F.col("f")).alias("e"))


def histogram(err: DataFrame, n_bins: int = N_BINS, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Density histogram over each group's own range; the last bin is closed, empty bins are kept."""
    k = spec.key
    stats = err.groupBy(k, "model").agg(F.min("e").alias("lo"), F.max("e").alias("hi"),
                                       F.count(F.lit(1)).alias("total"))
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / n_bins)
    flat = F.col("hi") == F.col("lo")
    guess = (F.floor((F.col("e") - F.col("lo")) / F.col("width")) + 1).cast("int")
    # Correct the float guess so the bin obeys lo+(b-1)w <= e < lo+bw exactly.
    lower = F.col("lo") + (F.col("_g") - 1) * F.col("width")
    upper = F.col("lo") + F.col("_g") * F.col("width")
    fixed = F.when(F.col("e") < lower, F.col("_g") - 1).when(F.col("e") >= upper, F.col("_g") + 1).otherwise(F.col("_g"))
    binned = (err.join(stats, [k, "model"], "inner")
              .withColumn("_g", F.when(flat, F.lit(1)).otherwise(guess))
              .withColumn("bin", F.when(flat, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(n_bins)))))
    counts = binned.groupBy(k, "model", "bin").agg(F.count(F.lit(1)).alias("n"))
    bins = stats.select(k, "model", "lo", "width", "total", "hi",
                        F.explode(F.when(flat, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(n_bins))))
                        .alias("bin"))
    out = bins.join(counts, [k, "model", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return out.select(
        k, "model", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        F.when(flat, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
        "n", F.when(~flat, F.col("n") / (F.col("total") * F.col("width"))).alias("density"))


def kernel_density(err: DataFrame, n_points: int = N_POINTS, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Gaussian KDE with bandwidth s * n^(-1/5) on a grid reaching 3 bandwidths past the data."""
    k = spec.key
    stats = (err.groupBy(k, "model").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("e").alias("s"),
                                         F.min("e").alias("lo"), F.max("e").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("x0", F.col("lo") - 3 * F.col("h"))
             .withColumn("step", ((F.col("hi") + 3 * F.col("h")) - F.col("x0")) / (n_points - 1)))
    grid = F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("point")
    rows = (err.join(stats.select(k, "model", "h", "x0", "step"), [k, "model"], "inner")
            .select(k, "model", "e", "h", "x0", "step", grid)
            .withColumn("x", F.col("x0") + F.col("point") * F.col("step"))
            .withColumn("z", (F.col("x") - F.col("e")) / F.col("h")))
    sums = rows.groupBy(k, "model", "point").agg(F.sum(F.exp(-F.col("z") * F.col("z") / 2)).alias("ksum"))
    norm = math.sqrt(2 * math.pi)
    return (sums.join(stats.select(k, "model", "n", "h", "x0", "step"), [k, "model"], "inner")
            .select(k, "model", F.col("point").cast("int").alias("point"),
                    (F.col("x0") + F.col("point") * F.col("step")).alias("x"),
                    (F.col("ksum") / (F.col("n") * F.col("h")) / F.lit(norm)).alias("density")))


def approx_abs_error_quantiles(err: DataFrame, probs=(0.5, 0.9, 0.95, 0.99), accuracy: int = 10000,
                               spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Tail quantiles of |e| from a mergeable quantile sketch (rank error about n / accuracy).

    The sketch is a bounded-size partial aggregate, so even a group holding a
    third of all rows is summarised without sorting or holding it in one task.
    """
    q = F.percentile_approx(F.abs("e"), list(probs), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probs]
    out = err.groupBy(spec.key, "model").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return out.select(spec.key, "model", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
