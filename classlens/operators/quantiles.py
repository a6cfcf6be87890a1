"""Exact per-group quantiles without gathering a whole group into one task.

The p-quantile of a group of n values is the smallest value v with at least p * n values <= v
(the discrete, nearest-rank definition). Sorting each group in a window would put a hot group,
possibly a third of all rows, in a single task. Instead:

1. Values are reduced to a weighted histogram (group, value, count) with partial aggregation.
2. A coarse histogram over fixed-width value buckets gives cumulative counts per group; its size
   per group is bounded by (value span / bucket width), not by the number of rows. This finds,
   for each p, the bucket holding the target rank and the count below that bucket.
3. Only values inside the target buckets are ranked exactly; a bucket holds at most
   ``bucket_width`` distinct integer values, a proven bound.

The target rank is ceil(p * n), computed in integer arithmetic from p as a fraction so that
floating-point error never shifts it.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank_expr(n: F.Column, p: float) -> F.Column:
    frac = Fraction(str(p)).limit_denominator(1_000_000)
    if not 0 < frac <= 1:
        raise ValueError(f"quantile must be in (0, 1], got {p}")
    num, den = frac.numerator, frac.denominator
    rank = F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")
    return F.greatest(rank, F.lit(1).cast("bigint"))


def exact_quantiles(
    histogram: DataFrame,
    groups: Sequence[str],
    value: str,
    weight: str,
    probs: dict[str, float],
    bucket_width: int,
) -> DataFrame:
    """Per group: ``n`` (the total weight) and one column per entry of ``probs`` holding the
    exact quantile of the integer column ``value`` weighted by ``weight``."""
    g = list(groups)
    hist = histogram.groupBy(*g, value).agg(F.sum(weight).alias("__w"))
    bucketed = hist.withColumn("__b", F.floor(F.col(value) / F.lit(bucket_width)))
    coarse = bucketed.groupBy(*g, "__b").agg(F.sum("__w").alias("__bw"))
    by_bucket = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = coarse.withColumn("__cum", F.sum("__bw").over(by_bucket)).withColumn(
        "__n", F.sum("__bw").over(Window.partitionBy(*g))
    )
    targets = None
    for name, p in probs.items():
        t = coarse.withColumn("__r", _rank_expr(F.col("__n"), p)).where(
            (F.col("__cum") - F.col("__bw") < F.col("__r")) & (F.col("__r") <= F.col("__cum"))
        ).select(*[F.col(k).alias(f"__t_{k}") for k in g], F.col("__b").alias("__tb"), "__n", "__r",
                 (F.col("__cum") - F.col("__bw")).alias("__before"), F.lit(name).alias("__q"))
        targets = t if targets is None else targets.unionByName(t)

    join_cond = [F.col(k).eqNullSafe(F.col(f"__t_{k}")) for k in g] + [F.col("__b") == F.col("__tb")]
    fine = bucketed.join(targets, join_cond).select(*g, "__q", "__n", "__r", "__before", value, "__w")
    in_bucket = Window.partitionBy(*g, "__q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        fine.withColumn("__c", F.col("__before") + F.sum("__w").over(in_bucket))
        .where(F.col("__c") >= F.col("__r"))
        .groupBy(*g, "__q")
        .agg(F.min(value).alias("__v"), F.first("__n").alias("__n"))
    )
    return picked.groupBy(*g).agg(
        F.max("__n").alias("n"),
        *[F.max(F.when(F.col("__q") == name, F.col("__v"))).alias(name) for name in probs],
    )
