"""Attaching per-key metric tables to a base list of keys.

Reports start from a list of keys (schools, teacher-class pairs) and attach several small
aggregates to it with left joins. The aggregates are already reduced to one row per key, so the
joins are cheap; the planner broadcasts them when they are small and sort-merges them otherwise.

Unmatched metrics become 0, but a metric that matched with a null value stays null. To keep that
distinction each attached table carries a private ``matched`` flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matched_flag(name: str) -> str:
    return f"__matched_{name}"


def attach(
    base: DataFrame,
    metric: DataFrame,
    keys: Sequence[str],
    name: str,
    null_safe_keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``metric`` (one row per key) onto ``base`` and add a ``matched`` flag.

    Keys listed in ``null_safe_keys`` match null with null.
    """
    flag = matched_flag(name)
    right = metric.withColumn(flag, F.lit(True))
    if not null_safe_keys:
        return base.join(right, list(keys), "left")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [
        base[k].eqNullSafe(renamed[f"__r_{k}"]) if k in null_safe_keys else base[k] == renamed[f"__r_{k}"]
        for k in keys
    ]
    joined = base.join(renamed, cond, "left")
    return joined.drop(*[f"__r_{k}" for k in keys])


def is_matched(name: str) -> Column:
    return F.coalesce(F.col(matched_flag(name)), F.lit(False))


def zero_if_unmatched(column: str, name: str) -> Column:
    """The metric's value when its table matched (null kept), else 0."""
    return F.when(is_matched(name), F.col(column)).otherwise(F.lit(0).cast("bigint")).alias(column)


def zero_fill(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0).cast("bigint")).alias(column)


def any_nonzero(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is neither 0 nor null."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c), F.lit(0)) != 0 for c in columns])


def drop_private(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])
