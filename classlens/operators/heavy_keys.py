"""Joins in which a few keys hold much of the left side.

A shuffle sends all rows of a key to one task. ``join_spread`` finds the keys that hold a large share of the
rows, deals their rows over many tasks by another column, and repeats the right side's rows of those
keys for each of them. Other keys join as usual. This doesn't depend on adaptive execution, which splits
a partition only where its own size rules notice it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy from this share of all rows on, so there are at most 1 / HEAVY_SHARE heavy keys.
HEAVY_SHARE = 0.005
#: Tasks over which the rows of a heavy key are dealt.
SLOTS = 64


def heavy_keys(rows: DataFrame, key: str, share: float = HEAVY_SHARE) -> DataFrame:
    """The values of ``key`` that hold at least ``share`` of ``rows``: at most ``1 / share`` of them."""
    if not 0 < share < 1:
        raise ValueError("share must be between 0 and 1")
    counts = rows.groupBy(key).agg(F.count("*").alias("__rows"))
    total = counts.select(F.sum("__rows")).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("__rows") >= F.lit(share) * total)).select(key)


def join_spread(left: DataFrame, right: DataFrame, key: str, heavy: DataFrame, spread_by: str,
                how: str = "left", slots: int = SLOTS, tasks: int | None = None) -> DataFrame:
    """``left.join(right, key, how)`` with the rows of the ``heavy`` keys dealt over ``slots`` tasks.

    ``heavy`` is a short list of keys from ``heavy_keys``. ``spread_by`` is a column of ``left`` with many values
    within a heavy key; the slot depends on it alone, so a repeated task deals its rows alike. Null keys
    match nothing and are dealt over the slots too. ``tasks`` is for a left side that needs more of them than
    the session's shuffle partitions.
    """
    if how not in ("left", "inner"):
        raise ValueError("only left and inner joins can repeat the right side")
    marked = F.broadcast(heavy.distinct().withColumn("__heavy", F.lit(True)))
    slot = F.pmod(F.xxhash64(spread_by), F.lit(slots)).cast("int")
    dealt = left.join(marked, key, "left").withColumn(
        "__slot", F.when(F.col("__heavy") | F.col(key).isNull(), slot).otherwise(F.lit(0))
    )
    if tasks:
        dealt = dealt.repartition(tasks, key, "__slot")
    all_slots = F.sequence(F.lit(0), F.lit(slots - 1))
    repeated = right.join(marked, key, "left").withColumn(
        "__slot", F.explode(F.when(F.col("__heavy"), all_slots).otherwise(F.array(F.lit(0))))
    )
    return dealt.drop("__heavy").join(repeated.drop("__heavy"), [key, "__slot"], how).drop("__slot")
