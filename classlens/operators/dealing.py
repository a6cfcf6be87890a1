"""Dealing rows over as many tasks as their number needs.

Where nearly every row has a key of its own, a grouping holds all rows of a task in memory. Grouping them before the
shuffle as well makes none fewer, and with a fixed number of shuffle partitions each task's share grows with the
table. ``dealt`` brings equal keys together first and adds tasks as there are more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task should get, about.
TASK_ROWS = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """The tasks that so many rows need, or None if the session's shuffle partitions are enough."""
    needed = -(-rows // TASK_ROWS)
    return needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` with equal keys in one task. ``rows`` is its number of rows, about; else they are counted, which is
    quick for a stored table. A key repeated very often costs its task time, but no memory."""
    tasks = tasks_for(df.sparkSession, df.count() if rows is None else rows)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
