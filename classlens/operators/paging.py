"""Sorting, paging and capping report rows.

A page is a top-k feature: Spark plans ``orderBy().offset().limit()`` as a bounded
TakeOrderedAndProject, where each task keeps at most ``page * size`` rows, so no full sort of
the report is gathered anywhere. Every order ends with the report's grain keys, which makes the
order total and the page deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_columns(sort_by: str, descending: bool, tie_keys: Sequence[str]) -> list[Column]:
    """Nulls first ascending and last descending, then ties ascending on the grain keys."""
    first = F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_first()
    return [first] + [F.col(k).asc_nulls_first() for k in tie_keys if k != sort_by]


def page(
    df: DataFrame,
    sort_by: str,
    tie_keys: Sequence[str],
    descending: bool = False,
    number: int = 1,
    size: int = 50,
) -> DataFrame:
    """Rows ``(number - 1) * size + 1`` through ``number * size`` of ``df`` in the chosen order.

    Adds ``position``, the 1-based place of each row in the whole order.
    """
    if sort_by not in df.columns:
        raise ValueError(f"cannot sort on {sort_by!r}; choose one of {df.columns}")
    if not isinstance(number, int) or number < 1:
        raise ValueError("page number starts at 1")
    if not isinstance(size, int) or size < 1:
        raise ValueError("page size must be positive")
    order = sort_columns(sort_by, descending, tie_keys)
    start = (number - 1) * size
    rows = df.orderBy(*order).offset(start).limit(size)
    # The page holds at most `size` rows, so numbering it in one partition is bounded.
    position = (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("bigint")
    return rows.withColumn("position", position)


def first_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows ordered by ``keys`` ascending with nulls first."""
    if not isinstance(n, int) or n < 0:
        raise ValueError("row limit must be a non-negative integer")
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
