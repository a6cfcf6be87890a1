"""Text matching used by the report filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_no_filter(text: str | None) -> bool:
    """Request texts that mean "no filter": missing, empty or the form's placeholder ``'0'``."""
    if text is None:
        return True
    if not isinstance(text, str):
        raise TypeError(f"filter text must be a string, got {type(text).__name__}")
    return text == "" or text == "0"


def contains_text(column: Column | str, text: str) -> Column:
    """Literal, case-insensitive substring test; ``%`` and ``_`` are plain characters.

    Both sides are lower-cased by the same JVM function, so case folding agrees for any script.
    A null value never matches.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.lower(col).contains(F.lower(F.lit(text))), F.lit(False))
