"""Reports stored in their sorted order, so that any page is read without sorting again.

Sorting a report for one page costs more the deeper the page lies. Here the sorted report is written once,
in parts of even size, with the place of every row in its part and a small index of where each part starts.
A page then reads the one or two parts that hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.operators.paging import sort_columns
from classlens.sources.workspace import fresh_path

#: Rows that a part holds, about.
PART_ROWS = 200_000
#: ``monotonically_increasing_id`` holds the partition above this many bits and the row within it below.
ROW_BITS = 33


def store_sorted(report: DataFrame, path: str, sort_by: str, tie_keys: Sequence[str], descending: bool = False,
                 part_rows: int = PART_ROWS) -> None:
    """Write ``report`` to the new folder ``path`` in the order of ``paging.page``.

    ``sort_by`` and ``tie_keys`` together must tell all rows apart. The index is written last: a folder
    without it is unfinished, and ``stored_page`` refuses it.
    """
    if sort_by not in report.columns:
        raise ValueError(f"cannot sort on {sort_by!r}; choose one of {report.columns}")
    if part_rows < 1:
        raise ValueError("a part holds at least one row")
    spark = report.sparkSession
    # Spark samples what it sorts by range; the report is written first so that it is computed once.
    unsorted = fresh_path(spark, "unsorted-report")
    report.write.parquet(unsorted)
    rows = spark.read.schema(report.schema).parquet(unsorted)
    order = sort_columns(sort_by, descending, tie_keys)
    placed = (
        rows.repartitionByRange(rows.count() // part_rows + 1, *order)
        .sortWithinPartitions(*order)
        .withColumn("__id", F.monotonically_increasing_id())
    )
    placed.select(
        *report.columns, F.col("__id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("__row"),
        F.shiftright("__id", ROW_BITS).cast("int").alias("__part"),
    ).write.partitionBy("__part").parquet(f"{path}/rows")

    # An empty report leaves no files of rows, so its columns are kept apart.
    spark.createDataFrame([], report.schema).coalesce(1).write.parquet(f"{path}/columns")

    # One row per part, so its running sum may well take a single task.
    sizes = _rows(spark, path).groupBy("__part").agg(F.count("*").alias("rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0))).coalesce(1).write.parquet(f"{path}/index")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns.add("__row", "long").add("__part", "integer")).parquet(f"{path}/rows")


def stored_page(spark: SparkSession, path: str, number: int = 1, size: int = 50) -> DataFrame:
    """Rows ``(number - 1) * size + 1`` through ``number * size`` of a stored report, with their ``position``."""
    if not isinstance(number, int) or number < 1:
        raise ValueError("page number starts at 1")
    if not isinstance(size, int) or size < 1:
        raise ValueError("page size must be positive")
    first = (number - 1) * size
    index = spark.read.parquet(f"{path}/index")
    # Every part listed holds a row of the page, so there are no more of them than rows in the page.
    parts = index.where((F.col("start") < first + size) & (F.col("start") + F.col("rows") > first)).collect()
    start = F.lit(None).cast("bigint")
    for part in parts:
        start = F.when(F.col("__part") == part["__part"], F.lit(part["start"])).otherwise(start)
    position = (start + F.col("__row") + F.lit(1)).cast("bigint")
    return (
        _rows(spark, path).where(F.col("__part").isin([p["__part"] for p in parts]))
        .withColumn("position", position)
        .where(F.col("position").between(first + 1, first + size))
        .drop("__part", "__row")
        .orderBy("position")
    )
