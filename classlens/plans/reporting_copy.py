"""A clean copy of the source tables for reporting, in which every reference resolves.

Tables are copied parents first. Exact repeats are dropped; a row that refers to a key which the
copy does not hold is set aside, so whatever refers to that row is set aside too. Null references
are allowed. Each table is read and checked once; the kept rows and the rows set aside are then
written from that staged result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.sources.schemas import SOURCE_SCHEMAS
from classlens.sources.tables import Tables, load_tables, read_table, table_path
from classlens.sources.workspace import fresh_path

# Copied tables, parents first, each with its references: column -> (table, key).
COPIED: dict[str, dict[str, tuple[str, str]]] = {
    "schools": {},
    "homeworks": {},
    "users": {"school_id": ("schools", "school_id")},
    "classes": {"school_id": ("schools", "school_id")},
    "class_members": {"user_id": ("users", "user_id"), "class_id": ("classes", "class_id")},
    "assignments": {
        "creator_id": ("users", "user_id"),
        "class_id": ("classes", "class_id"),
        "homework_id": ("homeworks", "homework_id"),
    },
    "submissions": {"student_id": ("users", "user_id"), "assignment_id": ("assignments", "assignment_id")},
    "activations": {"user_id": ("users", "user_id")},
}


def with_failed_references(rows: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``failed``: the reference columns whose value is no key of their table.

    ``references`` maps each column to a one-column DataFrame of distinct keys.
    """
    failed = [F.lit(None).cast("string")]
    columns = rows.columns
    for column, keys in references.items():
        found = f"found_{column}"
        keys = keys.toDF(column).withColumn(found, F.lit(True))
        rows = rows.join(keys, column, "left")
        failed.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), F.lit(column)))
    return rows.select(*columns, F.array_compact(F.array(*failed)).alias("failed"))


def write_reporting_copy(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write the copy to ``target`` and return ``table_name, rows_read, repeats, set_aside, kept``.

    Kept rows go to ``<target>/<table>.parquet``, the others to ``<target>/set_aside/<table>.parquet``
    with ``failed``, the columns whose reference does not resolve.
    """
    staging = fresh_path(spark, "reporting_copy")
    counts = None
    for name, references in COPIED.items():
        columns = SOURCE_SCHEMAS[name].names
        distinct = getattr(t, name).groupBy(*columns).agg(F.count("*").alias("copies"))
        keys = {c: read_table(spark, target, parent).select(key).distinct() for c, (parent, key) in references.items()}
        with_failed_references(distinct, keys).write.parquet(f"{staging}/{name}")
        checked = spark.read.parquet(f"{staging}/{name}")
        whole = F.size("failed") == 0
        checked.where(whole).select(columns).write.parquet(table_path(target, name))
        checked.where(~whole).select(*columns, "failed").write.parquet(table_path(f"{target}/set_aside", name))
        part = checked.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats"),
            F.count_if(~whole).alias("set_aside"),
            F.count_if(whole).alias("kept"),
        ).select(F.lit(name).alias("table_name"), "*")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def run_reporting_copy(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Copy the tables of ``data_dir`` to ``target`` (a new folder by default) and count their rows."""
    return write_reporting_copy(spark, load_tables(spark, data_dir), target or fresh_path(spark, "reporting"))
