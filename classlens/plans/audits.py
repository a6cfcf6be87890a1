"""Data-quality audits of the source tables and a deduplicated copy of submissions.

The operational tables carry repeated rows, null keys and references to rows that do not exist.
These jobs measure that before reports are trusted. Each audit reads every row. Whole rows, which
seldom repeat, are dealt over tasks by their number before they are compared. References are first reduced to
one row per referenced value, so a value used by millions of rows costs one row in the anti-join.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.operators.dealing import dealt
from classlens.sources.schemas import SOURCE_SCHEMAS, TABLE_KEYS
from classlens.sources.tables import Tables, load_tables
from classlens.sources.workspace import fresh_path

log = logging.getLogger(__name__)

# Foreign keys checked by the integrity audit: (child table, column, parent table, column).
REFERENCES = [
    ("users", "school_id", "schools", "school_id"),
    ("classes", "school_id", "schools", "school_id"),
    ("class_members", "user_id", "users", "user_id"),
    ("assignments", "creator_id", "users", "user_id"),
    ("submissions", "student_id", "users", "user_id"),
    ("activations", "user_id", "users", "user_id"),
    ("class_members", "class_id", "classes", "class_id"),
    ("assignments", "class_id", "classes", "class_id"),
    ("assignments", "homework_id", "homeworks", "homework_id"),
    ("submissions", "assignment_id", "assignments", "assignment_id"),
    ("schools", "province_id", "areas", "area_id"),
    ("schools", "city_id", "areas", "area_id"),
    ("schools", "county_id", "areas", "area_id"),
]

SUBMISSION_COLUMNS = list(SOURCE_SCHEMAS["submissions"].fieldNames())


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def table_key_audit(name: str, df: DataFrame) -> DataFrame:
    """One row: row count, null keys, repeated keys and exact repeated rows of one table.

    Identical rows are grouped first (one shuffle of the table); every figure then comes from the
    grouped rows, so the table is read once.
    """
    key = TABLE_KEYS[name]
    grouped = dealt(df, *df.columns).groupBy(*df.columns).agg(F.count("*").alias("__n"))
    aggs = [F.sum("__n").alias("rows"), (F.sum("__n") - F.count("*")).alias("exact_repeats")]
    if key is None:
        aggs += [F.lit(None).cast("bigint").alias("null_keys"), F.lit(None).cast("bigint").alias("duplicate_keys")]
    else:
        aggs += [
            F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(0)).alias("null_keys"),
            (F.sum(F.when(F.col(key).isNotNull(), F.col("__n")).otherwise(0)) - F.count_distinct(key)).alias(
                "duplicate_keys"
            ),
        ]
    out = grouped.agg(*aggs)
    return out.select(
        F.lit(name).alias("table_name"),
        _zero("rows").alias("rows"),
        (F.col("null_keys") if key is None else _zero("null_keys")).alias("null_keys"),
        (F.col("duplicate_keys") if key is None else _zero("duplicate_keys")).alias("duplicate_keys"),
        _zero("exact_repeats").alias("exact_repeats"),
    )


def source_key_audit(t: Tables) -> DataFrame:
    """Row counts, null keys, repeated keys and exact repeated rows for each source table."""
    parts = [table_key_audit(name, df) for name, df in t.as_dict().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_audit(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: rows of the child, null references, orphan references and orphan values."""
    per_value = child.groupBy(F.col(column).alias("v")).agg(F.count("*").alias("n"))
    keys = parent.select(F.col(parent_column).alias("v")).where(F.col("v").isNotNull()).distinct()
    joined = per_value.join(keys.withColumn("found", F.lit(True)), "v", "left")
    orphan = F.col("v").isNotNull() & F.col("found").isNull()
    return joined.agg(
        _zero_sum(F.col("n")).alias("rows"),
        _zero_sum(F.when(F.col("v").isNull(), F.col("n"))).alias("null_refs"),
        _zero_sum(F.when(orphan, F.col("n"))).alias("orphan_refs"),
        F.count_if(orphan).alias("orphan_values"),
    )


def _zero_sum(c: F.Column) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def reference_integrity_audit(t: Tables) -> DataFrame:
    """For each foreign key: child rows, null references, orphan references and orphan values."""
    frames = t.as_dict()
    out = None
    for child, col, parent, pcol in REFERENCES:
        part = reference_audit(frames[child], col, frames[parent], pcol).select(
            F.lit(f"{child}.{col}").alias("child"),
            F.lit(f"{parent}.{pcol}").alias("parent"),
            "rows", "null_refs", "orphan_refs", "orphan_values",
        )
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_submissions(t: Tables) -> DataFrame:
    """Submission rows stored more than once (all six columns equal, null equal to null)."""
    return (
        dealt(t.submissions, *SUBMISSION_COLUMNS).groupBy(*SUBMISSION_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def deduplicated_submissions(t: Tables) -> DataFrame:
    """One row per distinct submissions row; rows differing in any column are all kept."""
    return dealt(t.submissions, *SUBMISSION_COLUMNS).distinct()


@dataclass(frozen=True)
class CopyReport:
    path: str
    rows_read: int
    rows_written: int


def write_deduplicated_submissions(spark: SparkSession, t: Tables, target: str) -> CopyReport:
    """Write the deduplicated submissions to ``target`` and report rows read and written."""
    deduplicated_submissions(t).write.mode("errorifexists").parquet(target)
    report = CopyReport(target, t.submissions.count(), spark.read.parquet(target).count())
    log.info("deduplicated submissions: read %d rows, wrote %d to %s", report.rows_read, report.rows_written, target)
    return report


def run_source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_key_audit(load_tables(spark, data_dir))


def run_reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reference_integrity_audit(load_tables(spark, data_dir))


def run_duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_submissions(load_tables(spark, data_dir))


def run_submissions_dedup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean copy (to a new folder by default) and return it as read back."""
    target = target or fresh_path(spark, "submissions_dedup")
    report = write_deduplicated_submissions(spark, load_tables(spark, data_dir), target)
    return spark.read.schema(SOURCE_SCHEMAS["submissions"]).parquet(report.path)
