"""Stored sketches of the students who upload, per school and local day.

A distinct count over a new range normally has to read every answer of that range. Here each school
and day keeps its upload count and a HyperLogLog sketch of its students; sketches merge, so a
dashboard answers any range from this small table. The sketches hold up to some thousand students
exactly and are off by about one percent beyond that.

Report ranges end at 23:59:59.000 of their last day. Uploads of a day's final 999 ms therefore have a row of
their own (``last_second``), which only ranges that go on to the next day take in.

The table is partitioned by month. Writing a month again replaces it and leaves the others alone, so a
nightly job rewrites the current month and a late answer costs one month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.timerange import MS_PER_DAY, MS_PER_SECOND, DayRange, as_date, check_zone, local_date, local_wall_ms
from classlens.sources.tables import Tables

#: 2^14 registers: a standard error of 0.8 percent, at most 8 KB for a large school and day.
SKETCH_BITS = 14
SCHEMA = "school_id bigint, day date, last_second boolean, uploads bigint, students binary, month date"


def upload_sketches(t: Tables, days: DayRange) -> DataFrame:
    """``school_id, day, last_second, uploads, students, month`` over whole local days.

    Answers are first reduced to one row per student and day, so a school's sketch is fed once per student.
    """
    wall = local_wall_ms("upload_ms", days.tz)
    last_second = F.pmod(wall, F.lit(MS_PER_DAY)) > F.lit(MS_PER_DAY - MS_PER_SECOND)
    uploaded = (F.col("is_uploaded") == 1) & F.col("student_id").isNotNull() & days.covers_whole_days("upload_ms")
    by = ["day", "last_second"]
    per_student = (
        t.submissions.where(uploaded)
        .groupBy("student_id", local_date("upload_ms", days.tz).alias("day"), last_second.alias("last_second"))
        .agg(F.count("*").alias("n"))
    )
    schools = t.users.where(F.col("school_id").isNotNull()).select(F.col("user_id").alias("student_id"), "school_id")
    return (
        per_student.join(schools, "student_id")
        .groupBy("school_id", *by)
        .agg(F.sum("n").alias("uploads"), F.hll_sketch_agg("student_id", F.lit(SKETCH_BITS)).alias("students"))
        .withColumn("month", F.trunc("day", "month").cast("date"))
    )


def write_upload_sketches(t: Tables, path: str, d1, d2, tz: str) -> None:
    """Write the sketches of all months that ``d1``..``d2`` touches, replacing those months only."""
    first, last = as_date(d1, "d1"), as_date(d2, "d2")
    if first is None or last is None or first > last:
        raise ValueError("sketches are written for a range of days with both ends")
    next_month = date(last.year + last.month // 12, last.month % 12 + 1, 1)
    months = DayRange(first.replace(day=1), date.fromordinal(next_month.toordinal() - 1), check_zone(tz))
    (
        upload_sketches(t, months)
        .repartitionByRange("month", "school_id")
        .sortWithinPartitions("month", "day", "school_id")
        .write.partitionBy("month").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    )


def read_upload_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def within(days: DayRange) -> Column:
    """The stored rows of a range, given in the zone that the table was written in."""
    if days.is_empty:
        return F.lit(False)
    months = F.col("month").between(F.lit(days.first.replace(day=1)), F.lit(days.last))
    counted = F.lit(True) if days.full_last_second else ~F.col("last_second") | (F.col("day") < F.lit(days.last))
    return months & F.col("day").between(F.lit(days.first), F.lit(days.last)) & counted


def count_uploads(sketches: DataFrame, *by: str) -> DataFrame:
    """``uploads``, exact, and distinct ``students`` of the merged sketches per ``by``."""
    return sketches.groupBy(*by).agg(
        F.sum("uploads").alias("uploads"), F.hll_sketch_estimate(F.hll_union_agg("students")).alias("students")
    )
