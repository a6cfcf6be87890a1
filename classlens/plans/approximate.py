"""Fast approximate dashboards and heavy-hitter assignments.

Distinct students come from stored sketches per school and day (``plans/upload_sketches.py``), which merge
over any range of days without reading submissions again.
Approximate quantiles use ``percentile_approx`` with an accuracy whose rank error (1 / accuracy of
the group size) is well inside one percent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.timerange import MS_PER_HOUR, DayRange, as_date
from classlens.plans.activity import graded_latencies
from classlens.plans.settings import DEFAULT_PERIOD, DEFAULT_TZ
from classlens.plans.upload_sketches import count_uploads, read_upload_sketches, within, write_upload_sketches
from classlens.sources.tables import Tables, load_tables
from classlens.sources.workspace import fresh_path

QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.001


def approx_students_by_school(sketches: DataFrame, days: DayRange) -> DataFrame:
    """Per school: uploads in range and distinct uploading students, from stored upload sketches."""
    counts = count_uploads(sketches.where(within(days)), "school_id")
    return counts.withColumnsRenamed({"uploads": "submissions", "students": "submitting_students"})


def approx_active_students_daily(sketches: DataFrame, d1, d2) -> DataFrame:
    """Per school and local day: uploads and distinct uploading students, from stored upload sketches."""
    days = DayRange(as_date(d1, "d1"), as_date(d2, "d2"), full_last_second=True)
    return count_uploads(sketches.where(within(days)), "school_id", "day")


def approx_grading_latency_quantiles(t: Tables, days: DayRange) -> DataFrame:
    """Per teacher: answers graded in range and approximate median and 90th-percentile hours from
    upload to grading."""
    lat = graded_latencies(t, days)
    expanded = lat.select("teacher_id", "latency_ms", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))))
    q = expanded.groupBy("teacher_id").agg(
        F.count("*").alias("graded"),
        F.percentile_approx("latency_ms", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "teacher_id", "graded",
        (F.col("q")[0] / F.lit(float(MS_PER_HOUR))).alias("median_hours"),
        (F.col("q")[1] / F.lit(float(MS_PER_HOUR))).alias("p90_hours"),
    )


def approx_top_assignments(t: Tables, days: DayRange, share: float = HEAVY_SHARE) -> DataFrame:
    """Assignments receiving at least ``share`` of all uploads in range, with their uploads.

    Counting per assignment is already bounded by the number of assignments and partially
    aggregated before the shuffle, so the counts here are exact; the total enters as a scalar
    subquery, with no join.
    """
    if not 0 < share < 1:
        raise ValueError("share must be between 0 and 1")
    rows = t.submissions.where((F.col("is_uploaded") == 1) & days.contains("upload_ms"))
    counts = rows.groupBy("assignment_id").agg(F.count("*").alias("uploads"))
    total = rows.select(F.count("*")).scalar()
    return counts.where(F.col("uploads") >= F.lit(share) * total)


def _fresh_sketches(spark: SparkSession, data_dir: str, days: DayRange) -> DataFrame:
    """Sketches of the months of ``days``, written to the shared folder and read back."""
    path = fresh_path(spark, "upload-sketches")
    write_upload_sketches(load_tables(spark, data_dir), path, days.first, days.last, days.tz)
    return read_upload_sketches(spark, path)


def run_approx_students_by_school(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD,
                                  sketches: str | None = None) -> DataFrame:
    """Answers from the table at ``sketches``; without one, the months of ``days`` are sketched first."""
    stored = read_upload_sketches(spark, sketches) if sketches else _fresh_sketches(spark, data_dir, days)
    return approx_students_by_school(stored, days)


def run_approx_active_students_daily(spark: SparkSession, data_dir: str, d1=date(2016, 1, 4), d2=date(2016, 1, 31),
                                     tz: str = DEFAULT_TZ, sketches: str | None = None) -> DataFrame:
    """Answers from the table at ``sketches``; without one, the months of the range are sketched first."""
    stored = read_upload_sketches(spark, sketches) if sketches else _fresh_sketches(
        spark, data_dir, DayRange.of(d1, d2, tz))
    return approx_active_students_daily(stored, d1, d2)


def run_approx_grading_latency_quantiles(spark: SparkSession, data_dir: str,
                                         days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return approx_grading_latency_quantiles(load_tables(spark, data_dir), days)


def run_approx_top_assignments(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return approx_top_assignments(load_tables(spark, data_dir), days)
