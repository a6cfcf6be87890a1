"""Continuously maintained usage aggregates over submissions read as a stream.

Answers arrive roughly in the order they last changed, some days or weeks late. No watermark is
used, because a late answer must still count: each batch adds its own partial results. Distinct
counts, which cannot be put together from parts, are maintained one level finer (per student)
and rolled up when the current table is read: each student's row holds a count, so the rollup
is a sum and a count of rows.

The stream itself is only aggregated, by its own columns. Schools, teachers and classes are attached
when the current table is read.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.timerange import MS_PER_DAY, MS_PER_SECOND, local_date, local_wall_ms
from classlens.operators.dealing import dealt, tasks_for
from classlens.operators.heavy_keys import heavy_keys, join_spread
from classlens.plans.settings import DEFAULT_TZ
from classlens.plans.student import expand_over_memberships
from classlens.sources.daily_stats_store import read_daily_stats, replace_daily_stats_days
from classlens.sources.tables import Tables, load_tables, table_path
from classlens.sources.workspace import fresh_path
from classlens.streaming.changelog import merged, run_to_end, submissions_stream

def _graded() -> list[Column]:
    """Graded answers and the least check time, from those of several batches."""
    return [F.sum("graded").alias("graded"), F.min("check_ms").alias("check_ms")]


def graded_counts_stream(stream: DataFrame, tz: str) -> DataFrame:
    """Per (student, local day of grading): graded answers and the least check time."""
    graded = stream.where((F.col("is_checked") == 1) & (F.col("check_ms") > 0))
    return graded.groupBy("student_id", local_date("check_ms", tz).alias("day")).agg(
        F.count("student_id").alias("graded"), F.min("check_ms").alias("check_ms")
    )


def student_uploads_stream(stream: DataFrame, tz: str) -> DataFrame:
    """Per (student, local day): uploads."""
    uploads = stream.where(
        (F.col("is_uploaded") == 1) & (F.col("upload_ms") > 0) & F.col("student_id").isNotNull()
    )
    return uploads.groupBy("student_id", local_date("upload_ms", tz).alias("day")).agg(F.count("*").alias("n"))


def assignment_grading_stream(stream: DataFrame, tz: str) -> DataFrame:
    """Per (assignment, local day of grading, student): graded answers."""
    graded = stream.where((F.col("is_checked") == 1) & (F.col("check_ms") > 0))
    return graded.groupBy("assignment_id", local_date("check_ms", tz).alias("day"), "student_id").agg(
        F.count("*").alias("n")
    )


def assignment_progress_stream(stream: DataFrame) -> DataFrame:
    """Per (assignment, student): uploads, graded answers and the latest event time."""
    return stream.groupBy("assignment_id", "student_id").agg(
        F.count_if(F.col("is_uploaded") == 1).alias("u"),
        F.count_if(F.col("is_checked") == 1).alias("g"),
        F.max(F.greatest("upload_ms", "check_ms")).alias("last"),
    )


def daily_graded_stream(stream: DataFrame, tz: str) -> DataFrame:
    """Per (student, stat_date): answers graded within D 00:00:00.000..23:59:59.000 local."""
    within_day = F.pmod(local_wall_ms("check_ms", tz), F.lit(MS_PER_DAY)) <= F.lit(MS_PER_DAY - MS_PER_SECOND)
    graded = stream.where((F.col("is_checked") == 1) & F.col("check_ms").isNotNull() & within_day)
    return graded.groupBy("student_id", local_date("check_ms", tz).alias("stat_date")).agg(
        F.count("student_id").alias("graded"), F.min("check_ms").alias("check_ms")
    )


class StreamJob:
    """Where one continuously maintained table keeps its changes and its stream position."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or fresh_path(spark, name)).rstrip("/")
        self.changes = f"{self.folder}/changes"
        self.checkpoint = f"{self.folder}/checkpoint"


def maintain_student_graded_counts(job: StreamJob, stream: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    run_to_end(stream, lambda rows: graded_counts_stream(rows, tz), ["student_id"], job.changes, job.checkpoint)
    return merged(job.spark, job.changes, ["student_id", "day"], *_graded())


def maintain_school_daily_uploads(job: StreamJob, stream: DataFrame, t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    run_to_end(stream, lambda rows: student_uploads_stream(rows, tz), ["student_id"], job.changes, job.checkpoint)
    per_student = merged(job.spark, job.changes, ["student_id", "day"], F.sum("n").alias("n"))
    schools = t.users.where(F.col("school_id").isNotNull()).groupBy(
        F.col("user_id").alias("student_id"), "school_id"
    ).agg(F.count("*").alias("copies"))
    return per_student.join(schools, "student_id").groupBy("school_id", "day").agg(
        F.sum(F.col("n") * F.col("copies")).alias("uploads"), F.count("*").alias("students")
    )


def maintain_teacher_daily_grading(job: StreamJob, stream: DataFrame, t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """Answers to unknown assignments count for a null teacher and class."""
    run_to_end(stream, lambda rows: assignment_grading_stream(rows, tz), ["assignment_id", "student_id"],
               job.changes, job.checkpoint)
    owners = t.assignments.select("assignment_id", F.col("creator_id").alias("teacher_id"), "class_id")
    parts = job.spark.read.parquet(job.changes)
    rows = parts.count()
    owned = join_spread(parts, owners, "assignment_id", heavy_keys(parts, "assignment_id"), "student_id",
                        tasks=tasks_for(job.spark, rows))
    keys = ["teacher_id", "class_id", "day", "student_id"]
    per_student = dealt(owned, *keys, rows=rows).groupBy(*keys).agg(F.sum("n").alias("n"))
    return per_student.groupBy("teacher_id", "class_id", "day").agg(
        F.sum("n").cast("bigint").alias("graded"), F.count("student_id").alias("graded_students")
    )


def maintain_assignment_progress(job: StreamJob, stream: DataFrame) -> DataFrame:
    keys = ["assignment_id", "student_id"]
    run_to_end(stream, assignment_progress_stream, keys, job.changes, job.checkpoint)
    per_student = merged(job.spark, job.changes, keys, F.sum("u").alias("u"), F.sum("g").alias("g"), F.max("last").alias("last"))
    return per_student.groupBy("assignment_id").agg(
        F.sum("u").cast("bigint").alias("uploads"),
        F.count_if((F.col("u") > 0) & F.col("student_id").isNotNull()).alias("uploaders"),
        F.sum("g").cast("bigint").alias("graded"),
        F.max("last").alias("last_event_ms"),
    )


def maintain_student_daily_stats(job: StreamJob, stream: DataFrame, t: Tables, stats_target: str,
                                 tz: str = DEFAULT_TZ) -> DataFrame:
    """Keep the daily stats table current: every micro-batch rewrites the days it changed, from
    the current per-student counts of those days expanded over class memberships."""
    spark = job.spark

    def rewrite_days(batch: DataFrame, batch_id: int) -> None:
        # The days touched by one micro-batch: at most a few hundred values.
        days = [r.stat_date for r in batch.select("stat_date").distinct().collect() if r.stat_date is not None]
        if not days:
            return
        stamp = int(datetime.now(timezone.utc).timestamp()) * MS_PER_SECOND
        counts = merged(spark, job.changes, ["student_id", "stat_date"], *_graded()).where(F.col("stat_date").isin(days))
        replace_daily_stats_days(spark, expand_over_memberships(counts, t, stamp), stats_target, days)

    run_to_end(stream, lambda rows: daily_graded_stream(rows, tz), ["student_id"], job.changes, job.checkpoint, rewrite_days)
    return read_daily_stats(spark, stats_target).drop("created_ms")


def _stream_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions_stream(spark, table_path(data_dir, "submissions"))


def run_stream_student_graded_counts(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return maintain_student_graded_counts(StreamJob(spark, "graded_counts"), _stream_of(spark, data_dir), tz)


def run_stream_school_daily_uploads(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return maintain_school_daily_uploads(StreamJob(spark, "school_uploads"), _stream_of(spark, data_dir),
                                         load_tables(spark, data_dir), tz)


def run_stream_teacher_daily_grading(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return maintain_teacher_daily_grading(StreamJob(spark, "teacher_grading"), _stream_of(spark, data_dir),
                                          load_tables(spark, data_dir), tz)


def run_stream_assignment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintain_assignment_progress(StreamJob(spark, "assignment_progress"), _stream_of(spark, data_dir))


def run_stream_student_daily_stats(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    job = StreamJob(spark, "daily_stats_stream")
    return maintain_student_daily_stats(job, _stream_of(spark, data_dir), load_tables(spark, data_dir),
                                        f"{job.folder}/stats", tz)

