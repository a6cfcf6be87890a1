"""Students' work sessions from uploads that arrive as a stream, late and out of order.

A session goes on as long as the next upload comes at most ``gap_ms`` after the one before. Uploads of a
student in one time slot of that width are always in one session, so each batch of the stream merges
them: one row per student, slot and assignment with the first and last time and a count. When
the current table is read, each student's rows are brought together once and joined into sessions in order of time;
this is where a late upload can make one session of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.operators.dealing import dealt
from classlens.sources.tables import table_path
from classlens.streaming.aggregates import StreamJob
from classlens.streaming.changelog import run_to_end, submissions_stream

SESSION_GAP_MS = 1_800_000


def upload_slots(submissions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per student, slot and assignment: uploads and the first and last of them. For tables and streams."""
    uploads = submissions.where(
        (F.col("is_uploaded") == 1) & (F.col("upload_ms") > 0) & F.col("student_id").isNotNull()
    )
    slot = F.floor(F.col("upload_ms") / F.lit(gap_ms)).alias("slot")
    return uploads.groupBy("student_id", slot, "assignment_id").agg(
        F.min("upload_ms").alias("first_ms"), F.max("upload_ms").alias("last_ms"), F.count("*").alias("uploads")
    )


def sessions_of_slots(slots: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per session: its first and last upload, uploads (repeats count) and distinct assignments.

    ``slots`` may hold several rows of one slot and assignment. All steps go by student, so rows that are
    already dealt by student are not shuffled again."""
    in_order = Window.partitionBy("student_id").orderBy("first_ms")  # as many rows as a student has slots and assignments
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pause = F.col("first_ms") - F.max("last_ms").over(before)
    start = F.when(pause.isNull() | (pause > gap_ms), F.col("first_ms"))
    starts = slots.withColumn("start", start).withColumn("session_start", F.last("start", ignorenulls=True).over(so_far))
    return starts.groupBy("student_id", "session_start").agg(
        F.max("last_ms").alias("session_end"),
        F.sum("uploads").cast("bigint").alias("uploads"),
        F.count_distinct("assignment_id").alias("assignments"),
    )


def maintain_upload_sessions(job: StreamJob, stream: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Process what has arrived, and return the sessions as they are now."""
    run_to_end(stream, lambda rows: upload_slots(rows, gap_ms), ["student_id"], job.changes, job.checkpoint)
    return sessions_of_slots(dealt(job.spark.read.parquet(job.changes), "student_id"), gap_ms)


def run_student_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintain_upload_sessions(
        StreamJob(spark, "upload_sessions"), submissions_stream(spark, table_path(data_dir, "submissions"))
    )
