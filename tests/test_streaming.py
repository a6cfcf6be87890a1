import tempfile

import pytest

from classlens.functions.timerange import DayRange, local_date
from classlens.plans import student
from classlens.sources.tables import load_tables
from classlens.streaming import aggregates as agg
from classlens.streaming import aggregates_sql as sql
from classlens.streaming.changelog import submissions_stream

from conftest import assert_same_rows, rows_of_spark

TZ = "Asia/Shanghai"


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


@pytest.fixture(scope="module")
def landing(spark, odd_tables):
    """A folder where the odd submissions arrive as three files; only two are there at first."""
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = odd_tables.submissions.randomSplit([1.0, 1.0, 1.0], seed=7)
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(folder)
    return folder, parts[2]


CASES = [
    ("graded", lambda job, s, t: agg.maintain_student_graded_counts(job, s, TZ), sql.STREAM_STUDENT_GRADED_COUNTS_SQL),
    ("uploads", lambda job, s, t: agg.maintain_school_daily_uploads(job, s, t, TZ), sql.STREAM_SCHOOL_DAILY_UPLOADS_SQL),
    ("teacher", lambda job, s, t: agg.maintain_teacher_daily_grading(job, s, t, TZ), sql.STREAM_TEACHER_DAILY_GRADING_SQL),
    ("progress", lambda job, s, t: agg.maintain_assignment_progress(job, s), sql.STREAM_ASSIGNMENT_PROGRESS_SQL),
]


def test_restart_resumes_without_double_counting(spark, odd_tables, duck_odd, landing):
    folder, last_part = landing
    jobs = {name: agg.StreamJob(spark, name) for name, _, _ in CASES}
    for name, fn, _ in CASES:
        fn(jobs[name], submissions_stream(spark, folder, files_per_batch=1), odd_tables).count()
    last_part.coalesce(1).write.mode("append").parquet(folder)
    for name, fn, text in CASES:
        # A fresh query over the same checkpoint picks up only the newly arrived file.
        got = fn(jobs[name], submissions_stream(spark, folder, files_per_batch=1), odd_tables)
        assert_same_rows(got, duck_odd, text.format(tz=TZ))
        again = fn(jobs[name], submissions_stream(spark, folder, files_per_batch=1), odd_tables)
        assert sorted(rows_of_spark(again), key=str) == sorted(rows_of_spark(got), key=str)


def test_streaming_daily_stats_equal_batch_days(spark, odd_tables):
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = odd_tables.submissions.randomSplit([1.0, 1.0], seed=3)
    job = agg.StreamJob(spark, "daily")
    target = job.folder + "/stats"
    parts[0].coalesce(1).write.mode("append").parquet(folder)
    agg.maintain_student_daily_stats(job, submissions_stream(spark, folder), odd_tables, target, TZ).count()
    parts[1].coalesce(1).write.mode("append").parquet(folder)
    got = agg.maintain_student_daily_stats(job, submissions_stream(spark, folder), odd_tables, target, TZ)
    bounds = odd_tables.submissions.where("is_checked = 1 AND check_ms IS NOT NULL").agg(
        {"check_ms": "min"}).first()[0], odd_tables.submissions.agg({"check_ms": "max"}).first()[0]
    days = [r[0] for r in spark.createDataFrame([(b,) for b in bounds], "ms bigint").select(
        local_date("ms", TZ)).collect()]
    span = DayRange(days[0], days[1], TZ)
    expected = student.daily_stats_for_days(odd_tables, span.first, span.last, TZ, 0).drop("created_ms")
    assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(expected), key=str)


def test_stream_reads_only_the_named_file(spark, odd, tmp_path):
    import shutil

    from classlens.streaming.changelog import submissions_stream

    for name in ("submissions.parquet", "submissions.parquet.bak"):
        shutil.copyfile(f"{odd}/submissions.parquet", tmp_path / name)
    stream = submissions_stream(spark, str(tmp_path / "submissions.parquet"))
    query = stream.writeStream.format("memory").queryName("named_file").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("named_file").count() == spark.read.parquet(f"{odd}/submissions.parquet").count()
