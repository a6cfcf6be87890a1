import tempfile

import pytest

from classlens.sources.schemas import SUBMISSIONS
from classlens.sources.tables import load_tables
from classlens.streaming.aggregates import StreamJob
from classlens.streaming.aggregates_sql import STUDENT_UPLOAD_SESSIONS_SQL
from classlens.streaming.changelog import submissions_stream
from classlens.streaming.sessions import maintain_upload_sessions

from conftest import assert_same_rows

GAP = 1_800_000
T = 1_450_000_123_456


@pytest.fixture
def arriving(spark):
    """Adds files of uploads (student, assignment, time) to a folder, and gives the sessions so far."""
    folder = tempfile.mkdtemp(prefix="landing-")
    job = StreamJob(spark, "sessions")

    def arrive(*uploads):
        rows = [(s, a, 1, ms, 0, 0) for s, a, ms in uploads]
        if rows:
            spark.createDataFrame(rows, "student_id bigint, assignment_id bigint, is_uploaded int, upload_ms bigint, is_checked int, check_ms bigint").select(
                SUBMISSIONS.fieldNames()).coalesce(1).write.mode("append").parquet(folder)
        got = maintain_upload_sessions(job, submissions_stream(spark, folder, files_per_batch=1))
        return sorted(map(tuple, got.collect()))

    return arrive


def test_a_late_upload_joins_two_sessions(arriving):
    far = T + 2 * GAP - 1
    assert arriving((1, 5, T), (1, 6, far), (None, 5, T), (2, 5, 0)) == [(1, T, T, 1, 1), (1, far, far, 1, 1)]
    assert arriving((1, 5, T + GAP), (1, None, T + GAP)) == [(1, T, far, 4, 2)]
    # Nothing new arrives: a restart counts nothing twice.
    assert arriving() == [(1, T, far, 4, 2)]


def test_a_gap_of_exactly_half_an_hour_does_not_split(arriving):
    assert arriving((1, 5, T), (1, 5, T + GAP), (2, 5, T), (2, 5, T + GAP + 1)) == [
        (1, T, T + GAP, 2, 1), (2, T, T, 1, 1), (2, T + GAP + 1, T + GAP + 1, 1, 1),
    ]


def test_sessions_equal_the_statement(spark, odd, duck_odd):
    folder = tempfile.mkdtemp(prefix="landing-")
    for part in load_tables(spark, odd).submissions.randomSplit([1.0, 1.0, 1.0], seed=5):
        part.coalesce(1).write.mode("append").parquet(folder)
    got = maintain_upload_sessions(StreamJob(spark, "sessions"), submissions_stream(spark, folder, files_per_batch=1))
    assert_same_rows(got, duck_odd, STUDENT_UPLOAD_SESSIONS_SQL)


def test_the_sessions_are_read_with_one_shuffle(spark, odd):
    job = StreamJob(spark, "sessions")
    got = maintain_upload_sessions(job, submissions_stream(spark, f"{odd}/submissions.parquet"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
