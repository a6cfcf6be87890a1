"""Rows are dealt over more tasks as there are more of them."""

import pytest
from pyspark.sql import functions as F

from classlens.operators import dealing
from classlens.plans import audits
from classlens.sources.tables import load_tables, table_path
from classlens.streaming.aggregates import StreamJob, maintain_teacher_daily_grading
from classlens.streaming.changelog import submissions_stream


@pytest.fixture
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 500)


def rows_of_tasks(df):
    return df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()


def test_deduplication_adds_tasks_for_more_rows(spark, sf001, few_rows_a_task):
    t = load_tables(spark, sf001)
    got = rows_of_tasks(audits.deduplicated_submissions(t))
    assert sum(got) == t.submissions.distinct().count()
    assert max(got) < 2 * dealing.TASK_ROWS


def test_streamed_grading_adds_tasks_for_more_rows(spark, sf001, few_rows_a_task):
    """One assignment has a tenth of all answers; its rows are dealt over tasks as well."""
    t = load_tables(spark, sf001)
    job = StreamJob(spark, "grading")
    got = maintain_teacher_daily_grading(job, submissions_stream(spark, table_path(sf001, "submissions")), t)
    graded = t.submissions.where("is_checked = 1 AND check_ms > 0").count()
    assert got.selectExpr("sum(graded)").first()[0] == graded
    written = spark.read.parquet(job.changes).groupBy(F.input_file_name()).count().toPandas()["count"]
    assert written.sum() <= graded and written.max() < 2 * dealing.TASK_ROWS
