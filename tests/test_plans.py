from datetime import date, datetime

import pytest

from classlens.functions.timerange import DayRange
from classlens.plans import activity, school, student, teacher, trends
from classlens.sources.tables import load_tables

YEAR = DayRange(date(2015, 9, 1), date(2016, 8, 31), "Asia/Shanghai")
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda t: school.school_usage_report(t, YEAR),
    lambda t: teacher.teacher_class_report(t, YEAR),
    lambda t: student.student_daily_stats(t, datetime(2016, 1, 23, 2, 0), "Asia/Shanghai"),
    lambda t: activity.grading_latency_by_teacher(t, YEAR),
    lambda t: trends.active_students_rolling(t, "2016-01-01", "2016-01-31", "Asia/Shanghai"),
], ids=["school", "teacher", "daily", "latency", "rolling"])
def test_no_python_or_cartesian_operators(tables, build):
    plan = _plan(build(tables))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_range_filters_reach_the_scan(tables):
    plan = _plan(school.school_submissions(tables, YEAR))
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "submissions" in line)
    assert "PushedFilters" in scan and "upload_ms" in scan.split("PushedFilters")[1]
    assert "ReadSchema: struct<student_id:bigint,is_uploaded:int,upload_ms:bigint>" in scan
