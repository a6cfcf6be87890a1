from datetime import date

import pytest

from classlens.functions.timerange import DayRange
from classlens.plans import activity
from classlens.plans import activity_sql as sql
from classlens.plans.settings import period_sql
from classlens.sources.tables import load_tables

from conftest import assert_same_rows

YEAR = DayRange(date(2015, 9, 1), date(2016, 8, 31), "Asia/Shanghai")
WEEK = DayRange(date(2016, 3, 1), date(2016, 3, 7), "UTC")

RANGED = [
    (activity.teacher_usage_summary, sql.TEACHER_USAGE_SUMMARY_SQL),
    (activity.student_homework_summary, sql.STUDENT_HOMEWORK_SUMMARY_SQL),
    (activity.school_usage_by_grade, sql.SCHOOL_USAGE_BY_GRADE_SQL),
    (activity.subject_usage, sql.SUBJECT_USAGE_SQL),
    (activity.student_engagement_funnel, sql.STUDENT_ENGAGEMENT_FUNNEL_SQL),
    (activity.platform_content_usage, sql.PLATFORM_CONTENT_USAGE_SQL),
    (activity.time_to_first_upload, sql.TIME_TO_FIRST_UPLOAD_SQL),
    (activity.assignment_completion, sql.ASSIGNMENT_COMPLETION_SQL),
    (activity.class_submission_rate, sql.CLASS_SUBMISSION_RATE_SQL),
    (activity.grading_latency_by_teacher, sql.GRADING_LATENCY_BY_TEACHER_SQL),
    (activity.dormant_schools, sql.DORMANT_SCHOOLS_SQL),
    (activity.inactive_classes, sql.INACTIVE_CLASSES_SQL),
]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


@pytest.mark.parametrize("fn,text", RANGED, ids=[f.__name__ for f, _ in RANGED])
def test_ranged(tables, odd_tables, duck_sf001, duck_odd, fn, text):
    assert_same_rows(fn(odd_tables, YEAR), duck_odd, period_sql(text, YEAR))
    assert_same_rows(fn(tables, WEEK), duck_sf001, period_sql(text, WEEK))


@pytest.mark.parametrize("as_of", [1453478400000, 1483200000000])
def test_backlog(odd_tables, duck_odd, as_of):
    assert_same_rows(activity.grading_backlog(odd_tables, as_of), duck_odd,
                     sql.GRADING_BACKLOG_SQL.format(as_of=as_of))


def test_activation_by_client(odd_tables, duck_odd):
    _, _, lo, end = activity.month_range("2015-09", "2016-08", "Asia/Shanghai")
    got = activity.activation_by_client(odd_tables, "2015-09", "2016-08", "Asia/Shanghai")
    assert_same_rows(got, duck_odd, sql.ACTIVATION_BY_CLIENT_SQL.format(tz="Asia/Shanghai", mlo=lo, mend=end))
    clients = {r.client for r in got.select("client").distinct().collect()}
    assert all(c == c.strip().lower() for c in clients) and "unknown" in clients


def test_exact_quantile_ranks(spark):
    from classlens.operators.quantiles import exact_quantiles
    # Values 1..10 in group a (p90 -> 9, median -> 5) and a one-value group b.
    rows = [("a", v, 1) for v in range(1, 11)] + [("b", 7, 3)]
    df = spark.createDataFrame(rows, "g string, v bigint, w bigint")
    out = {r.g: r for r in exact_quantiles(df, ["g"], "v", "w", {"m": 0.5, "p": 0.9}, 3).collect()}
    assert (out["a"].n, out["a"].m, out["a"].p) == (10, 5, 9)
    assert (out["b"].n, out["b"].m, out["b"].p) == (3, 7, 7)


def test_client_names_lose_white_space_of_any_kind(spark):
    names = ["\u00a0iOS\u2003", "\u3000ios \t", "i os", None]
    df = spark.createDataFrame([(n,) for n in names], "client string")
    assert [r[0] for r in df.select(activity.normalized_client(df.client)).collect()] == ["ios", "ios", "i os", "unknown"]
