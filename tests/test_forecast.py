from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from classlens.functions.timerange import local_date, local_midnight_ms
from classlens.plans.forecast import school_upload_forecast
from classlens.sources.tables import Tables, load_tables

from conftest import sf_dir

TZ = "Asia/Shanghai"
FIRST = date(2016, 12, 5)


def _made_up(spark, tables, rows):
    """The given tables with made-up uploads of (student, day, count); student n is at school n // 10."""
    submissions = spark.createDataFrame(
        [(s, 1, local_midnight_ms(day, TZ) + i) for s, day, n in rows for i in range(n)],
        "student_id long, is_uploaded int, upload_ms long")
    users = spark.range(100).selectExpr("id AS user_id", "CASE WHEN id < 90 THEN id DIV 10 END AS school_id")
    return Tables(**tables.as_dict() | {"submissions": submissions, "users": users})


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


def test_weekly_pattern_is_learnt(spark, tables):
    rows = []
    for i in range(1, 71):
        day = FIRST - timedelta(days=i)
        if day.isoweekday() <= 5 and i not in (8, 9, 10):  # a holiday on three days
            rows.append((10, day, 30))
        if day.isoweekday() == 1:
            rows.append((20, day, 60))
    rows += [(30, date(2015, 1, 1), 1), (95, FIRST - timedelta(days=1), 5), (40, FIRST, 9)]
    got = school_upload_forecast(_made_up(spark, tables, rows), FIRST, TZ).collect()
    assert len(got) == 3 * 14  # school 3 uploaded long ago; student 95 has no school; school 4 starts later
    by_school = {(r.school_id, r.day): r for r in got}
    for i in range(14):
        day = FIRST + timedelta(days=i)
        weekday = day.isoweekday()
        one, two, three = (by_school[s, day] for s in (1, 2, 3))
        assert (one.last_week, two.last_week, three.last_week) == (30 * (weekday <= 5), 60 * (weekday == 1), 0)
        assert abs(one.forecast - 30 * (weekday <= 5)) < 6
        assert abs(two.forecast - 60 * (weekday == 1)) < 10
        assert three.forecast == 0


def test_no_uploads_no_rows(spark, tables):
    assert school_upload_forecast(_made_up(spark, tables, [(10, FIRST, 3)]), FIRST, TZ).collect() == []


def test_later_uploads_change_nothing(tables):
    earlier = tables.submissions.where(F.col("upload_ms") < local_midnight_ms(FIRST, TZ))
    before = Tables(**tables.as_dict() | {"submissions": earlier})
    assert sorted(school_upload_forecast(tables, FIRST, TZ).collect()) == sorted(
        school_upload_forecast(before, FIRST, TZ).collect())


def test_beats_last_week_on_held_out_days(spark):
    tables = load_tables(spark, sf_dir("sf0.1"))
    schools = tables.users.selectExpr("user_id AS student_id", "school_id").where("school_id IS NOT NULL")
    real = (tables.submissions.where("is_uploaded = 1 AND upload_ms > 0").join(schools, "student_id")
            .groupBy("school_id", local_date("upload_ms", TZ).alias("day")).agg(F.count("*").alias("real")))
    error = school_upload_forecast(tables, FIRST, TZ).join(real, ["school_id", "day"], "left").na.fill(0, ["real"]).agg(
        F.sum("real").alias("uploads"), F.sum(F.abs(F.col("forecast") - F.col("real"))).alias("forecast"),
        F.sum(F.abs(F.col("last_week") - F.col("real"))).alias("last_week"),
        F.min("forecast").alias("least")).first()
    assert error.uploads >= 10_000 and error.least >= 0
    assert error.forecast <= 0.9 * error.last_week
