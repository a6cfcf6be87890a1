"""Hand-made tables with hand-derived outputs for the three reporting products.

All names, phone values and ids below are made up for the test.
"""
from datetime import date, datetime, timezone

import pytest

from classlens.functions.timerange import DayRange
from classlens.plans import school, student, teacher
from classlens.sources import schemas
from classlens.sources.tables import tables_from_frames

from conftest import rows_of_spark

OLD, IN, NOON, EDGE, GAP = 1476835200000, 1476921600000, 1476964800000, 1477007999000, 1477007999500
DAY = DayRange(date(2016, 10, 20), date(2016, 10, 20), "UTC")

ROWS = {
    "users": [
        (10, 1, 1, 1, OLD, None, None, "b10", "Teacher Ten", 7),
        (11, 1, 1, 1, IN, None, None, None, "Teacher Eleven", 8),
        (20, 2, 1, 1, OLD, None, None, "b20", "Teacher Twenty", 7),
        (50, 5, 1, 1, OLD, None, None, "b50", "Teacher Fifty", 9),
        (100, 1, 0, 1, IN, "p1", None, None, "Student A", None),
        (101, 1, 0, 1, OLD, "p2", None, None, "Student B", None),
        (200, 2, 0, 1, OLD, "p1", None, None, "Student C", None),
        (300, 3, 0, 1, OLD, "p3", None, None, "Student D", None),
        (900, 2, 3, 1, IN, None, "p1", None, "Parent A", None),
        (901, None, 3, 0, IN, None, "p2", None, "Parent B", None),
        (902, None, 3, 1, IN, None, "p9", None, "Parent C", None),
    ],
    "schools": [(1, "Alpha School", 1, 11, 111), (2, "Beta School", 1, 12, 121), (3, "Gamma School", 2, 21, 211),
                (4, "Delta School", 2, 21, 212), (5, "Epsilon School", 2, 21, 213)],
    "classes": [(1, 3, 1), (2, 4, 1), (3, 3, 2), (4, 5, 4), (5, 6, 5)],
    "class_members": [(100, 1), (100, 2), (200, 3)],
    "assignments": [(1, 10, 1, 1, 30, IN), (2, 10, 1, 2, 20, IN), (3, 11, 2, 1, 25, OLD), (4, 20, 3, 9, 40, IN),
                    (5, 99, 4, 2, 10, IN), (6, 50, 5, 2, None, IN), (7, 11, 1, 2, 15, OLD), (8, None, 3, 1, 12, IN)],
    "submissions": [(100, 1, 1, IN, 1, NOON), (100, 2, 1, IN, 1, EDGE), (101, 1, 1, IN, 0, 0), (101, 3, 1, IN, 1, GAP),
                    (101, 2, 0, 0, 1, NOON), (100, 7, 1, OLD, 1, IN), (200, 4, 1, IN, 0, 0), (300, 4, 1, GAP, 0, 0),
                    (None, 99, 0, 0, 1, NOON)],
    "homeworks": [(1, 77, None), (2, 0, None)],
    "activations": [(10, IN, "web"), (100, IN, "ios"), (100, EDGE, "ios"), (900, IN, None), (300, OLD, "pc")],
    "areas": [(1, "North Province"), (2, "South Province"), (11, "Lake City"), (12, "Hill_City"), (21, "Port City")],
}


@pytest.fixture(scope="module")
def t(spark):
    return tables_from_frames({n: spark.createDataFrame(r, schemas.SOURCE_SCHEMAS[n]) for n, r in ROWS.items()})


def test_school_report(t):
    got = sorted(rows_of_spark(school.school_usage_report(t, DAY)))
    assert got == [
        (1, 11, 1, 1, 1, 1, 2, 1, 50, 4, 2, 3, 1, 2, 4, 2, 53),
        (1, 12, 2, 0, 0, 0, 1, 1, 40, 1, 1, 0, 0, 1, 1, 1, 0),
        (2, 21, 5, 0, 0, 0, 0, 1, None, 0, 0, 0, 0, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize("province,city,name,ids", [("north", None, None, [1, 2]), (None, "_", None, [2]),
                                                   (None, None, "nowhere", []), (None, None, "0", [1, 2, 5])])
def test_school_report_filters(t, province, city, name, ids):
    got = school.school_usage_report(t, DAY, province, city, name)
    assert sorted(r.school_id for r in got.collect()) == ids


def test_teacher_report(t):
    got = sorted(rows_of_spark(teacher.teacher_class_report(t, DAY)), key=str)
    expected = [
        (1, 11, 1, 10, "b10", 3, 1, 7, 2, 3, 3, 2, 1),
        (1, 11, 1, 11, None, 4, 2, 8, 0, 1, 0, 0, 0),
        (1, 12, 2, 20, "b20", 3, 3, 7, 1, 1, 0, 0, 0),
        (1, 12, 2, None, "", 3, 3, None, 1, 0, 0, 0, 1),
        (2, 21, 4, 99, "", 5, 4, None, 1, 0, 0, 0, 0),
        (2, 21, 5, 50, "b50", 6, 5, 9, 1, 0, 0, 0, 0),
    ]
    assert got == sorted(expected, key=str)


def test_daily_stats(t):
    run = datetime(2016, 10, 21, 1, 0, 0, tzinfo=timezone.utc)
    got = student.student_daily_stats(t, run, "UTC").drop("created_ms", "stat_date")
    assert sorted(rows_of_spark(got), key=str) == sorted([
        (100, 1, 3, 1, 3, 1, 11, 111, IN),
        (100, 1, 4, 2, 3, 1, 11, 111, IN),
        (101, None, None, None, 1, None, None, None, NOON),
        (None, None, None, None, 0, None, None, None, NOON),
    ], key=str)
