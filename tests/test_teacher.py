from datetime import date

import pytest

from classlens.functions.timerange import DayRange
from classlens.plans import teacher
from classlens.sources.tables import load_tables

from conftest import assert_same_rows, rows_of_spark

YEAR = DayRange(date(2015, 9, 1), date(2016, 8, 31), "Asia/Shanghai")
WEEK = DayRange(date(2016, 3, 1), date(2016, 3, 7), "Asia/Shanghai")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


def test_report_keeps_null_teacher(odd_tables):
    rows = teacher.teacher_class_report(odd_tables, YEAR).where("teacher_id IS NULL").collect()
    assert rows, "the odd tables have assignments without a creator"
    assert all(r.phone == "" and r.subject_id is None for r in rows)


def test_page_past_end_is_empty(odd_tables):
    assert teacher.teacher_class_report_page(odd_tables, WEEK, "class_id", False, 10_000, 50).count() == 0


@pytest.mark.parametrize("text", [None, "", "  　"])
def test_by_teacher_without_text_is_whole_report(odd_tables, text):
    whole = sorted(rows_of_spark(teacher.teacher_class_report(odd_tables, WEEK)), key=str)
    got = sorted(rows_of_spark(teacher.teacher_class_report_by_teacher(odd_tables, WEEK, text)), key=str)
    assert got == whole


def test_missing_bound(tables):
    out = teacher.teacher_class_report(tables, DayRange(date(2016, 1, 1), None))
    assert out.columns == teacher.REPORT_COLUMNS and out.count() == 0


def test_page_is_a_slice_of_the_sorted_report(odd_tables):
    report = teacher.teacher_class_report(odd_tables, YEAR).collect()
    page = teacher.teacher_class_report_page(odd_tables, YEAR, "submissions", True, 2, 7).collect()
    wanted = sorted((r.submissions for r in report), reverse=True)[7:14]
    assert [r.submissions for r in sorted(page, key=lambda r: r.position)] == wanted
    assert sorted(r.position for r in page) == list(range(8, 15))
