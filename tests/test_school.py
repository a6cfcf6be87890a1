from datetime import date

import pytest

from classlens.functions.timerange import DayRange
from classlens.plans import school
from classlens.plans import school_sql as sql
from classlens.plans.settings import period_sql, render_sql
from classlens.sources.tables import load_tables

from conftest import assert_same_rows

YEAR = DayRange(date(2015, 9, 1), date(2016, 8, 31), "Asia/Shanghai")
WEEK = DayRange(date(2016, 3, 1), date(2016, 3, 7), "Asia/Shanghai")
UTC_DAY = DayRange(date(2016, 1, 22), date(2016, 1, 22), "UTC")

METRICS = [
    (school.school_assignments, sql.SCHOOL_ASSIGNMENTS_SQL),
    (school.school_submissions, sql.SCHOOL_SUBMISSIONS_SQL),
    (school.school_upload_activity, sql.SCHOOL_UPLOAD_ACTIVITY_SQL),
    (school.school_parent_activations, sql.SCHOOL_PARENT_ACTIVATIONS_SQL),
    (school.school_registrations, sql.SCHOOL_REGISTRATIONS_SQL),
]

NO_TEXT = {"province": "NULL", "city": "NULL", "school": "NULL"}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


@pytest.mark.parametrize("days", [YEAR, WEEK, UTC_DAY], ids=["year", "week", "utc-day"])
@pytest.mark.parametrize("fn,text", METRICS, ids=[f.__name__ for f, _ in METRICS])
def test_metric_matches_sql(tables, duck_sf001, fn, text, days):
    assert_same_rows(fn(tables, days), duck_sf001, period_sql(text, days))


@pytest.mark.parametrize("fn,text", METRICS, ids=[f.__name__ for f, _ in METRICS])
def test_metric_on_odd_rows(odd_tables, duck_odd, fn, text):
    assert_same_rows(fn(odd_tables, YEAR), duck_odd, period_sql(text, YEAR))


def test_schools_with_users(tables, odd_tables, duck_sf001, duck_odd):
    assert_same_rows(school.schools_with_users(tables), duck_sf001, sql.SCHOOLS_WITH_USERS_SQL)
    assert_same_rows(school.schools_with_users(odd_tables), duck_odd, sql.SCHOOLS_WITH_USERS_SQL)


def _lit(text):
    return "NULL" if text is None else "'" + text.replace("'", "''") + "'"


SEARCHES = [
    (None, None, None), ("", "0", None), ("省", None, None), (None, "市", "学校"),
    (None, None, "%"), (None, None, "_"), ("Province", None, None), (None, None, "nowhere"),
    (None, None, "　"), ("city", "city", None),
]


@pytest.mark.parametrize("province,city,name", SEARCHES)
def test_school_search(odd_tables, duck_odd, province, city, name):
    got = school.school_search(odd_tables, province, city, name)
    text = render_sql(sql.SCHOOL_SEARCH_SQL, province=_lit(province), city=_lit(city), school=_lit(name))
    assert_same_rows(got, duck_odd, text)


def test_missing_bound_gives_empty_report(tables):
    out = school.school_usage_report(tables, DayRange(None, date(2016, 1, 1), "UTC"))
    assert out.columns == school.REPORT_COLUMNS
    assert out.count() == 0
    assert school.school_submissions(tables, DayRange(date(2016, 1, 1), None)).count() == 0


def test_school_id_list(tables):
    full = {r.school_id: r for r in school.school_submissions(tables, YEAR).collect()}
    some = sorted(full)[:2]
    got = school.school_submissions(tables, YEAR, school_ids=some).collect()
    assert sorted(r.school_id for r in got) == some
    assert school.school_submissions(tables, YEAR, school_ids=[]).count() == 0


def test_bad_parameters(tables):
    with pytest.raises(ValueError):
        DayRange.of("2016-13-01", "2016-12-01")
    with pytest.raises(ValueError):
        DayRange.of("2016-01-01", "2016-12-01", tz="Mars/Base")
    with pytest.raises(TypeError):
        school.school_usage_report(tables, YEAR, province=5)
    with pytest.raises(ValueError):
        school.school_usage_report_page(tables, YEAR, sort_by="no_such_column")
