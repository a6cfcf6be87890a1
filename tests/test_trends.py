from datetime import date

import pytest

from classlens.functions.timerange import DayRange
from classlens.plans import trends
from classlens.plans import trends_sql as sql
from classlens.plans.settings import period_sql
from classlens.sources.tables import load_tables

from conftest import assert_same_rows

TZ = "Asia/Shanghai"
YEAR = DayRange(date(2015, 9, 1), date(2016, 8, 31), TZ)
JAN = DayRange(date(2016, 1, 3), date(2016, 2, 9), TZ)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


def test_school_usage_daily(odd_tables, duck_odd):
    got = trends.school_usage_daily(odd_tables, JAN.first, JAN.last, TZ)
    assert_same_rows(got, duck_odd, period_sql(sql.SCHOOL_USAGE_DAILY_SQL, JAN))


def test_weekly_trend(odd_tables, duck_odd):
    got = trends.school_weekly_trend(odd_tables, JAN.first, JAN.last, TZ)
    assert_same_rows(got, duck_odd, period_sql(sql.SCHOOL_WEEKLY_TREND_SQL, JAN))


def test_area_rollup(tables, duck_sf001):
    assert_same_rows(trends.area_usage_rollup(tables, YEAR), duck_sf001, period_sql(sql.AREA_USAGE_ROLLUP_SQL, YEAR))


@pytest.mark.parametrize("k", [1, 3])
def test_top_k(odd_tables, duck_odd, k):
    assert_same_rows(trends.top_schools_by_submissions(odd_tables, YEAR, k), duck_odd,
                     period_sql(sql.TOP_SCHOOLS_BY_SUBMISSIONS_SQL, YEAR, k=k))
    assert_same_rows(trends.top_teachers_per_school(odd_tables, YEAR, k), duck_odd,
                     period_sql(sql.TOP_TEACHERS_PER_SCHOOL_SQL, YEAR, k=k))


def test_rolling_active(odd_tables, duck_odd):
    got = trends.active_students_rolling(odd_tables, JAN.first, JAN.last, TZ)
    assert_same_rows(got, duck_odd, period_sql(sql.ACTIVE_STUDENTS_ROLLING_SQL, JAN))


def test_monthly_active_teachers(odd_tables, duck_odd):
    got = trends.monthly_active_teachers(odd_tables, "2015-09", "2016-08", TZ)
    text = sql.MONTHLY_ACTIVE_TEACHERS_SQL.format(tz=TZ, m1="DATE '2015-09-01'", m2="DATE '2016-08-01'")
    assert_same_rows(got, duck_odd, text)


def test_cohort_retention(odd_tables, duck_odd):
    got = trends.registration_cohort_retention(odd_tables, "2015-09", "2016-02", 4, TZ)
    text = sql.REGISTRATION_COHORT_RETENTION_SQL.format(tz=TZ, m1="DATE '2015-09-01'", m2="DATE '2016-02-01'", k=4)
    assert_same_rows(got, duck_odd, text)


def test_registrations_by_role(odd_tables, duck_odd):
    got = trends.registrations_by_role_daily(odd_tables, JAN.first, JAN.last, TZ)
    assert_same_rows(got, duck_odd, period_sql(sql.REGISTRATIONS_BY_ROLE_DAILY_SQL, JAN))


def test_hourly_profile(tables, duck_sf001):
    assert_same_rows(trends.hourly_activity_profile(tables, YEAR), duck_sf001,
                     period_sql(sql.HOURLY_ACTIVITY_PROFILE_SQL, YEAR))


def test_period_comparison(odd_tables, duck_odd):
    b = DayRange(date(2016, 9, 1), date(2016, 12, 31), TZ)
    got = trends.period_comparison(odd_tables, JAN, b)
    text = sql.PERIOD_COMPARISON_SQL.format(lo_a=JAN.lo, hi_a=JAN.hi, lo_b=b.lo, hi_b=b.hi)
    assert_same_rows(got, duck_odd, text)
