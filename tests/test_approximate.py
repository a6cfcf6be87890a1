from datetime import date

import pytest

from classlens.functions.timerange import DayRange
from classlens.plans import activity, approximate, school, trends, upload_sketches
from classlens.plans import approximate_sql as sql
from classlens.plans.settings import period_sql
from classlens.sources.tables import Tables, load_tables

from conftest import assert_same_rows

YEAR = DayRange(date(2015, 9, 1), date(2016, 8, 31), "Asia/Shanghai")


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


@pytest.fixture(scope="module")
def sketches(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sketches") / "table")
    upload_sketches.write_upload_sketches(tables, path, YEAR.first, YEAR.last, YEAR.tz)
    return upload_sketches.read_upload_sketches(spark, path)


def _within(approx, exact):
    errors = [abs(a - e) / e for a, e in zip(approx, exact) if e]
    assert errors
    assert sum(x <= 0.05 for x in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.10


def test_students_by_school_close_to_exact(tables, sketches):
    exact = {r.school_id: r for r in school.school_submissions(tables, YEAR).collect()}
    got = {r.school_id: r for r in approximate.approx_students_by_school(sketches, YEAR).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k].submissions == exact[k].submissions for k in exact)
    _within([got[k].submitting_students for k in exact], [exact[k].submitting_students for k in exact])


def test_daily_students_close_to_exact(spark, odd, odd_tables):
    exact = {(r.school_id, r.day): r for r in
             trends.school_usage_daily(odd_tables, "2016-01-04", "2016-01-31", "Asia/Shanghai").collect()
             if r.uploads > 0}
    got = {(r.school_id, r.day): r for r in
           approximate.run_approx_active_students_daily(spark, odd, "2016-01-04", "2016-01-31").collect()}
    assert got.keys() == exact.keys()
    assert all(got[k].uploads == exact[k].uploads for k in exact)
    _within([got[k].students for k in exact], [exact[k].uploaders for k in exact])


def test_small_groups_are_counted_exactly(tables, sketches):
    days = "2015-09-01", "2016-08-31", "Asia/Shanghai"
    exact = {(r.school_id, r.day): r.uploaders for r in trends.school_usage_daily(tables, *days).collect() if r.uploads > 0}
    got = {(r.school_id, r.day): r.students for r in approximate.approx_active_students_daily(sketches, *days[:2]).collect()}
    assert got == exact


def test_latency_quantiles_within_rank_error(odd_tables):
    lat = {}
    for r in activity.graded_latencies(odd_tables, YEAR).collect():
        lat.setdefault(r.teacher_id, []).extend([r.latency_ms / 3_600_000] * r.n)
    got = approximate.approx_grading_latency_quantiles(odd_tables, YEAR).collect()
    assert len(got) == len(lat)
    for r in got:
        values = sorted(lat[r.teacher_id])
        n = len(values)
        assert r.graded == n
        for p, v in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            exact_rank = next(i + 1 for i, x in enumerate(values) if (i + 1) >= p * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert any(abs(k - exact_rank) <= 0.01 * n + 1e-9 for k in ranks)


def test_top_assignments(tables, odd_tables, duck_sf001, duck_odd):
    assert_same_rows(approximate.approx_top_assignments(tables, YEAR), duck_sf001,
                     period_sql(sql.APPROX_TOP_ASSIGNMENTS_SQL, YEAR))
    assert_same_rows(approximate.approx_top_assignments(odd_tables, YEAR), duck_odd,
                     period_sql(sql.APPROX_TOP_ASSIGNMENTS_SQL, YEAR))


def _uploads(spark, tables, rows):
    """The given tables with made-up uploads of (student, local time) by students 1 to 9,000 of school 5."""
    ms = [(s, 1, 1, DayRange.of(day, day, "Asia/Shanghai").lo + offset) for s, day, offset in rows]
    submissions = spark.createDataFrame(ms, "student_id long, assignment_id long, is_uploaded int, upload_ms long")
    users = spark.range(1, 9001).selectExpr("id AS user_id", "5L AS school_id")
    return Tables(**tables.as_dict() | {"submissions": submissions, "users": users})


def test_sketches_answer_ranges_without_submissions(spark, tables, tmp_path):
    day_ms = 86_400_000
    rows = [(s, "2016-03-01", s) for s in range(1, 8001)] + [(s, "2016-03-02", s) for s in range(4001, 9001)]
    rows += [(1, "2016-03-02", day_ms - 1), (1, "2016-03-02", day_ms - 1000), (7, "2016-04-01", 0)]
    path = str(tmp_path / "table")
    upload_sketches.write_upload_sketches(_uploads(spark, tables, rows), path, "2016-03-01", "2016-04-01", YEAR.tz)
    stored = upload_sketches.read_upload_sketches(spark, path)

    def ask(d1, d2, **end):
        found = approximate.approx_students_by_school(stored, DayRange.of(d1, d2, YEAR.tz, **end))
        assert all("/table/month=" in name for name in found.inputFiles())
        return [(r.school_id, r.submissions, r.submitting_students) for r in found.collect()]

    [(school_id, uploads, students)] = ask("2016-03-01", "2016-03-02")
    assert (school_id, uploads) == (5, 13_001)  # the upload in the last second of the range is out
    assert abs(students - 9000) < 450
    assert ask("2016-03-02", "2016-03-02", full_last_second=True)[0][1] == 5002
    assert ask("2016-03-02", "2016-04-01")[0][1] == 5003  # that second is inside a longer range
    assert ask("2016-04-01", "2016-04-30") == [(5, 1, 1)]
    assert ask(None, "2016-04-30") == []

    # A month written again replaces itself alone.
    again = _uploads(spark, tables, [(3, "2016-04-02", 0), (4, "2016-04-02", 0)])
    upload_sketches.write_upload_sketches(again, path, "2016-04-02", "2016-04-02", YEAR.tz)
    stored = upload_sketches.read_upload_sketches(spark, path)
    assert ask("2016-04-01", "2016-04-30") == [(5, 2, 2)]
    assert ask("2016-03-01", "2016-03-01")[0][1] == 8000
