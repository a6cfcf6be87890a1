import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from classlens.functions.timerange import DayRange, local_midnight_ms
from classlens.plans import student
from classlens.sources import daily_stats_store
from classlens.sources.daily_stats_store import read_daily_stats
from classlens.sources.tables import Tables, load_tables

from conftest import assert_same_rows, rows_of_spark

TZ = "Asia/Shanghai"
RUN = datetime(2016, 1, 23, 2, 0, 0, 700000)
RUN_MS = local_midnight_ms(date(2016, 1, 23), TZ) + 2 * 3_600_000  # stamp keeps whole seconds
DAY = date(2016, 1, 22)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


def _table(spark):
    return tempfile.mkdtemp(prefix="stats-", dir=spark.conf.get("spark.checkpoint.dir").rsplit("/", 1)[0])


def test_append_twice_then_replace(spark, odd_tables):
    target = _table(spark)
    student.write_nightly_stats(spark, odd_tables, target, RUN, TZ)
    once = rows_of_spark(read_daily_stats(spark, target))
    assert once
    student.write_nightly_stats(spark, odd_tables, target, RUN, TZ)
    assert len(rows_of_spark(read_daily_stats(spark, target))) == 2 * len(once)
    other = datetime(2016, 1, 25, 1, 0)
    student.write_nightly_stats(spark, odd_tables, target, other, TZ)
    before_other = sorted(rows_of_spark(read_daily_stats(spark, target).where("stat_date <> DATE'2016-01-22'")), key=str)
    student.replace_day(spark, odd_tables, target, DAY, RUN, TZ)
    student.replace_day(spark, odd_tables, target, DAY, RUN, TZ)
    after = read_daily_stats(spark, target)
    assert sorted(rows_of_spark(after.where("stat_date = DATE'2016-01-22'")), key=str) == sorted(once, key=str)
    assert sorted(rows_of_spark(after.where("stat_date <> DATE'2016-01-22'")), key=str) == before_other


def test_replace_with_empty_day_leaves_it_empty(spark, odd_tables):
    target = _table(spark)
    student.write_nightly_stats(spark, odd_tables, target, RUN, TZ)
    empty_day = date(2030, 1, 1)
    student.replace_day(spark, odd_tables, target, empty_day, RUN, TZ)
    assert read_daily_stats(spark, target).where(f"stat_date = DATE'{empty_day}'").count() == 0
    assert read_daily_stats(spark, target).count() > 0


def test_empty_day_appends_nothing(spark, odd_tables):
    target = _table(spark)
    student.write_nightly_stats(spark, odd_tables, target, datetime(2030, 1, 2, 2, 0), TZ)
    assert read_daily_stats(spark, target).count() == 0


def test_catch_up_keeps_days_that_another_job_wrote(spark, odd_tables):
    target = _table(spark)
    rows = student.daily_stats_for_days(odd_tables, date(2016, 1, 18), date(2016, 1, 20), TZ, 5000)
    rows.write.partitionBy("stat_date").mode("overwrite").parquet(target)
    before = read_daily_stats(spark, target)
    kept = sorted(rows_of_spark(before), key=str)
    last = max(r.stat_date for r in before.select("stat_date").distinct().collect())
    days = student.catch_up(spark, odd_tables, target, RUN, TZ, date(2016, 1, 11))
    assert min(days) > last
    after = read_daily_stats(spark, target).where(f"stat_date <= DATE'{last}'")
    assert kept and sorted(rows_of_spark(after), key=str) == kept
    assert student.catch_up(spark, odd_tables, target, RUN, TZ) == [] or max(days) <= DAY


def _stats_tables(spark, tables, answers):
    """One student, 7, in two classes, and the given answers: student, graded or not, check time."""
    rows = [(s, 1, 1, 1000, checked, ms) for s, checked, ms in answers]
    frames = {
        "submissions": spark.createDataFrame(rows, tables.submissions.schema),
        "class_members": spark.createDataFrame([(7, 1), (7, 2)], "user_id bigint, class_id bigint"),
        "classes": spark.createDataFrame([(1, 3, 10), (2, 4, 10)], "class_id bigint, grade_id bigint, school_id bigint"),
    }
    return Tables(**(tables.as_dict() | {k: v.select(tables.as_dict()[k].columns) for k, v in frames.items()}))


def _at(day, hour=12):
    return local_midnight_ms(day, TZ) + hour * 3_600_000


def _visible(spark, target):
    rows = read_daily_stats(spark, target).collect()
    return sorted(((r.stat_date, r.user_id, r.class_id, r.graded) for r in rows), key=str)


D18, D19, D20 = (date(2016, 1, d) for d in (18, 19, 20))


def _stopping(rows, day):
    """The same rows, but writing them fails at those of ``day``, after other files were written."""
    return rows.withColumn("graded", F.when(F.col("stat_date") == F.lit(day), F.raise_error(F.lit("stopped")).cast("bigint")).otherwise(F.col("graded")))


def test_a_stopped_write_changes_nothing(spark, odd_tables, monkeypatch):
    t = _stats_tables(spark, odd_tables, [(7, 1, _at(D18)), (7, 1, _at(D19)), (7, 1, _at(D19, 13)), (7, 1, _at(D20))])
    target = _table(spark)
    student.replace_day(spark, t, target, date(2016, 1, 17), RUN, TZ)  # finished, but without rows
    student.replace_day(spark, t, target, D18, RUN, TZ)
    before = _visible(spark, target)
    assert before == [(D18, 7, 1, 1), (D18, 7, 2, 1)]

    # New days: the job stops while it writes the second of them.
    compute = student.daily_stats_for_days
    monkeypatch.setattr(student, "daily_stats_for_days", lambda *args: _stopping(compute(*args), D20))
    with pytest.raises(Exception, match="stopped"):
        student.catch_up(spark, t, target, datetime(2016, 1, 21, 2), TZ)
    assert _visible(spark, target) == before
    # A day being replaced, and one that was published empty before.
    for day in (D20, date(2016, 1, 17)):
        with pytest.raises(Exception, match="stopped"):
            student.replace_daily_stats_days(spark, _stopping(read_daily_stats(spark, target).withColumn("stat_date", F.lit(day)), day), target, [day])
        assert _visible(spark, target) == before
    monkeypatch.undo()

    # Everything is written, but the job stops before it publishes.
    with monkeypatch.context() as m:
        m.setattr(daily_stats_store, "publish", lambda *args, **kwargs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            student.catch_up(spark, t, target, datetime(2016, 1, 21, 2), TZ)
    assert _visible(spark, target) == before

    assert student.catch_up(spark, t, target, datetime(2016, 1, 21, 2), TZ) == [D19, D20]
    after = before + [(D19, 7, 1, 2), (D19, 7, 2, 2), (D20, 7, 1, 1), (D20, 7, 2, 1)]
    assert _visible(spark, target) == after
    assert student.catch_up(spark, t, target, datetime(2016, 1, 21, 2), TZ) == []


def test_reconcile_rewrites_only_days_that_differ(spark, odd_tables):
    target = _table(spark)
    answers = [(7, 1, _at(D18)), (7, 1, _at(D19)), (7, 1, _at(D19, 13)), (None, 1, _at(D19)), (8, 1, _at(D20))]
    past = _stats_tables(spark, odd_tables, answers)
    student.catch_up(spark, past, target, datetime(2016, 1, 21, 2), TZ, D18)
    stamps = {r.stat_date: r.created_ms for r in read_daily_stats(spark, target).collect()}

    # Student 7's first answer of the 19th and student 8's only one went back for redo; student 9 was missed.
    now = _stats_tables(spark, odd_tables, [(s, int((s, ms) not in [(7, _at(D19)), (8, _at(D20))]), ms) for s, _, ms in answers] + [(9, 1, _at(D19))])
    run = datetime(2016, 2, 1, 2)
    found = sorted(map(tuple, student.reconcile(spark, now, target, run, TZ).collect()))
    assert found == [
        (D19, 7, 2, 1, _at(D19), _at(D19, 13)), (D19, 9, None, 1, None, _at(D19)), (D20, 8, 1, None, _at(D20), None),
    ]
    assert {r.stat_date: r.created_ms for r in read_daily_stats(spark, target).collect()} == {
        D18: stamps[D18], D19: local_midnight_ms(date(2016, 2, 1), TZ) + 2 * 3_600_000}
    want = student.daily_stats_for_days(now, D18, D20, TZ, 0).drop("created_ms")
    assert sorted(rows_of_spark(read_daily_stats(spark, target).drop("created_ms")), key=str) == sorted(rows_of_spark(want), key=str)
    assert student.reconcile(spark, now, target, run, TZ).count() == 0

    # A day that was appended twice is written once more, though no student's values differ.
    student.append_daily_stats(spark, student.daily_stats_for_days(now, D18, D18, TZ, 5), target, D18)
    assert student.reconcile(spark, now, target, run, TZ, DayRange(D18, D18, TZ)).count() == 0
    assert len([r for r in _visible(spark, target) if r[0] == D18]) == 2
