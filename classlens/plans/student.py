"""Nightly per-student stats of graded work, and the jobs that write them.

For a local day D the job counts each student's answers graded between D 00:00:00.000 and
D 23:59:59.000, then expands every student over their class memberships with the class, grade,
school and area. A student in several classes gets one row per membership with the whole count,
so summing ``graded`` over rows double-counts; a student in none gets one row with null class.

Scale: answers are reduced to one row per student and day before the membership join, so the
join is bounded by active students, not answers. A multi-day catch-up computes every missing day
in one pass and publishes them together.

Answers that are returned for redo after a night's run leave stats that no longer match the
source. ``reconcile`` finds those student-days and rewrites only the days that hold any.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.timerange import (
    MS_PER_DAY,
    MS_PER_SECOND,
    DayRange,
    as_date,
    check_zone,
    local_date,
    local_date_of,
    local_datetime_ms,
    local_wall_ms,
)
from classlens.plans.settings import DEFAULT_RUN_TIME, DEFAULT_TZ
from classlens.sources.daily_stats_store import (
    append_daily_stats,
    last_stat_date,
    publish,
    read_daily_stats,
    replace_daily_stats_days,
    write_version,
)
from classlens.sources.schemas import DAILY_STATS_COLUMNS
from classlens.sources.tables import Tables, load_tables
from classlens.sources.workspace import fresh_path


def run_instant_ms(run_time: datetime | int, tz: str) -> int:
    """Epoch ms of the run; a naive datetime is local time in ``tz``."""
    if isinstance(run_time, int):
        return run_time
    return local_datetime_ms(run_time, tz)


def report_day(run_time: datetime | int, tz: str) -> date:
    """The local day before the run's local date."""
    if isinstance(run_time, int):
        run_time = datetime.fromtimestamp(run_time / MS_PER_SECOND, ZoneInfo(tz))
    return local_date_of(run_time, tz) - timedelta(days=1)


def run_stamp_ms(run_time: datetime | int, tz: str) -> int:
    """The run time truncated to whole seconds, in ms."""
    return run_instant_ms(run_time, tz) // MS_PER_SECOND * MS_PER_SECOND


def graded_counts_by_day(t: Tables, days: DayRange | None, tz: str) -> DataFrame:
    """Per (student, local day D) for D in ``days`` (None: ever): answers with ``is_checked = 1`` graded in
    D 00:00:00.000..23:59:59.000, and the least check time. A null student is one group with 0."""
    within_day = F.pmod(local_wall_ms("check_ms", tz), F.lit(MS_PER_DAY)) <= F.lit(MS_PER_DAY - MS_PER_SECOND)
    in_range = F.lit(True) if days is None else days.contains("check_ms")
    return (
        t.submissions.where((F.col("is_checked") == 1) & in_range & within_day)
        .withColumn("stat_date", local_date("check_ms", tz))
        .groupBy("student_id", "stat_date")
        .agg(F.count("student_id").alias("graded"), F.min("check_ms").alias("check_ms"))
    )


def student_graded_counts(t: Tables, day: date | str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per student: answers graded on local day ``day`` and the least check time."""
    d = as_date(day, "day")
    return graded_counts_by_day(t, DayRange(d, d, check_zone(tz)), tz).select("student_id", "graded", "check_ms")


def expand_over_memberships(counts: DataFrame, t: Tables, created_ms: int) -> DataFrame:
    """One row per class membership of each counted student (or one row without a class), with
    class, grade, school and area; ``created_ms`` stamps the run."""
    members = t.class_members.select(F.col("user_id").alias("student_id"), F.col("class_id").alias("member_class"))
    classes = t.classes.select(
        F.col("class_id").alias("member_class"), "class_id", "grade_id", F.col("school_id").alias("class_school")
    )
    schools = t.schools.select(
        F.col("school_id").alias("class_school"), "school_id", "province_id", "city_id", "county_id"
    )
    rows = (
        counts.join(members, "student_id", "left")
        .join(classes, "member_class", "left")
        .join(schools, "class_school", "left")
    )
    return rows.select(
        F.col("student_id").alias("user_id"),
        "school_id", "grade_id", "class_id", "graded", "province_id", "city_id", "county_id", "check_ms",
        F.lit(created_ms).cast("bigint").alias("created_ms"),
        "stat_date",
    )


def daily_stats_for_days(t: Tables, first: date, last: date, tz: str, created_ms: int) -> DataFrame:
    return expand_over_memberships(graded_counts_by_day(t, DayRange(first, last, check_zone(tz)), tz), t, created_ms)


def student_daily_stats(t: Tables, run_time: datetime | int, tz: str = DEFAULT_TZ) -> DataFrame:
    """The nightly rows for the day before ``run_time``'s local date, without writing them."""
    check_zone(tz)
    day = report_day(run_time, tz)
    return daily_stats_for_days(t, day, day, tz, run_stamp_ms(run_time, tz))


def write_nightly_stats(spark: SparkSession, t: Tables, target: str, run_time: datetime | int,
                        tz: str = DEFAULT_TZ) -> date:
    """The nightly job: compute yesterday's rows and append them to the stats table."""
    day = report_day(run_time, tz)
    append_daily_stats(spark, student_daily_stats(t, run_time, tz), target, day)
    return day


def replace_day(spark: SparkSession, t: Tables, target: str, day: date | str, run_time: datetime | int,
                tz: str = DEFAULT_TZ) -> date:
    """Recompute ``day`` and make the table hold exactly one fresh copy of it."""
    d = as_date(day, "day")
    rows = daily_stats_for_days(t, d, d, check_zone(tz), run_stamp_ms(run_time, tz))
    replace_daily_stats_days(spark, rows, target, [d])
    return d


def catch_up(spark: SparkSession, t: Tables, target: str, run_time: datetime | int,
             tz: str = DEFAULT_TZ, first_day: date | str | None = None) -> list[date]:
    """Append every missing day from the day after the table's last day (or ``first_day`` when
    it is empty) through the day before the run. All of them become visible together, or none if the
    run stops before. Returns the days processed, in order."""
    check_zone(tz)
    last_written = last_stat_date(spark, target)
    start = last_written + timedelta(days=1) if last_written else as_date(first_day, "first_day")
    if start is None:
        raise ValueError("first_day is needed while the stats table is empty")
    end = report_day(run_time, tz)
    if start > end:
        return []
    days = DayRange(start, end, tz).days()
    replace_daily_stats_days(spark, daily_stats_for_days(t, start, end, tz, run_stamp_ms(run_time, tz)), target, days)
    return days


def stats_differences(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The student-days whose count or check time differs between the table's rows and fresh counts, or that
    only one of them has. A null student is one student."""
    stored = stored.groupBy("stat_date", "user_id").agg(
        F.max("graded").alias("stored_graded"), F.min("check_ms").alias("stored_check_ms"), F.lit(True).alias("in_table")
    )
    fresh = fresh.select(
        F.col("stat_date").alias("day"), "student_id", F.col("graded").alias("fresh_graded"),
        F.col("check_ms").alias("fresh_check_ms"), F.lit(True).alias("in_source"),
    )
    same_student = F.col("user_id").eqNullSafe(F.col("student_id")) & (F.col("stat_date") == F.col("day"))
    return stored.join(fresh, same_student, "full").where(
        ~F.col("stored_graded").eqNullSafe(F.col("fresh_graded"))
        | ~F.col("stored_check_ms").eqNullSafe(F.col("fresh_check_ms"))
        | F.col("in_table").isNull() | F.col("in_source").isNull()
    ).select(
        F.coalesce("stat_date", "day").alias("stat_date"),
        F.when(F.col("in_table"), F.col("user_id")).otherwise(F.col("student_id")).alias("user_id"),
        "stored_graded", "fresh_graded", "stored_check_ms", "fresh_check_ms",
    )


def reconcile(spark: SparkSession, t: Tables, target: str, run_time: datetime | int, tz: str = DEFAULT_TZ,
              days: DayRange | None = None) -> DataFrame:
    """Rewrite the days (of ``days``, or ever) whose stats no longer match the source, and return the
    student-days that differed, with the values from before and after.

    Days that were written more than once are rewritten too. All other days keep their rows. Students are
    compared before they are expanded over classes, so a change of class alone rewrites nothing; a day
    that is rewritten shows the classes of now. The rewritten days become visible together.
    """
    path = fresh_path(spark, "reconcile")
    graded_counts_by_day(t, days, check_zone(tz)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    stored = read_daily_stats(spark, target)
    if days is not None:
        stored = stored.where(F.col("stat_date").between(F.lit(days.first), F.lit(days.last)))
    stats_differences(stored, counts).write.parquet(f"{path}/differences")
    differences = spark.read.parquet(f"{path}/differences")
    twice = stored.groupBy("stat_date").agg(F.min("created_ms").alias("a"), F.max("created_ms").alias("b")).where("a < b")
    differences.select("stat_date").union(twice.select("stat_date")).distinct().write.parquet(f"{path}/days")
    affected = spark.read.parquet(f"{path}/days")
    if not affected.isEmpty():
        fresh = expand_over_memberships(counts.join(affected, "stat_date", "left_semi"), t, run_stamp_ms(run_time, tz))
        publish(spark, target, write_version(fresh, target), affected, replaces=True)
    return differences


def run_student_graded_counts(spark: SparkSession, data_dir: str, day: date | str | None = None,
                              tz: str = DEFAULT_TZ) -> DataFrame:
    d = as_date(day) if day else report_day(DEFAULT_RUN_TIME, tz)
    return student_graded_counts(load_tables(spark, data_dir), d, tz)


def run_student_daily_stats(spark: SparkSession, data_dir: str, run_time: datetime | int = DEFAULT_RUN_TIME,
                            tz: str = DEFAULT_TZ, target: str | None = None) -> DataFrame:
    """Append the nightly rows to ``target`` (a new table by default) and read them back."""
    target = target or fresh_path(spark, "daily_stats")
    day = write_nightly_stats(spark, load_tables(spark, data_dir), target, run_time, tz)
    return read_daily_stats(spark, target).where(F.col("stat_date") == F.lit(day))


def run_daily_stats_replace_day(spark: SparkSession, data_dir: str, day: date | str | None = None,
                                run_time: datetime | int = DEFAULT_RUN_TIME, tz: str = DEFAULT_TZ,
                                target: str | None = None) -> DataFrame:
    """Replace one day in ``target`` (a new table by default) and return that day's rows."""
    target = target or fresh_path(spark, "daily_stats")
    d = as_date(day) if day else report_day(run_time, tz)
    replace_day(spark, load_tables(spark, data_dir), target, d, run_time, tz)
    return read_daily_stats(spark, target).where(F.col("stat_date") == F.lit(d))


def run_daily_stats_catch_up(spark: SparkSession, data_dir: str, run_time: datetime | int = DEFAULT_RUN_TIME,
                             tz: str = DEFAULT_TZ, first_day: date | str = date(2016, 1, 11),
                             target: str | None = None) -> DataFrame:
    """Catch ``target`` (a new table by default) up to the run and return the rows appended."""
    target = target or fresh_path(spark, "daily_stats")
    days = catch_up(spark, load_tables(spark, data_dir), target, run_time, tz, first_day)
    out = read_daily_stats(spark, target)
    if not days:
        return out.where(F.lit(False))
    return out.where(F.col("stat_date").between(F.lit(days[0]), F.lit(days[-1])))


DAILY_STATS_OUTPUT = DAILY_STATS_COLUMNS + ["stat_date"]
