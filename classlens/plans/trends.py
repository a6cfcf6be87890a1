"""Time series, rankings and rollups of platform usage.

Local dates come from the zone's rules (``local_date``); ranges still filter the raw millisecond
columns with literal bounds first, so scans read only the needed row groups.

Rolling distinct counts (7- and 30-day active students) avoid expanding every active day into
every window that contains it. For each student, consecutive active days are compared with
``lag``; each active day adds coverage only for window-end days not already covered by the
previous active day. Coverage intervals become +1/-1 events, summed per day, and a running sum
over the (few) days of the range gives the exact distinct count per day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.functions.timerange import (
    DayRange,
    as_date,
    check_zone,
    iso_weekday,
    local_date,
    local_hour,
    local_month,
    week_monday,
)
from classlens.operators.metrics import any_nonzero
from classlens.plans.activity import _sum_parts, month_range
from classlens.plans.school import school_submissions, schools_with_users
from classlens.plans.settings import (
    DEFAULT_FIRST_MONTH,
    DEFAULT_LAST_MONTH,
    DEFAULT_NEXT_PERIOD,
    DEFAULT_PERIOD,
    DEFAULT_TZ,
)
from classlens.sources.schemas import ROLE_STUDENT
from classlens.sources.tables import Tables, load_tables


def _whole_days(d1, d2, tz: str) -> DayRange:
    return DayRange(as_date(d1, "d1"), as_date(d2, "d2"), check_zone(tz))


def _day_grid(spark: SparkSession, first: date, last: date, name: str = "day") -> DataFrame:
    """One row per date first..last (a handful of rows per report period)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def _user_school(t: Tables, key: str) -> DataFrame:
    return t.users.where(F.col("school_id").isNotNull()).select(F.col("user_id").alias(key), "school_id")


def school_usage_daily(t: Tables, d1, d2, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per school and local day: uploads, uploading students, graded uploads, assignments
    created and registrations."""
    days = _whole_days(d1, d2, tz)
    uploaded = (F.col("is_uploaded") == 1) & days.covers_whole_days("upload_ms") & F.col("student_id").isNotNull()
    graded = (
        (F.col("is_uploaded") == 1) & (F.col("is_checked") == 1) & days.covers_whole_days("check_ms")
        & F.col("student_id").isNotNull()
    )
    s = t.submissions
    ups = s.where(uploaded).groupBy("student_id", local_date("upload_ms", tz).alias("day")).agg(
        F.count("*").alias("up"))
    grs = s.where(graded).groupBy("student_id", local_date("check_ms", tz).alias("day")).agg(
        F.count("*").alias("g"))
    per_student = _sum_parts([ups, grs], ["student_id", "day"], ["up", "g"])
    work = (
        per_student.join(_user_school(t, "student_id"), "student_id")
        .groupBy("school_id", "day")
        .agg(F.sum("up").alias("uploads"), F.count_if(F.col("up") > 0).alias("uploaders"),
             F.sum("g").alias("graded"))
    )
    created = (
        t.assignments.where(days.covers_whole_days("created_ms") & F.col("creator_id").isNotNull())
        .groupBy("creator_id", local_date("created_ms", tz).alias("day"))
        .agg(F.count("*").alias("n"))
        .join(_user_school(t, "creator_id"), "creator_id")
        .groupBy("school_id", "day")
        .agg(F.sum("n").alias("assignments"))
    )
    registered = (
        t.users.where(days.covers_whole_days("created_ms") & F.col("school_id").isNotNull())
        .groupBy("school_id", local_date("created_ms", tz).alias("day"))
        .agg(F.count("*").alias("registrations"))
    )
    metrics = ["uploads", "uploaders", "graded", "assignments", "registrations"]
    return _sum_parts([work, created, registered], ["school_id", "day"], metrics).where(any_nonzero(metrics))


def weekly_uploads(t: Tables, first_monday: date, last_monday: date, tz: str) -> DataFrame:
    """Per school and local week (Monday date): uploads and distinct uploading students."""
    span = DayRange(first_monday, last_monday + timedelta(days=6), tz)
    rows = t.submissions.where(
        (F.col("is_uploaded") == 1) & F.col("student_id").isNotNull() & span.covers_whole_days("upload_ms")
    )
    return (
        rows.groupBy("student_id", week_monday(local_date("upload_ms", tz)).alias("week"))
        .agg(F.count("*").alias("n"))
        .join(_user_school(t, "student_id"), "student_id")
        .groupBy("school_id", "week")
        .agg(F.sum("n").alias("uploads"), F.count("*").alias("active_students"))
    )


def school_weekly_trend(t: Tables, d1, d2, tz: str = DEFAULT_TZ) -> DataFrame:
    """Weekly uploads and active students per school, with the previous week's values and the
    change, for weeks whose Monday lies in [d1, d2]."""
    days = _whole_days(d1, d2, tz)
    if days.is_empty:
        raise ValueError("both dates are needed")
    first = days.first + timedelta(days=(7 - days.first.weekday()) % 7)
    last = days.last - timedelta(days=days.last.weekday())
    weekly = weekly_uploads(t, first - timedelta(days=7), last, tz)
    current = weekly.where(F.col("week").between(F.lit(first), F.lit(last)))
    previous = weekly.select(
        "school_id", F.date_add("week", 7).alias("week"),
        F.col("uploads").alias("prev_uploads"), F.col("active_students").alias("prev_active_students"),
    ).where(F.col("week").between(F.lit(first), F.lit(last)))
    metrics = ["uploads", "active_students", "prev_uploads", "prev_active_students"]
    out = _sum_parts([current, previous], ["school_id", "week"], metrics)
    return out.where((F.col("uploads") != 0) | (F.col("prev_uploads") != 0)).withColumn(
        "change", F.col("uploads") - F.col("prev_uploads")
    )


def area_usage_rollup(t: Tables, days: DayRange) -> DataFrame:
    """Uploads, distinct students and schools in range by city, by province and overall.

    A student belongs to exactly one school, so distinct students of a city or province are the
    sum of the distinct students of its schools; the rollup runs on one row per school.
    """
    per_school = school_submissions(t, days).join(
        t.schools.select("school_id", "province_id", "city_id"), "school_id"
    )
    rolled = per_school.rollup("province_id", "city_id").agg(
        F.sum("submissions").cast("bigint").alias("uploads"),
        F.sum("submitting_students").cast("bigint").alias("students"),
        F.count("school_id").alias("schools"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "province").otherwise("all")
    return rolled.select(level.alias("level"), "province_id", "city_id", "uploads", "students", "schools")


def top_schools_by_submissions(t: Tables, days: DayRange, k: int = 10) -> DataFrame:
    """Per province, the k schools with most uploaded answers in range (ties by school id)."""
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive integer")
    counts = t.schools.select("school_id", "province_id").join(school_submissions(t, days), "school_id")
    w = Window.partitionBy("province_id").orderBy(F.col("submissions").desc(), F.col("school_id").asc())
    return (
        counts.where(F.col("submissions") > 0)
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("province_id", "rank", "school_id", "submissions", "submitting_students")
    )


def top_teachers_per_school(t: Tables, days: DayRange, k: int = 5) -> DataFrame:
    """Per school, the k teachers who graded most answers in range (ties by teacher id)."""
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive integer")
    per_student = (
        t.submissions.where((F.col("is_checked") == 1) & days.contains("check_ms"))
        .groupBy("assignment_id", "student_id")
        .agg(F.count("*").alias("n"))
    )
    owners = t.assignments.where(F.col("creator_id").isNotNull()).select(
        "assignment_id", F.col("creator_id").alias("teacher_id")
    )
    per_teacher = (
        per_student.join(owners, "assignment_id")
        .groupBy("teacher_id", "student_id")
        .agg(F.sum("n").alias("n"))
        .groupBy("teacher_id")
        .agg(F.sum("n").cast("bigint").alias("graded"), F.count("student_id").alias("graded_students"))
        .join(_user_school(t, "teacher_id"), "teacher_id")
    )
    w = Window.partitionBy("school_id").orderBy(F.col("graded").desc(), F.col("teacher_id").asc())
    return (
        per_teacher.where(F.col("graded") > 0)
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("school_id", "rank", "teacher_id", "graded", "graded_students")
    )


def _rolling_distinct(active: DataFrame, width: int, first: date, last: date) -> DataFrame:
    """Per day in first..last: distinct keys active on some day of the ``width`` days ending
    on it. ``active`` holds distinct (key, day)."""
    w = Window.partitionBy("key").orderBy("day")
    prev = F.lag("day").over(w)
    start = F.when(prev.isNull(), F.col("day")).otherwise(
        F.greatest(F.col("day"), F.date_add(prev, width))
    )
    intervals = active.select("day", start.alias("start")).select(
        "start", F.date_add("day", width).alias("stop")
    ).where(F.col("start") < F.col("stop"))
    events = intervals.select(F.col("start").alias("day"), F.lit(1).alias("d")).unionByName(
        intervals.select(F.col("stop").alias("day"), F.lit(-1).alias("d"))
    ).where(F.col("day") <= F.lit(last))
    per_day = events.groupBy("day").agg(F.sum("d").alias("d"))
    # Every event day and every report day, a few hundred rows at most: one ordered pass.
    low = first - timedelta(days=width)
    grid = _day_grid(active.sparkSession, low, last).withColumn("d", F.lit(0).cast("bigint"))
    combined = grid.unionByName(per_day.where(F.col("day") >= F.lit(low))).groupBy("day").agg(
        F.sum("d").alias("d"))
    before = per_day.where(F.col("day") < F.lit(low)).agg(F.coalesce(F.sum("d"), F.lit(0)).alias("base"))
    running = combined.withColumn(
        "running", F.sum("d").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return running.where(F.col("day") >= F.lit(first)).select(
        "day", (F.col("running") + before.scalar()).cast("bigint").alias("n")
    )


def active_students_rolling(t: Tables, d1, d2, tz: str = DEFAULT_TZ) -> DataFrame:
    """Platform-wide daily, 7-day and 30-day distinct uploading students for each day."""
    days = _whole_days(d1, d2, tz)
    if days.is_empty:
        raise ValueError("both dates are needed")
    span = DayRange(days.first - timedelta(days=29), days.last, tz)
    active = (
        t.submissions.where(
            (F.col("is_uploaded") == 1) & (F.col("upload_ms") > 0) & F.col("student_id").isNotNull()
            & span.covers_whole_days("upload_ms")
        )
        .select(F.col("student_id").alias("key"), local_date("upload_ms", tz).alias("day"))
        .distinct()
    )
    grid = _day_grid(t.submissions.sparkSession, days.first, days.last)
    dau = active.groupBy("day").agg(F.count("*").alias("dau"))
    wau = _rolling_distinct(active, 7, days.first, days.last).withColumnRenamed("n", "wau")
    mau = _rolling_distinct(active, 30, days.first, days.last).withColumnRenamed("n", "mau")
    return grid.join(dau, "day", "left").join(wau, "day", "left").join(mau, "day", "left").select(
        "day",
        F.coalesce(F.col("dau"), F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce(F.col("wau"), F.lit(0)).cast("bigint").alias("wau"),
        F.coalesce(F.col("mau"), F.lit(0)).cast("bigint").alias("mau"),
    )


def _shift_month(d: date, months: int) -> date:
    index = d.year * 12 + d.month - 1 + months
    return date(index // 12, index % 12 + 1, 1)


def monthly_active_teachers(t: Tables, m1, m2, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per month: teachers active by assigning or grading, those new since the previous month,
    and those still active the following month."""
    first, last, _, _ = month_range(m1, m2, tz)
    _, _, lo, end = month_range(_shift_month(first, -1), _shift_month(last, 1), tz)

    def in_span(c: str) -> F.Column:
        return (F.col(c) >= lo) & (F.col(c) < end)

    created = t.assignments.where(F.col("creator_id").isNotNull() & in_span("created_ms")).select(
        F.col("creator_id").alias("teacher_id"), local_month("created_ms", tz).alias("month")
    )
    owners = t.assignments.where(F.col("creator_id").isNotNull()).select(
        "assignment_id", F.col("creator_id").alias("teacher_id")
    )
    graded = (
        t.submissions.where((F.col("is_checked") == 1) & in_span("check_ms"))
        .select("assignment_id", local_month("check_ms", tz).alias("month"))
        .distinct()
        .join(owners, "assignment_id")
        .select("teacher_id", "month")
    )
    active = created.unionByName(graded).distinct()
    prev = active.select("teacher_id", F.add_months("month", 1).alias("month"), F.lit(1).alias("had_prev"))
    nxt = active.select("teacher_id", F.add_months("month", -1).alias("month"), F.lit(1).alias("has_next"))
    flagged = (
        active.where(F.col("month").between(F.lit(first), F.lit(last)))
        .join(prev, ["teacher_id", "month"], "left")
        .join(nxt, ["teacher_id", "month"], "left")
        .groupBy("month")
        .agg(F.count("*").alias("active"), F.count_if(F.col("had_prev").isNull()).alias("new"),
             F.count("has_next").alias("retained"))
    )
    months = t.assignments.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("active", "new", "retained")]
    return months.join(flagged, "month", "left").select("month", *zero)


def registration_cohort_retention(t: Tables, m1, m2, k: int = 6, tz: str = DEFAULT_TZ) -> DataFrame:
    """Students by registration month, and how many of each cohort uploaded in each of the
    following k months (offset 0 is the registration month)."""
    if not isinstance(k, int) or k < 0:
        raise ValueError("k must be a non-negative integer")
    first, last, lo, _ = month_range(m1, m2, tz)
    _, _, _, end = month_range(first, _shift_month(last, k), tz)
    students = t.users.where(
        (F.col("role") == ROLE_STUDENT) & F.col("created_ms").isNotNull()
    ).select(F.col("user_id").alias("student_id"), local_month("created_ms", tz).alias("cohort")).where(
        F.col("cohort").between(F.lit(first), F.lit(last))
    )
    sizes = students.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    activity = (
        t.submissions.where(
            (F.col("is_uploaded") == 1) & (F.col("upload_ms") >= lo) & (F.col("upload_ms") < end)
            & F.col("student_id").isNotNull()
        )
        .select("student_id", local_month("upload_ms", tz).alias("month"))
        .distinct()
    )
    offset = F.months_between("month", "cohort").cast("int")
    active = (
        activity.join(students, "student_id")
        .select("cohort", offset.alias("month_offset"))
        .where(F.col("month_offset").between(0, k))
        .groupBy("cohort", "month_offset")
        .agg(F.count("*").alias("active"))
    )
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("month_offset"))
    return grid.join(active, ["cohort", "month_offset"], "left").select(
        "cohort", "month_offset", "cohort_size", F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active")
    )


def registrations_by_role_daily(t: Tables, d1, d2, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per local day and role: registrations, and how many are active accounts."""
    days = _whole_days(d1, d2, tz)
    return (
        t.users.where(days.covers_whole_days("created_ms"))
        .groupBy(local_date("created_ms", tz).alias("day"), "role")
        .agg(F.count("*").alias("users"), F.count_if(F.col("status") == 1).alias("active_users"))
    )


def hourly_activity_profile(t: Tables, days: DayRange) -> DataFrame:
    """Uploads by local weekday (1 = Monday) and hour over a range, with distinct students and
    the share of all uploads in range."""
    rows = t.submissions.where((F.col("is_uploaded") == 1) & days.contains("upload_ms"))
    d = local_date("upload_ms", days.tz)
    per_student = rows.groupBy(
        "student_id", iso_weekday(d).alias("weekday"), local_hour("upload_ms", days.tz).alias("hour")
    ).agg(F.count("*").alias("n"))
    out = per_student.groupBy("weekday", "hour").agg(
        F.sum("n").cast("bigint").alias("uploads"), F.count("student_id").alias("students")
    )
    # At most 7 x 24 rows: the total is a window over the whole (tiny) result.
    total = F.sum("uploads").over(Window.partitionBy())
    return out.withColumn("share", (F.col("uploads") / total).cast("double"))


def period_comparison(t: Tables, a: DayRange, b: DayRange) -> DataFrame:
    """Per school with users: uploads and uploading students in ranges A and B, and the
    relative change in uploads."""
    sa = school_submissions(t, a).select(
        "school_id", F.col("submissions").alias("submissions_a"), F.col("submitting_students").alias("students_a"))
    sb = school_submissions(t, b).select(
        "school_id", F.col("submissions").alias("submissions_b"), F.col("submitting_students").alias("students_b"))
    metrics = ["submissions_a", "students_a", "submissions_b", "students_b"]
    summed = _sum_parts([sa, sb], ["school_id"], metrics)
    out = schools_with_users(t).select("school_id").join(summed, "school_id").where(any_nonzero(metrics))
    change = F.when(F.col("submissions_a") != 0,
                    F.lit(100.0) * (F.col("submissions_b") - F.col("submissions_a")) / F.col("submissions_a"))
    return out.select("school_id", *metrics, change.cast("double").alias("change_pct"))


def run_school_usage_daily(spark: SparkSession, data_dir: str, d1=date(2016, 1, 4), d2=date(2016, 1, 31),
                           tz: str = DEFAULT_TZ) -> DataFrame:
    return school_usage_daily(load_tables(spark, data_dir), d1, d2, tz)


def run_school_weekly_trend(spark: SparkSession, data_dir: str, d1=DEFAULT_PERIOD.first,
                            d2=DEFAULT_PERIOD.last, tz: str = DEFAULT_TZ) -> DataFrame:
    return school_weekly_trend(load_tables(spark, data_dir), d1, d2, tz)


def run_area_usage_rollup(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return area_usage_rollup(load_tables(spark, data_dir), days)


def run_top_schools_by_submissions(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD,
                                   k: int = 10) -> DataFrame:
    return top_schools_by_submissions(load_tables(spark, data_dir), days, k)


def run_top_teachers_per_school(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD,
                                k: int = 5) -> DataFrame:
    return top_teachers_per_school(load_tables(spark, data_dir), days, k)


def run_active_students_rolling(spark: SparkSession, data_dir: str, d1=DEFAULT_PERIOD.first,
                                d2=DEFAULT_PERIOD.last, tz: str = DEFAULT_TZ) -> DataFrame:
    return active_students_rolling(load_tables(spark, data_dir), d1, d2, tz)


def run_monthly_active_teachers(spark: SparkSession, data_dir: str, m1=DEFAULT_FIRST_MONTH,
                                m2=DEFAULT_LAST_MONTH, tz: str = DEFAULT_TZ) -> DataFrame:
    return monthly_active_teachers(load_tables(spark, data_dir), m1, m2, tz)


def run_registration_cohort_retention(spark: SparkSession, data_dir: str, m1=DEFAULT_FIRST_MONTH,
                                      m2=DEFAULT_LAST_MONTH, k: int = 6, tz: str = DEFAULT_TZ) -> DataFrame:
    return registration_cohort_retention(load_tables(spark, data_dir), m1, m2, k, tz)


def run_registrations_by_role_daily(spark: SparkSession, data_dir: str, d1=DEFAULT_PERIOD.first,
                                    d2=DEFAULT_PERIOD.last, tz: str = DEFAULT_TZ) -> DataFrame:
    return registrations_by_role_daily(load_tables(spark, data_dir), d1, d2, tz)


def run_hourly_activity_profile(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return hourly_activity_profile(load_tables(spark, data_dir), days)


def run_period_comparison(spark: SparkSession, data_dir: str, a: DayRange = DEFAULT_PERIOD,
                          b: DayRange = DEFAULT_NEXT_PERIOD) -> DataFrame:
    return period_comparison(load_tables(spark, data_dir), a, b)
