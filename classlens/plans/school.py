"""School usage report and the per-school metrics behind it.

Every metric is one row per school. Facts reach a school by different routes: assignments through
their creator, submissions through the student, parents through their linked child, registrations
and activations through the user. Totals therefore need not agree across metrics.

Scale: ``submissions`` is by far the largest table and one assignment may hold a tenth of it, one
school a third of all users. Each metric filters its fact table on raw millisecond literals (pushed
into the Parquet scan), then reduces it to one row per student or creator *before* the join to
``users``. The join input is then bounded by the number of people, not of answers, and the final
per-school aggregation uses only algebraic functions (count, sum), whose map-side partial
aggregation absorbs a hot school.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.text import contains_text, is_no_filter
from classlens.functions.timerange import DayRange
from classlens.operators import metrics as m
from classlens.operators.paging import page
from classlens.plans.settings import DEFAULT_PERIOD
from classlens.sources.schemas import ROLE_PARENT, ROLE_STUDENT, ROLE_TEACHER
from classlens.sources.tables import Tables, load_tables

REPORT_METRICS = [
    "teachers_activated", "students_activated", "parents_activated", "registrations",
    "assigning_teachers", "assigned_seats", "submissions", "submitting_students", "graded",
    "graded_students", "active_students", "student_usage", "active_teachers", "teacher_usage",
]
REPORT_COLUMNS = ["province_id", "city_id", "school_id"] + REPORT_METRICS


def _restrict(df: DataFrame, school_ids: Sequence[int] | None) -> DataFrame:
    """Keep non-null schools, and only those listed when a list is given (empty list: none)."""
    df = df.where(F.col("school_id").isNotNull())
    if school_ids is None:
        return df
    ids = list(school_ids)
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col("school_id").isin(ids))


def _user_school(t: Tables, key: str) -> DataFrame:
    return t.users.select(F.col("user_id").alias(key), "school_id")


def schools_with_users(t: Tables) -> DataFrame:
    """Schools with at least one user of any role, status or registration date."""
    users = t.users.select("school_id").where(F.col("school_id").isNotNull())
    return t.schools.join(users, "school_id", "left_semi").select("province_id", "city_id", "school_id")


def school_assignments(t: Tables, days: DayRange, school_ids: Sequence[int] | None = None) -> DataFrame:
    """Per creator's school: distinct creators of assignments created in range and their seats."""
    per_creator = (
        t.assignments.where(days.contains("created_ms") & F.col("creator_id").isNotNull())
        .groupBy("creator_id")
        .agg(F.sum("member_total").alias("seats"))
    )
    joined = per_creator.join(_user_school(t, "creator_id"), "creator_id")
    return (
        _restrict(joined, school_ids)
        .groupBy("school_id")
        .agg(F.count("*").alias("assigning_teachers"), F.sum("seats").alias("assigned_seats"))
    )


def school_submissions(t: Tables, days: DayRange, school_ids: Sequence[int] | None = None) -> DataFrame:
    """Per student's school: uploaded answers in range and distinct uploading students."""
    per_student = (
        t.submissions.where(
            (F.col("is_uploaded") == 1) & days.contains("upload_ms") & F.col("student_id").isNotNull()
        )
        .groupBy("student_id")
        .agg(F.count("*").alias("n"))
    )
    joined = per_student.join(_user_school(t, "student_id"), "student_id")
    return (
        _restrict(joined, school_ids)
        .groupBy("school_id")
        .agg(F.sum("n").alias("submissions"), F.count("*").alias("submitting_students"))
    )


def school_grading(t: Tables, days: DayRange, school_ids: Sequence[int] | None = None) -> DataFrame:
    """Per student's school: uploaded answers graded in range, and distinct students graded.

    Uploaded answers whose check time is in range but are not graded still create the school's
    row (with zeros); the usage report relies on that row existing.
    """
    per_student = (
        t.submissions.where(
            (F.col("is_uploaded") == 1) & days.contains("check_ms") & F.col("student_id").isNotNull()
        )
        .groupBy("student_id")
        .agg(F.count_if(F.col("is_checked") == 1).alias("g"))
    )
    joined = per_student.join(_user_school(t, "student_id"), "student_id")
    return (
        _restrict(joined, school_ids)
        .groupBy("school_id")
        .agg(F.sum("g").alias("graded"), F.count_if(F.col("g") > 0).alias("graded_students"))
    )


def school_upload_activity(t: Tables, days: DayRange) -> DataFrame:
    """Uploads and grading per student's school in one pass over submissions.

    Gives the columns of ``school_submissions`` and ``school_grading`` together, plus
    ``grading_rows``: uploaded answers with a check time in range, graded or not, whose presence
    is what makes a school's grading row exist.
    """
    up_in = days.contains("upload_ms")
    check_in = days.contains("check_ms")
    per_student = (
        t.submissions.where(
            (F.col("is_uploaded") == 1) & F.col("student_id").isNotNull() & (up_in | check_in)
        )
        .groupBy("student_id")
        .agg(
            F.count_if(up_in).alias("up"),
            F.count_if(check_in).alias("chk"),
            F.count_if(check_in & (F.col("is_checked") == 1)).alias("g"),
        )
    )
    return (
        per_student.join(_user_school(t, "student_id"), "student_id")
        .where(F.col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(
            F.sum("up").alias("submissions"),
            F.count_if(F.col("up") > 0).alias("submitting_students"),
            F.sum("g").alias("graded"),
            F.count_if(F.col("g") > 0).alias("graded_students"),
            F.sum("chk").alias("grading_rows"),
        )
    )


def child_by_phone(t: Tables) -> DataFrame:
    """For each student phone value: the least-id student holding it, that child's school, and
    how many students hold it. One row per phone, so a common placeholder number cannot multiply
    rows in a later join."""
    students = t.users.where((F.col("role") == ROLE_STUDENT) & F.col("phone").isNotNull())
    return students.groupBy("phone").agg(
        F.min(F.struct("user_id", "school_id")).alias("first"),
        F.count("*").alias("candidates"),
    ).select(
        "phone",
        F.col("first.user_id").alias("child_id"),
        F.col("first.school_id").alias("child_school_id"),
        "candidates",
    )


def school_parent_activations(
    t: Tables, days: DayRange, school_ids: Sequence[int] | None = None
) -> DataFrame:
    """Active parents registered in range, credited to the school of their linked child."""
    parents = (
        t.users.where(
            (F.col("role") == ROLE_PARENT)
            & (F.col("status") == 1)
            & days.contains("created_ms")
            & F.col("phone_reg").isNotNull()
        )
        .groupBy(F.col("phone_reg").alias("phone"))
        .agg(F.count("*").alias("n"))
    )
    joined = parents.join(child_by_phone(t), "phone").withColumnRenamed("child_school_id", "school_id")
    return (
        _restrict(joined, school_ids)
        .groupBy("school_id")
        .agg(F.sum("n").alias("parents_activated"))
    )


def school_registrations(t: Tables, days: DayRange, school_ids: Sequence[int] | None = None) -> DataFrame:
    """Users of any role or status registered in range, per school."""
    users = t.users.where(days.contains("created_ms"))
    return _restrict(users, school_ids).groupBy("school_id").agg(F.count("*").alias("registrations"))


def school_activations(t: Tables, days: DayRange, school_ids: Sequence[int] | None = None) -> DataFrame:
    """Teachers and students with a first client use in range, each user counted once."""
    activated = t.activations.where(days.contains("first_ms")).select("user_id").distinct()
    users = t.users.select("user_id", "school_id", "role").join(activated, "user_id", "left_semi")
    return (
        _restrict(users, school_ids)
        .groupBy("school_id")
        .agg(
            F.count_if(F.col("role") == ROLE_TEACHER).alias("teachers_activated"),
            F.count_if(F.col("role") == ROLE_STUDENT).alias("students_activated"),
        )
    )


def school_active_teachers(t: Tables, days: DayRange) -> DataFrame:
    """Distinct creators, per creator's school (null school is a group), of assignments created in
    range or with an uploaded answer in range that was graded at any time. Role is not tested."""
    graded_ids = (
        t.submissions.where(
            (F.col("is_uploaded") == 1)
            & days.contains("upload_ms")
            & (F.col("is_checked") == 1)
            & (F.col("check_ms") > 0)
        )
        .select("assignment_id")
        .distinct()
        .withColumn("graded_in_range", F.lit(True))
    )
    qualifying = (
        t.assignments.select("assignment_id", "creator_id", "created_ms")
        .join(graded_ids, "assignment_id", "left")
        .where(days.contains("created_ms") | F.coalesce(F.col("graded_in_range"), F.lit(False)))
    )
    creators = qualifying.select("creator_id").where(F.col("creator_id").isNotNull()).distinct()
    return (
        creators.join(_user_school(t, "creator_id"), "creator_id")
        .groupBy("school_id")
        .agg(F.count("*").alias("active_teachers"))
    )


def school_search(
    t: Tables, province: str | None = None, city: str | None = None, school: str | None = None
) -> DataFrame:
    """Schools whose province name, city name and school name contain the given texts.

    A text that is null, '' or '0' is no filter. Matching is literal and case-insensitive.
    """
    schools = t.schools
    for text, id_col in ((province, "province_id"), (city, "city_id")):
        if not is_no_filter(text):
            areas = t.areas.where(contains_text("area_name", text)).select(F.col("area_id").alias(id_col))
            schools = schools.join(areas, id_col, "left_semi")
    if not is_no_filter(school):
        schools = schools.where(contains_text("school_name", school))
    return schools.select("school_id", "school_name", "province_id", "city_id")


def _empty(spark: SparkSession, columns: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    types = types or {}
    ddl = ", ".join(f"`{c}` {types.get(c, 'bigint')}" for c in columns)
    return spark.createDataFrame([], ddl)


def school_usage_report(
    t: Tables,
    days: DayRange,
    province: str | None = None,
    city: str | None = None,
    school: str | None = None,
) -> DataFrame:
    """Per-school adoption and homework report over a date range.

    One row per school that has users and passes the name filters, with 14 metrics. Rows whose
    metrics are all zero are dropped. A missing bound gives an empty report with the full schema.
    """
    for text in (province, city, school):
        is_no_filter(text)
    if days.is_empty:
        return _empty(t.schools.sparkSession, REPORT_COLUMNS)
    base = schools_with_users(t)
    if not all(is_no_filter(x) for x in (province, city, school)):
        base = base.join(school_search(t, province, city, school).select("school_id"), "school_id", "left_semi")

    parts = [
        ("act", school_activations(t, days)),
        ("par", school_parent_activations(t, days)),
        ("reg", school_registrations(t, days)),
        ("asg", school_assignments(t, days)),
        ("work", school_upload_activity(t, days)),
        ("tch", school_active_teachers(t, days)),
    ]
    joined = base
    for name, metric in parts:
        joined = m.attach(joined, metric, ["school_id"], name)

    seats = F.when(m.is_matched("asg"), F.col("assigned_seats")).otherwise(F.lit(0).cast("bigint"))
    graded = m.zero_fill("graded")
    submissions = m.zero_fill("submissions")
    submitting = m.zero_fill("submitting_students")
    has_grading_row = F.coalesce(F.col("grading_rows"), F.lit(0)) > 0
    teacher_usage = F.when(
        has_grading_row, F.coalesce(F.col("assigned_seats"), F.lit(0)) + F.col("graded")
    ).otherwise(F.lit(0)).cast("bigint")
    report = joined.select(
        "province_id",
        "city_id",
        "school_id",
        m.zero_fill("teachers_activated"),
        m.zero_fill("students_activated"),
        m.zero_fill("parents_activated"),
        m.zero_fill("registrations"),
        m.zero_fill("assigning_teachers"),
        seats.alias("assigned_seats"),
        submissions,
        submitting,
        graded,
        m.zero_fill("graded_students"),
        m.zero_fill("submitting_students").alias("active_students"),
        m.zero_fill("submissions").alias("student_usage"),
        m.zero_fill("active_teachers"),
        teacher_usage.alias("teacher_usage"),
    )
    return report.where(m.any_nonzero(REPORT_METRICS))


def school_usage_report_page(
    t: Tables,
    days: DayRange,
    sort_by: str = "school_id",
    descending: bool = False,
    number: int = 1,
    size: int = 50,
    province: str | None = None,
    city: str | None = None,
    school: str | None = None,
) -> DataFrame:
    """One sorted page of the school usage report, with each row's 1-based position."""
    if sort_by not in REPORT_COLUMNS:
        raise ValueError(f"cannot sort the school report on {sort_by!r}")
    report = school_usage_report(t, days, province, city, school)
    return page(report, sort_by, ["school_id"], descending, number, size)


# Jobs over a folder of source tables, with the default reporting period.


def run_schools_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return schools_with_users(load_tables(spark, data_dir))


def run_school_assignments(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return school_assignments(load_tables(spark, data_dir), days)


def run_school_submissions(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return school_submissions(load_tables(spark, data_dir), days)


def run_school_grading(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return school_grading(load_tables(spark, data_dir), days)


def run_school_parent_activations(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD
) -> DataFrame:
    return school_parent_activations(load_tables(spark, data_dir), days)


def run_school_upload_activity(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return school_upload_activity(load_tables(spark, data_dir), days)


def run_school_registrations(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return school_registrations(load_tables(spark, data_dir), days)


def run_school_activations(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return school_activations(load_tables(spark, data_dir), days)


def run_school_active_teachers(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD
) -> DataFrame:
    return school_active_teachers(load_tables(spark, data_dir), days)


def run_school_search(spark: SparkSession, data_dir: str, province: str | None = None,
                      city: str | None = None, school: str | None = None) -> DataFrame:
    return school_search(load_tables(spark, data_dir), province, city, school)


def run_school_usage_report(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD,
    province: str | None = None, city: str | None = None, school: str | None = None,
) -> DataFrame:
    return school_usage_report(load_tables(spark, data_dir), days, province, city, school)


def run_school_usage_report_page(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD,
    sort_by: str = "submissions", descending: bool = True, number: int = 1, size: int = 50,
) -> DataFrame:
    return school_usage_report_page(load_tables(spark, data_dir), days, sort_by, descending, number, size)
