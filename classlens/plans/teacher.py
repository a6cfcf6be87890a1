"""Teacher-and-class homework report and the per-pair metrics behind it.

The grain is (teacher_id, class_id), where teacher_id is the assignment's creator. A null creator
is a real group value: null matches null when metrics are attached.

Scale: answers are first reduced per assignment (or per assignment and student, for distinct
counts) and only then joined to ``assignments``. The platform-wide assignment that receives a tenth
of all answers collapses to one row in map-side partial aggregation, so the join never sees the hot
key with more than one row per student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.text import contains_text
from classlens.functions.timerange import DayRange
from classlens.operators import metrics as m
from classlens.operators.heavy_keys import heavy_keys, join_spread
from classlens.operators.paging import first_rows, page
from classlens.operators.stored_pages import store_sorted, stored_page
from classlens.plans.school import _empty
from classlens.plans.settings import DEFAULT_PERIOD
from classlens.sources.tables import Tables, load_tables
from classlens.sources.workspace import fresh_path

PAIR = ["teacher_id", "class_id"]
REPORT_COLUMNS = [
    "province_id", "city_id", "school_id", "teacher_id", "phone", "grade_id", "class_id", "subject_id",
    "assignments", "submissions", "graded", "graded_students", "platform_assignments",
]
TESTED_METRICS = ["assignments", "submissions", "graded", "graded_students"]


def _assignment_pairs(t: Tables) -> DataFrame:
    return t.assignments.select("assignment_id", F.col("creator_id").alias("teacher_id"), "class_id")


def active_teacher_classes(t: Tables, days: DayRange) -> DataFrame:
    """Pairs with an assignment created in range or an upload received in range, with the class's
    grade, school and area. Pairs whose class or school is unknown are dropped."""
    created = t.assignments.where(days.contains("created_ms")).select(
        F.col("creator_id").alias("teacher_id"), "class_id"
    )
    uploaded_ids = (
        t.submissions.where((F.col("is_uploaded") == 1) & days.contains("upload_ms"))
        .select("assignment_id")
        .distinct()
    )
    received = _assignment_pairs(t).join(uploaded_ids, "assignment_id", "left_semi").select(*PAIR)
    pairs = created.unionByName(received).distinct()
    classes = t.classes.select("class_id", "grade_id", "school_id")
    schools = t.schools.select("school_id", "province_id", "city_id")
    return (
        pairs.join(classes, "class_id")
        .join(schools, "school_id")
        .select("teacher_id", "class_id", "grade_id", "school_id", "province_id", "city_id")
    )


def class_assignments(t: Tables, days: DayRange) -> DataFrame:
    """Per (creator, class): assignments created in range, how many use platform content, and the
    class's grade."""
    platform = (
        t.homeworks.where(F.col("platform_id") > 0)
        .select("homework_id")
        .distinct()
        .withColumn("is_platform", F.lit(1))
    )
    counts = (
        t.assignments.where(days.contains("created_ms"))
        .select(F.col("creator_id").alias("teacher_id"), "class_id", "homework_id")
        .join(platform, "homework_id", "left")
        .groupBy(*PAIR)
        .agg(F.count("*").alias("assignments"), F.count("is_platform").alias("platform_assignments"))
    )
    grades = t.classes.select("class_id", "grade_id")
    return counts.join(grades, "class_id", "left").select(
        "teacher_id", "class_id", "assignments", "platform_assignments", "grade_id"
    )


def _by_assignment_pair(per_assignment: DataFrame, t: Tables) -> DataFrame:
    """Attach the assignment's (creator, class); unknown assignments fall into (null, null)."""
    return per_assignment.join(_assignment_pairs(t), "assignment_id", "left")


def class_submissions(t: Tables, days: DayRange) -> DataFrame:
    """Per (creator, class) of the assignment: uploaded answers received in range."""
    per_assignment = (
        t.submissions.where((F.col("is_uploaded") == 1) & days.contains("upload_ms"))
        .groupBy("assignment_id")
        .agg(F.count("student_id").alias("n"))
    )
    return (
        _by_assignment_pair(per_assignment, t)
        .groupBy(*PAIR)
        .agg(F.sum("n").alias("submissions"))
    )


def class_grading(t: Tables, days: DayRange) -> DataFrame:
    """Per (creator, class) of the assignment: answers graded in range, uploaded or not, and the
    distinct students graded. Groups whose answers in range are all ungraded show zeros."""
    rows = t.submissions.where(days.contains("check_ms"))
    per_student = rows.groupBy("assignment_id", "student_id").agg(F.count_if(F.col("is_checked") == 1).alias("g"))
    # The platform-wide assignment keeps a row per student here, so its rows are dealt over many tasks.
    heavy = heavy_keys(rows, "assignment_id")
    per_pair_student = (
        join_spread(per_student, _assignment_pairs(t), "assignment_id", heavy, spread_by="student_id")
        .groupBy("teacher_id", "class_id", "student_id")
        .agg(F.sum("g").alias("g"))
    )
    return per_pair_student.groupBy(*PAIR).agg(
        F.sum("g").alias("graded"),
        F.count_if((F.col("g") > 0) & F.col("student_id").isNotNull()).alias("graded_students"),
    )


def teacher_profiles(t: Tables, days: DayRange) -> DataFrame:
    """Bound phone and subject of each teacher of the active pairs (null teacher included).
    An unknown teacher gets phone '' and a null subject; a known teacher's nulls are kept."""
    teachers = active_teacher_classes(t, days).select("teacher_id").distinct()
    users = t.users.select(F.col("user_id").alias("teacher_id"), "bind_phone", "subject_id")
    joined = m.attach(teachers, users, ["teacher_id"], "user")
    return joined.select(
        "teacher_id",
        F.when(m.is_matched("user"), F.col("bind_phone")).otherwise(F.lit("")).alias("phone"),
        "subject_id",
    )


def teacher_class_report(t: Tables, days: DayRange) -> DataFrame:
    """Per teacher-and-class homework report over a date range.

    Starts from the active pairs, attaches assignment, upload and grading counts matching null
    teachers with null teachers, adds the teacher's phone and subject, and drops rows whose four
    tested counts are all zero. A pair whose only activity in range is grading is absent.
    """
    if days.is_empty:
        return _empty(t.users.sparkSession, REPORT_COLUMNS, {"phone": "string"})
    pairs = active_teacher_classes(t, days)
    joined = pairs
    for name, metric in (
        ("asg", class_assignments(t, days).drop("grade_id")),
        ("sub", class_submissions(t, days)),
        ("grd", class_grading(t, days)),
    ):
        joined = m.attach(joined, metric, PAIR, name, null_safe_keys=["teacher_id"])
    profiles = teacher_profiles(t, days)
    joined = m.attach(joined, profiles, ["teacher_id"], "prof", null_safe_keys=["teacher_id"])
    report = joined.select(
        "province_id", "city_id", "school_id", "teacher_id", "phone", "grade_id", "class_id",
        "subject_id",
        m.zero_fill("assignments"),
        m.zero_fill("submissions"),
        m.zero_fill("graded"),
        m.zero_fill("graded_students"),
        m.zero_fill("platform_assignments"),
    )
    return report.where(m.any_nonzero(TESTED_METRICS))


def teacher_class_report_page(
    t: Tables, days: DayRange, sort_by: str = "teacher_id", descending: bool = False,
    number: int = 1, size: int = 50,
) -> DataFrame:
    """One sorted page of the teacher-class report, with each row's 1-based position."""
    if sort_by not in REPORT_COLUMNS:
        raise ValueError(f"cannot sort the teacher-class report on {sort_by!r}")
    return page(teacher_class_report(t, days), sort_by, PAIR, descending, number, size)


def teacher_class_report_by_teacher(t: Tables, days: DayRange, text: str | None) -> DataFrame:
    """The report narrowed to teachers whose name contains ``text`` (trimmed; literal,
    case-insensitive). No text, or only white space, leaves the report whole."""
    if text is not None and not isinstance(text, str):
        raise TypeError("teacher name text must be a string")
    report = teacher_class_report(t, days)
    needle = None if text is None else text.strip()
    if not needle:
        return report
    teachers = t.users.where(contains_text("name", needle)).select(F.col("user_id").alias("teacher_id"))
    return report.join(teachers, "teacher_id", "left_semi").select(*REPORT_COLUMNS)


def teacher_class_report_limited(t: Tables, days: DayRange, n: int = 20000) -> DataFrame:
    """The first ``n`` report rows by teacher (nulls first) then class."""
    return first_rows(teacher_class_report(t, days), PAIR, n)


def run_active_teacher_classes(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return active_teacher_classes(load_tables(spark, data_dir), days)


def run_class_assignments(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return class_assignments(load_tables(spark, data_dir), days)


def run_class_submissions(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return class_submissions(load_tables(spark, data_dir), days)


def run_class_grading(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return class_grading(load_tables(spark, data_dir), days)


def run_teacher_profiles(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return teacher_profiles(load_tables(spark, data_dir), days)


def run_teacher_class_report(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return teacher_class_report(load_tables(spark, data_dir), days)


def run_teacher_class_report_page(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD,
    sort_by: str = "submissions", descending: bool = True, number: int = 1, size: int = 50,
) -> DataFrame:
    return teacher_class_report_page(load_tables(spark, data_dir), days, sort_by, descending, number, size)


def run_teacher_class_report_stored_page(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD,
    sort_by: str = "submissions", descending: bool = True, number: int = 5, size: int = 50,
) -> DataFrame:
    """Store the report in its sorted order, then read one page of what is stored."""
    path = fresh_path(spark, "teacher-class-report")
    store_sorted(teacher_class_report(load_tables(spark, data_dir), days), path, sort_by, PAIR, descending)
    return stored_page(spark, path, number, size)


def run_teacher_class_report_by_teacher(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD, text: str = "王"
) -> DataFrame:
    return teacher_class_report_by_teacher(load_tables(spark, data_dir), days, text)


def run_teacher_class_report_limited(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD, n: int = 20000
) -> DataFrame:
    return teacher_class_report_limited(load_tables(spark, data_dir), days, n)
