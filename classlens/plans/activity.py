"""Engagement metrics of teachers, students, classes, assignments and content over a date range.

Common shape: the answer table is filtered on raw millisecond literals, reduced to one row per
(assignment, student) or per student with conditional counts, and only then joined to the
dimension it is reported by. Where one result combines independently computed parts (for
example assignments created and answers received per teacher), the parts are stacked with
``unionByName`` and summed per key rather than full-outer-joined, so null keys group naturally.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.timerange import (
    MS_PER_DAY,
    MS_PER_HOUR,
    DayRange,
    as_month,
    check_zone,
    local_datetime_ms,
    local_midnight_ms,
    local_month,
)
from classlens.operators.metrics import any_nonzero
from classlens.operators.quantiles import exact_quantiles
from classlens.plans.school import school_assignments, school_submissions, schools_with_users
from classlens.plans.settings import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH, DEFAULT_PERIOD, DEFAULT_TZ
from classlens.sources.schemas import ROLE_STUDENT
from classlens.sources.tables import Tables, load_tables

WEEK_MS = 7 * MS_PER_DAY
# Quantile search works on values in ms; one-minute buckets bound the exact ranking step.
QUANTILE_BUCKET_MS = 60_000


def _uploaded_in(days: DayRange) -> F.Column:
    return (F.col("is_uploaded") == 1) & days.contains("upload_ms")


def _graded_in(days: DayRange) -> F.Column:
    return (F.col("is_checked") == 1) & days.contains("check_ms")


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _sum_parts(parts: list[DataFrame], keys: list[str], metrics: list[str]) -> DataFrame:
    """Stack partial per-key tables (missing metrics as 0) and sum them per key."""
    stacked = None
    for p in parts:
        for c in metrics:
            if c not in p.columns:
                p = p.withColumn(c, F.lit(0).cast("bigint"))
        p = p.select(*keys, *metrics)
        stacked = p if stacked is None else stacked.unionByName(p)
    return stacked.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in metrics])


def teacher_usage_summary(t: Tables, days: DayRange) -> DataFrame:
    """Per teacher over all their classes: assignments created, classes reached, uploads
    received and answers graded in range, and distinct students graded."""
    created = (
        t.assignments.where(days.contains("created_ms") & F.col("creator_id").isNotNull())
        .groupBy(F.col("creator_id").alias("teacher_id"))
        .agg(F.count("*").alias("assignments"), F.count_distinct("class_id").alias("classes"))
    )
    per_student = (
        t.submissions.where(_uploaded_in(days) | _graded_in(days))
        .groupBy("assignment_id", "student_id")
        .agg(
            F.count_if(_uploaded_in(days) & F.col("student_id").isNotNull()).alias("up"),
            F.count_if(_graded_in(days)).alias("g"),
        )
    )
    owners = t.assignments.where(F.col("creator_id").isNotNull()).select(
        "assignment_id", F.col("creator_id").alias("teacher_id")
    )
    received = (
        per_student.join(owners, "assignment_id")
        .groupBy("teacher_id", "student_id")
        .agg(F.sum("up").alias("up"), F.sum("g").alias("g"))
        .groupBy("teacher_id")
        .agg(
            F.sum("up").alias("submissions"),
            F.sum("g").alias("graded"),
            F.count_if((F.col("g") > 0) & F.col("student_id").isNotNull()).alias("graded_students"),
        )
    )
    metrics = ["assignments", "classes", "submissions", "graded", "graded_students"]
    summed = _sum_parts([created, received], ["teacher_id"], metrics).where(any_nonzero(metrics))
    schools = t.users.select(F.col("user_id").alias("teacher_id"), "school_id")
    return summed.join(schools, "teacher_id", "left").select("teacher_id", "school_id", *metrics)


def student_homework_summary(t: Tables, days: DayRange) -> DataFrame:
    """Per student: assignments handed to their classes in range, and how many of them they
    uploaded and had graded in range.

    An assignment belongs to one class, so a student's distinct assignments are the sum of
    per-class counts over the student's distinct classes; no student-by-assignment pairs are built.
    """
    per_class = (
        t.assignments.where(days.contains("created_ms") & F.col("class_id").isNotNull())
        .groupBy("class_id")
        .agg(F.count_distinct("assignment_id").alias("n"))
    )
    assigned = (
        t.class_members.select(F.col("user_id").alias("student_id"), "class_id")
        .distinct()
        .join(per_class, "class_id")
        .groupBy("student_id")
        .agg(F.sum("n").alias("assigned"))
    )
    worked = (
        t.submissions.where((_uploaded_in(days) | _graded_in(days)) & F.col("assignment_id").isNotNull())
        .groupBy("student_id", "assignment_id")
        .agg(F.max(_uploaded_in(days).cast("int")).alias("u"), F.max(_graded_in(days).cast("int")).alias("g"))
        .groupBy("student_id")
        .agg(F.count_if(F.col("u") == 1).alias("uploaded"), F.count_if(F.col("g") == 1).alias("graded"))
    )
    metrics = ["assigned", "uploaded", "graded"]
    summed = _sum_parts([assigned, worked], ["student_id"], metrics)
    students = t.users.where(F.col("role") == ROLE_STUDENT).select(F.col("user_id").alias("student_id"), "school_id")
    return (
        students.join(summed, "student_id")
        .where(any_nonzero(metrics))
        .select("student_id", "school_id", *metrics)
    )


def school_usage_by_grade(t: Tables, days: DayRange) -> DataFrame:
    """Per school and grade of the assignment's class: uploads, uploading students and graded
    answers in range."""
    per_student = (
        t.submissions.where(_uploaded_in(days) | _graded_in(days))
        .groupBy("assignment_id", "student_id")
        .agg(F.count_if(_uploaded_in(days)).alias("up"), F.count_if(_graded_in(days)).alias("g"))
    )
    grades = t.assignments.select("assignment_id", "class_id").join(
        t.classes.select("class_id", "school_id", "grade_id"), "class_id"
    )
    out = (
        per_student.join(grades, "assignment_id")
        .groupBy("school_id", "grade_id", "student_id")
        .agg(F.sum("up").alias("up"), F.sum("g").alias("g"))
        .groupBy("school_id", "grade_id")
        .agg(
            F.sum("up").cast("bigint").alias("uploads"),
            F.count_if((F.col("up") > 0) & F.col("student_id").isNotNull()).alias("uploaders"),
            F.sum("g").cast("bigint").alias("graded"),
        )
    )
    return out.where(any_nonzero(["uploads", "uploaders", "graded"]))


def subject_usage(t: Tables, days: DayRange) -> DataFrame:
    """Per teacher subject (null included): assignments created, their distinct creators, and
    uploads received in range."""
    subjects = t.users.select(F.col("user_id").alias("creator_id"), "subject_id")
    assignments = t.assignments.select("assignment_id", "creator_id", "created_ms").join(
        subjects, "creator_id", "left"
    )
    created = (
        assignments.where(days.contains("created_ms"))
        .groupBy("subject_id")
        .agg(F.count("*").alias("assignments"), F.count_distinct("creator_id").alias("teachers"))
    )
    uploads = (
        t.submissions.where(_uploaded_in(days))
        .groupBy("assignment_id")
        .agg(F.count("*").alias("n"))
        .join(assignments.select("assignment_id", "subject_id"), "assignment_id")
        .groupBy("subject_id")
        .agg(F.sum("n").alias("uploads"))
    )
    metrics = ["assignments", "teachers", "uploads"]
    return _sum_parts([created, uploads], ["subject_id"], metrics).where(any_nonzero(metrics))


def student_engagement_funnel(t: Tables, days: DayRange) -> DataFrame:
    """Per school: students registered in range, and how many of them ever activated a client,
    uploaded work and were graded."""
    registered = t.users.where(
        (F.col("role") == ROLE_STUDENT) & F.col("school_id").isNotNull() & days.contains("created_ms")
    ).select("user_id", "school_id")
    activated = t.activations.select("user_id").distinct().withColumn("a", F.lit(1))
    worked = (
        t.submissions.where((F.col("is_uploaded") == 1) | (F.col("is_checked") == 1))
        .groupBy(F.col("student_id").alias("user_id"))
        .agg(
            F.max((F.col("is_uploaded") == 1).cast("int")).alias("u"),
            F.max((F.col("is_checked") == 1).cast("int")).alias("g"),
        )
    )
    return (
        registered.join(activated, "user_id", "left")
        .join(worked, "user_id", "left")
        .groupBy("school_id")
        .agg(
            F.count("*").alias("registered"),
            F.count("a").alias("activated"),
            F.count_if(F.col("u") == 1).alias("uploaded"),
            F.count_if(F.col("g") == 1).alias("graded"),
        )
    )


def platform_content_usage(t: Tables, days: DayRange) -> DataFrame:
    """Per platform content item: its homeworks, assignments of them created in range, the
    classes and schools they reached, and uploads received in range."""
    homeworks = t.homeworks.where(F.col("platform_id") > 0).select("homework_id", "platform_id")
    base = homeworks.groupBy("platform_id").agg(F.count("*").alias("homeworks"))
    assigned = t.assignments.where(days.contains("created_ms")).select(
        "assignment_id", "homework_id", "class_id"
    ).join(homeworks, "homework_id")
    reach = assigned.groupBy("platform_id").agg(
        F.count("*").alias("assignments"), F.count_distinct("class_id").alias("classes")
    )
    schools = (
        assigned.select("platform_id", "class_id")
        .distinct()
        .join(t.classes.select("class_id", "school_id"), "class_id")
        .groupBy("platform_id")
        .agg(F.count_distinct("school_id").alias("schools"))
    )
    uploads = (
        t.submissions.where(_uploaded_in(days))
        .groupBy("assignment_id")
        .agg(F.count("*").alias("n"))
        .join(assigned.select("assignment_id", "platform_id"), "assignment_id")
        .groupBy("platform_id")
        .agg(F.sum("n").alias("uploads"))
    )
    out = base.join(reach, "platform_id", "left").join(schools, "platform_id", "left").join(
        uploads, "platform_id", "left"
    )
    return out.select("platform_id", "homeworks", _zero("assignments"), _zero("classes"), _zero("schools"),
                      _zero("uploads"))


def normalized_client(c: F.Column) -> F.Column:
    """Client name without surrounding white space of any kind, in lower case; null becomes 'unknown'."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.coalesce(F.lower(trimmed), F.lit("unknown"))


def month_range(m1, m2, tz: str) -> tuple[date, date, int, int]:
    first, last = as_month(m1, "m1"), as_month(m2, "m2")
    if first is None or last is None:
        raise ValueError("both months are needed")
    after = date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    return first, last, local_midnight_ms(first, tz), local_midnight_ms(after, tz)


def activation_by_client(t: Tables, m1, m2, tz: str = DEFAULT_TZ) -> DataFrame:
    """Monthly first activations per normalized client type: distinct users and rows."""
    check_zone(tz)
    _, _, lo, end = month_range(m1, m2, tz)
    rows = t.activations.where((F.col("first_ms") >= lo) & (F.col("first_ms") < end))
    return (
        rows.groupBy(normalized_client(F.col("client")).alias("client"), local_month("first_ms", tz).alias("month"))
        .agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("rows"))
        .where(F.col("users") > 0)
    )


def time_to_first_upload(t: Tables, days: DayRange) -> DataFrame:
    """Per school: students registered in range, how many uploaded work after registering, how
    many within 7 days, and the exact median delay in days."""
    students = t.users.where(
        (F.col("role") == ROLE_STUDENT) & F.col("school_id").isNotNull() & days.contains("created_ms")
    ).select(F.col("user_id").alias("student_id"), "school_id", "created_ms")
    uploads = t.submissions.where((F.col("is_uploaded") == 1) & F.col("student_id").isNotNull()).select(
        "student_id", "upload_ms"
    )
    first = (
        uploads.join(students.select("student_id", "created_ms"), "student_id")
        .where(F.col("upload_ms") >= F.col("created_ms"))
        .groupBy("student_id")
        .agg(F.min("upload_ms").alias("first_upload"))
    )
    per_student = students.join(first, "student_id", "left").withColumn(
        "delay", F.col("first_upload") - F.col("created_ms")
    )
    counts = per_student.groupBy("school_id").agg(
        F.count("*").alias("students"),
        F.count("first_upload").alias("uploaded"),
        F.count_if(F.col("delay") <= WEEK_MS).alias("within_7_days"),
    )
    medians = exact_quantiles(
        per_student.where(F.col("delay").isNotNull()).withColumn("w", F.lit(1)),
        ["school_id"], "delay", "w", {"median_ms": 0.5}, QUANTILE_BUCKET_MS,
    )
    return counts.join(medians, "school_id", "left").select(
        "school_id", "students", "uploaded", "within_7_days",
        (F.col("median_ms") / F.lit(float(MS_PER_DAY))).alias("median_days"),
    )


def assignment_completion(t: Tables, days: DayRange) -> DataFrame:
    """Per assignment created in range: uploads at any time, distinct uploaders and students
    graded, and uploaders per seat handed out."""
    up = F.col("is_uploaded") == 1
    checked = F.col("is_checked") == 1
    per_assignment = (
        t.submissions.where(up | checked)
        .groupBy("assignment_id", "student_id")
        .agg(F.count_if(up).alias("u"), F.max(checked.cast("int")).alias("g"))
        .groupBy("assignment_id")
        .agg(
            F.sum("u").alias("uploads"),
            F.count_if((F.col("u") > 0) & F.col("student_id").isNotNull()).alias("uploaders"),
            F.count_if((F.col("g") == 1) & F.col("student_id").isNotNull()).alias("graded_students"),
        )
    )
    created = t.assignments.where(days.contains("created_ms")).select("assignment_id", "class_id", "member_total")
    out = created.join(per_assignment, "assignment_id", "left")
    completion = F.when(
        F.col("member_total").isNotNull() & (F.col("member_total") != 0),
        F.coalesce(F.col("uploaders"), F.lit(0)) / F.col("member_total"),
    )
    return out.select("assignment_id", "class_id", "member_total", _zero("uploads"), _zero("uploaders"),
                      _zero("graded_students"), completion.cast("double").alias("completion"))


def class_submission_rate(t: Tables, days: DayRange) -> DataFrame:
    """Per class with assignments created in range: student members, assignments, expected
    answers (students x assignments), answered pairs and the rate."""
    students = t.users.where(F.col("role") == ROLE_STUDENT).select("user_id")
    members = t.class_members.join(students, "user_id", "left_semi").select("user_id", "class_id").distinct()
    created = t.assignments.where(days.contains("created_ms") & F.col("class_id").isNotNull()).select(
        "assignment_id", "class_id"
    )
    answered = (
        t.submissions.where(F.col("is_uploaded") == 1)
        .select(F.col("student_id").alias("user_id"), "assignment_id")
        .distinct()
        .join(created, "assignment_id")
        .join(members, ["user_id", "class_id"], "left_semi")
        .groupBy("class_id")
        .agg(F.count("*").alias("uploaded"))
    )
    n_students = members.groupBy("class_id").agg(F.count("*").alias("students"))
    n_assignments = created.groupBy("class_id").agg(F.count("*").alias("assignments"))
    out = (
        t.classes.select("class_id", "school_id")
        .join(n_assignments, "class_id")
        .join(n_students, "class_id", "left")
        .join(answered, "class_id", "left")
        .select(
            "class_id", "school_id",
            F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("students"),
            "assignments",
            F.coalesce(F.col("uploaded"), F.lit(0)).cast("bigint").alias("uploaded"),
        )
        .withColumn("expected", F.col("students") * F.col("assignments"))
    )
    rate = F.when(F.col("expected") != 0, F.col("uploaded") / F.col("expected"))
    return out.select("class_id", "school_id", "students", "assignments", "expected", "uploaded",
                      rate.cast("double").alias("rate"))


def graded_latencies(t: Tables, days: DayRange) -> DataFrame:
    """(teacher_id, latency_ms, n): answers graded in range after upload, by assignment creator."""
    rows = t.submissions.where(
        (F.col("is_uploaded") == 1)
        & (F.col("is_checked") == 1)
        & (F.col("upload_ms") > 0)
        & days.contains("check_ms")
        & (F.col("check_ms") >= F.col("upload_ms"))
    )
    per_assignment = rows.groupBy("assignment_id", (F.col("check_ms") - F.col("upload_ms")).alias("latency_ms")).agg(
        F.count("*").alias("n")
    )
    owners = t.assignments.where(F.col("creator_id").isNotNull()).select(
        "assignment_id", F.col("creator_id").alias("teacher_id")
    )
    return per_assignment.join(owners, "assignment_id").select("teacher_id", "latency_ms", "n")


def grading_latency_by_teacher(t: Tables, days: DayRange) -> DataFrame:
    """Per teacher: answers graded in range and the exact median and 90th-percentile hours from
    upload to grading."""
    q = exact_quantiles(
        graded_latencies(t, days), ["teacher_id"], "latency_ms", "n",
        {"median_ms": 0.5, "p90_ms": 0.9}, QUANTILE_BUCKET_MS,
    )
    return q.select(
        "teacher_id",
        F.col("n").cast("bigint").alias("graded"),
        (F.col("median_ms") / F.lit(float(MS_PER_HOUR))).alias("median_hours"),
        (F.col("p90_ms") / F.lit(float(MS_PER_HOUR))).alias("p90_hours"),
    )


def grading_backlog(t: Tables, as_of: int) -> DataFrame:
    """Per teacher: uploaded answers not yet graded at instant ``as_of`` (epoch ms), distinct
    students waiting and the oldest waiting upload."""
    if not isinstance(as_of, int):
        raise TypeError("as_of is an epoch-ms integer")
    graded_by = F.coalesce(
        (F.col("is_checked") == 1) & (F.col("check_ms") != 0) & (F.col("check_ms") <= as_of), F.lit(False)
    )
    pending = t.submissions.where(
        (F.col("is_uploaded") == 1) & (F.col("upload_ms") > 0) & (F.col("upload_ms") <= as_of) & ~graded_by
    )
    per_student = pending.groupBy("assignment_id", "student_id").agg(
        F.count("*").alias("n"), F.min("upload_ms").alias("oldest")
    )
    owners = t.assignments.where(F.col("creator_id").isNotNull()).select(
        "assignment_id", F.col("creator_id").alias("teacher_id")
    )
    return (
        per_student.join(owners, "assignment_id")
        .groupBy("teacher_id", "student_id")
        .agg(F.sum("n").alias("n"), F.min("oldest").alias("oldest"))
        .groupBy("teacher_id")
        .agg(
            F.sum("n").cast("bigint").alias("pending"),
            F.count("student_id").alias("pending_students"),
            F.min("oldest").alias("oldest_upload_ms"),
        )
    )


def dormant_schools(t: Tables, days: DayRange) -> DataFrame:
    """Schools with users but no uploads by their students and no assignments by their
    teachers in range, with their user count and the last upload before the range's end."""
    if days.is_empty:
        return schools_with_users(t).where(F.lit(False)).select(
            "school_id", "province_id", "city_id", F.lit(0).cast("bigint").alias("users"),
            F.lit(None).cast("bigint").alias("last_upload_ms"))
    quiet = (
        schools_with_users(t)
        .join(school_submissions(t, days).select("school_id"), "school_id", "left_anti")
        .join(school_assignments(t, days).select("school_id"), "school_id", "left_anti")
    )
    users = t.users.where(F.col("school_id").isNotNull()).groupBy("school_id").agg(F.count("*").alias("users"))
    last = (
        t.submissions.where((F.col("is_uploaded") == 1) & (F.col("upload_ms") > 0) & (F.col("upload_ms") <= days.hi))
        .groupBy("student_id")
        .agg(F.max("upload_ms").alias("last"))
        .join(t.users.select(F.col("user_id").alias("student_id"), "school_id"), "student_id")
        .groupBy("school_id")
        .agg(F.max("last").alias("last_upload_ms"))
    )
    return quiet.join(users, "school_id", "left").join(last, "school_id", "left").select(
        "school_id", "province_id", "city_id", "users", "last_upload_ms"
    )


def inactive_classes(t: Tables, days: DayRange) -> DataFrame:
    """Classes with student members but no assignment created in range, with their students."""
    students = t.users.where(F.col("role") == ROLE_STUDENT).select("user_id")
    members = (
        t.class_members.join(students, "user_id", "left_semi")
        .groupBy("class_id")
        .agg(F.count_distinct("user_id").alias("students"))
    )
    busy = t.assignments.where(days.contains("created_ms")).select("class_id")
    return (
        t.classes.select("class_id", "school_id", "grade_id")
        .join(members, "class_id")
        .join(busy, "class_id", "left_anti")
    )


def content_used_together(t: Tables) -> DataFrame:
    """Pairs of platform content items that some teacher assigned both of, with their lift: how many
    times more teachers use both than if items were chosen independently.

    Assignments are reduced to each teacher's distinct items before items are paired.
    """
    assigned = t.assignments.where(F.col("creator_id").isNotNull()).select("creator_id", "homework_id").distinct()
    content = t.homeworks.where(F.col("platform_id") > 0).select("homework_id", F.col("platform_id").alias("item"))
    used = assigned.join(content, "homework_id").select("creator_id", "item").distinct()
    teachers = used.groupBy("item").agg(F.count("*").alias("teachers"))
    a, b = (used.select("creator_id", F.col("item").alias(f"item_{x}")) for x in "ab")
    pairs = a.join(b, "creator_id").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("both"))
    for x in "ab":
        pairs = pairs.join(teachers.select(F.col("item").alias(f"item_{x}"), F.col("teachers").alias(f"teachers_{x}")), f"item_{x}")
    everyone = used.select(F.count_distinct("creator_id")).scalar()
    lift = (F.col("both") * everyone).cast("double") / (F.col("teachers_a") * F.col("teachers_b"))
    return pairs.select("item_a", "item_b", "teachers_a", "teachers_b", "both", lift.alias("lift"))


def run_teacher_usage_summary(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return teacher_usage_summary(load_tables(spark, data_dir), days)


def run_student_homework_summary(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return student_homework_summary(load_tables(spark, data_dir), days)


def run_school_usage_by_grade(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return school_usage_by_grade(load_tables(spark, data_dir), days)


def run_subject_usage(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return subject_usage(load_tables(spark, data_dir), days)


def run_student_engagement_funnel(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return student_engagement_funnel(load_tables(spark, data_dir), days)


def run_platform_content_usage(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return platform_content_usage(load_tables(spark, data_dir), days)


def run_activation_by_client(spark: SparkSession, data_dir: str, m1=DEFAULT_FIRST_MONTH, m2=DEFAULT_LAST_MONTH,
                             tz: str = DEFAULT_TZ) -> DataFrame:
    return activation_by_client(load_tables(spark, data_dir), m1, m2, tz)


def run_time_to_first_upload(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return time_to_first_upload(load_tables(spark, data_dir), days)


def run_assignment_completion(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return assignment_completion(load_tables(spark, data_dir), days)


def run_class_submission_rate(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return class_submission_rate(load_tables(spark, data_dir), days)


def run_grading_latency_by_teacher(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return grading_latency_by_teacher(load_tables(spark, data_dir), days)


# Backlog snapshot of the default job: midnight starting 2016-01-23, local time.
DEFAULT_AS_OF = local_datetime_ms(datetime(2016, 1, 23, 0, 0), DEFAULT_TZ)


def run_grading_backlog(spark: SparkSession, data_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    return grading_backlog(load_tables(spark, data_dir), as_of)


def run_dormant_schools(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return dormant_schools(load_tables(spark, data_dir), days)


def run_inactive_classes(spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_PERIOD) -> DataFrame:
    return inactive_classes(load_tables(spark, data_dir), days)


def run_content_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_used_together(load_tables(spark, data_dir))
