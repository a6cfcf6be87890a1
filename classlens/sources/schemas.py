"""Declared schemas of the platform's source tables and of the daily stats table.

Every column is nullable: the operational database does not enforce what the reports assume, and
the jobs must cope with nulls in any column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


L, I, S = LongType(), IntegerType(), StringType()

USERS = _schema(
    ("user_id", L), ("school_id", L), ("role", I), ("status", I), ("created_ms", L),
    ("phone", S), ("phone_reg", S), ("bind_phone", S), ("name", S), ("subject_id", L),
)
SCHOOLS = _schema(
    ("school_id", L), ("school_name", S), ("province_id", L), ("city_id", L), ("county_id", L),
)
CLASSES = _schema(("class_id", L), ("grade_id", L), ("school_id", L))
CLASS_MEMBERS = _schema(("user_id", L), ("class_id", L))
ASSIGNMENTS = _schema(
    ("assignment_id", L), ("creator_id", L), ("class_id", L), ("homework_id", L),
    ("member_total", L), ("created_ms", L),
)
SUBMISSIONS = _schema(
    ("student_id", L), ("assignment_id", L), ("is_uploaded", I), ("upload_ms", L),
    ("is_checked", I), ("check_ms", L),
)
HOMEWORKS = _schema(("homework_id", L), ("platform_id", L), ("title", S))
ACTIVATIONS = _schema(("user_id", L), ("first_ms", L), ("client", S))
AREAS = _schema(("area_id", L), ("area_name", S))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "users": USERS,
    "schools": SCHOOLS,
    "classes": CLASSES,
    "class_members": CLASS_MEMBERS,
    "assignments": ASSIGNMENTS,
    "submissions": SUBMISSIONS,
    "homeworks": HOMEWORKS,
    "activations": ACTIVATIONS,
    "areas": AREAS,
}

# Key column of each source table that has one.
TABLE_KEYS: dict[str, str | None] = {
    "users": "user_id",
    "schools": "school_id",
    "classes": "class_id",
    "class_members": None,
    "assignments": "assignment_id",
    "submissions": None,
    "homeworks": "homework_id",
    "activations": None,
    "areas": "area_id",
}

# Role codes of users.role.
ROLE_STUDENT, ROLE_TEACHER, ROLE_OTHER, ROLE_PARENT = 0, 1, 2, 3

DAILY_STATS_COLUMNS = [
    "user_id", "school_id", "grade_id", "class_id", "graded",
    "province_id", "city_id", "county_id", "check_ms", "created_ms",
]
DAILY_STATS = StructType(
    [StructField(c, L, True) for c in DAILY_STATS_COLUMNS] + [StructField("stat_date", DateType(), True)]
)
