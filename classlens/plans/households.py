"""Links between parents and students through phone numbers.

A parent registers with a phone number (``phone_reg``) meant to equal a child's ``phone``.
Students share numbers (siblings) and a placeholder number is common, so every lookup first
reduces students to one row per phone value; a placeholder shared by thousands of students then
costs one row in the join instead of multiplying parents by students.

Households: each student carries one value (``phone``) and each parent one (``phone_reg``), and
links only join nodes with equal values. A connected component is therefore exactly the set of
nodes sharing a value that at least one student holds, which one grouping by value finds, at any
depth of linking, with no iteration. Households by any phone have users with several values, so
links chain there and the components are found by passing labels along them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.operators.components import components
from classlens.plans.school import child_by_phone
from classlens.sources.schemas import ROLE_PARENT, ROLE_STUDENT
from classlens.sources.tables import Tables, load_tables

# Phone values that stand for "no number" and must not link anyone.
PLACEHOLDER_PHONES = ["00000000000"]


def parent_child_links(t: Tables) -> DataFrame:
    """Each parent account with the number of students holding its registration phone, and the
    least-id such student (its linked child) with that child's school."""
    parents = t.users.where(F.col("role") == ROLE_PARENT).select(
        F.col("user_id").alias("parent_id"), "phone_reg"
    )
    children = child_by_phone(t).withColumnRenamed("phone", "phone_reg")
    return parents.join(children, "phone_reg", "left").select(
        "parent_id", "phone_reg",
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        "child_id", "child_school_id",
    )


def shared_phone_groups(t: Tables) -> DataFrame:
    """Student phone values used by two or more students, with their schools and the parents who
    registered with the value."""
    groups = (
        t.users.where((F.col("role") == ROLE_STUDENT) & F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(F.count("*").alias("students"), F.count_distinct("school_id").alias("schools"))
        .where(F.col("students") >= 2)
    )
    parents = (
        t.users.where((F.col("role") == ROLE_PARENT) & F.col("phone_reg").isNotNull())
        .groupBy(F.col("phone_reg").alias("phone"))
        .agg(F.count("*").alias("parents"))
    )
    return groups.join(parents, "phone", "left").select(
        "phone", "students", "schools", F.coalesce(F.col("parents"), F.lit(0)).cast("bigint").alias("parents")
    )


def parent_linked_students(t: Tables) -> DataFrame:
    """Per school: students, how many are some parent's linked child, and how many parents link
    to a child in the school."""
    links = parent_child_links(t).where(F.col("child_id").isNotNull())
    linked = links.select(F.col("child_id").alias("user_id")).distinct().withColumn("linked", F.lit(1))
    parents = links.groupBy(F.col("child_school_id").alias("school_id")).agg(F.count("*").alias("parents"))
    students = (
        t.users.where((F.col("role") == ROLE_STUDENT) & F.col("school_id").isNotNull())
        .select("user_id", "school_id")
        .join(linked, "user_id", "left")
        .groupBy("school_id")
        .agg(F.count("*").alias("students"), F.count("linked").alias("linked"))
    )
    return students.join(parents, "school_id", "left").select(
        "school_id", "students", "linked", F.coalesce(F.col("parents"), F.lit(0)).cast("bigint").alias("parents")
    )


def household_groups(t: Tables, excluded: Sequence[str] = PLACEHOLDER_PHONES) -> DataFrame:
    """Students and parents grouped into households of two or more linked through phone values.

    household_id is the least user_id in the household; size is its number of members.
    """
    blocked = ["", *excluded]
    students = t.users.where(F.col("role") == ROLE_STUDENT).select(
        "user_id", F.col("phone").alias("v"), F.lit(1).alias("is_student")
    )
    parents = t.users.where(F.col("role") == ROLE_PARENT).select(
        "user_id", F.col("phone_reg").alias("v"), F.lit(0).alias("is_student")
    )
    nodes = students.unionByName(parents).where(F.col("v").isNotNull() & ~F.col("v").isin(blocked))
    households = (
        nodes.groupBy("v")
        .agg(
            F.min("user_id").alias("household_id"),
            F.count("*").alias("size"),
            F.max("is_student").alias("has_student"),
        )
        .where((F.col("has_student") == 1) & (F.col("size") >= 2))
    )
    return nodes.join(households, "v").select("user_id", "household_id", "size")


def household_groups_by_any_phone(t: Tables, excluded: Sequence[str] = PLACEHOLDER_PHONES) -> DataFrame:
    """Users of any role grouped into households of two or more linked through any number they carry.

    ``phones`` counts the distinct numbers of the household's users. Each number links its users to
    the least of them only, so a number that many share gives one link per user, not all pairs.
    """
    carried = t.users.select("user_id", F.explode(F.array("phone", "phone_reg", "bind_phone")).alias("v"))
    carried = carried.where(F.col("v").isNotNull() & ~F.col("v").isin(["", *excluded])).distinct()
    numbers = carried.groupBy("v").agg(F.min("user_id").alias("first"))
    links = carried.join(numbers, "v").where("user_id <> first").select(F.col("first").alias("a"), F.col("user_id").alias("b"))
    users = components(links.distinct()).select(F.col("node").alias("user_id"), F.col("comp").alias("household_id"))
    sizes = users.groupBy("household_id").agg(F.count("*").alias("size"))
    phones = (
        numbers.join(users, numbers["first"] == users["user_id"])
        .groupBy("household_id")
        .agg(F.count("*").alias("phones"))
    )
    return users.join(sizes.join(phones, "household_id"), "household_id").select("user_id", "household_id", "size", "phones")


def run_parent_child_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return parent_child_links(load_tables(spark, data_dir))


def run_shared_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_phone_groups(load_tables(spark, data_dir))


def run_parent_linked_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return parent_linked_students(load_tables(spark, data_dir))


def run_household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_groups(load_tables(spark, data_dir))


def run_household_groups_by_any_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return household_groups_by_any_phone(load_tables(spark, data_dir))
