"""The daily student stats table: finished versions of days, listed in a manifest.

Every write is an attempt with a folder of its own, ``_versions/version=<id>/stat_date=<day>``, which no
reader looks into until the attempt is published: one small file in ``_published`` then lists its
days, all at once. A write interrupted at any point leaves the table as it was, and a rerun starts a
new attempt. A day can be published in two ways:

* added to the rows that the day has, as the nightly job does; running it twice for one day keeps
  both copies, exactly like the job it replaces;
* in place of them, so that a rerun changes nothing. A day without rows in such a version is empty.

Rows that other jobs wrote to plain ``stat_date=<day>`` partitions are visible until their day is
replaced. Versions that are no longer read stay on disk for readers that started earlier; whoever owns the
table may delete them. One job writes at a time.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from classlens.sources.schemas import DAILY_STATS, DAILY_STATS_COLUMNS

VERSIONS, PUBLISHED = "_versions", "_published"
ENTRY = "stat_date date, version string, number long, replaces boolean"


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing was written there yet
        return spark.createDataFrame([], schema)


def published(spark: SparkSession, target: str) -> DataFrame:
    """The manifest: a row for every day of every published version, numbered in order."""
    return _read(spark, f"{target.rstrip('/')}/{PUBLISHED}", ENTRY)


def write_version(rows: DataFrame, target: str) -> str:
    """Write rows of any days as a new version that nobody sees yet, and return its id."""
    version = uuid.uuid4().hex
    # Rebalancing gives each day few files and splits days that are too large for one.
    rows.select(*DAILY_STATS_COLUMNS, "stat_date").hint("rebalance", "stat_date").write.partitionBy("stat_date").parquet(
        f"{target.rstrip('/')}/{VERSIONS}/version={version}"
    )
    return version


def publish(spark: SparkSession, target: str, version: str, days: DataFrame, replaces: bool) -> None:
    """Make a version's rows of ``days`` (``stat_date``) visible, all days at once."""
    number = (published(spark, target).agg(F.max("number")).first()[0] or 0) + 1
    days.select("stat_date", F.lit(version).alias("version"), F.lit(number).cast("long").alias("number"), F.lit(replaces).alias("replaces")).coalesce(
        1
    ).write.mode("append").parquet(f"{target.rstrip('/')}/{PUBLISHED}")


def read_daily_stats(spark: SparkSession, target: str) -> DataFrame:
    """The rows of all days as last published (empty with the table's schema when nothing was written)."""
    entries = published(spark, target).withColumn("at", F.struct("number", "version"))
    since = entries.where("replaces").groupBy("stat_date").agg(F.max("at").alias("since"))
    live = entries.join(since, "stat_date", "left").where("since is null or at >= since").select("stat_date", "version")
    schema = StructType([*DAILY_STATS, StructField("version", StringType())])
    versions = _read(spark, f"{target.rstrip('/')}/{VERSIONS}", schema)
    plain = _read(spark, target, DAILY_STATS)
    # Both lists have about one row per day, and let the scan skip all other folders.
    return (
        versions.join(F.broadcast(live), ["stat_date", "version"], "left_semi").select(*DAILY_STATS_COLUMNS, "stat_date")
        .union(plain.join(F.broadcast(since), "stat_date", "left_anti").select(*DAILY_STATS_COLUMNS, "stat_date"))
    )


def last_stat_date(spark: SparkSession, target: str) -> date | None:
    """The greatest ``stat_date`` holding rows, or None for an empty table."""
    return read_daily_stats(spark, target).agg(F.max("stat_date")).first()[0]


def append_daily_stats(spark: SparkSession, rows: DataFrame, target: str, day: date) -> None:
    """Add rows to one day; an empty day stays empty."""
    version = write_version(rows.where(F.col("stat_date") == F.lit(day)), target)
    publish(spark, target, version, spark.createDataFrame([(day,)], "stat_date date"), replaces=False)


def replace_daily_stats_days(spark: SparkSession, rows: DataFrame, target: str, days: list[date]) -> None:
    """Make each of ``days`` hold exactly its part of ``rows``; other days stay as they are."""
    if days:
        version = write_version(rows.where(F.col("stat_date").isin(days)), target)
        publish(spark, target, version, spark.createDataFrame([(d,) for d in days], "stat_date date"), replaces=True)
