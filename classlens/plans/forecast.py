"""Forecast of each school's daily uploads, for capacity planning.

A school's uploads on a day are modelled as its rate times the season of the weekday. Both are
learnt from the weeks before the forecast with weights that halve every few weeks. A small school
says little about its own weekdays, so its weekday rates lean on the platform's weekly profile,
and the more uploads it has, the more its own pattern counts. Days on which the whole platform was
quiet (holidays) are left out, for they say nothing about a school day.

Scale: answers are reduced to one row per student and day before schools are joined; everything
older than the learning window collapses to one row per student. What is left grows with schools
times days. The only broadcast is the platform's profile, one row per day of the window.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.functions.timerange import as_date, check_zone, iso_weekday, local_date, local_midnight_ms
from classlens.plans.settings import DEFAULT_TZ
from classlens.sources.tables import Tables, load_tables

FORECAST_DAYS = 14
#: Days that the model learns from, and the days after which an observation counts half.
LEARNING_DAYS = 70
HALF_LIFE_DAYS = 21
#: The platform's weekly profile counts as much as this many of a school's own uploads on the weekday.
PRIOR_UPLOADS = 20.0
#: A day with less than this share of the median of its weekday is a holiday.
HOLIDAY_SHARE = 0.4


def _uploads_by_school_day(t: Tables, first_day: date, start: date, tz: str) -> DataFrame:
    """``school_id, day, uploads`` before ``first_day``; ``day`` is null for all days before ``start``."""
    uploaded = (F.col("is_uploaded") == 1) & (F.col("upload_ms") > 0)
    before = F.col("upload_ms") < F.lit(local_midnight_ms(first_day, tz))
    recent = F.col("upload_ms") >= F.lit(local_midnight_ms(start, tz))
    per_student = (
        t.submissions.where(uploaded & before & F.col("student_id").isNotNull())
        .groupBy("student_id", F.when(recent, local_date("upload_ms", tz)).alias("day"))
        .agg(F.count("*").alias("n"))
    )
    schools = t.users.where(F.col("school_id").isNotNull()).select(F.col("user_id").alias("student_id"), "school_id")
    return per_student.join(schools, "student_id").groupBy("school_id", "day").agg(F.sum("n").alias("uploads"))


def _platform_days(uploads: DataFrame, first_day: date, start: date) -> DataFrame:
    """The school days of the learning window: ``day, weekday, weight`` and the platform's uploads, ``total``."""
    calendar = uploads.sparkSession.range((first_day - start).days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )
    totals = uploads.where(F.col("day").isNotNull()).groupBy("day").agg(F.sum("uploads").alias("total"))
    age = F.datediff(F.lit(first_day), "day")
    days = calendar.join(totals, "day", "left").select(
        "day", iso_weekday(F.col("day")).alias("weekday"), F.coalesce("total", F.lit(0)).alias("total"),
        F.pow(F.lit(0.5), age / F.lit(float(HALF_LIFE_DAYS))).alias("weight"),
    )
    usual = F.median("total").over(Window.partitionBy("weekday"))
    return days.withColumn("usual", usual).where(F.col("total") >= F.col("usual") * HOLIDAY_SHARE).drop("usual")


def school_upload_forecast(t: Tables, first_day, tz: str = DEFAULT_TZ) -> DataFrame:
    """``school_id, day, last_week, forecast`` for the 14 days from ``first_day``.

    Every school with an upload before ``first_day`` gets all days. ``last_week`` is what the school
    uploaded on the same weekday of the week before; ``forecast`` is the expected number. Uploads
    from ``first_day`` on are never read. Without earlier uploads there are no rows.
    """
    first_day = as_date(first_day, "first_day")
    check_zone(tz)
    start = first_day - timedelta(days=LEARNING_DAYS)
    uploads = _uploads_by_school_day(t, first_day, start, tz)
    days = _platform_days(uploads, first_day, start)

    # One row per weekday: the platform's mean, the weights behind it, and its weighted uploads on all days.
    weighted = F.sum(F.col("total") * F.col("weight"))
    profile = days.groupBy("weekday").agg(weighted.alias("seen"), F.sum("weight").alias("weights"))
    profile = profile.withColumn("all_seen", F.sum("seen").over(Window.partitionBy(F.lit(0))))

    n = F.col("uploads")
    weekdays = [(first_day + timedelta(days=i)).isoweekday() for i in range(7)]
    schools = uploads.join(F.broadcast(days.drop("total")), "day", "left").groupBy("school_id").agg(
        F.coalesce(F.sum(n * F.col("weight")), F.lit(0.0)).alias("own_seen"),
        *[F.sum(F.when(F.col("weekday") == w, n * F.col("weight")).otherwise(0.0)).alias(f"own_{w}") for w in weekdays],
        *[F.sum(F.when(F.col("day") == F.lit(first_day - timedelta(days=7 - i)), n).otherwise(0)).alias(f"last_{w}")
          for i, w in enumerate(weekdays)],
    )
    ahead = [
        F.struct(
            F.lit(first_day + timedelta(days=i)).alias("day"), F.lit(weekdays[i % 7]).alias("weekday"),
            F.col(f"last_{weekdays[i % 7]}").alias("last_week"), F.col(f"own_{weekdays[i % 7]}").alias("own"),
        )
        for i in range(FORECAST_DAYS)
    ]
    rows = schools.select("school_id", "own_seen", F.inline(F.array(*ahead))).join(F.broadcast(profile), "weekday")
    # The school's share of the platform, applied to the weekday: what a school without a pattern of its own uploads.
    prior = F.col("own_seen") / F.col("all_seen") * F.col("seen") / F.col("weights")
    expected = (F.col("own") + PRIOR_UPLOADS) / (F.col("weights") + F.lit(PRIOR_UPLOADS) / prior)
    return rows.select(
        "school_id", "day", "last_week",
        F.when((F.col("own_seen") > 0) & (F.col("seen") > 0), expected).otherwise(0.0).alias("forecast"),
    )


def run_school_upload_forecast(spark: SparkSession, data_dir: str, first_day=date(2016, 12, 5),
                               tz: str = DEFAULT_TZ) -> DataFrame:
    return school_upload_forecast(load_tables(spark, data_dir), first_day, tz)
