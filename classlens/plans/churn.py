"""Each school's risk of leaving, from how its use developed.

Time runs in months. Months in which the whole platform is quiet (holidays) belong to the month before them,
as they say nothing about a school. A school *stops* after a month if it isn't seen in the next
``STOP_MONTHS`` such months. It is at risk at the end of every month until it has stopped.

The model is a discrete-time hazard: a logistic regression over all schools and months whose outcome is
known, on features of the school's past only. How long a school has been quiet is measured on the
platform's clock, which advances with everybody's use and so stands nearly still at night, at weekends and in holidays.
Ten quiet days mean much for a school seen daily and nothing for one seen monthly, so the model
also gets the number of uses that were to be expected in the quiet time.

Scale: uses are reduced to one row per user and day, then per school and day. Only the platform's days and
months, one row each, are broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.functions.timerange import as_date, local_date
from classlens.plans.settings import DEFAULT_TZ
from classlens.sources.tables import Tables, load_tables
from classlens.sources.workspace import shared_dir

#: Months without use after which a school counts as gone.
STOP_MONTHS = 2
#: A month with less than this share of the median month's use is a holiday.
HOLIDAY_SHARE = 0.45
DEFAULT_MONTH = date(2016, 12, 1)
FEATURES = ["uses_now", "uses_before", "users_now", "age", "quiet", "missed"]


def _per_school_day(events: DataFrame, schools: DataFrame | None, tz: str) -> DataFrame:
    """``school_id, day, users, uses`` of events ``user_id, used_ms`` (and ``school_id``, unless ``schools`` has it)."""
    by = ["user_id"] if schools is not None else ["school_id", "user_id"]
    daily = events.where(F.col("used_ms") > 0).groupBy(*by, local_date("used_ms", tz).alias("day")).agg(F.count("*").alias("n"))
    if schools is not None:
        daily = daily.join(schools, "user_id")
    return daily.where(F.col("school_id").isNotNull()).groupBy("school_id", "day").agg(
        F.count("user_id").alias("users"), F.sum("n").alias("uses"))


def platform_use(t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """Assignments handed out, answers uploaded and clients activated, per school and day."""
    events = (
        t.assignments.select(F.col("creator_id").alias("user_id"), F.col("created_ms").alias("used_ms"))
        .unionAll(t.submissions.where("is_uploaded = 1").select("student_id", "upload_ms"))
        .unionAll(t.activations.select("user_id", "first_ms"))
    )
    return _per_school_day(events.where(F.col("user_id").isNotNull()), t.users.select("user_id", "school_id"), tz)


def assignment_use(assignments: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The use of a platform of which only ``school_id, teacher_id, created_ms`` of assignments are known."""
    return _per_school_day(assignments.select("school_id", F.col("teacher_id").alias("user_id"), F.col("created_ms").alias("used_ms")), None, tz)


def _platform_months(use: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Days with the platform's ``clock``, in months, and their ``period`` beside the last one; and each period's clock at its end."""
    days = use.groupBy("day").agg(F.sum("uses").alias("uses")).withColumn("month", F.trunc("day", "month"))
    months = days.groupBy("month").agg(F.sum("uses").alias("month_uses"))
    in_order = Window.orderBy("month")  # one row per month
    months = (
        months.withColumn("usual", F.median("month_uses").over(Window.partitionBy(F.lit(0))))
        .withColumn("period", F.sum((F.col("month_uses") >= F.col("usual") * HOLIDAY_SHARE).cast("int")).over(in_order))
    )
    days = days.join(F.broadcast(months), "month").withColumn(
        "clock", F.sum(F.col("uses") / F.col("usual")).over(Window.orderBy("day")))  # one row per day
    days = days.select("day", "clock", "period", F.max("period").over(Window.partitionBy(F.lit(0))).alias("last_period"))
    return days, days.groupBy("period").agg(F.max("clock").alias("end"))


def school_months(use: DataFrame, first_day: date) -> DataFrame:
    """One row per school and month before ``first_day`` in which the school was at risk, with ``FEATURES``.

    ``stopped`` is 1 or 0, and null for the last months, whose outcome isn't known on ``first_day``.
    """
    shared_dir(use.sparkSession)
    use = use.where(F.col("day") < F.lit(first_day)).checkpoint()  # the calendar and the schools both read it
    days, ends = _platform_months(use)
    seen = use.join(F.broadcast(days), "day").groupBy("school_id", "period").agg(
        F.sum("uses").alias("uses"), F.max("users").alias("users"), F.max("clock").alias("last_clock"),
        F.first("last_period").alias("last_period"))
    last_period = F.col("last_period")
    # Every month from a school's first on, up to the one after which it has stopped or the calendar ends.
    following = F.lead("period").over(Window.partitionBy("school_id").orderBy("period"))
    until = F.least(F.coalesce(F.col("next_period") - 1, last_period), F.col("period") + F.lit(STOP_MONTHS - 1), last_period)
    rows = seen.withColumn("next_period", following).withColumn(
        "at", F.explode(F.sequence(F.col("period"), until)))
    history = Window.partitionBy("school_id").orderBy("at")
    now = F.when(F.col("at") == F.col("period"), F.col("uses")).otherwise(F.lit(0))
    users = F.when(F.col("at") == F.col("period"), F.col("users")).otherwise(F.lit(0))
    rows = (
        rows.withColumn("now", now).withColumn("users_at", users)
        .withColumn("before", F.coalesce(F.avg("now").over(history.rowsBetween(-3, -1)), F.lit(0.0)))
        .withColumn("first_period", F.min("period").over(Window.partitionBy("school_id")))
        .join(F.broadcast(ends.withColumnRenamed("period", "at")), "at")
        .withColumn("quiet", F.col("end") - F.col("last_clock"))
    )
    # A school that comes back later than STOP_MONTHS after the month had stopped all the same.
    stopped = F.coalesce(F.col("next_period") > F.col("at") + STOP_MONTHS, F.lit(True)).cast("double")
    rate = (F.col("now") + F.col("before")) / F.when(F.col("before") > 0, 2.0).otherwise(1.0)
    return rows.select(
        "school_id", F.col("at").alias("period"), (F.col("at") == last_period).alias("is_last"),
        F.when(F.col("at") + STOP_MONTHS <= last_period, stopped).alias("stopped"),
        F.log1p("now").alias("uses_now"), F.log1p("before").alias("uses_before"), F.log1p("users_at").alias("users_now"),
        F.log1p(F.col("at") - F.col("first_period")).alias("age"), "quiet", F.log1p(rate * F.col("quiet")).alias("missed"),
    )


def churn_risk(use: DataFrame, first_day) -> DataFrame:
    """``school_id, quiet_months, base_rate, risk`` of each school that hasn't stopped before the month of ``first_day``.

    ``risk`` is the probability that the school isn't seen in the ``STOP_MONTHS`` months from that month on, and
    ``base_rate`` the share of schools that stopped after an earlier month. Uses from that month on are never
    read. While no school has stopped yet, or none has stayed, each school gets the base rate, smoothed by one school.
    """
    rows = school_months(use, as_date(first_day, "first_day").replace(day=1)).checkpoint()  # every fitting step reads them
    known = rows.where(F.col("stopped").isNotNull())
    n, gone = known.agg(F.count("*"), F.coalesce(F.sum("stopped"), F.lit(0.0))).first()
    base = F.lit((gone + 0.5) / (n + 1))
    scored = rows.where("is_last")
    if 0 < gone < n:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="stopped", maxIter=50, regParam=0.001),
        ]).fit(known)
        risk = vector_to_array("probability")[1]
        scored = model.transform(scored.drop("stopped"))
    else:
        risk = base
    return scored.select("school_id", F.col("quiet").alias("quiet_months"), base.alias("base_rate"), risk.alias("risk"))


def run_school_churn_risk(spark: SparkSession, data_dir: str, first_day=DEFAULT_MONTH, tz: str = DEFAULT_TZ) -> DataFrame:
    return churn_risk(platform_use(load_tables(spark, data_dir), tz), first_day)


def run_partner_churn_risk(spark: SparkSession, data_dir: str, first_day=DEFAULT_MONTH, tz: str = DEFAULT_TZ) -> DataFrame:
    """The same model for the schools of the partner platform."""
    return churn_risk(assignment_use(spark.read.parquet(f"{data_dir}/partner_assignments.parquet"), tz), first_day)
