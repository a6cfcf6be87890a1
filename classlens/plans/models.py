"""Predicting whether an uploaded answer gets graded.

Training rows are answers uploaded before a cut-off instant; their label is whether they had been
graded by then. Every uploaded answer gets a probability. The features are:

* the grading rate and volume of the assignment's creator in earlier periods (smoothed toward the
  overall rate, so a teacher with few answers gets a prior-weighted rate),
* the assignment's grading rate in earlier periods, smoothed the same way,
* seats handed out, platform content, class grade,
* local hour and weekday of the upload, and how many days after the assignment it came.

Rates only count periods before the answer's own, and none after the cut-off, so no answer's
outcome enters its own features. The model is Spark ML logistic regression.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.functions.timerange import MS_PER_DAY, iso_weekday, local_date, local_datetime_ms, local_hour
from classlens.operators.dealing import tasks_for
from classlens.operators.heavy_keys import HEAVY_SHARE, join_spread
from classlens.plans.settings import DEFAULT_TZ
from classlens.sources.tables import Tables, load_tables
from classlens.sources.workspace import shared_dir

# Pseudo-count that pulls a small group's grading rate toward the overall rate.
PRIOR_WEIGHT = 20.0
# Length of the periods by which past grading is counted.
PERIOD_DAYS = 30
# Days between assignment and upload are held within these bounds, so that wrong dates do not outweigh the rest.
LAG_BOUNDS = (-30.0, 60.0)
DEFAULT_CUTOFF = datetime(2016, 9, 1, 0, 0)

NUMERIC = ["teacher_rate", "teacher_rate_volume", "assignment_rate", "seats", "platform", "grade",
           "lag_days", "hour"]


def _with_past_rate(rows: DataFrame, key: str, overall: F.Column, name: str) -> DataFrame:
    """``rows``, which count answers by period, with the key's smoothed grading rate in earlier periods and the
    log of its answers."""
    earlier = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    per_period = rows.where(F.col(key).isNotNull()).groupBy(key, "period").agg(
        F.sum("graded_answers").alias("g"), F.sum("answers").alias("n")
    )
    past = per_period.select(key, "period", F.sum("g").over(earlier).alias("g"), F.sum("n").over(earlier).alias("n"))
    g, n = (F.coalesce(F.col(c), F.lit(0)) for c in "gn")
    return (
        rows.join(past, [key, "period"], "left")
        .withColumn(name, (g + overall * F.lit(PRIOR_WEIGHT)) / (n + F.lit(PRIOR_WEIGHT)))
        .withColumn(f"{name}_volume", F.log1p(n))
        .drop("g", "n")
    )


def answer_features(t: Tables, cutoff_ms: int, tz: str, lag_bounds: tuple[float, float] = LAG_BOUNDS) -> DataFrame:
    """One row per uploaded answer with its outcome, split flag and features.

    Rates are worked out on counts per assignment and period. The answers are joined with them once, and those of
    an assignment that very many students answer are dealt over tasks."""
    is_train = F.coalesce(F.col("upload_ms") < F.lit(cutoff_ms), F.lit(False))
    graded = F.coalesce(F.col("is_checked") == 1, F.lit(False))
    answers = t.submissions.where(F.col("is_uploaded") == 1).select(
        "student_id", "assignment_id", "upload_ms", is_train.alias("is_train"), graded.cast("int").alias("graded"),
        (graded & F.coalesce(F.col("check_ms") < F.lit(cutoff_ms), F.lit(False))).cast("double").alias("label"),
        # All answers after the cut-off are in one last period.
        F.when(is_train, F.floor(F.col("upload_ms") / F.lit(PERIOD_DAYS * MS_PER_DAY)))
        .otherwise(F.lit(cutoff_ms)).alias("period"),
    )
    platform = t.homeworks.where(F.col("platform_id") > 0).select("homework_id").distinct().withColumn(
        "platform", F.lit(1.0))
    assignments = (
        t.assignments.select("assignment_id", "creator_id", "class_id", "homework_id", "member_total", "created_ms")
        .join(platform, "homework_id", "left")
        .join(t.classes.select("class_id", "grade_id"), "class_id", "left")
    )
    counts = answers.groupBy("assignment_id", "period").agg(
        F.sum("label").alias("graded_answers"), F.count("*").alias("answers")
    )
    overall = answers.where("is_train").select(F.avg("label")).scalar()
    rates = counts.join(assignments, "assignment_id", "left")
    rates = _with_past_rate(rates, "creator_id", overall, "teacher_rate")
    rates = _with_past_rate(rates, "assignment_id", overall, "assignment_rate")
    rates = rates.withColumn("place", F.struct("assignment_id", "period")).drop("assignment_id", "period", "creator_id", "class_id", "homework_id")
    shared_dir(t.submissions.sparkSession)
    rates = rates.checkpoint()  # read for the frequent assignments and for the join
    total = rates.agg(F.sum("answers")).first()[0] or 0
    frequent = rates.where(F.col("answers") >= HEAVY_SHARE * total).select("place")
    answers = answers.withColumn("place", F.struct("assignment_id", "period")).drop("period")
    rows = join_spread(answers, rates, "place", frequent, "student_id", tasks=tasks_for(t.submissions.sparkSession, total))
    lag = F.coalesce((F.col("upload_ms") - F.col("created_ms")) / F.lit(float(MS_PER_DAY)), F.lit(0.0))
    return rows.select(
        "student_id", "assignment_id", "upload_ms", "graded", "label", "is_train",
        "teacher_rate", "teacher_rate_volume", "assignment_rate",
        F.log1p(F.coalesce(F.col("member_total"), F.lit(0)).cast("double")).alias("seats"),
        F.coalesce(F.col("platform"), F.lit(0.0)).alias("platform"),
        F.coalesce(F.col("grade_id"), F.lit(0)).cast("double").alias("grade"),
        F.least(F.greatest(lag, F.lit(lag_bounds[0])), F.lit(lag_bounds[1])).alias("lag_days"),
        F.coalesce(local_hour("upload_ms", tz), F.lit(0)).cast("double").alias("hour"),
        F.coalesce(iso_weekday(local_date("upload_ms", tz)), F.lit(0)).cast("double").alias("weekday"),
    )


def _pipeline() -> Pipeline:
    onehot = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=NUMERIC + ["weekday_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[onehot, assemble, model])


def grading_propensity(t: Tables, cutoff: datetime | int = DEFAULT_CUTOFF, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every uploaded answer with the predicted probability of being graded, from a model trained on
    what was known at ``cutoff``, and its actual outcome (``graded``)."""
    cutoff_ms = cutoff if isinstance(cutoff, int) else local_datetime_ms(cutoff, tz)
    features = answer_features(t, cutoff_ms, tz).checkpoint()  # every fitting step reads them
    fitted = _pipeline().fit(features.where("is_train"))
    return fitted.transform(features).select(
        "student_id", "assignment_id", "upload_ms", vector_to_array("probability")[1].alias("probability"), "graded"
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores against the actual outcomes."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="graded",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.select("probability", F.col("graded").cast("double").alias("graded")))


def run_grading_propensity(spark: SparkSession, data_dir: str, cutoff: datetime | int = DEFAULT_CUTOFF,
                           tz: str = DEFAULT_TZ) -> DataFrame:
    return grading_propensity(load_tables(spark, data_dir), cutoff, tz)
