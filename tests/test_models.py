import pytest

from classlens.plans import models
from classlens.sources import schemas
from classlens.sources.tables import load_tables, tables_from_frames

CUTOFF = models.local_datetime_ms(models.DEFAULT_CUTOFF, models.DEFAULT_TZ)
DAY = 86_400_000


@pytest.fixture(scope="module")
def scored(spark, odd):
    return models.grading_propensity(load_tables(spark, odd)).cache()


def test_scores_every_uploaded_answer(spark, odd, scored):
    assert scored.count() == load_tables(spark, odd).submissions.where("is_uploaded = 1").count()
    assert scored.where("probability < 0 OR probability > 1 OR probability IS NULL").count() == 0


def test_held_out_calibration(scored):
    later = scored.where(f"upload_ms >= {CUTOFF}")
    row = later.selectExpr(
        "avg(probability) AS p", "avg(graded) AS y",
        "avg(pow(probability - graded, 2)) AS brier",
    ).first()
    baseline = row.y * (1 - row.y)  # Brier score of always predicting the held-out rate
    assert abs(row.p - row.y) < 0.03
    assert row.brier <= baseline + 0.005
    assert models.held_out_auc(later) > 0.45


def test_finds_the_teacher_who_grades(spark):
    """Made-up answers: teacher 1 grades all of them, teacher 2 none, and after the cut-off the
    outcomes are turned round, which must not matter."""
    answers = []
    for i in range(600):
        assignment, at = 1 + i % 2, CUTOFF - (150 - i // 3) * DAY
        graded = (assignment == 1) == (at < CUTOFF)
        answers.append((i, assignment, 1, at, int(graded), at + 1 if graded else 0))
    answers.append((None, None, 1, None, None, None))
    rows = {n: [] for n in schemas.SOURCE_SCHEMAS} | {
        "submissions": answers,
        "assignments": [(1, 1, 1, 1, 30, CUTOFF - 200 * DAY), (2, 2, 1, 1, 30, CUTOFF - 200 * DAY)],
    }
    t = tables_from_frames({n: spark.createDataFrame(r, schemas.SOURCE_SCHEMAS[n]) for n, r in rows.items()})
    got = models.grading_propensity(t, CUTOFF).collect()
    assert len(got) == len(answers)
    later = [r for r in got if r.upload_ms is not None and r.upload_ms >= CUTOFF]
    assert min(r.probability for r in later if r.assignment_id == 1) > 0.8
    assert max(r.probability for r in later if r.assignment_id == 2) < 0.2


def test_answers_to_one_assignment_are_dealt_over_tasks(spark):
    """Made-up answers, all to one assignment in one period."""
    rows = {n: [] for n in schemas.SOURCE_SCHEMAS} | {
        "submissions": [(i, 1, 1, CUTOFF - DAY, i % 2, CUTOFF - DAY + 1) for i in range(2000)],
        "assignments": [(1, 1, 1, 1, 30, CUTOFF - 2 * DAY)],
    }
    t = tables_from_frames({n: spark.createDataFrame(r, schemas.SOURCE_SCHEMAS[n]) for n, r in rows.items()})
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        features = models.answer_features(t, CUTOFF, models.DEFAULT_TZ)
        by_task = [r["count"] for r in features.groupBy(models.F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(by_task) == 2000
    assert max(by_task) < 1000
