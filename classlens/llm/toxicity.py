"""Toxicity grades by cumulative-link ordinal regression.

Grades run from 0 (clean) to 3 (severe). All thresholds share one weight vector over sparse text
features (words and their beginnings): P(grade >= g) = sigmoid(w x - threshold_g). The expected
severity is the sum of these probabilities. Features count less in longer texts: one suspicious word among
thousands is chance, and clean words don't make a toxic text more severe. Of two texts with the same share
of toxic words the longer one still grades higher, as it shows more of them. No weight is negative: a text without any sign of
toxicity is clean, however short.

The labels only say toxic or not, so toxic training documents are graded by how many different
features typical of toxic documents they hold for their length: the thirds of that measure are grades 1, 2 and 3.

Odd input: null and empty texts have no features and get what the thresholds alone say. Rows with
null or repeated labels count as they are; without both kinds of label every document is grade 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents of each kind that the model is fitted on, at most.
ROWS_PER_KIND = 2_000
FEATURES = 2_000
GRADES = 3
#: Probability of grade 1 or more from which a document counts as toxic. On held-out documents, 0.3
#: finds more of the toxic ones than 0.5 and marks about one clean document in 500.
TOXIC_FROM = 0.3
BEGINNINGS = (4, 5, 6)
#: A text's features count less the more of them there are: with this power of their number.
LENGTH_POWER = 0.6
STEPS = 250
PENALTY = 1e-4

WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The words of the whole text, and the beginnings of longer words, marked by a dash."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "-" for w in words for n in BEGINNINGS if len(w) > n}


def scale(found: int) -> float:
    """What each feature of a text with so many features counts; 1 for a text of some 50 words."""
    return (200 / (found + 50)) ** LENGTH_POWER


def fit(texts: list[str], toxic: list[bool]) -> tuple[dict[str, float], np.ndarray]:
    """The weight of each feature and the ascending thresholds of the grades."""
    ids: dict[str, int] = {}
    found = [np.array([ids.setdefault(f, len(ids)) for f in sorted(features(t))], np.int32) for t in texts]
    y = np.array(toxic)
    clean, bad = (
        np.bincount(np.concatenate([f for f, t in zip(found, y) if t == kind]), minlength=len(ids)) for kind in (False, True)
    )
    odds = np.log((bad + 0.5) / y.sum()) - np.log((clean + 0.5) / (~y).sum())
    kept = np.flatnonzero(bad >= 4)
    kept = kept[np.argsort(-np.abs(odds[kept]) * np.sqrt(bad[kept]), kind="stable")][:FEATURES]
    place = np.full(len(ids), -1)
    place[kept] = np.arange(len(kept))
    x = np.zeros((len(texts), len(kept)), np.float32)
    for row, own in zip(x, found):
        row[place[own][place[own] >= 0]] = scale(len(own))
    odds = odds[kept]
    typical = x[:, odds > 2].sum(axis=1)
    cuts = np.quantile(typical[y], [1 / 3, 2 / 3])
    grade = np.where(y, 1 + np.searchsorted(cuts, typical, side="left"), 0)

    w, thresholds = np.zeros(len(kept)), np.array([1.0, 2.0, 3.0])
    reached = grade[:, None] >= np.arange(1, GRADES + 1)
    grown = np.zeros(len(kept)), np.zeros(GRADES)
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(thresholds - (x @ w.astype(np.float32))[:, None])) - reached
        by_w = x.T @ error.sum(axis=1).astype(np.float32) / len(x) + PENALTY * w
        by_t = -error.mean(axis=0)
        for value, slope, past in ((w, by_w, grown[0]), (thresholds, by_t, grown[1])):
            past += slope**2
            value -= 0.3 * slope / np.sqrt(past + 1e-12)
        np.maximum(w, 0, out=w)
        thresholds.sort()
    names = list(ids)
    return {names[i]: float(v) for i, v in zip(kept, w)}, thresholds


def learn(df: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> tuple[dict[str, float], np.ndarray]:
    """Fit on a bounded sample, by hashed id, of the rows that ``labels`` (``id_col, toxic``) covers."""
    known = labels.where(F.col("toxic").isNotNull()).select(id_col, (F.col("toxic") > 0).alias("is_toxic"))
    order = F.xxhash64(id_col)
    clean, bad = (known.where(F.col("is_toxic") == kind).orderBy(order, id_col).limit(ROWS_PER_KIND) for kind in (False, True))
    rows = df.select(id_col, "text").join(F.broadcast(clean.unionByName(bad)), id_col).select(id_col, "text", "is_toxic").collect()
    rows.sort(key=lambda r: (r[0], r.text or ""))
    if len({r.is_toxic for r in rows}) < 2:
        return {}, np.full(GRADES, 50.0)
    return fit([r.text for r in rows], [r.is_toxic for r in rows])


def reached_grades(texts: pa.Array, model: tuple[dict[str, float], np.ndarray]) -> np.ndarray:
    """For each text, the probabilities of reaching grades 1, 2 and 3."""
    weights, thresholds = model

    def weigh(found: set[str]) -> float:
        return scale(len(found)) * sum(weights[f] for f in sorted(found & weights.keys()))

    sums = np.array([weigh(features(t.as_py())) for t in texts], float)
    return 1 / (1 + np.exp(thresholds - sums[:, None]))


def grade_documents(df: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, severity`` (expected grade), ``toxicity`` (probability of grade 1 or more) and
    ``is_toxic`` for every row of ``text``."""
    sent = df.sparkSession.sparkContext.broadcast(learn(df, labels, id_col))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = reached_grades(batch.column("text"), sent.value)
            yield pa.record_batch({
                "id": batch.column("id"), "severity": reached.sum(axis=1), "toxicity": reached[:, 0],
                "is_toxic": reached[:, 0] >= TOXIC_FROM,
            })

    kind = df.schema[id_col].dataType.simpleString()
    scored = df.select(F.col(id_col).alias("id"), "text").mapInArrow(
        score, f"id {kind}, severity double, toxicity double, is_toxic boolean"
    )
    return scored.withColumnRenamed("id", id_col)


def drop_toxic(df: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``df`` that ``grade_documents`` finds clean, with all their columns."""
    sent = df.sparkSession.sparkContext.broadcast(learn(df, labels, id_col))
    at = df.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(reached_grades(batch.column(at), sent.value)[:, 0] < TOXIC_FROM))

    return df.mapInArrow(keep, df.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every document."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return grade_documents(documents, labels)
