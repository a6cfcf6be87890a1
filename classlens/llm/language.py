"""Language identification with string kernels.

Two texts are compared by the byte n-grams of one to three bytes that both contain (the blended
presence kernel, divided by the root of both texts' n-gram counts). Nyström landmarks, a few texts
of each language, span the feature space, and kernel ridge regression is fitted there for each
language against the rest. The kernel is linear in the presence vectors, so the fitted model folds
into one weight column per language, and a block of texts is scored by one product with that matrix.

Odd input: null texts and texts without letters get ``und`` and score 0. Rows without a language
are not learnt from. An empty table gives no rows; without any labelled row every text is ``und``.
Repeated rows are each scored. Columns other than the id, ``text`` and ``lang`` are ignored, whatever their names.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled rows of each language that the model is fitted on, and landmarks among them, at most.
ROWS_PER_LANGUAGE = 600
LANDMARKS_PER_LANGUAGE = 48
RIDGE = 1e-3
#: Texts whose full vectors are in memory at once.
BLOCK = 64
HASH_BITS = 16
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def presence(text: str) -> np.ndarray:
    """For every n-gram hash, whether the whole text holds a byte n-gram of length 1 to 3 with it."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    seen = np.zeros(1 << HASH_BITS, bool)
    code = np.zeros(len(raw), np.uint32)
    for n in (1, 2, 3):
        code = code[: max(0, len(raw) - n + 1)] * np.uint32(256) + raw[n - 1 :]
        seen[((code + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)] = True
    return seen


def unit_vectors(seen: np.ndarray) -> np.ndarray:
    """Rows of presence marks, scaled to unit length."""
    return seen / np.sqrt(np.maximum(1, seen.sum(axis=1, keepdims=True, dtype=np.float32)))


def fit(packed: list[bytes], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The languages in order, and a weight for each n-gram hash and language.

    ``packed`` holds each text's presence marks as bits.
    """
    def vectors(some: list[bytes]) -> np.ndarray:
        return unit_vectors(np.unpackbits(np.frombuffer(b"".join(some), np.uint8)).reshape(len(some), -1))

    names = sorted(set(languages))
    y = np.array([[a == b for b in names] for a in languages], float)
    marks = np.concatenate([np.flatnonzero(y[:, j])[:LANDMARKS_PER_LANGUAGE] for j in range(len(names))])
    landmarks = vectors([packed[i] for i in marks])
    among, eigen = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = among > 1e-6 * among.max()
    whiten = eigen[:, keep] / np.sqrt(among[keep])
    # Full vectors are held for a few texts at a time only.
    kernel = np.concatenate([vectors(packed[i : i + BLOCK]) @ landmarks.T for i in range(0, len(packed), BLOCK)])
    features = kernel @ whiten
    ridge = RIDGE * len(packed) * np.eye(features.shape[1])
    coefficients = np.linalg.solve(features.T @ features + ridge, features.T @ y)
    return names, (landmarks.T @ (whiten @ coefficients)).astype(np.float32)


def predict_languages(df: DataFrame, learn_from: Column, id_col: str = "doc_id") -> DataFrame:
    """``id_col, lang_pred, score`` for every row of ``text``, learnt from rows that ``learn_from``
    admits and whose ``lang`` is set; a bounded sample by hashed id is fitted."""
    known = df.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").count().collect()
    wanted = F.lit(False)
    for row in counts:
        share = min(1.0, ROWS_PER_LANGUAGE / row["count"])
        wanted |= (F.col("lang") == row["lang"]) & (F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.packbits(presence(text.as_py())).tobytes() for text in batch.column("text")]
            yield pa.record_batch({"lang": batch.column("lang"), "seen": pa.array(seen, pa.binary())})

    # The driver gets 8 KB for each text of the sample, however long it is. Sorted, the model doesn't depend on
    # the order in which rows arrive.
    sample = known.where(wanted).select("text", "lang").mapInArrow(marks, "lang string, seen binary") if counts else None
    rows = sorted((bytes(r.seen), r.lang) for r in sample.collect()) if counts else []
    rows.sort(key=lambda r: zlib.crc32(r[0]))
    model = fit([seen for seen, _ in rows], [lang for _, lang in rows]) if rows else ([], None)
    sent = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = sent.value
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                texts = [text.as_py() for text in part.column("text")]
                best, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
                scored = [i for i, text in enumerate(texts) if names and has_letter(text)]
                if scored:
                    votes = unit_vectors(np.array([presence(texts[i]) for i in scored])) @ weights
                    for i, j in zip(scored, votes.argmax(axis=1)):
                        best[i] = names[j]
                    sure[scored] = np.clip(votes.max(axis=1), 0, 1)
                yield pa.record_batch({"id": part.column("id"), "lang_pred": pa.array(best, pa.string()), "score": pa.array(sure)})

    kind = df.schema[id_col].dataType.simpleString()
    scored = df.select(F.col(id_col).alias("id"), "text").mapInArrow(score, f"id {kind}, lang_pred string, score double")
    return scored.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter, by checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
