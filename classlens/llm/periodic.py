"""Runs of words that repeat with a period, found with minimizers at several scales.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that holds
at least four periods and six words, and that no neighbouring word extends. Periods below
``SHORT`` are found by comparing the words with themselves at each such lag. For the others, scale
w covers the periods from w to 2w - 1: of every w neighbouring places the one with the least hash
is marked. Inside a run the marks repeat at the distance of the period, and so do the 2w words that
follow them. Two successive marks with equal words in that sense are a seed, which is extended word by word.

All texts of a batch are searched as one sequence, with a word of its own after each text, so that no
run crosses a border. Words are compared as such, never by hashes alone.

Odd input: null, empty and blank texts have no words and no runs, and collapse to an empty text. An
empty table gives no rows. Rows may repeat. Columns named ``n_words``, ``runs`` or ``collapsed`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classlens.llm.words import BLANK, split_words, text_slices

MIN_WORDS, MIN_PERIODS = 6, 4
SHORT = 8
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a * U(0x9E3779B97F4A7C15) + b)


def alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many items are equal from the start on."""
    n, at, size = min(len(a), len(b)), 0, 64
    while at < n:
        end = min(at + size, n)
        different = np.flatnonzero(a[at:end] != b[at:end])
        if len(different):
            return at + int(different[0])
        at, size = end, 2 * size
    return n


def is_smallest(ids: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of two periods or more has no smaller one, which would divide this."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        while rest % factor == 0:
            rest //= factor
        less = period // factor
        if (ids[start : start + period] == ids[start + less : start + less + period]).all():
            return False
    return True


def short_runs(ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(ids))):
        same = np.concatenate([[False], ids[period:] == ids[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        for i in np.flatnonzero(lengths >= max(MIN_WORDS, MIN_PERIODS * period)):
            yield int(starts[i]), int(lengths[i]), period


def seeds(ids: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """Places and distances of equal words that follow successive marks, by distance and place."""
    grams, size = mixed(ids.astype(U)), 1  # hashes of ``size`` words from each place on
    while size < SHORT:
        grams, size = joined(grams[:-size], grams[size:]), 2 * size
    priority, least, width = grams, np.arange(len(grams)), 1
    while MIN_PERIODS * size <= longest:
        while width < size:
            a, b = least[:-width], least[width:]
            least, width = np.where(priority[b] < priority[a], b, a), 2 * width
        grams, size = joined(grams[:-size], grams[size:]), 2 * size
        marks = np.unique(least)
        marks = marks[marks < len(grams)]
        marks = marks[np.argsort(grams[marks], kind="stable")]
        apart = np.diff(marks)
        found = np.flatnonzero((grams[marks[1:]] == grams[marks[:-1]]) & (apart >= width) & (apart < 2 * width))
        for i in found[np.lexsort((marks[found], apart[found]))]:
            yield int(marks[i]), int(apart[i])


def find_runs(ids: np.ndarray, longest: int) -> np.ndarray:
    """``start, length, period`` of all runs in a sequence, by start and period; ``longest`` bounds their length."""
    runs = list(short_runs(ids))
    known, end = 0, 0
    for place, period in seeds(ids, longest):
        if period == known and place + period < end:
            continue
        start = place - alike(ids[:place][::-1], ids[: place + period][::-1])
        known, end = period, place + alike(ids[place:], ids[place + period :]) + period
        if end - start >= MIN_PERIODS * period:
            runs.append((start, end - start, period))
    runs = sorted(run for run in runs if is_smallest(ids, run[0], run[2]))
    return np.array(runs, np.int64).reshape(-1, 3)


def search(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """How many words each text has, its runs, and the text with each run cut to its first period."""
    lists = split_words(texts, lambda raw: ~BLANK[raw], lower=False).lists
    words, counts = lists.flatten(), np.diff(lists.offsets.to_numpy())
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # Text t's words lie from first[t] on, and a word that occurs nowhere else follows them.
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    ids = np.empty(first[-1], np.int64)
    border = np.zeros(len(ids), bool)
    border[first[1:] - 1] = True
    ids[~border] = codes
    ids[border] = len(codes) + np.arange(len(counts))
    runs = find_runs(ids, int(counts.max(initial=0)))

    text = np.searchsorted(first, runs[:, 0], "right") - 1
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = (np.cumsum(change[:-1]) == 0)[~border]
    upto = np.concatenate([[0], np.cumsum(kept)])[lists.offsets.to_numpy()].astype(np.int32)
    left = pa.ListArray.from_arrays(pa.array(upto), words.filter(pa.array(kept)))
    by_text = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]
    )
    return pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(by_text), rows), pc.binary_join(left, b" ").cast(pa.string())


def periodic_runs(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``n_words``, ``runs`` (first word from 0, length and period in words) of the whole texts, and
    ``collapsed``: the words outside runs and in their first periods, joined by one space."""
    kept = df.drop("n_words", "runs", "collapsed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            found = search(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "n_words", "runs", "collapsed"])

    return kept.mapInArrow(run, StructType([*kept.schema, *StructType.fromDDL(FOUND)]))


def run_summary(df: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods (the first of equals), and checksums of
    the list of runs and of the collapsed text."""
    found = periodic_runs(df.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
