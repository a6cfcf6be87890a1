"""Spelling variants: words one edit away from another, and the common form each goes back to.

Words are maximal runs of letters from A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. Two words
are near if one inserted, deleted or replaced character makes one from the other. To find such
pairs without comparing all words, the shorter word is cut into two chunks. One edit leaves one of
them as it is, and the longer word has it as a gram at the same place or one further on. The other
chunk, which holds the edit, is cut in two again, and one of these parts stays as well. So a word has four
keys: a chunk with half of the other, each at its place. The longer word has the same keys made of
its grams, and words that share a key are compared in full.

A word's form is its most frequent near word, if that is ``RATIO`` times as frequent or more. Its root is
found by following forms; each is so much more frequent that the way is short.

Odd input: null texts have no words. An empty table gives no rows. Rows may repeat and count again.
No other column than the text is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classlens.llm.words import latin_letters, split_words, text_slices
from classlens.sources.workspace import fresh_path

MIN_CHARS, MIN_COUNT, RATIO = 7, 2, 10


def word_counts(df: DataFrame, text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``word, n`` over the whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"), latin_letters).lists.flatten().cast(pa.string())
            found = words.filter(pc.greater_equal(pc.utf8_length(words), min_chars)).value_counts()
            yield pa.record_batch({"word": found.field("values"), "n": found.field("counts")})

    return df.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def keys(word: Column, size: Column, longer: int) -> Column:
    """The four keys that a word shares with those of ``size`` characters, being ``longer`` by 0 or 1."""
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    return F.array(*(
        F.xxhash64(size, F.lit(i), F.substring(word, F.lit(1), a), F.substring(word, b + 1 + longer, size))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
    ))


def near_words(words: DataFrame) -> DataFrame:
    """``a, n_a, b, n_b`` for each pair of near words in ``word, n``, once."""
    size = F.char_length("word").cast("long")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(keys(F.col("word"), size, 0)).alias("key"))
    grams = F.array(F.struct(F.lit(False).alias("longer"), keys(F.col("word"), size, 0).alias("keys")),
                    F.struct(F.lit(True).alias("longer"), keys(F.col("word"), size - 1, 1).alias("keys")))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(grams).alias("g"))
    grams = grams.select("b", "n_b", "g.longer", F.explode("g.keys").alias("key"))
    return chunks.join(grams, "key").where(
        (F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    ).select("a", "n_a", "b", "n_b").distinct()


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``."""
    spark = words.sparkSession
    path = fresh_path(spark, "spelling")
    words.write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n")),
    )).alias("p")).select("p.*")
    # The least of (-n, word) is the most frequent near word, and the first of equals.
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.n") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n"))).alias("f"),
    ).select("word", "n", "n_near", "f.form", "f.form_n")
    found.write.parquet(f"{path}/forms")
    found = spark.read.parquet(f"{path}/forms")

    # Each pass doubles the part of the way that is known.
    roots, steps = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        steps += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{path}/roots-{steps}")
        joined = spark.read.parquet(f"{path}/roots-{steps}")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def word_variants(docs: DataFrame) -> DataFrame:
    """The forms of all words that ``docs`` hold at least ``MIN_COUNT`` times."""
    return spelling_variants(word_counts(docs).where(F.col("n") >= MIN_COUNT))
