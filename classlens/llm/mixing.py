"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source's documents are put in a hashed order and read as one stream of words, cut into blocks.
A source gives the first words of its stream, up to its target, starting again after the end. The
number of blocks that each output shard gets from each source is drawn by a splitting tree: every
node halves its shards and draws, source by source, how many of its blocks go to the left half
(hypergeometric, given what the sources before have drawn), so that all quotas stay exact. A shard's
blocks of a source are consecutive in the hashed order and disjoint from all others; within a shard
the pieces are ordered by another hash.

Everything is made of DataFrame operations. Only one row per source, or per source and shard, is
ever gathered. Odd input: a null text has no words and is never taken; a null source is a source of
its own; repeated ids are told apart by nothing and share a place in the order. An empty table
gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.sources.workspace import shared_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4_096
SHARDS = 16
#: Words of a shard that one output partition holds, about: 25 MB of text.
PART_WORDS = 1 << 22
#: Parts of a source's stream whose lengths are summed on their own.
STREAM_PARTS = 1_024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def words_between(text: Column, first: Column, count: Column) -> Column:
    """``count`` words of the text from the ``first`` on, with the white space after each. White space
    at the start of the text belongs to its first word."""
    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    blank = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)  # then the first part holds no word
    start = F.when(first == 0, 1).otherwise(first + blank + 1)
    return F.array_join(F.slice(parts, start.cast("int"), (count + F.when(first == 0, blank).otherwise(0)).cast("int")), "")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, weight, target``: words that each source should give.

    Sources weigh WEIGHTS in turn and share SHARE of all words; none gives more than MOST_REPEATS
    times its size, and the excess is shared by the others. So each gives the lesser of that bound
    and weight x level, for one common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    bound = MOST_REPEATS * F.col("source_size")
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    below = filled.rowsBetween(Window.unboundedPreceding, -1)
    beyond = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (SHARE * F.col("total") - F.coalesce(F.sum(bound).over(below), F.lit(0))) / F.sum("weight").over(beyond)
    return (
        per.withColumn("weight", weight)
        .withColumn("full_at", bound / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", "weight",
                F.least(bound.cast("double"), F.col("weight") * F.coalesce("level", F.lit(math.inf))).alias("target"))
    )


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked``, for a uniform ``u``.

    The distribution is summed up within eight deviations of its mean, by the ratios of neighbouring
    probabilities.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(F.greatest(mean * (1 - marked / F.greatest(total, F.lit(1))), F.lit(0.0))) * 8 + 8
    low = F.greatest(F.lit(0).cast("long"), drawn + marked - total, F.floor(mean - spread))
    high = F.least(drawn, marked, F.ceil(mean + spread))

    steps = F.when(high > low, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))

    def next_p(state: Column, x: Column) -> Column:
        return state["p"] * (marked - x) * (drawn - x) / ((x + 1.0) * (total - marked - drawn + x + 1.0))

    def add(state: Column, x: Column) -> Column:
        return F.struct(next_p(state, x).alias("p"), (state["sum"] + next_p(state, x)).alias("sum"))

    def walk(state: Column, x: Column) -> Column:
        on = F.struct(
            next_p(state, x).alias("p"), (state["sum"] + next_p(state, x)).alias("sum"), state["goal"].alias("goal"),
            (x + 1).alias("x"),
        )
        return F.when(state["sum"] < state["goal"], on).otherwise(state)

    one = F.lit(1.0)
    goal = u * F.aggregate(steps, F.struct(one.alias("p"), one.alias("sum")), add)["sum"]
    start = F.struct(one.alias("p"), one.alias("sum"), goal.alias("goal"), low.cast("long").alias("x"))
    return F.aggregate(steps, start, walk)["x"]


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``source, shard, first_block, end_block`` from ``source, blocks``, by the splitting tree.

    Sources are drawn one after another within a node, so a step of the tree visits each source's
    row once, with what the earlier ones have left.
    """
    rows = F.sort_array(F.collect_list(F.struct(F.xxhash64("source").alias("key"), "source", "blocks")))
    nodes = quotas.groupBy().agg(rows.alias("rows")).select(F.lit(0).alias("node"), "rows")
    width = shards
    while width > 1:
        count = F.aggregate("rows", F.lit(0).cast("long"), lambda a, r: a + r["blocks"])
        nodes = nodes.withColumn("total", count).withColumn("drawn", F.floor(F.col("total") / 2))
        state = F.struct(F.col("total").alias("total"), F.col("drawn").alias("drawn"), F.array().cast("array<bigint>").alias("left"))
        node, level = F.col("node"), width

        def visit(s: Column, r: Column) -> Column:
            u = (F.pmod(F.xxhash64(r["key"], node, F.lit(level), F.lit(seed)), F.lit(1 << 40)) + 0.5) / (1 << 40)
            x = hypergeometric(s["total"], r["blocks"], s["drawn"], u).cast("long")
            return F.struct(
                (s["total"] - r["blocks"]).alias("total"), (s["drawn"] - x).alias("drawn"), F.concat(s["left"], F.array(x)).alias("left")
            )

        left = F.aggregate("rows", state, visit)["left"]
        share = lambda of: F.transform("rows", lambda r, i: F.struct(r["key"].alias("key"), r["source"].alias("source"), of(r, i).alias("blocks")))
        nodes = nodes.withColumn("left", left).select(
            "node", share(lambda r, i: F.get("left", i)).alias("a"), share(lambda r, i: r["blocks"] - F.get("left", i)).alias("b")
        ).select("node", F.posexplode(F.array("a", "b")).alias("side", "rows"))
        nodes = nodes.select((F.col("node") * 2 + F.col("side")).alias("node"), "rows").checkpoint()
        width //= 2
    upto = Window.partitionBy("source").orderBy("shard")
    return (
        nodes.select(F.col("node").alias("shard"), F.explode("rows").alias("r"))
        .select("shard", "r.source", "r.blocks")
        .withColumn("end_block", F.sum("blocks").over(upto))
        .select("source", "shard", (F.col("end_block") - F.col("blocks")).alias("first_block"), "end_block")
    )


def draw_mix(df: DataFrame, id_col: str = "doc_id", shards: int = SHARDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes with their sources' targets, and the mix itself.

    The first has ``id_col, source, size, source_size, target``. The second has one row per piece:
    ``id_col, turn, shard, place, first_word, n_words, whole``; ``turn`` counts the passes over the source, a
    shard is read in the order of ``place``, and ``whole`` pieces are all of their document.
    ``shards`` is a power of two.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    shared_dir(df.sparkSession)
    order = F.xxhash64(id_col, F.lit(seed))
    sizes = df.select(id_col, "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes).withColumn("quota", F.round("target").cast("long")).checkpoint()
    quotas = targets.select("source", F.ceil(F.col("quota") / BLOCK_WORDS).alias("blocks"))
    bounds = split_quotas(quotas, shards, seed).groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("first_block", "end_block", "shard"))).alias("bounds")
    )
    known = targets.join(bounds, targets["source"].eqNullSafe(bounds["source"])).drop(bounds["source"])

    part = F.pmod(order, F.lit(STREAM_PARTS))
    rows = sizes.withColumn("part", part).withColumn("order", order)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "part").agg(F.sum("size").alias("n")).select(
        "source", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")
    )
    within = Window.partitionBy("source", "part").orderBy("order", id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("upto", F.sum("size").over(within))
    placed = placed.join(starts, placed["source"].eqNullSafe(starts["source"]) & (placed["part"] == starts["part"])).select(
        placed[id_col].alias("id"), placed["source"], "size", (F.col("part_start") + F.col("upto") - F.col("size")).alias("start")
    )
    placed = placed.join(known, placed["source"].eqNullSafe(known["source"])).drop(known["source"])
    described = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        id_col, sizes["source"], "size", "source_size", "target"
    )

    passes = placed.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))))
    passes = passes.withColumn("start", F.col("start") + F.col("turn") * F.col("source_size"))
    end = F.least(F.col("start") + F.col("size"), F.col("quota"))
    passes = passes.withColumn("end", end).where("end > start")
    meets = F.filter("bounds", lambda b: (b["first_block"] * BLOCK_WORDS < F.col("end")) & (b["end_block"] * BLOCK_WORDS > F.col("start")))
    pieces = passes.select("id", "turn", "start", "end", "size", F.explode(meets).alias("b")).select(
        "id", "turn", "size", F.col("b.shard").alias("shard"), F.col("start").alias("doc_start"),
        F.greatest("start", F.col("b.first_block") * BLOCK_WORDS).alias("from"),
        F.least("end", F.col("b.end_block") * BLOCK_WORDS).alias("to"),
    )
    mix = pieces.select(
        F.col("id").alias(id_col), "turn", "shard", F.xxhash64("shard", "id", "from", F.lit(seed)).alias("place"),
        (F.col("from") - F.col("doc_start")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"),
        (F.col("to") - F.col("from") == F.col("size")).alias("whole"),
    )
    return described, mix


def take_mix(df: DataFrame, shards: int = SHARDS, seed: int = 1, part_words: int = PART_WORDS) -> DataFrame:
    """The mix's pieces of the rows of ``df``, with the columns of ``df``, ``shard`` and ``place``.

    Each shard is one or more partitions in the order of ``place``, as many as keep each near ``part_words``
    words, so that partitions stay as large however much is mixed. A text is cut where its source's quota or its
    shard's share ends, so that the words of every source are those drawn.
    """
    kept = df.drop("shard", "place")
    rows = kept.withColumn("_row", F.xxhash64(*kept.columns))
    described, mix = draw_mix(rows, "_row", shards, seed)
    words = described.agg(F.sum("size")).first()[0] or 0
    parts = max(1, math.ceil(SHARE * words / shards / part_words))
    pieces = mix.select("_row", "shard", "place", F.col("first_word").alias("_first"), F.col("n_words").alias("_n"), F.col("whole").alias("_whole"))
    # Equal rows have pieces each, and any of them can give the text.
    again = F.lag(F.lit(True)).over(Window.partitionBy("_row").orderBy("_row"))
    once = rows.withColumn("_again", again).where("_again is null")
    text = F.when(F.col("_whole"), F.col("text")).otherwise(words_between(F.col("text"), F.col("_first"), F.col("_n")))
    taken = once.join(pieces, "_row").withColumn("text", text).select(*kept.columns, "shard", "place")
    # Places are hashes, spread evenly over all 64-bit numbers: equal ranges of them are parts of equal size.
    part = F.least(F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * parts), F.lit(parts - 1))
    return taken.repartitionById(shards * parts, (F.col("shard") * parts + part).cast("int")).sortWithinPartitions("place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    described, mix = draw_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return described.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )
