"""Documents that share most of their word n-grams, by a grouped prefix join.

A document's set holds the hashes of its 5-word shingles. In one order for all documents, common
shingles last, two sets of similarity 0.75 or more share a shingle among their first quarters, the
prefixes. Documents with equal prefixes and sizes form a group. Groups that share a prefix shingle
are paired, and the members of paired groups are compared by their whole sets.

Shingles found in several documents are counted exactly; the counts only set the order. Two documents that share a shingle can
be similar only if what follows it in both, in that order, is long enough. Group pairs are
filtered by this and by size before their members are looked at.

A large family of near copies would still give pairs without end, so pairs are made in two steps: first
each group's head only with a few leaders, and its other members with the head; then only those that are not
yet linked in some way, unless bit marks of the two sets show that too many shingles differ. No pair that could join
two components is left out.

Odd input: documents without words have an empty set and stand alone. With fewer than five words
the whole text is one shingle. An empty table gives no rows. Ids are whole numbers. A document
without an id is linked to none and has no component id. Rows may repeat an id: each is compared by
its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classlens.operators.components import components
from classlens.sources.workspace import fresh_path

WORDS = 5
PERCENT = 75
#: Leaders that a large family of groups has, about.
LEADERS = 4
#: Marks of a set: for so many classes of shingles, whether it has an odd number of them.
MARKS = 512
#: Bits that tell which sets may be needed again. Others that share a bit with one are read too.
FILTER_BITS = 1 << 24
#: Shingles in fewer documents count as equally rare.
COMMON = 3
#: Common shingles whose counts are broadcast, 12 bytes each. If there are more, the rarest of them count as rare too.
MOST_COMMON = 1 << 22
#: Text whose shingles are counted in one group, and shingles that a task gathers before it deals them out.
COUNTED_BYTES, DEALT = 256 << 20, 1 << 22
#: Shingles whose counts are looked up together.
LOOKED_UP = 1 << 17

#: Bytes of each hash that stored sets keep. They are only compared two sets at a time, where 40 bits
#: keep shingles apart: sets of 1,000 meet a chance match about once in a million pairs.
KEPT_BYTES = 5

U = np.uint64
BASE, BACK = U(0x9E3779B97F4A7C15), U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers: list[np.ndarray] = [np.ones(1, U), np.ones(1, U)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(31))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of the whole text's shingles."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.concatenate([[False], ~BLANK[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64)
    if len(_powers[0]) < len(raw):
        size = 2 * len(raw)
        _powers[:] = [np.cumprod(np.r_[U(1), np.full(size, b)], dtype=U) for b in (BASE, BACK)]
    upto = np.concatenate([[U(0)], np.cumsum((raw.astype(U) + U(1)) * _powers[0][: len(raw)], dtype=U)])
    words = mixed((upto[ends] - upto[starts]) * _powers[1][starts])
    n = min(WORDS, len(words))
    out = np.full(len(words) - n + 1, U(n))
    for i in range(n):
        out = mixed(out * BASE + words[i : len(words) - n + 1 + i])
    out = out.view(np.int64)
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


def set_id(hashes: np.ndarray) -> int:
    return int(mixed(np.array([mixed(hashes.view(U)).sum(dtype=U) + U(len(hashes))], U)).view(np.int64)[0])


def packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes()


def unpacked(data: pa.Buffer) -> np.ndarray:
    kept = np.frombuffer(data, np.uint8).reshape(-1, KEPT_BYTES)
    out = np.zeros((len(kept), 8), np.uint8)
    out[:, :KEPT_BYTES] = kept
    return out.view("<i8").ravel()


def count_key(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The group that counts a shingle, and 32 more bits of its hash."""
    return ((hashes.view(U) >> U(32)) % U(parts) << U(32)) | (hashes.view(U) & U(0xFFFFFFFF))


def frequencies(own: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each of the ``own`` keys, 0 if it is not among the sorted ``keys``. They are looked up in order,
    so that one search finds in the cache what the one before has read."""
    often = np.zeros(len(own), counts.dtype)
    if len(keys):
        order = np.argsort(own)
        own = own[order]
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        often[order] = np.where(keys[at] == own, counts[at], 0)
    return often


def common_shingles(texts: DataFrame, parts: int) -> DataFrame:
    """``key, n`` of the shingles that ``COMMON`` texts or more have."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def dealt() -> pa.RecordBatch:
            keys = np.sort(count_key(np.concatenate(held), parts))
            part, starts = np.unique(keys >> U(32), return_index=True)
            ends = np.append(starts[1:], len(keys))
            low = keys.astype(np.uint32)
            return pa.record_batch({"part": pa.array(part.astype(np.int64)), "low": pa.array([low[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

        for batch in batches:
            for text in batch.column("text"):
                held.append(shingles(text.as_py()))
                size += len(held[-1])
                if size >= DEALT:
                    yield dealt()
                    held, size = [], 0
        if size:
            yield dealt()

    def counted(table: pa.Table) -> pa.Table:
        low = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["low"]]))
        starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        n = np.diff(np.append(starts, len(low)))
        keys = (table["part"][0].as_py() << 32) | low[starts[n >= COMMON]].astype(np.int64)
        return pa.table({"key": keys, "n": n[n >= COMMON]})

    return texts.select("text").mapInArrow(deal, "part long, low binary").groupBy("part").applyInArrow(counted, "key long, n long")


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        good = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = (unpacked(x.as_buffer()) for x in (a, b))
            both = np.concatenate([a, b])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            good.append(100 * common >= PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def linked_documents(df: DataFrame, id_col: str) -> DataFrame:
    """``doc, version, size, comp`` for every row: its id, the hash of its text, the size of its set and
    a label that linked documents share."""
    spark = df.sparkSession
    path = fresh_path(spark, "similar")
    rows = df.select(F.col(id_col).cast("long").alias("doc"), "text")
    texts = rows.where("doc is not null")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    parts = max(64, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // COUNTED_BYTES)
    counted = stored("common", common_shingles(rows, parts))
    total, least = 0, COMMON
    for row in counted.groupBy("n").agg(F.count("*").alias("shingles")).orderBy(F.desc("n")).toLocalIterator():
        total += row.shingles
        if total > MOST_COMMON:
            least = row.n + 1
            break
    table = counted.where(F.col("n") >= least).toArrow().sort_by("key")  # at most MOST_COMMON rows
    common = spark.sparkContext.broadcast((table["key"].to_numpy(), np.minimum(table["n"].to_numpy(), 2**31 - 1).astype(np.int32)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The size and id of each set; also group and prefix where a task meets the set first."""
        keys, counts = common.value
        known: set[int] = set()
        for batch in batches:
            out: dict[str, list] = {"size": [], "node": [], "group": [], "prefix": [], "marks": []}
            held: list[tuple[int, np.ndarray]] = []
            waiting = 0

            def place() -> None:
                """Group, prefix and marks of the sets that are held."""
                own = count_key(np.concatenate([hashes for _, hashes in held]), parts).view(np.int64)
                ends = np.cumsum([len(hashes) for _, hashes in held])
                for (row, hashes), often in zip(held, np.split(frequencies(own, keys, counts), ends[:-1])):
                    n = len(hashes)
                    prefix = hashes[np.lexsort((hashes, often))[: n - -(-PERCENT * n // 100) + 1]]
                    out["group"][row] = set_id(np.append(np.sort(prefix), n))
                    out["prefix"][row] = prefix
                    out["marks"][row] = np.packbits(np.bincount(hashes & (MARKS - 1), minlength=MARKS) & 1 == 1).view(np.int64)

            for row, (doc, text) in enumerate(zip(batch.column("doc"), batch.column("text"))):
                hashes = shingles(text.as_py())
                node, n = set_id(hashes), len(hashes)
                for column, value in zip(out.values(), (n, node, None, None, None)):
                    column.append(value)
                if n and doc.is_valid and node not in known:
                    known.add(node)
                    held.append((row, hashes))
                    waiting += n
                    if waiting >= LOOKED_UP:
                        place()
                        held, waiting = [], 0
            if held:
                place()
            yield pa.record_batch({
                "doc": batch.column("doc"), "version": batch.column("version"),
                **{k: pa.array(v, pa.list_(pa.int64()) if k in ("prefix", "marks") else pa.int64()) for k, v in out.items()},
            })

    seen = stored("sets", rows.withColumn("version", F.xxhash64("text")).mapInArrow(describe, "doc long, version long, size long, node long, group long, prefix array<long>, marks array<long>"))
    docs = seen.select("doc", "version", "size", "node")
    starts = seen.where("group is not null")
    members = starts.select("group", "node", "size", "marks").distinct()
    # ``left``: how much of the set lies from this shingle on.
    entries = starts.select("group", "size", F.posexplode("prefix").alias("place", "token"))
    entries = entries.select("token", "group", "size", (F.col("size") - F.col("place")).alias("left")).repartition("token").distinct()
    by_token = Window.partitionBy("token").orderBy(F.xxhash64(F.pmod("token", F.lit(LEADERS)), "group"), "group")
    placed = entries.withColumn("leader", F.first(F.struct("group", "size", "left")).over(by_token))
    placed = placed.withColumn("more", F.lead("group").over(by_token).isNotNull())
    shared = stored("shared", placed.where("leader.group <> group or more"))

    # Members of groups that meet another, or that hold several sets.
    many = members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group")
    meeting = shared.select("group").union(many).distinct()
    members = stored("members", members.join(meeting, "group", "left_semi"))

    # One document of each such set is read again, where it lies.
    chosen = docs.where("doc is not null").groupBy("node").agg(F.min("doc").alias("doc")).join(members.select("node").distinct(), "node", "left_semi")
    bit = F.col("doc").bitwiseAND(FILTER_BITS - 1)
    bits = chosen.select(F.shiftright(bit, 3).cast("int").alias("at"), F.expr("shiftleft(1, cast(doc & 7 as int))").alias("bit"))
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    table = bits.groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow()  # at most FILTER_BITS / 8 rows
    filled[table["at"].to_numpy()] = table["bit"].to_numpy()
    needed = spark.sparkContext.broadcast(filled)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("doc").to_numpy() & (FILTER_BITS - 1)
            wanted = (needed.value[place >> 3] >> (place & 7)) & 1 == 1
            found = [shingles(text.as_py()) for text in batch.column("text").filter(pa.array(wanted))]
            yield pa.record_batch({
                "node": pa.array([set_id(x) for x in found], pa.int64()), "set": pa.array([packed(x) for x in found], pa.binary())
            })

    held = stored("held", texts.mapInArrow(sets, "node long, set binary"))

    def links(pairs: DataFrame) -> DataFrame:
        a, b = (held.select(F.col("node").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
        return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(verify, "a long, b long")

    def possible(a: str, b: str) -> Column:
        """Whether two sets can be similar, of which ``left`` lies from their first common shingle on."""
        sizes = [F.col(f"{x}size") for x in (a, b)]
        return (100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes)) & (
            (100 + PERCENT) * F.least(f"{a}left", f"{b}left") >= PERCENT * (sizes[0] + sizes[1])
        )

    def close(a: str, b: str) -> Column:
        """Whether the marks of two sets allow a link: each mark that differs stands for a shingle that only one has."""
        differ = sum(F.bit_count(F.col(f"{a}marks")[i].bitwiseXOR(F.col(f"{b}marks")[i])) for i in range(MARKS // 64))
        return (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col(f"{a}size") + F.col(f"{b}size"))

    heads = members.groupBy("group").agg(F.min("node").alias("head"))
    led = shared.where((F.col("leader.group") != F.col("group")) & possible("", "leader."))
    led = led.select("group", F.col("leader.group").alias("leader")).distinct()
    led = led.join(heads, "group").join(heads.select(F.col("group").alias("leader"), F.col("head").alias("b")), "leader")
    within = members.join(heads, "group").where("node <> head")
    first = led.select(F.least("head", "b").alias("a"), F.greatest("head", "b").alias("b")).where("a <> b")
    first = stored("first", links(first.union(within.select(F.least("node", "head"), F.greatest("node", "head"))).distinct()))

    # Only members of different components are still to be compared.
    labelled = stored("labelled", members.join(components(first), "node", "left").withColumn("comp", F.coalesce("comp", "node")))
    open_tokens = shared.select("token", "group", "left").join(labelled, "group")
    apart = open_tokens.groupBy("token").agg(F.min("comp").alias("low"), F.max("comp").alias("high")).where("low < high")
    rest = stored("rest", open_tokens.join(apart.select("token"), "token", "left_semi").drop("group"))
    other = rest.select("token", F.struct("node", "size", "left", "comp", "marks").alias("h"))
    pairs = rest.join(other, "token").where((F.col("comp") < F.col("h.comp")) & possible("", "h.") & close("", "h."))
    inside = labelled.select("group", F.struct("node", "size", "comp", "marks").alias("h"))
    inside = labelled.join(inside, "group").where((F.col("comp") < F.col("h.comp")) & close("", "h."))
    pairs = pairs.select("node", "h.node").union(inside.select("node", "h.node")).toDF("a", "b").distinct()
    second = stored("second", links(pairs))
    final = components(first.union(second))

    return docs.join(final, "node", "left").select("doc", "version", "size", F.coalesce("comp", "node").alias("comp"))


def similar_documents(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, n_shingles, component_id`` (the least id reachable by links) for every document."""
    least = linked_documents(df, id_col)
    ids = least.where("size > 0").groupBy("comp").agg(F.min("doc").alias("component_id"))
    return least.join(ids, "comp", "left").select(
        F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.expr("size > 0 and doc is not null"), F.col("component_id")).otherwise(F.col("doc")).alias("component_id"),
    )


def one_of_each_component(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``df`` with the least id of each component, one for each. Rows without an id all stay."""
    path = fresh_path(df.sparkSession, "chosen")
    versions = linked_documents(df, id_col).where("doc is not null").groupBy("comp", "size", "doc", "version").agg(F.count("*").alias("n"))
    # Documents without words stand alone, though they share a label.
    alone = F.when(F.col("size") == 0, F.col("doc"))
    first = versions.groupBy("comp", alone.alias("alone")).agg(F.min(F.struct("doc", "version", "n")).alias("first"))
    first.select(F.col("first.doc").alias("_doc"), F.col("first.version").alias("_version"), F.col("first.n").alias("_n")).write.parquet(path)
    chosen = df.sparkSession.read.parquet(path)
    doc, version = F.col(id_col).cast("long"), F.xxhash64("text")

    def rows(of: DataFrame) -> DataFrame:
        return df.join(of, (doc == F.col("_doc")) & (version == F.col("_version")), "left_semi")

    repeated = rows(chosen.where("_n > 1")).withColumn("_version", version).dropDuplicates([id_col, "_version"]).drop("_version")
    return rows(chosen.where("_n = 1")).union(repeated).union(df.where(doc.isNull()))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
