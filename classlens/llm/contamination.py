"""Benchmark passages in training texts.

The windows of all benchmark items, ten successive words each, are broadcast as a hash set. Each
text's own windows are looked up in it, hits are verified word by word, and the words inside them can be
cut out, or the whole documents dropped. An item of fewer words is one shorter window.

Windows are broadcast ``AT_ONCE`` bytes at a time. Benchmarks fit in one part; if not, the documents
are searched once for every part, so that a worker's memory doesn't grow with the benchmark.

Words are ASCII letters and digits and all characters beyond ASCII, A-Z in lower case. Odd input:
null texts and texts without words hold no passage and none is found in them. Empty tables give
no rows, or no hits. Rows may repeat. Items without an id are searched for but not listed. Columns
named ``n_words``, ``passages`` or ``items`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classlens.llm.words import WORD, Words, split_words, text_slices
from classlens.sources.workspace import fresh_path

WINDOW = 10
#: Bytes of windows that are broadcast together.
AT_ONCE = 64 << 20
#: Words lie from ``first`` to before ``end``, characters from ``start`` on for ``length`` UTF-8 bytes.
FOUND = "n_words long, passages array<struct<first: long, end: long, start: long, length: long>>, items array<string>"
NAMES = ["n_words", "passages", "items"]


def words_of(texts: pa.Array) -> Words:
    return split_words(texts, lambda raw: WORD[raw])


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item, words`` of each different window of each item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch({"item": batch.column("item"), "words": words_of(batch.column("text")).lists.cast(pa.list_(pa.string()))})

    words = items.mapInArrow(split, "item string, words array<string>").where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    return words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("words")).distinct()


class WindowSet:
    """Windows as rows of word numbers, sorted by a hash, and the items that hold each."""

    def __init__(self, table: pa.Table):
        lists = table["words"].combine_chunks().cast(pa.list_(pa.binary()))
        words = lists.flatten().dictionary_encode()
        self.vocabulary = words.dictionary
        codes, sizes = words.indices.to_numpy().astype(np.int64), np.diff(lists.offsets.to_numpy())
        starts = np.cumsum(sizes) - sizes
        names = table["item"].combine_chunks().dictionary_encode()
        self.items, item = names.dictionary, names.indices.fill_null(-1).to_numpy()
        #: By length: hashes, windows, and where their items start and end in a list of items.
        self.by_length: dict[int, tuple[np.ndarray, ...]] = {}
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            windows, which = np.unique(codes[starts[rows, None] + np.arange(size)], axis=0, return_inverse=True)
            hashes, order = self.hash(windows), np.argsort(self.hash(windows), kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            which = place[which.ravel()]
            by = np.argsort(which, kind="stable")
            bounds = np.searchsorted(which[by], np.arange(len(order) + 1))
            self.by_length[int(size)] = hashes[order], windows[order], bounds, item[rows][by]

    @staticmethod
    def hash(windows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            out = (out ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out

    def find(self, words: Words) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Places of the words where windows of a length start, that length, and pairs of such a place and an item."""
        codes = pc.index_in(words.lists.flatten(), value_set=self.vocabulary).fill_null(-1).to_numpy()
        text = np.repeat(np.arange(len(words.lists)), np.diff(words.lists.offsets.to_numpy()))
        known = np.concatenate([[0], np.cumsum(codes >= 0)])
        for size, (hashes, windows, bounds, items) in self.by_length.items():
            if len(codes) < size:
                continue
            whole = (known[size:] - known[:-size] == size) & (text[size - 1 :] == text[: len(text) - size + 1])
            places = np.flatnonzero(whole)
            own = codes[places[:, None] + np.arange(size)]
            wanted = self.hash(own)
            at, last = np.searchsorted(hashes, wanted), np.searchsorted(hashes, wanted, "right")
            while (on := np.flatnonzero(at < last)).size:  # more than once only where different windows share a hash
                good = on[(windows[at[on]] == own[on]).all(axis=1)]
                counts = bounds[at[good] + 1] - bounds[at[good]]
                spread = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[at[good]], counts)
                yield places[good], size, np.repeat(places[good], counts), items[spread]
                at = at + 1


def mark(batch: pa.RecordBatch, text_col: str, windows: WindowSet) -> list[pa.Array]:
    """The columns of ``NAMES``, with what ``batch`` has in them already."""
    words = words_of(batch.column(text_col))
    offsets = words.lists.offsets.to_numpy().astype(np.int64)
    change = np.zeros(offsets[-1] + 1, np.int64)
    earlier = batch.column("passages")
    text = np.repeat(np.arange(batch.num_rows), np.diff(earlier.offsets.to_numpy()))
    for name, step in (("first", 1), ("end", -1)):
        np.add.at(change, earlier.flatten().field(name).to_numpy() + offsets[text], step)
    pairs = [np.empty((0, 2), np.int64)]
    for places, size, where, items in windows.find(words):
        np.add.at(change, places, 1)
        np.add.at(change, places + size, -1)
        pairs.append(np.stack([np.searchsorted(offsets, where, "right") - 1, items], axis=1)[items >= 0])
    inside = np.cumsum(change[:-1]) > 0
    begins, stops = inside.copy(), inside.copy()
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    first, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    text = np.searchsorted(offsets, first, "right") - 1
    text_starts = np.concatenate([[0], words.text_ends])
    start = words.starts[first]
    passages = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)),
        pa.StructArray.from_arrays(
            [pa.array(x) for x in (first - offsets[text], end - offsets[text], start - text_starts[text], words.ends[end - 1] - start)],
            ["first", "end", "start", "length"],
        ),
    )
    found = np.unique(np.concatenate(pairs), axis=0)
    names = windows.items.take(pa.array(found[:, 1]))
    new = pa.ListArray.from_arrays(pa.array(np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)), names)
    items = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), new.to_pylist())]
    return [pa.array(np.diff(offsets)), passages, pa.array(items, pa.list_(pa.string()))]


def benchmark_passages(
    df: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", window: int = WINDOW, at_once: int = AT_ONCE
) -> DataFrame:
    """``df`` with ``n_words``, the ``passages`` that lie in windows of the benchmark, longest possible, and
    the ``items`` whose windows occur, sorted as strings."""
    spark = df.sparkSession
    path = fresh_path(spark, "test-windows")
    item_windows(benchmark.select(F.col(item_col).cast("string").alias("item"), "text"), window).write.parquet(path)
    windows = spark.read.parquet(path)
    size = windows.agg(F.sum(F.octet_length(F.array_join("words", " ")) + 8 * window)).first()[0] or 0
    parts = 1 + size // at_once
    out = df.drop(*NAMES).selectExpr("*", "0L as n_words", *(f"cast(array() as {f.dataType.simpleString()}) as {f.name}" for f in StructType.fromDDL(FOUND)[1:]))
    schema = StructType([*df.drop(*NAMES).schema, *StructType.fromDDL(FOUND)])
    for part in range(parts):
        table = windows.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).toArrow()  # about at_once bytes
        known = spark.sparkContext.broadcast(WindowSet(table))

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text_col):
                yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *mark(batch, text_col, known.value)], names=batch.schema.names)

        out = out.mapInArrow(search, schema)
        if part + 1 < parts:
            path = fresh_path(spark, "searched")
            out.write.parquet(path)
            out = spark.read.parquet(path)
    return out


def without_benchmark_passages(df: DataFrame, benchmark: DataFrame, text_col: str = "text", whole_documents: bool = False) -> DataFrame:
    """``df`` with benchmark passages cut out of its texts, or without the documents that hold any."""
    found = benchmark_passages(df, benchmark, text_col)
    if whole_documents:
        return found.where(F.size("passages") == 0).drop(*NAMES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            for row, passages in enumerate(batch.column("passages").to_pylist()):
                if passages:
                    raw, at, kept = texts[row].encode(), 0, []
                    for p in passages:
                        kept.append(raw[at : p["start"]])
                        at = p["start"] + p["length"]
                    texts[row] = b"".join([*kept, raw[at:]]).decode()
            place = batch.schema.get_field_index(text_col)
            yield batch.set_column(place, text_col, pa.array(texts, pa.string())).select(batch.schema.names[:-3])

    return found.mapInArrow(cut, df.drop(*NAMES).schema).select(df.drop(*NAMES).columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a checksum of the items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"),
    )
