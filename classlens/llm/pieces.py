"""SentencePiece encoding and decoding with a batched Viterbi search.

Works on byte-pair models with byte fallback, and returns the ids that the model itself defines.
Texts fall apart into words at spaces, as no piece crosses a word's start. New words of equal length
advance together: at each position, hashes of all substrings that end there are looked up in the
sorted keys of the pieces, and a vectorised maximum keeps the back pointer of the piece that fits
the one before it. In byte-pair encoding exactly one does: the pieces of a pair fit if merging
their joined characters gives the same two pieces again.

Null texts stay null and empty texts have no ids. Decoding gives back every text that has no
U+2581 of its own (the mark for a space; it comes back as a space).
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from classlens.llm.words import text_slices

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Characters of the words that a worker process remembers with their ids, over all its tasks, before it starts afresh.
REMEMBERED = 1 << 23
#: Bytes of text that are encoded together, and table cells in which equal-length words advance together.
TOGETHER, CELLS = 1 << 23, 1 << 22
LONGEST_WORD = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Most substrings are no pieces: a table of 2^20 marks, by other bits of the hash, tells without a search.
MARK_BITS, MARK_FACTOR = 20, np.uint64(0xD6E8FEB86659FD93)
ALONE = np.iinfo(np.int64).max


class PieceModel:
    """The pieces of a byte-pair model and the merges that make them."""

    def __init__(self, model_file: str):
        source = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces = [source.id_to_piece(i) for i in range(source.get_piece_size())]
        plain = [
            i for i in range(len(self.pieces))
            if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))
        ]
        self.ids = {self.pieces[i]: i for i in plain}
        self.byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.silent = {i for i in range(len(self.pieces)) if source.is_control(i)}
        #: One object for each id, shared by all remembered words.
        self.numbers = list(range(len(self.pieces) + 1))
        self.known: dict[str, tuple[int, ...]] = {}
        self.remembered = 0
        #: Place in the order of merges; single characters come before all.
        self.rank = {p: -source.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest, BASE)], dtype=np.uint64)

        # An unknown character stands as the id beyond the last piece.
        n = len(self.pieces) + 1
        self.order = np.full(n, -1, np.int64)
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.length, self.hash = np.ones(n, np.int64), np.zeros(n, np.uint64)
        by_rank = sorted({self.rank[p] for p in self.ids if len(p) > 1})
        place = {r: i for i, r in enumerate(by_rank)}
        usable = []
        for piece, i in self.ids.items():
            self.length[i] = len(piece)
            self.hash[i] = self._hash(piece)
            if len(piece) == 1:
                usable.append(i)
                continue
            self.order[i] = place[self.rank[piece]]
            parts = self.merge(piece)
            if len(parts[0]) == 1 and parts[0][0] == piece:
                usable.append(i)
                self.left[i], self.right[i] = (self.ids.get(p, n - 1) for p in parts[1])
        keys = np.array([self.hash[i] for i in self.ids.values()], np.uint64)
        self.every = self._sorted(keys, np.array(list(self.ids.values())))
        self.usable = self._sorted(self.hash[usable], np.array(usable))
        self.raw = [self.bytes.get(i, b"" if i in self.silent else p.encode()) for i, p in enumerate(self.pieces)]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "remembered": 0}

    @staticmethod
    def _mark(keys: np.ndarray) -> np.ndarray:
        return (keys * MARK_FACTOR) >> np.uint64(64 - MARK_BITS)

    def _sorted(self, keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        by = np.argsort(keys)
        marks = np.zeros(1 << MARK_BITS, bool)
        marks[self._mark(keys)] = True
        return keys[by], ids[by], marks

    def _hash(self, text: str) -> np.uint64:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        return (points * self.powers[: len(points)]).sum(dtype=np.uint64)

    def merge(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """The text's pieces by merging the best pair again and again, and the last pair merged."""
        parts, last = list(text), ("", "")
        while True:
            best = min(
                ((self.rank[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank), default=None
            )
            if best is None:
                return parts, last
            i = best[1]
            last = parts[i], parts[i + 1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def find(self, table: tuple[np.ndarray, np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
        """The ids of the wanted hashes, or -1."""
        keys, ids, marks = table
        out = np.full(wanted.shape, -1)
        likely = np.nonzero(marks[self._mark(wanted)])
        some = wanted[likely]
        at = np.minimum(np.searchsorted(keys, some), len(keys) - 1)
        out[likely] = np.where(keys[at] == some, ids[at], -1)
        return out

    def fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joined characters of two pieces gives the two pieces again.

        Their merges are undone from the latest on. The pair does not fit if, at some time, the
        pieces that then met at the border would have merged before the merge undone last.
        """
        good = np.ones(len(a), bool)
        index = np.arange(len(a))
        unknown = len(self.pieces)
        on = (a != unknown) & (b != unknown)
        index, a, b = index[on], a[on], b[on]
        limit = np.full(len(a), ALONE)  # merges across the border must come before this one
        while len(index):
            joined = self.hash[a] + self.hash[b] * self.powers[np.minimum(self.length[a], self.longest)]
            short = self.length[a] + self.length[b] <= self.longest
            both = np.where(short, self.find(self.every, joined), -1)
            crossed = (both >= 0) & (self.order[both] < limit)
            good[index[crossed]] = False
            undo_a = self.order[a] > self.order[b]
            go = ~crossed & (np.maximum(self.order[a], self.order[b]) >= 0)
            # Of equal merges the left one comes first: one inside b gives way to one across.
            limit = np.where(undo_a, self.order[a], self.order[b] + 1)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            index = index[go]
        return good

    def segment(self, points: np.ndarray) -> np.ndarray:
        """For words of one length, as rows of code points, the id of the piece that ends at each
        position of the best path to it."""
        rows, size = points.shape
        most = min(size, self.longest)
        values = points.astype(np.uint64) + np.uint64(1)
        # ending[:, e, n]: the piece made of the n + 1 characters that end at position e
        ending = np.full((rows, size, most), -1, np.int32)
        hashes = np.zeros((rows, size), np.uint64)
        for n in range(most):
            hashes = hashes[:, min(n, 1) :] * BASE + values[:, : size - n]
            ending[:, n:, n] = self.find(self.usable, hashes)
        ending[:, :, 0][ending[:, :, 0] < 0] = len(self.pieces)
        last = np.full((rows, size), -1)
        for end in range(size):
            row, n = np.nonzero(ending[:, end, : end + 1] >= 0)
            piece = ending[row, end, n].astype(np.int64)
            before = np.where(n == end, ALONE, last[row, end - n - 1])
            paired = np.flatnonzero((before >= 0) & (before != ALONE))
            fits = before == ALONE
            fits[paired] = self.fit(before[paired], piece[paired])
            np.maximum.at(last[:, end], row[fits], piece[fits])
        return last

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Ids of each word, as tuples: the garbage collector need not visit them again and again."""
        found = {}
        groups: dict[int, list[str]] = {}
        for word in words:
            if len(word) > LONGEST_WORD or word.startswith(SPACE * 2):
                found[word] = self._ids(self.merge_long(word))
            else:
                groups.setdefault(len(word), []).append(word)
        for size, group in groups.items():
            rows = 1 + CELLS // (size * min(size, self.longest))
            for at in range(0, len(group), rows):
                some = group[at : at + rows]
                points = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size)
                counts, pieces, strange = self.follow(self.segment(points))
                ends = np.cumsum(counts).tolist()
                for word, start, end in zip(some, [0, *ends], ends):
                    found[word] = pieces[start:end]
                for i in strange:
                    found[some[i]] = self._with_bytes(some[i], found[some[i]])
        return found

    def follow(self, last: np.ndarray) -> tuple[np.ndarray, tuple[int, ...], list[int]]:
        """All words' back pointers at once: how many pieces each word has, the pieces of all words
        in order, and which words hold unknown characters."""
        rows, size = last.shape
        path, counts = np.full((rows, size), -1), np.zeros(rows, np.int64)
        on, end = np.arange(rows), np.full(rows, size)
        for column in range(size - 1, -1, -1):
            piece = last[on, end - 1]
            path[on, column] = piece
            counts[on] += 1
            end = end - self.length[piece]
            on, end = on[end > 0], end[end > 0]
            if not len(on):
                break
        return counts, tuple(map(self.numbers.__getitem__, path[path >= 0].tolist())), np.flatnonzero((path == len(self.pieces)).any(axis=1)).tolist()

    def _with_bytes(self, word: str, pieces: tuple[int, ...]) -> tuple[int, ...]:
        ids, at = [], 0
        for piece in pieces:
            if piece == len(self.pieces):
                ids.extend(self.byte_ids[b] for b in word[at].encode("utf-8", "replace"))
            else:
                ids.append(piece)
            at += int(self.length[piece])
        return tuple(ids)

    def merge_long(self, word: str) -> list[str]:
        """Pieces of a very long word or a run of spaces, by a heap of possible merges."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.rank[a + b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = a + b, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (joined := parts[left] + parts[right]) in self.rank:
                    heapq.heappush(heap, (self.rank[joined], left, parts[left], parts[right]))
        return [p for p in parts if p is not None]

    def _ids(self, parts: list[str]) -> tuple[int, ...]:
        return tuple(
            i for p in parts
            for i in ([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode("utf-8", "replace")])
        )

    def encode(self, texts: list[str | None], remembered: int = REMEMBERED) -> list[list[int] | None]:
        """Ids of every text. The words met are remembered up to a number of characters."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        met = set(chain.from_iterable(split))
        new = met.difference(self.known)
        self.remembered += sum(map(len, new))
        if self.remembered > remembered:
            self.known.clear()
            new = met
            self.remembered = sum(map(len, new))
        self.known.update(self.encode_words(new))
        return [None if t is None else list(chain.from_iterable(map(self.known.__getitem__, s))) for t, s in zip(texts, split)]

    def decode(self, ids: list[int] | None) -> str | None:
        if ids is None:
            return None
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=4)
def load_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(
    df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str | None = None,
    remembered: int = REMEMBERED, together: int = TOGETHER,
) -> DataFrame:
    """All columns of ``df`` and the piece ids of its whole texts, as ``ids_col``. With ``decoded_col``, also
    the texts that these ids decode to, by the same worker. Columns of these names are replaced.

    ``remembered`` and ``together`` bound a worker's memory: less of them takes more time and gives the same ids.
    """
    model = df.sparkSession.sparkContext.broadcast(load_model(model_file))
    new = [ids_col] if decoded_col is None else [ids_col, decoded_col]
    kept = df.drop(*new)
    at = kept.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col, together):
            found = model.value.encode(batch.column(at).to_pylist(), remembered)
            columns = [pa.array(found, pa.list_(pa.int32()))]
            if decoded_col is not None:
                columns.append(pa.array(map(model.value.decode, found), pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *new])

    types = [ArrayType(IntegerType()), StringType()]
    return kept.mapInArrow(encode, StructType([*kept.schema, *(StructField(n, t) for n, t in zip(new, types))]))


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def decode_ids(df: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """All columns of ``df`` and the texts of its piece ids, as ``text_col``."""
    model = df.sparkSession.sparkContext.broadcast(load_model(model_file))
    kept = df.drop(text_col)
    at = kept.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            ids = batch.column(at)
            flat, ends = ids.flatten().to_numpy().tolist(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            texts = pa.array(
                [model.value.decode(flat[a:b]) if there else None for there, a, b in zip(ids.is_valid().to_pylist(), [0, *ends], ends)],
                pa.string(),
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text_col])

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField(text_col, StringType())]))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives back the text."""
    model_file = model_file or default_model_file()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model_file, decoded_col="decoded").select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip"),
    )
