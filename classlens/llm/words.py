"""Words of whole texts, split for many texts at once on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BYTES = np.arange(256)
BLANK = np.isin(BYTES, [9, 10, 11, 12, 13, 32])
LETTER = ((BYTES | 32) >= ord("a")) & ((BYTES | 32) <= ord("z"))
#: Bytes of ASCII letters and digits, and of every character beyond ASCII.
WORD = LETTER | ((BYTES >= ord("0")) & (BYTES <= ord("9"))) | (BYTES >= 128)
LOWER = np.where((BYTES >= ord("A")) & (BYTES <= ord("Z")), BYTES + 32, BYTES).astype(np.uint8)
SLICE_BYTES = 4 << 20


class Words(NamedTuple):
    """The words of each text, and where they lie in ``raw``, the joined bytes of the texts."""

    lists: pa.ListArray
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray
    text_ends: np.ndarray


def offsets_of(array: pa.Array) -> np.ndarray:
    return np.frombuffer(array.buffers()[1], np.int32)[array.offset : array.offset + len(array) + 1].astype(np.int64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).fill_null("")
        upto = np.cumsum(np.diff(offsets_of(sizes)))
        at = 0
        while at < batch.num_rows:
            before = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end


def latin_letters(raw: np.ndarray) -> np.ndarray:
    """Bytes of A-Z, a-z and U+00C0 to U+00FF; the latter are all characters that start with C3."""
    inside = LETTER[raw] | (raw == 0xC3)
    inside[1:] |= raw[:-1] == 0xC3
    return inside


def split_words(texts: pa.Array, inside: Callable[[np.ndarray], np.ndarray], lower: bool = True) -> Words:
    """Maximal runs of bytes that are ``inside``, with A-Z in lower case if asked for; a null has none."""
    texts = texts.fill_null("")
    offsets = offsets_of(texts)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    mask = inside(raw)
    edge = np.zeros(len(raw) + 1, bool)  # a text begins here
    edge[offsets] = True
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1] | edge[1:-1]
    last[:-1] &= ~mask[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    kept = raw[mask]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(LOWER[kept] if lower else kept)]
    )
    rows = np.searchsorted(starts, offsets).astype(np.int32)
    return Words(pa.ListArray.from_arrays(pa.array(rows), words), starts, ends, raw, offsets[1:])
