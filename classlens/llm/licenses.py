"""License scan by matching template markup.

A template is plain text with two kinds of markup: ``[...]`` may be missing, and ``<n>`` stands
for up to n free words. It is compiled into a small automaton over words. A passage matches when
all other wording is there, in order and with nothing between. Short notices have templates, and so
have the complete terms of common licenses: a text whose terms were changed or cut is not labelled as
that license.

Phrases name licenses too: every place where a phrase's words stand consecutively counts.
Words are runs of ASCII letters (A-Z lower-cased), digits and all non-ASCII characters; templates
read typographic quotes, dashes and bullets as punctuation. Null and empty texts have no words and no
labels. The score grows with the fixed words of the longest template matched, up to 1 at SURE_WORDS;
it is half for a phrase alone, and 0 without any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Short names of licenses, as texts mention them, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of license notices, with their labels.
NOTICES = {
    "mit-notice": "released under the [terms of the] MIT license",
    "apache-2.0": "licensed under the apache license [version] 2 0",
    "gpl-notice": "licensed under the GNU [lesser] general public license [version <1>]",
    "cc-by": "licensed under [a] [the] CC BY <3> 4 0",
    "cc-by-text": "licensed under [a] [the] creative commons attribution <4> license",
    "all-rights-reserved": "copyright [c] <6> all rights reserved",
}
#: The notices, and the complete terms of licenses by the names of their files.
TEMPLATES = NOTICES | {
    f.name.removesuffix(".txt"): f.read_text("utf-8")
    for f in sorted((files(__package__) / "license_texts").iterdir(), key=lambda f: f.name)
}
#: Fixed words that make a match certain.
SURE_WORDS = 16

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
TYPOGRAPHIC = re.compile("[\u00a0\u2010-\u201f\u2022]")
MARKUP = re.compile(r"\[([^\]]*)\]|<(\d+)>|([^\[<]+)")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


@dataclass
class Automaton:
    """States 0..last; ``steps[s]`` lists (word or None for any, next state); ``free[s]`` lists
    states reached without a word."""

    steps: list[list[tuple[bytes | None, int]]]
    free: list[list[int]]
    fixed: int

    def closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def end_of_match(self, words: list[bytes], at: int) -> int | None:
        """Where the longest match that starts at the word ends."""
        states, end, last = self.closure({0}), None, len(self.steps) - 1
        while states:
            if last in states:
                end = at
            if at == len(words):
                break
            states = self.closure({n for s in states for w, n in self.steps[s] if w is None or w == words[at]})
            at += 1
        return end


def compile_template(template: str) -> Automaton:
    a = Automaton([[]], [[]], 0)

    def add(word: bytes | None) -> None:
        a.steps[-1].append((word, len(a.steps)))
        a.steps.append([])
        a.free.append([])

    def add_text(text: str) -> int:
        found = words_of(text)
        for word in found:
            add(word)
        return len(found)

    for optional, free, fixed in MARKUP.findall(template):
        start = len(a.steps) - 1
        if free:
            for _ in range(int(free)):
                add(None)
            for s in range(start, len(a.steps) - 1):
                a.free[s].append(len(a.steps) - 1)
        elif optional:
            for text, count, plain in re.findall(r"([^<]+)|<(\d+)>|(\Z)", optional):
                add_text(text)
                for _ in range(int(count or 0)):
                    add(None)
            a.free[start].append(len(a.steps) - 1)
        else:
            a.fixed += add_text(fixed)
    return a


def scan(text: str | None, phrases: list[tuple[list[bytes], str]], templates: list[tuple[bytes, Automaton, str]]) -> dict:
    words = words_of(text)
    plain = words_of(TYPOGRAPHIC.sub(" ", text)) if text and TYPOGRAPHIC.search(text) else words
    keys = {phrase[-1] for phrase, _ in phrases} | {first for first, _, _ in templates}

    def find(read: list[bytes]) -> dict[bytes, list[int]]:
        at: dict[bytes, list[int]] = {key: [] for key in keys}
        for i, word in enumerate(read):
            if word in at:
                at[word].append(i)
        return at

    ends = find(words)
    starts = ends if plain is words else find(plain)
    places = [
        (i - len(p) + 1, label) for p, label in phrases for i in ends[p[-1]] if i >= len(p) - 1 and words[i - len(p) + 1 : i + 1] == p
    ]
    matched = [(a.fixed, label) for first, a, label in templates if any(a.end_of_match(plain, i) for i in starts[first])]
    base = {label for _, label in places}
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min((i for i, _ in places), default=None), "last_word": max((i for i, _ in places), default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {label for _, label in matched})),
        "score": max([min(n / SURE_WORDS, 1.0) for n, _ in matched] + [0.5] * bool(places), default=0.0),
    }


RESULT = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def find_licenses(
    df: DataFrame, id_col: str = "doc_id", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """License labels of every row's whole ``text``. A template must start with a fixed word."""
    named = [(words_of(p), label) for p, label in phrases.items()]
    compiled = [(words_of(t)[0], compile_template(t), label) for label, t in templates.items()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_pylist([scan(t.as_py(), named, compiled) for t in batch.column("text")], RESULT)
            yield from found.add_column(0, "id", batch.column("id")).to_batches()

    kind = df.schema[id_col].dataType.simpleString()
    out = df.select(F.col(id_col).alias("id"), "text").mapInArrow(
        search, f"id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
    return out.withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
