"""Benchmark passages, periodic runs and spelling variants against plain searches. All texts are made up for the tests."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from classlens.llm import contamination, periodic, spelling

ODD = [None, "", " \n\t", "\x00", "²½", "é" * 3000, "🎉 🎉", "A b", "x\x0by"]


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    folder = tmp_path_factory.mktemp("words")
    session = (
        SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(folder / "checkpoints")).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def upper_to_lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


# Periodic runs


def plain_runs(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j - i + q
            if n >= max(6, 4 * q) and not any(all(words[k] == words[k + p] for k in range(i, i + n - p)) for p in range(1, q)):
                out.append((i, n, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def repeated_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 6)):
            part = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 40))]
            words += (part * rng.randint(1, 7))[: rng.randint(1, 260)]
        yield " ".join(words)


def test_runs_equal_a_plain_search():
    texts = [*repeated_texts(1, 300), *ODD]
    counts, runs, collapsed = periodic.search(pa.array(texts))
    for text, n, found, kept in zip(texts, counts.to_pylist(), runs.to_pylist(), collapsed.to_pylist()):
        words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
        want = plain_runs(words)
        assert n == len(words) and [tuple(r.values()) for r in found] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert kept == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_columns(spark):
    df = spark.createDataFrame([(1, "a b " * 5, 7, "kept"), (2, None, None, None), (1, "a b " * 5, 7, "kept")], "doc_id long, text string, runs int, g string")
    rows = periodic.periodic_runs(df).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [1, 1, 2] and rows[0].g == "kept" and rows[0].collapsed == "a b"
    assert [tuple(r) for r in rows[0].runs] == [(0, 10, 2)] and rows[2].runs == []
    first = periodic.run_summary(df).where("doc_id = 1").first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 0, 10, 2, 5000)
    none = periodic.run_summary(df).where("doc_id = 2").first()
    assert none.n_runs == 0 and none.start is None and none.runs_sha256 == none.collapsed_sha256 and none.runs_sha256.startswith("e3b0c442")
    assert periodic.run_summary(df.limit(0)).count() == 0


# Benchmark passages


def plain_hits(text, items, window):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", upper_to_lower(text))
    hit, found = set(), set()
    for item, other in items:
        parts = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", upper_to_lower(other))
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1 if parts else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == parts[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(words), sorted(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("at_once", [1 << 20, 300])
def test_passages_equal_a_plain_search(spark, at_once):
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice(["red", "Blue", "über", "4", "x-y"]) for _ in range(n))

    items = [(i, prose(rng.randint(1, 12))) for i in range(12)] + [(12, None), (13, "..."), (None, "no id here at all"), (3, "another text of three")]
    texts = [prose(rng.randint(0, 60)) for _ in range(60)] + ["So: NO id, here at all!", "Another text of three"] + ODD
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("items", F.lit("replaced")).withColumn("item_id", F.lit(1))
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(5))
    rows = contamination.benchmark_passages(df, bench, window=4, at_once=at_once).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        hit = [i for p in row["passages"] for i in range(p["first"], p["end"])]
        assert (row["n_words"], hit, row["items"]) == plain_hits(text, items, 4), text


def test_passages_are_cut_out(spark):
    bench = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    df = spark.createDataFrame(
        [(1, "Intro é. One two, three four five six seven eight nine TEN eleven! End."), (2, "one two three"), (3, None)], "doc_id long, text string")
    assert dict(contamination.without_benchmark_passages(df, bench).collect()) == {1: "Intro é. ! End.", 2: "one two three", 3: None}
    whole = contamination.without_benchmark_passages(df, bench, whole_documents=True)
    assert {r.doc_id for r in whole.collect()} == {2, 3} and whole.columns == df.columns
    assert contamination.without_benchmark_passages(df, bench.limit(0)).count() == 3
    assert contamination.benchmark_passages(df.limit(0), bench).count() == 0


# Spelling variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[p + 1 :] == b[p + 1 :] if len(a) == len(b) else a[p:] == b[p + 1 :]


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    counts = {}
    for _ in range(150):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 9)))
        counts[word] = rng.choice([2, 3, 30, 400, 5000])
    counts |= {"z" * n: 10**n for n in range(7, 12)}  # a long way from form to form
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word for r in rows} == set(counts) and len(rows) == len(counts)
    forms = {}
    for r in rows:
        near = sorted((-n, w) for w, n in counts.items() if one_edit(w, r.word))
        best = near[0] if near and -near[0][0] >= 10 * counts[r.word] else (None, None)
        assert (r.n, r.n_near, r.form, r.form_n) == (counts[r.word], len(near), best[1], best[0] and -best[0])
        forms[r.word] = r.form
    for r in rows:
        word = r.word
        while forms[word]:
            word = forms[word]
        assert r.root == word
    assert forms["z" * 7] == "z" * 8 and {r.root for r in rows if r.word == "zzzzzzz"} == {"z" * 11}


def test_word_counts(spark):
    texts = ["Straßen STRAßEN straßen9straßen", "garçon's garçonne×x", *ODD, *ODD]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = {}
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(word) >= 7:
                want[upper_to_lower(word)] = want.get(upper_to_lower(word), 0) + 1
    assert dict(spelling.word_counts(df).collect()) == want and want["straßen"] == 4
    assert spelling.word_variants(df.limit(0)).count() == 0
