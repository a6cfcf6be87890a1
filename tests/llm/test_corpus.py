"""All texts, vectors and pages here are made up for the tests."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import corpus_pipeline
from classlens.llm import hashing_index, language, licenses, lines, mixing, pages, pieces, similar, top_k, toxicity


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    session = (
        SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", str(folder / "checkpoints")).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


DOCS = "doc_id long, text string, lang string, source string, n_words int"
WORDS = [f"w{i}" for i in range(300)]


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark, texts, sources=None, langs=None):
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " ", "\n\n", "x", "\x00", "é" * 5000, "🎉"]


def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(30)]  # ties
    rows += [(500, None), (501, [1.0, None] * 4), (502, [float("nan")] * 8), (503, []), (504, [0.0] * 8), rows[7]]
    return rows, spark.createDataFrame(rows, "vec_id long, v array<double>")


def brute(rows, k, step, zero):
    usable = {i: v for i, v in rows if v and None not in v and not np.isnan(v).any() and (zero or any(v))}
    out = {}
    for q in usable:
        if q % step == 0:
            scores = sorted((-float(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)
            out[q] = [i for _, i in scores[:k]]
    return out


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES_PER_SHARD", 50)
    monkeypatch.setattr(top_k, "FAN_IN", 3)
    rows, df = vectors(spark)
    whole = [(i, v and [None if x is None else float(np.floor(x * 256)) if x == x else x for x in v]) for i, v in rows]
    scaled = spark.createDataFrame(whole, "vec_id long, v array<double>")
    got = defaultdict(list)
    for r in top_k.top_k_inner_product(scaled, F.col("id") % 50 == 0, 5, "vec_id", "v").orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert got == brute(whole, 5, 50, True)
    assert top_k.top_k_inner_product(df.limit(0), F.lit(True), 5, "vec_id", "v").count() == 0


def test_hashing_index_finds_most_neighbours(spark):
    rows, df = vectors(spark)
    want = brute(rows, 20, 20, False)
    got = defaultdict(set)
    for r in hashing_index.hashed_neighbours(df, F.col("id") % 20 == 0, 20, "vec_id", "v").collect():
        got[r.query_id].add(r.vec_id)
    assert set(got) == set(want) and all(len(x) == 20 for x in got.values())
    assert sum(len(got[q] & set(x)) for q, x in want.items()) >= 0.9 * sum(map(len, want.values()))


def test_lines_equal_brute_force(spark):
    common, rare = "A line that is long enough to count, in MANY documents", "Another line that is long enough to count as a key"
    texts = [f"{prose(i, 9)}\n \t{common.upper() if i % 2 else common} \n{prose(i, 3)}" for i in range(7)] + [rare] * 4 + ODD_TEXTS
    got = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        old = (text or "").split("\n")
        kept = [x for x in old if x.strip(" \t").lower() != common.lower() or i == 6]
        assert (got[i].n_lines, got[i].n_dropped) == (len(old), len(old) - len(kept))
        assert (got[i].text or "") == "\n".join(kept)
    assert lines.drop_repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_long_texts_and_very_common_lines(spark):
    common, own = "a line that every document of this test has", "this line number {} is in six documents only"
    long = "\n".join([own.format(i) for i in range(30_000)] + ["short"])  # searched line by line, this would take minutes
    texts = [long] * 6 + [f"{common}\n{i}" for i in range(500)] + [common, f"{common}\n{common}"]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [(got[i].n_lines, got[i].n_dropped, got[i].text) for i in range(5)] == [(30_001, 30_000, "short")] * 5
    assert got[5].text == long and got[5].n_dropped == 0
    assert all(got[6 + i].text == str(i) for i in range(500))
    assert got[506].text == "" and (got[507].text, got[507].n_dropped) == (texts[-1], 0)


def test_similar_documents_equal_brute_force(spark):
    base = prose(1, 120).split()
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 120, 4)]
    texts += [prose(i) for i in range(2, 20)] + ["a B c", "A b C", texts[3].upper()] + ODD_TEXTS
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    comp = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    comp[i] = comp[j] = min(comp[i], comp[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(documents(spark, texts)).collect()}
    assert got == {i: (len(s), comp[i]) for i, s in enumerate(sets)}


def test_a_large_family_of_loosely_similar_copies(spark):
    """Copies with edits of their own, so that many are linked only through others."""
    rng = np.random.default_rng(4)
    texts = []
    for i in range(90):
        words = prose(i % 2, 200).split()
        for at in rng.choice(200, 3, replace=False):
            words[at] = f"edit{i}-{at}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    comp = list(range(len(texts)))
    for _ in range(8):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    comp[i] = comp[j] = min(comp[i], comp[j])
    got = {r.doc_id: r.component_id for r in similar.similar_documents(documents(spark, texts)).collect()}
    assert got == dict(enumerate(comp))


def test_similar_documents_without_ids_or_with_repeated_ones(spark):
    a, b, c = (prose(i) for i in (1, 2, 3))
    near = f"{a} more"
    rows = [(None, a), (None, a), (None, None), (1, a), (1, a), (2, near), (3, b), (3, b), (3, f"{b} more"), (4, c), (4, near), (5, ""), (5, ""), (6, None)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in similar.similar_documents(docs).collect())
    assert got == [(0, 0)] * 3 + [(1, 1)] * 2 + [(2, 1)] + [(3, 3)] * 3 + [(4, 1), (4, 4)] + [(5, 5)] * 2 + [(6, 6)]
    kept = similar.one_of_each_component(docs)
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert kept.columns == docs.columns
    assert [x for x in found if x[0] != 3] == [(0, ""), (0, a), (0, a), (1, a), (4, c), (5, ""), (6, "")]
    assert [x[1] in (b, f"{b} more") for x in found if x[0] == 3] == [True]


def test_mix_meets_targets(spark):
    texts = [prose(i, 5 + i % 90) for i in range(600)] + ODD_TEXTS
    sources = {i: "a" if i % 3 else f"s{i % 7}" for i in range(600)}
    described, mix = mixing.draw_mix(documents(spark, texts, sources), shards=4)
    sizes = {r.doc_id: r for r in described.collect()}
    assert {i: r["size"] for i, r in sizes.items()} == {i: len((t or "").split()) for i, t in enumerate(texts)}
    taken, spans = defaultdict(int), defaultdict(list)
    for r in mix.collect():
        taken[r.doc_id] += r.n_words
        spans[r.doc_id, r.turn].append((r.first_word, r.n_words))
    assert all(n <= 2 * sizes[i]["size"] for i, n in taken.items())
    for found in spans.values():  # no word twice in one pass
        found.sort()
        assert all(a + n <= b for (a, n), (b, _) in zip(found, found[1:]))
    for source in {r.source for r in sizes.values()}:
        own = [i for i, r in sizes.items() if r.source == source]
        assert abs(sum(taken[i] for i in own) - sizes[own[0]].target) <= 1
    assert abs(sum(taken.values()) - 1.5 * sum(r["size"] for r in sizes.values())) <= 8


def test_mixed_texts_follow_the_quotas_of_each_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    texts = [" \n" + prose(0, 3000).replace(" ", " \t"), *(prose(i, 5 + i % 90) for i in range(1, 200)), *ODD_TEXTS]
    sources = {i: "long" if i == 0 else f"s{i % 3}" for i in range(200)}
    docs = documents(spark, texts, sources)
    extra = spark.createDataFrame([(None, texts[1], None, "s1", None)] * 2 + [(2, texts[3], None, "s1", None)], DOCS)
    docs = docs.union(extra)  # rows without an id, and an id with two texts
    described, mix = mixing.draw_mix(docs.withColumn("key", F.xxhash64(*docs.columns)), "key", shards=4)
    want, targets = defaultdict(int), {r.source: r.target for r in described.collect()}
    source_of = {r.key: r.source for r in described.select("key", "source").collect()}
    for r in mix.collect():
        want[r.shard, source_of[r.key]] += r.n_words
    rows = mixing.take_mix(docs, shards=4).withColumn("part", F.spark_partition_id()).collect()
    got, by_source, places, parts = defaultdict(int), defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        n = len(r.text.split())
        got[r.shard, r.source] += n
        by_source[r.source] += n
        places[r.part].append(r.place)
        parts[r.part].add(r.shard)
        assert r.doc_id is None or any(r.text in t for t in (texts[r.doc_id], texts[3] if r.doc_id == 2 else ""))
    assert got == want and len(parts) == 4 and all(len(x) == 1 for x in parts.values())
    assert all(x == sorted(x) for x in places.values())
    assert all(abs(by_source[source] - target) <= 1 for source, target in targets.items())


def test_language_of_held_out_texts(spark):
    kinds = {"xx": "abcde", "yy": "fghij", "zz": "klmna"}
    rng = np.random.default_rng(3)
    langs = {i: list(kinds)[i % 3] for i in range(300)}
    texts = ["".join(rng.choice(list(kinds[langs[i]] + " "), 80)) for i in range(300)] + [None, "", "12 34"]
    got = language.predict_languages(documents(spark, texts, langs=langs), F.col("doc_id") % 2 == 0).collect()
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in got if r.doc_id % 2 and r.doc_id < 300]) > 0.95
    assert {r.lang_pred for r in got if r.doc_id >= 300} == {"und"} and all(0 <= r.score <= 1 for r in got)


def test_pieces_equal_the_library_and_decode(spark):
    model_file = pieces.default_model_file()
    texts = [prose(1), "  a   b\n\tc", "hahahaha ====== naïve 日本 " + "ab" * 90, *ODD_TEXTS]
    source = sentencepiece.SentencePieceProcessor(model_file=model_file)
    out = pieces.decode_ids(pieces.encode_texts(documents(spark, texts), model_file, decoded_col="at_once"), model_file)
    for r in out.collect():
        assert r.at_once == r.decoded
        assert r.piece_ids == (None if r.text is None else source.encode(r.text))
        assert r.decoded == r.text


def test_licenses():
    named = [(licenses.words_of(p), label) for p, label in licenses.PHRASES.items()]
    made = [(licenses.words_of(t)[0], licenses.compile_template(t), label) for label, t in licenses.TEMPLATES.items()]
    found = licenses.scan("See: the MIT license. Licensed under CC BY-NC 4.0. mit-License", named, made)
    assert (found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == (2, 2, 11, "mit")
    assert found["labels"] == "cc-by,mit"
    assert licenses.scan("Licensed under CC BY one two three four 4 0", named, made)["labels"] == ""
    assert licenses.scan(None, named, made)["n_words"] == 0 and licenses.scan("", named, made)["first_word"] is None


# The terms of the MIT license under an invented copyright line.
MIT_TEXT = """MIT License. Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the “Software”), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_license_terms_match_as_a_whole_only():
    made = [(licenses.words_of(t)[0], licenses.compile_template(t), label) for label, t in licenses.TEMPLATES.items()]
    labels = lambda text: licenses.scan(text, [], made)["labels"]
    assert labels(MIT_TEXT) == "mit-text"
    assert labels(MIT_TEXT.replace("and/or sell copies", "but not sell copies")) == ""
    assert labels(MIT_TEXT[: MIT_TEXT.index("IN NO EVENT")]) == ""
    for label in set(licenses.TEMPLATES) - set(licenses.NOTICES):
        text = licenses.TEMPLATES[label].replace("[", "").replace("]", "").replace("DISCLAIM DISCLAIMS", "DISCLAIMS")
        text = text.replace("<12>", "Some Name, Inc.").replace("<1>", "Lesser")
        assert label in labels(f"Some text. {text} More text.").split(",")
        first, last = text.rsplit(maxsplit=1)
        assert label not in labels(f"{first} never {last}").split(",")


def test_pages():
    tree = pages.grow(pages.LABELLED_BLOCKS)
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies on this site and need your consent to go on.</div><article><h1>Big &amp;
      small</h1><p>One <b>two</b>&nbsp;three<p>Short.<div class=comments><p>I like this article a lot, thanks.</div>
      <form>Your name</form></article><aside>More to read</aside><footer>&copy; me</footer><script>"<p>no"</script>"""
    assert pages.main_text(page, tree) == "Big & small\nOne two three\nShort."
    assert pages.main_text(None, tree) == "" == pages.main_text("<p>", tree)


def test_article_text_is_kept_wherever_it_stands():
    tree = pages.grow(pages.LABELLED_BLOCKS)
    menu = "<nav><a href=x>Home</a></nav>"
    article = "<article><h1>Title</h1><p>First words of it.<p><a href=y>A linked line of text</a><p>The last words.</article>"
    text = "Title\nFirst words of it.\nA linked line of text\nThe last words."
    assert pages.main_text(menu + article, tree) == text
    assert pages.main_text(f"{menu}{article}<footer><a href=z>About us</a></footer>", tree) == text
    assert pages.main_text(f"{menu}{article}<ul><li><a href=z>About us here</a><li><a href=z>Terms of use</a></ul>", tree) == text
    long = " ".join(WORDS[:40])
    for only in ("Word", "Few words", long):
        assert pages.main_text(f"<article>{only}</article>", tree) == pages.main_text(only, tree) == only
    assert pages.main_text(f"{menu}<p>{long}<p>{long}", tree) == f"{long}\n{long}"
    assert pages.main_text(f"<p>{long}<p>{long}<div><a href=z>{long}</a></div>", tree) == f"{long}\n{long}"


def test_names_mark_only_parts_around_the_article():
    tree = pages.grow(pages.LABELLED_BLOCKS)
    article = "<article><div class='entry-header'><h1>Title</h1></div><p id=share>One.<h2 id='related-work'>Related work</h2><p>Two.</article>"
    text = "Title\nOne.\nRelated work\nTwo."
    for name in ("layout has-sidebar", "sidebar", "page banner"):
        assert pages.main_text(f"<div class='{name}'>{article}</div>", tree) == text
        assert pages.main_text(f"<div class='{name}'><p>Follow us<main>{article}</main></div>", tree) == text
    assert pages.main_text(f"<aside>{article}</aside>", tree) == ""
    for name in ("comments", "comment-list", "left-sidebar x", "siteFooter"):
        assert pages.main_text(f"<main>{article}<div class='{name}'><article>I like it.</article></div></main>", tree) == text


def test_toxicity_separates_held_out_texts(spark):
    bad = {i for i in range(400) if i % 4 == 0}
    texts = [prose(i) + (" vile nasty" if i % 8 else " vile rotten awful nasty") * (i in bad) for i in range(400)] + ODD_TEXTS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i in bad)) for i in range(200)] + [(401, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.grade_documents(docs, labels).collect()}
    assert {i for i, r in got.items() if r.is_toxic} == bad and len(got) == len(texts)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(texts) - len(bad)


def test_clean_words_make_no_text_toxic():
    rng = np.random.default_rng(5)
    # Made-up words; the toxic texts take a tenth of theirs from a list of their own.
    clean_words, toxic_words = ([f"{kind}{a}{b}" for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"] for kind in ("cl", "tx"))

    def text(share, n):
        return " ".join(np.where(rng.random(n) < share, rng.choice(toxic_words, n), rng.choice(clean_words, n)))

    sizes = rng.integers(60, 1500, 300)  # shorter texts may well lack a toxic word
    texts = [text(0.1, n) for n in sizes] + [text(0.001, n) for n in sizes]
    model = toxicity.fit(texts, [i < 300 for i in range(600)])
    severity = toxicity.reached_grades([pa.scalar(text(share, n)) for share in (0.1, 0.001) for n in sizes], model)
    assert (severity[:300, 0] >= toxicity.TOXIC_FROM).mean() > 0.97
    assert (severity[300:, 0] < toxicity.TOXIC_FROM).mean() > 0.97
    # The same toxic text, followed by as many clean words again and again, never gets more severe.
    toxic, padding = text(0.1, 200), text(0, 200)
    padded = toxicity.reached_grades([pa.scalar(f"{toxic} {padding * n}") for n in (0, 1)] + [pa.scalar(toxic + " " + text(0, 2_000))], model)
    assert list(padded.sum(axis=1)) == sorted(padded.sum(axis=1), reverse=True)


def test_parts_around_the_article_and_loose_markup():
    tree = pages.grow(pages.LABELLED_BLOCKS)
    text = "The river rose by two metres in one night and the old bridge had to be closed."
    for name in ("reader-comments", "user-comments", "google-ad", "visitorComments list"):
        page = f"<article><p>{text}</p><div class={name}>I saw it too, and I took some pictures there.</div></article>"
        assert pages.main_text(page, tree) == text
    assert pages.main_text(f"<article class=with-comments><p>{text}</p></article>", tree) == text
    assert pages.main_text(f"<article><p title=don't>{text}</p></article><p class='x'>", tree) == text
    assert pages.main_text(f"<article><p title='a > b'>{text}</p></article>", tree) == text
    items = f"<article><ul><li class=ad>Buy two boots and get a third<li>{text}</ul></article>"
    assert pages.main_text(items, tree) == text
    nested = f"<article><ul><li class=ad>Buy<ul><li>Boots of all sizes</ul><li>{text}</ul></article>"
    assert pages.main_text(nested, tree) == text
    assert pages.main_text(f"<a name=top><p>{text}</p><p>{text}</p>", tree) == f"{text}\n{text}"
    site = "<header><h2>The Valley Times</h2><p>News since 1901</p></header>"
    assert pages.main_text(f"<main>{site}<article><p>{text}</p></article></main>", tree) == text
    own = f"<main><header><h1>Flood</h1></header><p>{text}</p></main>"
    assert pages.main_text(own, tree) == f"Flood\n{text}"


def test_unclosed_tags_take_linear_time():
    tree = pages.grow(pages.LABELLED_BLOCKS)
    assert "end" in pages.main_text("<article><p>start <b " + "x='1' " * 50_000 + " end", tree)


def test_large_shards_are_several_ordered_parts(spark):
    docs = documents(spark, [prose(i, 40) for i in range(400)], {i: f"s{i % 3}" for i in range(400)})
    rows = mixing.take_mix(docs, shards=2, part_words=2_000).withColumn("part", F.spark_partition_id()).collect()
    parts = defaultdict(list)
    for r in rows:
        parts[r.shard, r.part].append(r)
    assert len(parts) == 2 * 6  # 24,000 words
    assert max(sum(len(r.text.split()) for r in part) for part in parts.values()) < 2 * 2_000
    for shard in (0, 1):
        places = [r.place for (s, _), part in sorted(parts.items()) if s == shard for r in part]
        assert places == sorted(places)


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    clean = [f"{prose(i, 60)}\nmark{i} stays" for i in range(60)]
    toxic = [f"{prose(100 + i, 40)} you scum and loser and idiot" for i in range(30)]
    texts = clean + toxic + [clean[0], clean[0] + " indeed", "", None]
    docs = documents(spark, texts, {i: f"s{i % 2}" for i in range(len(texts))})
    docs = docs.withColumns({"n_chars": F.length("text"), "shard": F.lit(5), "place": F.lit("x")})  # names that the mix uses too
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(90)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & set(range(60, 90)), "toxic documents go"
    assert len(kept & set(range(60))) > 50 and not kept & {90, 91}, "one of each group stays"
    empty = tmp_path / "empty"
    docs.limit(0).write.parquet(str(empty / "documents.parquet"))
    labels.limit(0).write.parquet(str(empty / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).collect() == []
