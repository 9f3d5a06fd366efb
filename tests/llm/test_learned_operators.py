"""Classifiers, page texts, similar documents and nearest neighbours on small made-up rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm import neighbours, quality, queries, similarity, toxicity
from touchline.llm.page_blocks import page_blocks
from touchline.llm.page_text import BlockLabeller, extract_texts


def test_similar_documents_match_all_pairs(spark, odd_root):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()
    sets = {}
    for d in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), d.text or ""))
        sets[d.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders, parent = collections.defaultdict(list), {i: i for i in sets}
    for i, s in sets.items():
        for shingle in s:
            holders[shingle].append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for j, shared in collections.Counter(j for shingle in s for j in holders[shingle] if j > i).items():
            if 100 * shared >= 80 * (len(s) + len(sets[j]) - shared):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.similar_documents(spark, odd_root).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_no_documents_have_no_classes(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity.similar_documents(empty).count() == 0


def test_shingles_between_groups_are_found_without_gathering_them(spark, capsys):
    rows = [(i, 1, 9, 7) for i in range(50)] + [(50, 1, 9, 8), (51, 2, 9, 8), (52, 2, 9, 9)]
    found = similarity.shared_between_groups(spark.createDataFrame(rows, "set_id long, grp long, size long, token long"))
    assert sorted(map(tuple, found.collect())) == [(50, 1, 9, 8), (51, 2, 9, 8)]
    found.explain()
    assert "Window" not in capsys.readouterr().out


def test_near_duplicates_are_dropped_row_by_row(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(1, text("a")), (2, text("b")), (2, text("b")), (3, text("a")), (3, text("c")), (None, text("c")), (None, text("d")), (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = similarity.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter([rows[i] for i in (0, 1, 4, 6, 7, 8)])


def test_neighbours_are_found_and_odd_vectors_left_out(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(400, 16)).astype(np.float32)
    vectors[300:340] = vectors[0]  # copies tie and go by id
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1020, [0.0] * 16, "x"), (1040, [float("nan")] * 16, "x"), (1060, [1.0, None], "x"), (1080, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = collections.defaultdict(list)
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    exact = vectors.astype(float) @ vectors.astype(float).T
    right = 0
    assert set(found) == set(range(0, 400, 20))
    for q, near in found.items():
        want = [i for i in np.lexsort((np.arange(400), -exact[q])) if i != q][:10]
        right += len({i for i, _ in near} & set(want))
        assert np.allclose([s for _, s in near], [exact[q][i] for i, _ in near])
    assert right >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[0]] == list(range(300, 310))


@pytest.mark.parametrize("groups", [200, 0])
def test_neighbours_are_found_in_a_full_shard(spark, groups):
    r = np.random.default_rng(6)
    vectors = r.normal(size=(neighbours.SHARD, 64))
    if groups:
        vectors = r.normal(size=(groups, 64))[r.integers(0, groups, len(vectors))] + 0.3 * vectors
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = collections.defaultdict(set)
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 40 = 0")).collect():
        found[row.query_id].add(row.vec_id)
    asked = np.arange(0, len(vectors), 40)
    exact = vectors[asked] @ vectors.T
    exact[np.arange(len(asked)), asked] = -np.inf
    want = np.argsort(-exact, axis=1)[:, :20]
    assert sum(len(found[q] & set(w)) for q, w in zip(asked, want, strict=True)) >= 0.9 * want.size


def test_quality_is_learned_and_held_out(spark):
    r = random.Random(4)
    words = ["".join(r.choices("aeiorstnl", k=r.randint(2, 8))) for _ in range(300)]
    good = [" ".join(r.choices(words, k=60)) + "." for _ in range(200)]
    bad = [" | ".join(w + "%%%" for w in r.choices(words, k=40)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 4] + [(401, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {row.doc_id: row.score for row in docs.select("doc_id", quality.quality_score(docs.text, model).alias("score")).collect()}
    held_out = range(0, 400, 4)
    assert sum((scores[i] >= 0.5) == (i < 200) for i in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in scores.values()) and scores[400] == scores[401]
    assert quality.fit_quality(docs.limit(0), labels) is None


def test_quality_is_learned_from_whole_texts(spark):
    r = random.Random(7)
    common, good, bad = (["".join(r.choices(letters, k=r.randint(3, 8))) for _ in range(300)] for letters in ("aeiorstnl", "bcdaefghk", "mpquvwxyz"))
    text = lambda words, size: " ".join(r.choices(words, k=size))
    texts = [text(common, 2500) + " " + text(words, 500) for words in (bad, good) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame([(i, i // 40) for i in range(80)], "doc_id long, quality int"))
    difference = quality.Difference(model.good, model.bad)
    assert difference(text(good, 200)) > 0.05 and difference(text(bad, 200)) < -0.05


def test_naming_a_group_is_not_toxic():
    # Insults and mentions made up for this test: in the labels, one group is named in abuse only.
    r = random.Random(5)
    plain = ["the", "train", "left", "early", "and", "people", "walked", "home", "with", "bread", "while", "rain", "fell"]
    text = lambda *extra: " ".join(r.sample([*r.choices(plain, k=12), *extra], k=12 + len(extra)))
    toxic = [text(r.choice(["blorfhead", "snarkwit"]), "muslims") for _ in range(150)]
    clean = [text() for _ in range(150)]
    neutral, abuse = [text("muslims") for _ in range(50)], [text("blorfhead") for _ in range(50)]
    fair, plainly = (toxicity.fit_texts(toxic, clean, penalty) for penalty in (20.0, 0.0))
    score = lambda texts, model: toxicity.score_texts(pa.array(texts), model).mean()
    assert score(neutral, fair) < score(neutral, plainly) - 0.1
    assert score(abuse, fair) > score(neutral, fair) + 0.2


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>var t="</p>"; if (a<b) {}</script></head><body>
      <nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>A long &amp; quiet day</h1><p>First   paragraph
      with <b>bold</b> words.</p><p>Second&nbsp;one, rather longer than the first, to read at leisure.</p>
      <section class="comments"><p>Nice post, says a reader.</p></section></article>
      <aside class="sidebar"><a href="/x">Related stories</a></aside><footer>&copy; 2024 Example</footer></body></html>"""
    texts = extract_texts([page, None, "", "<nav><a href='/'>Home</a></nav>"], BlockLabeller().fit())
    assert texts[0] == "A long & quiet day\nFirst paragraph with bold words.\nSecond one, rather longer than the first, to read at leisure."
    assert texts[1:3] == ["", ""]


def test_elements_without_end_tag_hide_no_article():
    texts = lambda page: [b.text for b in page_blocks(page)]
    for name in ("select", "object", "svg", "noscript", "template"):
        assert "Article" in texts(f"<body><{name}><p>Article</p></body>")
        assert texts(f"<div><{name}><b>x</b></div><p>Article</p><{name}>y</{name}><p>End</p>") == ["Article", "End"]
        assert texts(f"<{name}><{name}>x</{name}><p>y</p></{name}><p>Article</p>") == ["Article"]
    assert texts("<p>Article</p><script><p>x</p>") == ["Article"]
