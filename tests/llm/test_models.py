"""Classifiers, vector search and url verdicts on small made-up rows."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest

from questline.llm import labels, language_id, quality, toxicity, url_filter, vector_search


def _sentence(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."


ENGLISH = "the and of house river walks over into green morning with light bread people under".split()
GERMAN = "der und die haus fluss geht über grün morgen mit licht brot leute unter schön straße".split()


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts: junk lines are bad, invented insults are toxic."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        lang, words = rng.choice([("en", ENGLISH), ("de", GERMAN)])
        lines = [_sentence(rng, words, rng.randint(4, 20)) for _ in range(rng.randint(1, 8))]
        good, toxic = rng.random() < 0.6, rng.random() < 0.3
        if not good:
            lines[1:] = ["*** ".join(rng.choice(words) for _ in range(12)) + " |||" for _ in range(rng.randint(1, 5))]
        if toxic:
            lines.append(_sentence(rng, [*words[:5], "zorgle", "blatzkopf", "zorgle"], 15))
        rows.append((i, "\n".join(lines), lang, int(good), int(toxic)))
    return rows


ODD_TEXTS = [None, "", "\n\n", "12 34 !!", "a", "long words " * 20000]


def _frames(spark, labelled):
    """(marks to learn from, documents): all made-up texts, unusual ones, and two rows twice."""
    marks = spark.createDataFrame([(i, *row) for i, _, *row in labelled[:280]], "id long, lang string, quality int, toxic int")
    docs = [(i, text) for i, text, *_ in labelled] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    # the column score clashes with the added one
    return marks, spark.createDataFrame([(*row, "mine") for row in docs + docs[-2:]], "doc_id long, text string, score string")


def test_one_very_long_text_hides_no_label(spark):
    texts = [(i, "short text", "en") for i in range(20)] + [(20 + i, "kurzer text", "de") for i in range(20)]
    texts += [(100 + i, "endlos " * 5000, "de") for i in range(9)] + [(200, "x" * 3000, "fr"), (201, "y" * 2000, "fr")]
    frame = spark.createDataFrame(texts, "id long, text string, lang string")
    sample = labels.labelled_sample(frame.select("id", "text"), frame.select("id", "lang"), "lang", 100, 3000)
    assert sample.groupby("lang").size().to_dict() == {"de": 20, "en": 20, "fr": 1}
    assert sample[sample["lang"] == "fr"]["text"].tolist() == ["y" * 1000]


@pytest.mark.parametrize("module, column", [(quality, 3), (toxicity, 4)])
def test_held_out_accuracy(spark, labelled, module, column):
    marks, docs = _frames(spark, labelled)
    scored = module.score_documents(docs, marks).collect()
    assert len(scored) == docs.count()
    assert all(0 <= r.score <= 1 for r in scored)
    truth = {row[0]: row[column] for row in labelled[280:]}
    right = [(r.score >= 0.5) == bool(truth[r.doc_id]) for r in scored if r.doc_id in truth]
    assert np.mean(right) > 0.95
    unlabelled = module.score_documents(docs, marks.limit(0)).collect()
    assert len({r.score for r in unlabelled}) == 1


def test_line_marginals_match_enumeration():
    rng = random.Random(2)
    own, agree = [rng.uniform(-2, 2) for _ in range(6)], 0.7
    mass = np.zeros((6, 2))
    for code in range(64):
        labels = [code >> i & 1 for i in range(6)]
        score = sum(o * y for o, y in zip(own, labels, strict=True)) + agree * sum(a == b for a, b in zip(labels, labels[1:], strict=False))
        for i, y in enumerate(labels):
            mass[i, y] += math.exp(score)
    assert np.allclose(quality.good_line_odds(own, agree), np.log(mass[:, 1] / mass[:, 0]))


def test_long_texts_are_scored_in_little_memory(monkeypatch):
    field = quality.LineField(np.linspace(-1, 1, 53), 0.7)
    text = b"\n".join([b"one Two 3", b"", b"### x", b"A longer line, with several plain words in it."] * 50) + b"\n"
    whole = field.evidence(text)
    monkeypatch.setattr(quality, "LINES_AT_ONCE", 7)
    assert field.evidence(text) == pytest.approx(whole, abs=1e-12)
    assert quality.line_features(text)[0].shape == (201, 53)
    monkeypatch.undo()
    tracemalloc.start()
    field.evidence(b"ab 1\n" * 200_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000


def test_language_of_held_out_texts(spark, labelled):
    marks, docs = _frames(spark, labelled)
    found = {r.doc_id: r for r in language_id.identify_language(docs, marks).collect()}
    truth = {row[0]: row[2] for row in labelled[280:]}
    assert np.mean([found[i].lang_pred == lang for i, lang in truth.items()]) > 0.97
    assert [found[1000 + i].lang_pred for i in range(4)] == ["und"] * 4
    assert found[1004].lang_pred in ("de", "en")
    nothing = language_id.identify_language(docs, marks.limit(0)).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_code_length_is_the_sum_of_single_byte_costs():
    trees = language_id.ContextTrees({"x": [b"abracadabra", b"abc"], "y": [b"banana"]})
    for text in (b"abracadabra", b"zebra ban", b"\xc3\xa9a"):
        codes = language_id.grams(text, trees.order)
        single = sum(trees.cost(codes[i : i + 1], trees.order)[0] for i in range(len(codes)))
        assert np.allclose(trees.code_lengths(text), single)
    followers = np.array([int.from_bytes(b"bra" + bytes([b])) for b in range(256)], dtype=np.uint64)
    assert np.exp2(-trees.cost(followers, 3)).sum(axis=0).max() <= 1 + 1e-9


def test_vector_search_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    x = (centres[rng.integers(0, 20, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[1000:2000] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5100, []), (5200, [0.0] * 16), (5300, [float("nan")] * 16), (5400, [None] * 16), (5500, [float("inf")] * 16)]
    rows += [(5600, [1.0] * 3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0")).collect()
    hits = total = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(np.square(x.astype(np.float64) - x[query].astype(np.float64)).sum(axis=1))
        distance[query] = np.inf
        truth = np.lexsort((np.arange(3000), distance))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, *_ in own] == list(range(1, 11))
        assert np.allclose([score for *_, score in own], distance[[i for _, i, _ in own]])
        hits += len(set(truth) & {i for _, i, _ in own})
        total += 10
        if 1000 <= query < 2000:
            assert [i for _, i, _ in own] == truth.tolist()
    assert hits / total >= 0.9
    assert {r.query_id for r in found} == set(range(0, 3000, 100))


def test_vector_search_finds_the_right_cluster_among_many_lists(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres, spread = 3 * rng.normal(size=(5, 8)), np.where(np.arange(8) < 3, 1, 0.05)
    x = (centres[rng.integers(0, 5, 6000)] + spread * rng.normal(size=(6000, 8))).astype(np.float32).astype(np.float64)
    monkeypatch.setattr(vector_search, "LIST_LENGTH", 20)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(vectors, vectors.filter("vec_id % 120 = 0")).collect()
    truth = {(q, int(i)) for q in range(0, 6000, 120) for i in np.square(x - x[q]).sum(axis=1).argsort()[1:11]}
    assert len(found) == len(truth)
    assert len(truth & {(r.query_id, r.vec_id) for r in found}) >= 0.97 * len(truth)


def test_graph_walk_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(6)
    centres = 4 * rng.normal(size=(12, 10))
    x = centres[rng.integers(0, 12, 24000)] + rng.normal(size=(24000, 10)) * np.where(np.arange(10) < 4, 1, 0.1)
    graph = vector_search.CentroidGraph(vector_search.balanced_centroids(x, 1500))
    assert len(graph.centroids) > 1000
    asked = x[::60]
    nearest = np.square(asked[:, None, :] - graph.centroids[None, :, :]).sum(axis=2).argmin(axis=1)
    found = list(vector_search.near_lists(graph, asked, 1.15, 12, 192, 192))
    assert np.mean([lists[0] == best for lists, best in zip(found, nearest, strict=True)]) > 0.98
    assert max(map(len, found)) <= 192
    assert all(len(set(lists)) == len(lists) for lists in found)


def test_few_vectors_are_all_neighbours(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbours(vectors, vectors.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)]
    assert vector_search.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_url_verdicts(spark):
    link = '<a href="http://{}/x">'.format
    pages = [
        (1, "HTTP://WWW.Example.NET/en/1?q=/de/", "", "net/", None),
        (2, "http://a.example.net/fr/1#x", "", "net/", "block"),
        (3, "http://example.com/de/", None, "example.com/de/", "block"),
        (4, "http://notexample.com/de/", None, None, "allow"),
        (5, "http://b.org/fr/2", link("good.io"), "org/fr/", "allow"),
        (6, "http://good.io", None, None, "allow"),
        (7, "http://bad.io/", '<img src="//spam.net/x">' + link("a.example.net"), None, "block"),
        (8, "http://spam.net/x", None, "net/", "block"),
        (9, None, None, None, "allow"),
        (10, "no host", None, None, "allow"),
        (10, "no host", None, None, "allow"),
        (11, "http://spam.net", None, None, "block"),
    ]
    frame = spark.createDataFrame([(i, u, h, "mine") for i, u, h, *_ in pages], "page_id long, url string, html string, rules string")
    found = {r.page_id: r for r in url_filter.judge_pages(frame).collect()}
    assert (found[1].host, found[1].path, found[1].rule) == ("www.example.net", "/en/1", "example.net/en/")
    for page_id, _, _, rule, verdict in pages[1:]:
        assert (found[page_id].rule, found[page_id].verdict) == (rule, verdict), page_id
    assert (found[9].host, found[10].path, found[6].path) == ("", "", "")
    assert found[1]["rules"] == "mine"
    assert "html" not in found[1]
    assert url_filter.judge_pages(frame.limit(0)).count() == 0
