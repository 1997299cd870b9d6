"""Threshold-scaled sketches: what they keep, how they merge, and how well they estimate containment."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from questline.llm import sketch


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _plain(text):
    hashes = {xxhash.xxh64_intdigest(s) for s in _shingles(text)}
    return sorted(h for h in hashes if h < 1 << 62) or sorted(hashes)[:1]


def _text(rng, n):
    return " ".join(str(rng.randint(0, 10**6)) for _ in range(n))


def test_sketches_keep_all_hashes_below_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(sketch, "SHINGLES_AT_ONCE", 64)
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one two", "Ünï " * 50, *(_text(rng, n) for n in (4, 5, 6, 9, 300))]
    frame = spark.createDataFrame([(i, t, "mine") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, h string")
    found = sketch.with_sketch(frame, "text", "sketch").orderBy("doc_id").select("sketch", sketch.sketch_text(F.col("sketch"))).collect()
    assert [[h % (1 << 64) for h in r.sketch] for r in found] == [_plain(t) for t in [*texts, texts[-1]]]
    assert [r[1] for r in found] == ["".join(f"{h:016x}" for h in _plain(t)) for t in [*texts, texts[-1]]]
    assert sketch.with_sketch(frame.limit(0), "text", "sketch").count() == 0


def test_merged_sketches_equal_those_of_joined_texts(spark):
    rng = random.Random(4)
    pairs = [(_text(rng, n), _text(rng, m)) for n in (0, 1, 3, 5, 200) for m in (0, 2, 5, 40)]
    frame = sketch.with_sketch(sketch.with_sketch(spark.createDataFrame(pairs, "a string, b string"), "a", "sa"), "b", "sb")
    for r in frame.select("a", "b", sketch.merged(F.col("sa"), F.col("sb")).alias("both")).collect():
        hashes = {xxhash.xxh64_intdigest(s) for s in _shingles(r.a) | _shingles(r.b)}
        assert [h % (1 << 64) for h in r.both] == (sorted(h for h in hashes if h < 1 << 62) or sorted(hashes)[:1])


def test_containment_of_very_unequal_texts(spark):
    rng = random.Random(5)
    book = _text(rng, 20_000)
    words = book.split()
    quotes = [(" ".join(words[i : i + 400] + _text(rng, extra).split()), 396 / (396 + extra)) for i, extra in [(0, 0), (5000, 400), (9000, 1200)]]
    rows = [(quote, book, share) for quote, share in quotes] + [(_text(rng, 500), book, 0.0), ("", None, 1.0), ("", book, 0.0)]
    frame = sketch.with_sketch(sketch.with_sketch(spark.createDataFrame(rows, "a string, b string, share double"), "a", "sa"), "b", "sb")
    for r in frame.select("share", sketch.containment(F.col("sa"), F.col("sb")).alias("found")).collect():
        assert r.found == pytest.approx(r.share, abs=0.1)
