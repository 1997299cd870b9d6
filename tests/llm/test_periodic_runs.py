"""Periodic runs against a plain search of every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from questline.llm import periodic_runs


def _plain_runs(words):
    """(start, length, period) of all runs, by definition."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                start = i - period if start is None else start
            elif start is not None:
                if i - start >= max(12, 2 * period):
                    found.setdefault((start, i), period)
                start = None
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def _texts():
    """Made-up word sequences, many of them periodic in part."""
    rng = random.Random(7)
    texts = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 40, list("ab") * 30, list("abaab") * 8, list("abaababaabaab") * 5]
    texts += [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(80)]
    for _ in range(80):
        loop = rng.choices("abc", k=rng.randint(1, 9))
        texts.append(rng.choices("abcd", k=rng.randint(0, 9)) + loop * rng.randint(2, 9) + loop[: rng.randint(0, 9)] + rng.choices("abcd", k=5))
    long = [str(rng.randint(0, 50)) for _ in range(400)]
    return [*texts, long + long, long * 3 + long[:7], long[:20] * 40]


@pytest.mark.parametrize("places_at_once", [1 << 22, 50])
def test_runs_match_a_plain_search(monkeypatch, places_at_once):
    monkeypatch.setattr(periodic_runs, "PLACES_AT_ONCE", places_at_once)
    texts = _texts()
    found, rest = periodic_runs._batch_runs([[w.encode() for w in words] for words in texts])
    for words, runs, left in zip(texts, found, rest, strict=True):
        expected = _plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == expected, words
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in expected:
            kept[start + period : start + length] = False
        assert left.decode().split() == [w for w, keep in zip(words, kept, strict=True) if keep]


def test_every_row_gets_its_runs(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 100)
    texts = [None, "", " \t\n", *(" \n".join(words) for words in _texts()), "ü é " * 9]
    rows = [(i, text, [1]) for i, text in enumerate(texts)] + [(5, texts[9], None), (None, texts[9], None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>").repartition(3)
    found = periodic_runs.periodic_runs(frame).collect()
    expected = [(i, [tuple(r) for r in _plain_runs((text or "").split())]) for i, text, _ in rows]
    assert sorted(map(repr, ((r.doc_id, [tuple(x) for x in r.runs]) for r in found))) == sorted(map(repr, expected))
    assert next(r.collapsed for r in found if r.doc_id == len(texts) - 1) == "ü é"
    assert periodic_runs.periodic_runs(frame.limit(0)).count() == 0
