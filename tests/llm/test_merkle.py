"""Merkle manifests against a plain tree built in Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from questline.llm import merkle


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves, fanout):
    """(top, proof of each leaf) of a plain list of leaves."""
    proofs, under, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [_hash(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "levels"), [(2, 8), (2, 2), (3, 1)])
def test_roots_and_proofs_match_a_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "FANOUT", fanout)
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng, sizes = random.Random(1), {None: 1, "": 2, "de": 9, "en": 70, "é": 5}
    rows = [(i, lang, rng.choice([None, "", "text", "ü" * i])) for i, lang in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rows += [rows[3], (None, "de", "x"), (7, "de", "other")]  # a repeated row, no id, a repeated id
    rng.shuffle(rows)

    def leaf(row):
        values = [None if v is None else str(v) for v in row]
        return _hash(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([node for _, node in sorted(groups[name])], fanout) for name in names]
    root, above = _tree([top for top, _ in trees], fanout)
    expected = []
    for name, (top, proofs), more in zip(names, trees, above, strict=True):
        for (_, node), proof in zip(sorted(groups[name]), proofs, strict=True):
            expected.append((node, top, root, _hash(*proof, *more), root))

    frame = spark.createDataFrame(rows, "id long, top string, text string").repartition(5)
    leaves = frame.select("id", "top", merkle.leaf_hash(*[F.col(c) for c in frame.columns]).alias("leaf"))
    found = merkle.manifest(leaves, "leaf", "top", "id")
    assert found.columns == ["id", "top", "leaf", "subroot", "root", "steps"]
    steps = F.col("steps")
    got = found.select("leaf", "subroot", "root", merkle.proof_hash(steps), merkle.folded(F.col("leaf"), steps)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    changed = found.select((merkle.folded(F.sha2("leaf", 256), steps) == F.col("root")).alias("same"))
    assert changed.filter("same").count() == 0


def test_an_empty_table_has_no_root(spark):
    rows = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.manifest(rows, "leaf", "lang", "id").count() == 0
