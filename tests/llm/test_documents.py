"""Near duplicates, repeated passages, contamination, mixing, sharding and the whole pipeline."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from functools import partial

import corpus_pipeline
import numpy as np
import pytest
import xxhash

from questline.llm import decontamination, mixing, repeated_text, sharding, simhash
from questline.operators.components import star_rounds

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: copies, near copies, shared passages, and unusual rows."""
    rng = random.Random(3)
    base, passage = _words(rng, 300), _words(rng, 40)
    texts = [_words(rng, rng.randint(1, 120)) for _ in range(25)]
    texts += [base, base, base.replace(" ", "\n", 3), base + " more", "x " + base]
    texts += [f"{_words(rng, 30)} {passage} {_words(rng, 20)}" for _ in range(6)]
    texts += ["", None, " \t\n", "ab " * 60, "ab " * 70, "One Two", "one two", "ü" * 80, "ü" * 90]
    return [(i * 3, t, None, rng.choice(["a", "b", None]), None) for i, t in enumerate(texts)]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {row[0]: fingerprint(row[1]) for row in corpus}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = simhash.near_duplicate_groups(spark.createDataFrame(corpus + corpus[:3], DOCS)).collect()
    assert len(found) == len(corpus) + 3
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.keep_one_per_group(spark.createDataFrame(corpus + corpus[:3], DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_covering_masks_catch_every_pair_within_the_radius():
    rng = random.Random(1)
    for masks in (simhash.covering_masks(4), simhash.covering_masks(4, simhash.SECOND_STRIDE)):
        for _ in range(2000):
            differ = sum(1 << i for i in rng.sample(range(64), 4))
            assert any(differ & mask == 0 for mask in masks)


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    values = {centre ^ sum(1 << i for i in rng.sample(range(20), 3)) for _ in range(300)}
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 8)
    links = simhash.near_links(frame, 4).collect()
    reached, waiting = set(), [min(values)]
    while waiting:
        node = waiting.pop()
        if node not in reached:
            reached.add(node)
            waiting += [b for a, b in links if a == node] + [a for a, b in links if b == node]
    assert reached == values
    assert all((a ^ b).bit_count() <= 4 for a, b in links)


def test_links_count_the_highest_bit_like_any_other():
    top = -(1 << 63)
    prints = np.array([0, top | 1, top | 0b111, top | 0b1111 << 20, 0b11111 << 30])
    left, right = simhash.spanning_links(prints, 4)
    links = zip(np.concatenate(left).tolist(), np.concatenate(right).tolist(), strict=True)
    assert sorted(links) == [(0, top | 1), (0, top | 0b111)]


@pytest.mark.parametrize(("common_gram", "common_window"), [(50_000, 50_000), (4, 50_000), (4, 3), (0, 0)])
def test_repeated_passages_match_brute_force(spark, corpus, monkeypatch, common_gram, common_window):
    monkeypatch.setattr(repeated_text, "COMMON_GRAM", common_gram)
    monkeypatch.setattr(repeated_text, "COMMON_WINDOW", common_window)
    monkeypatch.setattr(repeated_text, "SALTS", 2)
    seen, expected = set(), {}
    for doc_id, text, *_ in corpus:
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i, window in enumerate(own):
            if window in seen:
                gone[i : i + 50] = True
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        expected[doc_id] = hashlib.sha256(kept).hexdigest()
    docs = spark.createDataFrame(corpus, DOCS)
    spans = {r.doc_id: r.spans for r in repeated_text.repeated_spans(docs).collect()}
    for doc_id, text, *_ in corpus:
        runs = repeated_text.merged((s.start, s.stop) for s in spans.get(doc_id, []))
        left = repeated_text.without_spans((text or "").encode(), runs)
        assert hashlib.sha256(left).hexdigest() == expected[doc_id], text
    assert spans


def test_no_task_searches_all_that_surrounds_a_common_gram(spark, monkeypatch):
    rng = random.Random(11)
    passage = _words(rng, 30)
    rows = [(i, f"{_words(rng, 20)} {passage} {_words(rng, 20)}", None, None, None) for i in range(60)]
    monkeypatch.setattr(repeated_text, "COMMON_GRAM", 20)
    texts = spark.createDataFrame(rows, DOCS).selectExpr("doc_id as id", "cast(text as binary) as text")
    together = Counter()
    for row in repeated_text._shared_anchors(texts, 50).collect():
        assert row.common
        hashes = repeated_text.gram_hashes(np.frombuffer(rows[row.id][1].encode(), np.uint8))
        together.update(int(hashes[(place >> 12) + (place >> 6 & 63)]) for place in row.places)
    assert max(together.values(), default=0) <= 20


def test_deep_shallow_sort_orders_long_common_prefixes():
    rng = random.Random(2)
    strings = {bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 60))) for _ in range(500)}
    strings |= {b"a" * n for n in range(60)} | {b"a" * 40 + s for s in strings}
    mixed = sorted(strings, key=lambda s: hashlib.md5(s).digest())
    assert repeated_text.deep_shallow_sort(mixed) == sorted(strings)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(4)
    items = [(i, _words(rng, n)) for i, n in enumerate([40, 13, 12, 3, 20, 20])] + [(6, None), (7, "..."), (8, "Red, red!")]
    inside = items[0][1].split()[5:25]
    docs = [
        (1, f"{_words(rng, 50)} {' '.join(inside).upper().replace('É', 'é')}, {_words(rng, 50)}"),
        (2, " ".join(inside[:12])),
        (3, f"{_words(rng, 500)} {items[3][1]}"),
        (4, "red red red"),
        (5, None),
        (6, ""),
        (7, items[4][1] + " " + items[4][1]),
        (7, items[4][1] + " " + items[4][1]),
    ]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for i in range(max(1, len(item) - 12)) if item else []:
                window = item[i : i + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        expected.append((doc_id, len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    # the column items clashes with an added one
    frame = spark.createDataFrame([(*d, "mine") for d in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 200):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
            found = decontamination.benchmark_hits(frame, benchmark).drop("text").collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found) == sorted(expected)
    clean = decontamination.clean_documents(frame, benchmark).collect()
    assert sorted(r.doc_id for r in clean) == sorted(e[0] for e in expected if not e[4])
    assert {r["items"] for r in clean} == {"mine"}


def test_benchmark_items_without_an_id_still_contaminate(spark):
    docs = spark.createDataFrame([(1, "one red house"), (2, "two")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "red house")], "item_id long, text string")
    found = decontamination.benchmark_hits(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"], r.contaminated) for r in found] == [(2, [], True), (0, [], False)]


def test_sainte_lague_gives_each_block_to_the_highest_quotient():
    rng = random.Random(6)
    for _ in range(200):
        votes = [rng.choice([0, 1, 5, rng.random() * 100]) for _ in range(rng.randint(1, 9))]
        seats, won = rng.randint(0, 60), [0] * len(votes)
        if sum(votes):
            for _ in range(seats):
                won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats) == won


def test_mix_meets_capped_targets(spark):
    rng = random.Random(8)
    rows = [(i, _words(rng, rng.randint(0, 40)), None, s, None) for i in range(1500) for s in [rng.choice("aaaaaaaabbcd")]]
    rows += [(2000 + i, _words(rng, 20), None, None, None) for i in range(30)] + [(1, None, None, "a", None)]
    docs = spark.createDataFrame(rows, DOCS).select("doc_id", "source", mixing.word_count("text").alias("size"))
    shares = mixing.source_shares(docs)
    assert [s.source for s in shares] == ["a", "b", "c", "d", None]
    assert sum(s.target for s in shares) == pytest.approx(sum(s.size for s in shares))
    assert all(s.target <= 3 * s.size + 1e-6 for s in shares)
    mixed = mixing.mix_sources(docs, shares, shard_words=8000).collect()
    assert len(mixed) == len(rows)
    assert all(0 <= r.taken <= 3 * r["size"] for r in mixed)
    for share in shares:
        taken = sum(r.taken for r in mixed if r.source == share.source)
        assert taken == pytest.approx(share.target, rel=0.05)
    again = mixing.mix_sources(docs.repartition(5), shares, shard_words=8000).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, mixed))


def test_small_sources_meet_their_target_over_many_shards(spark):
    sources = ["small"] * 100 + ["large"] * 2000
    docs = spark.createDataFrame([(i, s, 8) for i, s in enumerate(sources)], "doc_id long, source string, size long")
    shares = [mixing.SourceShare("small", 800, 1200.0), mixing.SourceShare("large", 16000, 15600.0)]
    mixed = mixing.mix_sources(docs, shares, shard_words=80).collect()
    assert sum(r.taken for r in mixed if r.source == "small") == 1200
    assert sum(r.taken for r in mixed if r.source == "large") == 15600


def test_shards_take_the_next_blocks_of_one_apportionment(spark):
    shares = [mixing.SourceShare("a", 9000, 5000.0), mixing.SourceShare("b", 900, 2600.0), mixing.SourceShare(None, 4000, 6200.0)]
    block, votes = mixing.block_words(shares), [s.target for s in shares]
    quotas = mixing.shard_quotas(spark, shares, shard_words=1000).collect()
    won, order = [0, 0, 0], []
    for _ in range(round(sum(votes) / block)):
        best = max(range(3), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
        order.append(best)
    per_shard = 1000 // block
    for shard in range(-(-len(order) // per_shard)):
        own = {r["rank"]: r.blocks for r in quotas if r.shard == shard}
        assert own == Counter(order[shard * per_shard : (shard + 1) * per_shard])

    docs = spark.createDataFrame(
        [(i, s.source, 10) for s in shares for i in range(s.size // 10)], "doc_id long, source string, size long"
    )
    mixed = mixing.mix_sources(docs, shares, shard_words=1000).collect()
    words = Counter()
    for r in mixed:
        assert r.taken == sum(p.words for p in r.parts)
        for p in r.parts:
            words[p.shard, r.source] += p.words
    assert words == {(r.shard, shares[r["rank"]].source): r.blocks * block for r in quotas}


def test_sources_of_long_documents_stay_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "mix_sources", partial(mixing.mix_sources, shard_words=200))
    counts = {"a": 100, "b": 60, "c": 80}  # the mix takes 0.4 of the words of a
    rows = [(i, f"{i} " * 200, None, s, None) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    taken = Counter(r.source for r in mixing.take_documents(spark.createDataFrame(rows, DOCS)).collect())
    assert taken["a"] == pytest.approx(40, abs=12)
    assert taken["b"] == pytest.approx(80, abs=12)
    assert taken["c"] == pytest.approx(120, abs=12)


def test_appended_shard_takes_rows_only_into_itself(spark):
    keys = np.arange(5000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    assert set(after[before != after]) == {16}
    assert np.bincount(before, minlength=16).min() > 250
    # the column shard clashes with the added one
    rows = [(i % 90, f"t{i}", 5) for i in range(300)] + [(None, None, None)] * 3
    sharded = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), "doc_id", 4).collect()
    assert len(sharded) == len(rows)
    for shard in range(4):
        slots = sorted(r.slot for r in sharded if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(len({r.shard for r in sharded if r.doc_id == i}) == 1 for i in [None, *range(90)])


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert repeated_text.repeated_spans(docs).count() == 0
    assert decontamination.benchmark_hits(docs, benchmark).count() == 0
    assert mixing.take_documents(docs).count() == 0
    assert sharding.assign_shards(docs, "doc_id", 16).count() == 0


def test_long_paths_settle_in_few_rounds(spark):
    order = list(range(3000))
    random.Random(9).shuffle(order)
    links = spark.createDataFrame([(0, a, b) for a, b in zip(order, order[1:], strict=False)], "g int, a long, b long")
    rounds = list(star_rounds(links))
    assert len(rounds) <= 24
    assert {r.low for r in rounds[-1].collect()} == {0}


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    done = corpus_pipeline.run(spark, tables)
    assert done.columns == [*docs.columns, "shard", "slot"]
    assert 0 < done.count()
    assert done.join(docs, ["doc_id", "text"], "left_anti").count() == 0
