"""Remove passages that already occur in an earlier document, byte by byte.

Every byte goes that lies in a string of ``length`` bytes which also starts in a
document with a smaller id. Strings are judged on the input, so the first document
to hold a passage keeps it.

Sorting every suffix of a corpus would move each byte many times over, so only the
suffixes at anchors are sorted. An anchor is a place whose ``GRAM``-byte gram has
the smallest hash within some window of ``length`` bytes. Equal windows choose the
same anchor, so none is missed, and about one place in eighteen is an anchor.

1. Anchors whose gram occurs in one document alone are dropped.
2. The others travel with the bytes around them to the task of their gram, where
   equal surroundings collapse as they stream past.
3. What is left is put in order both forwards and backwards from the anchor by
   deep-shallow sorting (Manzini and Ferragina, 2004): multikey quicksort to a
   shallow depth, then blind tries for strings with a longer common prefix. Common
   prefixes of neighbours tell which windows around an anchor are equal.

A gram with more than ``COMMON_GRAM`` anchors is too much for one task. The windows
around its anchors are compared by 128-bit hashes instead, in plain aggregations
that deal them out by window, so no task holds all that surrounds such a gram.

Defined cases: a NULL text is empty; texts shorter than ``length`` lose nothing;
rows that repeat an id must repeat its text and lose the same bytes; rows without
an id lose nothing and take nothing from others.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.session import checkpoint_root
from questline.sources.tables import read_table

LENGTH = 50
GRAM = 16
SHALLOW = 16
CONTEXTS_AT_ONCE = 50_000
COMMON_GRAM = 50_000
COMMON_WINDOW = 50_000
SALTS = 64
BYTES_AT_ONCE = 1 << 22
PLACE_BITS = np.uint64((1 << 23) - 1)
PORTIONS = 2


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes (a power of two) from each place of a text."""
    with np.errstate(over="ignore"):
        hashes = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        factor, size = np.uint64(0xBF58476D1CE4E5B9), 1
        while size < GRAM:
            hashes = hashes[:-size] * factor + hashes[size:]
            factor, size = factor * factor, 2 * size
        hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(32))


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """(gram hashes, packed places) of the anchors of a text.

    A window's anchor is its first gram of smallest hash. A packed place holds where
    the first window that chose the anchor starts, how far behind that the anchor
    lies, and how many more windows in a row chose it.
    """
    width = length - GRAM + 1
    grams, places = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for offset in range(0, len(text) - length + 1, BYTES_AT_ONCE):
        part = np.frombuffer(text, np.uint8, count=min(len(text) - offset, BYTES_AT_ONCE + length - 1), offset=offset)
        hashes = gram_hashes(part)
        ranked = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        chosen = (_slide(np.minimum, ranked, width) & PLACE_BITS).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        more = np.diff(np.append(first, len(chosen))) - 1
        grams.append(hashes[chosen[first]])
        places.append((first + offset) << 12 | (chosen[first] - first) << 6 | more)
    return np.concatenate(grams), np.concatenate(places)


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Strings in a trie that knows only the depths where they part."""

    def __init__(self, depth: int, branches: dict[int, BlindTrie | bytes]):
        self.depth = depth
        self.branches = branches

    @staticmethod
    def letter(string: bytes, depth: int) -> int:
        return string[depth] if depth < len(string) else -1

    def insert(self, string: bytes) -> BlindTrie:
        """The trie with one more string, which must differ from all in it."""
        leaf: BlindTrie | bytes = self
        while isinstance(leaf, BlindTrie):  # blindly: skipped letters may differ
            leaf = leaf.branches.get(self.letter(string, leaf.depth)) or next(iter(leaf.branches.values()))
        shared = common_prefix(string, leaf)
        parent, node = None, self
        while isinstance(node, BlindTrie) and node.depth < shared:
            parent, node = node, node.branches[self.letter(string, node.depth)]
        if isinstance(node, BlindTrie) and node.depth == shared:
            node.branches[self.letter(string, shared)] = string
            return self
        fork = BlindTrie(shared, {self.letter(string, shared): string, self.letter(leaf, shared): node})
        if parent is None:
            return fork
        parent.branches[self.letter(string, parent.depth)] = fork
        return self

    def in_order(self) -> Iterator[bytes]:
        waiting: list[BlindTrie | bytes] = [self]
        while waiting:
            node = waiting.pop()
            if isinstance(node, BlindTrie):
                waiting += [node.branches[k] for k in sorted(node.branches, reverse=True)]
            else:
                yield node


def deep_shallow_sort(strings: list[bytes], shallow: int = SHALLOW) -> list[bytes]:
    """Distinct strings in byte order."""
    ordered: list[bytes] = []
    waiting = [(strings, 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) < 2:
            ordered += group
        elif depth >= shallow:
            letter = BlindTrie.letter
            shared = common_prefix(group[0], group[1])
            trie = BlindTrie(shared, {letter(group[0], shared): group[0], letter(group[1], shared): group[1]})
            for string in group[2:]:
                trie = trie.insert(string)
            ordered += trie.in_order()
        else:
            pivot = group[len(group) // 2][depth : depth + 1]
            less, same, more = [], [], []
            for string in group:
                own = string[depth : depth + 1]
                (same if own == pivot else less if own < pivot else more).append(string)
            waiting += [(more, depth), (same, depth + 1), (less, depth)]
    return ordered


def _ranked(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each string's rank among the distinct ones, and what each of those shares with the one before."""
    ordered = deep_shallow_sort(list(dict.fromkeys(strings)))
    rank = {string: i for i, string in enumerate(ordered)}
    shared = [0] + [common_prefix(a, b) for a, b in zip(ordered, ordered[1:], strict=False)]
    return np.array([rank[s] for s in strings]), np.array(shared)


def earlier_windows(contexts: list[tuple[bytes, int]], doc: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """(contexts x offsets) flags: the window that starts ``offset`` bytes before the anchor is in an earlier document.

    A context is the text around an anchor and the anchor's place in it.
    """
    ahead, back = [c[at:] for c, at in contexts], [c[:at][::-1] for c, at in contexts]
    (ahead_rank, ahead_shared), (back_rank, back_shared) = _ranked(ahead), _ranked(back)
    ahead_size, back_size = np.array([len(s) for s in ahead]), np.array([len(s) for s in back])
    flags = np.zeros((len(contexts), length - GRAM + 1), dtype=bool)
    for offset in range(flags.shape[1]):
        fits = np.flatnonzero((ahead_size >= length - offset) & (back_size >= offset))
        if len(fits):
            same_ahead = np.cumsum(ahead_shared < length - offset)[ahead_rank[fits]]
            same_back = np.cumsum(back_shared < offset)[back_rank[fits]]
            key = same_ahead * (len(contexts) + 1) + same_back
            order = np.lexsort((doc[fits], key))
            first = np.concatenate([[True], np.diff(key[order]) != 0])
            earliest = doc[fits][order][first][np.cumsum(first) - 1]
            flags[fits[order], offset] = earliest < doc[fits][order]
    return flags


def _covered(place: int, flags: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by the flagged windows around an anchor."""
    offsets = np.flatnonzero(flags)
    runs = np.split(offsets, np.flatnonzero(np.diff(offsets) > 1) + 1) if len(offsets) else []
    return [(place - int(run[-1]), place - int(run[0]) + length) for run in runs]


def _search_contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of earlier text around anchors; rows come ordered by gram, context, anchor and document."""
    spans: list[tuple[int, int, int]] = []
    chunk: list[tuple[bytes, int, int, list[int]]] = []
    group: list[tuple[bytes, int, int, list[int]]] = []
    gram = None

    def search() -> None:
        flags = earlier_windows([c[:2] for c in chunk], np.array([c[2] for c in chunk]), length)
        for i in np.flatnonzero(flags.any(axis=1)).tolist():
            _, _, doc, places = chunk[i]
            for place in places:
                spans.extend((doc, *span) for span in _covered(place, flags[i], length))
        chunk.clear()

    def emit() -> pa.RecordBatch:
        columns = zip(*spans, strict=True) if spans else ([], [], [])
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["id", "start", "stop"]
        )
        spans.clear()
        return batch

    for batch in batches:
        for h, context, at, doc, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if h != gram:
                if len(group) > 1:
                    chunk += group
                if len(chunk) >= CONTEXTS_AT_ONCE:
                    search()
                gram, group = h, []
            if group and group[-1][:2] == (context, at):
                if group[-1][2] == doc:
                    group[-1][3].append(start + at)
                else:  # an earlier document has all of this
                    spans.append((doc, start, start + len(context)))
            else:
                group.append((context, at, doc, [start + at]))
        yield emit()
    if len(group) > 1:
        chunk += group
    if chunk:
        search()
    yield emit()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its checkpoint is written."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """(id, spans): byte ranges of each document that earlier documents already hold; only documents with any."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    with short_lived_shuffles(spark):
        texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).filter(
            F.col("id").isNotNull() & (F.octet_length("text") >= length)
        )
        shared = _shared_anchors(texts, length).checkpoint(eager=True)
        portions = [_portion_spans(texts, shared, length, i).checkpoint(eager=True) for i in range(PORTIONS)]
        if not shared.filter(F.size("common") > 0).isEmpty():
            portions.append(_common_gram_spans(texts, shared, length).checkpoint(eager=True))
        spans = reduce(DataFrame.unionByName, portions).groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
        found = spans.select(F.col("id").alias(id_col), F.array_sort("spans").alias("spans"))
        return found.checkpoint(eager=True)


def _shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(id, places, common): each document's anchors whose gram also occurs in another document.

    ``common`` holds those whose gram has more than ``COMMON_GRAM`` anchors, ``places`` the others.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                found = [anchors(text.as_py(), length) for text in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(grams) for grams, _ in found])
                grams, places = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(ids), pa.array(places)], ["gram", "id", "place"])

    gram = Window.partitionBy("gram")
    return (
        texts.mapInArrow(find, "gram long, id long, place long")
        .withColumns({"first": F.min("id").over(gram), "last": F.max("id").over(gram), "n": F.count("id").over(gram)})
        .filter("first < last")
        .groupBy("id")
        .agg(
            F.collect_set(F.when(F.col("n") <= COMMON_GRAM, F.col("place"))).alias("places"),
            F.collect_set(F.when(F.col("n") > COMMON_GRAM, F.col("place"))).alias("common"),
        )
    )


def _portion_spans(texts: DataFrame, shared: DataFrame, length: int, portion: int) -> DataFrame:
    """(id, spans) found around one portion of the shared grams.

    Portions keep the text around anchors that is on disk at a time below the size
    of the corpus.
    """
    start, at = F.shiftright("place", 12).cast("int"), F.shiftright("place", 6).bitwiseAND(63).cast("int")
    contexts = (
        texts.join(shared, "id")
        .select("id", "text", F.explode("places").alias("place"))
        .select(
            F.xxhash64(F.substring("text", start + at + 1, F.lit(GRAM))).alias("gram"),
            F.substring("text", start + 1, F.col("place").bitwiseAND(63).cast("int") + length).alias("context"),
            at.alias("at"),
            "id",
            start.alias("start"),
        )
        .filter(F.pmod(F.shiftright("gram", 40), F.lit(PORTIONS)) == portion)
        .repartition("gram")
        .sortWithinPartitions("gram", "context", "at", "id")
    )
    spans = contexts.mapInArrow(lambda batches: _search_contexts(batches, length), "id long, start int, stop int")
    return spans.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def _common_gram_spans(texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """(id, spans) found around the anchors of common grams.

    Equal surroundings collapse first, in ``SALTS`` lots, so that a passage which very
    many documents hold is shared among tasks. Of each lot the first document goes on
    to have its windows compared one by one.
    """
    start, more = F.shiftright("place", 12).cast("int"), F.col("place").bitwiseAND(63).cast("int")
    lot = Window.partitionBy("context", F.pmod("id", F.lit(SALTS)))
    contexts = (
        texts.join(shared.filter(F.size("common") > 0).select("id", "common"), "id")
        .select("id", "text", F.explode("common").alias("place"))
        .select("id", start.alias("start"), F.substring("text", start + 1, more + length).alias("context"))
        .withColumn("known", F.min("id").over(lot) < F.col("id"))
        .select("id", "start", "known", F.octet_length("context").alias("size"), F.when(~F.col("known"), F.col("context")).alias("context"))
        .checkpoint(eager=True)
    )
    whole = contexts.filter("known").select("id", "start", (F.col("start") + F.col("size")).alias("stop"))

    window = F.substring("context", F.col("i") + 1, F.lit(length))
    windows = (
        contexts.filter(~F.col("known"))
        .select("id", "start", "context", F.explode(F.sequence(F.lit(0), F.col("size") - length)).alias("i"))
        .select("id", (F.col("start") + F.col("i")).alias("start"), *[F.xxhash64(F.lit(k), window).alias(f"w{k}") for k in (1, 2)])
    )
    key = ["w1", "w2"]
    firsts = windows.groupBy(key).agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("id").alias("n"))
    firsts = firsts.filter("first < last").select(*key, "first", "n").checkpoint(eager=True)
    # one row per COMMON_WINDOW windows at most
    common = F.broadcast(firsts.filter(F.col("n") > COMMON_WINDOW).select(*key, F.col("first").alias("common_first")))
    looked_up = windows.join(common, key, "left")
    rare = looked_up.filter("common_first is null").join(firsts.filter(F.col("n") <= COMMON_WINDOW), key).filter("first < id")
    pieces = [part.select("id", "start", (F.col("start") + length).alias("stop")) for part in (looked_up.filter("common_first < id"), rare)]
    return reduce(DataFrame.unionByName, pieces, whole).groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def merged(spans: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    runs: list[tuple[int, int]] = []
    for start, stop in spans:
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(stop, runs[-1][1])
        else:
            runs.append((start, stop))
    return runs


def without_spans(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for run in runs for edge in run), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones hold, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            text = text or b""
            runs = merged((s["start"], s["stop"]) for s in found) if found is not None else []
            kept = without_spans(text, runs)
            rows.append((len(text), len(text) - len(kept), len(runs), sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = docs.join(repeated_spans(docs), "doc_id", "left")
    return joined.select("doc_id", digest(F.col("text").cast("binary"), "spans").alias("d")).select("doc_id", "d.*")
