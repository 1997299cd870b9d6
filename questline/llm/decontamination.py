"""Find benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows of 13 consecutive words; a shorter item
is one window. A document word that lies inside any occurrence of a window counts
as hit.

The join follows the prefix filter of set-similarity joins: order the words of a
window by how rare they are in the documents, and look only for its necessary
prefix. Since a whole window must be contained, that prefix is its one rarest
word. Where a document has that word, the window's length and the word's place in
it say where the window would have to lie; a place outside the document is passed
over, any other is compared word by word.

The windows travel to the documents, which are never shuffled. Items are dealt
into blocks of at most ``BLOCK_BYTES`` of text, and each block is broadcast on its
own, so memory stays bounded however large the benchmark is.

Defined cases: a NULL or empty text has no words and no hits; an item without
words has no windows; items that share a window are all found; an item without an id
hits words like any other but is not listed; an empty benchmark leaves every document
clean.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_BYTES = 16_000_000

# A document is contaminated if at least one of this many words is hit.
WORDS_PER_HIT = 20

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

Window = tuple[bytes, ...]


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


def windows(item: list[bytes], size: int = WINDOW_WORDS) -> Iterator[Window]:
    """All runs of ``size`` words of an item; the whole item if it is shorter."""
    return (tuple(item[i : i + size]) for i in range(max(1, len(item) - size + 1)) if item)


class WindowIndex:
    """Windows of benchmark items under their rarest word."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], frequency: dict[bytes, int], size: int = WINDOW_WORDS):
        self.items: dict[Window, set[str]] = defaultdict(set)
        for item_id, item in items:
            for window in windows(item, size):
                self.items[window].update([] if item_id is None else [item_id])
        self.places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for window in self.items:
            at = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
            self.places[window[at]].add((at, len(window)))

    def search(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """(start, end) of every occurrence in word positions, and the items found."""
        spans, found = [], set()
        for i, word in enumerate(text):
            if word in self.places:
                for before, length in self.places[word]:
                    start = i - before
                    if start >= 0 and start + length <= len(text):
                        items = self.items.get(tuple(text[start : start + length]))
                        if items is not None:
                            spans.append((start, start + length))
                            found |= items
        return spans, found


def covered(spans: list[tuple[int, int]]) -> int:
    """Positions that lie inside at least one span."""
    total = end = 0
    for start, stop in sorted(spans):
        total += max(0, stop - max(start, end))
        end = max(end, stop)
    return total


def _word_frequency(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often the documents use each word of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        known = shared.value
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(known.__contains__, words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"]
        )

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def _search_block(rows: DataFrame, index: WindowIndex, last: bool) -> DataFrame:
    """Search one block of items in ``rows`` (doc, text, spans, items).

    The ``last`` block turns the spans gathered so far into counts and drops the text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(index)
    kept = "items array<string>, n_words long, n_hit long" if last else "items array<string>, text binary, spans array<array<int>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, items, n_words = [], [], []
            for text, old_spans, old_items in zip(*(batch.column(c) for c in ("text", "spans", "items")), strict=True):
                found = words(text.as_py())
                new_spans, new_items = shared.value.search(found)
                spans.append(old_spans.as_py() + new_spans)
                items.append(sorted(new_items.union(old_items.as_py())))
                n_words.append(len(found))
            out = {"doc": batch.column("doc"), "items": pa.array(items, pa.list_(pa.string()))}
            if last:
                out |= {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(map(covered, spans), pa.int64())}
            else:
                spans = pa.array([[list(s) for s in one] for one in spans], pa.list_(pa.list_(pa.int32())))
                out |= {"text": batch.column("text"), "spans": spans}
            yield pa.RecordBatch.from_pydict(out)

    return rows.mapInArrow(search, f"doc {rows.schema['doc'].dataType.simpleString()}, {kept}")


def _hits(docs: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """(doc, items, n_words, n_hit, contaminated); ``doc`` holds the columns ``keep`` of each row."""
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
        F.col(f"`{text_col}`").cast("binary").alias("text"),
        F.expr("cast(array() as array<array<int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        chosen = [(r.id, words(bytes(r.text))) for r in part.filter("text is not null").collect()]
        frequency = _word_frequency(texts, {w for _, item in chosen for w in item})
        rows = _search_block(rows, WindowIndex(chosen, frequency), last=block == blocks - 1)
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words")))


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str] | None = None,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` (sorted ids of items found) and ``contaminated``.

    ``keep`` names the columns of ``docs`` to return, by default all of them.
    Columns of ``docs`` with the added names are replaced.
    """
    added = ("n_words", "n_hit", "items", "contaminated")
    kept = [c for c in keep or docs.columns if c not in added]
    return _hits(docs, benchmark, kept, text_col, item_col, item_text_col).select(*[F.col("doc")[c].alias(c) for c in kept], *added)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of every document, with a digest of the items found."""
    docs = read_table(spark, tables_dir, "documents")
    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    return _hits(docs, benchmark, docs.columns, "text", "item_id", "text").filter(~F.col("contaminated")).select("doc.*")
