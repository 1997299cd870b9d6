"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint: each bit is the majority vote of that bit
over the XXH64 hashes of the text's word shingles. Texts whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked texts form groups.

Pairs are found without comparing all fingerprints. Following Pagh, "CoveringLSH"
(2018), every bit position gets a non-zero vector of max_bits + 1 bits, and every
non-zero vector of that length makes one table whose mask holds the positions
with an odd inner product. Whatever max_bits positions two fingerprints differ
in, some vector is orthogonal to all of theirs, so the pair shares a bucket of
that table: no pair within the radius is missed.

Exact copies collapse before the search. Inside a bucket a search from
fingerprint to fingerprint yields a spanning forest, never all pairs. A bucket of
more than ``BUCKET_LIMIT`` fingerprints is dealt once more by a second family of
covering masks. Two masks together fix at least 42 of the 64 bits, which bounds
the distinct fingerprints that can still meet in one list to 2**22 (32 MB).

Defined cases: a NULL or empty text has fingerprint 0 and is linked like any
other; fewer words than a shingle make one shingle; rows that repeat an id keep
a row each; a NULL id never names a group unless the group has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators.components import smallest_reachable
from questline.session import checkpoint_root
from questline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BUCKET_LIMIT = 4096
# Dealing order of the second family of masks: with it, one mask of each family fixes 42 bits or more.
SECOND_STRIDE = 19
SHINGLES_AT_ONCE = 1 << 16


def covering_masks(max_bits: int, stride: int = 1) -> list[int]:
    """Bit masks of which at least one avoids any ``max_bits`` positions.

    ``stride`` deals the vectors to the positions in another order.
    """
    vectors = (1 << (max_bits + 1)) - 1
    of_position = [1 + (i * stride + i // vectors) % vectors for i in range(64)]
    return [
        sum(1 << i for i, v in enumerate(of_position) if (v & table).bit_count() % 2) for table in range(1, vectors + 1)
    ]


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words of a UTF-8 text."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    digests = map(partial(xxhash.xxh64_digest, seed=HASH_SEED), shingles)
    ones, total = np.zeros(64, dtype=np.int64), 0
    while block := b"".join(islice(digests, SHINGLES_AT_ONCE)):
        hashes = np.frombuffer(block, dtype=np.uint8).reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp) of every row; ``fp`` is the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect the distinct ``values`` just as all pairs within the radius would."""
    left, right = [], []
    waiting = values.view(np.uint64)  # numpy counts the bits of a signed number's absolute value
    while len(waiting) > 1:
        reached, waiting = [waiting[:1]], waiting[1:]
        while reached and len(waiting):
            for value in reached.pop():
                near = np.bitwise_count(waiting ^ value) <= max_bits
                if near.any():
                    found = waiting[near]
                    left.append(np.full(len(found), value).view(np.int64))
                    right.append(found.view(np.int64))
                    reached.append(found)
                    waiting = waiting[~near]
    return left, right


def _bucket_keys(masks: list[int], table: str, key: str):
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.array(
        *[F.struct(F.lit(i).alias(table), F.col("fp").bitwiseAND(F.lit(m)).alias(key)) for i, m in enumerate(signed)]
    )


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links between fingerprints ``fp`` that connect all pairs within ``max_bits`` bits."""
    first, second = covering_masks(max_bits), covering_masks(max_bits, stride=SECOND_STRIDE)
    entries = distinct.select("fp", F.explode(_bucket_keys(first, "table", "key")).alias("e")).select("fp", "e.*")
    buckets = (
        entries.groupBy("table", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
        .filter("n > 1")
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = buckets.filter((F.col("n") == 2) & (distance <= max_bits)).select("a", "b")

    single = F.array(F.struct(F.lit(-1).alias("table2"), F.lit(0).cast("long").alias("key2")))
    finer = F.when(F.col("n") > BUCKET_LIMIT, _bucket_keys(second, "table2", "key2")).otherwise(single)
    lists = (
        entries.join(buckets.filter("n > 2").select("table", "key", "n"), ["table", "key"])
        .select("table", "key", "fp", F.explode(finer).alias("e"))
        .groupBy("table", "key", "e.table2", "e.key2")
        .agg(F.collect_list("fp").alias("fps"))
        .filter(F.size("fps") > 1)
        .select("fps")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fps in batch.column(0):
                values = np.asarray(fps.values.to_numpy(zero_copy_only=False), dtype=np.int64)
                left, right = spanning_links(values, max_bits)
                if left:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"]
                    )

    return pairs.unionByName(lists.mapInArrow(link, "a long, b long"))


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id reachable
    over links of at most ``max_bits`` differing bits.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint(eager=True)
    by_text = rows.groupBy("fp").agg(F.min("id").alias("smallest")).checkpoint(eager=True)
    links = near_links(by_text.select("fp"), max_bits).select(F.lit(0).alias("g"), "a", "b")
    reach = smallest_reachable(links).select(F.col("node").alias("fp"), "label")
    labelled = by_text.join(reach, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    named = labelled.groupBy("label").agg(F.min("smallest").alias("component_id"))
    groups = labelled.join(named, "label").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays, once.

    Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    leaders = groups.filter(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    named = docs.filter(F.col(id_col).isNotNull()).join(leaders, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.filter(F.col(id_col).isNull())).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
