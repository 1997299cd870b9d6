"""Mix the sources of a corpus to target weights, counted in words.

The mix is made of blocks of equally many words and divided into shards of equally
many blocks. Sainte-Laguë apportionment hands out the blocks: the next one goes to
the source with the highest quotient votes / (2 x blocks + 1), where a source's votes
are its target. A block once given is never taken back, so each shard gets the next
stretch of one apportionment over the whole corpus: whole quotas per shard, and no
source loses blocks however small its part of a shard is.

Then the blocks are chosen. A source's documents stand in a seeded order, laid end to
end and cut into blocks; the shards take these one after the other, and begin again at
the front when the source is used up. A quota of twice the source's words takes every
document twice.

Defined cases: a NULL text has no words and nothing is taken from it; NULL is a
source of its own; rows that repeat an id are documents of their own; an empty
corpus gives an empty mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline.session import checkpoint_root
from questline.sources.tables import read_table

MAX_REPEATS = 3
SHARD_WORDS = 1_000_000
BLOCK_WORDS = 1000
SEED = 7

# The smallest source's target is at least this many blocks, or its number of words.
LEAST_BLOCKS = 200


@dataclass(frozen=True)
class SourceShare:
    """One source of the mix: its words in the corpus and the words to take from it."""

    source: str | None
    size: int
    target: float


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], max_repeats: int = MAX_REPEATS) -> list[SourceShare]:
    """Share all words among the sources by weight, none above ``max_repeats`` times its size.

    What a capped source cannot take is shared among the others by their weights,
    until no target is above its cap.
    """
    targets = {s: 0.0 for s in sizes}
    open_sources, left = {s for s in sizes if weights[s] > 0}, float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else weights[s] * unit
        left -= sum(targets[s] for s in full)
        open_sources = open_sources - full if full else set()
    return [SourceShare(s, sizes[s], targets[s]) for s in sizes]


def sainte_lague(votes: list[float], seats: int) -> list[int]:
    """Seats per party by highest quotients votes / (2 x seats + 1); ties go to the earlier party."""
    total = sum(votes)
    won = [0] * len(votes)
    if total <= 0 or seats <= 0:
        return won
    if 2 * seats > len(votes):  # these seats are won under any tie-break; only the last few are contested
        divisor = total / (seats - len(votes) / 2)
        won = [int(v / divisor + 0.5) for v in votes]
    quotients = [(-v / (2 * w + 1), i) for i, (v, w) in enumerate(zip(votes, won, strict=True))]
    heapq.heapify(quotients)
    for _ in range(seats - sum(won)):
        _, i = quotients[0]
        won[i] += 1
        heapq.heapreplace(quotients, (-votes[i] / (2 * won[i] + 1), i))
    return won


def block_words(shares: list[SourceShare]) -> int:
    """Words of one block: fewer than ``BLOCK_WORDS`` where a source's target is small."""
    least = min((s.target for s in shares if s.target > 0), default=0)
    return max(1, min(BLOCK_WORDS, int(least / LEAST_BLOCKS)))


def shard_quotas(spark: SparkSession, shares: list[SourceShare], shard_words: int = SHARD_WORDS) -> DataFrame:
    """(shard, rank, first, blocks): how many blocks each shard takes of the source at ``rank`` in ``shares``.

    ``first`` counts the source's blocks in earlier shards. Sources without a block in
    a shard have no row there.
    """
    block, votes = block_words(shares), [s.target for s in shares]
    total = round(sum(votes) / block)
    per_shard = max(1, shard_words // block)

    def apportion(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before = np.array(sainte_lague(votes, min(total, shard * per_shard)), dtype=np.int64)
                won = np.array(sainte_lague(votes, min(total, (shard + 1) * per_shard)), dtype=np.int64) - before
                rank = np.flatnonzero(won)
                yield pd.DataFrame({"shard": shard, "rank": rank, "first": before[rank], "blocks": won[rank]})

    return spark.range(-(-total // per_shard)).mapInPandas(apportion, "shard long, rank int, first long, blocks long")


def _stretches(cells: DataFrame, quotas: DataFrame, steps: DataFrame, block: int, max_repeats: int) -> DataFrame:
    """(bucket, rank, stretches): which words of each cell go to which shards.

    A cell is the part of a source in one bucket of documents. Cells and quotas are both
    intervals of the source's words, laid end to end ``max_repeats`` times. They meet in
    steps as wide as the source's part of an average shard.
    """
    upto = Window.partitionBy("rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = cells.withColumn("upto", F.sum("cell_words").over(upto)).withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    laid = laid.withColumn("start", F.expr("round * source_size + upto - cell_words"))
    laid = laid.withColumn("stop", F.col("start") + F.col("cell_words")).filter("start < stop")
    laid = laid.withColumn("at", F.explode(F.expr("sequence(start div step, (stop - 1) div step)")))
    wanted = quotas.select("shard", "rank", (F.col("first") * block).alias("q_start"), ((F.col("first") + F.col("blocks")) * block).alias("q_stop"))
    wanted = wanted.join(steps, "rank").withColumn("at", F.explode(F.expr("sequence(q_start div width, (q_stop - 1) div width)")))
    low, high = F.greatest("start", "q_start"), F.least("stop", "q_stop")
    shared = laid.join(wanted, ["rank", "at"]).filter((low < high) & (F.expr("greatest(start, q_start) div step") == F.col("at")))
    stretch = F.struct((low - F.col("start")).alias("low"), (high - F.col("start")).alias("high"), "shard")
    return shared.groupBy("bucket", "rank").agg(F.sort_array(F.collect_list(stretch)).alias("stretches"))


def mix_sources(
    docs: DataFrame,
    shares: list[SourceShare],
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    max_repeats: int = MAX_REPEATS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``taken`` and ``parts``.

    ``taken`` counts the words that the mix takes of a document, repeats included;
    ``parts`` lists them by shard of the mix: (shard, words). ``size_col`` holds each
    document's words; ``shares`` lists every source once. Shards hold about
    ``shard_words`` words, so their number follows the corpus.
    """
    spark, block = docs.sparkSession, block_words(shares)
    buckets = max(1, -(-sum(s.size for s in shares) // shard_words))
    quotas = shard_quotas(spark, shares, shard_words)
    schema = "source_ string, rank int, source_size_ long, target_ double, step long"
    table = [(s.source, i, s.size, s.target, max(block, int(s.target / buckets))) for i, s in enumerate(shares)]
    columns = docs.columns
    order = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{size_col}`"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"),
        F.col(f"`{source_col}`").alias("source"),
        F.col(f"`{size_col}`").alias("words"),
        order.alias("order"),
    ).withColumn("bucket", F.pmod("order", F.lit(buckets)).cast("int"))
    # one row per source that the caller lists, so this side is as small as the list
    known = F.broadcast(spark.createDataFrame(table, T._parse_datatype_string(schema)))
    rows = rows.join(known, F.col("source").eqNullSafe(F.col("source_")))
    cells = rows.groupBy("bucket", "rank").agg(
        F.sum("words").alias("cell_words"),
        *[F.first(c).alias(c.rstrip("_")) for c in ("source_size_", "step")],
    )
    steps = known.select("rank", F.col("step").alias("width"))
    stretches = _stretches(cells, quotas, steps, block, max_repeats)
    front = Window.partitionBy("bucket", "rank").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum("words").over(front), F.lit(0))).join(stretches, ["bucket", "rank"], "left")

    def part(stretch: Column) -> Column:
        inside = F.least(stretch["high"], F.col("before") + F.col("words")) - F.greatest(stretch["low"], F.col("before"))
        return F.struct(stretch["shard"].alias("shard"), inside.alias("words"))

    parts = F.filter(F.transform(F.coalesce("stretches", F.array()), part), lambda p: p["words"] > 0)
    placed = placed.withColumn("parts_", parts)
    added = {
        "source_size": F.col("source_size_"),
        "target": F.col("target_"),
        "taken": F.aggregate("parts_", F.lit(0).cast("long"), lambda total, p: total + p["words"]),
        "parts": F.col("parts_"),
    }
    return placed.select(
        *[F.col("doc")[c].alias(c) for c in columns if c not in added], *[c.alias(name) for name, c in added.items()]
    )


def source_shares(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> list[SourceShare]:
    """Targets of every source of ``sized``: by code point, NULL last, the weights repeat in turn."""
    sizes = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    return capped_targets(
        {s: sizes[s] for s in ordered}, {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, max_repeats
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighing 1, 2 and 3 in turn, takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    checkpoint_root(spark)
    docs = docs.checkpoint(eager=True)  # texts are read and counted once
    return mix_sources(docs, source_shares(docs)).select("doc_id", "size", "source_size", "target", "taken")


def take_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as documents: each row as often as the mix takes it, in whole copies.

    A part of a copy becomes a whole one with a chance of its size, drawn by a seeded
    hash of the document, so the words expected of a source are those the mix takes.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )
    mixed = mix_sources(sized, source_shares(sized))
    draw = F.pmod(F.xxhash64(F.lit(SEED + 1), "doc_id", F.col("row")[text_col]), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("taken") / F.greatest(F.col("size"), F.lit(1)) + draw).cast("int")
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).select("row.*")
