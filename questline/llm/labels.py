"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, marks: DataFrame, label: str, per_label: int, max_chars: int) -> pd.DataFrame:
    """(id, text, label) of about ``per_label`` documents of every label value, ``max_chars`` characters in all.

    ``docs`` holds ``id`` and ``text``, ``marks`` holds ``id`` and the label. Ids are
    drawn from ``marks`` by their hash, so the sample does not depend on how Spark
    deals the rows. Only the drawn ids, whose number the arguments bound, travel to
    the documents; texts stay where they are. In the order of their hash, documents are
    taken that still fit into their label's share of the characters; longer ones are
    passed over. If no document of a label fits, the beginning of its shortest is taken,
    so every label is learnt.
    """
    marks = marks.select("id", label).filter(F.col("id").isNotNull() & F.col(label).isNotNull())
    counts = {r[label]: r["n"] for r in marks.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return pd.DataFrame({"id": [], "text": [], label: []})
    ticket = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    rate = F.lit(0.0)
    for value, n in counts.items():
        rate = F.when(F.col(label) == value, min(1.0, per_label / n)).otherwise(rate)
    drawn = marks.withColumn("ticket", ticket).filter(F.col("ticket") < rate).distinct()
    rows = docs.select("id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(drawn), "id")
    share = max_chars // len(counts)
    sizes = rows.groupBy(label, "ticket").agg(F.sum(F.length("text")).alias("chars")).toPandas()
    chosen = [
        ticket
        for _, documents in sizes.sort_values("ticket", kind="stable").groupby(label)
        for ticket in _fitting(documents["ticket"].tolist(), documents["chars"].tolist(), share)
    ]
    picked = docs.sparkSession.createDataFrame([(t,) for t in chosen], "ticket double")
    texts = rows.join(F.broadcast(picked), "ticket", "left_semi").select("id", F.substring("text", 1, share).alias("text"), label)
    return texts.toPandas().sort_values(["id", "text"], kind="stable", ignore_index=True)


def _fitting(tickets: list[float], sizes: list[int], share: int) -> list[float]:
    """The documents that fit into ``share`` characters, taken in order; the shortest if none does."""
    fitting, used = [], 0
    for ticket, size in zip(tickets, sizes, strict=True):
        if used + size <= share:
            fitting.append(ticket)
            used += size
    return fitting or [tickets[sizes.index(min(sizes))]]
