"""Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are leaves, in order within their group. Every ``FANOUT`` consecutive nodes hash to
a parent until one node remains, the group's subroot; subroots, in order of their group,
give the root in the same way. A row can then be checked against the root with its own
hash and its siblings on the way up, without any other row.

Nodes stay rows of one table instead of a tree: a node lies on the row of its first leaf.
On each level the siblings of a node are therefore a fixed number of rows away. Window
functions ``lag`` and ``lead`` fetch them, masked by the node's slot in its run and by the
length of the run, and first children hash the parents. Windows span blocks of
``FANOUT ** LEVELS`` rows, which no run crosses, so a group of any size spreads over many
tasks; the tops of the blocks are the leaves of the next round.

Defined cases: a NULL value has its own mark in a leaf, so it differs from an empty text;
a NULL group comes first; rows that repeat an order key are ordered by their leaf, so
results do not depend on how rows are dealt; a lone node is its own subroot; an empty
table has no root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.operators.lookup import bounded_broadcast
from questline.session import checkpoint_root

FANOUT = 2
LEVELS = 8
# Subroots sent to every executor at most; each carries up to a few KB of siblings.
BROADCAST_GROUPS = 10_000


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over the values, each '-' if NULL, else its length in bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``pos`` in their group ``g``, from 0, and the group's size ``n``.

    Rows are dealt by range, so one large group spreads over many tasks; only row counts
    of each range and group are summed up across tasks.
    """
    checkpoint_root(rows.sparkSession)
    ranges = rows.repartitionByRange("g", *order).withColumn("range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranges.groupBy("g", "range").agg(F.count(F.lit(1)).alias("size"))
    group = Window.partitionBy("g")
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "g", "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"), F.sum("size").over(group).alias("n")
    )
    within = F.row_number().over(Window.partitionBy("g", "range").orderBy(*order)) - 1
    return ranges.withColumn("within", within).join(offsets, ["g", "range"]).select(
        *rows.columns, (F.col("before") + F.col("within")).cast("long").alias("pos"), F.col("n").cast("long").alias("n")
    )


def _joined(parts: list[Column]) -> Column:
    return F.concat(*[F.coalesce(part, F.lit("")) for part in parts])


def climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (g, pos, n, node) with the top of their block and the steps that lead there.

    A step holds the siblings before and after the node on its way, as joined text.
    """
    rows = nodes.withColumn("block", F.floor(F.col("pos") / FANOUT**LEVELS))
    block = Window.partitionBy("g", "block").orderBy("pos")
    until_here = block.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("top", F.col("node"))
    for level in range(LEVELS):
        width = FANOUT**level
        place, count = F.floor(F.col("pos") / width), F.ceil(F.col("n") / width)
        slot = place % FANOUT
        run = F.least(F.lit(FANOUT), count - place + slot)
        is_node, has_parent = F.col("pos") % width == 0, count > 1
        before = [F.when(slot >= i, F.lag("top", i * width).over(block)) for i in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + i < run, F.lead("top", i * width).over(block)) for i in range(1, FANOUT)]
        step = F.when(is_node & has_parent, F.struct(_joined(before).alias("before"), _joined(after).alias("after")))
        rows = rows.withColumn("step", step)
        parent = F.sha2(F.concat("top", "step.after"), 256)
        rows = rows.withColumns(
            {
                f"step{level}": F.last("step", ignorenulls=True).over(until_here),
                "top": F.when(is_node & (slot == 0), F.when(has_parent, parent).otherwise(F.col("top"))),
            }
        )
    steps = F.array_compact(F.array(*[f"step{level}" for level in range(LEVELS)]))
    return rows.select(*nodes.columns, "block", F.first("top").over(until_here).alias("top"), steps.alias("steps"))


def paths(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the one node that remains of their group as ``top``, and all ``steps`` to it."""
    rows = climbed(nodes)
    largest = nodes.agg(F.max("n")).first()[0] or 0
    if largest <= FANOUT**LEVELS:
        return rows.drop("block")
    tops = rows.filter(F.col("pos") % FANOUT**LEVELS == 0).select(
        "g", F.col("block").alias("pos"), F.ceil(F.col("n") / FANOUT**LEVELS).alias("n"), F.col("top").alias("node")
    )
    above = paths(tops.checkpoint(eager=True)).select(
        "g", F.col("pos").alias("block"), F.col("top").alias("above"), F.col("steps").alias("more")
    )
    return rows.join(above, ["g", "block"]).select(
        *nodes.columns, F.col("above").alias("top"), F.concat("steps", "more").alias("steps")
    )


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with their group's ``subroot``, the ``root`` and the ``steps`` from leaf to root.

    ``leaf`` names the column with the rows' hashes. Keep ``rows`` narrow: they are shuffled.
    """
    # a text that is never NULL and sorts as the group does, NULL first
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    given = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    leaves = rows.select(key.alias("g"), F.col(order).alias("o"), F.col(leaf).alias("node"), given)
    below = paths(numbered(leaves, ["o", "node"]))
    subroots = below.filter("pos = 0").select(F.lit("").alias("g"), F.col("g").alias("name"), F.col("top").alias("node"))
    above = paths(numbered(subroots, ["name"])).select(
        F.col("name").alias("g"), F.col("top").alias("root"), F.col("steps").alias("more")
    )
    return below.join(bounded_broadcast(above.checkpoint(eager=True), BROADCAST_GROUPS), "g").select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("steps", "more").alias("steps")
    )


def proof_hash(steps: Column) -> Column:
    """One hash over all siblings of a proof, from leaf to root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
