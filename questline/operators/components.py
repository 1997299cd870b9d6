"""Connected components of an undirected graph, per group, as DataFrame joins.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). An edge is kept as (high, low):

* large-star: every node hands its larger neighbours the smallest node it knows;
* small-star: every node hands its smaller neighbours, and itself, the smallest
  of them.

Each round shortens every path by a constant factor, so long chains settle in a
number of rounds that grows with the logarithm of their length. When no edge
changes, every component is a star around its smallest node.

Each round's edges are checkpointed into the shared checkpoint folder, which
cuts the lineage so a lost executor recomputes one round, not all of them. A
node with a huge degree is a skewed key on one side of a join whose other side
has one row per node, which adaptive execution splits; the aggregations
pre-aggregate before their shuffle. Old rounds' files go away with Spark's
``spark.cleaner.referenceTracking.cleanCheckpoints``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.session import checkpoint_root


def _directed(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("a") != F.col("b"))
        .select("g", F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("g", F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        edges.select("g", F.col("high").alias("node"), F.col("low").alias("other"))
    )
    smallest = both.groupBy("g", "node").agg(F.min("other").alias("m"))
    return edges.join(smallest.withColumnRenamed("node", "low"), ["g", "low"]).select(
        "g", "high", F.least("m", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("g", "high").agg(F.min("low").alias("m"))
    joined = edges.join(smallest, ["g", "high"])
    handed = F.explode(F.array(F.struct(F.col("low").alias("v"), F.col("m")), F.struct(F.col("high").alias("v"), F.col("m"))))
    return (
        joined.select("g", handed.alias("e"))
        .filter(F.col("e.v") != F.col("e.m"))
        .select("g", F.col("e.v").alias("high"), F.col("e.m").alias("low"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    digest = F.xxhash64("g", "high", "low")
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.shiftright(digest, 24))).first()
    return tuple(row)


def star_rounds(links: DataFrame) -> Iterator[DataFrame]:
    """The (g, high, low) edges after each round over ``links`` (g, a, b); the last are stars."""
    checkpoint_root(links.sparkSession)
    edges = _directed(links).checkpoint(eager=True)
    before = _fingerprint(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
        yield edges
        after = _fingerprint(edges)
        if after == before:
            return
        before = after


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(g, node, label) for every node of ``links`` (g, a, b) linked to another one.

    ``label`` is the smallest node reachable from ``node``, itself included. Nodes
    whose only links are to themselves do not appear.
    """
    stars = None
    for stars in star_rounds(links):
        pass
    if stars is None:
        return links.select("g", F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    centres = stars.select("g", F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return stars.select("g", F.col("high").alias("node"), F.col("low").alias("label")).unionByName(centres)


def connected_components(edges: DataFrame, group: str = "group", src: str = "src", dst: str = "dst") -> DataFrame:
    """(group, node, component, component_size) for every node that has an edge.

    ``component`` is the smallest node (binary string order) of the node's
    connected component within its group.
    """
    checkpoint_root(edges.sparkSession)
    # read by the rounds and for loops: without the checkpoint each would compute the edges anew
    links = edges.select(F.col(group).alias("g"), F.col(src).alias("a"), F.col(dst).alias("b")).checkpoint(eager=True)
    loops = links.filter(F.col("a") == F.col("b")).select("g", F.col("a").alias("node"), F.col("a").alias("label"))
    labels = (
        smallest_reachable(links).unionByName(loops.distinct()).groupBy("g", "node").agg(F.min("label").alias("label"))
    )
    sizes = labels.groupBy("g", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["g", "label"]).select(
        F.col("g").alias(group), "node", F.col("label").alias("component"), "component_size"
    )
