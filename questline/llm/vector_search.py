"""Approximate nearest neighbours over balanced posting lists.

Follows the design of SPANN (Chen et al., 2021). A bounded sample of the vectors is
halved again and again, at the median, until the pieces are small: their means are
the centroids of lists of about equal length. Every vector joins the list of its
nearest centroid, and a vector near a boundary also joins the neighbouring lists.

The centroids stay in memory, each linked to its nearest others. A search walks along
these links from many centroids at once, one for each upper branch of the halving, so
that it cannot get stuck in a wrong cluster. It ends when no link leads to a centroid
nearer than those it holds. A query then reads the lists whose centroid is at most
``SEARCH_RATIO`` times as far as the nearest, between ``SEARCH_LISTS`` and
``SEARCH_WIDTH`` of them: in a tight cluster the ratio alone would stop at one or two.

All vectors are indexed; only the centroids come from the sample. Their number follows
the data until the sample reaches ``SAMPLE_VALUES`` numbers; from there on the lists
grow longer. Lists are cut into blocks of vectors and of queries, so a vector that
occurs very often or a list that many queries want is shared among tasks. Distances of
the vectors found are exact.

Defined cases: vectors that are NULL, empty, zero, or hold NULL or non-finite
components take no part, nor do those that are not as long as most vectors; equal
distances go to the smaller id; rows with the query's own id are not its neighbours; a
query gets fewer rows only if fewer vectors exist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.session import checkpoint_root
from questline.sources.tables import read_table

NEIGHBOURS = 10
LIST_LENGTH = 100
SAMPLE_PER_LIST = 16
SAMPLE_VALUES = 32_000_000
COPIES = 4
BOUNDARY_RATIO = 1.15
SEARCH_RATIO = 1.14
SEARCH_LISTS = 12
SEARCH_WIDTH = 192
INDEX_WIDTH = 16
LINKS = 16
STARTS = 64
VECTORS_AT_ONCE = 256
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of about ``lists`` equally large pieces of the sample."""
    waiting, pieces = [sample], []
    leaf = max(1, -(-len(sample) // lists))
    while waiting:
        piece = waiting.pop()
        if len(piece) <= leaf:
            pieces.append(piece.mean(axis=0))
            continue
        left, right = piece[0], piece[np.square(piece - piece[0]).sum(axis=1).argmax()]
        for _ in range(6):
            nearer = np.square(piece - left).sum(axis=1) < np.square(piece - right).sum(axis=1)
            if nearer.all() or not nearer.any():
                break
            left, right = piece[nearer].mean(axis=0), piece[~nearer].mean(axis=0)
        order = np.argsort(piece @ (left - right), kind="stable")
        waiting += [piece[order[: len(piece) // 2]], piece[order[len(piece) // 2 :]]]
    return np.array(pieces)


class CentroidGraph:
    """Centroids, each linked to its nearest others."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.length = np.square(centroids).sum(axis=1)
        # neighbours in the list of pieces are neighbours in the tree, so even steps reach every upper branch
        self.starts = np.unique(np.linspace(0, len(centroids) - 1, STARTS).astype(np.int64))
        degree = min(LINKS, len(centroids) - 1)
        self.links = np.zeros((len(centroids), degree), dtype=np.int64)
        for i in range(0, len(centroids), VECTORS_AT_ONCE) if degree else ():
            part = np.arange(i, min(i + VECTORS_AT_ONCE, len(centroids)))
            squares = self.length - 2 * (centroids[part] @ centroids.T)
            squares[np.arange(len(part)), part] = np.inf
            self.links[part] = np.argpartition(squares, degree - 1, axis=1)[:, :degree]

    def walk(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroids, squared distances) of about the ``width`` nearest for each vector, nearest first.

        Places without a centroid have an infinite distance.
        """
        own = np.square(vectors).sum(axis=1)[:, None]
        held = np.repeat(self.starts[None, :], len(vectors), axis=0)
        squares = np.maximum(0, self.length[self.starts] - 2 * (vectors @ self.centroids[self.starts].T) + own)
        followed = np.zeros(held.shape, dtype=bool)
        while True:
            order = np.argsort(squares, axis=1, kind="stable")[:, :width]
            held, squares, followed = (np.take_along_axis(a, order, axis=1) for a in (held, squares, followed))
            waiting = ~followed & np.isfinite(squares)
            if not self.links.shape[1] or not waiting.any():
                return held, squares
            following = np.argsort(~waiting, axis=1, kind="stable")[:, : max(2, width // 8)]
            active = np.take_along_axis(waiting, following, axis=1)
            np.put_along_axis(followed, following, True, axis=1)
            reached = self.links[np.take_along_axis(held, following, axis=1)].reshape(len(vectors), -1)
            products = np.matmul(self.centroids[reached], vectors[:, :, None])[:, :, 0]
            found = np.maximum(0, self.length[reached] - 2 * products + own)
            found[~np.repeat(active, self.links.shape[1], axis=1)] = np.inf
            held, squares = np.hstack([held, reached]), np.hstack([squares, found])
            followed = np.hstack([followed, np.zeros(reached.shape, dtype=bool)])
            # of a centroid reached twice, keep the one held before
            order = np.lexsort((~followed, ~np.isfinite(squares), held), axis=1)
            held, squares, followed = (np.take_along_axis(a, order, axis=1) for a in (held, squares, followed))
            squares[:, 1:][held[:, 1:] == held[:, :-1]] = np.inf


def near_lists(graph: CentroidGraph, vectors: np.ndarray, ratio: float, least: int, most: int, width: int) -> Iterator[np.ndarray]:
    """For each vector the lists within ``ratio`` times the nearest centroid's distance, nearest first.

    It gets the ``least`` nearest lists even if they are farther, and never more than ``most``.
    """
    for part in (vectors[i : i + VECTORS_AT_ONCE] for i in range(0, len(vectors), VECTORS_AT_ONCE)):
        held, squares = graph.walk(part, width)
        limits = ratio * ratio * squares[:, :1] + 1e-12 * (1 + np.square(part).sum(axis=1)[:, None])
        wanted = (squares <= limits) | (np.arange(squares.shape[1]) < least)
        wanted &= np.isfinite(squares)
        for row, keep in zip(held, wanted, strict=True):
            yield row[keep][:most]


def nearest_in_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest among the vectors of one block, with exact distances."""
    parts = []
    if len(vectors) and len(queries):
        ids, x = vectors["id"].to_numpy(), np.stack(vectors["vector"]).astype(np.float64)
        length = np.square(x).sum(axis=1)
        for query, vector in zip(queries["id"], queries["vector"], strict=True):
            y = np.asarray(vector, dtype=np.float64)
            rough = length - 2 * (x @ y)
            rough[ids == query] = np.inf
            close = np.arange(len(x))
            if len(x) > k:
                kth = np.partition(rough, k - 1)[k - 1]
                close = np.flatnonzero(rough <= kth + 1e-9 * (1 + length.max()))
            close = close[ids[close] != query]
            exact = np.sqrt(np.square(x[close] - y).sum(axis=1))
            order = np.lexsort((ids[close], exact))[:k]
            parts.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][order], "score": exact[order]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _listed(rows: DataFrame, choose: Callable[[np.ndarray], Iterator[np.ndarray]]) -> DataFrame:
    """(list, id, vector) for every list that ``choose`` names for a vector."""

    @F.pandas_udf("array<int>")
    def lists(column: pd.Series) -> pd.Series:
        return pd.Series(list(choose(np.stack(column).astype(np.float64))) if len(column) else [], dtype=object)

    return rows.select(F.explode(lists("vector")).alias("list"), "id", "vector")


def _usual_length(rows: DataFrame) -> tuple[int, int]:
    """The most frequent length of vectors and how many have it."""
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    first = lengths.orderBy(F.desc("count"), "length").first()
    return (first["length"], first["count"]) if first else (0, 0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``vectors`` found for each query.

    ``score`` is the Euclidean distance in double precision. Both inputs hold
    ``id_col`` and ``vector_col``; a query is not its own neighbour.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows, wanted = (
        side.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(usable(F.col("vector")))
        for side in (vectors, queries)
    )
    length, total = _usual_length(rows)
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, wanted = (side.filter(F.size("vector") == length) for side in (rows, wanted))
    lists = min(-(-total // LIST_LENGTH), max(1, SAMPLE_VALUES // length // SAMPLE_PER_LIST))
    ticket = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.filter(ticket <= lists * SAMPLE_PER_LIST / total).orderBy("id").select("vector").toPandas()
    if not len(sample):
        sample = rows.limit(1).select("vector").toPandas()
    context = spark.sparkContext
    graph = context.broadcast(CentroidGraph(balanced_centroids(np.stack(sample["vector"]).astype(np.float64), lists)))
    n_lists = len(graph.value.centroids)

    postings = _listed(rows, lambda x: near_lists(graph.value, x, BOUNDARY_RATIO, 1, COPIES, INDEX_WIDTH)).checkpoint(eager=True)
    sizes = np.zeros(n_lists, dtype=np.int64)
    for r in postings.groupBy("list").count().collect():  # one row per list
        sizes[r["list"]] = r["count"]
    shared_sizes = context.broadcast(sizes)

    def searched_lists(x: np.ndarray) -> Iterator[np.ndarray]:
        for near in near_lists(graph.value, x, SEARCH_RATIO, SEARCH_LISTS, SEARCH_WIDTH, SEARCH_WIDTH):
            enough = shared_sizes.value[near].sum() >= (k + 1) * COPIES
            yield near if enough else np.arange(n_lists)

    searched = _listed(wanted, searched_lists).checkpoint(eager=True)
    asked = np.zeros(n_lists, dtype=np.int64)
    for r in searched.groupBy("list").count().collect():
        asked[r["list"]] = r["count"]
    blocks = pd.DataFrame({"list": np.arange(n_lists), "vbs": -(-sizes // BLOCK_VECTORS), "qbs": -(-asked // BLOCK_QUERIES)})
    read = F.broadcast(spark.createDataFrame(blocks[(sizes > 0) & (asked > 0)], "list int, vbs int, qbs int"))  # one row per list

    spread = F.xxhash64("id")
    left = postings.join(read, "list").select(
        "list", F.pmod(spread, "vbs").cast("int").alias("vb"), F.explode(F.expr("sequence(0, qbs - 1)")).alias("qb"), "id", "vector"
    )
    right = searched.join(read, "list").select(
        "list", F.explode(F.expr("sequence(0, vbs - 1)")).alias("vb"), F.pmod(spread, "qbs").cast("int").alias("qb"), "id", "vector"
    )
    found = (
        left.groupBy("list", "vb", "qb")
        .cogroup(right.groupBy("list", "vb", "qb"))
        .applyInPandas(lambda v, q: nearest_in_block(v, q, k), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
