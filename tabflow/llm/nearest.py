"""Nearest neighbours by inner product with collision-counting hashing.

Every vector is projected on random lines, and each line keeps its vectors sorted.  A
query opens a window around its own place on every line and widens all windows together
until enough vectors fall into most of them.  Those are verified with their exact inner
product.

Vectors are indexed in blocks, and queries meet every block in blocks of their own, so a
task's memory does not depend on the size of the table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.session import checkpointed, read_table

LINES = 48
#: Share of the lines on which a vector must be close to a query to be verified.
COLLISIONS = 0.6
#: Windows stop widening when this share of a block is to be verified.
VERIFIED = 0.35
#: Half widths of the windows, in standard deviations of the block's projections.
WIDTHS = np.geomspace(0.25, 8.0, 16)
BLOCK = 8192


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 5) -> None:
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        # One more component gives all vectors equal length: the largest product is then the least distance.
        level = np.sqrt(np.maximum(norms.max() - norms, 0.0))
        self.longest = np.sqrt(norms.max())
        lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        self.lines = lines[:-1]
        places = (vectors @ lines[:-1] + level[:, None] * lines[-1]).T
        order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, order, axis=1)
        # Each vector's position on every line, in the smallest type that holds them all.
        self.ranks = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.ranks, order, np.arange(len(vectors), dtype=self.ranks.dtype)[None], axis=1)
        self.spread = places.std() or 1.0

    def within(self, window: np.ndarray) -> np.ndarray:
        """The vectors inside enough of the lines' windows, each given by its first and its end position."""
        first, end = window[:, :1], window[:, 1:]
        inside = (self.ranks >= first) & (self.ranks < end)
        return np.flatnonzero(inside.sum(axis=0, dtype=np.uint8) >= int(COLLISIONS * LINES))

    def candidates(self, queries: np.ndarray, least: int):
        """For each query the vectors to verify: ``least`` or more, if there are as many.

        They are those of the narrowest windows that hold enough.  Wider windows never hold
        fewer, so the search for them starts at the width that the query before needed.
        """
        scale = self.longest / np.linalg.norm(queries, axis=1)
        own = (queries * scale[:, None]) @ self.lines
        edges = np.empty((len(queries), len(WIDTHS), LINES, 2), self.ranks.dtype)
        for line in range(LINES):
            for side, sign in enumerate((-1, 1)):
                reach = own[:, line, None] + sign * WIDTHS * self.spread
                edges[:, :, line, side] = np.searchsorted(self.places[line], reach, "right" if side else "left")
        width = 0
        for windows in edges:
            found = self.within(windows[width])
            while len(found) < least and width < len(WIDTHS) - 1:
                width += 1
                found = self.within(windows[width])
            while width > 0 and len(narrower := self.within(windows[width - 1])) >= least:
                width -= 1
                found = narrower
            yield found if len(found) >= least else np.arange(len(self.vectors))


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, equal ones by id; only those that can be among them are sorted."""
    if len(scores) > k:
        last = np.partition(-scores, k - 1)[k - 1]
        held = np.flatnonzero(~(-scores > last))
    else:
        held = np.arange(len(scores))
    return held[np.lexsort((ids[held], -scores[held]))[:k]]


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each of ``queries``, exact among the verified ones."""
    columns = ["query_id", "vec_id", "score"]
    if rows.empty or queries.empty:
        return pd.DataFrame([], columns=columns)
    ids = rows["vec_id"].to_numpy()
    vectors, wanted = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (rows, queries))
    index = CollisionIndex(vectors)
    asked, near_ids, near_scores = [], [], []
    least = min(len(ids), k + 1 + int(VERIFIED * len(ids)))
    for query, vector, near in zip(queries["vec_id"], wanted, index.candidates(wanted, least)):
        near = near[ids[near] != query]
        # Unlike a matrix product, this gives equal vectors equal scores.
        scores = np.einsum("ij,j->i", vectors[near], vector)
        best = best_first(scores, ids[near], k)
        asked.append(np.full(len(best), query))
        near_ids.append(ids[near[best]])
        near_scores.append(scores[best])
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, (asked, near_ids, near_scores)))))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors.

    Both tables have ``vec_id`` and ``vector`` (array<double>).  Unusable vectors and rows
    without an id take no part, a query never finds its own id, vectors of another length
    are not compared, and equal scores go to the smaller id.  A query without candidates has no rows.
    """

    def ready(table: DataFrame) -> DataFrame:
        held = table.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
        return held.select("vec_id", "vector", F.size("vector").alias("dims"))

    rows, asked = ready(vectors), ready(queries)
    counts = [max(1, -(-t.count() // BLOCK)) for t in (rows, asked)]

    def dealt(table: DataFrame, own: int) -> DataFrame:
        names = ["row_block", "query_block"]
        placed = table.withColumn(names[own], F.pmod(F.xxhash64("vec_id"), F.lit(counts[own])).cast("int"))
        other = F.explode(F.sequence(F.lit(0), F.lit(counts[1 - own] - 1)))
        return placed.withColumn(names[1 - own], other)

    keys = ["dims", "row_block", "query_block"]
    pairs = dealt(rows, 0).groupBy(*keys).cogroup(dealt(asked, 1).groupBy(*keys))
    found = pairs.applyInPandas(lambda a, b: search_block(a, b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    table = read_table(spark, folder, "embeddings")
    vectors = checkpointed(table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
