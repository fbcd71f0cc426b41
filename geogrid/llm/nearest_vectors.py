"""Approximate nearest neighbours by stable projections and a chi-square stopping test.

A few Gaussian projections turn every vector into a point of low dimension. Squared distances
between points, relative to those between the vectors, then follow a chi-square distribution. Each
block of vectors keeps its points in the leaves of a kd-tree. A query takes the leaves by distance,
nearest first, and compares the vectors in them exactly; it stops at the first leaf so far away
that a vector clearly closer than the k-th best found would, with the wanted confidence, have been met.
Clearly closer means by ``NEARER``: without it, vectors that differ little in distance would all be compared.

Nearness is the inner product. One more component, which makes all vectors equally long, turns it
into a distance, so vectors of any length can be searched.

Defined results: vectors that are null, zero or hold null or non-finite components take no part;
shorter vectors count as ending in zeros; equal scores rank by smaller id; an id that occurs twice
is never its own neighbour; an empty table gives an empty result.
"""

from __future__ import annotations

from math import factorial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.llm.vectors import QUERY_ROWS, best_of, is_finite, packed, search_blocks
from geogrid.tables import read_table

DIMENSIONS = 8  # even, for the closed form of the distribution
LEAF_ROWS = 128
CONFIDENCE = 0.9
NEARER = 2.0  # ratio of squared distances
SEED = 5


def chi_square_share(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Share of a chi-square distribution of even degree below ``x``."""
    half = x / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(dimensions // 2))


def kd_leaves(points: np.ndarray, rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree that halves the widest dimension at its median."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        part = todo.pop()
        if len(part) <= rows:
            done.append(part)
            continue
        own = points[part]
        order = part[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
        todo += [order[: len(order) // 2], order[len(order) // 2 :]]
    return done


def nearest_vectors(vectors: DataFrame, k: int, is_query, confidence: float = CONFIDENCE) -> DataFrame:
    """About the ``k`` largest inner products of each query with every other vector.

    ``vectors`` has ``id`` and ``vector``; ``is_query`` is a condition on ``id``. Scores are
    exact, in double precision.
    """
    known = vectors.where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    known = known.select("id", F.col("vector").cast("array<double>").alias("vector"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, longest = known.agg(F.max(F.size("vector")), F.max(length)).first()
    width, longest = max(width or 0, 1), longest or 0.0
    directions = np.random.default_rng(SEED).standard_normal((width + 1, DIMENSIONS))

    def search(query_ids, queries, ids, matrix, reached):
        added = np.sqrt(np.maximum(longest - (matrix**2).sum(axis=1), 0))
        points = matrix @ directions[:-1] + np.outer(added, directions[-1])
        leaves = kd_leaves(points)
        low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        high = np.array([points[leaf].max(axis=0) for leaf in leaves])
        own = queries @ directions[:-1]
        gap = np.maximum(np.maximum(low[None] - own[:, None], own[:, None] - high[None]), 0)
        gap = (gap**2).sum(axis=2)
        order = np.argsort(gap, axis=1)
        size = (queries**2).sum(axis=1) + longest  # squared distance is this less twice the product
        reached = reached.copy()
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        active = np.arange(len(queries))
        for step in range(len(leaves)):
            leaf = order[active, step]
            distance = np.maximum(size[active] - 2 * reached[active], 1e-12)
            going = chi_square_share(NEARER * gap[active, leaf] / distance) < confidence
            active, leaf = active[going], leaf[going]
            if not len(active):
                break
            found = [best]
            for number in np.unique(leaf):
                at, rows = active[leaf == number], leaves[number]
                scores = queries[at] @ matrix[rows].T
                q, c = np.nonzero((scores >= reached[at, None]) & (query_ids[at, None] != ids[None, rows]))
                found.append([at[q], ids[rows[c]], scores[q, c]])
            best = [np.concatenate(x) for x in zip(*found)]
            keep = best_of(best[0], best[2], best[1], k)
            best = [x[keep] for x in best]
            full = np.bincount(best[0], minlength=len(queries)) >= k
            lowest = np.full(len(queries), np.inf)
            np.minimum.at(lowest, best[0], best[2])
            reached[full] = np.maximum(reached[full], lowest[full])
        return tuple(best)

    return search_blocks(packed(known.where(is_query), width, QUERY_ROWS), packed(known, width), search, width, k, "double")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest embeddings of every twentieth one."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), 20, F.col("id") % 20 == 0)
