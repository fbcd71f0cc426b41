"""Exact search for the largest inner products among integer vectors.

Candidates are laid out by descending length, so a block holds vectors of similar length. A
rotation by the right singular vectors of the whole table moves most of every vector into its
first components. For a query, the partial sum over those plus the product of the remaining
lengths bounds the inner product from above (Cauchy-Schwarz); only candidates whose bound reaches
the query's k-th best score so far are computed in full, and a scan ends when even the lengths'
product is below it for all queries. The longest vectors are searched first, and what they reach rules
out whole blocks of shorter ones.

Defined results: vectors that are null or hold null or non-finite components take no part;
shorter vectors count as ending in zeros; equal scores rank by smaller id; an id that occurs twice
is never its own neighbour; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.llm.vectors import BLOCK_ROWS, QUERY_ROWS, best_of, is_finite, packed, search_blocks, stacked
from geogrid.tables import read_table

SCALE = 256
HEAD = 24  # rotated components in the partial sum
STEP = 256


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table of vectors, strongest first."""

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = stacked(batch["vector"], width)
            total += x.T @ x
        at = np.arange(width * width)
        yield pd.DataFrame({"at": at, "value": total.ravel()})

    sums = vectors.select("vector").mapInPandas(gram, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    table = sums.toPandas()  # width x width numbers
    products = np.zeros(width * width)
    products[table["at"].to_numpy(int)] = table["value"]
    return np.linalg.svd(products.reshape(width, width))[2].T


def top_inner_products(vectors: DataFrame, k: int, is_query) -> DataFrame:
    """The ``k`` largest inner products of each query with every other vector.

    ``vectors`` has ``id`` and ``vector`` (an array of whole numbers); ``is_query`` is a
    condition on ``id``.
    """
    known = vectors.where(is_finite(F.col("vector"))).select("id", F.col("vector").cast("array<double>").alias("vector"))
    width, rows = known.agg(F.max(F.size("vector")), F.count("*")).first()
    width = max(width or 0, 1)
    turn = rotation(known, width)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    ordered = known.repartitionByRange(-(-rows // BLOCK_ROWS) or 1, length.desc(), "id").sortWithinPartitions(length.desc(), "id")

    def search(query_ids, queries, ids, matrix, reached):
        turned_q, turned_x = queries @ turn, matrix @ turn
        rest_q, rest_x = (np.linalg.norm(t[:, HEAD:], axis=1) for t in (turned_q, turned_x))
        long_q, long_x = np.linalg.norm(queries, axis=1), np.linalg.norm(matrix, axis=1)
        reached = reached.copy()
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for start in range(0, len(ids), STEP):
            part = slice(start, start + STEP)
            if (long_q * long_x[start] + 1e-6 < reached).all():
                break
            bound = turned_q[:, :HEAD] @ turned_x[part, :HEAD].T + np.outer(rest_q, rest_x[part]) + 1e-6
            open_pairs = (bound >= reached[:, None]) & (query_ids[:, None] != ids[None, part])
            columns = np.flatnonzero(open_pairs.any(axis=0))
            scores = queries @ matrix[part][columns].T  # whole numbers far below 2**53: exact
            q, c = np.nonzero(open_pairs[:, columns] & (scores >= reached[:, None]))
            best = [np.concatenate(x) for x in zip(best, (q, ids[part][columns[c]], scores[q, c]))]
            keep = best_of(best[0], best[2], best[1], k)
            best = [x[keep] for x in best]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) >= k)
            lowest = np.full(len(queries), np.inf)
            np.minimum.at(lowest, best[0], best[2])
            reached[full] = np.maximum(reached[full], lowest[full])
        return best[0], best[1], best[2].astype(np.int64)

    return search_blocks(packed(known.where(is_query), width, QUERY_ROWS), packed(ordered, width), search, width, k, "long")


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding."""
    table = read_table(spark, tables_dir, "embeddings")
    known = table.where(is_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return top_inner_products(known.select(F.col("vec_id").alias("id"), whole.alias("vector")), 5, F.col("id") % 50 == 0)
