"""Vector tables in blocks: packing, pairing query blocks with candidate blocks, merging results.

A search compares a stated set of queries with all vectors. Both sides are packed into blocks of
a bounded number of rows, one matrix each, and every task gets pairs of blocks; only the best few
candidates of each pair leave it. Neither side is broadcast or gathered as a whole.

All queries search the first candidate block before the others. The k-th best score found there is the
least that a candidate of any other block must reach, and a block is left out for all queries of a block
if even the product of the lengths stays below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geogrid.tables import materialize

BLOCK_ROWS = 8192  # candidates of a block: every block returns its best few for each query
QUERY_ROWS = 1024
BLOCK = "block long, ids binary, vectors binary, longest double"
SLACK = 1e-9  # share by which rounding may lower a bound


def is_finite(vector: Column) -> Column:
    """Whether ``vector`` and all of its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def stacked(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix of doubles; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _in_blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of ``rows`` rows; only the last may be shorter."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch])
        while len(held) >= rows:
            yield held.iloc[:rows]
            held = held.iloc[rows:]
    if held is not None and len(held):
        yield held


def packed(vectors: DataFrame, width: int, rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of (id, vector) rows, in the order in which the partitions hold them, with the length of the longest vector."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(_in_blocks(batches, rows)):
            matrix = stacked(part["vector"], width)
            yield pd.DataFrame({"block": [first + number], "ids": [part["id"].to_numpy(np.int64).tobytes()],
                                "vectors": [matrix.tobytes()], "longest": [np.linalg.norm(matrix, axis=1).max()]})

    return materialize(vectors.select("id", "vector").mapInPandas(pack, BLOCK))


def best_of(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller vector id."""
    order = np.lexsort((vec, -score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - first < k]


Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _kth_scores(place: np.ndarray, score: np.ndarray, queries: int, k: int) -> np.ndarray:
    """Each query's lowest score of ``k``; minus infinity if it has fewer."""
    lowest = np.full(queries, np.inf)
    np.minimum.at(lowest, place, score)
    return np.where(np.bincount(place, minlength=queries) >= k, lowest, -np.inf)


def search_blocks(queries: DataFrame, candidates: DataFrame, search: Search, width: int, k: int, score: str) -> DataFrame:
    """(query_id, rank, vec_id, score) of the best ``k`` candidates of every query.

    ``search`` gets ids and matrix of one query block and of one candidate block, and the score that each query's
    candidates must reach; it returns place of the query, vector id and score of the best candidates there.
    The candidate block of lowest number is searched first.
    """
    found_type = f"query_id: long, vec_id: long, score: {score}"

    def searched(row, reached: np.ndarray | None) -> tuple[np.ndarray, ...]:
        query_ids, matrix = np.frombuffer(row.query_ids, dtype=np.int64), np.frombuffer(row.query_vectors).reshape(-1, width)
        if reached is None:
            reached = np.full(len(query_ids), -np.inf)
        return query_ids, matrix, *search(query_ids, matrix, np.frombuffer(row.ids, dtype=np.int64),
                                          np.frombuffer(row.vectors).reshape(-1, width), reached)

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, matrix, place, vec, value = searched(row, None)
                reached = _kth_scores(place, value, len(query_ids), k)
                length = np.linalg.norm(matrix, axis=1)
                # A candidate must be this long to reach a positive score; any length may reach another.
                needed = np.divide(reached, length, out=np.zeros(len(length)), where=(reached > 0) & (length > 0))
                yield pd.DataFrame({
                    "query_ids": [row.query_ids], "query_vectors": [row.query_vectors], "reached": [reached.tobytes()],
                    "needed": [needed.min() * (1 - SLACK)],
                    "found": [[{"query_id": q, "vec_id": v, "score": s} for q, v, s in zip(
                        query_ids[place].tolist(), vec.tolist(), value.tolist())]]})

    def go_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                query_ids, _, place, vec, value = searched(row, np.frombuffer(row.reached))
                yield pd.DataFrame({"query_id": query_ids[place], "vec_id": vec, "score": value})

    left = queries.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    first = candidates.agg(F.min("block")).first()[0]
    lead = F.broadcast(candidates.where(F.col("block") == first).select("ids", "vectors"))  # one block
    begun = materialize(left.join(lead).mapInPandas(
        begin, f"query_ids binary, query_vectors binary, reached binary, needed double, found array<struct<{found_type}>>"))
    others = candidates.where(F.col("block") != first)
    numbers = others.agg(F.collect_list(F.struct("block", "longest")).alias("numbers"))  # one entry per BLOCK_ROWS vectors
    pairs = begun.drop("found").join(F.broadcast(numbers)).withColumn("other", F.explode("numbers")).where("other.longest >= needed")
    pairs = pairs.select("query_ids", "query_vectors", "reached", F.col("other.block").alias("block"))
    found = pairs.join(others, "block").mapInPandas(go_on, found_type).unionByName(begun.select(F.inline("found")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
