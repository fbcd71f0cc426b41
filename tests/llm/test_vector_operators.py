"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from geogrid.llm import top_inner_products as search_module
from geogrid.llm import vectors
from geogrid.llm.nearest_vectors import nearest_vectors
from geogrid.llm.top_inner_products import top_inner_products


def table(spark, x):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(-1, None), (-2, [1.0, None]), (-3, [float("nan")] * 4), (-4, [float("inf")] * 4)]
    return spark.createDataFrame(rows + odd, "id long, vector array<double>")


def best(x, query, k):
    scores = x @ x[query]
    return [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != query][:k]


def test_exact_search_with_ties(spark):
    x = np.random.default_rng(1).integers(-3, 4, (3000, 6))  # few distinct values: many equal scores
    got = top_inner_products(table(spark, x), 5, F.col("id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got] == [i for q in range(0, 3000, 100) for i in best(x, q, 5)]
    assert top_inner_products(table(spark, x).limit(0), 5, F.col("id") == 0).count() == 0


def test_approximate_search_finds_nine_in_ten(spark):
    x = np.random.default_rng(2).standard_normal((5000, 16)) * np.random.default_rng(3).random((5000, 1))
    got = nearest_vectors(table(spark, x), 10, F.col("id") % 100 == 0).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    wanted = {(q, i) for q in range(0, 5000, 100) for i in best(x, q, 10)}
    assert len(found & wanted) >= 0.9 * len(wanted) and len(got) == len(wanted)
    assert all(abs(r["score"] - x[r["query_id"]] @ x[r["vec_id"]]) < 1e-9 for r in got[:50])


def test_exact_search_over_several_blocks(spark, monkeypatch):
    """Vectors wider than the partial sums, of very different lengths, so that blocks are left out."""
    monkeypatch.setattr(search_module, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(4)
    x = np.floor(rng.standard_normal((4000, 40)) * rng.lognormal(2, 1.5, (4000, 1)))
    x[7] = 0  # reaches nothing, and everything reaches it
    got = top_inner_products(table(spark, x), 5, F.col("id") % 100 == 7).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got] == [i for q in range(7, 4000, 100) for i in best(x, q, 5)]


def test_blocks_are_filled_across_batches():
    frames = [pd.DataFrame({"id": range(a, b)}) for a, b in ((0, 5), (5, 6), (6, 6), (6, 17))]
    assert [list(f["id"]) for f in vectors._in_blocks(iter(frames), 4)] == [
        [0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11], [12, 13, 14, 15], [16]]


def test_approximate_search_of_clusters_over_several_blocks(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((60, 48))[rng.integers(0, 60, 20_000)] + 0.2 * rng.standard_normal((20_000, 48))
    got = nearest_vectors(table(spark, x), 10, F.col("id") % 500 == 0).collect()
    found = {(r["query_id"], r["vec_id"]) for r in got}
    wanted = {(q, i) for q in range(0, 20_000, 500) for i in best(x, q, 10)}
    assert len(found & wanted) >= 0.9 * len(wanted) and len(got) == len(wanted)
