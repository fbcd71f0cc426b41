"""Z-order layout: nearby points together, balanced partitions even with one hot position."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geogrid.functions.zorder import morton_key, quantize
from geogrid.operators.layout import cluster_by_space


def test_morton_key_interleaves_bits(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (3, 3), (2 ** 31 - 1, 0)], "x bigint, y bigint")
    got = [r.k for r in df.select(morton_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert got[:4] == [0, 1, 2, 15]
    assert got[4] == sum(1 << (2 * i) for i in range(31))
    q = spark.createDataFrame([(-180.0,), (180.0,), (0.0,), (500.0,)], "v double")
    vals = [r.q for r in q.select(quantize(F.col("v"), -180.0, 180.0).alias("q")).collect()]
    assert vals == [0, 2 ** 31 - 1, 2 ** 30, 2 ** 31 - 1]


def test_hot_position_is_spread_over_partitions(spark):
    rows = [(i, -73.784213, 40.645972) if i % 5 < 2 else (i, -74.0 + (i % 997) * 1e-3, 40.6 + (i % 991) * 1e-3)
            for i in range(20000)]
    pts = spark.createDataFrame(rows, "record_id bigint, lon double, lat double")
    laid = cluster_by_space(pts, partitions=8).withColumn("p", F.spark_partition_id())
    sizes = [r["count"] for r in laid.groupBy("p").count().collect()]
    assert sum(sizes) == 20000 and len(sizes) == 8
    assert max(sizes) < 2 * min(sizes)
    spans = laid.groupBy("p").agg(F.min("zkey").alias("lo"), F.max("zkey").alias("hi")).orderBy("lo").collect()
    assert all(a.hi <= b.lo for a, b in zip(spans, spans[1:]))
