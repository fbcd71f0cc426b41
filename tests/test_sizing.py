"""Size checks before broadcasts, and joins that split hot keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geogrid.operators import distance_join, sizing
from geogrid.plans import colocation
from geogrid.sources.exports import make_points


def test_a_few_large_rows_are_not_small(spark):
    rows = spark.range(10).withColumn("shape", F.array_repeat(F.struct(F.lit(0.5).alias("x"), F.lit(0.5).alias("y")), 1000))
    assert sizing.is_small(rows) and not sizing.is_small(rows, max_rows=9)
    assert not sizing.is_small(rows, max_bytes=150_000) and sizing.is_small(rows, max_bytes=170_000)
    assert sizing.is_small(rows.limit(0))


def test_hot_keys_are_split_and_keep_every_pair(spark):
    rows = spark.range(3000).withColumn("key", F.when(F.col("id") < 2000, F.lit(7)).otherwise(F.col("id")))
    lookup = spark.createDataFrame([(7, "a"), (7, "b"), (2500, "c"), (9, "d")], "key long, name string")
    joined = sizing.split_join(rows, lookup, ["key"], share=0.1)
    assert sorted(joined.columns) == ["id", "key", "name"]
    want = rows.join(lookup, "key").select(*joined.columns)
    assert sorted(joined.collect()) == sorted(want.collect()) and want.count() == 4001


def test_colocation_reads_the_export_once(spark, data_root):
    report = colocation.colocation_report(spark, os.path.join(data_root, "sf0.001"))
    assert not report.inputFiles()  # all that is left to read is the merged positions
    assert report.count() == 10


def test_exponents_are_no_fixed_point_values(spark):
    rows = spark.createDataFrame([(1, "-7.39e1", "40.7"), (2, "-73.9", "40.7")], "line_no long, x string, y string")
    assert [r["line_no"] for r in make_points(rows).collect()] == [2]
