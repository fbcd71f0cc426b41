"""Streaming jobs: a stop and restart neither loses nor repeats records."""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql.window import Window
import pytest

from compare import rows_equal
from geogrid.operators import grid as g
from geogrid.sources.trips import ingest_trips, parse_points, parse_trips, trip_rejects
from geogrid.streaming import jobs


@pytest.fixture(scope="module")
def feed(spark, data_root, tmp_path_factory):
    """The sf0.01 trip feed cut into 6 files by arrival order, and a folder to stream from."""
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "trip_records.parquet"))
    ordered = table.withColumn("_pos", F.monotonically_increasing_id())
    parts = tmp_path_factory.mktemp("feed") / "parts"
    ordered.withColumn("_file", F.ntile(6).over(Window.orderBy("_pos"))) \
        .repartition("_file").write.partitionBy("_file").parquet(str(parts))
    files = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(parts) for f in fs if f.endswith(".parquet")
    )
    return table, files


def _stage(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            with open(f, "rb") as a, open(dst, "wb") as b:
                b.write(a.read())


def test_ingest_resumes_without_loss_or_repeats(spark, feed, scratch):
    table, files = feed
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    _stage(files, src, 2)
    stream = jobs.trip_record_stream(spark, src, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_trip_ingest(stream.drop("_pos"), out))
    _stage(files, src, len(files))
    stream = jobs.trip_record_stream(spark, src, max_files_per_trigger=1)
    jobs.run_to_end(jobs.start_trip_ingest(stream.drop("_pos"), out))
    got = spark.read.parquet(os.path.join(out, "trips"))
    assert got.count() == got.select("record_id").distinct().count()
    want = ingest_trips(table)
    ok, why = rows_equal([tuple(r) for r in got.select(*want.columns).collect()],
                         [tuple(r) for r in want.collect()])
    assert ok, why
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == trip_rejects(table).count()
