"""Round trips of the text sources and CSV reports."""

from __future__ import annotations

import glob
import os

from geogrid.sinks.csv import write_hot_cells, write_hot_zones
from geogrid.sources.trips import parse_trips, read_trip_text


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_trip_text_reads_point_and_time(spark, scratch):
    # Made-up trip lines in the ';' layout: vendor;pickup;dropoff;passengers;miles;point;point.
    _write(os.path.join(scratch, "trips.csv"),
           "a;2009-01-04 02:52:00;b;1;2.5;(-73.99,40.72);(-73.9,40.7)\n"
           "a;bad time;b;1;2.5;(-73.99,40.72);(-73.9,40.7)\n"
           "a;2009-01-05 10:00:00;b;1;2.5;(x,y);(-73.9,40.7)\n")
    got = parse_trips(read_trip_text(spark, os.path.join(scratch, "trips.csv"))).collect()
    assert [(r.lon, r.lat, r.pickup_ts.day) for r in got] == [(-73.99, 40.72, 4)]


def test_reports_are_headerless_ordered_and_modes_hold(spark, scratch):
    zones = spark.createDataFrame([("1,2,3,4", 5), ("0,0,1,1", 2)], "rectangle string, count bigint").orderBy("rectangle")
    out = os.path.join(scratch, "zones")
    write_hot_zones(zones, out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    assert open(files[0]).read().splitlines() == ['"0,0,1,1",2', '"1,2,3,4",5']
    write_hot_zones(zones.limit(0), out)
    assert open(glob.glob(os.path.join(out, "part-*"))[0]).read().splitlines()[0] == '"0,0,1,1",2'
    cells = spark.createDataFrame([(-7399, 4075, 11), (-7398, 4075, 11)], "x int, y int, z int")
    cout = os.path.join(scratch, "cells")
    write_hot_cells(cells.limit(1), cout)
    write_hot_cells(cells, cout)
    lines = open(glob.glob(os.path.join(cout, "part-*"))[0]).read().splitlines()
    assert lines == ["-7399,4075,11", "-7398,4075,11"]
