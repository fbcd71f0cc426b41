"""Parsing of raw text fields: points, times, rectangles, fixed-point coordinates."""

from __future__ import annotations

import datetime as dt

from geogrid.sources import exports, trips


def _records(spark, rows):
    return spark.createDataFrame(rows, "record_id bigint, pickup_point string, pickup_time string")


def test_points_keep_only_two_finite_numbers(spark):
    # Made-up records; the malformed points are deliberately corrupted text for the test.
    rows = [
        (1, "(-73.99,40.72)", "2015-01-04 02:52:00"),
        (2, "( -73.874428, 40.851478 )", None),
        (3, "(1,2,3)", None),
        (4, "(abc,40.7)", None),
        (5, "(1)", None),
        (6, None, None),
        (7, "(NaN,NaN)", None),
        (8, "(1e999,40.7)", None),
        (9, "-73.95 40.71", None),
        (10, "(-73.9;40.7)", None),
        (11, "()", None),
        (12, "(,)", None),
        (13, "(0.000000,0.000000)", None),
        (14, "(40.7,-73.9)", None),
    ]
    got = {r.record_id: (r.lon, r.lat) for r in trips.parse_points(_records(spark, rows)).collect()}
    assert got == {1: (-73.99, 40.72), 2: (-73.874428, 40.851478), 3: (1.0, 2.0),
                   13: (0.0, 0.0), 14: (40.7, -73.9)}


def test_times_are_strict_wall_clock(spark):
    # Made-up records; the impossible and misformatted times are written for the test.
    rows = [
        (1, None, "2009-01-04 12:30:00"),
        (2, None, "2009-01-04 23:59:59"),
        (3, None, "2009-02-30 01:00:00"),
        (4, None, "2015-01-18 24:23:27"),
        (5, None, "  2015-02-03 00:00:55 "),
        (6, None, "2015-04-24T09:56:41"),
        (7, None, "2015-06-22 20:37:50.000"),
        (8, None, "03/03/2015 11:56:57"),
        (9, None, ""),
        (10, None, None),
        (11, None, "2015-04-31 02:29:01"),
        (12, None, "2016-02-29 10:00:00.123456"),
    ]
    got = {r.record_id: r.pickup_ts for r in trips.parse_times(_records(spark, rows)).collect()}
    assert got == {
        1: dt.datetime(2009, 1, 4, 12, 30), 2: dt.datetime(2009, 1, 4, 23, 59, 59),
        5: dt.datetime(2015, 2, 3, 0, 0, 55), 6: dt.datetime(2015, 4, 24, 9, 56, 41),
        7: dt.datetime(2015, 6, 22, 20, 37, 50), 12: dt.datetime(2016, 2, 29, 10, 0, 0, 123456),
    }


def test_rejects_give_the_failing_field(spark):
    rows = [(1, "(1,2)", "2015-01-01 00:00:00"), (2, "(x,2)", "2015-01-01 00:00:00"),
            (3, "(1,2)", "bad"), (4, None, None), (4, None, None)]
    got = sorted((r.record_id, r.reason) for r in trips.trip_rejects(_records(spark, rows)).collect())
    assert got == [(2, "point"), (3, "time"), (4, "both"), (4, "both")]


def test_ingest_keeps_one_row_per_record(spark):
    rows = [(1, "(1,2)", "2015-01-01 00:00:00", dt.datetime(2015, 1, 1, 1)),
            (1, "(1,2)", "2015-01-01 00:00:00", dt.datetime(2015, 1, 1, 1)),
            (2, "(1,2)", "never", dt.datetime(2015, 1, 1, 1))]
    df = spark.createDataFrame(rows, "record_id bigint, pickup_point string, pickup_time string, uploaded_at timestamp")
    got = trips.ingest_trips(df).collect()
    assert [(r.record_id, r.lon, r.lat) for r in got] == [(1, 1.0, 2.0)]


def test_export_header_lines_are_dropped_and_points_rounded(spark):
    rows = [(1, "pickup_x", "pickup_y"), (2, "-73.98826599121094", "40.6240234375"),
            (3, "pickup_x", "pickup_y"), (4, " -73.5 ", "40.1"), (5, None, None), (6, "", ""),
            (7, "0", "0"), (8, "-73.123456789012345678", "40.5")]
    export = spark.createDataFrame(rows, "line_no bigint, c5 string, c6 string")
    coords = exports.extract_pickups(export)
    assert sorted(r.line_no for r in coords.collect()) == [2, 4, 5, 6, 7, 8]
    pts = {r.line_no: (r.lon, r.lat) for r in exports.make_points(coords).collect()}
    assert pts == {2: (-73.98826599121094, 40.6240234375), 4: (-73.5, 40.1), 7: (0.0, 0.0),
                   8: (-73.12345678901235, 40.5)}


def test_null_header_is_compared_null_safely(spark):
    rows = [(1, None, "h"), (2, None, "h"), (3, "1", "2"), (4, None, None)]
    export = spark.createDataFrame(rows, "line_no bigint, c5 string, c6 string")
    assert sorted(r.line_no for r in exports.extract_pickups(export).collect()) == [3, 4]
