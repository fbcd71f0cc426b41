"""Pixel binning, heat kernel, outlines, colours, overlay and tile encoders."""

from __future__ import annotations

import struct
import zlib

import pytest

from geogrid.operators import raster
from geogrid.sinks import tiles

CANVAS = raster.Canvas(0.0, 0.0, 100.0, 100.0, 10, 10)


def test_pixels_flip_rows_and_clamp_edges(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (100.0, 100.0), (55.0, 12.0), (55.0, 12.0), (101.0, 5.0)], "x double, y double")
    got = {(r.px, r.py): r["count"] for r in raster.pixel_counts(pts, CANVAS).collect()}
    assert got == {(0, 9): 1, (9, 0): 1, (5, 8): 2}


def test_kernel_weights_and_mass(spark):
    counts = spark.createDataFrame([(5, 5, 1)], "px int, py int, count bigint")
    got = {(r.px, r.py): r.weight for r in raster.heat_surface(counts, CANVAS).collect()}
    assert got[(5, 5)] == pytest.approx(0.619347, abs=1e-6)
    assert got[(4, 5)] == pytest.approx(0.083820, abs=1e-6)
    assert got[(4, 4)] == pytest.approx(0.011344, abs=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)
    edge = spark.createDataFrame([(0, 0, 2)], "px int, py int, count bigint")
    assert len(raster.heat_surface(edge, CANVAS).collect()) == 4


def test_outlines_step_every_pixel(spark):
    edges = spark.createDataFrame([(5.0, 5.0, 95.0, 5.0), (5.0, 5.0, 5.0, 95.0)], "x0 double, y0 double, x1 double, y1 double")
    got = {(r.px, r.py): r["count"] for r in raster.rasterize_outlines(edges, CANVAS).collect()}
    assert {(px, 9) for px in range(10)} <= set(got)
    assert {(0, py) for py in range(10)} <= set(got)
    assert got[(0, 9)] == 2


def test_overlay_puts_opaque_front_on_top(spark):
    back = spark.createDataFrame([(1, 1, 0, 0, 255, 128), (2, 2, 10, 20, 30, 255)], "px int, py int, r int, g int, b int, a int")
    front = raster.colorize_landmarks(spark.createDataFrame([(1, 1, 1), (3, 3, 1)], "px int, py int, count bigint"))
    got = {(r.px, r.py): (r.r, r.g, r.b, r.a) for r in raster.overlay(front, back).collect()}
    assert got == {(1, 1): (0, 255, 0, 255), (2, 2): (10, 20, 30, 255), (3, 3): (0, 255, 0, 255)}


def test_heat_colours_scale_to_the_maximum(spark):
    heat = spark.createDataFrame([(0, 0, 2.0), (1, 0, 1.0)], "px int, py int, weight double")
    got = {(r.px, r.py): (r.r, r.b, r.a) for r in raster.colorize_heat(heat).collect()}
    assert got == {(0, 0): (255, 0, 255), (1, 0): (128, 128, 160)}


def _png_pixels(data: bytes):
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, idat, w, h = 8, b"", 0, 0
    while pos < len(data):
        n, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + n]
        assert struct.unpack(">I", data[pos + 8 + n:pos + 12 + n])[0] == zlib.crc32(kind + body)
        if kind == b"IHDR":
            w, h = struct.unpack(">II", body[:8])
        if kind == b"IDAT":
            idat += body
        pos += 12 + n
    raw = zlib.decompress(idat)
    rows = [raw[i * (4 * w + 1) + 1:(i + 1) * (4 * w + 1)] for i in range(h)]
    return w, h, rows


def test_png_and_svg_tiles_round_trip(spark):
    pix = spark.createDataFrame([(0, 0, 255, 0, 0, 255), (300, 10, 1, 2, 3, 4)], "px int, py int, r int, g int, b int, a int")
    pngs = {(r.tile_x, r.tile_y): r for r in tiles.png_tiles(pix, 400, 300).collect()}
    assert set(pngs) == {(0, 0), (1, 0)}
    w, h, rows = _png_pixels(pngs[(1, 0)].png)
    assert (w, h) == (144, 256)
    assert tuple(rows[10][4 * 44:4 * 45]) == (1, 2, 3, 4)
    assert tuple(rows[0][:4]) == (0, 0, 0, 0)
    svgs = {(r.tile_x, r.tile_y): r.svg for r in tiles.svg_tiles(pix, 400, 300).collect()}
    assert 'x="44" y="10"' in svgs[(1, 0)] and svgs[(0, 0)].startswith("<svg")
