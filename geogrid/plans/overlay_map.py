"""The overlay map: a pickup heat map with landmark outlines on top.

The canvas is 1000 x 1000 pixels over the landmark polygons' projected extent (not the
trips'). Heat: pickups binned per pixel and smoothed; colour by a ramp scaled to the largest
weight. Landmarks: polygon outlines in opaque green. The green layer is composited over the
heat layer, and the map is exported as PNG or SVG tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geogrid.operators import raster
from geogrid.plans.colocation import coordinate_trips, export_trips
from geogrid.plans.landmarks import map_polygon_vertices, polygon_extent
from geogrid.sinks.tiles import png_tiles as encode_png
from geogrid.sinks.tiles import svg_tiles as encode_svg

SIZE = 1000


def canvas_of(vertices: DataFrame, size: int = SIZE) -> raster.Canvas:
    """The map canvas: the projected polygons' bounding box (one aggregate row, read back)."""
    row = polygon_extent(vertices).first().asDict()
    return raster.Canvas.from_extent(row, size, size)


def _heat_pixels(spark: SparkSession, trips: DataFrame, canvas: raster.Canvas) -> DataFrame:
    return raster.heat_surface(raster.pixel_counts(trips, canvas), canvas)


def _outline_pixels(vertices: DataFrame, canvas: raster.Canvas) -> DataFrame:
    edges = raster.ring_edges(vertices, ("file_name", "record_no", "part", "ring"))
    return raster.rasterize_outlines(edges, canvas)


def pixel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export pickups per pixel of the landmark canvas: ``px, py, count``."""
    canvas = canvas_of(map_polygon_vertices(spark, tables_dir))
    return raster.pixel_counts(export_trips(spark, tables_dir), canvas)


def heat_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smoothed pickup heat surface: ``px, py, weight``."""
    c = canvas_of(map_polygon_vertices(spark, tables_dir))
    return _heat_pixels(spark, export_trips(spark, tables_dir), c)


def rasterize_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark polygon outline pixels: ``px, py, count``."""
    v = map_polygon_vertices(spark, tables_dir)
    return _outline_pixels(v, canvas_of(v))


def colorize_heat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat pixels as RGBA: ``px, py, r, g, b, a``."""
    return raster.colorize_heat(heat_surface(spark, tables_dir))


def colorize_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark outline pixels in opaque green: ``px, py, r, g, b, a``."""
    return raster.colorize_landmarks(rasterize_outlines(spark, tables_dir))


def map_pixels(spark: SparkSession, tables_dir: str, trips: DataFrame) -> DataFrame:
    """The composited map for the given projected trips: ``px, py, r, g, b, a``."""
    v = map_polygon_vertices(spark, tables_dir)
    c = canvas_of(v)
    back = raster.colorize_heat(_heat_pixels(spark, trips, c))
    front = raster.colorize_landmarks(_outline_pixels(v, c))
    return raster.overlay(front, back)


def overlay_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landmark outlines over the export-pickup heat map, as RGBA pixels."""
    return map_pixels(spark, tables_dir, export_trips(spark, tables_dir))


def overlay_map_svg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export-pickup map as SVG tiles: ``tile_x, tile_y, width, height, svg``."""
    return encode_svg(overlay_map(spark, tables_dir), SIZE, SIZE)


def overlay_map_png(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coordinate-file pickup map as PNG tiles: ``tile_x, tile_y, width, height, png``."""
    pixels = map_pixels(spark, tables_dir, coordinate_trips(spark, tables_dir))
    return encode_png(pixels, SIZE, SIZE)


def png_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export-pickup map encoded as PNG tiles."""
    return encode_png(overlay_map(spark, tables_dir), SIZE, SIZE)


def svg_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export-pickup map written as SVG tiles."""
    return encode_svg(overlay_map(spark, tables_dir), SIZE, SIZE)
