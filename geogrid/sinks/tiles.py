"""Tile documents from sparse RGBA pixel tables: PNG images and SVG text.

The canvas is cut into square tiles (256 pixels by default). Each tile becomes one row, so
a tile's work is bounded by its pixel count whatever the canvas size, and tiles are
encoded in parallel. Pixels absent from the table are transparent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 256


def _tiled(pixels: DataFrame, tile: int, width_px: int, height_px: int) -> DataFrame:
    tx, ty = F.floor(F.col("px") / tile).cast("int"), F.floor(F.col("py") / tile).cast("int")
    return pixels.withColumns({
        "tile_x": tx, "tile_y": ty,
        "lx": (F.col("px") - tx * tile).cast("int"), "ly": (F.col("py") - ty * tile).cast("int"),
        "tw": F.least(F.lit(tile), F.lit(width_px) - tx * tile).cast("int"),
        "th": F.least(F.lit(tile), F.lit(height_px) - ty * tile).cast("int"),
    })


def svg_tiles(pixels: DataFrame, width_px: int = 1000, height_px: int = 1000,
              tile: int = TILE) -> DataFrame:
    """One SVG document per tile: ``tile_x, tile_y, width, height, svg``.

    Each pixel is a 1 x 1 ``rect`` with its colour and opacity, in row-major order.
    """
    t = _tiled(pixels, tile, width_px, height_px)
    rect = F.format_string(
        '<rect x="%d" y="%d" width="1" height="1" fill="rgb(%d,%d,%d)" fill-opacity="%.4f"/>',
        "lx", "ly", "r", "g", "b", F.col("a") / 255.0,
    )
    docs = t.groupBy("tile_x", "tile_y", "tw", "th").agg(
        F.array_sort(F.collect_list(F.struct("ly", "lx", rect.alias("e")))).alias("es")
    )
    head = F.format_string(
        '<svg xmlns="http://www.w3.org/2000/svg" width="%d" height="%d" viewBox="0 0 %d %d">',
        "tw", "th", "tw", "th",
    )
    body = F.array_join(F.transform("es", lambda e: e.getField("e")), "")
    return docs.select("tile_x", "tile_y", F.col("tw").alias("width"), F.col("th").alias("height"),
                       F.concat(head, body, F.lit("</svg>")).alias("svg"))


def _png_encoder():
    """Build the per-tile PNG encoder as a closure, so it ships to Python workers by value."""
    import struct
    import zlib

    import numpy as np
    import pandas as pd

    def chunk(kind: bytes, data: bytes) -> bytes:
        return (struct.pack(">I", len(data)) + kind + data
                + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF))

    def encode(key, pdf):
        tile_x, tile_y, w, h = (int(k) for k in key)
        img = np.zeros((h, w, 4), dtype=np.uint8)
        img[pdf["ly"].to_numpy(), pdf["lx"].to_numpy()] = pdf[["r", "g", "b", "a"]].to_numpy(
            dtype=np.int64).clip(0, 255).astype(np.uint8)
        raw = np.concatenate([np.zeros((h, 1), np.uint8), img.reshape(h, w * 4)], axis=1)
        png = (b"\x89PNG\r\n\x1a\n"
               + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 6, 0, 0, 0))
               + chunk(b"IDAT", zlib.compress(raw.tobytes(), 6))
               + chunk(b"IEND", b""))
        return pd.DataFrame({"tile_x": [tile_x], "tile_y": [tile_y], "width": [w],
                             "height": [h], "png": [png]})

    return encode


def png_tiles(pixels: DataFrame, width_px: int = 1000, height_px: int = 1000,
              tile: int = TILE) -> DataFrame:
    """One PNG image (8-bit RGBA) per tile: ``tile_x, tile_y, width, height, png``."""
    t = _tiled(pixels, tile, width_px, height_px).select(
        "tile_x", "tile_y", "tw", "th", "lx", "ly", "r", "g", "b", "a")
    return t.groupBy("tile_x", "tile_y", "tw", "th").applyInPandas(
        _png_encoder(), "tile_x int, tile_y int, width int, height int, png binary"
    )


def write_tiles(tiles: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a tile table as Parquet."""
    tiles.write.mode(mode).parquet(path)
