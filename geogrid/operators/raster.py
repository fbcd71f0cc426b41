"""Raster operators on sparse pixel tables.

A canvas of ``width x height`` pixels spans a viewport (a bounding box in projected metres).
Pixel ``(px, py)`` has ``px`` growing east and ``py`` growing south, so ``py = 0`` is the
northern edge. Tables hold only non-empty pixels; every operator is a DataFrame step over
them (``explode`` for scatter, ``groupBy`` for gather), so the cost follows the number of
occupied pixels, never the canvas size, and no image is assembled on the driver.

Rendering choices: a normalised 3 x 3 Gaussian (sigma 0.5 pixel) for the heat surface,
outlines drawn by stepping each edge in whole-pixel increments, weights scaled linearly by
the layer's largest weight, a blue-to-red ramp for heat, and source-over compositing
(Porter and Duff, 1984) for overlays. Missing pixels are transparent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Canvas:
    """A viewport in projected metres and its pixel size."""

    min_x: float | None
    min_y: float | None
    max_x: float | None
    max_y: float | None
    width_px: int = 1000
    height_px: int = 1000

    @property
    def width(self) -> float | None:
        return None if self.min_x is None else self.max_x - self.min_x

    @property
    def height(self) -> float | None:
        return None if self.min_y is None else self.max_y - self.min_y

    @property
    def drawable(self) -> bool:
        return bool(self.width and self.height and self.width > 0 and self.height > 0)

    @classmethod
    def from_extent(cls, row: dict, width_px: int = 1000, height_px: int = 1000) -> Canvas:
        return cls(row.get("min_x"), row.get("min_y"), row.get("max_x"), row.get("max_y"),
                   width_px, height_px)


# The 3 x 3 heat kernel: exp(-(dx^2 + dy^2) / (2 * sigma^2)) normalised to sum 1.
KERNEL_SIGMA = 0.5
_RAW = {d2: math.exp(-d2 / (2 * KERNEL_SIGMA ** 2)) for d2 in (0, 1, 2)}
_SUM = _RAW[0] + 4 * _RAW[1] + 4 * _RAW[2]
KERNEL = {d2: v / _SUM for d2, v in _RAW.items()}


def _pixel(canvas: Canvas, x, y):
    """Pixel column and row of projected coordinates, clamped to the last pixel."""
    u = F.floor((x - F.lit(canvas.min_x)) / F.lit(canvas.width) * F.lit(canvas.width_px))
    v = F.floor((y - F.lit(canvas.min_y)) / F.lit(canvas.height) * F.lit(canvas.height_px))
    px = F.least(u, F.lit(canvas.width_px - 1)).cast("int")
    row = F.least(v, F.lit(canvas.height_px - 1)).cast("int")
    return px, (F.lit(canvas.height_px - 1) - row).cast("int")


def pixel_counts(points: DataFrame, canvas: Canvas) -> DataFrame:
    """Points (``x, y``) per pixel of the canvas: ``px, py, count``; outside points dropped."""
    if not canvas.drawable:
        return points.sparkSession.createDataFrame([], "px int, py int, count bigint")
    inside = (F.col("x").between(canvas.min_x, canvas.max_x)
              & F.col("y").between(canvas.min_y, canvas.max_y))
    px, py = _pixel(canvas, F.col("x"), F.col("y"))
    return (points.where(inside).select(px.alias("px"), py.alias("py"))
                  .groupBy("px", "py").agg(F.count(F.lit(1)).alias("count")))


def heat_surface(counts: DataFrame, canvas: Canvas) -> DataFrame:
    """Gaussian-smoothed pixel counts: ``px, py, weight`` for canvas pixels with weight > 0.

    Each counted pixel sends its count to its 3 x 3 block; a receiver sums the integer
    counts per kernel class (centre, side, corner) before multiplying by the kernel weight,
    so the result does not depend on summation order. Mass sent past the edge is lost.
    """
    unit = F.sequence(F.lit(-1), F.lit(1))
    sent = (counts.withColumn("dx", F.explode(unit)).withColumn("dy", F.explode(unit))
                  .select((F.col("px") + F.col("dx")).alias("px"), (F.col("py") + F.col("dy")).alias("py"),
                          (F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy")).alias("d2"), "count"))
    sent = sent.where(F.col("px").between(0, canvas.width_px - 1)
                      & F.col("py").between(0, canvas.height_px - 1))
    sums = sent.groupBy("px", "py").agg(*[
        F.coalesce(F.sum(F.when(F.col("d2") == d2, F.col("count"))), F.lit(0)).alias(f"c{d2}")
        for d2 in (0, 1, 2)
    ])
    weight = sum((F.col(f"c{d2}") * F.lit(KERNEL[d2]) for d2 in (0, 1, 2)), F.lit(0.0))
    return sums.select("px", "py", weight.alias("weight")).where(F.col("weight") > 0)


def ring_edges(vertices: DataFrame, ring_key: tuple[str, ...]) -> DataFrame:
    """Consecutive vertex pairs of each ring: ``x0, y0, x1, y1``; ``vertices`` has ``seq, x, y``."""
    rings = vertices.groupBy(*ring_key).agg(
        F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("vs")
    )
    e = rings.select(F.col("vs"), F.explode(F.sequence(F.lit(0), F.size("vs") - 2)).alias("i"))
    a, b = F.get("vs", F.col("i")), F.get("vs", F.col("i") + 1)
    edges = e.select(a.getField("x").alias("x0"), a.getField("y").alias("y0"),
                     b.getField("x").alias("x1"), b.getField("y").alias("y1"))
    return edges.where(F.col("x0").isNotNull() & F.col("y0").isNotNull()
                       & F.col("x1").isNotNull() & F.col("y1").isNotNull())


def rasterize_outlines(edges: DataFrame, canvas: Canvas) -> DataFrame:
    """Pixels crossed by line segments (``x0, y0, x1, y1``): ``px, py, count``.

    Each segment is sampled at ``n + 1`` evenly spaced points, ``n`` its length in pixels
    rounded up, so consecutive samples are at most one pixel apart. Samples off the canvas
    are dropped; ``count`` is the number of segments crossing the pixel.
    """
    if not canvas.drawable:
        return edges.sparkSession.createDataFrame([], "px int, py int, count bigint")
    sx = F.lit(canvas.width_px / canvas.width)
    sy = F.lit(canvas.height_px / canvas.height)
    u0, u1 = (F.col("x0") - canvas.min_x) * sx, (F.col("x1") - canvas.min_x) * sx
    v0, v1 = (F.col("y0") - canvas.min_y) * sy, (F.col("y1") - canvas.min_y) * sy
    seg = edges.select(u0.alias("u0"), u1.alias("u1"), v0.alias("v0"), v1.alias("v1"),
                       F.monotonically_increasing_id().alias("edge"))
    n = F.greatest(F.ceil(F.abs(F.col("u1") - F.col("u0"))), F.ceil(F.abs(F.col("v1") - F.col("v0"))), F.lit(1))
    # Segments far outside the canvas would give long, useless sample runs: clip by bounds.
    on_canvas = ((F.greatest("u0", "u1") >= 0) & (F.least("u0", "u1") <= canvas.width_px)
                 & (F.greatest("v0", "v1") >= 0) & (F.least("v0", "v1") <= canvas.height_px))
    seg = seg.where(on_canvas).withColumn("n", n.cast("bigint"))
    s = seg.withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n"))))
    t = F.col("k") / F.col("n")
    u = F.col("u0") + (F.col("u1") - F.col("u0")) * t
    v = F.col("v0") + (F.col("v1") - F.col("v0")) * t
    px = F.least(F.floor(u), F.lit(canvas.width_px - 1)).cast("int")
    row = F.least(F.floor(v), F.lit(canvas.height_px - 1)).cast("int")
    pix = s.select("edge", px.alias("px"), (F.lit(canvas.height_px - 1) - row).cast("int").alias("py"))
    pix = pix.where(F.col("px").between(0, canvas.width_px - 1)
                    & F.col("py").between(0, canvas.height_px - 1))
    return pix.groupBy("px", "py").agg(F.count_distinct("edge").alias("count"))


def colorize_heat(heat: DataFrame, weight: str = "weight") -> DataFrame:
    """RGBA for heat pixels on a blue-to-red ramp scaled by the largest weight.

    t = weight / max(weight): red = 255 t, green = 255 (1 - |2t - 1|), blue = 255 (1 - t),
    alpha = 64 + 191 t, each rounded. The maximum enters as a scalar subquery.
    """
    top = heat.select(F.max(weight)).scalar()
    t = F.least(F.try_divide(F.col(weight), top), F.lit(1.0))

    def channel(e):
        return F.round(e * 255).cast("int")

    return heat.select(
        "px", "py",
        channel(t).alias("r"),
        channel(F.lit(1.0) - F.abs(t * 2 - 1)).alias("g"),
        channel(F.lit(1.0) - t).alias("b"),
        F.round(F.lit(64) + t * 191).cast("int").alias("a"),
    ).where(F.col("r").isNotNull())


def colorize_landmarks(outlines: DataFrame, channel: str = "g", invert: bool = False) -> DataFrame:
    """Opaque single-colour pixels for an outline layer (green by default).

    With ``invert`` the chosen channel is 0 and the other two are 255.
    """
    on, off = (0, 255) if invert else (255, 0)
    vals = {c: (on if c == channel else off) for c in ("r", "g", "b")}
    return outlines.select("px", "py", *[F.lit(v).alias(c) for c, v in vals.items()],
                           F.lit(255).alias("a"))


def overlay(front: DataFrame, back: DataFrame) -> DataFrame:
    """Source-over composite of two RGBA pixel tables: ``px, py, r, g, b, a``.

    out_a = a_f + a_b (1 - a_f); out_c = (c_f a_f + c_b a_b (1 - a_f)) / out_a, with alphas in
    [0, 1]. A pixel present on one side only keeps its colour. One full outer join on the
    pixel key.
    """
    f = front.select("px", "py", *[F.col(c).alias(f"f_{c}") for c in ("r", "g", "b", "a")])
    b = back.select("px", "py", *[F.col(c).alias(f"b_{c}") for c in ("r", "g", "b", "a")])
    j = f.join(b, ["px", "py"], "full_outer")
    af = F.coalesce(F.col("f_a"), F.lit(0)) / 255.0
    ab = F.coalesce(F.col("b_a"), F.lit(0)) / 255.0
    out_a = af + ab * (F.lit(1.0) - af)

    def mix(c):
        num = (F.coalesce(F.col(f"f_{c}"), F.lit(0)) * af
               + F.coalesce(F.col(f"b_{c}"), F.lit(0)) * ab * (F.lit(1.0) - af))
        return F.round(F.try_divide(num, out_a)).cast("int")

    return j.select("px", "py", *[F.coalesce(mix(c), F.lit(0)).alias(c) for c in ("r", "g", "b")],
                    F.round(out_a * 255).cast("int").alias("a"))
