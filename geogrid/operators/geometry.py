"""Polygon rings, centroids and projected vertices, from a decoded vertex table.

The vertex table has one row per stored vertex: ``file_name, record_no, kind, part, seq,
lon, lat``. Landmarks are identified by ``(file_name, record_no)``. Rings are gathered into
arrays of ``struct<x, y>`` per (record, part); a ring's size is bounded by its shapefile
record. All arithmetic is Spark's higher-order functions over those arrays.

Conventions (ESRI): outer rings run clockwise, holes anticlockwise. With the shoelace sum
``sum(x_i * y_i+1 - x_i+1 * y_i) / 2`` a clockwise ring has a negative area, so a ring with
signed area <= 0 is an outer ring. A ring with positive area is a hole of the first outer
ring (in stored order) that contains its first vertex, or an outer ring if none does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geogrid.functions.frames import keep_where
from geogrid.functions.mercator import mercator_x, mercator_y

KEY = ("file_name", "record_no")


def _xy(c: Column) -> tuple[Column, Column]:
    return c.getField("x"), c.getField("y")


def ring_arrays(vertices: DataFrame, close: bool = True) -> DataFrame:
    """One row per (record, part): ``file_name, record_no, kind, part, ring``.

    ``ring`` is the part's vertices in stored order as ``array<struct<x, y>>``
    (``x`` = lon, ``y`` = lat). With ``close``, an open ring gets its first vertex repeated
    at the end.
    """
    pts = vertices.select(*KEY, "kind", "part", F.struct("seq", F.col("lon").alias("x"),
                                                      F.col("lat").alias("y")).alias("v"))
    rings = pts.groupBy(*KEY, "kind", "part").agg(F.array_sort(F.collect_list("v")).alias("vs"))
    ring = F.transform("vs", lambda v: F.struct(v.getField("x").alias("x"), v.getField("y").alias("y")))
    rings = rings.select(*KEY, "kind", "part", ring.alias("ring"))
    if close:
        first, last = F.get("ring", 0), F.get("ring", F.size("ring") - 1)
        same = (first.getField("x") == last.getField("x")) & (first.getField("y") == last.getField("y"))
        rings = rings.withColumn(
            "ring", F.when(same, F.col("ring")).otherwise(F.concat("ring", F.array(first)))
        )
    return rings


def _edge_fold(ring: Column, init: Column, step) -> Column:
    """Fold ``step(acc, a, b)`` over consecutive vertex pairs (a, b) of ``ring``."""
    idx = F.sequence(F.lit(0), F.size(ring) - 2)
    return F.when(
        F.size(ring) >= 2,
        F.aggregate(idx, init, lambda acc, i: step(acc, F.get(ring, i), F.get(ring, i + 1))),
    )


def ring_moments(ring: Column) -> Column:
    """Shoelace sums of a ring, relative to its first vertex (against cancellation).

    Returns ``struct<ox, oy, cross, cx, cy, length, lx, ly>``: the origin (first vertex),
    the sum of cross products (twice the signed area), the centroid numerators, the length
    and the length-weighted midpoint sums, all in coordinates relative to the origin. One
    fold over the vertex pairs computes every field; null for an empty ring.
    """
    o = F.get(ring, 0)
    zero = F.lit(0.0)
    init = F.struct(o.getField("x").alias("ox"), o.getField("y").alias("oy"),
                    zero.alias("cross"), zero.alias("cx"), zero.alias("cy"),
                    zero.alias("length"), zero.alias("lx"), zero.alias("ly"))

    def step(acc, a, b):
        ox, oy = acc.getField("ox"), acc.getField("oy")
        ax, ay = a.getField("x") - ox, a.getField("y") - oy
        bx, by = b.getField("x") - ox, b.getField("y") - oy
        cross = ax * by - bx * ay
        seg = F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
        return F.struct(
            ox.alias("ox"), oy.alias("oy"),
            (acc.getField("cross") + cross).alias("cross"),
            (acc.getField("cx") + (ax + bx) * cross).alias("cx"),
            (acc.getField("cy") + (ay + by) * cross).alias("cy"),
            (acc.getField("length") + seg).alias("length"),
            (acc.getField("lx") + seg * (ax + bx) / 2).alias("lx"),
            (acc.getField("ly") + seg * (ay + by) / 2).alias("ly"),
        )

    return F.when(F.size(ring) == 1, init).otherwise(_edge_fold(ring, init, step))


def contains_point(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test: whether the closed ring encloses (px, py)."""
    def step(acc, a, b):
        ax, ay = _xy(a)
        bx, by = _xy(b)
        straddles = (ay > py) != (by > py)
        crosses = straddles & (px < F.try_divide((bx - ax) * (py - ay), by - ay) + ax)
        return F.when(crosses, ~acc).otherwise(acc)

    return F.coalesce(_edge_fold(ring, F.lit(False), step), F.lit(False))


def polygon_edges(vertices: DataFrame) -> DataFrame:
    """The edges (ax, ay, bx, by) of all rings of each polygon: ``file_name, record_no, edges``."""
    def edge(i: Column) -> Column:
        a, b = F.get("ring", i), F.get("ring", i + 1)
        return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))

    rings = ring_arrays(vertices.where(F.col("kind") == "polygon"))
    # A ring of one vertex is an edge from it to itself.
    edges = F.when(F.size("ring") > 1, F.transform(F.sequence(F.lit(0), F.size("ring") - 2), edge)).otherwise(
        F.transform("ring", lambda p: F.struct(p["x"].alias("ax"), p["y"].alias("ay"), p["x"].alias("bx"), p["y"].alias("by"))))
    return rings.withColumn("edges", edges).groupBy(*KEY).agg(F.flatten(F.collect_list("edges")).alias("edges"))


def covers_point(edges: Column, px: Column, py: Column) -> Column:
    """Whether (px, py) lies on one of the ``edges`` or is enclosed by them an odd number of times."""
    def side(e: Column) -> Column:
        return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])

    def touches(e: Column) -> Column:
        return ((side(e) == 0) & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
                & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])))

    def crosses(e: Column) -> Column:
        return ((e["ay"] > py) != (e["by"] > py)) & ((side(e) > 0) == (e["by"] > e["ay"]))

    return (F.size(F.filter(edges, crosses)) % 2 == 1) | F.exists(edges, touches)


def edge_distance(edge: Column, px: Column, py: Column) -> Column:
    """Distance of (px, py) from the nearest point of an edge."""
    dx, dy = edge["bx"] - edge["ax"], edge["by"] - edge["ay"]
    along = F.coalesce(F.try_divide((px - edge["ax"]) * dx + (py - edge["ay"]) * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    ox, oy = px - edge["ax"] - along * dx, py - edge["ay"] - along * dy
    return F.sqrt(ox * ox + oy * oy)


def outline_distance(a: Column, b: Column) -> Column:
    """The greatest distance from a vertex of the edges ``a`` or ``b`` to the nearest point of the other ones."""
    def farthest(vertices: Column, edges: Column) -> Column:
        return F.array_max(F.transform(vertices, lambda v: F.array_min(F.transform(edges, lambda e: edge_distance(e, v["ax"], v["ay"])))))

    return F.greatest(farthest(a, b), farthest(b, a))


def classified_rings(vertices: DataFrame) -> DataFrame:
    """Closed polygon rings with their role.

    Columns: ``file_name, record_no, part, ring, m, area, owner, is_hole``. ``m`` holds the
    ring's shoelace sums (``ring_moments``) and ``area`` the signed shoelace area in
    (lon, lat). ``owner`` is the part number of the
    outer ring the ring belongs to (its own part for outer rings and for holes that no outer
    ring contains). The hole test joins a record's holes with its outer rings only.
    """
    rings = ring_arrays(vertices.where(F.col("kind") == "polygon"))
    rings = rings.withColumn("m", ring_moments(F.col("ring")))
    rings = rings.select(*KEY, "part", "ring", "m", (F.col("m.cross") / 2).alias("area"))
    outers = keep_where(rings, F.col("area") <= 0, [*KEY, "part", "ring"]).select(*KEY, F.col("part").alias("o_part"),
                                                    F.col("ring").alias("o_ring"))
    holes = keep_where(rings, F.col("area") > 0, [*KEY, "part", "ring"]).select(
        *KEY, F.col("part").alias("h_part"),
        F.get("ring", 0).getField("x").alias("hx"), F.get("ring", 0).getField("y").alias("hy"),
    )
    owners = (holes.join(outers, list(KEY), "inner")
                   .where(contains_point(F.col("o_ring"), F.col("hx"), F.col("hy")))
                   .groupBy(*KEY, "h_part").agg(F.min("o_part").alias("owner")))
    owners = owners.withColumnRenamed("h_part", "part")
    return (rings.join(owners, [*KEY, "part"], "left")
                 .withColumn("owner", F.coalesce("owner", "part"))
                 .withColumn("is_hole", F.col("owner") != F.col("part")))


def polygon_parts(vertices: DataFrame) -> DataFrame:
    """Polygons with rings grouped into parts: ``file_name, record_no, parts``.

    ``parts`` lists outer rings in stored order, each as ``[outer, hole, hole, ...]`` with
    holes in stored order; each ring an ``array<struct<x: lon, y: lat>>``, closed.
    """
    rings = classified_rings(vertices)
    per_part = rings.groupBy(*KEY, "owner").agg(
        F.array_sort(F.collect_list(F.struct(F.col("is_hole").cast("int").alias("h"),
                                             "part", "ring"))).alias("rs")
    )
    per_part = per_part.select(*KEY, "owner", F.transform("rs", lambda r: r.getField("ring")).alias("rings"))
    recs = per_part.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("owner", "rings"))).alias("ps")
    )
    return recs.select(*KEY, F.transform("ps", lambda p: p.getField("rings")).alias("parts"))


def polygon_vertices(parts: DataFrame) -> DataFrame:
    """Explode a ``parts`` column into ``file_name, record_no, part, ring, seq, lon, lat``."""
    p = parts.select(*KEY, F.posexplode("parts").alias("part", "rings"))
    r = p.select(*KEY, "part", F.posexplode("rings").alias("ring", "vs"))
    v = r.select(*KEY, "part", "ring", F.posexplode("vs").alias("seq", "v"))
    return v.select(*KEY, "part", "ring", "seq", F.col("v.x").alias("lon"), F.col("v.y").alias("lat"))


def project_vertices(vertices: DataFrame) -> DataFrame:
    """Replace ``lon, lat`` by web-Mercator ``x, y`` (null beyond the latitude bound)."""
    y = mercator_y("lat")
    return vertices.withColumns({"x": F.when(y.isNotNull(), mercator_x("lon")), "y": y}).drop("lon", "lat")


# Shapes whose area is a smaller share than this of their squared ring length are flat.
FLAT = 1e-12


def centroids(vertices: DataFrame) -> DataFrame:
    """Centroid in degrees of every shape: ``file_name, record_no, kind, lon, lat``.

    Polygons: area-weighted over closed rings, holes subtracted; with zero total area, the
    length-weighted mean of edge midpoints; with zero length too, the mean of the stored
    vertices. Polylines: length-weighted mean of segment midpoints, else the vertex mean.
    Multipoints: the vertex mean. Points: the point itself.
    """
    means = vertices.groupBy(*KEY, "kind").agg(F.avg("lon").alias("mx"), F.avg("lat").alias("my"))

    rings = classified_rings(vertices)
    a = F.abs(F.col("m.cross")) / 2
    wa = F.when(F.col("is_hole"), -a).otherwise(a)
    # Ring area centroid: origin + (cx, cy) / (3 * cross).
    rcx = F.col("m.ox") + F.try_divide(F.col("m.cx"), F.col("m.cross") * 3)
    rcy = F.col("m.oy") + F.try_divide(F.col("m.cy"), F.col("m.cross") * 3)
    poly = rings.groupBy(*KEY).agg(
        F.sum(wa).alias("A"),
        F.sum(F.when(F.col("m.cross") != 0, wa * rcx).otherwise(0.0)).alias("Ax"),
        F.sum(F.when(F.col("m.cross") != 0, wa * rcy).otherwise(0.0)).alias("Ay"),
        F.sum("m.length").alias("L"),
        F.sum(F.col("m.lx") + F.col("m.length") * F.col("m.ox")).alias("Lx"),
        F.sum(F.col("m.ly") + F.col("m.length") * F.col("m.oy")).alias("Ly"),
    )
    lines = ring_arrays(vertices.where(F.col("kind") == "polyline"), close=False).withColumn(
        "m", ring_moments(F.col("ring"))
    ).groupBy(*KEY).agg(
        F.lit(0.0).alias("A"), F.lit(0.0).alias("Ax"), F.lit(0.0).alias("Ay"),
        F.sum("m.length").alias("L"),
        F.sum(F.col("m.lx") + F.col("m.length") * F.col("m.ox")).alias("Lx"),
        F.sum(F.col("m.ly") + F.col("m.length") * F.col("m.oy")).alias("Ly"),
    )
    weighted = poly.unionByName(lines)
    c = means.join(weighted, list(KEY), "left")
    # Rounding gives a collinear ring a tiny area, so the area is measured against the length.
    has_area = F.coalesce(F.abs("A") > F.col("L") * F.col("L") * FLAT, F.lit(False))
    has_length = F.coalesce(F.col("L") > 0, F.lit(False))
    lon = (F.when(has_area, F.try_divide("Ax", "A"))
           .when(has_length, F.try_divide("Lx", "L")).otherwise(F.col("mx")))
    lat = (F.when(has_area, F.try_divide("Ay", "A"))
           .when(has_length, F.try_divide("Ly", "L")).otherwise(F.col("my")))
    return c.select(*KEY, "kind", lon.alias("lon"), lat.alias("lat"))


def projected_centroids(vertices: DataFrame) -> DataFrame:
    """Centroids in web-Mercator metres: ``file_name, record_no, kind, x, y``; beyond-bound dropped."""
    c = centroids(vertices)
    p = c.select(*KEY, "kind", mercator_x("lon").alias("x"), mercator_y("lat").alias("y"))
    return p.where(F.col("y").isNotNull())
