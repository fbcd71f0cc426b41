"""Build ESRI shapefile bytes for tests (main .shp file only)."""

from __future__ import annotations

import struct


def _bbox(points):
    xs = [p[0] for p in points] or [0.0]
    ys = [p[1] for p in points] or [0.0]
    return min(xs), min(ys), max(xs), max(ys)


def record(shape_type: int, parts=None, points=None) -> bytes:
    """Record content (little-endian) for types 0, 1, 3, 5 and 8."""
    if shape_type == 0:
        return struct.pack("<i", 0)
    if shape_type == 1:
        (x, y), = points
        return struct.pack("<idd", 1, x, y)
    if shape_type == 8:
        body = struct.pack("<i4di", 8, *_bbox(points), len(points))
        return body + b"".join(struct.pack("<dd", *p) for p in points)
    flat = [p for part in parts for p in part]
    starts, n = [], 0
    for part in parts:
        starts.append(n)
        n += len(part)
    body = struct.pack("<i4dii", shape_type, *_bbox(flat), len(parts), len(flat))
    body += b"".join(struct.pack("<i", s) for s in starts)
    return body + b"".join(struct.pack("<dd", *p) for p in flat)


def shapefile(contents: list[bytes], shape_type: int = 5, declared_words: int | None = None) -> bytes:
    """A whole .shp file from record contents; ``declared_words`` overrides the header length."""
    recs = b"".join(struct.pack(">ii", i + 1, len(c) // 2) + c for i, c in enumerate(contents))
    words = (100 + len(recs)) // 2 if declared_words is None else declared_words
    header = struct.pack(">i5ii", 9994, 0, 0, 0, 0, 0, words)
    header += struct.pack("<ii4d4d", 1000, shape_type, 0, 0, 0, 0, 0, 0, 0, 0)
    return header + recs
