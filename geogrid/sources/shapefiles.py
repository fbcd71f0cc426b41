"""Landmark shapes from ESRI shapefile bytes (the ``.shp`` main file).

Input is a table of ``file_name, content`` (one row per file, as ``spark.read.format(
"binaryFile")`` or a stored table gives it). Decoding runs on the executors, one file per
row, in Arrow batches: reading little-endian doubles out of bytes is the one step Spark's
built-in functions cannot express. Everything after it (ring closing and classification,
centroids, projections, extents) is DataFrame work on the decoded vertex table.

Format (ESRI Shapefile Technical Description, 1998): a 100-byte header whose first
big-endian int is 9994 and whose big-endian int at byte 24 is the file length in 16-bit
words; then records, each an 8-byte big-endian header (record number, content length in
words) and a little-endian content starting with the shape type. Types decoded: 0 null,
1 point, 3 polyline, 5 polygon, 8 multipoint. A file is complete when the code is right,
its size is twice the declared length and every record lies inside it; other files are
rejected whole with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERTEX_SCHEMA = (
    "file_name string, record_no int, kind string, part int, seq int, "
    "lon double, lat double, reason string"
)


def _decoder():
    """Build the per-batch decoder as a closure, so it ships to Python workers by value."""
    import struct

    import numpy as np
    import pyarrow as pa

    kinds = {1: "point", 3: "polyline", 5: "polygon", 8: "multipoint"}
    flush_at = 262_144
    schema = pa.schema([
        ("file_name", pa.string()), ("record_no", pa.int32()), ("kind", pa.string()),
        ("part", pa.int32()), ("seq", pa.int32()), ("lon", pa.float64()),
        ("lat", pa.float64()), ("reason", pa.string()),
    ])

    def check(buf: bytes) -> str | None:
        """Why the file is unusable, or None when it is complete and well formed."""
        n = len(buf)
        if n < 100:
            return "truncated header"
        if struct.unpack_from(">i", buf, 0)[0] != 9994:
            return "not a shapefile"
        if struct.unpack_from(">i", buf, 24)[0] * 2 != n:
            return "length mismatch"
        off = 100
        while off < n:
            if off + 12 > n:
                return "record outside file"
            _, words = struct.unpack_from(">ii", buf, off)
            start, end = off + 8, off + 8 + 2 * words
            if words < 2 or end > n:
                return "record outside file"
            shape = struct.unpack_from("<i", buf, start)[0]
            size = end - start
            if shape == 1 and size < 20:
                return "malformed point"
            if shape == 8:
                if size < 40:
                    return "malformed multipoint"
                npts = struct.unpack_from("<i", buf, start + 36)[0]
                if npts < 0 or 40 + 16 * npts > size:
                    return "malformed multipoint"
            if shape in (3, 5):
                if size < 44:
                    return "malformed parts"
                nparts, npts = struct.unpack_from("<ii", buf, start + 36)
                if nparts < 0 or npts < 0 or 44 + 4 * nparts + 16 * npts > size:
                    return "malformed parts"
                if nparts:
                    parts = np.frombuffer(buf, "<i4", nparts, start + 44)
                    if parts[0] != 0 or np.any(np.diff(parts) < 0) or parts[-1] > npts:
                        return "malformed parts"
                elif npts:
                    return "malformed parts"
            off = end
        return None

    def records(buf: bytes):
        """Yield (record_no, kind, part, seq, xy) per non-null record of a checked file."""
        n, off = len(buf), 100
        while off < n:
            rec_no, words = struct.unpack_from(">ii", buf, off)
            start, off = off + 8, off + 8 + 2 * words
            shape = struct.unpack_from("<i", buf, start)[0]
            if shape == 1:
                xy = np.frombuffer(buf, "<f8", 2, start + 4).reshape(1, 2)
                yield rec_no, kinds[1], np.zeros(1, np.int32), np.zeros(1, np.int32), xy
            elif shape == 8:
                npts = struct.unpack_from("<i", buf, start + 36)[0]
                xy = np.frombuffer(buf, "<f8", 2 * npts, start + 40).reshape(npts, 2)
                yield (rec_no, kinds[8], np.zeros(npts, np.int32),
                       np.arange(npts, dtype=np.int32), xy)
            elif shape in (3, 5):
                nparts, npts = struct.unpack_from("<ii", buf, start + 36)
                parts = np.frombuffer(buf, "<i4", nparts, start + 44)
                xy = np.frombuffer(buf, "<f8", 2 * npts, start + 44 + 4 * nparts).reshape(npts, 2)
                idx = np.arange(npts, dtype=np.int32)
                part = (np.searchsorted(parts, idx, side="right") - 1).astype(np.int32)
                seq = (idx - parts[part]).astype(np.int32)
                yield rec_no, kinds[shape], part, seq, xy

    def batch(name, rec, kind, part, seq, xy, reason=None):
        m = len(rec)
        return pa.RecordBatch.from_arrays([
            pa.array([name] * m, pa.string()), pa.array(rec, pa.int32()),
            pa.array(kind, pa.string()), pa.array(part, pa.int32()),
            pa.array(seq, pa.int32()), pa.array(xy[:, 0] if m else [], pa.float64()),
            pa.array(xy[:, 1] if m else [], pa.float64()),
            pa.array([reason] * m, pa.string()),
        ], schema=schema)

    def decode(batches):
        for b in batches:
            names = b.column("file_name").to_pylist()
            contents = b.column("content")
            for i, name in enumerate(names):
                buf = contents[i].as_py()
                reason = "missing content" if buf is None else check(buf)
                if reason is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name], pa.string())]
                        + [pa.nulls(1, f.type) for f in list(schema)[1:-1]]
                        + [pa.array([reason], pa.string())], schema=schema)
                    continue
                acc, size = [], 0
                for rec_no, kind, part, seq, xy in records(buf):
                    acc.append((rec_no, kind, part, seq, xy))
                    size += len(seq)
                    if size >= flush_at:
                        yield _flush(name, acc)
                        acc, size = [], 0
                if acc:
                    yield _flush(name, acc)

    def _flush(name, acc):
        rec = np.concatenate([np.full(len(s), r, np.int32) for r, _, _, s, _ in acc])
        kind = [k for _, k, _, s, _ in acc for _ in range(len(s))]
        part = np.concatenate([p for _, _, p, _, _ in acc])
        seq = np.concatenate([s for _, _, _, s, _ in acc])
        xy = np.concatenate([x for *_, x in acc]) if acc else np.zeros((0, 2))
        return batch(name, rec, kind, part, seq, xy)

    return decode


def decode_shapefiles(files: DataFrame) -> DataFrame:
    """Decode ``file_name, content`` rows into vertices, plus one row per rejected file.

    Vertex rows have ``reason`` null; a rejected file gives a single row with only
    ``file_name`` and ``reason`` set.
    """
    return files.select("file_name", "content").mapInArrow(_decoder(), VERTEX_SCHEMA)


def read_geometries(files: DataFrame) -> DataFrame:
    """Every stored vertex of every non-null shape of the complete files.

    Columns: ``file_name, record_no, kind, part, seq, lon, lat``; rings are neither
    closed nor reordered.
    """
    v = decode_shapefiles(files)
    return v.where(F.col("reason").isNull()).drop("reason")


def shapefile_rejects(files: DataFrame) -> DataFrame:
    """Files that cannot be used, with the reason: ``file_name, reason``."""
    v = decode_shapefiles(files)
    return v.where(F.col("reason").isNotNull()).select("file_name", "reason")


def read_shapefile_dir(spark: SparkSession, path: str) -> DataFrame:
    """Scan every ``.shp`` file below ``path`` as ``file_name, content`` rows.

    ``binaryFile`` gives one row per file (up to 2 GB each), so the decode scales with the
    number of files.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.shp").option(
        "recursiveFileLookup", "true"
    ).load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return raw.select(name.alias("file_name"), "content")
