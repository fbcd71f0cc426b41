"""Landmark names and categories from dBASE III attribute files (``.dbf``).

Input is a table of ``file_name, content``, one row per file. A file starts with its number of
records and the lengths of header and record, then describes its fields in 32 bytes each; records
of fixed length follow, whose first byte flags deleted ones. Text is ISO-8859-1. A file shorter
than its header declares is rejected whole.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTE_SCHEMA = "file_name string, record_no int, name string, category string, reason string"
BLANKS = " \t\n\v\f\r\0"


def _field_places(content: bytes, header: int) -> dict[str, slice]:
    """Where each field lies within a record."""
    places, at = {}, 1
    for start in range(32, header - 31, 32):
        if content[start] == 0x0D:
            break
        name = content[start : start + 11].split(b"\0")[0].decode("latin-1").strip(BLANKS)
        width = content[start + 16]
        places[name] = slice(at, at + width)
        at += width
    return places


def _decode(file_name: str, content: bytes | None) -> pd.DataFrame:
    columns = ["record_no", "name", "category", "reason"]
    if content is None:
        rows = [(None, None, None, "missing content")]
    elif len(content) < 32:
        rows = [(None, None, None, "truncated header")]
    else:
        count, header, width = struct.unpack_from("<IHH", content, 4)
        if header < 32 or width < 1:
            rows = [(None, None, None, "malformed header")]
        elif len(content) < header + count * width:
            rows = [(None, None, None, "length mismatch")]
        else:
            places = _field_places(content, header)
            rows = []
            for n in range(count):
                record = content[header + n * width : header + (n + 1) * width]
                if record[:1] != b"*":
                    name, category = (record[places[f]].decode("latin-1").strip(BLANKS) or None if f in places else None
                                      for f in ("NAME", "CATEGORY"))
                    rows.append((n + 1, name, category, None))
    out = pd.DataFrame(rows, columns=columns).astype({"record_no": "Int32"})
    out.insert(0, "file_name", file_name)
    return out


def decode_attributes(files: DataFrame) -> DataFrame:
    """One row per record that isn't deleted, and one with a ``reason`` per rejected file."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                yield _decode(file_name, content)

    return files.select("file_name", "content").mapInPandas(decode, ATTRIBUTE_SCHEMA)


def read_attributes(files: DataFrame) -> DataFrame:
    """``file_name`` of the shapes, ``record_no``, ``name`` and ``category`` of the complete files."""
    rows = decode_attributes(files).where(F.col("reason").isNull())
    return rows.select(F.regexp_replace("file_name", r"\.dbf\z", ".shp").alias("file_name"), "record_no", "name", "category")


def attribute_rejects(files: DataFrame) -> DataFrame:
    """Files that cannot be used, with the reason: ``file_name, reason``."""
    return decode_attributes(files).where(F.col("reason").isNotNull()).select("file_name", "reason")
