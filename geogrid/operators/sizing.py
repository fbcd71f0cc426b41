"""Joins whose plan follows the measured size of their sides.

A side is broadcast only after measuring it: lookup tables (zones, landmarks) are small
in practice, but nothing in their definition bounds them. Beyond the limits the join stays a
shuffle join, in which ``split_join`` spreads the keys that hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from geogrid.tables import materialize

# Rows and estimated bytes of a side that are safe to ship to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 200_000_000
VALUE_BYTES = 8

# A key is hot if it holds more than this share of all rows, so there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.002
HOT_PARTS = 64


def _fixed_bytes(kind: DataType) -> int:
    return sum(_fixed_bytes(f.dataType) for f in kind) if isinstance(kind, StructType) else VALUE_BYTES


def row_bytes(df: DataFrame) -> Column:
    """Estimated size of a row: texts and arrays by their length, anything else by its type."""
    total = F.lit(0)
    for field in df.schema:
        kind = field.dataType
        total = total + _fixed_bytes(kind)
        if isinstance(kind, (StringType, BinaryType)):
            total = total + F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(kind, ArrayType):
            total = total + F.coalesce(F.array_size(field.name), F.lit(0)) * _fixed_bytes(kind.elementType)
    return total.cast("bigint")


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes (reading stops past the row limit)."""
    n, size = df.limit(max_rows + 1).agg(F.count("*"), F.sum(row_bytes(df))).first()
    return n <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is small, else ``df`` unchanged.

    Measuring is one extra pass over ``df``; use this for sides derived from lookup
    tables, not from the large fact tables.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def split_join(rows: DataFrame, lookup: DataFrame, keys: list[str], share: float = HOT_SHARE) -> DataFrame:
    """Inner shuffle join of ``rows`` with ``lookup`` on ``keys``, with hot keys dealt to ``HOT_PARTS`` tasks.

    The rows of a hot key are told apart by all their columns, and its lookup rows are repeated for every part.
    Streams are joined as they are: what is hot in them isn't known beforehand.
    """
    if rows.isStreaming:
        return rows.join(lookup, keys)
    counts = materialize(rows.groupBy(*keys).agg(F.count("*").alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("_n") > total * share).select(*keys, F.lit(HOT_PARTS).alias("_parts")))
    own = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_parts", F.lit(1))).cast("int")
    rows = rows.join(hot, keys, "left").withColumn("_part", own).drop("_parts")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    lookup = lookup.join(hot, keys, "left").withColumn("_part", every).drop("_parts")
    return rows.join(lookup, [*keys, "_part"]).drop("_part")
