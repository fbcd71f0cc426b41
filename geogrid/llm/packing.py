"""Packing documents into training sequences of one length, by the sum-of-squares rule.

A document's token ids and an end id are kept together; only one that is longer than a sequence is cut.
Pieces that fill a sequence are one. The others are dealt at random to groups of about
``GROUP_SEQUENCES`` sequences, so tasks pack them side by side, and each group is packed from its
longest piece to its shortest: among the open sequences with room, a piece goes where the squared
numbers of open sequences per remaining gap then add up to least. That keeps gaps of many
sizes open, which the short pieces fill at the end. A new sequence is begun only when no open one has room.

Defined results: a null or empty text is its end id alone; repeated rows are packed each; a null
``doc_id`` stays null; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from geogrid.llm import piece_ids
from geogrid.llm.words import tokenizer_file
from geogrid.tables import fresh_path, read_table

CAPACITY = 4096
GROUP_SEQUENCES = 2048
END_ID = 1


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; ``lengths`` are from 1 to ``capacity``."""
    sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]  # the open sequences
    number = np.zeros(capacity + 1, dtype=np.int64)  # how many there are per gap
    begun = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        # What the sum grows by, halved and less one, if a gap of length, length + 1, ... gets the piece.
        growth = number[: capacity + 1 - length] - number[length:]
        growth = np.where(number[length:] > 0, growth, np.iinfo(np.int64).max)
        gap = length + int(growth.argmin())
        if number[gap]:
            number[gap] -= 1
            sequence[i] = with_gap[gap].pop()
        else:
            gap = capacity
            sequence[i] = begun
            begun += 1
        offset[i] = capacity - gap
        if gap > length:  # full sequences aren't open
            number[gap - length] += 1
            with_gap[gap - length].append(int(sequence[i]))
    return sequence, offset


def cut(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document, in pieces of at most ``capacity`` ids."""
    ids = piece_ids.text_ids(docs.sparkSession, F.col("text"), tokenizer_path, end_id)
    width = np.dtype(piece_ids.stored_type(tokenizer_path)).itemsize
    whole = docs.select("doc_id", ids.alias("whole")).withColumn("n", F.expr(f"octet_length(whole) div {width}"))
    part = lambda start: F.struct(start.alias("start"), F.substring("whole", (start * width + 1).cast("int"), F.lit(capacity * width)).alias("ids"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(capacity).cast("long"))
    pieces = whole.select("doc_id", F.posexplode(F.transform(starts, part)).alias("piece", "part"))
    return pieces.select("doc_id", "piece", "part.start", F.expr(f"octet_length(part.ids) div {width}").alias("length"), "part.ids")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (length, and any other columns) with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` is read twice, so it should be a stored table.
    """
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    full = numbered.where(F.col("length") == capacity).withColumns(
        {"sequence_id": F.col("_row").bitwiseOR(F.lit(1 << 62)), "offset": F.lit(0).cast("long")}).drop("_row")
    rest = numbered.where(F.col("length") < capacity)
    total = pieces.where(F.col("length") < capacity).agg(F.sum("length")).first()[0] or 0
    groups = -(-total // (capacity * GROUP_SEQUENCES)) or 1

    def place(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        first = int(group["_group"].iloc[0]) << 32
        return group.drop(columns="_group").assign(sequence_id=first + sequence, offset=offset)

    dealt = rest.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).drop("_row")
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return full.unionByName(dealt.groupBy("_group").applyInPandas(place, schema))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the pieces of each sequence, joined in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def id_checksum(ids: Column, stored: str) -> Column:
    """CRC-32 of ids as little-endian 32-bit integers."""

    @F.pandas_udf("long")
    def checksum(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([zlib.crc32(np.frombuffer(row, dtype=stored).astype("<u4")) for row in rows], dtype="int64")

    return checksum(ids)


def document_packing(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: place and checksum of every piece."""
    tokenizer_path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    path = fresh_path(spark, "pieces")
    cut(read_table(spark, tables_dir, "documents"), tokenizer_path).write.option("compression", "zstd").parquet(path)
    packed = pack(spark.read.parquet(path))
    checksum = id_checksum(F.col("ids"), piece_ids.stored_type(tokenizer_path))
    return packed.select("doc_id", "piece", "start", "length", checksum.alias("ids_crc32"), "sequence_id", "offset")
