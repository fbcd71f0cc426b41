"""Token ids in compressed files, by a static range asymmetric numeral system.

One pass counts how often each id occurs in the whole corpus; the resulting table is shared by
all files. Documents are then laid out in ascending order of their ids, and every file is a
series of blocks of whole documents. A block deals its ids to interleaved lanes, which numpy
encodes side by side, and keeps the lanes' final states as its checkpoint and a checksum of its
bytes. Any block can therefore be read alone, by any task, and a damaged one is noticed.

The files are Parquet datasets (``blocks`` and ``frequencies`` below one folder), so they are
written and read by Spark on whatever store the folder is on, and a lost executor's part is
written again.

Defined results: a null or empty text has only the end id; repeated ``doc_id`` values follow
each other in no fixed order; an empty table gives an empty file set.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geogrid.llm import piece_ids
from geogrid.llm.words import tokenizer_file
from geogrid.tables import fresh_path, read_table

PRECISION = 20  # frequencies add up to 2**PRECISION
LOW = np.uint64(1 << 31)  # lane states stay between LOW and LOW * 2**32
WORD = np.uint64(32)
MAX_LANES = 2048
LANE_IDS = 128  # ids per lane, at least, so that the checkpoint stays a small part of a block
BLOCK_IDS = 1 << 18
FILE_IDS = 1 << 26
END_ID = 2

BLOCK_SCHEMA = """file_no int, block_no int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>,
                  states binary, payload binary, checksum long"""


class RangeCoder:
    """Encodes id arrays under a fixed table of id frequencies."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        """``ids``: the distinct ids that occur; ``counts``: how often each does."""
        self.ids = np.asarray(ids, dtype=np.int64)
        spare = (1 << PRECISION) - len(self.ids)
        if spare < 0:
            raise ValueError(f"more than {1 << PRECISION} distinct ids")
        total = max(int(np.sum(counts)), 1)
        shares = 1 + np.floor(np.asarray(counts, dtype=np.float64) * (spare / total)).astype(np.int64)
        self.common = int(np.argmax(shares)) if len(shares) else 0
        if len(shares):
            shares[self.common] += (1 << PRECISION) - shares.sum()
        self.share = shares.astype(np.uint64)
        self.below = (np.cumsum(shares) - shares).astype(np.uint64)
        self.symbol_at = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
        self.index = np.full(int(self.ids.max()) + 1 if len(self.ids) else 1, -1, dtype=np.int64)
        self.index[self.ids] = np.arange(len(self.ids))

    @staticmethod
    def lanes(n: int) -> int:
        return min(MAX_LANES, max(1, n // LANE_IDS))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The lanes' final states and the 32-bit words they shed, in reading order."""
        lanes = self.lanes(len(ids))
        steps = -(-len(ids) // lanes)
        symbols = np.full(steps * lanes, self.common, dtype=np.int64)
        symbols[: len(ids)] = self.index[ids]
        share = self.share[symbols].reshape(steps, lanes)
        below = self.below[symbols].reshape(steps, lanes)
        limit = share << np.uint64(63 - PRECISION)
        state = np.full(lanes, LOW, dtype=np.uint64)
        shed = []
        for step in range(steps - 1, -1, -1):
            full = state >= limit[step]
            if full.any():
                shed.append(state[full].astype("<u4"))  # keeps the low 32 bits
                state[full] >>= WORD
            times = state // share[step]
            state = (times << np.uint64(PRECISION)) + (state - times * share[step]) + below[step]
        return state.astype("<u8").tobytes(), b"".join(s.tobytes() for s in reversed(shed))

    def decode(self, states: bytes, payload: bytes, n: int) -> np.ndarray:
        state = np.frombuffer(states, dtype="<u8").astype(np.uint64)
        words = np.frombuffer(payload, dtype="<u4").astype(np.uint64)
        lanes = len(state)
        steps = -(-n // lanes)
        out = np.empty((steps, lanes), dtype=np.int32)
        slots = np.uint64((1 << PRECISION) - 1)
        at = 0
        for step in range(steps):
            slot = state & slots
            symbol = self.symbol_at[slot]
            out[step] = symbol
            state = self.share[symbol] * (state >> np.uint64(PRECISION)) + slot - self.below[symbol]
            low = np.flatnonzero(state < LOW)
            if len(low):
                state[low] = (state[low] << WORD) | words[at : at + len(low)]
                at += len(low)
        return self.ids[out.ravel()[:n]]


def id_frequencies(encoded: DataFrame, stored: str) -> DataFrame:
    """How often each id occurs: one row per id, summed within tasks before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype=stored), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "count": total[seen]})

    return encoded.select("ids").mapInPandas(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(encoded: DataFrame, path: str, stored: str) -> None:
    """Write ``encoded`` (doc_id, ids as the bytes of integers of numpy's type ``stored``) as token files below ``path``."""
    spark = encoded.sparkSession
    width = np.dtype(stored).itemsize
    encoded.select("doc_id", "ids").write.option("compression", "zstd").parquet(f"{path}/ids")
    encoded = spark.read.parquet(f"{path}/ids")
    id_frequencies(encoded, stored).write.parquet(f"{path}/frequencies")
    table = spark.read.parquet(f"{path}/frequencies").toPandas()  # at most one row per vocabulary entry
    shared = spark.sparkContext.broadcast((table["id"].to_numpy(np.int64), table["count"].to_numpy(np.int64)))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = RangeCoder(*shared.value)
        file_no = TaskContext.get().partitionId()
        docs: list[tuple[int, bytes]] = []
        held, block_no, first = 0, 0, 0

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(d[1] for d in docs), dtype=stored)
            states, payload = coder.encode(ids)
            row = (file_no, block_no, first, len(ids), [d[0] for d in docs], [len(d[1]) // width for d in docs],
                   states, payload, zlib.crc32(payload, zlib.crc32(states)))
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(",")])

        for batch in batches:
            for doc in zip(batch["doc_id"].tolist(), batch["ids"]):
                docs.append(doc)
                held += len(doc[1]) // width
                if held >= BLOCK_IDS:
                    yield block()
                    first, block_no = first + held, block_no + 1
                    docs, held = [], 0
        if docs:
            yield block()

    total = int(table["count"].sum())
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // FILE_IDS)
    ordered = encoded.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it in all files) and its ids as bytes."""
    table = spark.read.parquet(f"{path}/frequencies").toPandas()
    shared = spark.sparkContext.broadcast((table["id"].to_numpy(np.int64), table["count"].to_numpy(np.int64)))
    stored = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    files = stored.groupBy("file_no").agg(F.sum("n_ids").alias("file_ids")).select(
        "file_no", F.coalesce(F.sum("file_ids").over(before), F.lit(0)).alias("file_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = RangeCoder(*shared.value)
        for batch in batches:
            for b in batch.itertuples():
                if zlib.crc32(b.payload, zlib.crc32(b.states)) != b.checksum:
                    raise ValueError(f"block {b.block_no} of token file {b.file_no} is damaged")
                ids = coder.decode(b.states, b.payload, b.n_ids).astype("<u4")
                ends = np.cumsum(b.lengths)
                starts = ends - b.lengths
                yield pd.DataFrame({"doc_id": b.doc_ids, "start": b.file_start + b.first_id + starts,
                                    "ids": [ids[i:j].tobytes() for i, j in zip(starts, ends)]})

    return stored.join(F.broadcast(files), "file_no").mapInPandas(documents, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    path = fresh_path(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    tokenizer_path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    ids = piece_ids.text_ids(spark, F.col("text"), tokenizer_path, END_ID)
    write_token_files(docs.select("doc_id", ids.alias("ids")), path, piece_ids.stored_type(tokenizer_path))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
