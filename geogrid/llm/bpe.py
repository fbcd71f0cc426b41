"""Byte-level BPE encoding and decoding.

A word's bytes form a doubly linked list of symbols, and a priority queue holds the pairs that
the vocabulary can join, by merge rank and then position. Popping a pair joins it, unlinks its
right half and queues the two new neighbouring pairs; entries whose symbols have changed since
they were queued are stale and skipped. Decoding concatenates the vocabulary's strings.

The vocabulary is a ``tokenizers`` JSON file of the byte-level kind. Special strings in a text
become their own ids, as that library reads them by default, and decode to themselves.

Defined results: a null or empty text has an empty id list; a null id list decodes to an empty
text; bytes that are no valid UTF-8 decode to U+FFFD; repeated rows are encoded each; other
columns pass through untouched.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.llm.token_counts import byte_symbols
from geogrid.llm.words import Memory, once_per_process, ship_file, slices, tokenizer_file
from geogrid.tables import read_table

# Where byte-level vocabularies cut a text: contractions, words, numbers, signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder:
    """Encodes texts to ids and back."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.first = [vocab[s] for s in symbols]
        self.joins = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(PIECES)
        self.piece_memory = Memory(lambda words: map(self.piece_ids, words))
        self.chunk_memory = Memory(lambda chunks: self.chunk_ids(chunks))
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in vocab.items()}
        self.strings |= {i: s.encode() for s, i in self.special.items()}

    def piece_ids(self, piece: str) -> bytes:
        """Ids of one piece, as little-endian 32-bit integers."""
        symbol = [self.first[b] for b in piece.encode()]
        n = len(symbol)
        if n > 1:
            after, before = list(range(1, n + 1)), list(range(-1, n - 1))
            join = self.joins.get
            queue = [(m[0], i, m[1], pair) for i, pair in enumerate(zip(symbol, symbol[1:])) if (m := join(pair))]
            heapify(queue)
            while queue:
                _, i, joined, pair = heappop(queue)
                right = after[i]
                if symbol[i] != pair[0] or right >= n or symbol[right] != pair[1]:
                    continue  # stale: one half was joined to something else meanwhile
                symbol[i], symbol[right] = joined, -1
                right = after[i] = after[right]
                if right < n:
                    before[right] = i
                    pair = joined, symbol[right]
                    if m := join(pair):
                        heappush(queue, (m[0], i, m[1], pair))
                left = before[i]
                if left >= 0:
                    pair = symbol[left], joined
                    if m := join(pair):
                        heappush(queue, (m[0], left, m[1], pair))
            symbol = [s for s in symbol if s >= 0]
        return np.array(symbol, dtype="<i4").tobytes()

    def text_ids(self, text: str) -> bytes:
        """Ids of a text without special strings."""
        pieces = self.pieces.findall(text)
        return b"".join(map(self.piece_memory.learn(set(pieces)), pieces))

    def chunk_ids(self, chunks: list[str]) -> Iterator[bytes | None]:
        """Ids of stretches between single spaces, each with the space before it.

        A space between two other characters always begins a piece, so such stretches
        can be encoded apart; None marks those where more white space meets the space.
        """
        cut = [self.pieces.findall(" " + c) if c and not (c[0].isspace() or c[-1].isspace()) else None for c in chunks]
        of = self.piece_memory.learn({p for pieces in cut if pieces for p in pieces})
        return (None if pieces is None else b"".join(map(of, pieces)) for pieces in cut)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        chunks = [t.split(" ") for t in texts]
        of = self.chunk_memory.learn({c for parts in chunks for c in parts[1:]})
        out = []
        for text, parts in zip(texts, chunks):
            head = parts[0]
            ids = list(map(of, parts[1:]))
            if "<|" in text and self.special_pattern.search(text):
                found = (np.array([self.special[p]], dtype="<i4").tobytes() if p in self.special else self.text_ids(p)
                         for p in self.special_pattern.split(text))
                whole = b"".join(found)
            elif None in ids or (ids and (not head or head[-1].isspace())):
                whole = self.text_ids(text)
            else:
                whole = b"".join([self.text_ids(head), *ids])
            out.append(np.frombuffer(whole, dtype="<i4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _encoder(vocabulary, key: str) -> Encoder:
    return once_per_process(("bpe", key), lambda: Encoder(vocabulary.value))


def codec(spark: SparkSession, tokenizer_path: str):
    """Two column functions for one vocabulary: text to array<int>, and back to text."""
    vocabulary = ship_file(spark, tokenizer_path)
    key = hashlib.sha256(vocabulary.value.encode()).hexdigest()

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary, key)
        for texts in batches:
            for part in slices(texts):
                yield pd.Series(encoder.encode(part), dtype="object")

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary, key)
        for rows in batches:
            yield pd.Series(["" if ids is None else encoder.decode(ids) for ids in rows], dtype="object")

    return encode, decode


def with_round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the ids of its texts and the text that they decode to, from one pass in Python."""
    vocabulary = ship_file(docs.sparkSession, tokenizer_path)
    key = hashlib.sha256(vocabulary.value.encode()).hexdigest()

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary, key)
        for texts in batches:
            for part in slices(texts):
                ids = encoder.encode(part)
                yield pd.DataFrame({"ids": ids, "decoded": pd.Series(map(encoder.decode, ids), dtype="object")})

    return docs.withColumn("_coded", both(F.col(text))).select("*", "_coded.*").drop("_coded")


def digests(encoded: DataFrame) -> DataFrame:
    """Per document, the number of its ids and digests of ids and decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_round_trips(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document, to prove a corpus survives its vocabulary."""
    path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return digests(with_round_trip(docs, path))
