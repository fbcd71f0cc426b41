"""Token counts by rank-synchronous merging of ragged arrays.

A BPE vocabulary joins, again and again, the adjacent pair of lowest rank in a word. Here the
words of many texts lie end to end in one numpy array, and each round joins the lowest-rank
pair of every word at once; a word leaves the array when none of its pairs can be joined. What
is left of a word is its number of tokens, so no token list is ever built.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: NFC, lower case, white
space dropped, byte-level symbols with a suffix on each word's last one. Special strings in a
text count as one token each, as that library reads them by default.

Defined results: a null or empty text has 0 tokens; repeated rows are counted each; other
columns pass through untouched.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.llm.words import SEPARATORS, Memory, once_per_process, ship_file, slices, tokenizer_file
from geogrid.tables import read_table

MAX_TOKENS = 2048


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def lower(text: str) -> str:
    """Lower case character by character: a final sigma is written as any other."""
    return text.replace("Σ", "σ").lower()


class WordSplitter:
    """Cuts words, which hold no white space, into the pieces that the vocabulary encodes apart."""

    def __init__(self, spec: dict):
        self.special = {t["content"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"] + r"|\n")

    def pieces(self, words: list[str]) -> list[list[str]]:
        """The normalised pieces of each word; a special string is a piece of its own."""
        text = "\n".join(words)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        out: list[list[str]] = [[]]
        for piece in self.split.findall(lower(text)):
            if piece == "\n":
                out.append([])
            else:
                out[-1].append(piece)
        for i, word in enumerate(words):
            if "<" in word and self.special_pattern.search(word):
                parts = [p for p in self.special_pattern.split(word) if p]
                out[i] = [piece for p in parts for piece in ([p] if p in self.special else self.pieces([p])[0])]
        return out


class WordCounter:
    """Counts the tokens of words, which hold no white space."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.splitter = WordSplitter(spec)
        self.memory = Memory(self.piece_counts)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.size = len(vocab)
        self.inner = np.array([vocab[s] for s in byte_symbols()], dtype=np.int64)
        self.last = np.array([vocab[s + end] for s in byte_symbols()], dtype=np.int64)
        pairs = np.array([(vocab[a] * self.size + vocab[b], vocab[a + b]) for a, b in model["merges"]])
        order = np.argsort(pairs[:, 0], kind="stable")
        self.keys = pairs[order, 0]
        self.ranks = order.astype(np.int64)  # the position in the merge list is the rank
        self.joined = pairs[order, 1]
        self.never = len(order)

    def counts(self, words: list[str]) -> list[int]:
        """Number of tokens of each of ``words``."""
        pieces = self.splitter.pieces(words)
        of = self.memory.learn(set().union(*pieces))
        return [sum(map(of, p)) for p in pieces]

    def piece_counts(self, pieces: list[str]) -> list[int]:
        lengths = self.merged_lengths([p.encode() for p in pieces]).tolist()
        return [1 if p in self.splitter.special else n for p, n in zip(pieces, lengths)]

    def merged_lengths(self, parts: list[bytes]) -> np.ndarray:
        """Symbols that survive in each non-empty part once no pair can be joined."""
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        result = lengths.copy()
        alive = np.flatnonzero(lengths > 1)
        keep = np.repeat(lengths > 1, lengths)
        symbols, lengths = symbols[keep], lengths[lengths > 1]
        while len(alive):
            starts = np.cumsum(lengths) - lengths
            key = np.full(len(symbols), -1, dtype=np.int64)
            key[:-1] = symbols[:-1] * self.size + symbols[1:]
            key[starts + lengths - 1] = -1  # a pair doesn't reach into the next word
            at = np.minimum(np.searchsorted(self.keys, key), self.never - 1)
            known = self.keys[at] == key
            rank = np.where(known, self.ranks[at], self.never)
            lowest = np.minimum.reduceat(rank, starts)
            chosen = np.flatnonzero((rank == np.repeat(lowest, lengths)) & known)
            if len(chosen) > 1:  # of overlapping pairs, as in "aaa", every second one, from the left
                fresh = np.r_[True, np.diff(chosen) != 1]
                run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
                chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = self.joined[at[chosen]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[chosen + 1] = False
            lengths = np.add.reduceat(stay.astype(np.int64), starts)
            result[alive] = lengths
            going = (lowest < self.never) & (lengths > 1)
            stay &= np.repeat(going, np.diff(np.r_[starts, len(symbols)]))
            symbols, lengths, alive = symbols[stay], lengths[going], alive[going]
        return result


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of ``text`` as a long; null texts have 0."""
    vocabulary = ship_file(spark, tokenizer_path)
    key = ("token_count", hashlib.sha256(vocabulary.value.encode()).hexdigest())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = once_per_process(key, lambda: Memory(WordCounter(vocabulary.value).counts))
        for texts in batches:
            for part in slices(texts):
                words = [text_words(t) for t in part]
                of = memory.learn(set().union(*words))
                yield pd.Series([sum(map(of, w)) for w in words], dtype="int64")

    return count(text)


def text_words(text: str) -> list[str]:
    """The stretches of ``text`` between Unicode white space."""
    if any(c in text for c in SEPARATORS):
        return regex.split(r"[^\S\x1c-\x1f]+", text)
    return text.split()


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 2048 tokens."""
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
