"""Token ids of many texts at once, by a ``tokenizers`` vocabulary that drops white space.

Such a vocabulary (NFC, lower case, white space dropped, a suffix on each piece's last symbol)
encodes every piece of a text by itself: a run of letters, one digit, a run of signs or a
contraction. The texts of a slice lie end to end in one numpy array of code points, in which the
pieces are cut, hashed and looked up together. The library encodes a piece when it is first seen.
A piece found by its hash is compared character by character, so a collision can't change an id.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geogrid.llm.words import once_per_process, ship_file, slices

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, DIGIT, SIGN, SPECIAL = range(5)
# Special strings are kept as one of these, which no text that Spark holds can contain.
SURROGATES = 0xD800

MAX_PIECES = 1 << 18
MAX_PIECE_CHARS = 12 * MAX_PIECES
SLOT_BITS = 20
SLICE_CHARS = 250_000  # the arrays of a slice take some 60 bytes per character

_space = regex.compile(r"\s")
_odd = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower case of every code point."""
    everything = "".join(map(chr, range(SURROGATES))) + "?" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    kind = np.full(0x110000, SIGN, dtype=np.uint8)
    for what, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            kind[run.start() : run.end()] = what
    kind[SURROGATES : 0xE000] = SPECIAL
    lower = np.arange(0x110000, dtype=np.uint32)
    for i, c in enumerate(everything):
        if (small := c.lower()) != c and len(small) == 1:
            lower[i] = ord(small)
    return kind, lower


def id_type(spec: dict) -> str:
    """Numpy's name of the integers that hold a vocabulary's ids: 16 bits where that is enough."""
    largest = max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
    return "<u2" if largest < 1 << 16 else "<u4"


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every stretch, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PieceTable:
    """What is known of pieces: a hash table with their characters and ids, emptied when it is full."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.slots = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        self.n = self.chars_held = self.ids_held = 0
        self.keys = np.zeros(1 << 12, dtype=np.uint64)
        self.at = np.zeros((4, 1 << 12), dtype=np.int32)  # first character, their number, first id, their number
        self.chars = np.zeros(1 << 16, dtype=np.uint32)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, -1 where there is none."""
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        entry = self.slots[slot]
        look = np.flatnonzero((entry >= 0) & (self.keys[entry] != keys))
        while len(look):
            slot[look] = (slot[look] + 1) & ((1 << SLOT_BITS) - 1)
            entry[look] = found = self.slots[slot[look]]
            look = look[(found >= 0) & (self.keys[found] != keys[look])]
        return entry

    @staticmethod
    def _grown(held: np.ndarray, size: int) -> np.ndarray:
        if held.shape[-1] >= size:
            return held
        more = np.zeros((*held.shape[:-1], max(size, 2 * held.shape[-1]) - held.shape[-1]), dtype=held.dtype)
        return np.concatenate([held, more], axis=-1)

    def add(self, keys: np.ndarray, chars: np.ndarray, n_chars: np.ndarray, ids: np.ndarray, n_ids: np.ndarray) -> None:
        """Add distinct new ``keys`` with their characters and ids, end to end."""
        first, self.n = self.n, self.n + len(keys)
        self.keys, self.at = self._grown(self.keys, self.n), self._grown(self.at, self.n)
        self.chars, self.ids = self._grown(self.chars, self.chars_held + len(chars)), self._grown(self.ids, self.ids_held + len(ids))
        self.keys[first : self.n] = keys
        self.at[:, first : self.n] = (self.chars_held + np.cumsum(n_chars) - n_chars, n_chars,
                                      self.ids_held + np.cumsum(n_ids) - n_ids, n_ids)
        self.chars[self.chars_held : self.chars_held + len(chars)] = chars
        self.ids[self.ids_held : self.ids_held + len(ids)] = ids
        self.chars_held += len(chars)
        self.ids_held += len(ids)
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.slots[slot[left]] < 0]
            self.slots[slot[free]] = first + free  # of several for one slot, one gets it
            left = left[self.slots[slot[left]] != first + left]
            slot[left] = (slot[left] + 1) & ((1 << SLOT_BITS) - 1)


class PieceEncoder:
    """Encodes texts as the ``tokenizers`` library does, without added special tokens."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if splits != [PIECES]:
            raise ValueError("this vocabulary cuts texts in another way")
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.stand_in = {s: chr(SURROGATES + i) for i, s in enumerate(self.special)}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        self.byte_symbols = {b: b for b in shown} | {b: 0x100 + i for i, b in enumerate(hidden)} | {ord("\n"): ord("\n")}
        self.special_ids = {self.symbols(c): self.special[s] for s, c in self.stand_in.items()}
        self.kind, self.lower = _character_tables()
        self.table = PieceTable()
        self.id_type = id_type(spec)

    def symbols(self, pieces: str) -> str:
        """Pieces, one a line, with each byte as the character that the vocabulary writes for it."""
        return pieces.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.byte_symbols)

    def library_ids(self, chars: np.ndarray) -> list[list[int]]:
        """Ids of pieces, which ``chars`` holds one a line."""
        tokenize, special = self.model.tokenize, self.special_ids
        return [[special[p]] if p in special else [t.id for t in tokenize(p)]
                for p in self.symbols(chars.tobytes().decode("utf-32-le", "surrogatepass")).split("\n")]

    def _cut(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of every piece of lower-case ``chars``."""
        kind = self.kind[chars]
        begins = np.empty(len(chars), dtype=bool)
        begins[:1] = True
        np.not_equal(kind[1:], kind[:-1], out=begins[1:])
        begins |= (kind == DIGIT) | (kind == SPECIAL)
        quotes = np.flatnonzero((chars == ord("'")) & begins)
        if len(quotes):
            near = np.full((3, len(quotes)), 0, dtype=np.uint32)
            for k in range(3):
                inside = quotes + k + 1 < len(chars)
                near[k, inside] = chars[quotes[inside] + k + 1]
            for ending in CONTRACTIONS:
                here = near[0] == ord(ending[0])
                if len(ending) == 2:
                    here &= near[1] == ord(ending[1])
                places = quotes[here]
                begins[places + 1] = False
                after = places + len(ending) + 1
                begins[after[after < len(chars)]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.r_[starts, len(chars)])
        full = kind[starts] != SPACE
        return starts[full], lengths[full]

    def _learn(self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray) -> None:
        own = chars[_ragged(starts, lengths)]
        lines = np.full(len(own) + len(starts) - 1, ord("\n"), dtype=np.uint32)
        lines[np.arange(len(own)) + np.repeat(np.arange(len(starts)), lengths)] = own
        ids = self.library_ids(lines)
        self.table.add(keys, own, lengths, np.array([*chain.from_iterable(ids)], dtype=np.uint32), np.array([*map(len, ids)]))

    def encode_sections(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, end to end, and how many each has."""
        joined = "\n".join(texts)
        if not joined.isascii():
            joined = joined.replace("İ", "i̇")
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        ends = np.cumsum([len(t) + t.count("İ") + 1 for t in texts])
        chars = self.lower[chars]
        starts, lengths = self._cut(chars)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        places = _ragged(starts, lengths)
        inside = places - np.repeat(starts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()) + 1, _odd))
        first = np.cumsum(lengths) - lengths
        own = chars[places]
        keys = np.add.reduceat((own + np.uint64(0x51ED27)) * powers[inside], first)
        keys = (keys ^ (keys >> np.uint64(31))) * MIX
        table = self.table
        if table.n > MAX_PIECES or table.chars_held > MAX_PIECE_CHARS:
            table.clear()
        entry = table.find(keys)
        new = np.flatnonzero(entry < 0)
        if len(new):
            some, at = np.unique(keys[new], return_index=True)
            self._learn(chars, starts[new[at]], lengths[new[at]], some)
            entry[new] = table.find(keys[new])
        first_char, n_chars, first_id, n_ids = (row[entry] for row in table.at)
        same = n_chars == lengths
        reach = np.repeat(np.where(same, first_char, 0), lengths) + inside
        same &= np.logical_and.reduceat(table.chars[np.minimum(reach, table.chars_held - 1)] == own, first)
        ids = table.ids[_ragged(first_id.astype(np.int64), n_ids)]
        counts = n_ids.astype(np.int64)
        if not same.all():  # two pieces of one hash
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(~same):
                parts[i] = np.array(self.library_ids(chars[starts[i] : starts[i] + lengths[i]])[0], dtype=np.uint32)
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        before = np.r_[0, np.cumsum(counts)]
        return ids, np.diff(before[np.r_[0, np.searchsorted(starts, ends)]])

    def sections(self, text: str) -> Iterator[str]:
        """``text``, normalised, in parts that end where white space begins."""
        if "<" in text:
            text = self.special_pattern.sub(lambda m: self.stand_in[m[0]], text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        at = 0
        while len(text) - at > SLICE_CHARS and (gap := _space.search(text, at + SLICE_CHARS)):
            yield text[at : gap.start()]
            at = gap.start()
        yield text[at:]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for null."""
        for part in slices(texts, SLICE_CHARS):
            if len(part) == 1:  # perhaps a very long one
                yield np.concatenate([self.encode_sections([s])[0] for s in self.sections(part[0])])
            else:
                ids, counts = self.encode_sections(["".join(self.sections(t)) for t in part])
                yield from np.split(ids, np.cumsum(counts)[:-1])


def stored_type(tokenizer_path: str) -> str:
    """The ``id_type`` of a vocabulary file."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return id_type(json.load(f))


def text_ids(spark: SparkSession, text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Ids of ``text`` and then ``end_id``, as the bytes of integers of ``stored_type``."""
    vocabulary = ship_file(spark, tokenizer_path)
    key = ("piece_ids", hashlib.sha256(vocabulary.value.encode()).hexdigest())

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = once_per_process(key, lambda: PieceEncoder(vocabulary.value))
        for texts in batches:
            yield pd.Series([np.append(ids, end_id).astype(encoder.id_type).tobytes() for ids in encoder.encode(texts)], dtype="object")

    return encode(text)
