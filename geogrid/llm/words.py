"""Per-process memory of what was computed for a word, shared by the text operators.

Corpora repeat their words, so the operators compute a value once per distinct stretch of
text between white space and look it up afterwards. The memory holds two generations, each of a bounded
number of words and characters: a full one ages, and words that it lost are only those not seen since.
Scripts that put no space between words make long ones, so their characters count too. Beside that
a worker holds the words of one slice of texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import SparkSession

SLICE_CHARS = 1_000_000
MAX_ENTRIES = 125_000
MAX_CHARS = 10 * MAX_ENTRIES

# Python's split() also splits at these four, which are no white space in Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts (null as empty) in order, in lists of about ``chars`` characters.

    A longer text makes a list of its own, so working memory follows the longest text and
    not the number of rows in a batch.
    """
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


class Memory:
    """Values of words, computed for all missing words of a slice together."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], max_entries: int = MAX_ENTRIES):
        self.compute = compute
        self.max_entries = max_entries
        self.values: dict[str, Any] = {}
        self.older: dict[str, Any] = {}
        self.chars = 0

    def learn(self, words: set[str]) -> Callable[[str], Any]:
        """A lookup that knows all of ``words``."""
        if len(self.values) > self.max_entries or self.chars > MAX_CHARS:
            self.older = self.values if self.chars <= 2 * MAX_CHARS else {}
            self.values, self.chars = {}, 0
        missing = words.difference(self.values)
        self.chars += sum(map(len, missing))
        if missing and self.older:
            self.values.update((w, self.older[w]) for w in missing if w in self.older)
            missing = missing.difference(self.values)
        if missing:
            missing = list(missing)
            self.values.update(zip(missing, self.compute(missing)))
        return self.values.__getitem__


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_file(spark: SparkSession, path: str):
    """Broadcast the text of a vocabulary file (a few MB, whatever the corpus holds)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


_built: dict[tuple, Any] = {}


def once_per_process(key: tuple, build: Callable[[], Any]) -> Any:
    """``build()``, kept for later batches and tasks of this worker process."""
    if key not in _built:
        _built[key] = build()
    return _built[key]
