"""Hashes of words and of five-word shingles, computed for many texts at once in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
PIECE_BYTES = 1 << 19
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_random = np.random.default_rng(20240101)
_code = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_code[0x41:0x5B] = _code[0x61:0x7B]  # A-Z count as a-z
_space = np.isin(np.arange(256), SPACES)
_factor = [_random.integers(1, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2 * WORDS)]
_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> list[np.ndarray]:
    """``n`` powers of the base and of its inverse modulo 2**64."""
    return [np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, dtype=np.uint64)]) for base in (_BASE, pow(_BASE, -1, 1 << 64))]


_powers = _power_tables(PIECE_BYTES + 4096)


def _piece_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in ``data``."""
    gap = np.r_[True, _space[data], True]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers if len(data) < len(_powers[0]) else _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_code[data] * up[: len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and how many words each text has."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join(encoded), dtype=np.uint8)
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and not _space[data[end]]:  # to the next gap between words
            end += 1
        h, s = _piece_hashes(data[at:end])
        hashes.append(h)
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), begins))


def shingle_rows(words: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order.

    A text of fewer than five words has its whole sequence as one shingle, one without words
    has none.
    """
    ends = np.cumsum(counts)
    if len(words) >= WORDS:
        n = len(words) - WORDS + 1
        combined = np.zeros(n, dtype=np.uint64)
        for k in range(WORDS):
            combined += words[k : k + n] * _factor[k]
        combined = _mixed(combined)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        size = end - start
        if size >= WORDS:
            yield np.unique(combined[start : end - WORDS + 1])
        elif size:
            whole = sum((words[start + k : start + k + 1] * _factor[WORDS + k] for k in range(size)), np.zeros(1, np.uint64))
            yield _mixed(whole + np.uint64(size))
        else:
            yield np.zeros(0, dtype=np.uint64)
