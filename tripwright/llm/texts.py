"""Measures over many UTF-8 texts at once: words, word hashes and hashes of windows.

A batch of texts is one byte array with offsets, as Arrow holds it, so every step is
a numpy pass over the batch instead of a Python loop over words.

Windows are hashed with a polynomial over the symbols' random 64-bit codes, modulo
2**64: one running sum gives the hash of every window, whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are separated by the six ASCII white-space bytes.
_SPACE = np.zeros(256, bool)
_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

# Symbols handled at a time; keeps the running sums inside the processor's cache.
_SECTION = 1 << 15


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    out = np.full(_SECTION + 1, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15
_POWER, _UNPOWER = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
_CODE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODE = _CODE.copy()
_LOWER_CODE[0x41:0x5B] = _CODE[0x61:0x7B]


def _running(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _POWER[: len(codes)], out=out[1:])
    return out


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """The hash of every window of ``length`` consecutive symbols (bytes, or 64-bit word hashes)."""
    count = len(symbols) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, step = np.empty(count, np.uint64), _SECTION - length
    for at in range(0, count, step):
        part = symbols[at : at + step + length - 1]
        sums = _running(_CODE[part] if part.dtype == np.uint8 else part)
        n = len(part) - length + 1
        out[at : at + n] = mix64((sums[length:] - sums[:-length]) * _UNPOWER[:n])
    return out


class Texts:
    """A run of texts: ``data`` holds their bytes, text i being ``data[ends[i]:ends[i + 1]]``."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.ends = data, ends

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """The texts of an Arrow string or binary column; null counts as empty."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = pc.fill_null(column, b"")
        _, ends, data = column.buffers()
        ends = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(data[ends[0] : ends[-1]], ends - ends[0])

    def __len__(self) -> int:
        return len(self.ends) - 1

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        space = _SPACE[self.data]
        full = self.ends[1:] > self.ends[:-1]
        before, after = np.empty_like(space), np.empty_like(space)
        before[1:], after[:-1] = space[:-1], space[1:]
        before[self.ends[:-1][full]] = True
        after[self.ends[1:][full] - 1] = True
        return np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1

    @property
    def word_starts(self) -> np.ndarray:
        return self._bounds[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._bounds[1]

    @cached_property
    def first_word(self) -> np.ndarray:
        """Text i has the words ``first_word[i]`` up to, not including, ``first_word[i + 1]``."""
        return np.searchsorted(self.word_starts, self.ends)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
        return span_hashes(self.data, self.word_starts, self.word_ends, fold_case)

    def word_windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of all windows of ``length`` words that lie in one text."""
        out = window_hashes(hashes, length)
        inside = self.first_word[1:][self.text_of_word[: len(out)]] - length >= np.arange(len(out))
        starts = np.flatnonzero(inside)
        return starts, out[starts]

    def bytes_of(self, i: int) -> memoryview:
        return memoryview(self.data[self.ends[i] : self.ends[i + 1]])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of ascending, disjoint byte spans; equal bytes have equal hashes in every batch."""
    code = _LOWER_CODE if fold_case else _CODE
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + _SECTION, "right"))
        if to == at:  # one span longer than a section
            raw = data[base : ends[at]].tobytes()
            raw = raw.lower() if fold_case else raw
            out[at] = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little")
            at += 1
            continue
        sums = _running(code[data[base : ends[to - 1]]])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix64((sums[e] - sums[s]) * _UNPOWER[s] + (e - s).astype(np.uint64))
        at = to
    return out


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a window of ``length`` that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=total + 1) - np.bincount(starts + length, minlength=total + 1)
    return np.cumsum(change[:total]) > 0


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``max_bytes`` of text; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(lengths, dtype=np.int64), 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to
