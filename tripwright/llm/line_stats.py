"""Counts over texts and their lines that quality rules and classifiers use."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from tripwright.llm.texts import Texts, covered, mix64, span_hashes


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOL = _table(b"#*$%&|<>")
UPPER = _table(bytes(range(0x41, 0x5B)))
LOWER = _table(bytes(range(0x61, 0x7B)))
DIGIT = _table(b"0123456789")
STOP = _table(b".,;:?")
SHOUT = _table(b"!")
# The first byte of each UTF-8 character, white space left out.
WORD_CHARACTER = ~_table(bytes(range(0x80, 0xC0)) + b"\t\n\x0b\x0c\r ")


class LineStats:
    """Per text and per line counts; a line ends at ``\\n`` or where its text ends."""

    def __init__(self, texts: Texts):
        self.texts = texts
        data, ends = texts.data, texts.ends
        breaks = np.flatnonzero(data == 0x0A)
        starts = np.concatenate([ends[:-1], breaks + 1])
        text = np.concatenate([np.arange(len(texts)), np.searchsorted(ends, breaks, "right") - 1])
        order = np.lexsort((starts, text))
        self.start, self.text = starts[order], text[order]
        last = np.diff(self.text, append=-1) != 0
        self.end = np.where(last, ends[self.text + 1], np.concatenate([self.start[1:] - 1, [0]]))
        self.first_line = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.first_word = np.searchsorted(texts.word_starts, self.start)
        self.n_words = np.searchsorted(texts.word_starts, self.end) - self.first_word

    def per_line(self, kind: np.ndarray) -> np.ndarray:
        """How many bytes of a kind (a table over byte values) each line has."""
        at = np.flatnonzero(kind[self.texts.data])
        return np.searchsorted(at, self.end) - np.searchsorted(at, self.start)

    def per_text(self, lines: np.ndarray) -> np.ndarray:
        """Sums of a line's value over each text."""
        return np.bincount(self.text, lines, minlength=len(self.texts))

    def _seen(self, text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For (text, hash) pairs: whether the pair came before, and how often it comes."""
        keys = mix64(hashes ^ mix64(text.astype(np.uint64) + np.uint64(1)))
        _, first, entry, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        return first[entry] != np.arange(len(keys)), count[entry]

    @cached_property
    def repeats_line(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        again = np.zeros(len(self.start), bool)
        full = np.flatnonzero(self.n_words > 0)
        again[full] = self._seen(self.text[full], span_hashes(self.texts.data, self.start[full], self.end[full]))[0]
        return again

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """Words inside 8-word windows that their text has twice or more."""
        starts, hashes = self.texts.word_windows(self.texts.word_hashes(), 8)
        often = self._seen(self.texts.text_of_word[starts], hashes)[1] > 1
        return covered(starts[often], 8, len(self.texts.word_starts))

    def words_per_line(self, words: np.ndarray) -> np.ndarray:
        """How many of the marked words each line has."""
        total = np.concatenate([[0], np.cumsum(words)])
        return total[self.first_word + self.n_words] - total[self.first_word]
