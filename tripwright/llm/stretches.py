"""Stretches of text that a tokenizer encodes alike wherever they stand, and what is known of them.

A stretch begins at a single space before a visible character.  No token reaches across
such a place in tokenizers that cut text before it is merged (byte-level ones begin a new
match there) or that have no piece with a space inside.  So a text's tokens are its
stretches' tokens in turn, and each distinct stretch needs to be encoded once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tripwright.llm.texts import Texts

# First bytes of characters that are surely no white space.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = VISIBLE[0xC3:] = True
VISIBLE[[0xE1, 0xE2, 0xE3]] = False


def stretches(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the stretches of all texts begin and end, and the first stretch of each text."""
    data, firsts = texts.data, texts.ends[:-1][np.diff(texts.ends) > 0]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    begins = np.zeros(len(data), bool)
    space = data == 0x20
    begins[1:-1] = space[1:-1] & ~space[:-2] & VISIBLE[data[2:]]
    last = texts.ends[1:][np.diff(texts.ends) > 0] - 1
    begins[last] = False  # what follows belongs to another text
    begins[firsts] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, texts.ends)


class Memo:
    """Numbers distinct hashes in the order in which they are learnt."""

    def __init__(self) -> None:
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.known)

    def numbers(self, hashes: np.ndarray, learn: Callable[[np.ndarray], None]) -> np.ndarray:
        """The number of each hash; ``learn`` first gets the positions of those not seen before, in order."""
        distinct, first, entry = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            learn(first[new])
            fresh = np.arange(len(self), len(self) + new.sum())
            self.known, self.number = np.insert(self.known, at[new], distinct[new]), np.insert(self.number, at[new], fresh)
            at = np.searchsorted(self.known, distinct)
        return self.number[at][entry]
