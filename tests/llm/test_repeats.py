"""Repeated passages and substrings against a brute-force search over small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tripwright.llm.passages import remove_repeated_passages
from tripwright.llm.substrings import remove_repeated_substrings
from tripwright.llm.suffix_sort import sort_suffixes


def small_rows() -> list[tuple]:
    """Made-up texts that share passages, with nulls, copies, long runs and a repeated id."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7)))
    shared = [" ".join(word() for _ in range(rnd.randint(15, 60))) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rnd.randint(0, 40))) for _ in range(3)]
        parts.insert(rnd.randint(0, 3), rnd.choice(shared))
        if i % 3 == 0:
            parts.append(rnd.choice(shared)[: rnd.randint(30, 200)])
        rows.append((rnd.randint(0, 10**6), rnd.choice([" ", "\n", " \t"]).join(parts)))
    rows += [(2000001, rows[3][1]), (-5, rows[4][1]), (2000002, None), (2000003, ""), (None, rows[5][1])]
    rows += [rows[7], (2000004, "a" * 300), (2000005, "b" + "a" * 120), (2000006, "x y " * 60), (2000007, " \n\t ")]
    return rows


def rank(doc_id):
    return float("inf") if doc_id is None else doc_id


def brute_bytes(rows, length=50):
    out = []
    where = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            key = raw[i : i + length]
            where[key] = min(where.get(key, float("inf")), rank(doc_id))
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if where[raw[i : i + length]] < rank(doc_id):
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc_id, len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return out


def brute_words(rows, window=20):
    where = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            where[key] = min(where.get(key, float("inf")), rank(doc_id))
    out = []
    for doc_id, text in rows:
        words, seen = (text or "").encode().split(), set()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen or where[key] < rank(doc_id):
                gone[i : i + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out.append((doc_id, len(words), sum(gone), kept))
    return out


def same(df, expected):
    key = lambda row: tuple(map(repr, row))
    got = sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()), key=key)
    assert got == sorted(expected, key=key)


def test_repeated_substrings_are_those_of_brute_force(spark):
    rows = small_rows()
    assert sum(r[2] for r in brute_bytes(rows)) > 1000
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    same(remove_repeated_substrings(df), brute_bytes(rows))


def test_a_phrase_with_other_text_around_it_each_time(spark):
    """Dealing the strings around frequent anchors one by one gives the same result as sorting them."""
    rnd = random.Random(8)
    noise = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    phrase, ends = "this phrase stands in a third of all texts", [noise(12) for _ in range(5)]
    rows = [(rnd.randint(0, 10**6), noise(40) + (rnd.choice(ends) + phrase + rnd.choice(ends)) * (i % 3 == 0) + noise(30)) for i in range(150)]
    rows += small_rows() + [(3000000, phrase), (None, ends[0] + phrase + ends[1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = brute_bytes(rows)
    for hot_anchor in (2, 40):
        same(remove_repeated_substrings(df, hot_anchor=hot_anchor), expected)


def test_repeated_passages_are_those_of_brute_force(spark):
    rows = small_rows()
    assert sum(r[2] for r in brute_words(rows)) > 100
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    same(remove_repeated_passages(df), brute_words(rows))


def test_an_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, block long, n_bytes string")
    assert remove_repeated_substrings(df).count() == 0
    assert remove_repeated_passages(df).count() == 0


@pytest.mark.parametrize("alphabet", [2, 200])
def test_suffixes_are_sorted_within_their_groups(alphabet):
    rng = np.random.default_rng(1)
    suffixes = rng.integers(0, alphabet, (3000, 12), dtype=np.uint8)
    suffixes[:, :8] = suffixes[rng.integers(0, 20, 3000), :8]
    group = rng.integers(0, 4, 3000)
    order, shared = sort_suffixes(suffixes, group)
    rows = [(group[i], suffixes[i].tobytes()) for i in order]
    assert rows == sorted(rows) and sorted(order) == list(range(3000))
    for (g, a), (h, b), n in zip(rows, rows[1:], shared[1:]):
        assert n == (-1 if g != h else next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), 12))
