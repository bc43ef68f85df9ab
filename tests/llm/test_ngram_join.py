"""Near-duplicate groups against comparing all pairs of small texts."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tripwright.llm import ngram_join


def brute(rows, length=5, percent=75):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        whole = {tuple(words)} if words else set()
        sets.append({tuple(words[i : i + length]) for i in range(len(words) - length + 1)} or whole)
    part, links = list(range(len(rows))), [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            part = [part[i] if p == part[j] else p for p in part]
    least = {p: min((r[0] for r, q in zip(rows, part) if q == p and r[0] is not None), default=None) for p in part}
    return [(r[0], len(s), least[p], n) for r, s, p, n in zip(rows, sets, part, links)]


def edited(rnd, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.random():.6f}"
    return " ".join(words)


def small_rows():
    """Made-up families of edited copies, some near the threshold, with odd rows."""
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 6)))
    passage = " ".join(word() for _ in range(80))
    texts = [None, "", " \n", "One", "one", "two words", "Two  Words", "a b c d", "a b c d e", "a b c d e f"]
    for family in range(8):
        text = " ".join(word() for _ in range(rnd.choice([30, 60, 120, 400])))
        if family % 2:
            text += " " + passage
        for _ in range(12):
            texts.append(text)
            text = edited(rnd, text, rnd.randint(0, max(1, len(text.split()) // 40)))
    ids = rnd.sample(range(10**6), len(texts))
    return [*zip(ids, texts), (None, texts[20]), (ids[30], texts[30])]


@pytest.mark.parametrize("limits", [{"TILE": 4}, {"TILE_SHINGLES": 600}, {}])
def test_groups_and_links_are_those_of_comparing_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ngram_join, name, value)
    rows = small_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = sorted(brute(rows), key=repr)
    assert len({r[2] for r in expected}) < len(rows) - 40 and max(r[3] for r in expected) > 8
    got = ngram_join.near_duplicates(df, count_links=True)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected
    if limits:
        groups = map(tuple, ngram_join.near_duplicates(df).collect())
        assert sorted(groups, key=repr) == sorted((r[:3] for r in expected), key=repr)


def test_an_empty_table_has_no_groups(spark):
    df = spark.createDataFrame([], "doc_id long, text string, key string, block string")
    assert ngram_join.near_duplicates(df, count_links=True).count() == 0
