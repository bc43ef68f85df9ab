"""Leaked test items on texts made up for the test, and WAND against scoring every item."""

from __future__ import annotations

import random

import numpy as np

from tripwright.llm.bm25 import ItemIndex
from tripwright.llm.decontamination import find_leaks


def words(rnd, n):
    return ["".join(rnd.choice("abcdef") for _ in range(rnd.choice([1, 1, 2, 3, 5, 6]))) for _ in range(n)]


def test_search_returns_all_items_above_the_score():
    rnd = random.Random(1)
    index = ItemIndex([" ".join(words(rnd, rnd.randint(1, 40))) for _ in range(500)])
    for _ in range(200):
        terms = rnd.sample(range(len(index.vocabulary)), rnd.randint(0, 60))
        total = np.zeros(500)
        for t in terms:
            for item, weight in zip(*index.postings[t]):
                total[item] += weight
        least = rnd.choice([0.1, 0.2, 0.4])
        found = dict(index.search(terms, least))
        assert set(found) == set(np.flatnonzero(total >= least).tolist())
        assert all(abs(total[i] - s) < 1e-9 for i, s in found.items())


def test_documents_with_items_are_found_and_others_left(spark, monkeypatch):
    from tripwright.llm import decontamination

    monkeypatch.setattr(decontamination, "INDEX_BYTES", 4000)  # several indexes
    rnd = random.Random(2)
    items = [(i, " ".join(words(rnd, rnd.randint(6, 50)))) for i in range(60)] + [(60, ""), (61, None)]
    docs, leaks = [(0, None, "x"), (1, "", "x"), (2, "a", "x")], set()
    for i in range(3, 120):
        text = words(rnd, rnd.randint(0, 600))
        if i % 3 == 0:
            item, passage = items[i % 60]
            at = rnd.randint(0, len(text))
            text[at:at] = passage.upper().split() if i % 2 else passage.split()
            leaks.add((i, item))
        docs.append((i, "\n".join(text), "x"))
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    rows = find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(docs) and all(r.item_id == "x" for r in rows)
    assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == leaks
    assert find_leaks(df, spark.createDataFrame([], "item_id long, text string")).where("size(leaks) > 0").count() == 0


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    from tripwright.llm import decontamination

    rnd = random.Random(5)
    items = [(i, " ".join(words(rnd, rnd.randint(6, 50)))) for i in range(80)]
    quoted = [(i, " ".join(t.split()[: rnd.randint(4, 50)] + words(rnd, 30))) for i, t in items]  # many only in part
    df = spark.createDataFrame(quoted, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = []
    for size in (4 << 20, 1000):
        monkeypatch.setattr(decontamination, "INDEX_BYTES", size)
        found.append({(r.doc_id, leak.item_id): leak.score for r in find_leaks(df, items).collect() for leak in r.leaks})
    assert found[0].keys() == found[1].keys() and 20 < len(found[0])
    assert all(abs(found[0][k] - found[1][k]) < 1e-9 for k in found[0])
