"""Quality counts against plain loops; the field and the trees on texts and labels made up for the test."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from tripwright.llm.boosted_trees import BoostedTrees
from tripwright.llm.crf import LineField
from tripwright.llm.quality_classifier import score_quality
from tripwright.llm.quality_rules import judge_quality, train_line_field


def small_rows():
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdefé") for _ in range(rnd.randint(2, 8)))
    rows = [(None, None), (0, ""), (1, "\n\n"), (2, "a b\na b\n\na b"), (3, "x " * 40), (4, "\n x\ty\x0bz \n x\ty\x0bz ")]
    for i in range(5, 85):
        good = "\n".join(" ".join(word() for _ in range(rnd.randint(8, 20))) + "." for _ in range(6))
        junk = "\n".join(" | ".join(word() + "#$%" for _ in range(8)) for _ in range(6))
        rows.append((i, junk if i % 4 == 0 else good))
    return rows


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, seen, again = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_counts_and_verdicts(spark):
    rows = small_rows()
    df = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(5, 60)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(df, train_line_field(df, labels)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), doc_id
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (doc_id is not None and doc_id > 4 and doc_id % 4 != 0)


def test_decoding_finds_the_best_labels_of_every_sequence():
    rng = np.random.default_rng(0)
    field = LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    first = np.array([0, 4, 4, 5, 11])
    rows = rng.normal(size=(11, 3))
    got = field.decode(rows, first)
    for a, b in zip(first, first[1:]):
        value = lambda y: sum(rows[a + t] @ field.weights * y[t] for t in range(b - a)) + sum(field.steps[p] for p in zip(y, y[1:]))
        best = max(itertools.product((0, 1), repeat=b - a), key=value)
        assert tuple(got[a:b]) == best


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    model = BoostedTrees.fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.93


def test_held_out_documents_are_scored_right(spark):
    rows = small_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(5, 85)], "doc_id long, quality int")
    got = score_quality(df, labels, "doc_id % 3 = 0").collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score > 0.5) == (r.doc_id % 4 != 0) for r in got if r.held_out and r.doc_id > 4]
    assert len(held) > 20 and np.mean(held) > 0.9
    assert {r.score for r in score_quality(df, labels.limit(0)).collect()} == {0.5}


def test_the_line_field_learns_from_the_end_of_long_documents(spark):
    from tripwright.llm.quality_rules import train_line_field

    # Made-up pages whose boilerplate begins after many lines of plain text.
    head = "\n".join(f"the river ran past mill number {i} and on to the sea" for i in range(80))
    tail = "\n".join(f"CLICK HERE {i} !!!" for i in range(60))
    labels = spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, quality int")
    fields = []
    for end in ("", "\n" + tail):
        rows = [(i, head + (end if i % 2 == 0 else "")) for i in range(6)]
        fields.append(train_line_field(spark.createDataFrame(rows, "doc_id long, text string"), labels))
    assert abs(fields[0].weights - fields[1].weights).max() > 0.01


def test_repeated_ids_and_labels_are_learned_from_once(spark):
    rows = [r for r in small_rows() if r[0] is not None] + [(90, None)]
    labels = [(i, int(i % 4 != 0)) for i in range(5, 85)] + [(90, 0), (None, 1)]
    frame = lambda rows, columns: spark.createDataFrame(rows, columns)
    once = train_line_field(frame(rows, "doc_id long, text string"), frame(labels, "doc_id long, quality int"))
    again = train_line_field(frame(rows * 3, "doc_id long, text string"), frame(labels * 2, "doc_id long, quality int"))
    assert np.array_equal(once.weights, again.weights) and np.array_equal(once.steps, again.steps)
