"""The corpus pipeline on a small sample: every stage keeps the table's form and takes effect."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline
from tripwright.llm.mixing import mix_sources


def test_stages_narrow_the_documents_and_end_in_token_positions(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns and 0 < docs.count() <= count, name
        count = docs.count()
    last = corpus_pipeline.run(spark, data_dir)
    assert {"doc_id", "start", "n_tokens"} <= set(last.columns) and last.count() > 0


def test_stages_take_rows_without_ids_or_texts_and_repeated_rows(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(None, second, 1), (1, first, 1), (1, first, 1), (2, first, 1), (3, None, None), (4, "", 1)]
    docs = spark.createDataFrame([(i, text, "web", n) for i, text, n in rows], "doc_id long, text string, source string, copies int")
    ids = lambda df: [r.doc_id for r in df.orderBy("doc_id").collect()]
    assert ids(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == [None, 1, 3, 4]
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and set(ids(mixed)) == {None, 1, 2}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    words = lambda letter, last: " ".join([*(f"{letter}{i}" for i in range(60)), last])
    rows = [
        (1, words("a", "x")), (1, words("a", "y")), (2, words("a", "z")),  # near copies that share the smallest id
        (5, words("b", "x")), (7, words("b", "y")), (7, words("c", "x")),  # an id that a near copy and a text of its own share
        (None, words("d", "x")), (None, words("d", "x")), (None, words("d", "y")),  # near copies without any id
        (None, words("e", "x")), (9, words("e", "x")), (9, words("e", "x")),
        (None, None), (None, None), (3, ""), (3, ""),  # no words, so in no group
    ]
    docs = spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, source string").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    found = sorted((text[0], doc_id or 0) for doc_id, text, _ in kept if text)
    assert found == [("a", 1), ("b", 5), ("c", 7), ("d", 0), ("e", 9)]
    assert sum(not r.text for r in kept) == 4


def test_the_mix_holds_the_drawn_words_of_long_documents(spark):
    rnd = random.Random(5)
    text = lambda i, n: "  " + "".join(f"w{i}.{k}" + rnd.choice([" ", "\n", " \t"]) for k in range(n))
    rows = [(i, text(i, 9000), "long") for i in range(5)] + [(10 + i, text(10 + i, 150), "short") for i in range(300)]
    rows += [(None, text(900, 400), None), (7, text(901, 700), "short"), (7, text(901, 700), "short")]
    rows[-1] = rows[-2]  # a row that stands in the table twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents, slots = mix_sources(docs)
    slots = slots.orderBy("shard", "turn").collect()
    target = {r.source: r.target for r in documents.collect()}
    place = {r.row: (r.doc_id, r.text_hash) for r in documents.collect()}
    drawn = Counter((place[p.row], p.offset, p.words) for s in slots for p in s.pieces)
    mixed, words, found = corpus_pipeline.mix_to_weights(spark, docs, "").collect(), Counter(), Counter()
    whole = {(i, t.split()[0].split(".")[0]): t for i, t, _ in rows}
    for r in mixed:
        own = r.text.split()
        name, offset = own[0].split(".")
        assert r.text in whole[r.doc_id, name]
        words[r.source] += len(own)
        found[r.doc_id, int(offset), len(own)] += 1
    expected = Counter()
    for ((doc_id, _), offset, n), times in drawn.items():
        expected[doc_id, offset, n] += times
    assert found == expected
    order = [(place[p.row][0], p.offset, p.words) for s in slots for p in s.pieces]
    assert [(r.doc_id, int(r.text.split()[0].split(".")[1]), len(r.text.split())) for r in mixed] == order
    assert all(abs(words[s] - target[s]) < 0.02 * target[s] + 1 for s in target)


def test_columns_with_the_names_of_added_ones_keep_their_values(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source").limit(60)
    names = ["_key", "n_words", "kept", "leaks", "others", "_ranges", "row"]
    docs = docs.select(docs.doc_id.alias("n_chars"), *(docs.doc_id.alias(n) for n in names), *docs.columns)
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, small_dir)
        rows = after.collect()
        assert after.columns == docs.columns and rows, name
        assert all(r[n] == r.doc_id for r in rows for n in names), name
