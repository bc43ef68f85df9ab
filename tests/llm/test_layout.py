"""Token files, URL rules, shards and mixes on small rows, with odd ones."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tripwright.llm import tokens, url_rules
from tripwright.llm.mixing import mix_sources, slot_of_block
from tripwright.llm.sharding import shard_documents
from tripwright.llm.texts import Texts
from tripwright.llm.tokens import token_positions, write_token_files


def odd_texts():
    return [
        None, "", " \n\t", "Hello, world.And more.,x", "it's I'll don't. 'save", "É.é,É, ÉCOLE e\u0301t. a.\u0301b", "<|endoftext|> <|ENDOFTEXT|>.x a<|startoftext|>b",
        "a\u00a0b c\u2003d", "x" * 5000, "数据, 12.5 3,000 ... ,,a", "ΣΑΣ. ΣΑΣ, Straße İ.i", "tab\x0bvt\x1cfs", "one two " * 300,
    ]


def test_token_files_hold_the_ids_of_each_text(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts()
    ids = random.Random(1).sample(range(1000), len(texts))
    df = spark.createDataFrame([*zip(ids, texts), (ids[3], texts[3])], "doc_id long, text string").repartition(3)
    stored = write_token_files(df, path, str(tmp_path / "tokens"))
    got = sorted(map(tuple, token_positions(stored).collect()), key=lambda r: r[1])
    tokenizer, start, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted([*zip(ids, texts), (ids[3], texts[3])], key=lambda r: r[0]):
        found = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(found), zlib.crc32(np.array(found, "<u4").tobytes())))
        start += len(found)
    assert got == expected
    assert token_positions(stored)._jdf.queryExecution().toString().count("FileScan orc") <= 1  # the files are read once


def test_an_encoder_serves_later_tasks_and_keeps_pieces_that_come_again(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_ENTRIES", 150)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer = tokens.piece_encoder(path), Tokenizer.from_file(path)
    assert tokens.piece_encoder(path) is encoder
    encode_batch, learned = encoder.tokenizer.encode_batch, []

    class Counting:
        def encode_batch(self, texts, **options):
            learned.append(" ".join(texts).split(" "))
            return encode_batch(texts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Counting())
    for number in range(6):
        texts = [f"naïve common words {' '.join(f'only{number}x{i}é' for i in range(30))}", *odd_texts()]
        found = encoder.encode(Texts.of(pa.array(texts)), 2).to_pylist()
        assert found == [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert sum("common" in pieces for pieces in learned) == 1
    assert len(encoder.known) < 250


@pytest.mark.parametrize("at_once", [50_000, 2])
def test_the_longest_fitting_rule_wins(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_rules, "RULES_AT_ONCE", at_once)
    rules = [*url_rules.PAGE_RULES, ("a.example.com", "/", "block"), (None, "/", "block"), ("", "", "allow")]
    urls = [
        None, "", "no scheme", "http://", "http://COM/x", "https://example.com/en/1?x#y", "http://www.example.com/en/", "http://m.www.example.com/en/a",
        "http://badexample.com/en/", "http://x.net/es/", "http://x.net/de/", "http://a.example.com", "http://a.example.com/en/", "http://b.a.example.com/#/", "x://y://z/",
    ]
    rows = [(i, u) for i, u in enumerate(urls * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(rows)
    for page_id, host, path, rule, verdict in got:
        rest = (urls * 2)[page_id] or ""
        rest = rest.split("://", 1)[1] if "://" in rest else ""
        own = rest.split("#")[0].split("?")[0]
        assert (host, path) == (own.split("/")[0].lower(), own[len(own.split("/")[0]) :])
        fits = [(-len(h + p), h + p, v) for h, p, v in rules if h is not None and ("." + host).endswith("." + h if h else ".") and (h or host == "") and path.startswith(p)]
        best = min(fits, default=(0, None, "allow"))
        assert (rule, verdict) == best[1:], (page_id, host, path)


def test_shards_are_balanced_and_gapless(spark):
    rnd = random.Random(4)
    texts = ["copy " * 50] * 900 + ["word " * rnd.randint(0, 90) + str(i) for i in range(1800)] + [None, ""]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    rows = shard_documents(df, 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.n_words) == (len(raw) + 8, zlib.crc32(raw), len(raw.split()))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(size) == 5 and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(df.limit(0), 5).count() == 0


def test_equal_texts_that_fit_in_a_shard_share_one(spark):
    # Pairs, a group of 90 of a shard's 100 rows, and one of 250 rows, which no shard can hold.
    texts = [f"pair {i // 2}" for i in range(100)] + ["ninety"] * 90 + ["many"] * 250 + [f"single {i}" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, rows = defaultdict(set), Counter()
    for r in shard_documents(df, 5).collect():
        shards[texts[r.doc_id]].add(r.shard)
        rows[r.shard] += 1
    assert {t for t, s in shards.items() if len(s) > 1} == {"many"}
    assert sum(rows.values()) == len(texts) and max(rows.values()) < 120


def test_block_slots_are_a_permutation(spark):
    from pyspark.sql import functions as F

    slot = slot_of_block(F.col("id"), F.lit(1000), F.lit(7))
    slots = [r[0] for r in spark.range(1000).select(slot).collect()]
    assert sorted(slots) == list(range(1000))
    assert abs(np.corrcoef(slots, range(1000))[0, 1]) < 0.2


def test_a_mix_meets_its_targets(spark):
    rnd = random.Random(6)
    sources = ["a"] * 300 + ["b"] * 20 + ["c"] * 100 + [None] * 50
    rows = [(i, "w " * rnd.randint(0, 200), s, 1) for i, s in enumerate(sources)] + [(7000, None, "a", 1), (3, "same id", "a", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    documents, slots = mix_sources(df)
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    # Weights 3, 1, 2, 3 of a, b, c and null; what is over twice a source's size is shared anew.
    weight, target, left = {"a": 3, "b": 1, "c": 2, None: 3}, {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in target]
        rate = left / sum(weight[s] for s in free)
        over = [s for s in free if rate * weight[s] > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
    target |= {s: rate * weight[s] for s in free}
    found = {r.row: r for r in documents.collect()}
    assert len(found) == len(rows)
    taken = Counter()
    for s in slots.collect():
        for p in s.pieces:
            taken[p.row] += p.words
    by_source = Counter()
    for row, r in found.items():
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6 * target[r.source]
        assert taken[row] <= 2 * r["size"]
        by_source[r.source] += taken[row]
    assert all(abs(by_source[s] - target[s]) < 0.02 * target[s] + 1 for s in sizes)
