"""Find test items inside training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.bm25 import ItemIndex, ItemStatistics
from tripwright.llm.texts import Texts, slices, window_hashes

INDEX_BYTES = 4 << 20  # item text that an index holds; more items take more passes
BATCH_BYTES = 2 << 20
LEAST_SCORE = 0.6  # of an item's own score
LEAST_OVERLAP = 0.5  # of the three-word runs of its question, and of its answer
ANSWER = 0.25  # the last part of an item's words

_LEAK = "array<struct<item_id:long,score:double,question:double,answer:double>>"


class _Item:
    """Hashed three-word runs of an item's question and answer; fewer words count as one run."""

    def __init__(self, words: np.ndarray):
        cut = len(words) - max(1, round(len(words) * ANSWER))
        self.parts = [_runs(part) for part in (words[:cut], words[cut:])]

    def overlaps(self, words: np.ndarray) -> list[float]:
        found = {n: window_hashes(words, n) for n in {n for n, _ in self.parts}}
        return [float(np.isin(runs, found[n]).mean()) if len(runs) else 1.0 for n, runs in self.parts]


def _runs(words: np.ndarray) -> tuple[int, np.ndarray]:
    n = min(3, max(1, len(words)))
    return n, np.unique(window_hashes(words, n))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add a column ``leaks`` to ``docs``: the test items that each document contains.

    Every passage of a document is a query to a BM25 index of the items.  Passages are
    twice as long as the longest item and overlap by half, so an item lies whole in one
    of them.  An item whose score reaches ``LEAST_SCORE`` is verified: ``LEAST_OVERLAP``
    of the three-word runs of its question and of its answer (its last quarter) must be
    in the passage.  Case doesn't matter.

    Items fill as many indexes as their text needs, each a pass over the documents.  How rare
    a word is, and how long items are, is counted over all of them, so scores are the same.

    ``items`` has item_id and text; items without words are ignored, equal ones are all
    found.  A leak has item_id, score, question and answer (the overlaps), in order of
    item_id.  A null or empty text has no leaks.  A column leaks of the input is replaced.
    """
    docs = docs.withColumn("leaks", F.array().cast(_LEAK))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1))))
    words = items.mapInArrow(_item_words, "part long, n_words long, words array<long>")
    n_items, total, most = words.agg(F.count("*"), F.sum("n_words"), F.max("n_words")).first()
    # How many of all items hold a word, for the words of each part.
    holders = words.select("part", F.explode("words").alias("word")).groupBy("word")
    holders = holders.agg(F.count("*").alias("holders"), F.collect_set("part").alias("parts"))
    for part in range(parts if n_items else 0):
        some = sorted((r.item_id, r.text) for r in items.where(F.col("part") == part).collect() if r.text.encode().split())
        if some:
            found = holders.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "holders").toPandas()
            hashes = found["word"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(hashes)
            known = ItemStatistics(n_items, total / n_items, most, hashes[order], found["holders"].to_numpy()[order])
            docs = docs.mapInArrow(_search([i for i, _ in some], [t for _, t in some], known), docs.schema)
    return docs


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words and the distinct words' hashes of each item that has any."""
    for batch in batches:
        texts = _folded(batch.column("text"))
        words, full = texts.word_hashes(), texts.n_words > 0
        own = [np.unique(words[a:b]).view(np.int64) for a, b in zip(texts.first_word, texts.first_word[1:])]
        columns = [batch.column("part"), pa.array(texts.n_words), pa.array(own, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "n_words", "words"]).filter(pa.array(full))


def _folded(column: pa.Array) -> Texts:
    return Texts.of(pc.utf8_lower(column))


def _search(ids: list[int], texts: list[str], known: ItemStatistics):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, own = ItemIndex(texts, known), _folded(pa.array(texts, pa.string()))
        words = own.word_hashes()
        items = [_Item(words[a:b]) for a, b in zip(own.first_word, own.first_word[1:])]
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                found = _leaks(_folded(part.column("text")), index, items)
                leaks = part.column("leaks").to_pylist()
                for i, hits in found.items():
                    new = [{"item_id": ids[k], "score": s, "question": q, "answer": a} for k, (s, q, a) in hits.items()]
                    leaks[i] = sorted(leaks[i] + new, key=lambda x: x["item_id"])
                columns = dict(zip(part.schema.names, part.columns, strict=True))
                columns["leaks"] = pa.array(leaks, part.schema.field("leaks").type)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _leaks(texts: Texts, index: ItemIndex, items: list[_Item]) -> dict[int, dict[int, tuple]]:
    """For each text with leaks, the items found in it with their best score and overlaps."""
    words = texts.word_hashes()
    term = index.terms(words)
    step = index.most_words
    # Passages start at every step-th word of a text.
    count = -(-texts.n_words // step)
    text = np.repeat(np.arange(len(texts)), count)
    start = texts.first_word[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    end = np.minimum(start + 2 * step, texts.first_word[text + 1])
    # A term counts once a passage: where its last occurrence lies before the start.
    hits = np.flatnonzero(term >= 0)
    order = hits[np.argsort(term[hits], kind="stable")]
    last = np.full(len(words), -1)
    same = np.diff(term[order]) == 0
    last[order[1:][same]] = order[:-1][same]
    low, high = np.searchsorted(hits, start), np.searchsorted(hits, end)
    size = high - low
    passage = np.repeat(np.arange(len(start)), size)
    at = hits[np.repeat(low - (np.cumsum(size) - size), size) + np.arange(len(passage))]
    new = last[at] < start[passage]
    passage, at = passage[new], at[new]
    bound = index.bounds(passage, term[at], len(start), LEAST_SCORE)
    firsts = np.searchsorted(passage, np.arange(len(start) + 1))
    found: dict[int, dict[int, tuple]] = {}
    for p in np.flatnonzero(bound >= LEAST_SCORE - 1e-9):  # no other passage can reach the score
        for item, score in index.search(term[at[firsts[p] : firsts[p + 1]]].tolist(), LEAST_SCORE):
            question, answer = items[item].overlaps(words[start[p] : end[p]])
            if min(question, answer) >= LEAST_OVERLAP:
                best = found.setdefault(int(text[p]), {})
                best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
    return found


def leaked_items(spark, data_dir: str) -> DataFrame:
    """Every document and test item where the document contains the item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
