"""Remove passages of words that occur earlier in the corpus, found by difference-cover anchors.

Two equal runs of 20 words may start at any two positions.  A difference cover of a
period holds, for every shift between two positions, a pair of residues with that shift.
So within the first words of two equal runs there are two aligned positions that both
lie on the cover, and it is enough to hash short windows at cover positions (4 of 13)
to find every candidate.  Only runs around an anchor that occurs twice are extended to
the full length and compared over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm import blocks as B
from tripwright.llm.texts import Texts, covered

# Every difference modulo 13 is a difference of two of these residues.
PERIOD, COVER = 13, (0, 1, 3, 9)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same one.
    Runs are judged on the input, not on what is left.  Words are separated by ASCII
    white space and compared as they are.

    Takes doc_id and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_words, n_removed, text (the words kept, joined by one space).  A null or
    empty text has no words.  Rows with the same doc_id don't count as earlier than
    each other; rows without a doc_id count as later than all others.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    blocks, bits = B.write_blocks(docs, "passages")
    on_cover = np.isin(np.arange(PERIOD), COVER)

    def anchors(texts: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = texts.word_windows(words, window - PERIOD + 1)
        chosen = on_cover[(starts - texts.first_word[texts.text_of_word[starts]]) % PERIOD]
        return starts[chosen], hashes[chosen]

    def anchor_hashes(batch: pa.RecordBatch) -> np.ndarray:
        texts = Texts.of(batch.column("text"))
        return anchors(texts, texts.word_hashes())[1]

    def candidates(texts: Texts, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Start words and hashes of the full runs that hold a repeated anchor."""
        words = texts.word_hashes()
        at, hashes = anchors(texts, words)
        at = at[B.frequency(hashes, bits, answers) > 0]
        near = covered(at, PERIOD, len(words) + PERIOD)[PERIOD - 1 :]  # an anchor lies at most PERIOD - 1 words on
        starts, hashes = texts.word_windows(words, window)
        near = near[starts]
        return starts[near], hashes[near]

    def send(row: dict) -> Iterator[pa.RecordBatch]:
        batch = B.read_docs(row["docs"])
        texts = Texts.of(batch.column("text"))
        starts, hashes = candidates(texts, row["answers"])
        hashes, first = np.unique(hashes, return_index=True)
        ids = B.ranks(batch)[texts.text_of_word[starts[first]]]
        yield from B.messages(row["block"], hashes >> np.uint64(64 - bits), bits, lambda at: B.pack(hashes[at], ids[at]))

    repeated = B.count_hashes(blocks, bits, anchor_hashes)
    joined = blocks.join(repeated, "block", "left")
    holders = B.answered(joined.mapInArrow(B.each_block(send), B._MESSAGE), _held_before)

    def cut(row: dict) -> Iterator[pa.RecordBatch]:
        batch = B.read_docs(row["docs"])
        texts = Texts.of(batch.column("text"))
        starts, hashes = candidates(texts, row["answers"])
        removed = np.zeros(len(texts.word_starts), bool)
        if len(starts):
            _, first, entry = np.unique(hashes, return_index=True, return_inverse=True)
            before = np.concatenate([B.unpack(body, np.bool_)[0] for body in B.bodies(row["held"])])
            text, ids = texts.text_of_word[starts], B.ranks(batch)
            order = np.argsort(entry, kind="stable")
            again = np.zeros(len(starts), bool)
            again[order[1:]] = (np.diff(entry[order]) == 0) & (np.diff(text[order]) == 0)
            earlier = before[entry] | (ids[text] > ids[text[first]][entry]) | again
            removed = covered(starts[earlier], window, len(removed))
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[texts.first_word])
        kept = []
        for i in range(len(texts)):
            words = bytes(texts.bytes_of(i)).split()
            if n_removed[i]:
                words = compress(words, ~removed[texts.first_word[i] : texts.first_word[i + 1]])
            kept.append(b" ".join(words))
        columns = {"doc_id": batch.column("doc_id"), "n_words": texts.n_words, "n_removed": n_removed}
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(kept, pa.binary()).cast(pa.string())})

    both = joined.join(holders.withColumnRenamed("answers", "held"), "block", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return both.mapInArrow(B.each_block(cut), f"doc_id {id_type}, n_words long, n_removed long, text string")


def _held_before(sent: list[bytes]) -> list[bytes]:
    """For each hash that a block sent with its smallest doc_id: does a document with a smaller id hold it?"""
    parts = [B.unpack(body, np.uint64, np.int64) for body in sent]
    ids = np.concatenate([p[1] for p in parts])
    _, entry = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    smallest = np.full(entry.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, entry, ids)
    return [B.pack(x) for x in np.split(smallest[entry] < ids, np.cumsum([len(p[0]) for p in parts])[:-1])]


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Documents with the 20-word passages removed that an earlier document, or the same one, already has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", kept)
