"""Encode documents as token ids and store them as ORC files."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwright.llm.texts import Texts, slices, span_hashes
from tripwright.session import ensure_checkpoint_dir, new_run_folder

BATCH_BYTES = 2 << 20
MEMO_ENTRIES = 500_000  # beyond that many, an encoder forgets the pieces that did not come again

_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,")] = True


class PieceEncoder:
    """Encodes each distinct piece of text once and puts whole texts together from the pieces' ids.

    Works for tokenizers that drop white space, split letters from punctuation and
    ignore case, so that a text's ids are its pieces' ids in turn.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.known, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)  # pieces that came again since they were learned or last kept
        self.ids = np.zeros(0, np.int32)

    def _forget(self) -> None:
        size = self.size[self.again]
        self.ids = self.ids[spread(self.start[self.again], size)]
        self.known, self.size, self.start = self.known[self.again], size, np.cumsum(size) - size
        self.again = np.zeros(len(size), bool)

    def encode(self, texts: Texts, end_id: int) -> pa.ListArray:
        """The ids of each text, followed by ``end_id``."""
        data = texts.data
        stop, letter = _STOP[data], _LETTER[data]
        cuts = np.flatnonzero((letter[1:] & stop[:-1]) | (stop[1:] & letter[:-1])) + 1
        cuts = cuts[~np.isin(cuts, texts.ends)] if len(cuts) else cuts
        starts = np.sort(np.concatenate([texts.word_starts, cuts]))
        ends = np.sort(np.concatenate([texts.word_ends, cuts]))
        # Names of special tokens are the one thing whose case counts.
        fold = b"<|" not in data.tobytes()
        pieces, first, entry = np.unique(span_hashes(data, starts, ends, fold), return_index=True, return_inverse=True)
        if len(self.known) > MEMO_ENTRIES:
            self._forget()
        at = np.searchsorted(self.known, pieces)
        new = np.ones(len(pieces), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != pieces[inside]
        self.again[at[~new]] = True
        if new.any():
            self._learn(pieces[new], at[new], data, starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.known, pieces)
        size, start = self.size[at][entry], self.start[at][entry]
        done = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[spread(start, size)]
        bounds = done[np.searchsorted(starts, texts.ends)]
        out = np.full(len(ids) + len(texts), end_id, np.int32)
        out[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = ids
        return pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(texts) + 1), pa.int32()), out)

    def _learn(self, hashes: np.ndarray, at: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, together: int = 256) -> None:
        """Encode new pieces, many in one string; a token belongs to the piece in which it starts."""
        length = ends - starts
        joined = np.full(length.sum() + len(length), 0x20, np.uint8)  # a space after each piece
        begins = np.cumsum(length + 1) - length - 1
        joined[spread(begins, length)] = data[spread(starts, length)]
        character = np.cumsum((joined & 0xC0) != 0x80) - 1  # the tokenizer counts characters, not bytes
        groups = begins[::together]
        texts = [joined[a : b - 1].tobytes().decode() for a, b in zip(groups, [*groups[1:], len(joined)])]
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        tokens = np.concatenate([np.array([a for a, _ in f.offsets], np.int64) + c for f, c in zip(found, character[groups])])
        size = np.bincount(np.searchsorted(character[begins], tokens, "right") - 1, minlength=len(length))
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *(np.array(f.ids, np.int32) for f in found)])
        self.known, self.size, self.start = (np.insert(a, at, b) for a, b in ((self.known, hashes), (self.size, size), (self.start, start)))
        self.again = np.insert(self.again, at, False)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all spans in turn: ``starts[i]`` and the ``sizes[i] - 1`` after it."""
    done = np.cumsum(sizes)
    return np.repeat(starts - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)


@lru_cache(maxsize=1)
def _encoder_of_version(path: str, changed_at: int) -> PieceEncoder:
    return PieceEncoder(path)


def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the pieces of earlier ones."""
    return _encoder_of_version(path, os.stat(path).st_mtime_ns)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, keep_order: bool = False) -> DataFrame:
    """Encode every text and write the ids to ORC files in ascending doc_id order; returns the stored rows.

    With ``keep_order``, rows are written in the order in which they are read instead.

    Each text is followed by ``end_id``; a null or empty text is ``end_id`` alone.  Rows:
    row (ascending over all files), doc_id, ids.  Ids are stored run-length
    encoded.  Row indexes and a Bloom filter on doc_id let readers skip stripes, and
    stripes can be read in parallel.  Rows without a doc_id come first; rows with the
    same one stand together.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                ids = encoder.encode(Texts.of(part.column("text")), end_id)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text")
    ordered = ordered if keep_order else ordered.sort("doc_id")
    encoded = ordered.mapInArrow(encode, f"doc_id {id_type}, ids array<int>")
    encoded = encoded.select(F.monotonically_increasing_id().alias("row"), "doc_id", "ids")
    encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.compress", "ZSTD").orc(folder)
    return docs.sparkSession.read.schema(encoded.schema).orc(folder)


def token_positions(stored: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and the ids' CRC-32."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids")
            ends, ids = column.offsets.to_numpy(), column.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                ["row", "doc_id", "n_tokens", "ids_crc32"],
            )

    id_type = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.mapInArrow(measure, f"row long, doc_id {id_type}, n_tokens long, ids_crc32 long")
    # Kept, since two steps below need them and the files should be read once.
    ensure_checkpoint_dir(stored.sparkSession)
    rows = rows.withColumn("file", F.shiftright("row", 33)).checkpoint()  # a file holds one range of doc_ids
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("file_tokens"))
    before = F.sum("file_tokens").over(Window.orderBy("file")) - F.col("file_tokens")
    files = files.select("file", before.alias("file_start"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return rows.join(files, "file").select("doc_id", (F.col("file_start") + within).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark, data_dir: str) -> DataFrame:
    """Encode all documents to token files and return where each document's ids lie in them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_positions(write_token_files(docs, tokenizer, new_run_folder(spark, "tokens")))
