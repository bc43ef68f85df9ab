"""Count the tokens of every document, however long.

A document up to ``CHUNK`` characters is counted by its stretches, each encoded once.  A
longer one is encoded in overlapping chunks with offsets, so memory depends on the chunk
and not on the document.  Two neighbouring chunks are joined where both begin a new
piece of text.  That place is proven to be one where the whole text's encoding begins a
piece too: the left chunk is right up to there, since everything that could have changed
it lies before the chunk's end, and the right chunk continues as the whole text does,
since a piece depends only on what follows its start.  If the overlap holds no such
place, it is widened, and at last the left chunk itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwright.llm.stretches import Memo, stretches
from tripwright.llm.texts import Texts, slices, span_hashes

BATCH_BYTES = 2 << 20
CHUNK = 1 << 16  # characters
OVERLAP = 256
MEMO_ENTRIES = 2_000_000  # a task forgets its stretches beyond that many


class TokenCounter:
    """Counts tokens of a byte-level tokenizer, whose pieces are cut by looking ahead only."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        names = [len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A piece is settled when so many characters after its start are known: a special
        # token's name, and the few that end a contraction or a run of white space.
        self.settled = max(names, default=0) + 4
        self._forget()

    def _forget(self) -> None:
        self.memo, self.counts = Memo(), np.zeros(0, np.int64)

    def count(self, texts: Texts) -> np.ndarray:
        """The number of tokens of each text."""
        long = np.diff(texts.ends) > self.chunk
        starts, ends, first = stretches(texts)
        short = ~np.repeat(long, np.diff(first))
        if len(self.memo) > MEMO_ENTRIES:
            self._forget()

        def learn(at: np.ndarray) -> None:
            new = [texts.data[a:b].tobytes().decode() for a, b in zip(starts[short][at], ends[short][at])]
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.counts = np.concatenate([self.counts, np.fromiter(map(len, found), np.int64, len(found))])

        each = np.zeros(len(starts) + 1, np.int64)
        numbers = self.memo.numbers(span_hashes(texts.data, starts[short], ends[short]), learn)
        each[:-1][short] = self.counts[numbers]
        total = np.concatenate([[0], np.cumsum(each)])
        out = total[first[1:]] - total[first[:-1]]
        for i in np.flatnonzero(long):
            out[i] = self.count_long(str(texts.bytes_of(i), "utf-8"))
        return out

    def _encode(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Of ``text[start:end]`` by itself: where each token begins, and where each piece does."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        begins = np.array([a for a, _ in found.offsets], np.int64) + start
        return begins, begins[np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))]

    def count_long(self, text: str) -> int:
        """The number of tokens of one text, from overlapping chunks."""
        total, known, size = 0, 0, self.chunk  # all before ``known`` is counted, and a piece begins there
        end = min(len(text), size)
        tokens, pieces = self._encode(text, known, end)
        while end < len(text):
            settled = pieces[(pieces > known) & (pieces <= end - self.settled)]
            overlap, cut = self.overlap, None
            while len(settled) and cut is None:
                begin = max(known, end - overlap)
                to = min(len(text), begin + self.chunk + overlap)
                next_tokens, next_pieces = self._encode(text, begin, to)
                common = np.intersect1d(settled, next_pieces[next_pieces > begin] if begin > known else next_pieces)
                cut = common[-1] if len(common) else None
                overlap *= 2
            if cut is None:  # one piece fills the chunk
                size *= 2
                end = min(len(text), known + size)
                tokens, pieces = self._encode(text, known, end)
                continue
            total += int(((tokens >= known) & (tokens < cut)).sum())
            known, end, size, tokens, pieces = int(cut), to, self.chunk, next_tokens, next_pieces
        return total + int((tokens >= known).sum())


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each document's size in UTF-8 bytes and in tokens: doc_id, n_bytes, n_tokens.

    ``tokenizer_path`` names a byte-level tokenizer's JSON file.  No tokens are added;
    names of special tokens in a text count as the tokenizer has them.  A null or empty
    text has none.  Takes doc_id and text, ignores other columns, and keeps repeated rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                texts = Texts.of(part.column("text"))
                columns = [part.column("doc_id"), pa.array(np.diff(texts.ends)), pa.array(counter.count(texts))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")


def documents_over_limit(spark, data_dir: str, limit: int = 1024) -> DataFrame:
    """Every document's tokens, and whether they are more than a context of ``limit`` tokens holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
