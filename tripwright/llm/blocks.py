"""Comparing every text with every other through small messages about blocks of texts.

Texts are stored once as blocks of a few megabytes.  To learn which of its windows or
shingles occur elsewhere, a block sends their hashes to buckets (a Spark shuffle), each
bucket compares what the blocks sent, and the answers, a few bits per hash, go back
to the blocks (a second, small shuffle).  A hash that a block holds many times is sent
once, so a passage that a third of all documents share reaches its bucket once per block
and not once per document.  The number of buckets follows the amount of text, so a
bucket stays small whatever the size of the input.

A written table, not a cached or recomputed one, holds the blocks: both directions rely
on a block having the same rows each time, also after executors are lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.texts import slices
from tripwright.session import new_run_folder

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20  # text per bucket

_MESSAGE = "block long, bucket long, body binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays as one compressed value; bytes of equal weight stand together, which compresses well."""
    planes = [a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in arrays]
    body = b"".join(len(p).to_bytes(8, "little") + p for p in planes)
    return zstandard.ZstdCompressor(level=1).compress(body)


def unpack(body: bytes, *dtypes: type) -> list[np.ndarray]:
    """The arrays given to :func:`pack`."""
    raw, at, out = zstandard.ZstdDecompressor().decompress(body), 0, []
    for dtype in dtypes:
        size = int.from_bytes(raw[at : at + 8], "little")
        width = np.dtype(dtype).itemsize
        planes = np.frombuffer(raw, np.uint8, size, at + 8).reshape(width, size // width)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(dtype))
        at += 8 + size
    return out


def write_blocks(
    docs: DataFrame, purpose: str, block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> tuple[DataFrame, int]:
    """Store ``docs`` (columns doc_id, text) as blocks; returns them and the bits that number the buckets.

    A block's rows stand in ascending doc_id order, null ids last.  A doc_id can be a
    struct, which is ordered by its fields in turn.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", block_bytes):
                ids = part.column("doc_id")
                fields = ids.flatten() if pa.types.is_struct(ids.type) else [ids]
                order = [(str(i), "ascending") for i in range(len(fields))]
                part = part.take(pa.compute.sort_indices(pa.table(fields, [name for name, _ in order]), order))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_pydict({"n_bytes": [part.nbytes], "docs": [sink.getvalue().to_pybytes()]})

    folder = new_run_folder(docs.sparkSession, purpose)
    rows = docs.select("doc_id", "text").mapInArrow(blocks, "n_bytes long, docs binary")
    rows.select(F.monotonically_increasing_id().alias("block"), "n_bytes", "docs").write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    total = stored.agg(F.sum("n_bytes")).first()[0] or 0
    return stored, max(4, (total // bucket_bytes).bit_length())


def read_docs(body: bytes) -> pa.RecordBatch:
    """The rows (doc_id, text) of a stored block."""
    return pa.ipc.open_stream(body).read_next_batch()


def ranks(batch: pa.RecordBatch) -> np.ndarray:
    """Each row's doc_id for comparing; a null id comes after all others."""
    return batch.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def each_block(function: Callable) -> Callable:
    """A ``mapInArrow`` function that calls ``function(row)`` for one stored block after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from function({name: batch.column(name)[i].as_py() for name in batch.schema.names})

    return run


def messages(block: int, buckets: np.ndarray, bits: int, cut: Callable[[slice], bytes]) -> Iterator[pa.RecordBatch]:
    """One message for each bucket that ``buckets`` (ascending) names, made by ``cut`` from its entries."""
    bounds = np.searchsorted(buckets, np.arange(2**bits + 1, dtype=buckets.dtype))
    used = np.flatnonzero(np.diff(bounds))
    if len(used):
        bodies = [cut(slice(bounds[b], bounds[b + 1])) for b in used]
        columns = {"block": np.full(len(used), block), "bucket": used, "body": pa.array(bodies, pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)


def answered(sent: DataFrame, answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Let ``answer`` see all messages of a bucket at once; returns block, and its answers in bucket order."""

    def reply(table: pa.Table) -> pa.Table:
        bodies = answer(table.column("body").to_pylist())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "body": pa.array(bodies, pa.binary())})

    replies = sent.groupBy("bucket").applyInArrow(reply, _MESSAGE)
    return replies.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "body"))).alias("answers"))


def bodies(answers: list[dict] | None) -> list[bytes]:
    return [a["body"] for a in answers or ()]


# --- how many blocks' texts hold a hash --------------------------------------------


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bucket's bits and 32 more.  Two hashes that agree in them count as one, which only adds candidates."""
    return hashes >> np.uint64(32 - bits)


def count_hashes(blocks: DataFrame, bits: int, hashes_of: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """For each block, how often its hashes occur in all blocks; read the answers with :func:`frequency`."""

    def send(row: dict) -> Iterator[pa.RecordBatch]:
        keys, counts = np.unique(_short(hashes_of(read_docs(row["docs"])), bits), return_counts=True)
        counts = np.minimum(counts, 255).astype(np.uint8)
        low = keys.astype(np.uint32)
        yield from messages(
            row["block"], keys >> np.uint64(32), bits,
            lambda at: pack(np.diff(low[at], prepend=np.uint32(0)), counts[at]),
        )

    def answer(sent: list[bytes]) -> list[bytes]:
        parts = [unpack(body, np.uint32, np.uint8) for body in sent]
        keys = np.concatenate([np.cumsum(p[0], dtype=np.uint32) for p in parts])
        _, entry = np.unique(keys, return_inverse=True)
        total = np.bincount(entry, np.concatenate([p[1] for p in parts]))
        level = np.log2(total).astype(np.uint8)[entry]
        return [pack(x) for x in np.split(level, np.cumsum([len(p[0]) for p in parts])[:-1])]

    return answered(blocks.mapInArrow(each_block(send), _MESSAGE), answer)


def frequency(hashes: np.ndarray, bits: int, answers: list[dict] | None) -> np.ndarray:
    """For each of the block's hashes: 0 if it occurs once in all blocks, else 1 or more, by powers of two."""
    if not len(hashes):
        return np.zeros(0, np.uint8)
    _, entry = np.unique(_short(hashes, bits), return_inverse=True)
    return np.concatenate([unpack(body, np.uint8)[0] for body in bodies(answers)])[entry]
