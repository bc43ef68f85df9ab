"""Remove repeated substrings of the corpus with sorted suffixes.

A suffix array of the whole corpus would hold one entry a byte.  Here only places that
can lie in a repeated string enter it:

1. Each string of ``length`` bytes has an anchor, the 24 bytes inside it with the
   smallest hash, so equal strings have equal anchors at equal offsets.  Anchors that
   occur once in the corpus are dropped.
2. The others are gathered by anchor with the bytes around them.  The suffixes behind an
   anchor, and the reversed prefixes before it, are sorted (deep-shallow sorting), which
   gives the lengths they share.  Two contexts hold the same string at an offset if they
   share enough bytes on both sides; the smallest doc_id among them decides.

A phrase that a large part of the corpus holds, each time with other text around it, would
gather more contexts behind its anchor than one task can sort.  The strings around such
an anchor are dealt by their own hashes instead, with the smallest doc_id that holds each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm import blocks as B
from tripwright.llm.suffix_sort import sort_suffixes
from tripwright.llm.texts import Texts, covered, window_hashes

ANCHOR = 24
BLOCK_BYTES = 1 << 20  # every byte takes some dozens of bytes of memory while its block is at work
BUCKET_BYTES = 4 << 20
HOT_ANCHOR = 1 << 16  # occurrences from which an anchor's strings are dealt one by one
OUTSIDE = 0xFF  # never part of UTF-8; stands for what lies beyond a text's ends


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``length`` values."""
    width = 1
    while width * 2 <= length:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (length - width)], values[length - width :]) if width < length else values


def _anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``length`` bytes that lie in one text."""
    offsets = length - ANCHOR + 1
    hashes = window_hashes(texts.data, ANCHOR)
    if len(texts.data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rank = (hashes >> np.uint64(32)).astype(np.uint32)
    smallest = _sliding(rank, offsets, np.minimum)
    # Strings that would run over a text's end choose nothing.
    sizes = np.diff(texts.ends)
    tail = np.minimum(sizes, length - 1)
    change = np.bincount(texts.ends[1:] - tail, minlength=len(texts.data) + 1)
    change -= np.bincount(texts.ends[1:], minlength=len(change))
    smallest[np.cumsum(change)[: len(smallest)] > 0] = 0
    padded = np.zeros(len(smallest) + 2 * (offsets - 1), np.uint32)
    padded[offsets - 1 : offsets - 1 + len(smallest)] = smallest
    at = np.flatnonzero(_sliding(padded, offsets, np.maximum) == rank)
    return at, hashes[at]


def remove_repeated_substrings(docs: DataFrame, length: int = 50, hot_anchor: int = HOT_ANCHOR) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts in a document with a smaller doc_id.

    Texts are taken as UTF-8; strings don't cross documents, may overlap, and are judged
    on the input, not on what is left.

    Takes doc_id and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining
    bytes; a cut may split a character).  A null text counts as empty.  Rows with the
    same doc_id don't remove each other's bytes; rows without a doc_id count as largest.

    ``hot_anchor`` bounds what one task sorts and doesn't change the result: contexts of
    anchors that occur at least so often (rounded up to a power of two) are compared string by string.
    """
    if not ANCHOR < length <= ANCHOR + 32:
        raise ValueError(f"length must be {ANCHOR + 1} to {ANCHOR + 32} bytes")
    blocks, bits = B.write_blocks(docs, "substrings", BLOCK_BYTES, BUCKET_BYTES)
    hot_level = max(1, (hot_anchor - 1).bit_length())
    side = length - ANCHOR  # bytes before and after an anchor that its strings can reach

    def contexts(batch: pa.RecordBatch, texts: Texts, answers: list[dict]) -> tuple[np.ndarray, ...]:
        """Positions of repeated anchors, their hashes, whether they are hot, and the bytes around them."""
        at, hashes = _anchors(texts, length)
        level = B.frequency(hashes, bits, answers)
        at, hashes, hot = at[level > 0], hashes[level > 0], level[level > 0] >= hot_level
        padded = np.full(len(texts.data) + 2 * side + ANCHOR, OUTSIDE, np.uint8)
        padded[side : side + len(texts.data)] = texts.data
        around = np.lib.stride_tricks.sliding_window_view(padded, 2 * side + ANCHOR)[at]
        text = np.searchsorted(texts.ends, at, "right") - 1
        before, after = at - texts.ends[text], texts.ends[text + 1] - at - ANCHOR
        for i in np.flatnonzero((before < side) | (after < side)):
            around[i, : max(0, side - before[i])] = OUTSIDE
            around[i, side + ANCHOR + min(side, after[i]) :] = OUTSIDE
        return at, hashes, hot, around

    def distinct(hashes: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and class of each distinct context, in the order of their anchors' buckets."""
        full = _row_hashes(around) >> np.uint64(bits) | (hashes >> np.uint64(64 - bits)) << np.uint64(64 - bits)
        _, first, entry = np.unique(full, return_index=True, return_inverse=True)
        return first, entry

    def anchor_hashes(batch: pa.RecordBatch) -> np.ndarray:
        return _anchors(Texts.of(batch.column("text")), length)[1]

    def send(row: dict) -> Iterator[pa.RecordBatch]:
        batch = B.read_docs(row["docs"])
        texts = Texts.of(batch.column("text"))
        at, hashes, hot, around = contexts(batch, texts, row["answers"])
        first, _ = distinct(hashes, around)
        ids = B.ranks(batch)[np.searchsorted(texts.ends, at[first], "right") - 1]
        strings, holders, _ = _strings(around[first[hot[first]]], ids[hot[first]], side)
        first, ids = first[~hot[first]], ids[~hot[first]]
        around = around[first]
        # A bucket's message has its contexts and its strings.
        buckets = np.concatenate([hashes[first], strings]) >> np.uint64(64 - bits)
        order = np.argsort(buckets, kind="stable")

        def body(cut: slice) -> bytes:
            entries = order[cut]
            own, single = entries[entries < len(first)], entries[entries >= len(first)] - len(first)
            return B.pack(around[own].reshape(-1), ids[own], strings[single], holders[single])

        yield from B.messages(row["block"], buckets[order], bits, body)

    def answer(sent: list[bytes]) -> list[bytes]:
        parts = [B.unpack(body, np.uint8, np.int64, np.uint64, np.int64) for body in sent]
        around, ids, strings, holders = (np.concatenate(column) for column in zip(*parts))
        masks = _held_before(around.reshape(-1, 2 * side + ANCHOR), ids, side)
        before = _smaller_holder(strings, holders)
        cuts = [np.cumsum([len(p[i]) for p in parts])[:-1] for i in (1, 3)]
        return [B.pack(*both) for both in zip(np.split(masks, cuts[0]), np.split(before, cuts[1]), strict=True)]

    joined = blocks.join(B.count_hashes(blocks, bits, anchor_hashes), "block", "left")
    held = B.answered(joined.mapInArrow(B.each_block(send), B._MESSAGE), answer)

    def cut(row: dict) -> Iterator[pa.RecordBatch]:
        batch = B.read_docs(row["docs"])
        texts = Texts.of(batch.column("text"))
        removed = np.zeros(len(texts.data), bool)
        at, hashes, hot, around = contexts(batch, texts, row["answers"])
        if len(at):
            first, entry = distinct(hashes, around)
            answers = [B.unpack(body, np.uint64, np.bool_) for body in B.bodies(row["held"])]
            masks, before = (np.concatenate(column) for column in zip(*answers))
            ids = B.ranks(batch)[np.searchsorted(texts.ends, at, "right") - 1]
            mask = np.zeros(len(first), np.uint64)
            mask[~hot[first]] = masks
            mask = np.where(ids > ids[first][entry], _whole(around, side), mask[entry])
            starts = np.zeros(len(removed), bool)
            for offset in range(side + 1):
                starts[at[mask >> np.uint64(offset) & np.uint64(1) > 0] - offset] = True
            _, holders, place = _strings(around[first[hot[first]]], ids[first[hot[first]]], side)
            # The largest doc_id that may keep each string; the last entry is for strings that run over a text's end.
            keeps = np.append(np.where(before, np.iinfo(np.int64).min, holders), np.iinfo(np.int64).max)
            row_of = np.cumsum(hot[first]) - 1
            at, ids, place_of = at[hot], ids[hot], row_of[entry[hot]]
            for offset in range(side + 1 if len(at) else 0):
                starts[at[ids > keeps[place[place_of, offset]]] - offset] = True
            removed = covered(np.flatnonzero(starts), length, len(removed))
        gone = np.concatenate([[0], np.cumsum(removed)])
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        opens[texts.ends[:-1][np.diff(texts.ends) > 0]] |= removed[texts.ends[:-1][np.diff(texts.ends) > 0]]
        spans = np.concatenate([[0], np.cumsum(opens)])
        n_removed = np.diff(gone[texts.ends])
        kept = [
            texts.data[a:b][~removed[a:b]].tobytes() if n else texts.data[a:b].tobytes()
            for a, b, n in zip(texts.ends[:-1], texts.ends[1:], n_removed, strict=True)
        ]
        columns = {"doc_id": batch.column("doc_id"), "n_bytes": np.diff(texts.ends), "n_removed": n_removed}
        yield pa.RecordBatch.from_pydict(
            columns | {"n_spans": np.diff(spans[texts.ends]), "kept": pa.array(kept, pa.binary())}
        )

    both = joined.join(held.withColumnRenamed("answers", "held"), "block", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    return both.mapInArrow(B.each_block(cut), schema)


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    wide = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    wide[:, : rows.shape[1]] = rows
    return window_hashes(wide.view(np.uint64).reshape(-1), wide.shape[1] // 8)[:: wide.shape[1] // 8]


def _whole(around: np.ndarray, side: int) -> np.ndarray:
    """A bit for each offset at which a string around the anchor lies in its text."""
    before = (around[:, :side] != OUTSIDE).sum(axis=1)[:, None]
    after = (around[:, -side:] != OUTSIDE).sum(axis=1)[:, None]
    offset = np.arange(side + 1)
    fits = (offset <= before) & (side - offset <= after)
    return fits @ (np.uint64(1) << offset.astype(np.uint64))


def _strings(around: np.ndarray, ids: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes, ascending, of all strings in some contexts, and the smallest id that holds each.

    Also returns, for each context and offset, the place of its string among them, or -1
    where the string would run over the text's end.
    """
    length = side + ANCHOR
    fits = (_whole(around, side)[:, None] >> np.arange(side + 1, dtype=np.uint64) & np.uint64(1)) > 0
    hashes = [_row_hashes(around[:, side - offset : side - offset + length]) for offset in range(side + 1)]
    strings, entry = np.unique(np.stack(hashes, axis=1)[fits], return_inverse=True)
    holders = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(holders, entry, np.broadcast_to(ids[:, None], fits.shape)[fits])
    place = np.full(fits.shape, -1)
    place[fits] = entry
    return strings, holders, place


def _smaller_holder(strings: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """For each string with an id that holds it: is there an entry of the same string with a smaller id?"""
    distinct, entry = np.unique(strings, return_inverse=True)
    smallest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(smallest, entry, holders)
    return smallest[entry] < holders


def _held_before(around: np.ndarray, ids: np.ndarray, side: int) -> np.ndarray:
    """For each context a bit per offset: does a document with a smaller id hold the string there?"""
    _, first, entry = np.unique(_row_hashes(around), return_index=True, return_inverse=True)
    context, smallest = around[first], np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(smallest, entry, ids)
    _, anchor = np.unique(_row_hashes(context[:, side : side + ANCHOR]), return_inverse=True)
    mixed = np.flatnonzero(np.bincount(anchor)[anchor] > 1)  # contexts whose anchor has others too
    anchor = anchor[mixed]
    behind = _shared_groups(context[mixed, side + ANCHOR :], anchor)
    before = _shared_groups(np.ascontiguousarray(context[mixed, side - 1 :: -1]), anchor)
    masks = np.zeros(len(ids), np.uint64)
    for offset in range(side + 1):
        holder = smallest.copy()  # the smallest id that holds the string at this offset
        if len(mixed):
            group = behind(side - offset).astype(np.uint64) << np.uint64(32) | before(offset).astype(np.uint64)
            order = np.argsort(group)
            starts = np.flatnonzero(np.diff(group[order], prepend=~group[order[:1]]))
            least = np.minimum.reduceat(smallest[mixed][order], starts)
            holder[mixed[order]] = np.repeat(least, np.diff(starts, append=len(order)))
        masks |= (holder[entry] < ids).astype(np.uint64) << np.uint64(offset)
    return masks & _whole(around, side)


def _shared_groups(suffixes: np.ndarray, anchor: np.ndarray):
    """A function of a depth: numbers that are equal for suffixes of one anchor that agree so far."""
    order, shared = sort_suffixes(suffixes, anchor)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return lambda depth: np.cumsum(shared < depth)[place]


def repeated_substrings(spark, data_dir: str) -> DataFrame:
    """Documents with the 50-byte strings removed that a document with a smaller doc_id also has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = F.sha2("kept", 256).alias("kept_sha256")
    return remove_repeated_substrings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", kept)
