"""Align the tokens of two tokenizers over all documents and score the pairs that overlap.

A byte-level tokenizer (A) and a piece tokenizer (B) cut the same bytes.  Where tokens of
both end, a group ends; tokens whose bytes overlap are linked.  How often a pair of ids is
linked in the whole corpus tells which A ids stand for which B id.

The pairs are kept as an inverted index.  Documents are numbered inside blocks, and a
pair's documents are bitmaps of 64 at a time, of which only words with a bit are stored.
One bitmap holds the documents where the first bit of the pair's number of links is set,
the next one those with the second bit, and so on.  Counting bits in these planes gives
the pair's links; counting them in the planes' union gives its documents.  Blocks have
no document in common, so only a pair's counts leave its block, to a bucket that holds
all pairs of the same B id.  The corpus-wide counts come back to the block, and the
bitmaps hand them on to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwright.llm import blocks as B
from tripwright.llm.stretches import VISIBLE, Memo, stretches
from tripwright.llm.texts import Texts, mix64, slices, span_hashes
from tripwright.session import new_run_folder

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 64 << 20  # text per bucket
MEMO_ENTRIES = 1_000_000  # a task forgets its stretches beyond that many

MARK = "▁".encode()  # how pieces write a space
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_bytes(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own code; the other 68 byte values, in
    order, are written as the characters from 256 on.
    """
    return bytes(_BYTE_OF[c] for c in entry)


_OWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _OWN} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_OWN)))}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """The bytes that a piece stands for: <0xHH> is one byte, and the mark U+2581 a space."""
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()


# Each 16-bit id as right-aligned decimal digits, and how many digits it has.
_DIGITS = np.array([str(i).rjust(5) for i in range(1 << 16)], "S5").view(np.uint8).reshape(-1, 5)
_WIDTH = (_DIGITS != 0x20).sum(axis=1)


def written_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of ids written as ``a1,a2|b1;`` one after the other, and where each group's text ends.

    ``group_a`` and ``group_b`` have the ascending number of each id's group.
    """
    n_a, n_b = np.bincount(group_a), np.bincount(group_b)
    at_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]
    at_b = np.arange(len(b)) + np.cumsum(n_a)[group_b]
    ids, after = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a, b
    last = np.cumsum(n_a + n_b)
    after[last - n_b - 1], after[last - 1] = ord("|"), ord(";")
    cells = np.concatenate([_DIGITS[ids], after[:, None]], axis=1)
    return cells[np.arange(6) >= 5 - _WIDTH[ids][:, None]], np.cumsum(_WIDTH[ids] + 1)[last - 1]


class Aligner:
    """Aligns each distinct stretch of text once; a text's alignment is that of its stretches in turn."""

    def __init__(self, byte_level_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = sorted((i, t) for t, i in self.a.get_vocab(with_added_tokens=False).items())
        self.a_bytes = {i: byte_level_bytes(t) for i, t in names}
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.a_size = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_size = np.array([len(x) for x in self.b_bytes])
        self._forget()

    def _forget(self) -> None:
        self.memo = Memo()
        self.groups: list[bytes] = []
        self.pairs, self.measures = np.zeros(0, np.uint32), np.zeros((0, len(_MEASURES)), np.int64)
        self.pair_start, self.valid = np.zeros(1, np.int64), np.zeros(0, bool)

    def _encode(self, texts: list[bytes]) -> list[tuple[list[int], list[int]] | None]:
        """Both tokenizers' ids of each text, which begins with a space; None if they don't spell it."""
        strings = [t.decode() for t in texts]
        pieces = self.b.encode([t[1:] for t in strings], num_threads=1)
        found = [(a.ids, b) for a, b in zip(self.a.encode_batch_fast(strings, add_special_tokens=False), pieces, strict=True)]
        spells = lambda table, ids, text: b"".join([table[i] for i in ids]) == text
        return [f if spells(self.a_bytes, f[0], t) and spells(self.b_bytes, f[1], t) else None for f, t in zip(found, texts)]

    def _learn(self, new: list[bytes], together: int = 256) -> None:
        """Align new stretches.  Those that can follow each other in a text are encoded in one string."""
        joins = [len(t) > 1 and VISIBLE[t[1]] and t[-1] != 0x20 and MARK not in t for t in new]
        runs = [(i, min(i + together, len(new))) for i in range(0, len(new), together)]
        runs = [r for i, j in runs for r in ([(i, j)] if all(joins[i:j]) else [(k, k + 1) for k in range(i, j)])]
        found = self._encode([b"".join(new[i:j]) for i, j in runs])
        valid = np.repeat([f is not None for f in found], [j - i for i, j in runs])
        spelled = [f for f in found if f]
        a, b = (np.array([i for f in spelled for i in f[side]], np.int64) for side in (0, 1))
        ends = np.cumsum(np.where(valid, [len(t) for t in new], 0))  # of stretches, in the bytes of those that are spelled
        marks = np.zeros((2, ends[-1] + 1), bool)
        marks[0, np.cumsum(self.a_size[a])] = marks[1, np.cumsum(self.b_size[b])] = True
        places = np.flatnonzero(marks[0] | marks[1])  # a link ends where a token of either does
        end_a, end_b = marks[:, places]
        token_a, token_b = np.cumsum(end_a) - end_a, np.cumsum(end_b) - end_b
        shared = end_a & end_b
        group = np.cumsum(shared) - shared
        counts = [np.searchsorted(places[at], ends, "right") for at in (end_a, end_b, shared, slice(None))]
        self.measures = np.concatenate([self.measures, np.diff(np.stack(counts, axis=1), axis=0, prepend=0)])
        self.pairs = np.concatenate([self.pairs, (b[token_b] << 16 | a[token_a]).astype(np.uint32)])
        self.pair_start = np.concatenate([self.pair_start, self.pair_start[-1] + counts[3]])
        self.valid = np.concatenate([self.valid, valid])
        if len(places):
            text, text_ends = written_groups(a, b, group[end_a], group[end_b])
            text, cuts = text.tobytes(), np.concatenate([[0], text_ends])[counts[2]].tolist()
            self.groups += [text[i : max(i, j - 1)] for i, j in zip([0, *cuts[:-1]], cuts)]
        else:
            self.groups += [b""] * len(new)

    def align_texts(self, column: pa.Array) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
        """Measures and groups of each text, then all links: the pair of ids and the number of the text."""
        column = pc.fill_null(column, "").cast(pa.large_string())
        texts = Texts.of(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), column, pa.scalar("", pa.large_string())))
        starts, ends, first = stretches(texts)
        if len(self.memo) > MEMO_ENTRIES:
            self._forget()
        numbers = self.memo.numbers(
            span_hashes(texts.data, starts, ends),
            lambda at: self._learn([texts.data[a:b].tobytes() for a, b in zip(starts[at], ends[at])]),
        )
        sizes = np.diff(first)
        owner = np.repeat(np.arange(len(texts)), sizes)
        good = np.diff(texts.ends) > 1  # more than the space put before the text
        good[owner[~self.valid[numbers]]] = False
        total = np.concatenate([np.zeros((1, len(_MEASURES)), np.int64), np.cumsum(self.measures[numbers], axis=0)])
        measured = np.where(good[:, None], total[first[1:]] - total[first[:-1]], 0)
        hashed = [
            hashlib.sha256(b";".join([self.groups[n] for n in numbers[a:b].tolist()])).hexdigest() if fine else ""
            for a, b, fine in zip(first[:-1], first[1:], good)
        ]
        used = good[owner]
        numbers, owner = numbers[used], owner[used]
        count = self.pair_start[numbers + 1] - self.pair_start[numbers]
        before = np.cumsum(count) - count
        pairs = self.pairs[np.repeat(self.pair_start[numbers] - before, count) + np.arange(count.sum())]
        columns = {name: pa.array(measured[:, i]) for i, name in enumerate(_MEASURES)} | {"groups_sha256": pa.array(hashed, pa.string())}
        return columns, pairs, np.repeat(owner, count)


# --- the inverted index of one block ------------------------------------------------


class PairIndex:
    """For each pair of ids, bitmaps of the documents that link it.

    ``pairs`` ascends.  Word w of the bitmaps belongs to pair ``pair[w]`` and stands for the
    64 documents from ``64 * word[w]`` on.  ``planes[k]`` has the words and masks of the
    documents whose number of links has bit k set.
    """

    def __init__(self, pairs: np.ndarray, pair: np.ndarray, word: np.ndarray, planes: list[tuple[np.ndarray, np.ndarray]]):
        self.pairs, self.pair, self.word, self.planes = pairs, pair, word, planes

    @classmethod
    def of(cls, pairs: np.ndarray, docs: np.ndarray) -> PairIndex:
        """The index of links, given as the pair and the document of each."""
        posting, links = np.unique(pairs.astype(np.uint64) << np.uint64(32) | docs.astype(np.uint64), return_counts=True)
        pairs, docs = (posting >> np.uint64(32)).astype(np.uint32), posting.astype(np.uint32)
        starts = np.flatnonzero(np.diff(posting >> np.uint64(6), prepend=np.uint64(2**64 - 1)))  # a new pair or word
        planes, bit = [], np.uint64(1) << (docs & np.uint32(63)).astype(np.uint64)
        for plane in range(int(links.max(initial=0)).bit_length()):
            masks = np.bitwise_or.reduceat(np.where(links >> plane & 1, bit, np.uint64(0)), starts)
            words = np.flatnonzero(masks)
            planes.append((words.astype(np.uint32), masks[words]))
        distinct, pair = np.unique(pairs[starts], return_inverse=True)
        return cls(distinct, pair.astype(np.uint32), docs[starts] >> np.uint32(6), planes)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's links and documents."""
        links, union = np.zeros(len(self.pairs), np.int64), np.zeros(len(self.pair), np.uint64)
        for plane, (words, masks) in enumerate(self.planes):
            union[words] |= masks
            np.add.at(links, self.pair[words], np.bitwise_count(masks).astype(np.int64) << plane)
        docs = np.zeros(len(self.pairs), np.int64)
        np.add.at(docs, self.pair, np.bitwise_count(union).astype(np.int64))
        return links, docs

    def sums(self, scores: np.ndarray, n_docs: int) -> np.ndarray:
        """Per document, the scores of its links' pairs summed; ``scores`` has a row for each kind of score."""
        out = np.zeros((len(scores), n_docs + 64), np.int64)
        for plane, (words, masks) in enumerate(self.planes):
            bits = np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
            at, bit = np.nonzero(bits)
            docs = self.word[words][at].astype(np.int64) * 64 + bit
            for total, score in zip(out, scores, strict=True):
                np.add.at(total, docs, score[self.pair[words]][at] << plane)
        return out[:, :n_docs]

    def packed(self) -> bytes:
        sizes = np.array([len(words) for words, _ in self.planes], np.int64)
        words = [np.concatenate([p[i] for p in self.planes]) if self.planes else np.zeros(0, t) for i, t in ((0, np.uint32), (1, np.uint64))]
        return B.pack(np.diff(self.pairs, prepend=np.uint32(0)), np.diff(self.pair, prepend=np.uint32(0)), self.word, sizes, *words)

    @classmethod
    def unpacked(cls, body: bytes) -> PairIndex:
        pairs, pair, word, sizes, words, masks = B.unpack(body, np.uint32, np.uint32, np.uint32, np.int64, np.uint32, np.uint64)
        cuts = np.cumsum(sizes)[:-1]
        planes = list(zip(np.split(words, cuts), np.split(masks, cuts), strict=True)) if len(sizes) else []
        return cls(np.cumsum(pairs, dtype=np.uint32), np.cumsum(pair, dtype=np.uint32), word, planes)


# --- all blocks ---------------------------------------------------------------------


def index_links(docs: DataFrame, byte_level_path: str, piece_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align all documents and store them in blocks, each with an inverted index of its linked pairs."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_path, piece_path)
        for batch in batches:
            for part in slices(batch, "text", block_bytes):
                columns, pairs, owner = aligner.align_texts(part.column("text"))
                rows = pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | columns)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(rows)
                body = PairIndex.of(pairs, owner).packed()
                yield pa.RecordBatch.from_pydict({"n_bytes": [part.nbytes], "docs": [sink.getvalue().to_pybytes()], "pairs": [body]})

    folder = new_run_folder(docs.sparkSession, "token_links")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, "n_bytes long, docs binary, pairs binary")
    rows = rows.select(F.monotonically_increasing_id().alias("block"), "n_bytes", "docs", "pairs")
    rows.write.parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)


def pair_counts(index: DataFrame) -> DataFrame:
    """Every linked pair of ids in the corpus: a, b, links, documents."""

    def count(row: dict) -> Iterator[pa.RecordBatch]:
        own = PairIndex.unpacked(row["pairs"])
        links, docs = own.counts()
        columns = [pa.array((own.pairs & 0xFFFF).astype(np.int32)), pa.array((own.pairs >> 16).astype(np.int32)), pa.array(links), pa.array(docs)]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "links", "documents"])

    counts = index.select("pairs").mapInArrow(B.each_block(count), "a int, b int, links long, documents long")
    return counts.groupBy("a", "b").agg(F.sum("links").alias("links"), F.sum("documents").alias("documents"))


def _by_bucket(pairs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each pair's bucket, which its B id decides, and the order that sorts the pairs by bucket."""
    buckets = mix64((pairs >> np.uint32(16)).astype(np.uint64) + np.uint64(1)) >> np.uint64(64 - bits)
    order = np.argsort(buckets, kind="stable")
    return buckets[order], order


def score_documents(index: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """How well each document's links agree with the whole corpus.

    Returns one row per document: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose pair is the most frequent of its B id, ties included), count_sum (the
    pairs' corpus-wide numbers of links, summed over the document's links), n_shared
    (links whose pair other documents have too) and groups_sha256.
    """
    total = index.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(4, (total // bucket_bytes).bit_length())

    def send(row: dict) -> Iterator[pa.RecordBatch]:
        own = PairIndex.unpacked(row["pairs"])
        links, docs = own.counts()
        buckets, order = _by_bucket(own.pairs, bits)
        pairs, links, docs = own.pairs[order], links[order], docs[order].astype(np.uint32)
        cut = lambda at: B.pack(np.diff(pairs[at], prepend=np.uint32(0)), links[at], docs[at])
        yield from B.messages(row["block"], buckets, bits, cut)

    def answer(sent: list[bytes]) -> list[bytes]:
        parts = [B.unpack(body, np.uint32, np.int64, np.uint32) for body in sent]
        pairs, entry = np.unique(np.concatenate([np.cumsum(p[0], dtype=np.uint32) for p in parts]), return_inverse=True)
        links, docs = np.zeros((2, len(pairs)), np.int64)
        np.add.at(links, entry, np.concatenate([p[1] for p in parts]))
        np.add.at(docs, entry, np.concatenate([p[2] for p in parts]))
        firsts = np.flatnonzero(np.diff(pairs >> np.uint32(16), prepend=np.uint32(2**32 - 1)))
        most = np.repeat(np.maximum.reduceat(links, firsts), np.diff(np.append(firsts, len(pairs))))
        links, best, shared = links[entry], (links == most)[entry].astype(np.uint8), (docs > 1)[entry].astype(np.uint8)
        cuts = np.cumsum([len(p[0]) for p in parts])[:-1]
        return [B.pack(*found) for found in zip(*(np.split(x, cuts) for x in (links, best, shared)))]

    def score(row: dict) -> Iterator[pa.RecordBatch]:
        own, docs = PairIndex.unpacked(row["pairs"]), B.read_docs(row["docs"])
        scores = np.zeros((3, len(own.pairs)), np.int64)
        if len(own.pairs):
            found = [B.unpack(body, np.int64, np.uint8, np.uint8) for body in B.bodies(row["answers"])]
            order = _by_bucket(own.pairs, bits)[1]
            for i in range(3):
                scores[i, order] = np.concatenate([f[i] for f in found])
        count_sum, n_best, n_shared = own.sums(scores, docs.num_rows)
        columns = {n: docs.column(n) for n in ("doc_id", *_MEASURES)}
        columns |= {"n_best": n_best, "count_sum": count_sum, "n_shared": n_shared, "groups_sha256": docs.column("groups_sha256")}
        yield pa.RecordBatch.from_pydict(columns)

    answers = B.answered(index.select("block", "pairs").mapInArrow(B.each_block(send), "block long, bucket long, body binary"), answer)
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, n_shared long, groups_sha256 string"
    return index.join(answers, "block", "left").mapInArrow(B.each_block(score), schema)


def aligned_documents(spark, data_dir: str) -> DataFrame:
    """Every document's links between a byte-level and a piece tokenizer, scored over all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    index = index_links(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return score_documents(index)
