"""Token counts and alignments against encoding whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from tripwright.llm import token_alignment, token_counts
from tripwright.llm.texts import Texts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made-up bits whose joins are hard for tokenizers: spaces of all kinds, names of special tokens, cut ones too.
BITS = [
    " ", " ", " ", "  ", "\n", "\t", "a", "word", "é", "à", "'s", "'", "'re", "r", "12", "!", "...", "<|endoftext|>", "<|endo",
    "text|>", " ", "　", "漢字", "😀", "x" * 30, " " * 20, "\u0085", "-", "<0x41>", "<s>", "\x00",
]


def odd_texts(n: int, *more: str) -> list[str | None]:
    rnd = random.Random(n)
    texts = ["".join(rnd.choice([*BITS, *more]) for _ in range(rnd.randint(0, 60))) for _ in range(n)]
    return [None, "", " ", "  ", "z" * 3000, " " * 500 + "a", *texts, texts[0]]


def test_counts_are_those_of_whole_texts():
    texts, tokenizer = odd_texts(400, "▁"), Tokenizer.from_file(BYTE_LEVEL)
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    for chunk, overlap in ((1 << 16, 256), (64, 8), (200, 40)):
        counter = token_counts.TokenCounter(BYTE_LEVEL, chunk, overlap)
        assert counter.count(Texts.of(pa.array(texts, pa.string()))).tolist() == expected, (chunk, overlap)


def test_counts_of_documents_keep_repeated_rows_and_ignore_other_columns(spark):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, None, 6), (2, "é" * 600, 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = [tuple(r) for r in token_counts.count_tokens(df, BYTE_LEVEL).collect()]
    whole = len(Tokenizer.from_file(BYTE_LEVEL).encode("é" * 600, add_special_tokens=False))
    assert sorted(got, key=repr) == sorted([(1, 7, 2), (1, 7, 2), (None, 0, 0), (2, 1200, whole)], key=repr)


def brute_alignment(texts):
    """Per text: measures of its links, all from encoding it whole and comparing all token pairs."""
    a_model, b_model = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    a_names = {i: t for t, i in a_model.get_vocab().items()}
    linked = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(whole.decode(), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_parts = [token_alignment.byte_level_bytes(a_names[i]) for i in a]
        b_parts = [token_alignment.piece_bytes(b_model.id_to_piece(i), b_model.is_byte(i)) for i in b]
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            linked.append(([], [], [], ""))
            continue
        ends = [[sum(map(len, parts[: i + 1])) for i in range(len(parts))] for parts in (a_parts, b_parts)]
        starts = [[0, *e[:-1]] for e in ends]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
        written, before = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            inside = lambda ids, stops: ",".join(str(x) for x, e in zip(ids, stops) if before < e <= end)
            written.append(f"{inside(a, ends[0])}|{inside(b, ends[1])}")
            before = end
        linked.append((a, b, links, ";".join(written)))
    count = Counter(link for _, _, links, _ in linked for link in links)
    docs = Counter(link for _, _, links, _ in linked for link in set(links))
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return [
        (
            len(a), len(b), written.count(";") + 1 if a else 0, len(links), sum(count[x] == most[x[1]] for x in links),
            sum(count[x] for x in links), sum(docs[x] > 1 for x in links), hashlib.sha256(written.encode()).hexdigest() if a else "",
        )
        for a, b, links, written in linked
    ]


def test_alignment_is_that_of_comparing_all_tokens(spark):
    texts = [t for t in odd_texts(150) if len(t or "") < 400] + ["one ▁ mark", "plain words here", "plain words here"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    index = token_alignment.index_links(df, BYTE_LEVEL, PIECES, block_bytes=3000)
    assert index.count() > 3
    rows = token_alignment.score_documents(index, bucket_bytes=1000).orderBy("doc_id").collect()
    expected = brute_alignment(texts)
    assert [tuple(r)[1:] for r in rows] == expected
    assert token_alignment.pair_counts(index).groupBy().sum("links").first()[0] == sum(r[3] for r in expected)


def test_an_empty_table_has_no_alignments(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.score_documents(token_alignment.index_links(df, BYTE_LEVEL, PIECES)).count() == 0
    assert token_counts.count_tokens(df, BYTE_LEVEL).count() == 0
