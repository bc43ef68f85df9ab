"""Quality rules: count-based limits, and the share of a document that is content and not boilerplate.

A conditional random field labels a document's lines.  Only whole documents have quality
labels, so the lines' labels are learned in turns: lines of good documents are content;
lines of bad ones start as boilerplate and are then relabelled by the field itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.crf import BOILERPLATE, CONTENT, LineField
from tripwright.llm.line_stats import DIGIT, LOWER, SHOUT, STOP, SYMBOL, UPPER, WORD_CHARACTER, LineStats
from tripwright.llm.texts import Texts, slices
from tripwright.session import new_run_folder

TRAINING_DOCUMENTS = 2000  # labelled documents that the field learns from, at most
TRAINING_LINES = 500_000  # and the lines that they have together, at most
BATCH_BYTES = 2 << 20

# What the field starts from, for want of labels: the weight of each line feature towards boilerplate.
START = {
    "always": -2.0, "symbols": 4.0, "capitals": 3.0, "digits": 2.0, "few words": 0.3,
    "sentence marks": -1.0, "exclamations": 2.0, "repeated line": 1.5, "repeated words": 1.5,
}
START_FIELD = LineField(np.array(list(START.values())), np.array([[0.5, -0.5], [-0.5, 0.5]]))


def line_features(stats: LineStats) -> np.ndarray:
    """The features named in ``START`` for each line, from 0 to 1."""
    words = np.maximum(stats.n_words, 1)
    upper, lower = stats.per_line(UPPER), stats.per_line(LOWER)
    columns = [
        np.ones(len(words)),
        np.minimum(stats.per_line(SYMBOL) / words, 1),
        upper / np.maximum(upper + lower, 1),
        stats.per_line(DIGIT) / np.maximum(stats.end - stats.start, 1),
        stats.n_words < 4,
        np.minimum(stats.per_line(STOP) / words * 4, 1),
        np.minimum(stats.per_line(SHOUT) / words, 1),
        stats.repeats_line,
        stats.words_per_line(stats.repeated_words) / words,
    ]
    return np.column_stack(columns).astype(float)


def train_line_field(docs: DataFrame, labels: DataFrame) -> LineField:
    """Learn from all lines of at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash of their id.

    An id that several documents or labels share counts once.  If the chosen documents have
    over ``TRAINING_LINES`` lines together, those with the most lines are left out whole.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                stats = LineStats(Texts.of(part.column("text")))
                rows = line_features(stats)
                cut = [rows[a:b].reshape(-1) for a, b in zip(stats.first_line, stats.first_line[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), pa.array(cut, pa.list_(pa.float64()))],
                    ["doc_id", "quality", "lines"],
                )

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    labelled = labelled.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    folder = new_run_folder(docs.sparkSession, "labelled_documents")
    labelled.withColumn("n_lines", F.regexp_count("text", F.lit("\n")) + 1).write.parquet(folder)
    labelled = docs.sparkSession.read.parquet(folder)
    so_far = F.sum("n_lines").over(Window.orderBy("n_lines", "doc_id"))
    fitting = labelled.select("doc_id", so_far.alias("so_far")).where(F.col("so_far") <= TRAINING_LINES).select("doc_id")
    found = labelled.join(F.broadcast(fitting), "doc_id", "left_semi")
    found = found.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
    sample = found.mapInArrow(features, "doc_id long, quality int, lines array<double>").toPandas()
    if not len(sample):
        return START_FIELD
    sample = sample.sort_values(["doc_id", "quality"], kind="stable")
    lines = [np.asarray(x).reshape(-1, len(START)) for x in sample["lines"]]
    first = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    rows, bad = np.concatenate(lines), np.repeat(sample["quality"].to_numpy() == 0, np.diff(first))
    marks = np.where(bad, BOILERPLATE, CONTENT)
    for _ in range(3):
        field = LineField.fit(rows, first, marks, START_FIELD)
        marks = np.where(bad & (field.decode(rows, first) == BOILERPLATE), BOILERPLATE, CONTENT)
    return field


def judge_quality(docs: DataFrame, field: LineField = START_FIELD, least_content: float = 0.5) -> DataFrame:
    """Add the counts, the share of content and the verdict to each document.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, content_share (of
    the words, those on lines that ``field`` labels content), base_failed (under 20
    words, or over 30% of the words in repeated 8-word windows) and kept (base rules
    hold and content_share is at least ``least_content``).  A null or empty text has no
    words and fails.  Columns of the input with one of these names are replaced.
    """
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"
    added = [c.split()[0] for c in counts.split(", ")] + ["base_failed", "kept"]
    docs = docs.drop(*added)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                texts = Texts.of(part.column("text"))
                stats = LineStats(texts)
                labels = field.decode(line_features(stats), stats.first_line)
                content = stats.per_text(np.where(labels == CONTENT, stats.n_words, 0))
                sums = [texts.n_words, *(
                    stats.per_text(x).astype(np.int64)
                    for x in (stats.per_line(WORD_CHARACTER), stats.per_line(SYMBOL), stats.repeats_line, stats.words_per_line(stats.repeated_words))
                )]
                share = content / np.maximum(texts.n_words, 1)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, sums), pa.array(share)], [*part.schema.names, *added[:6]])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    judged = docs.mapInArrow(judge, f"{types}, {counts}")
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= least_content))


def quality_verdicts(spark, data_dir: str) -> DataFrame:
    """Counts and keep-or-drop verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    field = train_line_field(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_quality(docs, field).drop("text", "lang", "source", "n_chars")
