"""Score documents for quality with boosted trees over their statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.boosted_trees import BoostedTrees
from tripwright.llm.line_stats import DIGIT, LOWER, SHOUT, STOP, SYMBOL, UPPER, WORD_CHARACTER, LineStats
from tripwright.llm.texts import Texts, slices
from tripwright.session import new_run_folder

TRAINING_ROWS = 20_000  # labelled documents that the trees learn from, at most
BATCH_BYTES = 2 << 20


def document_features(texts: Texts) -> np.ndarray:
    """Statistics of each text; an empty text has zeros."""
    stats = LineStats(texts)
    words, size = texts.n_words, np.diff(texts.ends)
    per_word, per_byte = np.maximum(words, 1), np.maximum(size, 1)
    characters, symbols, upper, lower, digits, stops, shouts = (
        stats.per_text(stats.per_line(kind)) for kind in (WORD_CHARACTER, SYMBOL, UPPER, LOWER, DIGIT, STOP, SHOUT)
    )
    full = stats.n_words > 0
    lines = np.maximum(stats.per_text(full), 1)
    per_line = stats.per_line(SYMBOL) / np.maximum(stats.n_words, 1)
    loud = stats.per_line(UPPER) > stats.per_line(LOWER)
    return np.column_stack([
        np.log1p(words), characters / per_word, symbols / per_word, upper / np.maximum(upper + lower, 1),
        digits / per_byte, stops / per_word, shouts / per_word, (size - characters) / per_byte, np.log1p(lines),
        stats.per_text(full & (stats.n_words < 4)) / lines, stats.per_text(stats.repeats_line) / lines,
        stats.per_text(stats.words_per_line(stats.repeated_words)) / per_word,
        stats.per_text((per_line > 0.3) * stats.n_words) / per_word, stats.per_text(loud * stats.n_words) / per_word,
    ]).astype(float)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: str = "false") -> DataFrame:
    """Score every document from 0 to 1; higher means that a quality label of 1 is likelier.

    ``held_out`` is a condition on doc_id; rows it holds for are scored but never learned
    from.  The trees learn from at most ``TRAINING_ROWS`` labelled rows, chosen by a hash
    of their id; without any, every score is 0.5.  Only the text enters a score.  Returns
    doc_id, held_out, score.  A null text is scored like an empty one.
    """
    spark = docs.sparkSession

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                rows = document_features(Texts.of(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "features"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>"
    folder = new_run_folder(spark, "features")
    docs.select("doc_id", "text").mapInArrow(measure, schema).write.parquet(folder)
    measured = spark.read.schema(schema).parquet(folder).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))

    known = measured.where("not held_out").join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    # The rows with the smallest hashes.  A bound on the hash leaves about a tenth more than
    # are taken, so that tasks send no others to be compared.
    number = F.xxhash64("doc_id")
    share = min(1.0, 1.1 * TRAINING_ROWS / max(known.count(), 1))
    sample = known.where(number <= int(share * (2**64 - 1)) - 2**63 if share < 1 else F.lit(True))
    sample = sample.orderBy(number, "features", "quality").limit(TRAINING_ROWS).select("features", "quality").toPandas()
    if len(sample):
        trees = BoostedTrees.fit(np.stack(sample["features"]), sample["quality"].to_numpy().astype(float))
    else:
        trees = BoostedTrees.fit(np.zeros((2, 1)), np.array([0.0, 1.0]), trees=0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:1], batch.column("held_out"), pa.array(trees.score(rows))], ["doc_id", "held_out", "score"])

    return measured.mapInArrow(score, schema.replace("features array<double>", "held_out boolean, score double"))


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, with a quarter of the ids held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_quality(docs, labels, "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2")
    return scored.withColumn("predicted", F.expr("cast(score >= 0.7 as int)"))
