"""Stages that turn raw documents into a tokenised training set.

Each stage takes the documents that the one before it kept, as a DataFrame, and the
folder with the other tables (labels, benchmark).  ``run`` applies them in turn and
stores every stage's result, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.decontamination import find_leaks
from tripwright.llm.mixing import mix_sources, word_ranges
from tripwright.llm.ngram_join import near_duplicates
from tripwright.llm.quality_rules import judge_quality, train_line_field
from tripwright.llm.tokens import token_positions, write_token_files
from tripwright.operators.broadcast import bounded_broadcast
from tripwright.session import new_run_folder

KEYS = 250_000  # row keys that are broadcast; more are joined by a shuffle
READ = ("doc_id", "text", "source")  # the columns that stages work with


def packed(docs: DataFrame) -> DataFrame:
    """Put all columns that no stage reads into one, so that none has the name of a column that a stage adds."""
    others = [c for c in docs.columns if c not in READ]
    return docs.select(*(c for c in READ if c in docs.columns), F.struct(*others).alias("others")) if others else docs


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as they were before :func:`packed`."""
    return docs.select(*(F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base limits or are mostly boilerplate."""
    field = train_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return unpacked(judge_quality(packed(docs), field).where("kept"), docs.columns)


def row_key(docs: DataFrame) -> Column:
    """A key that only rows with equal doc_id and text share; it sorts by doc_id, rows without one last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"), F.xxhash64(*docs.columns).alias("row")
    )


def one_row_each(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """Leave one row of ``keyed`` for each key in ``repeated``; only rows with these keys are grouped.

    Both have the column _key; ``repeated`` is a stored table without repeats.
    """
    if repeated.isEmpty():
        return keyed
    repeated = bounded_broadcast(repeated, KEYS)
    once = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(repeated, "_key", "left_anti").unionByName(once)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one with the smallest doc_id.

    Among rows that share that doc_id, the text's hash decides.  A row without a doc_id
    is kept only if its whole group has none.  Texts without words are in no group.
    """
    rows = packed(docs)
    keyed = rows.withColumn("_key", row_key(rows))
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    keys = groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("_key"))
    keys = keys.agg(F.first("component_id").alias("kept"), F.count("*").alias("rows")).where("_key != kept or rows > 1")
    folder = new_run_folder(spark, "near_copies")
    keys.select("_key", (F.col("_key") == F.col("kept")).alias("kept")).write.parquet(folder)
    keys = spark.read.parquet(folder)
    kept = keyed.join(bounded_broadcast(keys.where("not kept").select("_key"), KEYS), "_key", "left_anti")
    return unpacked(one_row_each(kept, keys.where("kept").select("_key")), docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = find_leaks(packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return unpacked(found.where("size(leaks) = 0"), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out parts of documents so that sources meet their target weights.

    Returns one row for each range of a document's words in a drawn block, with the
    document's other columns.  Rows stand in the order of the mix: the ranges of a block
    follow each other, and so do the blocks of an output shard.  A document without words
    is left out; one without a doc_id takes part like any other.
    """
    documents, slots = mix_sources(docs)
    key = lambda text_hash: F.struct("doc_id", F.col("source").cast("string").alias("source"), text_hash.alias("hash")).alias("_key")
    own = key(F.col("text_hash"))
    drawn = slots.select("shard", "turn", F.explode("pieces").alias("piece")).select("shard", "turn", "piece.*")
    drawn = drawn.join(documents.select("row", own), "row")
    drawn = drawn.groupBy("_key").agg(F.collect_list(F.struct("offset", "words", "shard", "turn", "place")).alias("_ranges"))
    # Rows that are equal in all of the key have their ranges in one list, so one of them takes all.
    folder = new_run_folder(spark, "repeated_rows")
    documents.where("size > 0").groupBy(own).count().where("count > 1").select("_key").write.parquet(folder)
    keyed = one_row_each(packed(docs).withColumn("_key", key(F.xxhash64("text"))), spark.read.parquet(folder))
    texts = word_ranges(F.col("text"), F.col("_ranges")).alias("text")
    mixed = keyed.join(drawn, "_key").withColumn("_piece", F.explode(F.arrays_zip(F.col("_ranges").alias("range"), texts)))
    mixed = mixed.select("doc_id", "source", *(["others"] if "others" in keyed.columns else []), "_piece.range.*", "_piece.text")
    return unpacked(mixed.repartition("shard").sortWithinPartitions("shard", "turn", "place"), docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents to token files in the order of the mix; returns where each one's ids lie."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_positions(write_token_files(docs, tokenizer, new_run_folder(spark, "tokens"), keep_order=True))


STAGES = [
    ("quality rules", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_test_items),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    folder = new_run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
