"""Deal documents into shards that are balanced in bytes, tokens and rows at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.session import new_run_folder

BUNDLES = 8192  # small groups are packed in so many bundles
LARGE = 64  # a group over 1/LARGE of a shard, in any measure, is packed on its own and numbered in parts


def place_items(items: np.ndarray, shards: int) -> np.ndarray:
    """Vector bin packing: the shard of each item (rows: its share of each measure).

    Items are taken from the largest down.  Each goes where the dot product of its
    vector with the shard's residual capacity is highest.
    """
    residual = np.full((shards, items.shape[1]), 1 / shards)
    out = np.zeros(len(items), np.int64)
    for i in np.argsort(-items.max(axis=1), kind="stable"):
        out[i] = np.argmax(residual @ items[i])
        residual[out[i]] -= items[i]
    return out


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Give each document a shard and a place in it; shards get near-equal bytes, and tokens and rows follow.

    Documents with equal texts stay together if they fit in a shard, that is, if they have
    at most a shard's even share of each measure.  Larger groups are split by a hash of
    doc_id.  The driver sees only sums of a bounded number of bundles.

    Takes doc_id and text; returns one row per input row: doc_id, size (UTF-8 bytes, and
    8 for the id), n_words, text_crc32, shard, slot (from 0, gapless in each shard).  A
    null text counts as empty.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    folder = new_run_folder(spark, "sizes")
    measured.write.parquet(folder)
    measured = spark.read.schema(measured.schema).parquet(folder)

    measures = [F.sum("size"), F.sum("n_words"), F.count("*")]
    total = np.maximum([x or 0 for x in measured.agg(*measures).first()], 1)
    sums = measured.groupBy("group").agg(*(m.alias(f"m{i}") for i, m in enumerate(measures)))
    share = F.greatest(*(F.col(f"m{i}") / F.lit(float(t)) for i, t in enumerate(total))) * shards * LARGE
    # At most three groups for each LARGE-th of a shard are that large, which bounds this table.
    fits = F.greatest(*(F.col(f"m{i}") - F.lit(-(-int(t) // shards)) for i, t in enumerate(total))) <= 0
    large = sums.select("group", F.ceil(share).alias("parts"), fits.alias("fits")).where("parts > 1")
    split = measured.join(F.broadcast(large), "group", "left")
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("doc_id", "size"), "parts"))
    item = F.when(part.isNull(), F.pmod("group", F.lit(BUNDLES))).otherwise(F.xxhash64("group", part))
    # Parts of a group that fits are numbered apart, so that no task has all its rows, but go to one shard.
    split = split.withColumn("item", item).withColumn("whole", F.when(F.col("fits"), F.col("group")).otherwise(item))

    sizes = [m.alias(f"m{i}") for i, m in enumerate(measures)]
    items = split.groupBy("whole", "item").agg(*sizes).orderBy("whole", "item").toPandas()
    wholes = items.groupby("whole")[["m0", "m1", "m2"]].sum()
    shard = place_items(wholes.to_numpy(float) / total * [2, 1, 1], shards)
    items["shard"] = shard[wholes.index.get_indexer(items["whole"])]
    items["first_slot"] = items.groupby("shard")["m2"].cumsum() - items["m2"]
    rows = [tuple(map(int, r)) for r in items[["item", "shard", "first_slot"]].to_numpy()]
    places = spark.createDataFrame(rows, "item long, shard int, first_slot long")
    place = F.row_number().over(Window.partitionBy("item").orderBy("doc_id", "text_crc32")) - 1
    return split.join(F.broadcast(places), "item").select(
        "doc_id", "size", "n_words", "text_crc32", "shard", (F.col("first_slot") + place).alias("slot")
    )


def document_shards(spark, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal size."""
    placed = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), 24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
