"""Mix sources to target weights by drawing fixed-length blocks of their words.

Each source's documents are laid end to end and cut into blocks.  The mix draws a
number of blocks that meets the source's target: slot i takes the block that a
pseudorandom permutation of the source's block indexes gives for i, over and over.  A
hash of the slot chooses its output shard and its turn there.  So the sources' counts in
the shards are one multinomial draw, given that each source's counts add up to its slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.session import new_run_folder

BLOCK_WORDS = 256
ROUNDS = 24
SHARD_WORDS = 1 << 22  # words of an output shard, on average


def slot_of_block(block: Column, blocks: Column, seed: Column) -> Column:
    """The slot, from 0 to ``blocks`` - 1, that the source's permutation maps to ``block``.

    A swap-or-not shuffle: each round pairs an index with its mirror about a random
    point and a hash of the pair says whether they change places.
    """

    def swap(index: Column, step: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(seed, step), blocks) - index, blocks)
        return F.when(F.xxhash64(seed, step, F.greatest(index, mirror)) % 2 == 0, mirror).otherwise(index)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), block.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that the mix takes of each source (columns source, source_size).

    Sources in order of their names, null last, have ``weights`` in turn and divide
    ``share`` times all words.  No source gives more than ``most`` times its size; what
    is over goes to the others by weight.  Only the list of sources is in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(most))
    # In order of cap / weight, the first sources are capped; the rest share what is left at one rate.
    rows = rows.withColumn("rate_cap", F.col("cap") / F.col("weight"))
    order = Window.orderBy("rate_cap", F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("rate", left / heavy)
    rate = F.min(F.when(F.col("rate") <= F.col("rate_cap"), F.struct("rate_cap", "rate"))).over(everything)["rate"]
    target = F.least("cap", F.coalesce(rate * F.col("weight"), "cap"))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    shard_words: int = SHARD_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents' words; returns (documents, slots).

    documents: row (a number of its own for each input row), doc_id, source, text_hash,
    size (words), source_size, target (of its source), first_block.
    slots: source, slot, shard, turn (slots of a shard follow each other by it), block and
    pieces, the documents' words in the drawn block in their order: place (in the block),
    row, offset (in the document, from 0) and words (their number).  A document's words are
    drawn ``most`` times, rounded up, at most.

    A null or empty text has no words and is in no slot.  A null source is a source.
    Sources of few words have shorter blocks, so that they too come near their target.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string").alias("source"),
        F.xxhash64("text").alias("text_hash"), size.alias("size"),
    )
    folder = new_run_folder(spark, "mix")
    sized.write.parquet(folder)
    sized = spark.read.schema(sized.schema).parquet(folder)

    # Where each document begins in its source: sums over chunks of documents, then inside a chunk.
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    chunks, shards = rows // 50_000 + 1, int(words * share) // shard_words + 1
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(chunks)))
    sized = sized.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))  # joins need no null
    chunk_sizes = sized.groupBy("name", "source", "chunk").agg(F.sum("size").alias("words"))
    sources = chunk_sizes.groupBy("name", "source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources.drop("name"), weights, share, most)
    targets = targets.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    length = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.ceil(F.col("source_size") / 200)))
    targets = targets.withColumn("length", length.cast("long")).withColumns({
        "blocks": F.ceil(F.col("source_size") / F.col("length")),
        "draws": F.round(F.col("target") / F.col("length")).cast("long"),
    })
    before = F.sum("words").over(Window.partitionBy("name").orderBy("chunk")) - F.col("words")
    chunk_starts = chunk_sizes.select("name", "chunk", before.alias("chunk_start")).join(targets, "name")
    inside = F.sum("size").over(Window.partitionBy("name", "chunk").orderBy("doc_id", "text_hash", "row")) - F.col("size")
    placed = sized.withColumn("inside", inside).join(chunk_starts, ["name", "chunk"])
    placed = placed.withColumn("start", F.col("chunk_start") + F.col("inside"))
    placed = placed.withColumn("first_block", F.expr("if(size > 0, start div length, null)"))

    pieces = placed.where("size > 0").withColumn(
        "block", F.explode(F.expr("sequence(first_block, (start + size - 1) div length)"))
    )
    begin = F.expr("greatest(start, block * length)")
    words = F.expr("least(start + size, (block + 1) * length)") - begin
    piece = F.struct(
        (begin - F.col("block") * F.col("length")).alias("place"), "row", (begin - F.col("start")).alias("offset"), words.alias("words")
    )
    blocks = pieces.groupBy("name", "source", "block", "blocks", "draws").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    first = slot_of_block(F.col("block"), F.col("blocks"), F.xxhash64("name"))
    slots = blocks.withColumn("first", first).where("first < draws").withColumn(
        "slot", F.explode(F.expr("sequence(first, draws - 1, blocks)"))
    )
    turn = F.xxhash64("name", "slot")
    shard = F.pmod(turn, F.lit(shards)).cast("int")
    documents = placed.select("row", "doc_id", "source", "text_hash", "size", "source_size", "target", "first_block")
    return documents, slots.select("source", "slot", shard.alias("shard"), turn.alias("turn"), "block", "pieces")


def word_ranges(text: Column, ranges: Column) -> Column:
    """The texts of ``ranges`` (structs with offset and words) of a text's words, with the white space after them.

    The text is cut into words once, whatever the number of ranges.
    """
    words = F.regexp_extract_all(text, F.lit(r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))

    def cut(found: Column) -> Column:
        return F.transform(ranges, lambda r: F.array_join(F.slice(found, (r["offset"] + 1).cast("int"), r["words"].cast("int")), ""))

    return F.transform(F.array(words), cut)[0]


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    documents, slots = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = slots.select(F.explode("pieces").alias("p")).groupBy("p.row").agg(F.sum("p.words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
