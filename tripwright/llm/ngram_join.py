"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

1. Every shingle's number of documents is counted through small messages.  A document
   linked to another shares at least the threshold's part of its shingles, so documents
   with more unique shingles than that are done.  Most documents leave here.
2. The others are put together by their rarest shingles: of two linked sets, each has a
   shared shingle among the first few in any common order.  Documents that such
   shingles connect form a family; links exist only inside families.
3. A family of a few hundred sets is one tile.  A larger one is split into bands of set
   sizes and these into tiles, each with the family's first set beside its own.  In a tile,
   bitmaps of hashed shingles bound the overlap of two sets from above by counting bits,
   and only sets that pass are intersected as sorted arrays.
4. A large family that is not yet one group goes on: its tiles are compared with those of
   the same and the neighbouring band, but for pairs of sets already in its largest group.

To count every link, large families go to step 4 at once, and no pair is left out there.

Families, tiles and groups are worked out on row numbers and sizes.  A set itself travels
only to the tiles that compare it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm import blocks as B
from tripwright.operators.broadcast import bounded_broadcast
from tripwright.operators.components import connected_components
from tripwright.llm.texts import Texts, window_hashes
from tripwright.session import new_run_folder

PLACES = 250_000  # rows that say which set goes to which tile; up to so many are broadcast
TILE = 512  # sets of one band that a tile compares at most, on either side
TILE_SHINGLES = 1 << 21  # and about how many shingles they have together


def shingle_sets(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, ascending; text i has ``values[ends[i]:ends[i + 1]]``.

    A text with fewer words than ``length`` has its whole word sequence as one shingle.
    """
    words = texts.word_hashes(fold_case=True)
    starts, values = texts.word_windows(words, length)
    text = texts.text_of_word[starts]
    for short in range(1, length):
        found = np.flatnonzero(texts.n_words == short)
        if len(found):
            at = texts.first_word[found]
            text = np.concatenate([text, found])
            values = np.concatenate([values, window_hashes(words, short)[at] ^ np.uint64(short)])
    order = np.argsort(text, kind="stable")
    text, values = text[order], values[order]
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[ends]


def needed(size, percent: int):
    """The fewest shared shingles that a set of ``size`` has with any set linked to it."""
    return -(-size * percent // 100)


def linked(shared, a, b, percent: int):
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common shingles reach the similarity."""
    return 100 * shared >= percent * (a + b - shared)


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 75, count_links: bool = False) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    Two documents link when the size of their sets' intersection is at least ``percent``
    hundredths of their union's.  Words are separated by ASCII white space, and A-Z
    count as a-z.  A text of fewer than ``length`` words is one shingle; a text without
    words, or null, links with nothing.

    Takes doc_id and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable by links, itself
    included).  A null doc_id takes part, but names a group only if no other can.

    ``count_links`` adds n_links, the number of other rows that a row links with.  Near
    copies of one text all link with each other, so the comparisons then grow with the
    square of their number; without it, most pairs of one group are never compared.
    """
    spark = docs.sparkSession
    blocks, bits = B.write_blocks(docs, "near_duplicates")

    def shingles(batch: pa.RecordBatch) -> np.ndarray:
        return shingle_sets(Texts.of(batch.column("text")), length)[0]

    def candidates(row: dict) -> Iterator[pa.RecordBatch]:
        batch = B.read_docs(row["docs"])
        values, ends = shingle_sets(Texts.of(batch.column("text")), length)
        level = B.frequency(values, bits, row["answers"])
        common = np.diff(np.concatenate([[0], np.cumsum(level > 0)])[ends])
        size, seen = np.diff(ends), set()
        keys, sets, rarest = ([None] * len(size) for _ in range(3))
        for i in np.flatnonzero((size > 0) & (common >= needed(size, percent))):
            own, often = values[ends[i] : ends[i + 1]], level[ends[i] : ends[i + 1]]
            keys[i] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            if keys[i] in seen:
                continue
            seen.add(keys[i])
            first = np.lexsort((own, often))[: size[i] - needed(size[i], percent) + 1]
            sets[i] = own[often > 0].tobytes()  # the others are in no other set
            rarest[i] = own[first[often[first] > 0]].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(keys, pa.binary()), pa.array(sets, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "key", "shingles", "rarest"],
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, key binary, shingles binary, rarest array<long>"
    counted = blocks.join(B.count_hashes(blocks, bits, shingles), "block", "left")
    rows = counted.mapInArrow(B.each_block(candidates), schema)
    rows = _stored(rows.select(F.monotonically_increasing_id().alias("row"), "*"), "shingle_sets")

    # Equal sets are one node, named by the first row that holds it; copies meet again at the end.
    holder = F.expr("if(rarest is null, null, row)")
    sets = rows.where("key is not null").groupBy("key")
    sets = sets.agg(F.min(holder).alias("row"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    sets = _stored(sets, "distinct_sets")
    members = _families(rows, sets, percent)
    if count_links:
        links = _stored(_compare(rows, _paired_tiles(members.withColumn("close", F.lit(False))), percent, True), "links")
        nodes = connected_components(links.where("b is not null").select("a", "b"))
        counts = links.where("b is null").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links"))
        sets = sets.join(counts, "row", "left")
        extra = [(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")]
    else:
        nodes, extra = _groups(rows, members, percent), []
    parts = sets.join(nodes.withColumnRenamed("node", "row"), "row", "left").select("key", F.coalesce("component", "row").alias("part"), *extra)
    grouped = rows.where("key is not null").select("doc_id", "n_shingles", "key").join(parts, "key")
    least = grouped.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    alone = rows.where("key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    columns = ["doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])]
    return grouped.join(least, "part").select(columns).union(alone.select(columns))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _families(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets that may have links, each with its family; sets of a large family also have a band of sizes."""
    rare = rows.join(sets.select("row"), "row", "left_semi").select("row", F.explode("rarest").alias("shingle"))
    first = rare.groupBy("shingle").agg(F.min("row").alias("a"), F.max("row").alias("last")).where("a != last")
    near = rare.join(first.drop("last"), "shingle").where("a != row").select("a", F.col("row").alias("b")).distinct()
    family = connected_components(near).select(F.col("node").alias("row"), F.col("component").alias("family"))
    members = sets.select("row", "n_shingles", "copies").join(family, "row")
    sizes = members.groupBy("family").agg((_parts() > 1).alias("large"))
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9)
    return _stored(members.join(sizes, "family").withColumn("band", F.when(F.col("large"), band).otherwise(-1)), "families")


def _compare(rows: DataFrame, places: DataFrame, percent: int, every: bool) -> DataFrame:
    """Send the sets to their tiles and compare them there; see :func:`_compare_tile`."""
    tiles = rows.where("shingles is not null").select("row", "shingles").join(bounded_broadcast(places, PLACES), "row").groupBy("tile")
    return tiles.applyInArrow(lambda tile: _compare_tile(tile, percent, every), "a long, b long, links long")


def _groups(rows: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The groups of linked sets: node, component.  Sets without a link are left out."""
    links = _stored(_compare(rows, _own_tiles(members), percent, False).select("a", "b"), "links")
    groups = connected_components(links)
    grouped = members.where("large").join(groups.withColumnRenamed("node", "row"), "row", "left")
    grouped = grouped.withColumn("part_of", F.coalesce("component", "row")).drop("component")
    largest = grouped.groupBy("family", "part_of").count().groupBy("family")
    largest = largest.agg(F.max(F.struct("count", "part_of"))["part_of"].alias("largest"), F.count("*").alias("groups"))
    still_open = grouped.join(largest.where("groups > 1"), "family").withColumn("close", F.expr("part_of = largest"))
    still_open = _stored(still_open.select("row", "n_shingles", "copies", "family", "band", "close"), "open_families")
    if still_open.isEmpty():
        return groups
    return connected_components(links.union(_compare(rows, _paired_tiles(still_open), percent, False).select("a", "b")))


def _parts() -> Column:
    """Into how many parts a group of sets is dealt, so that each fits in a tile."""
    return F.ceil(F.greatest(F.count("*") / TILE, F.sum("n_shingles") / TILE_SHINGLES))


def _cells(members: DataFrame, *cell: str) -> tuple[DataFrame, DataFrame]:
    """Deal the members of each cell into parts that fit in a tile; returns them, and each cell's number of parts."""
    cells = members.groupBy(*cell).agg(_parts().alias("parts"))
    return members.join(cells, list(cell)).withColumn("part", F.pmod(F.xxhash64("row"), "parts")), cells


def _own_tiles(members: DataFrame) -> DataFrame:
    """Put each set in one tile with others of its family and size band, beside the family's first set."""
    placed, cells = _cells(members, "family", "band")
    hubs = members.where("row = family").select("row", "n_shingles", "copies", "family")
    parts = cells.where("band >= 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    names = ["row", "n_shingles", "copies", "family", "band", "part"]
    tiles = placed.select(names).union(parts.join(hubs, "family").select(names))
    yes, no = F.lit(True), F.lit(False)
    return tiles.select(
        "row", "n_shingles", "copies", F.xxhash64("family", "band", "part").alias("tile"), yes.alias("first"), yes.alias("twin"), no.alias("close")
    )


def _paired_tiles(members: DataFrame) -> DataFrame:
    """Send each set to the tiles that compare it with sets of its own and the next size band.

    A pair is compared in one tile.  Sets in the family's largest group meet only the others.
    """
    placed, cells = _cells(members, "family", "band", "close")
    # Pairs of cells that can hold a link: the same or the next band, not both in the largest group.
    left, right = (cells.select("family", *(F.col(c).alias(f"{c}_{s}") for c in ("band", "close", "parts"))) for s in "lr")
    pairs = left.join(right, "family").where(
        "band_r between band_l and band_l + 1 and not (close_l and close_r)"
        " and (band_l != band_r or close_l <= close_r)"
    )
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts_r") - 1))
    grid = pairs.withColumn("part_l", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts_l") - 1)))
    grid = grid.withColumn("part_r", parts).where(
        "band_l != band_r or close_l != close_r or part_l <= part_r"
    )
    names = ["family", "band_l", "close_l", "part_l", "band_r", "close_r", "part_r"]
    grid = grid.select(*names, F.xxhash64(*names).alias("tile"))
    twin = F.expr("band_l = band_r and close_l = close_r and part_l = part_r")
    sides = [
        grid.select("family", "tile", *(F.col(f"{c}_{s}").alias(c) for c in ("band", "close", "part")), F.lit(s == "l").alias("first"), twin.alias("twin"))
        for s in "lr"
    ]
    where = sides[0].union(sides[1].where("not twin"))
    return placed.join(where, ["family", "band", "close", "part"]).select("row", "n_shingles", "copies", "tile", "first", "twin", "close")


def _compare_tile(tile: pa.Table, percent: int, every: bool) -> pa.Table:
    """Compare a tile's sets; returns rows of a, b and links.

    Rows with b are links that connect the sets as all their links do.  With ``every``,
    no pair is skipped, and rows without b say how many documents set a links with here.
    """
    rows, sets = tile["row"].to_numpy(), [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
    size, copies, held = tile["n_shingles"].to_numpy(), tile["copies"].to_numpy(), np.array([len(s) for s in sets])
    width = 1 << max(8, int(2 * held.max()).bit_length())  # bits of a signature
    signs = np.zeros((len(sets), width // 64), np.uint64)
    for sign, own in zip(signs, sets, strict=True):
        np.bitwise_or.at(sign, (own % np.uint64(width) // np.uint64(64)).astype(np.int64), np.uint64(1) << own % np.uint64(64))
    # From here on, shingles are their places in the tile's sorted list of them.
    shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(places.astype(np.int32), np.cumsum(held)[:-1])
    own = np.zeros(len(shingles), np.int32)
    close = tile["close"].to_numpy().astype(bool)
    group = np.where(close, -1, np.arange(len(sets)))  # those close to each other are one group already
    first, twin = tile["first"].to_numpy().astype(bool), tile["twin"][0].as_py()
    links, found = [], np.zeros(len(sets), np.int64)
    for i in np.flatnonzero(first):
        others = np.flatnonzero((np.arange(len(sets)) > i) if twin else ~first)
        if not every:
            others = others[group[others] != group[i]]
        # A bit that only one of the two has stands for a shingle that the other lacks.
        most = np.minimum(
            held[i] - np.bitwise_count(signs[i] & ~signs[others]).sum(axis=1, dtype=np.int64),
            held[others] - np.bitwise_count(signs[others] & ~signs[i]).sum(axis=1, dtype=np.int64),
        )
        others = others[linked(most, size[i], size[others], percent)]
        if not len(others):
            continue
        own[sets[i]] = 1
        shared = np.add.reduceat(own[np.concatenate([sets[j] for j in others])], np.cumsum(held[others]) - held[others])
        own[sets[i]] = 0
        others = others[linked(shared, size[i], size[others], percent)]
        found[i] += copies[others].sum()
        found[others] += copies[i]
        for j in others[group[others] != group[i]]:
            if group[i] != group[j]:
                links.append((rows[i], rows[j], None))
                group[group == group[j]] = group[i]
    if every:
        links += [(rows[i], None, found[i]) for i in np.flatnonzero(found)]
    return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(("a", "b", "links"), zip(*links) if links else ([],) * 3)})


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates and number of links: five-word shingles, similarity 0.75 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), count_links=True)
