"""Compare two versions of a table before the new one is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits that mark keys' hashes; a power of two, and few enough to broadcast whatever the table's size.
MARK_WORDS = 1 << 22


def compare_versions(old: DataFrame, new: DataFrame, key: str = "trip_id") -> DataFrame:
    """Rows that were added, removed or changed, and the names of the columns that differ.

    Both have the same columns, and ``key`` is unique and not NULL in each.  NULL equals
    NULL and differs from every value.  Only hashes of all rows are shuffled; whole rows are
    where these differ.  Each version is read twice, so store one that is costly to compute.
    """
    columns = [c for c in new.columns if c != key]
    old, new = without_equal_rows(old, new, key)
    pack = lambda df, side: df.select(F.col(key).alias(f"{side}_key"), F.struct(*columns).alias(side))
    both = pack(old, "old").join(pack(new, "new"), F.col("old_key") == F.col("new_key"), "full")
    differ = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    change = F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed").otherwise("changed")
    none = F.array().cast("array<string>")
    rows = both.select(F.coalesce("new_key", "old_key").alias(key), change.alias("change"), differ.alias("_differ"))
    rows = rows.where("change != 'changed' or size(_differ) > 0")
    return rows.select(key, "change", F.when(F.col("change") == "changed", F.col("_differ")).otherwise(none).alias("changed_columns"))


def without_equal_rows(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Both versions without the rows that equal each other; by chance a few of these stay, in both."""
    marks = _marks(_differing(old, new, key, [c for c in new.columns if c != key]))
    return _marked(old, marks, key), _marked(new, marks, key)


def _differing(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Hashes of the keys whose rows are not all equal or that one version lacks."""

    def hashed(df: DataFrame, is_new: bool) -> DataFrame:
        # A hash passes over NULLs, so it also takes which values are NULL.  A NULL key never finds its like.
        side = F.when(F.col(key).isNull(), F.lit(is_new))
        values = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns), side)
        return df.select(F.xxhash64(key).alias("_hash"), values.alias("_values"), F.lit(is_new).alias("_new"))

    ends = [end(c).alias(f"{name}{c}") for c in ("_values", "_new") for name, end in (("least", F.min), ("most", F.max))]
    rows = hashed(old, False).union(hashed(new, True)).groupBy("_hash").agg(*ends)
    return rows.where("least_values != most_values or least_new = most_new").select("_hash")


def _place(hashed: Column) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a hash."""
    return hashed.bitwiseAND(F.lit(MARK_WORDS - 1)), F.shiftrightunsigned(hashed, 58).cast("int")


def _marks(hashes: DataFrame) -> DataFrame:
    word, bit = _place(F.col("_hash"))
    return hashes.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))


def _marked(df: DataFrame, marks: DataFrame, key: str) -> DataFrame:
    """All rows whose key's hash is marked, and a few others that share a mark by chance."""
    word, bit = _place(F.xxhash64(key))
    return df.join(F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")
