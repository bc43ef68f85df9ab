"""Joins on keys where NULL matches NULL, and the rows whose key repeats."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.broadcast import bounded_broadcast
from tripwright.session import ensure_checkpoint_dir


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the key columns appear once, from ``left``.

    The right side's keys are renamed first, so a frame may be joined with one
    derived from itself.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = reduce(lambda x, y: x & y, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_rk_{k}" for k in keys])


def maybe_repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key comes more than once, and by chance a few others.

    Where most keys are unique, this leaves little to group: only hashes of the keys are shuffled.
    """
    ensure_checkpoint_dir(df.sparkSession)
    hashed = F.xxhash64(*keys)
    repeated = df.groupBy(hashed.alias("_hash")).count().where("count > 1").select("_hash").checkpoint()
    return df.join(bounded_broadcast(repeated), hashed == F.col("_hash"), "left_semi")
