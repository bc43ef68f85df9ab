"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.session import new_run_folder

EDGES_PER_FILE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a, b of one orderable type).

    Alternates two steps until no edge changes: every node's larger neighbours are tied to
    its smallest neighbour, then its smaller ones are.  Both keep connectivity and turn
    each component into a star, in a number of rounds that grows with the logarithm of
    its longest path.  Every round's edges are written to the shared folder, so a lost
    executor costs one round at most.  Returns node, component.
    """
    spark = edges.sparkSession
    folder = new_run_folder(spark, "components")

    def store(df: DataFrame, step: int, before: int | None = None) -> tuple[DataFrame, tuple]:
        df = df.where("a != b").distinct()
        if before is not None:  # a file for every million edges of the step before, not one for every task
            df = df.coalesce(before // EDGES_PER_FILE + 1)
        df.write.parquet(f"{folder}/{step}")
        df = spark.read.schema(df.schema).parquet(f"{folder}/{step}")
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def star(df: DataFrame, links: DataFrame, smaller: bool) -> DataFrame:
        """Tie the neighbours b of each a to the smallest node around a."""
        least = df.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return tied.union(least.select("a", F.col("least").alias("b"))) if smaller else tied

    current, mark = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    for step in range(1, 100):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both, both.where("b > a"), smaller=False).union(
            both.groupBy("a").agg(F.min("b").alias("b")).where("b < a")
        )
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        current, new = store(star(down, down, smaller=True), step, mark[0])
        if new == mark:
            break
        mark = new
    else:
        raise RuntimeError("components are still changing after 99 rounds")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
