"""Allow and block pages by URL rules, with a sorted sweep over nested host intervals."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES_AT_ONCE = 50_000  # rules that a sweep holds in memory; more rules take more sweeps

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_key(host: str) -> str:
    """A host's labels from the top down, each closed by a zero: subdomains are exactly the keys that begin so."""
    return "\0".join(reversed(host.split("."))) + "\0"


def split_url(url: str = "url") -> tuple:
    """Columns host and path of a URL column; both are empty without a ``://``."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.expr(f"substring({url}, locate('://', {url}) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host.alias("host"), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The longest rule that fits each page's URL, and its verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains, for
    paths that start with its path; of several, the one with the most characters wins,
    and of equally long ones the first in order of host and path.  Rules with a null
    host, path or verdict are ignored.  Pages without a fitting rule get ``otherwise``.

    Pages are sorted by host key, in which a rule's host is an interval; a sweep keeps
    the stack of intervals that are open.  A host with very many pages is spread over
    tasks, since every sweep has its rules at hand.

    Takes page_id and url; returns page_id, host, path, rule (null if none), verdict.
    """
    key = F.concat(F.array_join(F.reverse(F.split("host", "\\.")), "\0"), F.lit("\0"))
    rows = pages.select("page_id", *split_url()).select(key.alias("key"), "page_id", "host", "path")
    rows = rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    rows = rows.repartitionByRange(F.col("key"), F.col("page_id")).sortWithinPartitions("key")
    rules = rules.select("host", "path", "verdict").dropna()
    parts = -(-rules.count() // RULES_AT_ONCE)
    for part in range(parts):
        some = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(parts)) == part).collect()
        nested: dict[str, list] = {}
        for host, path, verdict in sorted(map(tuple, some)):
            nested.setdefault(host_key(host), []).append((path, host + path, verdict))
        rows = rows.mapInArrow(_sweep(sorted(nested.items())), rows.schema)
    return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))


def _sweep(intervals: list[tuple[str, list]]):
    """Walk keys and rule intervals in one order, keeping the better of a page's rule so far and those open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following, open_rules, last = 0, [], None
        for batch in batches:
            best, verdicts = [], []
            columns = (batch.column(c).to_pylist() for c in ("key", "path", "rule", "verdict"))
            for key, path, rule, verdict in zip(*columns, strict=True):
                if key != last:
                    while following < len(intervals) and intervals[following][0] <= key:
                        start = intervals[following][0]
                        while open_rules and not start.startswith(open_rules[-1][0]):
                            open_rules.pop()
                        open_rules.append(intervals[following])
                        following += 1
                    while open_rules and not key.startswith(open_rules[-1][0]):
                        open_rules.pop()
                    last = key
                for _, rules in open_rules:
                    for start, name, says in rules:
                        if path.startswith(start) and (rule is None or (-len(name), name) < (-len(rule), rule)):
                            rule, verdict = name, says
                best.append(rule)
                verdicts.append(verdict)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(best, pa.string()), pa.array(verdicts, pa.string())], batch.schema.names
            )

    return run


#: The rules that the page query applies: host, path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Allow or block every page by the rules in ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
