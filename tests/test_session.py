"""Session settings that keep a task's share of the trips small."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import raw_trips, trip
from tripwright.operators import dedup, staging
from tripwright.plans.warehouse import TripWarehouse, WarehouseInputs

SPLIT, PARTITIONS = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_deduplication_is_dealt_finely_despite_few_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    TripWarehouse(session, WarehouseInputs.from_directory("/unread"))
    # Partitions below a byte are never merged, so the result shows how finely the trips are dealt.
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1b")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    kept = dedup.deduplicate_trips(staging.stage_trips(raw_trips(session, [trip(total_amount=20.0 + n) for n in range(60)])))
    assert kept.select(F.spark_partition_id()).distinct().count() > 20


def test_settings_of_the_session_are_kept(spark):
    session = spark.newSession()
    session.conf.set(SPLIT, "7m")
    session.conf.set(PARTITIONS, "77")
    TripWarehouse(session, WarehouseInputs.from_directory("/unread"))
    assert (session.conf.get(SPLIT), session.conf.get(PARTITIONS)) == ("7m", "77")


def test_a_large_stored_file_can_be_read_by_many_tasks(spark, tmp_path):
    session = spark.newSession()
    TripWarehouse(session, WarehouseInputs.from_directory("/unread"))
    session.range(6_000_000, numPartitions=1).select(F.xxhash64("id").alias("number")).write.parquet(str(tmp_path / "stored"))
    (file,) = (tmp_path / "stored").glob("*.parquet")
    stored = pq.read_metadata(file)
    assert max(stored.row_group(i).total_byte_size for i in range(stored.num_row_groups)) < 20 << 20
