"""Staging, validation, de-duplication and enrichment on hand-built trips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import BASE_TRIP_ID, raw_trips, trip, zone_seed
from tripwright.operators import dedup, enrich, facts, staging, validation
from tripwright.sources.zones import stage_zones

AS_OF = dt.date(2025, 3, 31)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def run(spark, rows, as_of=AS_OF):
    staged = staging.stage_trips(raw_trips(spark, rows))
    valid = validation.validate_trips(staged, as_of)
    kept = dedup.deduplicate_trips(valid)
    fct = facts.fct_trips(enrich.enrich_trips_with_zones(kept, stage_zones(zone_seed(spark))))
    return staged, valid, kept, fct


def test_base_trip_metrics(spark):
    _, _, kept, fct = run(spark, [trip()])
    row = fct.collect()[0]
    assert row.trip_id == BASE_TRIP_ID
    assert row.trip_duration_minutes == 15.0
    assert row.average_speed_mph == 12.0
    assert row.tip_percentage == 20.0
    assert row.pickup_date == dt.date(2025, 1, 6) and row.pickup_hour == 8
    assert row.pickup_zone_name == "Midtown Center" and row.dropoff_zone_name == "Upper East"
    assert row.vendor_name == "Curb Mobility" and row.payment_type_description == "Credit card"
    assert row.total_amount == Decimal("22.00")
    assert fct.columns == facts.FACT_COLUMNS


VALIDATION_CASES = [
    ("dropoff equals pickup", dict(tpep_dropoff_datetime=ts("2025-01-06 08:00:00")), False),
    ("dropoff NULL", dict(tpep_dropoff_datetime=None), False),
    ("pickup just before 2020", dict(tpep_pickup_datetime=ts("2019-12-31 23:59:59"),
                                     tpep_dropoff_datetime=ts("2020-01-01 00:14:59")), False),
    ("pickup at 2020", dict(tpep_pickup_datetime=ts("2020-01-01 00:00:00"),
                            tpep_dropoff_datetime=ts("2020-01-01 00:15:00")), True),
    ("last second of as_of", dict(tpep_pickup_datetime=ts("2025-03-31 23:59:59"),
                                  tpep_dropoff_datetime=ts("2025-04-01 00:14:59")), True),
    ("midnight after as_of", dict(tpep_pickup_datetime=ts("2025-04-01 00:00:00"),
                                  tpep_dropoff_datetime=ts("2025-04-01 00:15:00")), False),
    ("24 hour boundaries in 23h02m", dict(tpep_pickup_datetime=ts("2025-01-06 10:59:00"),
                                          tpep_dropoff_datetime=ts("2025-01-07 10:01:00")), False),
    ("23 boundaries", dict(tpep_pickup_datetime=ts("2025-01-06 10:00:00"),
                           tpep_dropoff_datetime=ts("2025-01-07 09:59:59")), True),
    ("distance 0", dict(trip_distance=0.0), False),
    ("distance 200", dict(trip_distance=200.0), False),
    ("distance NULL", dict(trip_distance=None), False),
    ("distance 0.01", dict(trip_distance=0.01), True),
    ("distance 199.99", dict(trip_distance=199.99), True),
    ("negative fare", dict(fare_amount=-0.01), False),
    ("negative tip", dict(tip_amount=-0.01), False),
    ("negative total", dict(total_amount=-0.01), False),
    ("NULL fare", dict(fare_amount=None), False),
    ("negative tolls", dict(tolls_amount=-1.0), True),
    ("passengers 0", dict(passenger_count=0.0), False),
    ("passengers 9", dict(passenger_count=9.0), False),
    ("passengers NULL", dict(passenger_count=None), True),
    ("passengers 8", dict(passenger_count=8.0), True),
]


@pytest.mark.parametrize("label,changes,kept", VALIDATION_CASES, ids=[c[0] for c in VALIDATION_CASES])
def test_validation_rule(spark, label, changes, kept):
    staged = staging.stage_trips(raw_trips(spark, [trip(**changes)]))
    assert validation.validate_trips(staged, AS_OF).count() == (1 if kept else 0)
    quarantined = validation.quarantine_invalid_trips(staged, AS_OF).collect()
    assert len(quarantined) == (0 if kept else 1)
    if quarantined:
        assert quarantined[0].failed_rules, "a rejected row names its failing rules"


def test_failed_rules_are_listed_in_order(spark):
    row = trip(trip_distance=0.0, passenger_count=9.0, fare_amount=-1.0,
               tpep_dropoff_datetime=ts("2025-01-06 07:00:00"))
    staged = staging.stage_trips(raw_trips(spark, [row]))
    got = validation.quarantine_invalid_trips(staged, AS_OF).collect()[0].failed_rules
    assert got == ["V1", "V5", "V6", "V7"]


def test_zero_fare_and_sub_second_trip(spark):
    rows = [
        trip(fare_amount=0.0, tip_amount=0.0, total_amount=7.0),
        trip(tpep_pickup_datetime=ts("2025-01-06 09:00:00.100000"),
             tpep_dropoff_datetime=ts("2025-01-06 09:00:00.900000"), total_amount=23.0),
        trip(tpep_pickup_datetime=ts("2025-01-06 10:00:00.900000"),
             tpep_dropoff_datetime=ts("2025-01-06 10:00:01.100000"), total_amount=24.0),
    ]
    fct = run(spark, rows)[3].orderBy("total_amount").collect()
    assert fct[0].tip_percentage is None
    assert fct[1].trip_duration_minutes == 0.0 and fct[1].average_speed_mph is None
    assert fct[2].trip_duration_minutes == pytest.approx(1 / 60)


def test_tip_percentage_rounds_on_binary_value(spark):
    fct = run(spark, [trip(fare_amount=3.2, tip_amount=0.18, total_amount=5.0)])[3]
    assert fct.collect()[0].tip_percentage == 5.62


def test_money_rounds_half_away_on_binary_value(spark):
    staged = staging.stage_trips(raw_trips(spark, [trip(extra=1.005, tolls_amount=-2.5, mta_tax=0.125)]))
    row = staged.collect()[0]
    assert row.extra_amount == Decimal("1.00")
    assert row.tolls_amount == Decimal("-2.50")
    assert row.mta_tax_amount == Decimal("0.13")


def test_labels_decode_raw_values(spark):
    rows = [
        trip(vendorid=99, ratecodeid=99.0, payment_type=99, store_and_fwd_flag=None, total_amount=3.0),
        trip(vendorid=None, ratecodeid=None, payment_type=None, store_and_fwd_flag="y", total_amount=1.0),
        trip(ratecodeid=1.5, passenger_count=2.5, store_and_fwd_flag="Y", total_amount=2.0),
    ]
    got = staging.stage_trips(raw_trips(spark, rows)).orderBy("total_amount").collect()
    assert [r.vendor_name for r in got] == ["Unknown", "Curb Mobility", "Unknown"]
    assert [r.rate_code_description for r in got] == ["Unknown", "Unknown", "Unknown"]
    assert [r.payment_type_description for r in got] == ["Unknown", "Credit card", "Unknown"]
    assert [r.is_store_and_forward for r in got] == [False, True, False]
    # 1.5 and 2.5 round half to even.
    assert got[1].rate_code_id == 2 and got[1].passenger_count == 2


def test_exact_twin_keeps_one_row(spark):
    kept = run(spark, [trip(), trip()])[2]
    assert kept.count() == 1


def test_twin_with_null_passengers_loses(spark):
    kept = run(spark, [trip(passenger_count=None), trip()])[2].collect()
    assert len(kept) == 1 and kept[0].passenger_count == 1


def test_twin_with_null_congestion_loses(spark):
    kept = run(spark, [trip(congestion_surcharge=None), trip()])[2].collect()
    assert kept[0].congestion_surcharge_amount == Decimal("2.50")


def test_twin_in_earlier_file_wins(spark):
    twin = trip(filename="/landing/trips_2024-12.parquet", trip_distance=4.0)
    kept = run(spark, [trip(), twin])[2].collect()
    assert kept[0].trip_distance_miles == 4.0


def test_invalid_twin_never_displaces_valid_row(spark):
    kept = run(spark, [trip(), trip(trip_distance=0.0, filename="/landing/trips_2024-12.parquet")])[2]
    assert [r.trip_distance_miles for r in kept.collect()] == [3.0]


def test_null_key_parts_group_together_and_hash(spark):
    kept = run(spark, [trip(vendorid=None), trip(vendorid=None, trip_distance=5.0)])[2].collect()
    assert len(kept) == 1
    assert kept[0].trip_distance_miles == 3.0


def test_unknown_zones_keep_null_labels(spark):
    fct = run(spark, [trip(pulocationid=998, total_amount=1.0), trip(pulocationid=999, total_amount=2.0)])[3]
    rows = fct.collect()
    assert len(rows) == 2 and all(r.pickup_zone_name is None and r.pickup_borough is None for r in rows)
