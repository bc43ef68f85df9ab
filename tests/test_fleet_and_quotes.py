"""Fleet size, flows, demand levels, quotes, releases, versions and repeated recordings, on made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.operators import demand_levels, fleet, quotes, recordings, release, reports, versions
from tripwright.sources import weather as weather_source

from tests.builders import replies, weather_body

DAY = dt.datetime(2025, 6, 2)


def minutes(n: float) -> dt.datetime:
    return DAY + dt.timedelta(minutes=n)


def test_cabs_in_use_equal_looking_at_every_instant(spark):
    rnd = random.Random(4)
    spans = [(s := rnd.randrange(0, 600) / 2, s + rnd.choice([0.5, 5, 17, 60, 200, 1400])) for _ in range(150)]
    df = spark.createDataFrame([(minutes(a), minutes(b)) for a, b in spans], "pickup_at timestamp_ntz, dropoff_at timestamp_ntz")
    got = {(r.date_day, r.hour): (r.peak_trips, r.peak_at, r.avg_trips) for r in fleet.cabs_in_use_hourly(df).collect()}
    expected = {}
    for hour in range(40):
        steps = [hour * 60 + i / 2 for i in range(120)]  # all times are full or half minutes
        busy = [sum(a <= t < b for a, b in spans) for t in steps]
        if any(busy):
            start = minutes(hour * 60)
            expected[start.date(), start.hour] = (max(busy), minutes(steps[busy.index(max(busy))]), pytest.approx(sum(busy) / 120))
    assert got == expected


def test_flow_shares_solve_the_long_run(spark):
    rows = [(1, 2)] * 3 + [(2, 1), (2, 3), (2, 2), (4, 1)]  # nobody leaves zone 3, nobody comes to 4
    df = spark.createDataFrame(rows, "pickup_location_id int, dropoff_location_id int")
    zones = spark.createDataFrame([(1, "One", "X"), (2, "Two", None)], "location_id int, zone_name string, borough string")
    got = fleet.zone_flow_share(df, zones).orderBy("location_id").collect()
    moves = np.full((4, 4), 0.15 / 4)
    moves[2] = 1 / 4
    for a, b in rows:
        moves[a - 1, b - 1] += 0.85 / sum(r[0] == a for r in rows)
    exact = np.linalg.matrix_power(moves, 200)[0]
    assert [r.flow_share for r in got] == pytest.approx(exact.tolist(), rel=1e-9)
    assert [tuple(r)[:5] for r in got] == [(1, "One", "X", 3, 2), (2, "Two", None, 3, 4), (3, None, None, 0, 1), (4, None, None, 1, 0)]
    assert fleet.zone_flow_share(df.limit(0), zones).count() == 0


def splits(n, shortest=4):
    yield [0]
    for last in range(shortest, n - shortest + 1):
        yield from ([*runs, last] for runs in splits(last, shortest))


def test_level_runs_are_the_cheapest_of_all_splits():
    rnd = random.Random(2)
    for n in (7, 8, 12, 17):
        for _ in range(8):
            series = [rnd.choice([0, 3, 9]) + rnd.randint(0, 2) * (i > n // 2) for i in range(n)]
            noise = np.mean(np.diff(series) ** 2) / 2

            def cost(runs):
                parts = [series[a:b] for a, b in zip(runs, [*runs[1:], n])]
                return round(sum(np.var(p) * len(p) + 4 * np.log(n) * noise for p in parts), 7), len(runs), runs

            assert demand_levels.level_runs(series) == (min(splits(n), key=cost) if n >= 8 else [0])
    assert demand_levels.level_runs([5] * 20) == [0]
    assert demand_levels.level_runs([1, 2] * 5 + [90, 91] * 5) == [0, 10]


def test_demand_levels_cover_full_weeks_of_loaded_months(spark):
    weeks = demand_levels.full_weeks(["2025-05", "2025-06", "2025-02"])
    assert weeks[0] == dt.date(2025, 2, 3) and weeks[-1] == dt.date(2025, 6, 23) and len(weeks) == 3 + 8
    rows = [(7, dt.date(2025, 5, 5))] * 11 + [(7, dt.date(2025, 6, 30)), (8, dt.date(2025, 6, 30))]  # the last week isn't full
    df = spark.createDataFrame(rows, "pickup_location_id int, pickup_date date")
    got = demand_levels.zone_demand_levels(df, ["2025-02", "2025-05", "2025-06"]).collect()
    assert [tuple(r) for r in got] == [(7, weeks[0], weeks[-1], 1.0)]


FACT = (
    "trip_id string, vendor_id int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, pickup_location_id int, "
    "dropoff_location_id int, fare_amount decimal(10,2), total_amount decimal(10,2), trip_duration_minutes double, "
    "pickup_borough string, dropoff_borough string"
)


def fact(spark, rows):
    df = spark.createDataFrame(rows, FACT)
    return df.withColumn("pickup_date", F.to_date("pickup_at")).withColumn("pickup_hour", F.hour("pickup_at").cast("bigint"))


def made_up_trips(n, seed=1):
    """Made-up trips on few routes, with fares that depend on the route."""
    rnd = random.Random(seed)
    for i in range(n):
        a, b, start = rnd.choice([1, 1, 1, 2, 3]), rnd.choice([1, 2, 3]), rnd.randrange(0, 60 * 24 * 50)
        fare, length = 10 * a + 5 * b + rnd.choice([0, 0, 1, 2, 9]), 8 * b + rnd.choice([0, 0, 1, 9])
        borough = {1: "X", 2: "Unknown", 3: None}
        yield f"{i:04d}", 1, minutes(start), minutes(start + length), a, b, D(fare), D(fare + 2), float(length), borough[a], borough[b]


def test_quotes_beat_the_means_of_routes_and_rest_on_the_past(spark):
    trips, first = list(made_up_trips(1500)), dt.date(2025, 7, 10)
    trips.append(("new", 1, minutes(60 * 24 * 45), minutes(60 * 24 * 45 + 9), 9, None, D(30), D(31), 9.0, None, None))
    df = fact(spark, trips)
    got = {r.trip_id: r for r in quotes.quote_trips(df, first).collect()}
    past, new = ([t for t in trips if (t[2].date() >= first) == later] for later in (False, True))
    assert set(got) == {t[0] for t in new}
    mean = lambda rows, i: sum(float(t[i]) for t in rows) / len(rows)
    for i, quoted in ((6, "quoted_fare"), (8, "quoted_minutes")):
        ours = sum(abs(got[t[0]][quoted] - float(t[i])) for t in new)
        means = sum(abs(mean([p for p in past if p[4:6] == t[4:6]] or past, i) - float(t[i])) for t in new)
        assert 0 <= ours <= means
    changed = df.withColumn("fare_amount", F.when(F.col("pickup_date") < first, F.col("fare_amount")).otherwise(0).cast("decimal(10,2)"))
    again = {r.trip_id: r.quoted_fare for r in quotes.quote_trips(changed, first).collect()}
    assert again == {k: r.quoted_fare for k, r in got.items()}
    assert quotes.quote_trips(df, dt.date(2020, 1, 1)).count() == 0


def test_released_groups_are_large_and_as_fine_as_possible(spark):
    trips, k = list(made_up_trips(400, 3)), 4
    got = {tuple(r)[:4]: (r.trip_count, r.total_revenue, r.avg_trip_duration_minutes) for r in release.release_trip_groups(fact(spark, trips), k).collect()}
    rest, expected = trips, {}
    hour, day = (lambda t: t[2].replace(minute=0)), (lambda t: t[2].replace(hour=0, minute=0))
    boroughs = lambda t: (t[9] or "Unknown", t[10] or "Unknown")
    zones = lambda t: (str(t[4]), str(t[5]))
    for level, period, areas in ((1, hour, zones), (2, day, zones), (3, day, boroughs), (4, lambda t: day(t).replace(day=1), boroughs)):
        key = lambda t: (level, period(t), *areas(t))
        sizes = Counter(map(key, rest))
        for group in (g for g, n in sizes.items() if n >= k):
            own = [t for t in rest if key(t) == group]
            expected[group] = (len(own), sum(t[7] for t in own), pytest.approx(sum(t[8] for t in own) / len(own)))
        rest = [t for t in rest if sizes[key(t)] < k]
    assert got == expected and {g[0] for g in got} >= {2, 3, 4}


def test_versions_differ_by_row_and_column(spark):
    schema = "trip_id string, a int, b string"
    old = spark.createDataFrame([("1", 1, "x"), ("2", None, "x"), ("3", 3, None), ("4", 4, "y")], schema)
    new = spark.createDataFrame([("1", 1, "x"), ("2", 2, "X"), ("3", 3, ""), ("5", None, None)], schema)
    found = lambda a, b: {tuple(r)[:2] + (tuple(r.changed_columns),) for r in versions.compare_versions(a, b).collect()}
    changed = {("2", "changed", ("a", "b")), ("3", "changed", ("b",))}
    assert found(old, new) == changed | {("4", "removed", ()), ("5", "added", ())}
    assert found(new, old) == changed | {("4", "added", ()), ("5", "removed", ())}
    assert found(old, old) == set()


def test_rows_equal_in_both_versions_are_left_out_before_whole_rows_are_joined(spark):
    rows = [(str(i), i, None) for i in range(500)]
    table = lambda rows: spark.createDataFrame(rows, "trip_id string, a int, b int")
    old, new = table([*rows, ("moved", 7, None), ("gone", 1, 1), ("twice", 1, 1), ("twice", 1, 1)]), table([*rows, ("moved", None, 7), ("twice", 1, 1), ("twice", 1, 2)])
    left, right = versions.without_equal_rows(old, new, "trip_id")
    ids = lambda df: [r.trip_id for r in df.select("trip_id").collect()]
    assert {"moved", "gone", "twice"} <= {*ids(left)} and len(ids(left)) < 10
    assert {"moved", "twice"} <= {*ids(right)} and len(ids(right)) < 10
    assert {(r.trip_id, r.change, *r.changed_columns) for r in versions.compare_versions(old, new).collect()} == {("moved", "changed", "a", "b"), ("gone", "removed"), ("twice", "changed", "b")}


def test_recordings_are_grouped_as_comparing_all_pairs_does(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(250):
        start, length = rnd.randrange(0, 5000), rnd.choice([300, 310, 500])
        at = lambda s: DAY + dt.timedelta(seconds=s)
        rows.append((f"{i:03d}", rnd.choice([1, None]), at(start), at(start + length + 0.5), 1, rnd.choice([2, None]), D(1), D(9), 1.0, None, None))
    ride = {r[0]: r[0] for r in rows}
    near = lambda a, b: all(abs((a[i] - b[i]).total_seconds()) <= 120 for i in (2, 3))
    for a, b in combinations(rows, 2):
        if a[1] == b[1] and a[4:6] == b[4:6] and near(a, b):
            low, high = sorted((ride[a[0]], ride[b[0]]))
            ride = {t: low if r == high else r for t, r in ride.items()}
    sizes = Counter(ride.values())
    expected = {(r, t, sizes[r]) for t, r in ride.items() if sizes[r] > 1}
    assert {tuple(r) for r in recordings.repeated_trip_recordings(fact(spark, rows)).collect()} == expected


def test_reversals_take_back_one_charge_each(spark):
    key = "vendor_id int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, pickup_location_id int, dropoff_location_id int, total_amount decimal(10,2)"
    june, may = minutes(0), minutes(-60 * 24 * 5)
    fct = spark.createDataFrame([(1, june, june, 1, None, D(10)), (1, june, june, 1, 2, D(7)), (2, june, june, 1, 2, D(5))], key)
    back = [(1, june, june, 1, None, D(-10))] * 2 + [(1, june, june, 1, 2, D(7)), (1, june, june, 1, 2, D(-8)), (1, may, may, 1, 2, D(-3))]
    got = {tuple(r) for r in reports.net_revenue_monthly(fct, spark.createDataFrame(back, key)).collect()}
    assert got == {
        (dt.date(2025, 6, 1), D(22), 1, D(10), D(12), 1, D(-8)), (dt.date(2025, 5, 1), D(0), 0, D(0), D(0), 1, D(-3)),
    }


def test_subtotals_keep_an_unknown_borough_apart(spark):
    rows = [(dt.date(2025, 6, 3), None, "Card", D(5)), (dt.date(2025, 6, 4), "X", "Card", D(6)), (dt.date(2025, 7, 1), "X", None, D(7))]
    df = spark.createDataFrame(rows, "pickup_date date, pickup_borough string, payment_type_description string, total_amount decimal(10,2)")
    got = [tuple(r) for r in reports.revenue_with_subtotals(df).collect()]
    assert {g for g in got if g[0] == "pickup_borough"} == {("pickup_borough", None, None, None, 1, D(5)), ("pickup_borough", None, "X", None, 2, D(13))}
    assert [g for g in got if g[0] == "all"] == [("all", None, None, None, 3, D(18))]
    assert Counter(g[0].count(",") for g in got) == {0: 1 + 2 + 2 + 2, 1: 3 + 2 + 3, 2: 3}
    assert all(sum(g[5] for g in got if g[0] == name) == 18 for name in {g[0] for g in got})


def test_weather_versions_last_until_a_value_changes(spark):
    at = lambda day: dt.datetime(2025, 2, day, tzinfo=dt.timezone.utc)
    first, rain = dt.date(2025, 1, 1), [5.0]
    sent = [(1, at(1), None), (2, at(2), None), (3, at(3), rain), (4, at(3), None), (5, at(4), rain), (6, at(5), None)]  # 3 is never current
    rows = [(i, first, first, t, 200, weather_body(first, 1, **({"precipitation_sum": r} if r else {}))) for i, t, r in sent]
    got = weather_source.weather_history(replies(spark, rows)).orderBy("known_from").collect()
    assert [(r.fetch_id, r.precipitation_mm, r.known_until is None) for r in got] == [(1, 0.0, False), (5, 5.0, False), (6, 0.0, True)]
    assert got[0].known_until == got[1].known_from
