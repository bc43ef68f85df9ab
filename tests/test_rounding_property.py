"""The exact rounding used for money and percentages agrees with decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tripwright.functions.money import round_half_away, to_money


def _expected_cents(x: float) -> Decimal:
    # The product in double precision, then rounded half away from zero on its exact value.
    return Decimal(x * 100.0).quantize(Decimal(1), rounding=ROUND_HALF_UP)


def test_round_half_away_matches_decimal_on_random_doubles(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-500, 500), rng.choice([2, 3, 4])) for _ in range(3000)]
    values += [1.005, 2.675, -2.5, 0.125, -0.125, 0.5, -0.5, 1e-9, 0.0, 99999.995, 0.49999999999999994]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(
        "x",
        round_half_away(F.col("x") * F.lit(100.0)).alias("cents"),
        to_money(F.col("x")).alias("money"),
    ).collect()
    for row in got:
        want = _expected_cents(row.x)
        assert Decimal(row.cents) == want, row
        assert row.money == want / 100, row
