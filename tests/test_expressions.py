"""Rounding and day counting against exact Python arithmetic on seeded random inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderlake.functions import calendar_days, elapsed_days, parse_ts, ratio, to_cents


def test_ratio_rounds_half_up_exactly(spark):
    rng = random.Random(7)
    rows = [(Decimal(rng.randrange(-10**9, 10**9)) / 100, rng.randrange(1, 10**6)) for _ in range(3000)]
    rows += [(Decimal("1"), 32), (Decimal("0.00005"), 1), (Decimal("-0.00005"), 1), (Decimal("5"), 0)]
    df = spark.createDataFrame(rows, "a decimal(18,2), b long")
    got = df.select("a", "b", ratio("a", "b", 4).alias("r")).collect()
    for r in got:
        if r["b"] == 0:
            assert r["r"] == 0.0
            continue
        exact = (r["a"] / Decimal(r["b"])).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert r["r"] == float(exact), (r["a"], r["b"])


def test_day_counts_match_python(spark):
    rng = random.Random(11)
    base = datetime(2022, 1, 1)
    pairs = [(base + timedelta(seconds=rng.randrange(0, 10**8)),
              base + timedelta(seconds=rng.randrange(0, 10**8))) for _ in range(2000)]
    df = spark.createDataFrame(
        [(a.strftime("%Y-%m-%d %H:%M:%S"), b.strftime("%Y-%m-%d %H:%M:%S")) for a, b in pairs],
        "a string, b string")
    got = df.select(elapsed_days(parse_ts("a"), parse_ts("b")).alias("e"),
                    calendar_days(parse_ts("a"), parse_ts("b")).alias("c")).collect()
    for (a, b), r in zip(pairs, got):
        assert r["e"] == (b - a).total_seconds() // 86400
        assert r["c"] == (b.date() - a.date()).days


def test_cents_round_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (-2.675,), (82.44000000000001,), (float("nan"),),
                                (None,), (float("inf"),)], "x double")
    got = [r[0] for r in df.select(to_cents("x")).collect()]
    assert got == [Decimal("0.13"), Decimal("1.01"), Decimal("-2.68"), Decimal("82.44"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]
