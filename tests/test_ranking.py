"""Scores by cut keys against a brute-force ranking, on seeded random tables."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from orderlake.operators.ranking import ntile_starts, quantile_starts, rows_at_ranks, score_by_rank


def quantile_score(rank, n):
    return 1 if n == 1 else max(1, -(-5 * (rank - 1) // (n - 1)))


def ntile_score(rank, n):
    size, extra = divmod(n, 5)
    sizes = [size + (k < extra) for k in range(5)]
    return next(k + 1 for k in range(5) if rank <= sum(sizes[:k + 1]))


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 9, 12, 13, 14, 100, 1001])
def test_starts_match_the_definitions(n):
    for starts, score in ((quantile_starts(n), quantile_score), (ntile_starts(n), ntile_score)):
        for rank in range(1, n + 1):
            assert 1 + sum(rank >= s for s in starts) == score(rank, n)


@pytest.mark.parametrize("seed,n,direction", [(1, 700, "asc"), (2, 1001, "desc"), (3, 3, "asc"), (4, 1, "desc")])
def test_scores_match_brute_force_with_heavy_ties(spark, seed, n, direction):
    rng = random.Random(seed)
    # Few distinct amounts, so most rows tie and only the key orders them.
    rows = [(f"k{rng.randrange(10**9):09d}-{i}", Decimal(rng.choice(["0.00", "1.50", "1.50", "1.50", "-3.25"])))
            for i in range(n)]
    sign = -1 if direction == "desc" else 1
    ordered = sorted(rows, key=lambda r: (sign * r[1], r[0]))
    df = spark.createDataFrame(rows, "k string, v decimal(18,2)").repartition(5)
    by = [("v", direction), ("k", "asc")]
    got = {r["k"]: r["s"] for r in df.select("k", score_by_rank(df, by, quantile_starts(n)).alias("s")).collect()}
    assert got == {k: quantile_score(i + 1, n) for i, (k, _) in enumerate(ordered)}
    found = rows_at_ranks(df, by, [1, n // 2 + 1, n, n + 1])
    assert found == {r: (ordered[r - 1][1], ordered[r - 1][0]) for r in {1, n // 2 + 1, n}}
