"""Scores 1 to 5 from exact global ranks, without ordering all rows in one task.

A score only depends on which of four rows a row comes after in the global
order.  ``rows_at_ranks`` finds those rows: the sort columns are dealt out by
range, partitions are counted, and only the partitions that hold a wanted rank
are numbered.  All rows are then scored by comparison with at most four keys,
so the plan is the same for any number of rows.  The sort key ends with a
unique column, which spreads even a huge tie on the measure over partitions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_dir

SCORES = 5


def quantile_starts(n: int) -> list[int]:
    """First rank of scores 2..5 when score = max(1, ceil(5 (rank - 1) / (n - 1)))."""
    return [k * (n - 1) // SCORES + 2 for k in range(1, SCORES)]


def ntile_starts(n: int) -> list[int]:
    """First rank of scores 2..5 in near-equal buckets; the first ``n mod 5`` hold one extra."""
    size, extra = divmod(n, SCORES)
    return [k * size + min(k, extra) + 1 for k in range(1, SCORES)]


def _order(by: list[tuple[str, str]]) -> list[Column]:
    return [F.col(c).desc() if direction == "desc" else F.col(c).asc() for c, direction in by]


def rows_at_ranks(df: DataFrame, by: list[tuple[str, str]], ranks: list[int]) -> dict[int, tuple]:
    """The ``by`` values of the rows at the given ranks (from 1); ranks beyond the rows are left out.

    ``by`` lists ``(column, 'asc' | 'desc')`` and must order the rows strictly.
    One count per partition reaches the driver, and one row per rank.
    """
    # Both passes must see the same partition numbers.  Persisting fixes the ranges: a lost
    # partition is dealt out again by the same bounds.
    dealt = (df.select(*(c for c, _ in by)).repartitionByRange(*_order(by))
             .withColumn("_part", F.spark_partition_id()).persist())
    try:
        return _lookup(dealt, by, ranks)
    finally:
        dealt.unpersist()


def _lookup(dealt: DataFrame, by: list[tuple[str, str]], ranks: list[int]) -> dict[int, tuple]:
    columns = [c for c, _ in by]
    counts = sorted((r["_part"], r["count"]) for r in dealt.groupBy("_part").count().collect())
    ends = list(accumulate(count for _, count in counts))
    wanted = {}
    for rank in ranks:
        at = next((i for i, end in enumerate(ends) if 1 <= rank <= end), None)
        if at is not None:
            wanted[(counts[at][0], rank - (ends[at] - counts[at][1]))] = rank
    if not wanted:
        return {}
    numbered = (dealt.filter(F.col("_part").isin(*{part for part, _ in wanted}))
                .withColumn("_nth", F.row_number().over(Window.partitionBy("_part").orderBy(*_order(by)))))
    hit = F.struct("_part", "_nth").isin(*(F.struct(F.lit(p), F.lit(i)) for p, i in wanted))
    return {wanted[(r["_part"], r["_nth"])]: tuple(r[c] for c in columns) for r in numbered.filter(hit).collect()}


def score_by_rank(df: DataFrame, by: list[tuple[str, str]], starts: list[int]) -> Column:
    """1 plus the number of ``starts`` ranks that a row of df has reached in the order ``by``."""
    score, found = F.lit(1), rows_at_ranks(df, by, starts)
    # With few rows, several scores can start at one rank.
    for values in (found[rank] for rank in starts if rank in found):
        reached = F.lit(True)
        for (column, direction), value in reversed(list(zip(by, values))):
            here, bound = F.col(column), F.lit(value).cast(df.schema[column].dataType)
            beyond = here < bound if direction == "desc" else here > bound
            reached = beyond | ((here == bound) & reached)
        score = score + F.when(reached, 1).otherwise(0)
    return score.cast("int")


def number_rows(df: DataFrame, by: list[tuple[str, str]], number_col: str) -> DataFrame:
    """Add ``number_col`` = 1..n (long) in the order ``by``, numbering each range of rows in its own task.

    ``by`` must order the rows strictly.  One count per partition reaches the driver.
    """
    checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*_order(by)).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = sorted((r["_part"], r["count"]) for r in dealt.groupBy("_part").count().collect())
    before = dict(zip((part for part, _ in counts), accumulate((n for _, n in counts), initial=0)))
    offset = F.create_map(*(F.lit(x).cast("long") for pair in before.items() for x in pair)) if before else None
    nth = F.row_number().over(Window.partitionBy("_part").orderBy(*_order(by)))
    rank = nth if offset is None else nth + offset[F.col("_part").cast("long")]
    return dealt.withColumn(number_col, rank.cast("long")).drop("_part")


def rank_rows(df: DataFrame, by: list[tuple[str, str]], rank_col: str) -> DataFrame:
    """``number_rows`` with an int column, for tables of fewer than two billion rows."""
    return number_rows(df, by, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))


def medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per group; of an even number of rows, the mean of the middle two.

    Rows are numbered across all groups at once and only the middle ones are looked up, so a
    group that holds a large share of the rows is spread over tasks like any other.
    """
    placed = number_rows(df.select(group, value, F.monotonically_increasing_id().alias("_row")),
                         [(group, "asc"), (value, "asc"), ("_row", "asc")], "_at")
    ends = placed.groupBy(group).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    middle = ends.select(F.explode(F.array(F.expr("(_first + _last) div 2"), F.expr("(_first + _last + 1) div 2"))).alias("_at"))
    return placed.join(middle, "_at").groupBy(group).agg(F.avg(value).alias(value))
