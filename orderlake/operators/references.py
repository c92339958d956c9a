"""Checks that one table's values exist in another, and the rows where they do not."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """``child_column`` of table ``child`` names a row of ``parent``."""

    child: str
    child_column: str
    parent: str
    parent_column: str


def value_counts(child: DataFrame, parent: DataFrame, ref: Reference) -> DataFrame:
    """Each child value with its number of rows and whether it is an orphan (not NULL, and in no parent row).

    Values are counted before they meet the parent, so a value that many rows share joins once.
    """
    values = child.groupBy(F.col(ref.child_column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    known = parent.select(F.col(ref.parent_column).alias("value"), F.lit(True).alias("known")).distinct()
    return (values.join(known, "value", "left")
            .withColumn("orphan", F.col("value").isNotNull() & F.col("known").isNull()).drop("known"))


def reference_check(counts: DataFrame, ref: Reference) -> DataFrame:
    """One row: child rows, orphan rows and distinct orphan values of a reference."""
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return counts.agg(
        number(F.sum("row_count")).alias("row_count"),
        number(F.sum(F.when(F.col("orphan"), F.col("row_count")))).alias("orphan_rows"),
        F.count_if("orphan").alias("orphan_values")).select(
        F.lit(ref.child).alias("child_table"), F.lit(ref.child_column).alias("child_column"),
        F.lit(ref.parent).alias("parent_table"), "row_count", "orphan_rows", "orphan_values",
        F.when(F.col("orphan_rows") == 0, "PASS").otherwise("FAIL").alias("status"))


def orphan_rows(child: DataFrame, counts: DataFrame, ref: Reference) -> DataFrame:
    """The child rows that point nowhere, as JSON next to their reference."""
    orphans = counts.filter("orphan").select(F.col("value").alias(ref.child_column))
    return child.join(orphans, ref.child_column, "left_semi").select(
        F.lit(ref.child).alias("child_table"), F.lit(ref.child_column).alias("child_column"),
        F.lit(ref.parent).alias("parent_table"), F.to_json(F.struct(*child.columns)).alias("row"))
