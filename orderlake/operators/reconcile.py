"""Reconciling two versions of a table metric by metric.

Both sides are one-row metric aggregates.  They are folded into a single
row (stacked, then one aggregation) and expanded to one row per metric:
both values, their absolute difference, the tolerance and PASS when the
difference is at most the tolerance.  Text metrics compare by equality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    name: str
    tolerance: float | None = 0.0  # None marks a text metric compared by equality
    group: str = ""


def fold_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row holding ``l_<metric>`` and ``r_<metric>`` columns."""
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    stacked = l.unionByName(r, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def reconcile_numbers(left: DataFrame, right: DataFrame, metrics: list[Metric],
                      group_col: str | None = "layer") -> DataFrame:
    """Numeric metrics: left, right, |left - right|, tolerance, status."""
    one = fold_sides(left, right)
    rows = []
    for m in metrics:
        lv, rv = F.col(f"l_{m.name}").cast("double"), F.col(f"r_{m.name}").cast("double")
        diff = F.abs(F.col(f"l_{m.name}").cast("decimal(38,6)")
                     - F.col(f"r_{m.name}").cast("decimal(38,6)")).cast("double")
        ok = F.coalesce(diff <= F.lit(m.tolerance), (lv.isNull() & rv.isNull()))
        fields = [F.lit(m.group).alias("_group")] if group_col else []
        rows.append(F.struct(*fields, F.lit(m.name.split("__")[-1]).alias("metric_name"),
                             lv.alias("left_value"), rv.alias("right_value"),
                             diff.alias("difference"), F.lit(m.tolerance).cast("double").alias("tolerance"),
                             F.when(ok, "PASS").otherwise("FAIL").alias("status")))
    out = one.select(F.inline(F.array(*rows)))
    return out.withColumnRenamed("_group", group_col) if group_col else out


def reconcile_mixed(left: DataFrame, right: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Numbers and names side by side; names compare by equality."""
    one = fold_sides(left, right)
    rows = []
    for m in metrics:
        lc, rc = F.col(f"l_{m.name}"), F.col(f"r_{m.name}")
        if m.tolerance is None:
            ok = F.coalesce(lc == rc, F.lit(False))
            rows.append(F.struct(
                F.lit(m.group).alias("mart"), F.lit(m.name.split("__")[-1]).alias("metric_name"),
                F.lit(None).cast("double").alias("left_number"),
                F.lit(None).cast("double").alias("right_number"),
                lc.cast("string").alias("left_text"), rc.cast("string").alias("right_text"),
                F.lit(None).cast("double").alias("difference"),
                F.lit(None).cast("double").alias("tolerance"),
                F.when(ok, "PASS").otherwise("FAIL").alias("status")))
        else:
            diff = F.abs(lc.cast("decimal(38,6)") - rc.cast("decimal(38,6)")).cast("double")
            ok = F.coalesce(diff <= F.lit(m.tolerance), F.lit(False))
            rows.append(F.struct(
                F.lit(m.group).alias("mart"), F.lit(m.name.split("__")[-1]).alias("metric_name"),
                lc.cast("double").alias("left_number"), rc.cast("double").alias("right_number"),
                F.lit(None).cast("string").alias("left_text"),
                F.lit(None).cast("string").alias("right_text"),
                diff.alias("difference"), F.lit(m.tolerance).cast("double").alias("tolerance"),
                F.when(ok, "PASS").otherwise("FAIL").alias("status")))
    return one.select(F.inline(F.array(*rows)))
