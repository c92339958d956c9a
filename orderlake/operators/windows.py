"""Window operators over ordered series and small ranked tables.

The series helpers (moving average, running total, change, growth) run
over tables already aggregated to one row per day, so a single ordered
window is bounded by the calendar, not by data volume.  Ranks over all
customers use ``orderlake.operators.ranking`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.functions import ratio


def series_window(order_col: str) -> WindowSpec:
    """Rows of a per-day table in date order (a single, calendar-bounded window)."""
    return Window.orderBy(F.col(order_col).asc())


def moving_average(value: Column | str, w: WindowSpec, rows: int, places: int) -> Column:
    """Mean of this row and up to ``rows - 1`` rows before it, half up."""
    frame = w.rowsBetween(-(rows - 1), Window.currentRow)
    v = F.col(value) if isinstance(value, str) else value
    return ratio(F.sum(v.cast("decimal(24,6)")).over(frame), F.count(v).over(frame), places)


def running_total(value: Column | str, w: WindowSpec) -> Column:
    """Cumulative sum from the first row to this one."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def period_change(value: Column | str, w: WindowSpec) -> Column:
    """Difference from the previous row; 0 on the first row."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v - F.lag(v).over(w), F.lit(0))


def period_growth(value: Column | str, w: WindowSpec, places: int) -> Column:
    """Change over the previous value; 0 when there is none or it is 0."""
    v = F.col(value) if isinstance(value, str) else value
    prev = F.lag(v).over(w)
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
        ratio(v - prev, prev, places))


def rank_by_measure(df: DataFrame, measure: str, tie_key: str, rank_col: str) -> DataFrame:
    """Rank 1..n by descending measure, ties by ascending key (distinct ranks).

    For already-aggregated tables (categories, states) whose row count is
    bounded by a dimension, not by data volume.
    """
    w = Window.orderBy(F.col(measure).desc(), F.col(tie_key).asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def share_of_total(measure: str, places: int = 2) -> Column:
    """Percent of the grand total over the whole (aggregated) table."""
    total = F.sum(measure).over(Window.partitionBy())
    return ratio(F.col(measure) * 100, total, places)


def pareto_share(measure: str, rank_col: str, places: int = 2) -> Column:
    """Cumulative percent in rank order, from unrounded amounts."""
    running = F.sum(measure).over(Window.orderBy(rank_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    total = F.sum(measure).over(Window.partitionBy())
    return ratio(running * 100, total, places)
