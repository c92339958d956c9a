"""Data-quality rules, compiled into one aggregation per table.

A rule set for a table becomes a single ``agg`` (one scan) whose result is
expanded into one row per rule with ``inline``.  Presence rules (table,
column) are answered from metadata; value rules on an absent table or
column are skipped rather than reported as failures.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_COLUMNS = ["check_time", "layer", "table_name", "check_name", "status",
                 "actual_value", "expected_rule", "message"]


@dataclass(frozen=True)
class Rule:
    """A value rule: ``bad`` is an aggregate counting offending rows."""

    name: str
    columns: tuple[str, ...]
    bad: Column
    expected: str


def not_null(col: str, name: str) -> Rule:
    return Rule(name, (col,), F.count_if(F.col(col).isNull()), f"{col} has no NULL")


def unique(col: str, name: str) -> Rule:
    return Rule(name, (col,), F.count(col) - F.count_distinct(col), f"no {col} on two rows")


def non_negative(col: str, name: str) -> Rule:
    return Rule(name, (col,), F.count_if(F.col(col) < 0), f"{col} >= 0 (NULL passes)")


def within_unit_range(col: str, name: str) -> Rule:
    c = F.col(col)
    return Rule(name, (col,), F.count_if((c < 0) | (c > 1)), f"{col} within [0, 1] (NULL passes)")


def binary_flag(col: str, name: str) -> Rule:
    c = F.col(col)
    return Rule(name, (col,), F.count_if(c.isNotNull() & ~c.isin(0, 1)), f"{col} in (0, 1)")


def _row(check_time: datetime, layer: str, table: str, name: str, ok, actual, expected: str,
         message_ok: str, message_bad: str) -> Column:
    ok = ok if isinstance(ok, Column) else F.lit(bool(ok))
    actual = actual if isinstance(actual, Column) else F.lit(str(actual))
    return F.struct(
        F.lit(check_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("check_time"),
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
        F.lit(name).alias("check_name"),
        F.when(ok, "PASS").otherwise("FAIL").alias("status"),
        actual.cast("string").alias("actual_value"), F.lit(expected).alias("expected_rule"),
        F.when(ok, message_ok).otherwise(message_bad).alias("message"))


def run_table_checks(spark: SparkSession, df: DataFrame | None, layer: str, table: str,
                     check_time: datetime, required: list[str] = (),
                     rules: list[Rule] = (), audit_columns: list[str] = (),
                     row_check: bool = True) -> DataFrame:
    """Presence, row-count, required-column and value rules for one table."""
    exists = df is not None
    meta = [_row(check_time, layer, table, "file_existence_check", exists,
                 "exists" if exists else "missing", "table exists",
                 "table found", "table not found")]
    for c in audit_columns:
        has = exists and c in df.columns
        meta.append(_row(check_time, layer, table, f"technical_field_check_{c}", has,
                         "present" if has else "absent", f"column {c} exists",
                         f"column {c} found", f"column {c} missing"))
    for c in required:
        has = exists and c in df.columns
        meta.append(_row(check_time, layer, table, f"required_column_check_{c}", has,
                         "present" if has else "absent", f"column {c} exists",
                         f"column {c} found", f"column {c} missing"))
    if not exists:
        return spark.range(1).select(F.inline(F.array(*meta))).select(*CHECK_COLUMNS)
    live = [r for r in rules if all(c in df.columns for c in r.columns)]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [r.bad.alias(f"_r{i}") for i, r in enumerate(live)]
    entries = list(meta)
    if row_check:
        entries.append(_row(check_time, layer, table, "row_count_check", F.col("_rows") > 0,
                            F.col("_rows"), "row count > 0", "table has rows", "table is empty"))
    for i, r in enumerate(live):
        bad = F.col(f"_r{i}")
        entries.append(_row(check_time, layer, table, r.name, bad == 0, bad, r.expected,
                            "no offending rows", "offending rows found"))
    return df.agg(*aggs).select(F.inline(F.array(*entries))).select(*CHECK_COLUMNS)


def comparison_check(check_time: datetime, layer: str, table: str, name: str,
                     left: Column, right: Column, tolerance: float | None,
                     expected: str) -> Column:
    """A rule comparing two one-row aggregates: equal, or closer than ``tolerance``."""
    ok = (left == right) if tolerance is None else (F.abs(left - right) < tolerance)
    actual = F.concat_ws(" vs ", left.cast("string"), right.cast("string"))
    return _row(check_time, layer, table, name, F.coalesce(ok, F.lit(False)), actual, expected,
                "layers agree", "layers disagree")


def check_summary(results: DataFrame) -> DataFrame:
    """Checks, passes, failures and warnings per layer, plus an 'ALL' row."""
    counts = [F.count(F.lit(1)).alias("total_checks"),
              F.count_if(F.col("status") == "PASS").alias("passed"),
              F.count_if(F.col("status") == "FAIL").alias("failed"),
              F.count_if(F.col("status") == "WARN").alias("warned")]
    per_layer = results.groupBy("layer").agg(*counts)
    overall = results.agg(*counts).select(F.lit("ALL").alias("layer"), "*")
    return per_layer.unionByName(overall)
