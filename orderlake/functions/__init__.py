"""Scalar column expressions shared by every layer (all JVM-side, no UDFs)."""

from orderlake.functions.expressions import (
    MONEY, WHITESPACE_CLASS, calendar_days, category_label, date_key, elapsed_days,
    flag, has_text, month_key, normalize_status, parse_ts, ratio, round_half_up,
    to_cents, with_audit,
)

__all__ = ["MONEY", "WHITESPACE_CLASS", "calendar_days", "category_label", "date_key",
           "elapsed_days", "flag", "has_text", "month_key", "normalize_status", "parse_ts", "ratio",
           "round_half_up", "to_cents", "with_audit"]
