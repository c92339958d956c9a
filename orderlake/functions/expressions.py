"""Column expressions: parsing, money, day counts, rounding and ratios.

Money is held as ``decimal(18,2)`` cents so that sums are exact and do not
depend on partitioning.  Rates and means are divided as decimals and
rounded half up before being published as doubles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Wide decimal used for division, so quotients keep 14 fractional digits and
# a second rounding step never changes a half-up result.
_WIDE = "decimal(24,6)"

# Timestamps are accepted only in this exact text form.
TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Unicode White_Space characters, written as one regular-expression class.
WHITESPACE_CLASS = (r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str) -> Column:
    """Text ``yyyy-mm-dd hh:mm:ss`` naming a real time to ``timestamp_ntz``; else NULL."""
    c = _col(c)
    return F.when(c.rlike(TS_PATTERN), c.try_cast("timestamp_ntz"))


def to_cents(c: Column | str, default_zero: bool = True) -> Column:
    """A double amount rounded half up to cents; NULL, NaN and infinities become 0."""
    cents = _col(c).try_cast(MONEY)
    return F.coalesce(cents, F.lit(0).cast(MONEY)) if default_zero else cents


def normalize_status(c: Column | str) -> Column:
    """NULL to '', surrounding white space trimmed, lower-cased."""
    trimmed = F.regexp_replace(F.coalesce(_col(c), F.lit("")),
                               f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")
    return F.lower(trimmed)


def has_text(c: Column | str) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return F.coalesce(_col(c).rlike(f"[^{WHITESPACE_CLASS}]"), F.lit(False))


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; a NULL condition counts as 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days from start to end, floored (2 hours early is -1).

    Counted from dates and times of day, so no time zone takes part.
    """
    time_of_day = lambda c: F.substring(_col(c).cast("string"), 12, 15)
    earlier = F.when(time_of_day(end) < time_of_day(start), F.lit(1)).otherwise(F.lit(0))
    return (calendar_days(start, end) - earlier).cast("int")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar dates between two times, ignoring the time of day."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("int")


def date_key(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd")


def month_key(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal (or exactly-representable value) half up; publish as double."""
    return F.round(_col(c).cast(_WIDE), places).cast("double")


def ratio(num: Column | str, den: Column | str, places: int,
          on_zero: float | None = 0.0) -> Column:
    """``num / den`` rounded half up to ``places``.

    A zero denominator gives ``on_zero`` (0 in daily tables, NULL where the
    mart leaves the ratio undefined).  A NULL side gives NULL.
    """
    n, d = _col(num).cast(_WIDE), _col(den).cast(_WIDE)
    value = F.round(F.try_divide(n, d), places).cast("double")
    if on_zero is None:
        return value
    return F.when(d == 0, F.lit(on_zero).cast("double")).otherwise(value)


def category_label(english: Column | str, local: Column | str) -> Column:
    """English category name, else the source name, else 'unknown'."""
    return F.coalesce(_col(english), _col(local), F.lit("unknown"))


def with_audit(df: DataFrame, loaded_at_col: str, run_ts: datetime) -> DataFrame:
    """Append the run stamp column and its ``yyyy-MM-dd`` partition key ``dt``."""
    stamp = F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return df.withColumns({loaded_at_col: stamp, "dt": F.lit(run_ts.strftime("%Y-%m-%d"))})
