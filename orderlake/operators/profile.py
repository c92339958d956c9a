"""Table and column profiles, sample rows, domain and key-constraint scans.

Each profile is one aggregation per table (exact distinct counts, as the
profile reports require), expanded to rows with ``inline`` - no per-column
jobs and nothing collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from orderlake.functions import ratio


def _missing(df: DataFrame, c: str) -> Column:
    """NULL, and NaN for floating-point columns."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _row_text(df: DataFrame, cols) -> Column:
    """MD5 digest of the exact text of a row's values (NULL fields left out), for grouping copies.

    Doubles get ``+ 0.0`` so -0.0 and 0.0 serialise alike, as grouping treats them.
    """
    fields = []
    for c in cols:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            col = col + F.lit(0.0)
        fields.append(col.alias(c))
    return F.unhex(F.md5(F.to_json(F.struct(*fields))))


def table_profiles(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per table: rows, columns, and surplus copy rows in full and by key (NULLs equal).

    Every row contributes digests of its full text and its key text to one stream;
    grouping that stream by (table, kind, digest) and then by (table, kind)
    gives rows minus distinct rows for every table in one job.  With no key
    the key count is NULL.
    """
    names = list(tables)
    parts = None
    for t, name in enumerate(names):
        df, key = tables[name]
        kinds = [F.struct(F.lit("full").alias("kind"), _row_text(df, df.columns).alias("digest"))]
        if key:
            kinds.append(F.struct(F.lit("key").alias("kind"), _row_text(df, key).alias("digest")))
        part = df.select(F.lit(t).alias("t"), F.explode(F.array(*kinds)).alias("e")).select(
            "t", "e.kind", "e.digest")
        parts = part if parts is None else parts.unionByName(part)
    counts = (parts.groupBy("t", "kind", "digest").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("t").agg(
                  F.sum(F.when(F.col("kind") == "full", F.col("n"))).alias("row_count"),
                  F.sum(F.when(F.col("kind") == "full", F.col("n") - 1)).alias("full_dups"),
                  F.sum(F.when(F.col("kind") == "key", F.col("n") - 1)).alias("key_dups")))
    layout = tables[names[0]][0].sparkSession.createDataFrame(
        [(t, name, len(tables[name][0].columns), ",".join(tables[name][1]), bool(tables[name][1]))
         for t, name in enumerate(names)],
        "t int, table_name string, column_count int, key_columns string, keyed boolean")
    return (F.broadcast(layout).join(counts, "t", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "column_count", F.coalesce("full_dups", F.lit(0)).cast("bigint").alias("full_row_duplicates"),
        "key_columns",
        F.when(F.col("keyed"), F.coalesce("key_dups", F.lit(0))).cast("bigint").alias("key_duplicates")))


def table_profile(df: DataFrame, table_name: str, key: tuple[str, ...]) -> DataFrame:
    """Profile of a single table (see ``table_profiles``)."""
    return table_profiles({table_name: (df, key)})


def _cells(df: DataFrame, table_idx: int) -> DataFrame:
    """Narrow (table, column, value-as-text, missing) cells of one table."""
    cells = []
    for i, c in enumerate(df.columns):
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            col = col + F.lit(0.0)  # -0.0 and 0.0 are one value
        cells.append(F.struct(F.lit(i).alias("i"), col.cast("string").alias("v"),
                              _missing(df, c).alias("m")))
    return (df.select(F.explode(F.array(*cells)).alias("cell"))
            .select(F.lit(table_idx).alias("t"), "cell.*"))


def column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of every given table: SQL type, missing count and rate (4 places),
    distinct non-missing values.

    All tables are unpivoted into one stream of narrow cells and reduced in
    two aggregations: (table, column, value) first - map-side partial
    aggregation collapses repeated values, so low-cardinality columns cost
    little - then per column.  Counts stay exact, and the whole profile is
    one job with two shuffles however many tables and columns it covers.
    """
    names = list(tables)
    cells = None
    for t, name in enumerate(names):
        part = _cells(tables[name], t)
        cells = part if cells is None else cells.unionByName(part)
    per_col = (cells.groupBy("t", "i", "v", "m").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("t", "i").agg(
                   F.sum("n").alias("_rows"),
                   F.coalesce(F.sum(F.when(F.col("m"), F.col("n"))), F.lit(0)).cast("bigint")
                   .alias("missing_count"),
                   F.count_if(~F.col("m")).alias("unique_count")))
    # One row per (table, column) from the schemas, so empty tables still appear.
    layout = tables[names[0]].sparkSession.createDataFrame(
        [(t, i, name, c, tables[name].schema[c].dataType.simpleString())
         for t, name in enumerate(names) for i, c in enumerate(tables[name].columns)],
        "t int, i int, table_name string, column_name string, dtype string")
    return (F.broadcast(layout).join(per_col, ["t", "i"], "left")
            .select("table_name", "column_name", "dtype",
                    F.coalesce("missing_count", F.lit(0).cast("bigint")).alias("missing_count"),
                    F.coalesce(ratio("missing_count", "_rows", 4), F.lit(0.0)).alias("missing_rate"),
                    F.coalesce("unique_count", F.lit(0).cast("bigint")).alias("unique_count")))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Column profile of a single table (see ``column_profiles``)."""
    return column_profiles({table_name: df})


def missing_value_ranking(profile: DataFrame) -> DataFrame:
    """Columns with missing values, worst first within each table."""
    w = Window.partitionBy("table_name").orderBy(F.col("missing_rate").desc(),
                                                 F.col("column_name").asc())
    return (profile.filter(F.col("missing_count") > 0)
            .select("table_name", "column_name", "missing_count", "missing_rate",
                    F.row_number().over(w).cast("int").alias("rank_in_table"))
            .orderBy("table_name", "rank_in_table"))


def sample_rows(df: DataFrame, table_name: str, key: tuple[str, ...], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a bounded top-k), keys joined by '|'."""
    top = df.orderBy(*key).limit(n)
    w = Window.orderBy(*key)
    return top.select(
        F.lit(table_name).alias("table_name"),
        F.row_number().over(w).cast("int").alias("sample_rank"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("sample_key"))


def values_outside_domain(df: DataFrame, table_name: str, column: str, allowed) -> DataFrame:
    """Distinct non-NULL values outside an allowed set, compared exactly, with row counts."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(*allowed)).groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "row_count"))


def key_constraint_check(df: DataFrame, table_name: str, key: tuple[str, ...]) -> DataFrame:
    """Rows a primary key and NOT NULL constraint would reject.

    ``duplicate_key_rows`` counts every row whose (non-NULL) key appears on
    more than one row; ``null_key_rows`` counts rows with a NULL key column.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    per_key = (df.withColumn("_null", null_key).groupBy(*key, "_null")
               .agg(F.count(F.lit(1)).alias("_n")))
    agg = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("duplicate_key_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_key_rows"))
    ok = (F.col("duplicate_key_rows") == 0) & (F.col("null_key_rows") == 0)
    return agg.select(F.lit(table_name).alias("table_name"), "row_count", "duplicate_key_rows",
                      "null_key_rows", F.when(ok, "PASS").otherwise("FAIL").alias("status"))
