"""Headed CSV feeds: declared-schema scans, encoding detection and export.

Free-text feeds carry quoted line breaks, so they are read with
``multiLine`` (a file is then one split) and ``"`` as the escape
character.  White space inside fields is kept on both read and write.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Marker the parser returns for an unquoted empty field (a NUL character,
# which never occurs in the feeds' text).
_UNQUOTED_EMPTY = "\u0000"
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan(spark: SparkSession, paths: str | list[str], schema: StructType,
             multiline: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Read headed CSV under a declared schema; quoted line breaks stay in their field.

    An empty unquoted field is NULL; a quoted empty field is the empty string.
    The parser reports unquoted empties as ``_UNQUOTED_EMPTY``, which is
    declared as the null marker, so the two cases stay apart.
    """
    reader = (spark.read.schema(schema).option("header", "true").option("multiLine", multiline)
              .option("quote", '"').option("escape", '"').option("nullValue", _UNQUOTED_EMPTY)
              .option("emptyValue", "").option("mode", "FAILFAST").option("encoding", encoding)
              .options(**_KEEP_SPACES))
    return reader.csv(paths)


def csv_export(df: DataFrame, path: str, quote_all: bool = False, order_by=None) -> None:
    """Write (replacing any earlier export) as headed UTF-8 CSV part files.

    Fields holding a quote, separator or line break are quoted with inner
    quotes doubled; '' is written as "" and NULL as an empty unquoted
    field, so each reads back as itself.  (``quote_all`` quotes every field,
    which makes NULL and '' indistinguishable; use it only for text without
    NULLs.)
    ``order_by`` (columns or column expressions) publishes the rows in that
    order: a distributed range sort, so part files follow each other in key
    order and no single task sorts everything.
    """
    if order_by:
        df = df.orderBy(*order_by)
    (df.write.mode("overwrite").option("header", "true").option("quote", '"')
     .option("escape", '"').option("quoteAll", quote_all).option("nullValue", "")
     .option("emptyValue", '""').options(**_KEEP_SPACES).csv(path))


def file_encodings(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Per file: whether every line is valid UTF-8 (the text source keeps raw bytes)."""
    lines = spark.read.text(paths).select(F.input_file_name().alias("file"), "value")
    return lines.groupBy("file").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"))


def csv_scan_any_encoding(spark: SparkSession, paths: str | list[str],
                          schema: StructType) -> DataFrame:
    """Read CSV files of unknown encoding: valid UTF-8 (byte-order mark dropped),
    otherwise Latin-1.

    One pass over the raw bytes classifies every file; the file list (not
    the data) comes back to the driver, and each encoding group is read by
    one distributed CSV scan.  Rows carry their ``source_file``.  Empty files
    have no rows.
    """
    groups = {True: [], False: []}
    for row in file_encodings(spark, paths).collect():
        # File names come back as encoded URIs; a path is read as plain text in which some signs are patterns.
        groups[bool(row["utf8"])].append(re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(row["file"])))
    parts = []
    for is_utf8, files in groups.items():
        if files:
            df = csv_scan(spark, files, schema, multiline=True,
                          encoding="UTF-8" if is_utf8 else "ISO-8859-1")
            parts.append(df.withColumn("source_file", F.input_file_name()))
    out = parts[0] if parts else spark.createDataFrame([], StructType([*schema]).add("source_file", "string"))
    for p in parts[1:]:
        out = out.unionByName(p)
    first = schema.fieldNames()[0]
    # A byte-order mark that survives decoding would sit at the start of the
    # first header name and first value; strip it from the value defensively.
    return out.withColumn(first, F.regexp_replace(F.col(first), "^﻿", ""))
