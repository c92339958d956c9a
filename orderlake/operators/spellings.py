"""Bringing the spellings of a name together: folding, close pairs and the groups they form."""

from __future__ import annotations

import unicodedata
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.session import fresh_dir


def fold(name: str | None) -> str | None:
    """A name without accents, case, outer white space and repeated inner white space; NULL if nothing is left."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split()) or None


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """``fold`` for a column.  Spark has no decomposition of accents; apply it to distinct names."""
    return names.map(fold)


def close_pairs(names: DataFrame, within: list[str], name: str, edits: int) -> DataFrame:
    """Pairs (``within``, a, b), a < b, of names that differ by at most ``edits`` characters.

    Characters may be inserted, deleted or replaced.  Only names with equal, non-NULL ``within``
    columns are compared.  If a name is cut into ``edits + 1`` pieces, that many edits leave one
    piece whole and move it by at most ``edits`` places.  So every name is looked up by its pieces
    in the names of its length or longer, and no name meets all others of its group.
    """
    pieces = edits + 1
    names = names.select(*within, F.col(name).alias("a")).distinct().withColumn("size", F.length("a"))
    # The pieces of a name of ``size`` characters start at size * piece div pieces.
    cut = lambda df: df.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(edits)))).withColumns({
        "start": F.expr(f"size * piece div {pieces}"), "end": F.expr(f"size * (piece + 1) div {pieces}")})
    parts = cut(names).select(*within, "size", "piece", F.expr("substring(a, start + 1, end - start)").alias("part"), "a")
    longer = names.withColumnsRenamed({"a": "b", "size": "b_size"}).withColumn(
        "size", F.explode(F.sequence(F.greatest(F.col("b_size") - edits, F.lit(1)), "b_size")))
    asked = (cut(longer.filter("b_size > 0")).withColumn("start", F.explode(F.sequence(F.col("start") - edits, F.col("start") + edits)))
             .withColumn("taken", F.expr(f"end - size * piece div {pieces}")).filter("start >= 0 AND start + taken <= b_size")
             .select(*within, "size", "piece", F.expr("substring(b, start + 1, taken)").alias("part"), "b").distinct())
    near = parts.join(asked, [*within, "size", "piece", "part"]).filter(f"a != b AND levenshtein(a, b) <= {edits}")
    return near.select(*within, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Columns node and first: the smallest node that each node of the links (a, b) reaches.

    Every turn a node takes the smallest ``first`` among its neighbours, and then that node's own,
    so the distance covered doubles and long chains take few turns.
    """
    spark, folder = links.sparkSession, fresh_dir(links.sparkSession, "links")

    def written(df: DataFrame, name: str) -> DataFrame:
        # Read back from files, a table has its real size; estimates would be squared with every turn.
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    found = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("first")), "turn-0")
    for turn in count(1):
        near = both.join(found.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("first").alias("near"))
        stepped = found.join(near, "node").select("node", F.col("first").alias("old"), F.least("first", "near").alias("via"))
        ahead = found.select(F.col("node").alias("via"), F.col("first").alias("further"))
        moved = written(stepped.join(ahead, "via").select("node", "old", F.least("via", "further").alias("first")), f"turn-{turn}")
        found = moved.drop("old")
        if moved.filter("first != old").isEmpty():
            return found
