"""Connected components of a table of links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from orderlake.llm.tables import Store


def _lower_ends(links: DataFrame) -> DataFrame:
    """Columns node, low, least: every link's ends, and the smallest id next to (or at) ``node``.

    Minima are summed up where the links lie, so a node that holds a large part
    of all links costs no more than others; the join splits its rows.
    """
    least = links.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    return links.join(least, "node")


def _two_rows(df: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Links (node, near) between the columns of each pair, for every row."""
    return df.select(F.inline(F.array(*(F.struct(F.col(a).alias("node"), F.col(b).alias("near")) for a, b in ends))))


def components(links: DataFrame, store: Store, name: str) -> DataFrame:
    """The smallest id reachable from each node of links (columns a and b, long).

    Returns (node, component), without the nodes that are their component's
    smallest.  Every turn ties the neighbours of each node to its smallest one,
    first those above it, then those below; few turns are needed even for long
    chains.  An empty table has no components.
    """
    stars = store.keep(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
                       .distinct(), f"{name}-links")
    before, turn = None, 0
    while True:
        high = (_lower_ends(_two_rows(stars, ("node", "near"), ("near", "node"))).filter("near > node")
                .select(F.col("near").alias("node"), F.col("least").alias("near")))
        stars = store.keep(_two_rows(_lower_ends(high), ("near", "least"), ("node", "least"))
                           .filter("node != near").distinct(), f"{name}-{turn}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if turn > 1:
            store.drop(f"{name}-{turn - 2}")
        if now == before or now[0] == 0:
            return stars.select("node", F.col("near").alias("component"))
        before, turn = now, turn + 1
