"""Interleaving sources so that every stretch of the corpus has the target mix.

The texts of a source are cut into blocks of about equal size.  Block j of a
source with weight w may come no earlier than slot (j - 1) / w and no later
than slot j / w; taking the released block with the earliest deadline for each
slot (Pfair scheduling) keeps every source within one block of its share at
every point.  With weights in whole slots of a period the schedule repeats, so
one period is worked out and Spark joins all blocks to it.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from orderlake.llm.tables import free_name

# Slots of a period: weights are kept to a thousandth.
PERIOD = 1000
BLOCK_CHARS = 1_000_000
# Parts, by hash, that each source is measured in; with many sources fewer each, so that all fit a broadcast.
PART_BITS, ALL_PARTS_BITS = 10, 20


def slots_of(weights: dict[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Whole numbers of slots in proportion to the weights, at least one each, that fill a period."""
    names = sorted(weights, key=lambda s: (s is None, s or ""))
    period = max(period, 4 * len(names))
    total = sum(weights.values()) or 1.0
    spare = period - len(names)
    exact = {s: spare * weights[s] / total for s in names}
    slots = {s: 1 + int(exact[s]) for s in names}
    for s in sorted(names, key=lambda s: int(exact[s]) - exact[s])[:period - sum(slots.values())]:
        slots[s] += 1
    return slots


def one_period(slots: dict[str | None, int]) -> list[str | None]:
    """The source of each slot: of the blocks released so far, the one with the earliest deadline."""
    period = sum(slots.values())
    jobs = sorted(((j * period // n, -(-(j + 1) * period // n), k)
                   for k, n in enumerate(slots.values()) for j in range(n)))
    names, waiting, order, at = list(slots), [], [], 0
    for slot in range(period):
        while at < len(jobs) and jobs[at][0] <= slot:
            heapq.heappush(waiting, jobs[at][1:])
            at += 1
        order.append(names[heapq.heappop(waiting)[1]])
    return order


def _period_table(spark: SparkSession, slots: dict[str | None, int]) -> DataFrame:
    """(mix_source, nth block of the source in a period, slot, blocks of the source in a period)."""
    seen: dict[str | None, int] = {}
    rows = []
    for slot, source in enumerate(one_period(slots) if slots else []):
        rows.append({"mix_source": source, "nth": seen.get(source, 0), "at": slot, "per_period": slots[source]})
        seen[source] = seen.get(source, 0) + 1
    kind = "array<struct<mix_source: string, nth: bigint, at: bigint, per_period: bigint>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: dict[str | None, float] | None = None, block_chars: int = BLOCK_CHARS,
                keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of docs (all by default), and ``slot`` and ``place``: the order to read them in.

    Rows are read by slot, then by place (a number that shuffles the rows of a
    block).  A slot holds one block of one source.  All rows come out once: when
    a source ends, its later slots stay empty and the others go on in their
    proportions.  A null source is a source; one without a weight gets the least
    share.  Null and empty texts count as one character.  Clashing names get an
    underscore.

    A row's place in its source follows from a hash and the measured size of its
    part of the source.  So no row is moved or sorted to find it, however large
    a source is, and a block holds ``block_chars`` characters but for chance.

    Without weights, each source has its share of all text, so all sources last
    to the end.  Other weights hold until the first source ends.

    Sources are the named collections that weights are chosen for: one row for
    each of them reaches the driver.
    """
    keep = docs.columns if keep is None else keep
    slot, place = (free_name(docs.select(keep), name) for name in ("slot", "place"))
    size = F.greatest(F.coalesce(F.length(text_col), F.lit(1)), F.lit(1)).cast("long")
    rows = docs.select(F.struct(*keep).alias("row"), F.col(source_col).cast("string").alias("source"), size.alias("size"),
                       F.xxhash64(F.xxhash64(id_col, text_col)).alias("shuffled"))
    part = lambda bits: F.shiftrightunsigned("shuffled", 64 - bits) if bits else F.lit(0).cast("long")

    sizes = rows.groupBy("source", part(PART_BITS).alias("part")).agg(F.sum("size").alias("size"))
    by_source = {r.source: r.size for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    weights = {s: n / sum(by_source.values()) if weights is None else weights.get(s, 0.0)
               for s, n in by_source.items()}
    period = _period_table(docs.sparkSession, slots_of(weights) if weights else {})

    bits = max(0, min(PART_BITS, ALL_PARTS_BITS - len(weights).bit_length()))
    sizes = sizes.groupBy("source", F.shiftright("part", PART_BITS - bits).alias("part")).agg(F.sum("size").alias("part_size"))
    before = F.coalesce(F.sum("part_size").over(
        W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(sizes.select(F.col("source").alias("source_"), F.col("part").alias("part_"), "part_size", before.alias("offset")))
    inside = F.shiftrightunsigned(F.shiftleft("shuffled", bits), 1) / float(1 << 63)
    placed = (rows.withColumn("part", part(bits))
              .join(offsets, F.col("source").eqNullSafe(F.col("source_")) & (F.col("part") == F.col("part_")))
              .withColumn("block", F.floor((F.col("offset") + inside * F.col("part_size")) / block_chars)))
    slots = F.broadcast(period)  # at most PERIOD rows, or four for each source
    same = F.col("source").eqNullSafe(F.col("mix_source")) & (F.expr("block % per_period") == F.col("nth"))
    turn = F.expr("block div per_period") * max(PERIOD, 4 * len(weights)) + F.col("at")
    return placed.join(slots, same).select("row.*", turn.alias(slot), F.col("shuffled").alias(place))


def interleave(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: dict[str | None, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``mix_sources``, with the rows dealt out and sorted in reading order."""
    mixed = mix_sources(docs, id_col, text_col, source_col, weights, block_chars)
    order = mixed.columns[-2:]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)
