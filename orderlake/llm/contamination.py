"""Finding passages of evaluation items inside training texts, by winnowing.

Both sides are cut into runs of ``RUN`` words.  Of every ``WINDOW`` words in a
row, the run with the smallest hash is kept as a fingerprint.  Equal passages
choose equal fingerprints, so two texts that share ``WINDOW`` words share one.
Fingerprints are joined, and each hit is extended word by word to see whether
the shared stretch really is that long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderlake.llm import words
from orderlake.llm.tables import Store, free_name, key_filter, list_array, map_texts, passes

WINDOW = 13
RUN = 5
CHOICES = WINDOW - RUN + 1
# Words carried with a fingerprint: all that can share a window with it.
REACH = CHOICES - 1
AROUND = 2 * REACH + RUN


def fingerprints(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the runs that are the smallest (the last of equals) of some window."""
    runs, at = words.grams(hashes, bounds, RUN)
    counts = np.maximum(np.diff(at) - (CHOICES - 1), 0)
    opens = np.arange(counts.sum()) + np.repeat(at[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    least, where = runs[opens], opens.copy()
    for i in range(1, CHOICES):
        other = runs[opens + i]
        smaller = other <= least
        np.copyto(least, other, where=smaller)
        np.copyto(where, opens + i, where=smaller)
    chosen = np.zeros(len(runs), bool)
    chosen[where] = True
    chosen = np.flatnonzero(chosen)
    text_of = np.searchsorted(at, chosen, "right") - 1
    return runs[chosen], chosen + (bounds[:-1] - at[:-1])[text_of]


def _around(hashes: np.ndarray, bounds: np.ndarray, first: np.ndarray, outside: int) -> np.ndarray:
    """The hashes of the AROUND words about each run; ``outside`` stands for words beyond the text."""
    text_of = np.searchsorted(bounds, first, "right") - 1
    at = first[:, None] + np.arange(-REACH, RUN + REACH)
    known = (at >= bounds[text_of][:, None]) & (at < bounds[text_of + 1][:, None])
    return np.where(known, hashes[np.clip(at, 0, max(len(hashes) - 1, 0))], np.uint64(outside))


def _marks(texts: pa.Array, outside: int, short: list[int] | None, found: np.ndarray | None) -> dict[str, pa.Array]:
    """Fingerprints of each text as lists: print, first word, length, and the words around.

    short: lengths below WINDOW to take at every place; None: a text below
    WINDOW words is a single mark.  found: a key filter that marks must pass.
    """
    n_words, parts, offset = [], [], 0
    for first, block in words.blocks(texts, lower=True):
        starts, ends, bounds = block.words(words.LETTERS_DIGITS)
        hashes = block.hashes(starts, ends)
        sizes = np.diff(bounds)
        n_words.append(sizes)
        prints, at = fingerprints(hashes, bounds)
        marks = [(prints, at, WINDOW)]
        for length in short if short is not None else sorted({int(x) for x in sizes if 0 < x < WINDOW}):
            runs, run_bounds = words.grams(hashes, bounds, length)
            place = np.arange(len(runs)) + np.repeat(bounds[:-1] - run_bounds[:-1], np.diff(run_bounds))
            if short is None:
                whole = np.repeat(sizes, np.diff(run_bounds)) == length
                runs, place = runs[whole], place[whole]
            marks.append((runs + np.uint64(length), place, length))
        for prints, at, length in marks:
            if found is not None:
                stay = passes(prints.view(np.int64), found)
                prints, at = prints[stay], at[stay]
            text_of = np.searchsorted(bounds, at, "right") - 1
            parts.append((text_of + first, prints, at - bounds[text_of], np.full(len(at), length),
                          _around(hashes, bounds, at, outside)))
    if not parts:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64),
                  np.zeros((0, AROUND), np.uint64))]
    text_of, prints, at, length, around = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(text_of, kind="stable")
    bounds = np.searchsorted(text_of[order], np.arange(len(texts) + 1))
    marks = pa.StructArray.from_arrays(
        [pa.array(prints[order].view(np.int64)), pa.array(at[order]), pa.array(length[order]),
         list_array(around[order].view(np.int64).ravel(), np.arange(len(at) + 1) * AROUND)],
        names=["print", "at", "length", "around"])
    return {"n_words": np.concatenate([np.zeros(0, np.int64), *n_words]), "marks": list_array(marks, bounds)}


FIELDS = "n_words long, marks array<struct<print: long, at: long, length: long, around: array<long>>>"


def _extend(batches):
    """Joined fingerprints to the stretch (start, stop) that the texts share, if long enough."""
    for batch in batches:
        flat = lambda c: np.asarray(batch.column(c).flatten()).reshape(-1, AROUND)
        same = flat("around") == flat("item_around")
        at, length = (batch.column(c).to_numpy() for c in ("at", "length"))
        left = np.cumprod(same[:, :REACH][:, ::-1], axis=1).sum(axis=1)
        right = np.cumprod(same[:, REACH + RUN:], axis=1).sum(axis=1)
        short = length < WINDOW
        start, stop = np.where(short, at, at - left), np.where(short, at + length, at + RUN + right)
        whole = short | (same[:, REACH:REACH + RUN].all(axis=1) & (stop - start >= WINDOW))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "text_key", "item")), pa.array(start), pa.array(stop)],
            names=["id", "text_key", "item", "start", "stop"]).filter(pa.array(whole))


def _covered(stretches: Column) -> Column:
    """Number of words inside any of the (start, stop) stretches."""
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("stop"))
    step = lambda done, x: F.struct(
        (done["n"] + F.greatest(x["stop"] - F.greatest(x["start"], done["stop"]), F.lit(0))).alias("n"),
        F.greatest(done["stop"], x["stop"]).alias("stop"))
    return F.aggregate(F.array_sort(stretches), begin, step, lambda done: done["n"])


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each text of docs also stands in items.

    Columns: id, text_key (a hash of the text), n_words, n_hit (words inside a
    shared stretch of WINDOW words, or inside a whole item of fewer), items
    (their ids as sorted strings) and contaminated (hits are a twentieth of the
    words or more).  Null and empty texts have no words and no hits.  Rows that
    repeat both id and text come once.  Items without words match nothing.
    """
    store = Store(docs.sparkSession)
    bench = store.keep(map_texts(
        items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")), "text",
        lambda texts: _marks(texts, 1, None, None), FIELDS, ["item"])
        .select("item", F.explode("marks").alias("mark"))
        .select("item", F.col("mark.print").alias("print"), F.col("mark.length").alias("length"),
                F.col("mark.around").alias("item_around")), "items")
    found = key_filter(bench.select("print"))
    # At most WINDOW - 1 different lengths.
    short = sorted(r[0] for r in bench.filter(F.col("length") < WINDOW).select("length").distinct().collect())

    scanned = store.keep(map_texts(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")),
        "text", lambda texts: _marks(texts, 0, short, found), FIELDS, ["id", "text_key"]), "scanned")
    hits = (scanned.select("id", "text_key", F.explode("marks").alias("mark"))
            .select("id", "text_key", "mark.*").join(bench, ["print", "length"])
            .mapInArrow(_extend, docs.select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("text_key"),
                                             F.lit("").alias("item"), F.lit(0).cast("long").alias("start"),
                                             F.lit(0).cast("long").alias("stop")).schema))
    nothing = F.lit(None)
    every = scanned.select("id", "text_key", "n_words", nothing.cast("string").alias("item"),
                           nothing.cast("struct<start: bigint, stop: bigint>").alias("stretch"))
    rows = every.unionByName(hits.select("id", "text_key", nothing.cast("long").alias("n_words"), "item",
                                         F.struct("start", "stop").alias("stretch")))
    counted = rows.groupBy("id", "text_key").agg(
        F.max("n_words").alias("n_words"), _covered(F.collect_set("stretch")).alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """docs without the texts that items make up a twentieth of or more."""
    bad_id, bad_text = free_name(docs, "bad_id"), free_name(docs, "bad_text")
    bad = (find_passages(docs, items, id_col, text_col, item_col, item_text_col).filter("contaminated")
           .select(F.col("id").alias(bad_id), F.col("text_key").alias(bad_text)))
    same = F.col(id_col).eqNullSafe(F.col(bad_id)) & (F.xxhash64(text_col) == F.col(bad_text))
    return docs.join(bad, same, "left_anti")
