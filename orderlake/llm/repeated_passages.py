"""Removing long passages that an earlier document already holds.

Hashing every run of ``PASSAGE`` words of a corpus would shuffle more than its
text.  Here only short runs, the anchors, are hashed at first, and only where
the word's place modulo ``PERIOD`` is in ``COVER``.  Any two places have a
common distance, below ``PERIOD``, to places of the cover.  So two documents
that share a passage share an anchor inside it, wherever it stands in either.
Runs of full length are then compared around shared anchors alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlake.llm import words
from orderlake.llm.tables import Store, list_array, map_texts

PASSAGE = 50
PERIOD = 31
# Every distance modulo PERIOD is the difference of two of these places.
COVER = (0, 1, 3, 8, 12, 18)
ANCHOR = PASSAGE - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _anchors(texts: pa.Array) -> dict[str, pa.Array]:
    """Of each text with a whole passage: a digest of its words, and places and hashes of its anchors."""
    digests, places, prints, counts = [], [], [], [np.zeros(1, np.int64)]
    for _, block in words.blocks(texts):
        starts, ends, bounds = block.words(words.NOT_SPACE)
        sizes = np.diff(bounds)
        place = np.arange(len(starts)) - np.repeat(bounds[:-1], sizes)
        left = np.repeat(sizes, sizes) - place
        long = sizes >= PASSAGE
        chosen = _IN_COVER[place % PERIOD] & (left >= ANCHOR) & np.repeat(long, sizes)
        at = np.flatnonzero(chosen)
        places.append(place[at])
        prints.append(words.stretches(block.hashes(starts, ends), at, ANCHOR))
        counts.append(words.sums(chosen, bounds))
        data = block.data.tobytes()
        digests += [hashlib.md5(b" ".join(data[a:b].split())).digest() if whole else None
                    for a, b, whole in zip(block.bounds[:-1], block.bounds[1:], long)]
    bounds = np.cumsum(np.concatenate(counts))
    flat = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind, copy=False)
    marks = pa.StructArray.from_arrays([pa.array(flat(places, np.int32)), pa.array(flat(prints, np.uint64).view(np.int64))],
                                       names=["at", "print"])
    return {"digest": pa.array(digests, pa.binary()), "anchors": list_array(marks, bounds)}


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and hashes of the passages of each text that hold one of its shared anchors."""
    for batch in batches:
        texts, shared = batch.column("text"), batch.column("shared")
        places, prints, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for first, block in words.blocks(texts):
            starts, ends, bounds = block.words(words.NOT_SPACE)
            part = shared.slice(first, len(block))
            text_of = words.owners(np.concatenate([[0], np.cumsum(part.value_lengths().to_numpy())]))
            anchor = part.flatten().to_numpy() + bounds[text_of]
            # A passage may begin at an anchor or up to PERIOD - 1 words before it, inside its text.
            edge = np.zeros(len(starts) + 1, np.int64)
            np.add.at(edge, np.maximum(anchor - (PERIOD - 1), bounds[text_of]), 1)
            np.add.at(edge, anchor + 1, -1)
            sizes = np.diff(bounds)
            place = np.arange(len(starts)) - np.repeat(bounds[:-1], sizes)
            opens = (np.cumsum(edge[:-1]) > 0) & (place + PASSAGE <= np.repeat(sizes, sizes))
            at = np.flatnonzero(opens)
            places.append(place[at])
            prints.append(words.stretches(block.hashes(starts, ends), at, PASSAGE))
            counts.append(words.sums(opens, bounds))
        marks = pa.StructArray.from_arrays([pa.array(np.concatenate(places).astype(np.int32)),
                                            pa.array(np.concatenate(prints).view(np.int64))], names=["at", "print"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row"), list_array(marks, np.cumsum(np.concatenate(counts)))],
            names=["id", "row", "passages"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its repeated passages."""
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, whole, places in zip(batch.column("text"), batch.column("copied"), batch.column("places")):
            found = (text.as_py() or "").encode().split()
            n_words.append(len(found))
            if whole.as_py():
                found = []
            elif places.is_valid:
                edge = np.zeros(n_words[-1] + 1, np.int64)
                starts = places.values.to_numpy()
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + PASSAGE, -1)
                found = [found[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(found))
            kept.append(b" ".join(found).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            names=["id", "n_words", "n_removed", "text"])


def _of_several(marks: DataFrame, key: str, id_col: str, store: Store) -> DataFrame:
    """Keys that more than one ``id_col`` has, with the smallest one as ``first``.

    They are written before they are joined, so that Spark can split the rows of a very frequent key.
    """
    return store.keep(marks.groupBy(key).agg(F.min(id_col).alias("first"), F.max(id_col).alias("last"))
                      .filter("first < last").select(key, "first"), f"shared-{key}-{id_col}")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the words of passages that a document with a smaller id holds too.

    A passage is any run of PASSAGE words; words are what white space parts.
    Passages are judged on the texts as given, so removing one never saves
    another.  Returns id, n_words, n_removed and text (the kept words, joined
    by one space) for every row.  Null and empty texts have no words, and texts
    shorter than a passage stay whole.  Rows that repeat an id are never judged
    against each other; rows without an id stay whole and remove nothing.
    """
    store = Store(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    scanned = store.keep(map_texts(rows.filter("id IS NOT NULL"), "text", _anchors,
                                   "digest binary, anchors array<struct<at: int, print: long>>", ["id", "row"])
                         .filter("digest IS NOT NULL"), "anchors")

    # Copies of a whole text go first: all their words are repeated, and their passages need no comparison.
    copies = store.keep(scanned.select("id", "row", "digest").join(_of_several(scanned, "digest", "id", store), "digest")
                        .filter("id > first").select("id", "row").distinct(), "copies")
    anchors = scanned.join(copies, ["id", "row"], "left_anti").select("row", F.inline("anchors"))
    shared = (anchors.join(_of_several(anchors, "print", "row", store).select("print"), "print")
              .groupBy("row").agg(F.collect_set("at").alias("shared")))
    near = rows.join(shared, "row").join(copies, ["id", "row"], "left_anti").select("id", "row", "text", "shared")
    kind = dict(rows.dtypes)["id"]
    passages = store.keep(near.mapInArrow(_passages, f"id {kind}, row long, passages array<struct<at: int, print: long>>"),
                          "passages").select("id", "row", F.inline("passages"))
    store.drop("anchors")
    repeats = (passages.join(_of_several(passages, "print", "id", store), "print").filter("id > first")
               .groupBy("id", "row").agg(F.collect_set("at").alias("places")))

    removed = repeats.select("id", "row", F.lit(False).alias("copied"), "places").unionByName(
        copies.select("id", "row", F.lit(True).alias("copied"), F.lit(None).cast("array<int>").alias("places")))
    return (rows.join(removed, ["id", "row"], "left").select("id", "text", "copied", "places")
            .mapInArrow(_cut, f"id {kind}, n_words long, n_removed long, text string"))
