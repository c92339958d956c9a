"""Ranked search for many queries at once, with bounds from hashed max-sketches.

A text's sketch has ``SKETCH`` coordinates.  Each term falls on one of them by
its hash, and a coordinate keeps the largest impact of its terms.  Looking up a
query's terms there gives a score that the text cannot exceed.  Texts are then
scored exactly in descending order of that bound, until it falls below the
worst score still among the best ones.

Every task does this for its own documents and hands over its best ones, so
texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from orderlake.llm import words

SKETCH = 2048
# Queries answered in one pass over the documents; more queries take more passes.
PASS_QUERIES = 1000
# Bounds held at once (texts x query terms), and texts scored per query before the limits are looked at again.
CELLS = 1 << 22
STEP = 16


@dataclass
class Queries:
    """The distinct terms of each query: those of query i are terms[bounds[i]:bounds[i + 1]]."""

    ids: pa.Array
    terms: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, table: pa.Table) -> Queries:
        """Queries from columns id and text; rows of one id form one query, and queries without terms are left out."""
        keys = table["id"].combine_chunks().dictionary_encode()
        number = keys.indices.to_numpy()
        pairs = [np.zeros((0, 2), np.uint64)]
        for first, block in words.blocks(table["text"], lower=True):
            starts, ends, bounds = block.words(words.LETTERS_DIGITS)
            pairs.append(np.stack([number[first + words.owners(bounds)].astype(np.uint64), block.hashes(starts, ends)], axis=1))
        found = np.unique(np.concatenate(pairs), axis=0)
        used, at = np.unique(found[:, 0], return_index=True)
        return cls(keys.dictionary.take(pa.array(used.astype(np.int64))), found[:, 1], np.append(at, len(found)))


@dataclass
class Counts:
    """How often each term occurs in each text of a block; ``key`` (of text and term) is sorted."""

    key: np.ndarray
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, block: words.Block) -> Counts:
        starts, ends, bounds = block.words(words.LETTERS_DIGITS)
        terms, text_of = block.hashes(starts, ends), words.owners(bounds)
        key = terms ^ cls.salt(text_of)
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(key)), bool), key[1:] != key[:-1]]))
        own = order[first]
        return cls(key[first], text_of[own], terms[own], np.diff(np.append(first, len(key))), np.diff(bounds))

    @staticmethod
    def salt(text_of: np.ndarray) -> np.ndarray:
        return words.mix(text_of.astype(np.uint64) + np.uint64(1))

    def look_up(self, texts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """How often terms[i] occurs in texts[i]."""
        wanted = terms ^ self.salt(texts)
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        return np.where(self.key[at] == wanted, self.times[at], 0)


def _statistics(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts that hold each of the sorted ``terms``; below them, as -1 and -2, texts with terms and terms with repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds, filled, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, block in words.blocks(batch.column("text"), lower=True):
                counts = Counts.of(block)
                at = np.minimum(np.searchsorted(terms, counts.term), len(terms) - 1)
                holds += np.bincount(at[terms[at] == counts.term], minlength=len(terms))
                filled, total = filled + int((counts.sizes > 0).sum()), total + int(counts.sizes.sum())
        seen = np.flatnonzero(holds)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, [-1, -2])), pa.array(np.append(holds[seen], [filled, total]))],
                                         names=["term", "n"])
    return run


def impact(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term that occurs ``times`` times adds per unit of its weight; grows with ``times``."""
    return (1_000_000_000 * times) // (1000 * times + 8 * length)


def _best(held: pa.Table, top: int) -> pa.Table:
    """The best rows of each query: highest score first, equal ones by ascending id."""
    held = held.take(pc.sort_indices(held, [("query", "ascending"), ("score", "descending"), ("id", "ascending")]))
    query = held["query"].to_numpy()
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return held.filter(pa.array(place < top)).combine_chunks()


def _search(queries: Queries, filled: int, total: int, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best texts of a task for each query, as (query, score, id)."""
    n = len(queries.ids)
    coordinate = (queries.terms % np.uint64(SKETCH)).astype(np.int64)
    width = np.diff(queries.bounds)

    def exact(counts: Counts, length: np.ndarray, texts: np.ndarray, asked: np.ndarray) -> np.ndarray:
        sizes = width[asked]
        begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        term = np.arange(sizes.sum()) + np.repeat(queries.bounds[asked] - begin, sizes)
        text = np.repeat(texts, sizes)
        return np.add.reduceat(queries.weights[term] * impact(counts.look_up(text, queries.terms[term]), length[text]), begin)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, least = None, np.ones(n, np.int64)
        for batch in batches:
            for first, block in words.blocks(batch.column("text"), lower=True):
                counts = Counts.of(block)
                if not len(counts.key):
                    continue
                length = 10 + (90 * counts.sizes * filled) // total
                sketch = np.zeros((len(block), SKETCH), np.int64)
                np.maximum.at(sketch, (counts.text, (counts.term % np.uint64(SKETCH)).astype(np.int64)), counts.times)
                sketch = impact(sketch, length[:, None])
                step = max(1, CELLS // len(queries.terms))
                for at in range(0, len(block), step):
                    bound = np.add.reduceat(sketch[at:at + step, coordinate] * queries.weights, queries.bounds[:-1], axis=1)
                    while (open_ := bound >= least).any():
                        # The highest bounds of each query that may still enter its best texts.
                        rows = min(STEP, len(bound))
                        highest = np.argpartition(-bound, rows - 1, axis=0)[:rows]
                        asked = np.broadcast_to(np.arange(n), highest.shape)
                        chosen = open_[highest, asked]
                        texts, asked = highest[chosen], asked[chosen]
                        bound[texts, asked] = -1
                        score = exact(counts, length, texts + at, asked)
                        good = score >= least[asked]
                        new = pa.table({"query": asked[good], "score": score[good],
                                        "id": batch.column("id").take(pa.array(texts[good] + at + first))})
                        held = _best(pa.concat_tables([held, new]) if held else new, top)
                        query = held["query"].to_numpy()
                        last = np.searchsorted(query, np.arange(n), "right")
                        full = last - np.searchsorted(query, np.arange(n)) == top
                        least[full] = held["score"].to_numpy()[last[full] - 1]
        if held:
            yield from held.to_batches()
    return run


def _answer(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each query, as (query, score, id), in two passes over docs."""
    terms = np.unique(queries.terms)
    found = docs.select("text").mapInArrow(_statistics(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = dict(found.toPandas().itertuples(index=False))
    filled, total = int(counts.pop(-1, 0)), int(counts.pop(-2, 0))
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(counts.get(i, 0)) + 1))) for i in range(len(terms))],
                      np.int64)
    queries.weights = weight[np.searchsorted(terms, queries.terms)]
    kind = dict(docs.dtypes)["id"]
    return docs.mapInArrow(_search(queries, filled, max(total, 1), top), f"query long, score long, id {kind}")


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of every query: query_id, rank (from 1), id and score.

    Terms are runs of letters and digits, without regard to the case of A-Z.
    A rare term weighs more, repeats add less and less, and long documents
    count less; see ``impact``.  Equal scores are ranked by ascending id.

    Rows of queries with one id form one query.  A query or document without
    terms (null, empty) finds or is nothing, and neither does a document that
    shares no term.  Repeated rows of docs count as documents of their own.
    Queries go to all tasks, PASS_QUERIES or so at a time.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_col).alias("id"), F.col(query_text_col).cast("string").alias("text"))
    passes = -(-asked.count() // PASS_QUERIES)
    kind = dict(asked.dtypes)["id"]
    found = docs.sparkSession.createDataFrame([], f"query_id {kind}, score long, id {dict(docs.dtypes)['id']}")
    for number in range(passes):
        block = Queries.of(asked.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow())
        if len(block.ids):
            names = docs.sparkSession.createDataFrame(pa.table({"query": np.arange(len(block.ids)), "query_id": block.ids}))
            found = found.unionByName(_answer(docs, block, top).join(F.broadcast(names), "query").drop("query"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("query_id", "rank", "id", "score")
