"""A quality classifier from positive and unlabelled texts.

Good texts are known, bad ones need not be: the model minimises the
non-negative unbiased risk, in which unlabelled web text stands for the
mixture of both and the share of good texts (the class prior) corrects for it.
A text is measured by its form, so the model reads whole texts in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlake.llm import words
from orderlake.llm.tables import free_name, map_texts

# Texts that the model is fitted to.
MAX_POSITIVE, MAX_UNLABELLED = 6000, 12_000
# This part of the known good texts scores below a half.
LOWEST_GOOD = 0.001
MEASURES = ("length", "characters", "symbols", "capitals", "marks", "distinct", "repeats", "again", "lines")

_KIND = {"symbols": b"#$%&*|<>", "capitals": bytes(range(65, 91)), "marks": b"!?.,;:"}


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


FLAGS = {name: _flags(members) for name, members in _KIND.items()}


def measure(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES for each text; texts without words measure 0 in most."""
    out = np.zeros((len(texts), len(MEASURES)))
    for first, block in words.blocks(texts):
        starts, ends, bounds = block.words(words.NOT_SPACE)
        n, hashes = np.diff(bounds), block.hashes(starts, ends)
        some, text_of = np.maximum(n, 1), words.owners(bounds)
        size = np.maximum(block.sums((block.data & 0xC0) != 0x80), 1)
        own = words.mix(text_of.astype(np.uint64) + np.uint64(1))
        distinct = np.bincount(text_of[np.unique(hashes ^ own, return_index=True)[1]], minlength=len(n))
        runs, at = words.grams(hashes, bounds, 3)
        run_of = words.owners(at)
        repeats = np.bincount(run_of[words.repeated(runs, run_of)], minlength=len(n))
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
        rate = lambda name: np.sqrt(block.sums(FLAGS[name][block.data]) / size)
        out[first:first + len(n)] = np.stack([
            np.log1p(n), np.log1p(size / some), rate("symbols"), rate("capitals"), rate("marks"),
            # Long texts repeat words anyway, so distinct words are set against the square root of the length.
            np.log(np.maximum(distinct, 1) / np.sqrt(some)), np.sqrt(repeats / some), np.sqrt(words.sums(again, bounds) / some),
            np.sqrt(block.sums(block.data == 10) / size)], axis=1)
    return out


@dataclass
class QualityModel:
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def rows(self, measures: np.ndarray) -> np.ndarray:
        """Scaled measures, their squares and a constant."""
        x = np.clip((measures - self.middle) / self.spread, -6, 6)
        return np.concatenate([x, x * x / 4, np.ones((len(x), 1))], axis=1)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.rows(measures) @ self.weights, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, turns: int = 1500, rate: float = 0.02,
        shrink: float = 1e-3) -> QualityModel:
    """Minimise prior * E+[loss of +] + max(0, Eu[loss of -] - prior * E+[loss of -]) by Adam.

    The risk puts texts in order but, with few bad ones, leaves open where they
    begin; the known good texts then settle it.
    """
    spread = positive.std(axis=0)
    model = QualityModel(positive.mean(axis=0), np.where(spread > 1e-3, spread, 0.05), np.zeros(2 * positive.shape[1] + 1))
    p, u = model.rows(positive), model.rows(unlabelled)
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
    slow, fast = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for turn in range(1, turns + 1):
        cp, cu = chance(p), chance(u)
        negative = -np.log1p(-np.minimum(cu, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(cp, 1 - 1e-12)).mean()
        slope_negative = u.T @ cu / len(u) - prior * (p.T @ cp) / len(p)
        # Below zero, the risk of negatives is overfitted: step back from it.
        slope = prior * (p.T @ (cp - 1)) / len(p) + slope_negative if negative >= 0 else -slope_negative
        slope = slope + shrink * model.weights
        slow, fast = 0.9 * slow + 0.1 * slope, 0.999 * fast + 0.001 * slope ** 2
        model.weights = model.weights - rate * (slow / (1 - 0.9 ** turn)) / (np.sqrt(fast / (1 - 0.999 ** turn)) + 1e-8)
    model.weights[-1] -= np.quantile(p @ model.weights, LOWEST_GOOD)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          prior: float | None = None) -> QualityModel:
    """Fit to known good texts and to unlabelled texts of docs, both chosen by a hash of the id.

    At most MAX_POSITIVE and MAX_UNLABELLED texts are used.  prior is the share
    of good texts among all; it is estimated from labels when not given.
    Without a good text in labels, every text scores the prior or a half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).filter("id IS NOT NULL AND good IS NOT NULL")
    if prior is None:
        good, all_known = known.agg(F.sum("good"), F.count("*")).first()
        prior = min(max((good or 0) / all_known, 0.01), 0.99) if all_known else 0.5
    pick = lambda df, most, flag: df.select("id", F.lit(flag).alias("good")).orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = pick(known.filter("good = 1"), MAX_POSITIVE, True).union(pick(texts.filter("id IS NOT NULL"), MAX_UNLABELLED, False))
    rows = texts.join(F.broadcast(chosen), "id")  # at most MAX_POSITIVE + MAX_UNLABELLED rows
    scan = lambda values: {"measures": pa.array(list(measure(values)), pa.list_(pa.float64()))}
    found = map_texts(rows, "text", scan, "measures array<double>", ["good"]).toArrow()
    good = found["good"].to_numpy().astype(bool)
    measures = np.array(found["measures"].to_pylist(), float).reshape(len(good), len(MEASURES))
    if not good.any() or good.all():
        weights = np.zeros(2 * len(MEASURES) + 1)
        weights[-1] = np.log(prior / (1 - prior))
        return QualityModel(np.zeros(len(MEASURES)), np.ones(len(MEASURES)), weights)
    return fit(measures[good], measures[~good], prior)


def score_texts(docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of docs (all by default), and ``score``: the chance that the text is good.

    Null texts score like empty ones.  A clashing name gets an underscore.
    """
    keep = docs.columns if keep is None else keep
    result = free_name(docs.select(keep), "score")
    return map_texts(docs, text_col, lambda texts: {result: model.scores(measure(texts))}, f"{result} double", keep)
