"""Toxic spans and scores, by a linear-chain conditional random field.

Only whole texts carry labels, so tokens are labelled first: words and word
beginnings that stand in many different places of toxic texts, and hardly ever
in clean ones, are evidence.  Words with evidence, and the words around them,
form chains; the random field learns from those of a bounded sample of
labelled texts.  A mild word may stand in a long clean text by chance, so a
text's score weighs the probabilities of all its tokens against its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlake.llm import words
from orderlake.llm.chains import ChainField, padded
from orderlake.llm.tables import Store, free_name, map_texts

# Labelled texts that the model is fitted to.
MAX_LABELLED = 12_000
# Bytes of word beginnings that count as evidence of their own.
BEGINNINGS = (4, 5, 6, 7)
# Evidence needs so many different words before it in toxic texts, and at most
# this part of its texts may be clean.
MIN_PLACES, MAX_CLEAN = 6, 0.2
# Words taken into a chain on each side of evidence.
AROUND = 3
# Longer chains are cut.
MAX_LENGTH = 16
SPAN_AT = 0.5


def _traits(block: words.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, the first word of each text, and hashes of each word and its beginnings.

    Words that are no longer than a beginning have 0 there.
    """
    starts, ends, bounds = block.words(words.LETTERS_DIGITS)
    hashes = [block.hashes(starts, ends)]
    for size in BEGINNINGS:
        longer = ends - starts > size
        begin = np.zeros(len(starts), np.uint64)
        begin[longer] = block.hashes(starts[longer], starts[longer] + size) ^ np.uint64(size)
        hashes.append(begin)
    return starts, ends, bounds, np.stack(hashes, axis=1)


@dataclass
class ToxicWords:
    """evidence: sorted hashes; model: a random field whose features are places in it, from 1 (0: no evidence)."""

    evidence: np.ndarray
    model: ChainField | None = None
    # Weights of 1 and of the measures that ``weigh`` takes a text by.
    balance: np.ndarray | None = None

    def __post_init__(self):
        self.quick = np.zeros(1 << 20, bool)
        self.quick[self.evidence & np.uint64((1 << 20) - 1)] = True

    def features(self, traits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that have evidence, and the feature numbers of all words (as a sparse pair)."""
        maybe = np.flatnonzero(self.quick[traits & np.uint64((1 << 20) - 1)])
        values = traits.ravel()[maybe]
        place = np.minimum(np.searchsorted(self.evidence, values), max(len(self.evidence) - 1, 0))
        hit = self.evidence[place] == values if len(self.evidence) else np.zeros(len(values), bool)
        return maybe[hit], place[hit] + 1

    def chains(self, traits: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chains about evidence: word numbers, their features, and the bounds of the chains."""
        at, number = self.features(traits)
        wide = traits.shape[1]
        features = np.zeros((0, wide), np.int64)
        if not len(at):
            return np.zeros(0, np.int64), features, np.zeros(1, np.int64)
        near = np.unique(at // wide)
        text_of = np.searchsorted(bounds, near, "right") - 1
        taken = np.zeros(bounds[-1] + 1, np.int64)
        np.add.at(taken, np.maximum(near - AROUND, bounds[text_of]), 1)
        np.add.at(taken, np.minimum(near + AROUND + 1, bounds[text_of + 1]), -1)
        members = np.flatnonzero(np.cumsum(taken)[:-1] > 0)
        features = np.zeros((len(members), wide), np.int64)
        features[np.searchsorted(members, at // wide), at % wide] = number
        owner = np.searchsorted(bounds, members, "right")
        cut = np.concatenate([[0], np.flatnonzero((np.diff(members) > 1) | (np.diff(owner) > 0)) + 1, [len(members)]])
        inside = np.arange(len(members)) - np.repeat(cut[:-1], np.diff(cut))
        return members, features, np.append(np.flatnonzero(inside % MAX_LENGTH == 0), len(members))


def _chances(toxic: ToxicWords, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Probability of being toxic for each word of the chains."""
    out = np.zeros(len(features))
    sizes = np.diff(bounds)
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):  # chains of one length together
        if len(group):
            at = bounds[group][:, None] + np.arange(sizes[group[0]])
            out[at] = toxic.model.marginals(toxic.model.scores(features[at]), sizes[group])[:, :, 1]
    return out


def _evidence(labelled: DataFrame) -> np.ndarray:
    """Hashes of words and beginnings that tell toxic texts from clean ones; labelled: text, toxic."""
    def run(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for first, block in words.blocks(batch.column("text"), lower=True):
                _, _, bounds, traits = _traits(block)
                text_of = words.owners(bounds)
                flag = toxic[first:first + len(block)][text_of]
                # In toxic texts, places are told apart by the word before; copies of a text thus count once.
                before = np.concatenate([[0], traits[:-1, 0]]).astype(np.uint64)
                before = np.where(flag, before, words.mix(text_of.astype(np.uint64) + np.uint64(first)))
                rows = np.stack([traits.ravel(), np.repeat(before, traits.shape[1]),
                                 np.repeat(flag, traits.shape[1]).astype(np.uint64)], axis=1)
                rows = rows[rows[:, 0] != 0]
                own = np.unique(words.mix(rows[:, 0]) ^ rows[:, 1], return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[own, 0].view(np.int64)), pa.array(rows[own, 1].view(np.int64)),
                     pa.array(rows[own, 2].astype(bool))], names=["trait", "place", "toxic"])

    places = labelled.mapInArrow(run, "trait long, place long, toxic boolean").distinct()
    toxic, clean = (F.count_if("toxic" if x else ~F.col("toxic")) for x in (1, 0))
    found = (places.groupBy("trait").agg(toxic.alias("toxic"), clean.alias("clean"))
             .filter((F.col("toxic") >= MIN_PLACES) & (F.col("clean") <= MAX_CLEAN * F.col("toxic")))
             .select("trait").toArrow())
    return np.sort(found["trait"].to_numpy().view(np.uint64))


def _chances_by_text(toxic: ToxicWords, traits: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all chains, the chance that each is toxic, and for each text -log(chance that none is)."""
    members, features, cuts = toxic.chains(traits, bounds)
    chance = _chances(toxic, features, cuts)
    text_of = np.searchsorted(bounds, members, "right") - 1
    return members, chance, np.bincount(text_of, -np.log1p(-np.clip(chance, 0, 1 - 1e-6)), len(bounds) - 1)


def _measures(amount: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What a text is weighed by: toxicity found, also in proportion, and length."""
    length = np.log1p(n_words)
    return np.stack([np.ones(len(amount)), np.log(amount + 0.02), np.minimum(amount, 10), length], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, turns: int = 50) -> np.ndarray:
    """Weights of a regularised logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - chance) - 0.1 * weights
        weights += np.linalg.solve((x.T * (chance * (1 - chance))) @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicWords:
    """Fit to the labelled texts of docs; at most MAX_LABELLED, chosen by a hash of the id.

    Without labelled texts the model finds nothing.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
             .filter("id IS NOT NULL AND toxic IS NOT NULL"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED))  # at most MAX_LABELLED rows
    labelled = Store(docs.sparkSession).keep(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
        .select(F.coalesce("text", F.lit("")).alias("text"), "toxic"), "labelled")
    toxic = ToxicWords(_evidence(labelled))

    def run(batches):
        for batch in batches:
            marks = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, block in words.blocks(batch.column("text"), lower=True):
                _, _, bounds, traits = _traits(block)
                members, features, cuts = toxic.chains(traits, bounds)
                text_of = np.searchsorted(bounds, members[cuts[:-1]], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([features[a:b].ravel() for a, b in zip(cuts[:-1], cuts[1:])], pa.list_(pa.int64())),
                     pa.array(marks[first + text_of].astype(np.int32))], names=["features", "toxic"])

    wide = 1 + len(BEGINNINGS)
    rows = (labelled.mapInArrow(run, "features array<bigint>, toxic int").groupBy("features", "toxic").count()
            .orderBy(F.xxhash64("features"), "toxic").toArrow())
    n_features = len(toxic.evidence) + 1
    if not len(rows):
        toxic.model, toxic.balance = ChainField(np.zeros((n_features, 2)), np.zeros((2, 2))), np.array([-5.0, 0, 0, 0])
        return toxic
    chains = [np.array(x).reshape(-1, wide) for x in rows["features"].to_pylist()]
    features, lengths = padded(np.concatenate(chains), np.concatenate([[0], np.cumsum([len(c) for c in chains])]))
    marks = (features > 0).any(axis=2) & (rows["toxic"].to_numpy() == 1)[:, None]
    toxic.model = ChainField.fit(features, marks.astype(np.int64), lengths, n_features, 2,
                                 importance=rows["count"].to_numpy().astype(float))

    def weigh(texts: pa.Array) -> dict[str, np.ndarray]:
        amount, n_words = np.zeros(len(texts)), np.zeros(len(texts))
        for first, block in words.blocks(texts, lower=True):
            _, _, bounds, traits = _traits(block)
            at = slice(first, first + len(block))
            amount[at], n_words[at] = _chances_by_text(toxic, traits, bounds)[2], np.diff(bounds)
        return {"amount": amount, "n_words": n_words}

    weighed = map_texts(labelled, "text", weigh, "amount double, n_words double", ["toxic"]).toArrow()
    column = lambda name: weighed[name].to_numpy()
    toxic.balance = _logistic(_measures(column("amount"), column("n_words")), column("toxic"))
    return toxic


def score_texts(docs: DataFrame, toxic: ToxicWords, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of docs (all by default), and ``toxicity``: a score from 0 to 1 and the spans.

    Spans are runs of words that are toxic with a probability over SPAN_AT:
    (start, end) in code points, end exclusive.  Null and empty texts, and
    texts without any evidence, score 0 and have no spans.  A clashing name
    gets an underscore.
    """
    keep = docs.columns if keep is None else keep
    result = free_name(docs.select(keep), "toxicity")

    def scan(texts: pa.Array) -> dict[str, pa.Array]:
        scores, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for first, block in words.blocks(texts, lower=True):
            starts, ends, bounds, traits = _traits(block)
            members, chance, amount = _chances_by_text(toxic, traits, bounds)
            if not len(members):
                continue
            logit = np.clip(_measures(amount, np.diff(bounds)) @ toxic.balance, -30, 30)
            scores[first:first + len(block)] = np.where(amount > 0, 1 / (1 + np.exp(-logit)), 0)
            characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            last = None
            for i in np.flatnonzero(chance > SPAN_AT):
                word = members[i]
                text = int(np.searchsorted(bounds, word, "right")) - 1
                own, begin = spans[first + text], characters[block.bounds[text]]
                a, b = int(characters[starts[word]] - begin), int(characters[ends[word]] - begin)
                if own and last == word - 1:
                    own[-1]["end"] = b
                else:
                    own.append({"start": a, "end": b})
                last = word
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return {result: pa.StructArray.from_arrays([pa.array(scores), pa.array(spans, kind)], names=["score", "spans"])}

    return map_texts(docs, text_col, scan, f"{result} struct<score: double, spans: array<struct<start: int, end: int>>>", keep)
