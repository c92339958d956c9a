"""All labelled texts here are made up for the tests; the rude words are nonsense."""

import itertools
import random

import numpy as np
import pytest

from orderlake.llm import quality_model, toxicity
from orderlake.llm.chains import ChainField

ODD = [(-1, None), (-2, ""), (-3, " \n"), (-4, "é"), (-5, "word " * 20000), (-5, "word " * 20000)]


def prose(rng, n):
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice(['n', 'r', 'lt', 'st', ''])}{rng.choice(['a', 'en', 'ing', ''])}"
            for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    docs, labels = [], []
    for i in range(1500):
        said = prose(rng, rng.randrange(20, 120))
        good, toxic = int(i % 5 > 0), int(i % 7 == 0)
        if toxic:
            for _ in range(rng.randrange(2, 5)):
                said.insert(rng.randrange(len(said)), "zorpwit" + rng.choice(["", "ed", "ing", "ful", f"x{i}"]))
        if not good:
            said = [w + rng.choice(["###", "%%%", "&&&"]) for w in said] if i % 2 else said[:6] * 15
        docs.append((i, " ".join(said), "x"))
        labels.append((i, good, toxic))
    docs += [(i, t, None) for i, t in ODD]
    labels += [(None, 1, 1), (3, None, None), (-1, 1, 0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: (g, t) for i, g, t in labels})


def held_out_accuracy(scored, truth, at, limit):
    right = [(r.score_ >= limit) == bool(truth[r.doc_id][at]) for r in scored if r.doc_id >= 0 and r.doc_id % 3 == 0]
    return sum(right) / len(right)


def test_quality_of_unseen_texts(corpus):
    docs, labels, truth = corpus
    seen = "doc_id % 3 != 0"
    model = quality_model.train(docs.filter(seen), labels.filter(seen).filter("quality = 1"), prior=0.8)
    scored = quality_model.score_texts(docs, model).collect()
    assert len(scored) == 1500 + len(ODD) and all(0 <= r.score_ <= 1 for r in scored)
    assert held_out_accuracy(scored, truth, 0, 0.3) > 0.97


def test_toxicity_of_unseen_texts(corpus):
    docs, labels, truth = corpus
    model = toxicity.train(docs, labels.filter("doc_id % 3 != 0"))
    scored = toxicity.score_texts(docs, model).selectExpr("doc_id", "text", "toxicity.score AS score_", "toxicity.spans").collect()
    assert held_out_accuracy(scored, truth, 1, 0.7) > 0.98
    for r in scored:
        assert all("zorpwit" in r.text[s.start:s.end] for s in r.spans)
        if r.text is None or not r.text.strip():
            assert r.score_ == 0 and r.spans == []


def test_no_labels(corpus):
    docs, labels, _ = corpus
    empty = labels.limit(0)
    assert quality_model.score_texts(docs, quality_model.train(docs, empty)).filter("score_ BETWEEN 0 AND 1").count() == docs.count()
    assert toxicity.score_texts(docs, toxicity.train(docs, empty)).filter("toxicity.score > 0").count() == 0
    assert toxicity.score_texts(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0


def test_chain_field_equals_trying_every_sequence():
    rng = np.random.default_rng(1)
    field = ChainField(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    features, lengths = rng.integers(0, 6, (5, 4, 2)), np.array([4, 1, 3, 2, 4])
    scores = field.scores(features)
    labels, chances = field.decode(scores, lengths), field.marginals(scores, lengths)
    for chain, n in enumerate(lengths):
        paths = list(itertools.product(range(3), repeat=int(n)))
        worth = np.array([sum(scores[chain, t, k] for t, k in enumerate(p)) + sum(field.moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        assert tuple(labels[chain, :n]) == paths[worth.argmax()]
        share = np.exp(worth - worth.max())
        share /= share.sum()
        for t in range(n):
            want = [sum(s for p, s in zip(paths, share) if p[t] == k) for k in range(3)]
            assert np.allclose(chances[chain, t], want)
