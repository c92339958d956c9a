import math
import random
import re
from collections import Counter

from orderlake.llm import lexical_search
from orderlake.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, queries, top):
    """Rank every document for every query by scoring all of them."""
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holds = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holds[t] + 1)))
    asked = {}
    for i, text in queries:
        asked.setdefault(i, set()).update(TERM.findall((text or "").translate(LOWER)))
    result = []
    for query, terms in asked.items():
        scores = []
        for i, c in counts:
            length = 10 + (90 * sum(c.values()) * filled) // max(total, 1)
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if c[t]), i))
        result += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top]) if score < 0]
    return sorted(result)


def found(spark, docs, queries, top=10):
    docs = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, score string").repartition(3)
    queries = spark.createDataFrame([(i, text, 0) for i, text in queries], "item_id string, text string, rank int")
    return sorted(tuple(r) for r in search(docs, queries, top).collect())


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_QUERIES", 8)
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["Ab", "É", "-", ""]) + str(int(rng.paretovariate(0.6)) % 3000) for _ in range(n))
    docs = [(i, text(rng.choice([0, 3, 40, 400]))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]
    queries = [(f"q{i}", text(rng.randrange(30))) for i in range(25)]
    assert found(spark, docs, queries) == brute_force(docs, queries, 10)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 5000}" for i in range(50_000))
    docs = [(1, None), (2, ""), (3, "one two"), (4, "ONE two"), (5, long), (6, "one"), (7, "?! -")]
    queries = [("a", None), ("b", "one"), ("b", "W17 w18"), ("b", "one"), ("c", "?"), ("d", "nowhere")]
    assert found(spark, docs, queries, 3) == brute_force(docs, queries, 3)


def test_empty_tables(spark):
    assert found(spark, [], [("a", "one")]) == found(spark, [(1, "one")], []) == found(spark, [(1, None)], [("a", "one")]) == []
