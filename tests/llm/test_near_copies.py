import random
import re
from collections import defaultdict

import numpy as np
import pytest

from orderlake.llm import near_copies
from orderlake.llm.links import components
from orderlake.llm.near_copies import find_groups, keep_one_of_each, likely_similar, registers
from orderlake.llm.tables import Store
from orderlake.llm.words import mix


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def plain_groups(rows):
    """id -> (number of shingles, smallest id reachable), by counting shared shingles of all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    where = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            where[x].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, s in sets.items():
        shared = defaultdict(int)
        for x in s:
            for j in where[x]:
                if j < i:
                    shared[j] += 1
        for j, both in shared.items():
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts():
    """Exact copies, chains of edited copies, texts around one shared passage, and odd texts."""
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    rows = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A b c d E", "É b", "é b", "x " * 5000]
    rows += [" ".join(text(8))] * 40
    base = text(200)
    for _ in range(60):  # near copies of one text, at many distances from each other
        copy = list(base)
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(len(copy))] = f"e{rng.randrange(10 ** 6)}"
        rows.append(" ".join(copy))
    for _ in range(12):  # each text an edit of the one before
        base[rng.randrange(200)] = f"n{rng.randrange(10 ** 6)}"
        base[rng.randrange(200)] = f"n{rng.randrange(10 ** 6)}"
        rows.append(" ".join(base))
    passage = text(100)
    rows += [" ".join(text(rng.randrange(20, 80)) + passage) for _ in range(60)]
    rows += [" ".join(text(rng.randrange(1, 60))) for _ in range(60)]
    ids = rng.sample(range(10 ** 6), len(rows))
    return list(zip(ids, rows))


def test_groups_equal_comparing_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.id: (r.n_shingles, r.component_id) for r in find_groups(docs).collect()}
    assert got == plain_groups(rows)


def test_work_on_texts_of_one_template_grows_with_their_number(spark, monkeypatch):
    held = []
    blocks = near_copies._blocks

    def counted(placed, bands, sets):
        held.append(bands.selectExpr("coalesce(sum((members - main_size) * members), 0)").first()[0])
        return blocks(placed, bands, sets)
    monkeypatch.setattr(near_copies, "_blocks", counted)
    monkeypatch.setattr(near_copies, "CROWD", 16)
    rng, template, work = random.Random(7), " ".join(f"t{i}" for i in range(160)), []
    for n in (400, 800):
        rows = [(i, f"{template} " + " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(80))) for i in range(n)]
        rows += [(10 ** 6 + i, rows[7 * i][1] + " and more") for i in range(20)]
        got = {r.id: (r.n_shingles, r.component_id) for r in find_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == plain_groups(rows)
        work.append(sum(held))
        held.clear()
    assert work[1] < 3 * work[0] and work[1] < 40 * 800 * 16


def test_odd_tables(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (9, "A b c d e f"), (None, None)],
        "kept long, body string")
    got = sorted(map(str, find_groups(docs, "kept", "body").collect()))
    assert len(got) == 5 and sum("kept=True" in x for x in got) == 4
    assert keep_one_of_each(docs, "kept", "body").count() == 4
    empty = docs.limit(0)
    assert find_groups(empty, "kept", "body").count() == 0 and keep_one_of_each(empty, "kept", "body").count() == 0


def test_components_of_chains_and_cliques(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    links = chain + [(1, 5), (5, 9), (9, 1), (7, 7)] + [(500, 500 + i) for i in range(1, 50)]
    found = components(spark.createDataFrame(links, "a long, b long"), Store(spark), "links").collect()
    want = {i: 100 for i in range(101, 181)} | {5: 1, 9: 1} | {500 + i: 500 for i in range(1, 50)}
    assert dict(map(tuple, found)) == want


@pytest.mark.parametrize("shared", [0.3, 0.45, 0.75, 0.95])
def test_sketches_estimate_similarity_and_merge(shared):
    n = 4000
    universe = mix(np.arange(2 * n, dtype=np.uint64))
    both = round(2 * n * shared / (1 + shared))
    a, b = universe[:n], universe[n - both:2 * n - both]
    ra, rb = registers(a), registers(b)
    assert abs((ra == rb).mean() - shared) < 0.16
    assert (np.maximum(ra, rb) == registers(np.union1d(a, b))).all()
    size = np.array([float(n)])
    assert likely_similar(ra[None], rb[None], size, size)[0] == (shared > 0.5)
