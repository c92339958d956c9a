import random
import re

import pytest

from orderlake.llm.repeated_passages import COVER, PASSAGE, PERIOD, remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    """n_words, n_removed and kept text of (id, text) rows, by comparing every passage."""
    rows = [(i, WORD.findall(text or "")) for i, text in rows]
    first = {}
    for i, found in rows:
        for at in range(len(found) - PASSAGE + 1 if i is not None else 0):
            run = tuple(found[at:at + PASSAGE])
            first[run] = min(first.get(run, i), i)
    result = []
    for i, found in rows:
        gone = {k for at in range(len(found) - PASSAGE + 1) if i is not None and first[tuple(found[at:at + PASSAGE])] < i
                for k in range(at, at + PASSAGE)}
        result.append((i, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)))
    return sorted(result, key=str)


def removed(spark, rows):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, ID string, row int")
    return sorted((tuple(r) for r in remove_repeats(docs.repartition(3)).collect()), key=str)


def test_places_of_the_cover_have_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_comparing_every_passage(spark):
    rng = random.Random(5)
    text = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
    shared = [text(n) for n in (49, 50, 51, 80, 300)]
    rows = []
    for i in range(60):
        parts = [text(rng.randrange(70))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage)) if rng.random() < 0.3 else 0
            parts += [passage[cut:], text(rng.randrange(70))]
        rows.append((rng.randrange(10**6), rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part)))
    rows += [(10**7 + i, rows[0][1]) for i in range(5)]
    found = removed(spark, rows)
    assert found == brute_force(rows)
    assert sum(r[2] for r in found) > 1000


def test_odd_rows(spark):
    long = " ".join(f"w{i % 977}é" for i in range(60_000))
    part = " ".join(long.split()[20_000:20_060])
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (5, "new " + part), (5, part), (6, part), (6, part), (None, part), (7, "ab　cd")]
    assert removed(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("texts", [[], [None]])
def test_tables_without_words(spark, texts):
    assert removed(spark, list(enumerate(texts))) == [(i, 0, 0, "") for i, _ in enumerate(texts)]


def test_ids_may_be_text(spark):
    docs = spark.createDataFrame([("b", "x " * 50), ("a", "x " * 50)], "name string, body string")
    found = remove_repeats(docs, "name", "body").select("id", "n_removed").orderBy("id").collect()
    assert [tuple(r) for r in found] == [("a", 0), ("b", 50)]
