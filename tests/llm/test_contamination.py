import random
import re

from orderlake.llm.contamination import drop_contaminated, find_passages


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)


def plain_hits(doc, items):
    """(words, words inside any shared window, sorted ids of the items) by trying every window."""
    doc_words, hit, found = words(doc), set(), set()
    for item_id, text in items:
        item = words(text)
        size = min(13, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(doc_words) - size + 1):
            if tuple(doc_words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(doc_words), len(hit), sorted(found)


def made_up_tables():
    rng = random.Random(3)
    text = lambda n, vocabulary=500: [f"W{rng.randrange(vocabulary)}" for _ in range(n)]
    items = [(i, " ".join(text(rng.randrange(13, 60)))) for i in range(30)]
    items += [(100, None), (101, " .,"), (102, "Only Three words"), (103, "é"), (104, items[3][1]),
              (105, " ".join(text(12))), (106, "a a a a a a a a a a a a a a a a")]
    docs = [None, "", "...", "é", "x é y É", "only-three WORDS only three", "a " * 40, "a " * 12, items[0][1]]
    for _ in range(150):
        body = text(rng.randrange(0, 300), 3000)
        for _ in range(rng.randrange(3)):
            item = words(rng.choice(items)[1])
            start = rng.randrange(len(item) + 1)
            at = rng.randrange(len(body) + 1)
            body[at:at] = item[start:start + rng.randrange(8, 40)]
        docs.append(rng.choice([" ", ", ", "\n"]).join(body))
    return list(enumerate(docs)), items


def test_hits_equal_trying_every_window(spark):
    docs, items = made_up_tables()
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                          spark.createDataFrame(items, "item_id long, text string"))
    got = {r.id: r for r in found.collect()}
    assert len(got) == len(docs)
    for i, text in docs:
        n, hit, ids = plain_hits(text, items)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (n, hit, ids), repr(text)[:60]
        assert got[i].contaminated == (hit > 0 and 20 * hit >= n)


def test_odd_tables(spark):
    passage = " ".join(f"q{i}" for i in range(20))
    rows = [(None, passage, "x"), (1, passage, "y"), (1, passage, "y"), (1, "other", "z"), (None, None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, bad_id string")
    items = spark.createDataFrame([(5, passage)], "item_id long, text string")
    left = drop_contaminated(docs, items, "id")
    assert sorted(map(str, left.collect())) == sorted(["Row(id=1, text='other', bad_id='z')",
                                                       "Row(id=None, text=None, bad_id=None)"])
    assert find_passages(docs, items.limit(0), "id").filter("n_hit > 0").count() == 0
    assert find_passages(docs.limit(0), items, "id").count() == 0
