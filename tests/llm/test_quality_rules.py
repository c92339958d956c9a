import re

from orderlake.llm.quality_rules import judge_texts, keep_good_texts

SPACE = "[^\x20\x09-\x0d]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(SPACE, text)
    runs = {}
    for i in range(len(words) - 4):
        runs.setdefault(tuple(words[i:i + 5]), []).append(i)
    inside = {i + j for at in runs.values() if len(at) > 1 for i in at for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside))


def clean(i, n=60):
    """A text of n words without repeats; made up for the test."""
    return " ".join(f"wört{i}x{j}" for j in range(n)) + "."


ODD_TEXTS = [
    None, "", " \n\t\r\x0b\x0c ", "one", "a b c d e a b c d e", "a a a a a a", "a a a a a", "x\nx\nx \nx\n\n\n",
    "line one is here\nline two\nline one is here", "\x1c\x1f is a word, \x85   too", "日本 語 ééé 😀 # * $",
    "p q r s t p q r s t p q r s t u", "same\n same\nsame", "\n", "word " * 30000, clean(1, 20000), "trailing\n",
]


def test_counts_equal_plain_counting(spark):
    rows = [(i, t, "en", "s") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    got = {r.doc_id: r.quality for r in judge_texts(docs).collect()}
    for i, text, *_ in rows:
        q, want = got[i], plain_counts(text)
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == want, repr(text)[:40]
        assert q.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (q.base_failed and q.kept)


def test_limits_follow_the_source(spark):
    """A symbol in every word is usual in one source and a fault in the other."""
    code = [(i, " ".join(f"${i}v{j}#|" for j in range(40)), "en", "code") for i in range(300)]
    prose = [(1000 + i, clean(i), "en", "prose") for i in range(300)]
    odd = [(5000, " ".join(f"$v{j}#|" for j in range(40)), "en", "prose"), (5001, clean(9), None, None)]
    docs = spark.createDataFrame(code + prose + odd, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.quality.kept for r in judge_texts(docs, keep=["doc_id"]).collect()}
    assert all(kept[i] for i in range(300)) and all(kept[1000 + i] for i in range(300))
    assert not kept[5000] and kept[5001]


def test_limits_reject_what_is_unusual_beside_prose(spark):
    """Shouting, repeated lines, doubled words and a few symbols pass the fixed rules; the texts are made up."""
    prose = [(i, clean(i).capitalize(), "en", "prose") for i in range(300)]
    lines = [f"line {j} here" for j in range(8)]
    odd = ["".join(clean(900)).upper(), "\n".join(x for j in range(8) for x in (lines[j], f"menu\nv{j} w{j}")), "This " * 4 + "is is is fine fine now now then then.",
           clean(901) + " ####### $$$"]
    docs = spark.createDataFrame(prose + [(1000 + i, t, "en", "prose") for i, t in enumerate(odd)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.quality for r in judge_texts(docs, keep=["doc_id"]).collect()}
    assert all(got[i].kept for i in range(300))
    assert [(got[1000 + i].base_failed, got[1000 + i].kept) for i in range(4)] == [(False, False)] * 4
    assert (got[1001].n_lines, got[1001].n_dup_lines, got[1002].n_doubled_words) == (24, 7, 7)


def test_filter_keeps_columns_repeated_rows_and_clashing_names(spark):
    rows = [(1, clean(1), "en", "s", 7, "x"), (1, clean(1), "en", "s", 7, "x"), (2, "short", "en", "s", 8, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int, counts string")
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:2]
    assert keep_good_texts(docs.limit(0)).count() == 0
