"""Quality rules whose limits follow the data.

Fixed rules reject texts that are very short or mostly repeat themselves.  The
others compare a text with its own kind: mergeable quantile sketches (KLL) of
each measure are built per language and source, and a text goes when a measure
lies far above what is usual there.  The fewer texts a group has, the more its
limits follow those of its language, and a language's those of all texts.
Texts that fail the fixed rules have no say in what is usual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderlake.llm import words
from orderlake.llm.tables import Store, free_name, map_texts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_RUN = 5

SYMBOL_BYTES = np.zeros(256, bool)
SYMBOL_BYTES[list(b"#*$%&|<>")] = True
CAPITAL_BYTES = np.zeros(256, bool)
CAPITAL_BYTES[0x41:0x5B] = True

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, n_capitals long, n_lines long, n_doubled_words long")

# For each measure: an upper quantile, how many times its distance from the median
# counts as usual, and what is added so that groups without any spread have a limit.
LIMITS = {"symbol_rate": (0.75, 8.0, 0.01), "capital_rate": (0.9, 8.0, 0.03), "dup_line_rate": (0.75, 8.0, 0.2),
          "doubled_word_rate": (0.9, 8.0, 0.02)}
# With so many texts a group's own limits weigh as much as those of the wider group.
EVEN_GROUP = 100
SKETCH_K = 400


def count_words_and_repeats(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of FIELDS for each text."""
    out = {f.split()[0]: np.zeros(len(texts), np.int64) for f in FIELDS.split(", ")}
    for first, block in words.blocks(texts):
        at = slice(first, first + len(block))
        data = block.data
        starts, ends, bounds = block.words(words.NOT_SPACE)
        out["n_words"][at] = np.diff(bounds)
        out["word_chars"][at] = block.sums(words.NOT_SPACE[data] & ((data & 0xC0) != 0x80))
        out["n_symbols"][at] = block.sums(SYMBOL_BYTES[data])
        out["n_capitals"][at] = block.sums(CAPITAL_BYTES[data])

        hashes = block.hashes(starts, ends)
        doubled = np.zeros(len(starts), bool)
        doubled[1:] = hashes[1:] == hashes[:-1]
        doubled[bounds[:-1][np.diff(bounds) > 0]] = False  # a text's first word follows none
        out["n_doubled_words"][at] = words.sums(doubled, bounds)
        runs, run_bounds = words.grams(hashes, bounds, REPEAT_RUN)
        text_of = words.owners(run_bounds)
        again = np.flatnonzero(words.repeated(runs, text_of))
        opens = again + (bounds[:-1] - run_bounds[:-1])[text_of[again]]
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, opens, 1)
        np.add.at(change, opens + REPEAT_RUN, -1)
        out["n_repeat_words"][at] = words.sums(np.cumsum(change)[:-1] > 0, bounds)

        out["n_lines"][at], out["n_dup_lines"][at] = _lines(block, starts)
    return out


def _lines(block: words.Block, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier line of their text."""
    breaks = np.flatnonzero(block.data == 0x0A)
    # Every text begins a line and ends one; breaks lie between.
    opens = np.concatenate([block.bounds[:-1], breaks + 1])
    closes = np.concatenate([block.bounds[1:], breaks])
    opens.sort()
    closes.sort()
    has_word = np.searchsorted(word_starts, closes) > np.searchsorted(word_starts, opens)
    opens, closes = opens[has_word], closes[has_word]
    text_of = np.searchsorted(block.bounds, opens, "right") - 1
    keys = block.hashes(opens, closes) ^ words.mix(text_of.astype(np.uint64) + np.uint64(1))
    firsts = np.unique(keys, return_index=True)[1]
    lines = np.bincount(text_of, minlength=len(block))
    return lines, lines - np.bincount(text_of[firsts], minlength=len(block))


def _rates(counts: str) -> dict[str, Column]:
    c = lambda name: F.col(f"{counts}.{name}")
    return {"symbol_rate": c("n_symbols") / F.greatest(c("word_chars"), F.lit(1)),
            "capital_rate": c("n_capitals") / F.greatest(c("word_chars"), F.lit(1)),
            # A single repeated line or word is no fault, however short the text.
            "dup_line_rate": F.greatest(c("n_dup_lines") - 1, F.lit(0)) / F.greatest(c("n_lines"), F.lit(1)),
            "doubled_word_rate": F.greatest(c("n_doubled_words") - 1, F.lit(0)) / F.greatest(c("n_words"), F.lit(1))}


def base_failed(counts: str) -> Column:
    """The fixed rules: too few words, or too many inside repeated runs."""
    n = F.col(f"{counts}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def group_limits(measured: DataFrame, counts: str, lang_col: str, source_col: str) -> DataFrame:
    """The limits of each language and source: columns lang, source and one per measure.

    Sketches are built where the rows lie and merged, so a source that holds a
    third of all texts costs one sketch per task.
    """
    rates = _rates(counts)
    groups = (measured.filter(~base_failed(counts)).groupBy(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
              .agg(F.count("*").alias("n"),
                   *(F.kll_sketch_agg_double(rate.cast("double"), F.lit(SKETCH_K)).alias(name)
                     for name, rate in rates.items())))
    merge = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in rates)]
    by_lang, whole = groups.groupBy("lang").agg(*merge), groups.agg(*merge)
    level = lambda df, tag: df.select(
        *(c for c in ("lang", "source") if c in df.columns), F.struct("n", *rates).alias(tag))
    joined = (level(groups, "own").alias("g")
              .join(level(by_lang, "of_lang").withColumnRenamed("lang", "lang_"),
                    F.col("lang").eqNullSafe(F.col("lang_")))
              .join(F.broadcast(level(whole, "of_all"))))  # one row

    def limit(name: str, group: str) -> Column:
        upper, times, more = LIMITS[name]
        at = lambda rank: F.kll_sketch_get_quantile_double(f"{group}.{name}", F.lit(rank))
        return at(0.5) + times * (at(upper) - at(0.5)) + more

    def blended(name: str) -> Column:
        found = limit(name, "of_all")
        for group in ("of_lang", "own"):
            n = F.col(f"{group}.n")
            found = (n * limit(name, group) + EVEN_GROUP * found) / (n + EVEN_GROUP)
        return found

    return joined.select("lang", "source", *(blended(name).alias(name) for name in rates))


def judge_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of docs (all by default) and a struct ``quality``.

    quality holds the counts of FIELDS, ``base_failed`` (the fixed rules) and
    ``kept`` (passed them and every limit of its language and source).  One
    row per input row.  Null and empty texts have no words and fail; null
    languages and sources are groups like any other.  When docs has a column
    named quality, the struct's name gets an underscore.
    """
    keep = docs.columns if keep is None else keep
    result = free_name(docs.select(keep), "quality")
    store = Store(docs.sparkSession)
    groups = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                         F.col(source_col).alias("source"))
    measured = map_texts(groups, "text", count_words_and_repeats, FIELDS, ["lang", "source"])
    names = [f.split()[0] for f in FIELDS.split(", ")]
    limits = store.keep(group_limits(
        measured.select("lang", "source", F.struct(*names).alias("counts")), "counts", "lang", "source"), "limits")

    wrapped = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"),
                          F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    judged = (map_texts(wrapped, "text", count_words_and_repeats, FIELDS, ["row", "lang", "source"])
              .select("row", "lang", "source", F.struct(*names).alias("counts"))
              .join(limits.select(F.col("lang").alias("lang_"), F.col("source").alias("source_"),
                                  F.struct(*LIMITS).alias("limits")),
                    F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_")),
                    "left"))
    fails = base_failed("counts")
    usual = F.lit(True)
    for name, rate in _rates("counts").items():
        usual = usual & F.coalesce(rate <= F.col(f"limits.{name}"), F.lit(True))
    return judged.select("row.*", F.struct("counts.*", fails.alias("base_failed"),
                                           (~fails & usual).alias("kept")).alias(result))


def keep_good_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """The rows of docs whose text passes every rule, with the same columns."""
    judged = judge_texts(docs, text_col, lang_col, source_col)
    return judged.filter(F.col(f"{judged.columns[-1]}.kept")).select(docs.columns)
