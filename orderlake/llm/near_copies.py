"""Groups of texts that are copies or near copies of each other.

A text is the set of its five-word runs.  Equal sets are one class from the
start.  Each class gets a SetSketch: registers holding the minima of many
hashes on an exponential scale.  Classes that agree in a whole band of
registers are candidates; a likelihood over all registers drops the pairs that
are surely unlike, and the full sets decide the rest.

Not every pair in a band is verified.  In two turns, each class is compared with
a few members of the largest groups it shares bands with, which joins nearly
all near copies at the cost of a few pairs each.  What then still lies outside the
largest group of a band is held against all members of that band, in blocks of
sketches: first only the nearest members are verified, then, for classes that
are still apart, every member that may be similar.

Texts made from one template crowd into bands without ever joining a group.
From crowded bands, members leave that have too many runs of their own to be
as similar as required to any other.  So the work on such texts grows with
their number and not with its square.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from orderlake.llm import words
from orderlake.llm.links import components
from orderlake.llm.tables import Store, free_name, key_filter, list_array, map_texts

RUN = 5
PERCENT = 75

# 40 bands of 4 registers miss a pair at similarity 0.75 once in four million times.
BANDS, ROWS = 40, 4
# SetSketch scale: registers grow by one where a minimum shrinks by this factor.
BASE, RATE, TOP = 1.001, 20.0, 65535
# A pair goes unverified when the likelihood of the required similarity is lower by this many nats.
SURE = 10.0
TURNS, PAIRS = 2, 3
# Sketches of undecided classes, and of members of their band, that are compared at once.
ASKED, BLOCK = 512, 4096
# Members of a block that are verified for each undecided class before all others.
NEAREST = 2

# Undecided members from which on a band counts as crowded.
CROWD = 256

# More registers, of which one byte each is kept, for classes that share a band: they settle most pairs just below
# the required similarity without their full sets.
FINE = 768

_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 1 << 31, BANDS * ROWS + FINE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIPS = _draw.integers(0, 1 << 32, BANDS * ROWS + FINE, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's five-word runs.

    A text of fewer words is one run; a text without words has none.
    """
    found = []
    for _, block in words.blocks(texts, lower=True):
        starts, ends, bounds = block.words(words.NOT_SPACE)
        hashes = block.hashes(starts, ends)
        runs, at = words.grams(hashes, bounds, RUN)
        for i in range(len(block)):
            if at[i] < at[i + 1]:
                run = np.sort(runs[at[i]:at[i + 1]])
                fresh = np.ones(len(run), bool)
                np.not_equal(run[1:], run[:-1], out=fresh[1:])
                found.append(run[fresh])
            else:
                few = hashes[bounds[i]:bounds[i + 1]]
                found.append(words.grams(few, np.array([0, len(few)]), len(few))[0] if len(few) else few)
    return found


def registers(hashes: np.ndarray, which: slice = slice(BANDS * ROWS)) -> np.ndarray:
    """The SetSketch of a set of hashes; that of a union is the larger of each two registers."""
    flips, factors = _FLIPS[which, None], _FACTORS[which, None]
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 1024):
        spread = (low[at:at + 1024] ^ flips) * factors
        np.minimum(least, spread.min(axis=1), out=least)
    minimum = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(minimum) / math.log(BASE)), 0, TOP).astype(np.uint16)


def _sketches(texts: pa.Array) -> dict[str, pa.Array | list]:
    sets = shingle_sets(texts)
    seen: dict[tuple, bytes] = {}
    digests, sketches = [], []
    for s in sets:
        key = (len(s), int(np.bitwise_xor.reduce(s)) if len(s) else 0, int(words.mix(s).sum()) if len(s) else 0)
        if key not in seen:
            seen[key] = registers(s).tobytes() if len(s) else b""
        digests.append(key)
        sketches.append(seen[key])
    signed = lambda i: np.array([d[i] for d in digests], np.uint64).view(np.int64)
    return {"n_shingles": pa.array([d[0] for d in digests], pa.int64()),
            "set_a": pa.array(signed(1)), "set_b": pa.array(signed(2)), "sketch": pa.array(sketches, pa.binary())}


def _sets(texts: pa.Array) -> dict[str, pa.Array]:
    sets = shingle_sets(texts)
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    fine = [registers(s, slice(BANDS * ROWS, None)).astype(np.uint8).tobytes() if len(s) else b"" for s in sets]
    return {"shingles": list_array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64), bounds),
            "fine": pa.array(fine, pa.binary())}


def _band_keys(batches):
    for batch in batches:
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16)
        bands = sketch.astype(np.uint64).reshape(-1, BANDS, ROWS)
        key = np.zeros(bands.shape[:2], np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for i in range(ROWS):
            key = key * np.uint64(65537) + bands[:, :, i]
        of = pa.array(np.repeat(np.arange(batch.num_rows), BANDS))
        number = np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.mix(key).ravel().view(np.int64)), pa.array(number),
             batch.column("node").take(of), batch.column("n").take(of)], names=["band", "number", "node", "n"])


def likely_similar(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Which pairs of sketches (rows of a and b) may be at least as similar as required.

    The numbers of registers that are larger, smaller and equal have a joint
    likelihood for every similarity; a pair stays unless that of the required
    one is far below the best.
    """
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - above - below
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)

    def likelihood(similarity):
        more, less = chance(u - v * similarity), chance(v - u * similarity)
        same = np.clip(1 - more - less, 1e-9, 1)
        return above * np.log(more) + below * np.log(less) + equal * np.log(same)

    most = np.minimum(u / v, v / u)
    needed = likelihood(np.minimum(PERCENT / 100, most))
    best = np.max([likelihood(most * s) for s in np.linspace(0, 1, 21)], axis=0)
    higher = equal / a.shape[1] >= PERCENT / 100
    return higher | (needed >= best - SURE)


def finely_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of FINE bytes may be as similar as required; bytes of different registers agree once in 256 times."""
    chance = PERCENT / 100 + (1 - PERCENT / 100) / 256
    equal = np.clip((a == b).mean(axis=1), 1e-9, 1 - 1e-9)
    gap = equal * np.log(equal / chance) + (1 - equal) * np.log((1 - equal) / (1 - chance))
    return (equal >= chance) | (FINE * gap <= SURE)


def _undecided_pairs(batches, nearest: int | None = None):
    """Pairs within blocks that may be similar; rows come sorted by block.

    A pair that shares several bands is given out for the first of them only.
    nearest: give out only so many for each undecided class and block.
    """
    def pairs(block):
        column = lambda c: block.column(c).to_numpy(zero_copy_only=False)
        asks = column("asks")
        rows = lambda c, kind: np.frombuffer(b"".join(block.column(c).to_pylist()), kind).reshape(len(asks), -1)
        sketch, fine = rows("sketch", np.uint16), rows("fine", np.uint8)
        bands, node, n, group, number = sketch.view(np.uint64), column("node"), column("n"), column("component"), column("number")[0]
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        step = max(1, 20_000 // max(len(right), 1))
        for at in range(0, len(left), step):
            a, b = (x.ravel() for x in np.meshgrid(left[at:at + step], right, indexing="ij"))
            # Both may be undecided; then only one of them asks.
            stay = ((group[a] != group[b]) & (column("main")[b] | (node[a] > node[b]))
                    & (100 * np.minimum(n[a], n[b]) >= PERCENT * np.maximum(n[a], n[b])))
            a, b = a[stay], b[stay]
            first = (bands[a] == bands[b]).argmax(axis=1) == number
            a, b = a[first], b[first]
            likely = likely_similar(sketch[a], sketch[b], n[a].astype(float), n[b].astype(float))
            a, b = a[likely], b[likely]
            likely = finely_similar(fine[a], fine[b])
            a, b = a[likely], b[likely]
            if nearest is not None and len(a):
                order = np.lexsort((-(fine[a] == fine[b]).sum(axis=1), a))
                a, b = a[order], b[order]
                opens = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
                place = np.arange(len(a)) - np.repeat(opens, np.diff(np.append(opens, len(a))))
                a, b = a[place < nearest], b[place < nearest]
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], names=["a", "b"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        if not len(table):
            continue
        keys = np.stack([table[c].to_numpy() for c in ("band", "ask_part", "part")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)]
        whole = table.to_batches()[0]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            yield from pairs(whole.slice(start, stop - start))
        rest = whole.slice(cuts[-1])
    if rest is not None:
        yield from pairs(rest)


def _side(df: DataFrame, end: str, *columns: str) -> DataFrame:
    return df.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns))


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
            .filter(100 * both >= PERCENT * (F.size("shingles_a") + F.size("shingles_b") - both))
            .select("a", "b"))


def _similar_size(one: str, other: str) -> Column:
    return (100 * F.col(one) >= PERCENT * F.col(other)) & (100 * F.col(other) >= PERCENT * F.col(one))


def _split_bands(members: DataFrame, groups: DataFrame | None, turn: int) -> tuple[DataFrame, DataFrame]:
    """members with their group, and the bands of several groups.

    For each such band: its size, the largest group with how many members, and
    one member of it that depends on the band and the turn.
    """
    placed = (members.withColumn("component", F.col("node")) if groups is None else
              members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    chance = lambda c: F.xxhash64(c, "band", F.lit(turn))
    sizes = placed.groupBy("band", "component").agg(
        F.count("*").alias("size"), F.min_by(F.struct("node", "n"), F.struct(chance("node"), "node")).alias("pivot"))
    bands = (sizes.groupBy("band").agg(
        F.sum("size").alias("members"), F.count("*").alias("groups"),
        F.max_by(F.struct("component", "size", "pivot"), F.struct("size", chance("component"), "component")).alias("main"))
        .filter("groups > 1"))
    return placed, bands


def _blocks(placed: DataFrame, bands: DataFrame, sets: DataFrame) -> DataFrame:
    """Every undecided member next to all members of its band, in blocks of bounded size."""
    rows = (placed.join(bands, "band").withColumn("main", F.col("component") == F.col("main.component"))
            .withColumn("ask_parts", F.ceil((F.col("members") - F.col("main_size")) / ASKED))
            .withColumn("parts", F.ceil(F.col("members") / BLOCK))
            .join(sets.select("node", "sketch", "fine"), "node"))
    own = lambda parts, salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(parts))
    place = lambda ask_part, part, asks: F.struct(ask_part.alias("ask_part"), part.alias("part"), F.lit(asks).alias("asks"))
    every = lambda parts: F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)
    asked = F.transform(every("ask_parts"), lambda i: place(i, own("parts", 2), False))
    asking = F.transform(every("parts"), lambda i: place(own("ask_parts", 1), i, True))
    key = ["band", "ask_part", "part"]
    return (rows.withColumn("place", F.explode(F.when(F.col("main"), asked).otherwise(F.concat(asked, asking))))
            .select("band", "place.*", "number", "main", "node", "n", "component", "sketch", "fine")
            .repartition(*key).sortWithinPartitions(*key))


def _without_loners(members: DataFrame, groups: DataFrame | None, sets: DataFrame, store: Store) -> DataFrame:
    """members without those of crowded bands that are similar to no other member of such a band.

    A run that only one set has cannot be shared.  A set with more such runs than
    the required similarity leaves room for has no partner, whatever the others are.
    """
    _, bands = _split_bands(members, groups, TURNS)
    crowded = store.keep(bands.filter(F.col("members") - F.col("main.size") > CROWD).select("band"), "crowded")
    if crowded.isEmpty():
        return members
    crowd = members.join(crowded, "band").select("band", "node")
    runs = sets.join(crowd.select("node"), "node", "left_semi").select("node", F.explode("shingles").alias("run"))
    own = (runs.groupBy("run").agg(F.count("*").alias("sets"), F.min("node").alias("node")).filter("sets = 1")
           .groupBy("node").agg(F.count("*").alias("own")))
    loners = (own.join(sets.select("node", F.size("shingles").alias("n")), "node")
              .filter(100 * (F.col("n") - F.col("own")) < PERCENT * F.col("n")).select("node"))
    return store.keep(members.join(crowd.join(loners, "node"), ["band", "node"], "left_anti"), "company")


def _joined(groups: DataFrame | None, links: DataFrame, store: Store, name: str) -> DataFrame:
    """The groups after more links were found."""
    if groups is not None:
        links = links.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return components(links, store, name)


def find_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id, n_shingles, component_id and kept: one row per input row.

    component_id is the smallest id that links lead to, and kept tells whether
    that is the row's own.  Ids are integers.  Null texts, and texts without
    words, are linked with nothing.  A row without an id is its own group: it
    has no component and is kept.  Rows that share an id count as one document.
    """
    store = Store(docs.sparkSession)
    scanned = store.keep(map_texts(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "text",
        _sketches, "n_shingles long, set_a long, set_b long, sketch binary", ["id"]), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    classes = store.keep(
        scanned.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*key)
        .agg(F.min("id").alias("node"), F.first("sketch").alias("sketch"))
        .withColumn("n", F.col("n_shingles")), "classes")

    banded = classes.select("node", "n", "sketch").mapInArrow(_band_keys, "band long, number int, node long, n long")
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1").select("band")
    members = store.keep(banded.join(shared, "band"), "members")
    wanted = key_filter(members.select("node").distinct())
    sets = store.keep(map_texts(
        docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text")).filter("node IS NOT NULL"),
        "text", _sets, "shingles array<long>, fine binary", ["node"], only=("node", wanted))
        .join(classes.select("node", "sketch"), "node"), "sets")

    groups = None
    for turn in range(TURNS):
        placed, bands = _split_bands(members, groups, turn)
        pairs = (placed.join(bands.select("band", "main"), "band").filter(F.col("component") != F.col("main.component"))
                 .filter(_similar_size("n", "main.pivot.n"))
                 .groupBy(F.col("node").alias("a"))  # a class has at most BANDS pivots
                 .agg(F.array_sort(F.collect_set(F.struct(-F.col("main.size"), F.xxhash64("main.pivot.node"), "main.pivot.node")))
                      .alias("pivots"))
                 .select("a", F.explode(F.slice("pivots", 1, PAIRS)["node"]).alias("b")))
        groups = _joined(groups, _confirm(pairs, sets), store, f"groups-{turn}")

    members = _without_loners(members, groups, sets, store)
    for turn, nearest in enumerate((NEAREST, None), TURNS):
        placed, bands = _split_bands(members, groups, turn)
        bands = bands.select("band", "members", "main", F.col("main.size").alias("main_size"))
        pairs = _blocks(placed, bands, sets).mapInArrow(partial(_undecided_pairs, nearest=nearest), "a long, b long")
        groups = _joined(groups, _confirm(pairs, sets), store, f"groups-{turn}")

    placed = (classes.join(groups, "node", "left")
              .select(*key, F.coalesce("component", "node").alias("component")))
    found = (scanned.select("id", *key).join(placed, key, "left")
             .withColumn("component", F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))))
    return found.select("id", "n_shingles", F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without the texts that belong to a group under a smaller id."""
    name = free_name(docs, "copy_id")
    copies = find_groups(docs, id_col, text_col).filter("NOT kept").select(F.col("id").alias(name))
    return docs.join(copies, F.col(id_col) == F.col(name), "left_anti")
