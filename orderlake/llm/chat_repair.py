"""Repairing conversations whose turns are out of order, cut off, blank or repeated.

A sound conversation is an optional system turn, then user and assistant in
turn, at least once.  What a conversation needs depends only on the roles and
faults of its turns, its signature, and signatures end alike far more often
than not.  They are therefore sorted by their ends and read into an automaton
that shares equal ends: the cheapest edits from one of its nodes on, for each
state of the grammar, are worked out once for all conversations that end so.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.llm import words
from orderlake.llm.tables import SLICE_ROWS, Store

SPACE = r"\x20\x09-\x0D"

# Costs of the edits.  A truncated turn that stays costs as much again as a new role.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3

# States of the grammar: nothing so far, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The state that a turn leads to when its role may be chosen, and the role it gets.
CHOSEN = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}

# A signature has one letter a turn: the role's initial (o: none of the three),
# in upper case if the text is cut off, or x for a turn that must go.
LETTERS = np.frombuffer(b"suaoSUAOx", np.uint8)
# Neighbours that may follow each other (su, ua, au), as 4 * first + second place in LETTERS.
PAIRS = (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1)

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _with_inserts(best: list[tuple[float, str]]) -> tuple[tuple[float, str], ...]:
    """The better of each state's (cost, first edit) and of inserting a turn first."""
    for _ in range(len(best) - 1):
        best = [min(own, (INSERT + best[CHOSEN[state]][0], "I")) for state, own in enumerate(best)]
    return tuple(best)


END = _with_inserts([(0, ""), (np.inf, ""), (np.inf, ""), (0, "")])


@lru_cache(maxsize=None)
def _before(turn: str, after: tuple[float, ...]) -> tuple[tuple[float, str], ...]:
    """Cost and first edit in each state before ``turn``, given the costs after it.

    Of equally cheap edits the first in the alphabet wins.  Costs after a turn
    are taken relative to their smallest, so only a few cases ever occur.
    """
    best = []
    for state in range(4):
        options = [(DELETE + after[state], "D")]
        if turn != "x":
            late, role = TRUNCATED * turn.isupper(), turn.lower()
            options.append((late + REROLE + after[CHOSEN[state]], "R"))
            if role in FOLLOWS[state]:
                options.append((late + after[FOLLOWS[state][role]], "K"))
        best.append(min(options))
    return _with_inserts(best)


def _cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each signature.

    Signatures come reversed and sorted, so those that end alike are neighbours:
    ``nodes`` holds the automaton's nodes for the ends of the last one, and only
    nodes that it does not share with the next one are built anew.
    """
    nodes, base, last = [END], [0], ""
    for batch in batches:
        costs, edits = [], []
        for ending in batch.column("ending").to_pylist():
            same = next((i for i, (a, b) in enumerate(zip(ending, last)) if a != b), min(len(ending), len(last)))
            del nodes[same + 1:], base[same + 1:]
            for turn in ending[same:]:
                least = min(cost for cost, _ in nodes[-1])
                base.append(base[-1] + least)
                nodes.append(_before(turn, tuple(cost - least for cost, _ in nodes[-1])))
            last = ending
            costs.append(int(base[-1] + nodes[-1][START][0]))
            at, state, found = len(ending), START, []
            while edit := nodes[at][state][1]:
                found.append(edit)
                if edit in "IR":
                    state = CHOSEN[state]
                elif edit == "K":
                    state = FOLLOWS[state][ending[at - 1].lower()]
                at -= edit != "I"
            edits.append("".join(found))
        yield pa.RecordBatch.from_arrays([batch.column("ending"), pa.array(costs, pa.int64()), pa.array(edits, pa.string())],
                                         names=["ending", "cost", "audit"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults of each conversation, and its signature from the last turn to the first."""
    for batch in batches:
        turns = batch.column("turns")
        bounds = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy())])
        number, key, role, blank, cut = (turns.flatten().field(i) for i in range(5))
        known, blank, cut = (x.to_numpy(zero_copy_only=False) for x in (number.is_valid(), blank, cut))
        number, key, role = number.fill_null(0).to_numpy(), key.to_numpy().view(np.uint64), role.to_numpy()
        conv = words.owners(bounds)
        again = np.ones(len(conv), bool)
        again[np.unique(key ^ words.mix(conv.astype(np.uint64) + np.uint64(1)), return_index=True)[1]] = False
        again &= ~blank
        cut = cut & ~blank & ~again

        # Turns are in order, those without a number first.
        joined = conv == np.roll(conv, 1)
        joined[:1] = False
        missing = np.where(joined & np.roll(known, 1), np.maximum(number - np.roll(number, 1) - 1, 0), 0)
        illegal = joined & ~np.isin(np.roll(role, 1) * 4 + role, PAIRS)
        letters = LETTERS[np.where(blank | again, 8, role + 4 * cut)]
        backwards = bounds[conv] + bounds[conv + 1] - 1 - np.arange(len(conv))
        ending = pa.StringArray.from_buffers(len(batch), pa.py_buffer(bounds.astype(np.int32).tobytes()),
                                             pa.py_buffer(letters[backwards].tobytes()))
        counts = [pa.array(words.sums(x, bounds)) for x in (missing, blank, again, cut, illegal)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *counts, ending], names=["conv_id", *COUNTS, "ending"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The turns that repaired conversations consist of, as (conversation, None, role, text).

    Rows come conversation by conversation: first its plan, which is passed on
    as (conversation, plan, None, None), then its turns in order.
    """
    edits, at, state = "", 0, START
    for batch in batches:
        for first in range(0, len(batch), SLICE_ROWS):
            for row in batch.slice(first, SLICE_ROWS).to_pylist():
                if row["plan"]:
                    edits, at, state = row["plan"]["audit"], 0, START
                    yield row["conv_id"], row["plan"], None, None
                else:
                    if edits[at] == "K":
                        state = FOLLOWS[state][row["role"][0]]
                        yield row["conv_id"], None, row["role"], row["text"]
                    elif edits[at] == "R":
                        state = CHOSEN[state]
                        yield row["conv_id"], None, ROLE[state], row["text"]
                    at += 1
                # New turns stand right behind what they follow.
                while edits[at:at + 1] == "I":
                    state, at = CHOSEN[state], at + 1
                    yield row["conv_id"], None, ROLE[state], ""


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, SLICE_ROWS)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _planned(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The plan of each conversation followed by its turns, in order and within one partition."""
    store = Store(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text")).withColumn("key", F.xxhash64("role", "text"))
    initial = F.position(F.substring("role", 1, 1), F.lit("sua"))
    turn = F.struct("turn", "key", F.when(F.length("role") * initial > 0, initial - 1).otherwise(3).cast("long").alias("role"),
                    (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
                    (~F.col("text").rlike(f"[.!?][{SPACE}]*\\z")).alias("cut"))
    narrow = rows.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        narrow = narrow.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    conv = f"conv_id {dict(rows.dtypes)['conv_id']}"
    counts = ", ".join(f"{name} long" for name in COUNTS)
    signed = store.keep(narrow.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
                        .mapInArrow(_signatures, f"{conv}, {counts}, ending string"), "signatures")
    endings = signed.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    plans = store.keep(endings.mapInArrow(_cheapest_edits, "ending string, cost long, audit string"), "plans")
    planned = signed.join(plans, "ending").select("conv_id", F.struct(*COUNTS, "cost", "audit").alias("plan"))
    return (planned.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("plan").isNull(), "turn", "key"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Sound conversations made of ``turns`` (conv_id, turn, role, text) by the cheapest edits.

    A conversation is put in order by turn, missing numbers first, and then by
    role and text hash, so ties have a fixed order.  Blank turns and turns that
    repeat an earlier role and text are deleted (4); others may be deleted too,
    get another role (3), or stay, at 3 more if their text is cut off; empty
    turns may be added (3).  Of equally cheap repairs the one whose edits come
    first in the alphabet is taken.  A null role or text counts as one space,
    and rows without a conv_id are one conversation.  Returns the same four
    columns, turns numbered from 0; a conversation may end up with none.

    One task reads a conversation, as a stream: its texts are never held
    together, only some 60 bytes for each of its turns.
    """
    planned = _planned(turns, None)
    schema = planned.select("conv_id", "turn", "role", "text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            number = 0
            for conv, plan, role, text in _repaired(batches):
                if plan:
                    number = 0
                else:
                    yield {"conv_id": conv, "turn": number, "role": role, "text": text}
                    number += 1
        return _in_batches(rows(), to_arrow_schema(schema))
    return planned.mapInArrow(run, schema)


def report_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text of each conversation.

    Columns: conv_id; gaps (turn numbers missing in between); blank, duplicate
    and truncated turns, each counted by the first of these faults; illegal
    (neighbours whose roles may not follow each other); cost; audit (the edits'
    initials in order: Keep, Rerole, Delete, Insert); repaired_sha256 (of the
    role:text lines).  See ``repair_conversations`` for the rest.
    conversations: ids (conv_id) to report even if they have no turns.
    """
    planned = _planned(turns, conversations)
    schema = T.StructType([planned.schema["conv_id"], *planned.schema["plan"].dataType,
                           T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            report = None
            for conv, plan, role, text in _repaired(batches):
                if plan:
                    if report:
                        yield report | {"repaired_sha256": digest.hexdigest()}
                    report, digest, between = {"conv_id": conv, **plan}, hashlib.sha256(), ""
                else:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            if report:
                yield report | {"repaired_sha256": digest.hexdigest()}
        return _in_batches(rows(), to_arrow_schema(schema))
    return planned.mapInArrow(run, schema)
