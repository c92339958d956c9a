import hashlib
import heapq
import random

from orderlake.llm.chat_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn int, role string, text string, cost string"
NAMES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost, edits and repaired turns of one conversation, by searching all repairs in order of cost."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, last, out = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        chosen = [r for r in FOLLOWS[last] if r in NAMES]
        steps = [(3, "I", 0, r, ((NAMES[r], ""),)) for r in chosen]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((4, "D", 1, last, ()))
            if fault not in ("blank", "duplicate"):
                late = 3 * (fault == "truncated")
                steps += [(3 + late, "R", 1, r, ((NAMES[r], text),)) for r in chosen]
                steps += [(late, "K", 1, r, ((role, text),)) for r in FOLLOWS[last] if role.startswith(r)]
        for more, edit, read, state, new in steps:
            heapq.heappush(queue, (cost + more, edits + edit, at + read, state, out + new))


def expected(turns):
    """The report and repaired turns of one conversation given in order."""
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, marked = set(), []
    for _, role, text in turns:
        role, text = role or " ", " " if text is None else text
        core = text.strip(" \t\n\r\x0b\x0c")
        fault = ("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
        seen.add((role, text))
        marked.append((role, text, fault))
    faults = [f for _, _, f in marked]
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    cost, edits, out = cheapest(marked)
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, digest), out


def test_repairs_are_the_cheapest(spark):
    """The conversations are made up for the test, faults included."""
    rng = random.Random(9)
    texts = ["Yes.", "Yes.", "No!", "And", "So ", "", " \n", None, "Why?\n", "e.g", "é"]
    chats = {conv: [(None if turn < 0 else turn * 2, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                     rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.randrange(99)}.")
                    for turn in range(rng.choice([0, -1]), rng.choice([1, 3, 6, 12]))] for conv in range(400)}
    chats[500] = [(i, "user" if i % 3 else "assistant", f"{i}.") for i in range(3000)]
    rows = [(conv, *turn, "x") for conv, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    nobody = spark.createDataFrame([(conv, 0) for conv in [*chats, 900]], "conv_id long, turn int")
    reports = {r["conv_id"]: tuple(r)[1:] for r in report_repairs(turns, nobody).collect()}
    assert reports == {conv: expected(turns)[0] for conv, turns in [*chats.items(), (900, [])]}

    repaired = {}
    for r in sorted(repair_conversations(turns).collect()):
        assert r["turn"] == len(repaired.setdefault(r["conv_id"], []))
        repaired[r["conv_id"]].append((r["role"], r["text"]))
    assert repaired == {conv: list(expected(turns)[1]) for conv, turns in chats.items() if expected(turns)[1]}


def test_repeated_numbers_missing_ids_and_empty_tables(spark):
    """The conversation is made up for the test: each of its rows comes twice."""
    rows = [(None, 0, "user", "Hi.", ""), (None, 0, "user", "Hi.", ""), (None, 1, "assistant", "Ho.", ""), (None, 1, "assistant", "Ho.", "")]
    report = report_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert tuple(report)[:8] == (None, 0, 0, 2, 0, 2, 8, "KDKD")
    assert report_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
