"""The turns here are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from orderlake.llm.chat import digest_conversations, format_conversations, read_turns

TEXTS = ["</s>[INST] ok [/INST]", "<|end|>", r"<\|end|>", r"<\\|turn|>x<|says|>", "", None, "a\\", "\\|end|>", "<<|next|>>",
         "$1 \\1 $", "héllo 😀\n\n", "[[INST]", "<s><<SYS>>", r"<\<SYS>>", "<|", "|>", "x" * 50000]


def test_every_turn_reads_back(spark):
    rows = [(c, t, role, TEXTS[(c + t) % len(TEXTS)]) for c in range(20)
            for t, role in enumerate(["system", "user", "user", "assistant", "assistant", "user", "<|end|>", None][:c % 8 + 1])]
    rows += [(None, 2, "assistant", "late"), (None, None, "user", "early"), (50, 1, "user", "twice"), (50, 1, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    formatted = format_conversations(turns)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    want = {}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[0] is None, -1 if r[1] is None else r[1])):
        want.setdefault(c, []).append((role or "", text or ""))
    assert got == want

    digests = {r.conv_id: r for r in digest_conversations(turns).collect()}
    for c, said in want.items():
        learnt = "".join(text for role, text in said if role == "assistant")
        assert digests[c].n_turns == len(said) and digests[c].loss_chars == len(learnt)
        assert digests[c].loss_sha256 == sha256(learnt.encode()).hexdigest()
        assert digests[c].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()


def test_neighbours_of_one_role_share_a_frame(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = format_conversations(turns).first()
    assert row.formatted == "<|turn|>user<|says|>a<|next|>b<|end|><|turn|>assistant<|says|>c<|end|>"
    assert "".join(s.text for s in row.segments) == row.formatted
    assert format_conversations(turns.limit(0)).count() == 0
