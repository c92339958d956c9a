"""Credentials in texts, told from copied examples by who else has them.

Patterns find candidates.  Every candidate's value is then counted over the
whole corpus: one that many owners publish is an example from a manual, one
that a single owner has looks live.  Copies of one text say nothing about
that, so they count as one, with one owner.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderlake.llm.tables import Store, map_texts

KINDS = ("assign", "access", "hex")
EXTRA = "prefixed"
# A value that more owners than this have is an example.
MAX_OWNERS = 2

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Public prefixes of access tokens, and JSON web tokens.
PREFIXED = re.compile(r"\b(?:gh[pousr]_|github_pat_|glpat-|sk-|sk_live_|rk_live_|xox[abprs]-|AIza|eyJ)[A-Za-z0-9_.-]{20,}")
PREFIXES = ("gh", "glpat-", "sk", "rk_", "xox", "AIza", "eyJ")

FIELDS = "found array<struct<start: int, kind: int, end: int, value: long>>"


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of every candidate, in order; kind 3 is EXTRA and overlaps no other."""
    lowered = text.lower()
    spans = []
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end(), m.group(1)) for m in ASSIGN.finditer(text) if len(m.group(1)) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.group()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end(), m.group()) for m in HEX.finditer(text)]
    if any(prefix in text for prefix in PREFIXES):
        taken = sorted((a, b) for a, _, b, _ in spans)
        at = 0
        for m in PREFIXED.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if not (at < len(taken) and taken[at][0] < m.end()) and re.search("[0-9]", m.group()):
                spans.append((m.start(), len(KINDS), m.end(), m.group()))
    return sorted(spans)


def _scan(texts: pa.Array) -> dict[str, pa.Array]:
    number = lambda value: int.from_bytes(blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
    found = [[{"start": a, "kind": k, "end": b, "value": number(v)} for a, k, b, v in find_spans(t or "")]
             for t in texts.to_pylist()]
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])
    return {"found": pa.array(found, pa.list_(kind))}


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "owner",
                 repo_col: str = "repository") -> DataFrame:
    """Columns id, text_key (a hash of the text) and secrets: one row per document.

    secrets lists (start, kind, end, owners, repositories, live) in order, in
    code points, end exclusive; owners and repositories count who has the same
    value anywhere in docs, and live means that few do.  A text that comes more
    than once counts for the first of its owners only.  Null owners and
    repositories count as one.  Null and empty texts have no secrets.  Rows
    that repeat both id and text come once.
    """
    store = Store(docs.sparkSession)
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    scanned = store.keep(map_texts(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), named(owner_col).alias("owner"),
                    named(repo_col).alias("repository"), F.col(text_col).alias("text")),
        "text", _scan, FIELDS, ["id", "text_key", "owner", "repository"]), "candidates")
    spans = scanned.select("id", "text_key", "owner", "repository", F.explode("found").alias("span"))
    # Each text, then each owner and repository of a value counts once before the values meet, so common examples stay cheap.
    spread = (spans.groupBy(F.col("span.value").alias("value"), "text_key").agg(F.min(F.struct("owner", "repository")).alias("first"))
              .select("value", "first.*").distinct()
              .groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")))
    names = F.array(*map(F.lit, (*KINDS, EXTRA)))
    live = F.col("owners") <= MAX_OWNERS
    judged = (spans.withColumn("value", F.col("span.value")).join(spread, "value")
              .select("id", "text_key", F.struct(
                  F.col("span.start").alias("start"), F.col("span.kind").alias("number"), F.col("span.end").alias("end"),
                  F.get(names, F.col("span.kind")).alias("kind"), "owners", "repositories", live.alias("live")).alias("secret")))
    every = scanned.select("id", "text_key", F.lit(None).cast(judged.schema["secret"].dataType).alias("secret"))
    return (every.union(judged).groupBy("id", "text_key")
            .agg(F.array_sort(F.collect_set("secret")).alias("secrets")))
