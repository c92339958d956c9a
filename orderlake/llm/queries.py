"""The corpus operations, applied to the tables of a folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document, page or conversation, with digests in place of long lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlake.llm import (contamination, lexical_search, main_text, mixing, near_copies, quality_model,
                           quality_rules, repeated_passages, secrets, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _span_digest(found: DataFrame, spans: str, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts and digest of the spans of ``kinds``, and all spans as text."""
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    own = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(_listed(own), 256).alias("base_sha256"),
                        _listed(F.col(spans)).alias("spans"), *more)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by fixed rules and by the limits of its language and source."""
    judged = quality_rules.judge_texts(_table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "quality.*").drop("n_capitals", "n_lines", "n_doubled_words")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document with its copies and near copies."""
    return near_copies.find_groups(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of every document that also stand in benchmark items."""
    found = contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its place in a corpus that interleaves the sources by weight."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"), keep=["doc_id", "source", "n_chars"])


def _held_out(parts: int, part: int) -> Column:
    """Rows that models never learn from: a fixed part of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a model of the labels outside the held-out third."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.filter(~_held_out(3, 1)))
    scored = toxicity.score_texts(docs, model, keep=["doc_id"])
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"), "toxicity.spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in every document; a source is both owner and repository."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"), owner_col="source", repo_col="source")
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return _span_digest(found.withColumnRenamed("id", "doc_id"), "secrets", secrets.KINDS, live.alias("n_live"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    found = main_text.extract_main_text(_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a model of good texts outside the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    seen = ~_held_out(5, 0)
    model = quality_model.train(docs.filter(seen), labels.filter(seen))
    return quality_model.score_texts(docs, model, keep=["doc_id"]).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take out of every document the long passages that an earlier one holds."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best."""
    found = lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
