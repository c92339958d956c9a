"""From raw documents to a training corpus, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns the rows it keeps;
``run`` writes each result as Parquet and reads it back as the next input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm.contamination import drop_contaminated
from orderlake.llm.mixing import interleave
from orderlake.llm.near_copies import keep_one_of_each
from orderlake.llm.personal_data import mask_personal_data
from orderlake.llm.quality_rules import keep_good_texts
from orderlake.llm.tables import Store


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules."""
    return keep_good_texts(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of or more."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the corpus so that every stretch has the target mix of sources."""
    return interleave(docs)


STAGES = [
    ("quality rules", good_texts),
    ("near copies", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every result but the last is deleted once it was used."""
    store = Store(spark)
    docs, last = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        docs = store.keep(stage(spark, docs, data_dir), f"stage-{number}")
        if last is not None:
            store.drop(last)
        last = f"stage-{number}"
    return docs
