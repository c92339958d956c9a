"""The whole chain of stages, and every query, over the small and the odd tables."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import queries
from orderlake.llm.contamination import find_passages

from tests.conftest import data_dir

QUERIES = [name for name, f in vars(queries).items()
           if inspect.isfunction(f) and f.__module__ == queries.__name__ and not name.startswith("_")]


@pytest.fixture(scope="module")
def corpus(spark):
    return corpus_pipeline.run(spark, data_dir("sf0.01"))


def test_stages_keep_columns_and_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert corpus.columns == [*docs.columns, "slot", "place"]
    ids = [r.doc_id for r in corpus.select("doc_id").collect()]
    assert len(ids) == len(set(ids))
    judged = queries.quality_verdicts(spark, data_dir("sf0.01")).filter("kept")
    groups = queries.near_copy_groups(spark, data_dir("sf0.01"))
    alone = groups.groupBy("component_id").count().filter("count = 1").select(F.col("component_id").alias("doc_id"))
    clean = queries.benchmark_passages(spark, data_dir("sf0.01")).filter("NOT contaminated")
    want = judged.join(alone, "doc_id").join(clean, "doc_id")
    assert {r.doc_id for r in want.select("doc_id").collect()} <= set(ids)


@pytest.mark.parametrize("name", QUERIES)
def test_queries_take_odd_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = getattr(queries, name)(spark, folder)
    key = found.columns[0]
    source = {"page_id": "pages", "item_id": "benchmark"}.get(key, "documents")
    ids = {r[0] for r in spark.read.parquet(f"{folder}/{source}.parquet").select(key).distinct().collect()}
    assert {r[0] for r in found.select(key).collect()} == ids
