import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm.mixing import interleave, mix_sources, one_period, slots_of


@pytest.mark.parametrize("weights", [
    {"a": 1.0}, {"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 0.97, "b": 0.02, None: 0.01},
    {f"s{i}": 1 / (i + 1) for i in range(40)}, {"a": 0.0, "b": 0.0}, {f"s{i}": random.Random(i).random() for i in range(300)},
])
def test_every_prefix_is_within_one_block_of_the_weights(weights):
    slots = slots_of(weights)
    order, done = one_period(slots), dict.fromkeys(slots, 0)
    assert len(order) == sum(slots.values()) and min(slots.values()) > 0
    for t, source in enumerate(order, 1):
        done[source] += 1
        assert all(abs(done[s] - t * n / len(order)) < 1 for s, n in slots.items())


def test_rows_come_once_and_blocks_follow_the_weights(spark):
    rows = [(i, "x" * (50 + i % 7), "big" if i % 4 else "small", i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int").repartition(4)
    got = mix_sources(docs, weights={"big": 0.75, "small": 0.25}, block_chars=1000).drop("text").collect()
    assert sorted(r.doc_id for r in got) == list(range(4000))
    last = min(max(r.slot_ for r in got if r.source == s) for s in ("big", "small"))
    chars = {"big": 0, "small": 0}
    for slot in range(last):
        here = [r for r in got if r.slot_ == slot]
        assert len({r.source for r in here}) == 1
        chars[here[0].source] += 1
        assert abs(chars["big"] - 0.75 * (slot + 1)) < 1.01
    assert len({(r.slot_, r.place) for r in got}) == 4000


def test_without_weights_the_mix_holds_to_the_end(spark):
    rows = [(i, "x" * 50, "big" if i % 3 == 0 else f"s{i % 19}") for i in range(6000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_chars=250).collect()
    got.sort(key=lambda r: (r.slot, r.place))
    for at in range(0, 6000, 1000):
        assert 0.28 < sum(r.source == "big" for r in got[at:at + 1000]) / 1000 < 0.39


def test_order_on_disk_and_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "", None), (2, "t" * 5000, None), (3, "u", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = interleave(docs, block_chars=100)
    assert mixed.columns == ["doc_id", "text", "source", "slot", "place"]
    found = mixed.withColumn("file", F.spark_partition_id()).collect()
    assert len(found) == 5
    assert [(r.slot, r.place) for r in found] == sorted((r.slot, r.place) for r in found)
    assert interleave(docs.limit(0)).count() == 0
