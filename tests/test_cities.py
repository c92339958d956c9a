"""City spellings on names made up for the test, against comparing every name with every other."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake.operators.spellings import close_pairs, fold, linked_groups
from orderlake.plans import cities
from orderlake.schemas import feed

from tests.conftest import data_dir
from tests.test_oracle_agreement import _key, _norm, con_for


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_fold():
    assert fold("  SÃO  João\t") == fold("são joão") == "sao joao"
    assert fold("") is fold(" \n") is fold(None) is None


@pytest.mark.parametrize("limit", [1, 2])
def test_close_pairs_equal_comparing_all(spark, limit):
    rng = random.Random(limit)
    names = sorted({"".join(rng.choices("ab ", k=rng.randrange(1, 9))) for _ in range(150)} | {"sao jose", "sao josee", "são jos"})
    rows = [(g, n) for n in names for g in ("x", "y") if g == "x" or rng.random() < 0.3] + [(None, "a"), (None, "b"), ("x", "a"), ("x", None)]
    found = close_pairs(spark.createDataFrame(rows, "g string, n string"), ["g"], "n", limit).collect()
    of = {g: sorted({n for h, n in rows if h == g and n}) for g in ("x", "y")}
    assert sorted(map(tuple, found)) == [(g, a, b) for g in of for a in of[g] for b in of[g] if a < b and edits(a, b) <= limit]


def test_linked_groups_follow_long_chains(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    links = list(zip(order, order[1:])) + [(100, 101), (102, 101), (200, 200)]
    found = {r.node: r.first for r in linked_groups(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100, 102: 100, 200: 200}
    assert linked_groups(spark.createDataFrame([], "a int, b int")).count() == 0


def test_misspellings_join_and_other_cities_stay_apart(spark):
    people = [("Campinas", "13000", "SP"), (" CAMPINAS", "13000", "SP"), ("campinas", "13001", "SP"), ("canpinas", "13000", "SP"),
              ("camp1na", "13001", "SP"), ("canpina", "13000", "SP"),  # reached through canpinas only
              ("campinas", "13000", "RJ"), ("canpinas", "13009", "RJ"),  # no common zip prefix
              ("santos", "1100", "SP"), ("santo", "01100", "SP"), (None, "01100", "SP"), ("  ", "01100", "SP"), ("santos", None, None)]
    rows = [(f"c{i}", f"u{i}", prefix, city, state) for i, (city, prefix, state) in enumerate(people)]
    found = cities.city_spellings(spark.createDataFrame(rows + rows[3:4] * 9, feed("customers").schema)).collect()
    assert {(r.customer_state, r.spelling): (r.customer_city, r.spelling_count) for r in found} == {
        **{("SP", s): ("campinas", 6) for s in ("Campinas", " CAMPINAS", "campinas", "canpinas", "camp1na", "canpina")},
        ("RJ", "campinas"): ("campinas", 1), ("RJ", "canpinas"): ("canpinas", 1),
        ("SP", "santos"): ("santo", 2), ("SP", "santo"): ("santo", 2), ("SP", None): ("unknown", 1), ("SP", "  "): ("unknown", 1)}
    assert len(found) == 12


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_matches_its_statement(spark, scale):
    folder, out = data_dir(scale), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = cities.dws_city_order_summary(spark, folder, out)
    res = con_for(folder).execute(cities.CITY_SUMMARY_SQL)
    assert got.columns == [d[0] for d in res.description]
    assert sorted((tuple(map(_norm, r)) for r in got.collect()), key=_key) == sorted((tuple(map(_norm, r)) for r in res.fetchall()), key=_key)
    assert got.groupBy("customer_state", "customer_city").count().filter(F.col("count") > 1).isEmpty()
