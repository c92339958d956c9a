"""The forecast of late deliveries on later orders that it has not seen, and on orders made up for the test."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderlake.plans import forecast
from orderlake.schemas import feed
from orderlake.sources.feeds import read_feeds

from tests.conftest import data_dir

RUN = datetime(2024, 1, 1)


def share_in_order(rows):
    """Share of (late, punctual) pairs in which the late one has the higher score; ties count half."""
    below = right = 0.0
    by_score = {}
    for score, late in rows:
        by_score.setdefault(score, [0, 0])[late] += 1
    for score in sorted(by_score):
        punctual, late = by_score[score]
        right += late * (below + punctual / 2)
        below += punctual
    return right / (below * sum(late for _, late in by_score.values()))


def test_later_orders_are_ranked_and_counted_well(spark):
    folder, out = data_dir("sf0.1"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = forecast.ads_late_delivery_forecast(spark, folder, out)
    outcome = forecast.known_at_purchase(read_feeds(spark, folder, forecast.FORECAST_FEEDS)).filter(
        "order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
    rows = table.join(outcome.drop("purchase_date"), "order_id").select("late_probability", "promised_days", "is_late_delivery").collect()
    late = sum(r.is_late_delivery for r in rows)
    assert late >= 500
    by_model = share_in_order([(r.late_probability, r.is_late_delivery) for r in rows])
    assert by_model > share_in_order([(-r.promised_days, r.is_late_delivery) for r in rows]) - 0.01
    assert abs(sum(r.late_probability for r in rows) / late - 1) < 0.25
    assert PipelineModel.load(f"{out}/models/late_delivery").stages[-1].numFeatures == len(forecast.INPUTS)


def orders_of(spark, rows):
    none = lambda name: spark.createDataFrame([], feed(name).schema)
    return forecast.known_at_purchase({**{n: none(n) for n in forecast.FORECAST_FEEDS},
                                       "orders": spark.createDataFrame(rows, feed("orders").schema)})


def order(n, bought, due, delivered=None, status="created"):
    return n, "c", status, bought, None, None, delivered, due


def test_no_history_and_no_promise(spark):
    rows = [order("a", "2023-01-01 00:00:00", "2023-01-01 00:00:00"), order("b", "2023-02-01 00:00:00", None), order("c", "NaN", None),
            order("d", "2022-12-31 23:59:59", "2023-01-09 00:00:00")]
    orders = orders_of(spark, rows + rows[:1])
    found = forecast.forecast_lateness(orders, forecast.learn_lateness(orders, forecast.CUTOFF), forecast.CUTOFF, RUN).collect()
    assert {r.order_id: r.late_probability for r in found} == {"a": pytest.approx(0.5), "b": 0.0} and len(found) == 2


def test_outcomes_after_the_cutoff_and_own_steps_change_nothing(spark):
    past = [order(f"p{i}", "2022-10-01 00:00:00", f"2022-10-{10 + i} 00:00:00", f"2022-10-{12 + 4 * (i % 4)} 00:00:00") for i in range(12)]
    open_ones = lambda delivered: [order("x", "2022-12-01 00:00:00", "2022-12-09 00:00:00", delivered),
                                   order("y", "2023-03-01 00:00:00", "2023-03-12 00:00:00", delivered, "delivered" if delivered else "created")]
    chances = []
    for delivered in (None, "2023-05-01 00:00:00"):
        orders = orders_of(spark, past + open_ones(delivered))
        model = forecast.learn_lateness(orders, forecast.CUTOFF)
        chances += [r.late_probability for r in forecast.forecast_lateness(orders, model, forecast.CUTOFF, RUN).collect()]
    assert len(chances) == 2 and chances[0] == pytest.approx(chances[1], abs=1e-9) and 0 < chances[0] < 1


def test_forecast_in_a_session_with_observed_queries(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    orders = orders_of(spark, [order("a", "2023-01-01 00:00:00", "2023-01-09 00:00:00")])
    found = forecast.forecast_lateness(orders, forecast.learn_lateness(orders, forecast.CUTOFF), forecast.CUTOFF, RUN)
    assert [r.order_id for r in found.collect()] == ["a"]
