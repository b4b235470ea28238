"""Weekly orders per state, learned from earlier ones."""

import datetime as dt

import pytest

from datasets import data_dir
from ordermart.plans.forecast import demand_forecast
from ordermart.sources.tables import Sources, read_sources

FIRST = dt.date(2023, 5, 29)


@pytest.mark.parametrize("sf, most", [("sf0.001", 0.9), ("sf0.01", 0.6), ("sf0.1", 0.35)])
def test_errs_less_than_last_years_week(spark, sf, most):
    src = read_sources(spark, data_dir(sf))
    actual = {}
    orders = src.orders.join(src.customers, "customer_id").where("customer_state is not null and order_purchase_timestamp is not null")
    for r in orders.selectExpr("customer_state", "date(date_trunc('week', order_purchase_timestamp)) as week").collect():
        actual[tuple(r)] = actual.get(tuple(r), 0) + 1
    got = demand_forecast(src, FIRST, 13).collect()
    states = {s for s, w in actual if w < FIRST}
    assert sorted((r["customer_state"], r["week_start"]) for r in got) == sorted((s, FIRST + dt.timedelta(7 * i)) for s in states for i in range(13))
    assert all(r["predicted_orders"] >= 0 for r in got)
    off = sum(abs(r["predicted_orders"] - actual.get((r["customer_state"], r["week_start"]), 0)) for r in got)
    year_before = lambda r: actual.get((r["customer_state"], r["week_start"] - dt.timedelta(364)), 0)
    assert off <= most * sum(abs(year_before(r) - actual.get((r["customer_state"], r["week_start"]), 0)) for r in got)


def test_without_earlier_orders_there_is_no_forecast(spark):
    src = read_sources(spark, data_dir("sf0.001"))
    assert demand_forecast(Sources(orders=src.orders.limit(0), customers=src.customers), FIRST, 13).collect() == []
    with pytest.raises(ValueError):
        demand_forecast(src, dt.date(2023, 5, 30), 13)
