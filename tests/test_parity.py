"""Both forms of a question agree when no row is dropped on the way into the star."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from datasets import data_dir
from ordermart.plans import questions as Q
from ordermart.plans.star import build_star
from ordermart.sources.tables import Sources, read_sources

AGREE = [
    "top_categories",
    "freight_ratio",
    "seller_state_sla",
    "top_routes",
    "seller_share",
    "review_by_lateness",
    "cancel_rate",
    "state_reviews",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def layers(spark, request):
    raw = read_sources(spark, data_dir(request.param))
    orders = raw.orders.where(F.col("order_purchase_timestamp").isNotNull()).join(
        raw.customers.select("customer_id"), "customer_id", "left_semi"
    )
    items = (
        raw.items.join(orders.select("order_id"), "order_id", "left_semi")
        .join(raw.products.select("product_id"), "product_id", "left_semi")
        .join(raw.sellers.select("seller_id"), "seller_id", "left_semi")
    )
    kept = orders.select("order_id")
    src = Sources(
        orders=orders,
        customers=raw.customers,
        sellers=raw.sellers,
        products=raw.products,
        translation=raw.translation,
        items=items,
        payments=raw.payments.join(kept, "order_id", "left_semi"),
        reviews=raw.reviews,
        geolocation=raw.geolocation,
    )
    return src, build_star(src)


@pytest.mark.parametrize("question", AGREE)
def test_forms_agree(layers, question):
    src, star = layers
    rel = spark_rows(Q.QUESTIONS_REL[question](src))
    st = spark_rows(Q.QUESTIONS_STAR[question](star))
    assert_same_rows(st, rel, ordered=True)


def test_monthly_gmv_agrees_once_empty_orders_are_excluded(layers):
    src, star = layers
    assert_same_rows(
        spark_rows(Q.monthly_gmv_star(star, exclude_empty=True)), spark_rows(Q.monthly_gmv_rel(src)), ordered=True
    )
