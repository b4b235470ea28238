"""Nested order documents and the order-seller fact."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from ordermart import jobs
from ordermart.plans.documents import export_order_documents, order_documents
from ordermart.sources import schemas as S
from ordermart.sources.tables import Sources


def test_documents_keep_text_times_and_amounts(spark, tmp_path):
    bought = dt.datetime(2023, 3, 26, 2, 30, 0, 123456)  # skipped by clocks in Paris
    message = ' ação 😀\n"x"\\ \t'  # made up for the test
    make = lambda spec, *rows: spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], spec.schema)
    src = Sources(
        orders=make(S.ORDERS, {"order_id": "a", "customer_id": "c", "order_purchase_timestamp": bought}, {"order_id": "b"}),
        customers=make(S.CUSTOMERS, {"customer_id": "c", "customer_city": ""}),
        sellers=make(S.SELLERS),
        products=make(S.PRODUCTS, {"product_id": "p", "product_category_name": "livros"}),
        translation=make(S.CATEGORY_TRANSLATION),
        items=make(
            S.ORDER_ITEMS,
            {"order_id": "a", "order_item_id": 2, "product_id": "p", "price": Decimal("0.10")},
            {"order_id": "a", "order_item_id": 1, "product_id": "gone", "price": Decimal("99999999.99")},
        ),
        payments=make(S.ORDER_PAYMENTS),
        reviews=make(S.ORDER_REVIEWS, {"review_id": "r", "order_id": "a", "review_comment_message": message, "review_answer_timestamp": bought}),
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        a, b = sorted(export_order_documents(src, str(tmp_path / "out")).collect(), key=lambda r: r.order_id)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert a.order_purchase_timestamp == a.reviews[0].review_answer_timestamp == bought
    assert a.reviews[0].review_comment_message == message and a.reviews[0].review_comment_title is None
    assert a.customer.customer_city == "" and a.customer.customer_state is None
    assert [(i.order_item_id, i.category, i.price) for i in a["items"]] == [(1, None, Decimal("99999999.99")), (2, "livros", Decimal("0.10"))]
    assert (b.customer, b["items"], b.payments, b.reviews) == (None, [], [], [])
    lines = [x for f in Path(tmp_path / "out").glob("part-*") for x in f.read_text("utf-8").splitlines()]
    assert sorted(json.loads(x)["order_id"] for x in lines) == ["a", "b"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_exported_documents_equal_the_computed_ones(spark, name):
    want = order_documents(jobs.sources(spark, data_dir(name)))
    got = jobs.order_documents(spark, data_dir(name))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.count() == jobs.sources(spark, data_dir(name)).orders.count()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_order_seller_fact_adds_up_to_the_item_fact(spark, name):
    pairs, items = jobs.fact_order_seller(spark, data_dir(name)), jobs.fact_order_item(spark, data_dir(name))
    got = pairs.agg(F.count("*"), F.count_distinct("order_id", "seller_id"), F.sum("item_count"), F.sum("gmv_items"), F.sum("freight_total")).first()
    distinct = F.count_distinct("order_id", "seller_key")
    assert tuple(got) == tuple(items.agg(distinct, distinct, F.count("*"), F.sum("item_price"), F.sum("freight_value")).first())
