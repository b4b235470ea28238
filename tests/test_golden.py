"""Known answers on the hand-made five-order fixture, for the facts and both forms of every question."""

from decimal import Decimal as D
import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixture import golden
from ordermart.plans import dimensions as Dm
from ordermart.plans import facts as Fx
from ordermart.plans import questions as Q
from ordermart.plans.star import build_star


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def src(spark):
    return golden(spark)


@pytest.fixture(scope="module")
def star(src):
    return build_star(src)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_loaded_reviews_move_r4_to_o2(src):
    loaded = Fx.dedup_reviews(src.reviews)
    assert loaded.count() == 5
    assert rows(loaded.where("review_id = 'r4'").select("order_id")) == [("o2",)]


def test_calendar(src):
    cal = Dm.dim_date(src.orders).orderBy("date_key")
    assert cal.count() == 69
    first = cal.first()
    assert first["date"] == d("2017-01-01") and first["date_key"] == 20170101
    assert (first["year"], first["week_of_year"], first["day_of_week"], first["is_weekend"]) == (2017, 52, 7, True)
    assert (first["month_name"], first["day_name"]) == ("January", "Sunday")
    assert cal.agg(F.max("date")).first()[0] == d("2017-03-10")


def test_payment_type_dimension(src):
    assert rows(Dm.dim_payment_type(src.payments).orderBy("payment_type_key")) == [
        (1, "boleto"),
        (2, "credit_card"),
        (3, "mixed"),
        (4, "not_defined"),
        (5, "voucher"),
    ]


def test_order_fact(star):
    ptypes = star.d_payment_type.select(
        F.col("payment_type_key").cast("int").alias("primary_payment_type_key"), "payment_type"
    )
    got = rows(
        star.f_order.join(ptypes, "primary_payment_type_key")
        .select(
            "order_id",
            "item_count",
            "gmv_items",
            "freight_total",
            "payment_total",
            "payment_type",
            "has_review",
            "review_score",
            "delivery_days",
            "late_flag",
        )
        .orderBy("order_id")
    )
    assert got == [
        ("o1", 3, D("250.00"), D("40.00"), D("290.00"), "mixed", True, 5, 4, False),
        ("o2", 1, D("80.01"), D("5.00"), D("85.01"), "voucher", True, 1, 10, True),
        ("o3", 1, D("30.00"), D("3.00"), D("33.00"), "boleto", False, None, None, None),
        ("o4", 0, D("0.00"), D("0.00"), D("0.00"), "not_defined", False, None, None, None),
        ("o5", 1, D("40.00"), D("4.00"), D("44.00"), "not_defined", True, 4, 3, None),
    ]


def test_item_fact_shipping_limit_outside_calendar(star):
    f = star.f_order_item
    assert f.count() == 6
    assert rows(f.where(F.col("shipping_limit_date_key").isNull()).select("order_id")) == [("o3",)]


EXPECTED = {
    "top_categories": [("books", D("280.01"), 2, D("140.01")), ("jogos", D("80.00"), 2, D("40.00"))],
    "freight_ratio": [("jogos", D("23.00"), D("80.00"), D("0.2875")), ("books", D("25.00"), D("280.01"), D("0.0893"))],
    "seller_state_sla": [("PR", D("7.00"), D("0.5000"), 2), ("SP", D("3.50"), D("0.0000"), 3)],
    "top_routes": [("SP", "SP", D("230.00"), 2), ("PR", "RJ", D("80.01"), 1), ("PR", "SP", D("50.00"), 1)],
    "seller_share": [("s1", D("270.00"), D("67.4983")), ("s2", D("130.01"), D("32.5017"))],
    "review_by_lateness": [("late", 1, D("1.0000")), ("on_time", 1, D("5.0000")), ("unknown", 1, D("4.0000"))],
    "cancel_rate": [
        (d("2017-01-01"), "books", 2, 0, D("0.0000")),
        (d("2017-01-01"), "jogos", 1, 0, D("0.0000")),
        (d("2017-02-01"), "jogos", 1, 1, D("1.0000")),
    ],
    "state_reviews": [("SP", 2, D("0.5000"), D("5.0000")), ("RJ", 2, D("0.5000"), D("1.0000"))],
}


@pytest.mark.parametrize("question", sorted(EXPECTED))
def test_question_rel(src, question):
    assert rows(Q.QUESTIONS_REL[question](src)) == EXPECTED[question]


@pytest.mark.parametrize("question", sorted(EXPECTED))
def test_question_star(star, question):
    assert rows(Q.QUESTIONS_STAR[question](star)) == EXPECTED[question]


def test_monthly_gmv_forms_differ_on_empty_orders(src, star):
    assert rows(Q.monthly_gmv_rel(src)) == [(d("2017-01-01"), 2, D("330.01")), (d("2017-02-01"), 2, D("70.00"))]
    assert rows(Q.monthly_gmv_star(star)) == [
        (d("2017-01-01"), 2, D("330.01")),
        (d("2017-02-01"), 2, D("70.00")),
        (d("2017-03-01"), 1, D("0.00")),
    ]
    assert rows(Q.monthly_gmv_star(star, exclude_empty=True)) == rows(Q.monthly_gmv_rel(src))


def test_payment_mix_forms(src, star):
    assert rows(Q.payment_mix_rel(src)) == [
        ("mixed", 2, D("167.00"), D("334.00")),
        ("voucher", 1, D("85.01"), D("85.01")),
        ("boleto", 1, D("33.00"), D("33.00")),
    ]
    assert rows(Q.payment_mix_star(star)) == [
        ("not_defined", 2, D("22.00"), D("44.00")),
        ("mixed", 1, D("290.00"), D("290.00")),
        ("voucher", 1, D("85.01"), D("85.01")),
        ("boleto", 1, D("33.00"), D("33.00")),
    ]


def test_reconciliation_is_zero(src, star):
    from ordermart.plans import checks as C

    report = {r["check_name"]: r["delta"] for r in C.reconciliation(src, star).collect()}
    assert report == {"orders_count": 0, "items_count": 0, "gmv_sum": 0, "payment_sum": 0}
    totals = {r["check_name"]: r["target_total"] for r in C.reconcile_sums(src, star).collect()}
    assert totals == {"gmv_sum": D("400.01"), "payment_sum": D("452.01")}
