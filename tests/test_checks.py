"""Constraint checks fire with the exact rows on the hand-made fixture with injected faults,
and exact rounding agrees with rational arithmetic."""

from __future__ import annotations

import copy
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from fixture import golden_tables, sources_from, ts
from ordermart.functions import exprs as X
from ordermart.plans import checks as C


def faulty(spark):
    t = copy.deepcopy(golden_tables())
    t["customers"][1].extend([("c1", "SP"), (None, "RJ"), ("c4", "SPX")])
    t["sellers"][1].append(("s3", "São Paulo"))
    t["shop_orders"][1].append(("o6", "c9", "delivered", ts("2017-01-01"), None, None))
    t["order_items"][1].append(("o7", 1, "p9", "s9", ts("2017-01-01"), Decimal("1.00"), Decimal("0.00")))
    t["order_payments"][1].append(("o1", 1, "voucher", Decimal("1.00")))
    t["order_reviews"][1].append(("r9", "o8", 7, ts("2017-01-01"), None))
    return sources_from(spark, t).by_name()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_unique_keys(spark):
    assert rows(C.unique_key_violations(faulty(spark))) == [
        ("customers", "c1", 2),
        ("order_payments", "o1|1", 2),
        ("order_reviews", "r4", 2),
    ]


def test_foreign_keys(spark):
    assert rows(C.foreign_key_violations(faulty(spark))) == [
        ("items_order", "o7", 1),
        ("items_product", "p9", 1),
        ("items_seller", "s9", 1),
        ("orders_customer", "c9", 1),
        ("reviews_order", "o8", 1),
    ]


def test_not_null(spark):
    assert rows(C.not_null_violations(faulty(spark))) == [("customers", "customer_id", 1)]


def test_domains_count_characters_not_bytes(spark):
    # "São Paulo" is longer than two characters; the check counts characters.
    assert rows(C.domain_violations(faulty(spark))) == [
        ("customers", "customer_state", 1),
        ("order_reviews", "review_score", 1),
        ("sellers", "seller_state", 1),
    ]


def test_clean_fixture_has_no_violations(spark):
    tables = sources_from(spark, golden_tables()).by_name()
    assert rows(C.foreign_key_violations(tables)) == []
    assert rows(C.not_null_violations(tables)) == []
    assert rows(C.domain_violations(tables)) == []
    assert rows(C.unique_key_violations(tables)) == [("order_reviews", "r4", 2)]


def _half_up(fr: Fraction, places: int) -> Decimal:
    scaled = fr * 10**places
    sign = -1 if scaled < 0 else 1
    n = abs(scaled)
    whole = n.numerator // n.denominator
    if (n - whole) * 2 >= 1:
        whole += 1
    return (Decimal(sign * whole) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


pairs = st.lists(
    st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**7)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_exact_ratios_round_half_away_from_zero(spark, data):
    df = spark.createDataFrame(data, "n long, d long")
    got = df.select(
        X.exact_ratio("n", "d", 4).alias("r4"),
        X.exact_int_ratio("n", "d", 2).alias("i2"),
        X.exact_percent("n", "d", 4).alias("p4"),
    ).collect()
    for (n, d), r in zip(data, got):
        assert r["r4"] == _half_up(Fraction(n, d), 4)
        assert r["i2"] == _half_up(Fraction(n, d), 2)
        assert r["p4"] == _half_up(Fraction(100 * n, d), 4)


def test_exact_ratio_ties(spark):
    # 5 of 11 is 0.454545..., and 1 of 32 is exactly 0.03125: a tie that rounds up.
    df = spark.createDataFrame([(5, 11), (1, 32), (-1, 32), (3, 160)], "n long, d long")
    got = [r[0] for r in df.select(X.exact_ratio("n", "d", 4)).collect()]
    assert got == [Decimal("0.4545"), Decimal("0.0313"), Decimal("-0.0313"), Decimal("0.0188")]
