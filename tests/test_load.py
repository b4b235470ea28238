"""The load job on CSV feeds written from the hand-made fixture, with one fault at a time."""

from __future__ import annotations

import copy
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixture import golden_tables
from ordermart.operators.quality import ConstraintViolation
from ordermart.plans import checks as C
from ordermart.plans import dimensions as Dm
from ordermart.plans import pipelines as P
from ordermart.plans.star import build_star
from ordermart.sources import csv as CSV
from ordermart.sources import schemas as S
from ordermart.sources import store


def as_text(v):
    if v is None:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ")
    return str(v)


def write_feeds(spark, folder, tables, skip=()):
    for name, (cols, rows) in tables.items():
        if name in skip:
            continue
        spec = S.SOURCE_SPECS[name]
        feed_cols = spec.feed_columns
        text_rows = []
        for r in rows:
            values = dict(zip(cols, r))
            text_rows.append(tuple(as_text(values.get(c)) for c in feed_cols))
        schema = T.StructType([T.StructField(c, T.StringType()) for c in feed_cols])
        CSV.write_feed(spark.createDataFrame(text_rows, schema), folder, name, files=1)


def tables_with(change):
    t = copy.deepcopy(golden_tables())
    change(t)
    return t


def run_load(spark, tmp_path, tables, skip=()):
    feeds, target = str(tmp_path / "feeds"), str(tmp_path / "layer")
    write_feeds(spark, feeds, tables, skip)
    return P.load_source_layer(spark, feeds, target), target


def test_clean_load_counts_and_rerun(spark, tmp_path):
    counts, target = run_load(spark, tmp_path, golden_tables())
    got = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert got["order_reviews"] == 5 and got["order_items"] == 6 and got["shop_orders"] == 5
    first = sorted(map(tuple, store.read_table(spark, target, "order_items").collect()))
    again = P.load_source_layer(spark, str(tmp_path / "feeds"), target)
    assert {r["table_name"]: r["row_count"] for r in again.collect()} == got
    assert sorted(map(tuple, store.read_table(spark, target, "order_items").collect())) == first


def test_missing_feeds_are_all_named(spark, tmp_path):
    with pytest.raises(CSV.MissingFeeds) as e:
        run_load(spark, tmp_path, golden_tables(), skip=("sellers", "order_reviews"))
    assert set(e.value.missing) == {"sellers", "order_reviews"}
    assert not store.exists(spark, str(tmp_path / "layer"))


def _fails_with(spark, tmp_path, change, constraint):
    target = tmp_path / "layer"
    with pytest.raises(ConstraintViolation) as e:
        run_load(spark, tmp_path, tables_with(change))
    assert e.value.constraint == constraint or constraint in str(e.value)
    assert not store.exists(spark, str(target))


def test_repeated_item_key_stops_the_load(spark, tmp_path):
    def change(t):
        t["order_items"][1].append(t["order_items"][1][0])

    _fails_with(spark, tmp_path, change, "order_items.primary_key")


def test_unknown_seller_stops_the_load(spark, tmp_path):
    def change(t):
        row = list(t["order_items"][1][0])
        row[1], row[3] = 9, "s9"
        t["order_items"][1].append(tuple(row))

    _fails_with(spark, tmp_path, change, "items_seller")


def test_null_customer_id_stops_the_load(spark, tmp_path):
    def change(t):
        t["customers"][1].append((None, "SP"))

    _fails_with(spark, tmp_path, change, "customers.not_null")


@pytest.mark.parametrize(
    "table,column,value",
    [
        ("order_items", "price", "abc"),
        ("order_items", "price", "1,5"),
        ("order_items", "price", "100000000.00"),
        ("customers", "customer_state", "SPX"),
        ("shop_orders", "order_purchase_timestamp", "2017-02-30 10:00:00"),
    ],
)
def test_values_that_do_not_fit_are_named(spark, tmp_path, table, column, value):
    def change(t):
        cols, rows = t[table]
        i = cols.index(column)
        r = list(rows[0])
        r[i] = value
        rows[0] = tuple(r)

    with pytest.raises(ConstraintViolation) as e:
        run_load(spark, tmp_path, tables_with(change))
    assert column in str(e.value)


def test_rounding_and_leading_zeros(spark, tmp_path):
    def change(t):
        cols, rows = t["order_items"]
        r = list(rows[0])
        r[cols.index("price")] = "1.005"
        rows[0] = tuple(r)
        t["customers"] = (["customer_id", "customer_zip_code_prefix", "customer_state"],
                          [("c1", "01001", "SP"), ("c2", "00100", "RJ"), ("c3", None, None)])

    _, target = run_load(spark, tmp_path, tables_with(change))
    items = store.read_table(spark, target, "order_items")
    assert items.where("order_id = 'o1' and order_item_id = 1").first()["price"] == Decimal("1.01")
    zips = {r[0] for r in store.read_table(spark, target, "customers").select("customer_zip_code_prefix").collect()}
    assert {"01001", "00100", None} == zips


def test_awkward_comment_text_round_trips(spark, tmp_path):
    # Made-up review text with the characters a CSV reader gets wrong.
    text = '  Ótimo, "produto"\r\nchegou \\ rápido  '

    def change(t):
        cols, rows = t["order_reviews"]
        t["order_reviews"] = (cols + ["review_comment_message", "review_comment_title"],
                              [r + ((text, "") if r[0] == "r2" else (None, None)) for r in rows])

    _, target = run_load(spark, tmp_path, tables_with(change))
    reviews = {r["review_id"]: r for r in store.read_table(spark, target, "order_reviews").collect()}
    assert reviews["r2"]["review_comment_message"] == text
    assert reviews["r2"]["review_comment_title"] == ""
    assert reviews["r1"]["review_comment_title"] is None


def test_missing_customer_is_reported_not_fatal(spark, tmp_path):
    def change(t):
        cols, rows = t["shop_orders"]
        t["shop_orders"] = (cols, [((r[0], None) + r[2:]) if r[0] == "o2" else r for r in rows])

    _, target = run_load(spark, tmp_path, tables_with(change))
    src = P.read_source_layer(spark, target)
    report = {r["check_name"]: r["delta"] for r in C.reconciliation(src, build_star(src)).collect()}
    assert report == {
        "orders_count": Decimal("-1.00"),
        "items_count": Decimal("-1.00"),
        "gmv_sum": Decimal("-80.01"),
        "payment_sum": Decimal("-85.01"),
    }


def test_not_defined_payment_listed_once(spark):
    from fixture import sources_from

    t = golden_tables()
    t["order_payments"][1].append(("o4", 1, "not_defined", Decimal("1.00")))
    labels = [r[1] for r in Dm.dim_payment_type(sources_from(spark, t).payments).collect()]
    assert labels.count("not_defined") == 1 and labels.count("mixed") == 1


def test_review_tie_goes_to_smaller_id(spark):
    from fixture import sources_from, ts
    from ordermart.plans import facts as Fx

    t = golden_tables()
    t["order_reviews"] = (t["order_reviews"][0], [
        ("rb", "o1", 1, ts("2017-01-06"), ts("2017-01-07")),
        ("ra", "o1", 5, ts("2017-01-06"), ts("2017-01-07")),
    ])
    latest = Fx.order_latest_review(sources_from(spark, t).reviews).collect()
    assert [(r["order_id"], r["review_id"]) for r in latest] == [("o1", "ra")]


def test_null_revenue_ranks_first_and_leaves_the_ratio(spark):
    from fixture import sources_from
    from ordermart.plans import questions as Q

    t = golden_tables()
    cols, rows = t["order_items"]
    i, p = cols.index("price"), cols.index("product_id")
    t["order_items"] = (cols, [tuple(None if (j == i and r[p] == "p2") else v for j, v in enumerate(r)) for r in rows])
    src = sources_from(spark, t)
    assert Q.top_categories_rel(src).first()["category"] == "jogos"
    assert "jogos" not in [r["category"] for r in Q.freight_ratio_rel(src).collect()]


def test_rates_are_rounded_once(spark):
    from fixture import sources_from, ts
    from ordermart.plans import questions as Q

    orders, items = [], []
    for n in range(11):
        late = n < 5
        orders.append((f"x{n:02d}", "c1", "delivered", ts("2017-01-01 10:00:00"),
                       ts("2017-01-09") if late else ts("2017-01-03"), ts("2017-01-05")))
        items.append((f"x{n:02d}", 1, "p1", "s1", ts("2017-01-02"), Decimal("10.00"), Decimal("1.00")))
    t = golden_tables()
    t["shop_orders"] = (t["shop_orders"][0], orders)
    t["order_items"] = (t["order_items"][0], items)
    row = Q.seller_state_sla_rel(sources_from(spark, t)).first()
    assert row["late_rate"] == Decimal("0.4545")


def test_no_orders_fails_the_calendar(spark):
    from fixture import sources_from

    t = golden_tables()
    for name in ("shop_orders", "order_items", "order_payments", "order_reviews"):
        t[name] = (t[name][0], [])
    with pytest.raises(Exception, match="date_bounds"):
        Dm.date_bounds(sources_from(spark, t).orders).collect()


def test_read_feed_keeps_text_and_nulls(spark, tmp_path):
    folder = str(tmp_path / "feeds")
    write_feeds(spark, folder, {"shop_orders": golden_tables()["shop_orders"]})
    back = CSV.read_feed(spark, folder, S.ORDERS)
    assert back.count() == 5
    assert back.where(F.col("order_delivered_customer_date").isNull()).count() == 2


def test_feed_of_a_header_alone_is_an_empty_table(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("customer_id,customer_zip_code_prefix,customer_state\n")
    back = CSV.read_feed(spark, str(tmp_path), S.CUSTOMERS)
    assert back.columns == S.CUSTOMERS.feed_columns and back.count() == 0


def test_answer_all_questions_writes_every_result(spark, tmp_path):
    from datasets import data_dir
    from ordermart.plans import questions as Q
    from ordermart.sources.tables import read_sources

    src = read_sources(spark, data_dir("odd"))
    target = str(tmp_path / "answers")
    summary = {r["question"]: r["row_count"] for r in P.answer_all_questions(spark, src, target).collect()}
    assert len(summary) == 10
    for short, fn in Q.QUESTIONS_REL.items():
        assert summary[f"{short}_rel"] == fn(src).count()
        assert store.current_version(spark, target, f"{short}_rel") is not None
