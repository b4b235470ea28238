"""Rows that name a parent which arrives later."""

import pytest
from pyspark.sql import functions as F

from fixture import golden_tables, sources_from
from ordermart.plans import late_parents as L
from ordermart.sources import store


def ids(df):
    return sorted(r["order_id"] for r in df.collect())


def test_held_rows_are_loaded_once_when_their_parents_arrive(spark, tmp_path, monkeypatch):
    target, tables = str(tmp_path), sources_from(spark, golden_tables()).by_name()
    orders, customers = tables["shop_orders"], tables["customers"]
    first = tables | {"shop_orders": orders.where("order_id != 'o1'"), "customers": customers.where("customer_id != 'c2'")}
    L.load_delivery(spark, first, target, 1)
    lost = orders.where("order_id != 'o1' and customer_id = 'c2'").select("order_id")
    waiting = lost.union(spark.createDataFrame([("o1",)], "order_id string"))
    assert lost.count() and ids(L.held(spark, target, "shop_orders")) == ids(lost)
    assert {tuple(r["broken"]) for r in L.held(spark, target, "shop_orders").collect()} == {("orders_customer",)}
    for name in ("order_items", "order_payments", "order_reviews"):
        assert ids(L.held(spark, target, name)) == ids(tables[name].join(waiting, "order_id", "left_semi"))

    # The second delivery stops between two tables and is then loaded again.
    write = store.write_batch
    second = {"shop_orders": orders.where("order_id = 'o1'"), "customers": customers.where("customer_id = 'c2'")}

    def stopped(df, folder, *rest):
        if folder.endswith("order_payments"):
            raise OSError("stopped")
        write(df, folder, *rest)

    monkeypatch.setattr(store, "write_batch", stopped)
    with pytest.raises(OSError):
        L.load_delivery(spark, second, target, 2)
    monkeypatch.setattr(store, "write_batch", write)
    for _ in range(2):
        L.load_delivery(spark, second, target, 2)
        for name in L.CHILDREN:
            assert ids(L.loaded(spark, target, name)) == ids(tables[name])
            assert L.held(spark, target, name).count() == 0
    report = {r["table_name"]: r.asDict() for r in L.load_report(spark, target).collect()}
    items = report["order_items"]
    assert items["released"] == items["held_first"] > 0 and items["loaded_total"] == tables["order_items"].count()


def test_a_row_lists_all_its_broken_references_and_null_breaks_none(spark, tmp_path):
    tables = sources_from(spark, golden_tables()).by_name()
    item = tables["order_items"].limit(1)
    rows = item.withColumns({"order_id": F.lit("none"), "seller_id": F.lit("none"), "product_id": F.lit(None).cast("string")})
    L.load_delivery(spark, {"order_items": rows.union(rows)}, str(tmp_path), 1)
    found = L.held(spark, str(tmp_path), "order_items").collect()
    assert [sorted(r["broken"]) for r in found] == [["items_order", "items_seller"]] * 2
