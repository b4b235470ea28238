"""Rules that a star must keep to be published."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from fixture import golden_tables, sources_from
from ordermart.operators.quality import ConstraintViolation
from ordermart.plans import pipelines as P
from ordermart.sources import store


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("star"))
    return P.write_star(spark, sources_from(spark, golden_tables()), target), target


def broken(spark, published, **changes):
    """Offer the star with some tables changed; returns the broken rules with their offending rows."""
    star, target = published
    before = {n: store.current_version(spark, target, n) for n in star.by_name()}
    report = P.publish_star(spark, dataclasses.replace(star, **changes), target).collect()
    assert len(report) == 38
    assert {n: store.current_version(spark, target, n) for n in before} == before
    return {(r["rule"], r["table_name"], r["column_name"]): r["violations"] for r in report if r["violations"]}


def test_a_sound_star_replaces_the_earlier_one(spark, published):
    star, target = published
    before = store.current_version(spark, target, "f_order")
    assert P.broken_rules(P.publish_star(spark, star, target)) == []
    assert store.current_version(spark, target, "f_order") != before


def test_repeated_facts_and_natural_keys_are_refused(spark, published):
    star, _ = published
    orders, products = star.f_order.count(), star.d_product.count()
    found = broken(spark, published, f_order=star.f_order.union(star.f_order), d_product=star.d_product.withColumn("product_id", F.lit("same")))
    assert found == {("primary_key", "f_order", "order_id"): 2 * orders, ("unique", "d_product", "product_id"): products}


def test_missing_values_and_references_are_refused(spark, published):
    star, _ = published
    items = star.f_order_item
    found = broken(
        spark,
        published,
        d_seller=star.d_seller.where("seller_id != 's1'").withColumn("seller_id", F.lit(None).cast("string")),
        f_order_item=items.withColumn("order_item_id", F.lit(None).cast("int")).withColumn("qty", F.lit(None).cast("int")),
    )
    keys = {r["seller_id"]: r["seller_key"] for r in star.d_seller.collect()}
    assert found == {
        ("not_null", "d_seller", "seller_id"): len(keys) - 1,
        ("foreign_key", "f_order_item", "seller_key"): items.where(F.col("seller_key") == keys["s1"]).count(),
        ("primary_key", "f_order_item", "order_id,order_item_id"): items.count(),
        ("not_null", "f_order_item", "order_item_id"): items.count(),
        ("not_null", "f_order_item", "qty"): items.count(),
    }


def test_a_build_over_repeated_orders_stops(spark, tmp_path):
    tables = golden_tables()
    tables["shop_orders"][1].append(tables["shop_orders"][1][0])
    with pytest.raises(ConstraintViolation, match="f_order.order_id primary_key"):
        P.write_star(spark, sources_from(spark, tables), str(tmp_path))
    assert store.current_version(spark, str(tmp_path), "f_order") is None
