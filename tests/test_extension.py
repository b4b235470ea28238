"""Adding a later delivery to a star."""

import os

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from ordermart.operators.matching import matching, maybe_matching
from ordermart.plans import pipelines as P
from ordermart.plans.extension import _of_orders, extend_star
from ordermart.sources import store
from ordermart.sources.tables import Sources, read_sources

KEYS = {"d_customer": ("customer_key", "customer_id"), "d_seller": ("seller_key", "seller_id"), "d_product": ("product_key", "product_id"), "d_payment_type": ("payment_type_key", "payment_type")}


def by_natural_keys(star):
    """All rows of a star with the sources' own ids in place of surrogate keys."""
    out = {"d_date": star.d_date}
    facts = {"f_order": star.f_order.withColumnRenamed("primary_payment_type_key", "payment_type_key"), "f_order_item": star.f_order_item}
    for name, (key, natural) in KEYS.items():
        dim = getattr(star, name)
        out[name] = dim.drop(key)
        for fact, df in facts.items():
            if key in df.columns:
                facts[fact] = df.join(dim.select(F.col(key).cast("long").alias(key), natural), key, "left").drop(key)
    return {name: sorted(map(str, df.collect())) for name, df in (out | facts).items()}


def keys_of(star):
    return {name: {r[1]: r[0] for r in getattr(star, name).select(*columns).collect()} for name, columns in KEYS.items()}


@pytest.fixture(scope="module")
def deliveries(spark):
    """Small tables in two deliveries: the second has later orders, some customers and lines of earlier ones, and later reviews."""
    src = read_sources(spark, data_dir("sf0.001"))
    late = {
        "orders": F.coalesce(F.col("order_purchase_timestamp") >= F.lit("2023-06-01").cast("timestamp_ntz"), F.lit(True)),
        "customers": F.crc32("customer_id") % 50 == 0,
        "sellers": F.lit(False),
        "products": F.crc32("product_id") % 20 == 0,
        "translation": F.crc32("product_category_name") % 4 == 0,
        "items": F.crc32("order_id") % 30 == 0,
        "payments": F.crc32("order_id") % 31 == 0,
        "reviews": F.coalesce(F.col("review_creation_date") >= F.lit("2023-05-20").cast("timestamp_ntz"), F.lit(True)),
    }
    first = Sources(**{n: getattr(src, n).where(~c) for n, c in late.items()})
    return src, first, Sources(**{n: getattr(src, n).where(c) for n, c in late.items()})


def files(spark, target, name):
    top = store.current_version(spark, target, name)
    return {os.path.join(folder, f) for folder, _, found in os.walk(top) for f in found if f.endswith(".parquet")}


def test_ends_equal_to_a_new_build_with_all_keys_kept(spark, deliveries, tmp_path):
    src, first, second = deliveries
    target = str(tmp_path / "star")
    before = keys_of(P.write_star(spark, first, target))
    old_files = {name: files(spark, target, name) for name in P.FACTS}
    star = extend_star(spark, src, second, target)
    assert by_natural_keys(star) == by_natural_keys(P.write_star(spark, src, str(tmp_path / "whole")))
    after = keys_of(star)
    for name, keys in before.items():
        assert {n: after[name][n] for n in keys} == keys
        assert sorted(after[name].values()) == list(range(1, len(after[name]) + 1))
    new_files = {name: files(spark, target, name) for name in (*P.FACTS, *KEYS)}
    assert all(old_files[name] & new_files[name] for name in P.FACTS)

    extend_star(spark, src, second, target)
    assert {name: files(spark, target, name) for name in new_files} == new_files


def test_rows_are_picked_by_key_before_they_are_shuffled(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") % 10 > 0, F.md5(F.floor(F.col("id") / 2).cast("string"))).alias("key"), "id")
    few = spark.range(50_000).where("id % 100 = 7").select(F.md5(F.col("id").cast("string")).alias("key"))
    wanted = few.union(few).union(spark.createDataFrame([(None,), ("unknown",)], "key string"))
    want = {(i,) for i in range(100_000) if i // 2 % 100 == 7 and i % 10 > 0}
    got = matching(rows, wanted, "key").select("id").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert maybe_matching(rows, wanted, "key").count() < 2 * len(want)
    assert matching(rows, wanted.limit(0), "key").count() == 0
    assert matching(rows, rows, "key").count() == 90_000


def test_facts_of_few_orders_do_not_shuffle_all_source_rows(spark):
    src = read_sources(spark, data_dir("sf0.01"))
    few = src.orders.where(F.crc32("order_id") % 50 == 0).select("order_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Without broadcasts of small tables, as when all of them are large.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for df in (_of_orders(src, few).orders, _of_orders(src, few).items, _of_orders(src, few).payments, _of_orders(src, few).reviews):
            plan = df._jdf.queryExecution().executedPlan().toString()
            rows_side = plan.split("Exchange hashpartitioning")[1]
            assert "BroadcastHashJoin" in rows_side
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
