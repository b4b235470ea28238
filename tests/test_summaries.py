"""Stored sketches against exact figures, and the place of differences."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from datasets import data_dir, duck_for
from ordermart import jobs
from ordermart.plans import summaries as SM
from ordermart.plans.differences import differing
from ordermart.sources.tables import read_sources


def test_united_sets_count_orders_once(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.distinct_count_cube(spark, data_dir("sf0.01")).collect()}
    con = duck_for(data_dir("sf0.01"))
    want = con.sql("""
        SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m, customer_state, category,
               count(DISTINCT order_id), count(DISTINCT customer_unique_id)
        FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
        JOIN (SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category
              FROM products LEFT JOIN category_translation USING (product_category_name)) USING (product_id)
        WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL AND customer_unique_id IS NOT NULL AND category IS NOT NULL
        GROUP BY CUBE (m, customer_state, category)""").fetchall()
    assert set(got) == {r[:3] for r in want}
    for *key, orders, buyers in want:
        for estimate, exact in zip(got[tuple(key)], (orders, buyers)):
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_a_new_month_joins_the_stored_ones(spark, tmp_path):
    items = jobs.clustered_write(spark, data_dir("sf0.01"))
    last = dt.date(2023, 8, 1)
    is_last = F.coalesce(F.col("purchase_month") == last, F.lit(False))
    SM.store_profiles(items.where(~is_last), str(tmp_path / "p"))
    SM.store_profiles(items.where(is_last), str(tmp_path / "p"))
    got = {(r["level"], r["purchase_month"], r["column_name"]): r for r in SM.read_profiles(spark, str(tmp_path / "p")).collect()}
    values = defaultdict(list)
    for row in items.collect():
        for c in ("product_id", "seller_id", "price", "freight_value"):
            values["month", row["purchase_month"], c].append(row[c])
            values["all", None, c].append(row[c])
    assert set(got) == set(values)
    for key, found in values.items():
        r, known = got[key], sorted(v for v in found if v is not None)
        assert (r["row_count"], r["null_count"]) == (len(found), len(found) - len(known))
        assert abs(r["distinct_estimate"] - len(set(known))) <= max(1, 0.05 * len(set(known)))
        if key[2].endswith("_id"):
            assert r["min_value"] is None and r["median_estimate"] is None
            continue
        assert (r["min_value"], r["max_value"]) == ((known[0], known[-1]) if known else (None, None))
        if known:
            ranks = [i for i, v in enumerate(known, 1) if v == r["median_estimate"]]
            assert min(abs(i - len(known) / 2) for i in ranks) <= max(1, 0.01 * len(known))


def test_only_ranges_that_differ_are_compared(spark):
    items = read_sources(spark, data_dir("sf0.01")).items.select("order_id", "order_item_id", "price", "freight_value")
    assert [df.count() for df in differing(items, items)] == [0, 0]
    one = items.first()["order_id"]
    changed = items.withColumn("price", F.when(F.col("order_id") == one, F.lit(1).cast("decimal(10,2)")).otherwise(F.col("price")))
    source, stored = differing(items, changed)
    assert 0 < source.count() < 10 and one in {r["order_id"] for r in stored.collect()}
