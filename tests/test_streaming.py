"""Streams over feeds that grow by files, stopped and restarted, equal the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from datasets import data_dir
from ordermart import jobs
from ordermart.plans import facts as Fx
from ordermart.sources.tables import read_sources
from ordermart.streaming import feeds as SF

PARTS = 4


def split_feed(df, folder, parts=PARTS):
    """Write ``df`` as ``parts`` files in row order, one file per call, into ``folder``."""
    with_pos = df.withColumn("_pos", F.monotonically_increasing_id())
    with_part = with_pos.withColumn("_part", F.ntile(parts).over(Window.orderBy("_pos")))
    for p in range(1, parts + 1):
        with_part.where(F.col("_part") == p).drop("_pos", "_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(1, parts + 1)]


@pytest.fixture(scope="module")
def src(spark):
    return read_sources(spark, data_dir("sf0.01"))


def _grow(spark, parts, feed):
    """Copy the written part folders into the live feed folder one at a time."""
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(feed)
        yield


def test_daily_orders_survive_a_restart(spark, src, tmp_path):
    parts = split_feed(src.orders, str(tmp_path / "staged"))
    feed, target, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    grow = _grow(spark, parts, feed)
    next(grow)
    next(grow)
    SF.daily_orders(spark, feed, target, ck, max_files_per_trigger=1)
    for _ in grow:
        pass
    got = SF.daily_orders(spark, feed, target, ck, max_files_per_trigger=1)
    # Rerunning with nothing new changes nothing.
    again = SF.daily_orders(spark, feed, target, ck)
    want = src.orders.where(F.col("order_purchase_timestamp").isNotNull()).groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date")
    ).agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == "delivered").alias("delivered"))
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert_same_rows(spark_rows(again), spark_rows(want))


def test_ingest_keeps_each_order_once_across_restarts(spark, src, tmp_path):
    doubled = src.orders.unionByName(src.orders.limit(50))
    parts = split_feed(doubled, str(tmp_path / "staged"))
    feed, target, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    grow = _grow(spark, parts, feed)
    next(grow)
    SF.ingest_orders(spark, feed, target, ck)
    for _ in grow:
        pass
    got = SF.ingest_orders(spark, feed, target, ck)
    assert got.count() == src.orders.count()
    assert_same_rows(spark_rows(got), spark_rows(src.orders))


def test_review_latest_matches_dedup_whatever_the_order(spark, src, tmp_path):
    shuffled = src.reviews.orderBy(F.xxhash64("review_id", "order_id", "review_creation_date"))
    parts = split_feed(shuffled, str(tmp_path / "staged"))
    feed, target, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    grow = _grow(spark, parts, feed)
    next(grow)
    SF.review_latest(spark, feed, target, ck)
    for _ in grow:
        pass
    got = SF.review_latest(spark, feed, target, ck)
    assert_same_rows(spark_rows(got), spark_rows(Fx.dedup_reviews(src.reviews)))


def test_incremental_measures_equal_a_full_recomputation(spark, src, tmp_path):
    staged = {k: split_feed(df, str(tmp_path / f"staged_{k}"), 3)
              for k, df in (("items", src.items), ("payments", src.payments), ("reviews", src.reviews))}
    feeds = {k: str(tmp_path / f"feed_{k}") for k in staged}
    base, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    growers = {k: _grow(spark, staged[k], feeds[k]) for k in staged}
    for g in growers.values():
        next(g)
    SF.incremental_order_measures(spark, feeds, base, ck, max_files_per_trigger=1)
    for g in growers.values():
        for _ in g:
            pass
    SF.incremental_order_measures(spark, feeds, base, ck, max_files_per_trigger=1)
    got = SF.read_order_measures(spark, base, src.orders)
    want = jobs.incremental_order_fact(spark, data_dir("sf0.01"))
    assert_same_rows(spark_rows(got), spark_rows(want))
    full = Fx.payment_summary(src.orders, src.payments)
    assert_same_rows(
        spark_rows(got.select("order_id", "payment_total", "primary_payment_type")), spark_rows(full)
    )


def test_weekly_seller_gmv_survives_a_restart(spark, src, tmp_path):
    parts = split_feed(src.items, str(tmp_path / "staged"), 3)
    feed, target, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    grow = _grow(spark, parts, feed)
    next(grow)
    SF.weekly_seller_gmv(spark, feed, src.orders, target, ck, max_files_per_trigger=1)
    for _ in grow:
        pass
    got = SF.weekly_seller_gmv(spark, feed, src.orders, target, ck, max_files_per_trigger=1)
    want = jobs.stream_weekly_seller_gmv(spark, data_dir("sf0.01"))
    assert_same_rows(spark_rows(got), spark_rows(want))
