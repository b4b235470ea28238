"""Physical plans: no Python in the relational questions, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest

from datasets import data_dir
from ordermart import jobs
from ordermart.plans import questions as Q

REL = sorted(f"{q}_rel" for q in Q.QUESTIONS_REL)
STAR = sorted(f"{q}_star" for q in Q.QUESTIONS_STAR)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REL + STAR + ["fact_order", "fact_order_item", "check_foreign_keys"])
def test_no_python_and_no_cartesian(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p
    assert "BroadcastNestedLoopJoin" not in p


def test_scan_reads_only_needed_columns(spark):
    df = jobs.monthly_gmv_rel(spark, data_dir("sf0.01"))
    p = plan(df)
    scans = [line for line in p.splitlines() if "FileScan parquet" in line]
    item_scan = [s for s in scans if "order_items" in s][0]
    assert "ReadSchema: struct<order_id:string,price:decimal(10,2)>" in item_scan


def test_filter_reaches_the_scan(spark):
    df = jobs.open_overdue_orders(spark, data_dir("sf0.01"))
    p = plan(df)
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "shop_orders" in line][0]
    assert "IsNull(order_delivered_customer_date)" in scan


@pytest.mark.parametrize("name", ["dedup_reviews", "order_latest_review", "seller_rank_by_state"])
def test_first_rows_are_limited_before_the_shuffle(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_written_star_is_laid_out_by_month(spark, tmp_path):
    from ordermart.plans import pipelines as P
    from ordermart.sources import store

    target = str(tmp_path / "star")
    P.build_star(spark, jobs.sources(spark, data_dir("odd")), target)
    version = store.current_version(spark, target, "f_order_item")
    months = [d for d in store.list_subdirs(spark, version) if d.startswith("purchase_month=")]
    assert len(months) > 1
    star = P.read_star(spark, target)
    assert "purchase_month" not in star.f_order_item.columns
    assert star.f_order_item.count() == jobs.fact_order_item(spark, data_dir("odd")).count()


def test_clustered_items_are_grouped_by_month_and_sorted_in_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from ordermart.plans import storage as ST
    from ordermart.sources import store

    src = jobs.sources(spark, data_dir("odd"))
    base = str(tmp_path / "layout")
    back = ST.write_clustered_items(src.items, src.orders, base)
    assert back.count() == src.items.count()
    version = store.current_version(spark, base, "order_items")
    files = spark.read.parquet(version).select("order_id", "purchase_month", F.col("_metadata.file_path").alias("f"))
    per_file = files.groupBy("f").agg(F.countDistinct("purchase_month").alias("months")).collect()
    assert per_file and all(r["months"] <= 1 for r in per_file)
    for r in per_file[:20]:
        ids = [x[0] for x in spark.read.parquet(r["f"]).select("order_id").collect()]
        assert ids == sorted(ids, key=lambda v: (v is not None, v or ""))


@pytest.mark.parametrize("name", REL + ["seller_scorecard", "route_delivery_matrix", "gmv_rollup_state_category"])
def test_single_partition_only_gathers_partial_aggregates(spark, name):
    # Gathering to one task is fine for the partial results of a global
    # aggregate (one row per task), never for raw rows.
    lines = plan(getattr(jobs, name)(spark, data_dir("sf0.01"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "HashAggregate" in below and "partial_" in below, below


def test_rows_are_numbered_where_they_were_sorted(spark):
    found = jobs.dim_customer(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert found.count("Window [") == 1  # over the rows per partition


def test_latest_reviews_leave_comments_unread(spark):
    assert "review_comment" not in jobs.order_latest_review(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()


def test_low_reviews_are_scored_on_stored_features(spark):
    assert "Join" not in plan(jobs.low_review_classifier(spark, data_dir("sf0.01")))


def test_lines_are_gathered_by_order_once_for_sums_and_join(spark):
    from ordermart.plans.facts import fact_order_seller

    star = jobs.star(spark, data_dir("sf0.01"))
    found = plan(fact_order_seller(star.f_order, star.f_order_item, star.d_seller))
    assert "hashpartitioning(order_id" in found
    assert not re.search(r"hashpartitioning\(order_id#\d+, seller_key", found)
