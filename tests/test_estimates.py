"""Approximate aggregates, frequent sets and learned scores checked against exact answers."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from datasets import data_dir
from ordermart.plans import approx as AP
from ordermart.plans import baskets as B
from ordermart.plans import facts as Fx
from ordermart.plans import models as M
from ordermart.plans.analytics import buyer_orders
from ordermart.functions import exprs as X
from ordermart.sources.tables import read_sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(spark, request):
    return read_sources(spark, data_dir(request.param))


def test_buyers_per_month_within_five_percent(src):
    est = {r[0]: r[1] for r in AP.approx_buyers_per_month(src).collect()}
    exact = {
        r[0]: r[1]
        for r in buyer_orders(src)
        .groupBy(X.month_start("order_purchase_timestamp"))
        .agg(F.count_distinct("buyer"))
        .collect()
    }
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_delivery_quantiles_rank_within_one_percent(src):
    got = {r["customer_state"]: r for r in AP.approx_delivery_quantiles(src).collect()}
    orders = src.orders.select(
        "customer_id", X.days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("d")
    ).where("d is not null")
    rows = orders.join(src.customers.where("customer_state is not null"), "customer_id").select(
        "customer_state", "d"
    )
    per_state: dict[str, list[int]] = {}
    for r in rows.collect():
        per_state.setdefault(r[0], []).append(r[1])
    assert set(got) == set(per_state)
    for s, vals in per_state.items():
        assert got[s]["n_orders"] == len(vals)
        assert _rank_ok(vals, got[s]["p50_days"], 0.5) and _rank_ok(vals, got[s]["p90_days"], 0.9)


def test_heavy_hitters_are_exactly_the_busy_products(src):
    got = {r[0]: r[1] for r in AP.heavy_hitter_products(src).collect()}
    counts = {r[0]: r[1] for r in src.items.where("product_id is not null").groupBy("product_id").count().collect()}
    n = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.005 * n:
            assert got[p] == c
        if c < 0.004 * n:
            assert p not in got


def _brute_force_sets(baskets, min_orders):
    counts = {}
    for items in baskets:
        s = sorted(items)
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(s, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {c: n for c, n in counts.items() if n >= min_orders}


def test_frequent_sets_equal_brute_force(src):
    per_order = B.baskets(src).groupBy("order_id").agg(F.collect_set("category").alias("items")).collect()
    baskets = [r["items"] for r in per_order]
    want = _brute_force_sets(baskets, B.min_orders_for(len(baskets)))
    got = {tuple(r["categories"]): r["orders"] for r in B.frequent_category_sets(src).collect()}
    assert got == want


def test_cooccurrence_equals_brute_force(src):
    per_order = B.baskets(src).groupBy("order_id").agg(F.collect_set("category").alias("items")).collect()
    want = {}
    for r in per_order:
        for a, b in itertools.combinations(sorted(r["items"]), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    got = {(r[0], r[1]): r[2] for r in B.category_cooccurrence(src).collect()}
    assert got == want


@pytest.fixture(scope="module")
def sf001(spark):
    return read_sources(spark, data_dir("sf0.01"))


def test_delivery_model_beats_the_median(sf001):
    pred = M.delivery_days_model(sf001)
    truth = sf001.orders.select(
        "order_id",
        "order_purchase_timestamp",
        X.days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("d"),
    ).where("d is not null").join(sf001.items.select("order_id").distinct(), "order_id", "left_semi")
    train = truth.where(F.col("order_purchase_timestamp") < X.wall_clock(M.CUTOFF))
    median = float(np.median([r[0] for r in train.select("d").collect()]))
    scored = truth.join(pred, "order_id").select("d", "predicted_days").collect()
    assert len(scored) == truth.where(F.col("order_purchase_timestamp") >= X.wall_clock(M.CUTOFF)).count()
    mae = np.mean([abs(r[0] - r[1]) for r in scored])
    base = np.mean([abs(r[0] - median) for r in scored])
    assert mae <= 0.97 * base


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scored_src(spark, request):
    return read_sources(spark, data_dir(request.param))


def test_low_review_classifier_auc(scored_src):
    sf001 = scored_src
    scored = M.low_review_classifier(sf001)
    labels = Fx.order_latest_review(sf001.reviews).select(
        "order_id", F.col("review_score").isin(1, 2).cast("double").alias("label")
    )
    j = scored.join(labels, "order_id")
    probs = [r[0] for r in scored.select("probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(j)
    assert auc >= 0.60


def test_review_text_accuracy(scored_src):
    sf001 = scored_src
    scored = M.review_text_sentiment(sf001)
    labels = Fx.dedup_reviews(sf001.reviews).select("review_id", F.col("review_score").isin(1, 2).alias("low"))
    j = scored.join(labels, "review_id")
    n = j.count()
    right = j.where((F.col("probability") >= 0.5) == F.col("low")).count()
    assert n > 0 and right / n >= 0.85


def test_buyer_segments_cover_every_buyer(sf001):
    seg = M.buyer_segments(sf001)
    buyers = buyer_orders(sf001).select("buyer").distinct().count()
    assert seg.count() == buyers
    assert seg.select("segment").distinct().count() == M.SEGMENTS
    assert math.isclose(seg.where("segment is null").count(), 0)
