"""Category baskets: pair co-occurrence and frequent category sets.

A basket is the set of categories of one order's item lines.  Pairs come from
joining baskets with themselves on the order; every task counts its pairs
before they are shuffled.

Frequent sets use Spark's parallel FP-growth, whose conditional databases
grow linearly in basket size.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.questions import item_categories
from ordermart.sources.tables import Sources

# Minimum support of a frequent set: this share of baskets, and at least 2.
MIN_SUPPORT_SHARE = 0.001
MIN_SUPPORT_FLOOR = 2


def baskets(src: Sources) -> DataFrame:
    """(order_id, category) with each category once per order."""
    return item_categories(src).select("order_id", "category").distinct()


def category_cooccurrence(src: Sources) -> DataFrame:
    """(category_a, category_b, orders) for every pair of categories bought in one order, a < b."""
    a = baskets(src).withColumnRenamed("category", "category_a")
    b = baskets(src).withColumnRenamed("category", "category_b")
    pairs = a.join(b, "order_id").where("category_a < category_b")
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders"))


def min_orders_for(basket_count: int) -> int:
    return max(MIN_SUPPORT_FLOOR, math.ceil(MIN_SUPPORT_SHARE * basket_count))


def frequent_category_sets(src: Sources) -> DataFrame:
    """Every category set contained in at least ``max(2, ceil(0.001 * baskets))`` baskets."""
    per_order = baskets(src).groupBy("order_id").agg(F.collect_set("category").alias("items"))
    n = per_order.count()
    if n == 0:
        return per_order.sparkSession.createDataFrame([], "categories array<string>, size int, orders bigint")
    min_orders = min_orders_for(n)
    # FP-growth keeps sets with count >= ceil(minSupport * n); half an order
    # below the threshold keeps that ceiling exactly at min_orders.
    fp = FPGrowth(itemsCol="items", minSupport=(min_orders - 0.5) / n, minConfidence=1.0)
    sets = fp.fit(per_order).freqItemsets
    return sets.select(
        F.array_sort("items").alias("categories"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("orders"),
    )
