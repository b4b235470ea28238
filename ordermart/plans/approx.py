"""Approximate aggregates: distinct buyers, quantiles, heavy hitters.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) merge partial sketches across tasks, so each
group costs a fixed-size sketch however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.plans.analytics import buyer_orders
from ordermart.plans.questions import item_categories
from ordermart.sources.tables import Sources

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Share of all item lines above which a product is reported.
HEAVY_HITTER_SHARE = 0.005


def approx_buyers_per_month(src: Sources, rsd: float = DISTINCT_RSD) -> DataFrame:
    orders = buyer_orders(src)
    return orders.groupBy(X.month_start("order_purchase_timestamp").alias("purchase_month")).agg(
        F.approx_count_distinct("buyer", rsd).alias("buyers_estimate")
    )


def approx_delivery_quantiles(src: Sources, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    orders = src.orders.select(
        "customer_id", X.days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("d")
    ).where(F.col("d").isNotNull())
    states = src.customers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull())
    j = orders.join(states, "customer_id", "inner")
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    agg = j.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
    return agg.select(
        "customer_state",
        "n_orders",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def approx_price_quantiles(src: Sources, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    lines = item_categories(src).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    return agg.select(
        "category",
        "items",
        F.col("_q")[0].cast("decimal(10,2)").alias("p25"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p75"),
    )


def heavy_hitter_products(src: Sources, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all item lines with a product, with their line counts.

    Counting per product is a map-side-combined aggregation, so the counts are
    exact at no extra cost; only products above the threshold are returned.
    """
    lines = src.items.where(F.col("product_id").isNotNull())
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("items_estimate"))
    return counts.where(F.col("items_estimate") >= total * F.lit(share))
