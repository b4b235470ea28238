"""Order-level building blocks and the two fact tables.

Items, payments and reviews are reduced to one row per order *before* they
meet the orders, so every join below is one-to-one on ``order_id`` and the
grain of ``f_order`` cannot fan out.  The reductions are plain aggregations
with map-side partial aggregation, so a hot key never gathers its raw rows in
one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.operators.dedup import keep_latest
from ordermart.sources import schemas as S
from ordermart.sources.tables import Sources, conform

# ---------------------------------------------------------------- reviews

# Order of staged rows of one review_id: the latest answer wins, then the
# latest creation; every remaining column breaks ties so the choice is total.
# The comments come last.
def review_version_order() -> list[Column]:
    return [
        F.col("review_answer_timestamp").desc_nulls_last(),
        F.col("review_creation_date").desc_nulls_last(),
        F.col("order_id").asc_nulls_last(),
        F.col("review_score").asc_nulls_last(),
        F.col("review_comment_title").asc_nulls_last(),
        F.col("review_comment_message").asc_nulls_last(),
    ]

# Order of the reviews of one order: latest answer, latest creation, smallest id.
def order_review_order() -> list[Column]:
    return [
        F.col("review_answer_timestamp").desc_nulls_last(),
        F.col("review_creation_date").desc_nulls_last(),
        F.col("review_id").asc_nulls_last(),
    ]


def dedup_reviews(staged: DataFrame) -> DataFrame:
    """One row per review_id of the staged feed (the loaded review table)."""
    return conform(keep_latest(staged, ["review_id"], review_version_order()), S.ORDER_REVIEWS)


def latest_review(loaded_reviews: DataFrame) -> DataFrame:
    """Latest loaded review per order: (order_id, review_id, review_score, has_review)."""
    per_order = keep_latest(
        loaded_reviews.where(F.col("order_id").isNotNull()).select(
            "order_id", "review_id", "review_score", "review_answer_timestamp", "review_creation_date"
        ),
        ["order_id"],
        order_review_order(),
    )
    return per_order.select(
        "order_id", "review_id", F.col("review_score").cast("int"), F.lit(True).alias("has_review")
    )


def order_latest_review(staged: DataFrame) -> DataFrame:
    """Both review reductions: by review_id at load, then by order.

    Comments only decide between versions that are alike in all that is returned, so they are left out.
    """
    columns = [c for c in S.ORDER_REVIEWS.columns if not c.startswith("review_comment")]
    versions = keep_latest(staged.select(*columns), ["review_id"], review_version_order()[:4])
    return latest_review(conform(versions, S.ORDER_REVIEWS, columns))


# ---------------------------------------------------------------- items


def item_totals(items: DataFrame) -> DataFrame:
    """Per order with item lines: item_count, gmv_items, freight_total (0.00 if all NULL)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("item_count"),
        X.money_sum0("price", 12).alias("gmv_items"),
        X.money_sum0("freight_value", 12).alias("freight_total"),
    )


# ---------------------------------------------------------------- payments


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order with payment rows: exact total and the smallest and largest type.

    Comparing the extreme types replaces a distinct count: one type when they
    are equal, several when they differ, none when both are NULL.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("_paid"),
        F.min("payment_type").alias("_type_lo"),
        F.max("payment_type").alias("_type_hi"),
    )


def payment_label(has_rows: Column, lo: Column, hi: Column) -> Column:
    return (
        F.when(~has_rows | lo.isNull(), F.lit("not_defined"))
        .when(lo == hi, lo)
        .otherwise(F.lit("mixed"))
    )


def with_payment_summary(orders: DataFrame, totals: DataFrame) -> DataFrame:
    joined = orders.join(totals.withColumn("_has_pay", F.lit(True)), "order_id", "left")
    return joined.withColumn(
        "payment_total", F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(12,2)")
    ).withColumn(
        "primary_payment_type",
        payment_label(F.col("_has_pay").isNotNull(), F.col("_type_lo"), F.col("_type_hi")),
    ).drop("_paid", "_type_lo", "_type_hi", "_has_pay")


def payment_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order: payment_total (0.00 if none) and primary_payment_type."""
    return with_payment_summary(orders.select("order_id"), payment_totals(payments))


# ---------------------------------------------------------------- delivery


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Every order: delivery_days and late_flag (dates only; NULL when an input is NULL)."""
    return orders.select(
        "order_id",
        X.days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        X.late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("late_flag"),
    )


# ---------------------------------------------------------------- facts


@dataclass(frozen=True)
class Dimensions:
    d_date: DataFrame
    d_customer: DataFrame
    d_seller: DataFrame
    d_product: DataFrame
    d_payment_type: DataFrame


def _date_lookup(d_date: DataFrame, key_name: str, date_name: str) -> DataFrame:
    return d_date.select(F.col("date").alias(date_name), F.col("date_key").alias(key_name))


def fact_order(src: Sources, dims: Dimensions) -> DataFrame:
    """One row per order with a found customer and a purchase time (see ``F_ORDER``)."""
    cal = dims.d_date
    ptypes = dims.d_payment_type
    # Timestamps become keys and measures before the rows are shuffled.
    orders = src.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("_pdate"),
        F.to_date("order_delivered_customer_date").alias("_ddate"),
        F.to_date("order_estimated_delivery_date").alias("_edate"),
        X.days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        X.late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("late_flag"),
    )
    dated = (
        orders.join(_date_lookup(cal, "purchase_date_key", "_pdate"), "_pdate", "inner")
        .join(_date_lookup(cal, "delivered_date_key", "_ddate"), "_ddate", "left")
        .join(_date_lookup(cal, "estimated_delivery_date_key", "_edate"), "_edate", "left")
        .drop("_pdate", "_ddate", "_edate")
        .join(dims.d_customer.select("customer_id", "customer_key"), "customer_id", "inner")
        .drop("customer_id")
    )
    with_items = dated.join(item_totals(src.items), "order_id", "left")
    with_pay = with_payment_summary(with_items, payment_totals(src.payments))
    labelled = with_pay.join(
        ptypes.select(
            F.col("payment_type").alias("primary_payment_type"),
            F.col("payment_type_key").cast("int").alias("primary_payment_type_key"),
        ),
        "primary_payment_type",
        "inner",
    )
    reviewed = labelled.join(
        order_latest_review(src.reviews).select("order_id", "has_review", "review_score"), "order_id", "left"
    )
    out = reviewed.select(
        "order_id",
        "customer_key",
        "purchase_date_key",
        "delivered_date_key",
        "estimated_delivery_date_key",
        "order_status",
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
        F.coalesce("gmv_items", F.lit(0)).alias("gmv_items"),
        F.coalesce("freight_total", F.lit(0)).alias("freight_total"),
        "payment_total",
        "primary_payment_type_key",
        F.coalesce("has_review", F.lit(False)).alias("has_review"),
        "review_score",
        "delivery_days",
        "late_flag",
    )
    return conform(out, S.F_ORDER)


def fact_order_item(src: Sources, dims: Dimensions, f_order: DataFrame) -> DataFrame:
    """One row per item line whose order, customer, product and seller are found.

    ``f_order`` has exactly the orders with a found customer, and what the lines take from them.
    """
    orders = f_order.select("order_id", "customer_key", "purchase_date_key", "order_status", "late_flag")
    items = src.items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.to_date("shipping_limit_date").alias("_sdate"),
        F.col("price").alias("item_price"),
        "freight_value",
    )
    # Every join replaces a long id by its key, and the orders' columns come last: later shuffles carry less.
    joined = (
        items.join(_date_lookup(dims.d_date, "shipping_limit_date_key", "_sdate"), "_sdate", "left")
        .join(dims.d_product.select("product_id", "product_key"), "product_id", "inner")
        .join(dims.d_seller.select("seller_id", "seller_key"), "seller_id", "inner")
        .join(orders, "order_id", "inner")
    )
    out = joined.select(
        "order_id",
        "order_item_id",
        "customer_key",
        "seller_key",
        "product_key",
        "purchase_date_key",
        "shipping_limit_date_key",
        "order_status",
        "late_flag",
        "item_price",
        "freight_value",
        F.lit(1).alias("qty"),
    )
    return conform(out, S.F_ORDER_ITEM)


def fact_order_seller(f_order: DataFrame, f_order_item: DataFrame, d_seller: DataFrame) -> DataFrame:
    """One row per order and seller of the item fact, with the order's delivery measures.

    Measures per seller can be summed or averaged over it as they are, however
    many lines a seller has in an order.
    """
    order = f_order.select("order_id", "customer_key", "purchase_date_key", "order_status", "delivery_days", "late_flag")
    # Lines gathered by order serve both the sums and the join.
    lines = f_order_item.select("order_id", "seller_key", "item_price", "freight_value").repartition("order_id")
    pairs = lines.groupBy("order_id", "seller_key").agg(
        F.count(F.lit(1)).cast("int").alias("item_count"),
        X.money_sum0("item_price", 12).alias("gmv_items"),
        X.money_sum0("freight_value", 12).alias("freight_total"),
    )
    return pairs.join(order, "order_id").join(d_seller.select("seller_key", "seller_id"), "seller_key").select(
        "order_id",
        F.col("seller_key").cast("bigint").alias("seller_key"),
        "seller_id",
        F.col("customer_key").cast("bigint").alias("customer_key"),
        "purchase_date_key",
        "order_status",
        "item_count",
        "gmv_items",
        "freight_total",
        "delivery_days",
        "late_flag",
    )
