"""The ten business questions, each answerable from either layer.

``<question>_rel(src)`` answers from the source tables, ``<question>_star(star)``
from the star.  Both forms share one aggregation and return the same
columns, rounding and order.  Means and ratios are exact decimal quotients
rounded once; sums of money are exact decimals.

Where a question counts distinct orders, the rows are first reduced to one
row per (group, order) and then counted: that is the shape Spark gives a
distinct aggregate anyway, written out so the per-order sums can be combined
in the same pass and a hot group is pre-aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.plans import facts as Fx
from ordermart.plans.star import Star
from ordermart.sources.tables import Sources

CANCELED = "canceled"


# ---------------------------------------------------------------- shared inputs


def item_categories(src: Sources) -> DataFrame:
    """Item lines with their reporting category; lines without a category are dropped."""
    english = src.translation.select("product_category_name", "product_category_name_english")
    products = src.products.select("product_id", "product_category_name").join(
        english, "product_category_name", "left"
    )
    cat = products.select(
        "product_id",
        X.category_label("product_category_name_english", "product_category_name").alias("category"),
    ).where(F.col("category").isNotNull())
    return src.items.join(cat, "product_id", "inner")


def star_item_categories(star: Star) -> DataFrame:
    cat = star.d_product.select(
        "product_key",
        X.category_label("product_category_name_english", "product_category_name").alias("category"),
    ).where(F.col("category").isNotNull())
    return star.f_order_item.join(cat, "product_key", "inner")


def _month_of_key(star: Star, key_col: str = "purchase_date_key") -> DataFrame:
    cal = star.d_date
    return cal.select(
        F.col("date_key").alias(key_col), F.make_date("year", "month", F.lit(1)).alias("purchase_month")
    )


# ---------------------------------------------------------------- Q1


def _monthly(per_order: DataFrame) -> DataFrame:
    out = per_order.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"), X.money_sum("gmv", 22).alias("gmv_items")
    )
    return out.orderBy(F.col("purchase_month").asc_nulls_last())


def monthly_gmv_rel(src: Sources) -> DataFrame:
    """Orders with items and their item revenue per purchase month."""
    per_order = src.items.groupBy("order_id").agg(F.sum("price").alias("gmv"))
    orders = src.orders.select("order_id", X.month_start("order_purchase_timestamp").alias("purchase_month"))
    return _monthly(orders.join(per_order, "order_id", "inner"))


def monthly_gmv_star(star: Star, exclude_empty: bool = False) -> DataFrame:
    """Orders and item revenue per purchase month from ``f_order``; empty orders count unless excluded."""
    f = star.f_order
    if exclude_empty:
        f = f.where(F.col("item_count") > 0)
    f = f.join(_month_of_key(star), "purchase_date_key", "inner")
    return _monthly(f.select("purchase_month", F.col("gmv_items").alias("gmv")))


# ---------------------------------------------------------------- Q2


def _top_categories(lines: DataFrame, price: str, limit: int) -> DataFrame:
    per_order = lines.groupBy("category", "order_id").agg(F.sum(price).alias("_rev"))
    per_cat = per_order.groupBy("category").agg(
        X.money_sum("_rev", 22).alias("revenue_items"), F.count(F.lit(1)).alias("orders_in_category")
    )
    out = per_cat.select(
        "category",
        "revenue_items",
        "orders_in_category",
        X.exact_ratio("revenue_items", "orders_in_category", 2)
        .cast("decimal(22,2)")
        .alias("avg_ticket_per_order_in_category"),
    )
    return out.orderBy(F.col("revenue_items").desc_nulls_first(), F.col("category").asc()).limit(limit)


def top_categories_rel(src: Sources, limit: int = 10) -> DataFrame:
    return _top_categories(item_categories(src), "price", limit)


def top_categories_star(star: Star, limit: int = 10) -> DataFrame:
    return _top_categories(star_item_categories(star), "item_price", limit)


# ---------------------------------------------------------------- Q3


def _freight_ratio(lines: DataFrame, price: str, limit: int) -> DataFrame:
    per_cat = lines.groupBy("category").agg(
        X.money_sum("freight_value", 22).alias("freight_total"), X.money_sum(price, 22).alias("items_total")
    )
    out = per_cat.where(F.col("items_total") > 0).select(
        "category",
        "freight_total",
        "items_total",
        X.exact_ratio("freight_total", "items_total", 4).alias("freight_to_items_ratio"),
    )
    return out.orderBy(F.col("freight_to_items_ratio").desc_nulls_first(), F.col("category").asc()).limit(limit)


def freight_ratio_rel(src: Sources, limit: int = 10) -> DataFrame:
    return _freight_ratio(item_categories(src), "price", limit)


def freight_ratio_star(star: Star, limit: int = 10) -> DataFrame:
    return _freight_ratio(star_item_categories(star), "item_price", limit)


# ---------------------------------------------------------------- Q4


def _seller_state_sla(pairs: DataFrame) -> DataFrame:
    out = pairs.groupBy(F.col("seller_state").alias("seller_uf")).agg(
        X.exact_mean("delivery_days", 2).alias("avg_delivery_days"),
        X.share_true("late_flag", 4).alias("late_rate"),
        F.count(F.lit(1)).alias("order_seller_pairs"),
    )
    return out.orderBy(
        F.col("late_rate").desc_nulls_last(),
        F.col("avg_delivery_days").desc_nulls_last(),
        F.col("seller_uf").asc(),
    )


def seller_state_sla_rel(src: Sources) -> DataFrame:
    pairs = src.items.select("order_id", "seller_id").distinct()
    sellers = src.sellers.select("seller_id", "seller_state").where(F.col("seller_state").isNotNull())
    metrics = Fx.delivery_metrics(src.orders)
    return _seller_state_sla(pairs.join(sellers, "seller_id", "inner").join(metrics, "order_id", "inner"))


def seller_state_sla_star(star: Star) -> DataFrame:
    pairs = star.f_order_item.select("order_id", "seller_key").distinct()
    sellers = star.d_seller.select("seller_key", "seller_state").where(F.col("seller_state").isNotNull())
    metrics = star.f_order.select("order_id", "delivery_days", "late_flag")
    return _seller_state_sla(pairs.join(sellers, "seller_key", "inner").join(metrics, "order_id", "inner"))


# ---------------------------------------------------------------- Q5


def _top_routes(lines: DataFrame, limit: int) -> DataFrame:
    per_order = lines.groupBy("seller_uf", "customer_uf", "order_id").agg(F.sum("_price").alias("_rev"))
    out = per_order.groupBy("seller_uf", "customer_uf").agg(
        X.money_sum("_rev", 22).alias("revenue_items"), F.count(F.lit(1)).alias("orders")
    )
    return out.orderBy(
        F.col("revenue_items").desc_nulls_first(),
        F.col("orders").desc(),
        F.col("seller_uf").asc(),
        F.col("customer_uf").asc(),
    ).limit(limit)


def top_routes_rel(src: Sources, limit: int = 20) -> DataFrame:
    # Reduce the item lines to (order, seller) before joining the dimensions.
    per_pair = src.items.groupBy("order_id", "seller_id").agg(F.sum("price").alias("_price"))
    orders = src.orders.select("order_id", "customer_id")
    customers = src.customers.select("customer_id", F.col("customer_state").alias("customer_uf")).where(
        F.col("customer_uf").isNotNull()
    )
    sellers = src.sellers.select("seller_id", F.col("seller_state").alias("seller_uf")).where(
        F.col("seller_uf").isNotNull()
    )
    lines = (
        per_pair.join(orders, "order_id", "inner")
        .join(customers, "customer_id", "inner")
        .join(sellers, "seller_id", "inner")
    )
    return _top_routes(lines, limit)


def top_routes_star(star: Star, limit: int = 20) -> DataFrame:
    per_pair = star.f_order_item.groupBy("order_id", "seller_key", "customer_key").agg(
        F.sum("item_price").alias("_price")
    )
    customers = star.d_customer.select("customer_key", F.col("customer_state").alias("customer_uf")).where(
        F.col("customer_uf").isNotNull()
    )
    sellers = star.d_seller.select("seller_key", F.col("seller_state").alias("seller_uf")).where(
        F.col("seller_uf").isNotNull()
    )
    lines = per_pair.join(sellers, "seller_key", "inner").join(customers, "customer_key", "inner")
    return _top_routes(lines, limit)


# ---------------------------------------------------------------- Q6


def _seller_share(per_seller: DataFrame, total, limit: int) -> DataFrame:
    out = per_seller.select(
        "seller_id",
        "seller_gmv_items",
        X.exact_percent("seller_gmv_items", total, 4).alias("seller_share_pct"),
    )
    return out.orderBy(F.col("seller_gmv_items").desc_nulls_first(), F.col("seller_id").asc_nulls_last()).limit(
        limit
    )


def seller_share_rel(src: Sources, limit: int = 10) -> DataFrame:
    per_seller = src.items.groupBy("seller_id").agg(X.money_sum("price", 22).alias("seller_gmv_items"))
    total = src.items.select(F.sum("price")).scalar()
    return _seller_share(per_seller, total, limit)


def seller_share_star(star: Star, limit: int = 10) -> DataFrame:
    per_key = star.f_order_item.groupBy("seller_key").agg(X.money_sum("item_price", 22).alias("seller_gmv_items"))
    per_seller = per_key.join(star.d_seller.select("seller_key", "seller_id"), "seller_key", "left")
    total = star.f_order_item.select(F.sum("item_price")).scalar()
    return _seller_share(per_seller, total, limit)


# ---------------------------------------------------------------- Q7


def _review_by_lateness(rows: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("late_flag"), F.lit("late"))
        .when(~F.col("late_flag"), F.lit("on_time"))
        .otherwise(F.lit("unknown"))
    )
    out = rows.groupBy(status.alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"), X.exact_mean("review_score", 4).alias("avg_review_score")
    )
    return out.orderBy("delivery_status")


def review_by_lateness_rel(src: Sources) -> DataFrame:
    latest = Fx.order_latest_review(src.reviews).select("order_id", "review_score")
    metrics = Fx.delivery_metrics(src.orders).select("order_id", "late_flag")
    return _review_by_lateness(latest.join(metrics, "order_id", "inner"))


def review_by_lateness_star(star: Star) -> DataFrame:
    return _review_by_lateness(star.f_order.where(F.col("has_review")).select("late_flag", "review_score"))


# ---------------------------------------------------------------- Q8


def _cancel_rate(triples: DataFrame) -> DataFrame:
    out = triples.groupBy("purchase_month", "category").agg(
        F.count(F.lit(1)).alias("orders_in_category"),
        F.count_if(F.col("order_status") == CANCELED).alias("canceled_orders"),
    )
    out = out.withColumn("cancel_rate", X.exact_ratio("canceled_orders", "orders_in_category", 4))
    return out.orderBy(
        F.col("purchase_month").asc_nulls_last(),
        F.col("cancel_rate").desc_nulls_first(),
        F.col("orders_in_category").desc(),
        F.col("category").asc(),
    )


def cancel_rate_rel(src: Sources) -> DataFrame:
    lines = item_categories(src).select("order_id", "category").distinct()
    orders = src.orders.select(
        "order_id", X.month_start("order_purchase_timestamp").alias("purchase_month"), "order_status"
    )
    return _cancel_rate(lines.join(orders, "order_id", "inner"))


def cancel_rate_star(star: Star) -> DataFrame:
    lines = star_item_categories(star).select("order_id", "purchase_date_key", "order_status", "category").distinct()
    return _cancel_rate(lines.join(_month_of_key(star), "purchase_date_key", "inner"))


# ---------------------------------------------------------------- Q9


def _payment_mix(per_order: DataFrame) -> DataFrame:
    out = per_order.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        X.exact_mean("paid", 2).alias("avg_paid_per_order"),
        X.money_sum("paid", 22).alias("total_paid"),
    )
    return out.orderBy(
        F.col("orders").desc(), F.col("total_paid").desc_nulls_first(), F.col("payment_type").asc()
    )


def payment_mix_rel(src: Sources) -> DataFrame:
    """Over orders with payment rows; all-NULL types resolve to ``mixed``."""
    t = Fx.payment_totals(src.payments)
    label = F.when(F.col("_type_lo").isNotNull() & (F.col("_type_lo") == F.col("_type_hi")), F.col("_type_lo"))
    per_order = t.select(F.coalesce(label, F.lit("mixed")).alias("payment_type"), F.col("_paid").alias("paid"))
    return _payment_mix(per_order)


def payment_mix_star(star: Star) -> DataFrame:
    ptypes = star.d_payment_type.select(
        F.col("payment_type_key").cast("int").alias("primary_payment_type_key"), "payment_type"
    )
    per_order = star.f_order.join(ptypes, "primary_payment_type_key", "inner").select(
        "payment_type", F.col("payment_total").alias("paid")
    )
    return _payment_mix(per_order)


# ---------------------------------------------------------------- Q10


def _state_reviews(rows: DataFrame) -> DataFrame:
    out = rows.groupBy("customer_uf").agg(
        F.count(F.lit(1)).alias("orders"),
        X.exact_ratio(F.count_if(F.col("has_review")), F.count(F.lit(1)), 4).alias("review_rate"),
        X.exact_mean(F.when(F.col("has_review"), F.col("review_score")), 4).alias(
            "avg_review_score_among_reviewed"
        ),
    )
    return out.orderBy(F.col("avg_review_score_among_reviewed").desc_nulls_last(), F.col("customer_uf").asc())


def state_reviews_rel(src: Sources) -> DataFrame:
    customers = src.customers.select("customer_id", F.col("customer_state").alias("customer_uf")).where(
        F.col("customer_uf").isNotNull()
    )
    latest = Fx.order_latest_review(src.reviews).select("order_id", "has_review", "review_score")
    rows = (
        src.orders.select("order_id", "customer_id")
        .join(customers, "customer_id", "inner")
        .join(latest, "order_id", "left")
        .select("customer_uf", F.coalesce("has_review", F.lit(False)).alias("has_review"), "review_score")
    )
    return _state_reviews(rows)


def state_reviews_star(star: Star) -> DataFrame:
    customers = star.d_customer.select("customer_key", F.col("customer_state").alias("customer_uf")).where(
        F.col("customer_uf").isNotNull()
    )
    rows = star.f_order.join(customers, "customer_key", "inner").select("customer_uf", "has_review", "review_score")
    return _state_reviews(rows)


QUESTIONS_REL = {
    "monthly_gmv": monthly_gmv_rel,
    "top_categories": top_categories_rel,
    "freight_ratio": freight_ratio_rel,
    "seller_state_sla": seller_state_sla_rel,
    "top_routes": top_routes_rel,
    "seller_share": seller_share_rel,
    "review_by_lateness": review_by_lateness_rel,
    "cancel_rate": cancel_rate_rel,
    "payment_mix": payment_mix_rel,
    "state_reviews": state_reviews_rel,
}

QUESTIONS_STAR = {
    "monthly_gmv": monthly_gmv_star,
    "top_categories": top_categories_star,
    "freight_ratio": freight_ratio_star,
    "seller_state_sla": seller_state_sla_star,
    "top_routes": top_routes_star,
    "seller_share": seller_share_star,
    "review_by_lateness": review_by_lateness_star,
    "cancel_rate": cancel_rate_star,
    "payment_mix": payment_mix_star,
    "state_reviews": state_reviews_star,
}
