"""Further analyses of the source layer: growth, buyers, sellers, routes, timing.

Every analysis reduces item lines to one row per order (or per order and
seller) before joining them to orders and dimensions, so joins run on the
smaller side of the grain and hot sellers are pre-aggregated on the map side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.operators.ordered import longest_true_run, with_previous, with_rank_and_running_sum
from ordermart.plans import facts as Fx
from ordermart.plans.questions import item_categories
from ordermart.sources.tables import Sources

# Reference date of the recency and overdue analyses.
DEFAULT_AS_OF = _dt.date(2023, 9, 1)

CANCELED = "canceled"
UNAVAILABLE = "unavailable"
DELIVERED = "delivered"


def buyer_orders(src: Sources) -> DataFrame:
    """Orders with a found customer and a purchase time, tagged with the buyer (customer_unique_id)."""
    orders = src.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    buyers = src.customers.select("customer_id", F.col("customer_unique_id").alias("buyer"))
    return orders.join(buyers, "customer_id", "inner")


def _item_revenue_per_order(src: Sources) -> DataFrame:
    return src.items.groupBy("order_id").agg(F.sum("price").alias("_gmv"))


# ---------------------------------------------------------------- revenue over time


def monthly_gmv_growth(src: Sources) -> DataFrame:
    """Item revenue per purchase month, the previous calendar month's revenue and the growth in percent."""
    orders = src.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", X.month_start("order_purchase_timestamp").alias("purchase_month")
    )
    monthly = (
        orders.join(_item_revenue_per_order(src), "order_id", "inner")
        .groupBy("purchase_month")
        .agg(X.money_sum("_gmv", 22).alias("gmv_items"))
    )
    prev = monthly.select(
        F.add_months("purchase_month", 1).alias("purchase_month"), F.col("gmv_items").alias("prev_gmv_items")
    )
    joined = monthly.join(prev, "purchase_month", "left")
    growth = X.exact_percent(F.col("gmv_items") - F.col("prev_gmv_items"), "prev_gmv_items", 2)
    return joined.select("purchase_month", "gmv_items", "prev_gmv_items", growth.alias("growth_pct"))


def purchase_hour_heatmap(src: Sources) -> DataFrame:
    """Orders and item revenue by ISO weekday and hour of purchase (wall-clock values)."""
    orders = src.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        X.iso_weekday("order_purchase_timestamp").alias("iso_weekday"),
        F.hour("order_purchase_timestamp").cast("int").alias("hour"),
    )
    j = orders.join(_item_revenue_per_order(src), "order_id", "left")
    return j.groupBy("iso_weekday", "hour").agg(
        F.count(F.lit(1)).alias("orders"), X.money_sum0("_gmv", 22).alias("gmv_items")
    )


def gmv_rollup_state_category(src: Sources) -> DataFrame:
    """Item revenue and distinct orders per (customer state, category), per state, and in total."""
    lines = item_categories(src).groupBy("order_id", "category").agg(F.sum("price").alias("_gmv"))
    orders = src.orders.select("order_id", "customer_id")
    states = src.customers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull())
    base = lines.join(orders, "order_id", "inner").join(states, "customer_id", "inner")
    rolled = base.rollup("customer_state", "category").agg(
        F.grouping_id().alias("_gid"),
        X.money_sum("_gmv", 22).alias("gmv_items"),
        F.count_distinct("order_id").alias("orders"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("state_category"))
        .when(F.col("_gid") == 1, F.lit("state"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "customer_state", "category", "gmv_items", "orders")


# ---------------------------------------------------------------- buyers


def buyer_cohort_retention(src: Sources) -> DataFrame:
    """Distinct buyers of each first-purchase cohort ordering 0, 1, 2... months later."""
    active = buyer_orders(src).select("buyer", X.month_start("order_purchase_timestamp").alias("m")).distinct()
    first = active.groupBy("buyer").agg(F.min("m").alias("cohort_month"))
    months = (F.year("m") - F.year("cohort_month")) * 12 + F.month("m") - F.month("cohort_month")
    return (
        active.join(first, "buyer", "inner")
        .groupBy("cohort_month", months.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )


def new_vs_returning_buyers(src: Sources) -> DataFrame:
    """Per purchase month: buyers, buyers ordering for the first time, and returning buyers."""
    active = buyer_orders(src).select("buyer", X.month_start("order_purchase_timestamp").alias("purchase_month"))
    active = active.distinct()
    first = active.groupBy("buyer").agg(F.min("purchase_month").alias("_first"))
    per_month = active.join(first, "buyer", "inner").groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("purchase_month") == F.col("_first")).alias("new_buyers")
    )
    return per_month.select(
        "purchase_month", "buyers", "new_buyers", (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers")
    )


def rfm_scores(src: Sources, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of every buyer as of ``as_of``."""
    orders = buyer_orders(src).join(_item_revenue_per_order(src), "order_id", "left")
    per_buyer = orders.groupBy(F.col("buyer").alias("customer_unique_id")).agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("last_purchase_date"),
        F.count_distinct("order_id").alias("frequency"),
        X.money_sum0("_gmv", 22).alias("monetary"),
    )
    return per_buyer.select(
        "customer_unique_id",
        "last_purchase_date",
        F.datediff(F.lit(as_of), "last_purchase_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


# ---------------------------------------------------------------- sellers


def seller_gmv_pareto(src: Sources) -> DataFrame:
    """Sellers ranked by item revenue with the cumulative share of all revenue they reach."""
    per_seller = (
        src.items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(X.money_sum0("price", 22).alias("seller_gmv"))
    )
    total = per_seller.select(F.sum("seller_gmv")).scalar()
    ranked = with_rank_and_running_sum(
        per_seller, [F.col("seller_gmv").desc(), F.col("seller_id").asc()], "seller_gmv", "gmv_rank", "_run"
    )
    return ranked.select(
        "seller_id", "seller_gmv", "gmv_rank", X.exact_percent("_run", total, 4).alias("cumulative_share_pct")
    )


def seller_rank_by_state(src: Sources, top: int = 5) -> DataFrame:
    """Top sellers by item revenue within each seller state; ties share a rank."""
    sellers = src.sellers.select("seller_id", "seller_state").where(F.col("seller_state").isNotNull())
    per_seller = (
        src.items.groupBy("seller_id")
        .agg(X.money_sum0("price", 22).alias("seller_gmv"))
        .join(sellers, "seller_id", "inner")
    )
    w = Window.partitionBy("seller_state").orderBy(F.col("seller_gmv").desc())
    ranked = per_seller.withColumn("state_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("state_rank") <= top).select("seller_state", "seller_id", "seller_gmv", "state_rank")


def seller_scorecard(src: Sources) -> DataFrame:
    """Per seller: orders, items, revenue, freight, late rate and mean latest review score."""
    per_pair = src.items.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_gmv"),
        F.sum("freight_value").alias("_freight"),
    )
    orders = Fx.delivery_metrics(src.orders).select("order_id", "late_flag", F.lit(True).alias("_found"))
    reviews = Fx.order_latest_review(src.reviews).select("order_id", "review_score")
    j = per_pair.join(orders, "order_id", "left").join(reviews, "order_id", "left")
    found_late = F.when(F.col("_found"), F.col("late_flag"))
    found_score = F.when(F.col("_found"), F.col("review_score"))
    per_seller = j.groupBy("seller_id").agg(
        F.count_if(F.col("_found")).alias("orders"),
        F.sum("_items").alias("items"),
        X.money_sum0("_gmv", 22).alias("gmv"),
        X.money_sum0("_freight", 22).alias("freight"),
        X.share_true(found_late, 4).alias("late_rate"),
        X.exact_mean(found_score, 4).alias("avg_review_score"),
    )
    out = src.sellers.select("seller_id").join(per_seller, "seller_id", "left")
    return out.select(
        "seller_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("gmv", F.lit(0)).cast("decimal(22,2)").alias("gmv"),
        F.coalesce("freight", F.lit(0)).cast("decimal(22,2)").alias("freight"),
        "late_rate",
        "avg_review_score",
    )


def shipping_limit_compliance(src: Sources) -> DataFrame:
    """Per seller: item lines checked and the share handed to the carrier after their shipping limit."""
    items = src.items.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull()).select(
        "order_id", "seller_id", "shipping_limit_date"
    )
    carrier = src.orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    j = items.join(carrier, "order_id", "inner")
    per_seller = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items_checked"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("items_late"),
    )
    return per_seller.withColumn("breach_rate", X.exact_ratio("items_late", "items_checked", 4))


# ---------------------------------------------------------------- routes


def _pairs_with_states(src: Sources) -> DataFrame:
    """Distinct (order, seller) pairs with their freight, order metrics and both states (non-NULL)."""
    per_pair = src.items.groupBy("order_id", "seller_id").agg(F.sum("freight_value").alias("_freight"))
    orders = src.orders.select(
        "order_id",
        "customer_id",
        X.days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        X.late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("late_flag"),
    )
    customers = src.customers.select("customer_id", "customer_state").where(F.col("customer_state").isNotNull())
    sellers = src.sellers.select("seller_id", "seller_state").where(F.col("seller_state").isNotNull())
    return (
        per_pair.join(sellers, "seller_id", "inner")
        .join(orders, "order_id", "inner")
        .join(customers, "customer_id", "inner")
    )


def route_delivery_matrix(src: Sources) -> DataFrame:
    """Delivery time, late rate and freight per seller-state to customer-state route."""
    return _pairs_with_states(src).groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("pairs"),
        X.exact_mean("delivery_days", 2).alias("avg_delivery_days"),
        X.share_true("late_flag", 4).alias("late_rate"),
        X.money_sum("_freight", 22).alias("freight"),
    )


# ---------------------------------------------------------------- orders


def order_timeline_anomalies(src: Sources) -> DataFrame:
    """(order_id, rule) for every order and timestamp rule that fires; one pass over the orders."""
    o = {c: F.col(c) for c in src.orders.columns}
    rules = [
        ("approved_before_purchase", o["order_approved_at"] < o["order_purchase_timestamp"]),
        ("carrier_before_approval", o["order_delivered_carrier_date"] < o["order_approved_at"]),
        ("delivered_before_purchase", o["order_delivered_customer_date"] < o["order_purchase_timestamp"]),
        (
            "delivered_without_carrier",
            o["order_delivered_customer_date"].isNotNull() & o["order_delivered_carrier_date"].isNull(),
        ),
        (
            "delivered_status_without_date",
            (o["order_status"] == DELIVERED) & o["order_delivered_customer_date"].isNull(),
        ),
    ]
    fired = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        src.orders.select("order_id", F.explode(F.filter(fired, lambda r: r.isNotNull())).alias("rule"))
    )


def payment_item_mismatch(src: Sources) -> DataFrame:
    """Orders whose paid total differs from items plus freight, with the difference."""
    items = src.items.groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("_items")
    )
    pays = src.payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    j = src.orders.select("order_id").join(items, "order_id", "left").join(pays, "order_id", "left")
    out = j.select(
        "order_id",
        F.coalesce("_items", F.lit(0)).cast("decimal(22,2)").alias("items_total"),
        F.coalesce("_paid", F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
    )
    return out.where(F.col("paid_total") != F.col("items_total")).withColumn(
        "difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(22,2)")
    )


def open_overdue_orders(src: Sources, as_of: _dt.datetime = _dt.datetime(2023, 9, 1)) -> DataFrame:
    """Undelivered, not cancelled or unavailable orders whose estimated delivery date is before ``as_of``."""
    cutoff = X.wall_clock(as_of)
    open_orders = src.orders.where(
        F.col("order_delivered_customer_date").isNull()
        & ~F.col("order_status").isin(CANCELED, UNAVAILABLE)
        & F.col("order_estimated_delivery_date").isNotNull()
        & (F.col("order_estimated_delivery_date") < cutoff)
    )
    states = src.customers.select("customer_id", "customer_state")
    j = open_orders.join(states, "customer_id", "left")
    return j.select(
        "order_id",
        "order_status",
        "customer_state",
        F.datediff(F.to_date(cutoff), F.to_date("order_estimated_delivery_date")).cast("int").alias("days_overdue"),
    )


def installment_profile(src: Sources) -> DataFrame:
    """Per payment type: payments, share spread over several instalments, mean instalments, amount paid."""
    p = src.payments.where(F.col("payment_type").isNotNull() & F.col("payment_installments").isNotNull())
    return p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        X.exact_ratio(F.count_if(F.col("payment_installments") > 1), F.count(F.lit(1)), 4).alias(
            "installment_share"
        ),
        X.exact_mean("payment_installments", 2).alias("avg_installments"),
        X.money_sum("payment_value", 22).alias("paid"),
    )


def category_translation_coverage(src: Sources) -> DataFrame:
    """Product categories without an exact translation, with their products, item lines and revenue."""
    untranslated = src.products.where(F.col("product_category_name").isNotNull()).join(
        src.translation.select("product_category_name"), "product_category_name", "left_anti"
    )
    products = untranslated.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    per_product = src.items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_gmv")
    )
    lines = (
        untranslated.select("product_id", "product_category_name")
        .join(per_product, "product_id", "inner")
        .groupBy("product_category_name")
        .agg(F.sum("_items").alias("items"), F.sum("_gmv").alias("gmv_items"))
    )
    out = products.join(lines, "product_category_name", "left")
    return out.select(
        "product_category_name",
        "products",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("gmv_items", F.lit(0)).cast("decimal(22,2)").alias("gmv_items"),
    )


# ---------------------------------------------------------------- trends and intervals


def category_monthly_trend(src: Sources) -> DataFrame:
    """Item revenue per category and purchase month, the previous month's and the three-month moving average.

    The moving average covers the month and the two calendar months before
    it; months without revenue count as zero.  The window runs over at most
    one row per category and month, after the items are aggregated.
    """
    orders = src.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", X.month_start("order_purchase_timestamp").alias("purchase_month")
    )
    per_month = (
        item_categories(src)
        .join(orders, "order_id", "inner")
        .groupBy("category", "purchase_month")
        .agg(X.money_sum0("price", 22).alias("gmv_items"))
        .withColumn("_m", F.year("purchase_month") * 12 + F.month("purchase_month"))
    )
    w = Window.partitionBy("category").orderBy("_m")
    prev = F.sum("gmv_items").over(w.rangeBetween(-1, -1))
    last3 = F.sum("gmv_items").over(w.rangeBetween(-2, 0))
    return per_month.select(
        "category",
        "purchase_month",
        "gmv_items",
        prev.cast("decimal(22,2)").alias("prev_month_gmv"),
        X.exact_ratio(last3, F.lit(3), 2).cast("decimal(22,2)").alias("moving_avg_3m"),
    )


def buyer_repeat_interval(src: Sources) -> DataFrame:
    """Per purchase month: repeat orders and the days since each buyer's previous order."""
    orders = buyer_orders(src).where("buyer is not null").select("buyer", "order_purchase_timestamp", "order_id")
    with_prev = with_previous(orders, "buyer", ["order_purchase_timestamp", "order_id"], ["order_purchase_timestamp"])
    repeats = with_prev.where(F.col("prev_order_purchase_timestamp").isNotNull()).select(
        X.month_start("order_purchase_timestamp").alias("purchase_month"),
        X.days_between("prev_order_purchase_timestamp", "order_purchase_timestamp").alias("gap"),
    )
    return repeats.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("repeat_orders"),
        X.exact_mean("gap", 2).alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def seller_late_streaks(src: Sources) -> DataFrame:
    """Per seller: orders with a known outcome, late ones, and the longest run of consecutive late orders.

    A seller's orders are the distinct orders of its item lines whose purchase
    time and late flag are known, in purchase order (ties by order_id).  The
    run is found with range partitions, so the seller holding a large share of
    the lines is spread over several tasks.
    """
    pairs = src.items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    orders = src.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "order_purchase_timestamp",
        X.late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("late"),
    ).where(F.col("late").isNotNull())
    runs = longest_true_run(
        pairs.join(orders, "order_id", "inner"), "seller_id", ["order_purchase_timestamp", "order_id"], "late"
    )
    return runs.select(
        "seller_id",
        F.col("rows").alias("orders"),
        F.col("trues").alias("late_orders"),
        F.col("longest_run").cast("int").alias("longest_late_streak"),
    )
