"""What was known, open or valid at a point in time, from the timestamps of orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.operators.ordered import with_previous, with_sums_before
from ordermart.plans import facts as Fx
from ordermart.plans.analytics import CANCELED, UNAVAILABLE, buyer_orders
from ordermart.plans.dimensions import date_bounds
from ordermart.sources.tables import Sources

BACKLOG = ("awaiting_approval", "awaiting_carrier", "in_transit", "overdue_orders")


def daily_order_backlog(src: Sources) -> DataFrame:
    """Unfinished orders at the end of each day of the calendar, by the stage they wait in.

    An order enters and leaves each stage once, so it adds two changes a stage.
    Changes are summed per day before the running totals over the days, and no
    order is ever repeated for the days it stays open.
    """
    status = F.col("order_status")
    orders = src.orders.where(F.coalesce(~status.isin(CANCELED, UNAVAILABLE), F.lit(True)))
    bought, approved, carried, delivered, due = (
        F.to_date(c)
        for c in (
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
    )
    # greatest and least skip NULLs; a stage whose own date is missing is never entered.
    after = lambda day: F.when(day.isNotNull(), F.greatest(bought, day))
    stages = {
        "awaiting_approval": (bought, F.least(approved, carried, delivered)),
        "awaiting_carrier": (after(approved), F.least(carried, delivered)),
        "in_transit": (after(carried), delivered),
        "overdue_orders": (after(F.date_add(due, 1)), delivered),
    }
    spans = F.array(*[F.struct(F.lit(n).alias("stage"), a.alias("enters"), b.alias("leaves")) for n, (a, b) in stages.items()])
    entered = orders.where(bought.isNotNull()).select(F.inline(spans)).where("enters is not null and (leaves is null or enters < leaves)")
    changes = F.array(F.struct(F.col("enters").alias("day"), F.lit(1).alias("n")), F.struct(F.col("leaves").alias("day"), F.lit(-1).alias("n")))
    moved = entered.select("stage", F.inline(changes))
    per_day = moved.groupBy("day").agg(*[F.sum(F.when(F.col("stage") == s, F.col("n"))).alias(s) for s in BACKLOG])

    days = date_bounds(src.orders).select(F.explode(F.sequence("min_date", "max_date")).alias("day"))
    # One row per day of the calendar: the only rows that share a window.
    so_far = lambda c: F.expr(f"coalesce(sum({c}) over (order by day), 0)").cast("bigint")
    totals = days.join(per_day, "day", "left").select("day", *[so_far(c).alias(c) for c in BACKLOG])
    open_orders = (F.col("awaiting_approval") + F.col("awaiting_carrier") + F.col("in_transit")).alias("open_orders")
    return totals.select("day", open_orders, *BACKLOG)


def buyer_address_history(src: Sources) -> DataFrame:
    """One row per buyer and period of consecutive orders to one postal prefix.

    Orders without a found customer, buyer, purchase time or prefix are left out.
    """
    prefixes = src.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
    keys = src.orders.select("order_id", "customer_id")
    orders = buyer_orders(src).select("order_id", "buyer", F.col("order_purchase_timestamp").alias("at"))
    orders = orders.join(keys, "order_id").join(prefixes, "customer_id").where("buyer is not null and zip_code_prefix is not null")
    moves = with_previous(orders.select("buyer", "order_id", "at", "zip_code_prefix"), "buyer", ["at", "order_id"], ["zip_code_prefix"])
    moves = moves.withColumn("moved", (~F.col("zip_code_prefix").eqNullSafe(F.col("prev_zip_code_prefix"))).cast("int"))
    numbered = with_sums_before(moves, "buyer", "at", {"moves": "moved"}, tie="order_id")
    period = (F.col("moves") + F.col("moved")).cast("int").alias("period_no")
    periods = numbered.groupBy("buyer", period).agg(
        F.min("zip_code_prefix").alias("zip_code_prefix"), F.min("at").alias("valid_from"), F.count(F.lit(1)).alias("orders")
    )
    following = periods.select("buyer", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["buyer", "period_no"], "left").select(
        F.col("buyer").alias("customer_unique_id"),
        "period_no",
        "zip_code_prefix",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "orders",
    )


def seller_record_at_purchase(src: Sources) -> DataFrame:
    """For every order and seller, the seller's earlier orders, deliveries and scores known at the purchase.

    Each purchase, delivery and review becomes an event at the moment from which
    it counts; a purchase then sums the events before it.  Nothing that happens
    at that moment or later changes its row.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    late = F.coalesce(X.late_flag(delivered, "order_estimated_delivery_date"), F.lit(False))
    orders = src.orders.where(bought.isNotNull()).select("order_id", bought.alias("bought"), delivered.alias("delivered"), late.alias("late"))
    sold = src.items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct().join(orders, "order_id")
    reviews = Fx.dedup_reviews(src.reviews).where("review_score is not null and review_answer_timestamp is not null")
    scores = sold.join(reviews.select("order_id", "review_score", "review_answer_timestamp"), "order_id")

    def events(rows: DataFrame, at: str, **counts: str) -> DataFrame:
        names = ("purchases", "deliveries", "late_deliveries", "score", "scores")
        order = F.col("order_id") if "purchases" in counts else F.lit(None).cast("string").alias("order_id")
        return rows.select(order, "seller_id", F.expr(at).alias("at"), *[F.expr(counts.get(n, "0")).cast("bigint").alias(n) for n in names])

    parts = [
        events(sold, "bought", purchases="1"),
        events(sold.where("delivered is not null"), "greatest(bought, delivered)", deliveries="1", late_deliveries="int(late)"),
        events(scores, "greatest(bought, review_answer_timestamp)", score="review_score", scores="1"),
    ]
    sums = {"earlier_orders": "purchases", "delivered_orders": "deliveries", "late_orders": "late_deliveries", "_score": "score", "_scores": "scores"}
    known = with_sums_before(reduce(DataFrame.unionByName, parts), "seller_id", "at", sums).where("purchases = 1")
    mean = X.exact_ratio("_score", "_scores", 4).alias("avg_review_score")
    return known.select("order_id", "seller_id", "earlier_orders", "delivered_orders", "late_orders", mean)
