"""Runnable jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder with one Parquet dataset per source table
(``shop_orders.parquet``, ``order_items.parquet``, ...).  Every job returns
a lazy DataFrame; nothing is collected to the driver.

Star-based jobs share one star per session and data folder: it is built,
checked and written once, and every later star question reads the written
tables.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.keys import add_row_id, with_surrogate_key
from ordermart.plans import analytics as A
from ordermart.plans import approx as AP
from ordermart.plans import baskets as B
from ordermart.plans import checks as C
from ordermart.plans import documents as DOC
from ordermart.plans import forecast as FC
from ordermart.plans import geo as G
from ordermart.plans import history as H
from ordermart.plans import layout as LY
from ordermart.plans import models as M
from ordermart.plans import pipelines as P
from ordermart.plans import reviews as R
from ordermart.plans import storage as ST
from ordermart.plans import summaries as SM
from ordermart.plans import dimensions as D
from ordermart.plans import facts as Fx
from ordermart.plans import questions as Q
from ordermart.plans.star import Star
from ordermart.session import new_work_dir
from ordermart.sources import schemas as S
from ordermart.sources import store
from ordermart.sources.tables import Sources, conform, read_sources, table_path
from ordermart.streaming import feeds as SF

_STAR_LOCK = threading.Lock()
_STARS: dict[tuple[str, str], Star] = {}


def sources(spark: SparkSession, data_dir: str) -> Sources:
    return read_sources(spark, data_dir)


def star(spark: SparkSession, data_dir: str) -> Star:
    """The star over ``data_dir``, written once per session; :func:`drop_star` has it built anew."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _STAR_LOCK:
        cached = _STARS.get(key)
        if cached is not None:
            return cached
        built = P.write_star(spark, read_sources(spark, data_dir), new_work_dir(spark, "star"))
        _STARS[key] = built
        return built


def drop_star(spark: SparkSession, data_dir: str) -> None:
    """Forget the star built for ``data_dir`` in this session, for instance after its tables changed."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    with _STAR_LOCK:
        _STARS.pop(key, None)


# ---------------------------------------------------------------- building blocks


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count, item revenue and freight per order that has item lines."""
    return Fx.item_totals(sources(spark, data_dir).items)


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paid and one payment label (the single type, mixed or not_defined) for every order."""
    s = sources(spark, data_dir)
    return Fx.payment_summary(s.orders, s.payments)


def order_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest review of each reviewed order, after reducing the staged feed to one row per review id."""
    return Fx.order_latest_review(sources(spark, data_dir).reviews)


def order_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days from purchase to delivery and the late flag (dates only) for every order."""
    return Fx.delivery_metrics(sources(spark, data_dir).orders)


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged review feed reduced to one row per review id: latest answer, then latest creation."""
    return Fx.dedup_reviews(sources(spark, data_dir).reviews)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First purchase date and last date over the order timestamps, which the calendar must cover."""
    return D.date_bounds(sources(spark, data_dir).orders)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: one row per day between the date bounds, with ISO week and weekday."""
    return D.dim_date(sources(spark, data_dir).orders)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: every customer row with a dense surrogate key."""
    return D.dim_customer(sources(spark, data_dir).customers)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension: every seller row with a dense surrogate key."""
    return D.dim_seller(sources(spark, data_dir).sellers)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: every product with a dense key and its exact-match English category."""
    s = sources(spark, data_dir)
    return D.dim_product(s.products, s.translation)


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment type dimension: the distinct payment types plus mixed and not_defined, keyed 1..n."""
    return D.dim_payment_type(sources(spark, data_dir).payments)


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact: one row per order with a found customer and a purchase time."""
    return star(spark, data_dir).f_order


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item fact: one row per item line whose order, customer, product and seller are found."""
    return star(spark, data_dir).f_order_item


def fact_order_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-seller fact: one row per order and seller, written beside the star and read back."""
    s = star(spark, data_dir)
    base = new_work_dir(spark, "order_seller")
    store.write_table(Fx.fact_order_seller(s.f_order, s.f_order_item, s.d_seller), base, "f_order_seller")
    return store.read_table(spark, base, "f_order_seller")


def order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order as one nested JSON document with its customer, items, payments and reviews, read back."""
    return DOC.export_order_documents(sources(spark, data_dir), f"{new_work_dir(spark, 'order_documents')}/orders")


# ---------------------------------------------------------------- points in time


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished orders at the end of each day: waiting for approval, for the carrier or for delivery."""
    return H.daily_order_backlog(sources(spark, data_dir))


def buyer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per buyer and period of consecutive orders to one postal prefix."""
    return H.buyer_address_history(sources(spark, data_dir))


def seller_record_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order and seller, the seller's record as known at the moment of purchase."""
    return H.seller_record_at_purchase(sources(spark, data_dir))


# ---------------------------------------------------------------- questions, source layer


def monthly_gmv_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with item lines and their item revenue per purchase month, from the source tables."""
    return Q.monthly_gmv_rel(sources(spark, data_dir))


def top_categories_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories by item revenue with orders and revenue per order, from the source tables."""
    return Q.top_categories_rel(sources(spark, data_dir))


def freight_ratio_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories by total freight over total item price, from the source tables."""
    return Q.freight_ratio_rel(sources(spark, data_dir))


def seller_state_sla_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days and late rate per seller state over order-seller pairs, from the source tables."""
    return Q.seller_state_sla_rel(sources(spark, data_dir))


def top_routes_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty seller-state to customer-state routes by item revenue, from the source tables."""
    return Q.top_routes_rel(sources(spark, data_dir))


def seller_share_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sellers by item revenue with each one's share of all revenue, from the source tables."""
    return Q.seller_share_rel(sources(spark, data_dir))


def review_by_lateness_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed orders and mean latest score for late, on-time and unknown deliveries, from the source tables."""
    return Q.review_by_lateness_rel(sources(spark, data_dir))


def cancel_rate_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled orders per purchase month and category, from the source tables."""
    return Q.cancel_rate_rel(sources(spark, data_dir))


def payment_mix_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean and total paid per resolved payment type over orders with payments, from the source tables."""
    return Q.payment_mix_rel(sources(spark, data_dir))


def state_reviews_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: orders, share reviewed and mean latest score, from the source tables."""
    return Q.state_reviews_rel(sources(spark, data_dir))


# ---------------------------------------------------------------- questions, star


def monthly_gmv_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders (empty ones included) and item revenue per purchase month, from the order fact."""
    return Q.monthly_gmv_star(star(spark, data_dir))


def top_categories_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories by item revenue with orders and revenue per order, from the item fact."""
    return Q.top_categories_star(star(spark, data_dir))


def freight_ratio_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories by freight over item price, from the item fact."""
    return Q.freight_ratio_star(star(spark, data_dir))


def seller_state_sla_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delivery days and late rate per seller state, from the two facts."""
    return Q.seller_state_sla_star(star(spark, data_dir))


def top_routes_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty seller-state to customer-state routes by item revenue, from the item fact."""
    return Q.top_routes_star(star(spark, data_dir))


def seller_share_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sellers by item revenue with each one's share, from the item fact."""
    return Q.seller_share_star(star(spark, data_dir))


def review_by_lateness_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed orders and mean latest score by delivery outcome, from the order fact."""
    return Q.review_by_lateness_star(star(spark, data_dir))


def cancel_rate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled orders per purchase month and category, from the item fact."""
    return Q.cancel_rate_star(star(spark, data_dir))


def payment_mix_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean and total paid per payment label over every order, from the order fact."""
    return Q.payment_mix_star(star(spark, data_dir))


def state_reviews_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: orders, share reviewed and mean latest score, from the order fact."""
    return Q.state_reviews_star(star(spark, data_dir))


# ---------------------------------------------------------------- checks and reconciliation


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by two or more rows in the tables whose keys must be unique."""
    return C.unique_key_violations(sources(spark, data_dir).by_name())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL child keys that name no parent row, per reference."""
    return C.foreign_key_violations(sources(spark, data_dir).by_name())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required key columns that hold NULLs, with how many."""
    return C.not_null_violations(sources(spark, data_dir).by_name())


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding values outside their domain (state codes over two characters, scores outside 1..5)."""
    return C.domain_violations(sources(spark, data_dir).by_name())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the nine source tables, by table name."""
    return C.table_row_counts(spark, sources(spark, data_dir).by_name())


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and item counts of the sources against the facts built from them."""
    return C.reconcile_counts(sources(spark, data_dir), star(spark, data_dir))


def reconcile_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue and payment totals of the order fact against the sources."""
    return C.reconcile_sums(sources(spark, data_dir), star(spark, data_dir))


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All count and sum reconciliations with their delta; warns on every non-zero delta, never fails."""
    return C.reconcile_report(sources(spark, data_dir), star(spark, data_dir))


def audit_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the required dimension keys of both facts."""
    return C.audit_null_keys(star(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense keys 1..n for the distinct buyers (customer_unique_id)."""
    buyers = sources(spark, data_dir).customers.select("customer_unique_id").where(
        F.col("customer_unique_id").isNotNull()
    ).distinct()
    return with_surrogate_key(buyers, ["customer_unique_id"], "buyer_key").select("customer_unique_id", "buyer_key")


def load_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geolocation feed row with a generated id; repeated rows kept."""
    feed = sources(spark, data_dir).geolocation
    return conform(add_row_id(feed.select(*S.GEOLOCATION.feed_columns), "geolocation_id"), S.GEOLOCATION)


# ---------------------------------------------------------------- further analyses


def monthly_gmv_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue per purchase month with the previous month's revenue and the growth in percent."""
    return A.monthly_gmv_growth(sources(spark, data_dir))


def purchase_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and item revenue by ISO weekday and hour of purchase."""
    return A.purchase_hour_heatmap(sources(spark, data_dir))


def gmv_rollup_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue and distinct orders per customer state and category, with state subtotals and a total."""
    return A.gmv_rollup_state_category(sources(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers of each first-purchase cohort ordering again 0, 1, 2... months later."""
    return A.buyer_cohort_retention(sources(spark, data_dir))


def new_vs_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: buyers, first-time buyers and returning buyers."""
    return A.new_vs_returning_buyers(sources(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every buyer as of 2023-09-01."""
    return A.rfm_scores(sources(spark, data_dir))


def seller_gmv_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers ranked by item revenue with the cumulative share of all revenue they reach."""
    return A.seller_gmv_pareto(sources(spark, data_dir))


def seller_rank_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five sellers by item revenue within each seller state; ties share a rank."""
    return A.seller_rank_by_state(sources(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: orders, items, revenue, freight, late rate and mean latest review score."""
    return A.seller_scorecard(sources(spark, data_dir))


def shipping_limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: item lines checked and the share handed to the carrier after the shipping limit."""
    return A.shipping_limit_compliance(sources(spark, data_dir))


def route_delivery_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery time, late rate and freight for every seller-state to customer-state route."""
    return A.route_delivery_matrix(sources(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue per category and month with the previous month and a three-month moving average."""
    return A.category_monthly_trend(sources(spark, data_dir))


def buyer_repeat_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: repeat orders and the days since each buyer's previous order."""
    return A.buyer_repeat_interval(sources(spark, data_dir))


def seller_late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: orders with a known outcome, late ones and the longest run of consecutive late orders."""
    return A.seller_late_streaks(sources(spark, data_dir))


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose timestamps contradict each other, one row per order and rule."""
    return A.order_timeline_anomalies(sources(spark, data_dir))


def payment_item_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose paid total differs from items plus freight, with the difference."""
    return A.payment_item_mismatch(sources(spark, data_dir))


def open_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undelivered, not cancelled orders whose estimated delivery date is before 2023-09-01."""
    return A.open_overdue_orders(sources(spark, data_dir))


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type: payments, share spread over instalments, mean instalments and amount paid."""
    return A.installment_profile(sources(spark, data_dir))


def category_translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories without an English translation, with their products, item lines and revenue."""
    return A.category_translation_coverage(sources(spark, data_dir))


def review_comment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review score: reviews, share with a comment and mean comment length."""
    return R.review_comment_stats(sources(spark, data_dir))


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of review comments by low and high score band, folded for case and accents."""
    return R.review_word_counts(sources(spark, data_dir))


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review month: answered reviews, mean and longest answer time in hours."""
    return R.review_response_time(sources(spark, data_dir))


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per postal prefix: the mean of its distinct in-range geolocation points."""
    return G.zip_centroids(sources(spark, data_dir).geolocation)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each city that differ only in case, accents or spacing, with the most used one."""
    return G.city_spelling_variants(sources(spark, data_dir).geolocation)


def seller_customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance between seller and customer for every order-seller pair."""
    return G.seller_customer_distance(sources(spark, data_dir))


def freight_per_km_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight paid per kilometre on each seller-state to customer-state route."""
    return G.freight_per_km_by_route(sources(spark, data_dir))


# ---------------------------------------------------------------- approximate aggregates


def approx_buyers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers per purchase month (HyperLogLog, 1% relative error)."""
    return AP.approx_buyers_per_month(sources(spark, data_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    return AP.approx_delivery_quantiles(sources(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of item price per category."""
    return AP.approx_price_quantiles(sources(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least half a percent of all item lines, with their line counts."""
    return AP.heavy_hitter_products(sources(spark, data_dir))


# ---------------------------------------------------------------- writing tables and whole jobs
#
# These jobs write below a new folder of the session's shared work folder
# (``spark.checkpoint.dir``) and return what they wrote, read back.


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table with the item lines and return it read back."""
    return ST.replace_table(sources(spark, data_dir).items, new_work_dir(spark, "overwrite_table"), "order_items")


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item lines partitioned by purchase month, sorted by order_id; return them read back."""
    s = sources(spark, data_dir)
    return ST.write_clustered_items(s.items, s.orders, new_work_dir(spark, "clustered_write"))


def distinct_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and buyers at every level of month, state and category, from stored sketches."""
    stored = ST.replace_table(SM.order_sets(sources(spark, data_dir)), new_work_dir(spark, "order_sets"), "order_sets")
    return SM.distinct_counts(stored)


def profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics of the item lines per purchase month and for all, from stored profiles."""
    target = new_work_dir(spark, "profiles")
    SM.store_profiles(clustered_write(spark, data_dir), target)
    return SM.read_profiles(spark, target)


def fact_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both facts written for quick lookups by several keys; returns the item fact with the sources' ids."""
    built = star(spark, data_dir)
    facts = LY.write_lookup_layout(spark, built, new_work_dir(spark, "lookup_layout"))
    return LY.item_lookups(facts["f_order_item"], built)


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column statistics of the item lines, stored with a written copy of the table."""
    base = new_work_dir(spark, "table_stats")
    ST.replace_table(sources(spark, data_dir).items, base, "order_items")
    return ST.store_table_stats(spark, base, "order_items")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star from the source tables; returns the reconciliation report."""
    return P.build_star(spark, sources(spark, data_dir), new_work_dir(spark, "star"))


def answer_all_questions(spark: SparkSession, data_dir: str, layer: str = "rel") -> DataFrame:
    """Answer the ten questions on the chosen layer (``rel`` or ``star``) and write every result set."""
    chosen = star(spark, data_dir) if layer == "star" else sources(spark, data_dir)
    return P.answer_all_questions(spark, chosen, new_work_dir(spark, f"answers_{layer}"))


# ---------------------------------------------------------------- streams
#
# Each job reads the given table as a file stream, runs until the feed is
# drained (``availableNow``), and returns the table the stream maintains.
# Checkpoint and output go to a new folder of the shared work folder.


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = new_work_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def ingest_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed ingested as a stream into an order table, each order once."""
    target, ck = _stream_dirs(spark, "ingest_orders")
    return SF.ingest_orders(spark, table_path(data_dir, "shop_orders"), target, ck)


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and delivered orders per purchase day, maintained from the order feed as a stream."""
    target, ck = _stream_dirs(spark, "daily_orders")
    return SF.daily_orders(spark, table_path(data_dir, "shop_orders"), target, ck)


def stream_weekly_seller_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue per seller and purchase week, from item lines streamed and joined to their orders."""
    target, ck = _stream_dirs(spark, "weekly_seller_gmv")
    orders = sources(spark, data_dir).orders
    return SF.weekly_seller_gmv(spark, table_path(data_dir, "order_items"), orders, target, ck)


def stream_review_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each review, maintained while the staged review feed streams in."""
    target, ck = _stream_dirs(spark, "review_latest")
    return SF.review_latest(spark, table_path(data_dir, "order_reviews"), target, ck)


def incremental_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order measures kept current as items, payments and reviews stream in, for every order."""
    base, ck = _stream_dirs(spark, "order_measures")
    feeds = {
        "items": table_path(data_dir, "order_items"),
        "payments": table_path(data_dir, "order_payments"),
        "reviews": table_path(data_dir, "order_reviews"),
    }
    SF.incremental_order_measures(spark, feeds, base, ck)
    return SF.read_order_measures(spark, base, sources(spark, data_dir).orders)


# ---------------------------------------------------------------- baskets


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories bought together in one order, with how many orders hold both."""
    return B.category_cooccurrence(sources(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category set contained in at least max(2, 0.1% of) baskets, with its count."""
    return B.frequent_category_sets(sources(spark, data_dir))


# ---------------------------------------------------------------- learned scores


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delivery days for orders purchased from 2023-03-01, learned from earlier orders."""
    return M.delivery_days_model(sources(spark, data_dir))


def low_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that an order's latest review scores 1 or 2, for orders purchased from 2023-03-01."""
    return M.low_review_classifier(sources(spark, data_dir))


def review_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a review is low from its comment text alone, for reviews created from 2023-03-01."""
    return M.review_text_sentiment(sources(spark, data_dir))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers clustered into segments by recency, frequency and spend."""
    return M.buyer_segments(sources(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that each customer state will place in each of the thirteen weeks from 2023-05-29."""
    return FC.demand_forecast(sources(spark, data_dir), dt.date(2023, 5, 29), 13)
