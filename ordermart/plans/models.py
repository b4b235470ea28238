"""Learned scores with Spark MLlib: delivery time, low reviews, review text, buyer segments.

Features are assembled with DataFrame expressions and joins; training and
scoring run as MLlib pipelines, distributed over the same partitions.  Every
model trains on orders (or reviews) before a cut-off date and scores those
on or after it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.functions import text as T
from ordermart.plans import facts as Fx
from ordermart.plans.analytics import rfm_scores
from ordermart.plans.geo import zip_centroids
from ordermart.plans.reviews import trimmed_comment
from ordermart.sources.store import staged
from ordermart.sources.tables import Sources

CUTOFF = _dt.datetime(2023, 3, 1)
SEED = 7


def _split(df: DataFrame, ts: str, cutoff: _dt.datetime = CUTOFF) -> tuple[DataFrame, DataFrame]:
    c = X.wall_clock(cutoff)
    return df.where(F.col(ts) < c), df.where(F.col(ts) >= c)


def _order_item_features(src: Sources) -> DataFrame:
    """Per order: items, revenue, freight, weight and volume of its lines, and its main seller."""
    products = src.products.select(
        "product_id",
        F.coalesce("product_weight_g", F.lit(0)).alias("_w"),
        (
            F.coalesce("product_length_cm", F.lit(0))
            * F.coalesce("product_height_cm", F.lit(0))
            * F.coalesce("product_width_cm", F.lit(0))
        ).alias("_vol"),
    )
    lines = src.items.join(products, "product_id", "left")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("gmv"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("double").alias("freight"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("double").alias("weight"),
        F.coalesce(F.sum("_vol"), F.lit(0)).cast("double").alias("volume"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.min("seller_id").alias("main_seller"),
    )
    return per_order


def _order_features(src: Sources) -> DataFrame:
    """Order-level features known at purchase time, plus route and distance."""
    orders = src.orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_status",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        X.days_between("order_purchase_timestamp", "order_estimated_delivery_date").cast("double").alias("est_days"),
        F.month("order_purchase_timestamp").cast("double").alias("month"),
        X.iso_weekday("order_purchase_timestamp").cast("double").alias("dow"),
    )
    customers = src.customers.select("customer_id", "customer_state", "customer_zip_code_prefix")
    sellers = src.sellers.select(
        F.col("seller_id").alias("main_seller"), "seller_state", "seller_zip_code_prefix"
    )
    cents = zip_centroids(src.geolocation)
    c_pt = cents.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("lat").alias("c_lat"),
                        F.col("lng").alias("c_lng"))
    s_pt = cents.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"), F.col("lat").alias("s_lat"),
                        F.col("lng").alias("s_lng"))
    j = (
        orders.join(_order_item_features(src), "order_id", "left")
        .fillna(0, ["n_items", "gmv", "freight", "weight", "volume", "n_sellers"])
        .join(customers, "customer_id", "left")
        .join(sellers, "main_seller", "left")
        .join(c_pt, "customer_zip_code_prefix", "left")
        .join(s_pt, "seller_zip_code_prefix", "left")
    )
    dist = X.haversine_km("s_lat", "s_lng", "c_lat", "c_lng")
    return j.select(
        "*",
        F.coalesce(dist, F.lit(-1.0)).alias("distance_km"),
        F.concat_ws(">", F.coalesce("seller_state", F.lit("?")), F.coalesce("customer_state", F.lit("?"))).alias(
            "route"
        ),
        F.coalesce("customer_state", F.lit("?")).alias("c_state"),
        F.coalesce("seller_state", F.lit("?")).alias("s_state"),
        F.coalesce("est_days", F.lit(-1.0)).alias("est_days_f"),
    )


NUMERIC_ORDER_FEATURES = ["est_days_f", "month", "dow", "n_items", "gmv", "freight", "weight", "volume",
                          "n_sellers", "distance_km"]


# How many training orders the overall median is worth beside a state's own.
PRIOR_ORDERS = 10
MICROS_PER_DAY = 86_400_000_000


def delivery_days_model(src: Sources) -> DataFrame:
    """Predicted calendar days from purchase to delivery for orders purchased on or after the cut-off.

    Delivery time is driven by where the buyer lives, so the model learns,
    per customer state, the median time from purchase to delivery (in
    fractional days) over the training orders, shrunk towards the overall
    median by a fixed number of orders.  A prediction is the number of
    midnights that median duration crosses from the purchase time of day,
    which is the calendar-day count the target measures.  Training is one
    grouped aggregation with quantile sketches; scoring joins the per-state
    table, which has one row per state.
    """
    orders = src.orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    orders = orders.join(src.items.select("order_id").distinct(), "order_id", "left_semi")
    states = src.customers.select("customer_id", F.coalesce("customer_state", F.lit("?")).alias("state"))
    start = F.col("order_purchase_timestamp")
    bought = X.wall_micros(start)
    day_fraction = F.pmod(bought, F.lit(MICROS_PER_DAY)).cast("double") / MICROS_PER_DAY
    rows = orders.join(states, "customer_id", "left").select(
        "order_id",
        "order_purchase_timestamp",
        F.coalesce("state", F.lit("?")).alias("state"),
        day_fraction.alias("day_fraction"),
        ((X.wall_micros("order_delivered_customer_date") - bought).cast("double") / MICROS_PER_DAY).alias("duration"),
    )
    train, score = _split(rows, "order_purchase_timestamp")
    overall = train.agg(F.percentile_approx("duration", 0.5, 100_000).alias("g_median"))
    per_state = train.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration", 0.5, 100_000).alias("median"),
    )
    g_median = overall.select("g_median").scalar()
    table = per_state.select(
        "state",
        ((F.col("n") * F.col("median") + PRIOR_ORDERS * g_median) / (F.col("n") + PRIOR_ORDERS)).alias("expected"),
    )
    scored = score.join(table, "state", "left").select(
        "order_id", F.floor(F.col("day_fraction") + F.coalesce("expected", g_median)).cast("double").alias(
            "predicted_days"
        )
    )
    return scored


def _review_labels(src: Sources) -> DataFrame:
    latest = Fx.order_latest_review(src.reviews).where(F.col("review_score").isNotNull())
    return latest.select("order_id", F.col("review_score").isin(1, 2).cast("double").alias("label"))


def low_review_classifier(src: Sources) -> DataFrame:
    """Probability that an order's latest review scores 1 or 2, for orders purchased on or after the cut-off."""
    feats = _order_features(src).select(
        "*",
        X.late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("_late"),
        X.days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("_late_days"),
        X.days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("_days"),
    )
    feats = feats.select(
        "*",
        F.coalesce(F.col("_late").cast("double"), F.lit(0.5)).alias("late"),
        F.col("_late").isNull().cast("double").alias("late_unknown"),
        F.coalesce(F.col("_late_days").cast("double"), F.lit(0.0)).alias("late_days"),
        F.coalesce(F.col("_days").cast("double"), F.lit(-1.0)).alias("days"),
        F.coalesce((F.col("order_status") != "delivered").cast("double"), F.lit(1.0)).alias("not_delivered"),
    ).join(_review_labels(src), "order_id", "inner")
    cols = ["late", "late_unknown", "late_days", "days", "not_delivered"] + NUMERIC_ORDER_FEATURES
    # Every feature is filled, so no NULL reaches the solver as NaN.
    feats = feats.fillna(0.0, subset=cols)
    # Scaling, training and scoring each read all features, which are computed once.
    feats = staged(feats.select("order_id", "order_purchase_timestamp", "label", *cols), "features")
    train, score = _split(feats, "order_purchase_timestamp")
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(score)
    return scored.select("order_id", vector_to_array("probability")[1].alias("probability"))


def review_text_sentiment(src: Sources) -> DataFrame:
    """Probability that a review is low (score 1-2) from its comment text, for reviews created on or after the cut-off."""
    loaded = Fx.dedup_reviews(src.reviews)
    text = trimmed_comment("review_comment_message")
    rows = loaded.where(F.col("review_score").isin(1, 2, 4, 5) & (F.char_length(text) > 0)).select(
        "review_id",
        "review_creation_date",
        F.col("review_score").isin(1, 2).cast("double").alias("label"),
        T.words(F.lower(T.fold_accents(text))).alias("tokens"),
    )
    train, score = _split(rows, "review_creation_date")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[tf, idf, lr]).fit(train)
    scored = model.transform(score)
    return scored.select("review_id", vector_to_array("probability")[1].alias("probability"))


SEGMENTS = 4


def buyer_segments(src: Sources, k: int = SEGMENTS) -> DataFrame:
    """k-means segments of buyers on log recency, log frequency and log spend (standardised)."""
    rfm = rfm_scores(src)
    feats = rfm.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.col("monetary").cast("double")).alias("m"),
    )
    assembler = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", k=k, seed=SEED, predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    return model.transform(feats).select(
        "customer_unique_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )
