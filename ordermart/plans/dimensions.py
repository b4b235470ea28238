"""The five dimensions of the star.

Keys are dense integers from 1 assigned in the order of the natural key
(see :mod:`ordermart.operators.keys`), so a rebuild over the same input gives
the same keys.  The calendar is generated from the order timestamps and is
small by construction: one row per day between two bounds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.operators.keys import with_surrogate_key
from ordermart.sources import schemas as S
from ordermart.sources.tables import conform

# Stand-in for a missing timestamp when taking the latest of several.
NULL_DATE_FLOOR = _dt.date(1900, 1, 1)

# Order timestamps whose latest value bounds the calendar.  Shipping limits
# are deliberately not among them.
ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Payment labels that exist even if no payment row carries them.
EXTRA_PAYMENT_LABELS = ("mixed", "not_defined")


def date_bounds(orders: DataFrame) -> DataFrame:
    """One row (min_date, max_date); evaluating it fails when a bound is missing."""
    floor = F.lit(NULL_DATE_FLOOR)
    latest = F.greatest(*[F.coalesce(F.to_date(c), floor) for c in ORDER_TIMESTAMPS])
    agg = orders.agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("min_date"),
        F.max(latest).alias("max_date"),
    )
    missing = F.col("min_date").isNull() | F.col("max_date").isNull()
    guard = F.when(missing, F.raise_error(F.lit("date_bounds: no orders or no purchase timestamp")))
    return agg.select(
        F.coalesce(guard, F.col("min_date")).cast("date").alias("min_date"),
        F.col("max_date").cast("date").alias("max_date"),
    )


def calendar(bounds: DataFrame) -> DataFrame:
    """One row per day from ``min_date`` to ``max_date``, both included."""
    days = bounds.select(F.explode(F.sequence("min_date", "max_date", F.expr("INTERVAL 1 DAY"))).alias("date"))
    dow = X.iso_weekday("date")
    out = days.select(
        X.date_key("date").alias("date_key"),
        F.col("date"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekofyear("date").alias("week_of_year"),
        F.dayofmonth("date").alias("day_of_month"),
        dow.alias("day_of_week"),
        dow.isin(6, 7).alias("is_weekend"),
    )
    return conform(out, S.D_DATE)


def dim_date(orders: DataFrame) -> DataFrame:
    return calendar(date_bounds(orders))


def dim_customer(customers: DataFrame) -> DataFrame:
    cols = S.CUSTOMERS.columns
    return conform(with_surrogate_key(customers.select(*cols), cols, "customer_key"), S.D_CUSTOMER)


def dim_seller(sellers: DataFrame) -> DataFrame:
    cols = S.SELLERS.columns
    return conform(with_surrogate_key(sellers.select(*cols), cols, "seller_key"), S.D_SELLER)


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with their exact-match English category (NULL if untranslated).

    The planner broadcasts the translation list as long as its size allows.
    """
    english = translation.select("product_category_name", "product_category_name_english")
    joined = products.select(*S.PRODUCTS.columns).join(english, on="product_category_name", how="left")
    return conform(with_surrogate_key(joined, S.PRODUCTS.columns, "product_key"), S.D_PRODUCT)


def dim_payment_type(payments: DataFrame) -> DataFrame:
    """Distinct payment types plus the labels ``mixed`` and ``not_defined``, once each."""
    spark = payments.sparkSession
    observed = payments.where(F.col("payment_type").isNotNull()).select("payment_type")
    extra = spark.createDataFrame([(v,) for v in EXTRA_PAYMENT_LABELS], "payment_type string")
    labels = observed.unionByName(extra).distinct()
    keyed = with_surrogate_key(labels, ["payment_type"], "payment_type_key", "smallint")
    return conform(keyed, S.D_PAYMENT_TYPE)
