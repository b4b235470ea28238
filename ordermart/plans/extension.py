"""Bringing a star up to date with a later delivery.

Surrogate keys already given stay: known rows keep theirs, and only new ones are
numbered, from the last key on.  Facts are recomputed for the orders that the
delivery can change and compared with the stored ones; only the months that hold a
changed order are written again.  The same delivery once more changes nothing.

The delivery is taken to be much smaller than what is stored, so rows are picked by its
keys before they are shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.keys import with_surrogate_key
from ordermart.operators.matching import matching
from ordermart.operators.quality import ConstraintViolation
from ordermart.plans import dimensions as D
from ordermart.plans import pipelines as P
from ordermart.plans import star_rules as R
from ordermart.plans.facts import Dimensions
from ordermart.plans.star import Star, star_from_dimensions
from ordermart.plans.storage import of_months, replace_months
from ordermart.sources import schemas as S
from ordermart.sources import store
from ordermart.sources.store import staged
from ordermart.sources.tables import Sources, conform

log = logging.getLogger(__name__)


def _row_sum(df: DataFrame) -> Column:
    """A sum over rows that tells apart different values, and NULLs in different columns."""
    columns = sorted(df.columns)
    return F.sum(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)"))


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    one, other = (df.agg(F.count("*"), _row_sum(df)).first() for df in (a, b))
    return one == other


def extended_dimension(current: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """The dimension ``current`` with the delivered ``rows`` in it.

    Rows that it has already are replaced and keep their keys; new ones continue its numbering.
    """
    spec = S.STAR_SPECS[name]
    key, natural = spec.key[0], R.natural_key(name)
    columns = [c for c in spec.columns if c != key]
    keys = matching(current.select(natural, key), rows, natural)
    found = rows.select(*columns).join(keys, natural, "left")
    known = staged(found.where(F.col(key).isNotNull()), "known")
    last = current.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).first()[0]
    new = with_surrogate_key(found.where(F.col(key).isNull()).select(*columns), [natural, *[c for c in columns if c != natural]], key)
    kept = current.join(known.select(key), key, "left_anti")
    return conform(kept.unionByName(known).unionByName(new.withColumn(key, F.col(key) + last)), spec)


def _extended_dimensions(src: Sources, delivered: Sources, star: Star) -> Iterator[tuple[str, DataFrame]]:
    """Every dimension as it must be after the delivery."""
    english = src.translation.select("product_category_name", "product_category_name_english")
    translated = lambda products: products.join(english, "product_category_name", "left")
    types = delivered.payments.select("payment_type").where("payment_type is not null").distinct()
    yield "d_date", conform(D.dim_date(src.orders), S.D_DATE)
    yield "d_customer", extended_dimension(star.d_customer, matching(src.customers, delivered.customers, "customer_id"), "d_customer")
    yield "d_seller", extended_dimension(star.d_seller, matching(src.sellers, delivered.sellers, "seller_id"), "d_seller")
    # A translation may arrive after its products.
    products = translated(star.d_product.drop("product_category_name_english"))
    yield "d_product", extended_dimension(products, translated(matching(src.products, delivered.products, "product_id")), "d_product")
    yield "d_payment_type", extended_dimension(star.d_payment_type, types, "d_payment_type")


def _added(dims: Dimensions, star: Star, name: str) -> DataFrame:
    """The rows that a dimension did not have before: their keys follow its last one."""
    key = S.STAR_SPECS[name].key[0]
    last = getattr(star, name).select(F.coalesce(F.max(key), F.lit(0))).scalar()
    return getattr(dims, name).where(F.col(key) > last)


def touched_orders(src: Sources, delivered: Sources, star: Star, dims: Dimensions) -> DataFrame:
    """Ids of all orders whose facts the delivery can change.

    These are the orders that its rows belong to; those that a new version of a review
    takes the review from; those that name a customer, seller or product that has only
    now arrived; and those with a date that the calendar has only now reached.
    """
    new_days = dims.d_date.join(star.d_date, "date_key", "left_anti").select("date")
    parts = [df.select("order_id") for df in (delivered.orders, delivered.items, delivered.payments, delivered.reviews)]
    for df, wanted, column in (
        (src.reviews, delivered.reviews, "review_id"),
        (src.orders, _added(dims, star, "d_customer"), "customer_id"),
        (src.items, _added(dims, star, "d_seller"), "seller_id"),
        (src.items, _added(dims, star, "d_product"), "product_id"),
    ):
        parts.append(matching(df.select("order_id", column), wanted, column).select("order_id"))
    for df, column in (
        (src.orders, "order_delivered_customer_date"),
        (src.orders, "order_estimated_delivery_date"),
        (src.items, "shipping_limit_date"),
    ):
        parts.append(df.join(new_days, F.to_date(column) == F.col("date"), "left_semi").select("order_id"))
    return staged(reduce(DataFrame.union, parts).where("order_id is not null").distinct(), "touched")


def _of_orders(src: Sources, orders: DataFrame) -> Sources:
    """The rows that the facts of ``orders`` are made from."""
    own = lambda df: matching(df, orders, "order_id")
    # A review counts for an order only if no later version of it belongs to another.
    versions = matching(src.reviews, own(src.reviews.select("order_id", "review_id")), "review_id")
    return Sources(orders=own(src.orders), items=own(src.items), payments=own(src.payments), reviews=versions)


def _replace_orders(spark: SparkSession, target: str, name: str, touched: DataFrame, facts: DataFrame) -> int:
    """Put ``facts``, all rows of the ``touched`` orders, in place of the stored ones; returns the months written."""
    path = store.current_version(spark, target, name)
    layout = T.StructType([*S.STAR_SPECS[name].schema.fields, T.StructField(P.FACT_MONTH, T.DateType())])
    stored = spark.read.schema(layout).parquet(path)
    facts = facts.select("*", P.fact_month())
    before = matching(stored, touched, "order_id")
    now, then = (df.groupBy("order_id", P.FACT_MONTH).agg(_row_sum(df).alias(n)) for df, n in ((facts, "now"), (before, "then")))
    differs = ~F.col("now").eqNullSafe(F.col("then"))
    changed = staged(now.join(then, ["order_id", P.FACT_MONTH], "full").where(differs).select("order_id", P.FACT_MONTH), "changed")
    months = [r[0] for r in changed.select(P.FACT_MONTH).distinct().collect()]
    if not months:
        return 0
    orders = changed.select("order_id").distinct()
    kept = stored.where(of_months(P.FACT_MONTH, months)).join(orders, "order_id", "left_anti")
    rows = staged(kept.union(facts.join(orders, "order_id", "left_semi").select(*kept.columns)), f"{name}-months")
    replace_months(stored, rows, months, P.FACT_MONTH, "order_id", target, name)
    return len(months)


def extend_star(spark: SparkSession, src: Sources, delivered: Sources, target: str) -> Star:
    """Add a delivery to the star at ``target``; returns the star.

    ``src`` has the source tables with the delivery in them, ``delivered`` its rows
    alone.  The star ends with the rows that a new build over ``src`` would give, and
    with all keys it had.  Broken rules stop the run before anything is changed.  A run
    that was stopped is finished by running it again.
    """
    star = P.read_star(spark, target)
    pending: dict[str, str] = {}
    dims: dict[str, DataFrame] = {}
    try:
        for name, rows in _extended_dimensions(src, delivered, star):
            pending[name] = store.write_pending(rows, target, name)
            dims[name] = spark.read.schema(S.STAR_SPECS[name].schema).parquet(pending[name])
        touched = touched_orders(src, delivered, star, Dimensions(**dims))
        found = star_from_dimensions(_of_orders(src, touched), Dimensions(**dims), staged)
        facts = {name: getattr(found, name) for name in P.FACTS}
        if broken := P.broken_rules(R.violations(dims | facts)):
            raise ConstraintViolation(", ".join(broken))
        changed = [name for name, df in dims.items() if not _same_rows(df, getattr(star, name))]
    except BaseException:
        P.discard_all(spark, pending)
        raise
    for name, path in pending.items():
        store.publish(spark, path) if name in changed else store.discard(spark, path)
    for name, df in facts.items():
        log.info("%s: %d months written", name, _replace_orders(spark, target, name, touched, df))
    return P.read_star(spark, target)
