"""Constraint checks and reconciliation bound to the order tables.

The generic checks live in :mod:`ordermart.operators.quality`; this module
names the keys, required columns, domains and references of the source
layer, and the reconciliations between the source layer and the star.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import quality as V
from ordermart.plans.star import Star
from ordermart.sources import schemas as S
from ordermart.sources.tables import Sources

# Tables whose keys must be unique, in report order, with the review feed as staged.
UNIQUE_KEY_TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customers",
    "sellers",
    "products",
    "category_translation",
)

# Required columns per table (the key columns).
REQUIRED = {name: list(S.SOURCE_SPECS[name].required) for name in UNIQUE_KEY_TABLES}

# Columns with a bounded text length or value range.
MAX_LENGTH_COLUMNS = (
    ("customers", "customer_state", 2),
    ("sellers", "seller_state", 2),
    ("geolocation", "geolocation_state", 2),
)
VALUE_RANGE_COLUMNS = (("order_reviews", "review_score", 1, 5),)

# Foreign keys checked at load, in report order.
FOREIGN_KEYS = tuple(
    fk
    for name in ("shop_orders", "order_items", "order_payments", "order_reviews")
    for fk in S.SOURCE_SPECS[name].references
)
FK_CHILD = {fk.name: t for t in S.SOURCE_SPECS for fk in S.SOURCE_SPECS[t].references}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, row_count): key values held by two or more rows."""
    parts = []
    for name in UNIQUE_KEY_TABLES:
        cols = list(S.SOURCE_SPECS[name].key)
        dup = V.duplicate_keys(tables[name], cols)
        parts.append(
            dup.select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias(
                    "key_value"
                ),
                "row_count",
            )
        )
    return _union(parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(constraint_name, key, row_count): non-NULL child keys naming no parent row."""
    parts = []
    for fk in FOREIGN_KEYS:
        child = tables[FK_CHILD[fk.name]]
        parent = tables[fk.parent]
        miss = V.orphans(child, list(fk.columns), parent, list(fk.parent_columns))
        parts.append(
            miss.select(
                F.lit(fk.name).alias("constraint_name"),
                F.col(fk.columns[0]).cast("string").alias("key"),
                "row_count",
            )
        )
    return _union(parts)


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count) for required columns holding NULLs."""
    parts = [
        V.null_violations(tables[name], cols).select(F.lit(name).alias("table_name"), "column_name", "row_count")
        for name, cols in REQUIRED.items()
    ]
    return _union(parts)


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_count) of values outside their column's domain."""
    rules: dict[str, dict] = {}
    for table, column, limit in MAX_LENGTH_COLUMNS:
        rules.setdefault(table, {})[column] = F.char_length(F.col(column)) > limit
    for table, column, lo, hi in VALUE_RANGE_COLUMNS:
        rules.setdefault(table, {})[column] = (F.col(column) < lo) | (F.col(column) > hi)
    parts = [
        V.domain_violations(tables[t], r).select(F.lit(t).alias("table_name"), "column_name", "row_count")
        for t, r in rules.items()
    ]
    return _union(parts)


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return V.row_counts(spark, tables)


# ---------------------------------------------------------------- reconciliation


def reconcile_counts(src: Sources, star: Star) -> DataFrame:
    return V.reconcile_count("orders_count", src.orders, star.f_order).unionByName(
        V.reconcile_count("items_count", src.items, star.f_order_item)
    )


def reconcile_sums(src: Sources, star: Star) -> DataFrame:
    return V.reconcile_sum("gmv_sum", src.items, "price", star.f_order, "gmv_items").unionByName(
        V.reconcile_sum("payment_sum", src.payments, "payment_value", star.f_order, "payment_total")
    )


def reconciliation(src: Sources, star: Star) -> DataFrame:
    """(check_name, source_value, target_value, delta, ok) for the four checks, as decimals."""
    dec = "decimal(22,2)"
    counts = reconcile_counts(src, star).select(
        "check_name",
        F.col("source_count").cast(dec).alias("source_value"),
        F.col("target_count").cast(dec).alias("target_value"),
    )
    sums = reconcile_sums(src, star).select(
        "check_name",
        F.col("source_total").alias("source_value"),
        F.col("target_total").alias("target_value"),
    )
    both = counts.unionByName(sums)
    delta = (F.col("target_value") - F.col("source_value")).cast(dec)
    return both.select("check_name", "source_value", "target_value", delta.alias("delta"), (delta == 0).alias("ok"))


def reconcile_report(src: Sources, star: Star) -> DataFrame:
    """(check_name, delta, ok) for the four checks; warns on every non-zero delta, never fails."""
    full = V.warn_on_deltas(reconciliation(src, star))
    return full.select("check_name", "delta", "ok")


def audit_null_keys(star: Star) -> DataFrame:
    """(check_name, column_name, null_count) for the required dimension keys of both facts."""
    fo = V.counts_to_rows(
        star.f_order,
        {c: F.count_if(F.col(c).isNull()) for c in ("customer_key", "purchase_date_key", "primary_payment_type_key")},
    ).select(F.lit("f_order").alias("check_name"), "column_name", F.col("row_count").alias("null_count"))
    foi = V.counts_to_rows(
        star.f_order_item,
        {c: F.count_if(F.col(c).isNull()) for c in ("customer_key", "seller_key", "product_key", "purchase_date_key")},
    ).select(F.lit("f_order_item").alias("check_name"), "column_name", F.col("row_count").alias("null_count"))
    return fo.unionByName(foi)
