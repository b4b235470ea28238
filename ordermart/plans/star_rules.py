"""What must hold for a star before it is published.

Every table has a key that is set and not repeated; natural keys of dimensions are
set and unique; the facts' required columns are set; and every key in a fact names a
row of its dimension.  :func:`violations` counts the offending rows of all rules
with one aggregation per key and one per fact for its references, in a single job.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources import schemas as S

DIMENSIONS = ("d_date", "d_customer", "d_seller", "d_product", "d_payment_type")

# The dimension that each key column of the facts refers to.
REFERENCES = {
    "customer_key": "d_customer",
    "seller_key": "d_seller",
    "product_key": "d_product",
    "primary_payment_type_key": "d_payment_type",
    "purchase_date_key": "d_date",
    "delivered_date_key": "d_date",
    "estimated_delivery_date_key": "d_date",
    "shipping_limit_date_key": "d_date",
}


def natural_key(dimension: str) -> str:
    """The column by which the sources know a dimension's rows."""
    return S.STAR_SPECS[dimension].columns[1]


def _key_rules(table: str, df: DataFrame) -> DataFrame:
    """Rows with a missing or repeated primary key, and rows that lack a required column."""
    spec = S.STAR_SPECS[table]
    key = list(spec.key)
    # A key of one column has a rule of its own for rows without it.
    required = [c for c in spec.required if [c] != key]
    nulls = {c: F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in required}
    each = df.groupBy(*key).agg(F.count("*").alias("n"), *nulls.values())
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    totals = [F.sum(F.when(missing | (F.col("n") > 1), F.col("n"))).alias("key"), *[F.sum(f"null {c}").alias(f"null {c}") for c in required]]
    found = each.agg(*[F.coalesce(t, F.lit(0)).cast("long").alias(str(i)) for i, t in enumerate(totals)])
    rules = [("primary_key", ",".join(key)), *[("not_null", c) for c in required]]
    return _rows(table, found, rules)


def _natural_key_rule(table: str, df: DataFrame) -> DataFrame:
    column = natural_key(table)
    each = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    total = F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long")
    return _rows(table, each.agg(total.alias("0")), [("unique", column)])


def _rows(table: str, found: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per rule from the single row of ``found``, whose columns follow ``rules``."""
    each = [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"`{i}`").alias("violations")) for i, (r, c) in enumerate(rules)]
    return found.select(F.inline(F.array(*each))).select("rule", F.lit(table).alias("table_name"), "column_name", "violations")


def _reference_rules(table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of a fact whose keys name no row of their dimension, all references at once."""
    columns = [c for c in S.STAR_SPECS[table].columns if c in REFERENCES]
    keys = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(REFERENCES[c]).alias("parent"), F.col(c).cast("long").alias("key")) for c in columns])
    named = tables[table].select(F.inline(keys)).where("key is not null").groupBy("column_name", "parent", "key").agg(F.count("*").alias("n"))
    parents = [
        tables[d].select(F.lit(d).alias("parent"), F.col(S.STAR_SPECS[d].key[0]).cast("long").alias("key"))
        for d in sorted({REFERENCES[c] for c in columns})
    ]
    orphans = named.join(reduce(DataFrame.union, parents), ["parent", "key"], "left_anti")
    sums = [F.coalesce(F.sum(F.when(F.col("column_name") == c, F.col("n"))), F.lit(0)).cast("long").alias(str(i)) for i, c in enumerate(columns)]
    return _rows(table, orphans.agg(*sums), [("foreign_key", c) for c in columns])


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(rule, table_name, column_name, violations) for every rule, with the number of offending rows.

    All rows that share a repeated value offend.  NULL breaks neither uniqueness nor a reference.
    """
    parts = [_key_rules(name, tables[name]) for name in S.STAR_SPECS]
    parts += [_natural_key_rule(name, tables[name]) for name in DIMENSIONS]
    parts += [_reference_rules(name, tables) for name in ("f_order", "f_order_item")]
    return reduce(DataFrame.union, parts)
