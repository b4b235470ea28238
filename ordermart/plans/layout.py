"""Facts laid out so that a lookup by any of several keys reads little of them.

Rows are ordered along a space-filling curve through the keys: the bits of their
positions are interleaved, so rows near each other on the curve are near each other
in every key.  A file then spans a small range of each, and its minimum and maximum
rule it out for most lookups.  Customers have one or two orders each; no order of
rows brings theirs together with the other keys, so files keep a Bloom filter of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.plans.star import Star
from ordermart.sources import schemas as S
from ordermart.sources import store

# Keys on the curve, by fact.  Dates are spaced by days.
CURVES = {
    "f_order": ("purchase_date_key", "primary_payment_type_key"),
    "f_order_item": ("purchase_date_key", "product_key", "seller_key"),
}
FILTERED = "customer_key"
BITS = 12
FEWEST_FILES = 64
ROWS_PER_FILE = 2_000_000


def interleaved(positions: list[Column], bits: int) -> Column:
    """The bits of whole numbers from 0 to 2**bits - 1, taken in turn, highest first, as one number."""
    n = len(positions)
    parts = [
        F.shiftleft(F.shiftright(p, b).bitwiseAND(F.lit(1)).cast("long"), b * n + n - 1 - i) for i, p in enumerate(positions) for b in range(bits)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), parts)


def along_curve(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` in files along the curve through ``columns``, each spread evenly from its smallest to its largest value."""
    value = {c: F.unix_date(X.date_of_key(c)) if c.endswith("date_key") else F.col(c) for c in columns}
    bounds = df.agg(F.count("*").alias("rows"), *[f(v).alias(f"{n} {c}") for c, v in value.items() for n, f in (("from", F.min), ("to", F.max))]).first()
    positions = []
    for c, v in value.items():
        low, high = bounds[f"from {c}"] or 0, bounds[f"to {c}"] or 0
        positions.append(F.coalesce(F.floor((v - low) * F.lit(2**BITS) / F.lit(high - low + 1)), F.lit(0)).cast("int"))
    files = max(FEWEST_FILES, -(-bounds["rows"] // ROWS_PER_FILE))
    return df.withColumn("_curve", interleaved(positions, BITS)).repartitionByRange(files, "_curve").sortWithinPartitions("_curve").drop("_curve")


def write_lookup_layout(spark: SparkSession, star: Star, target: str) -> dict[str, DataFrame]:
    """Write both facts below ``target`` for lookups by customer, seller, product, date or payment type; returns them read back.

    No row is added, dropped or changed.
    """
    out = {}
    for name, columns in CURVES.items():
        options = {f"parquet.bloom.filter.enabled#{FILTERED}": "true", f"parquet.bloom.filter.expected.ndv#{FILTERED}": str(ROWS_PER_FILE // 2)}
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        store.write_table(along_curve(getattr(star, name), columns), target, name, options=options)
        out[name] = store.read_table(spark, target, name, S.STAR_SPECS[name].schema)
    return out


def item_lookups(items: DataFrame, star: Star) -> DataFrame:
    """Item facts with the sources' own ids of customer, seller and product."""
    for name, table in (("customer", star.d_customer), ("seller", star.d_seller), ("product", star.d_product)):
        items = items.join(table.select(f"{name}_key", f"{name}_id"), f"{name}_key")
    return items.select("order_id", "order_item_id", "customer_id", "seller_id", "product_id", "purchase_date_key", "item_price", "freight_value")
