"""Finding the item lines in which the stored item fact differs from its source.

Both tables are summed up by ranges of hashed order ids first.  Only ranges whose
sums differ are looked into, by finer ranges and at last line by line; where both
sides agree no line is shuffled or compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sources.tables import Sources

# Every level splits a range into so many, so at most this many sums differ below each.
SPLIT_BITS = 10
LEVELS = 2

KEY = ["order_id", "order_item_id"]


def _range(level: int) -> Column:
    """The range that an order lies in, counted through at each level."""
    return F.shiftrightunsigned(F.xxhash64("order_id"), 64 - SPLIT_BITS * level)


def _sums(lines: DataFrame, level: int) -> DataFrame:
    row = F.xxhash64(*KEY, "price", "freight_value", F.col("price").isNull()).cast("decimal(38,0)")
    return lines.groupBy(_range(level).alias("part")).agg(F.sum(row).alias("total"), F.count("*").alias("n"))


def differing(source: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of both tables that lie in ranges where they differ."""
    for level in range(1, LEVELS + 1):
        a, b = _sums(source, level), _sums(stored, level).withColumnsRenamed({"total": "total_b", "n": "n_b"})
        same = F.col("total").eqNullSafe(F.col("total_b")) & F.col("n").eqNullSafe(F.col("n_b"))
        parts = a.join(b, "part", "full").where(~same).select("part")
        source, stored = (df.join(parts, _range(level) == F.col("part"), "left_semi") for df in (source, stored))
    return source, stored


def locate_differences(src: Sources, f_order_item: DataFrame) -> DataFrame:
    """(order_id, order_item_id, difference, source_price, star_price) of every key that differs.

    ``left_out``: the fact has no such line by its definition, as its order, customer,
    seller or product is missing; ``lost``: it should have it; ``extra``: the source has
    no such line; ``repeated``: the fact has it more than once; ``changed``: price or
    freight differ, NULL being equal to NULL.
    """
    money = lambda c: F.col(c).cast("decimal(12,2)")
    given = src.items.select(*KEY, money("price").alias("price"), money("freight_value").alias("freight_value"), "seller_id", "product_id")
    kept = f_order_item.select(*KEY, money("item_price").alias("price"), money("freight_value").alias("freight_value"))
    source, stored = differing(given, kept)
    copies = stored.groupBy(*KEY).agg(
        F.count("*").alias("n"), F.min("price").alias("star_price"), F.min("freight_value").alias("star_freight")
    )
    values = F.col("price").eqNullSafe(F.col("star_price")) & F.col("freight_value").eqNullSafe(F.col("star_freight"))
    pairs = source.withColumn("given", F.lit(True)).join(copies, KEY, "full")
    pairs = pairs.where(F.col("given").isNull() | F.col("n").isNull() | (F.col("n") > 1) | ~values)
    orders = src.orders.where("order_purchase_timestamp is not null").join(src.customers.select("customer_id"), "customer_id", "left_semi")
    for name, df, column in (("_o", orders, "order_id"), ("_s", src.sellers, "seller_id"), ("_p", src.products, "product_id")):
        pairs = pairs.join(df.select(column, F.lit(True).alias(name)), column, "left")
    complete = F.col("_o").isNotNull() & F.col("_s").isNotNull() & F.col("_p").isNotNull()
    difference = (
        F.when(F.col("given").isNull(), "extra")
        .when(F.col("n") > 1, "repeated")
        .when(F.col("n").isNotNull(), "changed")
        .when(complete, "lost")
        .otherwise("left_out")
    )
    return pairs.select(*KEY, difference.alias("difference"), F.col("price").cast("decimal(10,2)").alias("source_price"), "star_price")
