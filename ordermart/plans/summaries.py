"""Stored summaries that answer later questions without the rows they were made from.

Sketches of sets and of distributions can be united: those of many months,
states or categories give the same answer as one made from all their rows.  So a
new month adds its own summaries, and wider figures come from the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.plans.questions import item_categories
from ordermart.sources.tables import Sources

# A set sketch is exact up to 2**14 values and off by 0.8% (one standard deviation) beyond.
SET_SIZE = 14
# The rank of a quantile is off by about 0.2% of the rows.
QUANTILE_SIZE = 2000

CUBE = ["purchase_month", "customer_state", "category"]
IDS, AMOUNTS = ("product_id", "seller_id"), ("price", "freight_value")


def order_sets(src: Sources) -> DataFrame:
    """Sketches of the orders and buyers of every purchase month, customer state and category.

    Lines count whose order has a purchase time, whose customer is found with a state
    and a buyer, and whose product is found with a category.
    """
    orders = src.orders.where("order_purchase_timestamp is not null").select(
        "order_id", "customer_id", X.month_start("order_purchase_timestamp").alias("purchase_month")
    )
    buyers = src.customers.where("customer_state is not null and customer_unique_id is not null")
    lines = item_categories(src).where("category is not null").select("order_id", "category").distinct()
    rows = lines.join(orders, "order_id").join(buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    sketch = lambda c: F.theta_sketch_agg(c, SET_SIZE)
    return rows.groupBy(*CUBE).agg(sketch("order_id").alias("orders"), sketch("customer_unique_id").alias("buyers"))


def distinct_counts(sets: DataFrame) -> DataFrame:
    """Distinct orders and buyers at every level of month, state and category; NULL stands for all values."""
    count = lambda c: F.theta_sketch_estimate(F.theta_union_agg(c, SET_SIZE)).cast("bigint")
    return sets.cube(*CUBE).agg(count("orders").alias("orders_estimate"), count("buyers").alias("buyers_estimate"))


# ---------------------------------------------------------------- column statistics


def _profile(items: DataFrame) -> DataFrame:
    """Counts, bounds and sketches of four columns of the item lines, per purchase month."""
    cents = lambda c: (F.col(c) * 100).cast("bigint")
    found: list[Column] = [F.count("*").alias("rows")]
    for c in (*IDS, *AMOUNTS):
        found += [F.count(c).alias(f"{c}_set"), F.theta_sketch_agg(F.col(c).cast("string"), SET_SIZE).alias(f"{c}_values")]
    for c in AMOUNTS:
        found += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.kll_sketch_agg_bigint(cents(c), QUANTILE_SIZE).alias(f"{c}_spread")]
    return items.groupBy("purchase_month").agg(*found)


def store_profiles(items: DataFrame, target: str) -> None:
    """Store the profile of each month in ``items`` at ``target``, in place of an earlier one of the same month.

    ``items`` are item lines with their ``purchase_month``; only months that are new or
    have changed need to be given.  Lines without a month make up one of their own.
    """
    months = _profile(items).withColumn("month", F.coalesce(F.col("purchase_month").cast("string"), F.lit("none")))
    writer = months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(target)


def read_profiles(spark: SparkSession, target: str) -> DataFrame:
    """(level, purchase_month, column_name, ...): the statistics of every stored month and of all together."""
    stored = spark.read.option("spark.sql.sources.partitionColumnTypeInference.enabled", "false").parquet(target)
    # Months are few; each has one row.
    merged: list[Column] = [F.sum("rows").alias("rows")]
    for c in (*IDS, *AMOUNTS):
        merged += [F.sum(f"{c}_set").alias(f"{c}_set"), F.theta_union_agg(f"{c}_values", SET_SIZE).alias(f"{c}_values")]
    for c in AMOUNTS:
        merged += [F.min(f"{c}_min").alias(f"{c}_min"), F.max(f"{c}_max").alias(f"{c}_max"), F.kll_merge_agg_bigint(f"{c}_spread", QUANTILE_SIZE).alias(f"{c}_spread")]
    levels = stored.select(F.lit("month").alias("level"), "*").drop("month").unionByName(
        stored.agg(*merged).where("rows is not null").select(F.lit("all").alias("level"), F.lit(None).cast("date").alias("purchase_month"), "*")
    )
    money = lambda value: value.cast("decimal(10,2)")

    def statistics(c: str) -> Column:
        some = F.col(f"{c}_set") > 0
        amount = c in AMOUNTS
        median = F.kll_sketch_get_quantile_bigint(f"{c}_spread", F.lit(0.5)) / F.lit(100).cast("decimal(3,0)") if amount else F.lit(None)
        return F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("row_count"),
            (F.col("rows") - F.col(f"{c}_set")).alias("null_count"),
            F.theta_sketch_estimate(f"{c}_values").cast("bigint").alias("distinct_estimate"),
            money(F.col(f"{c}_min") if amount else F.lit(None)).alias("min_value"),
            money(F.col(f"{c}_max") if amount else F.lit(None)).alias("max_value"),
            money(F.when(some, median)).alias("median_estimate"),
        )

    return levels.select("level", "purchase_month", F.inline(F.array(*map(statistics, (*IDS, *AMOUNTS)))))
