"""Results that small tables cannot tell: range bounds are sampled beyond a few thousand rows."""

import datetime as dt

from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.operators.keys import with_surrogate_key
from ordermart.operators.ordered import with_previous, with_rank_and_running_sum
from ordermart.plans.baskets import category_cooccurrence
from ordermart.sources.tables import Sources

ROWS = 120_000


def numbered(spark):
    rows = spark.range(ROWS).select(F.xxhash64("id").alias("name"), F.col("id").alias("other"))
    return rows.withColumn("same", F.pmod("other", F.lit(7)))


def test_keys_are_dense_with_a_column_outside_the_order(spark):
    keyed = with_surrogate_key(numbered(spark), ["name"], "key")
    got = keyed.agg(F.min("key"), F.max("key"), F.countDistinct("key"), F.count("other")).first()
    assert tuple(got) == (1, ROWS, ROWS, ROWS)


def test_ranks_and_previous_rows(spark):
    ranked = with_rank_and_running_sum(numbered(spark), [F.col("name")], "same", "rank", "total")
    total = sum(i % 7 for i in range(ROWS))
    got = ranked.agg(F.countDistinct("rank"), F.max("rank"), F.max("total")).first()
    assert tuple(got) == (ROWS, ROWS, total)
    before = with_previous(numbered(spark), "same", ["other"], ["other"])
    assert before.where("prev_other is null").count() == 7
    assert before.where("other - prev_other != 7").count() == 0


def test_many_categories_pair_up(spark):
    n = 5_000
    items = spark.range(2 * n).select(F.floor(F.col("id") / 2).cast("string").alias("order_id"), F.pmod("id", F.lit(n)).cast("string").alias("product_id"))
    items = items.select("*", F.lit("s").alias("seller_id"), F.lit(1).cast("decimal(10,2)").alias("price"))
    products = spark.range(n).select(F.col("id").cast("string").alias("product_id"), F.format_string("c%05d", "id").alias("product_category_name"))
    translation = spark.createDataFrame([], "product_category_name string, product_category_name_english string")
    got = category_cooccurrence(Sources(items=items, products=products, translation=translation))
    assert got.agg(F.count("*"), F.sum("orders")).first() == (n // 2, n)


def test_clock_differences_ignore_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    times = [(dt.datetime(2023, 3, 12, 0, 0), dt.datetime(2023, 3, 12, 12, 0, 0, 7))]
    rows = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows.select(X.wall_micros("b") - X.wall_micros("a")).first()[0] == 12 * 3_600_000_000 + 7
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
