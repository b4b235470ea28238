"""The lookup layout of the facts: nothing changes, and lookups read little."""

import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from ordermart import jobs
from ordermart.plans import layout as L


@pytest.fixture(scope="module")
def laid_out(spark, tmp_path_factory):
    star = jobs.star(spark, data_dir("sf0.1"))
    return star, L.write_lookup_layout(spark, star, str(tmp_path_factory.mktemp("layout")))


def rows_read(spark, df):
    """How many rows the scan of ``df`` takes from its files."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_no_row_is_changed(laid_out):
    star, facts = laid_out
    for name, df in facts.items():
        assert df.exceptAll(getattr(star, name)).isEmpty() and df.count() == getattr(star, name).count()


@pytest.mark.parametrize("fact, column, part", [
    ("f_order", "customer_key", 0.1),
    ("f_order", "purchase_date_key", 0.1),
    ("f_order_item", "customer_key", 0.1),
    ("f_order_item", "purchase_date_key", 0.25),
    ("f_order_item", "product_key", 0.25),
    ("f_order_item", "seller_key", 0.3),
])
def test_lookups_read_a_small_part(spark, laid_out, fact, column, part):
    df = laid_out[1][fact]
    ordinary = df.groupBy(column).count().orderBy(F.abs(F.col("count") - 3), column).first()[0]
    assert 0 < rows_read(spark, df.where(F.col(column) == ordinary)) < part * df.count()


def test_bits_are_taken_in_turn(spark):
    row = spark.range(1).select(L.interleaved([F.lit(0b101), F.lit(0b011)], 3)).first()
    assert row[0] == 0b100111
