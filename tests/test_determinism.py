"""Results do not change with the session time zone, the shuffle partition count or a rerun."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, spark_rows
from datasets import data_dir
from ordermart import jobs

QUERIES = [
    "dim_date",
    "dim_customer",
    "monthly_gmv_rel",
    "purchase_hour_heatmap",
    "open_overdue_orders",
    "order_delivery_metrics",
    "review_response_time",
    "delivery_days_model",
    "seller_gmv_pareto",
    "upsert_free_rerun",
]


def run(spark, name):
    if name == "upsert_free_rerun":
        return spark_rows(jobs.overwrite_table(spark, data_dir("odd")))
    return spark_rows(getattr(jobs, name)(spark, data_dir("odd")))


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_under_other_settings(spark, name):
    base = run(spark, name)
    tz = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = run(spark, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert_same_rows(other, base)
    assert_same_rows(run(spark, name), base)
