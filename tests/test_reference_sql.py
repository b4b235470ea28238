"""Every query with a DuckDB statement returns the same rows as that statement.

Run over the sf0.01 tables and over the copy with NULLs, repeated rows and
repeated keys.
"""

import pytest

from compare import assert_same_rows, duck_rows, spark_rows
from datasets import data_dir
from ordermart import jobs
from ordermart.plans import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck_sf001, name):
    sql = reference_sql(name)
    got = spark_rows(getattr(jobs, name)(spark, data_dir("sf0.01")))
    want = duck_rows(duck_sf001, sql)
    assert_same_rows(got, want, ordered=sql.rstrip().split("\n")[-1].startswith(("ORDER BY", "LIMIT")))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    sql = reference_sql(name)
    got = spark_rows(getattr(jobs, name)(spark, data_dir("odd")))
    want = duck_rows(duck_odd, sql)
    assert_same_rows(got, want, ordered=sql.rstrip().split("\n")[-1].startswith(("ORDER BY", "LIMIT")))
