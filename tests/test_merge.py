"""Merging changed rows into a table laid out by month."""

from __future__ import annotations

import glob

from fixture import ts
from ordermart.plans.storage import merge_by_month


def test_only_months_with_changed_rows_are_written(spark, tmp_path):
    base = str(tmp_path)
    table = lambda *rows: spark.createDataFrame(list(rows), "k string, at timestamp_ntz, v int")
    merge = lambda df: sorted(map(tuple, merge_by_month(df, base, "t", "k", "at").collect()), key=str)
    files = lambda: {f for f in glob.glob(f"{base}/t/version=*/*/*.parquet")}
    jan, feb, mar = ts("2020-01-05"), ts("2020-02-05"), ts("2020-03-05")

    first = [("a", jan, 1), ("b", feb, 2), ("c", feb, 3), ("d", mar, 4), ("e", None, 5), ("f", None, None)]
    assert merge(table(*first, first[0])) == sorted(first, key=str)
    written = files()

    # One order moves from February to March, one without a time changes; January stays.
    batch = table(("b", mar, 20), ("e", None, 50), ("a", jan, 1))
    after = sorted([("a", jan, 1), ("b", mar, 20), ("c", feb, 3), ("d", mar, 4), ("e", None, 50), ("f", None, None)], key=str)
    assert merge(batch) == after
    assert {f for f in written if "2020-01" in f} == {f for f in files() if "2020-01" in f}
    assert not {f for f in written if "2020-01" not in f} & files()

    written = files()
    assert merge(batch) == after and files() == written

    # February loses its last row.
    assert merge(table(("c", jan, 3))) == sorted([r if r[0] != "c" else ("c", jan, 3) for r in after], key=str)
