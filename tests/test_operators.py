"""Generic operators against brute-force answers on small made-up rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.dedup import keep_latest
from ordermart.operators.keys import add_row_id, with_surrogate_key
from ordermart.operators.ordered import with_rank_and_running_sum
from ordermart.operators.quality import duplicate_keys, null_violations, orphans
from ordermart.operators.stats import table_stats


def test_surrogate_keys_are_dense_and_follow_the_order(spark):
    rng = random.Random(3)
    values = [f"k{rng.randrange(10_000):05d}" for _ in range(500)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "k string")
    for parts in (1, 3, 8):
        got = with_surrogate_key(df, ["k"], "key", num_partitions=parts).collect()
        keys = sorted(r["key"] for r in got)
        assert keys == list(range(1, len(values) + 1))
        ordered = [r["k"] for r in sorted(got, key=lambda r: r["key"])]
        assert ordered == sorted(values, key=lambda v: (v is not None, v or ""))


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"id{i:04d}", i % 7) for i in range(300)], "k string, v int")
    a = {r["k"]: r["key"] for r in with_surrogate_key(df.repartition(5), ["k"], "key", num_partitions=4).collect()}
    b = {r["k"]: r["key"] for r in with_surrogate_key(df.coalesce(1), ["k"], "key", num_partitions=7).collect()}
    assert a == b


def test_row_ids_keep_repeated_rows(spark):
    rows = [("a", 1)] * 40 + [("b", None), ("c", 2)] * 5
    df = spark.createDataFrame(rows, "s string, n int").repartition(4)
    got = add_row_id(df, "rid").collect()
    assert sorted(r["rid"] for r in got) == list(range(1, len(rows) + 1))
    assert sorted((r["s"], r["n"] or 0) for r in got) == sorted((s, n or 0) for s, n in rows)


def test_geolocation_ids_are_distinct_and_rows_kept(spark):
    from datasets import data_dir
    from ordermart import jobs

    got = jobs.load_geolocation(spark, data_dir("odd"))
    feed = jobs.sources(spark, data_dir("odd")).geolocation
    n = feed.count()
    assert got.count() == n
    assert got.select("geolocation_id").distinct().count() == n
    assert got.where("geolocation_id is null").count() == 0
    assert got.drop("geolocation_id").exceptAll(feed).count() == 0


def test_rank_and_running_sum_match_a_global_window(spark):
    rng = random.Random(5)
    rows = [(f"s{i:03d}", Decimal(rng.randrange(0, 500)) / 10) for i in range(200)] + [("snull", None)]
    df = spark.createDataFrame(rows, "s string, v decimal(10,2)")
    order = [F.col("v").desc(), F.col("s").asc()]
    got = {
        r["s"]: (r["rank"], r["run"])
        for r in with_rank_and_running_sum(df, order, "v", "rank", "run", num_partitions=6).collect()
    }
    w = Window.orderBy(*order)
    want = {
        r["s"]: (r["rank"], r["run"])
        for r in df.select(
            "s",
            F.row_number().over(w).alias("rank"),
            F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        ).collect()
    }
    assert got == want


def test_keep_latest_first_row_per_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", None), ("b", 2)], "k string, v int")
    got = sorted(tuple(r) for r in keep_latest(df, ["k"], [F.col("v").desc_nulls_last()]).collect())
    assert got == [("a", 3), ("b", 2)]


def test_constraint_operators(spark):
    child = spark.createDataFrame([("o1", "c1"), ("o2", "c9"), ("o3", None), ("o4", "c9")], "o string, c string")
    parent = spark.createDataFrame([("c1",)], "c string")
    assert sorted(tuple(r) for r in orphans(child, ["c"], parent, ["c"]).collect()) == [("c9", 2)]
    dups = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), (None, 1), (None, 1)], "k string, n int")
    assert [tuple(r) for r in duplicate_keys(dups, ["k"]).collect()] == [("a", 2)]
    assert [tuple(r) for r in null_violations(dups, ["k", "n"]).collect()] == [("k", 2)]


def test_table_stats_against_python(spark):
    rows = [("a", 1, Decimal("1.50")), ("b", None, Decimal("2.00")), ("a", 3, None)]
    df = spark.createDataFrame(rows, "s string, n int, m decimal(10,2)")
    got = {r["column_name"]: tuple(r)[1:] for r in table_stats(df).collect()}
    assert got == {
        "s": (3, 0, 2, "a", "b"),
        "n": (3, 1, 2, "1", "3"),
        "m": (3, 1, 2, "1.50", "2.00"),
    }


def test_previous_row_across_range_partitions_matches_lag(spark):
    from ordermart.operators.ordered import with_previous

    rng = random.Random(11)
    # One key holds most rows, so it spans several range partitions.
    rows = [("hot", i, rng.randrange(1000)) for i in range(400)]
    rows += [(f"k{j}", i, rng.randrange(1000)) for j in range(30) for i in range(rng.randrange(1, 6))]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = {(r["k"], r["t"]): r["prev_v"] for r in with_previous(df, "k", ["t"], ["v"], num_partitions=7).collect()}
    w = Window.partitionBy("k").orderBy("t")
    want = {(r["k"], r["t"]): r["p"] for r in df.select("k", "t", F.lag("v").over(w).alias("p")).collect()}
    assert got == want


def test_longest_run_across_range_partitions_matches_python(spark):
    from ordermart.operators.ordered import longest_true_run

    rng = random.Random(13)
    rows = [("hot", i, rng.random() < 0.8) for i in range(500)]
    rows += [(f"k{j}", i, rng.random() < 0.5) for j in range(40) for i in range(rng.randrange(1, 9))]
    df = spark.createDataFrame(rows, "k string, t int, f boolean")
    got = {r["k"]: (r["rows"], r["trues"], r["longest_run"])
           for r in longest_true_run(df, "k", ["t"], "f", num_partitions=9).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = [f for kk, t, f in sorted(rows) if kk == k]
        best = cur = 0
        for f in seq:
            cur = cur + 1 if f else 0
            best = max(best, cur)
        want[k] = (len(seq), sum(seq), best)
    assert got == want


def test_failed_replacement_keeps_the_earlier_table(spark, tmp_path):
    import pytest

    from ordermart.plans.storage import merge_into, replace_table
    from ordermart.sources import store

    base = str(tmp_path / "tables")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    replace_table(first, base, "t")
    broken = first.withColumn("v", F.when(F.col("k") == "b", F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="boom"):
        replace_table(broken.select("k", F.col("v").cast("int").alias("v")), base, "t")
    assert sorted(tuple(r) for r in store.read_table(spark, base, "t").collect()) == [("a", 1), ("b", 2)]
    other = spark.createDataFrame([("z", 9)], "k string, v int")
    replace_table(other, base, "u")
    batch = spark.createDataFrame([("b", 20), ("c", 3), ("c", 3)], "k string, v int")
    once = sorted(tuple(r) for r in merge_into(batch, base, "t", ["k"]).collect())
    twice = sorted(tuple(r) for r in merge_into(batch, base, "t", ["k"]).collect())
    assert once == twice == [("a", 1), ("b", 20), ("c", 3)]
    assert [tuple(r) for r in store.read_table(spark, base, "u").collect()] == [("z", 9)]


def test_orphans_share_no_sorted_join_with_a_frequent_key(spark):
    child = spark.range(1000).select(F.when(F.col("id") < 990, "often").otherwise("lost").alias("c"))
    found = orphans(child, ["c"], spark.createDataFrame([("often",), (None,)], "p string"), ["p"])
    assert "Join" not in found._jdf.queryExecution().toString()
    assert [tuple(r) for r in found.collect()] == [("lost", 10)]
