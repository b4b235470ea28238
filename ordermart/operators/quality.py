"""Constraint checks and reconciliation, returning violations as data.

Each check is one distributed aggregation: duplicates are a ``groupBy`` with
map-side counting, orphans a count of child and parent rows by key, NULL and domain checks a single
aggregate per table whose counters are unpivoted into rows.  Only the
(small) violation rows ever need to reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class ConstraintViolation(Exception):
    """Raised by jobs that must stop on a failed check; names the constraint."""

    def __init__(self, constraint: str, detail: str = ""):
        self.constraint = constraint
        super().__init__(f"constraint {constraint} violated{': ' + detail if detail else ''}")


def duplicate_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values held by two or more rows: (cols..., row_count).  Rows with a NULL key part are skipped."""
    complete = df
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    counted = complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(F.col("row_count") > 1)


def orphans(child: DataFrame, child_cols: list[str], parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Child key values (all parts non-NULL) that name no parent row: (child_cols..., row_count)."""
    keyed = child.select(*child_cols)
    for c in child_cols:
        keyed = keyed.where(F.col(c).isNotNull())
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
    # Counting both sides by key needs no sorted join, and a key that many rows share is one row per task.
    both = keyed.withColumn("_child", F.lit(1)).union(parents.withColumn("_child", F.lit(0)))
    counted = both.groupBy(*child_cols).agg(F.sum("_child").alias("row_count"), F.min("_child").alias("_least"))
    return counted.where("_least = 1").drop("_least")


def counts_to_rows(df: DataFrame, counters: Mapping[str, Column], name_col: str = "column_name") -> DataFrame:
    """One aggregate over ``df`` computing every counter, unpivoted to (name_col, row_count)."""
    if not counters:
        spark = df.sparkSession
        return spark.createDataFrame([], f"{name_col} string, row_count bigint")
    agg = df.agg(*[c.cast("bigint").alias(n) for n, c in counters.items()])
    return agg.unpivot([], list(counters), name_col, "row_count")


def null_violations(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, row_count) of required columns holding NULLs; only columns with at least one."""
    rows = counts_to_rows(df, {c: F.count_if(F.col(c).isNull()) for c in cols})
    return rows.where(F.col("row_count") > 0)


def domain_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """(column_name, row_count) for rules (column -> violation predicate) that fire at least once."""
    rows = counts_to_rows(df, {c: F.count_if(F.coalesce(p, F.lit(False))) for c, p in rules.items()})
    return rows.where(F.col("row_count") > 0)


def type_violations(raw: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """(column_name, row_count) of raw text values that do not convert to their declared type."""
    rules = {c: F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in types.items()}
    return domain_violations(raw, rules)


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, ordered by name; each count is one scalar subquery."""
    one = spark.range(1)
    parts = [
        one.select(F.lit(name).alias("table_name"), df.select(F.count(F.lit(1))).scalar().alias("row_count"))
        for name, df in sorted(tables.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def reconcile_count(name: str, source: DataFrame, target: DataFrame) -> DataFrame:
    """(check_name, source_count, target_count, delta = target - source)."""
    spark = source.sparkSession
    s = source.select(F.count(F.lit(1))).scalar()
    t = target.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(name).alias("check_name"),
        s.alias("source_count"),
        t.alias("target_count"),
        (t - s).alias("delta"),
    )


def reconcile_sum(name: str, source: DataFrame, source_col: str, target: DataFrame, target_col: str) -> DataFrame:
    """(check_name, target_total, source_total, delta = target - source); an empty sum is 0.00."""
    spark = source.sparkSession
    s = source.select(F.coalesce(F.sum(source_col), F.lit(0)).cast("decimal(22,2)")).scalar()
    t = target.select(F.coalesce(F.sum(target_col), F.lit(0)).cast("decimal(22,2)")).scalar()
    return spark.range(1).select(
        F.lit(name).alias("check_name"),
        t.alias("target_total"),
        s.alias("source_total"),
        (t - s).cast("decimal(22,2)").alias("delta"),
    )


def warn_on_deltas(report: DataFrame, logger: logging.Logger | None = None) -> DataFrame:
    """Log a warning per report row whose ``ok`` is false; never raises.

    The report has one row per check (a handful), so it is evaluated once,
    collected, and returned as a DataFrame over those rows.
    """
    lg = logger or log
    rows = report.collect()
    for r in rows:
        if not r["ok"]:
            lg.warning("reconciliation %s is off by %s", r["check_name"], r["delta"])
    return report.sparkSession.createDataFrame(rows, report.schema)
