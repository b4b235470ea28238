"""Writing tables: replacement, clustered layout, statistics and merges.

All writes go through :mod:`ordermart.sources.store`, so a replacement or a
merge becomes visible all at once and a failed one leaves the previous
content readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions import exprs as X
from ordermart.operators.dedup import keep_latest
from ordermart.operators.stats import table_stats
from ordermart.sources import schemas as S
from ordermart.sources import store

STATS_FOLDER = "_stats"


def replace_table(df: DataFrame, base: str, name: str) -> DataFrame:
    """Replace table ``name`` under ``base`` with ``df``; returns the table read back."""
    store.write_table(df, base, name)
    return store.read_table(df.sparkSession, base, name, df.schema)


def clustered(df: DataFrame, month: str, sort_key: str, num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on (month, sort_key) and sorted within partitions, ready for
    ``partitionBy(month)``: one folder per month, files sorted by ``sort_key``, and a busy
    month spread over many tasks."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200")
    return df.repartitionByRange(n, month, sort_key).sortWithinPartitions(month, sort_key)


def clustered_items(items: DataFrame, orders: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Item lines with their order's purchase month, range-partitioned and sorted for writing.

    Ranges over (purchase_month, order_id) keep a busy month spread over
    many tasks while every file holds one month, sorted by order_id, so
    Parquet min/max statistics let filters and joins on either column skip
    row groups.
    """
    months = orders.select("order_id", X.month_start("order_purchase_timestamp").alias("purchase_month"))
    return clustered(items.join(months, "order_id", "left"), "purchase_month", "order_id", num_partitions)


def write_clustered_items(items: DataFrame, orders: DataFrame, base: str, name: str = "order_items") -> DataFrame:
    """Write item lines partitioned by purchase month and sorted by order_id; returns them read back."""
    laid_out = clustered_items(items, orders)
    path = store.write_table(laid_out, base, name, partition_by=["purchase_month"])
    schema = T.StructType(list(S.ORDER_ITEMS.schema.fields) + [T.StructField("purchase_month", T.DateType())])
    spark = items.sparkSession
    back = spark.read.schema(schema).parquet(path)
    return back.select(*S.ORDER_ITEMS.columns, F.col("purchase_month").cast("date").alias("purchase_month"))


def store_table_stats(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Compute the column statistics of table ``name`` (its ``schema`` columns, when given)
    and store them inside its current version, where table reads never see them."""
    version = store.current_version(spark, base, name)
    if version is None:
        raise FileNotFoundError(f"table {name} has no committed version under {base}")
    stats = table_stats(store.read_table(spark, base, name, schema))
    path = f"{version}/{STATS_FOLDER}"
    if not store.is_committed(spark, path):
        stats.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def of_months(month: str, months: list[dt.date | None]) -> Column:
    """Whether column ``month`` is one of ``months``, which may include None."""
    return F.coalesce(F.col(month).isin([m for m in months if m]), F.lit(None in months))


def replace_months(stored: DataFrame, rows: DataFrame, months: list[dt.date | None], month: str, key: str, base: str, name: str) -> None:
    """Put ``rows`` in place of all that table ``name`` holds of ``months``; the files of other months stay as they are.

    ``stored`` is the table with its layout column ``month``, and ``rows`` must not be read from it.
    A run that was stopped here is finished by running it again.
    """
    if rows.select(month).distinct().count() < len(months):
        # Replacing folders leaves one that loses all its rows as it is; then the whole table is written anew.
        rest = stored.where(~of_months(month, months))
        store.write_table(clustered(rest.unionByName(rows), month, key), base, name, [month])
    else:
        path = store.current_version(stored.sparkSession, base, name)
        months_only = clustered(rows, month, key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        months_only.partitionBy(month).parquet(path)


def merge_by_month(batch: DataFrame, base: str, name: str, key: str, time: str) -> DataFrame:
    """Upsert ``batch`` into table ``name``, which is laid out by the month of column ``time``; returns the table.

    Batch rows replace table rows with the same ``key``, also if their month changes, and
    new keys are added; of repeated keys inside the batch the smallest row is kept.  Only
    months that lose, gain or change a row are written again, so merging the same batch
    once more writes nothing.  Rows without a time have a folder of their own.
    """
    spark, columns = batch.sparkSession, batch.columns
    month = f"{time}_month"
    incoming = keep_latest(batch, [key], [F.col(c).asc_nulls_first() for c in columns if c != key])
    incoming = store.staged(incoming.select(*columns, X.month_start(time).alias(month)), "incoming")
    path = store.current_version(spark, base, name)
    if path is None:
        store.write_table(clustered(incoming, month, key), base, name, [month])
        return store.read_table(spark, base, name, batch.schema)
    stored = spark.read.schema(incoming.schema).parquet(path)
    before = store.staged(stored.join(incoming.select(key), key, "left_semi").select(*incoming.columns), "before")
    changed = store.staged(incoming.subtract(before), "changed")
    left = before.join(changed.select(key), key, "left_semi")
    months = [r[0] for r in changed.select(month).union(left.select(month)).distinct().collect()]
    if months:
        kept = stored.where(of_months(month, months)).join(changed.select(key), key, "left_anti")
        rows = store.staged(kept.unionByName(changed), "months")
        replace_months(stored, rows, months, month, key, base, name)
    return store.read_table(spark, base, name, batch.schema)


def merge_into(batch: DataFrame, base: str, name: str, key: list[str]) -> DataFrame:
    """Upsert ``batch`` into table ``name`` on ``key``; returns the merged table read back.

    Batch rows replace table rows with the same key and new keys are added;
    repeated keys inside the batch keep one row (the smallest by all
    columns), so merging the same batch again changes nothing.
    """
    spark = batch.sparkSession
    cols = batch.columns
    incoming = keep_latest(batch, key, [F.col(c).asc_nulls_first() for c in cols if c not in key])
    if store.current_version(spark, base, name) is None:
        merged = incoming
    else:
        current = store.read_table(spark, base, name, batch.schema)
        merged = current.join(incoming.select(*key), key, "left_anti").unionByName(incoming)
    store.write_table(merged, base, name)
    return store.read_table(spark, base, name, batch.schema)
