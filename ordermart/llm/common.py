"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import new_work_dir

# White space that separates words, as a character class: space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared work folder and read back.

    This ends the lineage: later steps read finished files, so a lost executor
    costs only its running tasks.  What was shuffled on the way is removed from
    the executors' disks at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def pieces(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``rows`` rows, which bounds what a task holds at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def text_blocks(batches: Iterable[pa.RecordBatch], characters: int) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices whose ``text`` column holds about ``characters`` at most, or one row."""
    for batch in (p for b in batches for p in pieces(b, 1000)):
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
        start, held = 0, 0
        for at, size in enumerate(sizes.tolist()):
            if at > start and held + size > characters:
                yield batch.slice(start, at - start)
                start, held = at, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of neighbouring rows with equal ``keys`` from batches sorted by them."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        marks = list(zip(*(table.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for i, mark in enumerate(marks):
            if mark != last:
                if i > start:
                    held.append(table.slice(start, i - start))
                if held:
                    yield pa.concat_tables(held)
                held, start, last = [], i, mark
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)


def block_pairs(df: DataFrame, member: str, size: Column, most: int) -> DataFrame:
    """Deal each group's rows into blocks so that every two rows of it meet in some block pair.

    ``member`` tells a group's rows apart, ``size`` is the group's size and ``most`` what one block may hold.  Each row
    gets a column ``pair``; a group that fits one block has a single pair.
    """
    n = F.ceil(size / F.lit(most))
    own = F.pmod(F.xxhash64(F.lit("block"), member), F.col("_n"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1))
    pair = F.least("_own", "_other") * F.col("_n") + F.greatest("_own", "_other")
    dealt = df.withColumn("_n", F.greatest(n.cast("long"), F.lit(1).cast("long"))).withColumn("_own", own)
    return dealt.withColumn("_other", other).withColumn("pair", pair).drop("_n", "_own", "_other")


def running_total(
    df: DataFrame, key: str, amount: Column, order: list[str], name: str, rows_per_bucket: int = 5_000
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``key`` that come earlier.

    Rows of a key are ordered by a hash of the ``order`` columns, which spreads
    even a key with a third of all rows over many buckets.  Sums of whole
    buckets are accumulated first, then the rows within each bucket, so no task
    holds all rows of a key.  The order depends on the rows alone: runs agree.
    """
    buckets = max(1, -(-df.count() // rows_per_bucket))
    rows = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    rows = rows.withColumn("_amount", amount)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "_bucket").agg(F.sum("_amount").alias("_sum"))
    starts = starts.select(
        F.col(key).alias("_key"), F.col("_bucket").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(key, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    joined = rows.join(starts, rows[key].eqNullSafe(starts["_key"]) & (rows["_bucket"] == starts["_at"]))
    total = (F.col("_start") + F.col("_within")).cast("long")
    return joined.withColumn(name, total).drop("_hash", "_bucket", "_amount", "_key", "_at", "_start", "_within")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): one row (member, root) per end point.

    Each round every point joins its smallest neighbour and edges move to what
    their ends joined, which shortens paths until no edge is left.  With ids
    that are hashes the number of rounds grows with the logarithm of the
    longest path.  Rounds are written to the shared folder; nothing but their
    end is looked at on the driver.
    """
    edges = saved(edges.select("a", "b").where("a != b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        joined = saved(ends.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root")), "joined")
        rounds.append(joined)
        left = joined.select("a", F.col("root").alias("x"))
        right = joined.select(F.col("a").alias("b"), F.col("root").alias("y"))
        moved = edges.join(left, "a").join(right, "b").where("x != y")
        edges = saved(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("a").alias("root"), F.col("root").alias("last"))
        found = rounds.pop().join(later, "root", "left").select("a", F.coalesce("last", "root").alias("root"))
    return found.select(F.col("a").alias("member"), "root")
