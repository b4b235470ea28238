"""Dense surrogate keys and row ids without a single-partition window.

A global ``row_number()`` would pull the whole table into one task.  Instead
the rows are range-partitioned on the ordering columns and sorted within each
partition, so the partitions are in global order.  Each row's position inside
its partition is its row number there, the per-partition row counts are aggregated into a table
with one row per partition, and a row's key is the number of rows in earlier
partitions plus its own position plus one.

The sorted rows are written to the shared work folder, each with its place,
before they are counted and numbered.  Range bounds come from a sample, so two computations of
the same partitioning may cut the rows differently; with the written copy both
steps see one and the same, also after a lost executor.  The offset table has one row per partition: its size is bounded
by the partition count, which makes broadcasting it safe at any data size.

Row ids whose values need only be distinct (:func:`add_row_id`) skip the
range shuffle and number the rows where they already are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import shared_dir
from ordermart.sources.store import staged

_PID = "__key_partition"
_POS = "__key_position"


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"
    return max(1, int(conf))


def ranged_once(df: DataFrame, order_by: list[str | Column], partition: str, num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order_by`` with the partition's number in ``partition``, fixed by a checkpoint."""
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(_num_partitions(df, num_partitions), *order_by)
    return ranged.withColumn(partition, F.spark_partition_id()).checkpoint(eager=True)


def _with_position(df: DataFrame) -> DataFrame:
    """Every row's partition, and its place in it from 0."""
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.withColumn(_PID, F.spark_partition_id()).withColumn(_POS, position)


def with_surrogate_key(
    df: DataFrame,
    order_by: list[str | Column],
    name: str,
    key_type: str = "bigint",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` holding 1..n in the order of ``order_by`` (ascending, NULLs first).

    ``order_by`` should determine the order up to identical rows; pass all
    columns when the natural key may repeat.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(_num_partitions(df, num_partitions), *cols).sortWithinPartitions(*cols)
    ranged = staged(_with_position(ranged), "ranged")
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__rows"))
    # One row per partition: a cumulative sum over it is tiny work.
    offsets = counts.select(
        _PID,
        (F.sum("__rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias(
            "__offset"
        ),
    ).fillna(0, subset=["__offset"])
    keyed = ranged.join(F.broadcast(offsets), _PID, "inner").withColumn(
        name, (F.col("__offset") + F.col(_POS) + F.lit(1)).cast(key_type)
    )
    return keyed.select(name, *df.columns)


def add_row_id(df: DataFrame, name: str) -> DataFrame:
    """Give every row a distinct, dense 64-bit id (1..n); repeated rows are kept and get their own ids.

    Ids follow the rows' current partitions, so no shuffle is needed and a
    value repeated across a third of the table costs nothing extra.  The rows
    are tagged with (partition, position) and checkpointed to the session's
    checkpoint folder first, so the count pass and the numbering pass read
    the same tagged rows even if a task is recomputed.
    """
    shared_dir(df.sparkSession)
    tagged = _with_position(df).checkpoint(eager=True)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select(
        _PID,
        F.sum("__rows").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    keyed = tagged.join(F.broadcast(offsets), _PID, "inner").withColumn(
        name, (F.col("__offset") + F.col(_POS) + F.lit(1)).cast("bigint")
    )
    return keyed.select(name, *df.columns)
