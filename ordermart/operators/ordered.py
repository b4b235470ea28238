"""Global rank and running total without a single-partition window.

The rows are range-partitioned on the ordering and sorted within each
partition, so partition ``p`` holds a contiguous slice of the global order.
Within a partition a window keyed by the partition id gives each row its
local position and local running sum; the per-partition totals (one row per
partition, a size bounded by the partition count) are turned into offsets
and broadcast back.  The result equals ``row_number()`` / ``sum() OVER
(ORDER BY ...)`` over the whole table, but no task ever holds more than one
range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.operators.keys import ranged_once

_PID = "__ord_partition"


def with_rank_and_running_sum(
    df: DataFrame,
    order_by: list[Column],
    value: str,
    rank_name: str,
    sum_name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_name`` (1..n in ``order_by`` order) and ``sum_name`` (sum of ``value`` up to the row).

    ``order_by`` must be a total order (end it with a unique column).  NULL
    values count as 0 in the running sum.
    """
    ranged = ranged_once(df, order_by, _PID, num_partitions)
    local = Window.partitionBy(_PID).orderBy(*order_by)
    v = F.coalesce(F.col(value), F.lit(0))
    with_local = ranged.withColumn("__pos", F.row_number().over(local)).withColumn(
        "__run", F.sum(v).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    totals = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.sum(v).alias("__s"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_off"),
        F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__s_off"),
    )
    out = with_local.join(F.broadcast(offsets), _PID, "inner")
    return out.select(
        *df.columns,
        (F.col("__n_off") + F.col("__pos")).cast("bigint").alias(rank_name),
        (F.col("__s_off") + F.col("__run")).alias(sum_name),
    )


def with_previous(
    df: DataFrame,
    key: str,
    order_by: list[str],
    carry: list[str],
    prefix: str = "prev_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column: its value on the previous row of the same ``key``.

    Equals ``lag(c) OVER (PARTITION BY key ORDER BY order_by)`` (``order_by``
    ascending and, with ``key``, unique), but a key holding a large share of
    the rows is spread over several range partitions instead of one task.
    Inside a partition a window keyed by (partition, key) finds the previous
    row; the first row of a key in a partition takes the last row of the
    nearest earlier non-empty partition when that row has the same key.  The
    edge table has one row per partition and is broadcast.
    """
    sort_cols = [key, *order_by]
    ranged = ranged_once(df, sort_cols, _PID, num_partitions)
    local = Window.partitionBy(_PID, key).orderBy(*order_by)
    with_lag = ranged.select(
        "*",
        *[F.lag(c).over(local).alias(prefix + c) for c in carry],
        (F.row_number().over(local) == 1).alias("__first"),
    )
    last_struct = F.max(F.struct(*[F.col(c) for c in sort_cols], *[F.col(c).alias(f"__v_{c}") for c in carry]))
    edges = ranged.groupBy(_PID).agg(last_struct.alias("__last"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(_PID, F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    joined = with_lag.join(F.broadcast(carried), _PID, "left")
    same_key = F.col("__first") & (F.col(f"__before.{key}") == F.col(key))
    out = joined.select(
        *df.columns,
        *[
            F.when(same_key, F.col(f"__before.__v_{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
            for c in carry
        ],
    )
    return out


def longest_true_run(
    df: DataFrame,
    key: str,
    order_by: list[str],
    flag: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Per ``key``: rows, TRUE rows and the longest run of consecutive TRUE ``flag`` values in ``order_by`` order.

    ``order_by`` must make the order unique within a key; ``flag`` must not
    be NULL.  The rows are range-partitioned on (key, order), so a key with a
    large share of the rows spans several tasks.  Each task summarises its
    slice of a key (rows, TRUE rows, leading run, trailing run, longest inner
    run, all TRUE), and the slices of a key, one per partition it spans, are
    folded in partition order with ``aggregate``.
    """
    ranged = ranged_once(df.select(key, *order_by, flag), [key, *order_by], _PID, num_partitions)
    w = Window.partitionBy(_PID, key).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows with the same count of FALSE rows before them form one run of TRUE rows.
    tagged = ranged.withColumn("__falses", F.sum(F.when(~F.col(flag), 1).otherwise(0)).over(w))
    slices = tagged.groupBy(_PID, key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(flag)).alias("trues"),
        F.max("__falses").alias("__last_run"),
    )
    runs = tagged.where(F.col(flag)).groupBy(_PID, key, "__falses").agg(F.count(F.lit(1)).alias("__len"))
    per_slice = (
        runs.join(slices, [_PID, key], "right")
        .groupBy(_PID, key, "rows", "trues", "__last_run")
        .agg(
            F.coalesce(F.max(F.when(F.col("__falses") == 0, F.col("__len"))), F.lit(0)).alias("lead"),
            F.coalesce(F.max(F.when(F.col("__falses") == F.col("__last_run"), F.col("__len"))), F.lit(0)).alias(
                "trail"
            ),
            F.coalesce(F.max("__len"), F.lit(0)).alias("best"),
        )
    )
    parts = per_slice.groupBy(key).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col(_PID).alias("pid"),
                    F.col("rows").cast("long").alias("rows"),
                    F.col("trues").cast("long").alias("trues"),
                    F.col("lead").cast("long").alias("lead"),
                    F.col("trail").cast("long").alias("trail"),
                    F.col("best").cast("long").alias("best"),
                    (F.col("__last_run") == 0).alias("all_true"),
                )
            )
        ).alias("__parts")
    )
    zero = F.struct(F.lit(0).cast("long").alias("open"), F.lit(0).cast("long").alias("best"))

    def merge(acc, x):
        joined = acc["open"] + x["lead"]
        return F.struct(
            F.when(x["all_true"], acc["open"] + x["rows"]).otherwise(x["trail"]).alias("open"),
            F.greatest(acc["best"], x["best"], joined).alias("best"),
        )

    folded = F.aggregate("__parts", zero, merge)
    return parts.select(
        key,
        F.aggregate("__parts", F.lit(0).cast("long"), lambda a, x: a + x["rows"]).alias("rows"),
        F.aggregate("__parts", F.lit(0).cast("long"), lambda a, x: a + x["trues"]).alias("trues"),
        folded["best"].alias("longest_run"),
    )


def with_sums_before(df: DataFrame, key: str, time: str, sums: dict[str, str], tie: str | None = None) -> DataFrame:
    """Add sums over the earlier rows of the same ``key``: ``sums`` maps new names to numeric columns.

    ``time`` is a ``timestamp_ntz`` without NULLs.  Rows at the same time follow each other by ``tie``, or
    do not count for one another if there is none.  Whole days are summed first
    and the rows of a day among themselves, so the rows of a large key spread
    over its days.
    """
    rows = df.withColumns({"_day": F.to_date(time), "_at": X.wall_micros(time)})
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    days = days.select(key, "_day", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    day = Window.partitionBy(key, "_day")
    before = day.orderBy("_at", tie).rowsBetween(Window.unboundedPreceding, -1) if tie else day.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    within = rows.withColumns({name: F.coalesce(F.sum(c).over(before), F.lit(0)) for name, c in sums.items()})
    both = within.join(days, [key, "_day"])
    return both.withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop("_day", "_at", *[f"_{name}" for name in sums])
