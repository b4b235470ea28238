"""Column statistics of a table: rows, NULLs, distinct values, minimum, maximum.

All statistics of all columns come from one aggregation over the table
(exact distinct counts included), then are unpivoted into one row per
column.  Minimum and maximum are taken in the column's own type and only
then rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATS_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, distinct_count bigint, "
    "min_value string, max_value string"
)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a value: decimals keep their scale, timestamps print as yyyy-MM-dd HH:mm:ss[.ffffff]."""
    return c.cast("string")


def table_stats(df: DataFrame) -> DataFrame:
    """One row per column of ``df`` (in column order) with its statistics.

    Two passes over the table: one aggregate for rows, NULLs, minimum and
    maximum of every column, and one distinct count over the table turned
    into (column, value) pairs, which map-side deduplication keeps small.
    """
    fields = df.schema.fields
    simple = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
        *[_as_text(F.min(F.col(f"`{f.name}`")), f.dataType).alias(f"lo{i}") for i, f in enumerate(fields)],
        *[_as_text(F.max(F.col(f"`{f.name}`")), f.dataType).alias(f"hi{i}") for i, f in enumerate(fields)],
    )
    per_col = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.lit(f.name).alias("column_name"),
                F.col("__rows").alias("row_count"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    base = simple.select(F.inline(per_col))
    # Every value in its text form (which is one-to-one for these types), tagged with its column.
    pairs = F.array(
        *[F.struct(F.lit(i).alias("i"), F.col(f"`{f.name}`").cast("string").alias("v")) for i, f in enumerate(fields)]
    )
    values = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
    distinct = values.groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count"))
    out = base.join(distinct, "i", "left").orderBy("i")
    return out.select(
        "column_name",
        "row_count",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value",
        "max_value",
    )
