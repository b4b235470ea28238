"""Loading deliveries whose parent rows may arrive late.

A row that names a parent not loaded yet is held back, with the names of its broken
references, and tried again with every later delivery.  Parents are loaded before
their children, so one pass also releases rows that waited for a held parent.

Each table keeps one folder per delivery with what was loaded and all that is held
after it.  Both are written and become visible together, once: a delivery that was
stopped can be loaded again and goes on where it stopped.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.sources import schemas as S
from ordermart.sources import store

# Parents stand before their children.
LOAD_ORDER = ("customers", "sellers", "products", "shop_orders", "order_items", "order_payments", "order_reviews")
CHILDREN = tuple(name for name in LOAD_ORDER if S.SOURCE_SPECS[name].references)

# Columns beside a table's own: whether a row is held, its broken references, and the delivery that brought it.
_STATE = [T.StructField("broken", T.ArrayType(T.StringType())), T.StructField("arrived", T.LongType()), T.StructField("held", T.BooleanType())]


def _after(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Every row written for a table, with the delivery after which it stood so in ``batch_id``."""
    fields = S.SOURCE_SPECS[name].schema.fields
    return store.read_batches(spark, f"{target.rstrip('/')}/{name}", T.StructType([*fields, *_STATE]))


def loaded(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The loaded rows of a table."""
    return _after(spark, target, name).where("not held").select(*S.SOURCE_SPECS[name].columns)


def held(spark: SparkSession, target: str, name: str, after: int | None = None) -> DataFrame:
    """The rows of a table held ``after`` a delivery (the last one by default), with ``broken`` and ``arrived``."""
    batches = [n for n, _ in store.committed_batches(spark, f"{target.rstrip('/')}/{name}")]
    last = max(batches, default=0) if after is None else after
    return _after(spark, target, name).where(F.col("held") & (F.col("batch_id") == last)).drop("held", "batch_id")


def _with_broken(spark: SparkSession, target: str, name: str, rows: DataFrame) -> DataFrame:
    """Add the names of the references by which a row names no loaded parent; NULL names none."""
    marks = []
    for i, reference in enumerate(S.SOURCE_SPECS[name].references):
        parents = loaded(spark, target, reference.parent).select(*[F.col(c).alias(f"_{i}_{c}") for c in reference.parent_columns]).distinct()
        pairs = [(F.col(c), F.col(f"_{i}_{p}")) for c, p in zip(reference.columns, reference.parent_columns, strict=True)]
        rows = rows.join(parents, reduce(lambda a, b: a & b, [c == p for c, p in pairs]), "left")
        set_ = reduce(lambda a, b: a & b, [c.isNotNull() for c, _ in pairs])
        marks.append(F.when(set_ & pairs[0][1].isNull(), F.lit(reference.name)))
    broken = F.array_compact(F.array(*marks)) if marks else F.array().cast("array<string>")
    return rows.withColumn("broken", broken)


def load_delivery(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, number: int) -> None:
    """Load delivery ``number`` (1, 2, ...) into ``target``, with all held rows whose parents it brings.

    ``tables`` has the delivered rows by table name; a table may be missing.  References
    compare text exactly.  Repeated rows are loaded or held each by itself.  Loading a
    delivery again changes nothing; deliveries must come in order.
    """
    for name in LOAD_ORDER:
        spec = S.SOURCE_SPECS[name]
        rows = held(spark, target, name, number - 1).drop("broken")
        if name in tables:
            new = tables[name].select(*spec.columns).withColumn("arrived", F.lit(number).cast("long"))
            rows = new.unionByName(rows)
        tried = _with_broken(spark, target, name, rows).withColumn("held", F.size("broken") > 0)
        columns = [*spec.columns, *[f.name for f in _STATE]]
        store.write_batch(tried.select(*columns), f"{target.rstrip('/')}/{name}", number, ["held"])


def load_report(spark: SparkSession, target: str) -> DataFrame:
    """Per child table: rows loaded and held by the first delivery, released later, and loaded and held in all."""
    parts = []
    for name in CHILDREN:
        last = max(n for n, _ in store.committed_batches(spark, f"{target.rstrip('/')}/{name}"))
        first, load = F.col("batch_id") == 1, ~F.col("held")
        parts.append(
            _after(spark, target, name).select(
                F.lit(name).alias("table_name"),
                F.count_if(first & load).alias("loaded_first"),
                F.count_if(first & F.col("held")).alias("held_first"),
                F.count_if(load & ~first & (F.col("arrived") == 1)).alias("released"),
                F.count_if(load).alias("loaded_total"),
                F.count_if(F.col("held") & (F.col("batch_id") == last)).alias("still_held"),
            )
        )
    return reduce(DataFrame.union, parts)
