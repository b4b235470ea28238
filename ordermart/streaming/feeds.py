"""Structured Streaming jobs over the order feeds.

Feeds are folders (or single files) of Parquet that grow by new files; each
job reads one as a file stream, keeps its progress in a checkpoint folder,
and writes its result so that a stop at any point followed by a restart on
the same checkpoint gives the same final table:

* appends go through Spark's file sink, whose metadata log commits each
  micro-batch exactly once;
* keyed results (daily counts, weekly seller revenue, current reviews, order
  measures) are streaming aggregations in update mode.  Every micro-batch
  writes the rows it changed, tagged with its batch id, through
  :func:`ordermart.sources.store.write_batch`, which skips a replayed batch
  that already committed.  Reading the table takes the newest row per key.

No watermark drops rows: late rows (orders arriving weeks after their
purchase) update their key like any other.  State is one row per key (a day,
a seller-week, a review), held in the state store across restarts.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions import exprs as X
from ordermart.plans import facts as Fx
from ordermart.sources import schemas as S
from ordermart.sources import store

DELIVERED = "delivered"
_LONG_MAX = 2**63 - 1


def feed_glob(path: str) -> str:
    """A stream source path for ``path``: a folder as is, a single file as a glob naming only it.

    File streams need a folder or a glob; a glob whose last character is a
    class (``x.parque[t]``) matches exactly the file or folder ``x.parquet``.
    """
    p = path.rstrip("/")
    return p[:-1] + f"[{p[-1]}]"


def read_stream(spark: SparkSession, feed: str, spec: S.TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(feed_glob(feed))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keyed_sink(target: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, target, batch_id)

    return sink


def _start_update(df: DataFrame, target: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(_keyed_sink(target))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def read_keyed(spark: SparkSession, target: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current row per key of a keyed stream output: the one from the latest batch."""
    rows = store.read_batches(spark, target, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


# ---------------------------------------------------------------- orders


def ingest_orders(
    spark: SparkSession, feed: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each order of the feed to ``target`` once (first arrival wins); returns ``target``."""
    orders = read_stream(spark, feed, S.ORDERS, max_files_per_trigger).dropDuplicates(["order_id"])
    q = (
        orders.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.schema(S.ORDERS.schema).parquet(target)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("delivered", T.LongType()),
    ]
)


def daily_orders(
    spark: SparkSession, feed: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders and delivered orders per purchase day, maintained from the order feed."""
    orders = read_stream(spark, feed, S.ORDERS, max_files_per_trigger).where(
        F.col("order_purchase_timestamp").isNotNull()
    )
    counts = orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == DELIVERED).alias("delivered")
    )
    _run(_start_update(counts, target, checkpoint, "daily_orders"))
    return read_keyed(spark, target, DAILY_SCHEMA, ["purchase_date"])


WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("items", T.LongType()),
        T.StructField("gmv", T.DecimalType(22, 2)),
    ]
)


def weekly_seller_gmv(
    spark: SparkSession,
    items_feed: str,
    orders: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Item lines per seller and purchase week (Monday start) from the item feed joined to ``orders``."""
    items = read_stream(spark, items_feed, S.ORDER_ITEMS, max_files_per_trigger).where(
        F.col("seller_id").isNotNull()
    )
    purchase = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "week").alias("week_start")
    )
    lines = items.join(purchase, "order_id", "inner")
    agg = lines.groupBy("seller_id", "week_start").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(22,2)").alias("gmv")
    )
    _run(_start_update(agg, target, checkpoint, "weekly_seller_gmv"))
    out = read_keyed(spark, target, WEEKLY_SCHEMA, ["seller_id", "week_start"])
    return out.withColumn("gmv", F.coalesce("gmv", F.lit(0)).cast("decimal(22,2)"))


# ---------------------------------------------------------------- reviews


def _micros(ts: Column) -> Column:
    return X.wall_micros(ts)


def review_version_key() -> Column:
    """A struct whose minimum is the preferred version of a review (see ``dedup_reviews``)."""

    def desc_nulls_last(ts: str) -> Column:
        return F.coalesce(-_micros(F.col(ts)), F.lit(_LONG_MAX))

    def asc_nulls_last(c: str) -> list[Column]:
        return [F.col(c).isNull(), F.col(c)]

    parts = [desc_nulls_last("review_answer_timestamp"), desc_nulls_last("review_creation_date")]
    for c in ("order_id", "review_score", "review_comment_title", "review_comment_message"):
        parts += asc_nulls_last(c)
    payload = [F.col(c) for c in S.ORDER_REVIEWS.columns]
    names = [f"k{i}" for i in range(len(parts))] + S.ORDER_REVIEWS.columns
    return F.struct(*[p.alias(n) for p, n in zip(parts + payload, names)])


def review_latest(
    spark: SparkSession, feed: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The current version of each review while the staged review feed streams in."""
    staged = read_stream(spark, feed, S.ORDER_REVIEWS, max_files_per_trigger)
    best = staged.groupBy("review_id").agg(F.min(review_version_key()).alias("v"))
    flat = best.select(*[F.col("v")[c].alias(c) for c in S.ORDER_REVIEWS.columns])
    _run(_start_update(flat, target, checkpoint, "review_latest"))
    return read_keyed(spark, target, S.ORDER_REVIEWS.schema, ["review_id"])


# ---------------------------------------------------------------- order measures

CHANGE_COLUMNS = [
    ("kind", T.StringType()),
    ("order_id", T.StringType()),
    ("order_item_id", T.IntegerType()),
    ("product_id", T.StringType()),
    ("seller_id", T.StringType()),
    ("shipping_limit_date", T.TimestampNTZType()),
    ("price", T.DecimalType(10, 2)),
    ("freight_value", T.DecimalType(10, 2)),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
    ("payment_value", T.DecimalType(10, 2)),
    ("review_id", T.StringType()),
    ("review_score", T.IntegerType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", T.TimestampNTZType()),
    ("review_answer_timestamp", T.TimestampNTZType()),
]

MEASURE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("item_count", T.IntegerType()),
        T.StructField("gmv_items", T.DecimalType(12, 2)),
        T.StructField("payment_total", T.DecimalType(12, 2)),
        T.StructField("primary_payment_type", T.StringType()),
        T.StructField("has_review", T.BooleanType()),
        T.StructField("review_score", T.IntegerType()),
    ]
)

KINDS = {"items": S.ORDER_ITEMS, "payments": S.ORDER_PAYMENTS, "reviews": S.ORDER_REVIEWS}


def _as_change(df: DataFrame, kind: str) -> DataFrame:
    present = set(df.columns)
    return df.select(
        F.lit(kind).alias("kind"),
        *[(F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in CHANGE_COLUMNS[1:]],
    )


# Landed rows are bucketed by a hash of a key, so a micro-batch reads back
# only the buckets of the orders and reviews it touched.
LANDING_BUCKETS = 64


def _landing(base: str, kind: str) -> str:
    return f"{base.rstrip('/')}/landing/{kind}"


def _bucket(c: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")


def _with_bucket(spec: S.TableSpec) -> T.StructType:
    return T.StructType(list(spec.schema.fields) + [T.StructField("bucket", T.IntegerType())])


def _buckets_of(df: DataFrame, c: str, buckets: int) -> list[int]:
    """The distinct buckets of column ``c`` (at most ``buckets`` values)."""
    return [r[0] for r in df.select(_bucket(c, buckets).alias("b")).distinct().collect()]


def _landed(spark: SparkSession, base: str, kind: str, spec: S.TableSpec, buckets: list[int]) -> DataFrame:
    rows = store.read_batches(spark, _landing(base, kind), _with_bucket(spec))
    return rows.where(F.col("bucket").isin(buckets)).drop("bucket", "batch_id")


def _recompute(spark: SparkSession, base: str, touched: DataFrame, n_buckets: int) -> DataFrame:
    """Order measures of the ``touched`` orders from everything landed so far."""
    order_buckets = _buckets_of(touched, "order_id", n_buckets)
    items = _landed(spark, base, "items", S.ORDER_ITEMS, order_buckets).join(touched, "order_id", "left_semi")
    pays = _landed(spark, base, "payments", S.ORDER_PAYMENTS, order_buckets).join(touched, "order_id", "left_semi")
    # A review id can move between orders, so reduce every version of the
    # review ids that touch these orders before choosing per order.
    of_orders = _landed(spark, base, "reviews_by_order", S.ORDER_REVIEWS, order_buckets).join(
        touched, "order_id", "left_semi"
    )
    ids = of_orders.select("review_id").distinct()
    versions = _landed(
        spark, base, "reviews_by_id", S.ORDER_REVIEWS, _buckets_of(ids, "review_id", n_buckets)
    ).join(ids, "review_id", "left_semi")
    reviews = Fx.latest_review(Fx.dedup_reviews(versions))
    totals = Fx.item_totals(items).select("order_id", "item_count", "gmv_items")
    summary = Fx.with_payment_summary(touched, Fx.payment_totals(pays))
    return (
        summary.join(totals, "order_id", "left")
        .join(reviews.select("order_id", "has_review", "review_score"), "order_id", "left")
        .select(
            "order_id",
            F.coalesce("item_count", F.lit(0)).cast("int").alias("item_count"),
            F.coalesce("gmv_items", F.lit(0)).cast("decimal(12,2)").alias("gmv_items"),
            "payment_total",
            "primary_payment_type",
            F.coalesce("has_review", F.lit(False)).alias("has_review"),
            F.col("review_score").cast("int").alias("review_score"),
        )
    )


def incremental_order_measures(
    spark: SparkSession,
    feeds: dict[str, str],
    base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    buckets: int = LANDING_BUCKETS,
) -> StreamingQuery:
    """Maintain order measures under ``base`` from the item, payment and review feeds.

    ``feeds`` maps ``items``, ``payments`` and ``reviews`` to feed paths.
    Each micro-batch lands its rows (items and payments bucketed by order,
    reviews both by order and by review id), then recomputes only the orders
    it touched, plus orders sharing a touched review id, from the landed
    buckets those orders and reviews fall in, and writes their new measures.
    ``buckets`` must stay the same across restarts of one ``base``.
    Returns the finished query.
    """
    streams = [_as_change(read_stream(spark, feeds[k], KINDS[k], max_files_per_trigger), k) for k in KINDS]
    changes = streams[0].unionByName(streams[1]).unionByName(streams[2])
    measures_target = f"{base.rstrip('/')}/measures"
    landing = {
        "items": ("items", "order_id"),
        "payments": ("payments", "order_id"),
        "reviews_by_order": ("reviews", "order_id"),
        "reviews_by_id": ("reviews", "review_id"),
    }

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for folder, (kind, key) in landing.items():
                rows = batch.where(F.col("kind") == kind).select(*KINDS[kind].feed_columns)
                store.write_batch(
                    rows.withColumn("bucket", _bucket(key, buckets)), _landing(base, folder), batch_id, ["bucket"]
                )
            direct = batch.where(F.col("order_id").isNotNull()).select("order_id")
            review_ids = batch.where((F.col("kind") == "reviews") & F.col("review_id").isNotNull()).select(
                "review_id"
            ).distinct()
            sharing = (
                _landed(spark, base, "reviews_by_id", S.ORDER_REVIEWS, _buckets_of(review_ids, "review_id", buckets))
                .join(review_ids, "review_id", "left_semi")
                .where(F.col("order_id").isNotNull())
                .select("order_id")
            )
            touched = direct.unionByName(sharing).distinct().persist()
            try:
                store.write_batch(_recompute(spark, base, touched, buckets), measures_target, batch_id)
            finally:
                touched.unpersist()
        finally:
            batch.unpersist()

    q = (
        changes.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .queryName("order_measures")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return q


def read_order_measures(spark: SparkSession, base: str, orders: DataFrame) -> DataFrame:
    """Current measures for every order of ``orders`` (defaults where nothing arrived) with its late flag."""
    current = read_keyed(spark, f"{base.rstrip('/')}/measures", MEASURE_SCHEMA, ["order_id"])
    late = orders.select(
        "order_id", X.late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("late_flag")
    )
    j = late.join(current, "order_id", "left")
    return j.select(
        "order_id",
        F.coalesce("item_count", F.lit(0)).cast("int").alias("item_count"),
        F.coalesce("gmv_items", F.lit(0)).cast("decimal(12,2)").alias("gmv_items"),
        F.coalesce("payment_total", F.lit(0)).cast("decimal(12,2)").alias("payment_total"),
        F.coalesce("primary_payment_type", F.lit("not_defined")).alias("primary_payment_type"),
        F.coalesce("has_review", F.lit(False)).alias("has_review"),
        "review_score",
        "late_flag",
    )
