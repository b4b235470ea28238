"""Whole orders as nested documents, for applications that read one order at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.plans import facts as Fx
from ordermart.sources import schemas as S
from ordermart.sources.tables import Sources

# Times are written by their own clock, with all six digits; NULL fields are written out.
JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}

PAYMENT = ("payment_sequential", "payment_type", "payment_installments", "payment_value")
REVIEW = ("review_id", "review_score", "review_comment_title", "review_comment_message", "review_answer_timestamp")
_WHOLE_NUMBERS = ("order_item_id", "payment_sequential", "payment_installments", "review_score")


def _entry(*columns: str) -> Column:
    return F.struct(*[F.col(c).cast("int").alias(c) if c in _WHOLE_NUMBERS else F.col(c) for c in columns])


def _listed(rows: DataFrame, name: str, entry: Column) -> DataFrame:
    """The rows of each order as a list, sorted by the entry's first field."""
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(entry)).alias(name))


def order_documents(src: Sources) -> DataFrame:
    """One row per order: its customer (NULL if not found) and lists of its items, payments and reviews.

    A list without entries is empty.  An item's category is the English name, or
    the original one where there is no translation.
    """
    english = src.translation.select("product_category_name", "product_category_name_english")
    category = X.category_label("product_category_name_english", "product_category_name").alias("category")
    products = src.products.select("product_id", "product_category_name").join(english, "product_category_name", "left").select("product_id", category)
    items = src.items.join(products, "product_id", "left")
    customers = src.customers.select("customer_id", F.struct(*S.CUSTOMERS.columns).alias("customer"))
    lists = {
        "items": _listed(items, "items", _entry("order_item_id", "product_id", "category", "seller_id", "price", "freight_value")),
        "payments": _listed(src.payments, "payments", _entry(*PAYMENT)),
        "reviews": _listed(Fx.dedup_reviews(src.reviews), "reviews", _entry(*REVIEW)),
    }
    out = src.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp").join(customers, "customer_id", "left")
    for rows in lists.values():
        out = out.join(rows, "order_id", "left")
    filled = [F.coalesce(c, F.array().cast(rows.schema[c].dataType)).alias(c) for c, rows in lists.items()]
    return out.select("order_id", "order_status", "order_purchase_timestamp", "customer", *filled)


def export_order_documents(src: Sources, path: str) -> DataFrame:
    """Write the documents to ``path``, one JSON document a line, and return them read back."""
    documents = order_documents(src)
    documents.write.options(**JSON).json(path)
    return src.orders.sparkSession.read.schema(documents.schema).options(**JSON).json(path)
