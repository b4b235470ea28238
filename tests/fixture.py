"""A hand-made five-order marketplace with known answers.

Every id, state, category and amount below is made up for the tests.
Columns not given are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources import schemas as S
from ordermart.sources.tables import Sources


def ts(s: str | None) -> dt.datetime | None:
    if not s:
        return None
    return dt.datetime.fromisoformat(s if " " in s else s + " 00:00:00")


def dec(s: str | None) -> Decimal | None:
    return Decimal(s) if s else None


def _rows(spec: S.TableSpec, given: list[str], rows: list[tuple]) -> list[tuple]:
    out = []
    for r in rows:
        values = dict(zip(given, r))
        out.append(tuple(values.get(c) for c in spec.feed_columns))
    return out


def frame(spark: SparkSession, spec: S.TableSpec, given: list[str], rows: list[tuple]) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType([f for f in spec.schema.fields if f.name not in spec.generated])
    return spark.createDataFrame(_rows(spec, given, rows), schema)


def golden_tables() -> dict[str, tuple[list[str], list[tuple]]]:
    return {
        "customers": (["customer_id", "customer_state"], [("c1", "SP"), ("c2", "RJ"), ("c3", None)]),
        "sellers": (["seller_id", "seller_state"], [("s1", "SP"), ("s2", "PR")]),
        "products": (
            ["product_id", "product_category_name"],
            [("p1", "livros"), ("p2", "jogos"), ("p3", None)],
        ),
        "category_translation": (
            ["product_category_name", "product_category_name_english"],
            [("livros", "books")],
        ),
        "shop_orders": (
            [
                "order_id",
                "customer_id",
                "order_status",
                "order_purchase_timestamp",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ],
            [
                ("o1", "c1", "delivered", ts("2017-01-01 10:00:00"), ts("2017-01-05 23:00:00"), ts("2017-01-05")),
                ("o2", "c2", "delivered", ts("2017-01-31 23:30:00"), ts("2017-02-10 01:00:00"), ts("2017-02-08")),
                ("o3", "c1", "canceled", ts("2017-02-02 09:00:00"), None, ts("2017-02-20")),
                ("o4", "c2", "unavailable", ts("2017-03-01 08:00:00"), None, ts("2017-03-10")),
                ("o5", "c3", "delivered", ts("2017-02-15 12:00:00"), ts("2017-02-18 12:00:00"), None),
            ],
        ),
        "order_items": (
            ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
            [
                ("o1", 1, "p1", "s1", ts("2017-01-03"), dec("100.00"), dec("10.00")),
                ("o1", 2, "p1", "s1", ts("2017-01-03"), dec("100.00"), dec("10.00")),
                ("o1", 3, "p2", "s2", ts("2017-01-03"), dec("50.00"), dec("20.00")),
                ("o2", 1, "p1", "s2", ts("2017-02-03"), dec("80.01"), dec("5.00")),
                ("o3", 1, "p2", "s1", ts("2020-01-01"), dec("30.00"), dec("3.00")),
                ("o5", 1, "p3", "s1", ts("2017-02-16"), dec("40.00"), dec("4.00")),
            ],
        ),
        "order_payments": (
            ["order_id", "payment_sequential", "payment_type", "payment_value"],
            [
                ("o1", 1, "credit_card", dec("250.00")),
                ("o1", 2, "voucher", dec("40.00")),
                ("o2", 1, "voucher", dec("40.00")),
                ("o2", 2, "voucher", dec("45.01")),
                ("o3", 1, "boleto", dec("33.00")),
                ("o5", 1, None, dec("44.00")),
            ],
        ),
        "order_reviews": (
            ["review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"],
            [
                ("r1", "o1", 2, ts("2017-01-06"), ts("2017-01-07")),
                ("r2", "o1", 5, ts("2017-01-08"), ts("2017-01-09")),
                ("r3", "o1", 1, ts("2017-01-20"), None),
                ("r4", "o3", 3, ts("2017-02-11"), ts("2017-02-12")),
                ("r4", "o2", 1, ts("2017-02-11"), ts("2017-02-13")),
                ("r5", "o5", 4, ts("2017-02-19"), ts("2017-02-20")),
            ],
        ),
        "geolocation": (["geolocation_zip_code_prefix"], []),
    }


FIELD_OF = {
    "shop_orders": "orders",
    "customers": "customers",
    "sellers": "sellers",
    "products": "products",
    "category_translation": "translation",
    "order_items": "items",
    "order_payments": "payments",
    "order_reviews": "reviews",
    "geolocation": "geolocation",
}


def sources_from(spark: SparkSession, tables: dict[str, tuple[list[str], list[tuple]]]) -> Sources:
    frames = {FIELD_OF[name]: frame(spark, S.SOURCE_SPECS[name], cols, rows) for name, (cols, rows) in tables.items()}
    return Sources(**frames)


def golden(spark: SparkSession) -> Sources:
    return sources_from(spark, golden_tables())
