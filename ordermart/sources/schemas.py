"""Declared schemas of the source layer and the star.

Every table has one explicit spec: its Spark schema, primary key, required
columns, text-length limits and foreign keys.  Column names follow the raw
feeds exactly, including their misspellings (``product_name_lenght``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
SHORT = T.ShortType()
LONG = T.LongType()
DBL = T.DoubleType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
FACT_MONEY = T.DecimalType(12, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``columns`` of the child to ``parent_columns`` of ``parent``."""

    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    value_range: dict[str, tuple[int, int]] = field(default_factory=dict)
    references: tuple[ForeignKey, ...] = ()
    generated: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def feed_columns(self) -> list[str]:
        """Columns present in the raw feed (generated columns excluded)."""
        return [c for c in self.columns if c not in self.generated]


CUSTOMERS = TableSpec(
    "customers",
    _schema(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", STR),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    key=("customer_id",),
    required=("customer_id",),
    max_length={"customer_state": 2},
)

SELLERS = TableSpec(
    "sellers",
    _schema(
        ("seller_id", STR),
        ("seller_zip_code_prefix", STR),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    key=("seller_id",),
    required=("seller_id",),
    max_length={"seller_state": 2},
)

PRODUCTS = TableSpec(
    "products",
    _schema(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    key=("product_id",),
    required=("product_id",),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    _schema(("product_category_name", STR), ("product_category_name_english", STR)),
    key=("product_category_name",),
    required=("product_category_name",),
)

ORDERS = TableSpec(
    "shop_orders",
    _schema(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    key=("order_id",),
    required=("order_id",),
    references=(ForeignKey("orders_customer", ("customer_id",), "customers", ("customer_id",)),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _schema(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    required=("order_id", "order_item_id"),
    references=(
        ForeignKey("items_order", ("order_id",), "shop_orders", ("order_id",)),
        ForeignKey("items_product", ("product_id",), "products", ("product_id",)),
        ForeignKey("items_seller", ("seller_id",), "sellers", ("seller_id",)),
    ),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    _schema(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    required=("order_id", "payment_sequential"),
    references=(ForeignKey("payments_order", ("order_id",), "shop_orders", ("order_id",)),),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    _schema(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    key=("review_id",),
    required=("review_id",),
    value_range={"review_score": (1, 5)},
    references=(ForeignKey("reviews_order", ("order_id",), "shop_orders", ("order_id",)),),
)

GEOLOCATION = TableSpec(
    "geolocation",
    _schema(
        ("geolocation_id", LONG),
        ("geolocation_zip_code_prefix", STR),
        ("geolocation_lat", DBL),
        ("geolocation_lng", DBL),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ),
    key=("geolocation_id",),
    required=("geolocation_id",),
    max_length={"geolocation_state": 2},
    generated=("geolocation_id",),
)

SOURCE_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CUSTOMERS,
        SELLERS,
        PRODUCTS,
        CATEGORY_TRANSLATION,
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        GEOLOCATION,
    )
}

# ---------------------------------------------------------------- star layer

D_DATE = TableSpec(
    "d_date",
    _schema(
        ("date_key", INT),
        ("date", DATE),
        ("year", SHORT),
        ("month", SHORT),
        ("quarter", SHORT),
        ("month_name", STR),
        ("day_name", STR),
        ("week_of_year", SHORT),
        ("day_of_month", SHORT),
        ("day_of_week", SHORT),
        ("is_weekend", BOOL),
    ),
    key=("date_key",),
    required=("date_key", "date"),
)

D_CUSTOMER = TableSpec(
    "d_customer",
    _schema(
        ("customer_key", LONG),
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", STR),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    key=("customer_key",),
    required=("customer_key", "customer_id"),
)

D_SELLER = TableSpec(
    "d_seller",
    _schema(
        ("seller_key", LONG),
        ("seller_id", STR),
        ("seller_zip_code_prefix", STR),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    key=("seller_key",),
    required=("seller_key", "seller_id"),
)

D_PRODUCT = TableSpec(
    "d_product",
    _schema(
        ("product_key", LONG),
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_category_name_english", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    key=("product_key",),
    required=("product_key", "product_id"),
)

D_PAYMENT_TYPE = TableSpec(
    "d_payment_type",
    _schema(("payment_type_key", SHORT), ("payment_type", STR)),
    key=("payment_type_key",),
    required=("payment_type_key", "payment_type"),
)

F_ORDER = TableSpec(
    "f_order",
    _schema(
        ("order_id", STR),
        ("customer_key", LONG),
        ("purchase_date_key", INT),
        ("delivered_date_key", INT),
        ("estimated_delivery_date_key", INT),
        ("order_status", STR),
        ("item_count", INT),
        ("gmv_items", FACT_MONEY),
        ("freight_total", FACT_MONEY),
        ("payment_total", FACT_MONEY),
        ("primary_payment_type_key", INT),
        ("has_review", BOOL),
        ("review_score", SHORT),
        ("delivery_days", INT),
        ("late_flag", BOOL),
    ),
    key=("order_id",),
    required=("order_id", "customer_key", "purchase_date_key", "primary_payment_type_key", "has_review"),
)

F_ORDER_ITEM = TableSpec(
    "f_order_item",
    _schema(
        ("order_id", STR),
        ("order_item_id", INT),
        ("customer_key", LONG),
        ("seller_key", LONG),
        ("product_key", LONG),
        ("purchase_date_key", INT),
        ("shipping_limit_date_key", INT),
        ("order_status", STR),
        ("late_flag", BOOL),
        ("item_price", FACT_MONEY),
        ("freight_value", FACT_MONEY),
        ("qty", INT),
    ),
    key=("order_id", "order_item_id"),
    required=(
        "order_id",
        "order_item_id",
        "customer_key",
        "seller_key",
        "product_key",
        "purchase_date_key",
        "qty",
    ),
)

STAR_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (D_DATE, D_CUSTOMER, D_SELLER, D_PRODUCT, D_PAYMENT_TYPE, F_ORDER, F_ORDER_ITEM)
}
