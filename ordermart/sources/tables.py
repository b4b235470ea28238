"""Reading the source layer from Parquet.

A source layer is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Reads give the declared schema to the scan, so no
footers are inferred on the driver and Catalyst prunes the columns a query
does not use before the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources import schemas as S


def conform(df: DataFrame, spec: S.TableSpec, columns: list[str] | None = None) -> DataFrame:
    """Project ``df`` onto the spec's columns, cast to the declared types."""
    wanted = columns or spec.columns
    types = {f.name: f.dataType for f in spec.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in wanted])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, spec: S.TableSpec) -> DataFrame:
    """Read one source table with its declared feed schema (no footer inference on the driver).

    Generated columns (such as the geolocation id) are not part of the feed
    and are left out.
    """
    from pyspark.sql import types as T

    schema = T.StructType([f for f in spec.schema.fields if f.name not in spec.generated])
    return spark.read.schema(schema).parquet(table_path(base, spec.name))


class Sources:
    """The nine source tables of a folder, each opened on first use.

    ``reviews`` is the staged review feed, before reduction.  Tables can also
    be given directly (for instance after validation or from another store).
    """

    _FIELDS = {
        "orders": S.ORDERS,
        "customers": S.CUSTOMERS,
        "sellers": S.SELLERS,
        "products": S.PRODUCTS,
        "translation": S.CATEGORY_TRANSLATION,
        "items": S.ORDER_ITEMS,
        "payments": S.ORDER_PAYMENTS,
        "reviews": S.ORDER_REVIEWS,
        "geolocation": S.GEOLOCATION,
    }

    def __init__(self, spark: SparkSession | None = None, base: str | None = None, **tables: DataFrame):
        unknown = set(tables) - set(self._FIELDS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._spark = spark
        self._base = base
        self._tables: dict[str, DataFrame] = dict(tables)

    def _get(self, field: str) -> DataFrame:
        if field not in self._tables:
            if self._spark is None or self._base is None:
                raise KeyError(f"table {field} was not given")
            spec = self._FIELDS[field]
            self._tables[field] = read_table(self._spark, self._base, spec)
        return self._tables[field]

    orders = property(lambda self: self._get("orders"))
    customers = property(lambda self: self._get("customers"))
    sellers = property(lambda self: self._get("sellers"))
    products = property(lambda self: self._get("products"))
    translation = property(lambda self: self._get("translation"))
    items = property(lambda self: self._get("items"))
    payments = property(lambda self: self._get("payments"))
    reviews = property(lambda self: self._get("reviews"))
    geolocation = property(lambda self: self._get("geolocation"))

    def by_name(self) -> dict[str, DataFrame]:
        """All nine tables by their table names."""
        return {spec.name: self._get(field) for field, spec in self._FIELDS.items()}


def read_sources(spark: SparkSession, base: str) -> Sources:
    """The nine source tables under ``base``, each opened lazily on first use."""
    return Sources(spark, base)
