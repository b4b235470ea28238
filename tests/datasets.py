"""Folders of the test data, and DuckDB over their tables."""

import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

SOURCE_TABLES = (
    "shop_orders",
    "customers",
    "sellers",
    "products",
    "category_translation",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
)


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
