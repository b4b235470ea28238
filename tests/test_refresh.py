"""The command-line refresh: one mart after another, never a mix."""

import logging

from fixture import golden_tables
from ordermart import refresh as R
from ordermart.plans import pipelines as P
from ordermart.sources import csv as CSV
from ordermart.sources import store
from test_load import tables_with, write_feeds


def options(folder, skip=()):
    return [x for name in P.SOURCE_TABLES if name not in skip for x in ("--feed", f"{name}={CSV.feed_path(str(folder), name)}")]


def test_refresh_publishes_both_layers_together(spark, tmp_path, capsys, caplog):
    target = ["--target", str(tmp_path / "out")]
    write_feeds(spark, str(tmp_path / "first"), golden_tables())
    with caplog.at_level(logging.WARNING):
        assert R.main([*options(tmp_path / "first"), *target]) == 0
    rows = R.published_tables(spark, target[1]).collect()
    assert len(rows) == 16 and {r.layer for r in rows} == {"source", "star"}
    assert {r.table_name: r.row_count for r in rows}["shop_orders"] == 5
    first = R.current_mart(spark, target[1])

    # A broken reference, made up for the test, and missing feeds stop the refresh; the first mart stays.
    lost = tables_with(lambda t: t["customers"][1].pop())
    write_feeds(spark, str(tmp_path / "second"), lost)
    assert R.main([*options(tmp_path / "second"), *target]) == 1
    assert "constraint" in capsys.readouterr().err
    assert R.main([*options(tmp_path / "first", skip=("sellers", "products")), *target]) == 1
    said = capsys.readouterr().err
    assert "sellers" in said and "products" in said
    assert R.current_mart(spark, target[1]) == first
    assert R.published_tables(spark, target[1]).collect() == rows
    assert store.list_subdirs(spark, f"{target[1]}/{R.MART}") == [first.rsplit("/", 1)[1]]

    assert R.main([*options(tmp_path / "first"), *target]) == 0
    assert R.current_mart(spark, target[1]) != first
    assert R.published_tables(spark, target[1]).collect() == rows
