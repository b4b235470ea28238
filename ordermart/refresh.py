"""Refresh a whole mart from the command line: nine feed files in, both layers out.

    python -m ordermart.refresh --target /data/mart \\
        --feed shop_orders=/in/orders_2024.txt --feed customers=/in/clients.txt ...

Source layer and star are built in a folder of their own, which becomes the
current mart in one step once both are complete.  Readers see the earlier mart
until then, and go on seeing it if the refresh stops.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import quality as V
from ordermart.operators.quality import ConstraintViolation
from ordermart.plans import pipelines as P
from ordermart.session import get_session
from ordermart.sources import store
from ordermart.sources.csv import Feeds, MissingFeeds

MART = "mart"


def refresh(spark: SparkSession, feeds: Feeds, target: str) -> str:
    """Load the feeds, build the star and publish both together; returns the new mart's folder.

    A missing feed, a broken key or a broken reference stops the refresh before anything
    is published; differences between the star and its sources are logged as warnings.
    """
    pending = store.new_pending_folder(target, MART)
    try:
        P.load_source_layer(spark, feeds, f"{pending}/source")
        P.build_star(spark, P.read_source_layer(spark, f"{pending}/source"), f"{pending}/star")
        return store.publish_folder(spark, pending)
    except BaseException:
        store.discard(spark, pending)
        raise


def current_mart(spark: SparkSession, target: str) -> str:
    """Folder of the current mart, with its layers in ``source`` and ``star``."""
    found = store.current_version(spark, target, MART)
    if found is None:
        raise FileNotFoundError(f"no mart has been published under {target}")
    return found


def published_tables(spark: SparkSession, target: str) -> DataFrame:
    """(layer, table_name, row_count) of the sixteen tables of the current mart."""
    mart = current_mart(spark, target)
    source, star = P.read_source_layer(spark, f"{mart}/source"), P.read_star(spark, f"{mart}/star")
    counts = {"source": V.row_counts(spark, source.by_name()), "star": V.row_counts(spark, star.by_name())}
    layers = [df.select(F.lit(layer).alias("layer"), "table_name", "row_count") for layer, df in counts.items()]
    return layers[0].unionByName(layers[1])


def _feed(text: str) -> tuple[str, str]:
    table, equals, path = text.partition("=")
    if not equals or not path or table not in P.SOURCE_TABLES:
        raise argparse.ArgumentTypeError(f"{text!r} is not TABLE=PATH with one of {', '.join(P.SOURCE_TABLES)}")
    return table, path


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the refresh; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m ordermart.refresh", description="Load nine feeds, build the star and publish both.")
    parser.add_argument("--feed", action="append", type=_feed, default=[], metavar="TABLE=PATH", help="the feed of a table, once per table")
    parser.add_argument("--target", required=True, help="folder that holds the mart")
    given = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        refresh(spark, dict(given.feed), given.target)
    except (MissingFeeds, ConstraintViolation) as stopped:
        print(f"refresh stopped, the earlier mart stays current: {stopped}", file=sys.stderr)
        return 1
    for row in published_tables(spark, given.target).collect():
        print(row["layer"], row["table_name"], row["row_count"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
