"""The two whole jobs: raw feeds to source layer, and source layer to star.

``load_source_layer`` reads the nine CSV feeds, reduces the staged reviews,
numbers the geolocation rows, validates every key before anything is
written, then replaces the nine source tables and reports their row counts.

``build_star`` writes the dimensions, builds the facts on the written keys,
checks keys and references, publishes all seven tables together, stores column
statistics with them and reconciles the facts with the source.  Differences
there are logged as warnings and never fail the job; a broken key or reference
does, and leaves the earlier star in place.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.operators import quality as V
from ordermart.operators.keys import add_row_id
from ordermart.plans import checks as C
from ordermart.plans import facts as Fx
from ordermart.plans import questions as Q
from ordermart.plans import star_rules as R
from ordermart.plans.star import Star, build_dimensions, star_from_dimensions
from ordermart.plans.storage import clustered, store_table_stats
from ordermart.sources import csv as CSV
from ordermart.sources import schemas as S
from ordermart.sources import store
from ordermart.sources.tables import Sources, conform

log = logging.getLogger(__name__)

T = TypeVar("T")

SOURCE_TABLES = tuple(S.SOURCE_SPECS)

# Layout column of the written facts (a folder per purchase month); readers
# select the declared columns, so it never shows in the facts' schema.
FACT_MONTH = "purchase_month"
FACTS = ("f_order", "f_order_item")


def _first_violation(checks: list[tuple[str, DataFrame]]) -> None:
    """Run all checks in one job and raise on the first one that finds a violating row."""
    found = reduce(DataFrame.union, [v.select(F.lit(i).alias("place")).limit(1) for i, (_, v) in enumerate(checks)])
    if places := [r["place"] for r in found.collect()]:
        raise V.ConstraintViolation(checks[min(places)][0])


def _side_by_side(spark: SparkSession, job: Callable[[str], T], names: Iterable[str]) -> dict[str, Future[T]]:
    """Run ``job`` for every name, a few at a time, so that small tables do not wait for large ones."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(inheritable_thread_target(spark)(job), name) for name in names}


def load_source_layer(spark: SparkSession, feeds: CSV.Feeds, target: str) -> DataFrame:
    """Load the nine feeds into the source layer at ``target``.

    ``feeds`` is a folder with one ``<table>.csv`` each, or a map from table to path.

    Each feed is converted and type-checked in one pass into a copy in the shared
    work folder; reviews are reduced there.  Keys and references are checked on these
    columnar copies, reading only the key columns.  Nothing is written to ``target``
    before all checks have passed; then all nine tables are written and published
    together.  Returns (table_name, row_count) of the tables, by name.
    """
    CSV.check_feeds_exist(spark, feeds, SOURCE_TABLES)
    read = _side_by_side(spark, lambda name: CSV.read_feed(spark, feeds, S.SOURCE_SPECS[name]), SOURCE_TABLES)
    staged = {name: done.result() for name, done in read.items()}
    staged["order_reviews"] = store.staged(Fx.dedup_reviews(staged["order_reviews"]), "reviews")
    checks: list[tuple[str, DataFrame]] = []
    for name in C.UNIQUE_KEY_TABLES:
        spec = S.SOURCE_SPECS[name]
        checks.append((f"{name}.not_null", V.null_violations(staged[name], list(spec.required))))
        checks.append((f"{name}.primary_key", V.duplicate_keys(staged[name], list(spec.key))))
    for fk in C.FOREIGN_KEYS:
        child = staged[C.FK_CHILD[fk.name]]
        checks.append((fk.name, V.orphans(child, list(fk.columns), staged[fk.parent], list(fk.parent_columns))))
    _first_violation(checks)
    staged["geolocation"] = conform(add_row_id(staged["geolocation"], "geolocation_id"), S.GEOLOCATION)
    written = _side_by_side(spark, lambda name: store.write_pending(staged[name], target, name), staged)
    pending = {name: done.result() for name, done in written.items() if not done.exception()}
    if len(pending) < len(written):
        discard_all(spark, pending)
        raise next(e for done in written.values() if (e := done.exception()))
    for path in pending.values():
        store.publish(spark, path)
    tables = {name: store.read_table(spark, target, name, S.SOURCE_SPECS[name].schema) for name in SOURCE_TABLES}
    return V.row_counts(spark, tables)


def read_source_layer(spark: SparkSession, base: str) -> Sources:
    """The current source tables written by :func:`load_source_layer`."""

    def rd(name: str) -> DataFrame:
        return store.read_table(spark, base, name, S.SOURCE_SPECS[name].schema)

    return Sources(
        orders=rd("shop_orders"),
        customers=rd("customers"),
        sellers=rd("sellers"),
        products=rd("products"),
        translation=rd("category_translation"),
        items=rd("order_items"),
        payments=rd("order_payments"),
        reviews=rd("order_reviews"),
        geolocation=rd("geolocation"),
    )


def read_star(spark: SparkSession, base: str) -> Star:
    """The current star tables written by :func:`build_star`."""

    def rd(name: str) -> DataFrame:
        return store.read_table(spark, base, name, S.STAR_SPECS[name].schema)

    return Star(*(rd(n) for n in S.STAR_SPECS))


def _write_star_table(df: DataFrame, target: str, name: str) -> str:
    """Write a star table as a pending version.

    Facts are laid out by purchase month and sorted by order_id, so month filters
    prune folders and order joins skip row groups.
    """
    if name not in FACTS:
        return store.write_pending(df, target, name)
    return store.write_pending(clustered(df.select("*", fact_month()), FACT_MONTH, "order_id"), target, name, [FACT_MONTH])


def fact_month() -> Column:
    return F.trunc(X.date_of_key("purchase_date_key"), "month").alias(FACT_MONTH)


def _publish_if_sound(spark: SparkSession, pending: dict[str, str]) -> DataFrame:
    """Check the pending star tables by all rules; publish them together, or remove them if any is broken.

    Returns the report, one row per rule.
    """
    tables = {name: spark.read.schema(S.STAR_SPECS[name].schema).parquet(path) for name, path in pending.items()}
    found = R.violations(tables)
    rows = found.collect()
    sound = not any(r["violations"] for r in rows)
    for path in pending.values():
        store.publish(spark, path) if sound else store.discard(spark, path)
    return spark.createDataFrame(rows, found.schema)


def broken_rules(report: DataFrame) -> list[str]:
    """The rules of a report that rows offend against, as ``table.column rule (rows)``."""
    return [f"{r['table_name']}.{r['column_name']} {r['rule']} ({r['violations']})" for r in report.where("violations > 0").collect()]


def publish_star(spark: SparkSession, star: Star, target: str) -> DataFrame:
    """Offer a star for publication at ``target``; returns (rule, table_name, column_name, violations).

    Its tables become current together if no row offends against any rule.
    Otherwise the star is refused: the earlier one stays as it was.
    """
    pending: dict[str, str] = {}
    try:
        for name, df in star.by_name().items():
            pending[name] = _write_star_table(df, target, name)
        report = _publish_if_sound(spark, pending)
    except BaseException:
        discard_all(spark, pending)
        raise
    for rule in broken_rules(report):
        log.warning("star refused: %s", rule)
    return report


def write_star(spark: SparkSession, src: Sources, target: str) -> Star:
    """Build the star at ``target`` and return it as written.

    All seven tables are written as pending versions; the facts are built on the
    written dimension keys, the item fact on the written order fact.  These copies are checked by all rules of
    :mod:`ordermart.plans.star_rules`.  If one is broken they are removed and the
    earlier star stays current; otherwise all tables are published together.
    """
    pending: dict[str, str] = {}

    def written(df: DataFrame, name: str) -> DataFrame:
        pending[name] = _write_star_table(df, target, name)
        return spark.read.schema(S.STAR_SPECS[name].schema).parquet(pending[name])

    try:
        dims = build_dimensions(src)
        star_from_dimensions(src, Fx.Dimensions(*[written(getattr(dims, name), name) for name in R.DIMENSIONS]), written)
        report = _publish_if_sound(spark, pending)
    except BaseException:
        discard_all(spark, pending)
        raise
    if broken := broken_rules(report):
        raise V.ConstraintViolation(", ".join(broken))
    return read_star(spark, target)


def discard_all(spark: SparkSession, pending: dict[str, str]) -> None:
    for path in pending.values():
        store.discard(spark, path)


def build_star(spark: SparkSession, src: Sources, target: str) -> DataFrame:
    """Build, check and write the star with its column statistics; returns the reconciliation report."""
    written = write_star(spark, src, target)
    for name, spec in S.STAR_SPECS.items():
        store_table_stats(spark, target, name, spec.schema)
    return V.warn_on_deltas(C.reconciliation(src, written), log)


def answer_all_questions(spark: SparkSession, layer: Sources | Star, target: str) -> DataFrame:
    """Run the ten questions on ``layer`` and write each result set as a table under ``target``.

    Returns (question, layer, row_count) per question.
    """
    is_star = isinstance(layer, Star)
    questions = Q.QUESTIONS_STAR if is_star else Q.QUESTIONS_REL
    suffix = "star" if is_star else "rel"
    rows = []
    for short, fn in questions.items():
        name = f"{short}_{suffix}"
        store.write_table(fn(layer), target, name)
        n = store.read_table(spark, target, name).count()
        rows.append((name, suffix, n))
    return spark.createDataFrame(rows, "question string, layer string, row_count bigint").orderBy("question")
