"""Raw CSV feeds: read with the declared schema, reject values that do not fit.

Dialect: a header line, comma separator, fields quoted with ``"`` and quotes
doubled inside them, quoted fields may span lines, backslash is an ordinary
character, an unquoted empty field is NULL and ``""`` is the empty string.

Feeds are read as text and converted with ``try_cast`` in one pass, which also
counts the values of each column that do not convert; if there are any, the read
fails naming the columns.  Converting explicitly (instead of letting the typed
reader parse) keeps decimals from swallowing thousands separators and
catches bad values in columns a later query would never read.

Large files are read by many tasks, also if quoted fields span lines; see
:mod:`ordermart.sources.records`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.operators.quality import ConstraintViolation
from ordermart.sources import schemas as S
from ordermart.sources import store
from ordermart.sources.records import read_records

# A NULL marker that never occurs in data, so that unquoted empty fields and
# quoted empty strings stay apart.
_NEVER = "\u0001"

READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NEVER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Where feeds are: a folder with one <table>.csv each, or the path of each table's feed.
Feeds = str | Mapping[str, str]


class MissingFeeds(FileNotFoundError):
    """Names every absent feed; ``missing`` has the tables."""

    def __init__(self, missing: Mapping[str, str | None]):
        self.missing = list(missing)
        super().__init__("missing feeds: " + ", ".join(f"{name} ({path or 'no file given'})" for name, path in missing.items()))


def feed_path(feeds: Feeds, name: str) -> str | None:
    """Path of the feed of table ``name``; None if a map of feeds lacks it."""
    return f"{feeds.rstrip('/')}/{name}.csv" if isinstance(feeds, str) else feeds.get(name)


def check_feeds_exist(spark: SparkSession, feeds: Feeds, names: Iterable[str]) -> None:
    """Raise :class:`MissingFeeds` naming every feed that is absent."""
    paths = {n: feed_path(feeds, n) for n in names}
    missing = {n: p for n, p in paths.items() if p is None or not store.exists(spark, p)}
    if missing:
        raise MissingFeeds(missing)


def read_raw(spark: SparkSession, path: str, spec: S.TableSpec) -> DataFrame:
    """The feed's columns as text, bound by position to the spec's feed columns."""
    text = ", ".join(f"`{c}` string" for c in spec.feed_columns)
    return read_records(spark, path).select(F.from_csv("record", text, READ_OPTIONS).alias("r")).select("r.*")


def typed(raw: DataFrame, spec: S.TableSpec) -> DataFrame:
    """The columns converted to their declared types; NULL where a value does not convert."""
    types = {f.name: f.dataType for f in spec.schema.fields}
    return raw.select(*[F.col(c).try_cast(types[c]).alias(c) for c in spec.feed_columns])


def misfits(spec: S.TableSpec) -> dict[str, Column]:
    """Per feed column, how many text values do not fit its declared type or length."""
    found = {}
    for f in spec.schema.fields:
        if f.name not in spec.feed_columns:
            continue
        c = F.col(f.name)
        bad = F.lit(False)
        if not isinstance(f.dataType, T.StringType):
            bad = c.isNotNull() & c.try_cast(f.dataType).isNull()
        if f.name in spec.max_length:
            bad = bad | (F.char_length(c) > spec.max_length[f.name])
        found[f.name] = F.count_if(F.coalesce(bad, F.lit(False)))
    return found


def read_feed(spark: SparkSession, feeds: Feeds, spec: S.TableSpec) -> DataFrame:
    """Read feed ``spec.name`` from ``feeds``; fail naming every column holding an unfit value.

    The feed is parsed once: what is returned is a copy in the shared work folder.
    """
    check_feeds_exist(spark, feeds, [spec.name])
    seen = Observation()
    counted = read_raw(spark, feed_path(feeds, spec.name), spec).observe(seen, *[n.alias(c) for c, n in misfits(spec).items()])
    copy = store.staged(typed(counted, spec), f"feed-{spec.name}")
    bad = [c for c, n in seen.get.items() if n]
    if bad:
        raise ConstraintViolation(f"{spec.name}.types", "values that do not fit: " + ", ".join(bad))
    return copy


def write_feed(df: DataFrame, folder: str, name: str, files: int | None = None) -> str:
    """Write ``df`` as feed ``name`` in the dialect :func:`read_feed` reads."""
    path = feed_path(folder, name)
    # Timestamps as yyyy-MM-dd HH:mm:ss[.ffffff], keeping microseconds.
    text_ts = [
        F.col(f.name).cast("string").alias(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    out = df.select(*text_ts)
    out = out.repartition(files) if files else out
    w = out.write.mode("errorifexists")
    for k, v in WRITE_OPTIONS.items():
        if v is not None:
            w = w.option(k, v)
    w.csv(path)
    return path
