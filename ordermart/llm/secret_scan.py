"""Secrets in texts, with weak candidates confirmed by the parts around them.

Some strings are secrets by themselves: a value assigned to a telling name, a
cloud access key, a long run of hex digits.  Others, such as a bare random
token or a login name, mean something only next to their counterparts.  Those
parts (identifiers, secrets and endpoints) are collected from every text, the
surroundings of its identifiers are merged into disjoint scopes, and an
interval join assigns each part to its scope.  A scope that holds an access key
and a secret, or all three parts, has its weak parts reported as well.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.common import pieces, saved

KINDS = ("assign", "access", "hex", "identifier", "token")
REACH = 200
MASK = "[SECRET]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""(?<![A-Za-z])(?:access_?key_?id|client_?id|account|user(?:_?name)?|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+_.@-]{3,})""",
    re.ASCII | re.IGNORECASE,
)
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
# A random token has at least one of each.
_MIXED = [re.compile(c) for c in ("[a-z]", "[A-Z]", "[0-9]")]
_ENDPOINT = re.compile(r"[a-z][a-z0-9+]{0,15}://[^\s\"'<>]+|(?<![A-Za-z])(?:host|endpoint|server|region)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9.-]+")

_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
_PART = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("role", pa.string()), ("weak", pa.int32())])
_SHAPE = (
    "id long, text_key string, base array<struct<start: long, kind: int, end: long>>, "
    "parts array<struct<start: long, end: long, role: string, weak: int>>"
)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Secrets that need no company: (start, kind, end) in code points, sorted."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def outside(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``spans`` that overlap none of ``taken``."""
    taken = sorted(taken)
    starts, reach = [a for a, _ in taken], list(itertools.accumulate((b for _, b in taken), max))
    # Of what starts before a span's end, the furthest end must not lie beyond its start.
    before = [(span, bisect_left(starts, span[1])) for span in spans]
    return [span for span, n in before if not n or reach[n - 1] <= span[0]]


def linkable_parts(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, str, int | None]]:
    """Parts to link: (start, end, role, kind if reported only in company); none for a text without identifier."""
    named = [m.span(1) for m in _IDENTIFIER.finditer(text)] if "=" in text or ":" in text else []
    if not named and not any(kind == 1 for _, kind, _ in base):
        return []
    taken = [(a, b) for a, _, b in base]
    parts: list[tuple[int, int, str, int | None]] = [(a, b, "key" if kind == 1 else "secret", None) for a, kind, b in base]
    parts += [(a, b, "identifier", 3) for a, b in outside(named, taken)]
    ends = [m.span() for m in _ENDPOINT.finditer(text)]
    parts += [(a, b, "endpoint", None) for a, b in ends]
    tokens = [m.span() for m in _TOKEN.finditer(text) if all(c.search(m[0]) for c in _MIXED)]
    parts += [(a, b, "secret", 4) for a, b in outside(tokens, taken + named + ends)]
    return parts if any(role == "secret" for _, _, role, _ in parts) else []


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (p for b in batches for p in pieces(b, 1000)):
        base, parts = [], []
        for text in batch.column("text").to_pylist():
            found = base_spans(text)
            base.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
            linked = linkable_parts(text, found)
            parts.append([{"start": a, "end": b, "role": r, "weak": w} for a, b, r, w in linked])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), pa.array(base, pa.list_(_SPAN)), pa.array(parts, pa.list_(_PART))],
            ["id", "text_key", "base", "parts"],
        )


def linked_weak_spans(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """Weak parts with their counterparts in scope: (text_key, weak), an array of spans per text.

    ``parts`` has one row per part: text_key, start, end, role, weak.
    """
    named = parts.where(F.col("role").isin("identifier", "key"))
    lo, hi = F.greatest(F.col("start") - reach, F.lit(0)), F.col("end") + reach
    around = named.select("text_key", lo.alias("lo"), hi.alias("hi"))
    earlier = Window.partitionBy("text_key").orderBy("lo", "hi")
    reached = F.max("hi").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("lo") > reached).cast("int"), F.lit(1))
    scopes = around.withColumn("opens", opens).withColumn("scope", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    scopes = scopes.groupBy("text_key", "scope").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    # Scopes and parts are cut into bins, so that they meet by key; a part is in every scope that it overlaps.
    bins = lambda a, b: F.explode(F.sequence(F.floor(F.col(a) / reach), F.floor(F.col(b) / reach)))
    placed = parts.withColumn("bin", bins("start", "end")).join(scopes.withColumn("bin", bins("lo", "hi")), ["text_key", "bin"])
    placed = placed.where("start < hi and end > lo")
    holds = lambda role: F.max((F.col("role") == role).cast("int")) == 1
    span = F.struct("start", F.col("weak").alias("kind"), "end")
    whole = placed.groupBy("text_key", "scope").agg(
        (holds("secret") & (holds("key") | (holds("identifier") & holds("endpoint")))).alias("complete"),
        F.collect_set(F.when(F.col("weak").isNotNull(), span)).alias("weak"),
    )
    return whole.where("complete and size(weak) > 0").groupBy("text_key").agg(F.flatten(F.collect_list("weak")).alias("weak"))


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in order of start and kind."""
    names = F.array(*[F.lit(k) for k in KINDS])
    text = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), text), ",")


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every whole text, one row per input row.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, how many
    spans of the self-sufficient kinds there are; ``base_sha256`` over those
    spans in writing; ``spans``, all spans in writing; ``found``, the same as an
    array; and ``text_key``, the text's MD5.  A NULL text counts as empty and
    has none.  Equal texts get equal spans.  Other columns are not read.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].cast("long").alias("id"), text.alias("text")).withColumn("text_key", F.md5("text"))
    scanned = saved(rows.select("id", "text_key", "text").mapInArrow(_scan, _SHAPE), "secrets")
    parts = scanned.where("size(parts) > 0").groupBy("text_key").agg(F.first("parts").alias("parts"))
    weak = linked_weak_spans(parts.select("text_key", F.inline("parts")))
    joined = scanned.drop("parts").join(weak, "text_key", "left")
    spans = F.when(F.col("weak").isNull(), F.col("base")).otherwise(F.array_union("base", "weak"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return joined.select(
        F.col("id").alias("doc_id"),
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
        F.array_sort(spans).alias("found"),
        "text_key",
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every one of the sorted ``spans`` replaced by :data:`MASK`; overlapping spans share a mask."""
    part = lambda start, n: F.substr(text, (start + 1).cast("int"), n.cast("int"))
    done = lambda out, at: F.struct(out.alias("out"), at.cast("long").alias("at"))

    def add(so_far: Column, span: Column) -> Column:
        out, at = so_far["out"], so_far["at"]
        apart = done(F.concat(out, part(at, span["start"] - at), F.lit(MASK)), span["end"])
        return F.when(span["start"] >= at, apart).otherwise(done(out, F.greatest(at, span["end"])))

    rest = lambda so_far: F.concat(so_far["out"], part(so_far["at"], F.length(text)))
    return F.aggregate(spans, done(F.lit(""), F.lit(0)), add, rest)


def mask_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text_col`` masked; all rows and columns stay."""
    found = find_secrets(docs, id_col=id_col, text_col=text_col).where("size(found) > 0")
    found = found.groupBy("text_key").agg(F.first("found").alias("found"))
    keyed = docs.select(F.md5(docs[text_col].cast("string")).alias("_key"), F.struct("*").alias("_row"))
    joined = keyed.join(found, keyed["_key"] == found["text_key"], "left")

    old = F.col("_row")[text_col]
    new = F.when(F.col("found").isNull(), old).otherwise(masked(old, F.col("found")))
    return joined.select([new.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns])
