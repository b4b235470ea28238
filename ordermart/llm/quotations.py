"""Conversations from messages that quote each other.

Replies repeat what they answer behind ``>`` marks, once more for each level.
A quotation is normalised and hashed whole, by lines and by pairs of lines, each
also with the deeper quotation that it answers, as a message that says no more
than thanks is known by what it thanks for.  Every hash leads to the last message
before that has the same, and all of them together choose the one answered.
These links order each conversation from its first message to the last reply,
without the quotations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ordermart.llm.common import pieces, saved

_MARKS = r"^\s*((?:>[ \t]?)+)"
# The line that mail programs put before a quotation, in some languages.
_INTRODUCTION = r"(?i)\b(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$"


_LINE_MARKS, _INTRODUCES, _SIGNS = re.compile(_MARKS), re.compile(_INTRODUCTION), re.compile(r"[\W_]+")


def _hash(*parts: bytes) -> bytes:
    return xxhash.xxh3_64_digest(b"".join(parts))


def clues(text: str) -> tuple[set[bytes], dict[bytes, tuple[int, int, int]]]:
    """Hashes of what a message says itself, and of what it quotes with the rank of each as evidence.

    The rank is whether the deeper quotation agrees too, the level (nearer ones
    are greater), and how many levels agree as a whole.  Case, punctuation and
    white space do not count.
    """
    said: dict[int, list[bytes]] = {}
    for line in re.split(r"\r?\n", text):
        marks = _LINE_MARKS.match(line)
        line = line[marks.end() :] if marks else line
        if (plain := _SIGNS.sub("", line.lower())) and not _INTRODUCES.search(line):
            said.setdefault(marks[1].count(">") if marks else 0, []).append(plain.encode("utf-8", "replace"))
    levels = sorted(said)
    whole = [_hash(*said[level]) for level in levels]
    own: set[bytes] = set()
    quoted: dict[bytes, tuple[int, int, int]] = {}
    for i, level in enumerate(levels):
        found, key = {}, b""
        for n, block in enumerate(whole[i:], 1):
            key = _hash(key, block)
            found[key] = (int(n > 1 or i + 1 == len(levels)), -level, n)
        lines = said[level]
        for part in [*zip(lines), *zip(lines, lines[1:])]:
            key = _hash(_hash(*part))
            found.setdefault(key, (0, -level, 0))
            if i + 1 < len(levels):
                found.setdefault(_hash(key, whole[i + 1]), (1, -level, 0))
        if level == 0:
            own = set(found)
        else:
            for key, rank in found.items():
                quoted[key] = max(rank, quoted.get(key, rank))
    return own, quoted


def _clue_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per hash; those of what a message says itself have no rank."""
    for batch in (p for b in batches for p in pieces(b, 1000)):
        rows = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            own, quoted = clues(text)
            rows += [(i, key, None, None, None) for key in own]
            rows += [(i, key, *rank) for key, rank in quoted.items()]
        at, keys, *ranks = zip(*rows) if rows else [()] * 5
        ids = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("id", "sent")]
        keys = pa.array([int.from_bytes(k, "big", signed=True) for k in keys], pa.int64())
        yield pa.RecordBatch.from_arrays([*ids, keys, *(pa.array(r, pa.int32()) for r in ranks)], ["id", "sent", "key", "deeper", "level", "levels"])


def _last_writers(found: DataFrame) -> DataFrame:
    """For each quoted hash the last message before that says it, and how many do.

    Rows are dealt out by hash and time, so that even a hash that many messages
    share is spread over tasks; what earlier tasks have of it is added.  Every
    quoted hash looks twice: before all messages of its own time, and among them,
    as times may be coarse or missing.
    """
    looks = F.when(F.col("level").isNull(), F.array(F.lit(1))).otherwise(F.array(F.lit(0), F.lit(1)))
    found = found.withColumn("among", F.explode(looks))
    dealt = saved(found.repartitionByRange("key", "sent", "among", "id").withColumn("part", F.spark_partition_id()), "clues")
    says = F.col("level").isNull()
    writer = F.when(says, F.struct("sent", "id"))
    # Only the first and last hash of a part can go on in another.
    ends = dealt.groupBy("part").agg(F.min("key").alias("a"), F.max("key").alias("b")).select(F.explode(F.array("a", "b")).alias("key")).distinct()
    parts = dealt.join(F.broadcast(ends), "key", "left_semi").groupBy("key", "part").agg(F.max(writer).alias("w"), F.count(writer).alias("n"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("key", "part", F.max("w").over(before).alias("earlier"), F.sum("n").over(before).alias("more")).where("more > 0")
    within = Window.partitionBy("key", "part").orderBy("sent", "among", "id", says).rowsBetween(Window.unboundedPreceding, -1)
    rows = dealt.withColumn("last", F.max(writer).over(within)).withColumn("n", F.count(writer).over(within)).where(~says)
    rows = rows.join(F.broadcast(earlier), ["key", "part"], "left")
    return rows.select(
        "id", "deeper", "level", "levels", (1 - F.col("among")).alias("before"), F.coalesce("last", "earlier").alias("writer"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")
    ).where("writer is not null")


def _roots(parents: DataFrame) -> DataFrame:
    """(id, root, depth) from (id, parent), where first messages have no parent.

    Every step doubles the distance that a message knows its ancestors over.
    """
    start = F.coalesce("parent", "id").alias("root"), F.col("parent").isNotNull().cast("long").alias("depth")
    known = saved(parents.select("id", *start), "ancestors")
    while True:
        above = known.select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        further = known.join(above, "root")
        known = saved(further.select("id", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "more"), "ancestors")
        done = known.where("more > 0").isEmpty()
        known = known.drop("more")
        if done:
            return known


def link_quotations(
    messages: DataFrame, *, id_col: str = "message_id", sent_col: str = "sent", text_col: str = "text"
) -> DataFrame:
    """One row per message with its place in a conversation and its text without quotations.

    A message answers the earlier message that says what it quotes at the first
    level, and that quotes what it quotes below.  If there is none, it answers the
    one with the next level, or else with the rarest of the quoted lines; among
    equals, the latest.  Returns ``message_id``,
    ``parent_id`` (NULL for a first message), ``conversation_id`` (the first
    message's id), ``depth`` (replies above it), ``sent`` and ``text``; ordered
    by depth and sent, each conversation reads from question to answer.  Rows
    with equal ids count as one message, the earliest; rows without id are left
    out, as nothing can refer to them.  A NULL text is empty.  Other columns are
    not read.
    """
    text = F.coalesce(messages[text_col].cast("string"), F.lit(""))
    rows = messages.select(messages[id_col].cast("string").alias("id"), messages[sent_col].alias("sent"), text.alias("text"))
    rows = rows.where("id is not null").groupBy("id").agg(F.min(F.struct("sent", "text")).alias("m")).select("id", "m.sent", "m.text")
    rows = saved(rows, "messages")

    shape = StructType(rows.select("id", "sent").schema.fields).add("key", LongType())
    for name in ("deeper", "level", "levels"):
        shape = shape.add(name, IntegerType())
    rank = F.max(F.struct("deeper", "level", "levels", "before")).alias("rank")
    # Dealing rows out by range reads them twice, so they are written first.
    found = saved(rows.mapInArrow(_clue_rows, shape), "hashes")
    votes = _last_writers(found).groupBy("id", "writer").agg(rank, F.round(F.sum(1 / F.col("n")), 6).alias("rare"))
    parents = votes.groupBy("id").agg(F.max(F.struct("rank", "rare", "writer")).alias("best")).select("id", F.col("best.writer.id").alias("parent"))
    linked = saved(rows.select("id").join(parents, "id", "left"), "parents")

    lines = F.transform(F.split("text", r"\r?\n"), _level_and_line)
    own = F.filter(lines, lambda x: (x["level"] == 0) & ~x["line"].rlike(_INTRODUCTION))
    body = F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"))
    out = rows.select("id", "sent", F.regexp_replace(body, r"^\s+|\s+$", "").alias("text")).join(linked, "id").join(_roots(linked), "id")
    return out.select(
        F.col("id").alias("message_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("conversation_id"),
        "depth",
        "sent",
        "text",
    )


def _level_and_line(line: Column) -> Column:
    marks = F.regexp_extract(line, _MARKS, 1)
    level = F.length(F.regexp_replace(marks, "[^>]", ""))
    return F.struct(level.alias("level"), F.regexp_replace(line, _MARKS, "").alias("line"))
