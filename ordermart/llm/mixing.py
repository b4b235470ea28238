"""Mixing sources of text to target weights, in blocks of fixed length.

The words of a source form one stream, document after document, which is packed
into blocks.  The mix is a row of output shards of block slots.  Each shard
draws its number of slots per source from a multinomial over what the sources
still owe, which keeps every shard near the target weights and lets the whole
mix meet them.  The slots of a source run through pseudorandom permutations of
its block numbers, one per pass, so a block comes again only after all others.
Documents learn what the mix takes of them by joining blocks on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import WORD, running_total, saved

WEIGHTS = (5, 2, 1)
PASSES = 3
BLOCK = 64
SHARD = 50_000


def targets(sizes: list[int], weights: list[float], passes: int = PASSES) -> list[float]:
    """Shares of the total size by weight, none above ``passes`` times the source's own size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        whole = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / whole >= passes * sizes[i]}
        if not full:
            for i in open_:
                out[i] = left * weights[i] / whole
            break
        for i in full:
            out[i] = float(passes * sizes[i])
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def permuted(at: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """Images of ``at`` under a pseudorandom permutation of 0..n-1 chosen by ``key``.

    A Feistel network over the next power of four, walked until it is back below ``n``.
    """
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    rounds = range(4)
    out, todo = at.astype(np.uint64), np.ones(len(at), bool)
    while todo.any():
        x = out[todo]
        left, right = x >> half, x & mask
        for r in reversed(rounds) if inverse else rounds:
            k = (key * 4 + r) * 0x9E3779B97F4A7C15 % 2**64
            if inverse:
                left, right = right ^ (_mixed(left, k) & mask), left
            else:
                left, right = right, left ^ (_mixed(right, k) & mask)
        out[todo] = (left << half) | right
        todo = out >= n
    return out.astype(np.int64)


@dataclass(frozen=True)
class Share:
    """One source's part in a mix; ``slots`` blocks, of which the last gives only ``last`` words."""

    source: str | None
    size: int
    target: float
    slots: int
    last: int


def share(source: str | None, size: int, target: float, key: int, block: int = BLOCK) -> Share:
    """How many blocks give ``round(target)`` words, knowing where the short last block comes up."""
    words = round(target)
    if not words:
        return Share(source, size, target, 0, 0)
    blocks = -(-size // block)
    missing = blocks * block - size
    passes, rest = divmod(words, size)
    if not rest:
        return Share(source, size, target, passes * blocks, block)
    short = int(permuted(np.array([blocks - 1]), blocks, key + passes, inverse=True)[0])
    slots = -(-rest // block)
    if short < slots and rest > slots * block - missing:
        slots += 1
    before = (slots - 1) * block - (missing if short < slots - 1 else 0)
    return Share(source, size, target, passes * blocks + slots, rest - before)


def shards(slots: list[int], size: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source, first slot, count): multinomial draws over the slots that sources still owe."""
    rng, owed, given, shard = np.random.default_rng(seed), np.array(slots, np.int64), np.zeros(len(slots), np.int64), 0
    while total := int(owed.sum()):
        n = min(size, total)
        drawn = np.minimum(rng.multinomial(n, owed / total), owed)
        while short := n - int(drawn.sum()):
            rest = owed - drawn
            drawn += np.minimum(rng.multinomial(short, rest / rest.sum()), rest)
        yield from ((shard, i, int(given[i]), int(k)) for i, k in enumerate(drawn) if k)
        owed, given, shard = owed - drawn, given + drawn, shard + 1


def _slots(shares: list[Share], keys: list[int], block: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                s, n = row["source_no"], -(-shares[row["source_no"]].size // block)
                slot = np.arange(row["first"], row["first"] + row["n"])
                found = np.empty(len(slot), np.int64)
                for turn in np.unique(slot // n):
                    here = slot // n == turn
                    found[here] = permuted(slot[here] % n, n, keys[s] + int(turn))
                words = np.where(slot == shares[s].slots - 1, shares[s].last, block)
                same = lambda v, k=len(slot): pa.array(np.full(k, v, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same(row["shard"]), same(s), pa.array(slot), pa.array(found), pa.array(words.astype(np.int64))],
                    ["shard", "source_no", "slot", "block", "words"],
                )

    return run


@dataclass(frozen=True)
class Mix:
    """A mix: ``slots`` in output order, and ``documents`` with what the mix takes of each.

    ``slots`` has shard, source_no, slot, block and words (how many of the
    block's words the slot gives).  ``documents`` has the input's columns in a
    struct ``row``, text_key (hash of the text), source, size, source_size,
    target, start (place in the source's stream) and taken.
    """

    shares: list[Share]
    slots: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    *,
    keep: list[str],
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    passes: int = PASSES,
    block: int = BLOCK,
    shard: int = SHARD,
    seed: int = 17,
) -> Mix:
    """Mix all documents so that each source gives the words its weight asks for.

    Sources, by code point with NULL last, have ``weights`` in turn.  Targets
    share the total size; none exceeds ``passes`` times its source.  No document
    gives more than ``passes`` times its words, and every source gives its
    target to the word.  Documents without words give none.  The list of
    sources is the recipe and is held on the driver; documents are not.  Equal
    input gives an equal mix.  ``keep`` names the columns carried along.
    """
    spark = docs.sparkSession
    text, source = docs[text_col].cast("string"), docs[source_col].cast("string")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), source.alias("source"), size.alias("size"), F.xxhash64(text).alias("text_key"))
    rows = saved(rows, "sizes")
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    wanted = targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], passes)
    keys = [(seed * 1_000_003 + i) * 16 for i in range(len(names))]
    shares = [share(s, sizes[s], t, k, block) for s, t, k in zip(names, wanted, keys, strict=True)]

    draws = spark.createDataFrame(list(shards([s.slots for s in shares], shard, seed)), "shard int, source_no int, first long, n long")
    shape = "shard int, source_no int, slot long, block long, words long"
    tasks = max(1, sum(s.slots for s in shares) // 100_000)
    slots = draws.repartition(tasks, "shard", "source_no").mapInArrow(_slots(shares, keys, block), shape)

    numbered = spark.createDataFrame([(i, s.source, s.size, s.target) for i, s in enumerate(shares)], "source_no int, name string, source_size long, target double")
    known = rows.join(F.broadcast(numbered), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = running_total(known, "source_no", F.col("size"), ["text_key", *[f"row.{c}" for c in keep]], "start")
    placed = saved(placed, "streams")

    full = F.sum((F.col("words") == block).cast("long")).alias("full")
    part = F.max(F.when(F.col("words") < block, F.col("words"))).alias("part")
    drawn = slots.groupBy("source_no", "block").agg(full, part)
    end = F.col("start") + F.col("size")
    span = F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))
    pieces = placed.where("size > 0").select("source_no", "start", "size", F.explode(span).alias("block"))
    lo = F.greatest(F.col("start") - F.col("block") * block, F.lit(0))
    hi = F.least(end - F.col("block") * block, F.lit(block))
    partly = F.greatest(F.least(hi, F.coalesce("part", F.lit(0))) - lo, F.lit(0))
    taken = pieces.join(drawn, ["source_no", "block"]).groupBy("source_no", "start").agg(F.sum(F.col("full") * (hi - lo) + partly).alias("taken"))
    # Where a document starts tells it apart from all others of its source that have words.
    start = F.when(F.col("size") > 0, F.col("start"))
    taken = taken.select(F.col("source_no").alias("_no"), F.col("start").alias("_at"), "taken")
    out = placed.join(taken, (F.col("source_no") == F.col("_no")) & (start == F.col("_at")), "left")
    return Mix(shares, slots, out.drop("_no", "_at").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` as the mix has them: each row as often as the mix takes its words, with the same columns.

    What is left beyond whole copies is rounded up or down by a hash of the row,
    so that sources still meet their targets.  Rows without words are left out.
    """
    mix = mix_sources(docs, keep=[id_col], source_col=source_col, text_col=text_col).documents.where("size > 0")
    same = mix.groupBy(F.col(f"row.{id_col}").alias("_id"), F.col("text_key").alias("_text"), F.col("source").alias("_source"))
    share = same.agg((F.sum("taken") / F.sum("size")).alias("share"))
    chance = F.pmod(F.xxhash64(F.lit("copies"), "_id", "_text"), F.lit(1_000_000)) / 1_000_000
    copies = share.withColumn("copies", F.floor(F.col("share") + chance).cast("int")).where("copies > 0")
    copies = copies.withColumn("_key", F.xxhash64("_id", "_text"))
    text = F.xxhash64(docs[text_col].cast("string"))
    rows = docs.select(F.xxhash64(docs[id_col], text).alias("key"), text.alias("text_key"), F.struct("*").alias("row"))
    met = (F.col("key") == F.col("_key")) & F.col(f"row.{id_col}").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text"))
    found = rows.join(copies, met & F.col(f"row.{source_col}").cast("string").eqNullSafe(F.col("_source")))
    return found.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
