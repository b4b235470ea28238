"""Near-duplicate documents by an inverted join over MinHash signatures.

A document is the set of its word shingles.  Its signature has one coordinate
per hash function: the smallest hash over the set.  Two documents agree on a
coordinate with a probability equal to their Jaccard similarity, so documents
that are similar enough agree on at least ``matches`` of them.

1. Documents with equal sets form a class; only one row per class goes on.
2. Classes are posted under each (coordinate, value).  Two classes with
   ``matches`` agreements must share one of the first
   ``coordinates - matches + 1`` postings of either in any fixed order, so only
   this prefix is kept, rarest postings first.
3. Each posting list counts collisions between its members and skips members
   that it has already merged.  Pairs above the threshold join classes to
   groups of candidates.
4. Within each group all pairs of full shingle sets are compared exactly, and
   the confirmed links give the components.

Long lists and groups are dealt into pairs of blocks, so none is held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.common import block_pairs, components, pieces, saved, sorted_groups

COORDINATES = 64
# At a similarity of 0.8 fewer than 38 of 64 agree for about 1 pair in 20,000.
MATCHES = 38
LIST_BLOCK = 4096
SET_BLOCK = 400_000
MARKS = 2**26

_MIX = np.random.default_rng(20_240_501).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of the ``words``-word shingles of ``text``, sorted.

    A-Z are lower-cased and words are parted by ASCII white space.  A shorter
    text is one shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(hashes) - words + 1
    if n < 1:
        whole = xxhash.xxh3_64_intdigest(b" ".join(found), seed=len(found))
        return np.array([whole] if found else [], np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(words):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return np.unique(total)


def signature(found: np.ndarray) -> np.ndarray:
    """The high half of the smallest hash of the set for each hash function."""
    return np.array([(found * m).min() for m in _MIX], np.uint64) >> np.uint64(32)


def _sketches(words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, 1000)):
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            signs = [signature(s).astype(np.uint32).view(np.int32) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("text_key"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(signs, pa.list_(pa.int32())),
                ],
                ["id", "text_key", "n_shingles", "class", "signature"],
            )

    return run


def _stars(linked: Callable[[int, np.ndarray], np.ndarray], n: int) -> Iterator[tuple[int, int]]:
    """A tree per linked group of 0..n-1; ``linked(x, rest)`` tells which of ``rest`` x links to.

    Members found once are never compared again with each other.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            new, rest = rest[hit], rest[~hit]
            queue.extend(new)
            yield from ((first, x) for x in new)


def _edges(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def _collisions(matches: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[bytes, bytes]] = []
        for group in sorted_groups(batches, ["coordinate", "value", "pair"]):
            if group.num_rows < 2:
                continue
            ids = group.column("class").to_pylist()
            signs = group.column("signature").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            agree = lambda x, rest, s=signs: (s[rest] == s[x]).sum(1) >= matches
            out += ((min(ids[x], ids[y]), max(ids[x], ids[y])) for x, y in _stars(agree, len(ids)))
            if len(out) > 10_000:
                yield _edges(sorted(set(out)))
                out = []
        yield _edges(sorted(set(out)))

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products over the elements that two or more sets hold."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, columns = np.zeros((n, n), np.float32), int(shared.sum())
    width = min(columns, max(64, 2**23 // n))
    for at in range(0, columns, width or 1):
        lo, hi = np.searchsorted(column, [at, at + width])
        held = np.zeros((n, width), np.float32)
        held[owner[lo:hi], column[lo:hi] - at] = 1
        total += held @ held.T
    return total


def _links(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["root", "pair"]):
            held = dict(zip(group.column("class").to_pylist(), group.column("shingles").to_pylist(), strict=True))
            ids, sets = list(held), [np.frombuffer(s, np.uint64) for s in held.values()]
            if len(ids) < 2:
                continue
            both, sizes = overlaps(sets), np.array([len(s) for s in sets])
            near = 100 * both >= percent * (sizes[:, None] + sizes - both)
            yield _edges([(ids[x], ids[y]) for x, y in _stars(lambda x, rest, m=near: m[x, rest], len(ids))])

    return run


def _marks(keys: DataFrame) -> np.ndarray:
    """A bit map of :data:`MARKS` bits in which the bit of every ``key`` is set; its size is fixed."""
    at = F.pmod("key", F.lit(MARKS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(63)).cast("int"))
    words = keys.groupBy(F.floor(at / 63).alias("word")).agg(F.bit_or(one).alias("bits")).toPandas()
    out = np.zeros(MARKS // 63 + 1, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"]
    return out


def _sets(words: int, marks: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Class and shingle set of the rows whose key is marked."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, 1000)):
            at = batch.column("key").to_numpy() % MARKS
            wanted = (marks[at // 63] >> (at % 63)) & 1 == 1
            found = [shingles(t, words).tobytes() for t in batch.column("text").filter(pa.array(wanted)).to_pylist()]
            keys = [xxhash.xxh3_128_digest(s) for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.binary())], ["class", "shingles"])

    return run


def _candidates(classes: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """Classes that may be linked, by collisions in their posting lists: edges (a, b)."""
    postings = classes.select("class", F.posexplode("signature").alias("coordinate", "value"))
    size = F.count(F.lit(1)).over(Window.partitionBy("coordinate", "value"))
    postings = postings.withColumn("size", size).where("size > 1")
    # Values that no other class has come first in the prefix and are left out, being without partners.
    mine = Window.partitionBy("class")
    rank = F.row_number().over(mine.orderBy("size", "coordinate", "value"))
    alone = F.lit(coordinates) - F.count(F.lit(1)).over(mine)
    prefix = postings.withColumn("rank", rank + alone).where(F.col("rank") <= coordinates - matches + 1)
    lists = prefix.select("class", "coordinate", "value", "size").join(classes.select("class", "signature"), "class")
    dealt = block_pairs(lists, "class", F.col("size"), LIST_BLOCK)
    dealt = dealt.select("coordinate", "value", "pair", "class", "signature").repartition("coordinate", "value", "pair")
    dealt = dealt.sortWithinPartitions("coordinate", "value", "pair")
    return dealt.mapInArrow(_collisions(matches), "a binary, b binary")


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, the own one included),
    ``kept`` (whether the row's id is that smallest one) and ``text_key``, the
    text's hash.  Rows without
    words link with nothing and are kept.  A NULL id is never kept unless its
    row links with nothing; repeated rows get equal results.  Other columns of
    ``docs`` are not read.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    shape = "id long, text_key long, n_shingles long, class binary, signature array<int>"
    sketches = saved(rows.mapInArrow(_sketches(words), shape), "sketches")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_key")).alias("first")
    found = sketches.where("class is not null").groupBy("class")
    some = found.agg(first, F.first("signature").alias("signature"), F.first("n_shingles").alias("n"))
    classes = saved(some.select("class", "first.id", "first.text_key", "n", "signature"), "classes")

    groups = components(_candidates(classes, COORDINATES, MATCHES))
    members = groups.withColumnRenamed("member", "class").join(classes.drop("signature"), "class")
    members = saved(members.withColumn("size", F.sum("n").over(Window.partitionBy("root"))), "members")
    # Sets are made again for one row of each candidate class; the bit map spares the other texts.
    marks = _marks(members.select(F.xxhash64("id", "text_key").alias("key")))
    keyed = rows.select(F.xxhash64("id", "text_key").alias("key"), "text")
    sets = keyed.mapInArrow(_sets(words, marks), "class binary, shingles binary").join(members.select("class", "root", "size"), "class")
    dealt = block_pairs(sets, "class", F.col("size"), SET_BLOCK).repartition("root", "pair")
    links = dealt.sortWithinPartitions("root", "pair").mapInArrow(_links(percent), "a binary, b binary")

    linked = components(links).join(classes.select(F.col("class").alias("member"), "id"), "member")
    smallest = linked.groupBy("root").agg(F.min("id").alias("smallest"))
    linked = linked.join(smallest, "root").select(F.col("member").alias("class"), "smallest")
    copies = classes.select("class", F.col("id").alias("own"))
    least = copies.join(linked, "class", "left").select("class", F.coalesce("smallest", "own").alias("least"))
    out = sketches.select("id", "text_key", "n_shingles", "class").join(least, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("least"))
    return out.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """``docs`` with one row of each component, that with the smallest id; rows without words stay."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, words=words).where("kept")
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct()
    found = found.withColumn("_key", F.xxhash64("_id", "_text"))
    row = docs[id_col].cast("long").alias("id"), F.xxhash64(docs[text_col].cast("string")).alias("text_key")
    rows = docs.select(*row, F.struct("*").alias("row")).withColumn("key", F.xxhash64("id", "text_key"))
    same = (F.col("key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text"))
    # Rows that repeat id and text are neighbours after the join; the first stays.
    repeats = Window.partitionBy("key", "id", "text_key").orderBy("key")
    return rows.join(found, same).withColumn("n", F.row_number().over(repeats)).where("n = 1").select("row.*")
