"""Exact search for the largest inner products, over vectors grouped by length.

An inner product is the product of both lengths and the cosine between them.
Vectors are sorted by length and cut into buckets.  Once a query knows ``k``
scores, its threshold divided by its own length and the longest vector of a
bucket is the cosine that a vector there must reach:

* above 1 the bucket has nothing and is passed over;
* a high cosine leaves each coordinate little room, so the query's largest
  coordinates sort out most vectors (coordinate pruning);
* a low one rules out only the shorter vectors (length pruning).

Products of the vectors left are computed in whole numbers and decide alone.
Vectors and queries are both dealt into parts, and every part of the queries
meets every part of the vectors in a task of its own: it holds its queries,
while the vectors pass by, longest first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.common import pieces, saved

BUCKET = 8192
QUERY_BLOCK = 512
# Queries that a task holds while it looks for first thresholds, and while it searches.
SEEDED, HELD = 2048, 16384
# Below this, sorting out vectors by coordinates takes longer than computing their products.
HIGH_COSINE = 0.95
FOCUS = 3
_EXACT = 2.0**53
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

_BLOCK = "dims int, longest double, rows array<long>, ids array<long>, matrix binary"
_QUERIES = f"{_BLOCK}, least array<long>, last array<long>"


def _narrow(matrix: np.ndarray) -> np.ndarray:
    """``matrix`` in the shortest whole numbers that hold it."""
    for kind in ("<i2", "<i4"):
        if matrix.size and np.iinfo(kind).min <= matrix.min() and matrix.max() <= np.iinfo(kind).max:
            return matrix.astype(kind)
    return matrix.astype("<i8")


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in (p for b in batches for p in pieces(b, size)):
        dims = np.array([len(v) for v in batch.column("v")], np.int32)
        for d in np.unique(dims):
            part = batch.take(pa.array(np.flatnonzero(dims == d)))
            one = lambda values, kind, n=part.num_rows: pa.ListArray.from_arrays([0, n], values.cast(kind))
            matrix = part.column("v").flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([d], pa.int32()),
                    pa.array([max(part.column("length").to_pylist())], pa.float64()),
                    one(part.column("row"), pa.int64()),
                    one(part.column("id"), pa.int64()),
                    pa.array([_narrow(matrix).tobytes()], pa.binary()),
                ],
                ["dims", "longest", "rows", "ids", "matrix"],
            )


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix.astype(np.float64) ** 2).sum(1))


def _products(queries: np.ndarray, vectors: np.ndarray, most: float) -> np.ndarray:
    """Whole inner products; ``most`` bounds every partial sum and tells whether doubles hold them exactly."""
    if most < _EXACT:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    whole = queries.astype(object) @ vectors.astype(object).T
    return np.minimum(np.maximum(whole, _LOWEST), _HIGHEST).astype(np.int64)


def within_reach(vectors: np.ndarray, lengths: np.ndarray, query: np.ndarray, own: float, threshold: float | None) -> np.ndarray:
    """Places of the vectors whose product with ``query`` may reach ``threshold``; lengths fall."""
    if threshold is None or threshold <= 0 or not own:
        return np.arange(len(vectors))
    cosine = threshold / (own * lengths[0]) * (1 - 1e-9) if lengths[0] else 2.0
    if cosine > 1:
        return np.arange(0)
    long_enough = int(np.searchsorted(-lengths, -threshold / own * (1 - 1e-9), "right"))
    left = np.arange(long_enough)
    if cosine >= HIGH_COSINE:
        # Angles add up: a vector within angle t of the query has each coordinate's angle within t of the query's.
        turn = np.arccos(min(1.0, cosine))
        for f in np.argsort(-np.abs(query))[:FOCUS]:
            angle = np.arccos(np.clip(query[f] / own, -1, 1))
            low, high = np.cos(min(np.pi, angle + turn)) - 1e-9, np.cos(max(0.0, angle - turn)) + 1e-9
            x = vectors[left, f] / lengths[left]
            left = left[(x >= low) & (x <= high)]
    return left


@dataclass
class _Block:
    """Vectors of one block with their row numbers and ids; ``none`` marks missing ids, which sort last."""

    vectors: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    ids: np.ndarray
    none: np.ndarray

    @classmethod
    def read(cls, row: dict) -> _Block:
        n, dims = len(row["rows"]), row["dims"]
        width = len(row["matrix"]) // (n * dims) if dims else 8
        vectors = np.frombuffer(row["matrix"], f"<i{width}").reshape(n, dims).astype(np.int64)
        ids = np.array([_HIGHEST if i is None else i for i in row["ids"]], np.int64)
        return cls(vectors, _lengths(vectors), np.array(row["rows"], np.int64), ids, np.array([i is None for i in row["ids"]]))

    def longest_first(self) -> _Block:
        order = np.argsort(-self.lengths, kind="stable")
        # One coordinate of all vectors is read at a time.
        vectors = np.asfortranarray(self.vectors[order])
        return _Block(vectors, *(x[order] for x in (self.lengths, self.rows, self.ids, self.none)))


class _Search:
    """A block of queries and the best ``k`` vectors that each has met.

    A vector counts if its score is above ``least``, or equal to it with an id up to ``last``.
    """

    def __init__(self, row: dict, k: int) -> None:
        self.row, self.k, self.queries = row, k, _Block.read(row)
        n = len(self.queries.rows)
        self.least = np.array(row["least"] or [_LOWEST] * n, np.int64)
        self.last = np.array(row["last"] or [_HIGHEST] * n, np.int64)
        # Query, score, id and whether the id is missing, sorted.
        self.best = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)

    def meet(self, bucket: _Block) -> None:
        own, longest = self.queries.lengths, bucket.lengths[0]
        cosine = np.maximum(self.least, 0) / np.maximum(own * longest, 1e-300)
        sharp = cosine >= HIGH_COSINE
        found = []
        for q in np.flatnonzero(sharp):
            near = within_reach(bucket.vectors, bucket.lengths, self.queries.vectors[q], own[q], float(self.least[q]))
            if len(near):
                found.append(self._reached(np.array([q]), near, bucket))
        if len(wide := np.flatnonzero(~sharp)):
            # The vectors that are long enough for any of these queries.
            enough = np.min(np.maximum(self.least[wide], 0) / np.maximum(own[wide], 1e-300)) * (1 - 1e-9)
            near = np.arange(np.searchsorted(-bucket.lengths, -enough, "right"))
            if len(near):
                found.append(self._reached(wide, near, bucket))
        if found:
            self._keep([np.concatenate(c) for c in zip(self.best, *found, strict=True)])

    def _reached(self, asked: np.ndarray, near: np.ndarray, bucket: _Block) -> tuple[np.ndarray, ...]:
        vectors = bucket.vectors[near]
        scores = _products(self.queries.vectors[asked], vectors, self.queries.lengths[asked].max() * bucket.lengths[0])
        least = self.least[asked]
        if len(near) > self.k + 1:
            # One more than k, as the query itself may be among them.
            new = np.flatnonzero(least == _LOWEST)
            least[new] = np.partition(scores[new], -self.k - 1, axis=1)[:, -self.k - 1]
        at, v = np.nonzero(scores >= least[:, None])
        q, score, v = asked[at], scores[at, v], near[v]
        good = (bucket.rows[v] != self.queries.rows[q]) & ((score > self.least[q]) | (bucket.ids[v] <= self.last[q]))
        return q[good], score[good], bucket.ids[v[good]], bucket.none[v[good]]

    def _keep(self, found: list[np.ndarray]) -> None:
        q, score, ids, none = found
        order = np.lexsort((none, ids, ~score, q))
        q = q[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.best = tuple(x[order][rank < self.k] for x in found)
        ends = order[rank == self.k - 1]
        self.least[found[0][ends]], self.last[found[0][ends]] = score[ends], ids[ends]

    def thresholds(self) -> pa.RecordBatch:
        row = self.row | {"least": self.least.tolist(), "last": self.last.tolist()}
        return pa.RecordBatch.from_pylist([{c: row[c] for c in _QUERY_SCHEMA.names}], _QUERY_SCHEMA)

    def results(self) -> pa.RecordBatch:
        q, score, ids, none = self.best
        asked = self.queries
        columns = [pa.array(asked.rows[q]), pa.array(asked.ids[q], mask=asked.none[q]), pa.array(ids, mask=none), pa.array(score)]
        return pa.RecordBatch.from_arrays(columns, ["query_row", "query_id", "vec_id", "score"])


_LONGS = pa.list_(pa.int64())
_QUERY_SCHEMA = pa.schema(
    [("dims", pa.int32()), ("longest", pa.float64()), ("rows", _LONGS), ("ids", _LONGS), ("matrix", pa.binary()), ("least", _LONGS), ("last", _LONGS)]
)


def _searched(k: int, result: Callable[[_Search], pa.RecordBatch]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let the queries of each place meet its vectors, which follow them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[_Search] = []
        here = None
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            if here != (row["place"], row["dims"]):
                yield from map(result, held)
                held, here = [], (row["place"], row["dims"])
            if row["asks"]:
                held.append(_Search(row, k))
            elif held:
                bucket = _Block.read(row).longest_first()
                for search in held:
                    search.meet(bucket)
        yield from map(result, held)

    return run


def _meetings(queries: DataFrame, buckets: DataFrame, parts: int, cells: int) -> DataFrame:
    """Every part of the queries with every cell of the buckets, each pair in one place: queries first, then long vectors."""
    dealt = lambda n: F.pmod(F.xxhash64(F.col("rows")[0]), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = queries.withColumn("part", dealt(parts)).withColumn("cell", every(cells)).withColumn("asks", F.lit(True))
    met = buckets.withColumn("cell", dealt(cells)).withColumn("part", every(parts)).withColumn("asks", F.lit(False))
    both = asking.unionByName(met, allowMissingColumns=True).withColumn("place", F.col("cell") * parts + F.col("part"))
    placed = both.drop("cell", "part").repartitionById(parts * cells, "place")
    return placed.sortWithinPartitions("place", "dims", F.desc("asks"), F.desc("longest"))


def top_products(
    vectors: DataFrame,
    is_query: str,
    *,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner products for every row that meets ``is_query``.

    ``is_query`` is a condition on ``id``.  Components are scaled and rounded
    down to whole numbers, so scores are exact; components and scores beyond
    64 bits stop at that range.  Every row but the query's own is a candidate,
    if it has as many components.  Ties go to the smaller id, NULL last.
    Vectors that are NULL or hold NULL, NaN or infinite components take no part.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = vectors[vector_col].cast("array<double>")
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), v.alias("x")).where(F.col("x").isNotNull() & F.forall("x", finite))
    rows = rows.select("id", F.transform("x", lambda x: F.floor(x * scale)).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = saved(rows.select(F.monotonically_increasing_id().alias("row"), "id", "v", length.alias("length")), "vectors")
    by_length = rows.repartitionByRange(F.desc("length"), "row").sortWithinPartitions(F.desc("length"))
    buckets = saved(by_length.mapInArrow(partial(_blocks, size=BUCKET), _BLOCK), "buckets")
    asked = saved(rows.where(is_query).repartition("row").mapInArrow(partial(_blocks, size=QUERY_BLOCK), _BLOCK), "queries")
    total, asking = (df.agg(F.coalesce(F.sum(F.size("rows")), F.lit(0))).first()[0] for df in (buckets, asked))

    # First thresholds come from the bucket of the longest vectors.
    place = F.struct("longest", F.col("rows")[0].alias("row"))
    first = F.broadcast(buckets.groupBy("dims").agg(F.max(place).alias("first")).select("first.row"))
    longest = buckets.join(first, F.col("rows")[0] == F.col("row"), "left_semi")
    unknown = [F.lit(None).cast("array<long>").alias(c) for c in ("least", "last")]
    seeds = _meetings(asked.select("*", *unknown), longest, -(-asking // SEEDED) or 1, 1)
    asked = saved(seeds.mapInArrow(_searched(k, _Search.thresholds), _QUERIES), "thresholds")

    # Every cell returns up to k vectors per query, so their number grows more slowly than the vectors'.
    met = _meetings(asked, buckets, -(-asking // HELD) or 1, isqrt(total) // 32 + 1)
    found = met.mapInArrow(_searched(k, _Search.results), "query_row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
