"""Exact k-means over integer vectors that rescans only vectors whose place is in doubt.

A vector stays with its centroid as long as the gap between its distance to the
next nearest centroid and to its own is not used up by what centroids have moved
since it was last measured.  Vectors lie in blocks; in every block each cluster
keeps a heap of these gaps, offset by the movement the cluster had seen when the
gap was measured.  Movement then adds to one number per cluster instead of
changing every gap: a round pops the vectors whose gap has expired and measures
only those against all centroids.

The blocks of vectors are dealt out once and stay on disk where they are.  Only
heaps (a sixteenth of the vectors' size) are written each round, and only sums
over clusters reach the driver.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import saved

BLOCK = 4096
BLOCKS_PER_TASK = 32
# Beyond this, squared distances over thousands of components would not fit 64 bits.
LARGEST = 2**25
# Gaps this small are measured again: square roots are rounded.
DOUBT = 1e-3

_HEAPS = "clusters binary, gaps binary, rows binary"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (vectors by centroids) between whole numbers.

    Doubles are exact for small components; for others 64-bit products may wrap
    around, which their differences undo.
    """
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if 4 * int(largest) ** 2 * vectors.shape[1] < 2**53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


def _blocks(dimensions: int, scale: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), dimensions), False))
            values = pc.list_flatten(batch.column(1)).to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
            usable = np.isfinite(values).all(1)
            grid = np.clip(np.floor(scale * values[usable]), -LARGEST, LARGEST).astype("<i4")
            ids = batch.column(0).filter(pa.array(usable))
            for at in range(0, len(ids), BLOCK):
                yield pa.RecordBatch.from_pydict(
                    {"block": [number], "ids": [ids[at : at + BLOCK].to_pylist()], "vectors": [grid[at : at + BLOCK].tobytes()]}
                )
                number += 1

    return run


def _first(k: int, dimensions: int, seed: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` vectors of a task whose ids have the smallest hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[str, bytes]] = []
        for batch in batches:
            for ids, vectors in zip(batch.column("ids").to_pylist(), batch.column("vectors").to_pylist(), strict=True):
                width = 4 * dimensions
                named = ((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), n) for n, i in enumerate(ids))
                best += [(h, vectors[n * width : (n + 1) * width]) for h, n in heapq.nsmallest(k, named)]
                best = heapq.nsmallest(k, best)
        yield pa.RecordBatch.from_pydict({"hash": [h for h, _ in best], "vector": pa.array([v for _, v in best], pa.binary())})

    return run


class Heaps:
    """The clusters of a block's vectors, with one heap of (gap, row) per cluster."""

    def __init__(self, rows: int, k: int, stored: tuple[bytes, bytes, bytes] | None = None):
        self.clusters = np.full(rows, -1, "<i4")
        self._heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]
        self._new = stored is None
        if stored:
            self.clusters = np.frombuffer(stored[0], "<i4").copy()
            gaps, places = np.frombuffer(stored[1], "<f8").tolist(), np.frombuffer(stored[2], "<i4").tolist()
            ends = np.cumsum(np.bincount(self.clusters, minlength=k)).tolist()
            for c, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                self._heaps[c] = list(zip(gaps[start:end], places[start:end], strict=True))

    def expired(self, moved: np.ndarray) -> np.ndarray:
        """Take out the rows whose gap the movement of their cluster has used up."""
        if self._new:
            self._new = False
            return np.arange(len(self.clusters))
        out = []
        for heap, spent in zip(self._heaps, moved.tolist(), strict=True):
            while heap and heap[0][0] <= spent + DOUBT:
                out.append(heapq.heappop(heap)[1])
        return np.array(out, int)

    def put(self, rows: np.ndarray, distances: np.ndarray, moved: np.ndarray) -> None:
        """Give ``rows`` to their nearest centroids (ties: the first) and file their new gaps."""
        nearest = distances.argmin(1)
        own = np.sqrt(distances[np.arange(len(rows)), nearest])
        others = distances.astype(float)
        others[np.arange(len(rows)), nearest] = np.inf
        gaps = np.sqrt(others.min(1)) - own + moved[nearest]
        self.clusters[rows] = nearest
        for c, gap, row in zip(nearest.tolist(), gaps.tolist(), rows.tolist(), strict=True):
            heapq.heappush(self._heaps[c], (gap, row))

    def stored(self) -> tuple[bytes, bytes, bytes]:
        entries = [e for heap in self._heaps for e in heap]
        return self.clusters.tobytes(), np.array([g for g, _ in entries], "<f8").tobytes(), np.array([r for _, r in entries], "<i4").tobytes()


def _assign(centroids: np.ndarray, moved: np.ndarray, last: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bring every block up to date; returns heaps and changed sums, or ids and distances the last time."""
    k, dimensions = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], "<i4").reshape(-1, dimensions)
                heaps = Heaps(len(vectors), k, row["clusters"] and (row["clusters"], row["gaps"], row["rows"]))
                before = heaps.clusters.copy()
                rows = heaps.expired(moved)
                if len(rows):
                    heaps.put(rows, squared_distances(vectors[rows], centroids), moved)
                if last:
                    off = vectors.astype(np.int64) - centroids[heaps.clusters]
                    yield pa.RecordBatch.from_pydict(
                        {"id": pa.array(row["ids"], pa.int64()), "cluster": heaps.clusters, "distance": (off * off).sum(1)}
                    )
                    continue
                changed = np.flatnonzero(heaps.clusters != before)
                known = changed[before[changed] >= 0]
                np.add.at(sums, heaps.clusters[changed], vectors[changed])
                np.subtract.at(sums, before[known], vectors[known])
                counts += np.bincount(heaps.clusters, minlength=k) - np.bincount(before[before >= 0], minlength=k)
                state = dict(zip(("clusters", "gaps", "rows"), ([x] for x in heaps.stored()), strict=True))
                yield _told({"block": [row["block"]], **state})
        if not last:
            yield _told({"cluster": list(range(k)), "n": counts.tolist(), "sums": sums.tolist()})

    return run


_ROUND = pa.schema(
    [("block", pa.int64()), ("clusters", pa.binary()), ("gaps", pa.binary()), ("rows", pa.binary())]
    + [("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]
)


def _told(columns: dict[str, list]) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * rows), f.type) for f in _ROUND], schema=_ROUND)


def _totals(found: DataFrame, k: int, dimensions: int) -> tuple[list[int], list[list[int]]]:
    """What the counts and component sums of all clusters have changed by: ``k`` rows, whatever the input."""
    places = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(dimensions)]
    counts, sums = [0] * k, [[0] * dimensions for _ in range(k)]
    for c, n, *total in found.where("cluster is not null").groupBy("cluster").agg(F.sum("n"), *places).collect():
        counts[c], sums[c] = n, [int(t) for t in total]
    return counts, sums


def cluster(
    vectors: DataFrame, k: int, rounds: int, *, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, list[list[int]]]:
    """Group vectors around ``k`` centroids by ``rounds`` rounds of Lloyd's algorithm, in exact whole numbers.

    A component x becomes floor(scale * x), held within +-2**25.  The first
    centroids are the vectors whose ids have the smallest SHA-256 of
    ``<seed>:<id>``.  Every round gives each vector to its nearest centroid (ties:
    the smaller number) and moves the centroids to the floor of their vectors'
    mean; a centroid without vectors stays.  Then vectors are assigned once more.

    Returns (``id``, ``cluster``, ``distance``: squared) per vector, and the centroids.
    Vectors that are NULL, of another length or hold a NULL or non-finite
    component are left out.  Repeated rows count each.  With fewer than ``k``
    vectors every one is a first centroid; an empty table gives no rows and no
    centroids.  Other columns are not read.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"))
    blocks = saved(rows.mapInArrow(_blocks(dimensions, scale), "block long, ids array<long>, vectors binary"), "vector-blocks")
    first = blocks.mapInArrow(_first(k, dimensions, seed), "hash string, vector binary").orderBy("hash", "vector").limit(k).collect()
    centroids = np.array([np.frombuffer(r["vector"], "<i4") for r in first], np.int64).reshape(-1, dimensions)
    k = len(centroids)
    shape = "id long, cluster int, distance long"
    if not k:
        return vectors.sparkSession.createDataFrame([], shape), []
    # Dealt by block once: later joins with the heaps move only the heaps.
    tasks = -(-blocks.count() // BLOCKS_PER_TASK)
    blocks = blocks.repartition(max(tasks, vectors.sparkSession.sparkContext.defaultParallelism), "block").persist(StorageLevel.DISK_ONLY)
    moved = np.zeros(k)
    counts, sums = [0] * k, [[0] * dimensions for _ in range(k)]
    state = None
    for _ in range(rounds):
        found = saved(_with_heaps(blocks, state).mapInArrow(_assign(centroids, moved, False), f"block long, {_HEAPS}, cluster int, n long, sums array<long>"), "heaps")
        more, change = _totals(found, k, dimensions)
        counts = [a + b for a, b in zip(counts, more, strict=True)]
        sums = [[a + b for a, b in zip(x, y, strict=True)] for x, y in zip(sums, change, strict=True)]
        new = np.array([[s // n for s in total] if n else old for total, n, old in zip(sums, counts, centroids.tolist(), strict=True)], np.int64)
        drift = np.sqrt(((new - centroids).astype(float) ** 2).sum(1))
        fastest = np.argsort(-drift)[:2]
        # A gap closes by what its own centroid and the fastest other one have moved.
        moved = moved + drift + np.where(np.arange(k) == fastest[0], drift[fastest[-1]] if k > 1 else 0, drift[fastest[0]])
        centroids, state = new, found.where("block is not null").select("block", "clusters", "gaps", "rows")
    out = saved(_with_heaps(blocks, state).mapInArrow(_assign(centroids, moved, True), shape), "clusters")
    blocks.unpersist()
    return out, centroids.tolist()


def _with_heaps(blocks: DataFrame, state: DataFrame | None) -> DataFrame:
    if state is None:
        return blocks.select("*", *[F.lit(None).cast("binary").alias(c) for c in ("clusters", "gaps", "rows")])
    return blocks.join(state.hint("shuffle_hash"), "block")


def with_inertia(clustered: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add the summed distance of each cluster and of all (at most 2**63 - 1), and the SHA-256 of each centroid's components."""
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = {r["cluster"]: int(r["total"]) for r in clustered.groupBy("cluster").agg(total.alias("total")).collect()}
    most = 2**63 - 1
    rows = [
        (c, min(sums.get(c, 0), most), min(sum(sums.values()), most), hashlib.sha256(",".join(map(str, v)).encode()).hexdigest())
        for c, v in enumerate(centroids)
    ]
    shape = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return clustered.join(F.broadcast(clustered.sparkSession.createDataFrame(rows, shape)), "cluster")
