import numpy as np

from ordermart.llm.top_products import top_products, within_reach

SHAPE = "vec_id long, embedding array<double>, score string"


def by_brute_force(rows, is_query, k):
    grid = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v, _ in rows]
    out = []
    for n, (i, q) in enumerate(grid):
        if is_query(i):
            best = sorted((-int(q @ v), j) for m, (j, v) in enumerate(grid) if m != n)[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    return sorted(out)


def test_equals_brute_force_for_mixed_lengths_and_ties(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 12))
    rows = [(i, (rng.choice([0.1, 1, 8]) * (centres[i % 5] + 0.1 * rng.normal(size=12))).tolist(), None) for i in range(600)]
    rows += [(600 + i, rows[i][1], None) for i in range(40)]
    got = top_products(spark.createDataFrame(rows, SHAPE), "id % 20 = 0", k=7).collect()
    assert sorted(tuple(r) for r in got) == by_brute_force(rows, lambda i: i % 20 == 0, 7)


def test_pruning_never_loses_a_vector_in_reach():
    rng = np.random.default_rng(4)
    vectors = np.floor(1024 * rng.normal(size=(500, 6))).astype(np.int64)
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.argsort(-lengths)
    vectors, lengths = vectors[order], lengths[order]
    for q in vectors[::25]:
        products = vectors @ q
        for threshold in np.sort(products)[[-2, -5, -50]]:
            near = within_reach(vectors, lengths, q, float(np.sqrt(q @ q)), float(threshold))
            assert set(np.flatnonzero(products >= threshold)) <= set(near)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, None, "a"), (2, [None, 1.0], "a"), (3, [float("nan"), 1.0], "a"), (4, [float("inf"), 1.0], "a"), (5, [1.0], "a"), (None, [0.5, 0.5], "a"), (0, [1.0, 0.0], "a"), (7, [1e30, 0.0], "a"), (10, [], "a")]
    got = top_products(spark.createDataFrame(rows, SHAPE), "id = 0", k=10).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 7, 2**63 - 1)] * 2 + [(2, 0, 1024**2)] * 2 + [(3, None, 1024 * 512)] * 2
    assert top_products(spark.createDataFrame([], SHAPE), "id = 0").collect() == []


def test_parts_of_queries_and_vectors_meet_without_broadcasts(spark, monkeypatch):
    for name, size in (("QUERY_BLOCK", 8), ("SEEDED", 16), ("HELD", 32), ("BUCKET", 100)):
        monkeypatch.setattr(f"ordermart.llm.top_products.{name}", size)
    rng = np.random.default_rng(5)
    rows = [(i, (0.2 * rng.normal(size=8)).tolist(), None) for i in range(2500)]
    rows += [(2500 + i, rows[0][1], None) for i in range(300)]
    found = top_products(spark.createDataFrame(rows, SHAPE), "id % 20 = 0", k=3)
    assert "Broadcast" not in found._jdf.queryExecution().toString()
    assert sorted(tuple(r) for r in found.collect()) == by_brute_force(rows, lambda i: i % 20 == 0, 3)
