import random
from collections import defaultdict

import numpy as np
import pytest

from ordermart.llm.mixing import mix_sources, mixed_documents, permuted, shards, targets

DOCS = "doc_id long, text string, source string, size string"


def test_permutations():
    for n in (1, 2, 5, 64, 1000):
        image = permuted(np.arange(n), n, 9)
        assert sorted(image) == list(range(n))
        assert (permuted(image, n, 9, inverse=True) == np.arange(n)).all()


def test_targets_share_all_and_respect_the_limit():
    assert targets([10, 1000, 0], [5, 2, 1]) == [30.0, 980.0, 0.0]
    assert targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert targets([], []) == [] and targets([0], [5]) == [0.0]


def test_shards_give_each_source_its_slots():
    found = list(shards([100, 7, 0, 55], 20, 1))
    assert {s: sum(n for _, i, _, n in found if i == s) for s in range(4)} == {0: 100, 1: 7, 2: 0, 3: 55}
    assert all(sum(n for k, _, _, n in found if k == shard) == 20 for shard in range(8))


@pytest.mark.parametrize("hot", [False, True])
def test_sources_meet_targets_and_documents_their_limit(spark, hot):
    rng = random.Random(7)
    rows = [(i, " ".join(["w"] * int(rng.expovariate(0.01))), "a" if hot and i % 3 else rng.choice(["a", "b", "c", "ä", None]), None) for i in range(300)]
    rows += [(1, None, "b", None), (1, None, "b", None), (None, "x y", None, None), (5, "w " * 60_000, "z", None), (9, "tiny", "tiny", None)]
    mix = mix_sources(spark.createDataFrame(rows, DOCS), keep=["doc_id"])
    got = mix.documents.collect()
    assert len(got) == len(rows) and sum(r.size for r in got) == pytest.approx(sum(r.taken for r in got), abs=5)
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert {s: round(t) for s, t in target.items()} == taken
    assert all(t <= 3 * size[s] for s, t in target.items())
    by_slots = {r.source_no: r.n for r in mix.slots.groupBy("source_no").agg({"words": "sum"}).toDF("source_no", "n").collect()}
    assert len(by_slots) == sum(t >= 0.5 for t in target.values())
    again = mix_sources(spark.createDataFrame(rows[::-1], DOCS), keep=["doc_id"]).documents.collect()
    key = lambda r: (r.row.doc_id or -1, r.text_key or 0, r.taken)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_mixed_documents_keep_their_columns(spark):
    rows = [(i, f"text number {i} " * 20, "ab"[i % 2], "x") for i in range(200)] + [(None, None, None, None)]
    left = mixed_documents(spark.createDataFrame(rows, DOCS))
    assert left.columns == ["doc_id", "text", "source", "size"]
    count = {r.source: r["count"] for r in left.groupBy("source").count().collect()}
    assert set(count) == {"a", "b"} and 1.8 < count["a"] / count["b"] < 3.4
    assert mixed_documents(spark.createDataFrame([], DOCS)).collect() == []
