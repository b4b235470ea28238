import random

import pytest

from ordermart.llm.common import components
from ordermart.llm.near_duplicates import drop_near_duplicates, near_duplicates, shingles

DOCS = "doc_id long, text string, class string"


def rows_with_copies(seed: int) -> list[tuple]:
    """Made-up texts: random words, then copies with a few words changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 20, 60, 120]))]
        texts.append(words)
        for _ in range(rng.randrange(6)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(copy)
    rng.shuffle(texts)
    return [(i * 7 + 3, " ".join(t), "clash") for i, t in enumerate(texts)]


def by_all_pairs(rows: list[tuple], words: int) -> dict[int, int]:
    sets = {i: set(shingles(t, words).tolist()) for i, t, _ in rows}
    lead = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and lead[a] != lead[b]:
                    lead[a] = lead[b] = min(lead[a], lead[b])
                    changed = True
    return lead


@pytest.mark.parametrize("words", [4, 5])
def test_components_equal_all_pairs(spark, words):
    rows = rows_with_copies(words)
    got = near_duplicates(spark.createDataFrame(rows, DOCS), words=words).collect()
    assert {r.doc_id: r.component_id for r in got} == by_all_pairs(rows, words)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    long = " ".join(f"t{i}" for i in range(30_000))
    rows = [(1, None, None), (2, "", None), (3, " \t\n", None), (4, "One two", None), (5, "one\x0btwo", None), (6, long, None), (7, long + " end", None), (None, "alone here", None), (7, long + " end", None)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS), words=4).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got}
    assert found == {1: (0, 1, True), 2: (0, 2, True), 3: (0, 3, True), 4: (1, 4, True), 5: (1, 4, False), 6: (29_997, 6, True), 7: (29_998, 6, False), None: (1, None, True)}


def test_one_row_of_each_group_stays(spark):
    rows = [(2, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "a b c d e f", "y"), (3, "other words that are long enough", "z")]
    left = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert left.columns == ["doc_id", "text", "class"]
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicates(empty).collect() == drop_near_duplicates(empty).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(f"{i * 7919 % 101:03}", f"{(i + 1) * 7919 % 101:03}") for i in range(60)] + [("s", f"s{i}") for i in range(50)]
    got = {r.member: r.root for r in components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert len(got) == 61 + 51
    assert len({got[a] for a, _ in edges[:60]}) == 1
    assert len(set(got.values())) == 2
