import itertools
import math
import random
from collections import Counter

import pytest

from ordermart.llm import language_model
from ordermart.llm.language_model import ADDED, cross_entropy_difference

DOCS = "doc_id long, text string, target boolean, score string"


def scored(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    return cross_entropy_difference(docs, docs.where("target").select("doc_id"))


def brute_force(rows):
    """Mean loss differences by two models held in dictionaries."""
    sequence = lambda text: ["<edge>", *text.lower().split(), "<edge>"]
    pairs = lambda text: list(itertools.pairwise(sequence(text)))
    counts = {}
    for which, texts in (("target", [r[1] for r in rows if r[2]]), ("corpus", [r[1] for r in rows])):
        both = Counter(p for t in texts for p in pairs(t))
        counts[which] = both, Counter(a for t in texts for a, _ in pairs(t))
    total = {which: sum(context.values()) for which, (_, context) in counts.items()}
    words = len(counts["corpus"][1])

    def loss(which, pair):
        both, context = counts[which]
        times = total["target"] / total[which]
        alone = (context[pair[1]] * times + ADDED) / (total["target"] + ADDED * words)
        after = (both[pair] * times + ADDED) / (context[pair[0]] * times + ADDED * words)
        return -(math.log(alone) + math.log(after)) / 2

    return {i: sum(loss("target", p) - loss("corpus", p) for p in pairs(t)) / len(pairs(t)) for i, t, *_ in rows}


@pytest.mark.parametrize("common", [2**18, 200, 20, 0])
def test_scores_equal_those_of_two_models_in_memory(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["a", "B", "b", "cé", "d", f"w{i}"], k=1 + i % 30)), i % 3 == 0, None) for i in range(120)]
    got = {r.doc_id: r.score for r in scored(spark, rows).collect()}
    assert got == pytest.approx(brute_force(rows))


def test_what_is_gathered_at_once_does_not_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 10)
    monkeypatch.setattr(language_model, "GATHERED", 200)
    monkeypatch.setattr(language_model, "TEXT", 500)
    held, gathered = spark.sparkContext.accumulator(0), language_model._gathered

    def watched(terms):
        def run(part):
            held.add(1)
            assert sum(map(len, part["keys"].to_pylist())) < 8 * 2 * 2 * 200
            return gathered(terms)(part)

        return run

    monkeypatch.setattr(language_model, "_gathered", watched)
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{rng.randrange(900)}" for _ in range(30)), i % 3 == 0, None) for i in range(150)]
    got = {r.doc_id: r.score for r in scored(spark, rows).collect()}
    assert got == pytest.approx(brute_force(rows))
    assert held.value >= 20


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    words = {like: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)] for like in (True, False)}
    rows = [(i, " ".join(rng.choices(words[i % 2 == 1], k=40)), i % 2 == 1 and i < 100, None) for i in range(200)]
    scores = {r.doc_id: r.score for r in scored(spark, rows).collect()}
    held_out = [(scores[i], i % 2) for i in range(100, 200)]
    assert max(s for s, like in held_out if like) < min(s for s, like in held_out if not like)


def test_rare_words_keep_their_own_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 10)
    rows = [(i, "the the the the " + ("wanted" if i % 2 else "other"), i % 2 == 1, None) for i in range(20)]
    scores = {r.doc_id: r.score for r in scored(spark, rows).collect()}
    assert scores[1] < scores[0]


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (None, "", True, "x"), (2, "é " * 100_000, False, "x")]
    got = scored(spark, rows).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.score) for r in got) == [(0, 0, 0.0), (1, 0, 0.0), (1, 0, 0.0), (2, 100_001, 0.0)]
    assert scored(spark, []).collect() == []


def test_repeated_rows_score_as_one_would(spark):
    rows = [(1, "a b a", True, None), (2, "a c", False, None), (2, "a c", False, None)]
    got = scored(spark, rows).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(1, 4), (2, 3), (2, 3)]
    want = brute_force(rows)
    assert all(math.isclose(r.score, want[r.doc_id]) for r in got)
