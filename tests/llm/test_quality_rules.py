import random
import re
from collections import Counter

from ordermart.llm.quality_rules import drop_poor_documents, judge, text_statistics

DOCS = "doc_id long, text string, n_words string"
LABELS = "doc_id long, quality int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_statistics_equal_plain_counting(spark):
    rng = random.Random(8)
    texts = ["", None, "a", "a b", "a b c a b c", "x x x x x", " \n \n \n", "é# é#\né# é#\n\n", "one two " * 30_000]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "\n", "#", "dd\t"]) for _ in range(rng.randrange(80))) for _ in range(80)]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    got = text_statistics(spark.createDataFrame(rows, DOCS)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == {i: counted(t or "") for i, t, _ in rows}


def rows_and_labels(n):
    """Made-up texts of which every fifth is full of signs."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9)))
    rows = [(i, " ".join(word() + ("##" if i % 5 == 0 else "") for _ in range(80)), None) for i in range(n)]
    return rows, [(i, int(i % 5 != 0)) for i in range(n // 2)] + [(None, 1), (3, None)]


def test_learned_rules_hold_on_other_rows(spark):
    rows, labels = rows_and_labels(400)
    got = judge(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {r.doc_id for r in got if not r.kept} == {i for i in range(400) if i % 5 == 0}


def test_without_labels_only_the_base_check_rejects(spark):
    rows, _ = rows_and_labels(20)
    rows += [(None, None, "x"), (7, "few words", "x"), (7, "few words", "x")]
    docs, none = spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)
    left = drop_poor_documents(docs, none)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == list(range(20))
    assert drop_poor_documents(spark.createDataFrame([], DOCS), none).collect() == []
