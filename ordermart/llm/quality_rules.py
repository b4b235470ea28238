"""Learned rules that tell poor texts by their statistics.

The rules form a decision list: each is a conjunction of thresholds on a few
text statistics, such as "more than 0.4 symbols a word and words shorter than
six characters", and the first that holds rejects the text.  They are learned
from labelled documents by sequential covering.  A rule grows one threshold at a
time on one part of the labels, is pruned on the other part, and joins the
list if it is precise there; what it covers is set aside before the next rule.
Spark counts labels for all candidate thresholds of a step in one aggregation.
The finished list is a plain conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import WORD, saved

CUTS = 16
MOST_RULES = 8
MOST_CONDITIONS = 3
PRECISION = 0.9
LEAST_COVERED = 5

# What the rules may look at: ratios, so that long and short texts compare.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_a_word": "n_symbols / greatest(n_words, 1)",
    "marks_a_word": "n_marks / greatest(n_words, 1)",
    "capitals_a_char": "n_capitals / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """One threshold on a feature; a NULL feature never meets it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether all of the rule's conditions hold."""
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def text_statistics(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Counts over the words and lines of every whole text, in time n log n for n words.

    A NULL text has no words.  ``n_repeat_words`` counts the words inside
    three-word windows that the text has twice or more.  The columns in ``keep``
    come along in a struct ``row``.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    row = [F.struct(*[docs[c] for c in keep]).alias("row")] if keep else []
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), text.alias("text"), *row)
    rows = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    n = F.size("words")
    # Every window as its hash and place; sorted, equal windows are neighbours.
    window = F.when(
        n > 3,
        F.zip_with(
            F.zip_with(F.slice("hashes", 1, n - 2), F.slice("hashes", 2, n - 2), lambda a, b: F.xxhash64(a, b)),
            F.slice("hashes", 3, n - 2),
            lambda a, b: F.xxhash64(a, b),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    rows = rows.withColumn("windows", window)
    rows = rows.withColumn("sorted", F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda x, at: F.coalesce(F.get("sorted", at)["h"] == x["h"], F.lit(False))
    repeated = F.filter("sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    rows = rows.withColumn("places", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    # A window adds the words up to the next repeated window, three at most.
    following = F.zip_with("places", F.slice("places", 2, F.greatest(F.size("places"), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(following, F.lit(0), lambda total, x: total + x)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    rows = rows.withColumn("lines", lines)
    return rows.select(
        *(["row"] if keep else []),
        "doc_id",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        count(r"[!?#*$%&|<>]").alias("n_marks"),
        count(r"\p{Lu}").alias("n_capitals"),
        F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct_words"),
    )


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the ratios of :data:`FEATURES`."""
    return statistics.withColumns({name: F.expr(f"cast({ratio} as double)") for name, ratio in FEATURES.items()})


def _counts(rows: DataFrame, conditions: list[Condition], within: Rule) -> list[tuple[int, int]]:
    """(poor, good) rows that meet ``within`` and each condition, in one aggregation."""
    poor = F.col("poor").cast("long")
    sums = []
    for i, condition in enumerate(conditions):
        met = condition.column()
        sums += [F.sum(F.when(met, poor)).alias(f"p{i}"), F.sum(F.when(met, 1 - poor)).alias(f"g{i}")]
    got = rows.where(holds(within)).agg(*sums).first()
    return [(got[f"p{i}"] or 0, got[f"g{i}"] or 0) for i in range(len(conditions))]


def _gain(poor: int, good: int, before: tuple[int, int]) -> float:
    """Information gained on the poor rows that stay covered."""
    if not poor or not before[0]:
        return 0.0
    return poor * (math.log2(poor / (poor + good)) - math.log2(before[0] / sum(before)))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered list of rules that find poor rows.

    ``labelled`` has the :data:`FEATURES`, ``poor`` (boolean) and ``grown``
    (boolean): rules grow on rows with ``grown`` and are pruned and judged on
    the others.  No labels, or none that can be told apart, give no rules.
    """
    names = list(FEATURES)
    steps = [i / CUTS for i in range(1, CUTS)]
    shares = labelled.groupBy("poor").agg(*[F.percentile_approx(n, steps, 1000).alias(n) for n in names]).collect()
    cuts = {n: sorted({v for row in shares for v in row[n] or []}) for n in names}
    options = [Condition(n, above, v) for n in names for v in cuts[n] for above in (True, False)]
    rules: list[Rule] = []
    if len(shares) < 2:
        return rules
    left = labelled
    while len(rules) < MOST_RULES:
        rule: Rule = ()
        anything = Condition(names[0], True, -1.0)
        before = _counts(left.where("grown"), [anything], ())[0]
        while before[0] >= LEAST_COVERED and before[1] and len(rule) < MOST_CONDITIONS:
            found = _counts(left.where("grown"), options, rule)
            gains = [_gain(p, g, before) for p, g in found]
            best = max(range(len(options)), key=gains.__getitem__)
            if gains[best] <= 0:
                break
            rule, before = (*rule, options[best]), found[best]
        # Of the rule and its beginnings, keep the one most often right on the other rows.
        worth = [(_counts(left.where("not grown"), [anything], rule[:k])[0], k) for k in range(1, len(rule) + 1)]
        judged = [((p - g) / (p + g), p, -k) for (p, g), k in worth if p >= LEAST_COVERED and p >= PRECISION * (p + g)]
        if not judged:
            break
        rule = rule[: -max(judged)[2]]
        rules.append(rule)
        left = left.where(~holds(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as an expression: false where a rule rejects, else true."""
    out = F
    for rule in rules:
        out = out.when(holds(rule), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def judge(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    least_words: int = 50,
) -> DataFrame:
    """Statistics and verdict for every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 poor, 1 good); rows with a NULL
    in either are no labels.  A text fails the base check with fewer than
    ``least_words`` words or with more than half of them in repeated windows;
    the learned rules judge the rest.  Returns one row per input row with its
    counts, ``base_failed`` and ``kept``, and the columns in ``keep`` as a struct
    ``row``.  Other columns are not read.
    """
    counted = saved(text_statistics(docs, id_col=id_col, text_col=text_col, keep=keep), "statistics")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = with_features(counted.withColumn("base_failed", failed))
    known = labels.select(labels["doc_id"].cast("long").alias("_id"), labels["quality"].cast("int").alias("quality"))
    known = known.where("quality is not null").groupBy("_id").agg(F.min("quality").alias("quality"))
    labelled = counted.where("not base_failed").join(known, F.col("doc_id") == F.col("_id"))
    grown = F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2
    labelled = saved(labelled.select(*FEATURES, (F.col("quality") == 0).alias("poor"), grown.alias("grown")), "labelled")
    kept = ~F.col("base_failed") & verdict(learn_rules(labelled))
    return counted.withColumn("kept", kept).drop(*FEATURES)


def drop_poor_documents(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their columns."""
    judged = judge(docs, labels, id_col=id_col, text_col=text_col, keep=docs.columns)
    return judged.where("kept").select("row.*")
