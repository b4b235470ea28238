"""Analyses of the review feed: comments, words and answer times.

All start from the loaded reviews (one row per review_id, see
:func:`ordermart.plans.facts.dedup_reviews`).  Text is processed whole;
folding accents is the only step that leaves the JVM (an Arrow-batched
pandas UDF).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exprs as X
from ordermart.functions import text as T
from ordermart.plans.facts import dedup_reviews
from ordermart.sources.tables import Sources

# White space trimmed around comments.
_EDGE_SPACE = r"^\s+|\s+$"

MICROS_PER_HOUR = 3_600_000_000


def trimmed_comment(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def review_comment_stats(src: Sources) -> DataFrame:
    """Per review score: reviews, share with a non-blank comment, mean trimmed comment length."""
    r = dedup_reviews(src.reviews).select(
        "review_score", trimmed_comment("review_comment_message").alias("_c")
    )
    has = F.col("_c").isNotNull() & (F.char_length("_c") > 0)
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        X.exact_ratio(F.count_if(has), F.count(F.lit(1)), 4).alias("with_comment_rate"),
        X.exact_mean(F.when(has, F.char_length("_c")), 2).alias("avg_comment_chars"),
    )


def score_band(score: Column) -> Column:
    return F.when(score.isin(1, 2), F.lit("low")).when(score.isin(4, 5), F.lit("high"))


def review_word_counts(src: Sources) -> DataFrame:
    """Occurrences and reviews per (score band, folded word) over review comments."""
    r = dedup_reviews(src.reviews).where(
        F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull()
    )
    banded = r.select("review_id", score_band(F.col("review_score")).alias("score_band"), "review_comment_message")
    banded = banded.where(F.col("score_band").isNotNull())
    folded = F.lower(T.fold_accents("review_comment_message"))
    words = banded.select("review_id", "score_band", F.explode(T.words(folded)).alias("word"))
    per_review = words.groupBy("score_band", "word", "review_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_review.groupBy("score_band", "word").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("reviews")
    )


def _hours(micros: Column, count: Column | None = None) -> Column:
    """``micros / 3.6e9`` (per ``count`` when given), exact and rounded once to 2 places."""
    den = F.lit(MICROS_PER_HOUR).cast("decimal(30,0)")
    if count is not None:
        den = den * count.cast("decimal(20,0)")
    return X.exact_int_ratio(micros, den, 2)


def review_response_time(src: Sources) -> DataFrame:
    """Per review month: reviews answered, mean and longest answer time in hours."""
    r = dedup_reviews(src.reviews).where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    )
    diff = X.wall_micros("review_answer_timestamp") - X.wall_micros("review_creation_date")
    per_month = r.select(X.month_start("review_creation_date").alias("review_month"), diff.alias("_us"))
    agg = per_month.groupBy("review_month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.col("_us").cast("decimal(38,0)")).alias("_sum"),
        F.max("_us").alias("_max"),
    )
    return agg.select(
        "review_month",
        "reviews",
        _hours(F.col("_sum"), F.col("reviews")).alias("avg_answer_hours"),
        _hours(F.col("_max")).alias("max_answer_hours"),
    )
