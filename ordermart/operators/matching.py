"""Picking a few rows of a large table by key without shuffling all of it.

Every wanted key sets one bit of a table of at most 2**19 words, chosen by its hash.
That table is small at any data size, so it is broadcast and drops most other rows
where they are read.  What is left meets the wanted keys themselves in a join, so the
result is exact; if very many keys are wanted, only fewer rows are dropped early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
WORDS = 1 << 19


def _place(key: str) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a key."""
    place = F.pmod(F.xxhash64(key), F.lit(WORDS * WORD_BITS))
    return F.floor(place / WORD_BITS).cast("int"), F.pmod(place, F.lit(WORD_BITS)).cast("int")


def maybe_matching(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``; none that is in it is lost."""
    word, bit = _place(key)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = wanted.where(F.col(key).isNotNull()).groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    return rows.join(F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")


def matching(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, which should hold far fewer keys than ``rows``."""
    return maybe_matching(rows, wanted, key).join(wanted.select(key), key, "left_semi")
