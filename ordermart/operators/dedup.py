"""First row per key (a portable ``DISTINCT ON``).

``row_number() == 1`` over a window partitioned by the key lets Catalyst
insert a partial ``WindowGroupLimit`` before the shuffle, so each task keeps
at most one row per key before anything moves: a hot key costs one row per
task, not all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def keep_latest(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per distinct ``keys``: the first in ``order_by`` (give explicit NULL placement)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
