"""Text folding for case- and accent-insensitive grouping.

Spark has no Unicode normalisation function, so folding runs as a vectorised
pandas UDF: Arrow moves whole batches of strings to Python, where
``unicodedata`` decomposes them (NFD) and drops the combining marks.  The
rest of the work (lower-casing, trimming, tokenising, counting) stays in
built-in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Words are maximal runs of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def strip_marks(text: str) -> str:
    """NFD-decompose ``text`` and remove every combining mark."""
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.category(ch).startswith("M"))


@pandas_udf(T.StringType())
def _strip_marks_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: strip_marks(v) if isinstance(v, str) else None)


def fold_accents(c: str | Column) -> Column:
    """Text with accents and other combining marks removed (NULL stays NULL)."""
    return _strip_marks_udf(F.col(c) if isinstance(c, str) else c)


def fold_key(c: str | Column) -> Column:
    """Folded comparison key: no marks, lower case, trimmed, inner white space collapsed."""
    folded = F.lower(fold_accents(c))
    return F.trim(F.regexp_replace(folded, r"(?U)\s+", " "))


def words(c: str | Column) -> Column:
    """Array of the words of a folded text (see :data:`WORD_PATTERN`)."""
    return F.regexp_extract_all(c if isinstance(c, Column) else F.col(c), F.lit(WORD_PATTERN), 0)
