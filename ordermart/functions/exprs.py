"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  The numeric helpers keep results exact: a mean or ratio is
computed as a decimal quotient with 18 fractional digits and rounded once,
half away from zero, which is what ``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operand type of exact quotients: 18 integer digits, 2 fractional.  The
# quotient of two such decimals keeps 18 fractional digits.
_OPERAND = "decimal(20,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded once to ``places`` digits; NULL when ``den`` is 0 or NULL."""
    q = F.try_divide(col(num).cast(_OPERAND), col(den).cast(_OPERAND))
    return F.round(q, places).cast(f"decimal(20,{places})")


def exact_percent(num: str | Column, den: str | Column, places: int) -> Column:
    """``100 * num / den`` rounded once to ``places`` digits.

    Rounding ``num / den`` at ``places + 2`` digits and scaling by 100 is the
    same as rounding the percentage, and avoids the precision a wider
    numerator would cost the quotient.
    """
    q = F.try_divide(col(num).cast(_OPERAND), col(den).cast(_OPERAND))
    return (F.round(q, places + 2) * F.lit(100)).cast(f"decimal(20,{places})")


def exact_mean(c: str | Column, places: int) -> Column:
    """Mean of the non-NULL values of ``c`` (an aggregate), exact and rounded once."""
    return exact_ratio(F.sum(col(c).cast(_OPERAND)), F.count(col(c)), places)


def share_true(flag: str | Column, places: int) -> Column:
    """Share of TRUE among the non-NULL values of a boolean (an aggregate)."""
    f = col(flag)
    return exact_ratio(F.count_if(f), F.count(f), places)


def money_sum(c: str | Column, precision: int = 22) -> Column:
    """Exact sum of a decimal column (NULL when all values are NULL)."""
    return F.sum(col(c)).cast(f"decimal({precision},2)")


def money_sum0(c: str | Column, precision: int = 22) -> Column:
    """Exact sum of a decimal column, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(f"decimal({precision},2)")


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd, computed arithmetically (no formatting)."""
    d = col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(k: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday of a date or timestamp: Monday 1 .. Sunday 7."""
    return (F.weekday(col(d)) + 1).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("int")


def late_flag(delivered: str | Column, estimated: str | Column) -> Column:
    """TRUE when the delivery date is after the estimated date, dates only; NULL if either is NULL."""
    return F.to_date(col(delivered)) > F.to_date(col(estimated))


def category_label(english: str | Column, original: str | Column) -> Column:
    """Reporting category: the English name, else the original name."""
    return F.coalesce(col(english), col(original))


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dp = p2 - p1
    dl = F.radians(col(lng2)) - F.radians(col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def exact_int_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` for integral values of any size, rounded once (half away from zero) to ``places``.

    Uses only exact decimal operations: with N = |num| * 10^places and D = den,
    the rounded quotient is (2N + D - (2N + D) mod 2D) / 2D.  NULL when ``den``
    is 0 or NULL.
    """
    n = col(num).cast("decimal(30,0)")
    d = col(den).cast("decimal(30,0)")
    big_n = F.abs(n) * F.lit(10**places).cast("decimal(8,0)")
    a = (F.lit(2) * big_n + d).cast("decimal(38,0)")
    b = (F.lit(2) * d).cast("decimal(38,0)")
    safe_b = F.when(b > 0, b)
    q = F.try_divide(a - a % F.coalesce(safe_b, F.lit(1)), safe_b)
    signed = F.signum(n).cast("decimal(1,0)") * q
    return (signed / F.lit(10**places)).cast(f"decimal(20,{places})")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal with the wall-clock value of a naive datetime.

    Built from text so that neither the Python process's nor the session's
    time zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from 1970 to a ``timestamp_ntz`` by its own clock, whatever the session's time zone."""
    t = col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    day = F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000
    return day + F.hour(t) * F.lit(3_600_000_000) + F.minute(t).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long")
