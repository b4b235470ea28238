"""How many orders each customer state will place in the coming weeks.

The orders of all states together give a trend and a season; they are many enough
for both.  A state takes its share of them: that of the last half year, drawn towards
its share of all earlier orders, which decides where a state has few.

Orders are counted once per state and week.  Everything after that works on these
counts, which are few however many orders there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.exprs import wall_clock
from ordermart.sources.tables import Sources

TREND_WEEKS = 78
SHARE_WEEKS = 26
YEAR = 52
# A state's share counts as if so many orders had come in its earlier share.
EARLIER_ORDERS = 100


def weekly_orders(src: Sources, before: dt.date) -> DataFrame:
    """(customer_state, week, n): orders purchased ``before`` a day, by the week's number from 1970.

    Orders without a purchase time, a found customer or that customer's state are left out.
    """
    orders = src.orders.where(F.col("order_purchase_timestamp") < wall_clock(dt.datetime.combine(before, dt.time())))
    states = src.customers.where("customer_state is not null").select("customer_id", "customer_state")
    return orders.join(states, "customer_id").groupBy("customer_state", _week(F.to_date("order_purchase_timestamp")).alias("week")).agg(F.count("*").alias("n"))


def _week(day: Column) -> Column:
    # 1970 began on a Thursday.
    return F.floor((F.unix_date(day) + 3) / 7).cast("int")


def _whole(weekly: DataFrame, first: int) -> DataFrame:
    """(week, expected): orders of all states in every week from ``first`` on for a year."""
    span = weekly.agg(F.min("week").alias("start")).select(F.explode(F.sequence("start", F.lit(first - 1))).alias("week"))
    totals = span.join(weekly.groupBy("week").agg(F.sum("n").alias("n")), "week", "left").fillna(0, ["n"])
    recent = F.col("week") >= first - TREND_WEEKS
    trend = totals.where(recent).agg(
        F.coalesce(F.regr_slope("n", "week"), F.lit(0.0)).alias("slope"), F.avg("week").alias("middle"), F.avg("n").alias("level")
    ).first()
    if trend["level"] is None:
        return totals.select("week", F.lit(0.0).alias("expected")).limit(0)
    # A week's season is how far it stood out from its half year, one year ago; half of that is taken for chance.
    around = lambda weeks: F.avg("n").over(Window.orderBy("week").rowsBetween(-weeks, weeks))
    season = totals.select((F.col("week") + YEAR).alias("week"), (F.lit(0.5) + F.try_divide(around(1), around(13)) / 2).alias("season"))
    ahead = totals.sparkSession.range(first, first + YEAR).select(F.col("id").cast("int").alias("week"))
    line = F.lit(trend["level"]) + F.lit(trend["slope"]) * (F.col("week") - F.lit(trend["middle"]))
    return ahead.join(season, "week", "left").select("week", F.greatest(line * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("expected"))


def demand_forecast(src: Sources, first_week: dt.date, weeks: int) -> DataFrame:
    """(customer_state, week_start, predicted_orders) for every state with earlier orders and each of ``weeks`` weeks.

    Learns from orders purchased before ``first_week``, a Monday; ``weeks`` may be a year's at most.
    """
    if first_week.weekday() or not 0 < weeks <= YEAR:
        raise ValueError("a forecast starts on a Monday and covers up to 52 weeks")
    first = (first_week - dt.date(1970, 1, 1)).days // 7 + 1
    weekly = weekly_orders(src, first_week)
    recent = F.sum(F.when(F.col("week") >= first - SHARE_WEEKS, F.col("n")).otherwise(0))
    states = weekly.groupBy("customer_state").agg(F.sum("n").alias("n"), recent.alias("recent"))
    # One row per state.
    every = Window.partitionBy()
    earlier = F.col("n") / F.sum("n").over(every)
    share = (F.col("recent") + EARLIER_ORDERS * earlier) / (F.sum("recent").over(every) + EARLIER_ORDERS)
    shares = states.select("customer_state", share.alias("share"))
    ahead = shares.select("*", F.explode(F.sequence(F.lit(first), F.lit(first + weeks - 1))).alias("week"))
    start = F.date_from_unix_date(F.col("week") * 7 - 3)
    return ahead.join(_whole(weekly, first), "week").select("customer_state", start.alias("week_start"), (F.col("share") * F.col("expected")).alias("predicted_orders"))
