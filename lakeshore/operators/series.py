"""Daily series from reports that don't come every day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar_date(text: str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null for other text and for days that no calendar has."""
    return F.when(F.col(text).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def daily_totals(reports: DataFrame, group: str, members: Sequence[str], day: str, value: str, span: int = 7) -> DataFrame:
    """Per group and calendar day the sum of its members' latest cumulative reports.

    Several reports of a member on one day count as the greatest. Only the days on which a report changes
    something are summed; running sums fill the days between, so there is never a row for each member and
    day. The series of a group goes from its first report to the last day in the table. Columns: ``members``
    that have reported, ``value``, its change since the day before (``new_<value>``), and the mean daily
    change over the last ``span`` days (``avg_new_<value>``); days before the first report count as 0.
    """
    daily = reports.groupBy(group, *members, day).agg(F.max(F.col(value).cast("long")).alias("_v"))
    order = Window.partitionBy(group, *members).orderBy(day)
    before = F.lag("_v").over(order)
    steps = daily.select(group, day, (F.col("_v") - F.coalesce(before, F.lit(0))).alias("_step"), (F.row_number().over(order) == 1).cast("long").alias("_new"))
    steps = steps.groupBy(group, day).agg(F.sum("_step").alias("_step"), F.sum("_new").alias("_new"))
    last = reports.agg(F.max(day).alias("_last"))
    # Each report day also stands for the days up to the next one; the totals don't change on those.
    following = F.lead(day).over(Window.partitionBy(group).orderBy(day))
    ahead = steps.withColumn("_next", following)
    ahead = ahead.join(F.broadcast(last)).withColumn("_until", F.coalesce(F.date_sub("_next", 1), F.col("_last")))
    days = ahead.select(group, F.explode(F.sequence(F.col(day), F.col("_until"))).alias("_day"), F.col(day).alias("_from"), "_step", "_new")
    fresh = F.col("_day") == F.col("_from")
    by_day = Window.partitionBy(group).orderBy("_day")
    total = days.select(group, F.col("_day").alias(day), F.sum(F.when(fresh, F.col("_new"))).over(by_day).alias("members"),
                        F.sum(F.when(fresh, F.col("_step"))).over(by_day).alias(value))
    by_date = Window.partitionBy(group).orderBy(day)
    change = F.col(value) - F.lag(value, 1, 0).over(by_date)
    mean = (F.col(value) - F.lag(value, span, 0).over(by_date)) / F.lit(float(span))
    return total.select(group, day, "members", value, change.alias(f"new_{value}"), mean.alias(f"avg_new_{value}"))
