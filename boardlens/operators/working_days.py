"""Counting working days through a calendar of running totals.

A working day is a date from Monday to Friday that is no holiday.  The calendar holds, for every
date of a span, how many working days there were up to it, so an interval costs two look-ups
however long it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardlens.operators.joins import broadcast_if_small

# Holidays of every year: month and day.
YEARLY_HOLIDAYS = ((1, 1), (12, 25))


def calendar(spark: SparkSession, first: dt.date, last: dt.date,
             holidays: list[dt.date] | None = None) -> DataFrame:
    """Every ``day`` from first to last with the ``working_days`` up to it.

    Without a list of holidays, those of every year count.  The calendar has a row for each
    date, whatever the number of tasks, so one task can sum it up.
    """
    days = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    if holidays is None:
        free = F.lit(False)
        for month, day in YEARLY_HOLIDAYS:
            free |= (F.month("day") == month) & (F.dayofmonth("day") == day)
    else:
        free = F.col("day").isin(holidays)
    works = ((F.weekday("day") < 5) & ~free).cast("long")
    return days.select("day", F.sum(works).over(Window.orderBy("day")).alias("working_days"))


def with_working_days(rows: DataFrame, spans: dict[str, tuple[str, str]],
                      holidays: list[dt.date] | None = None) -> DataFrame:
    """Adds for each name in ``spans`` the working days after its first date up to its second.

    The number is negative if the second date comes first, and NULL if a date is missing.
    """
    used = sorted({c for span in spans.values() for c in span})
    ends = rows.agg(F.least(*map(F.min, used)) if len(used) > 1 else F.min(used[0]),
                    F.greatest(*map(F.max, used)) if len(used) > 1 else F.max(used[0])).first()
    if ends[0] is None:
        return rows.withColumns({name: F.lit(None).cast("bigint") for name in spans})
    days = calendar(rows.sparkSession, ends[0], ends[1], holidays)
    total = lambda c: F.col(f"_until_{c}")
    for c in used:
        rows = rows.join(broadcast_if_small(days.select(
            F.col("day").alias(c), F.col("working_days").alias(f"_until_{c}"))), c, "left")
    return rows.withColumns({name: total(b) - total(a) for name, (a, b) in spans.items()}).drop(
        *[f"_until_{c}" for c in used])
