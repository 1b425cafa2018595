"""Cycle-time percentiles over any range of dates, from stored daily summaries.

A summary is a quantile sketch of the cycle times of one project's tasks that finished on one
day.  Summaries merge, so a percentile over weeks or years reads a few small rows per day and
never the tasks again, and a new day only adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 800            # keeps the rank of a percentile within about 0.4 percent
LEVELS = {"p50": 0.5, "p85": 0.85, "p95": 0.95}


def daily_summaries(finished: DataFrame) -> DataFrame:
    """One row per project and finish date: the number of tasks and a sketch of their days."""
    return finished.groupBy("project_id", F.to_date("finished_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("cycle_days", SKETCH_SIZE).alias("sketch"))


def merged_levels(summaries: DataFrame, *by: str) -> DataFrame:
    """Number of tasks and percentiles of cycle days over all summaries of each group."""
    merged = summaries.groupBy(*by).agg(
        F.sum("n").alias("n_finished"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("_sketch"))
    return merged.select(*by, "n_finished", *[
        F.kll_sketch_get_quantile_bigint("_sketch", F.lit(q)).alias(name) for name, q in LEVELS.items()])


def monthly_levels(summaries: DataFrame, months: int = 3) -> DataFrame:
    """Percentiles for each month with a finished task, over it and the months before it."""
    month = F.trunc("day", "month")
    covered = summaries.withColumn("month", F.explode(F.sequence(
        month, F.add_months(month, months - 1), F.expr("interval 1 month"))))
    own = summaries.select("project_id", month.alias("month")).distinct()
    return merged_levels(covered.join(own, ["project_id", "month"], "left_semi"), "project_id", "month")
