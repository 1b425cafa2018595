"""Per-assignee statistics.

Every statistic is a ``groupBy('assignee_id')`` with map-side partial
aggregation followed, where rows need it, by a join back on a size-checked
broadcast of the (assignee-sized) result.  No window runs over
``assignee_id``: the unassigned bucket (-1) and hot users would make one
window partition hold a large share of all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions import dates

PROFILE_COLUMNS = ["assignee_completed", "assignee_avg_cycle_days", "assignee_avg_points",
                   "assignee_late_rate", "assignee_late_count", "assignee_avg_delay_days"]


def assignee_profile(finished: DataFrame) -> DataFrame:
    """History per assignee over finished tasks (with ``is_late``/``delay_days``)."""
    return finished.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("assignee_completed"),
        F.avg(F.col("cycle_days").cast("double")).alias("assignee_avg_cycle_days"),
        F.avg(F.col("points").cast("double")).alias("assignee_avg_points"),
        F.avg(F.col("is_late").cast("double")).alias("assignee_late_rate"),
        F.sum("is_late").cast("bigint").alias("assignee_late_count"),
        F.avg(F.col("delay_days").cast("double")).alias("assignee_avg_delay_days"),
    )


def attach_assignee_profile(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Puts the profile on every row; zeros for assignees without finished tasks."""
    joined = df.join(profile, "assignee_id", "left")
    return joined.fillna(0, subset=PROFILE_COLUMNS)


def assignee_training_stats(rows: DataFrame) -> DataFrame:
    """Per assignee over training rows, each row's own outcome included."""
    return rows.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("user_tasks_count"),
        F.sum("is_late").cast("bigint").alias("user_delays"),
        F.avg(F.col("is_late").cast("double")).alias("user_delay_rate"),
        F.avg(F.col("cycle_days").cast("double")).alias("user_avg_days_real"),
    )


def assignee_stats_at_start(rows: DataFrame) -> DataFrame:
    """For each training row its assignee's tasks that had finished before it started.

    ``rows`` are training rows with ``started_at`` and ``finished_at``.  Starts and
    finishes form one line of events per assignee and day; running sums over the days
    carry the earlier ones over, so a busy assignee is spread over many tasks.
    """
    starts = rows.select("task_id", "assignee_id", F.col("started_at").alias("at"),
                         F.lit(0).alias("finish"), F.lit(0).alias("late"), F.lit(0.0).alias("days"))
    finishes = rows.select("task_id", "assignee_id", F.col("finished_at").alias("at"),
                           F.lit(1).alias("finish"), F.col("is_late").alias("late"),
                           F.col("cycle_days").alias("days"))
    events = starts.unionByName(finishes).withColumn("day", F.to_date("at"))
    sums = ["finish", "late", "days"]
    earlier_days = Window.partitionBy("assignee_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = (events.groupBy("assignee_id", "day").agg(*[F.sum(c).alias(c) for c in sums])
               .select("assignee_id", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0))
                                               .alias(f"{c}_before") for c in sums]))
    # At one instant starts come first: what finishes just then is not known yet.
    same_day = Window.partitionBy("assignee_id", "day").orderBy("at", "finish").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = (events.withColumns({f"{c}_today": F.sum(c).over(same_day) for c in sums})
             .filter("finish = 0").join(carried, ["assignee_id", "day"]))
    n, late, days = (F.col(f"{c}_today") + F.col(f"{c}_before") for c in sums)
    mean = lambda total: F.when(n > 0, total / n).otherwise(0.0)
    return known.select("task_id", "assignee_id", n.cast("bigint").alias("user_tasks_count"),
                        mean(late).alias("user_delay_rate"), mean(days).alias("user_avg_days_real"))


def assignee_live_stats(tasks: DataFrame, milestones: DataFrame) -> DataFrame:
    """Scoring-time history per stored assignee over all finished tasks.

    Tasks without a due date count as not late; unassigned tasks are left
    out; unknown assignee ids are kept as they are.
    """
    done = (tasks.filter(F.col("assignee_id").isNotNull())
            .select("task_id", "assignee_id", "due_date")
            .join(milestones.filter(F.col("finished_at").isNotNull()
                                    & F.col("started_at").isNotNull()), "task_id"))
    late = F.coalesce(dates.finished_late("finished_at", "due_date"), F.lit(0))
    return done.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("user_tasks_count"),
        F.avg(late.cast("double")).alias("user_delay_rate"),
        F.avg(dates.whole_days("started_at", "finished_at").cast("double"))
        .alias("user_avg_days_real"),
    )


LIVE_COLUMNS = ["user_tasks_count", "user_delay_rate", "user_avg_days_real"]


def attach_live_stats(df: DataFrame, stats: DataFrame, key: str = "assignee_id") -> DataFrame:
    """Live statistics for ``key``; zeros for -1, NULL and unknown assignees."""
    renamed = stats.withColumnRenamed("assignee_id", key)
    return (df.join(renamed, key, "left")
            .withColumns({
                "user_tasks_count": F.coalesce(F.col("user_tasks_count").cast("double"),
                                               F.lit(0.0)),
                "user_delay_rate": F.coalesce("user_delay_rate", F.lit(0.0)),
                "user_avg_days_real": F.coalesce("user_avg_days_real", F.lit(0.0)),
            }))
