"""How soon tasks finish, open ones counted too, and what parallel work does to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions import dates


def completion_curve(moved: DataFrame, end: Column) -> DataFrame:
    """Share of each project's tasks finished within so many days of their start.

    ``moved`` has project_id, started_at and finished_at (NULL while open).  An open task
    counts as at risk for the days it has run up to ``end``, and then leaves the count, so
    that it neither lowers nor raises the share later (the Kaplan-Meier estimate).

    Tasks are first reduced to one row per project and number of days; only those rows are
    put in order.
    """
    finished = F.col("finished_at").isNotNull()
    counts = (moved.groupBy("project_id", dates.whole_days(
                  "started_at", F.coalesce("finished_at", end)).alias("days"))
              .agg(F.count(F.lit(1)).alias("tasks"), F.count_if(finished).alias("finished")))
    longest_first = Window.partitionBy("project_id").orderBy(F.desc("days"))
    so_far = (Window.partitionBy("project_id").orderBy("days")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    still_open = 1 - F.col("finished") / F.col("at_risk")
    return (counts.withColumn("at_risk", F.sum("tasks").over(longest_first))
            .filter("finished > 0")
            .select("project_id", "days", "at_risk", "finished",
                    (1 - F.product(still_open).over(so_far)).alias("finished_share")))


def with_parallel_tasks(moved: DataFrame) -> DataFrame:
    """Adds ``parallel_tasks``: other tasks of the assignee under way when the task started.

    ``moved`` has assignee_id, started_at and finished_at.  A task is under way from its start
    until just before its finish.  Starts count up and finishes count down; the running count
    at a task's start is its answer.  Counts run within a day, on top of the sum of the
    assignee's earlier days, so a busy assignee's tasks are spread over as many groups as days.
    """
    # The task itself is in the running count unless it finished at once.
    itself = F.coalesce(F.col("finished_at") > F.col("started_at"), F.lit(True)).cast("int")
    task = F.struct(*moved.columns)
    events = moved.select("assignee_id", F.inline(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"),
                 itself.alias("itself"), task.alias("task")),
        F.struct(F.col("finished_at").alias("at"), F.lit(-1).alias("change"),
                 F.lit(0).alias("itself"), F.lit(None).cast(moved.schema).alias("task")))))
    events = events.filter("at is not null").withColumn("day", F.to_date("at"))

    earlier = (Window.partitionBy("assignee_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = (events.groupBy("assignee_id", "day").agg(F.sum("change").alias("change"))
            .select("assignee_id", "day",
                    F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")))
    # Events of one instant count together, as the window's default range has it.
    within = Window.partitionBy("assignee_id", "day").orderBy("at")
    return (events.withColumn("running", F.sum("change").over(within))
            .filter("task is not null").join(days, ["assignee_id", "day"])
            .select("task.*", (F.col("before") + F.col("running") - F.col("itself"))
                    .alias("parallel_tasks")))


def parallel_work(tasks: DataFrame) -> DataFrame:
    """Lateness and cycle time of finished tasks by ``parallel_tasks``."""
    return tasks.groupBy("parallel_tasks").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("is_late").alias("late_tasks"),
        F.avg("is_late").alias("late_rate"), F.avg("cycle_days").alias("avg_cycle_days"))
