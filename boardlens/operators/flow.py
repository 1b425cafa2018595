"""How tasks flow through the columns of their boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_stays(tasks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Every stay of a task in a column: column_id, entered_at and left_at (NULL while it lasts).

    A stay ends with the task's next move into another column.  Moves into the column that
    the task is in, repeated log rows and moves of unknown tasks change nothing.
    """
    moves = (transitions.select("task_id", "to_column_id", "changed_at").distinct()
             .join(tasks.select("task_id"), "task_id", "left_semi"))
    in_time = Window.partitionBy("task_id").orderBy("changed_at", "to_column_id")
    before = F.lag("to_column_id").over(in_time)
    entries = moves.withColumn("_before", before).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("to_column_id")))
    return entries.select("task_id", F.col("to_column_id").alias("column_id"),
                          F.col("changed_at").alias("entered_at"),
                          F.lead("changed_at").over(in_time).alias("left_at"))


def cumulative_flow(stays: DataFrame, board_columns: DataFrame) -> DataFrame:
    """Tasks entering, leaving and standing in each column, for every day with a change."""
    events = stays.select("column_id", F.explode(F.array(
        F.struct(F.to_date("entered_at").alias("day"), F.lit(1).alias("entered"),
                 F.lit(0).alias("exited")),
        F.struct(F.to_date("left_at").alias("day"), F.lit(0).alias("entered"),
                 F.lit(1).alias("exited")))).alias("e")).select("column_id", "e.*")
    daily = (events.filter("day IS NOT NULL").groupBy("column_id", "day")
             .agg(F.sum("entered").alias("entered"), F.sum("exited").alias("exited")))
    # One row per column and day.
    so_far = Window.partitionBy("column_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (daily.join(board_columns.select("column_id", "project_id"), "column_id")
            .select("project_id", "column_id", "day", "entered", "exited",
                    F.sum(F.col("entered") - F.col("exited")).over(so_far).alias("tasks_at_end")))


def column_dwell_report(stays: DataFrame, board_columns: DataFrame) -> DataFrame:
    """Number and length of the ended stays of every column, and how many tasks are there now.

    The median comes from counts per length in seconds, not from sorted single stays.
    """
    hours = (F.col("left_at") - F.col("entered_at")).cast("interval second").cast(
        "decimal(18, 6)").cast("double") / 3600
    lengths = stays.groupBy("column_id", hours.alias("hours")).agg(F.count(F.lit(1)).alias("n"))
    column = Window.partitionBy("column_id")
    up_to = column.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = (lengths.filter("hours IS NOT NULL")
             .withColumn("last", F.sum("n").over(up_to)).withColumn("all", F.sum("n").over(column)))
    # The middle stays are those of rank (all + 1) / 2, rounded down and up.
    holds = lambda rank: (F.col("last") - F.col("n") < rank) & (rank <= F.col("last"))
    low, high = F.floor((F.col("all") + 1) / 2), F.ceil((F.col("all") + 1) / 2)
    summary = ended.groupBy("column_id").agg(
        F.sum("n").alias("ended_stays"), (F.sum(F.col("n") * F.col("hours")) / F.sum("n"))
        .alias("avg_hours"),
        ((F.max(F.when(holds(low), F.col("hours"))) + F.max(F.when(holds(high), F.col("hours")))) / 2)
        .alias("median_hours"))
    now = lengths.filter("hours IS NULL").select("column_id", F.col("n").alias("tasks_now"))
    return (board_columns.select("column_id", "project_id").join(summary, "column_id", "left")
            .join(now, "column_id", "left")
            .select("column_id", "project_id", F.coalesce("ended_stays", F.lit(0)).alias("ended_stays"),
                    "avg_hours", "median_hours", F.coalesce("tasks_now", F.lit(0)).alias("tasks_now")))
