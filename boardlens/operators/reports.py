"""Delay reports and summaries over task histories.

All reports are aggregates with map-side partial aggregation.  Global
summaries are single-row aggregates; grouped reports shuffle only one
partial row per group and partition.  Rankings order the already aggregated
(per-assignee) rows, never task-sized data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.operators.joins import broadcast_if_small


def _pct(part, whole) -> Column:
    return F.try_divide(F.lit(100.0) * part, whole.cast("double"))


def round_places(value, places: int) -> Column:
    """Round half to even at ``places`` decimals in double precision: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def status_summary(history: DataFrame) -> DataFrame:
    finished = F.count_if(F.col("finished_at").isNotNull())
    total = F.count(F.lit(1))
    return (history.agg(total.alias("total_tasks"), finished.alias("finished_tasks"))
            .withColumn("open_tasks", F.col("total_tasks") - F.col("finished_tasks"))
            .withColumns({
                "pct_finished": _pct(F.col("finished_tasks"), F.col("total_tasks")),
                "pct_open": _pct(F.col("open_tasks"), F.col("total_tasks")),
            }))


def delay_summary(finished: DataFrame) -> DataFrame:
    """One row over finished tasks; no row when none is finished."""
    out = finished.agg(
        F.count(F.lit(1)).alias("finished_tasks"),
        F.count_if(F.col("is_late") == 1).alias("late_tasks"),
        F.count_if(F.col("is_late") == 0).alias("on_time_tasks"),
        F.avg(F.col("cycle_days").cast("double")).alias("avg_cycle_days"),
        F.avg(F.col("delay_days").cast("double")).alias("avg_delay_days"),
    ).filter(F.col("finished_tasks") > 0)
    return out.select(
        "finished_tasks", "late_tasks", "on_time_tasks",
        _pct(F.col("late_tasks"), F.col("finished_tasks")).alias("pct_late"),
        _pct(F.col("on_time_tasks"), F.col("finished_tasks")).alias("pct_on_time"),
        "avg_cycle_days", "avg_delay_days")


def report_by_assignee(finished: DataFrame) -> DataFrame:
    """Tasks, late tasks, mean cycle days (2 places) and percent late (1 place)."""
    agg = finished.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.sum("is_late").cast("bigint").alias("late_tasks"),
        F.avg(F.col("cycle_days").cast("double")).alias("_avg"))
    pct = F.col("late_tasks").cast("double") / F.col("total_tasks").cast("double") * 100.0
    return agg.select("assignee_id", "total_tasks", "late_tasks",
                      round_places(F.col("_avg"), 2).alias("avg_cycle_days"),
                      round_places(pct, 1).alias("pct_late"))


def report_by_priority(finished: DataFrame) -> DataFrame:
    agg = finished.groupBy("priority").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.sum("is_late").cast("bigint").alias("late_tasks"),
        F.avg(F.col("cycle_days").cast("double")).alias("_avg"))
    return agg.select("priority", "total_tasks", "late_tasks",
                      round_places(F.col("_avg"), 2).alias("avg_cycle_days"))


def _late_stats(df: DataFrame, key) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_tasks"),
        F.sum("is_late").cast("bigint").alias("late_tasks"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate"),
        F.avg(F.col("cycle_days").cast("double")).alias("avg_cycle_days"),
        F.avg(F.col("delay_days").cast("double")).alias("avg_delay_days"))


def report_by_project(finished: DataFrame) -> DataFrame:
    """Per own project of the task, also when it finished on another board."""
    return _late_stats(finished, "project_id")


def monthly_delay_trend(finished: DataFrame) -> DataFrame:
    """Per calendar month of finishing (the month a move happened, not arrived)."""
    month = F.trunc(F.to_date("finished_at"), "month").alias("month")
    return (_late_stats(finished.withColumn("month", month), "month")
            .withColumnRenamed("total_tasks", "finished_tasks"))


def _history_counts(history: DataFrame, keys: list) -> DataFrame:
    return history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count("is_late").alias("labelled_count"),
        F.coalesce(F.sum("is_late"), F.lit(0)).cast("bigint").alias("late_count"))


def assignee_delay_ranking(assignee_history: DataFrame) -> DataFrame:
    """Assignees by late rate, highest first (NULL last, ties by id).

    The ranking window runs over the per-assignee aggregate, one row per
    assignee, never over tasks.
    """
    agg = _history_counts(assignee_history, ["assignee_id"]).withColumn(
        "late_rate", F.try_divide(F.col("late_count").cast("double"),
                                  F.col("labelled_count").cast("double")))
    order = Window.orderBy(F.col("late_rate").desc_nulls_last(), F.col("assignee_id").asc())
    return agg.select("assignee_id", "late_count", "labelled_count", "late_rate",
                      F.row_number().over(order).cast("int").alias("rank"))


def history_delay_totals(assignee_history: DataFrame) -> DataFrame:
    agg = assignee_history.agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.coalesce(F.sum("is_late"), F.lit(0)).cast("bigint").alias("late_count"),
        F.avg(F.col("is_late").cast("double")).alias("late_rate_labelled"))
    return agg.select("n_tasks", "late_count", "late_rate_labelled",
                      _pct(F.col("late_count"), F.col("n_tasks")).alias("pct_late_all"))


def diagnose_assignee_history(assignee_history: DataFrame) -> DataFrame:
    agg = _history_counts(assignee_history, ["assignee_id"])
    return agg.select(
        "assignee_id", "n_tasks", "labelled_count", "late_count",
        F.try_divide(F.col("late_count").cast("double"),
                     F.col("labelled_count").cast("double")).alias("late_rate_labelled"),
        _pct(F.col("late_count"), F.col("n_tasks")).alias("pct_late_all"))


def cycle_days_percentiles(finished: DataFrame) -> DataFrame:
    """Exact median and 90th percentile per project, interpolated linearly.

    Spark's exact ``percentile`` keeps one counter per distinct value and
    merges partial buffers, so a hot project is reduced map-side; cycle days
    are whole numbers with few distinct values.
    """
    p = F.percentile(F.col("cycle_days"), [0.5, 0.9])
    agg = finished.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_finished"),
                                             p.alias("_p"))
    return agg.select("project_id", "n_finished", F.col("_p")[0].alias("p50"),
                      F.col("_p")[1].alias("p90"))


def cycle_days_quantiles_approx(finished: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles per project (mergeable sketches)."""
    q = F.percentile_approx(F.col("cycle_days"), [0.5, 0.9, 0.99], accuracy)
    agg = finished.groupBy("project_id").agg(F.count(F.lit(1)).alias("n_finished"),
                                             q.alias("_q"))
    return agg.select("project_id", "n_finished",
                      F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))


def label_distribution(rows: DataFrame, label: str = "is_late") -> DataFrame:
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The window spans the per-class table, one row per class.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total.cast("double"))


def board_integrity_report(tasks: DataFrame, transitions: DataFrame,
                           board_columns: DataFrame, users: DataFrame) -> DataFrame:
    """Rows breaking the board's expected integrity, per check (all eight, zeros kept).

    Each table is scanned once: the move checks share one join of the log to
    the size-checked column table and one join to the tasks.
    """
    cols = broadcast_if_small(board_columns.select(
        F.col("column_id").alias("to_column_id"), F.col("project_id").alias("_col_project")))
    task_side = tasks.select("task_id", F.col("project_id").alias("_task_project"),
                             F.col("created_at").alias("_created"), F.lit(True).alias("_known"))
    moves = (transitions.join(cols, "to_column_id", "left")
             .join(task_side, "task_id", "left"))
    move_checks = moves.agg(
        F.count_if(F.col("_col_project").isNull()).alias("unknown_column"),
        F.count_if(F.col("_known").isNull()).alias("unknown_task"),
        F.count_if(F.col("_known") & F.col("_col_project").isNotNull()
                   & (F.col("_col_project") != F.col("_task_project"))).alias("foreign_board"),
        F.count_if(F.col("_known") & (F.col("changed_at") < F.col("_created")))
        .alias("move_before_creation"))
    # Copies beyond the first of each distinct move (NULLs compare equal here).
    repeats = (transitions.groupBy(*transitions.columns).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_move")))
    user_ids = broadcast_if_small(users.select(F.col("user_id").alias("assignee_id"),
                                               F.lit(True).alias("_user")))
    projects = broadcast_if_small(board_columns.select("project_id").distinct()
                                  .withColumn("_board", F.lit(True)))
    task_checks = (tasks.join(user_ids, "assignee_id", "left").join(projects, "project_id", "left")
                   .agg(F.count_if(F.col("assignee_id").isNotNull() & F.col("_user").isNull())
                        .alias("unknown_assignee"),
                        F.count_if(F.col("_board").isNull()).alias("no_board"),
                        F.count_if(F.col("due_date") < F.to_date("created_at"))
                        .alias("due_before_creation")))

    def unpivot(one_row: DataFrame, table: str) -> DataFrame:
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("check"), F.lit(table).alias("table"),
                     F.col(c).cast("bigint").alias("violations"))
            for c in one_row.columns]))
        return one_row.select(stack.alias("_c")).select("_c.*")

    return (unpivot(repeats, "transitions")
            .unionByName(unpivot(move_checks, "transitions"))
            .unionByName(unpivot(task_checks, "tasks")))


def delay_subtotals(finished: DataFrame) -> DataFrame:
    """Delays by project, assignee and month of finish, with all subtotals and the grand total.

    ``finished`` has the three columns, is_late, cycle_days and delay_days.  Tasks are summed up
    once, by all three; the subtotals add up those sums.  ``level`` names the columns that a row
    is for, which tells tasks without an assignee from a subtotal over all assignees.
    """
    keys, sums = ["project_id", "assignee_id", "month"], ["is_late", "cycle_days", "delay_days"]
    finest = finished.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in sums])
    names = [F.when(F.grouping(c) == 0, c.removesuffix("_id")) for c in keys]
    totals = finest.cube(*keys).agg(F.concat_ws(",", *names).alias("level"), F.sum("n").alias("finished_tasks"),
                                    *[F.sum(c).alias(f"_{c}") for c in sums])
    mean = lambda c: F.col(f"_{c}") / F.col("finished_tasks")
    return totals.filter("finished_tasks > 0").select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *keys, "finished_tasks",
        F.col("_is_late").alias("late_tasks"), mean("is_late").alias("late_rate"),
        mean("cycle_days").alias("avg_cycle_days"), mean("delay_days").alias("avg_delay_days"))
