"""Task lifecycle: terminal columns, start and finish times, task histories.

A task is *finished* once it has entered a terminal column: a column at the
highest position of a project's board (ties all count).  Reopening does not
undo a finish; the first arrival counts.  A task *starts* with its earliest
logged move into any column.

Start and finish come from one pass over the move log: the log is joined to
the (small, size-checked, broadcast) set of terminal column ids and reduced
per task with a map-side partial aggregate, so only one row per task and
partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions import dates
from boardlens.operators.joins import broadcast_if_small

DEFAULT_ASSIGNEE = -1
DEFAULT_PRIORITY = "Media"
DEFAULT_POINTS = 1


def terminal_columns(board_columns: DataFrame) -> DataFrame:
    """Columns at the highest position of their project's board; ties all count."""
    top = F.max("position").over(Window.partitionBy("project_id"))
    return (board_columns.select("column_id", "project_id", "position")
            .withColumn("_top", top)
            .filter(F.col("position") == F.col("_top"))
            .drop("_top"))


def terminal_flags(board_columns: DataFrame) -> DataFrame:
    return broadcast_if_small(
        terminal_columns(board_columns)
        .select(F.col("column_id").alias("to_column_id"), F.lit(True).alias("_terminal")))


def task_milestones(transitions: DataFrame, board_columns: DataFrame) -> DataFrame:
    """Per moved task: ``started_at`` (earliest move) and ``finished_at``.

    ``finished_at`` is the earliest move into a terminal column of any
    project's board, NULL when there is none.  Exact repeats change nothing
    because both are minima.  Also returns ``last_changed_at``.
    """
    moves = (transitions.select("task_id", "to_column_id", "changed_at")
             .join(terminal_flags(board_columns), "to_column_id", "left"))
    return moves.groupBy("task_id").agg(
        F.min("changed_at").alias("started_at"),
        F.min(F.when(F.col("_terminal"), F.col("changed_at"))).alias("finished_at"),
        F.max("changed_at").alias("last_changed_at"),
    )


def task_start_times(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("task_id").agg(F.min("changed_at").alias("started_at"))


def task_finish_times(transitions: DataFrame, board_columns: DataFrame) -> DataFrame:
    """First arrival of each task in a terminal column of any project."""
    terminal = terminal_flags(board_columns).select("to_column_id")
    return (transitions.select("task_id", "to_column_id", "changed_at")
            .join(terminal, "to_column_id", "left_semi")
            .groupBy("task_id").agg(F.min("changed_at").alias("finished_at")))


def task_finish_own_project(transitions: DataFrame, board_columns: DataFrame,
                            tasks: DataFrame) -> DataFrame:
    """First arrival in a terminal column of the task's own project.

    Moves are first reduced to one earliest time per task and terminal
    project (partial aggregation), then matched to the task's project.
    """
    terminal = broadcast_if_small(
        terminal_columns(board_columns)
        .select(F.col("column_id").alias("to_column_id"),
                F.col("project_id").alias("_board_project")))
    per_board = (transitions.select("task_id", "to_column_id", "changed_at")
                 .join(terminal, "to_column_id")
                 .groupBy("task_id", "_board_project")
                 .agg(F.min("changed_at").alias("finished_at")))
    own = tasks.select("task_id", F.col("project_id").alias("_board_project"))
    return (per_board.join(own, ["task_id", "_board_project"])
            .groupBy("task_id").agg(F.min("finished_at").alias("finished_at")))


def with_defaults(tasks: DataFrame) -> DataFrame:
    """NULL assignee, priority and points become -1, 'Media' and 1."""
    return tasks.withColumns({
        "assignee_id": F.coalesce("assignee_id", F.lit(DEFAULT_ASSIGNEE).cast("bigint")),
        "priority": F.coalesce("priority", F.lit(DEFAULT_PRIORITY)),
        "points": F.coalesce("points", F.lit(DEFAULT_POINTS)),
    })


HISTORY_COLUMNS = ["task_id", "title", "description", "assignee_id", "priority", "points",
                   "due_date", "created_at", "started_at", "finished_at", "cycle_days"]


def task_history(tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame,
                 ordered: bool = True, extra_columns: tuple = ()) -> DataFrame:
    """Every task with a due date, open or finished, with defaults and cycle days."""
    milestones = task_milestones(transitions, board_columns).drop("last_changed_at")
    out = (with_defaults(tasks.filter(F.col("due_date").isNotNull()))
           .join(milestones, "task_id", "left")
           .withColumn("cycle_days", dates.whole_days("started_at", "finished_at"))
           .select(*HISTORY_COLUMNS, *extra_columns))
    return out.orderBy("task_id") if ordered else out


def finished_history(tasks: DataFrame, transitions: DataFrame,
                     board_columns: DataFrame) -> DataFrame:
    """Finished tasks of the history with ``is_late`` and ``delay_days``."""
    return (task_history(tasks, transitions, board_columns, ordered=False,
                         extra_columns=("project_id",))
            .filter(F.col("finished_at").isNotNull())
            .withColumns({
                "is_late": dates.finished_late("finished_at", "due_date"),
                "delay_days": dates.delay_days("finished_at", "due_date"),
            }))


def completed_tasks(tasks: DataFrame, transitions: DataFrame,
                    board_columns: DataFrame) -> DataFrame:
    """Finished tasks with a due date and a start: the extended training set."""
    milestones = task_milestones(transitions, board_columns).drop("last_changed_at")
    return (with_defaults(tasks.filter(F.col("due_date").isNotNull()))
            .join(milestones.filter(F.col("finished_at").isNotNull()
                                    & F.col("started_at").isNotNull()), "task_id")
            .select(
                "task_id", "assignee_id", "priority", "points",
                F.coalesce("title", F.lit("")).alias("title"),
                F.coalesce("description", F.lit("")).alias("description"),
                "due_date", "started_at", "finished_at",
                dates.whole_days("started_at", "finished_at").alias("cycle_days")))


def labelled_tasks(tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Baseline training set: every task with a due date, labelled by its own-project finish.

    Open tasks are labelled 0; assignees missing from ``users`` become -1;
    priority '' and points 0 when NULL.
    """
    finish = task_finish_own_project(transitions, board_columns, tasks)
    known = broadcast_if_small(users.select(F.col("user_id").alias("assignee_id"),
                                            F.lit(True).alias("_known")))
    base = (tasks.filter(F.col("due_date").isNotNull())
            .join(known, "assignee_id", "left")
            .join(finish, "task_id", "left"))
    late = F.coalesce(dates.finished_late("finished_at", "due_date"), F.lit(0))
    to_due = F.coalesce(dates.floor_days("finished_at", dates.midnight("due_date")),
                        F.lit(0).cast("bigint"))
    title = F.coalesce("title", F.lit(""))
    description = F.coalesce("description", F.lit(""))
    return base.select(
        "task_id",
        F.when(F.col("_known"), F.col("assignee_id"))
        .otherwise(F.lit(DEFAULT_ASSIGNEE).cast("bigint")).alias("assignee_id"),
        F.coalesce("priority", F.lit("")).alias("priority"),
        F.coalesce("points", F.lit(0)).alias("points"),
        title.alias("title"), description.alias("description"),
        "due_date", "finished_at",
        late.alias("is_late"), to_due.alias("days_to_due"),
        F.concat(title, F.lit(" "), description).alias("text"),
    )


def task_detail(tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame,
                users: DataFrame) -> DataFrame:
    """Every task with raw fields, assignee name, start, finish, late flag and delay."""
    milestones = task_milestones(transitions, board_columns).drop("last_changed_at")
    names = broadcast_if_small(users.select(F.col("user_id").alias("assignee_id"),
                                            F.col("name").alias("assignee_name")))
    return (tasks.join(names, "assignee_id", "left")
            .join(milestones, "task_id", "left")
            .select("task_id", "project_id", "assignee_id", "assignee_name", "priority",
                    "points", "title", "description", "created_at", "due_date",
                    "started_at", "finished_at",
                    dates.finished_late("finished_at", "due_date").alias("is_late"),
                    dates.delay_days("finished_at", "due_date").alias("delay_days")))


def assignee_task_history(tasks: DataFrame, transitions: DataFrame,
                          board_columns: DataFrame, ordered: bool = True) -> DataFrame:
    """Finished tasks of every (non-NULL) assignee, with the late flag."""
    milestones = (task_milestones(transitions, board_columns).drop("last_changed_at")
                  .filter(F.col("finished_at").isNotNull()))
    out = (tasks.filter(F.col("assignee_id").isNotNull())
           .join(milestones, "task_id")
           .select("task_id", "assignee_id", "title", "points", "priority",
                   "started_at", "finished_at", "due_date",
                   dates.finished_late("finished_at", "due_date").alias("is_late")))
    return out.orderBy("assignee_id", "task_id") if ordered else out


def first_task_cutoff(tasks: DataFrame, n: int):
    """The n-th smallest id of tasks with a due date, or None when there are none.

    Only the ids take part in the top-n, and only one scalar reaches the
    driver; the subset itself is then an ordinary distributed filter.
    """
    ids = tasks.filter(F.col("due_date").isNotNull()).select("task_id")
    row = ids.orderBy("task_id").limit(n).agg(F.max("task_id").alias("cutoff")).first()
    return None if row is None else row["cutoff"]


def first_tasks(tasks: DataFrame, transitions: DataFrame, board_columns: DataFrame,
                n: int = 1000) -> DataFrame:
    """Task history of the ``n`` smallest task ids, taken before any feature."""
    cutoff = first_task_cutoff(tasks, n)
    if cutoff is None:
        subset = tasks.limit(0)
    else:
        subset = tasks.filter(F.col("task_id") <= F.lit(cutoff))
    moves = transitions.filter(F.col("task_id") <= F.lit(cutoff if cutoff is not None else -1))
    return task_history(subset, moves, board_columns)


def reopened_tasks(tasks: DataFrame, transitions: DataFrame,
                   board_columns: DataFrame) -> DataFrame:
    """Finished tasks that later moved into a known, non-terminal column.

    One shuffle on ``task_id`` brings each task's moves together; the finish
    and last move are window aggregates over that task only.
    """
    kind = broadcast_if_small(
        board_columns.select(F.col("column_id").alias("to_column_id"), "project_id", "position")
        .withColumn("_terminal", F.col("position") == F.max("position")
                    .over(Window.partitionBy("project_id")))
        .select("to_column_id", "_terminal"))
    per_task = Window.partitionBy("task_id")
    moves = (transitions.join(tasks.select("task_id"), "task_id", "left_semi")
             .join(kind, "to_column_id", "left")
             .withColumns({
                 "finished_at": F.min(F.when(F.col("_terminal"), F.col("changed_at")))
                 .over(per_task),
                 "last_changed_at": F.max("changed_at").over(per_task),
             })
             .filter(F.col("finished_at").isNotNull()))
    back = (moves.filter((F.col("changed_at") > F.col("finished_at"))
                         & (F.col("_terminal") == F.lit(False)))
            .dropDuplicates(["task_id", "from_column_id", "to_column_id", "changed_at"]))
    return (back.groupBy("task_id")
            .agg(F.first("finished_at").alias("finished_at"),
                 F.count(F.lit(1)).alias("reopen_moves"),
                 F.first("last_changed_at").alias("last_changed_at")))
