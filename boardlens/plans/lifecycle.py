"""Lifecycle jobs: terminal columns, start and finish times, task histories.

Each job reads the board tables under ``base_dir`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the tables
(as views named after them); the test suite runs them in DuckDB as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.operators import lifecycle as lc
from boardlens.sources.board import read_board, read_table

# Shared SQL building blocks: terminal columns and per-task milestones.
TERMINAL_CTE = """terminal AS (
    SELECT column_id, project_id, position FROM board_columns b
    WHERE position = (SELECT max(c.position) FROM board_columns c
                      WHERE c.project_id = b.project_id)
)"""

MILESTONES_CTE = TERMINAL_CTE + """,
milestones AS (
    SELECT task_id,
           min(changed_at) AS started_at,
           min(CASE WHEN to_column_id IN (SELECT column_id FROM terminal)
                    THEN changed_at END) AS finished_at
    FROM transitions GROUP BY task_id
)"""

HISTORY_CTE = MILESTONES_CTE + """,
history AS (
    SELECT t.task_id, t.title, t.description,
           coalesce(t.assignee_id, -1) AS assignee_id,
           coalesce(t.priority, 'Media') AS priority,
           coalesce(t.points, 1) AS points,
           t.due_date, t.created_at, m.started_at, m.finished_at,
           date_sub('day', m.started_at, m.finished_at) AS cycle_days,
           t.project_id
    FROM tasks t LEFT JOIN milestones m USING (task_id)
    WHERE t.due_date IS NOT NULL
),
finished AS (
    SELECT *, CAST(CAST(finished_at AS DATE) > due_date AS INTEGER) AS is_late,
           CAST(date_diff('day', due_date, CAST(finished_at AS DATE)) AS INTEGER) AS delay_days
    FROM history WHERE finished_at IS NOT NULL
)"""

TERMINAL_COLUMNS_SQL = "WITH " + TERMINAL_CTE + """
SELECT column_id, project_id, position FROM terminal"""

TASK_START_TIMES_SQL = """
SELECT task_id, min(changed_at) AS started_at FROM transitions GROUP BY task_id"""

TASK_FINISH_TIMES_SQL = "WITH " + TERMINAL_CTE + """
SELECT task_id, min(changed_at) AS finished_at FROM transitions
WHERE to_column_id IN (SELECT column_id FROM terminal) GROUP BY task_id"""

TASK_FINISH_OWN_PROJECT_SQL = "WITH " + TERMINAL_CTE + """
SELECT m.task_id, min(m.changed_at) AS finished_at
FROM transitions m
JOIN terminal c ON m.to_column_id = c.column_id
JOIN tasks t ON t.task_id = m.task_id AND t.project_id = c.project_id
GROUP BY m.task_id"""

TASK_HISTORY_SQL = "WITH " + HISTORY_CTE + """
SELECT task_id, title, description, assignee_id, priority, points, due_date, created_at,
       started_at, finished_at, cycle_days
FROM history ORDER BY task_id"""

COMPLETED_TASKS_SQL = "WITH " + HISTORY_CTE + """
SELECT task_id, assignee_id, priority, points, coalesce(title, '') AS title,
       coalesce(description, '') AS description, due_date, started_at, finished_at,
       cycle_days
FROM history WHERE started_at IS NOT NULL AND finished_at IS NOT NULL"""

LABELLED_TASKS_SQL = "WITH " + TERMINAL_CTE + """,
own_finish AS (
    SELECT m.task_id, min(m.changed_at) AS finished_at
    FROM transitions m
    JOIN terminal c ON m.to_column_id = c.column_id
    JOIN tasks t ON t.task_id = m.task_id AND t.project_id = c.project_id
    GROUP BY m.task_id
)
SELECT t.task_id,
       CASE WHEN t.assignee_id IN (SELECT user_id FROM users) THEN t.assignee_id ELSE -1 END
           AS assignee_id,
       coalesce(t.priority, '') AS priority,
       coalesce(t.points, 0) AS points,
       coalesce(t.title, '') AS title,
       coalesce(t.description, '') AS description,
       t.due_date, f.finished_at,
       CASE WHEN f.finished_at IS NOT NULL AND CAST(f.finished_at AS DATE) > t.due_date
            THEN 1 ELSE 0 END AS is_late,
       CASE WHEN f.finished_at IS NULL THEN 0
            ELSE CAST(floor((epoch_us(CAST(t.due_date AS TIMESTAMP))
                             - epoch_us(f.finished_at)) / 86400000000.0) AS BIGINT)
       END AS days_to_due,
       coalesce(t.title, '') || ' ' || coalesce(t.description, '') AS text
FROM tasks t LEFT JOIN own_finish f USING (task_id)
WHERE t.due_date IS NOT NULL"""

TASK_DETAIL_SQL = "WITH " + MILESTONES_CTE + """
SELECT t.task_id, t.project_id, t.assignee_id, u.name AS assignee_name, t.priority, t.points,
       t.title, t.description, t.created_at, t.due_date, m.started_at, m.finished_at,
       CAST(CAST(m.finished_at AS DATE) > t.due_date AS INTEGER) AS is_late,
       CAST(date_diff('day', t.due_date, CAST(m.finished_at AS DATE)) AS INTEGER) AS delay_days
FROM tasks t
LEFT JOIN users u ON u.user_id = t.assignee_id
LEFT JOIN milestones m USING (task_id)"""

ASSIGNEE_TASK_HISTORY_SQL = "WITH " + MILESTONES_CTE + """
SELECT t.task_id, t.assignee_id, t.title, t.points, t.priority, m.started_at, m.finished_at,
       t.due_date, CAST(CAST(m.finished_at AS DATE) > t.due_date AS INTEGER) AS is_late
FROM tasks t JOIN milestones m USING (task_id)
WHERE t.assignee_id IS NOT NULL AND m.finished_at IS NOT NULL
ORDER BY t.assignee_id, t.task_id"""

FIRST_TASKS_SQL = "WITH " + HISTORY_CTE + """
SELECT task_id, title, description, assignee_id, priority, points, due_date, created_at,
       started_at, finished_at, cycle_days
FROM history ORDER BY task_id LIMIT 1000"""

REOPENED_TASKS_SQL = "WITH " + MILESTONES_CTE + """,
last_move AS (SELECT task_id, max(changed_at) AS last_changed_at FROM transitions
              GROUP BY task_id),
back AS (
    SELECT DISTINCT m.task_id, m.from_column_id, m.to_column_id, m.changed_at
    FROM transitions m
    JOIN milestones s ON s.task_id = m.task_id
    JOIN board_columns c ON c.column_id = m.to_column_id
    WHERE s.finished_at IS NOT NULL AND m.changed_at > s.finished_at
      AND m.to_column_id NOT IN (SELECT column_id FROM terminal)
      AND m.task_id IN (SELECT task_id FROM tasks)
)
SELECT b.task_id, s.finished_at, count(*) AS reopen_moves, l.last_changed_at
FROM back b JOIN milestones s USING (task_id) JOIN last_move l USING (task_id)
GROUP BY b.task_id, s.finished_at, l.last_changed_at"""


def terminal_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns where a task counts as finished, per project board."""
    return lc.terminal_columns(read_table(spark, base_dir, "board_columns"))


def task_start_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start of every task that ever moved."""
    return lc.task_start_times(read_table(spark, base_dir, "transitions"))


def task_finish_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of every task in a terminal column of any board."""
    b = read_board(spark, base_dir)
    return lc.task_finish_times(b.transitions, b.board_columns)


def task_finish_own_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of every task in a terminal column of its own board."""
    b = read_board(spark, base_dir)
    return lc.task_finish_own_project(b.transitions, b.board_columns, b.tasks)


def task_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task with a due date, with defaults, start, finish and cycle days."""
    b = read_board(spark, base_dir)
    return lc.task_history(b.tasks, b.transitions, b.board_columns)


def completed_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished tasks with due date and start: the extended training set."""
    b = read_board(spark, base_dir)
    return lc.completed_tasks(b.tasks, b.transitions, b.board_columns)


def labelled_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task with a due date labelled by its own-project finish."""
    b = read_board(spark, base_dir)
    return lc.labelled_tasks(b.tasks, b.transitions, b.board_columns, b.users)


def task_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drill-down of every task with assignee name and lateness."""
    b = read_board(spark, base_dir)
    return lc.task_detail(b.tasks, b.transitions, b.board_columns, b.users)


def assignee_task_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished tasks of every assignee for per-person review."""
    b = read_board(spark, base_dir)
    return lc.assignee_task_history(b.tasks, b.transitions, b.board_columns)


def first_tasks(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """Task history of the first ``n`` task ids: the trial-run subset."""
    b = read_board(spark, base_dir)
    return lc.first_tasks(b.tasks, b.transitions, b.board_columns, n)


def reopened_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished tasks that went back to a non-terminal column."""
    b = read_board(spark, base_dir)
    return lc.reopened_tasks(b.tasks, b.transitions, b.board_columns)
