"""Report jobs over the task history and the per-assignee history.

The ``*_SQL`` constants state each report in plain SQL over the tables; the
test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.operators import lifecycle as lc
from boardlens.operators import flow, profiles, reports
from boardlens.plans.lifecycle import HISTORY_CTE, MILESTONES_CTE
from boardlens.sources.board import read_board


def _finished(spark: SparkSession, base_dir: str) -> DataFrame:
    b = read_board(spark, base_dir)
    return lc.finished_history(b.tasks, b.transitions, b.board_columns)


def _assignee_history(spark: SparkSession, base_dir: str) -> DataFrame:
    b = read_board(spark, base_dir)
    return lc.assignee_task_history(b.tasks, b.transitions, b.board_columns, ordered=False)


ASSIGNEE_PROFILE_SQL = "WITH " + HISTORY_CTE + """
SELECT assignee_id, count(*) AS assignee_completed,
       avg(cycle_days) AS assignee_avg_cycle_days, avg(points) AS assignee_avg_points,
       avg(is_late) AS assignee_late_rate, CAST(sum(is_late) AS BIGINT) AS assignee_late_count,
       avg(delay_days) AS assignee_avg_delay_days
FROM finished GROUP BY assignee_id"""

STATUS_SUMMARY_SQL = "WITH " + HISTORY_CTE + """
SELECT count(*) AS total_tasks, count(finished_at) AS finished_tasks,
       count(*) - count(finished_at) AS open_tasks,
       CASE WHEN count(*) > 0 THEN 100.0 * count(finished_at) / count(*) END AS pct_finished,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(finished_at)) / count(*) END
           AS pct_open
FROM history"""

DELAY_SUMMARY_SQL = "WITH " + HISTORY_CTE + """
SELECT count(*) AS finished_tasks, count_if(is_late = 1) AS late_tasks,
       count_if(is_late = 0) AS on_time_tasks,
       100.0 * count_if(is_late = 1) / count(*) AS pct_late,
       100.0 * count_if(is_late = 0) / count(*) AS pct_on_time,
       avg(cycle_days) AS avg_cycle_days, avg(delay_days) AS avg_delay_days
FROM finished HAVING count(*) > 0"""

REPORT_BY_ASSIGNEE_SQL = "WITH " + HISTORY_CTE + """
SELECT assignee_id, count(*) AS total_tasks, CAST(sum(is_late) AS BIGINT) AS late_tasks,
       round_even(avg(cycle_days) * 100, 0) / 100 AS avg_cycle_days,
       round_even(CAST(sum(is_late) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS pct_late
FROM finished GROUP BY assignee_id"""

REPORT_BY_PRIORITY_SQL = "WITH " + HISTORY_CTE + """
SELECT priority, count(*) AS total_tasks, CAST(sum(is_late) AS BIGINT) AS late_tasks,
       round_even(avg(cycle_days) * 100, 0) / 100 AS avg_cycle_days
FROM finished GROUP BY priority"""

REPORT_BY_PROJECT_SQL = "WITH " + HISTORY_CTE + """
SELECT project_id, count(*) AS total_tasks, CAST(sum(is_late) AS BIGINT) AS late_tasks,
       avg(is_late) AS late_rate, avg(cycle_days) AS avg_cycle_days,
       avg(delay_days) AS avg_delay_days
FROM finished GROUP BY project_id"""

MONTHLY_DELAY_TREND_SQL = "WITH " + HISTORY_CTE + """
SELECT CAST(date_trunc('month', finished_at) AS DATE) AS month, count(*) AS finished_tasks,
       CAST(sum(is_late) AS BIGINT) AS late_tasks, avg(is_late) AS late_rate,
       avg(cycle_days) AS avg_cycle_days, avg(delay_days) AS avg_delay_days
FROM finished GROUP BY 1"""

_ASSIGNEE_HISTORY_CTE = MILESTONES_CTE + """,
ah AS (
    SELECT t.task_id, t.assignee_id,
           CAST(CAST(m.finished_at AS DATE) > t.due_date AS INTEGER) AS is_late
    FROM tasks t JOIN milestones m USING (task_id)
    WHERE t.assignee_id IS NOT NULL AND m.finished_at IS NOT NULL
)"""

ASSIGNEE_DELAY_RANKING_SQL = "WITH " + _ASSIGNEE_HISTORY_CTE + """,
agg AS (
    SELECT assignee_id, CAST(coalesce(sum(is_late), 0) AS BIGINT) AS late_count,
           count(is_late) AS labelled_count,
           CASE WHEN count(is_late) > 0
                THEN CAST(coalesce(sum(is_late), 0) AS DOUBLE) / count(is_late) END AS late_rate
    FROM ah GROUP BY assignee_id
)
SELECT *, CAST(row_number() OVER (ORDER BY late_rate DESC NULLS LAST, assignee_id) AS INTEGER)
    AS rank
FROM agg"""

HISTORY_DELAY_TOTALS_SQL = "WITH " + _ASSIGNEE_HISTORY_CTE + """
SELECT count(*) AS n_tasks, CAST(coalesce(sum(is_late), 0) AS BIGINT) AS late_count,
       avg(is_late) AS late_rate_labelled,
       CASE WHEN count(*) > 0 THEN 100.0 * coalesce(sum(is_late), 0) / count(*) END
           AS pct_late_all
FROM ah"""

DIAGNOSE_ASSIGNEE_HISTORY_SQL = "WITH " + _ASSIGNEE_HISTORY_CTE + """
SELECT assignee_id, count(*) AS n_tasks, count(is_late) AS labelled_count,
       CAST(coalesce(sum(is_late), 0) AS BIGINT) AS late_count,
       CASE WHEN count(is_late) > 0
            THEN CAST(coalesce(sum(is_late), 0) AS DOUBLE) / count(is_late) END
           AS late_rate_labelled,
       100.0 * coalesce(sum(is_late), 0) / count(*) AS pct_late_all
FROM ah GROUP BY assignee_id"""

CYCLE_DAYS_PERCENTILES_SQL = "WITH " + HISTORY_CTE + """
SELECT project_id, count(*) AS n_finished,
       quantile_cont(cycle_days, 0.5) AS p50, quantile_cont(cycle_days, 0.9) AS p90
FROM finished GROUP BY project_id"""

BOARD_INTEGRITY_REPORT_SQL = """
SELECT 'repeated_move' AS "check", 'transitions' AS "table",
       (SELECT count(*) FROM transitions)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM transitions)) AS violations
UNION ALL
SELECT 'unknown_column', 'transitions', count(*) FROM transitions
WHERE to_column_id NOT IN (SELECT column_id FROM board_columns)
UNION ALL
SELECT 'unknown_task', 'transitions', count(*) FROM transitions
WHERE task_id NOT IN (SELECT task_id FROM tasks)
UNION ALL
SELECT 'foreign_board', 'transitions', count(*) FROM transitions m
JOIN tasks t USING (task_id) JOIN board_columns c ON c.column_id = m.to_column_id
WHERE c.project_id <> t.project_id
UNION ALL
SELECT 'move_before_creation', 'transitions', count(*) FROM transitions m
JOIN tasks t USING (task_id) WHERE m.changed_at < t.created_at
UNION ALL
SELECT 'unknown_assignee', 'tasks', count(*) FROM tasks
WHERE assignee_id IS NOT NULL AND assignee_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT 'no_board', 'tasks', count(*) FROM tasks
WHERE project_id NOT IN (SELECT project_id FROM board_columns)
UNION ALL
SELECT 'due_before_creation', 'tasks', count(*) FROM tasks
WHERE due_date < CAST(created_at AS DATE)"""


def assignee_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-assignee history over finished tasks of the task history."""
    return profiles.assignee_profile(_finished(spark, base_dir))


def status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished and open counts among tasks with a due date."""
    b = read_board(spark, base_dir)
    return reports.status_summary(lc.task_history(b.tasks, b.transitions, b.board_columns,
                                                  ordered=False))


def delay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late and on-time shares, mean cycle and delay days over finished tasks."""
    return reports.delay_summary(_finished(spark, base_dir))


def report_by_assignee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-assignee late counts and mean cycle days, rounded as reported."""
    return reports.report_by_assignee(_finished(spark, base_dir))


def report_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-priority late counts and mean cycle days."""
    return reports.report_by_priority(_finished(spark, base_dir))


def report_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-project late counts, late rate, mean cycle and delay days."""
    return reports.report_by_project(_finished(spark, base_dir))


def monthly_delay_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of finishing: finished and late counts, rates and means."""
    return reports.monthly_delay_trend(_finished(spark, base_dir))


def assignee_delay_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignees ranked by late rate over their finished tasks."""
    return reports.assignee_delay_ranking(_assignee_history(spark, base_dir))


def history_delay_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals over all assignees' finished-task history."""
    return reports.history_delay_totals(_assignee_history(spark, base_dir))


def diagnose_assignee_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-assignee drill-down: tasks, labelled and late counts, two late rates."""
    return reports.diagnose_assignee_history(_assignee_history(spark, base_dir))


def cycle_days_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of cycle days per project."""
    return reports.cycle_days_percentiles(_finished(spark, base_dir))


def cycle_days_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of cycle days per project."""
    return reports.cycle_days_quantiles_approx(_finished(spark, base_dir))


def board_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of the eight board integrity checks."""
    b = read_board(spark, base_dir)
    return reports.board_integrity_report(b.tasks, b.transitions, b.board_columns, b.users)


STAYS_CTE = """moves AS (
    SELECT DISTINCT task_id, to_column_id AS column_id, changed_at
    FROM transitions WHERE task_id IN (SELECT task_id FROM tasks)
),
entries AS (
    SELECT * FROM moves
    QUALIFY lag(column_id) OVER (PARTITION BY task_id ORDER BY changed_at, column_id)
        IS DISTINCT FROM column_id
),
stays AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY task_id ORDER BY changed_at, column_id)
        AS left_at
    FROM entries
)"""

CUMULATIVE_FLOW_SQL = "WITH " + STAYS_CTE + """,
events AS (
    SELECT column_id, CAST(changed_at AS DATE) AS day, 1 AS entered, 0 AS exited FROM stays
    UNION ALL
    SELECT column_id, CAST(left_at AS DATE), 0, 1 FROM stays WHERE left_at IS NOT NULL
),
daily AS (
    SELECT column_id, day, sum(entered) AS entered, sum(exited) AS exited
    FROM events GROUP BY column_id, day
)
SELECT project_id, column_id, day, CAST(entered AS BIGINT) AS entered,
       CAST(exited AS BIGINT) AS exited,
       CAST(sum(entered - exited) OVER (PARTITION BY column_id ORDER BY day) AS BIGINT)
           AS tasks_at_end
FROM daily JOIN board_columns USING (column_id)"""

COLUMN_DWELL_REPORT_SQL = "WITH " + STAYS_CTE + """,
timed AS (
    SELECT *, (epoch_us(left_at) - epoch_us(changed_at)) / 3600e6 AS hours FROM stays
)
SELECT column_id, any_value(c.project_id) AS project_id, count(s.left_at) AS ended_stays,
       avg(s.hours) AS avg_hours, median(s.hours) AS median_hours,
       count(s.task_id) - count(s.left_at) AS tasks_now
FROM board_columns c LEFT JOIN timed s USING (column_id) GROUP BY column_id"""


def cumulative_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks entering, leaving and standing in each board column, day by day."""
    b = read_board(spark, base_dir)
    return flow.cumulative_flow(flow.column_stays(b.tasks, b.transitions), b.board_columns)


def column_dwell_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long tasks stay in each board column, and how many stand there now."""
    b = read_board(spark, base_dir)
    return flow.column_dwell_report(flow.column_stays(b.tasks, b.transitions), b.board_columns)
