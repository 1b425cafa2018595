"""Jobs on how long delivery takes and where it is late.

The ``*_SQL`` constants state the results in plain SQL over the tables; the test suite runs
them in DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions import dates
from boardlens.operators import lifecycle as lc
from boardlens.operators import reports, service_levels, working_days, workload
from boardlens.plans.lifecycle import HISTORY_CTE
from boardlens.session import scratch_path
from boardlens.sources.board import read_board

_COMPLETED_CTE = "WITH " + HISTORY_CTE + """,
done AS (
    SELECT f.*, t.assignee_id AS stored_assignee, CAST(date_trunc('month', finished_at) AS DATE) AS month
    FROM finished f JOIN tasks t USING (task_id) WHERE f.started_at IS NOT NULL
)"""

DELAY_SUBTOTALS_SQL = _COMPLETED_CTE + """
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(project_id) = 0 THEN 'project' END,
                                 CASE WHEN grouping(stored_assignee) = 0 THEN 'assignee' END,
                                 CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'all') AS level,
       project_id, stored_assignee AS assignee_id, month, count(*) AS finished_tasks,
       CAST(sum(is_late) AS BIGINT) AS late_tasks, avg(is_late) AS late_rate,
       avg(cycle_days) AS avg_cycle_days, avg(delay_days) AS avg_delay_days
FROM done GROUP BY CUBE (project_id, stored_assignee, month) HAVING count(*) > 0"""

WORKING_DAY_TIMES_SQL = _COMPLETED_CTE + """,
spans AS (
    SELECT task_id, 'cycle' AS kind, CAST(started_at AS DATE) AS a, CAST(finished_at AS DATE) AS b FROM done
    UNION ALL SELECT task_id, 'delay', due_date, CAST(finished_at AS DATE) FROM done
),
days AS (
    SELECT task_id, kind, sign(b - a) AS direction,
           unnest(generate_series(least(a, b) + 1, greatest(a, b), INTERVAL 1 DAY)) AS day
    FROM spans WHERE a <> b
),
counted AS (
    SELECT task_id, kind, sum(direction) AS n FROM days
    WHERE isodow(day) < 6 AND strftime(day, '%m-%d') NOT IN ('01-01', '12-25') GROUP BY ALL
)
SELECT d.task_id, CAST(coalesce(c.n, 0) AS BIGINT) AS cycle_working_days,
       CAST(coalesce(l.n, 0) AS BIGINT) AS delay_working_days
FROM done d LEFT JOIN counted c ON c.task_id = d.task_id AND c.kind = 'cycle'
LEFT JOIN counted l ON l.task_id = d.task_id AND l.kind = 'delay'"""

COMPLETION_CURVE_SQL = "WITH " + HISTORY_CTE + """,
spans AS (
    SELECT project_id, finished_at IS NOT NULL AS done,
           date_sub('day', started_at, coalesce(finished_at, (SELECT max(changed_at) FROM transitions))) AS days
    FROM tasks JOIN milestones USING (task_id)
),
counted AS (
    SELECT p.project_id, p.days, count(*) AS at_risk, count(*) FILTER (WHERE s.done AND s.days = p.days) AS finished
    FROM (SELECT DISTINCT project_id, days FROM spans WHERE done) p
    JOIN spans s ON s.project_id = p.project_id AND s.days >= p.days GROUP BY ALL
)
SELECT *, 1 - product(1 - finished / at_risk) OVER (PARTITION BY project_id ORDER BY days) AS finished_share
FROM counted"""

PARALLEL_WORK_SQL = _COMPLETED_CTE + """,
moved AS (SELECT task_id, assignee_id, m.started_at, m.finished_at FROM tasks JOIN milestones m USING (task_id)),
counted AS (
    SELECT d.task_id, any_value(d.is_late) AS is_late, any_value(d.cycle_days) AS cycle_days,
           count(o.task_id) AS parallel_tasks
    FROM done d LEFT JOIN moved o ON o.assignee_id = d.stored_assignee AND o.task_id <> d.task_id
        AND o.started_at <= d.started_at AND (o.finished_at > d.started_at OR o.finished_at IS NULL)
    WHERE d.stored_assignee IS NOT NULL GROUP BY d.task_id
)
SELECT parallel_tasks, count(*) AS tasks, CAST(sum(is_late) AS BIGINT) AS late_tasks, avg(is_late) AS late_rate,
       avg(cycle_days) AS avg_cycle_days
FROM counted GROUP BY parallel_tasks"""


def completed_as_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed tasks with their project and assignee as stored, NULL if unassigned."""
    b = read_board(spark, base_dir)
    done = lc.completed_tasks(b.tasks, b.transitions, b.board_columns).drop("assignee_id")
    return done.join(b.tasks.select("task_id", "project_id", "assignee_id"), "task_id")


def delay_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay report to drill down in: by project, assignee and month, with all subtotals."""
    return reports.delay_subtotals(completed_as_stored(spark, base_dir).select(
        "project_id", "assignee_id", F.trunc("finished_at", "month").alias("month"), "cycle_days",
        dates.finished_late("finished_at", "due_date").alias("is_late"),
        dates.delay_days("finished_at", "due_date").alias("delay_days")))


def working_day_times(spark: SparkSession, base_dir: str,
                      holidays: list[dt.date] | None = None) -> DataFrame:
    """Cycle time and delay of every completed task in working days."""
    b = read_board(spark, base_dir)
    done = lc.completed_tasks(b.tasks, b.transitions, b.board_columns).select(
        "task_id", "due_date", F.to_date("started_at").alias("started"), F.to_date("finished_at").alias("finished"))
    return working_days.with_working_days(done, {
        "cycle_working_days": ("started", "finished"), "delay_working_days": ("due_date", "finished")},
        holidays).select("task_id", "cycle_working_days", "delay_working_days")


def service_level_trend(spark: SparkSession, base_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Days within which most tasks of a project get finished, month by month.

    Each month covers the two before it too.  The daily summaries are stored in ``summaries_dir``,
    where ``service_levels.merged_levels`` can read them for any other range of dates.
    """
    path = summaries_dir or scratch_path(spark, "service_levels")
    service_levels.daily_summaries(completed_as_stored(spark, base_dir)).write.mode("overwrite").parquet(path)
    return service_levels.monthly_levels(spark.read.parquet(path))


def moved_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task that ever moved, with its start and finish."""
    b = read_board(spark, base_dir)
    return b.tasks.join(lc.task_milestones(b.transitions, b.board_columns), "task_id")


def completion_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely a project's task is finished within so many days of its start."""
    end = read_board(spark, base_dir).transitions.agg(F.max("changed_at")).scalar()
    return workload.completion_curve(moved_tasks(spark, base_dir), end)


def parallel_work_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether completed tasks are late or slow more often beside other tasks under way."""
    moved = moved_tasks(spark, base_dir).filter("assignee_id is not null").select(
        "assignee_id", "started_at", "finished_at", "due_date")
    done = workload.with_parallel_tasks(moved).filter("finished_at is not null and due_date is not null")
    return workload.parallel_work(done.select(
        "parallel_tasks", dates.finished_late("finished_at", "due_date").alias("is_late"),
        dates.whole_days("started_at", "finished_at").alias("cycle_days")))
