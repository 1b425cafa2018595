"""Export job: the 28-column task feature table, its reports and the CSV.

``export_task_features`` is the flagship job: it rebuilds every task's start
and finish from the move log, derives the delay features and assignee
profiles in one lazy plan, writes the CSV and four reports (status, delay,
per assignee, per priority) next to it, and returns the feature table.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.operators import features as feat
from boardlens.operators import lifecycle as lc
from boardlens.operators import reports
from boardlens.plans.lifecycle import HISTORY_CTE
from boardlens.session import scratch_path
from boardlens.sources.board import read_board
from boardlens.sources.export import export_csv

log = logging.getLogger(__name__)

_SPACE = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\p{Z}]"

_FEATURES_BODY = """,
base AS (
    SELECT h.*, coalesce(h.started_at, h.created_at) AS start_or_created,
           CAST(CAST(h.finished_at AS DATE) > h.due_date AS INTEGER) AS late,
           CAST(date_diff('day', h.due_date, CAST(h.finished_at AS DATE)) AS INTEGER) AS delay,
           regexp_replace(regexp_replace(
               coalesce(h.title, '') || ' ' || coalesce(h.description, ''),
               '^{space}+', ''), '{space}+$', '') AS full_text
    FROM {source} h
),
profile AS (
    SELECT assignee_id, count(*) AS assignee_completed,
           avg(cycle_days) AS assignee_avg_cycle_days, avg(points) AS assignee_avg_points,
           avg(late) AS assignee_late_rate, CAST(sum(late) AS BIGINT) AS assignee_late_count,
           avg(delay) AS assignee_avg_delay_days
    FROM base WHERE finished_at IS NOT NULL GROUP BY assignee_id
)
SELECT b.task_id, b.title, b.description, b.assignee_id, b.priority, b.points, b.created_at,
       b.start_or_created AS started_at, b.finished_at, b.due_date,
       CAST(b.points AS DOUBLE) AS estimated_days, CAST(b.cycle_days AS DOUBLE) AS cycle_days,
       b.late AS is_late, b.delay AS delay_days,
       CAST(b.finished_at IS NOT NULL AS INTEGER) AS is_completed, 1 - b.late AS on_time,
       b.full_text, CAST(length(b.full_text) AS INTEGER) AS text_length,
       CAST(b.description IS NOT NULL AND b.description <> '' AS INTEGER) AS has_description,
       coalesce(p.assignee_completed, 0) AS assignee_completed,
       coalesce(p.assignee_avg_cycle_days, 0) AS assignee_avg_cycle_days,
       coalesce(p.assignee_avg_points, 0) AS assignee_avg_points,
       coalesce(p.assignee_late_rate, 0) AS assignee_late_rate,
       coalesce(p.assignee_late_count, 0) AS assignee_late_count,
       coalesce(p.assignee_avg_delay_days, 0) AS assignee_avg_delay_days,
       CAST(b.cycle_days AS DOUBLE) - CAST(b.points AS DOUBLE) AS estimate_error,
       (epoch_us(b.start_or_created) - epoch_us(b.created_at)) / 86400000000.0 AS days_to_start,
       (epoch_us(CAST(b.due_date AS TIMESTAMP)) - epoch_us(b.created_at)) / 86400000000.0
           AS days_available
FROM base b LEFT JOIN profile p USING (assignee_id)
ORDER BY b.task_id"""

EXPORT_TASK_FEATURES_SQL = "WITH " + HISTORY_CTE + _FEATURES_BODY.replace(
    "{space}", _SPACE).replace("{source}", "history")

EXPORT_FIRST_TASKS_SQL = "WITH " + HISTORY_CTE + """,
first_history AS (SELECT * FROM history ORDER BY task_id LIMIT 1000)""" + _FEATURES_BODY.replace(
    "{space}", _SPACE).replace("{source}", "first_history")


def _write_reports(features: DataFrame, output_dir: str) -> dict:
    finished = features.filter(F.col("is_completed") == 1)
    out = {
        "status": reports.status_summary(features),
        "delay": reports.delay_summary(finished),
        "by_assignee": reports.report_by_assignee(finished).orderBy("assignee_id"),
        "by_priority": reports.report_by_priority(finished).orderBy("priority"),
    }
    for name, df in out.items():
        df.coalesce(1).write.mode("overwrite").option("header", "true").csv(
            f"{output_dir}/reports/{name}")
    return out


def build_features(history: DataFrame) -> DataFrame:
    return feat.task_features(history).orderBy("task_id")


def run_export(spark: SparkSession, history: DataFrame, output_dir: str | None) -> DataFrame:
    """Features of ``history``; CSV and reports under ``output_dir``.

    Nothing is written when no task has a due date.
    """
    if history.isEmpty():
        log.warning("no task has a due date; nothing exported")
        return build_features(history)
    output_dir = output_dir or scratch_path(spark, "export")
    features = build_features(history).persist(StorageLevel.MEMORY_AND_DISK)
    export_csv(features, f"{output_dir}/tasks", feat.FEATURE_COLUMNS)
    _write_reports(features, output_dir)
    return features


def export_task_features(spark: SparkSession, base_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """The 28-column feature table of every task with a due date, exported as CSV."""
    b = read_board(spark, base_dir)
    history = lc.task_history(b.tasks, b.transitions, b.board_columns, ordered=False)
    return run_export(spark, history, output_dir)


def export_first_tasks(spark: SparkSession, base_dir: str, n: int = 1000,
                       output_dir: str | None = None) -> DataFrame:
    """Trial export of the first ``n`` tasks; profiles cover only that subset."""
    b = read_board(spark, base_dir)
    history = lc.first_tasks(b.tasks, b.transitions, b.board_columns, n)
    return run_export(spark, history, output_dir)


def task_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table without writing anything."""
    b = read_board(spark, base_dir)
    return build_features(lc.task_history(b.tasks, b.transitions, b.board_columns,
                                          ordered=False))
