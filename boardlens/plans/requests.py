"""Request validation jobs.

Plan requests lacking priority or points are rejected and written to a
quarantine table (``request_id``, ``reason``); the accepted rows are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.operators import requests as rq
from boardlens.session import scratch_path
from boardlens.sources.board import read_table

VALIDATE_PLAN_REQUESTS_SQL = """
SELECT DISTINCT request_id, received_at, coalesce(assignee_id, -1) AS assignee_id, priority,
       points, coalesce(estimated_days, points) AS estimated_days,
       coalesce(title, '') AS title, coalesce(description, '') AS description, candidates
FROM plan_requests WHERE priority IS NOT NULL AND points IS NOT NULL"""

PLAN_QUARANTINE_SQL = """
SELECT DISTINCT request_id,
       CASE WHEN priority IS NULL THEN 'missing_priority' ELSE 'missing_points' END AS reason
FROM plan_requests WHERE priority IS NULL OR points IS NULL"""

VALIDATE_RISK_REQUESTS_SQL = """
SELECT DISTINCT request_id, received_at, coalesce(assignee_id, -1) AS assignee_id,
       coalesce(priority, '') AS priority, coalesce(points, 0) AS points,
       coalesce(days_to_due, 0) AS days_to_due, coalesce(title, '') AS title,
       coalesce(description, '') AS description,
       coalesce(title, '') || ' ' || coalesce(description, '') AS text
FROM risk_requests"""


def write_quarantine(rejected: DataFrame, path: str) -> None:
    rejected.write.mode("overwrite").parquet(path)


def validate_plan_requests(spark: SparkSession, base_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Accepted plan requests with defaults; rejected ones go to quarantine."""
    accepted, rejected = rq.validate_plan_requests(read_table(spark, base_dir, "plan_requests"))
    write_quarantine(rejected, quarantine_path or scratch_path(spark, "quarantine", "plan"))
    return accepted


def validate_risk_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk requests with the baseline defaults, one row per request."""
    return rq.validate_risk_requests(read_table(spark, base_dir, "risk_requests"))
