"""Validation and defaults of the two kinds of scoring request.

Client retries repeat a request row exactly, so requests are de-duplicated by
``request_id`` with one hash aggregate (any copy is as good as another).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.functions import text

PLAN_COLUMNS = ["request_id", "received_at", "assignee_id", "priority", "points",
                "estimated_days", "title", "description", "candidates"]
RISK_COLUMNS = ["request_id", "received_at", "assignee_id", "priority", "points",
                "days_to_due", "title", "description", "text"]


def one_per_request(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["request_id"])


def plan_rejection_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason``: 'missing_priority', then 'missing_points', else NULL."""
    return df.withColumn("reason", F.when(F.col("priority").isNull(), "missing_priority")
                         .when(F.col("points").isNull(), "missing_points"))


def rejected_plan_requests(requests: DataFrame) -> DataFrame:
    """Requests that lack priority or points, one row each: id, arrival and reason."""
    return one_per_request(plan_rejection_reason(requests).filter(F.col("reason").isNotNull())
                           .select("request_id", "received_at", "reason"))


def validate_plan_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (accepted, rejected) plan requests.

    Priority and points are required.  Accepted rows get assignee -1,
    estimated days = points and '' text when NULL; candidates are kept as
    they are (NULL stays NULL).  Rejected rows carry ``request_id`` and
    ``reason``.  Both are one row per request.
    """
    checked = plan_rejection_reason(requests)
    rejected = rejected_plan_requests(requests).drop("received_at")
    accepted = (checked.filter(F.col("reason").isNull())
                .withColumns({
                    "assignee_id": F.coalesce("assignee_id", F.lit(-1).cast("bigint")),
                    "estimated_days": F.coalesce("estimated_days", "points"),
                    "title": F.coalesce("title", F.lit("")),
                    "description": F.coalesce("description", F.lit("")),
                }).select(*PLAN_COLUMNS))
    return one_per_request(accepted), rejected


def validate_risk_requests(requests: DataFrame) -> DataFrame:
    """Baseline defaults for every field; no request is rejected."""
    out = requests.withColumns({
        "assignee_id": F.coalesce("assignee_id", F.lit(-1).cast("bigint")),
        "priority": F.coalesce("priority", F.lit("")),
        "points": F.coalesce("points", F.lit(0)),
        "days_to_due": F.coalesce("days_to_due", F.lit(0)),
        "title": F.coalesce("title", F.lit("")),
        "description": F.coalesce("description", F.lit("")),
    }).withColumn("text", text.joined_text())
    return one_per_request(out.select(*RISK_COLUMNS))
