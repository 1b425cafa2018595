"""Scalar task features: training rows and the 28-column export table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.functions import dates, text
from boardlens.operators.profiles import PROFILE_COLUMNS, assignee_profile, attach_assignee_profile

TRAINING_COLUMNS = ["task_id", "assignee_id", "priority", "points", "estimated_days",
                    "text_length", "is_late", "cycle_days"]


def training_rows(completed: DataFrame) -> DataFrame:
    """Extended training rows from completed tasks: estimate, text length, label.

    The text length counts code points of title, space and description, as
    stored (untrimmed).  Defaults leave nothing missing, so no row is dropped.
    """
    return (completed
            .withColumns({
                "estimated_days": F.col("points").cast("double"),
                "text_length": text.code_points(text.joined_text()).cast("int"),
                "is_late": F.coalesce(dates.finished_late("finished_at", "due_date"), F.lit(0)),
                "cycle_days": F.col("cycle_days").cast("double"),
            })
            .dropna(subset=["cycle_days", "assignee_id", "priority"])
            .select(*TRAINING_COLUMNS))


FEATURE_COLUMNS = [
    "task_id", "title", "description", "assignee_id", "priority", "points", "created_at",
    "started_at", "finished_at", "due_date", "estimated_days", "cycle_days", "is_late",
    "delay_days", "is_completed", "on_time", "full_text", "text_length", "has_description",
    *PROFILE_COLUMNS, "estimate_error", "days_to_start", "days_available",
]


def task_features(history: DataFrame) -> DataFrame:
    """The 28-column feature table of a task history (one lazy plan).

    ``history`` holds task-history rows (defaults applied, start, finish and
    whole cycle days).  Assignee profiles are computed over the finished rows
    of this same history and attached to every row, open ones included.
    """
    base = history.withColumns({
        "started_at": F.coalesce("started_at", "created_at"),
        "cycle_days": F.col("cycle_days").cast("double"),
        "estimated_days": F.col("points").cast("double"),
        "is_late": dates.finished_late("finished_at", "due_date"),
        "delay_days": dates.delay_days("finished_at", "due_date"),
    })
    base = base.withColumns({
        "is_completed": F.col("finished_at").isNotNull().cast("int"),
        "on_time": F.lit(1) - F.col("is_late"),
        "full_text": text.strip_unicode(text.joined_text()),
        "has_description": (F.col("description").isNotNull()
                            & (F.col("description") != F.lit(""))).cast("int"),
        "estimate_error": F.col("cycle_days") - F.col("estimated_days"),
        "days_to_start": dates.fractional_days("created_at", "started_at"),
        "days_available": dates.fractional_days("created_at", dates.midnight("due_date")),
    }).withColumn("text_length", text.code_points("full_text").cast("int"))
    profile = assignee_profile(base.filter(F.col("finished_at").isNotNull()))
    return attach_assignee_profile(base, profile).select(*FEATURE_COLUMNS)
