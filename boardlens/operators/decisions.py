"""Decisions on scored rows: suggestions, due dates, candidate ranking, responses.

Scores come from a model (or any scorer) as columns; these operators only
apply the service's decision rules from :mod:`boardlens.functions.rules`.
Candidate lists come from single request rows, so every per-request group is
bounded by the length of one list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.functions import rules

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def margin_to_risk(scored: DataFrame, key: str = "task_id", margin: str = "margin") -> DataFrame:
    return scored.select(key, margin, rules.logistic(margin).alias("risk_from_margin"))


def baseline_action(scored: DataFrame, key: str = "request_id") -> DataFrame:
    return scored.select(key, "risk", rules.baseline_suggestion("risk").alias("suggestion"))


def extended_action(scored: DataFrame, key: str = "request_id") -> DataFrame:
    return scored.select(key, "risk", rules.extended_suggestion("risk").alias("suggestion"))


def flag_low_risk(scored: DataFrame, key: str = "task_id") -> DataFrame:
    return scored.select(key, "risk", rules.low_risk("risk").alias("low_risk"))


def suggest_due_date(scored: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     key: str = "request_id") -> DataFrame:
    return scored.select(key, "effort_days", rules.suggested_due_date(
        F.lit(as_of), "effort_days").alias("suggested_due_date"))


def experienced_people(finished: DataFrame, users: DataFrame, count: int) -> DataFrame:
    """``candidates`` of each project: the people with most finished tasks there, most first."""
    done = (finished.groupBy("project_id", "assignee_id").agg(F.count(F.lit(1)).alias("done"))
            .join(users.select(F.col("user_id").alias("assignee_id")), "assignee_id", "left_semi"))
    order = Window.partitionBy("project_id").orderBy(F.desc("done"), "assignee_id")
    return (done.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count)
            .groupBy("project_id")
            .agg(F.array_sort(F.collect_list(F.struct("place", "assignee_id"))).alias("listed"))
            .select("project_id", F.col("listed.assignee_id").alias("candidates")))


def candidate_rows(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """(key, pos, candidate_id) for every listed candidate; repeats kept, in list order."""
    return requests.select(key, F.posexplode("candidates").alias("pos", "candidate_id")).withColumn(
        "pos", F.col("pos").cast("int"))


def rank_candidates(candidate_scores: DataFrame, key: str = "request_id") -> DataFrame:
    """Rank 1, 2, ... by risk, then effort, then list position, within each request."""
    order = Window.partitionBy(key).orderBy("risk", "effort_days", "pos")
    return candidate_scores.select(key, "pos", "candidate_id", "risk", "effort_days",
                                   F.row_number().over(order).cast("int").alias("rank"))


def recommend_reassignment(own: DataFrame, ranked: DataFrame,
                           key: str = "request_id") -> DataFrame:
    """Best candidate, and it as recommendation when ``best + 0.15 < current``."""
    best = ranked.filter(F.col("rank") == 1).select(
        key, F.col("candidate_id").alias("best_candidate"), F.col("risk").alias("best_risk"))
    return (own.select(key, F.col("risk").alias("current_risk")).join(best, key)
            .withColumn("recommend_reassign_to", rules.reassign_to(
                "best_risk", "current_risk", "best_candidate")))


def prediction_response(own: DataFrame, ranked: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                        key: str = "request_id") -> DataFrame:
    """One nested record per request: own prediction, ranked candidates, recommendation.

    ``own`` holds ``assignee_id``, ``risk`` and ``effort_days`` per request.
    """
    due = rules.suggested_due_date(F.lit(as_of), "effort_days")
    listed = (ranked.withColumn("suggested_due_date", due)
              .groupBy(key)
              .agg(F.array_sort(F.collect_list(F.struct(
                  "rank", F.col("candidate_id").alias("assignee_id"), "risk", "effort_days",
                  "suggested_due_date"))).alias("_c")))
    listed = listed.select(key, F.transform("_c", lambda s: F.struct(
        s["assignee_id"].alias("assignee_id"), s["risk"].alias("risk"),
        s["effort_days"].alias("effort_days"),
        s["suggested_due_date"].alias("suggested_due_date"))).alias("candidates"))
    best = ranked.filter(F.col("rank") == 1).select(
        key, F.col("candidate_id").alias("_best"), F.col("risk").alias("_best_risk"))
    for_user = F.struct(F.col("assignee_id").cast("bigint").alias("assignee_id"),
                        F.col("risk").alias("risk"), F.col("effort_days").alias("effort_days"),
                        due.alias("suggested_due_date"),
                        rules.extended_suggestion("risk").alias("suggestion"))
    own = own.select(key, "assignee_id", "risk", "effort_days")
    return (own.join(listed, key, "left").join(best, key, "left")
            .select(key, for_user.alias("for_user"), "candidates",
                    rules.reassign_to("_best_risk", "risk", "_best")
                    .alias("recommend_reassign_to")))
