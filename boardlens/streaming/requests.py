"""Always-on scoring of both request tables as streams.

Risk requests are scored with the baseline model and plan requests with the
extended bundle, as the batch scoring jobs do.  The models are fitted (or
loaded) once before the streams start; the assignee statistics used for plan
requests are sums that a third stream keeps current, so a micro-batch reads one row per
assignee, not the board's history.

Each micro-batch writes its scores as one batch of a keyed log per request
kind, so a retried request or a replayed micro-batch overwrites rather than
adds a row.  Rejected plan requests are kept with their reason in a keyed log of
their own, which a stream without models can fill too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.ml.baseline import baseline_risk
from boardlens.operators import decisions
from boardlens.operators.requests import (rejected_plan_requests, validate_plan_requests,
                                          validate_risk_requests)
from boardlens.plans import models
from boardlens.session import ensure_checkpoint_dir, scratch_path
from boardlens.sources import schemas
from boardlens.sources.board import read_table, table_path
from boardlens.streaming import keyed_log, live_stats, milestones
from boardlens.streaming.milestones import batch_limit, stream_source_path

SCORE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("risk", T.DoubleType()),
    T.StructField("effort_days", T.DoubleType()),
    T.StructField("suggestion", T.StringType()),
    T.StructField("recommend_reassign_to", T.LongType()),
])
KEYS = ["kind", "request_id"]
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

QUARANTINED_REQUESTS_SQL = """
SELECT DISTINCT request_id, received_at,
       CASE WHEN priority IS NULL THEN 'missing_priority' ELSE 'missing_points' END AS reason
FROM plan_requests WHERE priority IS NULL OR points IS NULL"""


def _request_stream(spark: SparkSession, path: str, name: str,
                    files_per_batch: int | None) -> DataFrame:
    return (spark.readStream.schema(schemas.BY_NAME[name])
            .options(**batch_limit(files_per_batch))
            .parquet(stream_source_path(spark, path)))


def _as_scores(df: DataFrame, kind: str) -> DataFrame:
    cols = {f.name: F.col(f.name) if f.name in df.columns else F.lit(None)
            for f in SCORE_SCHEMA.fields if f.name != "kind"}
    return df.select(F.lit(kind).alias("kind"),
                     *[c.cast(SCORE_SCHEMA[n].dataType).alias(n) for n, c in cols.items()])


def quarantine(batch: DataFrame, batch_id: int, path: str) -> None:
    """Keep the batch's rejected plan requests."""
    keyed_log.write_batch(rejected_plan_requests(batch), path, batch_id, ["request_id"])


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    return keyed_log.current(spark, path, ["request_id"], QUARANTINE_SCHEMA)


def start_request_streams(spark: SparkSession, base_dir: str, risk_path: str, plan_path: str,
                          out_dir: str, files_per_batch: int | None = 1,
                          available_now: bool = True, timeout_s: float | None = None,
                          model_dir: str | None = None) -> list:
    """Start both scoring streams; with ``available_now`` they stop when caught up.

    ``model_dir`` holds saved models as ``baseline`` and ``extended``; without it they
    are fitted first.  A third stream keeps the assignees' statistics current for both.
    """
    ensure_checkpoint_dir(spark)
    queries = [milestones.start_stats_stream(
        spark, table_path(base_dir, "transitions"), read_table(spark, base_dir, "board_columns"),
        read_table(spark, base_dir, "tasks"), f"{out_dir}/assignee_stats",
        f"{out_dir}/_checkpoint/assignee_stats", files_per_batch, available_now)]
    saved = (lambda name: f"{model_dir}/{name}") if model_dir else (lambda name: None)
    baseline = models.scoring_baseline(spark, base_dir, saved("baseline"))
    bundle = models.scoring_bundle(spark, base_dir, saved("extended"))

    def score_risk(batch: DataFrame, batch_id: int) -> None:
        scored = decisions.baseline_action(baseline_risk(baseline, validate_risk_requests(batch)))
        keyed_log.write_batch(_as_scores(scored, "risk"), f"{out_dir}/scores/risk", batch_id,
                              KEYS)

    def score_plan(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        accepted, _ = validate_plan_requests(batch)
        quarantine(batch, batch_id, f"{out_dir}/quarantine")
        # Read once per batch, for the requests and their candidates alike.
        live = live_stats.stored_stats(session, f"{out_dir}/assignee_stats").checkpoint()
        own, cands = models.score_plan_requests(session, bundle, accepted, live)
        scored = models.extended_decisions(own, cands, models.AS_OF, None)
        keyed_log.write_batch(_as_scores(scored, "plan"), f"{out_dir}/scores/plan", batch_id,
                              KEYS)

    for name, path, fn in (("risk_requests", risk_path, score_risk),
                           ("plan_requests", plan_path, score_plan)):
        writer = (_request_stream(spark, path, name, files_per_batch).writeStream
                  .foreachBatch(fn).option("checkpointLocation", f"{out_dir}/_checkpoint/{name}"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination(timeout_s)
            if q.exception() is not None:
                raise q.exception()
    return queries


def stored_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return (keyed_log.current(spark, f"{out_dir}/scores/risk", KEYS, SCORE_SCHEMA)
            .unionByName(keyed_log.current(spark, f"{out_dir}/scores/plan", KEYS, SCORE_SCHEMA)))


def score_request_stream(spark: SparkSession, base_dir: str,
                         out_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Scores of every risk and plan request that has arrived, one row per kind and id."""
    out_dir = out_dir or scratch_path(spark, "request_scores")
    start_request_streams(spark, base_dir, table_path(base_dir, "risk_requests"),
                          table_path(base_dir, "plan_requests"), out_dir, files_per_batch=None,
                          model_dir=model_dir)
    return stored_scores(spark, out_dir)


def score_request_stream_quarantine(spark: SparkSession, base_dir: str,
                                    out_dir: str | None = None,
                                    requests_path: str | None = None) -> DataFrame:
    """Plan requests that cannot be scored, with the reason, for callers to mend and resend.

    A run takes what has arrived since the last one on the same ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "request_quarantine")
    source = requests_path or table_path(base_dir, "plan_requests")
    query = (_request_stream(spark, source, "plan_requests", 1).writeStream
             .foreachBatch(lambda batch, n: quarantine(batch, n, f"{out_dir}/quarantine"))
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return quarantined(spark, f"{out_dir}/quarantine")
