"""How well the models do on tasks that they have not seen, and for how long.

The hold-out scores of the training jobs include inputs that see the outcome.  These jobs
answer what those scores cannot: the accuracy to expect on new tasks, and when to retrain.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.ml.baseline import BaselineParams, baseline_risk
from boardlens.ml.bundle import ExtendedBundle
from boardlens.ml.forest import ForestParams, fit_calibrated
from boardlens.ml.regressor import RegressorParams
from boardlens.operators import metrics, profiles
from boardlens.plans import models
from boardlens.plans.training_sets import extended_inputs, timed_training_table
from boardlens.session import ensure_checkpoint_dir, scratch_path
from boardlens.sources.board import read_board

CUTOFF = dt.datetime(2025, 1, 1)


def leak_free_holdout_report(spark: SparkSession, base_dir: str,
                             baseline: BaselineParams = BaselineParams(),
                             forest: ForestParams = ForestParams()) -> DataFrame:
    """Hold-out quality of both late-risk models without inputs that see the outcome.

    The baseline leaves out the days to the due date, which are counted from the finish.  The
    extended model gets its assignee statistics as they were known when each task started.
    """
    ensure_checkpoint_dir(spark)
    numeric = tuple(c for c in baseline.numeric if c != "days_to_due")

    def extended_scores() -> DataFrame:
        rows = timed_training_table(read_board(spark, base_dir)).checkpoint()
        known = profiles.assignee_stats_at_start(rows)
        prep = models.training_data(spark, rows.drop("started_at", "finished_at"), known)
        return fit_calibrated(prep.train, prep.folds, forest).risk(prep.test)

    with ThreadPoolExecutor(max_workers=1) as pool:  # the baseline's many short jobs leave cores free
        fitting = pool.submit(extended_scores)
        model, split, _ = models.baseline_model(
            spark, base_dir, BaselineParams(**{**vars(baseline), "numeric": numeric}))
        plain, extended = baseline_risk(model, split.filter("split = 'test'")), fitting.result()
    scored = [df.select(F.lit(name).alias("model"), "is_late", "risk")
              for name, df in (("baseline", plain), ("extended", extended))]
    return metrics.late_quality(scored[0].union(scored[1]).checkpoint(), "model").select(
        "model", F.col("n").alias("n_test"), F.col("n_late").alias("test_late"), "auc", "f1_late")


def train_until(spark: SparkSession, rows: DataFrame, path: str, forest: ForestParams,
                regressor: RegressorParams) -> DataFrame:
    """Trains on ``rows``, saves the bundle with its assignee statistics; returns the test rows."""
    prep = models.training_data(spark, rows)
    models.fit_extended(spark, prep, forest, regressor).save(spark, path)
    profiles.assignee_training_stats(rows).write.mode("overwrite").parquet(f"{path}/assignee_stats")
    return prep.test


def score_later(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Scores training rows by a saved bundle and the statistics saved with it.

    Assignees that the bundle does not know have no history and no slot.
    """
    bundle = ExtendedBundle.load(spark, path)
    stats = spark.read.parquet(f"{path}/assignee_stats")
    return bundle.score(spark, extended_inputs(rows, bundle.slots, stats))


def model_drift_report(spark: SparkSession, base_dir: str, cutoff: dt.datetime = CUTOFF,
                       model_dir: str | None = None, forest: ForestParams = ForestParams(),
                       regressor: RegressorParams = RegressorParams()) -> DataFrame:
    """Quality of models trained on tasks finished before ``cutoff``, month by month after it.

    The first period, ``holdout``, is the test share of the training rows.  Its inputs see the
    outcome, as in ``train_extended_models``, so drift shows between months, not against it.
    """
    ensure_checkpoint_dir(spark)
    path = model_dir or scratch_path(spark, "models", "drift")
    rows = timed_training_table(read_board(spark, base_dir)).checkpoint()
    old = F.col("finished_at") < F.lit(cutoff).cast("timestamp_ntz")
    test = train_until(spark, rows.filter(old).drop("started_at", "finished_at"), path, forest, regressor)

    bundle = ExtendedBundle.load(spark, path)
    columns = ["period", "is_late", "risk", "cycle_days", "effort_days"]
    held_out = bundle.score(spark, test.withColumn("period", F.lit("holdout"))).select(columns)
    later = score_later(spark, rows.filter(~old).withColumn(
        "period", F.date_format("finished_at", "yyyy-MM")), path).select(columns)
    error = F.avg(F.abs(F.col("cycle_days") - F.col("effort_days"))).alias("mae_days")
    return metrics.late_quality(held_out.union(later).checkpoint(), "period", error).select(
        "period", "n", "n_late", "auc", "accuracy", "f1_late", "mean_risk", "mae_days")
