"""Training, evaluation and scoring jobs for the two model families.

Training jobs prepare the extended training table once (features, split and
calibration folds), checkpoint it to cut its lineage, and fit on the
training split only; hold-out rows are scored for the reports.  A fit is reused
within an application only while the tables' files and the parameters are the same.
Training jobs save their models to ``model_dir``; scoring jobs load them from there,
and fit models of their own only without one.

Hold-out scores are no measure of accuracy on new tasks.  The baseline's days to due
are counted from the finish, which decides the label, and the extended model's
assignee statistics include each row's own outcome.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.functions import dates, rules
from boardlens.ml.baseline import BaselineParams, baseline_risk, fit_baseline
from boardlens.ml.bundle import ExtendedBundle
from boardlens.ml.forest import CalibratedForest, ForestParams, fit_calibrated, fit_forest
from boardlens.ml.regressor import RegressorParams, fit_effort_regressor
from boardlens.operators import decisions, encoding, metrics, sampling
from boardlens.operators import lifecycle as lc
from boardlens.operators.encoding import BASE_FEATURES, feature_names
from boardlens.operators.requests import validate_plan_requests, validate_risk_requests
from boardlens.plans.requests import write_quarantine
from boardlens.plans.training_sets import (extended_inputs, labelled_table, live_stats_table,
                                           serving_inputs, table_inputs, training_table)
from boardlens.session import ensure_checkpoint_dir, scratch_path
from boardlens.sources.board import read_board, read_table

log = logging.getLogger(__name__)

AS_OF = decisions.DEFAULT_AS_OF
MODEL_TABLES = ("tasks", "transitions", "board_columns", "users")
_FITS: dict = {}
_LOCKS: dict = {}  # one for each fit, so that different models are fitted side by side


def tables_version(spark: SparkSession, base_dir: str) -> tuple:
    """Files of the tables that models learn from, with their sizes and times."""
    files = []
    for name in MODEL_TABLES:
        meta = read_table(spark, base_dir, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files += [tuple(r) for r in meta.distinct().collect()]
    return tuple(sorted(files))


def _fitted(spark: SparkSession, base_dir: str, name: str, params: tuple, build):
    """One fit per application, table files and parameters; new data makes a new fit."""
    key = (spark.sparkContext.applicationId, base_dir, name, params,
           tables_version(spark, base_dir))
    with _LOCKS.setdefault(key[:4], threading.RLock()):
        if key not in _FITS:
            for old in [k for k in list(_FITS) if k[:4] == key[:4]]:
                del _FITS[old]
            _FITS[key] = build()
        return _FITS[key]


# Extended training table ---------------------------------------------------------------

@dataclass
class ExtendedTraining:
    data: DataFrame          # checkpointed: base columns, slot, split, fold
    vocabulary: DataFrame
    n_slots: int
    folds: int

    @property
    def train(self) -> DataFrame:
        return self.data.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.data.filter(F.col("split") == "test")


def training_data(spark: SparkSession, rows: DataFrame, stats: DataFrame | None = None,
                  min_rows: int = 10) -> ExtendedTraining:
    """Stored training rows with features, stratified split and calibration folds.

    ``stats`` replaces the assignee statistics made from the rows (see ``extended_inputs``).
    """
    counts = sampling.class_counts(rows, "is_late")
    n = sum(counts.values())
    if n < min_rows:
        raise ValueError(f"only {n} training rows; at least {min_rows} are needed")
    vocab = encoding.assignee_vocabulary(rows).checkpoint(eager=True)
    n_slots = vocab.count()
    folds = sampling.fold_count(counts)
    split = sampling.stratified_split(extended_inputs(rows, vocab, stats))
    folded = sampling.calibration_folds(split, folds)
    data = folded.select("task_id", "assignee_id", "is_late", "cycle_days", *BASE_FEATURES, "slot",
                         "split", "fold")
    return ExtendedTraining(data.checkpoint(eager=True), vocab, n_slots, folds)


def prepare_extended(spark: SparkSession, base_dir: str, min_rows: int = 10) -> ExtendedTraining:
    """Training data of a folder's tables."""
    def build():
        ensure_checkpoint_dir(spark)
        rows = training_table(read_board(spark, base_dir)).checkpoint(eager=True)
        return training_data(spark, rows, min_rows=min_rows)
    return _fitted(spark, base_dir, "extended_training", (min_rows,), build)


def fit_extended(spark: SparkSession, prep: ExtendedTraining,
                 forest: ForestParams = ForestParams(),
                 regressor: RegressorParams = RegressorParams()) -> ExtendedBundle:
    """Both extended models, fitted on the training split side by side.

    Neither fit keeps all cores busy: calibration and the regressor's averages are many short jobs.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        effort = pool.submit(fit_effort_regressor, spark, prep.train, prep.n_slots, regressor)
        classifier = pool.submit(fit_calibrated, prep.train, prep.folds, forest)
        return ExtendedBundle(classifier.result(), effort.result(), prep.vocabulary, prep.n_slots,
                              feature_names(prep.n_slots))


def extended_bundle(spark: SparkSession, base_dir: str,
                    forest: ForestParams = ForestParams(),
                    regressor: RegressorParams = RegressorParams()) -> ExtendedBundle:
    """Calibrated classifier and effort regressor fitted on the training split."""
    return _fitted(spark, base_dir, "extended_bundle", (forest, regressor), lambda: fit_extended(
        spark, prepare_extended(spark, base_dir), forest, regressor))


def scoring_bundle(spark: SparkSession, base_dir: str, model_dir: str | None) -> ExtendedBundle:
    """The bundle saved in ``model_dir``, or one fitted on the folder's tables."""
    return ExtendedBundle.load(spark, model_dir) if model_dir else extended_bundle(spark, base_dir)


def scoring_baseline(spark: SparkSession, base_dir: str, model_dir: str | None) -> PipelineModel:
    """The baseline saved in ``model_dir``, or one fitted on the folder's tables."""
    if model_dir:
        return PipelineModel.read().session(spark).load(model_dir)
    return baseline_model(spark, base_dir)[0]


def _save_path(spark: SparkSession, model_dir: str | None, name: str) -> str:
    return model_dir or scratch_path(spark, "models", name)


# Training jobs -----------------------------------------------------------------------

def train_forest(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Weighted random forest on the training split, scored on the hold-out rows."""
    prep = prepare_extended(spark, base_dir)
    model = _fitted(spark, base_dir, "plain_forest", (),
                    lambda: fit_forest(prep.train, ForestParams()))
    model.trees.write.mode("overwrite").parquet(_save_path(spark, model_dir, "forest"))
    scored = CalibratedForest([model]).risk(prep.test)
    return scored.select("task_id", "is_late", "risk",
                         (F.col("risk") > 0.5).cast("int").alias("prediction"))


def train_calibrated_forest(spark: SparkSession, base_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """Fold-calibrated forest on the training split, scored on the hold-out rows."""
    prep = prepare_extended(spark, base_dir)
    bundle = extended_bundle(spark, base_dir)
    bundle.save(spark, _save_path(spark, model_dir, "extended"))
    scored = bundle.classifier.risk(prep.test)
    return scored.select("task_id", "is_late", "risk",
                         (F.col("risk") > 0.5).cast("int").alias("prediction"))


def train_effort_regressor(spark: SparkSession, base_dir: str,
                           model_dir: str | None = None) -> DataFrame:
    """Neural regressor of cycle days on the training split, scored on the hold-out rows."""
    prep = prepare_extended(spark, base_dir)
    bundle = extended_bundle(spark, base_dir)
    bundle.regressor.save(spark, _save_path(spark, model_dir, "regressor"))
    return bundle.regressor.predict(spark, prep.test).select("task_id", "cycle_days",
                                                             "effort_days")


def feature_importances(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The most important classifier features, averaged over the fold forests."""
    bundle = extended_bundle(spark, base_dir)
    values = bundle.classifier.feature_importances()
    ranked = sorted(((pos, values.get(pos, 0.0)) for pos in range(len(bundle.feature_names))),
                    key=lambda p: (-p[1], p[0]))[:top]
    rows = [(i + 1, pos, bundle.feature_names[pos], float(v)) for i, (pos, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, position int, name string, importance double")


def _hold_out_scores(spark: SparkSession, prep: ExtendedTraining,
                     bundle: ExtendedBundle) -> DataFrame:
    scored = bundle.regressor.predict(spark, bundle.classifier.risk(prep.test))
    return scored.withColumn("prediction", (F.col("risk") > 0.5).cast("int"))


def train_extended_models(spark: SparkSession, base_dir: str,
                          model_dir: str | None = None) -> DataFrame:
    """Trains both extended models, saves the bundle and reports hold-out metrics."""
    prep = prepare_extended(spark, base_dir)
    bundle = extended_bundle(spark, base_dir)
    path = _save_path(spark, model_dir, "extended")
    bundle.save(spark, path)
    scored = _hold_out_scores(spark, prep, bundle).cache()
    reports = {
        "classification_report": metrics.classification_report(scored),
        "confusion_matrix": metrics.confusion_matrix(scored),
        "risk_summary": metrics.risk_summary(scored),
        "calibration_curve": metrics.calibration_curve(scored),
        "effort_mae": metrics.effort_mae(scored),
        "feature_importances": feature_importances(spark, base_dir),
    }
    for name, df in reports.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{path}/reports/{name}")
    auc = metrics.auc(scored)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"), F.sum("is_late").cast("bigint").alias("test_late"),
        F.avg((F.col("prediction") == F.col("is_late")).cast("double")).alias("accuracy"),
        F.avg("risk").alias("mean_risk"),
        F.avg(F.abs(F.col("cycle_days") - F.col("effort_days"))).alias("mae_days")).first()
    f1 = metrics.f1_late(scored).first()["f1_late"]
    n_train = prep.train.count()
    row = [(n_train + agg["n_test"], n_train, agg["n_test"], agg["test_late"], auc,
            agg["accuracy"], f1, agg["mean_risk"], agg["mae_days"])]
    scored.unpersist()
    return spark.createDataFrame(row, "n_rows bigint, n_train bigint, n_test bigint, "
                                      "test_late bigint, auc double, accuracy double, "
                                      "f1_late double, mean_risk double, mae_days double")


# Baseline ------------------------------------------------------------------------------

def baseline_model(spark: SparkSession, base_dir: str, params: BaselineParams = BaselineParams()):
    """Baseline pipeline fitted on the training split of the labelled tasks."""
    def build():
        ensure_checkpoint_dir(spark)
        rows = labelled_table(read_board(spark, base_dir))
        counts = sampling.class_counts(rows, "is_late")
        if len(counts) < 2:
            raise ValueError("the baseline model needs both classes; found "
                             f"{sorted(counts)}")
        split = sampling.stratified_split(rows).checkpoint(eager=True)
        model = fit_baseline(split.filter(F.col("split") == "train"), params)
        return model, split, counts
    return _fitted(spark, base_dir, "baseline_model", (params,), build)


def train_baseline_model(spark: SparkSession, base_dir: str,
                         model_dir: str | None = None) -> DataFrame:
    """Trains the baseline classifier, saves it and reports hold-out F1 of the late class."""
    model, split, counts = baseline_model(spark, base_dir)
    model.write().overwrite().save(_save_path(spark, model_dir, "baseline"))
    test = baseline_risk(model, split.filter(F.col("split") == "test"))
    scored = test.withColumn("prediction", (F.col("risk") > 0.5).cast("int"))
    f1 = metrics.f1_late(scored).first()["f1_late"]
    n_test = split.filter(F.col("split") == "test").count()
    n = sum(counts.values())
    row = [(n, counts.get(1, 0), n - n_test, n_test, f1)]
    return spark.createDataFrame(row, "n_rows bigint, n_late bigint, n_train bigint, "
                                      "n_test bigint, f1_late double")


# Scoring -------------------------------------------------------------------------------

def score_baseline_requests(spark: SparkSession, base_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """Baseline risk and suggestion for every risk request."""
    model = scoring_baseline(spark, base_dir, model_dir)
    requests = validate_risk_requests(read_table(spark, base_dir, "risk_requests"))
    return decisions.baseline_action(baseline_risk(model, requests))


def score_plan_requests(spark: SparkSession, bundle: ExtendedBundle, accepted: DataFrame,
                        live: DataFrame, as_of: dt.date = AS_OF):
    """(own scores, ranked candidate scores) of validated plan requests."""
    own = bundle.score(spark, serving_inputs(accepted, live, bundle.slots))
    cands = accepted.select("*", F.posexplode("candidates").alias("pos", "candidate_id")) \
        .withColumn("assignee_id", F.col("candidate_id"))
    cand_scores = bundle.score(spark, serving_inputs(cands, live, bundle.slots)).withColumn(
        "pos", F.col("pos").cast("int"))
    return own, cand_scores


def candidate_scores(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                     model_dir: str | None = None) -> DataFrame:
    """Each valid plan request re-scored once per candidate assignee."""
    b = read_board(spark, base_dir)
    bundle = scoring_bundle(spark, base_dir, model_dir)
    accepted, _ = validate_plan_requests(read_table(spark, base_dir, "plan_requests"))
    _, cands = score_plan_requests(spark, bundle, accepted, live_stats_table(b), as_of)
    return cands.select("request_id", "pos", "candidate_id", "risk", "effort_days",
                        rules.suggested_due_date(F.lit(as_of), "effort_days")
                        .alias("suggested_due_date"))


def score_extended_requests(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                            output_dir: str | None = None,
                            model_dir: str | None = None) -> DataFrame:
    """Risk, effort, due date and action of every valid plan request, with reassignment.

    Rejected requests go to ``output_dir/quarantine``; nested responses to
    ``output_dir/responses``.
    """
    b = read_board(spark, base_dir)
    bundle = scoring_bundle(spark, base_dir, model_dir)
    accepted, rejected = validate_plan_requests(read_table(spark, base_dir, "plan_requests"))
    output_dir = output_dir or scratch_path(spark, "extended_scores")
    write_quarantine(rejected, f"{output_dir}/quarantine")
    ensure_checkpoint_dir(spark)
    # Scored once; the responses and the result both read these.
    own, cands = (df.checkpoint() for df in score_plan_requests(
        spark, bundle, accepted, live_stats_table(b).checkpoint(), as_of))
    return extended_decisions(own, cands, as_of, f"{output_dir}/responses")


def extended_decisions(own: DataFrame, cands: DataFrame, as_of: dt.date,
                       responses_path: str | None) -> DataFrame:
    ranked = decisions.rank_candidates(cands)
    if responses_path:
        decisions.prediction_response(own, ranked, as_of).write.mode("overwrite").parquet(
            responses_path)
    best = ranked.filter(F.col("rank") == 1).select(
        "request_id", F.col("candidate_id").alias("_best"), F.col("risk").alias("_best_risk"))
    return own.join(best, "request_id", "left").select(
        "request_id", "risk", "effort_days",
        rules.suggested_due_date(F.lit(as_of), "effort_days").alias("suggested_due_date"),
        rules.extended_suggestion("risk").alias("suggestion"),
        F.coalesce(F.size("candidates"), F.lit(0)).cast("int").alias("n_candidates"),
        rules.reassign_to("_best_risk", "risk", "_best").alias("recommend_reassign_to"))


def score_open_tasks(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                     model_dir: str | None = None) -> DataFrame:
    """Late risk, effort, due date and action of every unfinished task."""
    b = read_board(spark, base_dir)
    bundle = scoring_bundle(spark, base_dir, model_dir)
    finished = lc.task_finish_times(b.transitions, b.board_columns)
    open_tasks = b.tasks.join(finished, "task_id", "left_anti")
    scored = bundle.score(spark, table_inputs(open_tasks, live_stats_table(b), bundle.slots))
    return scored.select("task_id", "risk", "effort_days",
                         rules.suggested_due_date(F.lit(as_of), "effort_days")
                         .alias("suggested_due_date"),
                         rules.extended_suggestion("risk").alias("suggestion"))


def reassignment_plan(spark: SparkSession, base_dir: str, candidates: int = 10,
                      model_dir: str | None = None) -> DataFrame:
    """For every unfinished task, whether someone experienced in its project would carry a
    clearly lower risk of delay."""
    b = read_board(spark, base_dir)
    bundle = scoring_bundle(spark, base_dir, model_dir)
    ensure_checkpoint_dir(spark)
    live = live_stats_table(b).checkpoint()
    finished = lc.task_finish_times(b.transitions, b.board_columns).select("task_id").checkpoint()
    people = decisions.experienced_people(
        b.tasks.join(finished, "task_id", "left_semi"), b.users, candidates)
    open_tasks = (b.tasks.join(finished, "task_id", "left_anti")
                  .join(people, "project_id", "left").checkpoint())

    def scored(tasks: DataFrame) -> DataFrame:
        return bundle.score(spark, table_inputs(tasks, live, bundle.slots))

    tried = scored(open_tasks.withColumn("assignee_id", F.explode("candidates"))).select(
        "task_id", F.col("assignee_id").alias("candidate"), "risk", "effort_days")
    place = F.array_position("candidates", F.col("candidate"))
    best = (tried.join(open_tasks.select("task_id", "candidates"), "task_id").groupBy("task_id")
            .agg(F.min(F.struct("risk", "effort_days", place.alias("place"), "candidate"))
                 .alias("best")))
    return (open_tasks.select("task_id", "assignee_id", "candidates")
            .join(scored(open_tasks).select("task_id", "risk"), "task_id")
            .join(best, "task_id", "left")
            .select("task_id", "assignee_id", "risk", "candidates",
                    F.col("best.risk").alias("best_risk"),
                    rules.reassign_to("best.risk", "risk", "best.candidate")
                    .alias("recommend_reassign_to")))


def score_uploaded_tasks(spark: SparkSession, base_dir: str, uploads: list[DataFrame],
                         model_dir: str) -> DataFrame:
    """Late risk and effort of loosely typed task uploads, by the bundle saved in ``model_dir``.

    ``table_inputs`` says what an upload may lack and how unreadable values count.
    """
    bundle = ExtendedBundle.load(spark, model_dir)
    ensure_checkpoint_dir(spark)
    live = live_stats_table(read_board(spark, base_dir)).checkpoint()
    inputs = [table_inputs(upload, live, bundle.slots)
              .withColumn("task_id", F.expr("try_cast(task_id AS bigint)")) for upload in uploads]
    return bundle.score(spark, reduce(DataFrame.unionByName, inputs)).select(
        "task_id", "assignee_id", "points", "text_length", "risk", "effort_days")


def diagnose_tasks(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Actual lateness beside the classifier's risk for every task, low risks flagged."""
    b = read_board(spark, base_dir)
    bundle = scoring_bundle(spark, base_dir, model_dir)
    finished = lc.task_finish_times(b.transitions, b.board_columns)
    inputs = table_inputs(b.tasks, live_stats_table(b), bundle.slots, unknown="media")
    scored = bundle.classifier.risk(inputs)
    outcome = b.tasks.select("task_id", "due_date").join(finished, "task_id", "left")
    return (scored.select("task_id", "risk").join(outcome, "task_id")
            .select("task_id", dates.finished_late("finished_at", "due_date").alias("is_late"),
                    dates.delay_days("finished_at", "due_date").alias("delay_days"), "risk",
                    rules.low_risk("risk").alias("low_risk")))


def model_roundtrip(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Saves both models, loads them in a new session and compares scores and layout."""
    path = _save_path(spark, model_dir, "roundtrip")
    b = read_board(spark, base_dir)
    with ThreadPoolExecutor(max_workers=1) as pool:
        fitting = pool.submit(extended_bundle, spark, base_dir)
        baseline, _, _ = baseline_model(spark, base_dir)
        bundle = fitting.result()
    baseline.write().overwrite().save(f"{path}/baseline")
    bundle.save(spark, f"{path}/extended")

    other = spark.newSession()
    baseline2 = PipelineModel.read().session(other).load(f"{path}/baseline")
    bundle2 = ExtendedBundle.load(other, f"{path}/extended")

    risk_req = validate_risk_requests(read_table(spark, base_dir, "risk_requests"))
    accepted, _ = validate_plan_requests(read_table(spark, base_dir, "plan_requests"))
    live = live_stats_table(b)

    def compare(before: DataFrame, after: DataFrame, col: str) -> tuple:
        joined = before.select("request_id", F.col(col).alias("_a")).join(
            after.select("request_id", F.col(col).alias("_b")), "request_id", "full")
        r = joined.agg(F.count(F.lit(1)).alias("n"),
                       F.max(F.coalesce(F.abs(F.col("_a") - F.col("_b")),
                                        F.lit(float("inf")))).alias("d")).first()
        return r["n"], r["d"] if r["d"] is not None else 0.0

    n_b, d_b = compare(baseline_risk(baseline, risk_req), baseline_risk(baseline2, risk_req),
                       "risk")
    own1 = bundle.score(spark, serving_inputs(accepted, live, bundle.slots))
    own2 = bundle2.score(spark, serving_inputs(accepted, live, bundle2.slots))
    n_r, d_r = compare(own1, own2, "risk")
    n_e, d_e = compare(own1, own2, "effort_days")
    vocab1 = baseline.stages[4].vocabulary
    vocab2 = baseline2.stages[4].vocabulary
    slots_equal = (bundle.slots.exceptAll(bundle2.slots).isEmpty()
                   and bundle2.slots.exceptAll(bundle.slots).isEmpty())
    layout_ext = slots_equal and bundle.feature_names == bundle2.feature_names
    rows = [("baseline", n_b, d_b, vocab1 == vocab2),
            ("extended_risk", n_r, d_r, layout_ext),
            ("extended_effort", n_e, d_e, layout_ext)]
    return spark.createDataFrame(rows, "model string, n_scored bigint, max_abs_diff double, "
                                       "layout_equal boolean")
