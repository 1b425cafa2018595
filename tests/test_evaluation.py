"""Reports on unseen tasks: their laws, and that later outcomes never reach a score."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from boardlens.ml.forest import ForestParams
from boardlens.ml.regressor import RegressorParams
from boardlens.operators import metrics
from boardlens.plans import evaluation
from boardlens.plans.training_sets import timed_training_table
from boardlens.sources.board import read_board

SMALL_FOREST = ForestParams(num_trees=20, max_depth=8)
SHORT_TRAINING = RegressorParams(max_passes=100)


def test_auc_and_quality_by_group(spark):
    rng = random.Random(1)
    rows = [(g, rng.randrange(2) if g != "one class" else 1, rng.choice([0.0, 1.0, round(rng.random(), 2)]))
            for g in ("a", "b", "one class") for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, is_late int, risk double")
    for r in metrics.late_quality(df, "g").collect():
        own = [(y, p) for g, y, p in rows if g == r.g]
        late, fine = [p for y, p in own if y], [p for y, p in own if not y]
        wins = sum((a > b) + (a == b) / 2 for a in late for b in fine)
        assert r.auc == (pytest.approx(wins / len(late) / len(fine)) if fine else None)
        hits = sum(y and p > 0.5 for y, p in own)
        assert r.f1_late == pytest.approx(2 * hits / (len(late) + sum(p > 0.5 for _, p in own)))
        assert (r.n, r.n_late) == (len(own), len(late))
        assert r.accuracy == pytest.approx(sum(bool(y) == (p > 0.5) for y, p in own) / len(own))


def test_drift_report_scores_later_months_by_the_saved_models(spark, small_dir, tmp_path):
    path = str(tmp_path / "bundle")
    report = {r.period: r for r in evaluation.model_drift_report(
        spark, small_dir, model_dir=path, forest=SMALL_FOREST, regressor=SHORT_TRAINING).collect()}
    rows = timed_training_table(read_board(spark, small_dir)).checkpoint()
    new = rows.filter(F.col("finished_at") >= F.lit(evaluation.CUTOFF).cast("timestamp_ntz"))
    months = {r[0]: r[1] for r in new.groupBy(F.date_format("finished_at", "yyyy-MM")).count().collect()}
    assert {p: r.n for p, r in report.items()} == {
        **months, "holdout": math.ceil(0.2 * (rows.count() - new.count()))}

    # Other outcomes of the later tasks leave every score as it was.
    turned = new.withColumns({"is_late": 1 - F.col("is_late"), "cycle_days": F.col("cycle_days") * 7 + 1})
    scores = [{r.task_id: (r.risk, r.effort_days) for r in evaluation.score_later(spark, df, path).collect()}
              for df in (new, turned)]
    assert scores[0] == scores[1] and len(scores[0]) == new.count()


def test_drift_report_needs_enough_old_rows(spark, small_dir):
    with pytest.raises(ValueError, match="training rows"):
        evaluation.model_drift_report(spark, small_dir, cutoff=dt.datetime(2020, 1, 1))
