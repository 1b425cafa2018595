"""Model training, scoring and persistence on the smallest table set.

The classifiers have no exact expected output, so the checks are held-out
accuracy against trivial predictors, exact save/load round trips, and
brute-force counts of what the scoring jobs must return.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boardlens.ml import forest as forests
from boardlens.ml import regressor
from boardlens.ml.forest import ForestParams, fit_calibrated, fit_forest
from boardlens.ml.regressor import RegressorParams, fit_effort_regressor
from boardlens.operators import lifecycle as lc
from boardlens.operators import metrics
from boardlens.operators.requests import validate_plan_requests
from boardlens.plans import models
from boardlens.sources.board import read_table


def test_extended_training_report(spark, small_dir):
    row = models.train_extended_models(spark, small_dir).first()
    assert row["n_train"] + row["n_test"] == row["n_rows"]
    assert abs(row["n_test"] - 0.2 * row["n_rows"]) <= 2
    assert 0.0 <= row["auc"] <= 1.0 and 0.0 <= row["accuracy"] <= 1.0
    assert 0.0 <= row["mean_risk"] <= 1.0
    assert math.isfinite(row["mae_days"])


def test_effort_regressor_beats_the_mean(spark, small_dir):
    prep = models.prepare_extended(spark, small_dir)
    scored = models.train_effort_regressor(spark, small_dir)
    mean_train = prep.train.agg(F.avg("cycle_days")).first()[0]
    r = scored.agg(F.avg(F.abs(F.col("cycle_days") - F.col("effort_days"))).alias("mae"),
                   F.avg(F.abs(F.col("cycle_days") - F.lit(mean_train))).alias("base")).first()
    assert r["mae"] < r["base"]


def test_calibrated_risks_are_probabilities(spark, small_dir):
    scored = models.train_calibrated_forest(spark, small_dir)
    r = scored.agg(F.min("risk"), F.max("risk"), F.count(F.lit(1))).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and r[2] > 0


def test_feature_importances_ranked(spark, small_dir):
    rows = models.feature_importances(spark, small_dir).collect()
    assert len(rows) == 10
    values = [r["importance"] for r in rows]
    assert values == sorted(values, reverse=True)
    assert [r["rank"] for r in rows] == list(range(1, 11))


def test_roundtrip_keeps_scores_and_layout(spark, small_dir):
    rows = {r["model"]: r for r in models.model_roundtrip(spark, small_dir).collect()}
    assert set(rows) == {"baseline", "extended_risk", "extended_effort"}
    for r in rows.values():
        assert r["n_scored"] > 0
        assert r["max_abs_diff"] < 1e-12
        assert r["layout_equal"]


def test_candidate_scores_one_row_per_candidate(spark, small_dir):
    accepted, _ = validate_plan_requests(read_table(spark, small_dir, "plan_requests"))
    want = accepted.agg(F.sum(F.coalesce(F.size("candidates"), F.lit(0)))).first()[0] or 0
    got = models.candidate_scores(spark, small_dir)
    assert got.count() == want
    assert got.filter(F.col("risk").isNull() | F.col("effort_days").isNull()).isEmpty()


def test_extended_scoring_decisions(spark, small_dir):
    accepted, _ = validate_plan_requests(read_table(spark, small_dir, "plan_requests"))
    scored = models.score_extended_requests(spark, small_dir)
    assert scored.count() == accepted.select("request_id").distinct().count()
    bad = scored.filter(
        ((F.col("risk") > 0.8) & (F.col("suggestion") != "reasignar"))
        | ((F.col("risk") <= 0.6) & (F.col("suggestion") != "mantener")))
    assert bad.isEmpty()


def test_open_tasks_and_diagnosis_cover_every_task(spark, small_dir):
    tasks = read_table(spark, small_dir, "tasks")
    diag = models.diagnose_tasks(spark, small_dir)
    assert diag.count() == tasks.count()
    assert diag.filter(F.col("low_risk") != (F.col("risk") < 0.3)).isEmpty()
    open_scores = models.score_open_tasks(spark, small_dir)
    assert open_scores.select("task_id").distinct().count() == open_scores.count()


def test_reassignment_plan_follows_its_rules(spark, small_dir):
    plan = models.reassignment_plan(spark, small_dir).checkpoint()
    scores = models.score_open_tasks(spark, small_dir).select("task_id", F.col("risk").alias("own"))
    assert plan.count() == scores.count() == plan.join(scores, "task_id").filter(
        F.abs(F.col("risk") - F.col("own")) < 1e-9).count()
    rows = plan.collect()
    done = Counter()
    tasks = {r.task_id: r for r in read_table(spark, small_dir, "tasks").collect()}
    people = {r.user_id for r in read_table(spark, small_dir, "users").collect()}
    finished = lc.task_finish_times(read_table(spark, small_dir, "transitions"),
                                    read_table(spark, small_dir, "board_columns")).collect()
    for task in (tasks[r.task_id] for r in finished if r.task_id in tasks):
        if task.assignee_id in people:
            done[task.project_id, task.assignee_id] += 1
    for r in rows:
        project = tasks[r.task_id].project_id
        known = sorted((-n, who) for (where, who), n in done.items() if where == project)
        assert (r.candidates or []) == [who for _, who in known[:10]]
        assert (r.best_risk is None) == (r.candidates is None)
        if r.best_risk is None or not r.best_risk + 0.15 < r.risk:
            assert r.recommend_reassign_to is None
        else:
            assert r.recommend_reassign_to in r.candidates
            assert r.recommend_reassign_to != r.assignee_id


def test_baseline_training_and_scoring(spark, small_dir):
    row = models.train_baseline_model(spark, small_dir).first()
    assert row["n_train"] + row["n_test"] == row["n_rows"]
    assert 0.0 <= row["f1_late"] <= 1.0
    scored = models.score_baseline_requests(spark, small_dir)
    assert scored.filter(~F.col("suggestion").isin("subir_prioridad", "revisar", "ok")).isEmpty()


def test_request_streams_equal_batch_scoring_with_retries(spark, small_dir):
    import tempfile

    from boardlens.streaming import requests as request_streams

    work = tempfile.mkdtemp(prefix="request-stream-")
    for name in ("risk_requests", "plan_requests"):
        rows = read_table(spark, small_dir, name)
        odd = F.pmod(F.col("request_id"), F.lit(2)) == 1
        rows.filter(odd).coalesce(1).write.parquet(f"{work}/{name}/part=0")
        rows.filter(~odd).coalesce(1).write.parquet(f"{work}/{name}/part=1")
        # Retries: the same requests arriving again in a later file.
        rows.filter(odd).coalesce(1).write.parquet(f"{work}/{name}/part=2")
    out = f"{work}/out"
    request_streams.start_request_streams(spark, small_dir, f"{work}/risk_requests",
                                          f"{work}/plan_requests", out)
    got = request_streams.stored_scores(spark, out)
    want = (request_streams._as_scores(models.score_baseline_requests(spark, small_dir), "risk")
            .unionByName(request_streams._as_scores(
                models.score_extended_requests(spark, small_dir), "plan")))
    assert got.count() == want.count()
    # Network outputs may differ in the last bits with the size of the scored batch.
    got, want = [df.withColumn("risk", F.round("risk", 9))
                 .withColumn("effort_days", F.round("effort_days", 9)) for df in (got, want)]
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.filter(F.col("reason").isNull()).isEmpty()


def test_extended_models_beat_trivial_predictors(spark, mid_dir):
    row = models.train_extended_models(spark, mid_dir).first()
    prep = models.prepare_extended(spark, mid_dir)
    late = row["test_late"] / row["n_test"]
    assert min(row["test_late"], row["n_test"] - row["test_late"]) >= 100
    assert row["auc"] >= 0.6
    assert abs(row["mean_risk"] - late) <= 0.05
    mean = prep.train.agg(F.avg("cycle_days")).first()[0]
    trivial = prep.test.agg(F.avg(F.abs(F.col("cycle_days") - F.lit(mean)))).first()[0]
    assert row["mae_days"] < trivial


def test_scoring_loads_saved_models_and_new_data_is_fitted(spark, small_dir, tmp_path):
    base, saved = tmp_path / "board", str(tmp_path / "model")
    for name in (*models.MODEL_TABLES, "risk_requests"):
        table = read_table(spark, small_dir, name)
        table.write.parquet(str(base / f"{name}.parquet"))
    base = str(base)
    first = models.train_baseline_model(spark, base, saved).first()
    before = {r.request_id: r.risk for r in
              models.score_baseline_requests(spark, base, model_dir=saved).collect()}
    kept = read_table(spark, small_dir, "tasks").filter("task_id % 3 = 0")
    kept.write.mode("overwrite").parquet(f"{base}/tasks.parquet")
    spark.catalog.refreshByPath(f"{base}/tasks.parquet")
    after = {r.request_id: r.risk for r in
             models.score_baseline_requests(spark, base, model_dir=saved).collect()}
    assert before == after
    assert models.train_baseline_model(spark, base).first()["n_rows"] < first["n_rows"]


def test_regressor_does_not_depend_on_partitions(spark, small_dir):
    prep = models.prepare_extended(spark, small_dir)
    params = RegressorParams(max_passes=20, local_passes=10)
    one, two = (fit_effort_regressor(spark, prep.train.repartition(n), prep.n_slots, params)
                for n in (1, 7))
    for name in one.weights:
        assert abs(one.weights[name] - two.weights[name]).max(initial=0) < 1e-9


def test_baseline_beats_calling_every_task_late(spark, small_dir):
    row = models.train_baseline_model(spark, small_dir).first()
    late = row["n_late"] / row["n_rows"]
    assert row["f1_late"] > 2 * late / (1 + late)


def test_plain_forest_ranks_late_tasks_higher(spark, mid_dir):
    assert metrics.auc(models.train_forest(spark, mid_dir)) >= 0.6


def test_uncalibrated_forest_where_a_fold_is_empty(spark, small_dir):
    train = models.prepare_extended(spark, small_dir).train.withColumn("fold", F.col("task_id") % 2)
    model = fit_calibrated(train, 3, ForestParams(num_trees=5, max_depth=3))
    assert not model.calibrated and len(model.forests) == 1
    low, high = model.risk(train).agg(F.min("risk"), F.max("risk")).first()
    assert 0 <= low < high <= 1


def test_training_needs_enough_rows_and_both_classes(spark, small_dir, tmp_path):
    """Without moves no task is finished: nothing to train on, and none is late."""
    for name in models.MODEL_TABLES:
        table = read_table(spark, small_dir, name)
        table.limit(0 if name == "transitions" else 10**6).write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(ValueError, match="at least 10"):
        models.train_extended_models(spark, str(tmp_path))
    with pytest.raises(ValueError, match="both classes"):
        models.train_baseline_model(spark, str(tmp_path))


def test_regressor_shards_follow_the_rows(spark, small_dir):
    """Small shards use all rows and still beat the mean."""
    prep = models.prepare_extended(spark, small_dir)
    n = prep.train.count()
    model = fit_effort_regressor(spark, prep.train, prep.n_slots,
                                 RegressorParams(shard_rows=n // 12, max_passes=400))
    mean = prep.train.agg(F.avg("cycle_days")).first()[0]
    r = model.predict(spark, prep.test).agg(
        F.avg(F.abs(F.col("cycle_days") - F.col("effort_days"))),
        F.avg(F.abs(F.col("cycle_days") - F.lit(mean)))).first()
    assert r[0] < r[1]


def test_grown_out_tree_knows_its_rows():
    """Rows that differ get pure leaves, and rows with an unnamed slot the same ones in the short form."""
    n, rng = 600, np.random.default_rng(3)
    x = np.zeros((forests.SLOT + 1, n), np.float32)
    x[2], x[-1] = np.tile(np.arange(30), n // 30), np.repeat(np.arange(n // 30), 30)
    late = rng.integers(2, size=n)
    edges = [forests.bin_edges(v, 32) for v in x[:-1]]
    codes = np.array([np.searchsorted(e, v) for e, v in zip(edges, x)], np.uint8)
    feature, threshold, child, position, gain = forests.grow_tree(
        codes, x[-1].astype(int), late, np.ones(n), edges, 0.3, ForestParams(max_depth=600),
        np.random.default_rng(5))
    drawn = np.unique(np.random.default_rng(5).integers(n, size=n))
    rows = np.ascontiguousarray(x.T)
    assert (forests.leaf_values(rows, feature, threshold, child, 0)[drawn] == late[drawn]).all()
    assert gain.sum() == pytest.approx(1) and 2 in position and position.max() >= forests.SLOT
    rows[::2, -1] = 99
    nodes = forests.scoring_nodes(feature, threshold, child)
    assert (forests.late_probability([nodes], rows) == forests.leaf_values(rows, feature, threshold, child, 0)).all()


def test_forest_of_a_large_table_uses_all_parts(spark, small_dir):
    """Each tree sees a part of the rows, the forest all of them, however the input is partitioned."""
    train = models.prepare_extended(spark, small_dir).train
    params = ForestParams(num_trees=6, shard_rows=train.count() // 3 + 1)
    one, two = (fit_forest(train.repartition(n), params).trees.orderBy("tree").collect() for n in (1, 5))
    assert one == two and [r.tree for r in one] == list(range(6))
    rare = train.withColumn("slot", F.col("task_id").cast("int") % 1000)
    named = {p for r in fit_forest(rare, params).trees.collect() for p in r.position if p >= forests.SLOT}
    parts = {r[0] for r in rare.filter(F.col("slot").isin([p - forests.SLOT for p in named])).select(
        F.pmod(F.xxhash64(F.lit(params.seed), "task_id"), F.lit(3))).distinct().collect()}
    assert parts == {0, 1, 2}


def test_forests_of_several_jobs_are_those_of_one(spark, small_dir):
    """Shorter jobs let others run between them; every tree is still there once and the same."""
    train = models.prepare_extended(spark, small_dir).train
    params = ForestParams(num_trees=11, max_depth=5, tasks=7)
    one, several = ([r for f in forests.fit_forests(train, [0, 1], params, n) for r in f.trees.orderBy("tree").collect()]
                    for n in (None, 3))
    assert one == several and [r.tree for r in one] == [*range(11)] * 2


def test_calibration_scores_rows_by_the_forest_without_them(spark, small_dir):
    """Each row is scored once, not by every fold's forest, also where rows of many batches are joined."""
    prep = models.prepare_extended(spark, small_dir)
    fitted = forests.fit_forests(prep.train, [0, 1], ForestParams(num_trees=4, max_depth=6))
    rows = prep.train.withColumn("fold", F.pmod("fold", F.lit(2)))
    both = forests.probabilities(spark, fitted)[F.col("fold")]
    own = forests.held_out_probability(spark, fitted)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        scored = rows.select(both.alias("a"), own.alias("b")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(scored) == prep.train.count() and all(r.a == r.b for r in scored)
    assert len({r.a for r in scored}) > 1


def test_regressor_averages_parts_by_their_rows():
    """A stretch of weights is averaged in a task; one part has three times the rows of the other."""
    rows = [{"stretch": 2, "n": n, "loss": v, "steps": 4.0, "numbers": np.full(3, v, np.float32).tobytes()}
            for n, v in ((1, 1.0), (3, 5.0))]
    batches = [pa.RecordBatch.from_pylist([r], regressor._RESULT_SCHEMA) for r in rows]
    mean = next(regressor._average(iter(batches))).to_pylist()[0]
    assert (mean["stretch"], mean["n"], mean["loss"], mean["steps"]) == (2, 4, 4.0, 4.0)
    assert (np.frombuffer(mean["numbers"], np.float32) == 4).all()


def test_rows_reach_the_trees_packed(spark, small_dir):
    """Each row is sent to many tasks, so thousands travel as one; none is lost or changed."""
    train = models.prepare_extended(spark, small_dir).train
    names = list(forests.ROW_TYPE.names)
    rows = train.select(*names).withColumn("part", F.pmod("task_id", F.lit(2)).cast("int"))
    packed = rows.coalesce(1).mapInArrow(forests.packed_rows, "part int, rows binary").collect()
    assert len(packed) == 2
    got = [(p.part, *r) for p in packed for r in np.frombuffer(p.rows, forests.ROW_TYPE).tolist()]
    want = [(r.part, *(np.float32(r[c]) if c in forests.BASE_FEATURES else r[c] for c in names))
            for r in rows.collect()]
    assert sorted(got) == sorted(want)


def test_cuts_from_counts_are_those_of_the_rows():
    """Values are sorted once for all folds; rows outside a fold may lack some of them."""
    rng = np.random.default_rng(1)
    for top in (5, 400):
        rows = rng.integers(top, size=3000) ** 2 / np.float32(7)
        values, place = np.unique(rows, return_inverse=True)
        kept = (rng.random(3000) < 0.7) & (place != 2)
        counts = np.bincount(place[kept], minlength=len(values))
        by_rows = np.sort(rows[kept])[np.arange(1, 32) * kept.sum() // 32]
        assert (forests.bin_edges(values, 32, counts) == forests.bin_edges(rows[kept], 32)).all()
        assert top == 5 or (forests.bin_edges(values, 32, counts) == np.unique(by_rows)).all()


def test_both_extended_models_are_fitted_side_by_side(spark, monkeypatch):
    """Each fit waits until the other has begun."""
    meet = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(models, "fit_calibrated", lambda *_: meet.wait() * 0 + 1)
    monkeypatch.setattr(models, "fit_effort_regressor", lambda *_: meet.wait() * 0 + 2)
    prep = models.ExtendedTraining(spark.createDataFrame([("train",)], "split string"), None, 3, 2)
    bundle = models.fit_extended(spark, prep)
    assert (bundle.classifier, bundle.regressor, bundle.n_slots) == (1, 2, 3)


def test_different_models_are_fitted_at_once(spark, small_dir):
    """A fit holds up only others of the same model."""
    meet = threading.Barrier(2, timeout=60)
    with ThreadPoolExecutor(2) as pool:
        fits = [pool.submit(models._fitted, spark, small_dir, name, (), lambda: meet.wait() >= 0)
                for name in ("one", "other")]
        assert all(f.result() for f in fits)
