"""Decision rules and metrics on small scored rows built here, checked by hand and brute force."""

import datetime as dt
import math
import random

from boardlens.operators import decisions, metrics


def test_thresholds_are_strict(spark):
    rows = [(1, 0.5), (2, 0.7), (3, 0.7000001), (4, 0.5000001), (5, 0.0), (6, 1.0)]
    df = spark.createDataFrame(rows, "request_id long, risk double")
    base = {r.request_id: r.suggestion for r in decisions.baseline_action(df).collect()}
    assert base == {1: "ok", 2: "revisar", 3: "subir_prioridad", 4: "revisar", 5: "ok",
                    6: "subir_prioridad"}
    rows = [(1, 0.6), (2, 0.8), (3, 0.8000001), (4, float("nan")), (5, None), (6, 0.61)]
    df = spark.createDataFrame(rows, "request_id long, risk double")
    ext = {r.request_id: r.suggestion for r in decisions.extended_action(df).collect()}
    assert ext == {1: "mantener", 2: "subir_prioridad", 3: "reasignar", 4: "mantener",
                   5: "mantener", 6: "subir_prioridad"}
    low = {r.task_id: r.low_risk for r in decisions.flag_low_risk(
        spark.createDataFrame([(1, 0.3), (2, 0.2999)], "task_id long, risk double")).collect()}
    assert low == {1: False, 2: True}


def test_due_date_rounds_half_to_even(spark):
    rows = [(1, 2.5), (2, 3.5), (3, -1.2), (4, 0.5), (5, 1.5), (6, 12.0)]
    df = spark.createDataFrame(rows, "request_id long, effort_days double")
    got = {r.request_id: r.suggested_due_date
           for r in decisions.suggest_due_date(df, dt.date(2025, 1, 1)).collect()}
    assert got == {1: dt.date(2025, 1, 3), 2: dt.date(2025, 1, 5), 3: dt.date(2024, 12, 31),
                   4: dt.date(2025, 1, 1), 5: dt.date(2025, 1, 3), 6: dt.date(2025, 1, 13)}


def test_ranking_keeps_input_order_on_ties_and_margin_in_doubles(spark):
    own = spark.createDataFrame(
        [(1, 7, 0.45, 3.0, [4, 5, 4]), (2, 7, 0.9, 1.0, []), (3, -1, 0.5, 1.0, None)],
        "request_id long, assignee_id long, risk double, effort_days double, "
        "candidates array<long>")
    cands = spark.createDataFrame(
        [(1, 0, 4, 0.30, 2.0), (1, 1, 5, 0.30, 2.0), (1, 2, 4, 0.30, 2.0)],
        "request_id long, pos int, candidate_id long, risk double, effort_days double")
    ranked = decisions.rank_candidates(cands)
    order = [r.pos for r in ranked.orderBy("rank").collect()]
    assert order == [0, 1, 2]
    rec = decisions.recommend_reassignment(own, ranked).collect()
    assert len(rec) == 1 and rec[0].recommend_reassign_to == 4  # 0.30 + 0.15 < 0.45 in doubles
    resp = {r.request_id: r for r in decisions.prediction_response(own, ranked).collect()}
    assert resp[2].candidates is None and resp[2].recommend_reassign_to is None
    assert resp[3].candidates is None
    assert [c.assignee_id for c in resp[1].candidates] == [4, 5, 4]
    assert resp[1].for_user.suggestion == "mantener"
    assert decisions.candidate_rows(own).count() == 3


def _brute(labels, preds):
    tp = sum(1 for y, p in zip(labels, preds) if y == 1 and p == 1)
    fp = sum(1 for y, p in zip(labels, preds) if y == 0 and p == 1)
    fn = sum(1 for y, p in zip(labels, preds) if y == 1 and p == 0)
    tn = len(labels) - tp - fp - fn
    return tn, fp, fn, tp


def test_metrics_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        risk = rnd.choice([0.2, 0.4, 0.6, 0.8, 1.0, 0.0, rnd.random()])
        y = int(rnd.random() < risk)
        rows.append((i, y, risk, int(risk > 0.5), float(rnd.randint(0, 20)), rnd.random() * 10))
    df = spark.createDataFrame(rows, "task_id long, is_late int, risk double, prediction int, "
                                     "cycle_days double, effort_days double")
    labels = [r[1] for r in rows]
    preds = [r[3] for r in rows]
    tn, fp, fn, tp = _brute(labels, preds)
    cm = metrics.confusion_matrix(df).first()
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (tn, fp, fn, tp)
    f1 = metrics.f1_late(df).first()
    assert math.isclose(f1.f1_late, 2 * tp / (2 * tp + fp + fn))
    rep = {r.label: r for r in metrics.classification_report(df).collect()}
    assert rep["accuracy"].f1 == (tn + tp) / len(rows) and rep["0"].support == tn + fp
    assert math.isclose(rep["macro avg"].precision, (tn / (tn + fn) + tp / (tp + fp)) / 2)
    curve = {r.bin: r for r in metrics.calibration_curve(df).collect()}
    for b, r in curve.items():
        members = [x for x in rows if sum(x[2] > e for e in (0.2, 0.4, 0.6, 0.8)) == b]
        assert r.n == len(members)
    assert curve[0].n == sum(1 for x in rows if x[2] <= 0.2)
    mae = metrics.effort_mae(df).first().mae
    assert math.isclose(mae, sum(abs(r[4] - r[5]) for r in rows) / len(rows))
    pos = [r[2] for r in rows if r[1] == 1]
    neg = [r[2] for r in rows if r[1] == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert math.isclose(metrics.auc(df), wins / (len(pos) * len(neg)), rel_tol=1e-9)


def test_report_has_both_classes_with_one_class(spark):
    df = spark.createDataFrame([(1, 1, 0.9, 1), (2, 1, 0.2, 0)],
                               "task_id long, is_late int, risk double, prediction int")
    rep = {r.label: r for r in metrics.classification_report(df).collect()}
    assert rep["0"].support == 0 and rep["0"].precision == 0.0 and rep["1"].support == 2
