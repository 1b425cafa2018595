"""Export, request validation, splits and the approximate quantiles."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from boardlens.operators import features as feat
from boardlens.operators import sampling
from boardlens.plans import export, requests, training_sets
from boardlens.plans import reports as rjobs
from boardlens.sources.board import read_board
from boardlens.sources.export import read_csv
from tests.conftest import assert_same_rows, duck


def test_export_matches_sql_and_round_trips(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        out = tempfile.mkdtemp(prefix="export-test-")
        features = export.export_task_features(spark, base, output_dir=out)
        assert features.columns == feat.FEATURE_COLUMNS
        assert_same_rows(features, export.EXPORT_TASK_FEATURES_SQL, base, ordered=True)
        back = read_csv(spark, f"{out}/tasks", features.schema)
        assert back.columns == feat.FEATURE_COLUMNS
        # Every value survives the trip, up to what the format cannot keep apart:
        # '' and NULL both become an empty field, and times are written to the second.
        def comparable(df):
            out = []
            for field in df.schema.fields:
                c = F.col(field.name)
                if field.dataType.typeName() == "string":
                    c = F.when(c == "", F.lit(None)).otherwise(c)
                elif field.dataType.typeName().startswith("timestamp"):
                    c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
                out.append(c.alias(field.name))
            return df.select(out)
        assert comparable(features).exceptAll(comparable(back)).isEmpty()
        assert comparable(back).exceptAll(comparable(features)).isEmpty()
        assert os.path.isdir(f"{out}/reports/by_priority")


def test_first_tasks_export_profiles_cover_subset(spark, small_dir):
    features = export.export_first_tasks(spark, small_dir, output_dir=tempfile.mkdtemp())
    assert_same_rows(features, export.EXPORT_FIRST_TASKS_SQL, small_dir, ordered=True)


def test_request_validation(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        q = tempfile.mkdtemp(prefix="quarantine-")
        accepted = requests.validate_plan_requests(spark, base, quarantine_path=q + "/plan")
        assert_same_rows(accepted, requests.VALIDATE_PLAN_REQUESTS_SQL, base)
        quarantined = spark.read.parquet(q + "/plan")
        assert_same_rows(quarantined, requests.PLAN_QUARANTINE_SQL, base)
        assert_same_rows(requests.validate_risk_requests(spark, base),
                         requests.VALIDATE_RISK_REQUESTS_SQL, base)


def test_stratified_split_is_exact_and_reproducible(spark, mid_dir):
    b = read_board(spark, mid_dir)
    rows = training_sets.training_table(b).cache()
    counts = sampling.class_counts(rows, "is_late")
    n = sum(counts.values())
    split = sampling.stratified_split(rows).cache()
    per = {(r["is_late"], r["split"]): r["n"]
           for r in split.groupBy("is_late", "split").agg(F.count("*").alias("n")).collect()}
    n_test = math.ceil(0.2 * n)
    assert sum(v for (c, s), v in per.items() if s == "test") == n_test
    for c, k in counts.items():
        share = n_test * k / n
        assert per.get((c, "test"), 0) in (math.floor(share), math.ceil(share))
    # Same membership from reshuffled input.
    again = sampling.stratified_split(rows.repartition(5, "priority"))
    diff = split.select("task_id", "split").exceptAll(again.select("task_id", "split"))
    assert diff.isEmpty()
    k = sampling.fold_count(counts)
    folds = sampling.calibration_folds(split, k)
    sizes = folds.filter("split = 'train'").groupBy("is_late", "fold").count().collect()
    for c in counts:
        vals = [r["count"] for r in sizes if r["is_late"] == c]
        assert len(vals) == k and max(vals) - min(vals) <= 1
    assert folds.filter("split = 'test' AND fold IS NOT NULL").isEmpty()


def test_training_readiness(spark, small_dir):
    row = training_sets.training_readiness(spark, small_dir).first()
    con = duck(small_dir)
    n_ext = con.sql("SELECT count(*) FROM (" + training_sets.TRAINING_ROWS_SQL + ")").fetchall()
    n_base = con.sql("SELECT count(*), count(DISTINCT is_late) FROM ("
                     + training_sets.LABELLED_TASKS_SQL + ")").fetchall()
    assert row["n_extended"] == n_ext[0][0]
    assert row["n_baseline"] == n_base[0][0]
    assert row["baseline_classes"] == n_base[0][1]
    assert row["extended_ready"] == (n_ext[0][0] >= 10)
    assert 2 <= row["calibration_folds"] <= 5


def test_approximate_quantiles_within_rank_error(spark, mid_dir):
    got = {r["project_id"]: r for r in rjobs.cycle_days_quantiles_approx(spark, mid_dir).collect()}
    con = duck(mid_dir)
    from boardlens.plans.lifecycle import HISTORY_CTE
    values = con.sql("WITH " + HISTORY_CTE + " SELECT project_id, list(cycle_days ORDER BY "
                     "cycle_days) FROM finished GROUP BY project_id").fetchall()
    assert len(values) == len(got)
    for project, vals in values:
        n = len(vals)
        row = got[project]
        assert row["n_finished"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
