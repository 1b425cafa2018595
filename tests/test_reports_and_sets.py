"""Reports, training sets and encodings against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from boardlens.operators import encoding
from boardlens.plans import reports as rjobs
from boardlens.plans import training_sets as tjobs
from tests.conftest import assert_same_rows

CASES = [
    ("assignee_profile", rjobs.assignee_profile, rjobs.ASSIGNEE_PROFILE_SQL),
    ("status_summary", rjobs.status_summary, rjobs.STATUS_SUMMARY_SQL),
    ("delay_summary", rjobs.delay_summary, rjobs.DELAY_SUMMARY_SQL),
    ("report_by_assignee", rjobs.report_by_assignee, rjobs.REPORT_BY_ASSIGNEE_SQL),
    ("report_by_priority", rjobs.report_by_priority, rjobs.REPORT_BY_PRIORITY_SQL),
    ("report_by_project", rjobs.report_by_project, rjobs.REPORT_BY_PROJECT_SQL),
    ("monthly_delay_trend", rjobs.monthly_delay_trend, rjobs.MONTHLY_DELAY_TREND_SQL),
    ("assignee_delay_ranking", rjobs.assignee_delay_ranking, rjobs.ASSIGNEE_DELAY_RANKING_SQL),
    ("history_delay_totals", rjobs.history_delay_totals, rjobs.HISTORY_DELAY_TOTALS_SQL),
    ("diagnose_assignee_history", rjobs.diagnose_assignee_history,
     rjobs.DIAGNOSE_ASSIGNEE_HISTORY_SQL),
    ("cycle_days_percentiles", rjobs.cycle_days_percentiles, rjobs.CYCLE_DAYS_PERCENTILES_SQL),
    ("board_integrity_report", rjobs.board_integrity_report, rjobs.BOARD_INTEGRITY_REPORT_SQL),
    ("cumulative_flow", rjobs.cumulative_flow, rjobs.CUMULATIVE_FLOW_SQL),
    ("column_dwell_report", rjobs.column_dwell_report, rjobs.COLUMN_DWELL_REPORT_SQL),
    ("assignee_stats_at_start", tjobs.assignee_stats_at_start, tjobs.ASSIGNEE_STATS_AT_START_SQL),
    ("training_rows", tjobs.training_rows, tjobs.TRAINING_ROWS_SQL),
    ("assignee_training_stats", tjobs.assignee_training_stats, tjobs.ASSIGNEE_TRAINING_STATS_SQL),
    ("assignee_live_stats", tjobs.assignee_live_stats, tjobs.ASSIGNEE_LIVE_STATS_SQL),
    ("label_distribution", tjobs.label_distribution, tjobs.LABEL_DISTRIBUTION_SQL),
    ("priority_indicators", tjobs.priority_indicators, tjobs.PRIORITY_INDICATORS_SQL),
    ("assignee_vocabulary", tjobs.assignee_vocabulary, tjobs.ASSIGNEE_VOCABULARY_SQL),
    ("class_weights", tjobs.class_weights, tjobs.CLASS_WEIGHTS_SQL),
    ("baseline_imputation_medians", tjobs.baseline_imputation_medians,
     tjobs.BASELINE_IMPUTATION_MEDIANS_SQL),
    ("tfidf_vocabulary", tjobs.tfidf_vocabulary, tjobs.TFIDF_VOCABULARY_SQL),
    ("tfidf_vectors", tjobs.tfidf_vectors, tjobs.TFIDF_VECTORS_SQL),
    ("extended_feature_vectors", tjobs.extended_feature_vectors,
     tjobs.EXTENDED_FEATURE_VECTORS_SQL),
    ("serving_feature_vectors", tjobs.serving_feature_vectors, tjobs.SERVING_FEATURE_VECTORS_SQL),
    ("table_feature_vectors", tjobs.table_feature_vectors, tjobs.TABLE_FEATURE_VECTORS_SQL),
    ("explain_features", tjobs.explain_features, tjobs.EXPLAIN_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, odd_dir, name, job, sql):
    for base in (small_dir, odd_dir):
        assert_same_rows(job(spark, base), sql, base)


def test_terms_are_counted_in_parts_that_follow_the_documents(spark, monkeypatch):
    """More documents make more parts, not larger ones, and each document keeps all its terms."""
    monkeypatch.setattr(encoding, "PART_DOCS", 10)
    docs = spark.range(600).selectExpr("id AS task_id", "concat('word w', id % 7, ' word') AS text")
    counts = encoding.term_counts(docs, 600)
    assert counts.rdd.getNumPartitions() >= 60
    assert {(r.n, r.c) for r in counts.groupBy("task_id").agg(
        F.count("*").alias("n"), F.sum("c").alias("c")).collect()} == {(2, 3)}
    assert encoding.tfidf_vectors(docs, encoding.tfidf_vocabulary(docs)).count() == 1200
