"""Stable splits, zone-free day arithmetic, and jobs that only plan when they are built."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boardlens.functions import dates
from boardlens.operators import metrics, sampling
from boardlens.plans import export, training_sets


def split_of(spark, n):
    rows = spark.range(n).select(F.col("id").alias("task_id"), (F.col("id") % 5 == 0).cast("int")
                                 .alias("is_late"))
    return sampling.stratified_split(rows).filter("split = 'test'").select("task_id")


def test_a_new_row_hardly_moves_the_split(spark):
    before, after = split_of(spark, 399_999), split_of(spark, 400_000)
    assert before.count() == after.count() == 80_000
    assert before.join(after, "task_id").count() >= 79_990


def test_days_do_not_follow_the_session_zone(spark):
    start, end = dt.datetime(2025, 3, 8, 2, 30), dt.datetime(2025, 3, 9, 2, 15)
    rows = spark.createDataFrame([(start, end), (end, start)], "a timestamp_ntz, b timestamp_ntz")
    found = rows.select(dates.whole_days("a", "b"), dates.floor_days("a", "b"),
                        dates.fractional_days("a", "b"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [tuple(r) for r in found.collect()] == [
                (0, 0, pytest.approx(23.75 / 24)), (0, -1, pytest.approx(-23.75 / 24))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("job", [export.task_features, training_sets.explain_features,
                                 training_sets.serving_feature_vectors])
def test_building_a_query_does_not_read_the_move_log(spark, small_dir, monkeypatch, job):
    frame, read = type(spark.range(1)), []
    for action in ("count", "collect", "first", "checkpoint", "toPandas"):
        def watched(self, *args, run=getattr(frame, action), **named):
            read.extend(self.inputFiles())
            return run(self, *args, **named)
        monkeypatch.setattr(frame, action, watched)
    job(spark, small_dir)
    assert not [path for path in read if "transitions" in path]


def test_median_of_risks(spark):
    for values in ([0.5], [0.1, 0.4], [1.0, 0.0, 0.25, 0.25001], [0.3] * 5 + [0.9] * 5, []):
        df = spark.createDataFrame([(v,) for v in values], "risk double")
        ordered, n = sorted(values), len(values)
        middle = (ordered[(n - 1) // 2] + ordered[n // 2]) / 2 if n else None
        assert metrics.exact_median(df, "risk") == pytest.approx(middle)


def test_loosely_typed_tasks(spark, small_dir):
    uploads = spark.createDataFrame(
        [(1, "x", "3"), (2, None, "inf"), (3, "5", "n/a")], "task_id long, asignado_a string, points string")
    live = spark.createDataFrame([], "assignee_id long, user_tasks_count long, "
                                     "user_delay_rate double, user_avg_days_real double")
    slots = spark.createDataFrame([(0, 5)], "slot int, assignee_id long")
    rows = {r.task_id: r for r in training_sets.table_inputs(uploads, live, slots).collect()}
    assert [rows[i].assignee_id for i in (1, 2, 3)] == [-1, -1, 5]
    assert [rows[i].points for i in (1, 2, 3)] == [3.0, 0.0, 0.0]
    assert rows[3].slot == 0 and rows[1].text_length == 1
