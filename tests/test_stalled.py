"""Alerts for stalled tasks against SQL over the whole log, however the moves arrive."""

import datetime as dt

from pyspark.sql import functions as F

from boardlens.sources.board import read_table
from boardlens.streaming import stalled
from tests.conftest import assert_same_rows


def test_registered_job(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        assert_same_rows(stalled.stalled_task_alerts(spark, base), stalled.STALLED_TASK_ALERTS_SQL, base)


def test_late_and_repeated_moves_over_restarts(spark, small_dir, tmp_path):
    """Moves arrive in random order and some twice; the stream stops and goes on after each file."""
    moves, parts = read_table(spark, small_dir, "transitions"), 3
    part = F.pmod(F.xxhash64("task_id", "changed_at", "to_column_id"), F.lit(parts))
    for k in range(parts):
        moves.filter((part == k) | ((part == 0) & (F.col("task_id") % 5 == k))).coalesce(1).write.parquet(
            str(tmp_path / "moves" / f"part={k}"))
        stalled.start_alert_stream(spark, str(tmp_path / "moves"), read_table(spark, small_dir, "board_columns"),
                                   read_table(spark, small_dir, "tasks"), str(tmp_path / "out"))
    assert_same_rows(stalled.stored_alerts(spark, str(tmp_path / "out")), stalled.STALLED_TASK_ALERTS_SQL, small_dir)


def test_alerts_come_change_and_go(spark, tmp_path):
    board = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 1, 3)], "column_id long, project_id long, position int")
    tasks = spark.createDataFrame([(7,), (8,)], "task_id long")
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(n)
    steps = [([(7, 1, 0), (8, 3, 0)], set()),
             ([(8, 3, 14)], set()),                                   # exactly 14 days: not yet
             ([(99, 1, 20)], {(7, 1, 0, None)}),                      # an unknown task moves the clock
             ([(7, 2, 30), (7, 1, 5)], {(7, 1, 0, 30)}),              # a stay in between is none of its own
             ([(7, 2, 10)], {(7, 2, 10, None)}),                      # late: the first stay was short
             ([(7, 3, 12)], set())]                                   # later still: so was the second
    for n, (rows, want) in enumerate(steps):
        spark.createDataFrame([(t, None, c, day(d)) for t, c, d in rows],
                              "task_id long, from_column_id long, to_column_id long, changed_at timestamp_ntz"
                              ).coalesce(1).write.parquet(str(tmp_path / "moves" / f"part={n}"))
        stalled.start_alert_stream(spark, str(tmp_path / "moves"), board, tasks, str(tmp_path / "out"))
        got = {(r.task_id, r.column_id, (r.entered_at - day(0)).days, r.left_at and (r.left_at - day(0)).days)
               for r in stalled.stored_alerts(spark, str(tmp_path / "out")).collect()}
        assert got == want, n
