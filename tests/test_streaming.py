"""Streaming milestones, live statistics and the incremental history refresh.

Each test splits a board's moves into several files, streams them in with a
stop and restart in between, replays a file, adds an exact repeat and a very
late move, and checks the stored tables against the batch jobs over all rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from boardlens.operators import lifecycle as lc
from boardlens.operators import profiles
from boardlens.plans.lifecycle import task_history
from boardlens.sources.board import read_table
from boardlens.streaming import history, keyed_log, live_stats, milestones
from boardlens.streaming import requests as request_streams
from tests.conftest import assert_same_rows


def _split_moves(spark, base_dir, folder, parts=3):
    """Write the moves as ``parts`` files, oldest third first; returns their rows."""
    moves = read_table(spark, base_dir, "transitions")
    bucket = F.pmod(F.xxhash64("task_id", "changed_at"), F.lit(parts))
    for k in range(parts):
        moves.filter(bucket == k).coalesce(1).write.parquet(f"{folder}/part={k}")
    return moves


def _odd_moves(spark, moves, folder):
    """An exact repeat of existing moves and a move years before any other."""
    first = moves.orderBy("task_id", "changed_at").limit(5)
    first.coalesce(1).write.parquet(f"{folder}/part=repeat")
    early = first.limit(1).withColumn("changed_at", F.lit(dt.datetime(2001, 1, 1)))
    early.coalesce(1).write.parquet(f"{folder}/part=late")
    return moves.unionByName(first).unionByName(early)


def _same(a, b):
    b = b.select(*a.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_keyed_log_reads_no_batch_before_its_snapshot(spark, monkeypatch):
    monkeypatch.setattr(keyed_log, "SNAPSHOT_EVERY", 3)
    path = f"{tempfile.mkdtemp(prefix='log-')}/table"
    kind = "id long, value string"
    batch = lambda n: spark.createDataFrame([(0, f"v{n}"), (n, "new"), (None, f"n{n}")], kind)
    want = {}
    for n in range(8):
        keyed_log.write_batch(batch(n), path, n, ["id"])
        if n in (3, 4):    # replayed, with other rows than before
            keyed_log.write_batch(batch(n).replace("new", "again"), path, n, ["id"])
        want |= {0: f"v{n}", None: f"n{n}"} | ({n: "again" if n in (3, 4) else "new"} if n else {})
    assert keyed_log.last_snapshot(spark, path) == 5
    # What is written to a covered batch is not read.
    keyed_log.write_batch(spark.createDataFrame([(99, "unread")], kind), path, 1, ["id"])
    got = keyed_log.current(spark, path, ["id"], batch(0).schema)
    assert {r.id: r.value for r in got.collect()} == want
    # An unfinished snapshot does not count.
    batch(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{path}/_snapshots/7")
    assert keyed_log.last_snapshot(spark, path) == 5


def test_milestone_stream_restart_late_and_repeated_moves(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-ms-")
    src = f"{work}/moves"
    moves = _split_moves(spark, small_dir, src)
    board = read_table(spark, small_dir, "board_columns")
    out, ckpt = f"{work}/table", f"{work}/ckpt"
    milestones.start_milestone_stream(spark, src, board, out, ckpt)
    first = keyed_log.current(spark, out, ["task_id"], milestones.MILESTONE_SCHEMA).count()
    assert first > 0
    # Restart on the same folders with new files: a replayed old file, an exact
    # repeat and a late move.
    moves.limit(20).coalesce(1).write.parquet(f"{src}/part=replay")
    all_moves = _odd_moves(spark, moves, src)
    milestones.start_milestone_stream(spark, src, board, out, ckpt)
    got = keyed_log.current(spark, out, ["task_id"], milestones.MILESTONE_SCHEMA)
    want = lc.task_milestones(all_moves, board).drop("last_changed_at")
    _same(got, want)
    earliest = got.agg(F.min("started_at")).first()[0]
    assert earliest == dt.datetime(2001, 1, 1)


def test_live_stats_stream_matches_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-stats-")
    src = f"{work}/moves"
    moves = _split_moves(spark, small_dir, src)
    board = read_table(spark, small_dir, "board_columns")
    tasks = read_table(spark, small_dir, "tasks")
    run = lambda: milestones.start_stats_stream(spark, src, board, tasks, f"{work}/stats", f"{work}/ckpt")
    run()
    all_moves = _odd_moves(spark, moves, src)
    run()
    got = live_stats.stored_stats(spark, f"{work}/stats")
    want = profiles.assignee_live_stats(tasks, lc.task_milestones(all_moves, board))
    _same(got, want)


def test_moved_finishes_correct_the_sums_in_place(spark):
    """A batch reads only its own changes and the sums before it, also when it is replayed."""
    path = f"{tempfile.mkdtemp(prefix='sums-')}/stats"
    day = 86_400_000_000
    tasks = spark.createDataFrame(
        [(1, 7, dt.date(1970, 1, 11)), (2, 7, None), (3, 8, dt.date(1970, 1, 3)), (4, None, None)],
        "task_id long, assignee_id long, due_date date")
    batches = [[(1, None, None, 0, 20 * day), (2, None, None, day, 3 * day), (4, None, None, 0, day)],
               [(3, None, None, 0, None)],
               [(1, 0, 20 * day, 0, 10 * day), (3, 0, None, 0, 5 * day)]]
    for n, rows in [*enumerate(batches), (2, batches[2])]:
        changes = spark.createDataFrame(rows, live_stats._CHANGE)
        live_stats.add_up(changes, n, tasks, path)
        if n == 1:
            assert [tuple(r) for r in live_stats.stored_stats(spark, path).collect()] == [(7, 2, 0.5, 11.0)]
    got = {tuple(r) for r in live_stats.stored_stats(spark, path).collect()}
    assert got == {(7, 2, 0.0, 6.0), (8, 1, 1.0, 5.0)}


def test_quarantine_over_a_restart_with_retries(spark, small_dir):
    work = tempfile.mkdtemp(prefix="quarantine-")
    rows = read_table(spark, small_dir, "plan_requests")
    half = F.col("request_id") % 2 == 0
    run = lambda: request_streams.score_request_stream_quarantine(
        spark, small_dir, f"{work}/out", f"{work}/requests")
    rows.filter(half).coalesce(1).write.parquet(f"{work}/requests/part=0")
    run()
    rows.filter(~half).union(rows.filter("points IS NULL")).coalesce(1).write.parquet(
        f"{work}/requests/part=1")
    assert_same_rows(run(), request_streams.QUARANTINED_REQUESTS_SQL, small_dir)


def test_registered_stream_jobs_equal_batch(spark, odd_dir):
    _same(milestones.stream_task_milestones(spark, odd_dir),
          lc.task_milestones(read_table(spark, odd_dir, "transitions"),
                             read_table(spark, odd_dir, "board_columns"))
          .drop("last_changed_at"))


def test_backlog_of_small_files_takes_one_batch(spark, small_dir, tmp_path):
    for name in ("tasks", "board_columns", "transitions"):
        read_table(spark, small_dir, name).repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job, table in ((milestones.stream_task_milestones, "milestones"),
                       (milestones.stream_assignee_live_stats, "assignee_stats")):
        assert not job(spark, str(tmp_path), str(tmp_path / table)).isEmpty()
        assert keyed_log.last_batch(spark, str(tmp_path / table / table)) == 0


def test_history_refresh_in_steps_equals_rebuild(spark, small_dir):
    work = tempfile.mkdtemp(prefix="history-")
    src = f"{work}/moves"
    moves = read_table(spark, small_dir, "transitions")
    board = read_table(spark, small_dir, "board_columns")
    tasks = read_table(spark, small_dir, "tasks")
    store = f"{work}/store"
    half = F.pmod(F.col("task_id"), F.lit(2)) == 0
    moves.filter(half).coalesce(1).write.parquet(f"{src}/part=0")
    # First run: half of the moves, and tasks whose due date was not yet set.
    early_tasks = tasks.withColumn("due_date", F.when(F.col("task_id") % 3 == 0, None)
                                   .otherwise(F.col("due_date")))
    history.merge_history(spark, early_tasks, src, board, store)
    moves.filter(~half).coalesce(1).write.parquet(f"{src}/part=1")
    moves.filter(half).limit(10).coalesce(1).write.parquet(f"{src}/part=repeat")
    written = history.merge_history(spark, tasks, src, board, store)
    assert written > 0
    # A repeated run with nothing new writes nothing.
    assert history.merge_history(spark, tasks, src, board, store) == 0
    got = history.stored_history(spark, store)
    want = lc.task_history(tasks, moves, board, ordered=False).select(*got.columns)
    _same(got, want)


def test_registered_history_refresh(spark, odd_dir):
    got = history.refresh_task_history(spark, odd_dir)
    _same(got, task_history(spark, odd_dir).select(*got.columns))
