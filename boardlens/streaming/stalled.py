"""Alerts for tasks that stand too long in one board column, kept current as moves stream in.

A stream keyed by buckets of tasks remembers their moves.  Whenever these change it hands over the stays
in watched columns that last or lasted too long, and takes back those that no longer do, so a move
that arrives late, however late, adds, ends, shifts or withdraws an alert.

A stay that has not ended is stored with the time at which its alert is due.  The alert counts once
the log's latest move is past that time.  So a task that stops moving gets its alert without a move
of its own, and no batch goes through all open tasks.

Alerts are a table keyed by task and start of the stay.  A replayed batch writes the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from boardlens.functions import dates
from boardlens.operators import lifecycle as lc
from boardlens.operators.joins import broadcast_if_small
from boardlens.plans.reports import STAYS_CTE
from boardlens.session import ensure_checkpoint_dir, scratch_path
from boardlens.sources.board import read_table, table_path
from boardlens.streaming import keyed_log
from boardlens.streaming.live_stats import with_bucket
from boardlens.streaming.milestones import _run, read_move_stream

LIMIT = dt.timedelta(days=14)

# The same alerts from the whole log at once.
STALLED_TASK_ALERTS_SQL = "WITH " + STAYS_CTE + """,
board AS (SELECT *, max(position) OVER (PARTITION BY project_id) AS top FROM board_columns)
SELECT s.task_id, s.column_id, s.changed_at AS entered_at, s.changed_at + INTERVAL 14 DAY AS alert_at, s.left_at
FROM stays s JOIN board b ON b.column_id = s.column_id AND b.position < b.top
WHERE coalesce(s.left_at, (SELECT max(changed_at) FROM transitions)) > s.changed_at + INTERVAL 14 DAY"""

# Times are microseconds of wall-clock time since 1970.
_STAYS = T.StructType([T.StructField(c, T.LongType()) for c in ("task_id", "entered", "column_id", "left")]
                      + [T.StructField("withdrawn", T.BooleanType())])
_CLOCK = T.StructType([T.StructField(c, T.LongType()) for c in ("batch", "latest")])


def long_stays(moves: np.ndarray, limit: int) -> dict[tuple[int, int], tuple[int, int | None]]:
    """Column and end of each watched stay over ``limit`` or without an end, by task and start.

    Moves are a task, a time, a column and whether it is watched, in this order and without
    repeats.  A move into the column that the task is in changes nothing.
    """
    task, at, column, watched = moves[:, (np.diff(moves[[0, 2]], prepend=-1) != 0).any(axis=0)
                                      | (np.arange(moves.shape[1]) == 0)]
    ends = np.append(task[1:] == task[:-1], False)[:len(task)]
    left = np.append(at[1:], 0)[:len(task)]
    long = (watched == 1) & (~ends | (left - at > limit))
    return {(t, a): (c, end if ended else None) for t, a, c, end, ended in zip(
        *(v[long].tolist() for v in (task, at, column, left, ends)))}


def tracker(limit: int):
    """The stateful function that turns a bucket's new moves into changed stays."""
    def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(4, -1)
        new = pd.concat(batches)[["task_id", "at", "column_id", "watched"]].to_numpy(np.int64).T
        moved = np.isin(known[0], new[0])
        old, others = known[:, moved], known[:, ~moved]
        moves = np.concatenate([old, new], axis=1)
        fresh = np.repeat([False, True], [old.shape[1], new.shape[1]])
        order = np.lexsort((fresh, *moves[::-1]))
        moves, fresh = moves[:, order], fresh[order]
        first = np.append(True, (np.diff(moves) != 0).any(axis=0))
        moves, fresh = moves[:, first], fresh[first]
        if not fresh.any():
            return
        before, after = long_stays(moves[:, ~fresh], limit), long_stays(moves, limit)
        state.update((np.concatenate([others, moves], axis=1).tobytes(),))
        latest = int(moves[1, fresh].max())
        rows = [(*at, *stay, False, latest) for at, stay in after.items() if before.get(at) != stay]
        rows += [(*at, *stay, True, latest) for at, stay in before.items() if at not in after]
        # Every new move counts for the log's latest time, whatever it changes.
        yield pd.DataFrame(rows or [(None, None, None, None, None, latest)], dtype=object,
                           columns=[*_STAYS.names, "latest"])
    return track


def changed_stays(moves: DataFrame, board_columns: DataFrame, limit: dt.timedelta) -> DataFrame:
    """Changed stays of a stream of moves, and the latest time of each task's new moves."""
    watched = broadcast_if_small(board_columns.join(
        lc.terminal_columns(board_columns).select("column_id"), "column_id", "left_anti").select(
            F.col("column_id").alias("to_column_id"), F.lit(True).alias("watched")))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    known = moves.join(watched, "to_column_id", "left").select(
        "task_id", dates.micros_between(epoch, "changed_at").alias("at"), F.col("to_column_id").alias("column_id"),
        F.coalesce("watched", F.lit(False)).alias("watched")).dropna()
    return with_bucket(known).groupBy("bucket").applyInPandasWithState(
            tracker(limit // dt.timedelta(microseconds=1)), T.StructType([*_STAYS, T.StructField("latest", T.LongType())]),
            "moves binary", "update",
            GroupStateTimeout.NoTimeout)


def start_alert_stream(spark: SparkSession, moves_path: str, board_columns: DataFrame, tasks: DataFrame,
                       out_dir: str, limit: dt.timedelta = LIMIT, files_per_batch: int | None = 1,
                       available_now: bool = True, timeout_s: float | None = None):
    """Keeps the alerts in ``out_dir`` current; a restart on the same folder goes on where it was."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        keyed_log.write_batch(batch.filter("entered IS NOT NULL").join(tasks.select("task_id"), "task_id", "left_semi")
                              .select(*_STAYS.names), f"{out_dir}/stays", batch_id, ["task_id", "entered"])
        keyed_log.write_batch(batch.agg(F.max("latest").alias("latest")).select(
            F.lit(batch_id).cast("long").alias("batch"), "latest"), f"{out_dir}/clock", batch_id, ["batch"])
        batch.unpersist()

    changes = changed_stays(read_move_stream(spark, moves_path, files_per_batch), board_columns, limit)
    return _run(changes.writeStream.outputMode("update").foreachBatch(store), f"{out_dir}/_checkpoint",
                available_now, timeout_s)


def wall_clock(micros: Column) -> Column:
    seconds = (micros / F.lit(1_000_000).cast("decimal(10, 0)")).cast("decimal(18, 6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def stored_alerts(spark: SparkSession, out_dir: str, limit: dt.timedelta = LIMIT) -> DataFrame:
    """One row per stay over the limit; ``left_at`` is NULL while it lasts."""
    latest = keyed_log.current(spark, f"{out_dir}/clock", ["batch"], _CLOCK).agg(F.max("latest")).first()[0]
    stays = keyed_log.current(spark, f"{out_dir}/stays", ["task_id", "entered"], _STAYS)
    due = F.col("entered") + F.lit(limit // dt.timedelta(microseconds=1))
    return stays.filter(~F.col("withdrawn") & (F.coalesce("left", F.lit(latest).cast("bigint")) > due)).select(
        "task_id", "column_id", wall_clock(F.col("entered")).alias("entered_at"), wall_clock(due).alias("alert_at"),
        wall_clock(F.col("left")).alias("left_at"))


def stalled_task_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        limit: dt.timedelta = LIMIT) -> DataFrame:
    """Tasks that stand or stood too long in a column before the last, from the stream of moves."""
    out_dir = out_dir or scratch_path(spark, "stalled_tasks")
    ensure_checkpoint_dir(spark)
    start_alert_stream(spark, table_path(base_dir, "transitions"), read_table(spark, base_dir, "board_columns"),
                       read_table(spark, base_dir, "tasks"), out_dir, limit, files_per_batch=None)
    return stored_alerts(spark, out_dir, limit)
