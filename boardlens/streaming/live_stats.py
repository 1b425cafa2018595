"""Assignee statistics kept as sums that a late move can correct.

A stream keyed by buckets of tasks remembers each task's start and finish.  When a move changes them it
hands over the old and the new pair, so that a micro-batch can take a task's old share out of its
assignee's sums and put the new one in.  A batch thus reads the changed tasks and the stored sums,
which are one row per assignee, never the history of all tasks.  Exact repeats change nothing.

A batch adds its differences to the sums as they were before it, and Spark replays a batch with the
state it first had.  So a restart neither loses nor repeats a move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from boardlens.functions import dates
from boardlens.operators import lifecycle as lc
from boardlens.streaming import keyed_log

SUMS_SCHEMA = T.StructType([T.StructField(c, T.LongType())
                            for c in ("assignee_id", "tasks", "late", "days")])

# Times are microseconds of wall-clock time since 1970.
_TIMES = "started bigint, finished bigint"
_CHANGE = f"task_id bigint, old_started bigint, old_finished bigint, {_TIMES}"


BUCKETS = 4096  # a bucket's tasks are worked through at once
NEVER = np.iinfo(np.int64).max


def with_bucket(moves: DataFrame) -> DataFrame:
    return moves.withColumn("bucket", F.pmod(F.xxhash64("task_id"), F.lit(BUCKETS)))


def track_tasks(key: tuple, moves: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Old and new start and finish of the bucket's tasks for which these moves change them."""
    known = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(3, -1)
    new = pd.concat(moves)
    times = np.array([new["task_id"], new["at"], np.where(new["terminal"], new["at"], NEVER)], np.int64)
    times = np.concatenate([known, times], axis=1)
    times = times[:, np.argsort(times[0], kind="stable")]
    first = np.flatnonzero(np.diff(times[0], prepend=times[0, 0] - 1))
    after = np.concatenate([times[:1, first], np.minimum.reduceat(times[1:], first, axis=1)])
    before = np.full((2, len(first)), NEVER)
    before[:, np.searchsorted(after[0], known[0])] = known[1:]
    changed = (before != after[1:]).any(axis=0)
    if changed.any():
        state.update((after.tobytes(),))
        columns = np.concatenate([after[:1], before, after[1:]])[:, changed]
        yield pd.DataFrame({name: pd.arrays.IntegerArray(values, values == NEVER) for name, values in zip(
            ("task_id", "old_started", "old_finished", "started", "finished"), columns)})


def milestone_changes(moves: DataFrame, board_columns: DataFrame) -> DataFrame:
    """Old and new start and finish of every task that a stream of moves changes."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    flagged = moves.join(lc.terminal_flags(board_columns), "to_column_id", "left").select(
        "task_id", dates.micros_between(epoch, "changed_at").alias("at"),
        F.coalesce("_terminal", F.lit(False)).alias("terminal")).dropna()
    return with_bucket(flagged).groupBy("bucket").applyInPandasWithState(
        track_tasks, _CHANGE, "times binary", "update", GroupStateTimeout.NoTimeout)


def differences(changes: DataFrame, tasks: DataFrame) -> DataFrame:
    """What the changed tasks add to their assignees' sums, old shares taken out."""
    def share(started: str, finished: str, sign: int) -> F.Column:
        day = F.date_add(F.lit("1970-01-01").cast("date"),
                         F.floor(F.col(finished) / dates.MICROS_PER_DAY).cast("int"))
        late = F.coalesce((day > F.col("due_date")).cast("int"), F.lit(0))
        days = ((F.col(finished) - F.col(started)) / dates.MICROS_PER_DAY).cast("bigint")
        values = [F.when(F.col(finished).isNotNull(), sign * v).otherwise(0).cast("bigint")
                  for v in (F.lit(1), late, days)]
        return F.struct(*[v.alias(name) for v, name in zip(values, SUMS_SCHEMA.names[1:])])

    shares = F.explode(F.array(share("old_started", "old_finished", -1), share("started", "finished", 1)))
    owned = tasks.filter("assignee_id IS NOT NULL").select("task_id", "assignee_id", "due_date")
    return (changes.join(owned, "task_id").select("assignee_id", shares.alias("share"))
            .groupBy("assignee_id").agg(*[F.sum(f"share.{c}").alias(c) for c in SUMS_SCHEMA.names[1:]]))


def add_up(changes: DataFrame, batch_id: int, tasks: DataFrame, path: str) -> None:
    """Corrects the stored sums of the assignees whose tasks a micro-batch changed."""
    new = differences(changes, tasks)
    before = keyed_log.current(changes.sparkSession, path, ["assignee_id"], SUMS_SCHEMA, before=batch_id)
    total = [(F.col(f"new.{c}") + F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c)
             for c in SUMS_SCHEMA.names[1:]]
    keyed_log.write_batch(
        new.alias("new").join(before.alias("before"), F.col("new.assignee_id") == F.col("before.assignee_id"),
                              "left").select("new.assignee_id", *total), path, batch_id, ["assignee_id"])


def stored_stats(spark: SparkSession, path: str) -> DataFrame:
    """Scoring-time statistics of every assignee with a finished task."""
    sums = keyed_log.current(spark, path, ["assignee_id"], SUMS_SCHEMA).filter("tasks > 0")
    return sums.select("assignee_id", F.col("tasks").alias("user_tasks_count"),
                       (F.col("late") / F.col("tasks")).alias("user_delay_rate"),
                       (F.col("days") / F.col("tasks")).alias("user_avg_days_real"))
