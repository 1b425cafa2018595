"""Incremental refresh of the stored task history.

Instead of rebuilding the history from every move, each run

1. merges the move files that arrived since the last run into the stored
   milestone table: a file stream with an ``availableNow`` trigger remembers,
   in its checkpoint, which files it has already merged, and the per-task
   minima make a file merged twice (or an exact repeated move) harmless;
2. reads the tasks whole, joins them with the stored milestones, and writes
   only the history rows that are new or differ from the stored ones (a task
   that lost its due date is written as a deletion marker).

Each run writes one batch of the keyed log under the store folder.  A run
that fails before its batch is committed leaves nothing behind, and
repeating it writes that same batch again, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.functions import dates
from boardlens.operators import lifecycle as lc
from boardlens.session import ensure_checkpoint_dir, scratch_path
from boardlens.sources.board import read_table, table_path
from boardlens.streaming import keyed_log
from boardlens.streaming.milestones import MILESTONE_SCHEMA, start_milestone_stream

HISTORY_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("assignee_id", T.LongType()),
    T.StructField("priority", T.StringType()),
    T.StructField("points", T.IntegerType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("cycle_days", T.LongType()),
])
STORED_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("_deleted", T.BooleanType())])
VALUES = [f.name for f in HISTORY_SCHEMA.fields if f.name != "task_id"]


def history_rows(tasks: DataFrame, milestones: DataFrame) -> DataFrame:
    """History of every task with a due date from stored milestones."""
    return (lc.with_defaults(tasks.filter(F.col("due_date").isNotNull()))
            .join(milestones.select("task_id", "started_at", "finished_at"), "task_id", "left")
            .withColumn("cycle_days", dates.whole_days("started_at", "finished_at"))
            .select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields]))


def changed_rows(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``fresh`` that are new or differ, plus deletion markers for vanished keys."""
    old = stored.filter(~F.coalesce(F.col("_deleted"), F.lit(False))).select(
        "task_id", F.struct(*VALUES).alias("_old"))
    new = fresh.select("task_id", F.struct(*VALUES).alias("_new"))
    both = new.join(old, "task_id", "full")
    changed = both.filter(F.col("_old").isNull() | F.col("_new").isNull()
                          | ~F.col("_old").eqNullSafe(F.col("_new")))
    return changed.select("task_id", *[F.col(f"_new.{v}").alias(v) for v in VALUES],
                          F.col("_new").isNull().alias("_deleted"))


def merge_history(spark: SparkSession, tasks: DataFrame, moves_path: str,
                  board_columns: DataFrame, store_dir: str, files_per_batch: int = 100) -> int:
    """One refresh run; returns the number of history rows written."""
    ensure_checkpoint_dir(spark)
    milestones_path = f"{store_dir}/milestones"
    history_path = f"{store_dir}/history"
    start_milestone_stream(spark, moves_path, board_columns, milestones_path,
                           f"{store_dir}/_moves_checkpoint", files_per_batch=files_per_batch)
    milestones = keyed_log.current(spark, milestones_path, ["task_id"], MILESTONE_SCHEMA)
    stored = keyed_log.current(spark, history_path, ["task_id"], STORED_SCHEMA)
    changes = changed_rows(history_rows(tasks, milestones), stored).persist()
    n = changes.count()
    if n:
        keyed_log.write_batch(changes, history_path,
                              keyed_log.last_batch(spark, history_path) + 1, ["task_id"])
    changes.unpersist()
    return n


def stored_history(spark: SparkSession, store_dir: str) -> DataFrame:
    stored = keyed_log.current(spark, f"{store_dir}/history", ["task_id"], STORED_SCHEMA)
    return stored.filter(~F.coalesce(F.col("_deleted"), F.lit(False))).drop("_deleted")


def refresh_task_history(spark: SparkSession, base_dir: str,
                         store_dir: str | None = None) -> DataFrame:
    """Merge the moves and task changes not yet stored, then return the stored history."""
    store_dir = store_dir or scratch_path(spark, "task_history_store")
    merge_history(spark, read_table(spark, base_dir, "tasks"),
                  table_path(base_dir, "transitions"),
                  read_table(spark, base_dir, "board_columns"), store_dir)
    return stored_history(spark, store_dir)
