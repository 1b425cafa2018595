"""Streaming upkeep of task milestones and of scoring-time assignee statistics.

Moves are read as a file stream.  A stateful aggregation keyed by task keeps
each task's earliest move and earliest arrival in a terminal column; with no
watermark, a move arriving however late still lowers them, and exact repeats
change nothing because both values are minima.  In ``update`` mode each
micro-batch hands over only the tasks whose milestones changed, which are
upserted into a keyed table on shared storage.

``live_stats`` does the same for the assignee statistics.  The stream state and the tables live
under folders the caller names (or fresh ones under ``spark.checkpoint.dir``);
a restart with the same folders resumes from the last committed batch
without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.operators import lifecycle as lc
from boardlens.session import ensure_checkpoint_dir, scratch_path
from boardlens.sources import schemas
from boardlens.sources.board import read_table, table_path
from boardlens.streaming import keyed_log, live_stats

MILESTONE_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

# Every batch has fixed costs, so a backlog of many small files is taken in few batches.
BATCH_BYTES = 256 << 20


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{hpath.getParent().toString()}/{{{hpath.getName()}}}"
    return path


def batch_limit(files_per_batch: int | None) -> dict:
    """Reader option for so many files a batch, or without a number for batches of equal size."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def read_move_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Moves under ``path`` as a stream, oldest files first."""
    return (spark.readStream.schema(schemas.BY_NAME["transitions"])
            .options(**batch_limit(files_per_batch))
            .option("latestFirst", "false")
            .parquet(stream_source_path(spark, path)))


def milestone_updates(moves: DataFrame, board_columns: DataFrame) -> DataFrame:
    """Stateful per-task minima of a move stream (joined with the static board)."""
    flagged = (moves.select("task_id", "to_column_id", "changed_at")
               .join(lc.terminal_flags(board_columns), "to_column_id", "left"))
    return flagged.groupBy("task_id").agg(
        F.min("changed_at").alias("started_at"),
        F.min(F.when(F.col("_terminal"), F.col("changed_at"))).alias("finished_at"))


def _run(query_builder, checkpoint: str, available_now: bool, timeout_s: float | None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query


def start_milestone_stream(spark: SparkSession, moves_path: str, board_columns: DataFrame,
                           table_path_out: str, checkpoint: str, files_per_batch: int | None = 1,
                           available_now: bool = True, timeout_s: float | None = None):
    """Keep the milestone table current.

    With ``available_now`` the stream processes what has arrived and stops;
    otherwise it keeps running and the query handle is returned.
    """
    updates = milestone_updates(read_move_stream(spark, moves_path, files_per_batch),
                                board_columns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(batch.select("task_id", "started_at", "finished_at"), table_path_out,
                              batch_id, ["task_id"])

    builder = updates.writeStream.outputMode("update").foreachBatch(upsert)
    return _run(builder, checkpoint, available_now, timeout_s)


def start_stats_stream(spark: SparkSession, moves_path: str, board_columns: DataFrame,
                       tasks: DataFrame, stats_path: str, checkpoint: str, files_per_batch: int | None = 1,
                       available_now: bool = True, timeout_s: float | None = None):
    """Keep the assignees' sums current, as ``start_milestone_stream`` does the milestones."""
    changes = live_stats.milestone_changes(read_move_stream(spark, moves_path, files_per_batch),
                                           board_columns)
    builder = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: live_stats.add_up(batch, batch_id, tasks, stats_path))
    return _run(builder, checkpoint, available_now, timeout_s)


def stream_task_milestones(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Start and finish of every moved task, kept by a stream over the move files."""
    state_dir = state_dir or scratch_path(spark, "stream_task_milestones")
    ensure_checkpoint_dir(spark)
    start_milestone_stream(spark, table_path(base_dir, "transitions"),
                           read_table(spark, base_dir, "board_columns"),
                           f"{state_dir}/milestones", f"{state_dir}/_checkpoint",
                           files_per_batch=files_per_batch)
    return keyed_log.current(spark, f"{state_dir}/milestones", ["task_id"], MILESTONE_SCHEMA)


def stream_assignee_live_stats(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Scoring-time assignee statistics, kept by a stream over the move files."""
    state_dir = state_dir or scratch_path(spark, "stream_assignee_live_stats")
    ensure_checkpoint_dir(spark)
    start_stats_stream(spark, table_path(base_dir, "transitions"),
                       read_table(spark, base_dir, "board_columns"), read_table(spark, base_dir, "tasks"),
                       f"{state_dir}/assignee_stats", f"{state_dir}/_checkpoint",
                       files_per_batch=files_per_batch)
    return live_stats.stored_stats(spark, f"{state_dir}/assignee_stats")
