"""A keyed table kept as a log of per-batch upserts on shared storage.

Plain Parquet has no ``MERGE``, so an upserted table is stored as one folder
per micro-batch (``_batch=<id>``) holding the rows that batch inserted or
changed.  The current table is, per key, the row of the highest batch.

Writing a batch overwrites only its own folder, so a micro-batch that Spark
replays after a failure or restart rewrites the same rows instead of adding
copies.  Reading the current table is one aggregation on the key, which
Spark runs partially before the shuffle.

Every ``SNAPSHOT_EVERY`` batches the table is stored whole, and from then on only
later batches are read beside it.  A snapshot covers the batches before the one being
written: these are final, as only the last batch can be replayed.  Batches that a
snapshot covers are never read again; removing them is left to the storage's retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "_batch"
SNAPSHOT_EVERY = 20


def write_batch(rows: DataFrame, path: str, batch_id: int, keys: list) -> None:
    """Store ``rows`` as the upserts of micro-batch ``batch_id`` (idempotent)."""
    spark = rows.sparkSession
    if batch_id - 1 - last_snapshot(spark, path) >= SNAPSHOT_EVERY:
        (current(spark, path, keys, rows.schema, before=batch_id)
         .write.mode("overwrite").parquet(_snapshot_path(path, batch_id - 1)))
    (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _snapshot_path(path: str, batch_id: int) -> str:
    """Spark passes over folders that begin with an underscore when it reads the log."""
    return f"{path}/_snapshots/{batch_id}"


def last_snapshot(spark: SparkSession, path: str) -> int:
    """Last batch that a completely written snapshot covers, -1 without one."""
    fs, folder = _file_system(spark, f"{path}/_snapshots")
    if not fs.exists(folder):
        return -1
    covered = [int(f.getPath().getName()) for f in fs.listStatus(folder)]
    return max((n for n in covered if _exists(spark, f"{_snapshot_path(path, n)}/_SUCCESS")),
               default=-1)


def current(spark: SparkSession, path: str, keys: list, schema: StructType,
            before: int | None = None) -> DataFrame:
    """The table as of the last batch, or the last one ``before``: per key, the row of the
    highest batch."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField(BATCH, LongType())])
    covered = last_snapshot(spark, path)
    log = spark.read.schema(stored).parquet(path).filter(F.col(BATCH) > covered)
    if before is not None:
        log = log.filter(F.col(BATCH) < before)
    if covered >= 0:
        log = log.unionByName(spark.read.schema(schema).parquet(_snapshot_path(path, covered))
                              .withColumn(BATCH, F.lit(covered).cast("long")))
    values = [f.name for f in schema.fields if f.name not in keys and f.name != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{v}").alias(v)
                                                          for v in values])


def last_batch(spark: SparkSession, path: str) -> int:
    """Highest batch id stored, -1 when the table is empty."""
    if not _exists(spark, path):
        return -1
    row = spark.read.parquet(path).agg(F.max(BATCH)).first()
    return -1 if row[0] is None else int(row[0])
