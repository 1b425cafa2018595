"""CSV sink of the task feature table.

The CSV has a header, the feature columns in their fixed order, times as
``yyyy-MM-dd HH:mm:ss``, the due date as its midnight, NULL as an empty field
and quotes doubled inside quoted fields.  Each task of Spark's write produces
one part file, so the export scales with the cluster; rows are globally
ordered by ``task_id`` across the part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "lineSep": "\n",
}


def export_csv(features: DataFrame, path: str, columns: list, mode: str = "overwrite") -> None:
    """Write the listed columns that exist, in order; ``due_date`` as a midnight time."""
    present = [c for c in columns if c in features.columns]
    out = features.select([
        F.to_timestamp_ntz(F.col(c)).alias(c) if c == "due_date" else F.col(c) for c in present])
    writer = out.write.mode(mode)
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with a declared schema (due date read as a time)."""
    fields = [T.StructField(f.name, T.TimestampNTZType() if f.name == "due_date" else f.dataType)
              for f in schema.fields]
    reader = spark.read.schema(T.StructType(fields)).option("multiLine", "true")
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return df.withColumn("due_date", F.to_date("due_date")) if "due_date" in df.columns else df
