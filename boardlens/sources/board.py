"""Readers for the board tables.

Tables live as Parquet (one file or folder per table) under a base folder, or
come from a JDBC database.  Either way they are read with the declared schemas
of :mod:`boardlens.sources.schemas`, so downstream code sees stable types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from boardlens.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(base_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    properties: dict | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read one table from a JDBC source and cast it to the declared schema.

    A numeric ``partition_column`` with bounds splits the read into parallel
    range queries instead of one connection pulling the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    declared = schemas.BY_NAME[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass(frozen=True)
class Board:
    """The four board tables as lazy DataFrames."""

    tasks: DataFrame
    transitions: DataFrame
    board_columns: DataFrame
    users: DataFrame


def read_board(spark: SparkSession, base_dir: str) -> Board:
    return Board(
        tasks=read_table(spark, base_dir, "tasks"),
        transitions=read_table(spark, base_dir, "transitions"),
        board_columns=read_table(spark, base_dir, "board_columns"),
        users=read_table(spark, base_dir, "users"),
    )
