"""Prepares a text corpus for training a language model.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
its predecessor kept and the folder of the corpus tables, and returns a
DataFrame.  ``run`` writes every step's result as Parquet under the folder that
``spark.checkpoint.dir`` names and reads it again for the next step, so a lost
executor never costs more than the running step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.llm import stages
from boardlens.session import scratch_path

STAGES = [
    ("drop toxic documents", stages.drop_toxic),
    ("drop exact copies", stages.drop_copies),
    ("drop near copies", stages.drop_near_copies),
    ("mix sources to target weights", stages.mix_sources),
    ("encode as byte-level tokens", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn, from the folder's ``documents`` table to the last result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
