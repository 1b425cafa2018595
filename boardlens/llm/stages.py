"""Steps of the corpus pipeline: functions of (session, documents, corpus folder).

All but the last return the columns of their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardlens.llm import byte_bpe, exact_copies, near_copies, source_mix, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the folder's ``labels`` teach the grammar."""
    grammar = toxicity.learn(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity(spark, grammar, "text")["score"] < toxicity.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sources in their target shares: a row for every copy that the mix takes."""
    return source_mix.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document with the ids of its text's tokens as ``token_ids``.

    A column of that name in the input gives way to the new one.
    """
    tokens = byte_bpe.TokenColumns(spark, byte_bpe.default_vocabulary())
    return docs.withColumn("token_ids", tokens.encode("text"))
