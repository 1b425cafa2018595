"""Each operator applied to the whole tables of a folder.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.llm import (byte_bpe, decontamination, exact_copies, language_id, licences,
                           merkle, near_copies, nearest_vectors, personal_data, source_mix,
                           text_probability, token_alignment, toxicity)
from boardlens.session import scratch_path


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of every text's token ids and of the bytes they decode to."""
    tokens = byte_bpe.TokenColumns(spark, byte_bpe.default_vocabulary())
    # Spark would encode once for every use of a plain column; exploding a list of
    # one makes it a row value, so that each text is encoded once.
    encoded = read(spark, base_dir, "documents").select(
        "doc_id", F.explode(F.array(tokens.encode("text"))).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(tokens.decode("ids"), 256).alias("decoded_sha256"))


def text_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts: which document stays, and the group's size, for every document."""
    return exact_copies.copy_groups(read(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def bucket(key: str, n: int) -> Column:
    """Number from 0 to n - 1 that splits rows into folds by their key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % n, F.lit(-1))


def language_of_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every text; a fifth of the documents teaches nothing."""
    docs = read(spark, base_dir, "documents")
    held_out = bucket("doc_id", 5) == 0
    model = language_id.learn(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.language(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a corpus mixed to target weights takes."""
    sized = read(spark, base_dir, "documents").select(
        "doc_id", "source", source_mix.word_count("text").alias("size")).checkpoint()
    planned = source_mix.assign(sized, source_mix.plan_mix(sized))
    return planned.select("doc_id", "size", "mix.source_size", "mix.target",
                          (F.col("size") * F.size("mix.shards")).alias("taken"))


def toxic_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every text; a quarter of the labels teaches nothing."""
    docs, held_out = read(spark, base_dir, "documents"), bucket("doc_id", 4) == 2
    grammar = toxicity.learn(docs, read(spark, base_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity(spark, grammar, "text").alias("found"))
    return scored.select(
        "doc_id", "held_out", F.col("found.score").alias("score"),
        (F.col("found.score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every text names or whose notices it holds, with their places."""
    found = licences.scan(read(spark, base_dir, "documents"))
    places = F.flatten(F.transform("phrases", lambda p: p["places"]))
    named = F.transform(F.filter("phrases", lambda p: F.size(p["places"]) > 0), lambda p: p["label"])
    notices = F.coalesce("notices", F.array().cast(
        "array<struct<label: string, first_word: bigint, share: double>>"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    share = F.coalesce(F.array_max(F.transform(notices, lambda x: x["share"])), F.lit(0.0))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), listed(named).alias("base_labels"),
        listed(F.concat(named, F.transform(notices, lambda x: x["label"]))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(share).alias("score"))


def personal_data_in_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every text."""
    found = personal_data.find(read(spark, base_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("fixed", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long")
              .alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(F.col("key").alias("doc_id"), *counts,
                        F.sha2(written(F.col("fixed")), 256).alias("base_sha256"),
                        written(F.concat("fixed", "discovered")).alias("spans"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    rows = read(spark, base_dir, "embeddings")
    return nearest_vectors.nearest(rows, rows.filter("vec_id % 100 = 0"))


def near_copies_of_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near copies of every document, and the one that stays."""
    return near_copies.near_copy_groups(read(spark, base_dir, "documents")).select(
        "doc_id", "group_id", "group_size", "kept")


def probability_of_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every text; a tenth of the documents teaches nothing."""
    fold = bucket("doc_id", 10)
    docs = read(spark, base_dir, "documents").select(
        "doc_id", "text", (fold == 0).alias("held_out"),
        F.when(fold == 0, 0).when(fold == 1, 2).otherwise(1).alias("part"))
    model = text_probability.learn(docs)
    return text_probability.score_texts(docs, model).select(
        "doc.doc_id", "doc.held_out", "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every text stand in benchmark passages, and from how many items."""
    found = decontamination.find_passages(read(spark, base_dir, "documents"),
                                          read(spark, base_dir, "benchmark"))
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"),
                      lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select(
        "doc_id", "passages.n_words", hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"))


def proven_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's proof against the manifest of all, which a fifth must fail: their texts
    are read in lower case after the manifest is made."""
    docs = read(spark, base_dir, "documents")
    row = lambda text: merkle.digest("doc_id", "source", "lang", "n_chars", text)
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = docs.withColumn("now", F.when(bucket("doc_id", 5) == 0, row(changed)))
    proofs = merkle.write_manifest(tampered, row("text"), keep=("now",)).proofs()
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("now", "leaf"), "proof").alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every text, and how usual its links are."""
    alignment = token_alignment.Alignment(spark, *token_alignment.default_vocabularies())
    # Texts are encoded once; the corpus-wide counts and the result both read what is stored.
    path = scratch_path(spark, "aligned")
    read(spark, base_dir, "documents").select(
        "doc_id", F.explode(F.array(alignment.align("text"))).alias("found")).select(
        "doc_id", "found.n_a", "found.n_b", "found.n_groups", F.when(
            F.col("found.n_groups") > 0, F.col("found.groups_sha256")).otherwise("").alias("groups_sha256"),
        "found.links").write.parquet(path)
    aligned = spark.read.parquet(path)
    usual = alignment.weigh(alignment.count_links(aligned.select("links")), "links")
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        "groups_sha256", F.explode(F.array(usual)).alias("usual")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "usual.n_best", "usual.count_sum", "groups_sha256")
