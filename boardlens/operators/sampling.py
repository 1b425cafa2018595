"""Exact, reproducible stratified hold-out splits, folds and class weights.

``randomSplit`` and ``sampleBy`` only give approximate sizes, and ranking rows
with a window over the label would put each class in one partition.  Instead
each row gets a seeded hash of its id; rows are ranked within their class by
(hash, id).  A fixed number of buckets, the hash's highest bits, keeps that
order while it spreads the work: ranks inside a bucket come from a window
partitioned by (class, bucket), and bucket offsets from the small table of
per-bucket counts.  The result depends only on the seed and the ids, never on row
order, partitioning or the size of the table, so rows that come in move only few
others between the parts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class; the label has a handful of values, so this is tiny."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
            .collect()}


def test_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: ceil(share * n) in total, split by class shares.

    Each class gets its share rounded down; the remaining rows go to the
    classes with the largest fractional parts (ties to the smaller label).
    With one class the split is plain.
    """
    n = sum(counts.values())
    n_test = math.ceil(test_share * n)
    if not counts:
        return {}
    exact = {c: n_test * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    rest = n_test - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:rest]:
        quota[c] += 1
    return quota


def rank_within(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Adds ``_rank`` (1-based) of each row within its class, in seeded hash order."""
    hashed = df.withColumns({
        "_h": F.xxhash64(F.lit(seed), F.col(key)),
    }).withColumn("_b", F.shiftright("_h", 64 - BUCKET_BITS))
    sizes = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.partitionBy(label).orderBy("_b")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    local = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    return (hashed.withColumn("_local", local)
            # At most 2 ** BUCKET_BITS rows per class.
            .join(F.broadcast(offsets), [label, "_b"])
            .withColumn("_rank", F.col("_off") + F.col("_local"))
            .drop("_h", "_b", "_off", "_local"))


def stratified_split(df: DataFrame, label: str = "is_late", key: str = "task_id",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exactly ceil(share * n) test rows."""
    counts = class_counts(df, label)
    quota = test_quotas(counts, test_share)
    ranked = rank_within(df, label, key, seed)
    limit = F.lit(0)
    for c, q in quota.items():
        limit = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(limit)
    return (ranked.withColumn("split", F.when(F.col("_rank") <= limit, "test")
                              .otherwise("train"))
            .withColumn("_class_rank", F.col("_rank") - limit)
            .drop("_rank"))


def fold_count(counts: dict, test_share: float = 0.2, max_folds: int = 5) -> int:
    """min(5, max(2, m)), m the smaller class's count in the training split."""
    quota = test_quotas(counts, test_share)
    train = [counts[c] - quota[c] for c in counts]
    m = min(train) if train else 0
    return min(max_folds, max(2, m))


def calibration_folds(split: DataFrame, k: int) -> DataFrame:
    """Adds ``fold`` to training-split rows: within each class, sizes differ by one at most."""
    return split.withColumn(
        "fold", F.when(F.col("split") == "train",
                       F.pmod(F.col("_class_rank") - 1, F.lit(k)).cast("int")))


def class_weights(df: DataFrame, label: str = "is_late") -> DataFrame:
    """Balanced weights n / (k * n_class) per class present."""
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    # The window spans the per-class table, one row per class.
    classes = Window.partitionBy()
    n, k = F.sum("n_class").over(classes), F.count(F.lit(1)).over(classes)
    return (per_class.withColumn("weight", n / (k * F.col("n_class")))
            .select(label, "n_class", "weight"))


def with_class_weights(df: DataFrame, label: str = "is_late",
                       weight_col: str = "weight") -> DataFrame:
    """Every row gets its class's balanced weight (the class table is at most a few rows)."""
    weights = class_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(weights), label)


def bounded_sample(df: DataFrame, max_rows: int, key: str = "task_id", seed: int = 7) -> DataFrame:
    """All rows up to about ``max_rows``; of a larger table that many, picked by key."""
    n = df.count()
    if n <= max_rows:
        return df
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) * F.lit(2.0 ** -53)
    return df.filter(place < max_rows / n)
