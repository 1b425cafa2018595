"""Mixing sources to target weights, in disjoint blocks dealt to output shards.

Sources in code-point order (null last) weigh 5, 2, 1 and so on in turn and share
as many words as the corpus has.  No source is used more than ``REPEATS`` times over:
what exceeds that goes to the others by weight.

A hash of the key puts each document into a block of its source; about ``BLOCKS``
blocks hold the corpus.  A source's quota is a number of whole passes over its
blocks, then a part of one pass, whose last block is cut at a document.  A splitting
tree deals the quotas to the shards: each node passes a random half of its block
draws to the left, so the halves' numbers of blocks by source follow the multivariate
hypergeometric distribution, and no draw goes to two shards.  Within a shard documents
are put in random order.

All draws come from hashes of keys and a seed, so reruns agree.  Null texts have size
0; rows that repeat a key move together.  Only tables of sources and blocks are
broadcast, after a check of their size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardlens.operators.joins import broadcast_if_small
from boardlens.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
REPEATS = 3
BLOCKS = 4096
SHARD_BITS = 4               # 2 ** 4 output shards
SMALL_ROWS = 100_000         # sources or blocks that may be broadcast
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(key: Column | str, seed: int) -> Column:
    """The key's place in [0, 1), alike in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0**-53)


@dataclass
class MixPlan:
    """What each source and each of its blocks contributes."""

    sources: DataFrame       # mix_source, source_size, target, blocks
    blocks: DataFrame        # mix_source, block, whole, cut, cut_shard
    seed: int


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: its size, target, number of blocks, whole passes and rest.

    ``sized`` has columns source and size.  The windows span one row per source.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = totals.withColumn(
        "weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(WEIGHTS)))
    # Sources that reach their limit are those of the smallest limit per unit of
    # weight.  With these set aside, the level is what is left per weight that is left;
    # it peaks where setting aside must stop.
    limit = F.col("source_size") * REPEATS
    tight = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(tight), F.lit(0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(
        F.sum("weight").over(tight), F.lit(0))
    level = ranked.withColumn("level", left / weight_left)
    target = F.least(limit.cast("double"), F.max("level").over(everyone) * F.col("weight"))
    share = F.col("source_size") / F.greatest(F.sum("source_size").over(everyone), F.lit(1))
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    return (level.withColumns({"target": target,
                               "blocks": F.greatest(F.round(share * BLOCKS), F.lit(1)).cast("int")})
            .withColumn("passes", whole)
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
            .select(F.col("source").alias("mix_source"), "source_size", "target", "blocks",
                    "passes", "rest"))


def _with_block(rows: DataFrame, sources: DataFrame, source: str, at: Column) -> DataFrame:
    """Adds the source's columns and the block of each row."""
    joined = rows.join(broadcast_if_small(sources, SMALL_ROWS),
                       F.col(source).eqNullSafe(F.col("mix_source")))
    return joined.withColumn("block", F.floor(at * F.col("blocks")).cast("int"))


def deal(draws: DataFrame, seed: int) -> DataFrame:
    """Adds ``shard``: halves of the draws, halves of these, and so on, each at random."""
    dealt = draws.withColumn("shard", F.lit(0))
    for level in range(SHARD_BITS):
        node = Window.partitionBy("shard")
        lot = F.xxhash64(F.lit(seed + level + 1), "mix_source", "block", "turn")
        rank = F.row_number().over(node.orderBy(lot, "mix_source", "block", "turn"))
        right = (2 * rank > F.count(F.lit(1)).over(node) + 1).cast("int")
        dealt = dealt.withColumn("_right", right).select(
            *draws.columns, (F.col("shard") * 2 + F.col("_right")).alias("shard"))
    return dealt


def plan_mix(sized: DataFrame, key: str = "doc_id", seed: int = 11) -> MixPlan:
    """The plan for documents given by key, source and size."""
    ensure_checkpoint_dir(sized.sparkSession)
    targets = source_targets(sized).checkpoint()
    placed = _with_block(sized.select("source", "size", place(key, seed).alias("at")),
                         targets, "source", F.col("at"))
    blocks = placed.groupBy("mix_source", "block").agg(F.sum("size").alias("words"),
                                                       F.first("passes").alias("passes"),
                                                       F.first("rest").alias("rest"))
    earlier = Window.partitionBy("mix_source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("words").over(earlier), F.lit(0))
    blocks = blocks.withColumn("left", F.col("rest") - before).checkpoint()

    # The block that a source's rest ends in is cut after the document nearest to it.
    last = blocks.filter("left > 0 and left < words").select(
        F.col("mix_source").alias("cut_source"), F.col("block").alias("cut_block"), "left")
    inside = placed.join(broadcast_if_small(last, SMALL_ROWS),
                         F.col("mix_source").eqNullSafe(F.col("cut_source"))
                         & (F.col("block") == F.col("cut_block")))
    ordered = Window.partitionBy("cut_source").orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("size").over(ordered), F.lit(0)) + F.col("size") / 2 < F.col("left")
    cuts = (inside.withColumn("taken", taken).filter("taken").groupBy("cut_source")
            .agg(F.max("at").alias("cut")))

    draws = blocks.select(
        "mix_source", "block", F.explode(F.sequence(F.lit(0), "passes")).alias("turn"), "passes",
        "left", "words").filter("turn < passes or left > 0")
    partial = F.when((F.col("turn") == F.col("passes")) & (F.col("left") < F.col("words")), True)
    draws = draws.select("mix_source", "block", "turn", F.coalesce(partial, F.lit(False))
                         .alias("partial"))
    dealt = (deal(draws, seed).groupBy("mix_source", "block")
             .agg(F.array_sort(F.collect_list(F.when(~F.col("partial"), F.col("shard"))))
                  .alias("whole"), F.max(F.when(F.col("partial"), F.col("shard")))
                  .alias("cut_shard")))
    table = dealt.join(cuts, F.col("mix_source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("mix_source").alias("block_source"), F.col("block").alias("in_block"),
        "whole", "cut_shard", "cut")
    return MixPlan(targets.drop("passes", "rest"), table.checkpoint(), seed)


def assign(docs: DataFrame, plan: MixPlan, key: str = "doc_id", source: str = "source",
           out: str = "mix") -> DataFrame:
    """Adds the struct ``out``: source_size, target, and a shard for each copy taken.

    A column of that name in the input gives way to it.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c != out]
    rows = docs.select(F.struct(*kept).alias("doc"),
                       place(key, plan.seed).alias("at"), F.col(source).alias("own_source"))
    placed = _with_block(rows, plan.sources, "own_source", F.col("at"))
    found = placed.join(broadcast_if_small(plan.blocks, SMALL_ROWS),
                        F.col("mix_source").eqNullSafe(F.col("block_source"))
                        & (F.col("block") == F.col("in_block")), "left")
    shards = F.concat(F.coalesce("whole", F.array().cast("array<int>")),
                      F.when(F.col("at") <= F.col("cut"), F.array("cut_shard"))
                      .otherwise(F.array().cast("array<int>")))
    shards = F.filter(shards, lambda s: s.isNotNull())
    return found.select("doc.*", F.struct("source_size", "target", shards.alias("shards"))
                        .alias(out))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        seed: int = 11) -> DataFrame:
    """The mixed corpus: a row for each copy taken, shard by shard in random order."""
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                        word_count(text).alias("size")).checkpoint()
    plan = plan_mix(sized, "doc_id", seed)
    copies = assign(docs, plan, key, source, "_mix").select(
        *[F.col(f"`{c}`") for c in docs.columns], F.posexplode("_mix.shards").alias("_turn", "_shard"))
    # A shard may exceed a task's share, so its rows are dealt to several in random order.
    lot = F.xxhash64(F.lit(seed), key, "_turn")
    return (copies.repartitionByRange("_shard", lot).sortWithinPartitions("_shard", lot)
            .drop("_turn", "_shard"))
