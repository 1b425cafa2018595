"""Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Each row is a leaf.  The rows of a group, in key order, form a tree in which every run of
``FAN`` nodes has a parent; the groups' roots, in the order of the groups, form one more tree.
A node's digest is the SHA-256 of its parts' digests as hexadecimal text.

The manifest is an append log.  Builders take aligned runs of ``BUILDER_LEAVES`` leaves, so each
builds a complete subtree on its own, and write its nodes in the order in which they are
completed: postorder.  A node's place in that order follows from the sizes of the subtrees before
it (``position``), so proofs read siblings straight from the log and nothing stores a pointer.
The builders' roots are the leaves of the next tier, until one node is left.

Null groups come first and are not the empty group.  Null keys come first; rows that repeat a key
are ordered by their digests, so equal tables have equal manifests however they are laid out.  An
empty table has no root and no proofs.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.operators.joins import broadcast_if_small
from boardlens.session import scratch_path

FAN_BITS = 4
FAN = 1 << FAN_BITS
TIER_LEVELS = 3
BUILDER_LEAVES = FAN ** TIER_LEVELS
HEX = 64                     # characters of a digest

_PROOF = "subroot string, root string, proof array<struct<before: string, after: string>>"
_SEGMENT = "tree string, block bigint, total bigint, leaves int, nodes string"
_OWN = "own_"                # marks the caller's columns, whatever their names


def digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows read alike."""
    def marked(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(marked, values)), 256)


def position(level: int, index: int, leaves: int) -> int:
    """Place of a node in the postorder of a tree, both counted from 0.

    A node is complete right after its last leaf and the nodes below it that end there.  By then
    every level holds one node for each full run of leaves before that leaf.
    """
    last = min((index + 1) << FAN_BITS * level, leaves) - 1
    before = 0
    while last:
        before, last = before + last, last >> FAN_BITS
    return before + level


def build(leaves: list[str], levels: int) -> list[str]:
    """Digests of a subtree's nodes in the order in which they are completed."""
    log, unfinished = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves):
        log.append(node)
        unfinished[0].append(node)
        for level in range(levels):
            if len(unfinished[level]) < FAN and i < len(leaves) - 1:
                break
            log.append(sha256("".join(unfinished[level]).encode()).hexdigest())
            unfinished[level].clear()
            unfinished[level + 1].append(log[-1])
    return log


def height(leaves: int) -> int:
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def segment(rows: pa.Table) -> pa.Table:
    """One builder's part of the log."""
    rows = rows.sort_by("place")
    total = rows["total"][0].as_py()
    levels = TIER_LEVELS if total > BUILDER_LEAVES else height(total)
    return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "total": rows["total"][:1],
                     "leaves": pa.array([len(rows)], pa.int32()),
                     "nodes": ["".join(build(rows["digest"].to_pylist(), levels))]})


def sides(nodes: str, leaves: int) -> list[list[tuple[str, str]]]:
    """For each level below a segment's root the siblings before and after every node."""
    levels = len(nodes) // HEX - 1 - position(0, leaves - 1, leaves)
    out, count = [], leaves
    for level in range(levels):
        at = [position(level, i, leaves) * HEX for i in range(count)]
        digests = [nodes[a:a + HEX] for a in at]
        runs = [digests[i:i + FAN] for i in range(0, count, FAN)]
        out.append([("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))])
        count = len(runs)
    return out


def number(rows: DataFrame, order: list[str], path: str) -> None:
    """Stores the rows in order, and where every tree starts in each part; a tree may span many."""
    spark = rows.sparkSession
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/rows"))
    ordered = numbered_rows(spark, path)
    # One row for each part of a tree: at most as many as there are trees and tasks.
    tree, earlier = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("_part")
    parts = ordered.groupBy("tree", "_part").agg(F.min("_row").alias("first"), F.count(F.lit(1)).alias("n"))
    parts.select("tree", "_part", F.sum("n").over(tree).alias("total"),
                 (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("_shift")
                 ).write.parquet(f"{path}/parts")


def numbered_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/rows").withColumn("_part", F.shiftright("_row", 33))


def numbered(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with their ``place`` in their tree and the tree's ``total``."""
    parts = broadcast_if_small(spark.read.parquet(f"{path}/parts"))
    return (numbered_rows(spark, path).join(parts, ["tree", "_part"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift"))


def in_blocks(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.floor(F.col("place") / BUILDER_LEAVES))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT + ", tier int").parquet(path)


def write_log(leaves: DataFrame, path: str) -> None:
    """Writes all trees over ``leaves``, tier by tier."""
    spark, tier = leaves.sparkSession, 0
    leaves = leaves.select("tree", "place", "total", "digest")
    while True:
        in_blocks(leaves).groupBy("tree", "block").applyInArrow(segment, _SEGMENT).write.parquet(
            f"{path}/tier={tier}")
        unfinished = spark.read.schema(_SEGMENT).parquet(f"{path}/tier={tier}").filter(
            F.col("total") > BUILDER_LEAVES)
        if unfinished.isEmpty():
            return
        leaves = unfinished.select("tree", F.col("block").alias("place"),
                                   F.ceil(F.col("total") / BUILDER_LEAVES).alias("total"),
                                   F.substring("nodes", -HEX, HEX).alias("digest"))
        tier += 1


def roots(log: DataFrame) -> DataFrame:
    """Tier and digest of each tree's root."""
    return log.filter(F.col("total") <= BUILDER_LEAVES).select(
        "tree", "tier", F.substring("nodes", -HEX, HEX).alias("digest"))


def with_proofs(leaves: DataFrame, segments: DataFrame) -> DataFrame:
    """Adds to leaves, given by ``tree`` and ``place``, their proof from the log's ``segments``."""
    def attach(rows: pa.Table, found: pa.Table) -> pa.Table:
        part = found.to_pylist()[0]
        below = sides(part["nodes"], part["leaves"])
        above = [(side["before"], side["after"]) for side in part["proof"]]
        flat = []
        for place in rows["place"].to_pylist():
            place %= BUILDER_LEAVES
            flat += [level[place >> FAN_BITS * i] for i, level in enumerate(below)] + above
        size = len(below) + len(above)
        proofs = pa.StructArray.from_arrays(
            [pa.array([side[k] for side in flat], pa.string()) for k in (0, 1)], ["before", "after"])
        for name in ("subroot", "root"):
            rows = rows.append_column(name, pa.array([part[name]] * len(rows), pa.string()))
        ends = pa.array([i * size for i in range(len(rows) + 1)], pa.int32())
        return rows.append_column("proof", pa.ListArray.from_arrays(ends, proofs))

    leaves = in_blocks(leaves)
    schema = T.StructType(leaves.schema.fields + T.StructType.fromDDL(_PROOF).fields)
    return leaves.groupBy("tree", "block").cogroup(segments.groupBy("tree", "block")).applyInArrow(
        attach, schema).drop("block")


def descend(path: str, trees: DataFrame, leaves: DataFrame) -> DataFrame:
    """Proofs of all ``leaves``, from those of the ``trees``' roots down through the log's tiers."""
    log = lambda: read_log(trees.sparkSession, path)
    tops = trees.join(roots(log()).select("tree", "tier"), "tree")
    above = None
    for tier in range(log().agg(F.max("tier")).first()[0], -1, -1):
        known = tops.filter(F.col("tier") == tier).select(
            "tree", F.lit(0).cast("long").alias("block"), "subroot", "root", "proof")
        if above is not None:
            known = known.union(above.select("tree", "place", "subroot", "root", "proof"))
        segments = log().filter(F.col("tier") == tier).join(known, ["tree", "block"])
        below = leaves if tier == 0 else log().filter(
            (F.col("tier") == tier - 1) & (F.col("total") > BUILDER_LEAVES)).select(
                "tree", F.col("block").alias("place"))
        above = with_proofs(below, segments)
    return above


class Manifest:
    """A manifest stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def root(self) -> str | None:
        """Digest of the whole dataset; None for an empty one."""
        found = roots(read_log(self.spark, f"{self.path}/top")).first()
        return found and found["digest"]

    def proofs(self) -> DataFrame:
        """For each row its key, the columns kept with it, its digest ``leaf``, its group's root
        ``subroot``, the dataset's ``root``, and ``proof``: level by level the digests that stand
        before and after the node on the way from the leaf to the root.
        """
        root = self.root()
        leaves = numbered(self.spark, f"{self.path}/leaves")
        if root is None:
            found = leaves.select("*", *[F.lit(None).cast(f.dataType).alias(f.name)
                                         for f in T.StructType.fromDDL(_PROOF)])
        else:
            top = self.spark.createDataFrame([("", root, root, [])], "tree string, " + _PROOF)
            groups = descend(f"{self.path}/top", top, numbered(self.spark, f"{self.path}/groups"))
            found = descend(f"{self.path}/log", groups.select(
                F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), leaves)
        own = [F.col(c).alias(c[len(_OWN):]) for c in leaves.columns if c.startswith(_OWN)]
        return found.select(*own, F.col("digest").alias("leaf"), "subroot", "root", "proof")


def write_manifest(docs: DataFrame, leaf: Column, group: str = "source", key: str = "doc_id",
                   keep: tuple[str, ...] = (), path: str | None = None) -> Manifest:
    """Builds the manifest of all rows, whose digests are ``leaf``, and stores it in a new folder.

    ``keep`` names columns to store with the leaves.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Numbering reads its input twice; the texts are read once, here.
    docs.select(tree.alias("tree"), leaf.alias("digest"),
                *[F.col(c).alias(_OWN + c) for c in (key, *keep)]).write.parquet(f"{path}/digests")
    number(spark.read.parquet(f"{path}/digests"), [_OWN + key, "digest"], f"{path}/leaves")
    write_log(numbered(spark, f"{path}/leaves"), f"{path}/log")
    number(roots(read_log(spark, f"{path}/log")).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], f"{path}/groups")
    write_log(numbered(spark, f"{path}/groups"), f"{path}/top")
    return Manifest(spark, path)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """Root that a row's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))
