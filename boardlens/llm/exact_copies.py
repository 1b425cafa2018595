"""Exact duplicates through recipes of content-defined chunks.

A text is cut where a rolling hash of its last bytes says so, hence an equal
passage is cut alike wherever it stands.  The list of its chunks' identifiers is
the text's recipe.  Texts are read once and never shuffled: grouping and joining
move recipes, about one identifier for two kilobytes of text.

Identifiers are 64-bit numbers once the chunk table has shown that no two chunks
of the corpus share one; otherwise the chunks' SHA-256 digests serve instead.

Null counts as the empty text.  Rows that repeat both the key and the text are one
document: they count in the group's size, and stay or go together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.llm.arrays import row_slices, text_bytes
from boardlens.session import ensure_checkpoint_dir

SHORTEST, LONGEST = 256, 16_384      # bytes of a chunk, but for a text's last one
CUT_BITS = 11                        # one cut in 2 ** 11 bytes on average
# Each byte's random number in the rolling hash.
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 32 bytes' numbers, shifted by their distance."""
    sums, reach = BYTE_VALUES[data], 1
    while reach < 32:
        further = sums.copy()
        further[reach:] += sums[:-reach] << np.uint32(reach)
        sums, reach = further, 2 * reach
    return sums


def chunk_digests(texts: pa.Array) -> pa.Array:
    """SHA-256 digests of every text's chunks, in order; none for the empty text."""
    data, starts = text_bytes(texts)
    digests, counts = [], []
    for first, last in row_slices(starts):
        base = starts[first]
        part = data[base:starts[last]]
        # A cut after the byte whose hash has its highest bits clear.
        cuts = np.flatnonzero(rolling_hash(part) >> np.uint32(32 - CUT_BITS) == 0) + 1
        raw = part.tobytes()
        for begin, end in zip((starts[first:last] - base).tolist(),
                              (starts[first + 1:last + 1] - base).tolist()):
            count = 0
            while begin < end:
                stop = min(end, begin + LONGEST)
                at = np.searchsorted(cuts, begin + SHORTEST)
                if at < len(cuts):
                    stop = min(stop, int(cuts[at]))
                digests.append(hashlib.sha256(raw[begin:stop]).digest())
                begin, count = stop, count + 1
            counts.append(count)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(digests, pa.binary()))


def recipes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``text_sha256`` and ``recipe``, the list of verified chunk identifiers, of each row."""
    digests = F.arrow_udf(chunk_digests, "array<binary>")
    ensure_checkpoint_dir(docs.sparkSession)
    listed = docs.select(
        F.col(key).alias("key"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("text_sha256"),
        digests(text).alias("digests")).checkpoint()
    chunks = listed.select(F.explode("digests").alias("digest"))
    clashes = (chunks.groupBy(F.xxhash64("digest").alias("id"))
               .agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
               .filter("low <> high"))
    if clashes.isEmpty():
        return listed.select("key", "text_sha256",
                             F.transform("digests", lambda d: F.xxhash64(d)).alias("recipe"))
    return listed.withColumnRenamed("digests", "recipe")


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its group of equal texts: which key stays, the size, whether the row stays.

    The largest key of a group stays.  Columns: the key under its name, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.
    """
    listed = recipes(docs, key, text)
    # Partial counts shrink even a group of a third of all rows before the shuffle;
    # texts that occur once need no partner in the join.
    groups = (listed.groupBy("recipe")
              .agg(F.max("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1"))
    joined = listed.join(groups, "recipe", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("key").alias(key), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("key").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose texts stay, with all their columns."""
    gone = copy_groups(docs, key, text).filter("not kept").select(
        F.col(key).alias("_gone_key"), F.col("text_sha256").alias("_gone_text")).distinct()
    same = (docs[key].eqNullSafe(gone["_gone_key"])
            & (F.sha2(F.coalesce(docs[text], F.lit("")), 256) == gone["_gone_text"]))
    return docs.join(gone, same, "left_anti")
