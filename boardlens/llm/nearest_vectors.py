"""Nearest neighbours of vectors by cross-polytope hashing.

Each of ``TABLES`` tables turns the unit vectors by its own pseudo-rotation (three rounds
of random signs and a fast Hadamard transform) and files a vector under the signed axis
nearest to it; a second rotation, of which only a few axes count, splits these buckets
further, the more the larger the table is.  A query visits the ``PROBES`` buckets of each
table that fit it best; if it finds too few rows there, it visits all buckets of one table,
which hold every row.  Distances to what it finds are exact, on the vectors as they are given.

Buckets travel in cells of some 20,000 vectors, compared as matrices inside a task.  A cell
that holds more is split, and its queries go to each part.  Equal vectors are one entry
that knows its smallest keys, as many as an answer can take, so copies crowd no bucket.

Vectors take no part that are null or zero, hold null or non-finite components, or are not
of the table's most frequent length.  Hashing looks at directions only: recall is measured on
vectors of about the same length and falls where lengths differ widely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardlens.llm.arrays import list_array
from boardlens.operators.joins import broadcast_if_small
from boardlens.session import ensure_checkpoint_dir

TABLES = 16
PROBES = 40
PER_BUCKET = 25              # vectors per bucket to aim at
CELL_ROWS = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([a + b, a - b], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


class CrossPolytope:
    """Bucket numbers of vectors, table by table."""

    def __init__(self, size: int, rows: int, seed: int = 5):
        self.size = 2 ** max(1, int(size - 1).bit_length())
        finer = max(1.0, rows / PER_BUCKET / (2 * self.size))
        self.axes = min(self.size, 2 ** int(np.log2(finer))) // 2
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, 2, 3, self.size))

    def fits(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """How well each bucket of a table fits each vector."""
        padded = np.zeros((len(vectors), self.size))
        padded[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        turned = []
        for signs in self.signs[table]:
            x = padded
            for s in signs:
                x = hadamard(x * s)
            turned.append(x)
        first = np.concatenate([turned[0], -turned[0]], axis=1)
        if not self.axes:
            return first
        few = turned[1][:, :self.axes]
        second = np.concatenate([few, -few], axis=1)
        return (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1)

    def buckets(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` best buckets of every table, numbered across tables, for each vector."""
        out = []
        for table in range(TABLES):
            fits = self.fits(vectors, table)
            n = fits.shape[1]
            if probes == 1:
                best = fits.argmax(axis=1)[:, None]
            elif probes < n:
                best = np.argpartition(-fits, probes, axis=1)[:, :probes]
            else:
                best = np.broadcast_to(np.arange(n), fits.shape)
            out.append(best + table * n)
        return np.concatenate(out, axis=1)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a non-null list column of equal lengths, in double precision."""
    flat = np.asarray(vectors.flatten(), np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def usable(rows: DataFrame, key: str, vector: str, size: int | None = None) -> DataFrame:
    """Key and vector of the rows that take part: of the given or the most frequent length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    good = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).filter(
        F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    if size is not None:
        return good.filter(F.size("vector") == size)
    sizes = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("vector") == (sizes["n"] if sizes else 0))


def compare(count: int):
    """A function on the entries and queries of one cell: each query's nearest entries."""
    def nearest(entries: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query": [], "keys": [], "distance": []}
        if len(entries) and len(queries):
            rows = as_matrix(entries["vector"].combine_chunks())
            bucket = np.asarray(entries["bucket"])
            order = np.argsort(bucket, kind="stable")
            bucket = bucket[order]
            keys = entries["keys"].combine_chunks()
            wanted = as_matrix(queries["vector"].combine_chunks())
            for i, probes in enumerate(queries["buckets"].to_pylist()):
                ends = [(np.searchsorted(bucket, b), np.searchsorted(bucket, b, "right"))
                        for b in probes]
                at = np.concatenate([order[a:b] for a, b in ends])
                distance = np.sqrt(((rows[at] - wanted[i]) ** 2).sum(axis=1))
                if len(at) > count:    # with all entries as near as the last one
                    near = distance <= np.partition(distance, count - 1)[count - 1]
                    at, distance = at[near], distance[near]
                found["query"] += [queries["query"][i].as_py()] * len(at)
                found["keys"] += keys.take(pa.array(at)).to_pylist()
                found["distance"] += distance.tolist()
        return pa.table(found, pa.schema([("query", pa.int64()), ("keys", pa.list_(pa.int64())),
                                          ("distance", pa.float64())]))
    return nearest


def nearest(rows: DataFrame, queries: DataFrame, count: int = 10, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows found for each query, by Euclidean distance.

    A query's own key is no answer to it; ties go to smaller keys.  Columns: query_id, rank
    from 1, the key under its name, and score, the distance.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    # One key more than needed, as one may be the query's own.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    entries = (usable(rows, key, vector).withColumn("n", first).filter(F.col("n") <= count + 1)
               .groupBy("vector").agg(F.array_sort(F.collect_set("key")).alias("keys"))
               .checkpoint())
    n, head = entries.count(), entries.first()
    asked = usable(queries, key, vector, len(head["vector"]) if head else 0)
    sought = (asked.select("vector").distinct()
              .withColumn("query", F.monotonically_increasing_id()).checkpoint())
    shape = CrossPolytope(len(head["vector"]) if head else 1, n)
    cells = -(-n // CELL_ROWS) or 1

    def hashed(probes: int):
        def buckets(vectors: pa.Array) -> pa.Array:
            parts = [shape.buckets(as_matrix(vectors[i:i + 200]), probes)
                     for i in range(0, len(vectors), 200)]
            found = np.concatenate([p.ravel() for p in parts]) if parts else np.zeros(0)
            return list_array(found, np.full(len(vectors), len(found) // max(1, len(vectors))),
                              pa.int32())
        return F.arrow_udf(buckets, "array<int>")

    per_table = 2 * shape.size * max(1, 2 * shape.axes)
    cell = lambda bucket: (F.floor(bucket / per_table) * cells + bucket % cells).cast("int")
    filed = entries.select("vector", "keys", F.explode(hashed(1)("vector")).alias("bucket"))
    filed = filed.withColumn("cell", cell(F.col("bucket")))
    parts = (filed.groupBy("cell").count().select(
        F.col("cell").alias("split_cell"), F.ceil(F.col("count") / (4 * CELL_ROWS)).alias("parts"))
        .filter("parts > 1").checkpoint())
    parts = broadcast_if_small(parts, 100_000)
    split = lambda df: df.join(parts, F.col("cell") == F.col("split_cell"), "left").withColumn(
        "parts", F.coalesce("parts", F.lit(1)))
    filed = split(filed).withColumn("part", F.pmod(F.xxhash64("vector"), "parts")).select(
        "cell", "part", "bucket", "vector", "keys")
    # Nearest first; of equally near ones, the smaller keys.
    best = Window.partitionBy("query").orderBy("distance", "found")

    def visit(filed: DataFrame, buckets: DataFrame) -> DataFrame:
        """The nearest keys in the buckets that each query visits."""
        probes = (buckets.groupBy("query", cell(F.col("bucket")).alias("cell"))
                  .agg(F.first("vector").alias("vector"), F.collect_list("bucket").alias("buckets")))
        visits = split(probes).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        found = (filed.groupBy("cell", "part").cogroup(visits.select(
            "cell", "part", "query", "vector", "buckets").groupBy("cell", "part"))
            .applyInArrow(compare(count + 1), "query bigint, keys array<bigint>, distance double"))
        return (found.distinct().select("query", "distance", F.explode("keys").alias("found"))
                .withColumn("n", F.row_number().over(best)).filter(F.col("n") <= count + 1))

    listed = visit(filed, sought.select(
        "query", "vector", F.explode(hashed(PROBES)("vector")).alias("bucket"))).checkpoint()
    enough = listed.groupBy("query").count().filter(F.col("count") > count).select("query")
    short = sought.join(enough, "query", "left_anti").checkpoint()
    if not short.isEmpty():
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(per_table - 1)))
        listed = listed.join(enough, "query", "left_semi").unionByName(visit(
            filed.filter(F.col("bucket") < per_table),
            short.select("query", "vector", everywhere.alias("bucket"))))
    own = Window.partitionBy("query_id").orderBy("distance", "found")
    return (asked.join(sought, "vector").select(F.col("key").alias("query_id"), "query")
            .join(listed, "query").filter("found <> query_id")
            .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("found").alias(key), F.col("distance").alias("score")))
