"""Late-risk classifiers: a class-weighted random forest and its calibrated form.

Each tree grows on a bootstrap of the training rows, level by level, until its leaves are
pure or ``max_depth`` is reached.  A node tries a square-root share of the feature layout, and
at least one feature that differs within it.  The assignee one-hot is never built: its columns
are tried as "this slot or any other", so the cost follows the rows, not the number of assignees.

The trees are dealt to tasks, and each task gets the rows for its trees.  Up to ``shard_rows``
rows that means all of them; of larger tables each tree sees one of several equal parts, and all
parts are used, so that a task's memory stays bounded.

The calibrated classifier follows cross-validated Platt scaling: for each
stratified fold a forest is fitted on the other folds (with class weights
recomputed there), and a sigmoid ``1 / (1 + exp(-(a * p + b)))`` of that
forest's probability is fitted on the fold.  The risk is the mean of the
fold models' calibrated probabilities.  Platt's smoothed targets
``(N+ + 1) / (N+ + 2)`` and ``1 / (N- + 2)`` become two weighted rows per
example in an unregularised ``LogisticRegression``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardlens.operators.encoding import BASE_FEATURES
from boardlens.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

LABEL = "is_late"
SLOT = len(BASE_FEATURES)  # column of the slot beside the base features
NO_FOLD = -1
SCORED_ROWS = 50_000  # scored at once, about
ROW_TYPE = np.dtype([("task_id", "i8"), ("fold", "i4"), (LABEL, "i4"), ("slot", "i4"),
                     *[(c, "f4") for c in BASE_FEATURES]])
TREE_SCHEMA = ("fold int, tree int, feature binary, threshold binary, child binary, "
               "position array<int>, importance array<double>")


class CalibrationError(ValueError):
    """A fold's scores cannot be calibrated."""


@dataclass(frozen=True)
class ForestParams:
    """Forest settings; the defaults are the service's: 200 trees, grown out."""

    num_trees: int = 200
    max_depth: int = 30
    seed: int = 42
    max_bins: int = 32
    tasks: int = 48  # trees are dealt to so many tasks
    shard_rows: int = 500_000  # about the most rows of a tree, which a task holds in memory


# Growing ---------------------------------------------------------------------------------

def bin_edges(values: np.ndarray, bins: int, counts: np.ndarray | None = None) -> np.ndarray:
    """Cuts between all values, or between equal shares of the rows if there are too many.

    With ``counts``, ``values`` are distinct and sorted, and each stands for so many rows.
    """
    if counts is None:
        values, counts = np.unique(values, return_counts=True)
    values, counts = values[counts > 0], counts[counts > 0]
    if len(values) <= bins:
        return (values[:-1] + values[1:]) / 2
    places = np.arange(1, bins) * counts.sum() // bins
    return np.unique(values[np.searchsorted(counts.cumsum(), places, side="right")])


def impurity(late: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gini impurity times the weight."""
    return 2 * late * (weight - late) / np.maximum(weight, 1e-300)


def grow_tree(codes: np.ndarray, slot: np.ndarray, late: np.ndarray, weight: np.ndarray,
              edges: list, share: float, params: ForestParams, rng: np.random.Generator) -> tuple:
    """One tree on a bootstrap of rows that are sorted by slot; ``codes`` are their bins.

    A node holds runs of rows with one slot each.  A split by slot moves whole runs, and only a
    split by a base feature reads rows and parts the runs.  The rows stay; ``row`` has their order.

    A node sends a row to its second child if the feature is above the threshold.  Both children
    of a leaf are the leaf, whose threshold is the probability.  "This slot" takes two nodes.
    """
    drawn = np.bincount(rng.integers(len(slot), size=len(slot)), minlength=len(slot))
    rows = np.flatnonzero(drawn)
    codes, slot, row = codes.take(rows, axis=1), slot[rows], np.arange(len(rows))
    # Weight, weight of late rows, late rows, rows.
    sums = np.array([drawn[rows] * weight[rows]] * 2 + [np.ones(len(rows))] * 2)
    sums[1:3] *= late[rows]
    start = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
    slot, run = slot[start], np.add.reduceat(sums, start, axis=1)
    node, ids, total = np.zeros(len(start), np.int64), np.zeros(1, np.int64), 1
    nodes, gains = [], []

    def rows_of(runs: np.ndarray) -> tuple:
        """Places of the runs' rows in the order, and the run of each."""
        size = run[3].take(runs).astype(np.int64)
        return (np.repeat(start[runs] - size.cumsum() + size, size) + np.arange(size.sum()),
                np.repeat(np.arange(len(runs)), size))

    for depth in range(params.max_depth + 1):
        k = len(ids)
        first = np.searchsorted(node, np.arange(k))
        all_w, all_p, n_late, n = np.add.reduceat(run, first, axis=1)
        inner = (n_late > 0) & (n_late < n) & (depth < params.max_depth)
        # Features that differ in a node are tried by chance, and the first of them always.
        differ = (np.diff(np.append(first, len(node))) > 1)[node] & (slot >= 0)
        tried_slot, tried = np.where(differ, rng.random(len(node)), 2), rng.random((SLOT, k))
        least = np.minimum.reduceat(tried_slot, first)
        bare = inner & (least > share)
        if bare.any():
            runs = np.flatnonzero(bare[node])
            at, which = rows_of(runs)
            begin = np.flatnonzero(np.r_[True, np.diff(node[runs][which]) > 0])
            low, high = (f.reduceat(codes.take(row[at], axis=1), begin, axis=1) for f in (np.minimum, np.maximum))
            tried[:, bare] = np.where(low < high, tried[:, bare], 2)
            least[bare] = np.minimum(least[bare], tried[:, bare].min(axis=0))
        limit = np.where(inner & (least < 2), np.maximum(least, share), -1)

        best, column, cut = np.full(k, np.inf), np.zeros(k, np.int64), np.zeros(k, np.int64)
        for f in range(SLOT):
            nth = np.flatnonzero(tried[f] <= limit)
            if not len(nth):
                continue
            place = np.full(k, -1)
            place[nth] = np.arange(len(nth))
            runs = np.flatnonzero(place[node] >= 0)
            at, which = rows_of(runs)
            at, bins = row.take(at), len(edges[f]) + 1
            key = (place[node[runs]] * bins).take(which) + codes[f].take(at)
            left_w, left_p = (np.bincount(key, v.take(at), len(nth) * bins).reshape(-1, bins).cumsum(axis=1)
                              for v in sums[:2])
            rest = all_w[nth, None] - left_w
            cost = impurity(left_p, left_w) + impurity(all_p[nth, None] - left_p, rest)
            cost[np.minimum(left_w, rest) < 0.25] = np.inf  # a row weighs at least a half
            at, cost = cost.argmin(axis=1), cost.min(axis=1)
            better = cost < best[nth]
            nth = nth[better]
            best[nth], column[nth], cut[nth] = cost[better], f, at[better]
        picked = np.flatnonzero(tried_slot <= limit[node])
        if len(picked):
            nth, (w, p) = node[picked], run[:2, picked]
            cost = impurity(p, w) + impurity(all_p[nth] - p, all_w[nth] - w)
            order = np.lexsort((cost, nth))
            order = order[np.r_[True, np.diff(nth[order]) > 0]]
            order = order[cost[order] < best[nth[order]]]
            nth = nth[order]
            best[nth], column[nth], cut[nth] = cost[order], SLOT, slot[picked[order]]

        split = best < np.inf
        leaf = ids[~split]
        nodes.append((leaf, 0 * leaf, (all_p / all_w)[~split], leaf, leaf))
        if not split.any():
            break
        left = total + 2 * np.arange(split.sum())
        total += 2 * len(left)
        ids, by, at = ids[split], column[split], cut[split]
        gains.append((np.where(by == SLOT, SLOT + at, by), (impurity(all_p, all_w) - best)[split]))
        for f in np.unique(by[by < SLOT]):
            own = by == f
            nodes.append((ids[own], by[own], edges[f][at[own]], left[own], left[own] + 1))
        own = by == SLOT
        more = total + np.arange(own.sum())
        total += len(more)
        nodes.append((ids[own], by[own], at[own] - 1, left[own], more))
        nodes.append((more, by[own], at[own], left[own] + 1, left[own]))
        ids = np.column_stack([left, left + 1]).ravel()

        child = 2 * (np.cumsum(split) - 1)
        whole = np.flatnonzero((split & (column == SLOT))[node])
        runs = np.flatnonzero((split & (column < SLOT))[node])
        at, which = rows_of(runs)
        of, own = node[runs], row.take(at)
        code = codes.ravel().take((column[of] * len(row)).take(which) + own)
        key = 2 * which + (code > cut[of].take(which))
        parts = np.array([np.bincount(key, v.take(own), 2 * len(runs)) for v in sums])
        row[at] = own.take(np.argsort(key, kind="stable"))
        begin = np.repeat(start[runs], 2)
        begin[1::2] += parts[3, ::2].astype(np.int64)
        halves = (np.repeat(child[node[runs]], 2) + np.tile([0, 1], len(runs)), np.repeat(slot[runs], 2), begin)
        node = np.append(child[node[whole]] + (slot[whole] == cut[node[whole]]), halves[0])
        slot, start = np.append(slot[whole], halves[1]), np.append(start[whole], halves[2])
        run = np.concatenate([run[:, whole], parts], axis=1)
        order = np.argsort(node, kind="stable")
        order = order[run[3].take(order) > 0]
        node, slot, start, run = node.take(order), slot.take(order), start.take(order), run.take(order, axis=1)
    at, feature, threshold, *children = (np.concatenate(c) for c in zip(*nodes))
    order = np.argsort(at)
    position, gain = (np.concatenate(c) for c in zip(*gains)) if gains else (np.zeros(0, int), np.zeros(0))
    position, which = np.unique(position, return_inverse=True)
    gain = np.bincount(which, gain, len(position))
    return (feature[order].astype(np.int8), threshold[order].astype(np.float32),
            np.column_stack(children)[order].ravel().astype(np.int32), position, gain / max(gain.sum(), 1e-300))


def packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many rows in one value, as every row goes to many tasks."""
    for batch in batches:
        for part, own in batch.to_pandas().groupby("part"):
            columns = own[list(ROW_TYPE.names)].to_records(index=False, column_dtypes=dict(ROW_TYPE.descr))
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "rows": [columns.tobytes()]})


def grow_trees(rows: np.ndarray, trees: range, weights: dict, share: float,
               params: ForestParams) -> Iterator[tuple]:
    """The given trees of every fold's forest, each on the rows outside the fold."""
    rows = rows[np.lexsort((rows["task_id"], rows["slot"]))]
    slot, late = rows["slot"].astype(np.int32), rows[LABEL].astype(np.int64)
    values, place = zip(*(np.unique(rows[c], return_inverse=True) for c in BASE_FEATURES))
    for fold, by_class in weights.items():
        fit = np.flatnonzero(rows["fold"] != fold)
        if not len(fit):
            continue
        codes, edges = np.empty((SLOT, len(fit)), np.uint8), []
        for f, v in enumerate(values):
            own = place[f][fit]
            edges.append(bin_edges(v, params.max_bins, np.bincount(own, minlength=len(v))))
            codes[f] = np.searchsorted(edges[f], v)[own]
        weight = np.where(late[fit] == 1, by_class.get(1, 0.0), by_class.get(0, 0.0))
        for tree in trees:
            grown = grow_tree(codes, slot[fit], late[fit], weight, edges, share, params,
                              np.random.default_rng([params.seed, fold + 1, tree]))
            yield (fold, tree, *(a.tobytes() for a in grown[:3]), *grown[3:])


def fit_forests(train: DataFrame, folds: list, params: ForestParams, at_once: int | None = None) -> list:
    """One forest for each of ``folds``, fitted on the other rows with balanced class weights.

    With ``at_once``, a job has about so many tasks.  Short jobs that run beside then get their turn
    between these; Spark would keep them waiting for the last task of a single long job.
    """
    ensure_checkpoint_dir(train.sparkSession)
    fold = F.col("fold") if "fold" in train.columns else F.lit(0)
    rows = train.select("task_id", F.coalesce(fold, F.lit(0)).cast("int").alias("fold"), LABEL,
                        F.coalesce("slot", F.lit(-1)).cast("int").alias("slot"),
                        *[F.col(c).cast("float") for c in BASE_FEATURES])
    counts = rows.groupBy("fold", LABEL).agg(F.count("*").alias("n"), F.max("slot").alias("slot")).collect()
    weights = {}
    for k in folds:
        n = {c: sum(r["n"] for r in counts if r["fold"] != k and r[LABEL] == c) for c in (0, 1)}
        weights[k] = {c: sum(n.values()) / m / sum(map(bool, n.values())) for c, m in n.items() if m}
    parts = min(params.num_trees, math.ceil(sum(r["n"] for r in counts) / params.shard_rows) or 1)
    tasks = min(params.num_trees, max(params.tasks, parts))
    size = SLOT + max((r["slot"] for r in counts), default=-1) + 1
    share = math.ceil(math.sqrt(size)) / size

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for task, packed in zip(*(batch.column(c).to_pylist() for c in ("task", "rows"))):
                held.setdefault(task, []).append(np.frombuffer(packed, ROW_TYPE))
        for task in sorted(held):
            own = np.concatenate(held.pop(task))
            for row in grow_trees(own, range(task, params.num_trees, tasks), weights, share, params):
                yield pa.RecordBatch.from_pydict(dict(zip(schema.names, ([v] for v in row))), schema)

    schema = pa.schema([("fold", pa.int32()), ("tree", pa.int32()), ("feature", pa.binary()),
                        ("threshold", pa.binary()), ("child", pa.binary()),
                        ("position", pa.list_(pa.int32())), ("importance", pa.list_(pa.float64()))])
    part = F.pmod(F.xxhash64(F.lit(params.seed), "task_id"), F.lit(parts)).cast("int")
    packed = rows.withColumn("part", part).mapInArrow(packed_rows, "part int, rows binary")
    jobs = math.ceil(tasks / (at_once or tasks))
    if jobs > 1:
        packed = packed.checkpoint()
    dealt = packed.select("rows", F.explode(F.sequence("part", F.lit(tasks - 1), F.lit(parts))).alias("task"))
    trees = reduce(DataFrame.union, [
        dealt.filter(F.col("task") % jobs == job)
        .repartitionById(math.ceil(tasks / jobs), F.floor(F.col("task") / jobs).cast("int"))
        .mapInArrow(grow, TREE_SCHEMA).checkpoint() for job in range(jobs)])
    return [Forest(trees.filter(F.col("fold") == k)) for k in folds]


def fit_forest(train: DataFrame, params: ForestParams) -> Forest:
    """Forest on all of ``train``."""
    return fit_forests(train, [NO_FOLD], params)[0]


# Scoring ---------------------------------------------------------------------------------

@dataclass
class Forest:
    """Grown trees, one row each."""

    trees: DataFrame

    @cached_property
    def nodes(self) -> list:
        """Every tree's nodes, ready for ``late_probability``."""
        return [scoring_nodes(*(np.frombuffer(v, t) for v, t in zip(r, (np.int8, np.float32, np.int32))))
                for r in self.trees.orderBy("tree").select("feature", "threshold", "child").collect()]

    def importances(self) -> dict:
        """Impurity importance by position in the feature layout, averaged over the trees."""
        pairs = F.explode(F.arrays_zip("position", "importance")).alias("p")
        total = self.trees.select(pairs).groupBy("p.position").agg(F.sum("p.importance").alias("v"))
        return {r["position"]: r["v"] / len(self.nodes) for r in total.collect()}


def scoring_nodes(feature: np.ndarray, threshold: np.ndarray, child: np.ndarray) -> tuple:
    """The tree with the slots that it names, and its short form for rows with any other slot."""
    by_slot = feature == SLOT
    onward = np.where(by_slot, child[::2], np.arange(len(feature), dtype=np.int32))
    while by_slot[onward].any() and (onward[onward] != onward).any():
        onward = onward[onward]
    return feature, threshold, child, onward[child], onward[0], np.unique(threshold[by_slot])


def leaf_values(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, child: np.ndarray,
                root: int, rows: np.ndarray | None = None) -> np.ndarray:
    """The leaf's probability for each row of ``x``, or for those that ``rows`` names."""
    rows = np.arange(len(x)) if rows is None else rows
    if child[2 * root] == root:
        return np.full(len(rows), threshold[root], float)
    feature, child = feature.astype(np.intp), child.astype(np.intp)  # as ``take`` reads them
    flat, at, values = x.ravel(), rows * x.shape[1], np.empty(len(rows))
    place, node = np.arange(len(rows)), np.full(len(rows), root)
    while len(place):
        for _ in range(2):
            node = child.take(2 * node + (flat.take(at + feature.take(node)) > threshold.take(node)))
        inner = child.take(2 * node) != node
        ended = np.flatnonzero(~inner)
        if len(ended):
            values[place.take(ended)] = threshold.take(node.take(ended))
            onward = np.flatnonzero(inner)
            place, node, at = place.take(onward), node.take(onward), at.take(onward)
    return values


def late_probability(trees: list, x: np.ndarray) -> np.ndarray:
    """Mean leaf probability of the trees for each row of ``x``."""
    total = np.zeros(len(x))
    order = np.argsort(x[:, SLOT], kind="stable")
    x = x[order]
    slot = x[:, SLOT].copy()
    for feature, threshold, child, short, root, slots in trees:
        first, last = (np.searchsorted(slot, slots, side) for side in ("left", "right"))
        size = last - first
        named = np.repeat(last - size.cumsum(), size) + np.arange(size.sum())
        if short[2 * root] == root:
            values = np.full(len(x), threshold[root], float)
        else:
            other = np.ones(len(x), bool)
            other[named] = False
            other = np.flatnonzero(other)
            values = np.empty(len(x))
            values[other] = leaf_values(x, feature, threshold, short, root, other)
        values[named] = leaf_values(x, feature, threshold, child, 0, named)
        total += values
    out = np.empty(len(x))
    out[order] = total / len(trees)
    return out


def scored_columns() -> list:
    """The base columns and ``slot``, as the trees read them."""
    return [*[F.col(c).cast("float") for c in BASE_FEATURES], F.coalesce("slot", F.lit(-1)).cast("float")]


def joined_batches(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[np.ndarray]:
    """Rows of several batches at once; walking down a tree costs little more for many rows than for few."""
    held = []
    for columns in batches:
        held.append(np.column_stack([c.to_numpy(np.float32) for c in columns]))
        if sum(map(len, held)) >= SCORED_ROWS:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def probabilities(spark: SparkSession, forests: list) -> Column:
    """Late probability by each forest, as an array, from the base columns and ``slot``."""
    shared = spark.sparkContext.broadcast([f.nodes for f in forests])

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for x in joined_batches(batches):
            yield pd.Series(list(np.column_stack([late_probability(trees, x) for trees in shared.value])))

    return score(*scored_columns())


def held_out_probability(spark: SparkSession, forests: list) -> Column:
    """Late probability by the one forest that was fitted without the row's ``fold``."""
    shared = spark.sparkContext.broadcast([f.nodes for f in forests])

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for x in joined_batches(batches):
            fold, x, out = x[:, -1], x[:, :-1], np.empty(len(x))
            for k in np.unique(fold):
                out[fold == k] = late_probability(shared.value[int(k)], x[fold == k])
            yield pd.Series(out)

    return score(*scored_columns(), F.col("fold").cast("float"))


def _fit_sigmoid(scored: DataFrame, p: Column) -> tuple[float, float]:
    """Platt scaling of score ``p`` on ``scored`` rows: returns (a, b)."""
    counts = {r[LABEL]: r["n"] for r in scored.groupBy(LABEL).agg(F.count("*").alias("n"))
              .collect()}
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    if not n_pos + n_neg:
        raise CalibrationError("a calibration fold holds no rows")
    t_pos, t_neg = (n_pos + 1.0) / (n_pos + 2.0), 1.0 / (n_neg + 2.0)
    target = F.when(F.col(LABEL) == 1, F.lit(t_pos)).otherwise(F.lit(t_neg))
    base = scored.select(F.array(p.cast("double")).alias("_x"), target.alias("_t"))
    rows = (base.select(array_to_vector("_x").alias("x"), F.lit(1.0).alias("y"),
                        F.col("_t").alias("w"))
            .unionByName(base.select(array_to_vector("_x").alias("x"), F.lit(0.0).alias("y"),
                                     (F.lit(1.0) - F.col("_t")).alias("w"))))
    lr = LogisticRegression(featuresCol="x", labelCol="y", weightCol="w", regParam=0.0,
                            standardization=False, maxIter=100, tol=1e-10)
    model = lr.fit(rows)
    return float(model.coefficients[0]), float(model.intercept)


@dataclass
class CalibratedForest:
    """Fold forests with their sigmoids; falls back to one plain forest."""

    forests: list
    sigmoids: list = field(default_factory=list)

    @property
    def calibrated(self) -> bool:
        return bool(self.sigmoids)

    def risk(self, df: DataFrame, out: str = "risk") -> DataFrame:
        """Adds ``out``: the mean calibrated late probability (plain forest if uncalibrated)."""
        scored = df.withColumn("_late", probabilities(df.sparkSession, self.forests))
        value = F.col("_late")[0]
        if self.calibrated:
            terms = [F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col("_late")[k] + F.lit(b))))
                     for k, (a, b) in enumerate(self.sigmoids)]
            value = sum(terms[1:], terms[0]) / F.lit(float(len(terms)))
        return scored.withColumn(out, value).drop("_late")

    def feature_importances(self) -> dict:
        """Impurity importances by position, averaged over the forests; absent ones are 0."""
        total: dict = {}
        for forest in self.forests:
            for position, value in forest.importances().items():
                total[position] = total.get(position, 0.0) + value / len(self.forests)
        return total


def fit_calibrated(train: DataFrame, folds: int, params: ForestParams) -> CalibratedForest:
    """Cross-validated Platt scaling over ``fold`` (0..folds-1) of ``train``.

    If calibration fails the plain forest on all of ``train`` is returned.
    """
    try:
        held = {r["fold"] for r in train.select("fold").distinct().collect()}
        if not held.issuperset(range(folds)):
            raise CalibrationError("a calibration fold holds no rows")
        forests = fit_forests(train, list(range(folds)), params,
                              train.sparkSession.sparkContext.defaultParallelism)
        scored = train.select("fold", LABEL, held_out_probability(train.sparkSession, forests)
                              .alias("p")).checkpoint()
        with ThreadPoolExecutor(max_workers=folds) as pool:
            return CalibratedForest(forests, list(pool.map(
                lambda k: _fit_sigmoid(scored.filter(F.col("fold") == k), F.col("p")), range(folds))))
    except CalibrationError as exc:
        log.warning("calibration failed (%s); using the plain forest", exc)
        return CalibratedForest([fit_forest(train, params)])
