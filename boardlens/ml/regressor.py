"""Neural effort regressor trained data-parallel on Spark.

Spark ML has no neural regressor, so this module provides one: a fully
connected network (hidden layers of 64 and 32 rectified units, linear
output, squared loss with a small L2 penalty, adaptive-moment steps).

Training is federated averaging (McMahan et al., 2017): every round the
current weights and optimiser moments are broadcast, each partition of the
(checkpointed) training rows runs mini-batch Adam over its own rows inside a
``mapInArrow`` task, and the updated weights are averaged by row count, each
stretch of them in a task of its own, so only one model's worth of numbers
reaches the driver per round.  Rounds stop on a training-loss plateau (no improvement above ``tol``
for ``patience`` rounds) or after ``max_passes`` passes over the data.

The assignee one-hot enters the first layer as an embedding lookup: the
product of a one-hot row with the first weight matrix *is* the row of that
matrix, so the network is the same as the dense one without ever
materialising the one-hot columns.  Scoring is a vectorised pandas UDF.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardlens.operators.encoding import BASE_FEATURES
from boardlens.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# A stretch of a part's weights and moments, single precision.
_RESULT_SCHEMA = pa.schema([("stretch", pa.int32()), ("n", pa.int64()), ("loss", pa.float64()),
                            ("steps", pa.float64()), ("numbers", pa.binary())])
_RESULT_COLUMNS = "stretch int, n long, loss double, steps double, numbers binary"


@dataclass(frozen=True)
class RegressorParams:
    hidden: tuple = (64, 32)
    learning_rate: float = 0.001
    batch_size: int = 200
    alpha: float = 0.0001
    max_passes: int = 2000
    local_passes: int = 50  # between two averages, at most
    local_steps: int = 1000  # large parts make fewer passes: about so many steps
    tol: float = 1e-4
    patience: int = 3
    shards: int = 8  # parts trained side by side, at least
    shard_rows: int = 200_000  # about the most rows of a part, which a task holds in memory
    seed: int = 42


def _init_weights(n_base: int, n_slots: int, hidden: tuple, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    sizes = [n_base + n_slots, *hidden, 1]
    w = {}
    for i in range(len(sizes) - 1):
        bound = np.sqrt(6.0 / (sizes[i] + sizes[i + 1]))
        mat = rng.uniform(-bound, bound, (sizes[i], sizes[i + 1]))
        if i == 0:
            w["W0"], w["E0"] = mat[:n_base].copy(), mat[n_base:].copy()
        else:
            w[f"W{i}"] = mat
        w[f"b{i}"] = rng.uniform(-bound, bound, sizes[i + 1])
    return w


def _n_layers(w: dict) -> int:
    return sum(1 for k in w if k.startswith("b"))


def _forward(w: dict, x: np.ndarray, slot: np.ndarray):
    """Activations of every layer; slot -1 means no one-hot entry."""
    z = x @ w["W0"] + w["b0"]
    has = slot >= 0
    if w["E0"].shape[0] and has.any():
        z[has] += w["E0"][slot[has]]
    acts = [np.maximum(z, 0.0)]
    for i in range(1, _n_layers(w)):
        z = acts[-1] @ w[f"W{i}"] + w[f"b{i}"]
        acts.append(np.maximum(z, 0.0) if i < _n_layers(w) - 1 else z)
    return acts


def _gradients(w: dict, x, slot, y, alpha: float) -> dict:
    acts = _forward(w, x, slot)
    n = len(y)
    layers = _n_layers(w)
    delta = (acts[-1][:, 0] - y)[:, None] / n
    g = {}
    for i in range(layers - 1, 0, -1):
        g[f"W{i}"] = acts[i - 1].T @ delta + alpha * w[f"W{i}"] / n
        g[f"b{i}"] = delta.sum(axis=0)
        delta = (delta @ w[f"W{i}"].T) * (acts[i - 1] > 0)
    g["W0"] = x.T @ delta + alpha * w["W0"] / n
    g["b0"] = delta.sum(axis=0)
    # Only the slots of these rows move; ``slots`` names them.
    has = (slot >= 0) & (w["E0"].shape[0] > 0)
    order = np.flatnonzero(has)[np.argsort(slot[has])]
    first = np.flatnonzero(np.diff(slot[order], prepend=-1))
    g["slots"] = slot[order][first]
    g["E0"] = alpha * w["E0"][g["slots"]] / n
    if len(first):
        g["E0"] += np.add.reduceat(delta[order], first, axis=0)
    return g


def _standardize(x: np.ndarray, state: dict) -> np.ndarray:
    return (x - state["x_mean"]) / state["x_scale"]


def _side_by_side(arrays: dict, names: list) -> np.ndarray:
    """All numbers of the named arrays in one, which a step moves at once; the arrays become its parts."""
    joined = np.concatenate([arrays[k].ravel() for k in names])
    for k, part in zip(names, np.split(joined, np.cumsum([arrays[k].size for k in names])[:-1])):
        arrays[k] = part.reshape(arrays[k].shape)
    return joined


def _train_partition(batches, state: dict, params: RegressorParams, round_no: int):
    xs, ss, ys = [], [], []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        names = batch.schema.names

        def column(name, dtype, batch=batch, names=names):
            return batch.column(names.index(name)).to_numpy(zero_copy_only=False).astype(dtype)

        xs.append(np.column_stack([column(c, float) for c in BASE_FEATURES]))
        ss.append(column("_slot", np.int64))
        ys.append(column("_y", float))
    if not xs:
        return
    x = _standardize(np.vstack(xs), state).astype(np.float32)
    slot = np.concatenate(ss)
    y = ((np.concatenate(ys) - state["y_mean"]) / state["y_scale"]).astype(np.float32)
    w, m, v2 = ({k: a.copy() for k, a in state[part].items()} for part in ("weights", "m", "v"))
    names = [k for k in w if k != "E0"]
    dense, embedding = [_side_by_side(part, names) for part in (w, m, v2)], [part["E0"] for part in (w, m, v2)]
    t = state["t"]
    loss = float(np.mean((_forward(w, x, slot)[-1][:, 0] - y) ** 2, dtype=float)) / 2.0
    part = TaskContext.get().partitionId() if TaskContext.get() else 0
    rng = np.random.default_rng([params.seed, round_no, part])
    b1, b2, eps, lr = 0.9, 0.999, 1e-8, params.learning_rate
    for _ in range(params.local_passes):
        order = rng.permutation(len(y))
        for start in range(0, len(y), params.batch_size):
            idx = order[start:start + params.batch_size]
            g = _gradients(w, x.take(idx, axis=0), slot.take(idx), y.take(idx), params.alpha)
            t += 1
            step = lr * math.sqrt(1 - b2 ** t) / (1 - b1 ** t)
            joined = np.concatenate([g[k].ravel() for k in names])
            for (weights, m1, m2), at, grad in ((dense, slice(None), joined), (embedding, g["slots"], g["E0"])):
                first = b1 * m1[at] + (1 - b1) * grad
                second = b2 * m2[at] + (1 - b2) * grad ** 2
                m1[at], m2[at] = first, second
                weights[at] -= step * first / (np.sqrt(second) + eps)
    numbers = np.concatenate([a.ravel() for part in (w, m, v2) for a in part.values()])
    for i, stretch in enumerate(np.array_split(numbers, params.shards)):
        yield pa.RecordBatch.from_pydict({"stretch": [i], "n": [len(y)], "loss": [loss], "steps": [t],
                                          "numbers": [stretch.tobytes()]}, _RESULT_SCHEMA)


def _average(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means of one stretch over all parts, weighted by their rows."""
    total, sums, numbers, stretch = 0, np.zeros(2), 0.0, None
    for batch in parts:
        for row in batch.to_pylist():
            stretch, n = row["stretch"], row["n"]
            total += n
            sums += n * np.array([row["loss"], row["steps"]])
            numbers = numbers + n * np.frombuffer(row["numbers"], np.float32).astype(float)
    loss, steps = sums / total
    yield pa.RecordBatch.from_pydict({
        "stretch": [stretch], "n": [total], "loss": [loss], "steps": [steps],
        "numbers": [(numbers / total).astype(np.float32).tobytes()]}, _RESULT_SCHEMA)


def _shaped(numbers: np.ndarray, like: dict) -> list:
    """The weights and both moments from their numbers in a row."""
    ends = np.cumsum([a.size for a in like.values()] * 3)[:-1]
    arrays = iter(np.split(numbers, ends))
    return [{k: next(arrays).reshape(a.shape) for k, a in like.items()} for _ in range(3)]


@dataclass
class EffortRegressor:
    """Fitted network, input scaling and target scaling."""

    weights: dict
    x_mean: np.ndarray
    x_scale: np.ndarray
    y_mean: float
    y_scale: float
    rounds: int = 0

    def predict_column(self, spark: SparkSession) -> Column:
        """A vectorised column expression over the base columns and ``slot``."""
        payload = spark.sparkContext.broadcast({
            "weights": self.weights, "x_mean": self.x_mean, "x_scale": self.x_scale,
            "y_mean": self.y_mean, "y_scale": self.y_scale})

        @F.pandas_udf(T.DoubleType())
        def predict(*cols: pd.Series) -> pd.Series:
            state = payload.value
            x = np.column_stack([c.to_numpy(dtype=float) for c in cols[:-1]])
            slot = cols[-1].fillna(-1).to_numpy(dtype=np.int64)
            out = _forward(state["weights"], (x - state["x_mean"]) / state["x_scale"], slot)[-1]
            return pd.Series(out[:, 0] * state["y_scale"] + state["y_mean"])

        return predict(*[F.col(c) for c in BASE_FEATURES], F.col("slot").cast("long"))

    def predict(self, spark: SparkSession, df: DataFrame, out: str = "effort_days") -> DataFrame:
        return df.withColumn(out, self.predict_column(spark))

    # Persistence: one row per array, written and read through Spark.
    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(f"w_{k}", list(v.shape), v.ravel().tolist()) for k, v in self.weights.items()]
        rows += [("x_mean", [len(self.x_mean)], self.x_mean.tolist()),
                 ("x_scale", [len(self.x_scale)], self.x_scale.tolist()),
                 ("y", [2], [float(self.y_mean), float(self.y_scale)])]
        spark.createDataFrame(rows, "name string, shape array<int>, values array<double>") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffortRegressor":
        arrays = {r["name"]: np.asarray(r["values"], dtype=float).reshape(r["shape"])
                  for r in spark.read.parquet(path).collect()}
        weights = {k[2:]: v for k, v in arrays.items() if k.startswith("w_")}
        return cls(weights, arrays["x_mean"], arrays["x_scale"], float(arrays["y"][0]),
                   float(arrays["y"][1]))


def fit_effort_regressor(spark: SparkSession, train: DataFrame, n_slots: int,
                         params: RegressorParams = RegressorParams(),
                         target: str = "cycle_days") -> EffortRegressor:
    """Fit on rows holding ``task_id``, the base columns, ``slot`` and ``target``.

    Rows are dealt to shards by their task id, so the fit does not depend on how the input
    is partitioned.  The number of shards follows the number of rows, so a task's memory does
    not.  The training rows are checkpointed once so that every round reads the same,
    lineage-free data, also after an executor is lost.
    """
    data = train.select("task_id", *[F.col(c).cast("double") for c in BASE_FEATURES],
                        F.coalesce(F.col("slot"), F.lit(-1)).cast("long").alias("_slot"),
                        F.col(target).cast("double").alias("_y"))
    ensure_checkpoint_dir(spark)
    n_rows = data.count()
    shards = max(params.shards, -(-n_rows // params.shard_rows))
    steps = max(1, n_rows // shards // params.batch_size)  # of a pass
    params = replace(params, local_passes=min(params.local_passes, -(-params.local_steps // steps)))
    data = data.repartition(shards, "task_id").sortWithinPartitions("task_id")
    data = data.drop("task_id").checkpoint(eager=True)
    stats = data.agg(*[F.avg(c).alias(f"m_{c}") for c in BASE_FEATURES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in BASE_FEATURES],
                     F.avg("_y").alias("my"), F.stddev_pop("_y").alias("sy")).first()
    x_mean = np.array([stats[f"m_{c}"] or 0.0 for c in BASE_FEATURES])
    x_scale = np.array([stats[f"s_{c}"] or 0.0 for c in BASE_FEATURES])
    x_scale[x_scale == 0] = 1.0
    y_mean, y_scale = float(stats["my"] or 0.0), float(stats["sy"] or 0.0) or 1.0
    weights = {k: a.astype(np.float32) for k, a in _init_weights(
        len(BASE_FEATURES), n_slots, tuple(params.hidden), params.seed).items()}
    m = {k: np.zeros_like(v) for k, v in weights.items()}
    v = {k: np.zeros_like(a) for k, a in weights.items()}
    t = 0.0
    best, stale, rounds = np.inf, 0, 0
    max_rounds = max(1, params.max_passes // params.local_passes)
    for rounds in range(1, max_rounds + 1):
        state = spark.sparkContext.broadcast({
            "weights": weights, "m": m, "v": v, "t": t, "x_mean": x_mean, "x_scale": x_scale,
            "y_mean": y_mean, "y_scale": y_scale})

        def run(batches, state=state, round_no=rounds):
            return _train_partition(batches, state.value, params, round_no)

        means = (data.mapInArrow(run, _RESULT_COLUMNS).groupBy("stretch")
                 .applyInArrow(_average, _RESULT_COLUMNS).collect())
        state.unpersist()
        means.sort(key=lambda r: r["stretch"])
        weights, m, v = _shaped(np.concatenate([np.frombuffer(r["numbers"], np.float32) for r in means]),
                                weights)
        t, loss = means[0]["steps"], means[0]["loss"]
        if loss > best - params.tol:
            stale += 1
        else:
            stale = 0
        best = min(best, loss)
        if stale >= params.patience:
            break
    log.info("effort regressor: %d rounds, training loss %.5f", rounds, best)
    weights = {k: a.astype(float) for k, a in weights.items()}
    return EffortRegressor(weights, x_mean, x_scale, y_mean, y_scale, rounds)
