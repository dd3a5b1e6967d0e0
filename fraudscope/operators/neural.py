"""Feed-forward networks trained data-parallel on Spark.

MLlib's perceptron has no row weights, dropout or validation, so the
networks are trained here by iterative parameter averaging (McDonald, Hall
and Mann 2010; McMahan et al. 2017):

* training rows are hashed into a fixed number of shards, the same for a table of any size, packed
  into blocks of single-precision numbers and cached;
* every epoch the current weights and Adam moments are broadcast, each shard
  runs mini-batch Adam over its own blocks in one ``mapInArrow`` task, and the
  shards' parameters are averaged by a Spark aggregate weighted by shard size;
* the averaged network scores the blocks of training and validation rows, and the
  metrics are one Spark aggregate; the validation PR area drives early stopping,
  which keeps the best epoch's weights.

The shards share a mini-batch, so an epoch has as many steps as on one machine. A
task works on one block at a time. The NumPy code below is the
per-task helper; Spark partitions, shuffles and aggregates the work.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, IntegerType, LongType, StringType, StructField,
                               StructType)

from .metrics import bucketed_curve, grid_areas, ratio

ADAM_B1, ADAM_B2, ADAM_EPS = 0.9, 0.999, 1e-7  # Keras's Adam defaults


# ---- the network (NumPy, runs inside tasks) --------------------------------

def layer_shapes(inputs: int, hidden: Sequence[int]) -> list[tuple[int, int]]:
    sizes = [inputs, *hidden, 1]
    return [(sizes[i], sizes[i + 1]) for i in range(len(sizes) - 1)]


def param_count(inputs: int, hidden: Sequence[int]) -> int:
    return sum(a * b + b for a, b in layer_shapes(inputs, hidden))


def init_params(inputs: int, hidden: Sequence[int], seed: int) -> np.ndarray:
    """Glorot-uniform weights and zero biases, flattened layer by layer."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in layer_shapes(inputs, hidden):
        limit = math.sqrt(6.0 / (a + b))
        parts += [rng.uniform(-limit, limit, size=a * b), np.zeros(b)]
    return np.concatenate(parts).astype(np.float64)


def unpack(flat: np.ndarray, inputs: int, hidden: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    out, at = [], 0
    for a, b in layer_shapes(inputs, hidden):
        w = flat[at:at + a * b].reshape(a, b)
        at += a * b
        out.append((w, flat[at:at + b]))
        at += b
    return out


def precision(hidden: Sequence[int]) -> type:
    """What a network computes in: hidden layers take half the time in single precision."""
    return np.float32 if hidden else np.float64


def forward(flat: np.ndarray, x: np.ndarray, hidden: Sequence[int], dropout: float = 0.0,
            rng: np.random.Generator | None = None):
    """Class-1 probabilities and each layer's input; with ``rng`` given, inverted dropout after each hidden layer."""
    layers = unpack(flat.astype(x.dtype, copy=False), x.shape[1], hidden)
    acts, h = [x], x
    for w, b in layers[:-1]:
        h = h @ w
        h += b
        np.maximum(h, 0, out=h)
        if rng is not None and dropout > 0:
            h *= rng.random(h.shape, np.float32) >= dropout
            h *= 1 / (1 - dropout)
        acts.append(h)
    w, b = layers[-1]
    z = (h @ w + b)[:, 0].astype(np.float64)
    return 1.0 / (1.0 + np.exp(-np.clip(z, -60, 60))), acts


def gradient(flat: np.ndarray, x: np.ndarray, y: np.ndarray, sw: np.ndarray,
             hidden: Sequence[int], dropout: float = 0.0, rng=None) -> np.ndarray:
    """Gradient of the batch's mean weighted binary cross-entropy."""
    p, acts = forward(flat, x, hidden, dropout, rng)
    layers = unpack(flat.astype(x.dtype, copy=False), x.shape[1], hidden)
    delta = (sw * (p - y) / x.shape[0])[:, None].astype(x.dtype)
    grads = []
    for li in range(len(layers) - 1, -1, -1):
        grads += [delta.sum(axis=0), (acts[li].T @ delta).ravel()]
        if li > 0:
            delta = delta @ layers[li][0].T
            delta *= acts[li] > 0  # neither cut off nor dropped
            if rng is not None and dropout > 0:
                delta *= 1 / (1 - dropout)
    return np.concatenate(grads[::-1]).astype(np.float64)


def adam_epoch(flat, m, v, t, x, y, sw, hidden, dropout, batch, lr, seed):
    """One pass of mini-batch Adam over a shard's rows in shuffled order."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(x.shape[0])
    for start in range(0, x.shape[0], batch):
        idx = order[start:start + batch]
        g = gradient(flat, x[idx], y[idx], sw[idx], hidden, dropout, rng)
        t += 1
        m = ADAM_B1 * m + (1 - ADAM_B1) * g
        v = ADAM_B2 * v + (1 - ADAM_B2) * g * g
        lr_t = lr * math.sqrt(1 - ADAM_B2 ** t) / (1 - ADAM_B1 ** t)
        flat = flat - lr_t * m / (np.sqrt(v) + ADAM_EPS)
    return flat, m, v, t


# ---- the fitted network as a saveable stage --------------------------------

class NetworkModel(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Scores a features vector with fixed network weights (deterministic, no dropout).

    The output is the class-1 probability as a single-precision number.
    """

    hidden = Param(Params._dummy(), "hidden", "hidden layer sizes", typeConverter=TypeConverters.toListInt)
    weights = Param(Params._dummy(), "weights", "flattened weights", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="probability", hidden=None, weights=None):
        super().__init__()
        self._setDefault(hidden=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        udf = network_udf(df.sparkSession, np.asarray(self.getOrDefault(self.weights)),
                          list(self.getOrDefault(self.hidden)))
        src = F.col(self.getInputCol())
        arr = src if dict(df.dtypes)[self.getInputCol()].startswith("array") else vector_to_array(src, "float32")
        return df.withColumn(self.getOutputCol(), udf(arr))


#: Rows scored at once, few enough for a processor's cache to hold their layers.
SCORED_AT_ONCE = 2048


def probabilities(flat: np.ndarray, x: np.ndarray, hidden: Sequence[int]) -> np.ndarray:
    """Single-precision class-1 probabilities of any number of rows."""
    x = x.astype(precision(hidden), copy=False)
    parts = [forward(flat, x[i:i + SCORED_AT_ONCE], hidden)[0] for i in range(0, len(x), SCORED_AT_ONCE)]
    return np.concatenate(parts or [np.empty(0)]).astype(np.float32)


def network_udf(spark: SparkSession, flat: np.ndarray, hidden: Sequence[int]):
    """Arrow-batched scorer with the weights sent once per executor by broadcast."""
    bc = spark.sparkContext.broadcast(np.asarray(flat, dtype=np.float64))
    hidden = list(hidden)

    def predict(features):
        if len(features) == 0:
            return pa.array([], pa.float32())
        return pa.array(probabilities(bc.value, _matrix(features), hidden))
    return F.arrow_udf(predict, FloatType())


def _matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


# ---- distributed training --------------------------------------------------

@dataclass
class NetworkSpec:
    """One network and its training budget."""

    name: str
    hidden: tuple[int, ...] = ()
    dropout: float = 0.0
    epochs: int = 20
    batch: int = 4096
    lr: float = 1e-3
    patience: int = 3
    seed: int = 42
    shards: int = 8


HISTORY_SCHEMA = StructType([StructField("model", StringType()), StructField("epoch", IntegerType())] + [
    StructField(c, DoubleType()) for c in
    ("loss", "auc_roc", "auc_pr", "precision", "recall",
     "val_loss", "val_auc_roc", "val_auc_pr", "val_precision", "val_recall")])


@dataclass
class TrainedNetwork:
    spec: NetworkSpec
    weights: np.ndarray
    best_epoch: int
    history: list[tuple]

    def stage(self, input_col: str = "features") -> NetworkModel:
        return NetworkModel(inputCol=input_col, outputCol="probability", hidden=list(self.spec.hidden),
                            weights=self.weights.tolist())


#: Mini-batches that a task draws from rows held at once.
CHUNK_BATCHES = 64

BLOCK = "x binary, y binary"


def _packed(size: int):
    """Turns (x, y) rows into blocks of at least ``size`` rows, the last one excepted."""
    def block(held: list) -> pa.RecordBatch:
        x, y = (np.concatenate(column) for column in zip(*held))
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()), pa.array([y.tobytes()], pa.binary())], ["x", "y"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if batch.num_rows:
                held.append((_matrix(batch.column(0)).astype(np.float32), batch.column(1).to_numpy(zero_copy_only=False).astype(np.float32)))
            if sum(len(y) for _, y in held) >= size:
                yield block(held)
                held = []
        if held:
            yield block(held)
    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for x, y in zip(batch.column(0), batch.column(1)):
            y = np.frombuffer(y.as_buffer(), np.float32)
            yield np.frombuffer(x.as_buffer(), np.float32).reshape(len(y), -1), y


def _shard_step(spec: NetworkSpec, state_bc, epoch: int, weights: tuple[float, float]):
    hidden, dropout, batch, lr = list(spec.hidden), spec.dropout, max(1, spec.batch // spec.shards), spec.lr
    w0, w1 = weights
    seed = spec.seed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        state, shard, n = state_bc.value, TaskContext.get().partitionId(), 0
        for x, y in _unpacked(batches):
            state = adam_epoch(*state, x.astype(precision(hidden)), y.astype(np.float64), np.where(y == 1, w1, w0), hidden,
                               dropout, batch, lr, [seed, epoch, shard, n])
            n += len(y)
        if not n:
            return
        flat, m, v, t = state
        slots = np.concatenate([np.arange(3 * flat.size), [-1, -2]]).astype(np.int64)
        values = np.concatenate([flat * n, m * n, v * n, [n, t * n]])
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(values)], ["slot", "value"])
    return run


def _scored(blocks: DataFrame, flat_bc, hidden: Sequence[int], split: str) -> DataFrame:
    """``split``, ``label`` and ``probability`` of every row in the blocks."""
    hidden = list(hidden)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y in _unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array(y), pa.array(probabilities(flat_bc.value[0], x, hidden))], ["label", "probability"])
    return blocks.mapInArrow(run, "label float, probability float").select(F.lit(split).alias("split"), "label", "probability")


def _average(parts: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Size-weighted mean of every shard's parameters, as one Spark aggregate."""
    rows = parts.groupBy("slot").agg(F.sum("value").alias("value")).collect()
    vals = {int(r["slot"]): float(r["value"]) for r in rows}
    n = vals[-1]
    arr = np.array([vals[i] for i in range(3 * k)]) / n
    return arr[:k], arr[k:2 * k], arr[2 * k:], int(round(vals[-2] / n))


def epoch_metrics(scored: DataFrame, weights: tuple[float, float]) -> dict[str, dict[str, float]]:
    """Loss, 200-threshold areas, precision and recall per split, as Spark aggregates.

    Training loss carries the class weights; validation loss does not.
    """
    w0, w1 = weights
    p = F.least(F.greatest(F.col("probability").cast("double"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("label").cast("double")
    ce = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    sw = F.when(F.col("split") == "train", F.when(y == 1, F.lit(w1)).otherwise(F.lit(w0))).otherwise(F.lit(1.0))
    pred = F.col("probability") >= 0.5
    pos = y == 1
    sums = {"scored_rows": F.lit(1), "total_loss": ce * sw, "hits": (pred & pos).cast("int"), "false_alarms": (pred & ~pos).cast("int"),
            "missed": (~pred & pos).cast("int")}
    curve = bucketed_curve(scored, ["split"], sums=sums)
    hits = F.col("hits")
    found = grid_areas(curve, ["split", *sums]).select(
        "split", "bucketed_auc_roc", "bucketed_auc_pr", (F.col("total_loss") / F.col("scored_rows")).alias("loss"),
        ratio(hits, hits + F.col("false_alarms"), 0.0).alias("precision"),
        ratio(hits, hits + F.col("missed"), 0.0).alias("recall"))
    return {r["split"]: r.asDict() for r in found.collect()}


def train_network(rows: DataFrame, spec: NetworkSpec, weights: tuple[float, float],
                  features: str = "x", label: str = "y", key: str = "trans_num",
                  split_col: str = "split") -> TrainedNetwork:
    """Train one network on 'train' rows, stopping early on 'validation' rows.

    ``rows`` holds ``features`` (array<float>), ``label`` and ``split``.
    ``weights`` = (w0, w1) apply to the training loss only. Each network has
    its own stopping state.
    """
    spark = rows.sparkSession
    base = rows.select(F.col(key), F.col(features).alias("x"), F.col(label).cast("double").alias("y"),
                       F.col(split_col).alias("split"))
    train = base.filter(F.col("split") == "train")
    n_train = train.count()
    if n_train == 0:
        raise ValueError("no training rows")
    place = F.xxhash64(F.lit(f"shard:{spec.seed}"), F.col(key))
    pack = _packed(CHUNK_BATCHES * max(1, spec.batch // spec.shards))
    sharded = (train.repartition(spec.shards, place).sortWithinPartitions(place).select("x", "y")
               .mapInArrow(pack, BLOCK).persist(StorageLevel.MEMORY_AND_DISK))
    held = (base.filter(F.col("split") == "validation").select("x", "y")
            .mapInArrow(pack, BLOCK).persist(StorageLevel.MEMORY_AND_DISK))
    inputs = len(train.select("x").first()["x"])
    k = param_count(inputs, spec.hidden)
    flat = init_params(inputs, spec.hidden, spec.seed)
    m, v, t = np.zeros(k), np.zeros(k), 0
    best, best_w, best_epoch, wait = None, flat.copy(), 0, 0
    history = []
    out_schema = StructType([StructField("slot", LongType()), StructField("value", DoubleType())])
    try:
        for epoch in range(1, spec.epochs + 1):
            state = spark.sparkContext.broadcast((flat, m, v, t))
            parts = sharded.mapInArrow(_shard_step(spec, state, epoch, weights), out_schema)
            flat, m, v, t = _average(parts, k)
            state.unpersist()
            state = spark.sparkContext.broadcast((flat,))
            scored = [_scored(blocks, state, spec.hidden, split) for split, blocks in (("train", sharded), ("validation", held))]
            met = epoch_metrics(scored[0].unionByName(scored[1]), weights)
            state.unpersist()
            tr, va = met.get("train", {}), met.get("validation", {})
            val_pr = va.get("bucketed_auc_pr")
            history.append((spec.name, epoch, tr.get("loss"), tr.get("bucketed_auc_roc"), tr.get("bucketed_auc_pr"),
                            tr.get("precision"), tr.get("recall"), va.get("loss"), va.get("bucketed_auc_roc"),
                            val_pr, va.get("precision"), va.get("recall")))
            valid = val_pr is not None and not math.isnan(val_pr)
            if epoch == 1:
                best = val_pr if valid else None
                best_w, best_epoch, wait = flat.copy(), epoch, 0
            elif valid and (best is None or val_pr > best):
                best, best_w, best_epoch, wait = val_pr, flat.copy(), epoch, 0
            else:
                wait += 1
                if wait >= spec.patience:
                    break
    finally:
        sharded.unpersist()
        held.unpersist()
    return TrainedNetwork(spec, best_w, best_epoch, history)


def history_frame(spark: SparkSession, nets: Sequence[TrainedNetwork]) -> DataFrame:
    rows = [tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in h)
            for net in nets for h in net.history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def score_network(net: TrainedNetwork, df: DataFrame, features: str = "x", threshold: float = 0.5) -> DataFrame:
    """Add the network's ``probability`` (float) and ``prediction`` (probability >= 0.5)."""
    udf = network_udf(df.sparkSession, net.weights, net.spec.hidden)
    out = df.withColumn("probability", udf(F.col(features)))
    return out.withColumn("prediction", (F.col("probability") >= F.lit(threshold)).cast("int"))


def weights_json(net: TrainedNetwork) -> str:
    return json.dumps({"hidden": list(net.spec.hidden), "weights": net.weights.tolist()})


# The per-task helpers above run inside executors; ship them with each task by
# value so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
