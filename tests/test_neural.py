"""Networks trained by several shards at once, on made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fraudscope.operators import neural


def test_shards_learn_together(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = (x @ [2.0, -1.0, 0.5] > 1).astype(float)
    rows = spark.createDataFrame([(str(i), v.tolist(), float(t), "validation" if i % 5 == 0 else "train") for i, (v, t) in enumerate(zip(x, y))],
                                 "trans_num string, x array<float>, y double, split string")
    spec = neural.NetworkSpec("unit", epochs=6, batch=64, lr=0.02, shards=4)
    nets = [neural.train_network(rows.repartition(parts), spec, (1.0, 1.0)) for parts in (2, 5)]
    assert np.allclose(nets[0].weights, nets[1].weights)  # however the input was divided
    scored = neural.score_network(nets[0], rows.where("split = 'validation'"))
    assert scored.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0] > 0.93


def test_metrics_of_an_epoch_are_those_of_its_rows(spark):
    rng = np.random.default_rng(2)
    p, y = rng.random(500).astype(np.float32), (rng.random(500) < 0.3).astype(float)
    scored = spark.createDataFrame([("train", float(a), float(b)) for a, b in zip(p, y)], "split string, probability float, label double")
    found, hit = neural.epoch_metrics(scored, (0.5, 2.0))["train"], p >= 0.5
    loss = -np.where(y == 1, 2 * np.log(p.astype(float)), 0.5 * np.log(1 - p.astype(float)))
    assert np.isclose(found["loss"], loss.mean())
    assert np.isclose(found["precision"], y[hit].mean()) and np.isclose(found["recall"], hit[y == 1].mean())


def test_gradient_is_that_of_the_loss():
    rng = np.random.default_rng(3)
    x, y, sw, flat = rng.normal(size=(50, 3)), rng.integers(0, 2, 50).astype(float), rng.random(50), neural.init_params(3, (4, 2), 1)

    def loss(weights):
        p = neural.forward(weights, x, (4, 2))[0]
        return (sw * -(y * np.log(p) + (1 - y) * np.log(1 - p))).mean()
    steps = np.eye(len(flat)) * 1e-6
    wanted = [(loss(flat + s) - loss(flat - s)) / 2e-6 for s in steps]
    assert np.allclose(neural.gradient(flat, x, y, sw, (4, 2)), wanted, atol=1e-7)


def test_blocks_give_back_their_rows():
    x, y = np.arange(21, dtype=np.float32).reshape(7, 3), np.array([0, 1, 0, 0, 1, 1, 0], np.float32)
    rows = pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float32())), pa.array(y)], ["x", "y"])
    blocks = list(neural._packed(3)(iter([rows[:2], rows[2:5], rows[5:]])))
    back = list(neural._unpacked(iter(blocks)))
    assert [len(b) for _, b in back] == [5, 2]
    assert np.array_equal(np.concatenate([a for a, _ in back]), x) and np.array_equal(np.concatenate([b for _, b in back]), y)
