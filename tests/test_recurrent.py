"""The recurrent network: its gradients, and training on made-up series."""

import datetime as dt
import tracemalloc

import numpy as np
import pytest

from lanewise.operators import recurrent


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(3)
    weights = recurrent.initial_weights() + rng.normal(0, 0.05, len(recurrent.initial_weights()))
    windows, labels = rng.normal(size=(5, 6)), rng.normal(size=5)
    _, gradient = recurrent.loss_gradient(weights, windows, labels)
    layers = np.split(np.arange(len(weights)), np.cumsum([a * b for a, b in recurrent.SHAPES])[:-1])
    for i in np.concatenate([rng.choice(layer, 15) for layer in layers]):
        step = np.zeros_like(weights)
        step[i] = 1e-5
        high, low = (recurrent.loss_gradient(weights + s, windows, labels)[0] for s in (step, -step))
        assert gradient[i] == pytest.approx((high - low) / 2e-5, abs=1e-7)


def test_forecasts_of_many_windows_take_little_memory():
    many = np.random.default_rng(5).normal(size=(20_001, 6))
    weights = recurrent.initial_weights()
    tracemalloc.start()
    found = recurrent.forecast(weights, many)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert found[[0, 9_999, 20_000]] == pytest.approx(recurrent.forecast(weights, many[[0, 9_999, 20_000]]), abs=1e-12)


def windows(spark, n, seed):
    """Speeds that jump around a level of their own, so their mean forecasts better than the last one."""
    rng = np.random.default_rng(seed)
    speeds = rng.uniform(30, 70, (n, 1)) + rng.normal(0, 4, (n, 7))
    start = dt.datetime(2023, 11, 1)
    rows = [(i, start, s[:6].tolist(), float(s[6])) for i, s in enumerate(speeds)]
    return spark.createDataFrame(rows, "record_id long, cst_time timestamp_ntz, window array<double>, label double").repartition(4)


def test_training_beats_the_last_value(spark):
    train, valid = windows(spark, 6000, 1).cache(), windows(spark, 500, 2)
    model, losses = recurrent.train_recurrent(train, valid, passes=4)
    assert [number for number, *_ in losses] == [1, 2, 3, 4] and losses[-1][1] < losses[0][1]
    rows = model.predict(valid.unionAll(valid)).collect()
    error = np.mean([(r.label - r.prediction) ** 2 for r in rows])
    last = {r.record_id: r.window[-1] for r in valid.collect()}
    assert error == pytest.approx(losses[-1][2]) and error < 0.8 * np.mean([(r.label - last[r.record_id]) ** 2 for r in rows])
    twice = {}
    for r in rows:
        assert twice.setdefault(r.record_id, r.prediction) == pytest.approx(r.prediction, abs=1e-9)


def test_odd_training_rows(spark):
    same = windows(spark, 1, 1)
    model, losses = recurrent.train_recurrent(same, same.where("false"), passes=1)
    assert losses[0][2] is None and np.isfinite(model.predict(same).first().prediction)
    with pytest.raises(ValueError, match="no rows to train"):
        recurrent.train_recurrent(same.where("false"), same)
