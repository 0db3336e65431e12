"""A recurrent network over sequence windows, trained by all tasks together.

Two LSTM layers read a window's values one by one, oldest first.  A dense layer and a
linear output turn the second layer's last state into the forecast of the next value.

In each pass every task starts from the same weights and descends along the gradients
of its own rows in small batches.  Spark then averages the tasks' weights, each
weighing by its rows, and the next pass starts from the average.  So a pass reads every
row once and moves only weights between machines, however many rows there are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNITS = 64
DENSE_UNITS = 32
# Weights of the two recurrent layers (for the input, the last state and a constant, per
# gate), the dense layer and the output.
SHAPES = [(1 + UNITS + 1, 4 * UNITS), (UNITS + UNITS + 1, 4 * UNITS), (UNITS + 1, DENSE_UNITS), (DENSE_UNITS + 1, 1)]
BATCH = 64
FORECAST_AT_ONCE = 256
AVERAGED_AT_ONCE = 64


def initial_weights(seed: int = 42) -> np.ndarray:
    """Random weights scaled to each layer's size; forget gates start open."""
    rng = np.random.default_rng(seed)
    layers = [rng.uniform(-1, 1, shape) * np.sqrt(6 / sum(shape)) for shape in SHAPES]
    for layer in layers:
        layer[-1] = 0
    for layer in layers[:2]:
        layer[-1, UNITS : 2 * UNITS] = 1
    return np.concatenate([layer.ravel() for layer in layers])


def unpack(weights: np.ndarray) -> list[np.ndarray]:
    """The layers' matrices as views of one long array."""
    ends = np.cumsum([rows * columns for rows, columns in SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), SHAPES, strict=True)]


def with_constant(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values, np.ones((1, values.shape[1]), values.dtype)])


class SequenceReader:
    """An LSTM layer over batches of windows of one size.

    It keeps the memory of a batch for the next one.  Arrays have the windows last, so
    that each gate is one block of memory and no step copies its parts.
    """

    def __init__(self, width: int, steps: int, rows: int, dtype: type):
        self.width, self.steps = width, steps
        self.seen = np.ones((steps + 1, width + UNITS + 1, rows), dtype)
        self.signals, self.d_signal = np.empty((steps, 4 * UNITS, rows), dtype), np.empty((4, UNITS, rows), dtype)
        self.cells, self.squashed = np.zeros((steps + 1, UNITS, rows), dtype), np.empty((steps, UNITS, rows), dtype)
        self.inputs, self.d_seen = np.empty((steps, width, rows), dtype), np.empty((width + UNITS, rows), dtype)

    def read(self, layer: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The layer's state after each step, for `values` of steps, inputs and windows."""
        self.seen[:-1, : self.width] = values
        self.seen[0, self.width : -1] = 0
        weights = np.ascontiguousarray(layer.T)
        for step, signal in enumerate(self.signals):
            np.matmul(weights, self.seen[step], out=signal)
            gates = signal[: 3 * UNITS]
            gates *= 0.5
            np.tanh(signal, out=signal)
            gates *= 0.5
            gates += 0.5
            take, keep, show, new = signal.reshape(4, UNITS, -1)
            cell = np.multiply(keep, self.cells[step], out=self.cells[step + 1])
            cell += take * new
            np.tanh(cell, out=self.squashed[step])
            np.multiply(show, self.squashed[step], out=self.seen[step + 1, self.width : -1])
        return self.seen[1:, self.width : -1]

    def gradient(self, layer: np.ndarray, last: np.ndarray | None = None, each: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Gradients for the weights and inputs of what was read last, given those for
        the last state or for the state after each step."""
        total = np.zeros((4 * UNITS, len(layer)), layer.dtype)
        d_state = np.zeros_like(self.cells[0]) if last is None else last
        d_cell, d_signal = np.zeros_like(d_state), self.d_signal.reshape(4 * UNITS, -1)
        for step in reversed(range(self.steps)):
            take, keep, show, new = self.signals[step].reshape(4, UNITS, -1)
            squashed = self.squashed[step]
            if each is not None:
                d_state = d_state + each[step]
            shown = d_state * show
            d_cell += shown * (1 - squashed * squashed)
            taken = d_cell * take
            kept = d_cell * keep
            np.multiply(taken * new, 1 - take, out=self.d_signal[0])
            np.multiply(kept * self.cells[step], 1 - keep, out=self.d_signal[1])
            np.multiply(shown * squashed, 1 - show, out=self.d_signal[2])
            np.multiply(taken, 1 - new * new, out=self.d_signal[3])
            total += d_signal @ self.seen[step].T
            np.matmul(layer[:-1], d_signal, out=self.d_seen)
            self.inputs[step], d_state, d_cell = self.d_seen[: self.width], self.d_seen[self.width :], kept
        return total.T, self.inputs


class Network:
    """Forecasts and their gradients for batches of `rows` windows of `steps` values."""

    def __init__(self, steps: int, rows: int, dtype: type):
        self.first, self.second = SequenceReader(1, steps, rows, dtype), SequenceReader(UNITS, steps, rows, dtype)

    def forecast(self, weights: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next values, and the last state and dense layer that they come from."""
        first, second, dense, output = unpack(weights)
        last = with_constant(self.second.read(second, self.first.read(first, windows.T[:, None]))[-1])
        hidden = with_constant(np.maximum(dense.T @ last, 0))
        return (output.T @ hidden)[0], last, hidden

    def loss_gradient(self, weights: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean squared error of the forecasts, and its gradient for every weight."""
        first, second, dense, output = unpack(weights)
        found, last, hidden = self.forecast(weights, windows)
        error = found - labels
        d_out = (2 / len(labels)) * error[None]
        d_hidden = (output @ d_out)[:-1] * (hidden[:-1] > 0)
        d_second, d_states = self.second.gradient(second, last=(dense @ d_hidden)[:-1])
        d_first, _ = self.first.gradient(first, each=d_states)
        return float(np.mean(error**2)), np.concatenate([part.ravel() for part in (d_first, d_second, last @ d_hidden.T, hidden @ d_out.T)])


def forecast(weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The next value of each row of `windows`, in the scale of the values.

    Windows are read in blocks whose states stay in the processor's cache.
    """
    found, network = np.empty(len(windows), weights.dtype), None
    for at in range(0, len(windows), FORECAST_AT_ONCE):
        block = windows[at : at + FORECAST_AT_ONCE]
        if network is None or len(block) < FORECAST_AT_ONCE:
            network = Network(windows.shape[1], len(block), weights.dtype)
        found[at : at + len(block)] = network.forecast(weights, block)[0]
    return found


def loss_gradient(weights: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error of the forecasts, and its gradient for every weight."""
    return Network(windows.shape[1], len(labels), weights.dtype).loss_gradient(weights, windows, labels)


class Descent:
    """Gradient descent with Adam's step sizes."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        gradient *= gradient
        self.square += 0.001 * (gradient - self.square)
        size = np.sqrt(self.square)
        size *= (1 - 0.999**self.steps) ** -0.5
        size += 1e-8
        np.divide(self.mean, size, out=size)
        size *= self.rate / (1 - 0.9**self.steps)
        self.weights -= size


def arrays_of(batch: pa.RecordBatch, centre: float, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Standardised windows and labels of a batch of rows."""
    windows = batch["window"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return (windows - centre) / scale, (batch["label"].to_numpy(zero_copy_only=False) - centre) / scale


class RecurrentForecast:
    """The network with the centre and scale of the values it was trained on."""

    def __init__(self, centre: float, scale: float, weights: np.ndarray | None = None):
        self.centre, self.scale = centre, scale
        self.weights = initial_weights() if weights is None else weights

    def train_pass(self, train: DataFrame, rate: float) -> float:
        """One pass over `train`; returns the mean squared error met on the way."""
        start, centre, scale = train.sparkSession.sparkContext.broadcast(self.weights), self.centre, self.scale

        def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            descent, networks, rows, loss = Descent(start.value.astype(np.float32), rate), {}, 0, 0.0
            for batch in batches:
                windows, labels = (x.astype(np.float32) for x in arrays_of(batch, centre, scale))
                for at in range(0, len(labels), BATCH):
                    some = slice(at, at + BATCH)
                    shape = windows[some].shape
                    if shape not in networks:
                        networks[shape] = Network(shape[1], shape[0], np.float32)
                    error, gradient = networks[shape].loss_gradient(descent.weights, windows[some], labels[some])
                    descent.step(gradient)
                    rows, loss = rows + len(labels[some]), loss + error * len(labels[some])
            if rows:
                # The loss is averaged along with the weights, as one more of them.
                found = np.append(descent.weights.astype(float), loss / rows)
                yield pa.record_batch({"weights": pa.array([found]), "n": pa.array([rows], pa.int64())})

        parts = train.select("window", "label").mapInArrow(descend, "weights array<double>, n long")
        # Two steps keep the last task from reading the weights of very many others.
        parts = parts.select(array_to_vector("weights").alias("weights"), "n", (F.spark_partition_id() % AVERAGED_AT_ONCE).alias("part"))
        means = parts.groupBy("part").agg(Summarizer.mean(F.col("weights"), F.col("n")).alias("weights"), F.sum("n").alias("n"))
        mean = means.agg(Summarizer.mean(F.col("weights"), F.col("n")).alias("weights")).select(vector_to_array("weights")).first()[0]
        self.weights = np.array(mean[:-1])
        start.unpersist()
        return mean[-1] * scale**2

    def predict(self, windows: DataFrame, precision: type = np.float64) -> DataFrame:
        """`record_id`, `cst_time`, `label` and `prediction` of each window.

        A prediction depends on the window alone.  Single precision is enough for a
        mean error, and takes less than half the time.
        """
        weights, centre, scale = windows.sparkSession.sparkContext.broadcast(self.weights), self.centre, self.scale

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = forecast(weights.value.astype(precision), arrays_of(batch, centre, scale)[0].astype(precision)).astype(float) * scale + centre
                yield pa.record_batch([batch["record_id"], batch["cst_time"], batch["label"], pa.array(found)], names=["record_id", "cst_time", "label", "prediction"])

        return windows.select("record_id", "cst_time", "label", "window").mapInArrow(run, "record_id long, cst_time timestamp_ntz, label double, prediction double")


def train_recurrent(train: DataFrame, valid: DataFrame, passes: int = 6, rate: float = 0.002) -> tuple[RecurrentForecast, list[tuple[int, float, float | None]]]:
    """A network fitted on `train`, and the training and validation loss after each pass.

    Both tables hold `window` and `label`, and should be stored, as each pass reads them.
    Rows should be dealt to tasks at random, so that each task sees all kinds.  The
    validation rows never change the weights; their loss is None if there are none.
    """
    about = train.agg(F.avg("label").alias("centre"), F.stddev_pop("label").alias("scale")).first()
    if about["centre"] is None:
        raise ValueError("no rows to train the forecast on")
    model = RecurrentForecast(about["centre"], about["scale"] or 1.0)
    losses = []
    for number in range(1, passes + 1):
        # Smaller steps towards the end settle the weights.
        training = model.train_pass(train, rate * (1 - (number - 1) / passes))
        error = F.col("label") - F.col("prediction")
        losses.append((number, training, model.predict(valid, np.float32).agg(F.avg(error * error)).first()[0]))
    return model, losses
