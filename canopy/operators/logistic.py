"""Logistic regression that learns table after table, by Newton steps over all rows at once.

A step needs the slope and the curvature of the loss.  Every task adds up those of its rows and Spark adds
up the tasks, so a fit uses the whole cluster and gives the same model for any number of tasks.

What was learnt before enters a new fit as a quadratic penalty around the earlier weights, with the summed
curvature of all earlier rows.  Feature scaling comes from running sums.  When it changes, weights and
curvature are carried over to the new scale, which leaves all predictions as they were.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from canopy.functions.sums import summed_arrays

#: Curvature that stands for knowing nothing: keeps weights finite where classes can be told apart completely.
RIDGE = 1.0


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features (n, d) and labels (n) of a batch of ``features``, ``label``."""
    features = batch.column(0).flatten().to_numpy(zero_copy_only=False)
    return features.reshape(batch.num_rows, -1), batch.column(1).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LogisticModel:
    """Weights (the constant first) for scaled features, and all that is needed to go on learning."""

    rows: float
    positives: float
    sums: np.ndarray
    squares: np.ndarray
    weights: np.ndarray
    curvature: np.ndarray

    @classmethod
    def untrained(cls, width: int) -> LogisticModel:
        return cls(0.0, 0.0, np.zeros(width), np.zeros(width), np.zeros(width + 1), RIDGE * np.eye(width + 1))

    @property
    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and standard deviation of each feature; the deviation of a constant feature counts as 1."""
        mean = self.sums / max(self.rows, 1)
        spread = np.sqrt(np.maximum(self.squares / max(self.rows, 1) - mean**2, 0))
        return mean, np.where(spread > 1e-9 * np.maximum(1, abs(mean)), spread, 1)

    @property
    def share(self) -> float:
        """Share of label 1 among the rows learnt from."""
        return self.positives / self.rows if self.rows else float("nan")

    def inputs(self, features: np.ndarray) -> np.ndarray:
        mean, spread = self.scaling
        return np.column_stack([np.ones(len(features)), (features - mean) / spread])

    def _from_plain(self) -> np.ndarray:
        """The matrix that turns weights for unscaled features into this model's."""
        mean, spread = self.scaling
        matrix = np.diag(np.append(1, spread))
        matrix[0, 1:] = mean
        return matrix

    def rescaled(self, rows: float, positives: float, sums: np.ndarray, squares: np.ndarray) -> LogisticModel:
        """This model with further rows in its scaling; its predictions stay the same."""
        new = replace(self, rows=self.rows + rows, positives=self.positives + positives, sums=self.sums + sums, squares=self.squares + squares)
        if not self.rows:
            return new
        back = self._from_plain() @ np.linalg.inv(new._from_plain())
        return replace(new, weights=np.linalg.solve(back, self.weights), curvature=back.T @ self.curvature @ back)


def losses(z: np.ndarray, label: np.ndarray) -> np.ndarray:
    """-ln of the probability given to the true class, for log-odds ``z``."""
    return np.logaddexp(0, np.where(label > 0, -z, z))


def evaluate(model: LogisticModel, rows: DataFrame) -> dict[str, float]:
    """n, positives, right (predictions of the more probable class) and loss (sum) over ``rows`` (features, label)."""

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        features, label = _rows(batch)
        z = model.inputs(features) @ model.weights
        return np.array([len(label), label.sum(), ((z > 0) == (label > 0)).sum(), losses(z, label).sum()])

    return dict(zip(("n", "positives", "right", "loss"), summed_arrays(rows.select("features", "label"), sums, 4).tolist()))


def with_scaling_of(model: LogisticModel, rows: DataFrame) -> LogisticModel:
    """``model`` with the counts, sums and squares of ``rows`` added to its scaling."""
    width = len(model.sums)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        features, label = _rows(batch)
        return np.concatenate([[len(label), label.sum()], features.sum(axis=0), (features**2).sum(axis=0)])

    found = summed_arrays(rows.select("features", "label"), moments, 2 + 2 * width)
    return model.rescaled(found[0], found[1], found[2 : 2 + width], found[2 + width :])


def slopes(model: LogisticModel, weights: np.ndarray, rows: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum of the losses of ``rows`` with ``weights``, and its first and second derivatives."""
    size = len(weights)

    def derivatives(batch: pa.RecordBatch) -> np.ndarray:
        features, label = _rows(batch)
        inputs = model.inputs(features)
        z = inputs @ weights
        chance = np.exp(-np.logaddexp(0, -z))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs
        return np.concatenate([[losses(z, label).sum()], inputs.T @ (chance - label), bend.ravel()])

    found = summed_arrays(rows.select("features", "label"), derivatives, 1 + size + size**2)
    return found[0], found[1 : 1 + size], found[1 + size :].reshape(size, size)


def learn(model: LogisticModel, rows: DataFrame, steps: int = 12, tolerance: float = 1e-6) -> LogisticModel:
    """``model`` after also learning from ``rows`` (features, label); earlier rows aren't needed again.

    A step that doesn't lower the loss is halved.
    """
    model = with_scaling_of(model, rows)
    before, weights, best = model.weights, model.weights, None
    change = np.zeros(len(weights))
    for _ in range(steps):
        trial = weights + change
        loss, slope, bend = slopes(model, trial, rows)
        loss += (trial - before) @ model.curvature @ (trial - before) / 2
        if best is not None and loss > best + 1e-9 * abs(best):
            change = change / 2
            continue
        weights, best, curvature = trial, loss, model.curvature + bend
        change = -np.linalg.solve(curvature, slope + model.curvature @ (weights - before))
        if abs(change).max() < tolerance:
            break
    return replace(model, weights=weights, curvature=curvature)


SCHEMA = "rows double, positives double, sums array<double>, squares array<double>, weights array<double>, curvature array<double>"


def save(spark: SparkSession, model: LogisticModel, path: str) -> None:
    values = [v.ravel().tolist() if isinstance(v, np.ndarray) else float(v) for v in vars(model).values()]
    spark.createDataFrame([tuple(values)], SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load(spark: SparkSession, path: str) -> LogisticModel:
    row = spark.read.parquet(path).first()
    arrays = {name: np.array(row[name]) for name in ("sums", "squares", "weights", "curvature")}
    size = len(arrays["weights"])
    return LogisticModel(row["rows"], row["positives"], **arrays | {"curvature": arrays["curvature"].reshape(size, size)})
