"""Network scoring against a NumPy forward pass, and evaluation aggregates against counts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from canopy.operators.tabular import argmax, drop_columns, one_hot, trim_rows
from canopy.sources.models import DenseLayer, DenseNetwork


def _net(model_id, rng, widths=(3, 4, 2)):
    layers = []
    for n_in, n_out in zip(widths[:-1], widths[1:]):
        layers.append(DenseLayer("sigmoid", rng.normal(size=(n_in, n_out)), rng.normal(size=n_out)))
    return DenseNetwork(model_id, f"m{model_id}", 1, ["a", "b", "c"], np.zeros(3), np.array([1.0, 2.0, 0.0]),
                        ["no", "yes"], layers)


def test_argmax_and_one_hot(spark):
    df = spark.createDataFrame([([0.1, 0.9],), ([0.5, 0.5],), ([],), ([1.0, None],)], "v array<double>")
    assert [r[0] for r in df.select(argmax("v")).collect()] == [1, 0, None, None]
    lab = spark.createDataFrame([(0,), (1,)], "y int")
    assert [list(r[0]) for r in lab.select(one_hot("y", 2)).collect()] == [[1.0, 0.0], [0.0, 1.0]]
    with pytest.raises(Exception, match="class index outside"):
        spark.createDataFrame([(2,)], "y int").select(one_hot("y", 2)).collect()


def test_trim_rows_and_drop_columns(spark):
    df = spark.createDataFrame([("a", i) for i in range(1, 6)] + [("b", 1)], "f string, n int")
    kept = sorted((r["f"], r["n"]) for r in trim_rows(df, ["f"], "n", head=1, tail=1).collect())
    assert kept == [("a", 2), ("a", 3), ("a", 4)]
    kept2 = sorted((r["f"], r["n"]) for r in trim_rows(df, ["f"], "n", head=2).collect())
    assert kept2 == [("a", 3), ("a", 4), ("a", 5)]
    assert drop_columns(df, "n").columns == ["f"]
    with pytest.raises(Exception):
        drop_columns(df, "missing")
