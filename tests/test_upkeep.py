"""Learning by exact sums, month by month and round by round."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.operators import logistic as L
from canopy.plans import upkeep
from canopy.sources.models import load_tables, valid_networks


def made_up_rows(count, seed=1):
    random = np.random.default_rng(seed)
    x = random.normal(size=(count, 3)) * [1, 50, 0] + [0, 900, 4]
    y = (random.random(count) < 1 / (1 + np.exp(1 - x[:, 0] - (x[:, 1] - 900) / 40))).astype(int)
    return x, y


def table(spark, x, y, parts):
    return spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "features array<double>, label int").repartition(parts)


def test_learning_equals_plain_newton_steps_for_any_number_of_tasks(spark):
    x, y = made_up_rows(600)
    one, many = (L.learn(L.LogisticModel.untrained(3), table(spark, x, y, parts)) for parts in (1, 5))
    assert np.allclose(one.weights, many.weights, atol=1e-9)
    z = np.column_stack([np.ones(600), (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)])
    w = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + L.RIDGE * np.eye(4), z.T @ (p - y) + L.RIDGE * w)
    assert np.allclose(one.weights, w, atol=1e-5)


def test_a_new_scale_keeps_predictions_and_later_rows_add_to_earlier_ones(spark):
    x, y = made_up_rows(900)
    first = L.learn(L.LogisticModel.untrained(3), table(spark, x[:450], y[:450], 2))
    other = table(spark, 3 * x[450:] - 7, y[450:], 2)
    moved = L.with_scaling_of(first, other)
    assert np.allclose(first.inputs(x) @ first.weights, moved.inputs(x) @ moved.weights)
    both = L.learn(first, table(spark, x[450:], y[450:], 2))
    whole = L.learn(L.LogisticModel.untrained(3), table(spark, x, y, 2))
    assert np.allclose(both.inputs(x) @ both.weights, whole.inputs(x) @ whole.weights, atol=0.3)
    assert both.share == whole.share == pytest.approx(y.mean())


def test_months_continue_after_a_stop(spark, tmp_path):
    header = "age,job,marital,education,housing,loan,duration,campaign,pdays,previous,emp.var.rate,nr.employed,subscribe"
    random, rows = np.random.default_rng(3), []
    for month in (1, 2, 4):  # made-up exports; the last second of January belongs to January
        moment = dt.datetime(2026, month, 28, 12) if month > 1 else dt.datetime(2026, 1, 31, 23, 59, 59)
        values = [f"40,clerk,1,1,0,0,{d},1,999,0,1.1,5000.0,{int(d > 300)}" for d in random.integers(1, 600, 80)]
        rows += [(f"f{month}", moment, i, value) for i, value in enumerate([header, *values], 1)]
    lines = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "line_id bigint, file_path string, file_modified timestamp, line_no bigint, value string")
    whole = upkeep.retrain_monthly(spark, lines, f"{tmp_path}/whole").orderBy("month").collect()
    assert upkeep.retrain_monthly(spark, lines, f"{tmp_path}/parts", stop_after=2).count() == 1
    assert upkeep.retrain_monthly(spark, lines, f"{tmp_path}/parts").orderBy("month").collect() == whole
    assert [(r["month"], r["n_train"], r["n_test"]) for r in whole] == [("2026-02", 80, 80), ("2026-04", 160, 80)]
    assert all(r["accuracy"] > 0.8 and r["log_loss"] < r["base_log_loss"] for r in whole)


def test_a_fit_ends_without_gain_and_continues_after_a_stop(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep.campaign, "FEATURES", ["a", "b", "c"])
    fit, check = table(spark, *made_up_rows(60, 4), 2), table(spark, *made_up_rows(80, 5), 2)
    upkeep.fit_until_no_gain(spark, fit, check, f"{tmp_path}/parts", stop_after=3)
    parts = upkeep.fit_until_no_gain(spark, fit, check, f"{tmp_path}/parts").orderBy("round").collect()
    assert parts == upkeep.fit_until_no_gain(spark, fit, check, f"{tmp_path}/whole").orderBy("round").collect()
    losses = [r["check_loss"] for r in parts]
    assert len(losses) == losses.index(min(losses)) + 1 + upkeep.PATIENCE
    assert upkeep.fit_until_no_gain(spark, fit.limit(0), check, f"{tmp_path}/none").count() == 0


def test_the_stored_network_gives_the_same_chances(spark, tmp_path):
    x, y = made_up_rows(200)
    model = L.learn(L.LogisticModel.untrained(11), table(spark, np.tile(x, 4)[:, :11], y, 2))
    paths = upkeep.save_networks(spark, [upkeep.as_network(model, 5)], str(tmp_path / "model"))
    net = valid_networks(*load_tables(spark, *paths), [5], require=True)[0]
    features = np.tile(x, 4)[:, :11]
    z = (features - net.feature_min) / (net.feature_max - net.feature_min) @ net.layers[0].weights + net.layers[0].bias
    assert np.allclose(z[:, 1] - z[:, 0], model.inputs(features) @ model.weights)
