"""Campaign planning jobs against plain pandas and NumPy over the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.functions.ranking import with_range_position
from canopy.plans import campaign, outreach


def test_segments_ignore_spelling_and_add_up(spark):
    rows = [("Clerk", 1, 1, 10), ("Ｃlerk ", 1, 0, -20), ("clerk", 2, 0, 4), ("", 1, 1, 6), ("café chef", 2, 0, 0)]
    records = spark.createDataFrame(rows, "job string, education int, subscribe int, duration int")
    found = {(r.job, r.education): (r.n, r.n_subscribed, r.mean_duration) for r in outreach.segment_rates(records).collect()}
    assert found == {
        ("clerk", 1): (2, 1, -5.0), ("clerk", 2): (1, 0, 4.0), ("", 1): (1, 1, 6.0), ("café chef", 2): (1, 0, 0.0),
        ("clerk", None): (3, 1, -2.0), ("", None): (1, 1, 6.0), ("café chef", None): (1, 0, 0.0),
        (None, 1): (3, 2, -4 / 3), (None, 2): (2, 0, 2.0), (None, None): (5, 2, 0.0),
    }
    assert outreach.segment_rates(records.limit(0)).collect() == []


def test_positions_with_a_value_that_most_rows_share(spark):
    rows = spark.range(300).select((F.col("id") % 2).alias("g"), F.when(F.col("id") < 250, 0.5).otherwise(0.1).alias("v"), "id")
    found = with_range_position(rows, ["g"], ["v", "id"]).toPandas().sort_values(["g", "v", "id"])
    assert found["pos"].tolist() == [*range(150), *range(150)]


def test_gain_grows_to_all_subscribers(spark, tables_dir):
    table = outreach.campaign_gain_table(spark, tables_dir).toPandas().sort_values(["model_id", "tenth"])
    n_test = campaign.held_out(spark, tables_dir).count()
    for _, model in table.groupby("model_id"):
        assert model["n_records"].sum() == n_test
        assert model["gain"].is_monotonic_increasing and model["gain"].iloc[-1] == 1.0
        assert np.allclose(model["gain"], model["n_subscribed"].cumsum() / model["n_subscribed"].sum())


def test_components_match_a_direct_decomposition(spark):
    x = np.random.default_rng(5).normal(size=(200, 3)) * [1, 10, 0] + [3, 0, 7]
    x[:, 0] += x[:, 1] / 5
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "features array<double>")
    means, deviations, variances, loadings = outreach.principal_components(rows, 3)
    z = np.where(x.std(axis=0) > 0, (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1), 0)
    assert variances == pytest.approx(np.linalg.eigvalsh(z.T @ z / 200)[::-1], abs=1e-9)
    assert np.allclose(loadings @ loadings.T, np.eye(3))
    values = np.array([r[0] for r in rows.select(outreach.project(means, deviations, loadings)).collect()])
    assert values == pytest.approx(z @ loadings.T, abs=1e-9)
