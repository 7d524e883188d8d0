"""Distances between a month's records and all earlier ones."""

from __future__ import annotations

import numpy as np
import pytest

from canopy.plans import monitoring


def test_distance_is_the_largest_gap_between_both_distributions(spark):
    rng = np.random.default_rng(5)
    months = {"2026-01": rng.integers(0, 9, 40), "2026-03": rng.integers(2, 12, 25), "2026-04": np.array([50.0])}
    rows = [(month, "age", float(v), 1) for month, values in months.items() for v in values] + [("2026-03", "loan", 1.0, 2)]
    found = {(r["month"], r["feature"]): r for r in monitoring.drift(spark.createDataFrame(rows, "month string, feature string, value double, n bigint")).collect()}
    assert set(found) == {("2026-03", "age"), ("2026-04", "age")}
    for month in ("2026-03", "2026-04"):
        here, earlier = months[month], np.concatenate([v for m, v in months.items() if m < month])
        gap = max(abs((here <= v).mean() - (earlier <= v).mean()) for v in [*here, *earlier])
        row = found[month, "age"]
        assert (row["n_month"], row["n_earlier"]) == (len(here), len(earlier))
        assert (row["mean_month"], row["mean_earlier"], row["distance"]) == pytest.approx((here.mean(), earlier.mean(), gap))
    assert found["2026-04", "age"]["distance"] == 1


def test_one_month_has_nothing_to_compare_with(spark):
    rows = spark.createDataFrame([("2026-01", "age", 3.0, 1)], "month string, feature string, value double, n bigint")
    assert monitoring.drift(rows).count() == 0
