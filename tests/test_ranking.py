"""The row that follows in key order, across buckets."""

from __future__ import annotations

import pytest

from canopy.functions.ranking import with_following


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_every_row_meets_the_next_smaller_key(spark, buckets):
    rows = [(i * 7 % 101 - 20, f"t{i}") for i in range(60)] + [(None, "none")]
    table = spark.createDataFrame(rows, "id int, text string").repartition(3)
    order = [text for _, text in sorted(rows, key=lambda r: -1000 if r[0] is None else r[0], reverse=True)]
    found = {r["text"]: r["next_text"] for r in with_following(table, "id", ["text"], buckets).collect()}
    assert found == dict(zip(order, order[1:] + order[:1]))
    assert with_following(table.limit(0), "id", ["text"], buckets).count() == 0


def test_one_row_follows_itself(spark):
    one = spark.createDataFrame([(3, "x")], "id int, text string")
    assert [tuple(r) for r in with_following(one, "id", ["text"]).collect()] == [(3, "x", "x")]
