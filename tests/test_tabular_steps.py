"""Transform steps, examples and reports on a few made-up rows."""

from __future__ import annotations

import pytest

from canopy.operators import tabular


def test_steps_run_in_order_and_tell_their_schemas(spark):
    rows = spark.createDataFrame([(1, "a", 2.0)], "id int, job string, x double")
    result, schemas = tabular.apply_steps(rows, [tabular.remove_columns("job"), lambda df: df.withColumn("y", df["x"] * 2)])
    assert [tuple(r) for r in result.collect()] == [(1, 2.0, 4.0)]
    assert [schema.names for _, schema in schemas] == [["id", "job", "x"], ["id", "x"], ["id", "x", "y"]]


def test_examples_pair_numbers_with_the_class(spark):
    rows = spark.createDataFrame([(7, 30, "1", 1.5, 1)], "id int, age int, housing string, rate double, yes int")
    made = tabular.to_examples(rows, "id", "yes", 2)
    assert [tuple(r) for r in made.collect()] == [(7, [30.0, 1.0, 1.5], 1)]
    with pytest.raises(Exception, match="feature housing is not numeric"):
        tabular.to_examples(spark.createDataFrame([(7, 30, "no", 1.5, 1)], rows.schema), "id", "yes", 2).collect()
    with pytest.raises(Exception, match="label outside"):
        tabular.to_examples(rows, "id", "yes", 1).collect()
