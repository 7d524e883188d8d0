"""Column-level operators on record tables: drop, staged transforms, trims, examples.

All of these are narrow projections or partial aggregates, so they keep the input's
partitioning and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove the named columns; a name that is not a column (matched exactly) raises."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown column(s) {missing}; columns are {df.columns}")
    return df.select(*[_quoted(c) for c in df.columns if c not in set(names)])


def remove_columns(*names: str) -> Callable[[DataFrame], DataFrame]:
    """A transform step that drops columns, usable in :func:`apply_steps`."""

    def step(df: DataFrame) -> DataFrame:
        return drop_columns(df, *names)

    step.__name__ = "remove_columns"
    return step


def apply_steps(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> tuple[DataFrame, list[tuple[str, T.StructType]]]:
    """Run ordered transforms lazily; give the schema after each (index 0 is the input's).

    Schemas come from the analysed plan, so no data is read.
    """
    schemas = [("declared", df.schema)]
    for step in steps:
        df = step(df)
        schemas.append((getattr(step, "__name__", "step"), df.schema))
    return df, schemas


def schema_table(spark, schemas: list[tuple[str, T.StructType]]) -> DataFrame:
    rows = [
        (i, name, pos, field.name, field.dataType.simpleString())
        for i, (name, schema) in enumerate(schemas)
        for pos, field in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "step int, step_name string, position int, column_name string, column_type string"
    )


def trim_rows(df: DataFrame, group_by: Sequence[str], order_by: str, head: int = 1, tail: int = 0) -> DataFrame:
    """Drop the first ``head`` and last ``tail`` rows of every group in ``order_by`` order.

    For ``head, tail <= 1`` the ends come from a per-group min/max (a partial aggregate of
    one row per group) and an anti join, so a huge group never lands in one task.  Longer
    trims rank rows inside each group with a window.
    """
    groups = list(group_by)
    if head < 0 or tail < 0:
        raise ValueError("head and tail must be non-negative")
    if head <= 1 and tail <= 1:
        ends = df.groupBy(*groups).agg(F.min(order_by).alias("_first"), F.max(order_by).alias("_last"))
        drop = []
        if head == 1:
            drop.append(ends.select(*groups, F.col("_first").alias(order_by)))
        if tail == 1:
            drop.append(ends.select(*groups, F.col("_last").alias(order_by)))
        out = df
        for d in drop:
            out = out.join(d, [*groups, order_by], "left_anti")
        return out
    w_head = Window.partitionBy(*groups).orderBy(F.col(order_by))
    w_tail = Window.partitionBy(*groups).orderBy(F.col(order_by).desc())
    ranked = df.withColumn("_h", F.row_number().over(w_head)).withColumn("_t", F.row_number().over(w_tail))
    return ranked.filter((F.col("_h") > head) & (F.col("_t") > tail)).drop("_h", "_t")


def to_examples(
    df: DataFrame, id_col: str, label: str, num_classes: int, features: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Pair a numeric feature vector (schema order, id and label excluded) with the class.

    A NULL or non-numeric feature, or a label outside ``0..num_classes-1``, fails the job.
    The ``keep`` columns pass through.
    """
    features = list(features or [c for c in df.columns if c not in (id_col, label, *keep)])
    parts = []
    for c in features:
        v = _quoted(c).cast("string").try_cast("double")
        parts.append(
            F.when(v.isNotNull() & ~F.isnan(v), v).otherwise(
                F.raise_error(F.concat(F.lit(f"feature {c} is not numeric: "), F.coalesce(_quoted(c).cast("string"), F.lit("NULL"))))
            ).cast("double")
        )
    lab = _quoted(label)
    checked = F.when(lab.isNotNull() & (lab >= 0) & (lab < num_classes), lab).otherwise(
        F.raise_error(F.concat(F.lit(f"label outside 0..{num_classes - 1}: "), F.coalesce(lab.cast("string"), F.lit("NULL"))))
    ).cast("int")
    return df.select(_quoted(id_col), F.array(*parts).alias("features"), checked.alias("label"),
                     *[_quoted(c) for c in keep])


def one_hot(col: Column | str, num_classes: int) -> Column:
    """Class index to an indicator vector of doubles; an index out of range fails."""
    c = F.col(col) if isinstance(col, str) else col
    checked = F.when(c.isNotNull() & (c >= 0) & (c < num_classes), c).otherwise(
        F.raise_error(F.concat(F.lit(f"class index outside 0..{num_classes - 1}: "), F.coalesce(c.cast("string"), F.lit("NULL"))))
    )
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)), lambda i: F.when(i == checked, 1.0).otherwise(0.0))


def argmax(col: Column | str) -> Column:
    """0-based index of the largest element, first maximum winning; NULL for an empty
    vector or one holding NULL or NaN."""
    v = F.col(col) if isinstance(col, str) else col
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x))
    pos = (F.array_position(v, F.array_max(v)) - 1).cast("int")
    return F.when((F.size(v) > 0) & ~bad, pos)
