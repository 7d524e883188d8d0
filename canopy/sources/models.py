"""Saved dense classifiers stored as two Parquet tables.

``models`` holds one row per model (input columns, scaling bounds, class names) and
``model_layers`` one row per dense layer (activation, widths, row-major weights,
bias).  Validation is a Spark aggregate over the layer table; only models that pass
are turned into in-memory networks, after their parameter count is checked.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_SCHEMA = (
    "model_id bigint, name string, version int, created_at timestamp, input_columns array<string>, "
    "feature_min array<double>, feature_max array<double>, class_names array<string>, notes string"
)
LAYER_SCHEMA = (
    "model_id bigint, layer int, activation string, n_in int, n_out int, weights array<double>, bias array<double>"
)
ACTIVATIONS = ("sigmoid", "relu", "softmax")
# Upper bound on the parameters held in memory and shipped to executors per scoring job.
MAX_BROADCAST_PARAMETERS = 50_000_000


@dataclass
class DenseLayer:
    activation: str
    weights: np.ndarray  # (n_in, n_out)
    bias: np.ndarray  # (n_out,)


@dataclass
class DenseNetwork:
    model_id: int
    name: str
    version: int
    input_columns: list[str]
    feature_min: np.ndarray
    feature_max: np.ndarray
    class_names: list[str]
    layers: list[DenseLayer] = field(default_factory=list)
    notes: str | None = None

    @property
    def n_parameters(self) -> int:
        return int(sum(l.weights.size + l.bias.size for l in self.layers))


def load_tables(spark: SparkSession, models_path: str, layers_path: str) -> tuple[DataFrame, DataFrame]:
    models = spark.read.schema(MODEL_SCHEMA).parquet(models_path)
    # rows equal in (model_id, layer) are copies of one layer
    layers = spark.read.schema(LAYER_SCHEMA).parquet(layers_path).dropDuplicates(["model_id", "layer"])
    return models, layers


def validate_models(models: DataFrame, layers: DataFrame) -> DataFrame:
    """One row per model: ``valid``, the first failed check in ``reason``, layer and parameter counts."""
    with_prev = layers.alias("l").join(
        layers.select(
            "model_id", (F.col("layer") + 1).alias("layer"), F.col("n_out").alias("prev_n_out")
        ).alias("p"),
        ["model_id", "layer"],
        "left",
    )
    per_model = with_prev.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_layers"),
        F.min("layer").alias("min_layer"),
        F.max("layer").alias("max_layer"),
        F.sum((F.size("weights") + F.size("bias")).cast("bigint")).alias("n_parameters"),
        F.max(
            ((F.size("weights") != F.col("n_in") * F.col("n_out")) | (F.size("bias") != F.col("n_out"))).cast("int")
        ).alias("bad_length"),
        F.max(F.when(F.col("layer") == 0, F.col("n_in"))).alias("first_n_in"),
        F.max(((F.col("layer") > 0) & (F.col("prev_n_out").isNull() | (F.col("prev_n_out") != F.col("n_in")))).cast("int")).alias("bad_chain"),
        F.max_by("n_out", "layer").alias("last_n_out"),
        F.max((~F.col("activation").isin(*ACTIVATIONS)).cast("int")).alias("bad_activation"),
    )
    m = models.join(per_model, "model_id", "left")
    n_layers = F.coalesce(F.col("n_layers"), F.lit(0))
    gap = (n_layers == 0) | (F.col("min_layer") != 0) | (F.col("max_layer") != n_layers - 1)
    width = F.greatest(F.size("input_columns"), F.size("feature_min"), F.size("feature_max"))
    narrow = F.least(F.size("input_columns"), F.size("feature_min"), F.size("feature_max"))
    input_bad = (F.col("first_n_in") != width) | (width != narrow)
    reason = (
        F.when(gap, "layer_gap")
        .when(F.col("bad_length") == 1, "array_length")
        .when(input_bad, "input_width")
        .when(F.col("bad_chain") == 1, "layer_chain")
        .when(F.col("last_n_out") != F.size("class_names"), "output_width")
        .when(F.col("bad_activation") == 1, "activation")
    )
    return m.select(
        "model_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        n_layers.cast("int").alias("n_layers"),
        F.coalesce(F.col("n_parameters"), F.lit(0)).cast("bigint").alias("n_parameters"),
    )


def valid_networks(models: DataFrame, layers: DataFrame, model_ids: list[int] | None = None,
                   require: bool = False) -> list[DenseNetwork]:
    """Networks of the models that pass validation (optionally only ``model_ids``).

    With ``require=True`` a requested model that is missing or invalid raises.
    """
    report = validate_models(models, layers)
    if model_ids is not None:
        report = report.filter(F.col("model_id").isin(model_ids))
    checks = {r["model_id"]: r for r in report.collect()}
    if require and model_ids is not None:
        for mid in model_ids:
            if mid not in checks:
                raise ValueError(f"model {mid} does not exist")
            if not checks[mid]["valid"]:
                raise ValueError(f"model {mid} is invalid: {checks[mid]['reason']}")
    good = [mid for mid, r in checks.items() if r["valid"]]
    total = sum(int(checks[m]["n_parameters"]) for m in good)
    if total > MAX_BROADCAST_PARAMETERS:
        raise ValueError(f"{total} parameters exceed the scoring limit of {MAX_BROADCAST_PARAMETERS}")
    if not good:
        return []
    meta = {r["model_id"]: r for r in models.filter(F.col("model_id").isin(good)).collect()}
    by_model: dict[int, list] = {}
    for r in layers.filter(F.col("model_id").isin(good)).collect():
        by_model.setdefault(r["model_id"], []).append(r)
    nets = []
    for mid in sorted(good):
        m = meta[mid]
        net = DenseNetwork(
            model_id=int(mid), name=m["name"], version=int(m["version"]),
            input_columns=list(m["input_columns"]),
            feature_min=np.asarray(m["feature_min"], dtype=np.float64),
            feature_max=np.asarray(m["feature_max"], dtype=np.float64),
            class_names=list(m["class_names"]), notes=m["notes"],
        )
        for r in sorted(by_model[mid], key=lambda x: x["layer"]):
            w = np.asarray(r["weights"], dtype=np.float64).reshape(r["n_in"], r["n_out"])
            net.layers.append(DenseLayer(r["activation"], w, np.asarray(r["bias"], dtype=np.float64)))
        nets.append(net)
    return nets


def network_rows(net: DenseNetwork, created_at=None) -> tuple[tuple, list[tuple]]:
    model_row = (
        net.model_id, net.name, net.version, created_at, list(net.input_columns),
        [float(v) for v in net.feature_min], [float(v) for v in net.feature_max],
        list(net.class_names), net.notes,
    )
    layer_rows = [
        (net.model_id, i, l.activation, int(l.weights.shape[0]), int(l.weights.shape[1]),
         [float(v) for v in l.weights.reshape(-1)], [float(v) for v in l.bias])
        for i, l in enumerate(net.layers)
    ]
    return model_row, layer_rows


def save_networks(spark: SparkSession, nets: list[DenseNetwork], path: str) -> tuple[str, str]:
    """Write networks in the models / model_layers layout under ``path``."""
    import datetime

    now = datetime.datetime.now(datetime.timezone.utc)
    model_rows, layer_rows = [], []
    for net in nets:
        m, ls = network_rows(net, now)
        model_rows.append(m)
        layer_rows.extend(ls)
    models_path, layers_path = f"{path}/models", f"{path}/model_layers"
    spark.createDataFrame(model_rows, MODEL_SCHEMA).write.mode("errorifexists").parquet(models_path)
    spark.createDataFrame(layer_rows, LAYER_SCHEMA).write.mode("errorifexists").parquet(layers_path)
    return models_path, layers_path
