"""Campaign jobs: ingest, validate, prepare, score and evaluate the term-deposit data.

Each public function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``campaign_lines``, ``models`` and ``model_layers`` as Parquet, and returns a lazy
DataFrame.  Jobs that must leave tables behind write them to a fresh folder under the
session's shared work root (see :mod:`canopy.session`) and return what they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import evaluation as E
from canopy.operators.sampling import assign_batches, batch_holdout, shuffle_rows, weighted_split
from canopy.operators.scoring import class_names_table, predict_classes, score_examples
from canopy.operators.tabular import apply_steps, drop_columns, one_hot, remove_columns, schema_table, to_examples, trim_rows
from canopy.session import materialize, new_run_dir
from canopy.sources import campaign as C
from canopy.sources import models as M

FEATURES = ["age", "marital", "education", "housing", "loan", "duration", "campaign", "pdays", "previous",
            "emp_var_rate", "nr_employed"]
NUM_CLASSES = 2
BATCH_SIZE = 100
N_TRAIN = 80
HOLDOUT_SEED = 12345
EVAL_MODEL = 7003
FEATURE_MODEL = 7001


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.load_lines(spark, f"{tables_dir}/campaign_lines.parquet")


def model_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return M.load_tables(spark, f"{tables_dir}/models.parquet", f"{tables_dir}/model_layers.parquet")


# ---------------------------------------------------------------- parsing

def campaign_parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every valid line; headers, blanks and rejected lines are dropped."""
    return C.parse_records(lines(spark, tables_dir))


def campaign_parse_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_keep(lines(spark, tables_dir))


def campaign_parse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_strict(lines(spark, tables_dir))


def campaign_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.quarantine(lines(spark, tables_dir))


def campaign_split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.split_fields(lines(spark, tables_dir))


# Reference SQL (DuckDB, with the line table as view campaign_lines) for positional header
# removal: every line except the one with the smallest line_no of its file.
FIRST_LINE_TRIM_SQL = """
SELECT line_id, file_path, line_no, value
FROM campaign_lines c
WHERE line_no > (SELECT min(line_no) FROM campaign_lines m WHERE m.file_path = c.file_path)
"""

# Reference SQL for the raw field split: one trailing carriage return removed, then every comma cuts.
FIELD_SPLIT_SQL = r"""
SELECT line_id,
       string_split(regexp_replace(value, '\r$', ''), ',') AS fields,
       CAST(len(string_split(regexp_replace(value, '\r$', ''), ',')) AS INTEGER) AS n_fields
FROM campaign_lines
"""


def campaign_trim_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional header removal: the first line of every file goes, whatever it holds."""
    raw = lines(spark, tables_dir).select("line_id", "file_path", "line_no", "value")
    return trim_rows(raw, ["file_path"], "line_no", head=1, tail=0).select("line_id", "file_path", "line_no", "value")


def campaign_drop_columns(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = ("job",)) -> DataFrame:
    return drop_columns(campaign_parse_records(spark, tables_dir), *names)


def campaign_schema_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared schema and the schema after each plan step, from the analysed plan only."""
    records = campaign_parse_records(spark, tables_dir)
    declared = records.select(*[F.col(C.output_name(n)).alias(n) for n, _ in C.DECLARED_SCHEMA])
    _, schemas = apply_steps(declared, [remove_columns("job")])
    return schema_table(spark, schemas)


def campaign_format_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid records without job as comma-separated lines, also written as a text folder."""
    records = drop_columns(campaign_parse_records(spark, tables_dir), "job")
    formatted = C.format_records(records)
    out = out_dir or new_run_dir(spark, "campaign_format_records")
    formatted.select("line").write.mode("errorifexists").text(f"{out}/lines")
    return formatted


# ---------------------------------------------------------------- ingest

def ingest(spark: SparkSession, lines_path: str, out_dir: str) -> tuple[DataFrame, list]:
    """Whole ingest: class every line, write clean records (without job) and the quarantine.

    Returns the per-file counts and the schema after each plan step.
    """
    raw = C.load_lines(spark, lines_path)
    # every line is parsed once; the tables below are reads of the classed lines
    C.classify_lines(raw).write.mode("errorifexists").partitionBy("kind").parquet(f"{out_dir}/lines")
    classed = spark.read.parquet(f"{out_dir}/lines")
    records = classed.filter(F.col("kind") == "record").select(*C.META, *C.record_columns())
    clean, schemas = apply_steps(records, [remove_columns("job")])
    clean.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    classed.filter(F.col("kind") == "rejected").select(*C.META, "value", "reason", "n_fields") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    schema_table(spark, schemas).write.mode("errorifexists").parquet(f"{out_dir}/schemas")
    counts = classed.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.sum((F.col("kind") == k).cast("bigint")).alias(f"n_{name}") for k, name in
          (("header", "header"), ("blank", "blank"), ("record", "valid"), ("rejected", "rejected"))],
    )
    return counts, schemas


def campaign_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "campaign_ingest")
    counts, _ = ingest(spark, f"{tables_dir}/campaign_lines.parquet", out)
    counts.write.mode("errorifexists").parquet(f"{out}/file_counts")
    return spark.read.parquet(f"{out}/file_counts")


def folder_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder tree of exported text files: its valid records without job, written as a table.

    ``file_path`` is the path below ``folder``.
    """
    out = out_dir or new_run_dir(spark, "campaign_folder")
    records = C.classify_lines(C.read_lines(spark, folder)).filter(F.col("kind") == "record")
    records.select("file_path", *C.record_columns(with_job=False)).write.mode("errorifexists").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def campaign_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of records equal in all 13 parsed fields: smallest line_id, size, files."""
    records = campaign_parse_records(spark, tables_dir)
    groups = records.groupBy(*C.record_columns()).agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_path").alias("n_files"),
    )
    return groups.filter(F.col("copies") >= 2).select("first_line_id", "copies", "n_files")


# ---------------------------------------------------------------- examples

def examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = campaign_parse_records(spark, tables_dir)
    return to_examples(records.select("line_id", *FEATURES, "subscribe"), "line_id", "subscribe", NUM_CLASSES, FEATURES)


def campaign_to_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return examples(spark, tables_dir)


def campaign_one_hot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = examples(spark, tables_dir)
    return ex.select("line_id", "label", one_hot("label", NUM_CLASSES).alias("label_vector"))


def batched_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples with pos, batch_id (100 per batch in line order) and the seeded holdout split.

    Numbering rows and fitting bounds each read their input more than once, so the parsed
    examples and the split result are written once to the shared work folder and read
    back: the line parse runs exactly once per job.
    """
    parsed = materialize(examples(spark, tables_dir), "campaign_examples")
    batched = assign_batches(parsed, "line_id", BATCH_SIZE)
    return materialize(batch_holdout(batched, "line_id", N_TRAIN, BATCH_SIZE, HOLDOUT_SEED), "campaign_batches")


def parsed_columns(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """The named columns of the valid records, written once and read back.

    Row numbering scans its input several times (bucket bounds, bucket counts, the rows
    themselves); reading a written table keeps the line parse to a single pass.
    """
    return materialize(campaign_parse_records(spark, tables_dir).select(*cols), "campaign_records")


def campaign_assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = parsed_columns(spark, tables_dir, "line_id")
    return assign_batches(records, "line_id", BATCH_SIZE).select("line_id", "pos", "batch_id")


def campaign_batch_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batched_examples(spark, tables_dir).select("line_id", "batch_id", "split")


def campaign_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.split_counts(batched_examples(spark, tables_dir).select("split"))


def campaign_holdout_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = parsed_columns(spark, tables_dir, "line_id", "subscribe", "duration")
    batched = batch_holdout(assign_batches(records, "line_id", BATCH_SIZE), "line_id", N_TRAIN, BATCH_SIZE, HOLDOUT_SEED)
    return batched.groupBy("split", "subscribe").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration").cast("bigint").alias("total_duration")
    )


def fit_bounds(train: DataFrame, features_col: str = "features", width: int = len(FEATURES)) -> DataFrame:
    """Per-position min and max over the given rows (one partial aggregate)."""
    aggs = []
    for k in range(width):
        v = F.element_at(features_col, k + 1)
        aggs += [F.min(v).alias(f"min_{k}"), F.max(v).alias(f"max_{k}")]
    return train.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)


def bounds_table(spark: SparkSession, bounds_row, names=FEATURES) -> DataFrame:
    rows = [(n, k, bounds_row[f"min_{k}"], bounds_row[f"max_{k}"], bounds_row["n_rows"]) for k, n in enumerate(names)]
    return spark.createDataFrame(rows, "feature string, position int, min_value double, max_value double, n_rows bigint")


def campaign_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = batched_examples(spark, tables_dir).filter(F.col("split") == "train")
    stacked = fit_bounds(train)
    return stacked.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(k).alias("position"), F.col(f"min_{k}").alias("min_value"),
                 F.col(f"max_{k}").alias("max_value"), F.col("n_rows").alias("n_rows"))
        for k, n in enumerate(FEATURES)
    ])))


def minmax_scale(df: DataFrame, mins: list[float], maxs: list[float], col: str = "features") -> F.Column:
    """``(x - min) / (max - min)`` per position, 0.0 where the bounds are equal; not clipped."""
    lo = F.array(*[F.lit(float(v)) for v in mins])
    hi = F.array(*[F.lit(float(v)) for v in maxs])
    return F.transform(
        F.col(col),
        lambda x, i: F.when(F.element_at(hi, i + 1) == F.element_at(lo, i + 1), F.lit(0.0)).otherwise(
            (x - F.element_at(lo, i + 1)) / (F.element_at(hi, i + 1) - F.element_at(lo, i + 1))
        ),
    )


def fitted_bounds(batched: DataFrame) -> tuple[list[float], list[float], int]:
    """Fit the scaling bounds on the training rows (a small driver-side model)."""
    row = fit_bounds(batched.filter(F.col("split") == "train")).first()
    mins = [row[f"min_{k}"] for k in range(len(FEATURES))]
    maxs = [row[f"max_{k}"] for k in range(len(FEATURES))]
    return mins, maxs, row["n_rows"]


def campaign_minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    batched = batched_examples(spark, tables_dir)
    mins, maxs, _ = fitted_bounds(batched)
    return batched.select("line_id", "split", minmax_scale(batched, mins, maxs).alias("scaled"), "label")


def example_table(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, list[float], list[float]]:
    """Write the training-ready table (scaled features, label, batch, split) and its bounds."""
    batched = batched_examples(spark, tables_dir)
    mins, maxs, n_rows = fitted_bounds(batched)
    table = batched.select("line_id", "batch_id", "split", minmax_scale(batched, mins, maxs).alias("features"), "label")
    # sorted by batch inside each file, so a training round's batch-range filter skips row groups
    table.sortWithinPartitions("batch_id", "line_id").write.mode("errorifexists").parquet(f"{out_dir}/examples")
    spark.createDataFrame(
        [(n, k, float(mins[k]), float(maxs[k]), int(n_rows)) for k, n in enumerate(FEATURES)],
        "feature string, position int, min_value double, max_value double, n_rows bigint",
    ).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/bounds")
    return f"{out_dir}/examples", mins, maxs


def campaign_example_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "campaign_example_table")
    path, _, _ = example_table(spark, tables_dir, out)
    return spark.read.parquet(path)


def campaign_shuffle_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = campaign_parse_records(spark, tables_dir).select("line_id")
    return shuffle_rows(records, "line_id", 42, limit=1000).select("line_id", "pos")


def campaign_weighted_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = parsed_columns(spark, tables_dir, "line_id")
    return weighted_split(records, "line_id", 42, (("train", 0.8), ("test", 0.2))).select("line_id", "pos", "split")


def campaign_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles (rank error well under 1% of n) of duration, age and campaign."""
    records = campaign_parse_records(spark, tables_dir)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    feats = ["duration", "age", "campaign"]
    agg = records.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 10000).alias(f) for f in feats])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"), F.element_at(F.col(f), i + 1).alias("value"))
        for f in feats for i, q in enumerate(probs)
    ])))


# ---------------------------------------------------------------- stored models

def model_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    models, layers = model_tables(spark, tables_dir)
    return M.validate_models(models, layers)


def networks(spark: SparkSession, tables_dir: str, model_ids=None, require=False):
    models, layers = model_tables(spark, tables_dir)
    return M.valid_networks(models, layers, model_ids, require)


def campaign_score_stored_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    nets = networks(spark, tables_dir)
    scores = score_examples(examples(spark, tables_dir), nets)
    out = out_dir or new_run_dir(spark, "campaign_score_stored_model")
    scores.write.mode("errorifexists").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def campaign_predict_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    nets = networks(spark, tables_dir)
    scores = score_examples(examples(spark, tables_dir), nets)
    return predict_classes(scores, class_names_table(spark, nets))


def campaign_extract_features(spark: SparkSession, tables_dir: str, model_id: int = FEATURE_MODEL,
                              layer: int = 1) -> DataFrame:
    nets = networks(spark, tables_dir, [model_id], require=True)
    acts = score_examples(examples(spark, tables_dir), nets, stop_after=layer, output="activations")
    return acts.select("model_id", "line_id", F.lit(layer).cast("int").alias("layer"), "activations")


def held_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batched_examples(spark, tables_dir).filter(F.col("split") == "test").select("line_id", "features", "label")


def with_predictions(spark: SparkSession, rows: DataFrame, nets, keep=("label",)) -> DataFrame:
    """Each row's prediction by each network, beside its ``keep`` columns."""
    return predict_classes(score_examples(rows, nets, keep=keep), class_names_table(spark, nets), keep=keep)


def test_predictions(spark: SparkSession, tables_dir: str, model_ids=None) -> tuple[DataFrame, list]:
    """Held-out examples scored by the given valid models (all when ``None``), and these models."""
    nets = networks(spark, tables_dir, model_ids, require=model_ids is not None)
    return with_predictions(spark, held_out(spark, tables_dir), nets), nets


def campaign_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds, _ = test_predictions(spark, tables_dir, [EVAL_MODEL])
    return E.confusion_matrix(preds, "label", "prediction", NUM_CLASSES)


def campaign_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds, nets = test_predictions(spark, tables_dir, [EVAL_MODEL])
    return E.class_report(E.confusion_matrix(preds, "label", "prediction", NUM_CLASSES), nets[0].class_names)


def campaign_classification_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classification_summary(campaign_class_report(spark, tables_dir))


def campaign_prediction_report(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The first ``limit`` held-out records by line_id, with features, expected and predicted class."""
    nets = networks(spark, tables_dir, [EVAL_MODEL], require=True)
    first = E.prediction_report(held_out(spark, tables_dir), "line_id", limit)
    report = with_predictions(spark, first, nets, keep=("features", "label")).select(
        "line_id", "features", F.col("label").alias("expected"), "prediction", "prediction_name",
        (F.col("label") == F.col("prediction")).alias("correct"),
    )
    return E.prediction_report(report, "line_id")


def campaign_model_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid model on the same held-out rows, ranked by accuracy (ties share a rank)."""
    preds, _ = test_predictions(spark, tables_dir)
    models, _ = model_tables(spark, tables_dir)
    y, p = F.col("label"), F.col("prediction")
    per = preds.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y == p).cast("bigint")).alias("_right"),
        F.sum(((p == 1) & (y == 1)).cast("bigint")).alias("_tp"),
        F.sum((p == 1).cast("bigint")).alias("_pp"),
        F.sum((y == 1).cast("bigint")).alias("_ap"),
    )
    from pyspark.sql import Window

    scored = per.join(models.select("model_id", "name", "version"), "model_id").select(
        "model_id", "name", "version", "n", (F.col("_right") / F.col("n")).alias("accuracy"),
        F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).alias("precision_yes"),
        F.when(F.col("_ap") > 0, F.col("_tp") / F.col("_ap")).alias("recall_yes"),
        (F.col("_pp") / F.col("n")).alias("predicted_yes_rate"),
    )
    # one row per valid model: a window over a handful of rows
    return scored.withColumn("rank", F.rank().over(Window.orderBy(F.col("accuracy").desc())).cast("int"))


def campaign_model_save_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid model to a new location, read it back from there alone, and score."""
    nets = networks(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "model_save_roundtrip")
    models_path, layers_path = M.save_networks(spark, nets, out)
    reloaded = M.valid_networks(*M.load_tables(spark, models_path, layers_path))
    return score_examples(examples(spark, tables_dir), reloaded)
