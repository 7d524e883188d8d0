"""Keeping the subscription classifier up to date: monthly retraining and fits that stop in time.

Both jobs learn by the exact sums of :mod:`canopy.operators.logistic`.  They write their state after every
month or round, so that a stopped job goes on where it was when it is called again with the same folder.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import logistic as L
from canopy.operators.tabular import to_examples
from canopy.operators.training import attempt
from canopy.plans import campaign
from canopy.session import new_run_dir
from canopy.sources import campaign as C
from canopy.sources.models import DenseLayer, DenseNetwork, save_networks

CLASS_NAMES = ["no", "yes"]
#: Rounds without a new lowest loss after which a fit ends, and the part of a Newton step that a round takes.
PATIENCE, STEP = 5, 0.9


def as_network(model: L.LogisticModel, model_id: int, notes: str | None = None) -> DenseNetwork:
    """The classifier in the layout of stored models, for all scoring jobs."""
    mean, spread = model.scaling
    weights = np.column_stack([np.zeros(len(mean)), model.weights[1:]])
    layer = DenseLayer("softmax", weights, np.array([0.0, model.weights[0]]))
    return DenseNetwork(model_id, "subscribe_logistic", 1, list(campaign.FEATURES), mean, mean + spread, CLASS_NAMES, [layer], notes)


# ---------------------------------------------------------------- month by month

MONTH_SCHEMA = "month string, n_train bigint, n_test bigint, accuracy double, log_loss double, base_log_loss double"


def monthly_examples(lines: DataFrame) -> DataFrame:
    """Features and label of every valid record, with the month (UTC) of its export file."""
    records = C.classify_lines(lines).filter(F.col("kind") == "record")
    seconds = F.unix_micros("file_modified") / 1_000_000
    month = F.date_format(F.to_date(F.lit("1970-01-01")) + F.floor(seconds / 86_400).cast("int"), "yyyy-MM")
    records = records.withColumn("month", month).select("line_id", *campaign.FEATURES, "subscribe", "month")
    return to_examples(records, "line_id", "subscribe", campaign.NUM_CLASSES, campaign.FEATURES, keep=["month"])


def month_report(model: L.LogisticModel, rows: DataFrame, month: str) -> tuple:
    """How well a model that never saw the month's ``rows`` does on them, next to the earlier subscriber share."""
    found, share = L.evaluate(model, rows), model.share
    n, yes = found["n"], found["positives"]
    base = -(yes * math.log(share) + (n - yes) * math.log(1 - share)) / n if 0 < share < 1 else None
    return month, int(model.rows), int(n), found["right"] / n, found["loss"] / n, base


def retrain_monthly(spark: SparkSession, lines: DataFrame, run_dir: str, stop_after: int | None = None) -> DataFrame:
    """Test the classifier on each month's records, then let it learn from them.

    Each month leaves the classifier in ``{run_dir}/state/<month>``: weights, scaling and the curvature that
    weighs what it has learnt.  ``stop_after`` ends the job after that many months, as a stop would.
    """
    parsed, there = attempt(spark, f"{run_dir}/records")
    if not there:
        monthly_examples(lines).write.partitionBy("month").parquet(parsed)
    # the schema is given, as month names would be read as dates
    records = spark.read.schema("line_id bigint, features array<double>, label int, month string").parquet(parsed)
    months = sorted(row["month"] for row in records.select("month").distinct().collect())
    model, reports, done = L.LogisticModel.untrained(len(campaign.FEATURES)), [], 0
    for month in months:
        rows = records.filter(F.col("month") == month)
        state, learnt = attempt(spark, f"{run_dir}/state/{month}")
        if not learnt and done == stop_after:
            break
        report, there = attempt(spark, f"{run_dir}/reports/{month}")
        if not there:
            tested = [month_report(model, rows, month)] if model.rows else []
            spark.createDataFrame(tested, MONTH_SCHEMA).coalesce(1).write.parquet(report)
        if not learnt:
            L.save(spark, L.learn(model, rows), state)
            done += 1
        model = L.load(spark, state)
        reports.append(report)
    return spark.read.schema(MONTH_SCHEMA).parquet(*reports) if reports else spark.createDataFrame([], MONTH_SCHEMA)


def campaign_monthly_retraining(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per month: accuracy and loss of the classifier that learnt from all earlier months."""
    return retrain_monthly(spark, campaign.lines(spark, tables_dir), out_dir or new_run_dir(spark, "campaign_monthly_retraining"))


# ---------------------------------------------------------------- round by round

ROUND_SCHEMA = ("round int, n_fit bigint, n_check bigint, fit_loss double, check_loss double, weights array<double>, "
                "slope array<double>, bend array<double>")


def fit_until_no_gain(spark: SparkSession, fit: DataFrame, check: DataFrame, run_dir: str, stop_after: int | None = None) -> DataFrame:
    """Learn from ``fit`` until ``PATIENCE`` rounds in a row bring no new lowest loss on ``check``.

    Each round leaves its weights, and the slope and curvature that its successor starts from, in
    ``{run_dir}/rounds/<number>``; the scaling lies in ``{run_dir}/scaling``.  Returns all rounds so far.
    """
    if fit.isEmpty() or check.isEmpty():
        return spark.createDataFrame([], ROUND_SCHEMA)
    scaling, there = attempt(spark, f"{run_dir}/scaling")
    if not there:
        L.save(spark, L.with_scaling_of(L.LogisticModel.untrained(len(campaign.FEATURES)), fit), scaling)
    model = L.load(spark, scaling)
    size = len(model.weights)
    weights, (_, slope, bend) = model.weights, (None, None, None)
    best, best_round, number, done, paths = math.inf, 0, 0, 0, []
    while number - best_round < PATIENCE:
        path, there = attempt(spark, f"{run_dir}/rounds/{number + 1:05d}")
        if not there:
            if done == stop_after:
                break
            if slope is None:
                _, slope, bend = L.slopes(model, weights, fit)
            weights = weights - STEP * np.linalg.solve(bend + model.curvature, slope + model.curvature @ weights)
            loss, slope, bend = L.slopes(model, weights, fit)
            checked = L.evaluate(replace(model, weights=weights), check)
            row = (number + 1, int(model.rows), int(checked["n"]), float(loss) / model.rows, checked["loss"] / checked["n"],
                   weights.tolist(), slope.tolist(), bend.ravel().tolist())
            spark.createDataFrame([row], ROUND_SCHEMA).coalesce(1).write.parquet(path)
            done += 1
        saved = spark.read.parquet(path).first()
        weights, slope, bend = np.array(saved["weights"]), np.array(saved["slope"]), np.array(saved["bend"]).reshape(size, size)
        number += 1
        paths.append(path)
        if saved["check_loss"] < best:
            best, best_round = saved["check_loss"], number
    return spark.read.schema(ROUND_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], ROUND_SCHEMA)


def campaign_early_stopping(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per round of a fit that set-aside training batches end; the best round's model is saved.

    Every tenth training batch is set aside.  Test rows play no part.
    """
    out = out_dir or new_run_dir(spark, "campaign_early_stopping")
    train = campaign.batched_examples(spark, tables_dir).filter("split = 'train'")
    aside = F.col("batch_id") % 10 == 9
    rounds = fit_until_no_gain(spark, train.filter(~aside), train.filter(aside), out)
    best = rounds.orderBy("check_loss", "round").first()
    if best:
        model = replace(L.load(spark, attempt(spark, f"{out}/scaling")[0]), weights=np.array(best["weights"]))
        save_networks(spark, [as_network(model, 8002, f"best of all rounds: {best['round']}")], f"{out}/model")
    return rounds.select(
        "round", "n_fit", "n_check", "fit_loss", "check_loss", (F.col("round") == F.lit(best and best["round"])).alias("best")
    )
