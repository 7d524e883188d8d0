"""Campaign planning jobs: whom to call, what a model's ranking is worth, which segments respond.

Each public function takes ``(spark, tables_dir)`` like the jobs of :mod:`canopy.plans.campaign`
and reads the same tables.  A table without valid records gives an empty result.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from canopy.functions.ranking import with_range_position
from canopy.operators.scoring import score_examples
from canopy.operators.tabular import to_examples
from canopy.plans import campaign
from canopy.session import new_run_dir, ship_package
from canopy.sources import campaign as C

YES = "yes"
CALLS_PER_BRANCH = 100
SCORE_DECIMALS = 8
# Share of the variance that the kept components carry together.
KEPT_VARIANCE = 0.95
# Characters with the Unicode property White_Space.
WHITE_SPACE = ("\t\n\v\f\r\x20\x85\xa0"
               "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
               "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def yes_scores(examples: DataFrame, networks, keep=()) -> DataFrame:
    """``model_id, line_id, score`` and the ``keep`` columns: the rounded score of the class 'yes'."""
    position = F.create_map(*[F.lit(v) for n in networks for v in (n.model_id, n.class_names.index(YES) + 1)])
    score = F.element_at("scores", F.element_at(position, F.col("model_id")))
    return score_examples(examples, networks, keep=keep).select(
        "model_id", "line_id", *keep, F.round(score, SCORE_DECIMALS).alias("score"))


def campaign_call_list(spark: SparkSession, tables_dir: str, calls: int = CALLS_PER_BRANCH) -> DataFrame:
    """The ``calls`` best-scored clients of each branch who have not subscribed yet.

    A branch is the folder that holds its export files.  Equal records of a branch are one client.
    Every task keeps only its own best rows of each branch before the shuffle, so a branch with
    most of the records is no heavier than another.
    """
    networks = campaign.networks(spark, tables_dir, [campaign.EVAL_MODEL], require=True)
    open_records = campaign.campaign_parse_records(spark, tables_dir).filter(F.col("subscribe") == 0)
    clients = open_records.withColumn("branch", F.element_at(F.split("file_path", "/"), -2)) \
        .groupBy("branch", *C.record_columns()).agg(F.min("line_id").alias("line_id"))
    examples = to_examples(clients, "line_id", "subscribe", campaign.NUM_CLASSES, campaign.FEATURES, keep=["branch"])
    best_first = Window.partitionBy("branch").orderBy(F.col("score").desc(), "line_id")
    ranked = yes_scores(examples, networks, keep=["branch"]).withColumn("rank", F.row_number().over(best_first))
    return ranked.filter(F.col("rank") <= calls).select("branch", "rank", "line_id", "score")


def campaign_gain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and tenth of the held-out records, best-scored first: subscribers, gain and lift."""
    networks = [n for n in campaign.networks(spark, tables_dir) if YES in n.class_names]
    test = campaign.batched_examples(spark, tables_dir).filter(F.col("split") == "test")
    scored = yes_scores(test, networks, keep=["label"]).withColumn("loss_order", -F.col("score"))
    ranked = with_range_position(scored, ["model_id"], ["loss_order", "line_id"])
    sizes = ranked.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("all_subscribed"))
    tenth = (F.floor(10 * F.col("pos") / F.col("n")) + 1).cast("int")
    tenths = ranked.join(F.broadcast(sizes), "model_id") \
        .groupBy("model_id", tenth.alias("tenth"), "n", "all_subscribed") \
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("label").cast("bigint").alias("n_subscribed"))
    so_far = F.sum("n_subscribed").over(Window.partitionBy("model_id").orderBy("tenth"))  # ten rows a model
    some = F.col("all_subscribed") > 0
    return tenths.select(
        "model_id", "tenth", "n_records", "n_subscribed",
        F.when(some, so_far / F.col("all_subscribed")).alias("gain"),
        F.when(some, (F.col("n_subscribed") / F.col("n_records")) / (F.col("all_subscribed") / F.col("n"))).alias("lift"),
    )


@F.pandas_udf(StringType())
def segment_name(job: pd.Series) -> pd.Series:
    """One spelling per job: compatibility characters unified, lower case, no outer white space."""
    return job.map(lambda j: None if j is None else unicodedata.normalize("NFKC", j).lower().strip(WHITE_SPACE))


def segment_rates(records: DataFrame) -> DataFrame:
    """Subscription rate and mean call duration by job and education, with subtotals and total.

    Records are added up by the job as written first, so names are unified once per spelling.
    """
    ship_package(records.sparkSession)
    spellings = records.groupBy("job", "education").agg(
        F.count(F.lit(1)).alias("n"), F.sum("subscribe").alias("subscribed"), F.sum("duration").alias("duration"))
    segments = spellings.withColumn("job", segment_name("job")).cube("job", "education").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("subscribed").cast("bigint").alias("n_subscribed"),
        F.sum("duration").alias("_duration"))
    return segments.filter("n > 0").select(
        "job", "education", "n", "n_subscribed", (F.col("n_subscribed") / F.col("n")).alias("subscribe_rate"),
        (F.col("_duration") / F.col("n")).alias("mean_duration"))


def campaign_segment_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_rates(campaign.campaign_parse_records(spark, tables_dir))


def principal_components(train: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Means, deviations, variances (falling) and loadings (a row each) of standardised ``features``.

    Spark adds up the covariances in one pass; only the ``width x width`` matrix is solved here.
    """
    value = [F.element_at("features", i + 1) for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    # merged partial covariances of a constant aren't exactly 0, so its bounds tell it
    row = train.agg(*[F.avg(v) for v in value], *[F.min(v) < F.max(v) for v in value],
                    *[F.covar_pop(value[i], value[j]) for i, j in pairs]).first()
    if row[0] is None:
        raise ValueError("no training rows")
    covariance = np.zeros((width, width))
    for (i, j), c in zip(pairs, row[2 * width:]):
        covariance[i, j] = covariance[j, i] = c
    deviation = np.where(row[width:2 * width], np.sqrt(np.diag(covariance)), 0.0)
    inverse = np.divide(1.0, deviation, out=np.zeros(width), where=deviation > 0)
    variance, vectors = np.linalg.eigh(covariance * np.outer(inverse, inverse))
    variance = np.where(variance < 1e-9, 0.0, variance)
    return np.array(row[:width]), deviation, variance[::-1], vectors.T[::-1]


def project(means, deviations, loadings) -> F.Column:
    """The values of ``features`` on each component, as an array."""
    def on(weights):
        terms = [(F.element_at("features", i + 1) - float(means[i])) * float(w / deviations[i])
                 for i, w in enumerate(weights) if deviations[i] > 0]
        return sum(terms, F.lit(0.0))
    return F.array(*[on(weights) for weights in loadings])


def campaign_reduce_dimensions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Principal components of the training rows; writes every record in its kept components.

    ``{out}/scaling`` and ``{out}/components`` hold all that new records need.
    """
    out = out_dir or new_run_dir(spark, "campaign_reduce_dimensions")
    rows = campaign.batched_examples(spark, tables_dir)
    means, deviations, variances, loadings = principal_components(
        rows.filter(F.col("split") == "train"), len(campaign.FEATURES))
    total = variances.sum()
    shares = variances / total if total > 0 else variances
    reached = np.cumsum(shares)
    n_kept = int(np.argmax(reached >= KEPT_VARIANCE - 1e-12)) + 1 if total > 0 else 0
    table = [(k + 1, float(variances[k]), float(shares[k]), float(reached[k]), k < n_kept, loadings[k].tolist())
             for k in range(len(variances))]
    spark.createDataFrame(table, "component int, variance double, share double, cumulative_share double, "
                                 "kept boolean, loadings array<double>") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{out}/components")
    scaling = [(name, k, float(means[k]), float(deviations[k])) for k, name in enumerate(campaign.FEATURES)]
    spark.createDataFrame(scaling, "feature string, position int, mean double, deviation double") \
        .coalesce(1).write.mode("errorifexists").parquet(f"{out}/scaling")
    rows.select("line_id", "split", "label", project(means, deviations, loadings[:n_kept]).alias("components")) \
        .write.mode("errorifexists").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/components")
