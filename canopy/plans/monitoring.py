"""Watching new campaign records for signs that a classifier needs retraining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.plans import campaign, upkeep
from canopy.session import materialize

REPORT_SCHEMA = "month string, feature string, n_month bigint, n_earlier bigint, mean_month double, mean_earlier double, distance double"


def drift(values: DataFrame) -> DataFrame:
    """How far each month's values of a feature lie from those of all earlier months.

    ``values`` holds month, feature, value and n, how often the value occurs.  ``distance`` is the largest
    difference between the two cumulative distributions.  A feature's first month has no row.

    Running sums go over distinct values, one column per month; no step after the count sees single records.
    """
    months = sorted(row["month"] for row in values.select("month").distinct().collect())
    if len(months) < 2:
        return values.sparkSession.createDataFrame([], REPORT_SCHEMA)
    here = [F.sum(F.when(F.col("month") == month, F.col("n")).otherwise(0)).alias(f"n{i}") for i, month in enumerate(months)]
    upto = Window.partitionBy("feature").orderBy("value")
    running = values.groupBy("feature", "value").agg(*here).select(
        "feature", "value", *[F.col(f"n{i}") for i in range(len(months))],
        *[F.sum(f"n{i}").over(upto).alias(f"upto{i}") for i in range(len(months))])
    # the counts of all months before each one, at every value
    running = running.select("*", *[
        sum((F.col(f"{kind}{k}") for k in range(i)), F.lit(0)).alias(f"{kind}_before{i}")
        for i in range(1, len(months)) for kind in ("n", "upto")])
    sizes = running.groupBy("feature").agg(*[F.sum(f"{kind}{i}").alias(f"{kind}{i}_all") for i in range(1, len(months)) for kind in ("n", "n_before")])

    def report(i: int) -> Column:
        n, before = F.col(f"n{i}_all"), F.col(f"n_before{i}_all")
        gap = F.abs(F.try_divide(F.col(f"upto{i}"), n) - F.try_divide(F.col(f"upto_before{i}"), before))
        return F.struct(
            F.lit(months[i]).alias("month"), F.max(n).alias("n_month"), F.max(before).alias("n_earlier"),
            F.try_divide(F.sum(F.col("value") * F.col(f"n{i}")), F.max(n)).alias("mean_month"),
            F.try_divide(F.sum(F.col("value") * F.col(f"n_before{i}")), F.max(before)).alias("mean_earlier"), F.max(gap).alias("distance"))

    reports = running.join(F.broadcast(sizes), "feature").groupBy("feature").agg(F.array(*[report(i) for i in range(1, len(months))]).alias("months"))
    found = reports.select("feature", F.inline("months")).filter("n_month > 0 AND n_earlier > 0")
    return found.select("month", "feature", "n_month", "n_earlier", "mean_month", "mean_earlier", "distance")


def campaign_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month and feature, the label among them: means and distance from all earlier records."""
    records = upkeep.monthly_examples(campaign.lines(spark, tables_dir))
    names = F.array(*[F.lit(name) for name in [*campaign.FEATURES, "subscribe"]])
    values = F.concat("features", F.array(F.col("label").cast("double")))
    each = records.select("month", F.inline(F.arrays_zip(names.alias("feature"), values.alias("value"))))
    return drift(materialize(each.toDF("month", "feature", "value").groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n")), "monthly_values"))
