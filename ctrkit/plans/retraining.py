"""Training week after week: each run is delivered under its run day and judged
on the days after it, next to the models of the run before.

A run day's folder holds that day's deliveries, of which the last complete one is
in force. So a failed run changes nothing, and repeating a run day replaces only
its own delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import evaluation as EV
from ctrkit.operators.encoding import attach_rates, tables_from_long
from ctrkit.operators.modelling import WEIGHTS
from ctrkit.operators.rates import CTR_TABLES
from ctrkit.operators.sampling import keep_bound
from ctrkit.plans.log_queries import landed
from ctrkit.plans.model_queries import train_and_publish_run
from ctrkit.plans.preprocess import TEST_DAYS, TRAIN_DAYS, valid_rows
from ctrkit.session import materialize, scratch_path
from ctrkit.sources import files

RUN_DAYS = ("2024-01-16", "2024-01-23", "2024-01-30")
TRAINING_DAYS, JUDGED_DAYS = 15, 7


def latest_run(spark: SparkSession, dest: str) -> str | None:
    """The delivery in force of the latest run day that has a complete one."""
    for day in sorted(files.list_names(spark, dest), reverse=True):
        if version := files.latest(spark, f"{dest}/{day}"):
            return version
    return None


def delivered_tables(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """The four lookup tables of a delivery."""
    long = None
    for name, keys in CTR_TABLES.items():
        rows = files.read_with_schema(spark, f"{version}/{name}_ctr").select(
            F.lit(name).alias("ctr_table"),
            *((F.col(key) if key in keys else F.lit(None).cast("int")).alias(key) for key in ("age", "gender", "geo")),
            "ctr")
        long = rows if long is None else long.union(rows)
    return tables_from_long(long)


def delivered_models(spark: SparkSession, version: str) -> DataFrame:
    return (spark.read.parquet(f"{version}/report").where(F.col("status") == "ok")
            .select("subcat", "intercept", *WEIGHTS))


def _aucs(rows: DataFrame, models: DataFrame, name: str) -> DataFrame:
    """AUC of each segment's model on encoded rows."""
    scored = EV.score_rows(rows, models, ["age_ctr", "gender_ctr", "geo_ctr"])
    return EV.auc(EV.score_counts(scored)).select("subcat", F.col("auc").alias(name))


def retrain(spark: SparkSession, lines: DataFrame, dest: str, run_day: str, before: str | None = None) -> DataFrame:
    """Train on the 15 days before ``run_day``, deliver the run, and judge it on the 7
    days from ``run_day``. ``before`` is the delivery to compare with.

    One row per segment: its status, its labelled test rows and clicks, and the AUC of
    the new and of the earlier model on them, each with its own click rates. An AUC is
    null without a model or without both classes.
    """
    day = dt.date.fromisoformat(run_day)
    tested = (day, day + dt.timedelta(days=JUDGED_DAYS - 1))
    version, report, test = train_and_publish_run(
        spark, lines, f"{dest}/{run_day}", (day - dt.timedelta(days=TRAINING_DAYS), day - dt.timedelta(days=1)), tested)
    labelled = test.where(F.col("clk").isin(0, 1))
    sizes = labelled.groupBy("subcat").agg(F.count(F.lit(1)).alias("n_test"), F.sum("clk").cast("bigint").alias("n_clicks"))
    found = (report.select("subcat", "status").join(sizes, "subcat", "left")
             .join(_aucs(labelled, delivered_models(spark, version), "auc"), "subcat", "left"))
    if before is None:
        found = found.withColumn("stale_auc", F.lit(None).cast("double"))
    else:
        rows = valid_rows(spark.read.parquet(f"{version}/decoded"), tested).where(F.col("clk").isin(0, 1))
        earlier = attach_rates(rows, delivered_tables(spark, before))
        found = found.join(_aucs(earlier, delivered_models(spark, before), "stale_auc"), "subcat", "left")
    return materialize(found.select(
        F.lit(day).alias("run_day"), "subcat", "status", F.coalesce("n_test", F.lit(0)).alias("n_test"),
        F.coalesce("n_clicks", F.lit(0)).alias("n_clicks"), "auc", "stale_auc"))


def weekly_retraining(spark: SparkSession, root: str, dest: str | None = None,
                      run_days: tuple[str, ...] = RUN_DAYS) -> DataFrame:
    """The runs of several weeks in turn, delivered to ``dest`` (default: a new folder
    under the checkpoint folder), each beside the models of the run before."""
    dest, before, found = dest or scratch_path(spark, "weekly-runs"), None, None
    for run_day in run_days:
        judged = retrain(spark, landed(spark, root), dest, run_day, before)
        found = judged if found is None else found.union(judged)
        before = files.latest(spark, f"{dest}/{run_day}")
    return found


def calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test days scored by models trained on the days before, with and without a
    correction for the sampling of non-clicks.

    Training keeps non-clicks at one rate k, which multiplies the odds of a click by
    1 / k. Adding ln k to the intercept undoes that, so that predicted and observed
    click rates can be compared.
    """
    version, _, test = train_and_publish_run(spark, landed(spark, root), scratch_path(spark, "published"),
                                             TRAIN_DAYS, TEST_DAYS)
    scored = EV.score_rows(test, delivered_models(spark, version), ["age_ctr", "gender_ctr", "geo_ctr"])
    totals = files.read_with_schema(spark, f"{version}/age_ctr").agg(F.sum("imp").alias("n"), F.sum("clk").alias("c")).first()
    rate = min(1.0, keep_bound(totals.n or 0, totals.c or 0))
    score = F.col("score")
    return scored.select("imp_id", "subcat", "clk", "score",
                         (score * rate / (score * rate + 1 - score)).alias("calibrated_score"))
