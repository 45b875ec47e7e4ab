"""Scores for every impression: subcategories too thin for a model of their own are
scored by their category's model, or by one over all rows.

The models of all levels come from one training job. A segment is then a level with
its value, so the segments of a level are gated, fitted and judged like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators.evaluation import logistic, margin
from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.modelling import WEIGHTS
from ctrkit.plans.log_queries import training_and_test_sets
from ctrkit.plans.training import SegmentTraining, training_set_rows
from ctrkit.session import materialize

LEVELS = ("subcat", "cat", "all")  # the first that has a model scores the row
RATES = ["age_ctr", "gender_ctr", "geo_ctr"]


def _segment(level: str) -> Column:
    """A row's segment at a level; null if its value is."""
    return F.lit("all:") if level == "all" else F.concat(F.lit(f"{level}:"), F.col(level))


def level_models(training_set: DataFrame) -> DataFrame:
    """``segment, model`` for every segment of every level that passes all gates."""
    leveled = materialize(training_set_rows(training_set.withColumn(
        "subcat", F.explode(F.array_compact(F.array(*map(_segment, LEVELS)))))))
    report = SegmentTraining(leveled, leveled.select("subcat").distinct(), ["src_file", "line_no"]).report()
    return report.where(F.col("status") == "ok").select(
        F.col("subcat").alias("segment"), F.struct("intercept", *WEIGHTS).alias("model"))


def fallback_scores(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows with ``level`` and ``score`` of the first level that has a model for them,
    both null if none has. No row is lost."""
    models = checked_broadcast(models)
    for level in LEVELS:
        one = models.where(F.startswith("segment", F.lit(f"{level}:"))).toDF(f"_{level}", f"_{level}_model")
        rows = rows.join(one, _segment(level) == F.col(f"_{level}"), "left")
    found = F.coalesce(*(F.when(F.col(f"_{level}_model").isNotNull(),
                                F.struct(F.lit(level).alias("level"), F.col(f"_{level}_model").alias("model")))
                         for level in LEVELS))
    score = logistic(margin(F.col("_found.model.intercept"), [F.col(f"_found.model.{w}") for w in WEIGHTS],
                            [F.col(rate) for rate in RATES]))
    return (rows.withColumn("_found", found).withColumns({"level": F.col("_found.level"), "score": score})
            .drop("_found", *(f"_{level}{end}" for level in LEVELS for end in ("", "_model"))))


def score_with_fallback_models(spark: SparkSession, root: str) -> DataFrame:
    """Every encoded test impression with the score of the closest model there is."""
    training_set, test_set = training_and_test_sets(spark, root)
    return fallback_scores(test_set, level_models(training_set)).select("imp_id", "cat", "subcat", "level", "score")
