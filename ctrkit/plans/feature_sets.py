"""Which features earn their place: the models of every subcategory trained on
several feature sets, and judged on the same later days.

All sets go through one training job, a segment being a set with a subcategory. A
feature that a set lacks is constant there, so it gets no weight, and one list of
features scores the rows of every set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import evaluation as EV
from ctrkit.operators.daily_counts import days_before
from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.modelling import weights_of
from ctrkit.plans.backfill import point_in_time_rows
from ctrkit.plans.log_queries import landed
from ctrkit.plans.preprocess import TEST_DAYS, TRAIN_DAYS, TrainingSide, stage_impressions, valid_rows
from ctrkit.plans.training import SegmentTraining
from ctrkit.session import materialize

RATES = ["age_ctr", "gender_ctr", "geo_ctr", "age_gender_ctr"]
FEATURE_SETS = {
    "base": ["age_ctr", "gender_ctr", "geo_ctr"],
    "no_age": ["gender_ctr", "geo_ctr"],
    "no_gender": ["age_ctr", "geo_ctr"],
    "no_geo": ["age_ctr", "gender_ctr"],
    "age_gender": RATES,
}
PAST_ONLY = {"past_only": FEATURE_SETS["base"]}  # rates known before each row's day


def _segment(feature_set, subcat: str = "subcat"):
    return F.concat(feature_set, F.lit(":"), F.col(subcat))


def rows_of_sets(rows: DataFrame, sets: dict[str, list[str]]) -> DataFrame:
    """The rows once for each set, laid out for training, with 0 for a rate it lacks."""
    each = F.array(*(F.struct(F.lit(name).alias("feature_set"), *(
        (F.col(rate) if rate in held else F.lit(0.0)).alias(rate) for rate in RATES)) for name, held in sets.items()))
    place = r"^(.*):([0-9]+)$"
    return (rows.where(F.col("subcat").isNotNull())
            .select("subcat", F.regexp_extract("imp_id", place, 1).alias("src_file"),
                    F.regexp_extract("imp_id", place, 2).cast("bigint").alias("line_no"), "clk", F.inline(each))
            .withColumn("subcat", _segment(F.col("feature_set"))).drop("feature_set"))


def judge_feature_sets(rows: DataFrame, subcats: DataFrame, test: DataFrame, names: list[str]) -> DataFrame:
    """One row per set and subcategory: its status, the labelled test rows and clicks, and
    the AUC of its model on them."""
    segments = materialize(subcats.where(F.col("subcat").isNotNull()).distinct()
                           .select(F.explode(F.array(*map(F.lit, names))).alias("feature_set"), "subcat")
                           .withColumn("segment", _segment(F.col("feature_set"))))
    report = SegmentTraining(rows, segments.select(F.col("segment").alias("subcat")), ["src_file", "line_no"],
                             features=RATES).report()
    vectors = materialize(test.where(F.col("clk").isin(0, 1)).groupBy("subcat", *RATES)
                          .agg(F.count(F.lit(1)).alias("n"), F.sum("clk").cast("bigint").alias("c")))
    tested = vectors.groupBy("subcat").agg(F.sum("n").alias("n_test"), F.sum("c").alias("n_clicks"))
    by_segment = (vectors.join(checked_broadcast(segments), "subcat").drop("subcat")
                  .withColumnRenamed("segment", "subcat"))
    scored = EV.score_rows(by_segment, report.where(F.col("status") == "ok"), RATES, weights=weights_of(RATES))
    aucs = EV.auc(EV.score_counts(scored, count="n", clicks="c")).select(F.col("subcat").alias("segment"), "auc")
    return (segments.join(report.select(F.col("subcat").alias("segment"), "status"), "segment")
            .join(aucs, "segment", "left").join(tested, "subcat", "left")
            .select("feature_set", "subcat", "status", F.coalesce("n_test", F.lit(0)).alias("n_test"),
                    F.coalesce("n_clicks", F.lit(0)).alias("n_clicks"), "auc"))


def compare_feature_sets(spark: SparkSession, root: str) -> DataFrame:
    """How well models on each feature set rank the test days."""
    staged = stage_impressions(spark, landed(spark, root), (days_before(TRAIN_DAYS[0])[0], TEST_DAYS[1]))
    side = TrainingSide(valid_rows(staged, TRAIN_DAYS))
    rows = rows_of_sets(side.training_set("age_gender_ctr"), FEATURE_SETS).unionByName(
        rows_of_sets(point_in_time_rows(valid_rows(staged), side), PAST_ONLY))
    return judge_feature_sets(materialize(rows), side.segment_list(), side.test_set(valid_rows(staged, TEST_DAYS)),
                              [*FEATURE_SETS, *PAST_ONLY])
