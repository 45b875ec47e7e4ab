"""Choosing what to show: product subcategories ranked for each audience.

An audience is an (age, gender, geo). Its three click rates come from the lookup
tables that a training run published, and each subcategory's model turns them
into a click probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.operators.evaluation import logistic, margin
from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.modelling import WEIGHTS

AUDIENCE = ["age", "gender", "geo"]


def rank_subcategories(tables: dict[str, DataFrame], models: DataFrame) -> DataFrame:
    """``age, gender, geo, subcat, score, rank`` for every audience and model.

    ``tables`` are the lookup tables by name. Their keys are buckets, so there are a
    few thousand audiences however many impressions were logged, and the ranking
    needs no logs at all. Equal scores share the better rank.
    """
    audiences = tables["age"].crossJoin(tables["gender"]).crossJoin(tables["geo"])
    score = logistic(margin(F.col("intercept"), [F.col(w) for w in WEIGHTS],
                            [F.col(f"{name}_ctr") for name in AUDIENCE]))
    best_first = Window.partitionBy(*AUDIENCE).orderBy(F.desc("score"))
    return (audiences.crossJoin(checked_broadcast(models.select("subcat", "intercept", *WEIGHTS)))
            .select(*AUDIENCE, "subcat", score.alias("score"))
            .withColumn("rank", F.rank().over(best_first)))


def clicks_by_rank(impressions: DataFrame, ranking: DataFrame) -> DataFrame:
    """``rank, imp, clk, ctr``: how often impressions were clicked, by the rank that
    their subcategory has for their audience (null if it has none). The ranking is
    broadcast after a checked count, so impressions are never shuffled by audience."""
    ranks = checked_broadcast(ranking.select(*AUDIENCE, "subcat", "rank"))
    return (impressions.select(*AUDIENCE, "subcat", "clk").join(ranks, [*AUDIENCE, "subcat"], "left")
            .groupBy("rank").agg(F.count(F.lit(1)).alias("imp"),
                                 F.coalesce(F.sum("clk"), F.lit(0)).cast("bigint").alias("clk"))
            .withColumn("ctr", F.col("clk") / F.col("imp")))
