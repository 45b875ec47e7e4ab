"""Monitoring reports over impressions and published CTR snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 0.01 keeps the
# estimate well inside a 5% error bound.
APPROX_DISTINCT_RSD = 0.01


def daily_segment_rates(impressions: DataFrame) -> DataFrame:
    """``day, subcat, imp, clk, ctr`` over all impressions (null subcat is
    one group). Partial aggregation on the map side; one small shuffle."""
    return (impressions.groupBy("day", "subcat")
            .agg(F.count(F.lit(1)).alias("imp"),
                 F.coalesce(F.sum("clk"), F.lit(0)).cast("bigint").alias("clk"))
            .withColumn("ctr", F.col("clk") / F.col("imp")))


def approx_products_by_day(impressions: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Distinct non-null product names per day from a HyperLogLog++ sketch:
    fixed memory per day however many rows or products there are."""
    return (impressions.groupBy("day")
            .agg(F.approx_count_distinct("name", rsd).alias("n_products")))


def snapshot_drift(snapshots: DataFrame) -> DataFrame:
    """Week-over-week change of every published CTR value.

    Repeated rows count once. A key is (ctr_table, age, gender, geo) with
    null equal to null; each (run_day, key) gets the latest earlier run that
    holds the same key. The window is partitioned by the key, so work
    spreads over keys, and snapshots are small by nature (one row per run,
    table and key).
    """
    keys = ["ctr_table", "age", "gender", "geo"]
    snap = snapshots.select("run_day", *keys, "ctr").dropDuplicates(["run_day", *keys])
    w = Window.partitionBy(*keys).orderBy("run_day")
    return (snap.withColumn("prev_run_day", F.lag("run_day").over(w))
            .withColumn("prev_ctr", F.lag("ctr").over(w))
            .select("run_day", *keys, "ctr", "prev_run_day", "prev_ctr",
                    (F.col("ctr") - F.col("prev_ctr")).alias("delta")))


MODEL_MEASURES = ["intercept", "w_agectr", "w_genctr", "w_geoctr", "auc", "accuracy", "precision", "recall", "f1"]


def model_drift(models: DataFrame) -> DataFrame:
    """Change of each coefficient and holdout metric since the segment's last model.

    ``models``: ``run_day, subcat`` and the measures, one row per published model;
    repeated rows count once. Runs that gave a segment no model are passed over. One
    row per run, segment and measure; without an earlier model, or where either value
    is missing, ``delta`` is null.
    """
    w = Window.partitionBy("subcat").orderBy("run_day")
    before = models.dropDuplicates(["run_day", "subcat"]).select(
        "*", *(F.lag(name).over(w).alias(f"prev_{name}") for name in ["run_day", *MODEL_MEASURES]))
    measures = F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"),
                                  F.col(f"prev_{name}").alias("prev_value")) for name in MODEL_MEASURES))
    return (before.select("run_day", "subcat", "prev_run_day", F.inline(measures))
            .select("run_day", "subcat", "measure", "value", "prev_run_day", "prev_value",
                    (F.col("value") - F.col("prev_value")).alias("delta")))
