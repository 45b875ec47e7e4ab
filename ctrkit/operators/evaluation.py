"""Scoring and holdout evaluation of the segment models.

Every metric here is a function of per-(segment, score) counts: ``pos``
clicks and ``neg`` non-clicks scoring exactly ``score``. Those counts are
one map-side-combined aggregation, so a hot segment never sorts its rows:
the windows that build the curves run over distinct scores only (at most
one per distinct feature vector).

A row is predicted a click when ``score >= threshold``. With P clicks and N
non-clicks of a segment::

    precision = tp / (tp + fp)      recall = tp / P
    accuracy = (tp + tn) / (P + N)  f1 = 2 tp / (2 tp + fp + fn)
    auc = sum over scores s of neg_s * (tp_s - pos_s / 2) / (P * N)

with tp_s the clicks scoring at least s; a ratio with a zero denominator is
null. Holdout metrics are optimistic: a row's own click is part of the
click rates it is scored with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.modelling import WEIGHTS
from ctrkit.operators.segments import FEATURES

MIN_AUC = 0.1
# Score bins of the approximate AUC, each with about the same number of rows.
SCORE_BINS = 1 << 12


def margin(intercept: Column, weights: list[Column], features: list[Column]) -> Column:
    out = intercept
    for w, x in zip(weights, features):
        out = out + w * x
    return out


def logistic(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def score_rows(rows: DataFrame, models: DataFrame, features=FEATURES, how: str = "inner",
               weights=WEIGHTS) -> DataFrame:
    """Adds ``score`` from the model of the row's ``subcat`` (``models``: ``subcat,
    intercept`` and the weights, in the order of the features). Rows without a
    model are left out, or with ``how="left"`` have a null score. The model table
    has one row per segment and is broadcast after a checked count."""
    m = checked_broadcast(models.select("subcat", "intercept", *weights))
    s = logistic(margin(F.col("intercept"), [F.col(w) for w in weights], [F.col(f) for f in features]))
    return rows.join(m, "subcat", how).withColumn("score", s).drop("intercept", *weights)


def fixed_score(features=FEATURES, intercept=-4.0, weight=10.0) -> Column:
    """Score under one coefficient table shared by every segment."""
    return logistic(margin(F.lit(intercept), [F.lit(weight)] * len(features),
                           [F.col(f) for f in features]))


def score_counts(scored: DataFrame, count: str | None = None, clicks: str | None = None) -> DataFrame:
    """``subcat, score, pos, neg``. From scored rows (labels 0/1), or from
    scored vectors with row and click counts given by ``count``/``clicks``."""
    if count is None:
        pos = F.count(F.when(F.col("clk") == 1, 1))
        neg = F.count(F.when(F.col("clk") == 0, 1))
    else:
        pos = F.sum(clicks)
        neg = F.sum(F.col(count) - F.col(clicks))
    return scored.groupBy("subcat", "score").agg(pos.cast("bigint").alias("pos"),
                                                 neg.cast("bigint").alias("neg"))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def curve(counts: DataFrame) -> DataFrame:
    """Confusion counts and ratios at every distinct score threshold."""
    down = Window.partitionBy("subcat").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("subcat")
    c = (counts.withColumn("tp", F.sum("pos").over(down))
         .withColumn("fp", F.sum("neg").over(down))
         .withColumn("P", F.sum("pos").over(whole))
         .withColumn("N", F.sum("neg").over(whole)))
    tp, fp, P, N = F.col("tp"), F.col("fp"), F.col("P"), F.col("N")
    return c.select(
        "subcat", F.col("score").alias("threshold"),
        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        (N - fp).cast("bigint").alias("tn"), (P - tp).cast("bigint").alias("fn"),
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, P).alias("recall"),
        _ratio(tp + N - fp, P + N).alias("accuracy"),
        _ratio(2 * tp, 2 * tp + fp + (P - tp)).alias("f1"),
        "pos", "neg", "P", "N")


def auc(counts: DataFrame) -> DataFrame:
    """``subcat, n_pos, n_neg, auc`` (ties count one half; null with one
    class)."""
    c = curve(counts)
    return (c.groupBy("subcat")
            .agg(F.first("P").cast("bigint").alias("n_pos"), F.first("N").cast("bigint").alias("n_neg"),
                 F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_area"))
            .select("subcat", "n_pos", "n_neg",
                    F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                           F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc")))


def binned_auc(counts: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Approximate AUC from score bins that hold about equally many rows: scores
    in one bin count as tied. Counts are exact."""
    rows, segment = F.col("pos") + F.col("neg"), Window.partitionBy("subcat")
    before = F.sum(rows).over(segment.orderBy("score")) - rows
    binned = (counts.withColumn("score", F.floor(before / F.sum(rows).over(segment) * bins))
              .groupBy("subcat", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    return auc(binned).where(F.col("auc").isNotNull())


def auc_gate(aucs: DataFrame, min_auc: float = MIN_AUC) -> DataFrame:
    """``passed`` when auc >= min_auc (equality passes; a null auc fails)."""
    return aucs.select("subcat", "auc",
                       (F.col("auc") >= F.lit(min_auc)).eqNullSafe(True).alias("passed"))


def best_f1_point(curve_rows: DataFrame) -> DataFrame:
    """Per segment, the threshold of highest non-null F1 (the highest
    threshold on a tie), with accuracy, precision and recall there."""
    w = Window.partitionBy("subcat").orderBy(F.desc("f1"), F.desc("threshold"))
    return (curve_rows.where(F.col("f1").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("subcat", "threshold", "f1", "accuracy", "precision", "recall"))


def calibration(scored: DataFrame) -> DataFrame:
    """Per segment: rows, clicks, AUC, mean score and click rate."""
    stats = scored.groupBy("subcat").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("clk") == 1, 1)).alias("n_clicks"),
        F.avg("score").alias("mean_score"))
    return (stats.join(auc(score_counts(scored)).select("subcat", "auc"), "subcat")
            .select("subcat", "n_test", "n_clicks", "auc", "mean_score",
                    (F.col("n_clicks") / F.col("n_test")).alias("click_rate")))
