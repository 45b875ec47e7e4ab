"""Training rows per segment: listed-segment selection, label hygiene, the
size gate and the positional holdout split.

A segment is a subcategory named in the segment list, matched by exact text
(case and blanks matter; a null subcategory never matches). Only rows whose
label is 0 or 1 are modelled; other labels are counted and left out.

The frames here use one layout, whatever the source: ``subcat``, the order
columns that fix the row order inside a segment, the three features
``agectr, genctr, geoctr`` and the label ``clk``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.positions import group_positions

FEATURES = ["agectr", "genctr", "geoctr"]
MIN_ROWS = 60
TRAIN_SHARE = 0.75


def is_label(c="clk"):
    return F.col(c).isin(0, 1).eqNullSafe(True)


def listed(rows: DataFrame, segments: DataFrame, column: str = "subcat") -> DataFrame:
    """Rows whose ``column`` equals a segment list value exactly: one
    semi-join for all segments. The list is small by nature; it is still
    broadcast only after a checked count."""
    seg = checked_broadcast(segments.select(F.col("subcat").alias("_seg")).distinct())
    return rows.join(seg, rows[column] == seg["_seg"], "left_semi")


def label_hygiene(rows: DataFrame, column: str = "psubcat") -> DataFrame:
    """Per subcategory (exact text, null one group): all rows, null labels,
    labels other than 0/1, and clicks."""
    clk = F.col("clk")
    return rows.groupBy(column).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(clk.isNull(), 1)).alias("n_null_label"),
        F.count(F.when(clk.isNotNull() & ~clk.isin(0, 1), 1)).alias("n_other_label"),
        F.count(F.when(clk == 1, 1)).alias("n_clicks"))


def segment_sizes(rows: DataFrame, segments: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Every segment list value with its count of labelled rows (0 when it has
    none) and whether that reaches ``min_rows``."""
    counts = (rows.where(is_label()).groupBy("subcat")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    seg = segments.select("subcat").distinct()
    return (seg.join(counts, "subcat", "left")
            .select("subcat", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
            .withColumn("eligible", F.col("n_rows") >= F.lit(min_rows)))


def holdout_split(rows: DataFrame, sizes: DataFrame, order: list[str],
                  share: float = TRAIN_SHARE) -> DataFrame:
    """Labelled rows of eligible segments with ``fold``: the first
    ``floor(share * n)`` rows of a segment in ``order`` train, all others
    validate. Positional, not random and not stratified.

    Positions come from a range-partitioned rank, so a hot segment is spread
    over many tasks.
    """
    eligible = checked_broadcast(sizes.where("eligible").select("subcat", "n_rows"))
    lab = rows.where(is_label()).join(eligible, "subcat")
    pos = group_positions(lab, "subcat", order)
    cut = F.floor(F.col("n_rows") * F.lit(share))
    return pos.withColumn("fold", F.when(F.col("pos") <= cut, F.lit("train")).otherwise(F.lit("valid"))) \
        .drop("pos")


def scoped_rows(folded: DataFrame, scopes=("train", "all"), features: list[str] = FEATURES) -> DataFrame:
    """The fitted row sets: scope ``train`` is the train fold, scope ``all``
    every row of the segment."""
    parts = []
    for scope in scopes:
        src = folded.where(F.col("fold") == "train") if scope == "train" else folded
        parts.append(src.select("subcat", F.lit(scope).alias("scope"), *features, "clk"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_moments(scoped: DataFrame) -> DataFrame:
    """Row count, mean and sample deviation (divisor n - 1) of each feature
    per (segment, scope). Partial aggregation on the map side, so a hot
    segment costs one small partial row per task."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.stddev_samp(f).alias(f"sd_{f}")]
    return scoped.groupBy("subcat", "scope").agg(*aggs)


def class_presence(folded: DataFrame) -> DataFrame:
    """Per segment: whether both folds hold both a click and a non-click."""
    def has(fold, label):
        return F.max(F.when((F.col("fold") == fold) & (F.col("clk") == label), 1).otherwise(0))
    return (folded.groupBy("subcat")
            .agg((has("train", 1) * has("train", 0) * has("valid", 1) * has("valid", 0))
                 .alias("_both"))
            .select("subcat", (F.col("_both") == 1).alias("both_classes")))
