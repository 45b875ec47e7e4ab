"""Negative downsampling at one global rate.

A row is kept if ``clk = 1`` or ``u < factor * C / N``, with N rows and C
clicks overall (bound 0 when N = 0) and ``u`` a seeded hash draw of the
row's id. Any label other than 1, null included, is a non-click. A
non-click therefore survives with probability ``min(1, factor * C / N)``:
nothing is dropped once the overall CTR reaches 1 / factor.

The draw hashes the impression id, so a rerun or a recomputed task keeps
exactly the same rows. The scores of a model trained on the sample
overstate the true CTR; no correction is made for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.functions.logline import seeded_draw

DEFAULT_FACTOR = 2.5
DEFAULT_SEED = 42


def keep_bound(total_imp: int, total_clk: int, factor: float = DEFAULT_FACTOR) -> float:
    """The draw bound ``factor * C / N`` (0 when there are no rows)."""
    return 0.0 if not total_imp else factor * total_clk / total_imp


def keep_rule(clk: Column, imp_id: Column, bound: float, seed: int = DEFAULT_SEED) -> Column:
    return (clk == 1).eqNullSafe(True) | (seeded_draw(imp_id, seed) < F.lit(bound))


def downsample_negatives(rows: DataFrame, total_imp: int, total_clk: int,
                         factor: float = DEFAULT_FACTOR, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every click and a seeded share of the other rows."""
    bound = keep_bound(total_imp, total_clk, factor)
    return rows.where(keep_rule(F.col("clk"), F.col("imp_id"), bound, seed))


def sampling_audit(rows: DataFrame, total_imp: int, total_clk: int,
                   factor: float = DEFAULT_FACTOR, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per subcategory: clicks, other rows before and after sampling, and the
    global keep rate ``min(1, factor * C / N)``."""
    bound = keep_bound(total_imp, total_clk, factor)
    is_click = (F.col("clk") == 1).eqNullSafe(True)
    kept = keep_rule(F.col("clk"), F.col("imp_id"), bound, seed)
    return (rows.groupBy("subcat")
            .agg(F.count(F.when(is_click, 1)).alias("n_clicks"),
                 F.count(F.when(~is_click, 1)).alias("n_other"),
                 F.count(F.when(~is_click & kept, 1)).alias("n_other_kept"))
            .withColumn("keep_rate", F.lit(min(1.0, bound))))
