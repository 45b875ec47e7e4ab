"""One name for subcategories that are spelled in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unify_names(impressions: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per spelling: ``subcat, unified, imp, listed``.

    Spellings are one name if they are equal without blanks at their ends and in lower
    case. ``unified`` is the one with the most impressions, of equals the first by its
    bytes. Impressions are added up by exact spelling first, so what is sorted grows
    with the number of spellings only.
    """
    spelled = (impressions.where(F.col("subcat").isNotNull()).groupBy("subcat").agg(F.count(F.lit(1)).alias("imp"))
               .withColumn("listed", F.lit(False))
               .unionByName(listed.where(F.col("subcat").isNotNull())
                            .select("subcat", F.lit(0).cast("bigint").alias("imp"), F.lit(True).alias("listed")))
               .groupBy("subcat").agg(F.sum("imp").alias("imp"), F.max("listed").alias("listed")))
    same = Window.partitionBy(F.lower(F.trim("subcat"))).orderBy(F.desc("imp"), "subcat")
    return spelled.select("subcat", F.first("subcat").over(same).alias("unified"), "imp", "listed")
