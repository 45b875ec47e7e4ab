"""Positions inside a group from the range-partitioned rank equal
row_number() over the group, also when one group holds a third of the rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ctrkit.operators.positions import group_positions


def test_positions_with_a_hot_group(spark):
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 11 == 0, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 97).cast("string"))).alias("g"),
        ((F.col("id") * 7919) % n).alias("o"))
    got = group_positions(df, "g", ["o"], partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert got.count() == n
    assert got.exceptAll(want.select(*got.columns)).count() == 0
