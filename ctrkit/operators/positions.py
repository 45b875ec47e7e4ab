"""Position of each row inside its group, in a given order, without putting a
whole group into one task.

``row_number()`` over a window partitioned by the group sorts each group in
a single task, so one hot group (say a third of all rows) becomes one
straggler. Here the rows are range-partitioned on (group, order): the
sampled bounds split a large group over many partitions. Each partition is
sorted locally, every row notes its partition and its index inside it, and
a small table of per-(partition, group) counts gives each partition's
offset inside its group. The position is offset + local index.

The tagged rows are checkpointed to the shared checkpoint folder, so the
counts and the rows read the same saved partitioning even if a task is
recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.operators.joins import checked_broadcast
from ctrkit.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | record index


def group_positions(df: DataFrame, group: str, order: list[str], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of the row inside its ``group``
    in the order of ``order`` (which must be unique within a group)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n_parts, group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), _LOCAL_BITS))
    )
    tagged = materialize(tagged)
    counts = (tagged.groupBy("_part", group)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # At most one row per (partition, group) pair: partitions + groups rows.
    offsets = checked_broadcast(offsets)
    offsets = offsets.withColumnRenamed("_part", "_opart").withColumnRenamed(group, "_ogroup")
    out = tagged.join(offsets, (F.col("_part") == F.col("_opart"))
                      & F.col(group).eqNullSafe(F.col("_ogroup")))
    return out.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + 1) \
        .drop("_part", "_local", "_first", "_offset", "_opart", "_ogroup")
