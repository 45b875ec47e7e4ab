"""Broadcast only under a checked size: past the bound the join shuffles."""

from ctrkit.operators.joins import checked_broadcast


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        under = big.join(checked_broadcast(small, max_rows=100), "k")
        over = big.join(checked_broadcast(small, max_rows=5), "k")
        assert "BroadcastHashJoin" in _plan(under)
        assert "BroadcastHashJoin" not in _plan(over)
        assert under.count() == over.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
