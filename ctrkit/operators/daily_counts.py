"""Click rates over many overlapping windows, from counts that are taken once.

Impressions are counted per day, product and audience. Such counts can be added
up, so each day is read once, however many windows it lies in. ``windows`` in a
table of counts holds the labels of the windows that a row belongs to. Rows are
repeated for each of their windows only after they are down to a few keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.operators.rates import KEY_COLUMNS, ctr_tables_long
from ctrkit.sources.log_lines import in_days

LENGTH = 15


def days_before(run_day: str | dt.date, length: int = LENGTH) -> tuple[dt.date, dt.date]:
    """The first and last of the ``length`` days before a run day."""
    run = run_day if isinstance(run_day, dt.date) else dt.date.fromisoformat(run_day)
    return run - dt.timedelta(days=length), run - dt.timedelta(days=1)


def run_days_of(day: Column, run_days: list[dt.date], length: int = LENGTH, where=lambda run: F.lit(True)) -> Column:
    """The run days, as an array, whose window holds ``day``; of these, those that ``where`` admits."""
    return F.array_compact(F.array(*(
        F.when(in_days(day, days_before(run, length)) & where(run), F.lit(run)) for run in run_days)))


def daily_counts(impressions: DataFrame, *more: str) -> DataFrame:
    """``imp`` and ``clk`` per day, product, audience and the columns named in ``more``."""
    return impressions.groupBy("day", "name", *KEY_COLUMNS, *more).agg(
        F.count(F.lit(1)).alias("imp"), F.coalesce(F.sum("clk"), F.lit(0)).cast("bigint").alias("clk"))


def window_rates(counts: DataFrame, windows: str = "windows", label: str = "run_day") -> DataFrame:
    """The four click-rate tables of every window, in one table led by the window's label.

    A product counts in a window if it was clicked there; which windows those are is
    one short row a product.
    """
    clicked = (counts.where(F.col("name").isNotNull() & (F.col("clk") != 0))
               .select("name", F.explode(windows).alias(label), "clk")
               .groupBy("name", label).agg(F.sum("clk").alias("clicks")).where("clicks > 0")
               .groupBy("name").agg(F.collect_set(label).alias("_clicked")))
    few = (counts.join(clicked, "name")
           .select(F.array_intersect(windows, "_clicked").alias("_windows"), *KEY_COLUMNS, "imp", "clk")
           .groupBy("_windows", *KEY_COLUMNS).agg(F.sum("imp").alias("imp"), F.sum("clk").alias("clk")))
    return ctr_tables_long(few.withColumn(label, F.explode("_windows")), label)
