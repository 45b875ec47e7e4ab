"""Click-rate tables of many run days: weekly runs, their restatement after late
landings, and a training set whose rates were known before each impression.

A run day has the tables of the fifteen days before it, with the product filter
decided inside that window. Landed lines are decoded once and counted per day, and
the windows of all run days are added up from these counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrkit.functions import logline as L
from ctrkit.operators.daily_counts import LENGTH, daily_counts, days_before, run_days_of, window_rates
from ctrkit.operators.ingest import ingest_impressions, record_fields
from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.sampling import downsample_negatives
from ctrkit.plans.preprocess import TRAIN_DAYS, TrainingSide
from ctrkit.session import materialize
from ctrkit.sources import files
from ctrkit.sources.log_lines import restrict_days

KEYS = ["run_day", "ctr_table", "age", "gender", "geo"]
MEASURES = ["imp", "clk", "ctr"]


def _dates(run_days) -> list[dt.date]:
    return [run if isinstance(run, dt.date) else dt.date.fromisoformat(run) for run in run_days]


def _all_days(runs: list[dt.date], length: int) -> tuple[dt.date, dt.date]:
    return days_before(min(runs), length)[0], days_before(max(runs), length)[1]


def backfill_ctr_tables(spark: SparkSession, lines: DataFrame, out_root: str,
                        run_days, length: int = LENGTH) -> DataFrame:
    """Rebuild and publish the tables of each run day; returns them as one
    long table ``run_day, ctr_table, age, gender, geo, imp, clk, ctr``.

    Each run's tables go to its own dated folder as a new version with a marker, so
    rerunning one run day replaces only that run's tables."""
    runs = _dates(run_days)
    counts = materialize(daily_counts(ingest_impressions(lines, _all_days(runs, length))))
    rates = materialize(window_rates(counts.withColumn("windows", run_days_of(F.col("day"), runs, length))))
    result = None
    for run in runs:
        run_root = f"{out_root.rstrip('/')}/run_day={run}"
        version = files.new_version(run_root)
        rates.where(F.col("run_day") == F.lit(run)).drop("run_day").write.mode("errorifexists").parquet(version)
        files.publish(spark, run_root, version)
        back = spark.read.parquet(version).select(F.lit(run).alias("run_day"), "*")
        result = back if result is None else result.unionByName(back)
    return result


def _midnight_after(run: dt.date) -> Column:
    """The end of a run day in UTC, in microseconds, whatever the session's time zone."""
    return F.lit(((run - dt.date(1970, 1, 1)).days + 1) * 86_400_000_000)


def restated_rates(lines: DataFrame, run_days, length: int = LENGTH) -> DataFrame:
    """The rates of each run day as its run could see them (``then_``) beside those of
    all that has landed since (``now_``), for every key on either side.

    A landed copy of a line is in force from its landing to the next copy's. So each
    copy is decoded once and knows the runs that saw it.
    """
    runs = _dates(run_days)
    landed, following = F.unix_micros("landed_at"), F.col("_next")
    copies = (L.with_parsed(restrict_days(lines, _all_days(runs, length)))
              .select("src_file", "line_no", "landed_at", L.day_of_source(F.col("src_file")).alias("day"),
                      *record_fields(F.col("line")))
              .withColumn("_next", F.lead(landed).over(Window.partitionBy("src_file", "line_no").orderBy("landed_at")))
              .where(F.col("reject_reason").isNull()))
    seen = run_days_of(F.col("day"), runs, length, lambda run: (landed < _midnight_after(run)) & (
        following.isNull() | (following >= _midnight_after(run))))
    now = F.when(following.isNull(), run_days_of(F.col("day"), runs, length)).otherwise(F.array().cast("array<date>"))
    counts = materialize(daily_counts(copies.withColumns({"seen": seen, "now": now}), "seen", "now"))

    def side(windows: str, name: str) -> DataFrame:
        other = {"then": "now", "now": "then"}[name]
        return window_rates(counts, windows).select(
            *KEYS, *(F.col(m).alias(f"{name}_{m}") for m in MEASURES),
            *(F.lit(None).alias(f"{other}_{m}") for m in MEASURES))

    return (side("seen", "then").unionByName(side("now", "now")).groupBy(*KEYS)
            .agg(*(F.max(f"{name}_{m}").alias(f"{name}_{m}") for name in ("then", "now") for m in MEASURES)))


def past_rate_rows(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows with ``age_ctr``, ``gender_ctr`` and ``geo_ctr`` from the tables of their own
    day; a row whose key is null or absent there is dropped."""
    saved = materialize(rates)
    for key in ("age", "gender", "geo"):
        table = saved.where((F.col("ctr_table") == key) & F.col(key).isNotNull()).select(
            F.col("run_day").alias("day"), key, F.col("ctr").alias(f"{key}_ctr"))
        rows = rows.join(checked_broadcast(table), ["day", key])
    return rows


def point_in_time_rows(impressions: DataFrame, side: TrainingSide, days: tuple = TRAIN_DAYS,
                       length: int = LENGTH) -> DataFrame:
    """The sampled training rows of ``days``, with rates over the ``length`` days before
    each row's own day. So no click has a part in its own features.

    ``impressions`` must reach back that far; ``side`` is the training side of ``days``."""
    first, last = _dates(days)
    runs = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    sampled = downsample_negatives(side.rows, side.n_rows, side.n_clicks, side.factor, side.seed)
    counts = materialize(daily_counts(impressions))
    rates = window_rates(counts.withColumn("windows", run_days_of(F.col("day"), runs, length)))
    return past_rate_rows(sampled, rates).select(
        "imp_id", "name", "cat", "subcat", "age_ctr", "gender_ctr", "geo_ctr", "clk")
