"""Log-side reports and datasets, each a function of (spark, root) where
``root`` is the folder holding the landed tables as Parquet
(``imp_log_lines.parquet``, ``ctr_snapshots.parquet``, ...).

Single-aggregate reports run as one plan straight off the landed lines.
Jobs that scan the impressions several times (encoding, sampling, the
datasets) first write the decoded lines once to a table in the checkpoint
folder and read that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrkit.operators import ingest as ING
from ctrkit.operators import rates
from ctrkit.operators.daily_counts import days_before
from ctrkit.operators.encoding import first_failed_lookup, attach_rates, tables_from_long
from ctrkit.operators.sampling import downsample_negatives, sampling_audit
from ctrkit.operators.spellings import unify_names
from ctrkit.plans.backfill import backfill_ctr_tables, point_in_time_rows, restated_rates
from ctrkit.plans.preprocess import (TEST_DAYS, TRAIN_DAYS, TrainingSide, preprocess_impression_logs,
                                     span, stage_impressions, valid_rows, write_reject_counts,
                                     write_training_outputs)
from ctrkit.plans.ingest_job import read_impressions, run_ingest
from ctrkit.session import materialize, scratch_path
from ctrkit.sources import files
from ctrkit.sources.log_lines import in_days, read_landed_lines, scan_fields

PUBLISHED_RUN = "2024-01-15"
BACKFILL_RUNS = ("2024-01-16", "2024-01-23", "2024-01-30")


def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_landed_lines(spark, f"{root}/imp_log_lines.parquet")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/ctr_snapshots.parquet")


def impressions(spark: SparkSession, root: str, days: tuple | None = None) -> DataFrame:
    return ING.ingest_impressions(landed(spark, root), days)


def _training_side(spark, root, days=TRAIN_DAYS) -> TrainingSide:
    staged = stage_impressions(spark, landed(spark, root), days)
    return TrainingSide(valid_rows(staged, days))


# -- raw lines --

def scan_impression_logs(spark: SparkSession, root: str) -> DataFrame:
    """Current lines of the training-day folders split into fields."""
    return scan_fields(landed(spark, root), TRAIN_DAYS)


def validate_log_records(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Whether each current line is valid. Rejected lines go to a quarantine table at
    ``rejects``, a new folder (default: one under the checkpoint folder)."""
    path = scratch_path(spark, "checked-lines")
    ING.checked_lines(landed(spark, root)).write.parquet(path)
    checked = spark.read.parquet(path)  # both results come from one pass over the log
    rejected = F.col("reject_reason").isNotNull()
    checked.where(rejected).write.parquet(rejects or scratch_path(spark, "quarantine"))
    return checked.select("imp_id", "day", (~rejected).alias("valid"), "reject_reason")


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    return ING.reject_summary(landed(spark, root))


def decode_strict(spark: SparkSession, root: str) -> DataFrame:
    return ING.decode_strict(landed(spark, root))


def decode_lenient(spark: SparkSession, root: str) -> DataFrame:
    return ING.decode_lenient(landed(spark, root))


def one_hot_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ING.one_hot_anomalies(landed(spark, root))


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return ING.redelivery_report(landed(spark, root))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return ING.late_arrivals_report(landed(spark, root))


def ingest_impression_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landed line into a day-partitioned impression table with
    a quarantine of rejected lines and per-day reject counts, all in a new
    folder under the checkpoint folder; returns the impression table."""
    out = scratch_path(spark, "ingest")
    run_ingest(spark, landed(spark, root), out)
    return read_impressions(spark, out)


def split_by_date(spark: SparkSession, root: str) -> DataFrame:
    imp = impressions(spark, root, span(TRAIN_DAYS, TEST_DAYS))
    period = (F.when(in_days(F.col("day"), TRAIN_DAYS), F.lit("train"))
              .when(in_days(F.col("day"), TEST_DAYS), F.lit("test")))
    return imp.select("imp_id", "day", period.alias("period")).where(F.col("period").isNotNull())


# -- product filter and rates --

def product_clicks(spark: SparkSession, root: str) -> DataFrame:
    return rates.product_clicks(impressions(spark, root, TRAIN_DAYS))


def clicked_products(spark: SparkSession, root: str) -> DataFrame:
    return rates.clicked_products(impressions(spark, root, TRAIN_DAYS))


def keep_clicked_products(spark: SparkSession, root: str) -> DataFrame:
    return rates.keep_clicked_products(impressions(spark, root, TRAIN_DAYS))


def distinct_subcategories(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Subcategories of clicked products, also written as plain text lines to
    ``path``, a new folder (default: one under the checkpoint folder)."""
    found = materialize(rates.distinct_subcategories(keep_clicked_products(spark, root)))
    files.write_lines(found, found.columns[0], path or scratch_path(spark, "subcategories"))
    return found


def _ctr_table(spark, root, table):
    return rates.ctr_by(keep_clicked_products(spark, root), table)


def ctr_by_age(spark: SparkSession, root: str) -> DataFrame:
    return _ctr_table(spark, root, "age")


def ctr_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return _ctr_table(spark, root, "gender")


def ctr_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    return _ctr_table(spark, root, "age_gender")


def ctr_by_geo(spark: SparkSession, root: str) -> DataFrame:
    return _ctr_table(spark, root, "geo")


def ctr_tables_all(spark: SparkSession, root: str) -> DataFrame:
    return rates.ctr_tables_long(rates.ctr_cube(keep_clicked_products(spark, root)))


# -- encoding and sampling --

def global_totals(spark: SparkSession, root: str) -> DataFrame:
    return _training_side(spark, root).global_totals()


def attach_ctr_features(spark: SparkSession, root: str) -> DataFrame:
    return _training_side(spark, root).encoded().select(
        "imp_id", "subcat", "age_ctr", "gender_ctr", "geo_ctr", "age_gender_ctr", "clk")


def downsample_negatives_query(spark: SparkSession, root: str) -> DataFrame:
    side = _training_side(spark, root)
    return downsample_negatives(side.rows, side.n_rows, side.n_clicks).select("imp_id", "clk")


def sampling_audit_query(spark: SparkSession, root: str) -> DataFrame:
    side = _training_side(spark, root)
    return sampling_audit(side.rows, side.n_rows, side.n_clicks)


def build_training_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The training set as stored in ``out``, a new folder (default: one under the
    checkpoint folder), beside the segment list, the CTR tables and the counts of
    rejected lines."""
    out = out or scratch_path(spark, "training-outputs")
    staged = stage_impressions(spark, landed(spark, root), TRAIN_DAYS)
    write_training_outputs(TrainingSide(valid_rows(staged)), out)
    write_reject_counts(staged, out)
    return files.read_with_schema(spark, f"{out}/training_set")


def _both_windows(spark, root):
    staged = stage_impressions(spark, landed(spark, root), span(TRAIN_DAYS, TEST_DAYS),
                               [TRAIN_DAYS, TEST_DAYS])
    return TrainingSide(valid_rows(staged, TRAIN_DAYS)), valid_rows(staged, TEST_DAYS)


def training_and_test_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The sampled training days and the test days, encoded from one decode of both."""
    side, test = _both_windows(spark, root)
    return side.training_set(), side.test_set(test)


def build_test_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The encoded test days as stored in ``out``, a new folder (default: one under
    the checkpoint folder)."""
    out = out or scratch_path(spark, "test-set")
    side, test = _both_windows(spark, root)
    files.write_with_schema(side.test_set(test), out)
    return files.read_with_schema(spark, out)


def unseen_key_drops(spark: SparkSession, root: str) -> DataFrame:
    """Test rows lost to a failed lookup, by the first failing lookup."""
    side, test = _both_windows(spark, root)
    tagged = first_failed_lookup(test.select("imp_id", "age", "gender", "geo"), side.lookups)
    per = tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per failing lookup plus one for rows that kept all four (at
    # most five rows), so the total over them is a window on a tiny table.
    n_all = F.sum("n_rows").over(Window.partitionBy())
    return (per.withColumn("share", F.col("n_rows") / n_all)
            .where(F.col("reason").isNotNull()).select("reason", "n_rows", "share"))


def published_tables(spark: SparkSession, root: str, run_day: str = PUBLISHED_RUN) -> dict:
    snap = snapshots(spark, root).where(F.col("run_day") == F.lit(dt.date.fromisoformat(run_day)))
    return tables_from_long(snap.select("ctr_table", "age", "gender", "geo", "ctr").distinct())


def encode_with_published_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Test days encoded with the tables one earlier run published."""
    test = impressions(spark, root, TEST_DAYS)
    return attach_rates(test, published_tables(spark, root)).select(
        "imp_id", "subcat", "age_ctr", "gender_ctr", "geo_ctr", "age_gender_ctr", "clk")


# -- monitoring --

def train_test_ctr_shift(spark: SparkSession, root: str) -> DataFrame:
    """Each training CTR table next to the same rates over all test-day rows."""
    keys = ["ctr_table", "age", "gender", "geo"]
    train = rates.ctr_tables_long(rates.ctr_cube(keep_clicked_products(spark, root)))
    test = rates.ctr_tables_long(rates.ctr_cube(impressions(spark, root, TEST_DAYS)))
    a = train.select(*keys, F.col("imp").alias("train_imp"), F.col("ctr").alias("train_ctr"))
    b = test.select(*keys, F.col("imp").alias("test_imp"), F.col("ctr").alias("test_ctr"))
    cond = [a[k].eqNullSafe(b[k]) for k in keys]
    j = a.join(b, cond, "full_outer")
    return j.select(*[F.coalesce(a[k], b[k]).alias(k) for k in keys],
                    "train_imp", "train_ctr", "test_imp", "test_ctr")


def ctr_snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    from ctrkit.operators.monitoring import snapshot_drift
    return snapshot_drift(snapshots(spark, root))


def daily_segment_ctr(spark: SparkSession, root: str) -> DataFrame:
    from ctrkit.operators.monitoring import daily_segment_rates
    return daily_segment_rates(impressions(spark, root))


def approx_distinct_products_by_day(spark: SparkSession, root: str) -> DataFrame:
    from ctrkit.operators.monitoring import approx_products_by_day
    return approx_products_by_day(impressions(spark, root))


def weekly_ctr_backfill(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "ctr_backfill")
    return backfill_ctr_tables(spark, landed(spark, root), out, BACKFILL_RUNS)


def restate_weekly_ctr(spark: SparkSession, root: str, run_days: tuple[str, ...] = BACKFILL_RUNS) -> DataFrame:
    """How files that landed late or again changed the rates that each weekly run had
    computed, to see which runs to redo."""
    return restated_rates(landed(spark, root), run_days)


def point_in_time_training_set(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The training set with click rates known before each impression's day, as stored
    in ``out``, a new folder (default: one under the checkpoint folder)."""
    out = out or scratch_path(spark, "point-in-time")
    staged = stage_impressions(spark, landed(spark, root), (days_before(TRAIN_DAYS[0])[0], TRAIN_DAYS[1]))
    side = TrainingSide(valid_rows(staged, TRAIN_DAYS))
    files.write_with_schema(point_in_time_rows(valid_rows(staged), side), out)
    return files.read_with_schema(spark, out)


def unify_subcategory_names(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a subcategory, in the logs or the segment list, with the one name
    that stands for all that differ in case or outer blanks only."""
    listed = spark.read.parquet(f"{root}/segment_list.parquet").select("subcat")
    return unify_names(impressions(spark, root), listed)


def preprocess_impression_logs_query(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "preprocess")
    return preprocess_impression_logs(spark, landed(spark, root), out)


def ctr_tables_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The four tables written as headerless CSV with sidecars, read back."""
    out = scratch_path(spark, "ctr_tables")
    cube = materialize(rates.ctr_cube(keep_clicked_products(spark, root)))
    back = None
    for table, keys in rates.CTR_TABLES.items():
        path = f"{out}/{table}_ctr"
        files.write_with_schema(rates.ctr_table_from_cube(cube, table), path)
        t = files.read_with_schema(spark, path)
        t = t.select(F.lit(table).alias("ctr_table"),
                     *[(F.col(k) if k in keys else F.lit(None).cast("int")).alias(k)
                       for k in ("age", "gender", "geo")], "imp", "clk", "ctr")
        back = t if back is None else back.unionByName(t)
    return back
