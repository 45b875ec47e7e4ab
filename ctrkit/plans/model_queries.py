"""Model-side reports and jobs, each a function of (spark, root) where
``root`` is the folder holding the tables as Parquet
(``train_sample_rows.parquet``, ``segment_list.parquet``,
``model_exports.parquet``, ``imp_log_lines.parquet``, ...).

The training-table queries model ``train_sample_rows`` against
``segment_list``, ordering rows by ``row_no``. ``train_and_publish`` and
``out_of_time_evaluation`` build their training set from the raw logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import evaluation as EV
from ctrkit.operators import rates
from ctrkit.operators.encoding import attach_rates
from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.modelling import WEIGHTS, chosen_fits, fit_paths
from ctrkit.operators.monitoring import model_drift
from ctrkit.operators.segments import (feature_moments, holdout_split, label_hygiene, listed,
                                       scoped_rows, segment_sizes)
from ctrkit.operators.targeting import clicks_by_rank, rank_subcategories
from ctrkit.plans import log_queries as LQ
from ctrkit.plans.preprocess import (TEST_DAYS, TRAIN_DAYS, TrainingSide, span, valid_rows, write_decoded,
                                     write_training_outputs)
from ctrkit.plans.training import (REPORT_COLUMNS, SegmentTraining, parse_model_json, read_model_json,
                                   sample_rows, training_set_rows, write_model_json)
from ctrkit.session import scratch_path
from ctrkit.sources import files

ORDER = ["row_no"]
LOG_ORDER = ["src_file", "line_no"]


def train_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/train_sample_rows.parquet")


def segment_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/segment_list.parquet").select("subcat")


def _rows(spark, root):
    return sample_rows(train_table(spark, root))


def _training(spark, root) -> SegmentTraining:
    return SegmentTraining(_rows(spark, root), segment_table(spark, root), ORDER)


# -- segment selection and gates --

def select_listed_segments(spark: SparkSession, root: str) -> DataFrame:
    rows = train_table(spark, root)
    return listed(rows, segment_table(spark, root), "psubcat").select("row_no", "psubcat", "clk")


def label_hygiene_query(spark: SparkSession, root: str) -> DataFrame:
    return label_hygiene(train_table(spark, root))


def segment_size_gate(spark: SparkSession, root: str) -> DataFrame:
    return segment_sizes(_rows(spark, root), segment_table(spark, root))


def holdout_split_query(spark: SparkSession, root: str) -> DataFrame:
    sizes = segment_sizes(_rows(spark, root), segment_table(spark, root))
    return holdout_split(_rows(spark, root), sizes, ORDER).select("row_no", "subcat", "fold")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    sizes = segment_sizes(_rows(spark, root), segment_table(spark, root))
    folded = holdout_split(_rows(spark, root), sizes, ORDER)
    return feature_moments(scoped_rows(folded))


# -- fits --

def lambda_search(spark: SparkSession, root: str) -> DataFrame:
    t = _training(spark, root)
    return t.holdout_paths().select("subcat", "k", "lambda", "deviance", "chosen")


def fit_segment_models(spark: SparkSession, root: str) -> DataFrame:
    t = _training(spark, root)
    return t.holdout_fits().select("subcat", F.col("n").alias("n_train"), "lambda_max", "lambda",
                                   "intercept", *WEIGHTS)


def refit_coefficients(spark: SparkSession, root: str) -> DataFrame:
    t = _training(spark, root)
    ok = t.report().where(F.col("status") == "ok").select("subcat")
    rows = t.fittable_rows.join(checked_broadcast(ok), "subcat", "left_semi")
    return chosen_fits(fit_paths(scoped_rows(rows, ("all",)))).select(
        "subcat", F.col("n").alias("n_rows"), "intercept", *WEIGHTS)


def train_segment_models(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The model report. The model file and the counts of rows left out for their
    label become the current version at ``dest`` (default: a folder under the
    checkpoint folder) once both are written; a fit that fails stops the job before."""
    dest = dest or scratch_path(spark, "segment-models")
    report = _training(spark, root).report()
    version = files.new_version(dest)
    excluded = label_hygiene(train_table(spark, root)).where("n_null_label + n_other_label > 0")
    files.write_with_schema(excluded.drop("n_clicks"), f"{version}/excluded_labels")
    write_model_json(report, f"{version}/model")
    files.publish(spark, dest, version)
    return report.select(*REPORT_COLUMNS)


# -- evaluation with a fixed coefficient table --

def _validation_rows(spark, root):
    t = _training(spark, root)
    return t.fittable_rows.where(F.col("fold") == "valid")


def score_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Validation rows scored with one shared table: intercept -4, weight 10
    on each feature."""
    return _validation_rows(spark, root).select("row_no", "subcat", "clk",
                                                EV.fixed_score().alias("score"))


def _fixed_counts(spark, root):
    return EV.score_counts(score_impressions(spark, root))


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    return EV.curve(_fixed_counts(spark, root)).select(
        "subcat", "threshold", "tp", "fp", "tn", "fn", "precision", "recall", "accuracy", "f1")


def segment_auc(spark: SparkSession, root: str) -> DataFrame:
    return EV.auc(_fixed_counts(spark, root))


def auc_gate(spark: SparkSession, root: str) -> DataFrame:
    return EV.auc_gate(segment_auc(spark, root))


def best_f1_point(spark: SparkSession, root: str) -> DataFrame:
    return EV.best_f1_point(EV.curve(_fixed_counts(spark, root)))


def binned_segment_auc(spark: SparkSession, root: str) -> DataFrame:
    return EV.binned_auc(_fixed_counts(spark, root))


# -- files --

def read_training_set(spark: SparkSession, root: str) -> DataFrame:
    """train_sample_rows written as headerless CSV with a schema sidecar and
    read back by position."""
    path = scratch_path(spark, "training_set")
    files.write_with_schema(train_table(spark, root), path)
    return files.read_with_schema(spark, path)


def segment_list_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "segment_list")
    files.write_lines(segment_table(spark, root), "subcat", path)
    return files.read_lines(spark, path)


def write_model_json_query(spark: SparkSession, root: str) -> DataFrame:
    """The model report rendered as one JSON file and parsed back."""
    path = scratch_path(spark, "model_json")
    write_model_json(_training(spark, root).report(), path)
    return read_model_json(spark, path)


def parse_model_exports(spark: SparkSession, root: str) -> DataFrame:
    exports = spark.read.parquet(f"{root}/model_exports.parquet").select("run_day", "model_json") \
        .dropDuplicates(["run_day", "model_json"])
    return parse_model_json(exports, "model_json", ["run_day"])


def score_with_published_models(spark: SparkSession, root: str,
                                run_day: str = LQ.PUBLISHED_RUN) -> DataFrame:
    """Test-day rows encoded with run ``run_day``'s CTR tables, scored with
    its models; rows of a subcategory without a model are left out."""
    models = (parse_model_exports(spark, root)
              .where((F.col("run_day") == F.lit(dt.date.fromisoformat(run_day))) & F.col("has_model"))
              .select("subcat", "intercept", *WEIGHTS).dropDuplicates(["subcat"]))
    encoded = LQ.encode_with_published_ctr(spark, root)
    return EV.score_rows(encoded, models, ["age_ctr", "gender_ctr", "geo_ctr"]).select(
        "imp_id", "subcat", "score")


def _published_models(spark: SparkSession, root: str, run_day: str) -> DataFrame:
    return (parse_model_exports(spark, root)
            .where((F.col("run_day") == F.lit(dt.date.fromisoformat(run_day))) & F.col("has_model"))
            .select("subcat", "intercept", *WEIGHTS).dropDuplicates(["subcat"]))


def recommend_subcategories(spark: SparkSession, root: str, run_day: str = LQ.PUBLISHED_RUN) -> DataFrame:
    """The subcategories ranked for every audience under the run of ``run_day``."""
    return rank_subcategories(LQ.published_tables(spark, root, run_day), _published_models(spark, root, run_day))


def targeting_replay(spark: SparkSession, root: str, run_day: str = LQ.PUBLISHED_RUN) -> DataFrame:
    """Whether test-day viewers clicked more on what ``recommend_subcategories`` ranks higher."""
    shown = attach_rates(LQ.impressions(spark, root, TEST_DAYS), LQ.published_tables(spark, root, run_day))
    return clicks_by_rank(shown, recommend_subcategories(spark, root, run_day))


def model_coefficient_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each published model's coefficients and metrics changed since the segment's last model."""
    return model_drift(parse_model_exports(spark, root).where("has_model"))


def daily_score_calibration(spark: SparkSession, root: str,
                            run_day: str = LQ.PUBLISHED_RUN) -> DataFrame:
    """Per test day and subcategory: labelled impressions, clicks, observed
    click rate and the mean score of run ``run_day``'s model, with their gap.

    Published scores come from a model trained on downsampled rows with no
    intercept correction, so the gap is expected to be positive; its day to
    day movement shows how the model drifts out of time. One aggregation
    over the scored rows (broadcast lookups and models, no row shuffle
    before it).
    """
    models = (parse_model_exports(spark, root)
              .where((F.col("run_day") == F.lit(dt.date.fromisoformat(run_day))) & F.col("has_model"))
              .select("subcat", "intercept", *WEIGHTS).dropDuplicates(["subcat"]))
    test = LQ.impressions(spark, root, TEST_DAYS).where(F.col("clk").isin(0, 1))
    encoded = attach_rates(test, LQ.published_tables(spark, root, run_day))
    scored = EV.score_rows(encoded, models, ["age_ctr", "gender_ctr", "geo_ctr"])
    return (scored.groupBy("day", "subcat")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("clk").cast("bigint").alias("n_clicks"),
                 F.avg("score").alias("mean_score"))
            .withColumn("click_rate", F.col("n_clicks") / F.col("n_rows"))
            .withColumn("score_gap", F.col("mean_score") - F.col("click_rate")))


# -- end-to-end --

def train_and_publish_run(spark: SparkSession, lines: DataFrame, out_root: str,
                          train_days: tuple = TRAIN_DAYS, test_days: tuple | None = None):
    """Build the training set from raw lines, train the per-subcategory
    models on it and publish the CTR tables and the model file.

    Everything is written to a new version folder under ``out_root``; the
    publish marker is added only after the segment list, the four CTR
    tables, the training set, the report and the model file are complete.
    A failing fit raises before that, leaving the earlier delivery in force.
    Returns ``(version_path, report, test_rows)``; ``test_rows`` are the
    encoded test days when ``test_days`` is given.
    """
    version = files.new_version(out_root)
    days = span(train_days, test_days) if test_days else train_days
    windows = [train_days, test_days] if test_days else [train_days]
    write_decoded(lines, f"{version}/decoded", days, windows)
    decoded = spark.read.parquet(f"{version}/decoded")
    side = TrainingSide(valid_rows(decoded, train_days))
    write_training_outputs(side, version)
    training_set = files.read_with_schema(spark, f"{version}/training_set")
    # Segments are the non-null subcategories. Decoding reads an empty
    # subcategory as null, and the list file writes null as an empty line.
    segments = files.read_lines(spark, f"{version}/segment_list").where(F.col("subcat") != "")
    report = SegmentTraining(training_set_rows(training_set), segments, LOG_ORDER).report()
    report.write.mode("errorifexists").parquet(f"{version}/report")
    write_model_json(spark.read.parquet(f"{version}/report"), f"{version}/model")
    test_rows = None
    if test_days:
        test_rows = side.test_set(valid_rows(decoded, test_days))
        files.write_with_schema(test_rows, f"{version}/test_set")
        test_rows = files.read_with_schema(spark, f"{version}/test_set")
    files.publish(spark, out_root, version)
    return version, spark.read.parquet(f"{version}/report"), test_rows


def train_and_publish(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "published")
    _, report, _ = train_and_publish_run(spark, LQ.landed(spark, root), out)
    return report.select(*REPORT_COLUMNS)


def out_of_time_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The models of a train-and-publish run judged on the test days that
    follow its training window."""
    out = scratch_path(spark, "published")
    _, report, test = train_and_publish_run(spark, LQ.landed(spark, root), out,
                                            TRAIN_DAYS, TEST_DAYS)
    models = report.where(F.col("status") == "ok").select("subcat", "intercept", *WEIGHTS)
    rows = test.where(F.col("clk").isin(0, 1))
    scored = EV.score_rows(rows, models, ["age_ctr", "gender_ctr", "geo_ctr"])
    return EV.calibration(scored)


def deliver_bundle(spark: SparkSession, tables: dict[str, DataFrame], report: DataFrame, dest: str) -> DataFrame:
    """Deliver CTR tables by name and the model file to ``dest``, in place of the
    delivery before. Returns the rows of each artifact, counted as delivered.

    All artifacts go to a new version folder, and one marker then puts them in force
    together. Until then, and for good if the run fails, ``delivered`` gives the
    earlier ones.
    """
    version = files.new_version(dest)
    counts = []
    for table, rows in tables.items():
        path = f"{version}/{table}_ctr"
        files.write_with_schema(rows, path)
        counts.append((f"{table}_ctr", files.read_with_schema(spark, path).count()))
    write_model_json(report, f"{version}/model")
    counts.append(("model", read_model_json(spark, f"{version}/model").count()))
    files.publish(spark, dest, version)
    return spark.createDataFrame(counts, "artifact string, n_rows bigint")


def delivered(spark: SparkSession, dest: str) -> dict[str, str]:
    """Where each artifact of the delivery in force at ``dest`` lies; empty before the first."""
    version = files.latest(spark, dest)
    return {name: f"{version}/{name}" for name in files.list_names(spark, version)} if version else {}


def export_bundle(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Deliver the four CTR tables (from the logs) and the model file (from the
    training table) to ``dest``, by default a lasting folder in the warehouse."""
    side = LQ._training_side(spark, root)
    dest = dest or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/click_model_delivery"
    return deliver_bundle(spark, {table: side.ctr_table(table) for table in rates.CTR_TABLES},
                          _training(spark, root).report(), dest)
