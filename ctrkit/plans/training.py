"""Per-segment model training: gates, holdout fit, evaluation, refit and
the model report, for all segments in one Spark application.

For each segment-list value (matched to the row's segment by exact text,
labels other than 0/1 excluded first):

* ``too_few_rows`` when it has fewer than 60 labelled rows;
* otherwise the first 75% of its rows, in the given order, form the train
  fold and the rest the validation fold; ``single_class`` when either fold
  lacks a click or a non-click;
* otherwise the train fold is fitted (penalty path, chosen point), the
  validation rows scored, and ``low_auc`` given below an AUC of 0.1;
* otherwise ``ok``: metrics at the best-F1 threshold of the holdout model,
  and coefficients from the same fit repeated on all of the segment's rows.

No correction is made for the downsampling of non-clicks, so scores
overstate the true click rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import evaluation as EV
from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.modelling import WEIGHTS, chosen_fits, fit_paths, vector_counts, weights_of
from ctrkit.operators.segments import (FEATURES, MIN_ROWS, class_presence, holdout_split,
                                       scoped_rows, segment_sizes)
from ctrkit.session import materialize

REPORT_COLUMNS = ["subcat", "status", "n_rows", "intercept", *WEIGHTS,
                  "auc", "accuracy", "precision", "recall", "f1"]
METRICS = ["auc", "accuracy", "precision", "recall", "f1"]

MODEL_JSON_SCHEMA = (
    "map<string, struct<coefficients: struct<Intercept: double, agectr: double, "
    "genctr: double, geoctr: double>, metrics: struct<auc: double, accuracy: double, "
    "precision: double, recall: double, f1: double>>>"
)


def sample_rows(train_sample_rows: DataFrame) -> DataFrame:
    """The trainer's layout of the downsampled training table."""
    return train_sample_rows.select(F.col("psubcat").alias("subcat"), "row_no", *FEATURES, "clk")


def training_set_rows(training_set: DataFrame) -> DataFrame:
    """The trainer's layout of a training set built from the logs: features
    renamed, and the row order taken from the impression id
    ``src_file:line_no`` (line number compared as a number)."""
    imp = F.col("imp_id")
    return training_set.select(
        "subcat",
        F.regexp_extract(imp, r"^(.*):[0-9]+$", 1).alias("src_file"),
        F.regexp_extract(imp, r":([0-9]+)$", 1).cast("bigint").alias("line_no"),
        F.col("age_ctr").alias("agectr"), F.col("gender_ctr").alias("genctr"),
        F.col("geo_ctr").alias("geoctr"), "clk")


class SegmentTraining:
    """The whole training of one rows table against one segment list.

    ``rows``: ``subcat``, the ``order`` columns, the ``features`` and
    ``clk``. Intermediate tables that several outputs share are
    checkpointed once.
    """

    def __init__(self, rows: DataFrame, segments: DataFrame, order: list[str],
                 min_rows: int = MIN_ROWS, min_auc: float = EV.MIN_AUC, features: list[str] = FEATURES):
        self.min_auc, self.features, self.weights = min_auc, features, weights_of(features)
        self.sizes = materialize(segment_sizes(rows, segments, min_rows))
        self.folded = holdout_split(rows, self.sizes, order)
        presence = class_presence(self.folded)
        self.presence = materialize(presence)
        fittable = checked_broadcast(self.presence.where("both_classes").select("subcat"))
        self.fittable_rows = self.folded.join(fittable, "subcat", "left_semi")
        self._holdout = None
        self._evaluation = None
        self._report = None

    # -- holdout model --

    def holdout_paths(self) -> DataFrame:
        if self._holdout is None:
            self._holdout = materialize(fit_paths(
                scoped_rows(self.fittable_rows, ("train",), self.features), self.features))
        return self._holdout

    def holdout_fits(self) -> DataFrame:
        return chosen_fits(self.holdout_paths())

    def validation_counts(self) -> DataFrame:
        """Validation vectors scored by the holdout model, as score counts."""
        vectors = vector_counts(self.fittable_rows.where(F.col("fold") == "valid")
                                .withColumn("scope", F.lit("valid")), self.features)
        scored = EV.score_rows(vectors, self.holdout_fits(), self.features, weights=self.weights)
        return EV.score_counts(scored, count="n", clicks="c")

    def evaluation(self) -> DataFrame:
        """``subcat, auc, passed, threshold, f1, accuracy, precision, recall``."""
        if self._evaluation is None:
            counts = materialize(self.validation_counts())
            gate = EV.auc_gate(EV.auc(counts), self.min_auc)
            best = EV.best_f1_point(EV.curve(counts))
            self._evaluation = materialize(gate.join(best, "subcat", "left"))
        return self._evaluation

    # -- refit and report --

    def refit(self) -> DataFrame:
        """Coefficients of the passing segments, fitted on all their rows."""
        passed = checked_broadcast(self.evaluation().where("passed").select("subcat"))
        rows = self.fittable_rows.join(passed, "subcat", "left_semi")
        return chosen_fits(fit_paths(scoped_rows(rows, ("all",), self.features), self.features))

    def report(self) -> DataFrame:
        if self._report is None:
            ev = self.evaluation()
            refit = self.refit().select("subcat", "intercept", *self.weights)
            j = (self.sizes.join(self.presence, "subcat", "left")
                 .join(ev, "subcat", "left").join(refit, "subcat", "left"))
            status = (F.when(~F.col("eligible"), F.lit("too_few_rows"))
                      .when(~F.coalesce(F.col("both_classes"), F.lit(False)), F.lit("single_class"))
                      .when(~F.coalesce(F.col("passed"), F.lit(False)), F.lit("low_auc"))
                      .otherwise(F.lit("ok")))
            ok = status == "ok"
            self._report = materialize(j.select(
                "subcat", status.alias("status"), "n_rows",
                *[F.when(ok, F.col(c)).alias(c) for c in ["intercept", *self.weights, *METRICS]]))
        return self._report


# -- the model file --

def model_json(report: DataFrame) -> DataFrame:
    """One row, one column ``value``: a JSON object with one member per
    report row keyed by its segment. ``ok`` segments carry coefficients and
    metrics; the others carry explicit nulls for both.

    The object is one document by definition; it has one member per listed
    segment (the segment list does not grow with the data).
    """
    ok = F.col("status") == "ok"
    coef = F.struct(F.col("intercept").alias("Intercept"), F.col("w_agectr").alias("agectr"),
                    F.col("w_genctr").alias("genctr"), F.col("w_geoctr").alias("geoctr"))
    metrics = F.struct(*[F.col(m) for m in METRICS])
    member = F.struct(F.when(ok, coef).alias("coefficients"), F.when(ok, metrics).alias("metrics"))
    return (report.select(F.struct(F.col("subcat"), member).alias("e"))
            .agg(F.map_from_entries(F.collect_list("e")).alias("m"))
            .select(F.to_json("m", {"ignoreNullFields": "false"}).alias("value")))


def write_model_json(report: DataFrame, path: str) -> None:
    """Write the model object as a single JSON text file in folder ``path``."""
    model_json(report).coalesce(1).write.mode("errorifexists").text(path)


def parse_model_json(docs: DataFrame, text: str = "model_json", keep: list[str] | None = None) -> DataFrame:
    """One row per member of each JSON object in column ``text``: ``subcat``
    (escapes decoded), ``has_model`` and the nine numbers (null when absent
    or null)."""
    keep = keep or []
    parsed = docs.select(*keep, F.explode(F.from_json(F.col(text), MODEL_JSON_SCHEMA)).alias("subcat", "v"))
    coef, met = F.col("v.coefficients"), F.col("v.metrics")
    return parsed.select(
        *keep, "subcat", coef.isNotNull().alias("has_model"),
        coef["Intercept"].alias("intercept"), coef["agectr"].alias("w_agectr"),
        coef["genctr"].alias("w_genctr"), coef["geoctr"].alias("w_geoctr"),
        *[met[m].alias(m) for m in METRICS])


def read_model_json(spark: SparkSession, path: str) -> DataFrame:
    """The members of a model file written by ``write_model_json``."""
    doc = spark.read.text(path, wholetext=True)
    return parse_model_json(doc, "value")
