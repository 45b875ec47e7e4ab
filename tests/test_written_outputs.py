"""Queries that also write files: what they wrote equals what they return."""

import os
import tempfile

import pytest

from ctrkit.functions import glm
from ctrkit.plans import log_queries as LQ
from ctrkit.plans import model_queries as MQ
from ctrkit.plans.training import REPORT_COLUMNS, read_model_json
from ctrkit.sources import files


def _new_path():
    return os.path.join(tempfile.mkdtemp(prefix="ctrkit-written-", dir="/tmp"), "out")


def test_subcategories_are_written_as_lines(spark, small_dir):
    path = _new_path()
    found = [row[0] or "" for row in LQ.distinct_subcategories(spark, small_dir, path).collect()]
    assert found and sorted(row.subcat for row in files.read_lines(spark, path).collect()) == sorted(found)


def test_rejected_lines_are_quarantined(spark, small_dir):
    path = _new_path()
    rejected = LQ.validate_log_records(spark, small_dir, path).where("not valid")
    stored = spark.read.parquet(path)
    keys = ["imp_id", "day", "reject_reason"]
    assert stored.where("line is null").isEmpty()
    assert sorted(map(str, stored.select(keys).collect())) == sorted(map(str, rejected.select(keys).collect()))
    assert not stored.isEmpty()


def test_training_outputs_are_stored(spark, small_dir):
    path = _new_path()
    rows = LQ.build_training_set(spark, small_dir, path)
    rejected = {(row.day, row.reject_reason): row.n_lines for row in
                files.read_with_schema(spark, f"{path}/reject_counts").collect()}
    wanted = {(row.day, row.reject_reason): row.n_lines for row in LQ.reject_summary(spark, small_dir).collect()}
    assert rejected and rejected.items() <= wanted.items()
    assert rows.columns[0] == "imp_id" and rows.count() == rows.select("imp_id").distinct().count() > 0
    segments = {row.subcat for row in files.read_lines(spark, f"{path}/segment_list").collect()}
    assert {row.subcat or "" for row in rows.select("subcat").distinct().collect()} <= segments
    ages = files.read_with_schema(spark, f"{path}/age_ctr")
    assert ages.columns == ["age", "imp", "clk", "ctr"] and not ages.isEmpty()


def _delivery(spark, n):
    table = spark.range(n).select("id", "id")
    numbers = ", ".join(f"{name} double" for name in REPORT_COLUMNS[3:])
    report = spark.createDataFrame([(f"s{i}", "too_few_rows", i, *[None] * 9) for i in range(n)],
                                   f"subcat string, status string, n_rows bigint, {numbers}")
    return {"age": table.toDF("age", "imp"), "geo": table.toDF("geo", "imp")}, report


def test_a_delivery_replaces_the_last_one_unless_it_fails(spark, monkeypatch):
    dest = _new_path()
    assert MQ.delivered(spark, dest) == {}
    for n in (3, 5):
        found = MQ.deliver_bundle(spark, *_delivery(spark, n), dest).collect()
        assert [tuple(row) for row in found] == [("age_ctr", n), ("geo_ctr", n), ("model", n)]
        now = MQ.delivered(spark, dest)
        assert files.read_with_schema(spark, now["geo_ctr"]).count() == n
        assert read_model_json(spark, now["model"]).count() == n

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(MQ, "write_model_json", fail)
    with pytest.raises(OSError):
        MQ.deliver_bundle(spark, *_delivery(spark, 7), dest)
    assert MQ.delivered(spark, dest) == now


def test_a_failed_fit_leaves_the_last_models(spark, odd_dir, monkeypatch):
    dest = _new_path()
    MQ.train_segment_models(spark, odd_dir, dest)
    now = files.latest(spark, dest)
    excluded = files.read_with_schema(spark, f"{now}/excluded_labels").collect()
    bad = MQ.train_table(spark, odd_dir).where("clk is null or clk not in (0, 1)").count()
    assert sum(row.n_null_label + row.n_other_label for row in excluded) == bad > 0
    monkeypatch.setattr(glm, "MAX_GAP", -1.0)
    with pytest.raises(Exception, match="FitError"):
        MQ.train_segment_models(spark, odd_dir, dest)
    assert files.latest(spark, dest) == now
