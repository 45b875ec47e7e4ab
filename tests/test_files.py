"""Exact round trips of the exchanged files: headerless CSV with a schema
sidecar, plain-text segment lists and the model JSON object."""

import os
import tempfile

from pyspark.sql import functions as F

from ctrkit.plans.training import model_json, read_model_json, write_model_json
from ctrkit.sources import files


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="ctrkit-files-", dir="/tmp"), name)


def test_csv_with_sidecar_keeps_every_value(spark):
    # Made-up awkward values: commas, quotes, blanks, line breaks, non-ASCII, empty vs null.
    rows = [(1, 'Tent, "Big"', " lead", "Ünïcode ", 0.1 + 0.2, 1),
            (2, "", None, "multi\nline", 1e-300, None),
            (3, "x", "\\", '""', -0.0, 2)]
    df = spark.createDataFrame(rows, "row_no bigint, a string, b string, c string, d double, clk int")
    path = _fresh("t")
    files.write_with_schema(df, path)
    back = files.read_with_schema(spark, path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_segment_list_lines_are_kept_exactly(spark):
    values = ["Desk Lamps", "Desk Lamps ", "desk lamps", "", "Dog Beds/Large", "  a  b  "]
    df = spark.createDataFrame([(v,) for v in values], "subcat string")
    path = _fresh("s")
    files.write_lines(df, "subcat", path)
    assert sorted(r["subcat"] for r in files.read_lines(spark, path).collect()) == sorted(values)


def test_model_json_keeps_keys_and_explicit_nulls(spark):
    report = spark.createDataFrame(
        [("Kettles", "ok", 100, -1.5, 2.0, 3.0, 4.0, 0.7, 0.6, 0.5, 0.4, 0.45),
         ('Qu"ote\\Ünï', "too_few_rows", 3, None, None, None, None, None, None, None, None, None),
         ("", "single_class", 80, None, None, None, None, None, None, None, None, None)],
        "subcat string, status string, n_rows bigint, intercept double, w_agectr double, "
        "w_genctr double, w_geoctr double, auc double, accuracy double, precision double, "
        "recall double, f1 double")
    text = model_json(report).first()["value"]
    assert text.count('"coefficients":null') == 2 and text.count('"metrics":null') == 2
    path = _fresh("m")
    write_model_json(report, path)
    back = {r["subcat"]: r for r in read_model_json(spark, path).collect()}
    assert set(back) == {"Kettles", 'Qu"ote\\Ünï', ""}
    assert back["Kettles"]["has_model"] and back["Kettles"]["intercept"] == -1.5
    assert back["Kettles"]["f1"] == 0.45
    assert not back[""]["has_model"] and back[""]["auc"] is None


def test_partitions_hold_every_row_in_files_of_bounded_length(spark):
    # More values than a task keeps files open for, and rows without one.
    key = F.when(F.col("id") % 13 > 0, F.col("id") % 13)
    rows = spark.range(0, 1300, 1, 1).select("id", key.alias("key"))
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, path = spark.conf.get(setting), _fresh("t")
    files.write_partitions(rows, "key", path, max_rows=40)
    back = spark.read.parquet(path)
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)
    assert {row["count"] for row in back.groupBy(F.input_file_name()).count().collect()} == {40, 20}
    assert spark.conf.get(setting) == before
