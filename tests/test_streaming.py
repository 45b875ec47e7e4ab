"""Streaming jobs fed with landed files built here: after all files land,
their state equals the batch jobs over the same lines, restarts and
replayed batches change nothing, and late copies are ignored."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ctrkit.operators import ingest as ING
from ctrkit.operators import rates
from ctrkit.operators.encoding import attach_rates
from ctrkit.operators.evaluation import score_rows
from ctrkit.operators.monitoring import daily_segment_rates
from ctrkit.sources.log_lines import LOG_LINE_SCHEMA
from ctrkit.streaming.jobs import CtrTablesStream, DailySegmentStream, IngestStream, ScoreStream


def _line(name, subcat, age, gender, geo, clk):
    slots = [0] * 67
    slots[age - 1] = 1
    slots[13 + gender - 1] = 1
    slots[16 + geo - 1] = 1
    return ",".join([name, "Cat", subcat] + [str(v) for v in slots] + ["0", str(clk)])


T0 = dt.datetime(2024, 1, 10, 3, 0)


def _landings():
    # Made-up impression lines: three landings, with a re-delivery whose
    # second line turns invalid, an exact repeat and a copy that lands late.
    f1 = "implog/2024010900/a.txt"
    f2 = "implog/2024010900/b.txt"
    first = [(f1, 1, T0, _line("P1", "Tents", 2, 1, 5, 0)),
             (f1, 2, T0, _line("P1", "Tents", 3, 2, 6, 0)),
             (f2, 1, T0, _line("P2", "Kites", 2, 1, 5, 0)),
             (f2, 1, T0, _line("P2", "Kites", 2, 1, 5, 0))]
    second = [(f1, 1, T0 + dt.timedelta(hours=5), _line("P1", "Tents", 2, 1, 5, 1)),
              (f1, 2, T0 + dt.timedelta(hours=5), "garbage"),
              (f2, 2, T0 + dt.timedelta(hours=6), _line("P2", "Kites", 4, 3, 7, 1))]
    third = [(f2, 3, T0 + dt.timedelta(days=5), _line("P3", "Kites", 1, 1, 1, 1))]
    return [first, second, third]


def _feed(spark, job):
    """Land the three files one by one in one watched folder (written aside,
    then renamed in), restarting the job after each; returns all lines."""
    landing = tempfile.mkdtemp(prefix="ctrkit-landing-", dir="/tmp")
    everything = []
    for i, rows in enumerate(_landings()):
        everything += rows
        spark.createDataFrame(rows, LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/p{i}.tmp")
        part = [f for f in os.listdir(f"{landing}/p{i}.tmp") if f.endswith(".parquet")][0]
        os.rename(f"{landing}/p{i}.tmp/{part}", f"{landing}/c{i}-{part}")
        job.run(landing)
    job.run(landing)
    return spark.createDataFrame(everything, LOG_LINE_SCHEMA)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stream_equals_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="ctrkit-stream-", dir="/tmp")
    job = IngestStream(spark, root)
    lines = _feed(spark, job)
    assert _same(job.impressions(), ING.ingest_impressions(lines))
    assert _same(job.quarantine(), ING.quarantine(lines))
    ids = {r["imp_id"] for r in job.impressions().collect()}
    assert "implog/2024010900/a.txt:2" not in ids  # its later copy is invalid
    # A repeated batch changes nothing.
    job.handle(spark.createDataFrame(_landings()[0], LOG_LINE_SCHEMA), 0)
    assert _same(job.impressions(), ING.ingest_impressions(lines))
    assert _same(job.quarantine(), ING.quarantine(lines))


def test_ctr_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="ctrkit-stream-", dir="/tmp")
    days = ("2024-01-01", "2024-01-31")
    job = CtrTablesStream(spark, root, days)
    lines = _feed(spark, job)
    imp = ING.ingest_impressions(lines, days)
    want = rates.ctr_tables_long(rates.ctr_cube(rates.keep_clicked_products(imp)))
    assert _same(job.tables(), want)


def test_daily_stream_ignores_late_copies(spark):
    root = tempfile.mkdtemp(prefix="ctrkit-stream-", dir="/tmp")
    job = DailySegmentStream(spark, root, dt.timedelta(days=4))
    lines = _feed(spark, job)
    on_time = lines.where(F.col("landed_at") < F.lit(dt.datetime(2024, 1, 13)))
    want = daily_segment_rates(ING.ingest_impressions(on_time))
    assert _same(job.result().select(*want.columns), want)
    assert job.closed().count() > 0  # the day closed once a copy landed past its limit


def test_repeated_batches_emit_each_day_once(spark):
    root = tempfile.mkdtemp(prefix="ctrkit-stream-", dir="/tmp")
    job = DailySegmentStream(spark, root, dt.timedelta(days=4))
    _feed(spark, job)
    before = job.closed().collect()
    for i, rows in enumerate(_landings()):
        job.handle(spark.createDataFrame(rows, LOG_LINE_SCHEMA), i)
    assert sorted(before) == sorted(job.closed().collect())


def test_scores_follow_the_latest_copy(spark):
    # Made-up click rates and one made-up model, for kites.
    bucket = {"age": 13, "gender": 3, "geo": 51}
    tables = {key: spark.createDataFrame([(i, i / 100) for i in range(1, n + 1)], f"{key} int, {key}_ctr double")
              for key, n in bucket.items()}
    tables["age_gender"] = spark.createDataFrame([(a, g, 0.1) for a in range(1, 14) for g in range(1, 4) if (a, g) != (4, 3)],
                                                 "age int, gender int, age_gender_ctr double")
    models = spark.createDataFrame([("Kites", -1.0, 1.0, 2.0, 3.0)],
                                   "subcat string, intercept double, w_agectr double, w_genctr double, w_geoctr double")
    days = ("2024-01-01", "2024-01-31")
    job = ScoreStream(spark, tempfile.mkdtemp(prefix="ctrkit-stream-", dir="/tmp"), days, tables, models)
    lines = _feed(spark, job)
    rows = attach_rates(ING.ingest_impressions(lines, days), tables)
    want = score_rows(rows, models, ["age_ctr", "gender_ctr", "geo_ctr"]).select("imp_id", "subcat", "score")
    assert want.count() == 2  # one kite has no rate for its age and gender
    assert _same(job.result(), want)


def test_redelivery_replaces(spark):
    root = tempfile.mkdtemp(prefix="ctrkit-stream-", dir="/tmp")
    landing = tempfile.mkdtemp(prefix="ctrkit-landing-", dir="/tmp")
    job = IngestStream(spark, root)
    first, second, _ = _landings()
    # Made-up late re-delivery of a line.
    again = [("implog/2024010900/a.txt", 1, T0 + dt.timedelta(days=1), _line("P9", "Kites", 5, 2, 9, 0))]
    everything = []
    for i, rows in enumerate([first, second, again]):
        everything += rows
        spark.createDataFrame(rows, LOG_LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/p{i}.tmp")
        part = [f for f in os.listdir(f"{landing}/p{i}.tmp") if f.endswith(".parquet")][0]
        os.rename(f"{landing}/p{i}.tmp/{part}", f"{landing}/c{i}-{part}")
        job.run(landing)
    lines = spark.createDataFrame(everything, LOG_LINE_SCHEMA)
    assert _same(job.impressions(), ING.ingest_impressions(lines))
    row = job.impressions().where(F.col("imp_id") == "implog/2024010900/a.txt:1").first()
    assert row["name"] == "P9"
