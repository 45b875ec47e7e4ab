"""Ingest in parts gives the table that ingest at once gives."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ctrkit.plans import ingest_job
from ctrkit.sources import files
from ctrkit.sources.log_lines import current_lines


def _rows(df):
    return sorted(df.collect(), key=str)


def _root():
    return tempfile.mkdtemp(prefix="ctrkit-ingest-", dir="/tmp")


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """Three landings: a few files, others of the same days, and copies of some of
    the first that landed again with every other line changed (made up)."""
    lines = spark.read.parquet(f"{small_dir}/imp_log_lines.parquet").where("src_file < 'implog/20240106'")
    half = F.crc32("src_file") % 2 == 0
    again = (current_lines(lines).where(half).where("line_no <= 40")
             .select("src_file", "line_no", (F.col("landed_at") + F.expr("interval 90 days")).alias("landed_at"),
                     F.when(F.col("line_no") % 2 == 0, "broken, line").otherwise(F.col("line")).alias("line")))
    parts = [part.select("src_file", "line_no", "landed_at", "line").cache()
             for part in (lines.where(half), lines.where(~half), again)]
    assert all(part.count() for part in parts)
    return parts


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_files_may_arrive_in_any_order(spark, landed, order):
    whole, parts = _root(), _root()
    ingest_job.run_ingest(spark, landed[0].union(landed[1]).union(landed[2]), whole)
    for i in order:
        ingest_job.run_ingest(spark, landed[i], parts)
    for read in (ingest_job.read_impressions, ingest_job.read_quarantine, ingest_job.read_reject_counts):
        expected = _rows(read(spark, whole))
        assert expected and _rows(read(spark, parts)) == expected


def test_stopped_run_changes_nothing(spark, landed, monkeypatch):
    root = _root()
    ingest_job.run_ingest(spark, landed[0], root)
    before = _rows(ingest_job.read_impressions(spark, root))

    def stop(*_):
        raise OSError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(files, "publish", stop)
        with pytest.raises(OSError):
            ingest_job.run_ingest(spark, landed[1], root)
    assert _rows(ingest_job.read_impressions(spark, root)) == before


def test_no_lines(spark, landed):
    root = _root()
    ingest_job.run_ingest(spark, landed[0].where("false"), root)
    assert ingest_job.read_impressions(spark, root).count() == 0
    assert ingest_job.read_reject_counts(spark, root).count() == 0
