"""Streaming jobs over landing log files.

Each job reads landed lines with ``readStream`` and keeps its progress in a
checkpoint below its folder. A batch that is repeated after a crash changes
nothing: upserts keep the latest copy of a line, whichever way it comes, and
Spark's own file sink takes each batch once.

* ``IngestStream``: the impression table and the quarantine of rejected lines. A
  later copy of a line replaces the earlier one, valid or not.
* ``CtrTablesStream``: the four training click-rate tables, published anew after
  each batch.
* ``DailySegmentStream``: daily click rate per subcategory from copies that land on
  time. A day is emitted once something lands past its limit.
* ``ScoreStream``: test-day impressions scored as they land, with the click-rate
  tables and models of a published run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions import logline as L
from ctrkit.operators import rates
from ctrkit.operators.encoding import attach_rates
from ctrkit.operators.evaluation import score_rows
from ctrkit.operators.ingest import record_fields
from ctrkit.operators.monitoring import daily_segment_rates
from ctrkit.plans.ingest_job import read_impressions, read_quarantine, run_ingest
from ctrkit.sources import files
from ctrkit.sources.log_lines import latest_copies, restrict_days
from ctrkit.streaming.landing import landing_stream, run_available


class IngestStream:
    """Continuous ingest: every batch is merged into the impression table."""

    def __init__(self, spark: SparkSession, root: str, days: tuple | None = None):
        self.spark, self.root, self.days = spark, root.rstrip("/"), days
        self.table = f"{self.root}/impressions"

    def run(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Consume every file landed so far, resuming from the checkpoint."""
        lines = landing_stream(self.spark, landing_dir, files_per_batch)
        run_available(lines.writeStream.foreachBatch(self.handle), f"{self.root}/_checkpoint")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        run_ingest(self.spark, batch, self.table, self.days)

    def impressions(self) -> DataFrame:
        return read_impressions(self.spark, self.table)

    def quarantine(self) -> DataFrame:
        return read_quarantine(self.spark, self.table)


class CtrTablesStream(IngestStream):
    """The four training click-rate tables, kept current batch by batch.

    A product's first click brings in its earlier impressions, so the tables are
    counted anew from the typed rows of the training days."""

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        super().handle(batch, batch_id)
        version = files.new_version(f"{self.root}/tables")
        clicked = rates.keep_clicked_products(self.impressions())
        rates.ctr_tables_long(rates.ctr_cube(clicked)).write.parquet(version)
        files.publish(self.spark, f"{self.root}/tables", version)

    def tables(self) -> DataFrame:
        """All four tables as one long table, as of the last batch."""
        return self.spark.read.parquet(files.latest(self.spark, f"{self.root}/tables"))


DAILY_SCHEMA = "day date, subcat string, imp bigint, clk bigint, ctr double"


class DailySegmentStream(IngestStream):
    """Daily click rate per subcategory, closing each day after a lateness
    limit. Copies landing at or after ``day + lateness`` never count."""

    def __init__(self, spark: SparkSession, root: str, lateness: dt.timedelta = dt.timedelta(days=4)):
        super().__init__(spark, root)
        self.lateness = lateness

    def _limit(self, day: Column) -> Column:
        """The end of a day's lateness in microseconds, whatever the session's time zone."""
        return (F.unix_date(day).cast("bigint") * 86_400 + int(self.lateness.total_seconds())) * 1_000_000

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        landed = F.unix_micros("landed_at")
        on_time = batch.where(landed < self._limit(L.day_of_source(F.col("src_file"))))
        super().handle(on_time, batch_id)
        latest = batch.agg(F.max(landed)).first()[0]
        if latest is not None:
            # What lands from now on comes too late for these days, so their rates are final.
            closing = (self._rates().where(self._limit(F.col("day")) <= latest)
                       .join(self.closed().select("day").distinct(), "day", "left_anti"))
            closing.coalesce(1).write.mode("append").parquet(f"{self.root}/daily")

    def _rates(self) -> DataFrame:
        return daily_segment_rates(self.impressions()).select("day", "subcat", "imp", "clk", "ctr")

    def closed(self) -> DataFrame:
        """Rows of the days emitted so far."""
        if not files.exists(self.spark, f"{self.root}/daily"):
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        return self.spark.read.schema(DAILY_SCHEMA).parquet(f"{self.root}/daily")

    def result(self) -> DataFrame:
        """Closed days as emitted, and the days still open as they stand."""
        closed = self.closed()
        return closed.unionByName(self._rates().join(closed.select("day").distinct(), "day", "left_anti"))


SCORE_SCHEMA = "src_file string, line_no int, landed_at timestamp, subcat string, score double"


class ScoreStream:
    """Impressions of ``days`` scored as they land. Every copy is written with its
    score, null where it is invalid or lacks a click rate or a model, so that the
    latest copy of a line decides."""

    def __init__(self, spark: SparkSession, root: str, days: tuple, tables: dict, models: DataFrame):
        self.spark, self.root, self.days = spark, root.rstrip("/"), days
        self.tables, self.models = tables, models

    def run(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Consume every file landed so far, resuming from the checkpoint."""
        lines = restrict_days(landing_stream(self.spark, landing_dir, files_per_batch), self.days)
        copies = L.with_parsed(lines).select("src_file", "line_no", "landed_at", *record_fields(F.col("line")))
        scored = score_rows(attach_rates(copies, self.tables, "left"), self.models,
                            ["age_ctr", "gender_ctr", "geo_ctr"], "left")
        known = F.when(F.col("age_gender_ctr").isNotNull(), F.col("score"))
        rows = scored.select("src_file", "line_no", "landed_at", "subcat", known.alias("score"))
        run_available(rows.writeStream.format("parquet").option("path", f"{self.root}/scores"),
                      f"{self.root}/_checkpoint")

    def result(self) -> DataFrame:
        """The score of each line's latest copy."""
        copies = self.spark.read.schema(SCORE_SCHEMA).parquet(f"{self.root}/scores")
        scores = copies.select("src_file", "line_no", "landed_at", F.struct("subcat", "score").alias("r"))
        return latest_copies(scores).where(F.col("score").isNotNull()).select("imp_id", "subcat", "score")
