"""Batch ingest of landed log lines into the impression table.

One table with one row per current line: the typed impression columns for a
valid line, or ``reject_reason`` and the raw text for a rejected one.
``impressions`` and ``quarantine`` are its two halves.

A run merges the lines it is given with the stored rows of the days they
belong to and keeps the latest copy of each line (an upsert by ``imp_id``), so
files may arrive one by one, in any order, and again. The merged days go to a
new version folder. Its ``_days.json`` names the version that holds each day
of the whole table, and a marker publishes it. Until then readers see the
earlier state, so a stopped run changes nothing and can be repeated.

One run at a time may write to a table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions.logline import day_of_source
from ctrkit.operators.ingest import IMPRESSION_COLUMNS, record_fields
from ctrkit.sources import files
from ctrkit.sources.log_lines import latest_copies, parsed_copies, read_log_folders, restrict_days

STORED = ("imp_id string, src_file string, line_no bigint, landed_at timestamp, reject_reason string, "
          "name string, cat string, subcat string, age int, gender int, geo int, clk int, line string, day date")
DAYS_FILE = "_days.json"
REJECTS = "_reject_counts"


def _day_versions(spark: SparkSession, table_root: str) -> dict[str, str]:
    """The version folder that holds each day folder of the published table."""
    version = files.latest(spark, table_root)
    return json.loads(files.read_small_text(spark, f"{version}/{DAYS_FILE}")) if version else {}


def _read_days(spark: SparkSession, table_root: str, versions: dict[str, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], STORED)
    root = table_root.rstrip("/")
    return (spark.read.schema(STORED).option("basePath", root)
            .parquet(*(f"{root}/{version}/{day}" for day, version in versions.items()))
            .drop("version"))


def _touched_days(lines: DataFrame, days: tuple | None) -> set[str]:
    """Day folders that the lines belong to; reads the file names only."""
    found = restrict_days(lines, days).select(day_of_source(F.col("src_file")).alias("day")).distinct()
    return {f"day={row.day or '__HIVE_DEFAULT_PARTITION__'}" for row in found.collect()}


def run_ingest(spark: SparkSession, lines: DataFrame, table_root: str,
               days: tuple | None = None) -> None:
    """Upsert ``lines`` (optionally only those of ``days``) into the table at ``table_root``."""
    columns = spark.createDataFrame([], STORED).columns
    copies = parsed_copies(lines, days, record_fields(F.col("line"), rejected_text=True))
    versions = _day_versions(spark, table_root)
    touched = _touched_days(lines, days) if versions else set()
    stored = {day: version for day, version in versions.items() if day in touched}
    if stored:  # new and stored copies meet in one shuffle
        record = F.struct(*copies.schema["r"].dataType.names).alias("r")
        copies = copies.union(_read_days(spark, table_root, stored)
                              .select("src_file", "line_no", "landed_at", record))
    rows = latest_copies(copies).select(*columns)
    path = files.new_version(table_root, "version=run")
    # Rows of a day come together, split by size, so files follow the data and not the tasks.
    files.write_partitions(rows.hint("rebalance", "day"), "day", path)
    name = path.split("/")[-1]
    versions |= {day: name for day in files.list_names(spark, path) if day.startswith("day=")}
    written = spark.read.schema(STORED).parquet(path)
    _reject_counts(written).coalesce(1).write.parquet(f"{path}/{REJECTS}")
    files.write_small_text(spark, f"{path}/{DAYS_FILE}", json.dumps(versions))
    files.publish(spark, table_root, path)


def ingest_folders(spark: SparkSession, log_root: str, table_root: str, days: tuple | None = None) -> None:
    """Upsert the raw text files in the day folders under ``log_root`` (None: all days)
    into the table at ``table_root``. A file that changed since replaces its lines."""
    run_ingest(spark, read_log_folders(spark, log_root, days), table_root)


def _read_table(spark: SparkSession, table_root: str) -> DataFrame:
    return _read_days(spark, table_root, _day_versions(spark, table_root))


def read_impressions(spark: SparkSession, table_root: str) -> DataFrame:
    return (_read_table(spark, table_root).where(F.col("reject_reason").isNull())
            .select(*IMPRESSION_COLUMNS))


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    return (_read_table(spark, table_root).where(F.col("reject_reason").isNotNull())
            .select("imp_id", "day", "reject_reason", "line"))


def _reject_counts(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("reject_reason").isNotNull())
            .groupBy("day", "reject_reason").agg(F.count(F.lit(1)).alias("n_lines")))


def read_reject_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Rejected lines per day and reason. Each run counts the days that it writes."""
    found = _reject_counts(_read_days(spark, table_root, {}))
    versions = _day_versions(spark, table_root)
    for version in sorted(set(versions.values())):
        held = [day for day, name in versions.items() if name == version]
        counts = spark.read.schema(found.schema).parquet(f"{table_root.rstrip('/')}/{version}/{REJECTS}")
        found = found.unionByName(counts.where(F.concat(F.lit("day="), F.coalesce(
            F.col("day").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))).isin(held)))
    return found
