"""Landing log files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ctrkit.sources.log_lines import LOG_LINE_SCHEMA


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed-lines Parquet files appearing in ``landing_dir``, as a stream."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed so far, then stop. Progress is kept
    in ``checkpoint``, so the next run starts where this one ended."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
