"""Files the jobs exchange: headerless CSV with a schema sidecar, plain-text
lists, single JSON documents, and versioned publishing.

Every writer targets a folder that does not exist yet. Replacing a previous
output never deletes it: a run writes a new version folder and then adds a
marker naming it; readers follow the newest marker. A run that fails before
its marker is written leaves the previous delivery in force.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMA_SIDECAR = "_schema.json"
MARKERS = "_published"

# CSV options that keep every value as it was: no trimming of blanks, quotes
# escaped by doubling, null written as an unquoted empty field and the empty
# string as "", and values holding line breaks read back whole. On reading,
# the parser hands an unquoted empty field over as the null marker and a
# quoted one as the empty string; the marker is a lone NUL character so that
# the empty string is not also taken for null.
CSV_WRITE = {
    "header": "false", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "encoding": "UTF-8",
}
CSV_READ = {
    "header": "false", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST",
    "encoding": "UTF-8",
}


# How many files a task may keep open while it writes a partitioned table.
OPEN_FILES = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitions(df: DataFrame, column: str, path: str, max_rows: int = 0) -> None:
    """Write ``df`` to a new folder as Parquet files, in one subfolder for each value of
    ``column`` and with at most ``max_rows`` rows a file (0: no limit).

    A task writes the files of up to ``OPEN_FILES`` values at once. So it does not sort its
    rows by ``column`` first, which takes memory for all of them. Where it meets more
    values than that, it sorts the rest.
    """
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
    try:
        df.write.mode("errorifexists").option("maxRecordsPerFile", max_rows).partitionBy(column).parquet(path)
    finally:
        conf.set(_OPEN_FILES_SETTING, before)


# -- small files through the Hadoop file system (works on any cluster FS) --

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails if it exists. Written to a temporary
    name first and renamed, so readers never see a partial file."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise IOError(f"could not create {path}")


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


# -- headerless CSV with a schema sidecar --

def write_with_schema(df: DataFrame, path: str) -> None:
    """Headerless comma-separated files plus ``_schema.json`` naming the
    columns by position. ``path`` must not exist."""
    df.write.options(**CSV_WRITE).mode("errorifexists").csv(path)
    write_small_text(df.sparkSession, f"{path}/{SCHEMA_SIDECAR}", df.schema.json())


def read_schema(spark: SparkSession, path: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(read_small_text(spark, f"{path}/{SCHEMA_SIDECAR}")))


def read_with_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV back by position, with names and types from the
    sidecar. Doubles come back bit for bit (shortest round-trip text)."""
    return spark.read.options(**CSV_READ).schema(read_schema(spark, path)).csv(path)


# -- plain text lines --

def write_lines(df: DataFrame, column: str, path: str) -> None:
    """One value per line, no header, quoting or schema; null as an empty
    line. ``path`` must not exist."""
    from pyspark.sql import functions as F
    df.select(F.coalesce(F.col(column), F.lit("")).alias("value")) \
        .write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str, column: str = "subcat") -> DataFrame:
    """Each line back as one value, exactly (blanks, case, empty lines)."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", column)


# -- versioned outputs --

def new_version(root: str, label: str = "run") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, version_path: str) -> None:
    """Make ``version_path`` the current output of ``root`` by adding a
    marker; earlier versions stay on disk untouched."""
    name = version_path.rstrip("/").split("/")[-1]
    write_small_text(spark, f"{root.rstrip('/')}/{MARKERS}/{name}", name)


def latest(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version under ``root``, or None."""
    names = sorted(list_names(spark, f"{root.rstrip('/')}/{MARKERS}"))
    names = [n for n in names if not n.startswith("_")]
    return f"{root.rstrip('/')}/{names[-1]}" if names else None
