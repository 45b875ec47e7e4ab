"""Landed impression log lines: the raw source of every preprocessing job.

The landed table has one row per text line of a landed log file:
``src_file`` (``.../yyyyMMdd00/<file>``), ``line_no`` (1-based),
``landed_at`` and ``line``. A file that lands again replaces, line by line,
its earlier copy; exact repeats of a row count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrkit.functions import logline as L
from ctrkit.operators.joins import checked_broadcast
from ctrkit.session import scratch_path

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed-lines table stored as Parquet.

    Decoding a line is CPU work done before the first shuffle, so it runs
    with the scan's parallelism. A table stored as fewer splits than the
    cluster has cores (a small table in one row group) is spread round-robin
    first; a large table already has many splits and is read as it is.
    """
    df = spark.read.parquet(path).select(*LOG_LINE_SCHEMA.fieldNames())
    cores = int(spark.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


LOG_FOLDER = "implog"  # day folders of landed files lie in it


def day_range(first: str | dt.date, last: str | dt.date) -> tuple[dt.date, dt.date]:
    a = first if isinstance(first, dt.date) else dt.date.fromisoformat(first)
    b = last if isinstance(last, dt.date) else dt.date.fromisoformat(last)
    return a, b


def in_days(day: Column, days: tuple | None) -> Column | None:
    """Whether a day is within ``days`` (inclusive); null is in none. The range is compared in one step, by the
    distance from its middle, since Spark works out ``day`` anew for each comparison."""
    if days is None:
        return None
    first, last = ((d - dt.date(1970, 1, 1)).days for d in day_range(*days))
    return F.coalesce(F.abs(F.unix_date(day) * 2 - (first + last)) <= last - first, F.lit(False))


def restrict_days(lines: DataFrame, days: tuple | None) -> DataFrame:
    """Keep lines whose folder day is within ``days`` (inclusive).

    The day is a function of ``src_file`` alone, so the filter runs before
    any shuffle on (src_file, line_no). For files right under ``LOG_FOLDER``
    the days are a plain range of names too, which the Parquet reader uses to
    skip row groups.
    """
    if days is None:
        return lines
    first, last = day_range(*days)
    src, direct = F.col("src_file"), F.col("src_file").startswith(f"{LOG_FOLDER}/2")
    named = ((src >= f"{LOG_FOLDER}/{first:%Y%m%d}")
             & (src < f"{LOG_FOLDER}/{last + dt.timedelta(days=1):%Y%m%d}"))
    return lines.where(~direct | named).where(in_days(L.day_of_source(src), days))


def current_lines(lines: DataFrame, days: tuple | None = None,
                  payload: list[Column] | None = None) -> DataFrame:
    """One row per (src_file, line_no): the copy with the latest landed_at.

    ``payload`` lists the columns to keep, computed from each landed row
    *before* the shuffle (default: the raw ``line``); it may use the parsed
    columns of ``logline.with_parsed``. Deriving typed columns
    first keeps the exchange narrow; a derived value of the latest copy equals
    the value derived from the latest line.

    One hash shuffle on (src_file, line_no). The key is one line, so no key
    can be hot.

    Returns ``imp_id, day, src_file, line_no, landed_at`` and the payload.
    """
    return latest_copies(parsed_copies(lines, days, payload))


def parsed_copies(lines: DataFrame, days: tuple | None = None,
                  payload: list[Column] | None = None) -> DataFrame:
    """Every landed row with its payload (see ``current_lines``) as one struct ``r``."""
    cols = payload if payload is not None else [F.col("line")]
    return L.with_parsed(restrict_days(lines, days)).select(
        "src_file", "line_no", "landed_at", F.struct(*cols).alias("r"))


def latest_copies(copies: DataFrame) -> DataFrame:
    """The latest copy of each line, its payload ``r`` as columns (see ``current_lines``).

    Rows are dealt out by line first. Aggregating them before the shuffle too would sort
    them a second time, and few lines have a copy to save.
    """
    latest = (
        copies.repartition("src_file", "line_no").groupBy("src_file", "line_no")
        .agg(F.max_by("r", "landed_at").alias("r"),
             F.max("landed_at").alias("landed_at"))
    )
    return latest.select(
        L.impression_id(F.col("src_file"), F.col("line_no")).alias("imp_id"),
        L.day_of_source(F.col("src_file")).alias("day"),
        "src_file", "line_no", "landed_at", "r.*",
    )


def scan_fields(lines: DataFrame, days: tuple | None) -> DataFrame:
    """Current lines of the chosen days, split at every comma with no checks.

    Returns ``imp_id, day, fields, n_fields``; an empty line gives one empty
    field, and every character (blanks, a final CR) is kept.
    """
    cur = current_lines(lines, days)
    fields = L.split_fields(F.col("line"))
    return cur.select("imp_id", "day", fields.alias("fields"),
                      F.size(fields).alias("n_fields"))


def day_folder_glob(root: str, days: tuple | None) -> str:
    """Glob naming the files in the ``yyyyMMdd00`` folders of a day range (None: in
    all folders); days with no folder are simply not matched, so a missing day is
    skipped."""
    if days is None:
        return f"{root.rstrip('/')}/*/*"
    a, b = day_range(*days)
    names = []
    d = a
    while d <= b:
        names.append(d.strftime("%Y%m%d") + "00")
        d += dt.timedelta(days=1)
    return f"{root.rstrip('/')}/{{{','.join(names)}}}/*"


def read_log_folders(spark: SparkSession, root: str, days: tuple | None = None) -> DataFrame:
    """Read raw log text files from day folders under ``root``.

    Each line comes with ``src_file`` (``<last folder of root>/yyyyMMdd00/<file>``),
    its 1-based ``line_no`` and the file's modification time as ``landed_at``. Only
    the chosen folders are listed. Lines end at LF alone; a CR or a byte-order mark
    stays part of its line, and a final LF starts no further line.

    Files are read in splits, so a large file spreads over many tasks. The lines are
    saved once with their split and their place in it (they compress well, being
    mostly zeros and ones). Line counts of the splits, summed up within each file,
    then turn places into line numbers.
    """
    path, meta = scratch_path(spark, "log-lines"), "_metadata"
    (spark.read.text(day_folder_glob(root, days), lineSep="\n")
     .select("value", F.col(f"{meta}.file_path").alias("path"), F.col(f"{meta}.file_size").alias("size"),
             F.col(f"{meta}.file_modification_time").alias("landed_at"),
             F.col(f"{meta}.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"))
     .write.option("compression", "zstd").parquet(path))
    saved = spark.read.parquet(path)
    file = Window.partitionBy("path")
    before = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    name = F.url_decode(F.replace(F.regexp_extract("path", r"([^/]+/[^/]+/[^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    splits = (saved.groupBy("path", "split")
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.max("size").alias("size"),
                   F.sum(F.octet_length("value") + 1).alias("bytes"))
              .select("path", "split", name.alias("src_file"), "first",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                      # The reader drops a byte-order mark, which leaves its three bytes unaccounted for;
                      # one less where the last line has no LF.
                      (F.col("size") - F.sum("bytes").over(file)).isin(2, 3).alias("marked")))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    value = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return saved.drop("size").join(checked_broadcast(splits), ["path", "split"]).select(
        "src_file", line_no.cast("int").alias("line_no"), "landed_at", value.alias("line"))
