"""From landed log lines to a typed impression table.

Validity rule for a record: exactly 72 fields, and fields 3 to 69 strict
integers. Fields 0-2, 70 and 71 are not checked, so a bad click value or an
empty name does not reject a line.

Decoding is a native projection (no Python per row). Lines are decoded
*before* the shuffle that resolves re-deliveries, so the exchange carries a
few typed columns instead of the 72-field text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.functions import logline as L
from ctrkit.operators.joins import checked_broadcast
from ctrkit.sources.log_lines import current_lines

IMPRESSION_COLUMNS = ["imp_id", "day", "name", "cat", "subcat", "age", "gender", "geo", "clk"]
MAX_FILES_BROADCAST = 500_000  # file names with two times each, about 100 bytes a row


def record_fields(line, base: int = 1, rejected_text: bool = False) -> list:
    """Decoded record of a line (null fields when the line is rejected). With
    ``rejected_text`` the raw line is kept for rejected lines only."""
    fields = L.parsed_fields()
    reason = L.parsed_reason()
    ok = reason.isNull()

    def keep(c):
        return F.when(ok, c)

    return [
        reason.alias("reject_reason"),
        keep(L.empty_as_null(L.field(fields, 0))).alias("name"),
        keep(L.empty_as_null(L.field(fields, 1))).alias("cat"),
        keep(L.empty_as_null(L.field(fields, 2))).alias("subcat"),
        keep(L.block_sum(fields, "age", base)).alias("age"),
        keep(L.block_sum(fields, "gender", base)).alias("gender"),
        keep(L.block_sum(fields, "geo", base)).alias("geo"),
        keep(L.click(fields)).alias("clk"),
    ] + ([F.when(~ok, line).alias("line")] if rejected_text else [])


def decoded_current(lines: DataFrame, days: tuple | None = None,
                    rejected_text: bool = False) -> DataFrame:
    """Current line per (src_file, line_no), decoded with one-based buckets.

    Returns ``imp_id, day, src_file, line_no, landed_at, reject_reason,
    name, cat, subcat, age, gender, geo, clk``; decoded fields are null for
    rejected lines. With ``rejected_text`` a ``line`` column holds the raw
    text of rejected lines (null for valid ones).
    """
    return current_lines(lines, days, payload=record_fields(F.col("line"), 1, rejected_text))


def ingest_impressions(lines: DataFrame, days: tuple | None = None) -> DataFrame:
    """One typed row per valid current line: the impression table.

    ``imp_id = src_file:line_no``; ``day`` from the folder; buckets are
    one-based weighted sums (all-zero gives 0, multi-hot slots add up); clk
    is the stripped click field if it is a strict integer, else null.
    """
    return decoded_current(lines, days).where(F.col("reject_reason").isNull()) \
        .select(*IMPRESSION_COLUMNS)


def validate_records(lines: DataFrame, days: tuple | None = None) -> DataFrame:
    """``imp_id, day, valid, reject_reason`` for each current line."""
    cur = current_lines(lines, days, payload=[L.parsed_reason().alias("reject_reason")])
    return cur.select("imp_id", "day", F.col("reject_reason").isNull().alias("valid"),
                      "reject_reason")


def checked_lines(lines: DataFrame, days: tuple | None = None) -> DataFrame:
    """``imp_id, day, reject_reason, line`` for each current line; the reason and the raw
    text are null for valid ones."""
    reason = L.parsed_reason()
    return current_lines(lines, days, payload=[
        reason.alias("reject_reason"), F.when(reason.isNotNull(), F.col("line")).alias("line")]) \
        .select("imp_id", "day", "reject_reason", "line")


def quarantine(lines: DataFrame, days: tuple | None = None) -> DataFrame:
    """Rejected current lines with their day, reason and raw text."""
    return checked_lines(lines, days).where(F.col("reject_reason").isNotNull())


def reject_summary(lines: DataFrame, days: tuple | None = None) -> DataFrame:
    """Rejected lines per (day, reason) and their share of the day's lines.

    One aggregation over (day, reason or null); the day totals come from the
    same small grouped result.
    """
    per = (validate_records(lines, days)
           .groupBy("day", "reject_reason").agg(F.count(F.lit(1)).alias("n")))
    totals = per.groupBy("day").agg(F.sum("n").alias("day_lines"))
    return (per.where(F.col("reject_reason").isNotNull())
            .join(totals, "day")
            .select("day", "reject_reason", F.col("n").alias("n_lines"),
                    (F.col("n") / F.col("day_lines")).alias("share")))


def decode_strict(lines: DataFrame, days: tuple | None = None) -> DataFrame:
    """The original record decoder: zero-based buckets, and a record of nulls
    (valid = false) for a line the validity rule rejects."""
    fields = L.parsed_fields()
    ok = L.parsed_reason().isNull()

    def keep(c):
        return F.when(ok, c)

    cur = current_lines(lines, days, payload=[
        ok.alias("valid"),
        keep(L.empty_as_null(L.field(fields, 0))).alias("name"),
        keep(L.empty_as_null(L.field(fields, 2))).alias("subcat"),
        keep(L.block_sum(fields, "age", base=0)).alias("age"),
        keep(L.block_sum(fields, "gender", base=0)).alias("gender"),
        keep(L.block_sum(fields, "geo", base=0)).alias("geo"),
        keep(L.click(fields)).alias("clk"),
    ])
    return cur.select("imp_id", "valid", "name", "subcat", "age", "gender", "geo", "clk")


def decode_lenient(lines: DataFrame, days: tuple | None = None) -> DataFrame:
    """The inline decoder: one-based buckets, no width check; a block that has
    an absent or unreadable slot is null, other columns are still decoded."""
    fields = L.parsed_fields()
    cur = current_lines(lines, days, payload=[
        L.empty_as_null(L.field(fields, 0)).alias("name"),
        L.empty_as_null(L.field(fields, 1)).alias("cat"),
        L.empty_as_null(L.field(fields, 2)).alias("subcat"),
        L.block_sum(fields, "age", base=1, lenient=True).alias("age"),
        L.block_sum(fields, "gender", base=1, lenient=True).alias("gender"),
        L.block_sum(fields, "geo", base=1, lenient=True).alias("geo"),
        L.click(fields).alias("clk"),
    ])
    return cur.select("imp_id", "name", "cat", "subcat", "age", "gender", "geo", "clk")


def one_hot_anomalies(lines: DataFrame, days: tuple | None = None) -> DataFrame:
    """Valid current lines whose age, gender or geo block is not a clean
    one-hot. One row per (line, block): slots set, and the zero- and
    one-based sums. Only the few anomalous blocks cross the shuffle."""
    fields = L.parsed_fields()
    ok = L.parsed_reason().isNull()
    blocks = F.array(*[
        F.when(~L.is_clean_one_hot(fields, b), F.struct(
            F.lit(b).alias("block"),
            L.slots_set(fields, b).cast("int").alias("n_set"),
            L.block_sum(fields, b, base=0).alias("strict_bucket"),
            L.block_sum(fields, b, base=1).alias("lenient_bucket")))
        for b in L.BLOCKS])
    cur = current_lines(lines, days, payload=[F.when(ok, blocks).alias("blocks")])
    return (cur.select("imp_id", F.explode("blocks").alias("b")).where(F.col("b").isNotNull())
            .select("imp_id", "b.block", "b.n_set", "b.strict_bucket", "b.lenient_bucket"))


def redelivery_report(lines: DataFrame) -> DataFrame:
    """Log files that landed more than once, and how the last copy differs
    from the first.

    A landing is a distinct (src_file, landed_at): a map-side-combined
    distinct that leaves one row per landing. The short list of re-delivered
    files is broadcast if its counted size allows, so only their lines cross a
    shuffle.
    """
    landings = lines.select("src_file", "landed_at").distinct()
    files = (landings.groupBy("src_file")
             .agg(F.count(F.lit(1)).alias("n_landings"),
                  F.min("landed_at").alias("first_landed_at"),
                  F.max("landed_at").alias("last_landed_at"))
             .where(F.col("n_landings") >= 2))
    files = checked_broadcast(files, MAX_FILES_BROADCAST)
    multi = (lines.join(files.select("src_file", "first_landed_at", "last_landed_at"), "src_file")
             .where((F.col("landed_at") == F.col("first_landed_at"))
                    | (F.col("landed_at") == F.col("last_landed_at")))
             .select("src_file", "line_no",
                     (F.col("landed_at") == F.col("last_landed_at")).alias("is_last"), "line")
             .dropDuplicates(["src_file", "line_no", "is_last"]))
    first = multi.where(~F.col("is_last")).select("src_file", "line_no", F.col("line").alias("a"))
    last = multi.where(F.col("is_last")).select("src_file", "line_no", F.col("line").alias("b"))
    per_file = (first.join(last, ["src_file", "line_no"], "full_outer")
                .groupBy("src_file")
                .agg(F.count("a").alias("lines_first"), F.count("b").alias("lines_last"),
                     F.count(F.when(~F.col("a").eqNullSafe(F.col("b")), 1)).alias("lines_changed")))
    return (files.join(per_file, "src_file")
            .select("src_file", F.col("n_landings").cast("int").alias("n_landings"),
                    "first_landed_at", "last_landed_at", "lines_first", "lines_last",
                    "lines_changed"))


def late_arrivals_report(lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per folder day: files, late files, current lines in late files and the
    worst delay.

    A file's delay is its first landing minus the end of its folder day
    (next midnight UTC, whatever the session time zone), in hours; it is late above ``late_hours``. File
    summaries are one row per file; only lines of late files are counted.
    """
    day = L.day_of_source(F.col("src_file"))
    files = (lines.groupBy("src_file").agg(F.min("landed_at").alias("first_landed"))
             .select("src_file", day.alias("day"),
                     ((F.unix_micros("first_landed")
                       - (F.unix_date(day).cast("bigint") + 1) * 86_400_000_000)
                      / F.lit(3.6e9)).alias("delay_hours")))
    files = files.withColumn("late", F.col("delay_hours") > F.lit(late_hours))
    late_lines = (lines.join(files.where("late").select("src_file"), "src_file", "left_semi")
                  .select("src_file", "line_no").distinct()
                  .groupBy("src_file").agg(F.count(F.lit(1)).alias("n_lines")))
    return (files.join(late_lines, "src_file", "left")
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count(F.when(F.col("late"), 1)).alias("n_late_files"),
                 F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_late_lines"),
                 F.max("delay_hours").alias("max_delay_hours")))


__all__ = [
    "IMPRESSION_COLUMNS", "current_lines", "decoded_current", "ingest_impressions",
    "validate_records", "quarantine", "reject_summary", "decode_strict", "decode_lenient",
    "one_hot_anomalies", "redelivery_report", "late_arrivals_report",
]
