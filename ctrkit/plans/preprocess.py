"""Preprocessing: from landed log lines to the segment list, the four CTR
tables, the downsampled training set and the encoded out-of-time test set.

Order matters and is kept: the product filter comes first, the CTR tables
are computed on the filtered rows before sampling, the encoded rows set the
global sampling rate, and the test days are encoded with the *training*
tables (no product filter and no sampling on the test side).

Execution plan at scale:

1. One decode of the landed lines of both windows, resolved to the current
   copy per line (one shuffle on the line key, typed columns only), written
   as a day-partitioned table. Everything after reads that table with
   partition pruning on ``day``.
2. Product click totals (map-side partial aggregation, so a hot product
   collapses), materialised and size-checked, then a semi-join.
3. One (age, gender, geo) cube of the clicked rows: a few thousand rows
   whatever the input size. It is materialised and counted once; the four
   tables and the sampling totals are rollups of it.
4. Encoding is four broadcast lookups and sampling a filter, in one stage
   with no shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.operators import rates
from ctrkit.operators.encoding import RateLookups, attach_rates
from ctrkit.operators.ingest import IMPRESSION_COLUMNS, decoded_current
from ctrkit.operators.joins import checked_broadcast
from ctrkit.operators.sampling import DEFAULT_FACTOR, DEFAULT_SEED, downsample_negatives
from ctrkit.session import scratch_path
from ctrkit.sources import files
from ctrkit.sources.log_lines import in_days

# The out-of-time windows: fifteen training days, then seven test days,
# bounds inclusive.
TRAIN_DAYS = ("2024-01-08", "2024-01-22")
TEST_DAYS = ("2024-01-23", "2024-01-29")

# Distinct clicked product names up to this count are broadcast to the
# semi-join; past it the join shuffles on name with adaptive skew splits.
MAX_BROADCAST_PRODUCTS = 1_000_000

TRAINING_COLUMNS = ["imp_id", "name", "cat", "subcat", "age_ctr", "gender_ctr", "geo_ctr", "clk"]
TEST_COLUMNS = ["imp_id", "name", "cat", "subcat", "age_ctr", "gender_ctr", "geo_ctr",
                "age_gender_ctr", "clk"]


def span(*windows: tuple) -> tuple:
    """Smallest day range covering the windows."""
    return min(w[0] for w in windows), max(w[1] for w in windows)


def write_decoded(lines: DataFrame, path: str, days: tuple | None = None,
                  keep_days: list[tuple] | None = None) -> None:
    """Decode the current lines once and write them, valid and rejected, as a
    table partitioned by day. Rejected lines keep their reason and raw text;
    valid ones their typed columns. ``keep_days`` restricts to the union of
    several windows."""
    dec = decoded_current(lines, days, rejected_text=True)
    if keep_days:
        cond = None
        for w in keep_days:
            c = in_days(F.col("day"), w)
            cond = c if cond is None else cond | c
        dec = dec.where(cond)
    rows = dec.select(*IMPRESSION_COLUMNS, "reject_reason", "line", "src_file", "line_no")
    files.write_partitions(rows.hint("rebalance", "day"), "day", path)  # files follow the data and not the tasks


def stage_impressions(spark: SparkSession, lines: DataFrame, days: tuple | None = None,
                      keep_days: list[tuple] | None = None) -> DataFrame:
    """Write the decoded current lines to a fresh table under the checkpoint
    folder and return it (valid and rejected rows, with ``reject_reason``)."""
    path = scratch_path(spark, "decoded")
    write_decoded(lines, path, days, keep_days)
    return spark.read.parquet(path)


def valid_rows(decoded: DataFrame, days: tuple | None = None) -> DataFrame:
    df = decoded.where(F.col("reject_reason").isNull())
    cond = in_days(F.col("day"), days)
    if cond is not None:
        df = df.where(cond)
    return df.select(*IMPRESSION_COLUMNS)


class TrainingSide:
    """Everything the training window decides: clicked products, the rows
    that enter training, their CTR cube and the sampling totals.

    ``impressions`` should be a materialised table (read from storage) of the
    training window, since it is scanned more than once.
    """

    def __init__(self, impressions: DataFrame, factor: float = DEFAULT_FACTOR,
                 seed: int = DEFAULT_SEED, max_products: int = MAX_BROADCAST_PRODUCTS):
        self.impressions = impressions
        self.factor = factor
        self.seed = seed
        clicked = checked_broadcast(rates.clicked_products(impressions).select("name"),
                                    max_products)
        self.rows = impressions.join(clicked, "name", "left_semi")
        self.lookups = RateLookups(rates.ctr_cube(self.rows))
        t = self.lookups.cube.agg(
            F.coalesce(F.sum("imp"), F.lit(0)).alias("n"),
            F.coalesce(F.sum("clk"), F.lit(0)).alias("c"),
            F.coalesce(F.sum(F.when(F.col("age").isNotNull() & F.col("gender").isNotNull()
                                    & F.col("geo").isNotNull(), F.col("imp"))), F.lit(0)).alias("kn"),
            F.coalesce(F.sum(F.when(F.col("age").isNotNull() & F.col("gender").isNotNull()
                                    & F.col("geo").isNotNull(), F.col("clk"))), F.lit(0)).alias("kc"),
        ).first()
        # Totals of all clicked-product rows, and of those whose keys are set
        # (the rows that find all four lookups).
        self.n_rows, self.n_clicks = int(t["n"]), int(t["c"])
        self.keyed_imp, self.keyed_clk = int(t["kn"]), int(t["kc"])

    def segment_list(self) -> DataFrame:
        return rates.distinct_subcategories(self.rows)

    def ctr_table(self, table: str) -> DataFrame:
        return rates.ctr_table_from_cube(self.lookups.cube, table)

    def ctr_tables_long(self) -> DataFrame:
        return rates.ctr_tables_long(self.lookups.cube)

    def encoded(self) -> DataFrame:
        """Clicked-product rows with all four rates (failed lookups dropped)."""
        return attach_rates(self.rows, self.lookups)

    def global_totals(self) -> DataFrame:
        spark = self.impressions.sparkSession
        n, c = self.keyed_imp, self.keyed_clk
        return spark.createDataFrame(
            [(n, c, (c / n) if n else 0.0)], "total_imp bigint, total_clk bigint, overall_ctr double")

    def training_set(self, *more: str) -> DataFrame:
        """The sampled training rows (``imp_id`` kept for ordering and joins), with any
        ``more`` of the encoded columns."""
        sampled = downsample_negatives(self.encoded(), self.n_rows, self.n_clicks,
                                       self.factor, self.seed)
        return sampled.select(*TRAINING_COLUMNS, *more)

    def test_set(self, test_impressions: DataFrame) -> DataFrame:
        """Test rows encoded with the training tables; no filter, no sampling."""
        return attach_rates(test_impressions, self.lookups).select(*TEST_COLUMNS)


def write_training_outputs(side: TrainingSide, folder: str) -> None:
    """The segment list, the four CTR tables and the training set, each in a new
    folder of its name below ``folder``."""
    files.write_lines(side.segment_list(), "subcat", f"{folder}/segment_list")
    for table in rates.CTR_TABLES:
        files.write_with_schema(side.ctr_table(table), f"{folder}/{table}_ctr")
    files.write_with_schema(side.training_set(), f"{folder}/training_set")


def write_reject_counts(decoded: DataFrame, folder: str) -> None:
    """Rejected lines per day and reason, as ``reject_counts`` below ``folder``."""
    counts = (decoded.where(F.col("reject_reason").isNotNull()).groupBy("day", "reject_reason")
              .agg(F.count(F.lit(1)).alias("n_lines")))
    files.write_with_schema(counts, f"{folder}/reject_counts")


def preprocess_impression_logs(spark: SparkSession, lines: DataFrame, out_root: str,
                               train_days: tuple = TRAIN_DAYS, test_days: tuple = TEST_DAYS,
                               factor: float = DEFAULT_FACTOR, seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole preprocessing run, written to a new version under
    ``out_root`` and published once every dataset is complete.

    Returns ``dataset, n_rows`` counted from the written outputs.
    """
    version = files.new_version(out_root)
    decoded_path = f"{version}/decoded"
    write_decoded(lines, decoded_path, span(train_days, test_days), [train_days, test_days])
    decoded = spark.read.parquet(decoded_path)
    side = TrainingSide(valid_rows(decoded, train_days), factor, seed)

    write_training_outputs(side, version)
    files.write_with_schema(side.test_set(valid_rows(decoded, test_days)), f"{version}/test_set")
    rejects = decoded.where(F.col("reject_reason").isNotNull()).select(
        F.concat(F.col("src_file"), F.lit(":"), F.col("line_no").cast("string")).alias("imp_id"),
        "day", "reject_reason", "line")
    rejects.write.mode("errorifexists").partitionBy("day").parquet(f"{version}/rejects")

    counts = [("segment_list", files.read_lines(spark, f"{version}/segment_list").count())]
    for table in rates.CTR_TABLES:
        counts.append((f"{table}_ctr",
                       files.read_with_schema(spark, f"{version}/{table}_ctr").count()))
    counts.append(("training_set", files.read_with_schema(spark, f"{version}/training_set").count()))
    counts.append(("test_set", files.read_with_schema(spark, f"{version}/test_set").count()))
    counts.append(("rejects", spark.read.parquet(f"{version}/rejects").count()))
    files.publish(spark, out_root, version)
    return spark.createDataFrame(counts, "dataset string, n_rows bigint")


__all__ = ["TRAIN_DAYS", "TEST_DAYS", "TrainingSide", "stage_impressions", "valid_rows",
           "write_decoded", "write_training_outputs", "write_reject_counts", "preprocess_impression_logs"]
