"""Quality rules: a document's words judged against trusted text.

Two multinomials over hashed n-grams are counted: one over documents that
people labelled good, one over the whole corpus. A document's score is the
log-likelihood ratio of its n-grams under the two, divided by their number, so
long and short texts compare. The n-grams are single words and pairs of
neighbouring words, so word order counts too. Documents under a fixed threshold
are rejected, as are those too short or too repetitive. Everything is built from Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.operators.joins import checked_broadcast
from ctrkit.session import materialize

BUCKETS = 1 << 14
THRESHOLD = -0.07  # nats for each n-gram
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
_BLANK = " \\t\\n\\x0B\\f\\r"


def words_of(text: Column) -> Column:
    """The runs of characters other than space and the controls 0x09-0x0D; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{_BLANK}]+"), "")


def _bucket(*gram: Column) -> Column:
    return F.pmod(F.xxhash64(*gram), F.lit(BUCKETS)).cast("int")


def _buckets() -> Column:
    """The buckets of a text's words and of its pairs of neighbouring words."""
    return F.concat(F.transform("_words", lambda word: _bucket(word)),
                    F.transform(_but_first(1), lambda word, i: _bucket(F.get("_words", i), word)))


def _but_first(n: int) -> Column:
    return F.slice("_words", n + 1, F.greatest(F.size("_words"), F.lit(1)))


def _split(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, text (null counts as empty) and the text's words."""
    return docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")) \
        .withColumn("_words", words_of(F.col("_text")))


def log_ratios(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """One row with an array ``ratios``: for each bucket, the log of its share
    among trusted n-grams over its share among all.

    The corpus side counts every document, the trusted side every one with
    ``quality`` 1. Each share is smoothed by the corpus share, so a bucket that no trusted document
    has gets a finite ratio, and without any trusted document all are 0.
    """
    trusted = checked_broadcast(labels.where("quality = 1").select(F.col(id_col).alias("_id")).distinct()
                                .withColumn("_trusted", F.lit(1)))
    counts = (_split(docs, id_col, text_col).join(trusted, "_id", "left")
              .select(F.explode(_buckets()).alias("bucket"), "_trusted")
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("_trusted").alias("good")))
    every = (docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
             .join(counts, "bucket", "left").fillna(0))
    found = every.agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"),
                      F.array_sort(F.collect_list(F.struct("bucket", "n", "good"))).alias("rows"))
    prior = F.lit(float(BUCKETS))
    return found.select(F.transform("rows", lambda row: F.log(
        (row["good"] + prior * (row["n"] + 1) / (F.col("all_n") + BUCKETS)) / (F.col("all_good") + prior)
        / ((row["n"] + 1) / (F.col("all_n") + BUCKETS)))).alias("ratios"))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, counts, score and verdict.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 3-word windows that stand in the text more than
    once), ``base_failed`` (too short or too repetitive), ``score`` and ``kept``.
    An empty or null text has counts and score 0 and fails. Equal texts get equal
    verdicts, and an empty table gives an empty one.
    """
    ratios = log_ratios(docs, labels, id_col, text_col).scalar()
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{_BLANK}]"))
    room = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("_words") + 2.0))).cast("bigint")
    same = lambda a, b: a.bitwiseXOR(b).between(0, F.col("_room") - 1)
    place = lambda key: key.bitwiseAND(F.col("_room") - 1)
    zero = F.lit(0).cast("bigint")
    counted = (
        _split(docs, id_col, text_col)
        .withColumn("_lines", lines)
        .withColumn("_windows", F.transform(_but_first(2), lambda word, i: F.xxhash64(
            F.get("_words", i), F.get("_words", i + 1), word)))
        .withColumn("_room", room)
        # A window's hash and place share one number, the place in the low bits;
        # sorted, equal windows are neighbours.
        .withColumn("_keys", F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: h.bitwiseAND(-F.col("_room"))
                                     .bitwiseOR(i.cast("bigint"))))))
        .withColumn("_places", F.sort_array(F.transform(
            F.filter("_keys", lambda k, i: same(k, F.get("_keys", i + 1)) | same(k, F.get("_keys", i - 1))),
            place)))
        .withColumn("_ratios", ratios)
        .select(
            F.col("_id").alias(id_col), F.size("_words").cast("bigint").alias("n_words"),
            F.length(F.regexp_replace("_text", f"[{_BLANK}]+", "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            # Each repeated window adds the words that the next one does not cover.
            F.coalesce(F.aggregate("_places", F.struct(F.lit(-3).cast("bigint").alias("last"), zero.alias("n")),
                                   lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(
                                       p - s["last"], F.lit(3))).alias("n")),
                                   lambda s: s["n"]), zero).alias("n_repeat_words"),
            (F.aggregate(_buckets(), F.lit(0.0), lambda total, bucket: total + F.get("_ratios", bucket))
             / F.greatest(2 * F.size("_words") - 1, F.lit(1))).alias("score")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # Saved, or a filter on the verdict would be pushed down into the nested array
    # expressions and evaluate each of them once for every element of the next.
    return materialize(counted.withColumn("base_failed", failed)
                       .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
