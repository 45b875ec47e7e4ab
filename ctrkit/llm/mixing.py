"""Mixing sources to target weights.

Each source gets a token budget. A budget of several times the source's size is
filled by whole epochs first; what is left is a weighted sample without
replacement (Efraimidis and Spirakis): each document draws an exponential key
divided by its quality weight, and the documents with the smallest keys are
taken until the budget is spent. Draws come from a hash of the id, so a rerun
takes the same documents.

Prefix sums within a source go over ranges of the key: totals of the ranges are
summed first, then the documents inside each range. No task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.llm.quality import words_of
from ctrkit.session import materialize

KEY_RANGES = 4096
MAX_EPOCHS = 3


def quality_weight(text: Column) -> Column:
    """Share of letters among the characters that are not blank, 0.05 at least."""
    text = F.coalesce(text, F.lit(""))
    return F.greatest(F.lit(0.05), F.length(F.regexp_replace(text, r"\P{L}+", ""))
                      / F.greatest(F.length(F.regexp_replace(text, r"\s+", "")), F.lit(1)))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(
        F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double"))


def budgets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight), one row for each source.

    The targets share the sum of all sizes by weight. None exceeds ``max_epochs``
    times its source's size; the excess goes to the others by weight. With the
    sources in order of the level at which they fill up, the common level is the
    largest that any split into full and unfilled sources gives.
    """
    room = max_epochs * F.col("source_size")
    by_level = Window.orderBy(room / F.col("weight"), F.col("source"))
    before = F.coalesce(F.sum(room).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    return (sources.withColumn("_level", (F.sum("source_size").over(every) - before) / left)
            .withColumn("target", F.least(room.cast("double"), F.col("weight") * F.max("_level").over(every)))
            .drop("_level"))


def mix(docs: DataFrame, weigh=cycled_weights, max_epochs: int = MAX_EPOCHS, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, ``size`` in words, ``source_size``, the source's
    ``target`` and ``taken``, the words the mix takes with repeats counted.

    ``weigh`` adds ``weight`` to a table of sources. Null texts have size 0 and
    are never taken; a null source is a source of its own. Repeated rows count
    as documents of their own. The words taken from a source differ from its
    target by half a document at most.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string"), F.lit("mix")), 11) + 0.5) / float(1 << 53)
    rows = materialize(docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
        F.size(words_of(F.col(text_col))).cast("bigint").alias("size"),
        (-F.log(draw) / quality_weight(F.col(text_col))).alias("_key"))
        .withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES)))
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    sources = budgets(weigh(ranges.groupBy("source").agg(F.sum("_sum").alias("source_size"))), max_epochs)
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
              .alias("r").join(sources.alias("s"), F.expr("r.source <=> s.source"))
              .select(F.col("r.source").alias("_source"), F.col("_range").alias("_at"), "_before",
                      "source_size", "target"))
    inside = Window.partitionBy("source", "_range").orderBy("_key", "_id", "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    middle = F.col("_before") + F.col("_sum") - F.col("size") / 2
    part = F.when(middle <= F.col("target") - epochs * F.col("source_size"), 1).otherwise(0)
    return (rows.withColumn("_sum", F.sum("size").over(inside))
            .join(starts, F.expr("source <=> _source and _range = _at"))
            .select(F.col("_id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * (epochs + F.when(epochs < max_epochs, part).otherwise(0)))
                    .cast("bigint").alias("taken")))
