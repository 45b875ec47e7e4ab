"""Document fingerprints from closed syncmers.

Of a text's runs of ``K`` words, those are chosen whose smallest inner run of
``S`` words, by hash, stands at the run's start or end. The choice depends on the
run alone, not on the text around it, so equal passages give equal anchors
wherever they stand, and an edit changes only the anchors that touch it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.quality import words_of

K, S = 6, 2


def with_anchors(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Adds ``name``: the text's anchors as an array of (hash, place), the place
    in words from 0. A text with words of which no run is chosen, as may happen
    below 9 words, has one anchor, all of it; one without words, or null, has none. Characters of scripts written without
    spaces count as words."""
    spaced = F.regexp_replace(F.col(text_col), r"([぀-ヿ㐀-鿿가-힯฀-๿])", " $1 ")
    words, inner, chosen = f"_{name}_words", f"_{name}_inner", f"_{name}_chosen"
    last = K - S  # offset of the last inner run
    hashes = lambda i: F.get(inner, i)
    smallest = lambda i: F.array_min(F.slice(inner, i + 1, last + 1))
    # S is 2: the first, third, ... inner runs make up the whole run.
    anchor = lambda h, i: F.when(
        (smallest(i) == h) | (smallest(i) == hashes(i + last)),
        F.struct(F.xxhash64(h, *(hashes(i + step) for step in range(S, last + 1, S))).alias("hash"),
                 i.alias("place")))
    return (df.withColumn(words, words_of(spaced))
            .withColumn(inner, F.transform(F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                                           lambda word, i: F.xxhash64(F.get(words, i), word)))
            .withColumn(chosen, F.array_compact(F.transform(
                F.slice(inner, 1, F.greatest(F.size(inner) - last, F.lit(0))), anchor)))
            .withColumn(name, F.when(F.size(chosen) > 0, F.col(chosen))
                .when(F.size(words) > 0, F.array(F.struct(F.xxhash64(words).alias("hash"), F.lit(0).alias("place"))))
                .otherwise(F.array().cast("array<struct<hash:bigint,place:int>>")))
            .drop(words, inner, chosen))


def fingerprint(anchors: str) -> Column:
    """The anchors' distinct hashes in order, as one string; equal texts have equal ones."""
    return F.array_join(F.sort_array(F.array_distinct(F.col(anchors)["hash"])).cast("array<string>"), " ")


def likeness(a: str, b: str) -> Column:
    """Share of two fingerprints' anchors that both have: 2 |a & b| / (|a| + |b|).
    Two without anchors are alike."""
    a, b = F.col(a)["hash"], F.col(b)["hash"]
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def shared_passages(left: DataFrame, right: DataFrame) -> DataFrame:
    """Where two sets of (id, anchors) have the same passages: ``shift`` is the
    difference of the anchors' places, and ``n`` counts the anchors that agree in
    it. Anchors that stand more than once in a text count by their first place."""
    def first(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.col("id").alias(side), F.inline("anchors")).groupBy(side, "hash") \
            .agg(F.min("place").alias(f"{side}_place"))

    return (first(left, "left_id").join(first(right, "right_id"), "hash")
            .groupBy("left_id", "right_id", (F.col("right_id_place") - F.col("left_id_place")).alias("shift"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("left_id_place").alias("first_place")))
