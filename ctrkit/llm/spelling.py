"""Grouping the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced character turns one
into the other, that is, if their common beginning and common end together
reach the longer length less one. So near words whose longer one has ``m``
characters share their first ``m // 2`` or their last ``m - m // 2``. Words are
dealt to tasks by these halves, and each pair of blocks of such words is
compared at once as padded matrices of code points. Only sums for each word
leave a task, never pairs of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize

BLOCK_WORDS = 1024
BLOCK_CHARACTERS = 1 << 20  # bounds the blocks of very long words
PAIRS_AT_ONCE = 100
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, min_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``word``) for each unbroken run of Latin letters in the texts, A-Z in lower case.

    Runs below ``min_length`` are left out. Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit("[A-Za-zÀ-ÿ]{%d,}" % min_length), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word")) \
        .withColumn("word", F.translate("word", UPPER, LOWER))


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and of ``b``: how many columns are equal before the first that differs."""
    equal = np.ones((len(a), len(b)), bool)
    count = np.zeros(equal.shape, np.int32)
    for left, right in zip(a.T, b.T):
        equal &= left[:, None] == right[None, :]
        if not equal.any():
            break
        count += equal
    return count


def _matrix(words: list[str], width: int, at_end: bool) -> np.ndarray:
    """Code points, one row a word, filled up with zeros before or after it."""
    padded = [word.rjust(width, "\0") if at_end else word for word in words]
    return np.array(padded, f"U{width}").view(np.uint32).reshape(len(words), width)


def near_matrix(a: list[str], b: list[str], longest: int, by_end: bool) -> np.ndarray:
    """Which words of ``a`` and ``b`` are one edit apart, the longer one having
    ``longest`` characters. With ``by_end``, pairs that share their first half are
    left out, since they are found by it."""
    start = _shared(_matrix(a, longest, False), _matrix(b, longest, False))
    end = _shared(_matrix(a, longest, True)[:, ::-1], _matrix(b, longest, True)[:, ::-1])
    long_a, long_b = (np.array([len(word) == longest for word in words]) for words in (a, b))
    near = (start + end >= longest - 1) & (start < longest) & (long_a[:, None] | long_b[None, :])
    return near & (start < longest // 2) if by_end else near


def _compare(batches):
    """For each word of each pair of blocks: its near words there, and the most frequent of them."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAIRS_AT_ONCE):
            found = []
            for pair in batch.slice(at, PAIRS_AT_ONCE).to_pylist():
                low, high = (sorted((x["word"], x["n"]) for x in pair["words"] if x["block"] == pair[block])
                             for block in ("low", "high"))
                near = near_matrix([word for word, _ in low], [word for word, _ in high],
                                   pair["longest"], pair["by_end"])
                sides = [(low, high, near), (high, low, near.T)]
                for own, other, hits in sides[:1 if pair["low"] == pair["high"] else 2]:
                    counts = np.array([n for _, n in other], np.int64)
                    for i in np.flatnonzero(hits.any(1)):  # of equal counts the first word by code point is best
                        best = np.where(hits[i], counts, -1).argmax()
                        found.append((own[i][0], int(hits[i].sum()), *other[best]))
            kinds = {"word": pa.string(), "n_near": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
            columns = list(zip(*found)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds.values())), list(kinds))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of (word, n) with a near word: ``n_near``, and the most frequent
    near word (the first by code point of equal ones) as ``near`` with ``near_n``."""
    half = F.floor(F.col("longest") / 2).cast("int")
    places = (vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest"))
              .select("word", "n", "longest", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end"))
              .withColumn("half", F.when(F.col("by_end"), F.expr("right(word, longest - longest div 2)"))
                          .otherwise(F.substring("word", F.lit(1), half))))
    group = ["longest", "by_end", "half"]
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.lit(BLOCK_CHARACTERS) / F.col("longest")))
    sizes = (places.groupBy(group).agg(F.count("*").alias("size"), F.max(F.length("word")).alias("most"))
             .where("size > 1 and most = longest").withColumn("blocks", F.ceil(F.col("size") / room).cast("int")))
    dealt = places.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (dealt.withColumn("other", other)
             .groupBy(*group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("word", "n", "block")).alias("words")).where(F.size("words") > 1))
    found = (pairs.select("longest", "by_end", "low", "high", "words")
             .mapInArrow(_compare, "word string, n_near bigint, near string, near_n bigint"))
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", F.col("first.near").alias("near"), (-F.col("first.order")).alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, ``root``) for (word, form): the end of the chain of forms. Each pass
    doubles the steps taken, and a form is always more frequent than its word, so
    a few passes do."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.toDF("_word", "_root")
        roots = materialize(roots.join(onward, F.col("root") == F.col("_word"), "left")
                            .select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")))
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if not moved:
            return roots


def group_spellings(words: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5,
                    ratio: float = 5) -> DataFrame:
    """One row for each frequent word of a table with one row per occurrence.

    ``form`` is the word's most frequent near word if that occurs ``ratio`` times as
    often at least, else null; ``root`` is the last form that the chain of forms
    leads to, or the word itself; ``n``, ``n_near`` and ``form_n`` are the occurrences
    of the word, its near words, and the occurrences of its form. Words are compared
    among those of ``min_length`` characters and ``min_count`` occurrences. Null words
    count as none; an empty table gives an empty result; other columns are not read.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    vocabulary = materialize(words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
                             .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    near = materialize(vocabulary.join(near_words(vocabulary), "word", "left"))
    def if_form(value: str) -> Column:
        return F.when(F.col("near_n") >= ratio * F.col("n"), F.col(value))

    formed = near.select("word", if_form("near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         if_form("near_n").alias("form_n"))
    return (formed.join(last_forms(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
